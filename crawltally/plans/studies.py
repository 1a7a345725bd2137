"""Study-level runs of the ingest flow and the written reports.

Each function takes a session and a study folder, writes its tables into a
fresh folder under the session's checkpoint folder (see ``work_dir``), and
returns the stored result read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.operators import labels as L
from crawltally.operators import metadata as W
from crawltally.operators import reports as R
from crawltally.operators.mentions import filter_pages as _filter_pages
from crawltally.plans import ingest as I
from crawltally.plans.common import materialize, study, topics_of, work_dir
from crawltally.plans.ranges import store_records
from crawltally.sinks import ledger as LG
from crawltally.sinks.tables import BATCH, append_batches, read_batches, write_sorted_tsv, write_tsv
from crawltally.sources import archives as A
from crawltally.sources.dictionary import read_dictionary
from crawltally.sources.ledger import finished_ranges


def _mention_schema(topics):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    fields = [StructField(c, StringType()) for c in ("batch_id", "warc_id", "refers_to")]
    fields += [StructField(c, IntegerType()) for c in ("year", "month", "day", *topics)]
    return StructType(fields)


def _read_mentions(spark, path, topics) -> DataFrame:
    return read_batches(spark, path, _mention_schema(topics)).select(*I.MENTION_COLS, *topics)


def ingest_mentions(spark: SparkSession, root: str, first: int = 0, last: int | None = None, step: int = 1,
                    width: int = 10) -> DataFrame:
    """Ingest the WET sample range by range; returns the stored mention rows."""
    s = study(spark, root)
    topics = topics_of(s)
    out = work_dir(spark, "mentions")
    res = I.ingest_mentions(spark, s, out, topics, I.Sample(first, last, step, width))
    return _read_mentions(spark, res.table, topics)


def ingest_metadata(spark: SparkSession, root: str, first: int = 0, last: int | None = None, step: int = 1,
                    width: int = 10) -> DataFrame:
    """Ingest the paired WAT sample; returns the stored metadata rows."""
    s = study(spark, root)
    out = work_dir(spark, "metadata")
    res = I.ingest_metadata(spark, s, out, I.Sample(first, last, step, width))
    return read_batches(spark, res.table).select(*I.METADATA_COLS)


def _build(spark, s, topics, sample: I.Sample, final_path: str | None = None):
    out = work_dir(spark, "build")
    m = I.ingest_mentions(spark, s, f"{out}/mentions", topics, sample)
    w = I.ingest_metadata(spark, s, f"{out}/metadata", sample)
    final_path = final_path or f"{out}/final"
    n = I.build_final_table(spark, m.table, w.table, final_path, ranges=[r[BATCH] for r in w.ranges])
    return final_path, n


def _read_final(spark, path, topics) -> DataFrame:
    return read_batches(spark, path).select(*I.FINAL_COLS, *topics, "title", "uri", "host", "path")


def build_final_table(spark: SparkSession, root: str, first: int = 0, last: int | None = None, step: int = 1,
                      width: int = 10) -> DataFrame:
    """Ingest both samples and build the final table; returns its rows."""
    s = study(spark, root)
    topics = topics_of(s)
    path, _ = _build(spark, s, topics, I.Sample(first, last, step, width))
    return _read_final(spark, path, list(topics))


def join_batches(spark: SparkSession, root: str, width: int = 7) -> DataFrame:
    """The final table of ranges of ``width`` positions: pages match only
    within their own range."""
    return build_final_table(spark, root, 0, None, 1, width)


def _report_final(spark, root, width=100):
    s = study(spark, root)
    topics = topics_of(s)
    return I.lazy_final_rows(s, topics, I.Sample(0, None, 1, width)), list(topics)


def report_mentions(spark: SparkSession, root: str, n: int = 1, k: int = 10) -> DataFrame:
    """Totals, months, suffixes and top hosts of the final table built over
    every manifest position in ranges of 100."""
    final, topics = _report_final(spark, root)
    return R.report_mentions(final, topics, n, k)


def report_cloud_results(spark: SparkSession, root: str) -> DataFrame:
    final, topics = _report_final(spark, root)
    return R.report_cloud_results(final, topics)


def filter_pages(spark: SparkSession, root: str, topic: str = "solar", n: int = 2, month: int | None = 6,
                 suffix: str | None = ".com") -> DataFrame:
    final, _ = _report_final(spark, root)
    return _filter_pages(final, topic, n, month, suffix)


def append_table(spark: SparkSession, root: str, max_rows: int = 1000, width: int = 10, last: int = 30) -> DataFrame:
    """Mention rows of three ranges appended one range per call into one
    folder partitioned by range, in files of at most ``max_rows`` rows."""
    s = study(spark, root)
    topics = topics_of(s)
    out = work_dir(spark, "append")
    sample = I.Sample(0, last, 1, width)
    paths = I.sampled_paths(s, sample)
    rows = materialize(I.mention_rows(I.mention_records(s, topics, paths), topics), "mentions")
    for a in range(0, last, width):
        append_batches(rows.filter(F.col(BATCH) == f"{a}_{a + width}"), out, max_rows=max_rows)
    return _read_mentions(spark, out, topics)


def replace_batch(spark: SparkSession, root: str) -> DataFrame:
    """Build ranges 0-30 (width 10), then rebuild range 10_20 twice with
    stride 2; the other ranges are left as first stored."""
    s = study(spark, root)
    topics = topics_of(s)
    final, _ = _build(spark, s, topics, I.Sample(0, 30, 1, 10))
    for _ in range(2):
        _build(spark, s, topics, I.Sample(10, 20, 2, 10), final_path=final)
    return _read_final(spark, final, list(topics))


def read_tables(spark: SparkSession, root: str) -> DataFrame:
    """Two disjoint builds stored below one root, read back as one table."""
    s = study(spark, root)
    topics = topics_of(s)
    final, _ = _build(spark, s, topics, I.Sample(0, 8, 1, 4))
    _build(spark, s, topics, I.Sample(8, 16, 1, 4), final_path=final)
    return _read_final(spark, final, list(topics))


def record_batch(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """The ledger of a whole-sample mention ingest."""
    s = study(spark, root)
    topics = topics_of(s)
    out = work_dir(spark, "ledger")
    res = I.ingest_mentions(spark, s, out, topics, I.Sample(0, None, 1, width))
    return LG.read_ledger(spark, res.ledger).select("batch_id", "scanned", "unmatched", "params")


def _pending(s, sample: I.Sample, done: DataFrame) -> DataFrame:
    ranges = I.sampled_paths(s, sample).select(BATCH).distinct()
    return ranges.join(done, BATCH, "left_anti")


def resume(spark: SparkSession, s, out: str, topics: dict, sample: I.Sample, text_ledger: DataFrame | None):
    """Process the ranges of ``sample`` that neither the text ledger of an
    earlier run nor this folder's ledger lists as finished."""
    done = LG.read_ledger(spark, f"{out}/ledger").select(BATCH)
    if text_ledger is not None:
        done = done.unionByName(finished_ranges(text_ledger))
    pending = _pending(s, sample, done.distinct())
    if not pending.limit(1).collect():
        return None
    return I.ingest_mentions(spark, s, out, topics, sample, ranges=pending)


def resume_ingest(spark: SparkSession, root: str, first: int = 0, last: int = 50, step: int = 1,
                  width: int = 5) -> DataFrame:
    """Restart an interrupted ingest from its text ledger: only pending
    ranges are read; a second restart finds nothing to do."""
    s = study(spark, root)
    topics = topics_of(s)
    out = work_dir(spark, "resume")
    res = resume(spark, s, out, topics, I.Sample(first, last, step, width), s.run_ledger)
    schema = "batch_id string, scanned bigint, matched bigint, status string"
    if res is None:
        return spark.createDataFrame([], schema)
    rows = [(r[BATCH], r["scanned"], r["scanned"] - r["unmatched"], "done") for r in res.ranges]
    return spark.createDataFrame(rows, schema)


def ingest_all_ranges(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """Run the ingest in rounds of one pending range, resuming from the ledger,
    until no range is pending; returns the final mention table. The records
    are stored by range first, so that a round reads its own range only."""
    s = store_records(study(spark, root), work_dir(spark, "records"), width, kinds=("wet",))
    topics = topics_of(s)
    out = work_dir(spark, "all-ranges")
    I.ingest_rounds(spark, s, out, topics, I.Sample(0, None, 1, width))
    return _read_mentions(spark, f"{out}/table", topics)


def scripted_crawl_study(spark: SparkSession, root: str, step: int = 3, width: int = 1_000_000, folder: str | None = None) -> DataFrame:
    """The four scripted steps over one systematic sample: ingest WET, ingest
    WAT, build the final table, report monthly topic pages. Elapsed times are
    printed. A run that stopped goes on in its ``folder`` with the ranges that
    each step's ledger lacks."""
    s = study(spark, root)
    topics = topics_of(s)
    out = folder or work_dir(spark, "scripted")
    sample = I.Sample(0, None, step, width)

    def pending(part: str) -> DataFrame | None:
        ranges = _pending(s, sample, LG.read_ledger(spark, f"{out}/{part}/ledger").select(BATCH))
        return ranges if ranges.limit(1).collect() else None

    def ingest(part: str, run) -> None:
        if (ranges := pending(part)) is not None:
            run(ranges)

    def build(ranges: DataFrame) -> None:
        names = [r[BATCH] for r in ranges.collect()]  # one short row per range
        I.build_final_table(spark, f"{out}/mentions/table", f"{out}/metadata/table", f"{out}/final/table", names)
        counts = ranges.select(BATCH, F.lit(0).alias("scanned"), F.lit(0).alias("unmatched"))
        LG.record_batches(counts, f"{out}/final/ledger", LG.params_text(0, step, width, topics), "final")

    I.timed("ingest WET", ingest, "mentions", lambda r: I.ingest_mentions(spark, s, f"{out}/mentions", topics, sample, r))
    I.timed("ingest WAT", ingest, "metadata", lambda r: I.ingest_metadata(spark, s, f"{out}/metadata", sample, r))
    I.timed("build final table", ingest, "final", build)
    final = _read_final(spark, f"{out}/final/table", list(topics))
    return I.timed("report months", lambda: materialize(R.pages_by_month(final, list(topics), 1), "months"))


def _entries(s):
    return L.load_dictionary(read_dictionary(s.keyword_lines))


def write_report_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Label detail written as headerless TSV into a new folder, read back."""
    s = study(spark, root)
    detail = L.label_detail(L.label_pages(W.extract_profiles(s.wat_records), _entries(s)))
    out = work_dir(spark, "tsv") + "/detail"
    write_tsv(detail, out, ["label", "country", "language", "pages"])
    return read_tsv_report(spark, out)


def read_tsv_report(spark: SparkSession, path: str) -> DataFrame:
    f = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        F.get(f, 0).alias("label"), F.get(f, 1).alias("country"), F.get(f, 2).alias("language"),
        F.get(f, 3).cast("long").alias("pages"),
    )


def analyze_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label analysis over all WAT records: detail, label totals and
    language totals, written as TSV (totals each as one file ordered by key),
    with the line outcome counters printed; returns the three reports."""
    s = study(spark, root)
    entries = _entries(s)
    labelled = L.label_pages(W.extract_profiles(s.wat_records), entries)
    report = materialize(L.label_report(labelled, "report"), "label-report")
    out = work_dir(spark, "labels")
    detail = report.filter(F.col("report") == "detail")
    write_tsv(detail, f"{out}/detail", ["label", "country", "language", "pages"])
    write_sorted_tsv(report.filter(F.col("report") == "label"), f"{out}/labels", ["label", "pages"], "label")
    write_sorted_tsv(report.filter(F.col("report") == "language"), f"{out}/languages", ["language", "pages"], "language")
    counters = {r["outcome"]: r["lines"] for r in L.line_stats(A.read_wat_lines(s.wat_records, copies=True), entries).collect()}
    print(f"line outcomes: {counters}")
    detail_back = read_tsv_report(spark, f"{out}/detail").select(F.lit("detail").alias("report"), "*")
    t = F.split(F.col("value"), "\t", -1)
    labels_back = spark.read.text(f"{out}/labels").select(
        F.lit("label").alias("report"), F.get(t, 0).alias("label"), F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("language"), F.get(t, 1).cast("long").alias("pages"),
    )
    langs_back = spark.read.text(f"{out}/languages").select(
        F.lit("language").alias("report"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("country"), F.get(t, 0).alias("language"), F.get(t, 1).cast("long").alias("pages"),
    )
    return detail_back.unionByName(labels_back).unionByName(langs_back)


def estimate_corpus_mentions(spark: SparkSession, root: str, first: int = 0, step: int = 10, z: float = 1.96) -> DataFrame:
    """Extrapolate from a systematic sample of WET files the share of all
    crawl pages that mention each topic, with a confidence interval.

    Files are the sampling clusters: per read file, ``x`` pages (complete
    conversion records) and ``y`` pages mentioning the topic. The share is
    the ratio estimator ``R = sum(y) / sum(x)``; its variance is
    ``(1 - n/N) * sum((y - R x)^2) / (n - 1) / (n * mean(x)^2)`` over the
    ``n`` read files out of ``N`` listed files, and the interval is
    ``R -/+ z * sqrt(variance)``. Corpus pages are extrapolated as
    ``N * mean(x)``. Failed files are left out of ``n`` (non-response).
    """
    from crawltally.sources.manifests import concat_manifests

    s = study(spark, root)
    topics = topics_of(s)
    names = list(topics)
    sample = I.Sample(first, None, step, 1_000_000_000)
    paths = I.sampled_paths(s, sample)
    records = I.mention_records(s, topics, paths)
    paths = paths.where("archive_path is not null")
    per_file = records.filter("conversion").groupBy("archive_path").agg(
        F.count(F.lit(1)).alias("x"), *[F.count_if(F.col(t) >= 1).alias(f"y{i}") for i, t in enumerate(names)]
    )
    files = paths.select("archive_path").join(per_file, "archive_path", "left").select(
        F.lit(0).alias("listed"), F.lit(1).alias("sampled"), "x", *[f"y{i}" for i in range(len(names))]
    )
    listed = concat_manifests(s.manifest_lines, s.catalog, "wet").select(
        F.lit(1).alias("listed"), F.lit(0).alias("sampled"), F.lit(None).cast("long").alias("x"),
        *[F.lit(None).cast("long").alias(f"y{i}") for i in range(len(names))],
    )
    x = F.col("x").cast("double")
    agg = files.unionByName(listed).agg(
        F.sum("listed").alias("n_listed"), F.sum("sampled").alias("sampled"), F.count("x").alias("n_read"),
        F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
        *[F.sum(F.col(f"y{i}").cast("double")).alias(f"sy{i}") for i in range(len(names))],
        *[F.sum(F.col(f"y{i}").cast("double") ** 2).alias(f"syy{i}") for i in range(len(names))],
        *[F.sum(x * F.col(f"y{i}")).alias(f"sxy{i}") for i in range(len(names))],
    )
    entries = [
        F.struct(F.lit(t).alias("topic"), F.col(f"sy{i}").alias("sy"), F.col(f"syy{i}").alias("syy"),
                 F.col(f"sxy{i}").alias("sxy"))
        for i, t in enumerate(names)
    ]
    long = agg.select("n_listed", "sampled", "n_read", "sx", "sxx", F.inline(F.array(*entries)))
    n, big_n = F.col("n_read").cast("double"), F.col("n_listed").cast("double")
    r = F.col("sy") / F.col("sx")
    mean_x = F.col("sx") / n
    resid = F.col("syy") - F.lit(2.0) * r * F.col("sxy") + r * r * F.col("sxx")
    var = F.when(n > 1, (F.lit(1.0) - n / big_n) * (resid / (n - F.lit(1.0))) / (n * mean_x * mean_x))
    se = F.sqrt(F.greatest(var, F.lit(0.0)))
    return long.select(
        "topic",
        F.col("n_listed").cast("long").alias("listed_files"),
        F.col("sampled").cast("long").alias("sampled_files"),
        F.col("n_read").cast("long").alias("read_files"),
        F.col("sx").cast("long").alias("sampled_pages"),
        F.col("sy").cast("long").alias("mentioning_pages"),
        r.alias("share"),
        F.greatest(r - F.lit(z) * se, F.lit(0.0)).alias("ci_low"),
        F.least(r + F.lit(z) * se, F.lit(1.0)).alias("ci_high"),
        (big_n * mean_x).alias("est_corpus_pages"),
        (big_n * mean_x * r).alias("est_mentioning_pages"),
    )
