"""Range-by-range ingest of a systematic file sample, and the final table.

The flow of a crawl study:

1. ``ingest_mentions``: sample WET files from the manifests (positions
   ``first <= p < last`` every ``step``-th, in ranges of ``width``
   positions), count topic mentions in every complete conversion record, and
   store the pages with a mention, partitioned by range. One scan of the
   archives yields the three outputs: mention rows, a ledger row per
   finished range (scanned and unmatched records) and a status row for every
   failed or partial file.
2. ``ingest_metadata``: the WAT files paired with the same WET sample, one
   metadata row per HTTP response record, stored the same way.
3. ``build_final_table``: join the two tables within each range on the
   captured record id.

Every store replaces the ranges it rebuilds and leaves the others, so a
rerun never duplicates rows; the ledger is written only after the data, so
an interrupted run is resumed by skipping the ranges the ledger lists.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawltally.functions.counting import counted
from crawltally.functions.dates import date_part_columns
from crawltally.functions.urls import wat_path_of
from crawltally.operators import metadata as W
from crawltally.operators.joins import join_batches
from crawltally.operators.mentions import any_mention, lowered_text
from crawltally.operators.sampling import sample_batches
from crawltally.plans.common import materialize
from crawltally.sinks import ledger as LG
from crawltally.sinks.tables import BATCH, read_batches, replace_ranges
from crawltally.sources.archives import RECORD_KEY, parse_records
from crawltally.sources.manifests import concat_manifests
from crawltally.sources.tables import Sample, Study

MENTION_COLS = ["batch_id", "warc_id", "refers_to", "year", "month", "day"]
METADATA_COLS = ["batch_id", "warc_id", "refers_to", "title", "uri", "host", "path"]
FINAL_COLS = ["batch_id", "refers_to", "year", "month", "day"]
#: Ranges that are ingested side by side where each has a round of its own.
ROUNDS_AT_ONCE = 12


@dataclass
class IngestResult:
    table: str
    ledger: str
    failures: str
    ranges: list[dict] = field(default_factory=list)


def sampled_paths(s: Study, sample: Sample, ranges: DataFrame | None = None) -> DataFrame:
    """``file_idx, batch_id, archive_path`` of the sampled WET files. Where a
    path is listed again, the later position has a null path: its range is
    part of the sample, but the file is read once. ``ranges`` (``batch_id``)
    limits the result to those ranges."""
    positions = concat_manifests(s.manifest_lines, s.catalog, "wet")
    sampled = sample_batches(positions, sample.first, sample.last, sample.step, sample.width)
    nth = F.row_number().over(Window.partitionBy("archive_path").orderBy("file_idx"))
    sampled = sampled.select("file_idx", BATCH, "archive_path", nth.alias("nth"))
    if ranges is not None:
        sampled = sampled.join(ranges.select(BATCH).distinct(), BATCH, "left_semi")
    # One row per sampled file: small, and read by several joins and checks.
    return materialize(sampled.select("file_idx", BATCH, F.when(F.col("nth") == 1, F.col("archive_path")).alias("archive_path")))


def mention_records(s: Study, topics: dict, paths: DataFrame) -> DataFrame:
    """Every distinct record of the sampled WET files reduced to small
    columns: ``batch_id, archive_path, record_idx, conversion, complete,
    warc_id, refers_to, year, month, day, <topic>...`` (counts null unless
    the record is a complete conversion)."""
    # One short row per archive file, about 200 MB for a million files: broadcast, so that page text never moves.
    listed = F.broadcast(paths.select("archive_path", BATCH))
    parsed = parse_records(s.wet_records.join(listed, "archive_path"), extra=[BATCH])
    conv = (F.lower(F.col("warc_type")) == "conversion") & F.col("complete")
    text = F.when(conv, lowered_text("payload"))
    return (
        parsed.select(
            BATCH, *RECORD_KEY, conv.alias("conversion"), "complete", "warc_id", "refers_to",
            *date_part_columns("warc_date"), text.alias("_t"),
        )
        .transform(lambda d: counted(d, F.col("_t"), topics, [BATCH, *RECORD_KEY, "conversion", "complete", "warc_id",
                                                            "refers_to", "year", "month", "day"]))
        .distinct()
    )


def mention_rows(records: DataFrame, topics: dict) -> DataFrame:
    """Stored mention rows: complete conversion records with a mention."""
    return records.filter(F.col("conversion") & any_mention(list(topics))).select(*MENTION_COLS, *topics)


def range_stats(records: DataFrame, paths: DataFrame, topics: dict) -> DataFrame:
    """``batch_id, scanned, unmatched`` for every sampled range, zeros kept."""
    per = (
        records.filter("conversion")
        .groupBy(BATCH)
        .agg(F.count(F.lit(1)).alias("scanned"), F.count_if(~any_mention(list(topics))).alias("unmatched"))
    )
    return (
        paths.select(BATCH).distinct()
        .join(per, BATCH, "left")
        .select(BATCH, F.coalesce("scanned", F.lit(0)).cast("long").alias("scanned"),
                F.coalesce("unmatched", F.lit(0)).cast("long").alias("unmatched"))
    )


def file_failures(records: DataFrame, paths: DataFrame, kind: str, path_col: str = "archive_path") -> DataFrame:
    """``batch_id, archive_path, kind, status, records`` of failed or partial files."""
    summary = records.groupBy("archive_path").agg(
        F.count_if("complete").cast("long").alias("records"), F.min(F.col("complete").cast("int")).alias("_all")
    )
    status = F.when(F.col("_all").isNull(), "failed").when(F.col("_all") == 0, "partial").otherwise("ok")
    return (
        paths.select(BATCH, F.col(path_col).alias("archive_path")).where("archive_path is not null")
        .join(summary, "archive_path", "left")
        .select(BATCH, "archive_path", F.lit(kind).alias("kind"), status.alias("status"),
                F.coalesce("records", F.lit(0)).cast("long").alias("records"))
        .filter(F.col("status") != "ok")
    )


def _finish(stats_df, failures_df, rows_df, out: str, params: str, kind: str, max_rows):
    # One row per range: small, and needed to name the ranges rebuilt.
    stats = [r.asDict() for r in stats_df.collect()]
    ranges = [r[BATCH] for r in stats]
    replace_ranges(rows_df, f"{out}/table", ranges, max_rows=max_rows)
    replace_ranges(failures_df, f"{out}/failures", ranges)
    # The ledger goes last: a range is finished only once its rows are stored.
    LG.record_batches(stats_df.sparkSession.createDataFrame(stats, "batch_id string, scanned bigint, unmatched bigint"),
                      f"{out}/ledger", params, kind)
    return IngestResult(f"{out}/table", f"{out}/ledger", f"{out}/failures", stats)


def ingest_mentions(
    spark: SparkSession, s: Study, out: str, topics: dict, sample: Sample,
    ranges: DataFrame | None = None, max_rows: int | None = None,
) -> IngestResult:
    """Store mention rows, failures and ledger rows of the sampled ranges
    under ``out`` (``table/``, ``failures/``, ``ledger/``)."""
    params = LG.params_text(sample.first, sample.step, sample.width, topics)
    LG.check_params(spark, f"{out}/ledger", params)
    paths = sampled_paths(s, sample, ranges)
    return _store_mentions(s.of_ranges(paths, sample), out, topics, paths, params, max_rows)


def _store_mentions(s: Study, out: str, topics: dict, paths: DataFrame, params: str, max_rows: int | None = None) -> IngestResult:
    records = materialize(mention_records(s, topics, paths), "mention-records")
    return _finish(
        range_stats(records, paths, topics), file_failures(records, paths, "wet"),
        mention_rows(records, topics), out, params, "wet", max_rows,
    )


def ingest_rounds(spark: SparkSession, s: Study, out: str, topics: dict, sample: Sample) -> int:
    """``ingest_mentions`` in rounds of one range each, until the ledger lacks
    none; returns the number of rounds.

    A round is small next to what Spark needs to start its jobs, so
    ``ROUNDS_AT_ONCE`` of them run side by side. Each notes its range when its
    rows are stored; a run that stopped goes on with the ranges that are left.
    """
    params = LG.params_text(sample.first, sample.step, sample.width, topics)
    LG.check_params(spark, f"{out}/ledger", params)
    paths, rounds = sampled_paths(s, sample), 0
    s.wet_records  # The table's folders are listed here, not by every round.

    def run(name: str) -> None:
        own = paths.where(F.col(BATCH) == name)
        _store_mentions(s.of_ranges(own, sample, (name,)), out, topics, own, params)

    with ThreadPoolExecutor(ROUNDS_AT_ONCE) as pool:
        while True:
            done = LG.read_ledger(spark, f"{out}/ledger").select(BATCH)
            pending = sorted(r[BATCH] for r in paths.select(BATCH).distinct().join(done, BATCH, "left_anti").collect())  # one short row per range
            if not pending:
                return rounds
            rounds += len(list(pool.map(run, pending)))


def metadata_records(s: Study, paths: DataFrame) -> DataFrame:
    """Every distinct record of the WAT files paired with the sampled WET
    files: ``batch_id, archive_path, record_idx, complete, response,
    warc_id, refers_to, title, uri, host, path``."""
    listed = F.broadcast(paths.select(F.col("wat_path").alias("archive_path"), BATCH))
    parsed = W.parse_wat(s.wat_records.join(listed, "archive_path"), extra=(BATCH,))
    response = F.col("valid") & W.wj.has_response_metadata("payload", F.col(W.PARSED))
    marked = parsed.withColumn("response", response & F.col("complete")).withColumn("_complete", F.col("complete"))
    return (
        W.metadata_columns(marked)
        .withColumnRenamed("_complete", "complete")
        .distinct()
    )


def ingest_metadata(
    spark: SparkSession, s: Study, out: str, sample: Sample, ranges: DataFrame | None = None,
    max_rows: int | None = None,
) -> IngestResult:
    """Store metadata rows of the WAT files paired with the sampled WET files."""
    params = LG.params_text(sample.first, sample.step, sample.width, None)
    LG.check_params(spark, f"{out}/ledger", params)
    paths = sampled_paths(s, sample, ranges).withColumn("wat_path", wat_path_of("archive_path"))
    records = materialize(metadata_records(s.of_ranges(paths, sample), paths), "metadata-records")
    per = records.filter("complete").groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("scanned"), F.count_if(~F.col("response")).alias("unmatched")
    )
    stats = paths.select(BATCH).distinct().join(per, BATCH, "left").select(
        BATCH, F.coalesce("scanned", F.lit(0)).cast("long").alias("scanned"),
        F.coalesce("unmatched", F.lit(0)).cast("long").alias("unmatched"),
    )
    rows = records.filter("response").select(*METADATA_COLS)
    return _finish(stats, file_failures(records, paths, "wat", "wat_path"), rows, out, params, "wat", max_rows)


def final_rows(mentions: DataFrame, metadata: DataFrame) -> DataFrame:
    """Mention rows joined to metadata rows of the same range."""
    topic_cols = [c for c in mentions.columns if c not in MENTION_COLS]
    joined = join_batches(mentions.select(*MENTION_COLS, *topic_cols), metadata.select(*METADATA_COLS))
    return joined.select(*FINAL_COLS, *topic_cols, "title", "uri", "host", "path")


def build_final_table(
    spark: SparkSession, mentions_path: str, metadata_path: str, out: str, ranges: list[str] | None = None,
    max_rows: int | None = None,
) -> int:
    """Join stored mention and metadata rows per range into ``out``,
    replacing only the ranges built; returns the joined row count."""
    mentions = read_batches(spark, mentions_path)
    metadata = read_batches(spark, metadata_path)
    if ranges is not None:
        mentions = mentions.filter(F.col(BATCH).isin(*ranges))
        metadata = metadata.filter(F.col(BATCH).isin(*ranges))
    if ranges is None:
        # The ranges are the partition folders of the metadata table.
        ranges = [r[BATCH] for r in metadata.select(BATCH).distinct().collect()]
    written = replace_ranges(final_rows(mentions, metadata), out, ranges, max_rows=max_rows)
    print(f"final table {out}: {written['rows']} joined rows")
    return written["rows"]


def lazy_final_rows(s: Study, topics: dict, sample: Sample) -> DataFrame:
    """The rows ``build_final_table`` stores for a sample, computed without
    storing the intermediate tables (for reports)."""
    paths = sampled_paths(s, sample)
    mentions = mention_rows(mention_records(s, topics, paths), topics)
    wat_paths = paths.withColumn("wat_path", wat_path_of("archive_path"))
    metadata = metadata_records(s, wat_paths).filter("response").select(*METADATA_COLS)
    # The final table is small (pages with a mention): stored once, it feeds
    # every report without recomputing the archive scans.
    return materialize(final_rows(mentions, metadata), "final")


def timed(label: str, fn, *args, **kwargs):
    t = time.perf_counter()
    out = fn(*args, **kwargs)
    print(f"{label}: {time.perf_counter() - t:.2f} s")
    return out
