"""Streaming jobs over a study folder.

Each job reads the study's record tables as streams of arriving files, runs
until every available file is consumed, and returns the stored result.
Checkpoints and results live in a fresh folder under the session's
checkpoint folder; ``checkpoint`` and ``out`` may be passed to resume an
earlier run instead.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.operators import labels as L
from crawltally.operators.mentions import extract_mentions, keep_mentioned
from crawltally.operators.reports import MONTHS
from crawltally.plans.common import materialize, study, topics_of, work_dir
from crawltally.sinks.tables import exists
from crawltally.sources.dictionary import read_dictionary
from crawltally.sources.tables import Study, table_path
from crawltally.streaming import operators as SO
from crawltally.streaming.runner import run_append, run_complete, run_each_batch, table_stream, use_rocksdb_state


def _dirs(spark, label, folder):
    base = folder or work_dir(spark, label)
    return f"{base}/result", f"{base}/checkpoint", base


def topic_month_counts(spark: SparkSession, root: str, source: str | None = None, folder: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Running pages per topic and capture month over the WET records read
    as a stream; all twelve months per topic, zero-filled."""
    use_rocksdb_state(spark)
    s = study(spark, root)
    topics = topics_of(s)
    out, ckpt, _ = _dirs(spark, "stream-months", folder)
    stream = table_stream(spark, source or table_path(root, "wet_records"), max_files)
    run_complete(SO.topic_month_counts(stream, topics), out, ckpt)
    grid = F.broadcast(spark.createDataFrame([(t, m) for t in topics for m in MONTHS], "topic string, month int"))
    if not exists(spark, out):
        return grid.withColumn("pages", F.lit(0).cast("long"))
    counts = spark.read.parquet(out)
    return grid.join(counts, ["topic", "month"], "left").select(
        "topic", "month", F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages")
    )


def daily_mentions(spark: SparkSession, root: str, source: str | None = None, folder: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Running pages per topic and capture day; late captures included."""
    use_rocksdb_state(spark)
    s = study(spark, root)
    topics = topics_of(s)
    out, ckpt, _ = _dirs(spark, "stream-days", folder)
    stream = table_stream(spark, source or table_path(root, "wet_records"), max_files)
    run_complete(SO.daily_counts(stream, topics), out, ckpt)
    if not exists(spark, out):
        return spark.createDataFrame([], "topic string, day_date date, pages bigint")
    return SO.unpivot_topics(spark.read.parquet(out), ["day_date"], list(topics)).select("topic", "day_date", "pages")


def windowed_late_drop(spark: SparkSession, root: str, source: str | None = None, folder: str | None = None,
                       max_files: int | None = None, delay: str = "2 days") -> DataFrame:
    """Pages per topic and capture day, closed by a watermark ``delay``
    behind the latest capture; captures later than that are dropped."""
    use_rocksdb_state(spark)
    s = study(spark, root)
    topics = topics_of(s)
    out, ckpt, _ = _dirs(spark, "stream-windows", folder)
    stream = table_stream(spark, source or table_path(root, "wet_records"), max_files)
    run_append(SO.windowed_daily_counts(stream, topics, delay), out, ckpt)
    if not exists(spark, out):
        return spark.createDataFrame([], "topic string, day_date date, pages bigint")
    return SO.unpivot_topics(spark.read.parquet(out), ["day_date"], list(topics)).select("topic", "day_date", "pages")


def label_detail(spark: SparkSession, root: str, source: str | None = None, folder: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Running label, country and language page counts over the WAT
    records read as a stream."""
    use_rocksdb_state(spark)
    s = study(spark, root)
    entries = L.load_dictionary(read_dictionary(s.keyword_lines))
    out, ckpt, _ = _dirs(spark, "stream-labels", folder)
    stream = table_stream(spark, source or table_path(root, "wat_records"), max_files)
    run_complete(SO.label_detail_stream(stream, entries), out, ckpt)
    if not exists(spark, out):
        return spark.createDataFrame([], "label string, country string, language string, pages bigint")
    return spark.read.parquet(out).select("label", "country", "language", F.col("pages").cast("long"))


def page_join(spark: SparkSession, root: str, wet_source: str | None = None, wat_source: str | None = None,
              folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Mentioned pages joined to their metadata as both record streams arrive."""
    use_rocksdb_state(spark)
    s = study(spark, root)
    topics = topics_of(s)
    out, ckpt, _ = _dirs(spark, "stream-join", folder)
    wet = table_stream(spark, wet_source or table_path(root, "wet_records"), max_files)
    wat = table_stream(spark, wat_source or table_path(root, "wat_records"), max_files)
    run_append(SO.page_join_stream(wet, wat, topics), out, ckpt)
    cols = ["refers_to", "year", "month", "day", *topics, "title", "uri", "host", "path"]
    if not exists(spark, out):
        return spark.createDataFrame([], "refers_to string, year int, month int, day int, "
                                     + ", ".join(f"{t} int" for t in topics)
                                     + ", title string, uri string, host string, path string")
    return spark.read.parquet(out).select(*cols)


def feed_by_crawl(s: Study, folder: str) -> int:
    """Write the study's WET and WAT records into ``folder`` as a feed for a
    stream, one crawl after the other by id; returns the number of crawls.

    Only a backlog needs this: were crawls mixed, the newest would move the
    watermark past the pages of all others. Files of archives that arrive
    crawl by crawl can be streamed where they are.
    """
    columns = ["archive_path", "record_idx", "header_text", F.col("payload").cast("binary").alias("payload")]
    wet = s.wet_records.select(F.lit("wet").alias("kind"), *columns)
    wat = s.wat_records.select(F.lit("wat").alias("kind"), *columns)
    # Never empty, as an empty folder name reads back as null.
    crawl = F.concat(F.lit("c-"), F.regexp_extract("archive_path", "^crawl-data/([^/]+)/", 1))
    # Records are sorted out once, so that each crawl is read from its own files.
    sorted_out = f"{work_dir(s.spark, 'crawls')}/rows"
    rows = wet.unionByName(wat).withColumn("crawl", crawl)
    rows.write.partitionBy("crawl").parquet(sorted_out)
    rows = s.spark.read.schema(rows.schema).parquet(sorted_out)
    names = sorted(r[0] for r in rows.select("crawl").distinct().collect())  # one row per crawl
    for name in names:
        rows.where(F.col("crawl") == name).drop("crawl").write.mode("append").parquet(folder)
    return len(names)


def page_join_bounded(spark: SparkSession, root: str, feed: str | None = None, folder: str | None = None,
                      max_files: int | None = None, crawls_at_once: int = 3) -> DataFrame:
    """Mentioned pages joined to their metadata as a feed of records arrives,
    forgetting pages once their captures lie 60 days back.

    ``feed`` is a folder of record files in order of their crawls; without it
    the study's tables are laid out as one, and read some crawls at a time.
    """
    use_rocksdb_state(spark)
    s = study(spark, root)
    topics = topics_of(s)
    out, ckpt, base = _dirs(spark, "stream-bounded-join", folder)
    if feed is None:
        feed = f"{base}/feed"
        steps = -(-feed_by_crawl(s, feed) // crawls_at_once)
        max_files = max_files or -(-len(spark.read.parquet(feed).inputFiles()) // max(steps, 1))
    sides = [table_stream(spark, feed, max_files) for _ in range(2)]
    joined = SO.bounded_page_join(*sides, topics)
    run_append(joined, out, ckpt)
    return spark.read.schema(joined.schema).parquet(out)


def archive_arrivals(spark: SparkSession, root: str, source: str | None = None, folder: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Ingest WET archives as their manifest lines arrive, each file once.

    New paths (the set of seen paths is streaming state, kept in the
    checkpoint) are ingested per micro-batch: their records' mention rows
    are written under ``table/epoch=<n>``, replaced if the batch is
    replayed, and the paths under ``ingested/epoch=<n>``.
    """
    use_rocksdb_state(spark)
    s = study(spark, root)
    topics = topics_of(s)
    out, ckpt, base = _dirs(spark, "stream-arrivals", folder)
    lines = table_stream(spark, source or table_path(root, "manifest_lines"), max_files)

    def ingest(batch: DataFrame, epoch: int) -> None:
        batch = materialize(batch, "arrivals")  # the stream's state is read once, not once per table
        paths = F.broadcast(batch.select("archive_path"))
        records = s.table("wet_records").join(paths, "archive_path", "left_semi")
        rows = keep_mentioned(extract_mentions(records, topics), list(topics))
        rows.write.mode("overwrite").parquet(f"{base}/table/epoch={epoch}")
        batch.write.mode("overwrite").parquet(f"{base}/ingested/epoch={epoch}")

    run_each_batch(SO.new_paths(lines, "wet"), ingest, ckpt)
    cols = ["warc_id", "refers_to", "year", "month", "day", *topics]
    if not exists(spark, f"{base}/table"):
        return spark.createDataFrame([], "warc_id string, refers_to string, year int, month int, day int, "
                                     + ", ".join(f"{t} int" for t in topics))
    return spark.read.parquet(f"{base}/table").select(*cols)
