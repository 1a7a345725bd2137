"""The newest capture of every page, kept up crawl by crawl.

A page captured again counts twice in a table of captures. This table has one
row per URI instead. Taking in a crawl merges its captures with the table and
stores the result as the table's next version, so a run that stopped leaves the
last version whole and goes on with the crawls it lacks. Crawls can come in any
order, and a crawl taken in twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.operators.mentions import mention_counts
from crawltally.plans.common import study, topics_of, work_dir
from crawltally.sinks.tables import exists
from crawltally.sources.archives import parse_records


def captures(wet_records: DataFrame, topics: dict) -> DataFrame:
    """``uri, first_date, newest`` of every dated page capture with an address.
    ``newest`` orders captures of a page: by date, then by their place."""
    rows = mention_counts(parse_records(wet_records), topics, ["target_uri"])
    date = F.make_date("year", "month", "day")
    newest = F.struct(date.alias("last_date"), "archive_path", "record_idx", "refers_to", *topics)
    return rows.where("year is not null and target_uri <> ''").select(F.col("target_uri").alias("uri"), date.alias("first_date"), newest.alias("newest"))


def merged(pages: DataFrame) -> DataFrame:
    """One row per URI of ``uri, first_date, newest``."""
    return pages.groupBy("uri").agg(F.min("first_date").alias("first_date"), F.max("newest").alias("newest"))


def take_in(spark: SparkSession, wet_records: DataFrame, topics: dict, out: str, crawls: list[str]) -> str | None:
    """Take ``crawls`` into the table below ``out``, one after the other; returns
    the folder of the newest version, if there is any. A crawl whose version is stored is done."""
    latest = None
    for i, crawl in enumerate(crawls):
        version = f"{out}/{i:04d}-{crawl}"
        if not exists(spark, f"{version}/_SUCCESS"):
            # The folder names in the paths let Spark skip the files of other crawls.
            own = captures(wet_records.where(F.col("archive_path").startswith(f"crawl-data/{crawl}/")), topics)
            known = own if latest is None else own.unionByName(spark.read.parquet(latest))
            merged(known).write.mode("overwrite").parquet(version)
        latest = version
    return latest


def maintain_latest_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each page with the dates of its first and newest capture and the topics
    of the newest. ``folder`` continues an earlier run."""
    s = study(spark, root)
    topics = topics_of(s)
    crawl = F.split_part("archive_path", F.lit("/"), F.lit(2)).alias("crawl")
    crawls = sorted(r.crawl for r in s.wet_records.select(crawl).distinct().collect() if r.crawl)  # one row per crawl
    latest = take_in(spark, s.wet_records, topics, folder or work_dir(spark, "latest"), crawls)
    pages = spark.read.parquet(latest) if latest else captures(s.wet_records.limit(0), topics)
    return pages.select("uri", "first_date", "newest.last_date", "newest.refers_to", *[f"newest.{t}" for t in topics])
