"""How coverage of topics changes over time.

* ``topic_coverage``: the share of each month's pages that mention a topic, so
  months of large and small crawls compare.
* ``topic_changes``: pages captured more than once on which a topic appeared or
  vanished between two captures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawltally.operators.reports import topic_rows


def topic_coverage(mentions: DataFrame, topics: Sequence[str]) -> DataFrame:
    """``topic, year, month, scanned, pages, share, lift`` of mention rows with a date.

    ``lift`` compares a month's share with the topic's share of all months; it
    is null for a topic that no page mentions.
    """
    months = (
        topic_rows(mentions.filter(F.col("year").isNotNull()), topics, ["year", "month"])
        .groupBy("topic", "year", "month")
        .agg(F.count(F.lit(1)).alias("scanned"), F.count_if(F.col("count") >= 1).alias("pages"))
    )
    whole = Window.partitionBy("topic")  # one row per month
    share, usual = F.col("pages") / F.col("scanned"), F.sum("pages").over(whole) / F.sum("scanned").over(whole)
    return months.select("topic", "year", "month", "scanned", "pages", share.alias("share"), F.when(usual > 0, share / usual).alias("lift"))


def topic_changes(captures: DataFrame, topics: Sequence[str]) -> DataFrame:
    """``topic, uri, after_id, change, before_date, after_date, before_count,
    after_count`` for ``captures (uri, date, warc_id, <topic>...)``.

    Captures of a URI are ordered by date, then by record id, and each is
    compared with the one before. A day's captures are ordered among
    themselves and days by their last captures, so a URI captured very often
    is spread over as many tasks as it has days.
    """
    state = F.struct("date", *topics)
    within = Window.partitionBy("uri", "date").orderBy("warc_id")
    days = captures.groupBy("uri", "date").agg(F.max_by(state, "warc_id").alias("last"))
    earlier = days.select("uri", "date", F.lag("last").over(Window.partitionBy("uri").orderBy("date")).alias("day_before"))
    pairs = captures.withColumn("same_day", F.lag(state).over(within)).join(earlier, ["uri", "date"])
    pairs = pairs.withColumn("before", F.coalesce("same_day", "day_before")).filter(F.col("before").isNotNull())
    entries = [F.struct(F.lit(t).alias("topic"), F.col(f"before.`{t}`").alias("before_count"), F.col(f"`{t}`").alias("after_count")) for t in topics]
    changes = pairs.select("uri", "warc_id", "date", F.col("before.date").alias("before_date"), F.inline(F.array(*entries)))
    appeared = F.col("after_count") > 0
    return changes.filter(appeared != (F.col("before_count") > 0)).select(
        "topic", "uri", F.col("warc_id").alias("after_id"), F.when(appeared, "appeared").otherwise("vanished").alias("change"),
        "before_date", F.col("date").alias("after_date"), "before_count", "after_count")
