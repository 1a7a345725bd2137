"""Buckets of rows that must be compared with each other, none too large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal(rows: DataFrame, item: str, most: int) -> DataFrame:
    """``item, bucket, side`` for ``rows (item, bucket)``: buckets with one row go,
    and one of more than ``most`` rows becomes a bucket for each pair of its
    parts. ``side`` is 0 where all rows meet; 1 and 2 tell two parts apart, of
    which only rows across have not met elsewhere."""
    sizes = rows.groupBy("bucket").count().where("count > 1")
    own = F.pmod(F.xxhash64(item, F.lit(1)), F.col("parts")).cast("int")
    return (
        rows.join(sizes, "bucket").withColumn("parts", F.ceil(F.col("count") / F.lit(most)).cast("int")).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            item,
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        )
    )
