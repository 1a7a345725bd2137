"""The ingest ledger: which ranges are finished, with their scan counts.

The ledger is a Parquet table partitioned by ``batch_id`` holding one row
per finished range: ``scanned`` (complete conversion records, copies once),
``unmatched`` (those without any mention), ``params`` (a text identifying
the sampling start, stride, range width and topic list) and the ``kind`` of
archives scanned. It is written only after the range's data has been
committed, and with dynamic partition overwrite, so a rerun of a range
replaces its entry instead of adding one. A ledger written with other
parameters is refused: its ranges would not mean the same rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.sinks.tables import exists, read_batches

LEDGER_SCHEMA = "batch_id string, kind string, scanned bigint, unmatched bigint, params string"


def params_text(first: int, step: int, width: int, topics: dict | None) -> str:
    body = {"first": int(first), "step": int(step), "width": int(width)}
    if topics is not None:
        body["topics"] = [[t, list(a)] for t, a in topics.items()]
    return json.dumps(body, sort_keys=True, ensure_ascii=False)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger rows, or an empty table when no ledger exists yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    from pyspark.sql.types import _parse_datatype_string

    return read_batches(spark, path, _parse_datatype_string(LEDGER_SCHEMA))


def check_params(spark: SparkSession, path: str, params: str) -> None:
    """Refuse to continue a ledger written with other parameters."""
    other = read_ledger(spark, path).filter(F.col("params") != params).limit(1).collect()
    if other:
        raise ValueError(f"ledger {path} was written with other parameters: {other[0]['params']}")


def record_batches(stats: DataFrame, path: str, params: str, kind: str) -> None:
    """Write ledger rows ``batch_id, scanned, unmatched`` for finished ranges."""
    rows = stats.select(
        "batch_id",
        F.lit(kind).alias("kind"),
        F.col("scanned").cast("long").alias("scanned"),
        F.col("unmatched").cast("long").alias("unmatched"),
        F.lit(params).alias("params"),
    )
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
