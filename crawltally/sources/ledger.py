"""Run ledgers of the mention ingest.

A text ledger left by an earlier run holds two kinds of lines: ``finished``
lines naming finished ranges ``<first>_<last>``, and ``stats`` lines
``<range>;<scanned>;<unmatched>``. Lines are trimmed; malformed lines are
ignored; a range listed twice counts once.

The ingest jobs of this library keep their own ledger as a Parquet table
(see ``crawltally.sinks.ledger``); ``finished_ranges`` reads either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = r"^[0-9]+_[0-9]+$"


def finished_ranges(run_ledger: DataFrame) -> DataFrame:
    """``batch_id``: distinct well-formed finished ranges of a text ledger."""
    line = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    return (
        run_ledger.filter(F.col("ledger") == "finished")
        .select(line.alias("batch_id"))
        .filter(F.col("batch_id").rlike(_RANGE))
        .distinct()
    )


def range_stats(run_ledger: DataFrame) -> DataFrame:
    """``batch_id, scanned, unmatched`` of well-formed ``stats`` lines."""
    parts = F.split(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), ";", -1)
    return (
        run_ledger.filter(F.col("ledger") == "stats")
        .select(parts.alias("_p"))
        .filter(F.size("_p") == 3)
        .select(
            F.get("_p", 0).alias("batch_id"),
            F.get("_p", 1).try_cast("bigint").alias("scanned"),
            F.get("_p", 2).try_cast("bigint").alias("unmatched"),
        )
        .filter(F.col("batch_id").rlike(_RANGE) & F.col("scanned").isNotNull() & F.col("unmatched").isNotNull())
    )
