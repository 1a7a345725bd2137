"""Systematic file samples and ranges over manifest positions.

* ``sample_positions``: positions ``first <= p < last`` with
  ``(p - first) % step == 0``, exactly list slicing ``[first:last:step]``.
* ``batch_id_of``: the range ``<a>_<a+width>`` holding a position, with
  ``a = width * floor(p / width)``.
* ``assign_batches``: cut positions into ranges where the stride restarts in
  each range (``(p - a) % step == 0``).

All are filters and column expressions on the position column: they prune
the manifest before any archive is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _check(first: int = 0, step: int = 1, width: int = 1) -> None:
    if first < 0:
        raise ValueError("first must be >= 0")
    if step < 1:
        raise ValueError("step must be >= 1")
    if width < 1:
        raise ValueError("width must be >= 1")


def sample_positions(df: DataFrame, first: int, last: int | None, step: int, pos_col: str = "file_idx") -> DataFrame:
    """Rows whose position is in the slice ``[first:last:step]``; ``last=None`` means no end."""
    _check(first=first, step=step)
    p = F.col(pos_col)
    cond = (p >= F.lit(first)) & ((p - F.lit(first)) % F.lit(step) == 0)
    if last is not None:
        cond = cond & (p < F.lit(last))
    return df.filter(cond)


def batch_start(pos: Column, width: int) -> Column:
    return (F.floor(pos / F.lit(width)) * F.lit(width)).cast("long")


def batch_id_of(pos: Column, width: int) -> Column:
    """``'<a>_<a+width>'`` for the range holding ``pos``."""
    _check(width=width)
    a = batch_start(pos, width)
    return F.concat_ws("_", a.cast("string"), (a + F.lit(width)).cast("string"))


def with_batch_id(df: DataFrame, width: int, pos_col: str = "file_idx") -> DataFrame:
    return df.withColumn("batch_id", batch_id_of(F.col(pos_col), width))


def assign_batches(df: DataFrame, width: int, step: int, pos_col: str = "file_idx") -> DataFrame:
    """Rows kept by a stride that restarts at the start of every range."""
    _check(step=step, width=width)
    p = F.col(pos_col)
    return with_batch_id(df.filter((p - batch_start(p, width)) % F.lit(step) == 0), width, pos_col)


def sample_batches(df: DataFrame, first: int, last: int | None, step: int, width: int, pos_col: str = "file_idx") -> DataFrame:
    """A ``[first:last:step]`` sample with each position's range attached."""
    _check(first=first, step=step, width=width)
    return with_batch_id(sample_positions(df, first, last, step, pos_col), width, pos_col)
