"""Dense 0-based row positions without funnelling a group through one task.

``row_number()`` over a whole ordered group puts the group in one task. For
manifest lines (a crawl can hold a third of all lines) that is avoidable: the
lines are cut into blocks of consecutive ``order`` values, the block sizes
(one small row per block) are prefix-summed, and each line's position is its
block's offset plus its rank inside the block, which holds at most
``block_size`` lines. Every step is an ordinary aggregate, window or join;
the block table is tiny, so the planner broadcasts it at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"


def rank_within(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    out_col: str,
    block_size: int = 4096,
) -> DataFrame:
    """Add ``out_col``: the 0-based rank of each row by ``order_col`` within
    ``partition_cols``. ``(partition_cols, order_col)`` must identify rows."""
    parts = list(partition_cols)
    blocked = df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(block_size)))
    sizes = blocked.groupBy(*parts, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*parts).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, BLOCK, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*parts, BLOCK).orderBy(order_col)
    return (
        blocked.join(offsets, [*parts, BLOCK], "inner")
        .withColumn(out_col, (F.col("_off") + F.row_number().over(inner) - F.lit(1)).cast("long"))
        .drop(BLOCK, "_off")
    )
