"""Crawl catalogue and archive manifests.

* ``read_catalog``: crawls with their start time and catalogue position.
* ``select_crawls``: crawls starting between midnight on 1 January of two
  bound years, both inclusive, so ``(2024, 2025)`` means crawls of 2024.
* ``read_manifest``: manifest lines to archive paths per crawl and kind, blank
  lines skipped, with each path's 0-based line index within its list.
* ``concat_manifests``: the ordered union of the per-crawl lists of one kind,
  numbering every path of the whole sequence (``file_idx``). Crawls follow
  catalogue order; crawls missing from the catalogue come after, by id.
* ``pair_manifest``: the WAT path of each WET path.
* ``first_rows``: the first lines of one crawl's list, as handed to staging.

Manifest lines identify themselves by ``(crawl_id, kind, line_no)``; rows
equal on those are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawltally.functions.urls import wat_path_of
from crawltally.operators.positions import BLOCK, rank_within

BLOCK_SIZE = 4096

_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_blank(c):
    """Trim surrounding white space (not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_catalog(catalog: DataFrame) -> DataFrame:
    """``crawl_id, crawl_ord, started_at``: one row per catalogue entry."""
    start = F.when(F.col("from_text").rlike(_TS_TEXT), F.col("from_text").try_cast("timestamp_ntz"))
    return catalog.select("crawl_id", F.col("list_pos").cast("int").alias("crawl_ord"), start.alias("started_at"))


def select_crawls(catalog: DataFrame, min_year: int, max_year: int) -> DataFrame:
    """Catalogue entries starting in ``[min_year-01-01, max_year-01-01]``."""
    lo = F.expr(f"TIMESTAMP_NTZ '{int(min_year):04d}-01-01 00:00:00'")
    hi = F.expr(f"TIMESTAMP_NTZ '{int(max_year):04d}-01-01 00:00:00'")
    return read_catalog(catalog).filter(F.col("started_at").between(lo, hi))


def _kept_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.dropDuplicates(["crawl_id", "kind", "line_no"])
        .select("crawl_id", "kind", "line_no", strip_blank(F.col("path")).alias("archive_path"))
        .filter(F.col("archive_path") != "")
    )


def read_manifest(lines: DataFrame) -> DataFrame:
    """``crawl_id, kind, line_idx, archive_path`` for every non-blank line."""
    kept = _kept_lines(lines)
    return rank_within(kept, ["crawl_id", "kind"], "line_no", "line_idx").select(
        "crawl_id", "kind", "line_idx", "archive_path"
    )


def concat_manifests(lines: DataFrame, catalog: DataFrame, kind: str = "wet") -> DataFrame:
    """``file_idx, crawl_id, line_idx, archive_path`` over all crawls of one kind.

    A crawl's offset is the number of kept lines of all crawls before it, so
    ``file_idx`` numbers the whole sequence from 0 without gaps.

    The lines are cut into blocks of consecutive line numbers; one small
    table of block sizes (one row per crawl and block) gives each block both
    its offset in the whole sequence and its offset within its crawl, and a
    line's positions are those offsets plus its rank inside its block.
    """
    kept = _kept_lines(lines.filter(F.col("kind") == kind))
    pos = catalog.select("crawl_id", F.col("list_pos").alias("_pos"))
    blocked = kept.join(pos, "crawl_id", "left").withColumn("_absent", F.col("_pos").isNull()).withColumn(
        BLOCK, F.floor(F.col("line_no") / F.lit(BLOCK_SIZE))
    )
    sizes = blocked.groupBy("_absent", "_pos", "crawl_id", BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_absent", "_pos", "crawl_id", BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("crawl_id").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "crawl_id", BLOCK,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_g"),
        F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_l"),
    )
    rank = F.row_number().over(Window.partitionBy("crawl_id", BLOCK).orderBy("line_no")) - F.lit(1)
    return blocked.select("crawl_id", BLOCK, "line_no", "archive_path").join(offsets, ["crawl_id", BLOCK]).select(
        (F.col("_g") + rank).cast("long").alias("file_idx"),
        "crawl_id",
        (F.col("_l") + rank).cast("long").alias("line_idx"),
        "archive_path",
    )


def pair_manifest(lines: DataFrame, base: str = "") -> DataFrame:
    """``wet_path, wat_path, listed`` for every distinct non-blank WET path.

    ``wat_path`` is the paired WAT path with ``base`` prefixed; ``listed``
    tells whether the unprefixed WAT path is itself in a WAT manifest.
    """
    trimmed = lines.select("kind", strip_blank(F.col("path")).alias("p")).filter(F.col("p") != "")
    wet = trimmed.filter(F.col("kind") == "wet").select(F.col("p").alias("wet_path")).distinct()
    wat = trimmed.filter(F.col("kind") == "wat").select(F.col("p").alias("_wat")).distinct().withColumn("_hit", F.lit(True))
    paired = wet.withColumn("_wat", wat_path_of("wet_path"))
    return paired.join(wat, "_wat", "left").select(
        "wet_path",
        F.concat(F.lit(base), F.col("_wat")).alias("wat_path"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("listed"),
    )


def first_rows(lines: DataFrame, crawl_id: str, kind: str, n: int) -> DataFrame:
    """``rank, path``: the first ``n`` lines of one list by ``line_no``; blank
    lines included, as empty strings after trimming."""
    w = Window.orderBy("line_no")
    top = (
        lines.filter((F.col("crawl_id") == crawl_id) & (F.col("kind") == kind))
        .dropDuplicates(["crawl_id", "kind", "line_no"])
        .orderBy("line_no")
        .limit(int(n))
    )
    return top.select(F.row_number().over(w).cast("int").alias("rank"), strip_blank(F.col("path")).alias("path"))


def busiest_crawl(lines: DataFrame, kind: str) -> DataFrame:
    """One row: the crawl with the most lines of ``kind`` (ties: smallest id)."""
    return (
        lines.filter(F.col("kind") == kind)
        .dropDuplicates(["crawl_id", "kind", "line_no"])
        .groupBy("crawl_id")
        .count()
        .orderBy(F.desc("count"), "crawl_id")
        .limit(1)
    )
