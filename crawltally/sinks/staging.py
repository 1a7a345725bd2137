"""Staging archive files into cluster storage.

``staging_plan`` decides, for the first ``n`` listed archives of a crawl,
what a staging run does: skip a file already fully present under its target
name (``present``), copy a readable one (``copied``), or report it
(``failed``). A ``.part`` leftover never counts as present.

``copy_archives`` performs the copies on the executors, one task per file:
each file is written under ``<target>.part`` and renamed to its target name
only when complete, so no partial file ever carries the target name; the
``.part`` leftover of a copied target is replaced in the process.
"""

from __future__ import annotations

import os
import shutil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawltally.sources.manifests import strip_blank
from crawltally.sources.warc_files import new_file, open_archive


def staging_plan(
    lines: DataFrame, listing: DataFrame, records: DataFrame, crawl: str, n: int, target_dir: str
) -> DataFrame:
    """``path, target, status`` for the first ``n`` non-blank WAT paths of ``crawl``."""
    w = Window.orderBy("line_no")
    candidates = (
        lines.filter((F.col("crawl_id") == crawl) & (F.col("kind") == "wat"))
        .dropDuplicates(["crawl_id", "kind", "line_no"])
        .select("line_no", strip_blank(F.col("path")).alias("path"))
        .filter(F.col("path") != "")
        .orderBy("line_no")
        .limit(int(n))
        .withColumn("_order", F.row_number().over(w))
    )
    with_target = candidates.withColumn(
        "target", F.concat(F.lit(target_dir), F.substring_index(F.col("path"), "/", -1))
    )
    present = listing.filter(F.col("size_bytes") > 0).select(F.col("path").alias("target")).withColumn("_present", F.lit(True))
    readable = records.select(F.col("archive_path").alias("path")).distinct().withColumn("_readable", F.lit(True))
    status = (
        F.when(F.col("_present"), "present").when(F.col("_readable"), "copied").otherwise("failed")
    )
    return (
        with_target.join(present, "target", "left")
        .join(readable, "path", "left")
        .select("_order", "path", "target", status.alias("status"))
    )


def copy_archives(plan: DataFrame, source_root: str, target_root: str, tasks: int = 64) -> DataFrame:
    """Run the copies of a staging plan on the executors.

    Every ``copied`` candidate is streamed in chunks from ``source_root`` +
    its path to ``target_root`` + its target under ``<target>.part``, then
    renamed, so no partial file ever carries the target name and a ``.part``
    leftover of the target is replaced. Returns ``path, target, status``
    after the run; a copy that fails is ``failed``.
    """

    def copy(batches):
        for pdf in batches:
            out = []
            for path, target, status in zip(pdf["path"], pdf["target"], pdf["status"]):
                if status != "copied":
                    out.append(status)
                    continue
                try:
                    with open_archive(os.path.join(source_root, path)) as src, \
                            new_file(os.path.join(target_root, target.lstrip("/"))) as copied:
                        shutil.copyfileobj(src, copied, 1 << 20)
                    out.append("copied")
                except OSError:
                    out.append("failed")
            yield pd.DataFrame({"path": pdf["path"], "target": pdf["target"], "status": out})

    todo = plan.select("path", "target", "status")
    return todo.repartition(tasks, "path").mapInPandas(copy, "path string, target string, status string")
