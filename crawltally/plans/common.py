"""Shared building blocks of the study-level jobs.

A *study* is a folder of input tables (see ``crawltally.sources.tables``).
These helpers compose the operators into the tables most jobs start from:
the mention rows of every WET record, the metadata rows of every WAT
response, and the final page table that joins them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from crawltally.functions.counting import topics_from_terms
from crawltally.operators.joins import join_pages
from crawltally.operators.mentions import extract_mentions, keep_mentioned
from crawltally.operators.metadata import extract_metadata
from crawltally.sources.tables import Study


def study(spark: SparkSession, root: str) -> Study:
    return Study(spark, root)


def topics_of(s: Study) -> dict[str, list[str]]:
    return topics_from_terms(s.topic_terms)


def all_mentions(s: Study, topics: dict[str, list[str]]) -> DataFrame:
    """``extract_mentions`` over every WET record."""
    return extract_mentions(s.wet_records, topics)


def all_metadata(s: Study) -> DataFrame:
    """``extract_metadata`` over every WAT record."""
    return extract_metadata(s.wat_records)


def all_pages(s: Study, topics: dict[str, list[str]]) -> DataFrame:
    """The final page table over all records: mentioned pages joined to
    their metadata on the captured record id."""
    mentioned = keep_mentioned(all_mentions(s, topics), list(topics))
    return join_pages(mentioned, all_metadata(s))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a local session without ``spark.checkpoint.dir`` gets a folder of
    its own under the system temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for the tables this job writes")
        base = tempfile.mkdtemp(prefix="crawltally-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Store an intermediate table in the shared checkpoint folder and read
    it back: later size checks and joins read the stored rows instead of
    recomputing their lineage, and a lost executor cannot lose them."""
    path = work_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(f"{path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables a job writes.

    It lives under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``). Only a local session without that setting
    gets a folder of its own under the system temporary folder, which then
    also becomes its checkpoint folder.
    """
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
