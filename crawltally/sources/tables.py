"""Loading the input tables of a crawl study from one folder.

A study folder holds one Parquet dataset per input table, named
``<table>.parquet``: the crawl catalogue, the manifest lines, the WET and WAT
archive records, the topic terms, the keyword dictionary lines, the run
ledger, detail lines of an earlier label run, the staging listing and the
files as the crawl's host serves them.
Reading is lazy; Spark prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Input tables of a study, by name.
INPUT_TABLES = (
    "crawl_catalog",
    "manifest_lines",
    "wet_records",
    "wat_records",
    "topic_terms",
    "keyword_lines",
    "run_ledger",
    "label_count_lines",
    "staged_listing",
    "crawl_files",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the study folder ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Sample:
    """A systematic sample of manifest positions cut into ranges."""

    first: int = 0
    last: int | None = None
    step: int = 1
    width: int = 10


class Study:
    """Lazy access to the input tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.root, name)

    @property
    def catalog(self) -> DataFrame:
        return self.table("crawl_catalog")

    @property
    def manifest_lines(self) -> DataFrame:
        return self.table("manifest_lines")

    @property
    def wet_records(self) -> DataFrame:
        return self.table("wet_records")

    @property
    def wat_records(self) -> DataFrame:
        return self.table("wat_records")

    @property
    def topic_terms(self) -> DataFrame:
        return self.table("topic_terms")

    @property
    def keyword_lines(self) -> DataFrame:
        return self.table("keyword_lines")

    @property
    def run_ledger(self) -> DataFrame:
        return self.table("run_ledger")

    @property
    def label_count_lines(self) -> DataFrame:
        return self.table("label_count_lines")

    @property
    def staged_listing(self) -> DataFrame:
        return self.table("staged_listing")

    def of_ranges(self, paths: DataFrame, sample: Sample, names: tuple[str, ...] | None = None) -> Study:
        """The study for reading the archives in ``paths (batch_id, archive_path)``;
        ``names`` are their ranges, if known."""
        return self


class RangedStudy(Study):
    """A study whose records are stored by range, in ranges of ``width``
    positions: ``records/wet`` and ``records/wat``, partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, root: str, records: str, width: int, ranges: tuple[str, ...] | None = None,
                 tables: dict[str, DataFrame] | None = None):
        super().__init__(spark, root)
        self.records, self.width, self.ranges = records, width, ranges
        #: Tables by kind, for this study and those of its ranges: each has its folders listed once.
        self.tables = {} if tables is None else tables

    def stored(self, kind: str) -> DataFrame:
        """The stored records of a kind, with their range."""
        payload = "binary" if kind == "wet" else "string"
        schema = f"archive_path string, record_idx int, header_text string, payload {payload}, batch_id string"
        if kind not in self.tables:
            self.tables[kind] = self.spark.read.schema(schema).parquet(f"{self.records}/{kind}")
        rows = self.tables[kind]
        return rows if self.ranges is None else rows.where(F.col("batch_id").isin(*self.ranges))

    @property
    def wet_records(self) -> DataFrame:
        return self.stored("wet").drop("batch_id")

    @property
    def wat_records(self) -> DataFrame:
        return self.stored("wat").drop("batch_id")

    def of_ranges(self, paths: DataFrame, sample: Sample, names: tuple[str, ...] | None = None) -> RangedStudy:
        """Only the folders of these ranges are opened. A sample with other ranges
        than the store's can want a file from any folder."""
        if (sample.first, sample.step, sample.width) != (0, 1, self.width):
            return self
        ranges = names or tuple(r[0] for r in paths.select("batch_id").distinct().collect())  # one short row per range
        return RangedStudy(self.spark, self.root, self.records, self.width, ranges, self.tables)
