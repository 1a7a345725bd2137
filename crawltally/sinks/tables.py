"""Stored tables of the ingest: Parquet folders partitioned by range.

* ``replace_batches``: write rows partitioned by ``batch_id``, replacing the
  ranges present in this write and leaving every other range as it is
  (Spark's dynamic partition overwrite). Ranges that were rebuilt but yield
  no rows are overwritten with an empty file, so they read back empty
  rather than old.
* ``append_batches``: append rows partitioned by ``batch_id`` in files of
  at most ``max_rows`` rows.
* ``read_batches``: every stored range below a root as one table, schemas
  merged, ``batch_id`` taken from the folder layout as a string.
* ``write_tsv`` and ``write_sorted_tsv``: headerless tab-separated reports
  into a folder that must not exist yet.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH = "batch_id"


def _data_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != BATCH]


def replace_batches(
    df: DataFrame, path: str, empty_batches: Iterable[str] = (), max_rows: int | None = None
) -> None:
    """Overwrite the ranges present in ``df``, and the ranges listed in
    ``empty_batches`` (rebuilt ranges without rows) with empty files."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH)
    if max_rows:
        w = w.option("maxRecordsPerFile", int(max_rows))
    w.parquet(path)
    _write_empty(df, path, sorted(set(empty_batches)))


def replace_ranges(df: DataFrame, path: str, ranges: Iterable[str], max_rows: int | None = None, gather: bool = True) -> dict:
    """Overwrite exactly ``ranges`` with the rows of ``df``: ranges with rows
    are replaced, ranges without rows become empty, other ranges stay.

    The rows of a range are gathered first, else every task would write a file
    for every range. Without ``gather`` they are written from where they are,
    for rows that already lie together.

    Which ranges received rows, and how many rows were written, are observed
    during the write itself (no second pass): ``{"rows": n, "batches": [...]}``.
    """
    obs = Observation()
    df = df.hint("rebalance", F.col(BATCH)) if gather else df
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(BATCH).alias("batches"))
    replace_batches(observed, path, max_rows=max_rows)
    got = obs.get
    filled, ranges = set(got.get("batches") or []), set(ranges)
    earlier = stored_ranges(df.sparkSession, path)
    # A table needs one file to be read at all; other ranges without rows need none.
    _write_empty(df, path, sorted(ranges & earlier - filled if earlier else sorted(ranges)[:1]))
    return {"rows": int(got.get("rows") or 0), "batches": sorted(filled)}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the session's file system has ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def stored_ranges(spark: SparkSession, path: str) -> set[str]:
    """The ranges that have a folder below ``path``."""
    if not exists(spark, path):
        return set()
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [e.getPath().getName() for e in entries]
    return {n.removeprefix(f"{BATCH}=") for n in names if n.startswith(f"{BATCH}=")}


def _write_empty(df: DataFrame, path: str, batches: Iterable[str]) -> None:
    empty = df.sparkSession.createDataFrame([], df.select(*_data_cols(df)).schema)
    for b in batches:
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={b}")


def append_batches(df: DataFrame, path: str, max_rows: int | None = None) -> None:
    w = df.write.mode("append").partitionBy(BATCH)
    if max_rows:
        w = w.option("maxRecordsPerFile", int(max_rows))
    w.parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All stored ranges below ``path``; ``batch_id`` first."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        fields = [f for f in schema.fields if f.name != BATCH] + [StructField(BATCH, StringType())]
        reader = reader.schema(StructType(fields))
    df = reader.parquet(path)
    return df.select(BATCH, *_data_cols(df))


def write_tsv(df: DataFrame, path: str, columns: Iterable[str]) -> None:
    """Headerless TSV, no quoting or escaping; fails if ``path`` exists."""
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_sorted_tsv(df: DataFrame, path: str, columns: Iterable[str], key: str) -> None:
    """One TSV file ordered by ``key``. Meant for small aggregates (one row
    per label or language): they are gathered into a single task."""
    cols = list(columns)
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in cols])
    (
        df.repartition(1)
        .sortWithinPartitions(key)
        .select(line.alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
