"""Running Structured Streaming queries of the library to a stored result.

* ``table_stream``: a record table (a folder of Parquet files, or one file)
  read as a stream of arriving files, ``max_files`` per micro-batch.
* ``run_complete``: run an aggregation in complete mode; every micro-batch
  overwrites the stored result, so a replayed batch after a failure writes
  the same rows again and nothing is counted twice.
* ``run_append``: run an append-mode query into a Parquet file sink, which
  commits each micro-batch exactly once through its own log.

Queries keep their state and progress in a checkpoint folder; restarting a
query on the same folder resumes after the last committed batch. Large
deduplication state (every record key seen) is kept in the RocksDB state
store, on local disk of the executors and in the checkpoint, not in memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
#: A batch stores its changes rather than all state, and a join keeps one store per partition instead of four.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider."""
    if spark.conf.get(_STORE_KEY, _DEFAULT_STORE) == _DEFAULT_STORE:
        spark.conf.set(_STORE_KEY, ROCKSDB)
        for key, value in _ROCKSDB_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is; a single file as a
    pattern matching only its own name."""
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The Parquet files at ``path`` as a stream, with their stored schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(stream_path(path))


def run_complete(df: DataFrame, out: str, checkpoint: str) -> None:
    """Run a streaming aggregation until the available input is consumed,
    keeping its complete result in ``out``."""

    def store(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        df.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_append(df: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Run an append-mode stream into a Parquet file sink until the
    available input is consumed; returns the ended query with its progress."""
    q = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def run_each_batch(df: DataFrame, handle, checkpoint: str) -> None:
    """Run a stream calling ``handle(batch, epoch)`` per micro-batch; the
    handler must be idempotent per epoch (a batch may be replayed)."""
    q = (
        df.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
