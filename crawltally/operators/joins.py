"""Joins of the crawl analyses.

* ``join_pages``: mention rows and metadata rows meet on the captured record
  id (``refers_to``); both record ids are dropped. Inner: null keys and
  unmatched rows vanish, repeated keys multiply.
* ``join_batches``: the same join where rows match only within their own
  range (``batch_id``).

Rows meet by a shuffle and are never broadcast: a broadcast first gathers them
in the driver, and the rows of both sides grow with the crawl.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_pages(mentions: DataFrame, metadata: DataFrame, keys: Sequence[str] = ("refers_to",)) -> DataFrame:
    """Mention rows joined to metadata rows on ``keys``, record ids dropped.

    Columns: the keys, the mention row's other columns, then the metadata
    row's ``title, uri, host, path``.
    """
    keys = list(keys)
    m = mentions.drop("warc_id")
    w = metadata.drop("warc_id").select(*keys, "title", "uri", "host", "path")
    return m.hint("merge").join(w, keys, "inner")


def join_batches(mentions: DataFrame, metadata: DataFrame) -> DataFrame:
    """The page join restricted to rows of the same range."""
    return join_pages(mentions, metadata, ("batch_id", "refers_to"))
