"""Topic mentions in WET page text.

* ``count_targets``: per record and topic, the mention count (any record type).
* ``extract_mentions``: complete ``conversion`` records to record ids, capture
  date parts and one count per topic; records without mentions are kept.
* ``keep_mentioned``: drop rows whose counts are all zero.
* ``filter_pages``: final-table pages with at least ``n`` occurrences of a
  topic, optionally in one month and under one host suffix.

Text is decoded with invalid bytes dropped and lower-cased once per record;
the per-alias counts are flat expressions over it. Copies of a record are
merged after the text is reduced to counts, so the shuffle that merges them
carries a few small columns instead of page text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawltally.functions.counting import counted
from crawltally.functions.dates import date_part_columns
from crawltally.functions.text import utf8_dropped
from crawltally.sources.archives import RECORD_KEY, parse_records

Topics = Mapping[str, Sequence[str]]


def lowered_text(payload: Column | str = "payload") -> Column:
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.lower(utf8_dropped(p))


def count_targets(wet_records: DataFrame, topics: Topics) -> DataFrame:
    """``archive_path, record_idx, <topic>...`` for every distinct record."""
    text = wet_records.select(*RECORD_KEY, lowered_text("payload").alias("_t"))
    return counted(text, F.col("_t"), topics, RECORD_KEY).distinct()


def is_conversion(parsed: DataFrame) -> Column:
    return (F.lower(F.col("warc_type")) == "conversion") & F.col("complete")


def mention_counts(parsed: DataFrame, topics: Topics, extra: Sequence[str] = ()) -> DataFrame:
    """Per complete conversion record of parsed records (see ``parse_records``):
    ``*extra, archive_path, record_idx, warc_id, refers_to, year, month, day,
    <topic>...``. Copies are not merged here."""
    conv = parsed.filter(is_conversion(parsed)).select(
        *extra, *RECORD_KEY, "warc_id", "refers_to", *date_part_columns("warc_date"), lowered_text("payload").alias("_t")
    )
    return counted(conv, F.col("_t"), topics, [*extra, *RECORD_KEY, "warc_id", "refers_to", "year", "month", "day"])


def extract_mentions(wet_records: DataFrame, topics: Topics, keep_key: bool = False) -> DataFrame:
    """``warc_id, refers_to, year, month, day, <topic>...`` for every distinct
    complete conversion record (``archive_path, record_idx`` first with ``keep_key``)."""
    rows = mention_counts(parse_records(wet_records), topics).distinct()
    cols = [*RECORD_KEY] if keep_key else []
    return rows.select(*cols, "warc_id", "refers_to", "year", "month", "day", *topics.keys())


def any_mention(topic_cols: Sequence[str]) -> Column:
    cols = [F.col(c) for c in topic_cols]
    if not cols:
        raise ValueError("no topic columns")
    return (cols[0] if len(cols) == 1 else F.greatest(*cols)) > 0


def keep_mentioned(mentions: DataFrame, topic_cols: Sequence[str]) -> DataFrame:
    """Rows with at least one topic count above zero, unchanged."""
    return mentions.filter(any_mention(topic_cols))


def filter_pages(
    final: DataFrame, topic: str, n: int = 1, month: int | None = None, suffix: str | None = None
) -> DataFrame:
    """Final rows whose ``topic`` count is at least ``n``; with ``month``, only
    that month (null months fail); with ``suffix``, only hosts ending with it
    exactly (case-sensitive)."""
    if topic not in final.columns:
        raise ValueError(f"unknown topic {topic!r}")
    cond = F.col(topic) >= F.lit(n)
    if month is not None:
        cond = cond & (F.col("month") == F.lit(month))
    if suffix is not None:
        cond = cond & F.col("host").endswith(F.lit(suffix))
    return final.filter(cond)
