"""Streaming versions of the analyses, built from the batch operators.

The batch operators are plain DataFrame transformations, so they apply to
streaming DataFrames unchanged; what a stream adds is state:

* copies of a record may arrive in any later micro-batch, so records are
  deduplicated on ``(archive_path, record_idx)`` with streaming state;
* counts are running aggregations (complete output mode), or, for the
  event-time variant, windows closed by a watermark (append mode);
* the page join is a stream-stream join that keeps both sides in state
  until their partner arrives, or, in its bounded form, until none can come.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.functions.counting import counted
from crawltally.functions.dates import capture_time, date_part_columns
from crawltally.functions.headers import header_value
from crawltally.operators import labels as L
from crawltally.operators import metadata as W
from crawltally.operators.joins import join_pages
from crawltally.operators.mentions import any_mention, is_conversion, lowered_text
from crawltally.operators.reports import topic_rows
from crawltally.sources.archives import RECORD_KEY, parse_records


def mention_stream(wet_stream: DataFrame, topics: dict) -> DataFrame:
    """Mention rows of complete conversion records, each record once:
    ``archive_path, record_idx, warc_id, refers_to, year, month, day, <topic>...``."""
    parsed = parse_records(wet_stream)
    conv = parsed.filter(is_conversion(parsed)).select(
        *RECORD_KEY, "warc_id", "refers_to", *date_part_columns("warc_date"), lowered_text("payload").alias("_t")
    )
    rows = counted(conv, F.col("_t"), topics, [*RECORD_KEY, "warc_id", "refers_to", "year", "month", "day"])
    return rows.dropDuplicates(RECORD_KEY)


def topic_month_counts(wet_stream: DataFrame, topics: dict) -> DataFrame:
    """Running ``topic, month, pages`` for the months seen so far."""
    rows = mention_stream(wet_stream, topics).filter(F.col("month").between(1, 12))
    return (
        topic_rows(rows, list(topics), ["month"])
        .groupBy("topic", "month")
        .agg(F.count_if(F.col("count") >= 1).cast("long").alias("pages"))
    )


def daily_counts(wet_stream: DataFrame, topics: dict) -> DataFrame:
    """Running pages per topic and capture day (``day_date, _t<i>``); a late
    record still updates its own day."""
    rows = mention_stream(wet_stream, topics).filter(F.col("year").isNotNull())
    day = F.make_date("year", "month", "day").alias("day_date")
    return rows.groupBy(day).agg(*[F.count_if(F.col(t) >= 1).alias(f"_t{i}") for i, t in enumerate(topics)])


def windowed_daily_counts(wet_stream: DataFrame, topics: dict, delay: str = "2 days") -> DataFrame:
    """Pages per topic and capture day with a watermark ``delay`` behind the
    latest capture seen: a day is emitted once the watermark passes it, and
    captures arriving after their day was closed are dropped (Spark checks
    late rows against the watermark of the previous micro-batch, so a row
    is dropped from the second batch after its day closed). State stays
    bounded: copies are only remembered within the watermark."""
    parsed = parse_records(wet_stream)
    conv = parsed.filter(is_conversion(parsed)).select(
        *RECORD_KEY, *date_part_columns("warc_date"), lowered_text("payload").alias("_t")
    ).filter(F.col("year").isNotNull())
    # Midnight UTC of the capture day, as the event time.
    event = F.timestamp_seconds(F.unix_date(F.make_date("year", "month", "day")).cast("long") * F.lit(86400))
    rows = counted(conv.withColumn("event_time", event), F.col("_t"), topics, [*RECORD_KEY, "event_time"])
    return (
        rows.withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(RECORD_KEY)
        .groupBy(F.window("event_time", "1 day"))
        .agg(*[F.count_if(F.col(t) >= 1).alias(f"_t{i}") for i, t in enumerate(topics)])
        .select(
            F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / F.lit(86400)).cast("int")).alias("day_date"),
            *[f"_t{i}" for i in range(len(topics))],
        )
    )


def label_detail_stream(wat_stream: DataFrame, entries: L.Dictionary) -> DataFrame:
    """Running labelled pages per label, country and language; each record
    once; the dictionary is compiled into the query once at start."""
    profiles = W.extract_profiles(wat_stream)
    labelled = L.label_pages(profiles, entries)
    return L.label_detail(labelled)


def metadata_stream(wat_stream: DataFrame) -> DataFrame:
    """Metadata rows of response records, each record once."""
    rows = W.metadata_columns(W.responses(W.parse_wat(wat_stream)))
    return rows.select(*RECORD_KEY, "warc_id", "refers_to", "title", "uri", "host", "path").dropDuplicates(RECORD_KEY)


def page_join_stream(wet_stream: DataFrame, wat_stream: DataFrame, topics: dict) -> DataFrame:
    """Mentioned pages joined to their metadata as both arrive."""
    mentions = mention_stream(wet_stream, topics).filter(any_mention(list(topics))).drop(*RECORD_KEY)
    metadata = metadata_stream(wat_stream).drop(*RECORD_KEY)
    return join_pages(mentions, metadata)


def bounded_page_join(records: DataFrame, again: DataFrame, topics: dict, delay: str = "60 days", apart: str = "1 day") -> DataFrame:
    """The page join of an endless stream of records, in bounded state.

    ``records`` and ``again`` are the same feed of WET and WAT records (with a
    column ``kind``) read twice, so both sides always stand at the same place.
    Two records of a page are captured at most ``apart``, which tells Spark
    how long a stored row can still find a partner: once the newest captures
    are ``delay`` ahead of that, the row is dropped. Records without a capture
    time take no part; those older than ``delay`` when they arrive may be left out.
    """

    def timed(rows: DataFrame, time: str) -> DataFrame:
        return rows.where(F.col(time).isNotNull()).withWatermark(time, delay).dropDuplicatesWithinWatermark(RECORD_KEY).drop(*RECORD_KEY)

    parsed = parse_records(records.where("kind = 'wet'"))
    kept = [*RECORD_KEY, "refers_to", "year", "month", "day", "mentioned_at"]
    pages = parsed.where(is_conversion(parsed)).select(
        *kept[:3], *date_part_columns("warc_date"), capture_time("warc_date").alias("mentioned_at"), lowered_text("payload").alias("text"))
    mentions = timed(counted(pages, F.col("text"), topics, kept).where(any_mention(list(topics))), "mentioned_at")

    texts = again.where("kind = 'wat'").withColumn("payload", F.col("payload").cast("string"))
    dated = texts.withColumn("described_at", capture_time(header_value("header_text", "WARC-Date")))
    metadata = timed(W.metadata_columns(W.responses(W.parse_wat(dated, ("described_at",)))), "described_at")
    metadata = metadata.select(F.col("refers_to").alias("described"), "described_at", "title", "uri", "host", "path")
    near = F.col("described_at").between(F.col("mentioned_at") - F.expr(f"interval {apart}"), F.col("mentioned_at") + F.expr(f"interval {apart}"))
    joined = mentions.join(metadata, (F.col("refers_to") == F.col("described")) & near)
    return joined.select("refers_to", "year", "month", "day", *topics, "title", "uri", "host", "path")


def new_paths(lines_stream: DataFrame, kind: str = "wet") -> DataFrame:
    """Trimmed non-blank manifest paths of ``kind``, each path once however
    often or late it is listed (the seen paths live in streaming state)."""
    path = F.regexp_replace(F.col("path"), r"^\s+|\s+$", "")
    return (
        lines_stream.filter(F.col("kind") == kind)
        .select(path.alias("archive_path"))
        .filter(F.col("archive_path") != "")
        .dropDuplicates(["archive_path"])
    )


def unpivot_topics(df: DataFrame, ids: Sequence[str], topics: Sequence[str]) -> DataFrame:
    """``*ids, topic, pages`` from columns ``_t<i>``."""
    entries = [F.struct(F.lit(t).alias("topic"), F.col(f"_t{i}").cast("long").alias("pages")) for i, t in enumerate(topics)]
    return df.select(*ids, F.inline(F.array(*entries)))
