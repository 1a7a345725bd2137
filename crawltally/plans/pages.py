"""Jobs over every record of a study: mentions, metadata and the page reports.

Each function takes a session and a study folder and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.functions.dates import date_part_columns
from crawltally.functions.headers import header_value
from crawltally.functions.text import utf8_dropped, utf8_replaced
from crawltally.operators import mentions as M
from crawltally.operators import reports as R
from crawltally.operators import trends as T
from crawltally.operators.metadata import extract_metadata as _extract_metadata
from crawltally.plans.common import all_mentions, all_metadata, all_pages, materialize, study, topics_of
from crawltally.sources.archives import RECORD_KEY, parse_records, single_copies


def count_targets(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct WET record, the mention count of every topic."""
    s = study(spark, root)
    return M.count_targets(s.wet_records, topics_of(s))


def with_capture_date(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct WET record, its ``WARC-Date`` and the date parts as written."""
    s = study(spark, root)
    date = header_value("header_text", "WARC-Date")
    return (
        s.wet_records.select(*RECORD_KEY, date.alias("warc_date"))
        .select(*RECORD_KEY, "warc_date", *date_part_columns("warc_date"))
        .distinct()
    )


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct WET record, the payload decoded with bad bytes dropped
    and with bad bytes replaced, and whether they differ."""
    s = study(spark, root)
    return single_copies(s.wet_records.select(*RECORD_KEY, "payload")).select(
        *RECORD_KEY,
        utf8_dropped("payload").alias("text_dropped"),
        utf8_replaced("payload").alias("text_replaced"),
    ).withColumn("bad", F.col("text_dropped") != F.col("text_replaced"))


def extract_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mention rows of every complete conversion record."""
    s = study(spark, root)
    return all_mentions(s, topics_of(s))


def keep_mentioned(spark: SparkSession, root: str) -> DataFrame:
    """Mention rows with at least one mention."""
    s = study(spark, root)
    topics = topics_of(s)
    return M.keep_mentioned(all_mentions(s, topics), list(topics))


def extract_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata rows of every WAT response record."""
    return _extract_metadata(study(spark, root).wat_records)


def join_pages(spark: SparkSession, root: str) -> DataFrame:
    """The final page table over all records."""
    s = study(spark, root)
    return all_pages(s, topics_of(s))


def _pages(spark: SparkSession, root: str):
    s = study(spark, root)
    topics = topics_of(s)
    return all_pages(s, topics), list(topics)


def target_totals(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    final, topics = _pages(spark, root)
    return R.target_totals(final, topics, n)


def target_shares(spark: SparkSession, root: str) -> DataFrame:
    final, topics = _pages(spark, root)
    return R.target_shares(final, topics, 1)


def pages_by_month(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    final, topics = _pages(spark, root)
    return R.pages_by_month(final, topics, n)


def pages_by_active_month(spark: SparkSession, root: str) -> DataFrame:
    final, topics = _pages(spark, root)
    return R.pages_by_active_month(final, topics, 1)


def pages_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    final, topics = _pages(spark, root)
    return R.pages_by_year_month(final, topics, 1)


def pages_by_suffix(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    final, topics = _pages(spark, root)
    return R.pages_by_suffix(final, topics, n)


def pages_by_active_suffix(spark: SparkSession, root: str) -> DataFrame:
    final, topics = _pages(spark, root)
    return R.pages_by_active_suffix(final, topics, 1)


def top_hosts(spark: SparkSession, root: str, topic: str = "hydrogen", n: int = 1, k: int = 10) -> DataFrame:
    final, _ = _pages(spark, root)
    return R.top_hosts(final, topic, n, k)


def top_hosts_all_topics(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    final, topics = _pages(spark, root)
    return R.top_hosts_all_topics(final, topics, 1, k)


def topic_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    final, topics = _pages(spark, root)
    return R.topic_cooccurrence(final, topics)


def mentions_by_country(spark: SparkSession, root: str) -> DataFrame:
    final, topics = _pages(spark, root)
    return R.mentions_by_country(final, topics)


def approx_distinct_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct hosts per topic among final pages mentioning it."""
    return R.approx_distinct_hosts(*_pages(spark, root))


def scan_stats(spark: SparkSession, root: str) -> DataFrame:
    """Records scanned, matched and unmatched, the match percentage, and
    the metadata and joined row counts, as one row."""
    s = study(spark, root)
    topics = topics_of(s)
    mentions = all_mentions(s, topics)
    metadata = all_metadata(s)
    # Each side is scanned once and reduced to counts per captured record; their product counts the joined rows.
    none = F.lit(0)
    counts = (
        mentions.select("refers_to", F.lit(1).alias("scanned"), M.any_mention(list(topics)).cast("int").alias("matched"), none.alias("metadata"))
        .unionByName(metadata.select("refers_to", none.alias("scanned"), none.alias("matched"), F.lit(1).alias("metadata")))
        .groupBy("refers_to").agg(*[F.sum(c).alias(c) for c in ("scanned", "matched", "metadata")])
    )
    joined = F.when(F.col("refers_to").isNotNull(), F.col("matched") * F.col("metadata"))
    totals = {"scanned": F.col("scanned"), "matched": F.col("matched"), "metadata_rows": F.col("metadata"), "joined_rows": joined}
    one = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in totals.items()])
    return one.select(
        "scanned", "matched", (F.col("scanned") - F.col("matched")).alias("unmatched"),
        (F.lit(100.0) * F.col("matched") / F.greatest(F.col("scanned"), F.lit(1))).alias("match_pct"),
        "metadata_rows", "joined_rows",
    )


def compare_topic_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's pages that mention a topic, and how it compares
    with the topic's usual share."""
    s = study(spark, root)
    topics = topics_of(s)
    return T.topic_coverage(all_mentions(s, topics), list(topics))


def track_page_changes(spark: SparkSession, root: str) -> DataFrame:
    """Topics that appeared on or vanished from a page between two captures."""
    s = study(spark, root)
    topics = topics_of(s)
    rows = M.mention_counts(parse_records(s.wet_records), topics, ["target_uri"]).distinct()
    captures = rows.filter("year is not null and target_uri is not null").select(
        F.col("target_uri").alias("uri"), F.make_date("year", "month", "day").alias("date"), "warc_id", *topics)
    return T.topic_changes(captures, list(topics))


def late_captures(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: records captured before the crawl started, all dated
    records, and the largest number of whole days early."""
    s = study(spark, root)
    parsed = parse_records(s.wet_records, keep_payload=False)
    conv = parsed.filter(M.is_conversion(parsed)).select(
        *RECORD_KEY,
        F.regexp_extract("archive_path", r"crawl-data/([^/]+)", 1).alias("crawl_id"),
        F.when(
            F.col("warc_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
            F.try_to_date(F.substring("warc_date", 1, 10), "yyyy-MM-dd"),
        ).alias("d"),
    ).filter(F.col("d").isNotNull()).distinct()
    starts = s.catalog.select(
        "crawl_id", F.try_to_date(F.substring("from_text", 1, 10), "yyyy-MM-dd").alias("start")
    )
    joined = conv.join(F.broadcast(starts), "crawl_id")
    early = F.datediff(F.col("start"), F.col("d"))
    return (
        joined.groupBy("crawl_id")
        .agg(
            F.count_if(F.col("d") < F.col("start")).cast("long").alias("late"),
            F.count(F.lit(1)).cast("long").alias("total"),
            F.max(F.when(F.col("d") < F.col("start"), early)).cast("int").alias("max_days_early"),
        )
        .filter(F.col("late") > 0)
    )


def approx_text_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per crawl, approximate 0.5, 0.9 and 0.99 quantiles of WET page text
    length in bytes (Greenwald-Khanna sketches merged across tasks)."""
    s = study(spark, root)
    parsed = parse_records(s.wet_records)
    rows = parsed.filter(M.is_conversion(parsed)).select(
        *RECORD_KEY,
        F.regexp_extract("archive_path", r"crawl-data/([^/]+)", 1).alias("crawl_id"),
        F.octet_length("payload").cast("long").alias("n"),
    ).distinct()
    qs = [0.5, 0.9, 0.99]
    agg = rows.groupBy("crawl_id").agg(F.percentile_approx("n", qs, accuracy).alias("_v"))
    return agg.select(
        "crawl_id",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))),
    ).select("crawl_id", F.col("q").cast("double").alias("q"), F.col("value").cast("long").alias("value"))


def language_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Predict each WET page's language from its text with a word model
    trained on the pages whose capture id ends in an even hexadecimal
    digit, labelled by the first cld2 language of their WAT metadata
    record; the other pages' labels are never read."""
    from crawltally.operators import language_model as LM
    from crawltally.operators.metadata import cld2_first_code

    s = study(spark, root)
    parsed = parse_records(single_copies(s.wet_records))
    digit = F.regexp_extract("refers_to", r"([0-9a-fA-F])>?$", 1)
    conv = parsed.filter(M.is_conversion(parsed)).select(
        "warc_id", "refers_to", ((digit != "") & (F.conv(digit, 16, 10).cast("int") % 2 == 0)).alias("training"),
        M.lowered_text("payload").alias("text"))
    codes = cld2_first_code(s.wat_records).filter(F.col("code").isNotNull()).groupBy("concurrent_to").agg(
        F.min("code").alias("label")
    )
    # Text moves once, to its label; from then on words are counted where they are read.
    labelled = conv.join(codes, F.col("training") & (F.col("refers_to") == F.col("concurrent_to")), "left")
    texts = materialize(labelled.select(F.monotonically_increasing_id().alias("record"), "warc_id", "label", "text"), "texts")
    model = LM.fit(texts, materialize(LM.word_counts(texts), "words"))
    return LM.predict(texts.drop("label"), model).select("warc_id", "predicted")
