"""Jobs over every WAT record: responses, profiles, URL and language fields,
captures, and the label analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.functions.headers import header_value
from crawltally.operators import labels as L
from crawltally.operators import metadata as W
from crawltally.operators.mentions import keep_mentioned as _keep_mentioned
from crawltally.operators.reports import frequent_hosts
from crawltally.plans.common import all_mentions, all_metadata, materialize, study, topics_of, work_dir
from crawltally.sinks.tables import write_sorted_tsv
from crawltally.sources import archives as A
from crawltally.sources.dictionary import read_dictionary as _read_dictionary
from crawltally.sources.dictionary import read_detail_tsv as _read_detail_tsv


def keep_responses(spark: SparkSession, root: str) -> DataFrame:
    return W.keep_responses(study(spark, root).wat_records)


def extract_profiles(spark: SparkSession, root: str) -> DataFrame:
    return W.extract_profiles(study(spark, root).wat_records)


def with_host_path(spark: SparkSession, root: str) -> DataFrame:
    return W.with_host_path(study(spark, root).wat_records)


def with_country(spark: SparkSession, root: str) -> DataFrame:
    return W.with_country(study(spark, root).wat_records)


def with_language(spark: SparkSession, root: str) -> DataFrame:
    profiles = W.extract_profiles(study(spark, root).wat_records)
    return W.with_language(profiles).select("archive_path", "record_idx", "language")


def normalize_languages(spark: SparkSession, root: str) -> DataFrame:
    return W.normalize_languages(study(spark, root).wat_records)


def with_cld2_languages(spark: SparkSession, root: str) -> DataFrame:
    return W.with_cld2_languages(study(spark, root).wat_records)


def with_envelope_id(spark: SparkSession, root: str) -> DataFrame:
    return W.with_envelope_id(study(spark, root).wat_records)


def read_wat_lines(spark: SparkSession, root: str) -> DataFrame:
    return A.read_wat_lines(study(spark, root).wat_records)


def duplicate_captures(spark: SparkSession, root: str) -> DataFrame:
    """URIs captured more than once among response records, with the first
    and last capture date text."""
    s = study(spark, root)
    parsed = W.responses(W.parse_wat(s.wat_records, extra=("header_text",)))
    meta = W.metadata_columns(parsed.withColumn("warc_date", header_value("header_text", "WARC-Date")))
    meta = meta.select("archive_path", "record_idx", "warc_id", "uri", "warc_date").dropDuplicates(
        ["archive_path", "record_idx"]
    )
    return (
        meta.filter(F.col("uri").isNotNull())
        .groupBy("uri")
        .agg(
            F.count_distinct("warc_id").cast("long").alias("captures"),
            F.min("warc_date").alias("first_date"),
            F.max("warc_date").alias("last_date"),
        )
        .filter(F.col("captures") >= 2)
    )


def approx_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts with over a hundredth of all response records."""
    return frequent_hosts(all_metadata(study(spark, root)))


# Label analysis ------------------------------------------------------------


def _entries(s):
    return L.load_dictionary(_read_dictionary(s.keyword_lines))


def read_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return _read_dictionary(study(spark, root).keyword_lines)


def label_pages(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    dictionary = _read_dictionary(s.keyword_lines)
    if dictionary.limit(L.FEW_ENTRIES + 1).count() <= L.FEW_ENTRIES:
        labelled = L.label_pages(W.extract_profiles(s.wat_records), L.load_dictionary(dictionary))
    else:
        labelled = L.label_pages_by_index(W.extract_profiles(s.wat_records), materialize(L.keyword_index(dictionary), "keywords"))
    return labelled.select("archive_path", "record_idx", "uri", "title", "label")


def label_urls(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    profiles = W.extract_profiles(s.wat_records)
    return L.label_urls(profiles, _entries(s)).select("archive_path", "record_idx", "uri", "label")


def _labelled(s):
    return L.label_pages(W.extract_profiles(s.wat_records), _entries(s))


def label_detail(spark: SparkSession, root: str) -> DataFrame:
    return L.label_detail(_labelled(study(spark, root)))


def label_report(spark: SparkSession, root: str) -> DataFrame:
    return L.label_report(_labelled(study(spark, root)))


def sorted_report(spark: SparkSession, root: str) -> DataFrame:
    """Label and language totals in the order of their keys, each also written
    as one TSV file below the session's checkpoint folder."""
    detail = materialize(L.label_detail(_labelled(study(spark, root))), "label-detail")
    out = work_dir(spark, "sorted-report")
    for key in ("label", "language"):
        write_sorted_tsv(L.totals_by(detail, key), f"{out}/{key}", [key, "pages"], key)
    return L.sorted_report(detail)


def line_stats(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return L.line_stats(A.read_wat_lines(s.wat_records, copies=True), _entries(s))


def read_detail_tsv(spark: SparkSession, root: str) -> DataFrame:
    return _read_detail_tsv(study(spark, root).label_count_lines)


def label_totals(spark: SparkSession, root: str) -> DataFrame:
    return L.totals_by(_read_detail_tsv(study(spark, root).label_count_lines), "label")


def language_totals(spark: SparkSession, root: str) -> DataFrame:
    return L.totals_by(_read_detail_tsv(study(spark, root).label_count_lines), "language")


# Crossing the two analyses -------------------------------------------------


def _mentioned(s, topics):
    return _keep_mentioned(all_mentions(s, topics), list(topics))


def mentions_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Pages mentioning each topic per best page language."""
    from crawltally.operators.reports import mentions_by_dimension

    s = study(spark, root)
    topics = topics_of(s)
    profiles = W.with_language(W.extract_profiles(s.wat_records, keep_refers_to=True))
    joined = _mentioned(s, topics).join(profiles.select("refers_to", "language"), "refers_to")
    return mentions_by_dimension(joined, list(topics), F.col("language"), "language")


def labelled_topic_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per dictionary label, pages mentioning each topic."""
    from crawltally.operators.reports import mentions_by_dimension

    s = study(spark, root)
    topics = topics_of(s)
    labelled = L.label_pages(W.extract_profiles(s.wat_records, keep_refers_to=True), _entries(s))
    joined = _mentioned(s, topics).join(labelled.select("refers_to", "label"), "refers_to")
    return mentions_by_dimension(joined, list(topics), F.col("label"), "label").select("label", "topic", "pages")
