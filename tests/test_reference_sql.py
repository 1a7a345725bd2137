"""Spark jobs against their reference SQL, run in DuckDB over the same tables."""

from collections import Counter
from datetime import date, datetime

import duckdb
import pytest

from crawltally.plans import manifests as MP
from crawltally.plans import manifests_sql as MS
from crawltally.plans import pages as P
from crawltally.plans import pages_sql as S
from crawltally.plans import streams as SP
from crawltally.plans import studies as ST
from crawltally.plans import studies_sql as Q
from crawltally.plans import wat as WP
from crawltally.plans import wat_sql as WS
from crawltally.sources.tables import INPUT_TABLES

CASES = {
    "extract_mentions": (P.extract_mentions, S.EXTRACT_MENTIONS_SQL),
    "keep_mentioned": (P.keep_mentioned, S.KEEP_MENTIONED_SQL),
    "count_targets": (P.count_targets, S.COUNT_TARGETS_SQL),
    "extract_metadata": (P.extract_metadata, S.EXTRACT_METADATA_SQL),
    "join_pages": (P.join_pages, S.JOIN_PAGES_SQL),
    "target_totals": (P.target_totals, S.TARGET_TOTALS_SQL),
    "target_shares": (P.target_shares, S.TARGET_SHARES_SQL),
    "pages_by_month": (P.pages_by_month, S.PAGES_BY_MONTH_SQL),
    "pages_by_active_month": (P.pages_by_active_month, S.PAGES_BY_ACTIVE_MONTH_SQL),
    "pages_by_year_month": (P.pages_by_year_month, S.PAGES_BY_YEAR_MONTH_SQL),
    "pages_by_suffix": (P.pages_by_suffix, S.PAGES_BY_SUFFIX_SQL),
    "pages_by_active_suffix": (P.pages_by_active_suffix, S.PAGES_BY_ACTIVE_SUFFIX_SQL),
    "top_hosts": (P.top_hosts, S.TOP_HOSTS_SQL),
    "top_hosts_all_topics": (P.top_hosts_all_topics, S.TOP_HOSTS_ALL_TOPICS_SQL),
    "topic_cooccurrence": (P.topic_cooccurrence, S.TOPIC_COOCCURRENCE_SQL),
    "scan_stats": (P.scan_stats, S.SCAN_STATS_SQL),
    "mentions_by_country": (P.mentions_by_country, S.MENTIONS_BY_COUNTRY_SQL),
    "with_capture_date": (P.with_capture_date, S.WITH_CAPTURE_DATE_SQL),
    "late_captures": (P.late_captures, S.LATE_CAPTURES_SQL),
    "decode_payloads": (P.decode_payloads, S.DECODE_PAYLOADS_SQL),
    "records_at": (MP.records_at, S.RECORDS_AT_SQL),
    "with_cld2_languages": (WP.with_cld2_languages, WS.WITH_CLD2_LANGUAGES_SQL),
    "approx_distinct_hosts": (P.approx_distinct_hosts, S.APPROX_DISTINCT_HOSTS_SQL),
    "read_catalog": (MP.read_catalog, MS.READ_CATALOG_SQL),
    "select_crawls": (MP.select_crawls, MS.SELECT_CRAWLS_SQL),
    "read_manifest": (MP.read_manifest, MS.READ_MANIFEST_SQL),
    "concat_manifests": (MP.concat_manifests, MS.CONCAT_MANIFESTS_SQL),
    "sample_manifest": (MP.sample_manifest, MS.SAMPLE_MANIFEST_SQL),
    "assign_batches": (MP.assign_batches, MS.ASSIGN_BATCHES_SQL),
    "pair_manifest": (MP.pair_manifest, MS.PAIR_MANIFEST_SQL),
    "pending_batches": (MP.pending_batches, MS.PENDING_BATCHES_SQL),
    "failed_files": (MP.failed_files, MS.FAILED_FILES_SQL),
    "crawl_coverage": (MP.crawl_coverage, MS.CRAWL_COVERAGE_SQL),
    "discover_archives": (MP.discover_archives, MS.DISCOVER_ARCHIVES_SQL),
    "read_detail_tsv": (WP.read_detail_tsv, WS.READ_DETAIL_TSV_SQL),
    "label_totals": (WP.label_totals, WS.LABEL_TOTALS_SQL),
    "language_totals": (WP.language_totals, WS.LANGUAGE_TOTALS_SQL),
    "read_dictionary": (WP.read_dictionary, WS.READ_DICTIONARY_SQL),
    "with_host_path": (WP.with_host_path, WS.WITH_HOST_PATH_SQL),
    "with_country": (WP.with_country, WS.WITH_COUNTRY_SQL),
    "keep_responses": (WP.keep_responses, WS.KEEP_RESPONSES_SQL),
    "extract_profiles": (WP.extract_profiles, WS.EXTRACT_PROFILES_SQL),
    "with_language": (WP.with_language, WS.WITH_LANGUAGE_SQL),
    "label_pages": (WP.label_pages, WS.LABEL_PAGES_SQL),
    "label_urls": (WP.label_urls, WS.LABEL_URLS_SQL),
    "label_detail": (WP.label_detail, WS.LABEL_DETAIL_SQL),
    "label_report": (WP.label_report, WS.LABEL_REPORT_SQL),
    "sorted_report": (WP.sorted_report, WS.SORTED_REPORT_SQL),
    "normalize_languages": (WP.normalize_languages, WS.NORMALIZE_LANGUAGES_SQL),
    "mentions_by_language": (WP.mentions_by_language, WS.MENTIONS_BY_LANGUAGE_SQL),
    "labelled_topic_pages": (WP.labelled_topic_pages, WS.LABELLED_TOPIC_PAGES_SQL),
    "duplicate_captures": (WP.duplicate_captures, WS.DUPLICATE_CAPTURES_SQL),
    "with_envelope_id": (WP.with_envelope_id, WS.WITH_ENVELOPE_ID_SQL),
    "first_rows": (MP.first_rows, MS.FIRST_ROWS_SQL),
    "retry_manifest": (MP.retry_manifest, MS.RETRY_MANIFEST_SQL),
    "read_archives": (MP.read_archives, MS.READ_ARCHIVES_SQL),
    "stage_wat_files": (MP.stage_wat_files, MS.STAGE_WAT_FILES_SQL),
    "write_report_tsv": (ST.write_report_tsv, WS.WRITE_REPORT_TSV_SQL),
    "read_wat_lines": (WP.read_wat_lines, WS.READ_WAT_LINES_SQL),
    "line_stats": (WP.line_stats, WS.LINE_STATS_SQL),
    "approx_top_hosts": (WP.approx_top_hosts, WS.APPROX_TOP_HOSTS_SQL),
    "analyze_labels": (ST.analyze_labels, WS.ANALYZE_LABELS_SQL),
    "ingest_mentions": (ST.ingest_mentions, Q.INGEST_MENTIONS_SQL),
    "ingest_all_ranges": (ST.ingest_all_ranges, Q.INGEST_ALL_RANGES_SQL),
    "ingest_metadata": (ST.ingest_metadata, Q.INGEST_METADATA_SQL),
    "build_final_table": (ST.build_final_table, Q.BUILD_FINAL_TABLE_SQL),
    "join_batches": (ST.join_batches, Q.JOIN_BATCHES_SQL),
    "append_table": (ST.append_table, Q.APPEND_TABLE_SQL),
    "read_tables": (ST.read_tables, Q.READ_TABLES_SQL),
    "replace_batch": (ST.replace_batch, Q.REPLACE_BATCH_SQL),
    "filter_pages": (ST.filter_pages, Q.FILTER_PAGES_SQL),
    "report_mentions": (ST.report_mentions, Q.REPORT_MENTIONS_SQL),
    "report_cloud_results": (ST.report_cloud_results, Q.REPORT_CLOUD_RESULTS_SQL),
    "scripted_crawl_study": (ST.scripted_crawl_study, Q.SCRIPTED_CRAWL_STUDY_SQL),
    "resume_ingest": (ST.resume_ingest, Q.RESUME_INGEST_SQL),
    "stream_topic_month_counts": (SP.topic_month_counts, Q.STREAM_TOPIC_MONTH_COUNTS_SQL),
    "stream_daily_mentions": (SP.daily_mentions, Q.STREAM_DAILY_MENTIONS_SQL),
    "stream_archive_arrivals": (SP.archive_arrivals, Q.STREAM_ARCHIVE_ARRIVALS_SQL),
    "stream_label_detail": (SP.label_detail, Q.STREAM_LABEL_DETAIL_SQL),
    "stream_page_join": (SP.page_join, S.JOIN_PAGES_SQL),
}


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    rel = duck.sql(sql)
    assert rel.columns == df.columns
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    assert got == want
