"""Reference SQL (DuckDB dialect) for the catalogue and manifest jobs of
``manifests.py``, over the input tables registered as views."""

from __future__ import annotations

from crawltally.plans.pages_sql import header_sql

_TRIM = "regexp_replace(path, '^\\s+|\\s+$', '', 'g')"

MANIFEST_CTES = f"""
WITH lines AS (
  SELECT DISTINCT ON (crawl_id, kind, line_no) crawl_id, kind, line_no, {_TRIM} AS archive_path
  FROM manifest_lines
),
kept AS (
  SELECT crawl_id, kind, line_no, archive_path,
         row_number() OVER (PARTITION BY crawl_id, kind ORDER BY line_no) - 1 AS line_idx
  FROM lines WHERE archive_path <> ''
),
wet AS (
  SELECT k.crawl_id, k.line_idx, k.archive_path,
         row_number() OVER (ORDER BY c.list_pos IS NULL, c.list_pos, k.crawl_id, k.line_no) - 1 AS file_idx
  FROM kept k LEFT JOIN crawl_catalog c USING (crawl_id)
  WHERE k.kind = 'wet'
),
catalog AS (
  SELECT crawl_id, CAST(list_pos AS INTEGER) AS crawl_ord,
         CASE WHEN regexp_matches(from_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
              THEN TRY_CAST(from_text AS TIMESTAMP) END AS started_at
  FROM crawl_catalog
)
"""

READ_CATALOG_SQL = MANIFEST_CTES + "SELECT crawl_id, crawl_ord, started_at FROM catalog"

SELECT_CRAWLS_SQL = MANIFEST_CTES + """
SELECT crawl_id, crawl_ord, started_at FROM catalog
WHERE started_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
"""

READ_MANIFEST_SQL = MANIFEST_CTES + "SELECT crawl_id, kind, CAST(line_idx AS BIGINT) AS line_idx, archive_path FROM kept"

CONCAT_MANIFESTS_SQL = MANIFEST_CTES + """
SELECT CAST(file_idx AS BIGINT) AS file_idx, crawl_id, CAST(line_idx AS BIGINT) AS line_idx, archive_path FROM wet
"""

SAMPLE_MANIFEST_SQL = MANIFEST_CTES + """
SELECT CAST(file_idx AS BIGINT) AS file_idx, crawl_id, archive_path FROM wet
WHERE file_idx >= 3 AND file_idx < 200 AND (file_idx - 3) % 4 = 0
"""

ASSIGN_BATCHES_SQL = MANIFEST_CTES + """
SELECT CAST(file_idx AS BIGINT) AS file_idx,
       CAST(5 * (file_idx // 5) AS VARCHAR) || '_' || CAST(5 * (file_idx // 5) + 5 AS VARCHAR) AS batch_id,
       archive_path
FROM wet WHERE (file_idx - 5 * (file_idx // 5)) % 3 = 0
"""

PAIR_MANIFEST_SQL = MANIFEST_CTES + """
SELECT w.wet_path, 'https://data.webx.example/' || w.wat AS wat_path,
       EXISTS (SELECT 1 FROM kept k WHERE k.kind = 'wat' AND k.archive_path = w.wat) AS listed
FROM (
  SELECT DISTINCT archive_path AS wet_path,
         replace(replace(archive_path, '/wet/', '/wat/'), '.warc.wet.gz', '.warc.wat.gz') AS wat
  FROM kept WHERE kind = 'wet'
) w
"""

PENDING_BATCHES_SQL = MANIFEST_CTES + """
SELECT batch_id, CAST(count(*) AS BIGINT) AS files FROM (
  SELECT CAST(5 * (file_idx // 5) AS VARCHAR) || '_' || CAST(5 * (file_idx // 5) + 5 AS VARCHAR) AS batch_id
  FROM wet WHERE file_idx >= 0 AND file_idx < 60
)
WHERE batch_id NOT IN (
  SELECT trim(line) FROM run_ledger WHERE ledger = 'finished' AND regexp_matches(trim(line), '^[0-9]+_[0-9]+$')
)
GROUP BY batch_id
"""

_STATUS_CTES = MANIFEST_CTES + f""",
listed AS (SELECT DISTINCT ON (archive_path) archive_path, kind, crawl_id FROM kept WHERE kind IN ('wet', 'wat')),
recs AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx,
         octet_length(payload) = TRY_CAST({header_sql('Content-Length')} AS BIGINT) AS complete
  FROM (SELECT archive_path, record_idx, header_text, payload FROM wet_records
        UNION ALL SELECT archive_path, record_idx, header_text, encode(payload) FROM wat_records)
),
per_file AS (
  SELECT archive_path, count(*) FILTER (WHERE complete) AS n_ok, bool_or(NOT coalesce(complete, false)) AS bad
  FROM recs GROUP BY archive_path
),
status AS (
  SELECT l.archive_path, l.kind, l.crawl_id,
         CASE WHEN p.archive_path IS NULL THEN 'failed' WHEN p.bad THEN 'partial' ELSE 'ok' END AS status,
         CAST(coalesce(p.n_ok, 0) AS BIGINT) AS records
  FROM listed l LEFT JOIN per_file p USING (archive_path)
)
"""

FAILED_FILES_SQL = _STATUS_CTES + "SELECT archive_path, kind, status, records FROM status WHERE status <> 'ok'"

CRAWL_COVERAGE_SQL = _STATUS_CTES + """
SELECT crawl_id, kind, CAST(count(*) AS BIGINT) AS listed,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'partial') AS BIGINT) AS partial,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(sum(records) AS BIGINT) AS records
FROM status GROUP BY crawl_id, kind
"""

DISCOVER_ARCHIVES_SQL = MANIFEST_CTES + """
SELECT CAST(row_number() OVER (ORDER BY c.list_pos, k.line_no) - 1 AS BIGINT) AS position, k.crawl_id,
       k.archive_path AS wet_path,
       replace(replace(k.archive_path, '/wet/', '/wat/'), '.warc.wet.gz', '.warc.wat.gz') AS wat_path
FROM kept k JOIN catalog s ON s.crawl_id = k.crawl_id JOIN crawl_catalog c ON c.crawl_id = k.crawl_id
WHERE k.kind = 'wet' AND s.started_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
"""

FIRST_ROWS_SQL = MANIFEST_CTES + """
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS rank, archive_path AS path FROM (
  SELECT line_no, archive_path FROM lines
  WHERE kind = 'wat' AND crawl_id = (
    SELECT crawl_id FROM lines WHERE kind = 'wat' GROUP BY crawl_id ORDER BY count(*) DESC, crawl_id LIMIT 1)
  ORDER BY line_no LIMIT 10
)
"""

RETRY_MANIFEST_SQL = _STATUS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY w.file_idx) - 1 AS BIGINT) AS retry_idx, CAST(w.file_idx AS BIGINT) AS file_idx,
       s.archive_path, s.status
FROM status s JOIN (SELECT archive_path, min(file_idx) AS file_idx FROM wet GROUP BY archive_path) w USING (archive_path)
WHERE s.kind = 'wet' AND s.status <> 'ok'
"""

READ_ARCHIVES_SQL = MANIFEST_CTES + f""",
listed AS (SELECT DISTINCT archive_path FROM kept WHERE kind IN ('wet', 'wat')),
recs AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx, header_text, payload
  FROM (SELECT archive_path, record_idx, header_text, payload FROM wet_records
        UNION ALL SELECT archive_path, record_idx, header_text, encode(payload) FROM wat_records)
  WHERE archive_path IN (SELECT archive_path FROM listed)
)
SELECT archive_path, record_idx,
       {header_sql('WARC-Type')} AS warc_type, {header_sql('WARC-Record-ID')} AS warc_id,
       {header_sql('WARC-Refers-To')} AS refers_to, {header_sql('WARC-Date')} AS warc_date,
       {header_sql('WARC-Target-URI')} AS target_uri,
       TRY_CAST({header_sql('Content-Length')} AS BIGINT) AS content_length,
       coalesce(octet_length(payload) = TRY_CAST({header_sql('Content-Length')} AS BIGINT), false) AS complete,
       payload
FROM recs
"""

STAGE_WAT_FILES_SQL = MANIFEST_CTES + """,
busiest AS (SELECT crawl_id FROM lines WHERE kind = 'wat' GROUP BY crawl_id ORDER BY count(*) DESC, crawl_id LIMIT 1),
cand AS (
  SELECT archive_path AS path, '/data/wat/' || string_split(archive_path, '/')[-1] AS target
  FROM kept WHERE kind = 'wat' AND crawl_id = (SELECT crawl_id FROM busiest)
  ORDER BY line_no LIMIT 10
)
SELECT c.path, c.target,
       CASE WHEN EXISTS (SELECT 1 FROM staged_listing s WHERE s.path = c.target AND s.size_bytes > 0) THEN 'present'
            WHEN EXISTS (SELECT 1 FROM wat_records w WHERE w.archive_path = c.path) THEN 'copied'
            ELSE 'failed' END AS status
FROM cand c
"""
