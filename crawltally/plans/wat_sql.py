"""Reference SQL (DuckDB dialect) for the WAT-side and label jobs of
``wat.py``, over the input tables registered as views."""

from __future__ import annotations

from crawltally.plans.pages_sql import PAGE_CTES, _URL_RX, country_sql, header_sql

_DETAIL = """
WITH f AS (
  SELECT part_file, line_no, string_split(line, chr(9)) AS p FROM label_count_lines
),
detail AS (
  SELECT part_file, line_no, p[1] AS label, p[2] AS country, p[3] AS language, TRY_CAST(p[4] AS BIGINT) AS pages
  FROM f WHERE len(p) >= 4 AND regexp_matches(p[4], '^[+-]?[0-9]+$') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
)
"""

READ_DETAIL_TSV_SQL = _DETAIL + "SELECT part_file, line_no, label, country, language, pages FROM detail"
LABEL_TOTALS_SQL = _DETAIL + "SELECT label, CAST(sum(pages) AS BIGINT) AS pages FROM detail GROUP BY label"
LANGUAGE_TOTALS_SQL = _DETAIL + "SELECT language, CAST(sum(pages) AS BIGINT) AS pages FROM detail GROUP BY language"

_JTRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

READ_DICTIONARY_SQL = f"""
WITH l AS (
  SELECT line_no,
         CASE WHEN line_no = (SELECT min(line_no) FROM keyword_lines) THEN regexp_replace(line, '^' || chr(65279), '') ELSE line END AS line
  FROM keyword_lines
),
f AS (SELECT line_no, {_JTRIM.format(x='line')} AS t, string_split(line, ',') AS p FROM l),
kept AS (
  SELECT line_no, lower({_JTRIM.format(x='p[1]')}) AS keyword, {_JTRIM.format(x='p[2]')} AS label FROM f
  WHERE t <> '' AND NOT starts_with(t, '#') AND len(p) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS priority, keyword, label
FROM kept WHERE keyword <> '' AND label <> ''
"""

_URIS = f"""
WITH wat AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx, {header_sql('WARC-Target-URI')} AS uri
  FROM wat_records
)
"""

WITH_HOST_PATH_SQL = _URIS + f"""
SELECT archive_path, record_idx, uri, regexp_extract(uri, '{_URL_RX}', 1) AS host,
       regexp_replace(regexp_extract(uri, '{_URL_RX}', 2), ';[^/]*$', '')
         || CASE WHEN regexp_extract(uri, '{_URL_RX}', 3) <> '' THEN '?' || regexp_extract(uri, '{_URL_RX}', 3) ELSE '' END AS path
FROM wat WHERE uri IS NOT NULL
"""

WITH_COUNTRY_SQL = _URIS + f"""
SELECT archive_path, record_idx, uri, {country_sql('uri')} AS country FROM wat WHERE uri IS NOT NULL
"""

KEEP_RESPONSES_SQL = PAGE_CTES + "SELECT archive_path, record_idx, warc_id, refers_to FROM responses"


def _json_text(path: str) -> str:
    return f"CASE WHEN json_type(payload, '{path}') = 'VARCHAR' THEN json_extract_string(payload, '{path}') END"


_HRM = '$.Envelope."Payload-Metadata"."HTTP-Response-Metadata"'
_LANGS = _HRM + '."HTML-Metadata".Languages'


def normalize_sql(v: str) -> str:
    """SQL for the normalised language code (see ``functions.languages``)."""
    t = f"split_part(split_part({_JTRIM.format(x=f'lower({v})')}, '-', 1), '_', 1)"
    return f"CASE WHEN {v} IS NULL OR {v} = '' THEN NULL WHEN length({t}) <= 10 THEN {t} END"


_LOWER = "lower(replace({x}, 'İ', 'i̇'))"

PROFILE_CTES = f"""
WITH wat AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx, header_text, payload FROM wat_records
),
profiles AS (
  SELECT archive_path, record_idx,
         coalesce({_json_text('$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"')}, '') AS uri,
         coalesce({_json_text(_HRM + '."HTML-Metadata".Head.Title')}, '') AS title,
         {_json_text(_HRM + '.Headers."Content-Language"')} AS content_language,
         CASE WHEN json_type(payload, '{_LANGS}') = 'ARRAY' THEN json_extract_string(payload, '{_LANGS}[0].code') END
           AS detected_language,
         {header_sql('WARC-Refers-To')} AS refers_to
  FROM wat
  WHERE starts_with(payload, '{{') AND json_valid(payload)
    AND lower(json_extract_string(payload, '$.Envelope."WARC-Header-Metadata"."WARC-Type"')) = 'response'
),
langs AS (
  SELECT *, CASE WHEN coalesce({normalize_sql('detected_language')}, '') <> '' THEN {normalize_sql('detected_language')}
                 WHEN coalesce({normalize_sql('content_language')}, '') <> '' THEN {normalize_sql('content_language')}
                 ELSE 'unknown' END AS language
  FROM profiles
)
"""

_DICT_BODY = READ_DICTIONARY_SQL.strip()[len("WITH "):]
_DICT_BODY = _DICT_BODY[: _DICT_BODY.rindex("SELECT CAST(row_number()")].rstrip()

LABELLED_CTES = PROFILE_CTES.rstrip() + f""",
{_DICT_BODY},
dict AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS priority, keyword, label
  FROM kept WHERE keyword <> '' AND label <> ''
),
labelled AS (
  SELECT l.*, (SELECT d.label FROM dict d
               WHERE contains({_LOWER.format(x='l.uri')}, d.keyword) OR contains({_LOWER.format(x='l.title')}, d.keyword)
               ORDER BY d.priority LIMIT 1) AS label,
         {country_sql('l.uri')} AS country
  FROM langs l
),
url_labelled AS (
  SELECT l.*, (SELECT d.label FROM dict d WHERE contains({_LOWER.format(x='l.uri')}, d.keyword)
               ORDER BY d.priority LIMIT 1) AS label
  FROM profiles l
),
detail AS (
  SELECT label, country, language, CAST(count(*) AS BIGINT) AS pages FROM labelled WHERE label IS NOT NULL
  GROUP BY label, country, language
)
"""

EXTRACT_PROFILES_SQL = PROFILE_CTES + """
SELECT archive_path, record_idx, uri, title, content_language, detected_language FROM profiles
"""

WITH_LANGUAGE_SQL = PROFILE_CTES + "SELECT archive_path, record_idx, language FROM langs"

LABEL_PAGES_SQL = LABELLED_CTES + """
SELECT archive_path, record_idx, uri, title, label FROM labelled WHERE label IS NOT NULL
"""

LABEL_URLS_SQL = LABELLED_CTES + """
SELECT archive_path, record_idx, uri, label FROM url_labelled WHERE label IS NOT NULL
"""

LABEL_DETAIL_SQL = LABELLED_CTES + "SELECT label, country, language, pages FROM detail"

LABEL_REPORT_SQL = LABELLED_CTES + """
SELECT 'detail' AS level, label, country, language, pages FROM detail
UNION ALL SELECT 'label', label, NULL, NULL, CAST(sum(pages) AS BIGINT) FROM detail GROUP BY label
UNION ALL SELECT 'language', NULL, NULL, language, CAST(sum(pages) AS BIGINT) FROM detail GROUP BY language
"""

SORTED_REPORT_SQL = LABELLED_CTES + """
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY key_value) AS INTEGER) AS pos, key_value, pages FROM (
  SELECT 'label' AS kind, label AS key_value, CAST(sum(pages) AS BIGINT) AS pages FROM detail GROUP BY label
  UNION ALL SELECT 'language', language, CAST(sum(pages) AS BIGINT) FROM detail GROUP BY language
)
"""

NORMALIZE_LANGUAGES_SQL = PAGE_CTES + f"""
SELECT raw_value, {normalize_sql('raw_value')} AS normalized FROM (
  SELECT DISTINCT {_json_text(_HRM + '.Headers."Content-Language"')} AS raw_value FROM responses
) WHERE raw_value IS NOT NULL
"""

# Page and label tables together (both define the same de-duplicated ``wat``).
_PROFILE_TAIL = PROFILE_CTES[PROFILE_CTES.index("profiles AS ("):]
_LABEL_TAIL = LABELLED_CTES[LABELLED_CTES.index("profiles AS ("):]
_TOPICS = "solar, wind, hydrogen, heat_pump"

MENTIONS_BY_LANGUAGE_SQL = PAGE_CTES.rstrip() + ",\n" + _PROFILE_TAIL + f"""
SELECT u.topic, l.language, CAST(count(*) FILTER (WHERE u.n >= 1) AS BIGINT) AS pages
FROM (SELECT refers_to, topic, n FROM mentioned UNPIVOT (n FOR topic IN ({_TOPICS}))) u
JOIN langs l ON l.refers_to = u.refers_to
GROUP BY u.topic, l.language
"""

LABELLED_TOPIC_PAGES_SQL = PAGE_CTES.rstrip() + ",\n" + _LABEL_TAIL + f"""
SELECT l.label, u.topic, CAST(count(*) FILTER (WHERE u.n >= 1) AS BIGINT) AS pages
FROM (SELECT refers_to, topic, n FROM mentioned UNPIVOT (n FOR topic IN ({_TOPICS}))) u
JOIN labelled l ON l.refers_to = u.refers_to
WHERE l.label IS NOT NULL
GROUP BY l.label, u.topic
"""

DUPLICATE_CAPTURES_SQL = f"""
WITH wat AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx, header_text, payload FROM wat_records
),
resp AS (
  SELECT {header_sql('WARC-Record-ID')} AS warc_id, {header_sql('WARC-Date')} AS warc_date,
         {_json_text('$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"')} AS uri
  FROM wat
  WHERE json_valid(payload) AND json_type(payload, '$.Envelope."Payload-Metadata"') = 'OBJECT'
    AND json_exists(payload, '{_HRM}')
)
SELECT uri, CAST(count(DISTINCT warc_id) AS BIGINT) AS captures, min(warc_date) AS first_date, max(warc_date) AS last_date
FROM resp WHERE uri IS NOT NULL
GROUP BY uri HAVING count(DISTINCT warc_id) >= 2
"""

WITH_ENVELOPE_ID_SQL = f"""
WITH wat AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx, header_text, payload FROM wat_records
)
SELECT archive_path, record_idx, {_json_text('$.Envelope."WARC-Header-Metadata"."WARC-Record-ID"')} AS envelope_id,
       {header_sql('WARC-Refers-To')} AS refers_to
FROM wat WHERE json_valid(payload)
"""

WRITE_REPORT_TSV_SQL = LABEL_DETAIL_SQL

ANALYZE_LABELS_SQL = LABEL_REPORT_SQL.replace("SELECT 'detail' AS level,", "SELECT 'detail' AS report,")

_LINES_CTES = """
WITH wat AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx, header_text, payload FROM wat_records
),
parts AS (
  SELECT archive_path, record_idx, 'header' AS part,
         string_split_regex(regexp_replace(header_text, '\\r?\\n$', ''), '\\r?\\n') AS arr FROM wat
  UNION ALL SELECT archive_path, record_idx, 'payload', string_split_regex(payload, '\\r?\\n') FROM wat
  UNION ALL SELECT archive_path, record_idx, 'blank', ['', '', ''] FROM wat
),
rendered AS (
  SELECT archive_path, record_idx, part, CAST(unnest(range(len(arr))) AS INTEGER) AS line_idx, unnest(arr) AS line
  FROM parts
)
"""

READ_WAT_LINES_SQL = _LINES_CTES + "SELECT archive_path, record_idx, part, line_idx, line FROM rendered"

_P_LINE_URI = '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"'
_P_LINE_TITLE = _HRM + '."HTML-Metadata".Head.Title'

LINE_STATS_SQL = _LINES_CTES.rstrip() + ",\n" + _DICT_BODY + f""",
dict AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS priority, keyword, label
  FROM kept WHERE keyword <> '' AND label <> ''
),
parsed AS (
  SELECT line,
         CASE WHEN line = '' THEN 'blank'
              WHEN NOT starts_with(line, '{{') THEN 'non_json'
              WHEN NOT json_valid(line) OR coalesce(json_type(line, '$.Envelope."WARC-Header-Metadata"'), '') <> 'OBJECT'
                THEN 'malformed'
              WHEN coalesce(lower(json_extract_string(line, '$.Envelope."WARC-Header-Metadata"."WARC-Type"')), '') <> 'response'
                THEN 'non_response'
              ELSE 'candidate' END AS o
  FROM rendered
),
cand AS (SELECT line FROM parsed WHERE o = 'candidate'),
cand_fields AS (
  SELECT {_LOWER.format(x="coalesce(CASE WHEN json_type(line, '" + _P_LINE_URI + "') = 'VARCHAR' THEN json_extract_string(line, '" + _P_LINE_URI + "') END, '')")} AS u,
         {_LOWER.format(x="coalesce(CASE WHEN json_type(line, '" + _P_LINE_TITLE + "') = 'VARCHAR' THEN json_extract_string(line, '" + _P_LINE_TITLE + "') END, '')")} AS t
  FROM cand
),
scored AS (
  SELECT o FROM parsed WHERE o <> 'candidate'
  UNION ALL
  SELECT CASE WHEN EXISTS (SELECT 1 FROM dict d WHERE contains(c.u, d.keyword) OR contains(c.t, d.keyword))
              THEN 'matched' ELSE 'skipped' END
  FROM cand_fields c
)
SELECT o.outcome, CAST(count(s.o) AS BIGINT) AS lines
FROM (VALUES ('blank'), ('non_json'), ('malformed'), ('non_response'), ('skipped'), ('matched')) o(outcome)
LEFT JOIN scored s ON s.o = o.outcome
GROUP BY o.outcome
UNION ALL SELECT 'read', CAST(count(*) AS BIGINT) FROM scored
"""

APPROX_TOP_HOSTS_SQL = PAGE_CTES + """
SELECT host, CAST(count(*) AS BIGINT) AS pages FROM metadata_hp WHERE host IS NOT NULL
GROUP BY host HAVING count(*) > 0.0075 * (SELECT count(*) FROM metadata_hp)
"""

_P_RECORDS = '$.Envelope."Payload-Metadata"."WARC-Metadata-Metadata"."Metadata-Records"'

WITH_CLD2_LANGUAGES_SQL = f"""
WITH wat AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx, payload FROM wat_records
),
valid AS (SELECT * FROM wat WHERE json_valid(payload)),
entry AS (
  SELECT archive_path, record_idx,
         CASE WHEN json_type(payload, '{_P_RECORDS}') = 'ARRAY' THEN
           list_filter(CAST(json_extract(payload, '{_P_RECORDS}') AS JSON[]),
                       lambda r: json_extract_string(r, '$.Name') = 'languages-cld2')[1] END AS e
  FROM valid
),
value AS (SELECT archive_path, record_idx, json_extract_string(e, '$.Value') AS v FROM entry)
SELECT archive_path, record_idx,
       CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.languages') = 'ARRAY' THEN
         list_transform(CAST(json_extract(v, '$.languages') AS JSON[]), lambda x: json_extract_string(x, '$.name')) END
         AS languages
FROM value
"""
