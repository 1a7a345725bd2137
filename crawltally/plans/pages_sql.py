"""Reference SQL (DuckDB dialect) for the page jobs of ``pages.py``.

Each constant states, as plain SQL over the input tables registered as views
under their own names, what the job of the same name returns. The tests run
them in DuckDB and compare. Differences of DuckDB that the SQL spells out:
``lower('İ')`` gives ``i`` there (``i̇`` in Spark and Python), and invalid
UTF-8 is dropped with a byte-level regular expression over ``hex()``.
"""

from __future__ import annotations

from crawltally.functions.text import _WELL_FORMED_HEX

# The four topics of the study's topic list, for wide outputs.
TOPIC_COLUMNS = ("solar", "wind", "hydrogen", "heat_pump")


def header_sql(name: str, src: str = "header_text") -> str:
    """SQL for a WARC header value (name any case, trimmed; null if absent)."""
    return (
        f"CASE WHEN regexp_matches({src}, '(?im)^{name}[ \\t]*:') THEN "
        f"regexp_extract({src}, '(?im)^{name}[ \\t]*:[ \\t]*([^\\r\\n]*?)[ \\t]*\\r?$', 1) END"
    )


def _dropped_text(payload: str) -> str:
    return f"decode(unhex(regexp_replace(hex({payload}), '({_WELL_FORMED_HEX})|[0-9A-F]{{2}}', '\\1', 'g')))"


def _lowered(expr: str) -> str:
    return f"lower(replace({expr}, 'İ', 'i̇'))"


_URL_RX = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"

_P_PM = "'$.Envelope.\"Payload-Metadata\"'"
_P_HRM = "'$.Envelope.\"Payload-Metadata\".\"HTTP-Response-Metadata\"'"
_P_TITLE = "'$.Envelope.\"Payload-Metadata\".\"HTTP-Response-Metadata\".\"HTML-Metadata\".Head.Title'"
_P_URI = "'$.Envelope.\"WARC-Header-Metadata\".\"WARC-Target-URI\"'"


def _wide(col: str = "n") -> str:
    return ", ".join(f"CAST(max({col}) FILTER (WHERE topic = '{t}') AS INTEGER) AS {t}" for t in TOPIC_COLUMNS)


#: Common table expressions: parsed records, mention rows, metadata rows and
#: the final page table (``final``) with its long form (``flong``).
PAGE_CTES = f"""
WITH terms AS (
  SELECT DISTINCT topic_ord, topic, alias_ord, {_lowered('alias')} AS alias FROM topic_terms
),
wet AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx, header_text, payload FROM wet_records
),
wet_parsed AS (
  SELECT archive_path, record_idx, payload,
         {header_sql('WARC-Type')} AS warc_type,
         {header_sql('WARC-Record-ID')} AS warc_id,
         {header_sql('WARC-Refers-To')} AS refers_to,
         {header_sql('WARC-Date')} AS warc_date,
         TRY_CAST({header_sql('Content-Length')} AS BIGINT) AS content_length
  FROM wet
),
conv AS (
  SELECT *, {_lowered(_dropped_text('payload'))} AS t,
         CASE WHEN regexp_matches(warc_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(substr(warc_date, 1, 10) AS DATE) END AS d
  FROM wet_parsed
  WHERE lower(warc_type) = 'conversion' AND octet_length(payload) = content_length
),
counts AS (
  SELECT c.archive_path, c.record_idx, tt.topic,
         sum((length(c.t) - length(replace(c.t, tt.alias, ''))) // length(tt.alias)) AS n
  FROM conv c CROSS JOIN terms tt
  GROUP BY c.archive_path, c.record_idx, tt.topic
),
mentions AS (
  SELECT c.warc_id, c.refers_to, CAST(year(c.d) AS INTEGER) AS year, CAST(month(c.d) AS INTEGER) AS month,
         CAST(day(c.d) AS INTEGER) AS day, w.*
  FROM conv c JOIN (
    SELECT archive_path, record_idx, {_wide()} FROM counts GROUP BY archive_path, record_idx
  ) w USING (archive_path, record_idx)
),
mentioned AS (
  SELECT * FROM mentions WHERE {' OR '.join(f'{t} > 0' for t in TOPIC_COLUMNS)}
),
wat AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx, header_text, payload FROM wat_records
),
responses AS (
  SELECT archive_path, record_idx, {header_sql('WARC-Record-ID')} AS warc_id,
         {header_sql('WARC-Refers-To')} AS refers_to, payload,
         coalesce(octet_length(encode(payload)) = TRY_CAST({header_sql('Content-Length')} AS BIGINT), false) AS complete
  FROM wat
  WHERE json_valid(payload) AND json_type(payload, {_P_PM}) = 'OBJECT' AND json_exists(payload, {_P_HRM})
),
metadata AS (
  SELECT archive_path, complete, warc_id, refers_to,
         CASE WHEN json_type(payload, {_P_TITLE}) = 'VARCHAR' THEN json_extract_string(payload, {_P_TITLE}) END AS title,
         CASE WHEN json_type(payload, {_P_URI}) = 'VARCHAR' THEN json_extract_string(payload, {_P_URI}) END AS uri
  FROM responses
),
metadata_hp AS (
  SELECT archive_path, complete, warc_id, refers_to, title, uri,
         regexp_extract(uri, '{_URL_RX}', 1) AS host,
         regexp_replace(regexp_extract(uri, '{_URL_RX}', 2), ';[^/]*$', '')
           || CASE WHEN regexp_extract(uri, '{_URL_RX}', 3) <> '' THEN '?' || regexp_extract(uri, '{_URL_RX}', 3) ELSE '' END AS path
  FROM metadata
),
final AS (
  SELECT m.refers_to, m.year, m.month, m.day, {', '.join('m.' + t for t in TOPIC_COLUMNS)},
         w.title, w.uri, w.host, w.path
  FROM mentioned m JOIN metadata_hp w ON m.refers_to = w.refers_to
),
final_id AS (SELECT row_number() OVER () AS rid, * FROM final),
flong AS (
  SELECT rid, refers_to, year, month, host, uri, topic, n
  FROM final_id UNPIVOT (n FOR topic IN ({', '.join(TOPIC_COLUMNS)}))
),
topic_list AS (SELECT DISTINCT topic FROM terms)
"""

EXTRACT_MENTIONS_SQL = PAGE_CTES + f"""
SELECT warc_id, refers_to, year, month, day, {', '.join(TOPIC_COLUMNS)} FROM mentions
"""

KEEP_MENTIONED_SQL = PAGE_CTES + f"""
SELECT warc_id, refers_to, year, month, day, {', '.join(TOPIC_COLUMNS)} FROM mentioned
"""

EXTRACT_METADATA_SQL = PAGE_CTES + """
SELECT warc_id, refers_to, title, uri, host, path FROM metadata_hp
"""

JOIN_PAGES_SQL = PAGE_CTES + """
SELECT * FROM final
"""

TARGET_TOTALS_SQL = PAGE_CTES + """
SELECT t.topic, CAST(count(f.topic) AS BIGINT) AS pages
FROM topic_list t LEFT JOIN flong f ON f.topic = t.topic AND f.n >= 4
GROUP BY t.topic
"""

TARGET_SHARES_SQL = PAGE_CTES + """
SELECT t.topic, CAST(count(f.topic) AS BIGINT) AS pages,
       100.0 * count(f.topic) / greatest((SELECT count(*) FROM final), 1) AS share
FROM topic_list t LEFT JOIN flong f ON f.topic = t.topic AND f.n >= 1
GROUP BY t.topic
"""

PAGES_BY_MONTH_SQL = PAGE_CTES + """
SELECT t.topic, CAST(m.month AS INTEGER) AS month, CAST(count(f.topic) AS BIGINT) AS pages
FROM topic_list t CROSS JOIN range(1, 13) m(month)
LEFT JOIN flong f ON f.topic = t.topic AND f.month = m.month AND f.n >= 1
GROUP BY t.topic, m.month
"""

PAGES_BY_ACTIVE_MONTH_SQL = PAGE_CTES + """
SELECT t.topic, CAST(m.month AS INTEGER) AS month, CAST(count(f.topic) AS BIGINT) AS pages
FROM topic_list t CROSS JOIN (SELECT DISTINCT month FROM final WHERE month BETWEEN 1 AND 12) m
LEFT JOIN flong f ON f.topic = t.topic AND f.month = m.month AND f.n >= 1
GROUP BY t.topic, m.month
"""

PAGES_BY_YEAR_MONTH_SQL = PAGE_CTES + """
SELECT t.topic, CAST(ym.year AS INTEGER) AS year, CAST(ym.month AS INTEGER) AS month, CAST(count(f.topic) AS BIGINT) AS pages
FROM topic_list t CROSS JOIN (SELECT DISTINCT year, month FROM final WHERE year IS NOT NULL AND month IS NOT NULL) ym
LEFT JOIN flong f ON f.topic = t.topic AND f.year = ym.year AND f.month = ym.month AND f.n >= 1
GROUP BY t.topic, ym.year, ym.month
"""

_SUFFIXES = "(VALUES ('.ru'), ('.com'), ('.fr'), ('.uk'), ('.de'), ('.jp'), ('.cn'), ('.us'), ('.br'), ('.in')) s(suffix)"

PAGES_BY_SUFFIX_SQL = PAGE_CTES + f"""
SELECT t.topic, s.suffix, CAST(count(f.topic) AS BIGINT) AS pages
FROM topic_list t CROSS JOIN {_SUFFIXES}
LEFT JOIN flong f ON f.topic = t.topic AND ends_with(f.host, s.suffix) AND f.n >= 1
GROUP BY t.topic, s.suffix
"""

PAGES_BY_ACTIVE_SUFFIX_SQL = PAGE_CTES + f"""
SELECT t.topic, s.suffix, CAST(count(f.topic) AS BIGINT) AS pages
FROM topic_list t CROSS JOIN (SELECT * FROM {_SUFFIXES} WHERE EXISTS (SELECT 1 FROM final WHERE ends_with(final.host, s.suffix))) s
LEFT JOIN flong f ON f.topic = t.topic AND ends_with(f.host, s.suffix) AND f.n >= 1
GROUP BY t.topic, s.suffix
"""

TOP_HOSTS_SQL = PAGE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY pages DESC, host) AS INTEGER) AS rank, host, pages FROM (
  SELECT host, CAST(count(*) AS BIGINT) AS pages FROM final WHERE hydrogen >= 1 AND host IS NOT NULL GROUP BY host
) ORDER BY pages DESC, host LIMIT 10
"""

TOP_HOSTS_ALL_TOPICS_SQL = PAGE_CTES + """
SELECT topic, rank, host, pages FROM (
  SELECT topic, host, pages, CAST(row_number() OVER (PARTITION BY topic ORDER BY pages DESC, host) AS INTEGER) AS rank
  FROM (SELECT topic, host, CAST(count(*) AS BIGINT) AS pages FROM flong WHERE n >= 1 AND host IS NOT NULL GROUP BY topic, host)
) WHERE rank <= 5
"""

TOPIC_COOCCURRENCE_SQL = PAGE_CTES + """
SELECT a.topic AS topic_a, b.topic AS topic_b,
       CAST(count(x.rid) AS BIGINT) AS pages
FROM topic_list a JOIN topic_list b ON a.topic < b.topic
LEFT JOIN (
  SELECT p.topic AS ta, q.topic AS tb, p.rid FROM flong p JOIN flong q ON p.rid = q.rid
  WHERE p.n >= 1 AND q.n >= 1
) x ON x.ta = a.topic AND x.tb = b.topic
GROUP BY a.topic, b.topic
"""

SCAN_STATS_SQL = PAGE_CTES + """
SELECT CAST((SELECT count(*) FROM mentions) AS BIGINT) AS scanned,
       CAST((SELECT count(*) FROM mentioned) AS BIGINT) AS matched,
       CAST((SELECT count(*) FROM mentions) - (SELECT count(*) FROM mentioned) AS BIGINT) AS unmatched,
       100.0 * (SELECT count(*) FROM mentioned) / greatest((SELECT count(*) FROM mentions), 1) AS match_pct,
       CAST((SELECT count(*) FROM metadata) AS BIGINT) AS metadata_rows,
       CAST((SELECT count(*) FROM final) AS BIGINT) AS joined_rows
"""

COUNT_TARGETS_SQL = PAGE_CTES.replace(
    "WHERE lower(warc_type) = 'conversion' AND octet_length(payload) = content_length", ""
) + f"""
SELECT archive_path, record_idx, {', '.join(TOPIC_COLUMNS)} FROM (
  SELECT archive_path, record_idx, {_wide()} FROM counts GROUP BY archive_path, record_idx
)
"""


def country_sql(uri: str) -> str:
    """SQL for the approximate country of a URI (see ``functions.urls.country_of``)."""
    s1 = f"CASE WHEN strpos({uri}, '://') > 0 THEN substr({uri}, strpos({uri}, '://') + 3) ELSE {uri} END"
    s3 = f"split_part(split_part({s1}, '/', 1), '?', 1)"
    s5 = f"regexp_replace(regexp_replace({s3}, ':[^:]*$', ''), '\\.+$', '')"
    last = f"lower(string_split({s5}, '.')[-1])"
    return (
        f"CASE WHEN {uri} IS NULL THEN NULL WHEN strpos({s5}, '.') = 0 THEN 'unknown' "
        f"WHEN {last} IN ('com', 'net', 'org', 'info', 'io', 'gov', 'edu') THEN 'com' ELSE {last} END"
    )


MENTIONS_BY_COUNTRY_SQL = PAGE_CTES + f"""
SELECT topic, country, CAST(count(*) FILTER (WHERE n >= 1) AS BIGINT) AS pages
FROM (SELECT topic, n, {country_sql('uri')} AS country FROM flong)
GROUP BY topic, country
"""

WITH_CAPTURE_DATE_SQL = PAGE_CTES + """
SELECT archive_path, record_idx, warc_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM (
  SELECT archive_path, record_idx, warc_date,
         CASE WHEN regexp_matches(warc_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(warc_date, 1, 10) AS DATE) END AS d
  FROM wet_parsed
)
"""

LATE_CAPTURES_SQL = PAGE_CTES + """
SELECT crawl_id, CAST(count(*) FILTER (WHERE d < start) AS BIGINT) AS late, CAST(count(*) AS BIGINT) AS total,
       CAST(max(start - d) FILTER (WHERE d < start) AS INTEGER) AS max_days_early
FROM (
  SELECT regexp_extract(c.archive_path, 'crawl-data/([^/]+)', 1) AS crawl_id, c.d,
         TRY_CAST(substr(k.from_text, 1, 10) AS DATE) AS start
  FROM conv c JOIN crawl_catalog k ON k.crawl_id = regexp_extract(c.archive_path, 'crawl-data/([^/]+)', 1)
  WHERE c.d IS NOT NULL
)
GROUP BY crawl_id
HAVING count(*) FILTER (WHERE d < start) > 0
"""

APPROX_DISTINCT_HOSTS_SQL = PAGE_CTES + """
SELECT t.topic, CAST(count(DISTINCT f.host) AS BIGINT) AS hosts
FROM topic_list t LEFT JOIN flong f ON f.topic = t.topic AND f.n >= 1
GROUP BY t.topic
"""


# Maximal invalid subparts of UTF-8 (Unicode's "best practice" for U+FFFD
# substitution), over hex digits: a lead byte with the continuation bytes it
# can still take, or any other single byte.
_INVALID_SUBPART_HEX = (
    "E0(?:[AB][0-9A-F])?"
    "|E[1-9A-CEF](?:[89AB][0-9A-F])?"
    "|ED(?:[89][0-9A-F])?"
    "|F0(?:[9AB][0-9A-F](?:[89AB][0-9A-F])?)?"
    "|F[1-3](?:[89AB][0-9A-F](?:[89AB][0-9A-F])?)?"
    "|F4(?:8[0-9A-F](?:[89AB][0-9A-F])?)?"
    "|[0-9A-F]{2}"
)


def replaced_text_sql(payload: str) -> str:
    """SQL for the payload as UTF-8 with each maximal invalid subpart
    replaced by U+FFFD (see ``functions.text.utf8_replaced``)."""
    tokens = f"regexp_extract_all(hex({payload}), '{_WELL_FORMED_HEX}|{_INVALID_SUBPART_HEX}', 0)"
    fixed = (f"array_to_string(list_transform({tokens}, lambda t: CASE WHEN regexp_full_match(t, '{_WELL_FORMED_HEX}') "
             f"THEN t ELSE 'EFBFBD' END), '')")
    return f"coalesce(TRY(decode({payload})), decode(unhex({fixed})))"


DECODE_PAYLOADS_SQL = PAGE_CTES + f"""
SELECT archive_path, record_idx, text_dropped, text_replaced, text_dropped <> text_replaced AS bad FROM (
  SELECT archive_path, record_idx, coalesce(TRY(decode(payload)), {_dropped_text('payload')}) AS text_dropped,
         {replaced_text_sql('payload')} AS text_replaced
  FROM wet
)
"""

RECORDS_AT_SQL = f"""
WITH recs AS (
  SELECT DISTINCT ON (archive_path, record_idx) archive_path, record_idx, header_text, payload, kind FROM (
    SELECT archive_path, record_idx, header_text, payload, 'wet' AS kind FROM wet_records
    UNION ALL SELECT archive_path, record_idx, header_text, encode(payload), 'wat' FROM wat_records)
  WHERE record_idx IN (0, 1, 5)
)
SELECT archive_path, record_idx, {header_sql('WARC-Type')} AS warc_type,
       coalesce(lower({header_sql('WARC-Type')}) = CASE kind WHEN 'wet' THEN 'conversion' ELSE 'metadata' END, false) AS type_ok,
       {replaced_text_sql('payload')} AS payload_text
FROM recs
"""
