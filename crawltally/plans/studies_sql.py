"""Reference SQL (DuckDB dialect) for the ingest-flow jobs of ``studies.py``
and the streaming jobs of ``streams.py``, over the input tables registered
as views. A sample keeps WET positions ``first <= p < last`` with
``(p - first) % step = 0``; a path listed twice keeps its first position;
its range is ``<a>_<a+width>`` with ``a = width * (p // width)``.
"""

from __future__ import annotations

from crawltally.plans.manifests_sql import MANIFEST_CTES
from crawltally.plans.pages_sql import PAGE_CTES, TOPIC_COLUMNS
from crawltally.plans.wat_sql import LABEL_DETAIL_SQL

_TOPICS = ", ".join(TOPIC_COLUMNS)
# The manifest positions, renamed so as not to clash with the page tables' ``wet``.
_MANIFEST_TAIL = MANIFEST_CTES[MANIFEST_CTES.index("lines AS ("):].rstrip().replace("\nwet AS (", "\nwet_pos AS (")
_BASE = PAGE_CTES.rstrip() + ",\n" + _MANIFEST_TAIL


def _ingest(keep: str, width: int) -> str:
    """CTEs ``batched`` (sampled WET paths with their range), ``im`` (mention
    rows), ``iw`` (metadata rows of the paired WAT files) and ``ifinal``."""
    rng = f"CAST({width} * (file_idx // {width}) AS VARCHAR) || '_' || CAST({width} * (file_idx // {width}) + {width} AS VARCHAR)"
    topics = ", ".join(f"m.{t}" for t in TOPIC_COLUMNS)
    return _BASE + f""",
sampled AS (SELECT archive_path, min(file_idx) AS file_idx FROM wet_pos WHERE {keep} GROUP BY archive_path),
batched AS (SELECT archive_path, file_idx, {rng} AS batch_id FROM sampled),
im AS (
  SELECT b.batch_id, m.warc_id, m.refers_to, m.year, m.month, m.day, {topics}
  FROM mentioned m JOIN batched b USING (archive_path)
),
iw AS (
  SELECT b.batch_id, w.warc_id, w.refers_to, w.title, w.uri, w.host, w.path
  FROM metadata_hp w JOIN batched b
    ON w.archive_path = replace(replace(b.archive_path, '/wet/', '/wat/'), '.warc.wet.gz', '.warc.wat.gz')
  WHERE w.complete
),
ifinal AS (
  SELECT im.batch_id, im.refers_to, im.year, im.month, im.day, {", ".join("im." + t for t in TOPIC_COLUMNS)},
         iw.title, iw.uri, iw.host, iw.path
  FROM im JOIN iw ON im.batch_id = iw.batch_id AND im.refers_to = iw.refers_to
),
ilong AS (
  SELECT row_number() OVER () AS rid, * FROM ifinal
),
iflong AS (
  SELECT rid, month, host, topic, n FROM ilong UNPIVOT (n FOR topic IN ({_TOPICS}))
)
"""


_ALL = "true"
_MENTION_COLS = f"batch_id, warc_id, refers_to, year, month, day, {_TOPICS}"
_FINAL_COLS = f"batch_id, refers_to, year, month, day, {_TOPICS}, title, uri, host, path"

INGEST_MENTIONS_SQL = _ingest(_ALL, 10) + f"SELECT {_MENTION_COLS} FROM im"
INGEST_ALL_RANGES_SQL = INGEST_MENTIONS_SQL
INGEST_METADATA_SQL = _ingest(_ALL, 10) + "SELECT batch_id, warc_id, refers_to, title, uri, host, path FROM iw"
BUILD_FINAL_TABLE_SQL = _ingest(_ALL, 10) + f"SELECT {_FINAL_COLS} FROM ifinal"
JOIN_BATCHES_SQL = _ingest(_ALL, 7) + f"SELECT {_FINAL_COLS} FROM ifinal"
APPEND_TABLE_SQL = _ingest("file_idx < 30", 10) + f"SELECT {_MENTION_COLS} FROM im"
READ_TABLES_SQL = _ingest("file_idx < 16", 4) + f"SELECT {_FINAL_COLS} FROM ifinal"
REPLACE_BATCH_SQL = _ingest(
    "file_idx < 30 AND (file_idx < 10 OR file_idx >= 20 OR (file_idx - 10) % 2 = 0)", 10
) + f"SELECT {_FINAL_COLS} FROM ifinal"
FILTER_PAGES_SQL = _ingest(_ALL, 100) + f"""
SELECT {_FINAL_COLS} FROM ifinal WHERE solar >= 2 AND month = 6 AND ends_with(host, '.com')
"""

_SUFFIX_LIST = "(VALUES ('.ru'), ('.com'), ('.fr'), ('.uk'), ('.de'), ('.jp'), ('.cn'), ('.us'), ('.br'), ('.in')) s(suffix)"
_TOPIC_LIST = f"(SELECT unnest([{', '.join(repr(t) for t in TOPIC_COLUMNS)}]) AS topic)"

REPORT_MENTIONS_SQL = _ingest(_ALL, 100) + f"""
SELECT 'total' AS report, t.topic, CAST(NULL AS VARCHAR) AS dim,
       CAST(count(f.rid) FILTER (WHERE f.n >= 1) AS BIGINT) AS pages, CAST(NULL AS INTEGER) AS rank
FROM {_TOPIC_LIST} t LEFT JOIN iflong f ON f.topic = t.topic GROUP BY t.topic
UNION ALL
SELECT 'month', t.topic, CAST(m.month AS VARCHAR), CAST(count(f.rid) AS BIGINT), CAST(NULL AS INTEGER)
FROM {_TOPIC_LIST} t CROSS JOIN range(1, 13) m(month)
LEFT JOIN iflong f ON f.topic = t.topic AND f.month = m.month AND f.n >= 1
GROUP BY t.topic, m.month
UNION ALL
SELECT 'suffix', t.topic, s.suffix, CAST(count(f.rid) AS BIGINT), CAST(NULL AS INTEGER)
FROM {_TOPIC_LIST} t CROSS JOIN {_SUFFIX_LIST}
LEFT JOIN iflong f ON f.topic = t.topic AND ends_with(f.host, s.suffix) AND f.n >= 1
GROUP BY t.topic, s.suffix
UNION ALL
SELECT 'top_host', topic, host, pages, rank FROM (
  SELECT topic, host, pages, CAST(row_number() OVER (PARTITION BY topic ORDER BY pages DESC, host) AS INTEGER) AS rank
  FROM (SELECT topic, host, CAST(count(*) AS BIGINT) AS pages FROM iflong
        WHERE n >= 1 AND host IS NOT NULL GROUP BY topic, host)
) WHERE rank <= 10
"""

REPORT_CLOUD_RESULTS_SQL = _ingest(_ALL, 100) + f"""
SELECT 'total' AS report, t.topic, CAST(NULL AS VARCHAR) AS dim,
       CAST(count(f.rid) FILTER (WHERE f.n >= 1) AS BIGINT) AS pages,
       100.0 * count(f.rid) FILTER (WHERE f.n >= 1) / greatest((SELECT count(*) FROM ifinal), 1) AS share
FROM {_TOPIC_LIST} t LEFT JOIN iflong f ON f.topic = t.topic GROUP BY t.topic
UNION ALL
SELECT 'month', t.topic, CAST(m.month AS VARCHAR), CAST(count(f.rid) AS BIGINT), CAST(NULL AS DOUBLE)
FROM {_TOPIC_LIST} t CROSS JOIN (SELECT DISTINCT month FROM ifinal WHERE month BETWEEN 1 AND 12) m
LEFT JOIN iflong f ON f.topic = t.topic AND f.month = m.month AND f.n >= 1
GROUP BY t.topic, m.month
UNION ALL
SELECT 'suffix', t.topic, s.suffix, CAST(count(f.rid) AS BIGINT), CAST(NULL AS DOUBLE)
FROM {_TOPIC_LIST} t
CROSS JOIN (SELECT * FROM {_SUFFIX_LIST} WHERE EXISTS (SELECT 1 FROM ifinal WHERE ends_with(ifinal.host, s.suffix))) s
LEFT JOIN iflong f ON f.topic = t.topic AND ends_with(f.host, s.suffix) AND f.n >= 1
GROUP BY t.topic, s.suffix
"""

SCRIPTED_CRAWL_STUDY_SQL = _ingest("file_idx % 3 = 0", 1000000) + f"""
SELECT t.topic, CAST(m.month AS INTEGER) AS month, CAST(count(f.rid) AS BIGINT) AS pages
FROM {_TOPIC_LIST} t CROSS JOIN range(1, 13) m(month)
LEFT JOIN iflong f ON f.topic = t.topic AND f.month = m.month AND f.n >= 1
GROUP BY t.topic, m.month
"""

RESUME_INGEST_SQL = _ingest("file_idx < 50", 5).rstrip() + """,
finished AS (
  SELECT DISTINCT trim(line) AS batch_id FROM run_ledger
  WHERE ledger = 'finished' AND regexp_matches(trim(line), '^[0-9]+_[0-9]+$')
),
scan AS (
  SELECT b.batch_id, count(c.record_idx) AS scanned FROM batched b LEFT JOIN conv c USING (archive_path) GROUP BY b.batch_id
),
hits AS (SELECT batch_id, count(*) AS matched FROM im GROUP BY batch_id)
SELECT s.batch_id, CAST(s.scanned AS BIGINT) AS scanned, CAST(coalesce(h.matched, 0) AS BIGINT) AS matched, 'done' AS status
FROM scan s LEFT JOIN hits h USING (batch_id)
WHERE s.batch_id NOT IN (SELECT batch_id FROM finished)
"""

STREAM_TOPIC_MONTH_COUNTS_SQL = PAGE_CTES + f"""
SELECT t.topic, CAST(m.month AS INTEGER) AS month,
       CAST(count(u.n) FILTER (WHERE u.n >= 1) AS BIGINT) AS pages
FROM topic_list t CROSS JOIN range(1, 13) m(month)
LEFT JOIN (SELECT month, topic, n FROM mentions UNPIVOT (n FOR topic IN ({_TOPICS}))) u
  ON u.topic = t.topic AND u.month = m.month
GROUP BY t.topic, m.month
"""

STREAM_DAILY_MENTIONS_SQL = PAGE_CTES + f"""
SELECT topic, make_date(year, month, day) AS day_date, CAST(count(*) FILTER (WHERE n >= 1) AS BIGINT) AS pages
FROM (SELECT year, month, day, topic, n FROM mentions UNPIVOT (n FOR topic IN ({_TOPICS})))
WHERE year IS NOT NULL
GROUP BY topic, make_date(year, month, day)
"""

STREAM_ARCHIVE_ARRIVALS_SQL = _BASE + f"""
SELECT m.warc_id, m.refers_to, m.year, m.month, m.day, {", ".join("m." + t for t in TOPIC_COLUMNS)}
FROM mentioned m WHERE m.archive_path IN (SELECT archive_path FROM kept WHERE kind = 'wet')
"""

STREAM_LABEL_DETAIL_SQL = LABEL_DETAIL_SQL
