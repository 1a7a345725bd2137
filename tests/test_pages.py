"""Mention, metadata and report jobs against the brute-force versions."""

from collections import Counter

import pytest

import brute
from crawltally.operators import reports as R
from crawltally.plans import pages as P

ROOTS = ["sf001", "odd"]


def _root(request, name):
    return request.getfixturevalue(name)


@pytest.mark.parametrize("which", ROOTS)
def test_extract_mentions_matches_python(spark, request, which):
    root = _root(request, which)
    got = {r["warc_id"]: r.asDict() for r in P.extract_mentions(spark, root).collect()}
    want = {m["warc_id"]: m for m in brute.mentions(root).values()}
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("which", ROOTS)
def test_count_targets_any_type(spark, request, which):
    root = _root(request, which)
    tops = brute.topics(root)
    got = {(r["archive_path"], r["record_idx"]): {t: r[t] for t in tops} for r in P.count_targets(spark, root).collect()}
    want = {k: brute.counts(r["payload"], tops) for k, r in brute.distinct_records(root, "wet_records").items()}
    assert got == want


@pytest.mark.parametrize("which", ROOTS)
def test_extract_metadata_matches_python(spark, request, which):
    root = _root(request, which)
    got = sorted(tuple(r) for r in P.extract_metadata(spark, root).collect())
    cols = ["warc_id", "refers_to", "title", "uri", "host", "path"]
    want = sorted(tuple(m[c] for c in cols) for m in brute.metadata(root).values())
    assert got == want


@pytest.mark.parametrize("which", ROOTS)
def test_join_pages_multiset(spark, request, which):
    root = _root(request, which)
    df = P.join_pages(spark, root)
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(tuple(r[c] for c in df.columns) for r in brute.final_rows(root))
    assert got == want


def test_reports_agree_with_final_rows(spark, sf001):
    final = brute.final_rows(sf001)
    tops = list(brute.topics(sf001))
    totals = {r["topic"]: r["pages"] for r in P.target_totals(spark, sf001).collect()}
    assert totals == {t: sum(1 for f in final if f[t] >= 4) for t in tops}
    months = {(r["topic"], r["month"]): r["pages"] for r in P.pages_by_month(spark, sf001).collect()}
    assert len(months) == 12 * len(tops)
    for (t, m), n in months.items():
        assert n == sum(1 for f in final if f["month"] == m and f[t] >= 1)
    suffix = {(r["topic"], r["suffix"]): r["pages"] for r in P.pages_by_suffix(spark, sf001).collect()}
    assert len(suffix) == 10 * len(tops)
    for (t, s), n in suffix.items():
        assert n == sum(1 for f in final if f["host"] is not None and f["host"].endswith(s) and f[t] >= 1)
    shares = {r["topic"]: r["share"] for r in P.target_shares(spark, sf001).collect()}
    for t in tops:
        assert shares[t] == pytest.approx(100.0 * sum(1 for f in final if f[t] >= 1) / max(len(final), 1))


def test_top_hosts_ranked_with_ties_by_host(spark, sf001):
    final = brute.final_rows(sf001)
    c = Counter(f["host"] for f in final if f["hydrogen"] >= 1 and f["host"] is not None)
    want = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["host"], r["pages"]) for r in P.top_hosts(spark, sf001).orderBy("rank").collect()]
    assert got == want


def test_scan_stats_consistent(spark, sf001):
    r = P.scan_stats(spark, sf001).first()
    ms = brute.mentions(sf001)
    tops = list(brute.topics(sf001))
    assert r["scanned"] == len(ms)
    assert r["matched"] == sum(1 for m in ms.values() if any(m[t] > 0 for t in tops))
    assert r["unmatched"] == r["scanned"] - r["matched"]
    assert r["metadata_rows"] == len(brute.metadata(sf001))
    assert r["joined_rows"] == len(brute.final_rows(sf001))


def test_distinct_hosts_exact_when_small(spark, sf001):
    final = brute.final_rows(sf001)
    got = {r["topic"]: r["hosts"] for r in P.approx_distinct_hosts(spark, sf001).collect()}
    for t in brute.topics(sf001):
        exact = len({f["host"] for f in final if f[t] >= 1 and f["host"] is not None})
        assert got[t] == exact


def test_host_estimates_with_a_hot_host(spark):
    # Made up: host "hot" has nine tenths of all rows, "warm" a fiftieth, others four rows or fewer.
    host = "CASE WHEN id % 10 > 0 THEN 'hot' WHEN id % 50 = 0 THEN 'warm' ELSE concat('h', id % 120000) END AS host"
    pages = spark.range(400_000).selectExpr(host, "1 AS a", "0 AS b")
    exact = pages.distinct().count()
    got = {r["topic"]: r["hosts"] for r in R.approx_distinct_hosts(pages, ["a", "b"]).collect()}
    assert abs(got["a"] - exact) < 0.05 * exact and got["b"] == 0
    top = {r["host"]: r["pages"] for r in R.frequent_hosts(pages).collect()}
    assert set(top) == {"hot", "warm"}
    assert 360_000 <= top["hot"] <= 362_000 and 8_000 <= top["warm"] <= 10_000
