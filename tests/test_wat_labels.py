"""WAT profiles, labels and the label reports against the brute-force versions."""

import random
from collections import Counter

import pytest

import brute
from crawltally.operators import labels as L
from crawltally.operators import metadata as W
from crawltally.plans import common as C
from crawltally.plans import wat as WP
from pyspark.sql import functions as F

ROOTS = ["sf001", "odd"]


@pytest.mark.parametrize("which", ROOTS)
def test_profiles_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    got = {(r["archive_path"], r["record_idx"]): r.asDict() for r in WP.extract_profiles(spark, root).collect()}
    want = brute.profiles(root)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for c in ("uri", "title", "content_language", "detected_language"):
            assert g[c] == w[c], (k, c)


@pytest.mark.parametrize("which", ROOTS)
def test_label_detail_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    entries = brute.dictionary(root)
    want = Counter()
    for p in brute.profiles(root).values():
        label = brute.label_of(entries, p["uri"], p["title"])
        if label is not None:
            want[(label, brute.country(p["uri"]), brute.best_language(p["detected_language"], p["content_language"]))] += 1
    got = {(r["label"], r["country"], r["language"]): r["pages"] for r in WP.label_detail(spark, root).collect()}
    assert got == dict(want)


def test_dictionary_matches_python(spark, sf001):
    got = [(r["keyword"], r["label"]) for r in WP.read_dictionary(spark, sf001).orderBy("priority").collect()]
    assert got == brute.dictionary(sf001)


def test_label_report_levels_have_equal_sums(spark, sf001):
    rows = WP.label_report(spark, sf001).collect()
    sums = Counter()
    for r in rows:
        sums[r["level"]] += r["pages"]
    assert sums["detail"] == sums["label"] == sums["language"] > 0
    assert all(r["country"] is None and r["language"] is None for r in rows if r["level"] == "label")


def test_line_outcomes_sum_to_lines_read(spark, sf001):
    got = {r["outcome"]: r["lines"] for r in WP.line_stats(spark, sf001).collect()}
    assert set(got) == {"read", "blank", "non_json", "malformed", "non_response", "skipped", "matched"}
    assert sum(v for k, v in got.items() if k != "read") == got["read"]
    lines = WP.read_wat_lines(spark, sf001).count()
    assert got["read"] == lines
    assert got["matched"] == sum(1 for _ in WP.label_pages(spark, sf001).collect())


def test_keep_responses_by_key_presence(spark, sf001):
    got = {(r["archive_path"], r["record_idx"]) for r in WP.keep_responses(spark, sf001).collect()}
    assert got == set(brute.metadata(sf001))


def test_detail_totals_agree(spark, sf001):
    labels = sum(r["pages"] for r in WP.label_totals(spark, sf001).collect())
    langs = sum(r["pages"] for r in WP.language_totals(spark, sf001).collect())
    kept = sum(r["pages"] for r in WP.read_detail_tsv(spark, sf001).collect())
    assert labels == langs == kept


def test_sorted_report_is_in_code_point_order(spark, sf001):
    rows = WP.sorted_report(spark, sf001).collect()
    for kind in ("label", "language"):
        part = sorted((r["pos"], r["key_value"]) for r in rows if r["kind"] == kind)
        keys = [k for _, k in part]
        assert keys == sorted(keys) and [p for p, _ in part] == list(range(1, len(part) + 1))


def test_approx_top_hosts_bounds(spark, sf001):
    rows = brute.metadata(sf001).values()
    total = len(rows)
    exact = Counter(r["host"] for r in rows if r["host"] is not None)
    got = {r["host"]: r["pages"] for r in WP.approx_top_hosts(spark, sf001).collect()}
    for host, c in exact.items():
        if c > total / 100:
            assert host in got
    for host, pages in got.items():
        assert exact[host] > total / 200
        assert exact[host] <= pages <= exact[host] + total / 200


def test_indexed_dictionary_gives_the_same_labels(spark, sf001):
    """Keywords cut out of the pages themselves, short, long, repeated and hopeless ones."""
    profiles = W.extract_profiles(C.study(spark, sf001).wat_records)
    rng, texts = random.Random(4), [t.lower() for r in profiles.select("uri", "title").collect() for t in r if t]
    cuts = [(t, rng.randrange(len(t)), rng.choice((1, 2, 3, 4, 5, 9, 20))) for t in rng.sample(texts, 250)]
    entries = [(t[a: a + n], f"label {i % 9}") for i, (t, a, n) in enumerate(cuts)] + [("zq.*", "x"), ("zzzzqqqq", "x")]
    entries = [e for e in entries if len(e[0]) > 1]  # single letters would label every page
    rows = spark.createDataFrame([(i, *e) for i, e in enumerate(entries)], "priority int, keyword string, label string")
    want = L.label_pages(profiles, entries).select("archive_path", "record_idx", "label")
    index = L.keyword_index(rows)
    got = L.label_pages_by_index(profiles, index)
    assert got.columns == [*profiles.columns, "label"]
    assert Counter(map(tuple, got.select("archive_path", "record_idx", "label").collect())) == Counter(map(tuple, want.collect())) != Counter()
    assert L.label_pages_by_index(profiles, index.limit(0)).count() == 0


def test_a_large_dictionary_costs_no_more(spark, sf001):
    """100,000 keywords: each page meets only those with which it shares a piece."""
    profiles = W.extract_profiles(C.study(spark, sf001).wat_records)
    made = spark.range(100_000).select(F.col("id").alias("priority"), F.concat(F.lit("x"), F.md5(F.col("id").cast("string"))).alias("keyword"), F.lit("no").alias("label"))
    real = spark.createDataFrame([(200_000, "www.", "site")], "priority long, keyword string, label string")
    index = C.materialize(L.keyword_index(made.unionByName(real)), "index")
    got = L.label_pages_by_index(profiles, index)
    assert got.count() == L.label_pages(profiles, [("www.", "site")]).count() > 0


def test_label_pages_with_either_way(spark, sf001, monkeypatch):
    want = Counter(map(tuple, WP.label_pages(spark, sf001).collect()))
    monkeypatch.setattr(L, "FEW_ENTRIES", 3)
    assert Counter(map(tuple, WP.label_pages(spark, sf001).collect())) == want != Counter()
