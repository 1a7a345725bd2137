"""Coverage over time against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from crawltally.plans import pages as P


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_coverage_by_month(spark, request, which):
    root = request.getfixturevalue(which)
    rows = [m for m in brute.mentions(root).values() if m["year"] is not None]
    scanned = Counter((m["year"], m["month"]) for m in rows)
    want = {}
    for t in brute.topics(root):
        hits = Counter((m["year"], m["month"]) for m in rows if m[t] > 0)
        usual = sum(hits.values()) / len(rows)
        want |= {(t, *k): (n, hits[k], hits[k] / n, hits[k] / n / usual if usual else None) for k, n in scanned.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in P.compare_topic_coverage(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_changes_between_captures(spark, request, which):
    root = request.getfixturevalue(which)
    records, pages = brute.distinct_records(root, "wet_records"), defaultdict(list)
    for key, m in brute.mentions(root).items():
        uri = brute.header(records[key]["header_text"], "WARC-Target-URI")
        if m["year"] is not None and uri is not None:
            pages[uri].append((dt.date(m["year"], m["month"], m["day"]), m["warc_id"], m))
    want = Counter()
    for uri, captures in pages.items():
        captures.sort(key=lambda c: c[:2])
        for (d1, _, a), (d2, after, b) in zip(captures, captures[1:]):
            for t in brute.topics(root):
                if (a[t] > 0) != (b[t] > 0):
                    want[t, uri, after, "appeared" if b[t] else "vanished", d1, d2, a[t], b[t]] += 1
    assert want or which == "odd"
    assert Counter(tuple(r) for r in P.track_page_changes(spark, root).collect()) == want


def test_changes_within_one_day(spark):
    from crawltally.operators.trends import topic_changes

    # Made up: three captures on one day, then one on the next.
    rows = [("u", dt.date(2024, 1, 1), i, n) for i, n in (("a", 0), ("c", 0), ("b", 2))] + [("u", dt.date(2024, 1, 2), "0", 1)]
    found = topic_changes(spark.createDataFrame(rows, "uri string, date date, warc_id string, wind int"), ["wind"])
    assert [(r.after_id, r.change) for r in found.orderBy("after_date", "after_id").collect()] == [("b", "appeared"), ("c", "vanished"), ("0", "appeared")]
