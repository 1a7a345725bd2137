"""Jobs that judge topic counts, against plain loops over whole tables."""

import datetime as dt
import math
import os
import re
import unicodedata
from collections import Counter

import brute
import pytest

from crawltally.operators import wording as WD
from crawltally.plans import common as C
from crawltally.plans import latest as LP
from crawltally.plans import manifests as MP
from crawltally.plans import studies as ST
from crawltally.plans import wat as WP
from crawltally.plans import pages as P
from pyspark.sql import functions as F


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def pages(root):
    """``place -> (text, mention row, uri)`` of complete conversion records."""
    records = brute.distinct_records(root, "wet_records")
    return {k: (records[k]["payload"].decode("utf-8", "ignore"), m, brute.header(records[k]["header_text"], "WARC-Target-URI"))
            for k, m in brute.mentions(root).items()}


def in_word(c):
    return unicodedata.category(c)[0] in "LMN"


def surfaces(text, alias):
    at = text.find(alias)
    while at >= 0:
        start, end = at, at + len(alias)
        while start and in_word(text[start - 1]):
            start -= 1
        while end < len(text) and in_word(text[end]):
            end += 1
        yield text[start:end]
        at = text.find(alias, at + len(alias))


@pytest.mark.parametrize(("alias", "text"), [
    ("solar", "Solarsolar xsolar, solar. ésolar9"), ("wind farm", "wind farmwind farmed swind farm wind  farm"), ("wind farm", "wind farmXwind farm"),
    ("aa", "aaaa aaab baa"), ("a-b", "a-ba-b a-b-a-b"), (".x.", "a.x.x.x.b .x."), ("e.on", "E.ON e.one the.on"), ("x\\Ey", "ax\\Eyb"), ("no", "")])
def test_surfaces_of_crowded_matches(spark, alias, text):
    got = spark.createDataFrame([(text.lower(),)], "t string").select(F.inline(WD.surfaces(F.col("t"), alias))).collect()
    assert Counter({s: n for s, n in Counter(x for r in got for x in [r.surface] * r.n).items()}) == Counter(surfaces(text.lower(), alias.lower()))


def test_surfaces_of_a_very_long_word(spark):
    rows = spark.range(1).select(F.repeat(F.lit("solar"), 100_000).alias("t")).select(F.inline(WD.surfaces(F.col("t"), "solar"))).collect()
    assert [(len(r.surface), r.n) for r in rows] == [(500_000, 100_000)]
    assert spark.range(1).select(F.size(WD.surfaces(F.repeat(F.lit("x"), 500_000), "solar"))).first()[0] == 0


def split_words(text):
    return set("".join(c if unicodedata.category(c)[0] in "LM" else " " for c in text).split(" ")) - {""}


def offset_of(document):
    value = brute.dig(document, "Container", "Offset")
    text = str(value) if isinstance(value, (str, int)) and not isinstance(value, bool) else ""
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def test_latest_pages(spark, root, pages, tmp_path):
    topics, want, first = list(brute.topics(root)), {}, {}
    for place, (_, m, uri) in pages.items():
        if uri and m["year"] is not None:
            date = dt.date(m["year"], m["month"], m["day"])
            first[uri] = min(date, first.get(uri, date))
            want[uri] = max((date, *place, m["refers_to"], *(m[t] for t in topics)), want.get(uri, (dt.date.min,)))
    want = {uri: (first[uri], new[0], *new[3:]) for uri, new in want.items()}
    folder = str(tmp_path / "latest")
    assert {r.uri: tuple(r)[1:] for r in LP.maintain_latest_pages(spark, root, folder).collect()} == want and want
    # Other orders, a crawl again, and a run that goes on: the same table.
    s = C.study(spark, root)
    crawls = sorted({k[0].split("/")[1] for k in brute.distinct_records(root, "wet_records")})[::-1]
    LP.take_in(spark, s.wet_records, C.topics_of(s), str(tmp_path / "other"), crawls[:5])
    latest = LP.take_in(spark, s.wet_records, C.topics_of(s), str(tmp_path / "other"), [*crawls, crawls[0]])
    got = spark.read.parquet(latest).select("uri", "first_date", "newest.last_date", "newest.refers_to", *[f"newest.{t}" for t in topics])
    assert {r.uri: tuple(r)[1:] for r in got.collect()} == want


@pytest.fixture(scope="module")
def small_study(spark, data_dir, tmp_path_factory):
    """A study folder with rows made up for the test: odd JSON values and a path that two crawls list."""
    folder = str(tmp_path_factory.mktemp("study"))
    header = "WARC/1.0\r\nWARC-Record-ID: <r{0}>\r\nWARC-Refers-To: <p{0}>\r\nContent-Length: {1}\r\n"
    payloads = ['{"Envelope":{"WARC-Header-Metadata":{"WARC-Target-URI":123},"Payload-Metadata":{"HTTP-Response-Metadata":{}}}}', "[1]", "7", "[1", ""]
    wat = [("crawl-data/A/wat/a", i, header.format(i, len(p)), p) for i, p in enumerate(payloads)]
    spark.createDataFrame(wat, "archive_path string, record_idx int, header_text string, payload string").write.parquet(f"{folder}/wat_records.parquet")
    spark.createDataFrame([], "archive_path string, record_idx int, header_text string, payload binary").write.parquet(f"{folder}/wet_records.parquet")
    lines = [(c, "wat", i, p) for c in "AB" for i, p in enumerate(["crawl-data/A/wat/a", " ", f"crawl-data/{c}/wat/b", f"crawl-data/{c}/wat/b "])]
    spark.createDataFrame(lines, "crawl_id string, kind string, line_no long, path string").write.parquet(f"{folder}/manifest_lines.parquet")
    return folder


def test_odd_json_values(spark, small_study):
    assert [tuple(r) for r in P.extract_metadata(spark, small_study).collect()] == [("<r0>", "<p0>", None, None, None, None)]
    for job in (WP.with_envelope_id, WP.with_cld2_languages):
        assert sorted(r.record_idx for r in job(spark, small_study).collect()) == [0, 1, 2]


def test_coverage_counts_a_path_for_each_crawl_that_lists_it(spark, small_study):
    got = {(r.crawl_id, r.kind): tuple(r)[2:] for r in MP.crawl_coverage(spark, small_study).collect()}
    assert got == {("A", "wat"): (2, 1, 0, 1, 5), ("B", "wat"): (2, 1, 0, 1, 5)}


def test_scripted_study_goes_on_where_it_stopped(spark, data_dir, tmp_path, monkeypatch):
    root, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path / "study")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(ST.I, "build_final_table", stop)
        ST.scripted_crawl_study(spark, root, folder=folder)
    monkeypatch.setattr(ST.I, "ingest_mentions", stop)  # both ingests are done and not run again
    monkeypatch.setattr(ST.I, "ingest_metadata", stop)
    got = ST.scripted_crawl_study(spark, root, folder=folder).collect()
    monkeypatch.undo()
    assert sorted(map(tuple, got)) == sorted(map(tuple, ST.scripted_crawl_study(spark, root).collect()))
