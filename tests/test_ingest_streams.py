"""Ingest ranges, ledgers, resuming and streaming against straightforward versions."""

import datetime as dt
import json
import os
import shutil
import tempfile
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from crawltally.plans import common as C
from crawltally.plans import ingest as I
from crawltally.plans import manifests as MP
from crawltally.plans import streams as SP
from crawltally.plans import studies as ST
from crawltally.sinks import ledger as LG
from crawltally.sinks.tables import read_batches, replace_ranges, stored_ranges
from crawltally.streaming import operators as SO
from crawltally.streaming.runner import run_append, table_stream


def test_concat_and_sample_match_list_slicing(spark, sf001):
    paths = brute.wet_positions(sf001)
    got = sorted((r["file_idx"], r["archive_path"]) for r in MP.concat_manifests(spark, sf001).collect())
    assert got == list(enumerate(paths))
    sample = sorted(r["file_idx"] for r in MP.sample_manifest(spark, sf001).collect())
    assert sample == list(range(len(paths)))[3:200:4]


def _expected_mentions(root, width, first=0, last=None, step=1):
    paths = brute.wet_positions(root)
    tops = list(brute.topics(root))
    batch = {}
    for p, path in enumerate(paths):
        if p >= first and (last is None or p < last) and (p - first) % step == 0:
            a = width * (p // width)
            batch.setdefault(path, f"{a}_{a + width}")
    out = Counter()
    for (path, _), m in brute.mentions(root).items():
        if path in batch and any(m[t] > 0 for t in tops):
            out[(batch[path], m["warc_id"])] += 1
    return out


def test_repeated_paths_are_read_in_their_first_range_only(spark, sf001):
    s = C.study(spark, sf001)
    # Made up: every manifest line is listed a second time, after all others.
    later = s.manifest_lines.withColumn("line_no", F.col("line_no") + 1_000_000)
    twice = SimpleNamespace(catalog=s.catalog, manifest_lines=s.manifest_lines.unionByName(later))
    sample = I.Sample(0, None, 1, 10)
    paths = I.sampled_paths(twice, sample)
    read = sorted(r["archive_path"] for r in paths.where("archive_path is not null").collect())
    assert read == sorted(set(brute.wet_positions(sf001)))
    assert paths.count() == 2 * len(brute.wet_positions(sf001))
    ranges = [r["batch_id"] for r in paths.select("batch_id").distinct().collect()]
    for one in (ranges[0], ranges[-1]):
        own = I.sampled_paths(twice, sample, spark.createDataFrame([(one,)], "batch_id string"))
        assert sorted(map(str, own.collect())) == sorted(map(str, paths.where(F.col("batch_id") == one).collect()))


def test_ranges_without_rows_are_emptied_only_where_stored(spark, tmp_path):
    table, rows = str(tmp_path / "table"), spark.createDataFrame([("a", 1), ("b", 2)], "batch_id string, n int")
    replace_ranges(rows, table, ["a", "b", "c"])
    assert stored_ranges(spark, table) == {"a", "b"}
    replace_ranges(rows.where("n = 1"), table, ["a", "b", "d"])
    assert [tuple(r) for r in read_batches(spark, table).collect()] == [("a", 1)]
    replace_ranges(rows.where("n = 0"), str(tmp_path / "empty"), ["a", "b"])
    assert read_batches(spark, str(tmp_path / "empty")).count() == 0


def test_ingest_mentions_rows_and_rerun(spark, sf001):
    s = C.study(spark, sf001)
    topics = C.topics_of(s)
    out = C.work_dir(spark, "test-ingest")
    sample = I.Sample(0, None, 1, 10)
    res = I.ingest_mentions(spark, s, out, topics, sample)
    got = Counter((r["batch_id"], r["warc_id"]) for r in ST._read_mentions(spark, res.table, topics).collect())
    assert got == _expected_mentions(sf001, 10)
    I.ingest_mentions(spark, s, out, topics, sample)
    again = Counter((r["batch_id"], r["warc_id"]) for r in ST._read_mentions(spark, res.table, topics).collect())
    assert again == got
    ledger = LG.read_ledger(spark, res.ledger).collect()
    assert sorted(r["batch_id"] for r in ledger) == sorted({b for b, _ in got} | {r["batch_id"] for r in res.ranges})
    assert len({r["params"] for r in ledger}) == 1
    with pytest.raises(ValueError):
        I.ingest_mentions(spark, s, out, topics, I.Sample(0, None, 2, 10))
    failures = spark.read.parquet(res.failures).collect()
    assert failures and {r["status"] for r in failures} <= {"failed", "partial"}


def test_rebuilt_range_without_rows_reads_back_empty(spark, sf001):
    s = C.study(spark, sf001)
    topics = C.topics_of(s)
    out = C.work_dir(spark, "test-empty")
    I.ingest_mentions(spark, s, out, topics, I.Sample(0, 20, 1, 10))
    before = Counter(r["batch_id"] for r in ST._read_mentions(spark, f"{out}/table", topics).collect())
    assert before["10_20"] > 0
    # Position 19 alone: its file is not in the record table, so the range has no rows.
    positions = {r["file_idx"]: r["archive_path"] for r in MP.concat_manifests(spark, sf001).collect()}
    recorded = {k[0] for k in brute.distinct_records(sf001, "wet_records")}
    empty_pos = next(p for p in range(10, 20) if positions[p] not in recorded)
    out2 = out + "-other"
    shutil.copytree(f"{out}/table", f"{out2}/table")
    I.ingest_mentions(spark, s, out2, topics, I.Sample(empty_pos, empty_pos + 1, 1, 10))
    after = Counter(r["batch_id"] for r in ST._read_mentions(spark, f"{out2}/table", topics).collect())
    assert after["10_20"] == 0 and after["0_10"] == before["0_10"]


def test_resume_skips_finished_ranges_and_second_restart_is_empty(spark, sf001):
    s = C.study(spark, sf001)
    topics = C.topics_of(s)
    out = C.work_dir(spark, "test-resume")
    sample = I.Sample(0, 50, 1, 5)
    first = ST.resume(spark, s, out, topics, sample, s.run_ledger)
    done = {r["batch_id"] for r in first.ranges}
    finished = {"0_5", "5_10", "15_20", "25_30", "40_45"}
    assert not done & finished
    assert ST.resume(spark, s, out, topics, sample, s.run_ledger) is None


def _split_table(root, table, parts, folder):
    t = pq.read_table(f"{root}/{table}.parquet")
    os.makedirs(folder)
    n = t.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        # Each part also repeats the first rows of the next part: copies of
        # records arriving in different batches.
        chunk = t.slice(i * step, step + 5)
        pq.write_table(chunk, f"{folder}/part-{i:03d}.parquet")
    return [f"{folder}/part-{i:03d}.parquet" for i in range(parts)]


def test_stream_months_resumes_without_double_counting(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    files = _split_table(sf001, "wet_records", 4, f"{scratch}/all")
    live = f"{scratch}/live"
    os.makedirs(live)
    for f in files[:2]:
        shutil.copy(f, live)
    folder = f"{scratch}/job"
    SP.topic_month_counts(spark, sf001, source=live, folder=folder, max_files=1).collect()
    for f in files[2:]:
        shutil.copy(f, live)
    got = {(r["topic"], r["month"]): r["pages"]
           for r in SP.topic_month_counts(spark, sf001, source=live, folder=folder, max_files=1).collect()}
    tops = list(brute.topics(sf001))
    want = Counter()
    for m in brute.mentions(sf001).values():
        for t in tops:
            if m["month"] is not None and m[t] >= 1:
                want[(t, m["month"])] += 1
    assert len(got) == 12 * len(tops)
    assert {k: v for k, v in got.items() if v} == dict(want)


def test_stream_label_detail_equals_batch(spark, sf001):
    from crawltally.plans import wat as WP

    scratch = tempfile.mkdtemp(prefix="stream-test-")
    _split_table(sf001, "wat_records", 3, f"{scratch}/wat")
    got = {tuple(r) for r in SP.label_detail(spark, sf001, source=f"{scratch}/wat", max_files=1).collect()}
    want = {tuple(r) for r in WP.label_detail(spark, sf001).collect()}
    assert got == want


def _wet_file(path, rows):
    # Made-up conversion records: (archive path, index, capture date, text).
    data = {"archive_path": [], "record_idx": [], "header_text": [], "payload": []}
    for ap, idx, date, text in rows:
        body = text.encode()
        data["archive_path"].append(ap)
        data["record_idx"].append(idx)
        data["header_text"].append(
            f"WARC/1.0\r\nWARC-Type: conversion\r\nWARC-Date: {date}T10:00:00Z\r\n"
            f"WARC-Record-ID: <urn:x:{ap}:{idx}>\r\nWARC-Refers-To: <urn:y:{ap}:{idx}>\r\nContent-Length: {len(body)}\r\n"
        )
        data["payload"].append(body)
    schema = pa.schema([("archive_path", pa.string()), ("record_idx", pa.int32()), ("header_text", pa.string()),
                        ("payload", pa.binary())])
    pq.write_table(pa.table(data, schema=schema), path)


def test_watermark_drops_late_captures(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{scratch}/wet"
    os.makedirs(src)
    _wet_file(f"{src}/part-000.parquet", [("a", 0, "2024-01-10", "solar"), ("a", 1, "2024-01-11", "solar solar"),
                                          ("a", 2, "2024-01-20", "nothing")])
    _wet_file(f"{src}/part-001.parquet", [("b", 1, "2024-01-19", "solar")])
    _wet_file(f"{src}/part-002.parquet", [("c", 0, "2024-01-12", "solar")])
    for i, name in enumerate(["part-000", "part-001", "part-002"]):
        os.utime(f"{src}/{name}.parquet", (1_000_000_000 + i, 1_000_000_000 + i))
    rows = SP.windowed_late_drop(spark, sf001, source=src, max_files=1).collect()
    solar = {str(r["day_date"]): r["pages"] for r in rows if r["topic"] == "solar"}
    # Days closed by the watermark (20 Jan minus two days) are emitted; the
    # capture of 12 Jan arrives two batches after its day closed and is
    # dropped (late rows are checked against the previous batch's watermark).
    assert solar == {"2024-01-10": 1, "2024-01-11": 1}


def _capture_time(record):
    """A record's WARC-Date in seconds, or None without a valid date and time of day."""
    value = brute.header(record["header_text"], "WARC-Date") or ""
    if len(value) < 16:
        return None
    try:
        at = dt.datetime.fromisoformat(value)
    except ValueError:
        return None
    return (at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).timestamp()


def test_bounded_join_lacks_late_pages_only(spark, data_dir):
    root, day = os.path.join(data_dir, "sf0.001"), 86400
    tables = [brute.distinct_records(root, t) for t in ("wet_records", "wat_records")]
    newest, last = {}, 0
    for crawl, at in sorted((key[0].split("/")[1], _capture_time(r) or 0) for t in tables for key, r in t.items()):
        last = newest[crawl] = max(last, at)
    allowed, required = Counter(), Counter()
    topics = list(brute.topics(root))
    for key, m in brute.mentions(root).items():
        for other, w in brute.metadata(root).items():
            if m["refers_to"] is None or m["refers_to"] != w["refers_to"] or not any(m[t] for t in topics):
                continue
            times = [(_capture_time(t[k]), newest[k[0].split("/")[1]]) for t, k in zip(tables, (key, other), strict=True)]
            if None in (times[0][0], times[1][0]) or abs(times[0][0] - times[1][0]) > day:
                continue
            row = (*(v for k, v in m.items() if k != "warc_id"), *(w[k] for k in ("title", "uri", "host", "path")))
            allowed[row] += 1
            required[row] += all(at >= latest - 60 * day for at, latest in times)
    got = Counter(tuple(r) for r in SP.page_join_bounded(spark, root).collect())
    assert got <= allowed and required <= got and required


def _feed_file(path, pages, order):
    """Made-up records of one crawl, as a feed: (number, capture time of the text, of its metadata); None: not in this file."""
    rows = []
    for n, text_at, json_at in pages:
        for kind, at in (("wet", text_at), ("wat", json_at)):
            if at:
                body = b"solar" if kind == "wet" else json.dumps({"Envelope": {"Payload-Metadata": {"HTTP-Response-Metadata": {}}}}).encode()
                rows.append({"kind": kind, "archive_path": kind, "record_idx": n, "payload": body, "header_text":
                             f"WARC/1.0\r\nWARC-Type: {'conversion' if kind == 'wet' else 'metadata'}\r\nWARC-Date: {at}\r\n"
                             f"WARC-Refers-To: page {n}\r\nContent-Length: {len(body)}\r\n"})
    schema = pa.schema([("kind", pa.string()), ("archive_path", pa.string()), ("record_idx", pa.int32()), ("payload", pa.binary()), ("header_text", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows + rows[:1], schema=schema), path)  # one record twice
    os.utime(path, (1_000_000_000 + order, 1_000_000_000 + order))


def test_backlog_is_fed_crawl_by_crawl(spark, tmp_path):
    # Made-up records of two crawls, mixed, and one outside of any crawl.
    paths = ["crawl-data/B/1", "crawl-data/A/1", "elsewhere/C/1", "crawl-data/B/2"]
    rows = spark.createDataFrame([(p, 0, "header", "body") for p in paths], "archive_path string, record_idx int, header_text string, payload string")
    assert SP.feed_by_crawl(SimpleNamespace(spark=spark, wet_records=rows, wat_records=rows), str(tmp_path / "feed")) == 3
    files = sorted((tmp_path / "feed").glob("*.parquet"), key=lambda f: f.stat().st_mtime_ns)
    fed = [p for f in files for p in pq.read_table(f)["archive_path"].to_pylist()]
    assert sorted(fed) == sorted(paths * 2)
    assert [p.split("/")[-2] for p in fed] == ["C"] * 2 + ["A"] * 2 + ["B"] * 4


def test_bounded_join_forgets_and_resumes(spark, sf001, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    lonely = [(n, "2024-01-05T10:00:00Z", None) for n in range(100, 150)]
    _feed_file(feed / "a.parquet", [(1, "2024-01-05T10:00:00Z", None), (2, "2024-01-05T10:00:00", "2024-01-06T10:00:00Z"),
                                    (3, "2024-01-05T10:00:00Z", "2024-01-06T10:00:01Z"), (4, "2024-01-05", "2024-01-05T10:00:00Z"), *lonely], 1)
    job = str(tmp_path / "job")

    def run():
        return sorted(r.refers_to for r in SP.page_join_bounded(spark, sf001, str(feed), job, max_files=1).collect())

    assert run() == ["page 2"]
    _feed_file(feed / "b.parquet", [(1, None, "2024-01-05T09:00:00-05:00"), (2, None, "2024-01-06T10:00:00Z"), (5, "2024-06-01T00:00:00Z", None)], 2)
    assert run() == ["page 1", "page 2"]  # from the stored state; nothing twice
    _feed_file(feed / "c.parquet", [(5, None, "2024-06-01T12:00:00Z"), (6, "2024-06-02T00:00:00Z", None)], 3)
    assert run() == ["page 1", "page 2", "page 5"]

    sides = [table_stream(spark, str(feed), 1) for _ in range(2)]
    ended = run_append(SO.bounded_page_join(*sides, {"solar": ["solar"]}), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    stored = [sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in ended.recentProgress if p["stateOperators"]]
    assert max(stored) > 100 and stored[-1] < 20
