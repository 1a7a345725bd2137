"""Archive files: the reader's records and statuses, and the study made from a host's files."""

import gzip
import io
import os
import shutil
import zlib
from collections import Counter

import brute
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crawltally.plans import files as FP
from crawltally.plans import manifests as MP
from crawltally.sources.archives import records_at
from crawltally.sources.warc_files import only_records, read_archive_files, write_warc_files


def _record(body: bytes, length: int | None = None) -> bytes:
    n = len(body) if length is None else length
    head = f"WARC/1.0\r\nWARC-Type: conversion\r\nContent-Length: {n}\r\n".encode()
    return head + b"\r\n" + body


END = b"\r\n\r\n"
# Invented records; the first payload contains a line that looks like a record start.
FIRST = b"text\r\nWARC/1.0\r\nmore"
FILES = {
    "plain.warc": _record(FIRST) + END + _record(b"two") + END,
    "whole.warc.gz": gzip.compress(_record(b"one") + END + _record(b"\xff\xfe") + END),
    "cut.warc.gz": gzip.compress(_record(b"ok") + END) + gzip.compress(_record(b"short", 50)),
    "broken.warc.gz": gzip.compress(_record(b"ok") + END) + gzip.compress(_record(os.urandom(9000)) + END)[:4000],
    "error.warc.gz": b"<?xml version='1.0'?><Error>Denied</Error>",
    "empty.warc.gz": b"",
}
STATUS = {"plain.warc": ("ok", 2), "whole.warc.gz": ("ok", 2), "cut.warc.gz": ("partial", 1), "broken.warc.gz": ("partial", 1),
          "error.warc.gz": ("failed", 0), "empty.warc.gz": ("failed", 0), "missing.warc.gz": ("failed", 0)}


def _check(rows, names):
    assert {r.archive_path: (r.status, r.records) for r in rows if r.status} == {n: STATUS[n] for n in names}
    got = {(r.archive_path, r.record_idx): bytes(r.payload) for r in rows if r.status is None}
    assert len(got.pop(("broken.warc.gz", 1))) < 9000
    assert got == {
        ("plain.warc", 0): FIRST, ("plain.warc", 1): b"two", ("whole.warc.gz", 0): b"one", ("whole.warc.gz", 1): b"\xff\xfe",
        ("cut.warc.gz", 0): b"ok", ("cut.warc.gz", 1): b"short", ("broken.warc.gz", 0): b"ok"}


def test_reader_on_files_at_addresses(spark, tmp_path):
    for name, data in FILES.items():
        (tmp_path / name).write_bytes(data)
    paths = spark.createDataFrame([(p,) for p in STATUS], "archive_path string")
    _check(read_archive_files(paths, root=str(tmp_path)).collect(), STATUS)
    _check(read_archive_files(paths, root=f"file://{tmp_path}").collect(), STATUS)


def test_reader_on_files_in_a_table(spark):
    held = spark.createDataFrame([(n, bytearray(d)) for n, d in FILES.items()] + [("missing.warc.gz", None)], "archive_path string, content binary")
    _check(read_archive_files(held).collect(), STATUS)
    with pytest.raises(Exception, match="error.warc.gz cannot be read"):
        read_archive_files(held.where("archive_path = 'error.warc.gz'"), on_error="fail").collect()


def test_reader_tries_again_where_it_failed(spark, tmp_path):
    """A connection that breaks off twice: no record is lost and none comes twice."""
    data = b"".join(gzip.compress(_record(b"page %d " % i * 500) + END) for i in range(20))
    log = tmp_path / "opened"

    class Line(io.BytesIO):
        def readinto(self, into):
            if self.tell() >= self.limit:
                raise ConnectionResetError("gone")
            return super().readinto(memoryview(into)[:100])

        def peek(self, n=0):
            return self.getvalue()[self.tell(): self.tell() + 2]

        def read(self, n=-1):
            if self.tell() >= self.limit:
                raise ConnectionResetError("gone")
            return super().read(min(n, 100) if n > 0 else n)

    def opener(path):
        with open(log, "a") as f:
            f.write("x")
        line = Line(data)
        line.limit = len(data) * log.stat().st_size // 3 + (1000 if log.stat().st_size > 2 else 0)
        return line

    paths = spark.createDataFrame([("https://files.example/a.warc.gz",)], "archive_path string")
    rows = read_archive_files(paths, tasks=1, attempts=3, opener=opener).collect()
    assert [r.record_idx for r in rows] == [*range(20), None] and rows[-1].status == "ok" and log.stat().st_size == 3


def test_records_at_places_of_warc_files(spark):
    """Made-up records: the type tells whether a place holds a page or its request."""
    data = b"".join(_record(b"body %d" % i).replace(b"conversion", kind) + END for i, kind in enumerate((b"warcinfo", b"Request", b"response")))
    held = spark.createDataFrame([("a.warc.gz", bytearray(gzip.compress(data)))], "archive_path string, content binary")
    got = records_at(only_records(read_archive_files(held)), "warc", [0, 2, 9]).collect()
    assert sorted((r.record_idx, r.type_ok, r.payload_text) for r in got) == [(0, False, "body 0"), (2, True, "body 2")]


def test_written_archives_read_back(spark, odd, tmp_path):
    records = MP.study(spark, odd).wet_records
    write_warc_files(records, str(tmp_path)).collect()
    assert not list(tmp_path.rglob("*.part"))
    back = only_records(read_archive_files(records.select("archive_path"), root=str(tmp_path)))
    want = records.select(*back.columns).distinct()
    assert back.count() == want.count() > 0 and back.exceptAll(want).count() == 0


def _plain_records(data):
    """Complete records of a gzip archive, by slicing its whole text."""
    text = b""
    while data:
        member = zlib.decompressobj(31)
        try:
            text += member.decompress(data)
        except zlib.error:
            break
        data = member.unused_data
    at = 0
    while text.startswith(b"WARC/", at):
        end = text.find(b"\r\n\r\n", at)
        header = text[at: end + 2].decode()
        size = brute.content_length(header)
        if end < 0 or size is None or len(text) < end + 4 + size:
            return
        yield header, text[end + 4: end + 4 + size]
        at = end + 4 + size + 4


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_final_table_from_files(spark, data_dir, tmp_path, size):
    root = os.path.join(data_dir, size)
    held = {r["path"]: r["content"] for r in brute.rows(root, "crawl_files")}
    ids = {r["crawl_id"] for r in brute.rows(root, "crawl_catalog") if "2024-01-01T00:00:00" <= r["from_text"] <= "2025-01-01T00:00:00"}
    wet = {line.strip() for path, data in held.items() if path.endswith("/wet.paths.gz") and path.split("/")[1] in ids
           for line in gzip.decompress(data).decode().split("\n") if line.strip()}
    wat = {p.replace("/wet/", "/wat/").replace(".warc.wet.gz", ".warc.wat.gz") for p in wet}
    for table, paths in (("wet_records", wet), ("wat_records", wat)):
        rows = [{"archive_path": p, "record_idx": i, "header_text": h, "payload": b if table == "wet_records" else b.decode()}
                for p in sorted(paths & set(held)) for i, (h, b) in enumerate(_plain_records(held[p]))]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    shutil.copy(f"{root}/topic_terms.parquet", tmp_path)
    want = Counter(tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in brute.final_rows(str(tmp_path)))
    got = FP.build_final_table_from_files(spark, root)
    assert Counter(tuple(sorted(r.asDict().items())) for r in got.collect()) == want and want


def test_statuses_of_a_study_from_files(spark, sf001, tmp_path):
    topics = {"solar": ["solar"]}
    wet, wat = FP._archives_of(spark, sf001, 2024, 2025)
    tables = FP.build_from_archives(wet, wat, topics, str(tmp_path / "study"))
    rows = spark.read.parquet(tables.archives).collect()
    listed = wet.count() + wat.count()
    assert len(rows) == len({r.archive_path for r in rows}) == listed
    assert {r.status for r in rows} == {"ok", "partial", "failed"} or {r.status for r in rows} == {"ok", "failed"}
    assert all((r.records > 0) == (r.status != "failed") for r in rows)


def test_staging_copies_readable_files_and_skips_present_ones(spark, sf001, capsys):
    got = {r["path"].rsplit("/", 1)[1]: r["status"]
           for r in MP.stage_wat_files(spark, sf001, crawl="WEBX-2024-49").collect()}
    # The first file has only a .part leftover in storage, so it is copied.
    assert got == {"WEBX-20241202201357-00000009.warc.wat.gz": "copied",
                   "WEBX-20241202201357-00090001.warc.wat.gz": "failed"}
    assert "1 succeeded, 1 failed" in capsys.readouterr().out
    present = {r["status"] for r in MP.stage_wat_files(spark, sf001, crawl="WEBX-2023-01").collect()}
    assert "present" in present
