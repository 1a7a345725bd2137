"""Archive files: WARC, WET and WAT files read into record tables.

``read_archive_files`` turns a table of archive paths into the record table
every other operator reads (``archive_path, record_idx, header_text,
payload``) and, from the same read, one row per archive that says how far it
could be read. Each task streams its files one record at a time, so a file at
an address is never held whole and never copied to local disk. Gzip files may
hold one member per record or one for the whole file; plain files work too.
A record is its header block up to the first empty line, then exactly
``Content-Length`` payload bytes (page text may itself contain ``WARC/1.0``,
so the payload is never split on it), then the blank lines between records.

An archive is ``ok`` when it was read to its end, ``partial`` when it broke
off after some record, and ``failed`` without any. The record in which it
breaks off comes last, shorter than its ``Content-Length``. An unreadable
file is opened anew a limited number of times and read on from the record
where it failed.

``write_warc_files`` renders a record table back into gzip archive files,
one gzip member per record; each archive is written by one task.
"""

from __future__ import annotations

import gzip
import io
import os
import urllib.request
import zlib
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = "archive_path string, record_idx int, header_text string, payload binary"
#: Rows of ``read_archive_files``: records, with null status, and one row per archive with it.
READ_SCHEMA = f"{RECORD_SCHEMA}, status string, records long, error string"
READ_ERRORS = (OSError, EOFError, ValueError, zlib.error)
#: Bytes of payload that go back to Spark together, unless one record has more.
BATCH_BYTES = 8 << 20


def open_archive(path: str):
    """A binary stream of an archive file at a web address, a local path or a
    URI that pyarrow's file systems can open."""
    if path.startswith(("https://", "http://")):
        return urllib.request.urlopen(path, timeout=60)
    if "://" in path and not path.startswith("file:"):
        fs, inner = pafs.FileSystem.from_uri(path)
        return fs.open_input_stream(inner, compression=None)
    return open(path.replace("file:", "", 1), "rb")


@contextmanager
def new_file(path: str):
    """A stream to a new file at a local path or URI. The file gets its name only
    once it is complete; until then it ends in ``.part``."""
    fs, inner = pafs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path.replace("file:", "", 1)))
    fs.create_dir(os.path.dirname(inner), recursive=True)
    with fs.open_output_stream(f"{inner}.part", compression=None) as out:
        yield out
    fs.move(f"{inner}.part", inner)


def _decoded(raw):
    """A buffered stream of the archive bytes, gunzipped when gzip."""
    buf = raw if hasattr(raw, "peek") else io.BufferedReader(raw)
    if buf.peek(2)[:2] == b"\x1f\x8b":
        return gzip.GzipFile(fileobj=buf)  # buffers itself; another buffer would lose what precedes an error
    return buf


def _content_length(header: bytes) -> int | None:
    for line in header.split(b"\n"):
        name, sep, value = line.partition(b":")
        if sep and name.strip().lower() == b"content-length":
            try:
                return int(value.strip())
            except ValueError:
                return None
    return None


def _payload(stream, length: int | None) -> tuple[bytes, Exception | None]:
    """The payload as far as it can be read, and what ended it early."""
    if length is None:
        return b"", ValueError("record without a length")
    parts = []
    while length:
        try:
            part = stream.read1(min(length, 1 << 20))
        except READ_ERRORS as error:
            return b"".join(parts), error
        if not part:
            return b"".join(parts), EOFError("file ends within a record")
        parts.append(part)
        length -= len(part)
    return b"".join(parts), None


def iter_records(stream) -> Iterator[tuple[str, bytes, Exception | None]]:
    """``header_text, payload, error`` of every record of an open archive; with
    an error, the payload is incomplete and the record the last. Errors
    between records are raised."""
    error = None
    while error is None:
        line = stream.readline()
        while line in (b"\r\n", b"\n"):
            line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no archive record: {line[:40]!r}")
        header = []
        while line and line not in (b"\r\n", b"\n"):
            header.append(line)
            line = stream.readline()
        block = b"".join(header)
        payload, error = _payload(stream, _content_length(block))
        yield block.decode("utf-8", "replace"), payload, error


def _archive_rows(path: str, opened: Callable[[], object], attempts: int, on_error: str) -> Iterator[tuple]:
    """The rows of one archive (see ``READ_SCHEMA``)."""
    given, error, rest = 0, None, None
    for _ in range(attempts):
        error = rest = None
        try:
            with closing(opened()) as raw:
                for i, (header, payload, error) in enumerate(iter_records(_decoded(raw))):
                    if error:
                        rest = (path, i, header, payload, None, None, None)
                    elif i >= given:
                        yield path, i, header, payload, None, None, None
                        given = i + 1
        except READ_ERRORS as e:
            error = e
        if not error:
            break
    if not error and not given:
        error = EOFError("no records")
    if error and on_error == "fail":
        raise RuntimeError(f"{path} cannot be read: {error}")
    if rest:
        yield rest
    status = "failed" if not given and not rest else "partial" if error else "ok"
    yield path, None, None, None, status, given, error and f"{type(error).__name__}: {error}"


def _reader(root: str, opener: Callable[[str], object], attempts: int, on_error: str):
    kinds = (pa.string(), pa.int32(), pa.string(), pa.binary(), pa.string(), pa.int64(), pa.string())
    names = [field.split(" ")[0] for field in READ_SCHEMA.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for i, path in enumerate(batch.column(0).to_pylist()):
                if batch.num_columns > 1:
                    def opened(i=i, batch=batch):
                        return io.BytesIO(batch.column(1)[i].as_py() or b"")
                else:
                    def opened(path=path):
                        return opener(os.path.join(root, path) if root else path)
                for row in _archive_rows(path, opened, attempts, on_error):
                    rows.append(row)
                    size += len(row[3] or b"")
                    if size >= BATCH_BYTES or len(rows) >= 5000:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return read


def read_archive_files(files: DataFrame, root: str = "", tasks: int | None = None, attempts: int = 3,
                       on_error: str = "skip", opener: Callable[[str], object] = open_archive) -> DataFrame:
    """Records and statuses (``READ_SCHEMA``) of the archives in ``files``.

    With a column ``content``, the files' bytes are taken from there and each
    is read where its row lies. Otherwise ``archive_path`` is an address, or a
    path below ``root``, and the files are dealt to ``tasks`` tasks. An archive
    that cannot be read in ``attempts`` attempts ends the job if ``on_error``
    is ``fail``.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error is 'skip' or 'fail', not {on_error!r}")
    if "content" in files.columns:
        return files.select("archive_path", "content").mapInArrow(_reader(root, opener, 1, on_error), READ_SCHEMA)
    listed = files.select("archive_path").distinct()
    n = tasks or listed.sparkSession.sparkContext.defaultParallelism
    return listed.repartition(n, "archive_path").mapInArrow(_reader(root, opener, attempts, on_error), READ_SCHEMA)


def only_records(read: DataFrame) -> DataFrame:
    """The record table within what ``read_archive_files`` returns."""
    return read.where("status is null").select("archive_path", "record_idx", "header_text", "payload")


def write_warc_files(records: DataFrame, root: str) -> DataFrame:
    """Write each archive of a record table as a gzip file under ``root``
    (at its archive path), records in ``record_idx`` order; returns
    ``archive_path, records`` per file written."""

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("record_idx")
        path = pdf["archive_path"].iloc[0]
        with new_file(os.path.join(root, path)) as fh:
            for header, payload in zip(pdf["header_text"], pdf["payload"]):
                head = header.encode("utf-8")
                body = bytes(payload)
                length = _content_length(head)
                # A record cut short ends its file: no trailer after it.
                trailer = b"\r\n\r\n" if length is None or len(body) >= length else b""
                fh.write(gzip.compress(head + b"\r\n" + body + trailer))
        return pd.DataFrame({"archive_path": [path], "records": [len(pdf)]})

    cols = records.select("archive_path", "record_idx", "header_text", F.col("payload").cast("binary").alias("payload"))
    return cols.dropDuplicates(["archive_path", "record_idx"]).groupBy("archive_path").applyInPandas(
        write, "archive_path string, records long"
    )
