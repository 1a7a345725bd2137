"""Archive records: the WET, WAT and WARC records of listed archive files.

A record table holds one row per record of an archive file: ``archive_path``
(the manifest path of the file), ``record_idx`` (0-based position in the
file), ``header_text`` (the raw WARC header block) and ``payload`` (the record
body: bytes for WET, one JSON document for WAT). A file listed in a manifest
but absent from the table could not be fetched; a file whose last payload is
shorter than its ``Content-Length`` was truncated. Rows equal on
``(archive_path, record_idx)`` are copies of one record and count once.

* ``parse_records``: header fields, ``content_length`` and ``complete``.
* ``read_archives``: records of a table of paths, plus ``archive_status``:
  one status row per path, ``ok``, ``partial`` or ``failed``.
* ``records_at``: the records at given positions of every archive, flagged
  when their type is not the one the archive kind should hold.
* ``read_wat_lines``: WAT records as the lines a line-oriented job reads.

Every archive is scanned once per query; status and records come from the
same scan, and copies are merged after projecting away the payload whenever
the payload is not part of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.functions.headers import header_columns
from crawltally.functions.text import utf8_replaced

RECORD_KEY = ["archive_path", "record_idx"]

#: The record types each archive kind is expected to hold.
EXPECTED_TYPE = {"wet": ("conversion",), "wat": ("metadata",), "warc": ("request", "response")}


def parse_records(records: DataFrame, keep_payload: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """``*extra, archive_path, record_idx, warc_type, warc_id, refers_to,
    warc_date, target_uri, content_length, complete[, payload]`` of a record
    table."""
    complete = F.coalesce(F.octet_length("payload") == F.col("content_length"), F.lit(False))
    parsed = records.select(*extra, "archive_path", "record_idx", *header_columns("header_text"), "payload")
    cols = [*extra, *RECORD_KEY, "warc_type", "warc_id", "refers_to", "warc_date", "target_uri", "content_length",
            complete.alias("complete")]
    if keep_payload:
        cols.append("payload")
    return parsed.select(*cols)


def manifest_paths(lines: DataFrame, kinds: Sequence[str] = ("wet", "wat")) -> DataFrame:
    """``archive_path, kind``: distinct trimmed non-blank manifest paths."""
    from crawltally.sources.manifests import strip_blank

    return (
        lines.filter(F.col("kind").isin(*kinds))
        .select(strip_blank(F.col("path")).alias("archive_path"), "kind")
        .filter(F.col("archive_path") != "")
        .dropDuplicates(["archive_path"])
    )


def single_copies(records: DataFrame) -> DataFrame:
    """``records`` with one of each record's copies.

    Copies come with whole archives that were listed or stored twice. A scan of
    the record keys alone finds those archives; only their payloads are shuffled.
    """
    keys = records.groupBy(*RECORD_KEY).count().where("count > 1")
    # One short row per archive file, as in all lists of archives.
    twice = F.broadcast(keys.select("archive_path").distinct())
    return records.join(twice, "archive_path", "left_anti").unionByName(
        records.join(twice, "archive_path", "left_semi").dropDuplicates(RECORD_KEY))


def _all_records(wet_records: DataFrame, wat_records: DataFrame) -> DataFrame:
    cols = ["archive_path", "record_idx", "header_text"]
    return wet_records.select(*cols, F.col("payload").cast("binary").alias("payload")).unionByName(
        wat_records.select(*cols, F.col("payload").cast("binary").alias("payload"))
    )


def read_archives(paths: DataFrame, wet_records: DataFrame, wat_records: DataFrame) -> DataFrame:
    """Records of the archives listed in ``paths`` (column ``archive_path``),
    each record once, with parsed headers and the payload bytes unchanged."""
    # One short row per archive file: broadcast, so that payloads of other files never move.
    listed = F.broadcast(paths.select("archive_path").distinct())
    records = _all_records(wet_records, wat_records).join(listed, "archive_path", "left_semi")
    return parse_records(single_copies(records))


def record_summary(records: DataFrame) -> DataFrame:
    """Per archive: ``records`` (distinct complete records) and ``incomplete``
    (whether any record is shorter or longer than its ``Content-Length``)."""
    per_record = (
        parse_records(records, keep_payload=False)
        .groupBy(*RECORD_KEY)
        .agg(F.max(F.col("complete").cast("int")).alias("_ok"), F.min(F.col("complete").cast("int")).alias("_all"))
    )
    return per_record.groupBy("archive_path").agg(
        F.sum("_ok").cast("long").alias("records"), (F.min("_all") == 0).alias("incomplete")
    )


def archive_status(paths: DataFrame, records: DataFrame) -> DataFrame:
    """``archive_path, status, records`` for every listed path.

    ``failed`` when the path has no record at all, ``partial`` when some
    record is incomplete, else ``ok``. ``records`` counts distinct complete
    records. Extra columns of ``paths`` (such as ``kind``) are kept.
    """
    summary = record_summary(records.join(paths.select("archive_path").distinct(), "archive_path", "left_semi"))
    joined = paths.join(summary, "archive_path", "left")
    status = (
        F.when(F.col("incomplete").isNull(), F.lit("failed"))
        .when(F.col("incomplete"), F.lit("partial"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("status", status).withColumn("records", F.coalesce(F.col("records"), F.lit(0)).cast("long")).drop(
        "incomplete"
    )


def records_at(records: DataFrame, kind: str, positions: Sequence[int]) -> DataFrame:
    """``archive_path, record_idx, warc_type, type_ok, payload_text`` of the
    records at the given 0-based positions of every archive of one kind."""
    want = [int(p) for p in positions]
    expected = EXPECTED_TYPE[kind]
    parsed = parse_records(records.filter(F.col("record_idx").isin(*want)))
    return (
        parsed.select(
            *RECORD_KEY,
            "warc_type",
            F.coalesce(F.lower("warc_type").isin(*expected), F.lit(False)).alias("type_ok"),
            utf8_replaced(F.col("payload").cast("binary")).alias("payload_text"),
        )
        .distinct()
    )


def read_wat_lines(wat_records: DataFrame, copies: bool = False) -> DataFrame:
    """``archive_path, record_idx, part, line_idx, line``: each record as its
    header lines, one blank line, its payload lines and two blank lines. With
    ``copies``, a record's copies give their lines too, and nothing is shuffled."""
    rec = wat_records.select(*RECORD_KEY, "header_text", "payload")
    rec = rec if copies else single_copies(rec)
    header = F.split(F.regexp_replace("header_text", r"\r?\n$", ""), r"\r?\n", -1)
    payload = F.split(F.col("payload"), r"\r?\n", -1)
    parts = F.concat(
        F.transform(header, lambda x, i: F.struct(F.lit("header").alias("part"), i.alias("line_idx"), x.alias("line"))),
        F.array(F.struct(F.lit("blank").alias("part"), F.lit(0).alias("line_idx"), F.lit("").alias("line"))),
        F.transform(payload, lambda x, i: F.struct(F.lit("payload").alias("part"), i.alias("line_idx"), x.alias("line"))),
        F.array(
            F.struct(F.lit("blank").alias("part"), F.lit(1).alias("line_idx"), F.lit("").alias("line")),
            F.struct(F.lit("blank").alias("part"), F.lit(2).alias("line_idx"), F.lit("").alias("line")),
        ),
    )
    return rec.select(*RECORD_KEY, F.inline(parts)).select(
        *RECORD_KEY, "part", F.col("line_idx").cast("int").alias("line_idx"), "line"
    )
