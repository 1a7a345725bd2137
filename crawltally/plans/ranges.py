"""Stored tables that are kept up range by range.

* ``store_records``: the records of all listed archives laid out by range, so
  that an ingest of one range opens that range's files only.
* ``ingest_mentioned_metadata``: WAT metadata of pages that mention a topic,
  and of no others.
* ``add_topic``: count a further topic in tables that were ingested without it.

All of them replace whole ranges, and note a range as finished only after its
rows are stored. A run that stopped is continued by starting it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.functions.urls import wat_path_of
from crawltally.plans import ingest as I
from crawltally.plans.common import materialize, study, topics_of, work_dir
from crawltally.sinks import ledger as LG
from crawltally.sinks.tables import BATCH, read_batches, replace_ranges
from crawltally.sources.archives import parse_records, single_copies
from crawltally.sources.tables import RangedStudy, Sample, Study

RECORD_COLS = ["archive_path", "record_idx", "header_text", "payload"]


def store_records(s: Study, out: str, width: int, ranges: DataFrame | None = None, kinds=("wet", "wat")) -> RangedStudy:
    """Write the records of the listed archives below ``out`` by range; returns
    the study that reads them from there. ``ranges (batch_id)`` limits the run
    to those ranges, whose stored records are replaced."""
    paths = I.sampled_paths(s, Sample(width=width), ranges)
    names = [r[BATCH] for r in paths.select(BATCH).distinct().collect()]  # one short row per range
    for kind in kinds:
        path = F.col("archive_path") if kind == "wet" else wat_path_of("archive_path")
        listed = F.broadcast(paths.where("archive_path is not null").select(path.alias("archive_path"), BATCH))
        records = s.wet_records if kind == "wet" else s.wat_records
        own = single_copies(records.select(*RECORD_COLS).join(listed.select("archive_path"), "archive_path", "left_semi"))
        # An archive's records lie together, so their payloads need not be moved.
        replace_ranges(own.join(listed, "archive_path"), f"{out}/{kind}", names, gather=False)
    return RangedStudy(s.spark, s.root, out, width)


def ingest_mentioned_metadata(spark: SparkSession, s: Study, mentions: DataFrame, out: str, sample: Sample,
                              ranges: DataFrame | None = None) -> I.IngestResult:
    """Store the metadata rows whose page occurs in ``mentions (batch_id,
    refers_to)`` within the same range, below ``out`` like ``ingest_metadata``.

    The rows meet the mentions before anything is written; on large tables
    Spark first drops most of them with a Bloom filter of the mentions' keys.
    What the ledger and the list of failures need comes from the record
    headers and payload lengths, without parsing.
    """
    params = LG.params_text(sample.first, sample.step, sample.width, None)
    LG.check_params(spark, f"{out}/ledger", params)
    paths = I.sampled_paths(s, sample, ranges).withColumn("wat_path", wat_path_of("archive_path"))
    s = s.of_ranges(paths, sample)
    listed = F.broadcast(paths.select(F.col("wat_path").alias("archive_path"), BATCH))
    plain = parse_records(s.wat_records.join(listed, "archive_path"), keep_payload=False, extra=[BATCH])
    records = materialize(plain.groupBy(BATCH, "archive_path", "record_idx").agg(F.max("complete").alias("complete"))
                          .groupBy(BATCH, "archive_path", "complete").agg(F.count("*").alias("n")), "wat-files")
    per = records.where("complete").groupBy(BATCH).agg(F.sum("n").alias("scanned"))

    keys = mentions.where("refers_to is not null").select(BATCH, "refers_to").distinct()
    rows = I.metadata_records(s, paths).where("response").join(keys, [BATCH, "refers_to"], "left_semi")
    names = [r[BATCH] for r in paths.select(BATCH).distinct().collect()]  # one short row per range
    replace_ranges(rows.select(*I.METADATA_COLS), f"{out}/table", names)
    kept = read_batches(spark, f"{out}/table").groupBy(BATCH).agg(F.count("*").alias("kept"))
    stats = paths.select(BATCH).distinct().join(per, BATCH, "left").join(kept, BATCH, "left").select(
        BATCH, F.coalesce("scanned", F.lit(0)).alias("scanned"), (F.coalesce("scanned", F.lit(0)) - F.coalesce("kept", F.lit(0))).alias("unmatched"))
    replace_ranges(_failures(records, paths), f"{out}/failures", names)
    LG.record_batches(stats, f"{out}/ledger", params, "wat")
    return I.IngestResult(f"{out}/table", f"{out}/ledger", f"{out}/failures")


def _failures(files: DataFrame, paths: DataFrame) -> DataFrame:
    """``batch_id, archive_path, kind, status, records`` of WAT files without
    records, or with an incomplete one."""
    found = files.groupBy("archive_path").agg(
        F.coalesce(F.sum(F.when(F.col("complete"), F.col("n"))), F.lit(0)).alias("records"), F.min("complete").alias("whole"))
    status = F.when(F.col("whole").isNull(), "failed").when(~F.col("whole"), "partial")
    return paths.where("wat_path is not null").select(BATCH, F.col("wat_path").alias("archive_path")).join(found, "archive_path", "left").select(
        BATCH, "archive_path", F.lit("wat").alias("kind"), status.alias("status"), F.coalesce("records", F.lit(0)).alias("records")
    ).where("status is not null")


def add_topic(spark: SparkSession, s: Study, topic: str, topics: dict, tables: dict[str, str], sample: Sample, most: int | None = None) -> int:
    """Count ``topic`` in stored tables that were ingested with all ``topics`` but it.

    ``tables`` names the folders ``mentions`` (as ``ingest_mentions`` leaves
    it), ``metadata`` and ``final`` (the stored rows). Only the new topic is
    searched for. The ledger tells which ranges have it; at most ``most``
    others are done now. Returns how many are left: call it again until none is.
    """
    before = {t: aliases for t, aliases in topics.items() if t != topic}
    old, new = (LG.params_text(sample.first, sample.step, sample.width, t) for t in (before, topics))
    ledger = LG.read_ledger(spark, f"{tables['mentions']}/ledger")
    if ledger.where(~F.col("params").isin(old, new)).limit(1).collect():
        raise ValueError(f"{tables['mentions']} was not ingested with all topics but {topic!r}")
    pending = sorted(r[BATCH] for r in ledger.where(F.col("params") == old).select(BATCH).collect())  # one short row per range
    now = pending[:most]
    if not now:
        return 0
    paths = I.sampled_paths(s, sample, spark.createDataFrame([(r,) for r in now], f"{BATCH} string"))
    found = I.mention_rows(I.mention_records(s.of_ranges(paths, sample), {topic: topics[topic]}, paths), {topic: topics[topic]})
    stored = read_batches(spark, f"{tables['mentions']}/table").where(F.col(BATCH).isin(*now)).select(*I.MENTION_COLS, *before)
    a, b = stored.alias("a"), found.alias("b")
    both = a.join(b, (F.col(f"a.{BATCH}") == F.col(f"b.{BATCH}")) & F.col("a.warc_id").eqNullSafe(F.col("b.warc_id")), "full")
    known = F.col(f"a.{BATCH}").isNotNull()
    # Stored before it replaces the rows that it is made from.
    rows = materialize(both.select(
        *[F.when(known, F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in I.MENTION_COLS],
        *[F.coalesce(F.col(f"b.{t}" if t == topic else f"a.{t}"), F.lit(0)).alias(t) for t in topics]), "mentions")
    replace_ranges(rows, f"{tables['mentions']}/table", now)
    metadata = read_batches(spark, tables["metadata"]).where(F.col(BATCH).isin(*now))
    replace_ranges(I.final_rows(rows, metadata), tables["final"], now)
    matched = rows.groupBy(BATCH).count()
    stats = ledger.where(F.col(BATCH).isin(*now)).select(BATCH, "scanned").join(matched, BATCH, "left").select(
        BATCH, "scanned", (F.col("scanned") - F.coalesce("count", F.lit(0))).alias("unmatched"))
    LG.record_batches(materialize(stats, "ledger"), f"{tables['mentions']}/ledger", new, "wet")
    return len(pending) - len(now)


def store_records_by_range(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """Store all listed records by range, and say what each range holds."""
    stored = store_records(study(spark, root), work_dir(spark, "records"), width)
    held = [stored.stored(kind).select(BATCH, F.lit(kind).alias("kind"), "archive_path", F.octet_length("payload").alias("size")) for kind in ("wet", "wat")]
    return held[0].unionByName(held[1]).groupBy(BATCH, "kind").agg(
        F.count_distinct("archive_path").alias("files"), F.count("*").alias("records"), F.sum("size").cast("long").alias("payload_bytes"))


def ingest_metadata_mentioned_only(spark: SparkSession, root: str, first: int = 0, last: int | None = None, step: int = 1,
                                   width: int = 10) -> DataFrame:
    """Ingest mentions, then the metadata of the mentioned pages; returns the latter."""
    s, sample, out = study(spark, root), Sample(first, last, step, width), work_dir(spark, "mentioned")
    mentions = I.ingest_mentions(spark, s, f"{out}/mentions", topics_of(s), sample)
    done = ingest_mentioned_metadata(spark, s, read_batches(spark, mentions.table), f"{out}/metadata", sample)
    return read_batches(spark, done.table).select(*I.METADATA_COLS)


def add_topic_to_tables(spark: SparkSession, root: str, first: int = 0, last: int | None = None, step: int = 1,
                        width: int = 10) -> DataFrame:
    """Ingest all topics but the last, add that one, and return the final table."""
    s, sample, out = study(spark, root), Sample(first, last, step, width), work_dir(spark, "grown")
    topics = topics_of(s)
    *before, added = topics
    mentions = I.ingest_mentions(spark, s, f"{out}/mentions", {t: topics[t] for t in before}, sample)
    metadata = I.ingest_metadata(spark, s, f"{out}/metadata", sample)
    I.build_final_table(spark, mentions.table, metadata.table, f"{out}/final", [r[BATCH] for r in metadata.ranges])
    tables = {"mentions": f"{out}/mentions", "metadata": metadata.table, "final": f"{out}/final"}
    while add_topic(spark, s, added, topics, tables, sample):
        pass
    return read_batches(spark, tables["final"]).select(*I.FINAL_COLS, *topics, "title", "uri", "host", "path")
