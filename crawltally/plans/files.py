"""The final page table straight from a crawl host's files.

A table of files (``path, content``) holds what the host serves: the crawl
catalogue ``crawls.json``, gzip path lists below each crawl's folder, and the
WET and WAT archives that the lists name. ``spark.read.format("binaryFile")``
makes such a table from a folder. Archives can also stay where they are: a
table of addresses works as well, and then no file is ever held whole.

Each archive is read once. That read gives its page rows and its status row,
written together into a table split in two parts, so that a page table never
lacks the account of what could not be read.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.functions.counting import counted
from crawltally.functions.dates import date_part_columns
from crawltally.functions.urls import wat_path_of
from crawltally.operators import metadata as W
from crawltally.operators.joins import join_pages
from crawltally.operators.mentions import any_mention, is_conversion, lowered_text
from crawltally.plans.common import study, topics_of, work_dir
from crawltally.sources.archives import parse_records
from crawltally.sources.manifests import select_crawls, strip_blank
from crawltally.sources.warc_files import only_records, read_archive_files

STATUS = ["archive_path", "status", "records", "error"]
#: The two parts of a table written by one read of archives.
PAGES, ARCHIVES = "pages", "archives"


@dataclass(frozen=True)
class StoredStudy:
    """The folders that ``build_from_archives`` wrote."""

    mentions: str
    metadata: str
    final: str
    archives: str


def gunzipped(content: Column) -> Column:
    """The text in a gzip file, in one member or many, as far as it can be read;
    empty if it is none."""

    @F.arrow_udf("string")
    def of(files: pa.Array) -> pa.Array:
        out = []
        for file in files:
            data, parts = file.as_py() or b"", []
            try:
                while data:
                    member = zlib.decompressobj(31)
                    parts.append(member.decompress(data))
                    data = member.unused_data.lstrip(b"\0")
            except zlib.error:
                pass
            out.append(b"".join(parts).decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return of(content)


def catalog_in(files: DataFrame) -> DataFrame:
    """``crawl_id, list_pos, from_text`` of the crawls in ``crawls.json``."""
    listed = files.where("path = 'crawls.json'").select(
        F.from_json(F.col("content").cast("string"), "array<struct<id: string, `from`: string>>").alias("crawls"))
    return listed.select(F.posexplode("crawls").alias("list_pos", "crawl")).select(
        F.col("crawl.id").alias("crawl_id"), "list_pos", F.col("crawl.from").alias("from_text"))


def listed_archives(files: DataFrame, crawls: DataFrame) -> DataFrame:
    """``archive_path``: the WET archives that the path lists of ``crawls
    (crawl_id)`` name, each once."""
    named = F.regexp_extract("path", r"^crawl-data/([^/]+)/(?:.*/)?wet\.paths\.gz$", 1)
    lists = files.select(named.alias("crawl_id"), "content").where("crawl_id <> ''").join(F.broadcast(crawls.select("crawl_id")), "crawl_id", "left_semi")
    lines = lists.select(F.explode(F.split(gunzipped(F.col("content")), "\n")).alias("line"))
    return lines.select(strip_blank(F.col("line")).alias("archive_path")).where("archive_path <> ''").distinct()


def mention_part(read: DataFrame, topics: dict) -> DataFrame:
    """Mention rows and status rows of WET archives as they were read."""
    kept = ["part", *STATUS, "record_idx", "warc_id", "refers_to", "year", "month", "day"]
    parsed = parse_records(read, extra=["status", "records", "error"])
    text = F.when(is_conversion(parsed), lowered_text("payload"))
    part = F.when(F.col("status").isNull(), PAGES).otherwise(ARCHIVES)
    rows = counted(parsed.select("*", part.alias("part"), *date_part_columns("warc_date"), text.alias("text")), F.col("text"), topics, kept)
    return rows.where(F.col("status").isNotNull() | any_mention(list(topics)))


def metadata_part(read: DataFrame) -> DataFrame:
    """Metadata rows and status rows of WAT archives as they were read."""
    part = F.when(F.col("status").isNull(), PAGES).otherwise(ARCHIVES)
    parsed = W.parse_wat(read.select("*", part.alias("part")).withColumn("payload", F.col("payload").cast("string")), ("part", *STATUS[1:]))
    response = F.col("complete") & F.col("valid") & W.wj.has_response_metadata("payload", F.col(W.PARSED))
    return W.metadata_columns(parsed.where(F.col("status").isNotNull() | response))


def _write_parts(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").partitionBy("part").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_from_archives(wet: DataFrame, wat: DataFrame, topics: dict, out: str, **reading) -> StoredStudy:
    """Read the WET and WAT archives (``archive_path[, content]``), and write
    mention, metadata and final tables and a table of archive statuses below
    ``out``. ``reading`` goes to ``read_archive_files``: attempts per archive,
    and whether an unreadable one ends the job."""
    tables = StoredStudy(*(f"{out}/{name}" for name in ("mentions", "metadata", "final", "archives")))
    mentions = _write_parts(mention_part(read_archive_files(wet, **reading), topics), tables.mentions)
    metadata = _write_parts(metadata_part(read_archive_files(wat, **reading)), tables.metadata)
    pages = [t.where(F.col("part") == PAGES) for t in (mentions, metadata)]
    final = join_pages(pages[0].select("warc_id", "refers_to", "year", "month", "day", *topics),
                       pages[1].select("warc_id", "refers_to", "title", "uri", "host", "path"))
    final.write.mode("errorifexists").parquet(tables.final)
    statuses = [t.where(F.col("part") == ARCHIVES).select(F.lit(kind).alias("kind"), *STATUS) for t, kind in ((mentions, "wet"), (metadata, "wat"))]
    statuses[0].unionByName(statuses[1]).write.mode("errorifexists").parquet(tables.archives)
    return tables


def _archives_of(spark: SparkSession, root: str, min_year: int, max_year: int) -> tuple[DataFrame, DataFrame]:
    """The WET and WAT archives of the crawls that began in the given years, with
    their bytes; null where the host lacks the file."""
    files = study(spark, root).table("crawl_files")
    wet = listed_archives(files, select_crawls(catalog_in(files), min_year, max_year))
    held = files.withColumnRenamed("path", "archive_path")
    # Paths are one short row per archive; the archives stay where Spark reads them.
    return tuple(
        held.join(F.broadcast(paths), "archive_path", "left_semi").unionByName(
            paths.join(held.select("archive_path"), "archive_path", "left_anti").withColumn("content", F.lit(None).cast("binary")))
        for paths in (wet, wet.select(wat_path_of("archive_path").alias("archive_path")).distinct()))


def build_final_table_from_files(spark: SparkSession, root: str, min_year: int = 2024, max_year: int = 2025,
                                 on_error: str = "skip") -> DataFrame:
    """The final page table of the crawls that began in the given years, from the
    files in ``crawl_files``; prints how many archives could be read."""
    topics = topics_of(study(spark, root))
    tables = build_from_archives(*_archives_of(spark, root, min_year, max_year), topics, work_dir(spark, "from-files"), on_error=on_error)
    for r in spark.read.parquet(tables.archives).groupBy("kind", "status").agg(F.count("*").alias("n"), F.sum("records").alias("records")).collect():
        print(f"{r['kind']} archives {r['status']}: {r['n']} with {r['records']} records")
    return spark.read.parquet(tables.final)


def read_host_archives(spark: SparkSession, root: str) -> DataFrame:
    """The records of all archives in ``crawl_files``, with parsed headers."""
    files = study(spark, root).table("crawl_files").where(r"path rlike '\\.warc\\.(wet|wat)\\.gz$'")
    return parse_records(only_records(read_archive_files(files.withColumnRenamed("path", "archive_path"))))
