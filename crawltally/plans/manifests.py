"""Jobs over the crawl catalogue, the manifests and the archive files they list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.functions.urls import wat_path_of
from crawltally.operators import sampling as S
from crawltally.operators.positions import rank_within
from crawltally.sources import archives as A
from crawltally.sources import manifests as MF
from crawltally.plans.common import study
from crawltally.sources.ledger import finished_ranges


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return MF.read_catalog(study(spark, root).catalog)


def select_crawls(spark: SparkSession, root: str, min_year: int = 2024, max_year: int = 2025) -> DataFrame:
    return MF.select_crawls(study(spark, root).catalog, min_year, max_year)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return MF.read_manifest(study(spark, root).manifest_lines)


def concat_manifests(spark: SparkSession, root: str, kind: str = "wet") -> DataFrame:
    s = study(spark, root)
    return MF.concat_manifests(s.manifest_lines, s.catalog, kind)


def sample_manifest(spark: SparkSession, root: str, first: int = 3, last: int = 200, step: int = 4) -> DataFrame:
    s = study(spark, root)
    positions = MF.concat_manifests(s.manifest_lines, s.catalog, "wet")
    return S.sample_positions(positions, first, last, step).select("file_idx", "crawl_id", "archive_path")


def assign_batches(spark: SparkSession, root: str, width: int = 5, step: int = 3) -> DataFrame:
    s = study(spark, root)
    positions = MF.concat_manifests(s.manifest_lines, s.catalog, "wet")
    return S.assign_batches(positions, width, step).select("file_idx", "batch_id", "archive_path")


def pair_manifest(spark: SparkSession, root: str, base: str = "https://data.webx.example/") -> DataFrame:
    return MF.pair_manifest(study(spark, root).manifest_lines, base)


def first_rows(spark: SparkSession, root: str, n: int = 10, kind: str = "wat") -> DataFrame:
    """The first ``n`` lines of the crawl with the most lines of ``kind``.

    The crawl is picked by a one-row aggregate; its id is the one value
    brought to the driver, as a staging run receives it as an argument.
    """
    lines = study(spark, root).manifest_lines
    top = MF.busiest_crawl(lines, kind).collect()
    if not top:
        return spark.createDataFrame([], "rank int, path string")
    return MF.first_rows(lines, top[0]["crawl_id"], kind, n)


def discover_archives(
    spark: SparkSession, root: str, min_year: int = 2024, max_year: int = 2025, first: int = 0,
    last: int | None = None, step: int = 1,
) -> DataFrame:
    """WET paths of the crawls of the given years, numbered, sampled and
    paired with their WAT paths."""
    s = study(spark, root)
    crawls = MF.select_crawls(s.catalog, min_year, max_year).select("crawl_id", F.col("crawl_ord").alias("list_pos"))
    lines = s.manifest_lines.join(F.broadcast(crawls.select("crawl_id")), "crawl_id", "left_semi")
    positions = MF.concat_manifests(lines, crawls, "wet")
    sampled = S.sample_positions(positions, first, last, step)
    return sampled.select(
        F.col("file_idx").alias("position"), "crawl_id", F.col("archive_path").alias("wet_path"),
        wat_path_of("archive_path").alias("wat_path"),
    )


def _listed_paths(s) -> DataFrame:
    return A.manifest_paths(s.manifest_lines)


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return A.read_archives(_listed_paths(s), s.wet_records, s.wat_records)


def _all_records(s) -> DataFrame:
    cols = ["archive_path", "record_idx", "header_text", "payload"]
    return s.wet_records.select(*cols).unionByName(
        s.wat_records.select(*cols[:3], F.col("payload").cast("binary").alias("payload"))
    )


def archive_status(spark: SparkSession, root: str) -> DataFrame:
    """``archive_path, kind, status, records`` for every listed path."""
    s = study(spark, root)
    return A.archive_status(_listed_paths(s), _all_records(s))


def failed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed archives that could not be read (``failed``) or only in part."""
    return archive_status(spark, root).filter(F.col("status") != "ok").select("archive_path", "kind", "status", "records")


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl and kind: files listed, read fully, partly or not at all,
    and the complete records read."""
    s = study(spark, root)
    listed = s.manifest_lines.where(F.col("kind").isin("wet", "wat"))
    paths = listed.select("crawl_id", "kind", MF.strip_blank(F.col("path")).alias("archive_path")).where("archive_path <> ''").distinct()
    st = A.archive_status(paths, _all_records(s))
    return st.groupBy("crawl_id", "kind").agg(
        F.count(F.lit(1)).cast("long").alias("listed"),
        F.count_if(F.col("status") == "ok").cast("long").alias("ok"),
        F.count_if(F.col("status") == "partial").cast("long").alias("partial"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed"),
        F.sum("records").cast("long").alias("records"),
    )


def retry_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Failed or partial WET files with their manifest position, numbered in
    position order: the manifest of a retry run."""
    s = study(spark, root)
    positions = MF.concat_manifests(s.manifest_lines, s.catalog, "wet")
    first_pos = positions.groupBy("archive_path").agg(F.min("file_idx").alias("file_idx"))
    bad = failed_files(spark, root).filter(F.col("kind") == "wet").select("archive_path", "status")
    joined = first_pos.join(bad, "archive_path")
    return rank_within(joined, [], "file_idx", "retry_idx").select("retry_idx", "file_idx", "archive_path", "status")


def records_at(spark: SparkSession, root: str, positions=(0, 1, 5)) -> DataFrame:
    s = study(spark, root)
    return A.records_at(s.wet_records, "wet", positions).unionByName(A.records_at(s.wat_records, "wat", positions))


def pending_batches(
    spark: SparkSession, root: str, first: int = 0, last: int = 60, step: int = 1, width: int = 5
) -> DataFrame:
    """Ranges of the sample that the run ledger does not list as finished,
    with their number of sampled positions."""
    s = study(spark, root)
    positions = MF.concat_manifests(s.manifest_lines, s.catalog, "wet")
    window = positions.filter((F.col("file_idx") >= first) & (F.col("file_idx") < last))
    sampled = S.assign_batches(window, width, step)
    done = finished_ranges(s.run_ledger)
    return (
        sampled.join(done, "batch_id", "left_anti")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).cast("long").alias("files"))
    )


def stage_wat_files(spark: SparkSession, root: str, crawl: str | None = None, n: int = 10,
                    target_dir: str = "/data/wat/") -> DataFrame:
    """Stage the first ``n`` WAT archives of a crawl: skip those already
    fully present, copy the readable ones, report the others as failed.

    ``crawl`` defaults to the crawl with the most WAT lines. The archives
    are rendered as files from the WAT record table under a fresh folder,
    and staged into ``<that folder>/staged`` + ``target_dir``; the result is
    the plan's ``path, target, status`` after the copies. Prints how many
    files are there now and how many failed.
    """
    from crawltally.plans.common import materialize, work_dir
    from crawltally.sinks.staging import copy_archives, staging_plan
    from crawltally.sources.warc_files import write_warc_files

    s = study(spark, root)
    if crawl is None:
        top = MF.busiest_crawl(s.manifest_lines, "wat").collect()
        if not top:
            return spark.createDataFrame([], "path string, target string, status string")
        crawl = top[0]["crawl_id"]
    plan = staging_plan(s.manifest_lines, s.staged_listing, s.table("wat_records"), crawl, n, target_dir)
    base = work_dir(spark, "staging")
    wanted = plan.filter(F.col("status") == "copied").select(F.col("path").alias("archive_path"))
    sources = s.table("wat_records").join(wanted, "archive_path", "left_semi")
    write_warc_files(sources, f"{base}/source").write.format("noop").mode("overwrite").save()
    # Stored: reading the result again must not copy again.
    done = materialize(copy_archives(plan, f"{base}/source", f"{base}/staged"), "staged")
    totals = done.agg(F.count_if(F.col("status") != "failed").alias("staged"), F.count_if(F.col("status") == "failed").alias("failed")).first()
    print(f"staged WAT files: {totals['staged']} succeeded, {totals['failed']} failed")
    return done
