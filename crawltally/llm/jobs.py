"""Corpus jobs over a folder of tables: ``documents (doc_id, text, source, ...)``,
``labels (doc_id, quality, toxic)``, ``benchmark (item_id, text)``,
``embeddings (vec_id, embedding)`` and ``conversations (conv_id, turn, role, text)``.

Each job takes a session and the folder and returns a table. The operators in
this package take any DataFrame and have the parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.llm import (
    decontamination, infill, licenses, mixing, paragraphs, personal_data, quality, repeats, simhash, toxicity, whitening)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document: a hash of its id, so it never changes."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id of its group of near copies."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", simhash.fingerprint_text(F.col("fp")).alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score; a fifth of the labels is held out."""
    docs, held_out = table(spark, folder, "documents"), _fold(5) == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality.fit_quality(docs, labels).score(F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edit distance."""
    found = decontamination.benchmark_matches(F.col("text"), table(spark, folder, "benchmark"))
    return table(spark, folder, "documents").select("doc_id", F.inline(found)).withColumnRenamed("item", "item_id")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their position in a mix that lifts small sources."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when all strings of 400 bytes that occur twice go."""
    return repeats.remove_repeats(table(spark, folder, "documents")).select(
        "doc.doc_id", F.octet_length(F.coalesce("doc.text", F.lit(""))).cast("long").alias("n_bytes"),
        F.col("cut.removed").alias("n_removed"), F.col("cut.runs").alias("n_spans"), F.sha2("cut.kept", 256).alias("kept_sha256"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in each document."""
    found = licenses.find_licenses(table(spark, folder, "documents"))
    starts, names, notices = F.col("names.start"), F.col("names.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, notices)), ",").alias("labels"), "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score with the examples behind it; a third of
    the labels is held out."""
    docs, held_out = table(spark, folder, "documents"), _fold(3) == 1
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.evidence")


def find_repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs with near-equal ones in the corpus, and which of them can go."""
    return paragraphs.repeated_paragraphs(table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the 16 directions of most variance, scaled to variance one."""
    return whitening.whiten(table(spark, folder, "embeddings")).select(
        "row.vec_id", "component", "n", F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", "explained", "identity_error")


def fill_in_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Each document cut and reordered for infilling, and read back from the result."""
    done = infill.fill_in_middle(table(spark, folder, "documents"))
    return done.select(
        "doc.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses, IP addresses, card, phone and account numbers and logins in each document."""
    found = table(spark, folder, "documents").select("doc_id", personal_data.find_personal_data(F.col("text")).alias("spans"))
    base = ("email", "ip", "card", "phone")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
