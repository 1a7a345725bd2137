"""From raw documents to a training mix, in five stages.

Documents of low quality go; one of each group of near duplicates stays; long
strings and passages that still repeat are cut out; documents with benchmark
items go; the rest is put in an order in which sources keep to target weights.

Each stage takes a session, the documents so far and the folder of tables, and
returns documents with the same columns; the last adds their place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.llm import decontamination, mixing, quality, repeats, simhash
from crawltally.llm.jobs import table
from crawltally.llm.storage import stored

#: Quality score below which a document goes.
LEAST_QUALITY = 0.3
#: Words of a passage that may not repeat; strings of 400 bytes may not either.
PASSAGE_WORDS = 50


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality.fit_quality(docs, labels).score(F.col("text")) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without their repeated strings and passages; a document left with no text goes."""
    cut = repeats.remove_repeats(docs, words=PASSAGE_WORDS, whole_characters=True).where("cut.removed = 0 or octet_length(cut.kept) > 0")
    text = F.when(F.col("cut.removed") > 0, F.col("cut.kept").cast("string")).otherwise(F.col("doc.text"))
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("cut.removed") > 0, F.length("text").cast("long")).otherwise(columns["n_chars"])
    return cut.withColumn("text", text).select(*[value.alias(c) for c, value in columns.items()])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return docs.where(F.size(decontamination.benchmark_matches(F.col("text"), table(spark, sf_dir, "benchmark"))) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs).repartitionByRange("mix_position").sortWithinPartitions("mix_position")


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated strings", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES):
            docs = stored(docs, "documents")
    return docs
