"""Page language from page text: a multinomial naive Bayes over words.

Training labels come from the WAT metadata record of each capture (its first
``languages-cld2`` code); the model learns, per language, how often each
word occurs, and predicts the language of any page from its text alone, so
pages without metadata get a language too.

With add-one smoothing a word that a language has ``n`` times weighs
``log(n + 1) - log(total + vocabulary)`` there. The second part is the same for
every word, so the model keeps ``log(n + 1)`` only, its *gain*: zero for words
that the language lacks, and for those absent from training.

* Training sums word counts per word and language. Only the per-language
  scalars (vocabulary size, word totals, document counts: a few numbers per
  language) reach the driver.
* Scoring adds up gains per record. The most frequent words, up to
  ``BROADCAST_BYTES`` of them, are broadcast, so that their gains are added
  where the text is read. Only the occurrences of rarer words are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SPLIT = r"[^\p{L}\p{M}]+"
MAX_LANGUAGES = 1000
#: About how much of the model is broadcast.
BROADCAST_BYTES = 32 << 20


def text_words(texts: DataFrame, *columns: str) -> DataFrame:
    """``*columns, word`` for every word of ``text`` (decoded and lower-cased)."""
    return texts.select(*columns, F.explode(F.split("text", WORD_SPLIT)).alias("word")).where("word != ''")


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, label, n`` of ``label, text`` rows; those without a label are not read."""
    return text_words(texts.where("label is not null"), "label").groupBy("word", "label").agg(F.count("*").alias("n"))


@dataclass
class Model:
    languages: list[str]
    common: DataFrame  # word, g_0 .. g_{k-1}: gains of the most frequent words
    rare: DataFrame | None  # those of all others, if there are any
    priors: list[float]  # log prior, per language
    norms: list[float]  # log(total + vocabulary), per language


def fit(texts: DataFrame, counts: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> Model:
    """Fit from ``label, text`` rows and their ``word_counts``, both stored:
    they are read several times."""
    # One row per language.
    docs = {r["label"]: r["count"] for r in texts.where("label is not null").groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(docs) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not docs:
        raise ValueError("no labelled records to learn from")
    langs = sorted(docs)
    totals = {r["label"]: r["total"] for r in counts.groupBy("label").agg(F.sum("n").alias("total")).collect()}
    of_lang = [F.sum(F.when(F.col("label") == F.lit(lang), F.col("n")).otherwise(F.lit(0))) for lang in langs]
    words = counts.groupBy("word").agg(F.sum("n").alias("n"), *[F.log(n + F.lit(1)).alias(f"g_{i}") for i, n in enumerate(of_lang)])
    sizes = counts.groupBy("word").agg(F.sum("n").alias("n"))
    vocab = sizes.count()
    most = max(broadcast_bytes // (8 * len(langs) + 64), 1)
    common, rare = words, None
    if vocab > most:
        least = sizes.agg(F.percentile_approx("n", 1 - most / vocab, 100000)).first()[0]
        common, rare = words.where(F.col("n") > least), words.where(F.col("n") <= least).drop("n")
    priors = [math.log(docs[lang] / sum(docs.values())) for lang in langs]
    norms = [math.log(max(totals.get(lang, 0) + vocab, 1)) for lang in langs]
    return Model(langs, common.drop("n"), rare, priors, norms)


def _argmax(scores: list[Column], languages: list[str]) -> Column:
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    pick = None
    for s, lang in zip(scores, languages):
        pick = F.when(s == best, F.lit(lang)) if pick is None else pick.when(s == best, F.lit(lang))
    return pick


def predict(texts: DataFrame, model: Model) -> DataFrame:
    """``texts`` (``record``, a number of its own for each row, and ``text``)
    without the text and with a ``predicted`` language: the one with the
    highest posterior given the words."""
    gains = [f"g_{i}" for i in range(len(model.languages))]
    words, common = text_words(texts, "record"), F.broadcast(model.common)
    sums = [F.sum(g).alias(g) for g in gains]
    scored = words.join(common, "word", "left").groupBy("record").agg(F.count("*").alias("tokens"), *sums)
    if model.rare is not None:
        others = words.join(common.select("word"), "word", "left_anti").join(model.rare, "word")
        scored = scored.unionByName(others.groupBy("record").agg(F.lit(0).cast("long").alias("tokens"), *sums)).groupBy("record").agg(
            F.sum("tokens").alias("tokens"), *sums)
    tokens = F.coalesce("tokens", F.lit(0))
    scores = [F.lit(prior) + F.coalesce(g, F.lit(0.0)) - tokens * F.lit(norm) for g, prior, norm in zip(gains, model.priors, model.norms)]
    return texts.drop("text").join(scored, "record", "left").withColumn("predicted", _argmax(scores, model.languages)).drop("tokens", *gains)
