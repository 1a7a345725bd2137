"""Text quality from supervised subword embeddings.

Words, pairs of words and runs of 3 and 5 bytes hash to rows of a table of
learned vectors. A document is the mean of its vectors and a softmax layer
turns it into class probabilities; numpy trains both by stochastic gradient
descent on a bounded sample of labelled documents. In a pair, a word that
repeats its predecessor counts as "the same again" whatever the word is.

To score, each table row is first multiplied with the softmax layer: the
mean of those numbers equals the layer applied to the mean vector, so a
document costs one lookup per feature.

Null and empty texts have no features and get the model's score for a zero
vector. Labels other than 0 and 1, null labels, and labels without a
document are not learned from; without any labelled document every score is
0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawltally.llm.substrings import Substrings, text_slices, word_spans

#: Labelled documents to learn from, at most.
MAX_EXAMPLES = 2000
BUCKET_BITS = 17
DIMENSIONS = 8
EPOCHS = 8
RATE = 0.5
GRAMS = (3, 5)


def _features(data: np.ndarray, offsets: np.ndarray):
    """For each kind of feature, its buckets and the row of each (sorted)."""
    shift = np.uint64(64 - BUCKET_BITS)
    sub = Substrings(data)
    starts, ends, rows = word_spans(data, offsets)
    words = sub.hashes(starts, ends)
    yield words >> shift, rows
    follows = rows[1:] == rows[:-1]
    before, after = words[:-1][follows], words[1:][follows]
    pairs = (before * np.uint64(3) + after) * np.uint64(0xD6E8FEB86659FD93)
    yield np.where(before == after, np.uint64(1), pairs >> shift), rows[1:][follows]
    for n in GRAMS:
        grams = sub.windows(n) >> shift
        lengths = np.maximum(np.diff(offsets) - n + 1, 0)
        if len(offsets) > 2:  # grams that reach into the next document go
            at = np.arange(len(grams)) + n <= np.repeat(offsets[1:], np.diff(offsets))[: len(grams)]
            grams = grams[at]
        yield grams, np.repeat(np.arange(len(lengths)), lengths)


def _means(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, values, n) / np.maximum(np.bincount(rows, minlength=n), 1)


@dataclass
class QualityModel:
    """``weights``: what each bucket adds to the log odds of class 1, were it
    a document's only feature; ``bias``: the log odds of a document without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability of class 1 for a text column."""
        weights, bias = self.weights.astype(np.float32), self.bias

        @F.arrow_udf("double")
        def of(texts: pa.Array) -> pa.Array:
            out = np.full(len(texts), bias)
            for i, data, offsets in text_slices(texts):
                n = len(offsets) - 1
                for buckets, rows in _features(data, offsets):
                    out[i: i + n] += _means(weights[buckets], rows, n) / (2 + len(GRAMS))
            return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))

        return of(text)


def _bags(text: Column) -> Column:
    """A text's distinct buckets and the share of each in its mean vector."""

    @F.arrow_udf("struct<buckets: binary, shares: binary>")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in text_slices(texts, 1):
            shares = np.zeros(1 << BUCKET_BITS)
            for buckets, _ in _features(data, offsets):
                shares += np.bincount(buckets.astype(np.int64), minlength=len(shares)) / (max(len(buckets), 1) * (2 + len(GRAMS)))
            at = np.flatnonzero(shares)
            out.append({"buckets": at.astype(np.int32).tobytes(), "shares": shares[at].astype(np.float32).tobytes()})
        return pa.array(out, pa.struct([("buckets", pa.binary()), ("shares", pa.binary())]))

    return of(text)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Learn the vectors and the softmax layer of two classes."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2)
    steps, done = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            at, share = bags[i]
            rate, done = RATE * (1 - done / steps), done + 1
            rows = vectors[at]
            mean = share @ rows
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max())
            wrong = odds / odds.sum()
            wrong[labels[i]] -= 1
            # The mean spreads a step thinly over its vectors: scale it back to a whole one.
            vectors[at] = rows - np.outer(share / max(float(share @ share), 1e-3) * rate * 0.2, layer @ wrong).astype(np.float32)
            layer -= (rate * np.outer(mean, wrong)).astype(np.float32)
            bias -= 0.1 * rate * wrong
    return QualityModel((vectors @ layer) @ np.array([-1, 1], np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Learn from at most ``max_examples`` rows of ``labels (doc_id, label)``,
    chosen by a hash of their id, and the texts of ``docs (doc_id, text)``."""
    chosen = labels.where("label in (0, 1) and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", _bags(F.col("text")).alias("bag")).orderBy("doc_id", "label").collect()
    )
    if not rows:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    bags = [(np.frombuffer(r.bag.buckets, np.int32), np.frombuffer(r.bag.shares, np.float32)) for r in rows]
    return train(bags, np.array([int(r.label) for r in rows]))
