"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over words and word beginnings. A bounded sample of
labelled documents gives the examples, and all of their terms count; how many
documents have a term is counted over the whole corpus. The better a term tells
the labels apart, by its chi-squared value among the examples, the more it
weighs. The examples are indexed by term, in blocks of similar ones with the
largest weight of each term. That bounds how near a block can be to a text, so
blocks that cannot hold one of the nearest are skipped, and the result is the same
as that of comparing all. The nearest vote with their cosine similarity, next to
a small vote at the overall rate, and are returned as evidence.

A text without any term of an example, null and empty ones included, is as near
to all examples without terms, and gets the rate of the label among those. Null
labels and labels other than 0 and 1 are not learned from; without any labelled
document every score is 0.5. Among equally near examples, the first by id vote.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawltally.llm.substrings import NO_WORD, Substrings, lower_ascii, text_slices, word_spans

#: Labelled documents to learn from, at most.
MAX_EXAMPLES = 6000
NEIGHBOURS = 15
#: Lengths of word beginnings, in bytes.
BEGINNINGS = (4, 6, 8)
#: Share of the examples from which a term has a row in the matrix.
COMMON = 0.07
#: Texts compared at once.
TEXTS = 128
#: Examples in a block of the index.
BLOCK = 64
#: Of the blocks that can matter, how many are looked at before the bar is raised.
STEPS = (2, 6, 1 << 30)
#: Similarities nearer to each other than this are ties.
SAME = 1e-6
PRIOR_VOTE = 0.5
EVIDENCE = 3


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the row of each."""
    data = lower_ascii(data)
    sub = Substrings(data)
    starts, ends, rows = word_spans(data, offsets, NO_WORD)
    hashes, of = [sub.hashes(starts, ends)], [rows]
    for n in BEGINNINGS:
        long = ends - starts > n
        hashes.append(sub.hashes(starts[long], starts[long] + n) ^ np.uint64(1))
        of.append(rows[long])
    return np.concatenate(hashes), np.concatenate(of)


def counts_of(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``rows so far, row, term, count`` of the sorted ``terms`` in a text column."""
    for first, data, offsets in text_slices(texts):
        hashes, rows = terms_of(data, offsets)
        own, of = np.unique(hashes, return_inverse=True)  # most terms repeat within a slice
        at = np.minimum(np.searchsorted(terms, own), max(len(terms) - 1, 0))
        known = (terms[at] == own if len(terms) else np.zeros(len(own), bool))[of]
        pairs, count = np.unique(rows[known] * len(terms) + at[of[known]], return_counts=True)
        yield first, first + pairs // max(len(terms), 1), pairs % max(len(terms), 1), count


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start to its end, and which range each is from."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) + (starts - np.cumsum(sizes) + sizes)[of], of


class Index:
    """Examples by term, in blocks with the largest weight of each term."""

    def __init__(self, examples: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray):
        self.weights, self.size = weights, len(examples)
        term = np.concatenate([t for t, _ in examples]).astype(np.int64)
        example = np.repeat(np.arange(self.size), [len(t) for t, _ in examples])
        weight = np.concatenate([self.vector(*e) for e in examples]).astype(np.float32)
        common = np.flatnonzero(np.bincount(term, minlength=len(weights)) > COMMON * self.size)
        self.row = np.full(len(weights), -1)
        self.row[common] = np.arange(len(common))
        inside = self.row[term] >= 0
        matrix = np.zeros((-(-self.size // BLOCK) * BLOCK, len(common)), np.float32)
        matrix[example[inside], self.row[term[inside]]] = weight[inside]
        #: The example at each place; examples that are alike share a block.
        self.order = alike_together(matrix[: self.size])
        matrix[: self.size] = matrix[self.order]
        self.blocks = np.ascontiguousarray(matrix.reshape(-1, BLOCK, len(common)).transpose(0, 2, 1))
        self.largest = self.blocks.max(axis=2).T
        place = np.argsort(self.order)
        by = np.flatnonzero(~inside)
        by = by[np.argsort(term[by], kind="stable")]
        self.place, self.weight = place[example[by]], weight[by]
        self.starts = np.searchsorted(term[by], np.arange(len(weights) + 1))

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weight = (1 + np.log(counts)) * self.weights[terms]
        return weight / max(float(np.sqrt(weight @ weight)), 1e-12)

    def likeness(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[np.ndarray]:
        """For each text's ``terms, counts``, its similarity to every example, or 0
        for those in blocks that cannot hold one of the ``k`` nearest."""
        queries = [self.vector(*t) for t in texts]
        dense = np.zeros((len(texts), len(self.largest)), np.float32)
        found = np.zeros((len(texts), len(self.blocks) * BLOCK), np.float32)
        rare = np.zeros_like(found)
        for line, own, (terms, _), query in zip(dense, rare, texts, queries, strict=True):
            row = self.row[terms]
            line[row[row >= 0]] = query[row >= 0]
            at, of = _ranges(self.starts[terms], self.starts[terms + 1])
            own[:] = np.bincount(self.place[at], query[of] * self.weight[at], len(own))
        rare = rare.reshape(len(texts), -1, BLOCK)
        bound = dense @ self.largest + rare.max(axis=2)
        bar = np.zeros(len(texts), np.float32)
        for step in STEPS:
            least = -np.partition(-bound, min(step, bound.shape[1]) - 1, axis=1)[:, min(step, bound.shape[1]) - 1]
            wanted = (bound > 0) & (bound >= least[:, None]) & (bound >= bar[:, None] - 2 * SAME)
            for b in np.flatnonzero(wanted.any(axis=0)).tolist():
                own = np.flatnonzero(wanted[:, b])
                found[own, b * BLOCK: (b + 1) * BLOCK] = dense[own] @ self.blocks[b] + rare[own, b]
            bound[wanted] = 0
            if k <= found.shape[1]:
                bar = -np.partition(-found, k - 1, axis=1)[:, k - 1]
        by_example = np.zeros((len(texts), self.size), np.float32)
        by_example[:, self.order] = found[:, : self.size]
        yield from by_example

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and similarities of the ``k`` nearest examples with any of the terms."""
        return top(next(self.likeness([(terms, counts)], k)), k)


def alike_together(rows: np.ndarray) -> np.ndarray:
    """An order of vectors in which each block holds similar ones: halves are
    split by their likeness to one of their members until they are blocks."""
    done, open_ = [], [np.arange(len(rows))]
    while open_:
        own = open_.pop()
        if len(own) <= BLOCK:
            done.append(own)
            continue
        own = own[np.argsort(-(rows[own] @ rows[own[0]]), kind="stable")]
        half = -(-len(own) // (2 * BLOCK)) * BLOCK
        open_ += [own[half:], own[:half]]
    return np.concatenate(done)


def top(likeness: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the ``k`` largest that are above 0; the first of equal ones."""
    near = likeness.round(6)
    least = np.partition(near, -k)[-k] if len(near) > k else 0
    at = np.flatnonzero((near >= least) & (likeness > 0))
    at = at[np.argsort(-near[at], kind="stable")][:k]
    return at, likeness[at]


class ToxicityModel:
    def __init__(self, terms: np.ndarray, weights: np.ndarray, examples: list, labels: np.ndarray, ids: list[int]):
        self.terms, self.labels, self.ids = terms, labels, ids
        self.index = Index(examples, weights) if examples else None
        self.rate = float(labels.mean()) if len(labels) else 0.5
        bare = labels[[len(t) == 0 for t, _ in examples]] if examples else labels
        self.bare_rate = (float(bare.sum()) + self.rate) / (len(bare) + 1)

    def vote(self, likeness: np.ndarray) -> dict:
        best, likeness = top(likeness, NEIGHBOURS)
        score = (likeness @ self.labels[best] + PRIOR_VOTE * self.rate) / (likeness.sum() + PRIOR_VOTE)
        near = [{"doc_id": self.ids[i], "similarity": float(s)} for i, s in zip(best[:EVIDENCE], likeness, strict=False)]
        return {"score": float(score), "evidence": near}

    def score(self, text: Column) -> Column:
        """``score`` (probability of label 1) and ``evidence`` (the nearest
        examples' ``doc_id`` and ``similarity``) for a text column."""
        model = self

        @F.arrow_udf("struct<score: double, evidence: array<struct<doc_id: bigint, similarity: double>>>")
        def of(texts: pa.Array) -> pa.Array:
            out = [{"score": model.bare_rate, "evidence": []}] * len(texts)
            for _, rows, terms, counts in counts_of(texts, model.terms):
                own, starts = np.unique(rows, return_index=True)
                bags = list(zip(np.split(terms, starts[1:]), np.split(counts, starts[1:]), strict=True))
                for i in range(0, len(own), TEXTS):
                    for row, likeness in zip(own[i: i + TEXTS].tolist(), model.index.likeness(bags[i: i + TEXTS], NEIGHBOURS), strict=True):
                        out[row] = model.vote(likeness)
            near = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64())]))
            return pa.array(out, pa.struct([("score", pa.float64()), ("evidence", near)]))

        return of(text)


def _bags(text: Column) -> Column:
    """The hashes of a text's terms in order, and how often it has each, as bytes."""

    @F.arrow_udf("struct<terms: binary, counts: binary>")
    def of(texts: pa.Array) -> pa.Array:
        terms, counts = [], []
        for _, data, offsets in text_slices(texts):
            hashes, rows = terms_of(data, offsets)
            hashes = hashes[np.argsort(rows, kind="stable")]
            for part in np.split(hashes, np.cumsum(np.bincount(rows, minlength=len(offsets) - 1))[:-1]):
                term, count = np.unique(part, return_counts=True)
                terms.append(term.tobytes())
                counts.append(count.astype(np.int32).tobytes())
        return pa.StructArray.from_arrays([pa.array(terms, pa.binary()), pa.array(counts, pa.binary())], ["terms", "counts"])

    return of(text)


def _document_counts(terms: np.ndarray):
    """How many texts have each term; the number past the last term counts all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            docs[-1] += batch.num_rows
            for _, _, term, _ in counts_of(batch.column(0), terms):
                docs += np.bincount(term, minlength=len(docs))
        had = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(had), pa.array(docs[had])], ["term", "docs"])

    return run


def label_weights(term: np.ndarray, labels: np.ndarray, n_terms: int, n_examples: int, rate: float) -> np.ndarray:
    """How much each term counts for telling the labels apart: at least 1.
    ``term, labels``: a term of an example and the example's label."""
    docs, ones = np.bincount(term, minlength=n_terms), np.bincount(term, labels, n_terms)
    spread = docs * rate * (1 - rate) * (1 - docs / n_examples)
    return np.sqrt(1 + np.where(spread > 0, (ones - docs * rate) ** 2 / np.where(spread > 0, spread, 1), 0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from at most ``max_examples`` rows of ``labels (doc_id, label)``,
    chosen by a hash of their id, and all texts of ``docs (doc_id, text)``."""
    chosen = labels.where("label in (0, 1) and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", _bags(F.col("text")).alias("has"))
    rows = sorted(rows.collect(), key=lambda r: (r.doc_id, r.label, r.has.terms, r.has.counts))
    if not rows:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), [], np.zeros(0), [])
    marks, ids = np.array([float(r.label) for r in rows]), [r.doc_id for r in rows]
    hashes = [np.frombuffer(r.has.terms, np.uint64) for r in rows]
    terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
    sizes = [len(h) for h in hashes]
    examples = list(zip(np.split(term, np.cumsum(sizes)[:-1]), [np.frombuffer(r.has.counts, np.int32) for r in rows], strict=True))
    counted = docs.select("text").mapInArrow(_document_counts(terms), "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    have = np.zeros(len(terms) + 1)
    have[counted["term"].to_numpy()] = counted["docs"].to_numpy()
    idf = np.log((1 + have[-1]) / (1 + have[:-1])) + 1
    weights = idf * label_weights(term, np.repeat(marks, sizes), len(terms), len(rows), float(marks.mean()))
    return ToxicityModel(terms, weights, examples, marks, ids)
