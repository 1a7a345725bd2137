"""Near-equal paragraphs across documents.

Two paragraphs are near-equal if their sets of shingles of five words have a
Jaccard similarity of 0.8 or more. All such pairs are linked, none by chance:
with its shingles in the order of their hashes, each of two similar sets has
one that both share among its first fifth. Paragraphs with such a shingle in
common are compared, and links make groups, of which the first paragraph stays
and the others can be removed.

A paragraph is a line of at least five words. Lines are also cut into pieces
where their own words decide it, so a passage that repeats within longer lines
is cut alike in each, and its pieces are paragraphs too; ``first_word`` and
``words`` tell where a piece stands. Null and empty texts have no paragraphs.
Repeated rows repeat theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.llm.buckets import deal
from crawltally.llm.components import connected_components
from crawltally.llm.storage import stored
from crawltally.llm.substrings import Substrings, mix, text_slices, word_spans

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bits of a shingle's hash; the others number the paragraphs that are sorted together.
HASH_BITS = 47
#: Words of 64 bits in a sketch.
SKETCH = 4
#: Words to either side that decide whether a line is cut before a word.
REACH = 5
#: Paragraphs with a common shingle that one task compares at once.
TILE = 500
#: Keeps products such as 0.8 * 35 on the right side of a whole number.
_ROUNDING = 1e-9


def _breaks(words: np.ndarray, line: np.ndarray, place: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The words before which a line is cut: those whose hash with the next word
    is the smallest among ``REACH`` words to either side, and those where a run of
    the same few words begins or ends, as it has no smallest hash. ``place`` and
    ``left`` count the words of the line before and from each word."""
    own = np.append(mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]), np.uint64(0))
    own[left == 1] = np.iinfo(np.uint64).max
    cut = (place >= SHINGLE_WORDS) & (left >= SHINGLE_WORDS)
    again = np.zeros(len(words) + 2, bool)
    for k in range(1, REACH + 1):
        apart = line[k:] != line[:-k]
        again[k + 1: -1] |= ~apart & (own[k:] == own[:-k])
        cut[k:] &= apart | (own[k:] < own[:-k])
        cut[:-k] &= apart | (own[:-k] <= own[k:])
    begin, end = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:]) + 1
    edges = np.concatenate((begin[end - begin > REACH], end[end - begin > REACH]))
    edges = edges[edges < len(words)]
    cut[edges[place[edges] > 0]] = True
    return np.flatnonzero(cut)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the shingles from each word, and a last one that is none."""
    shingles = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + words[i: i + len(shingles)]
    return np.append(mix(shingles), np.uint64(0))


def _sets(words: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``paragraph, hash`` of the different shingles of each paragraph, in this order."""
    shingles = _shingles(words) >> np.uint64(64 - HASH_BITS)
    count = size - SHINGLE_WORDS + 1
    of = np.repeat(np.arange(len(begin)), count)
    at = np.arange(len(of)) + np.repeat(begin - np.cumsum(count) + count, count)
    parts, most = [], 1 << (64 - HASH_BITS)
    for i in range(0, len(begin), most):
        low, high = np.searchsorted(of, (i, i + most))
        both = np.sort((of[low:high] - i).astype(np.uint64) << np.uint64(HASH_BITS) | shingles[at[low:high]])
        both = both[np.append(True, both[1:] != both[:-1])]
        parts.append(((both >> np.uint64(HASH_BITS)).astype(np.int64) + i, both & np.uint64((1 << HASH_BITS) - 1)))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def _paragraphs(texts: pa.Array) -> Iterator[tuple]:
    """For runs of rows: each paragraph's row, line, first word, number of words,
    key (a hash of its set of shingles) and number of different shingles, and
    the hashes of those, paragraph by paragraph in rising order."""
    for first, data, offsets in text_slices(texts):
        cuts = np.unique(np.concatenate((offsets, np.flatnonzero(data == 10) + 1)))
        row = np.searchsorted(offsets, cuts[:-1], "right") - 1
        number = np.arange(len(row)) - np.searchsorted(row, row)
        starts, ends, line = word_spans(data, cuts)
        count = np.bincount(line, minlength=len(row))
        whole = np.flatnonzero(count >= SHINGLE_WORDS)
        if not len(whole):
            continue
        words = Substrings(data).hashes(starts, ends)
        begin = np.cumsum(count) - count
        place = np.arange(len(words)) - begin[line]
        inner = _breaks(words, line, place, count[line] - place)
        pieces = np.union1d(begin[line[inner]], inner)
        stops = np.minimum(np.append(pieces[1:], len(words)), (begin + count)[line[pieces]])
        pieces, stops = pieces[stops - pieces >= SHINGLE_WORDS], stops[stops - pieces >= SHINGLE_WORDS]
        at, to = np.concatenate((begin[whole], pieces)), np.concatenate(((begin + count)[whole], stops))
        of, shingles = _sets(words, at, to - at)
        n = np.bincount(of, minlength=len(at))
        # A piece that is nearly all of its line would be found as a copy of it; the line stands for both.
        all_of = np.zeros(len(row))
        all_of[whole] = n[: len(whole)]
        own = n < SIMILARITY * all_of[line[at]]
        own[: len(whole)] = True
        at, to, n, shingles = at[own], to[own], n[own], shingles[own[of]]
        key = np.add.reduceat(mix(shingles * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)), np.cumsum(n) - n)
        yield first + row[line[at]], number[line[at]], place[at], to - at, key.view(np.int64), n, shingles


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, number, place, size, key, _, _ in _paragraphs(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(number), pa.array(place), pa.array(size), pa.array(key)],
                ["doc_id", "paragraph", "first_word", "words", "key"])


def _signatures(n: np.ndarray) -> np.ndarray:
    """Which shingles, in rising order for each paragraph of ``n``, are its
    signature: similar paragraphs share at least one of them. Very small sets
    are similar to equal ones only and have none."""
    size = np.where(n >= SIMILARITY * (n + 1) - _ROUNDING, n - np.ceil(SIMILARITY * n - _ROUNDING) + 1, 0)
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) < np.repeat(size, n)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, _, _, key, n, shingles in _paragraphs(batch.column(0)):
            one = np.zeros(len(key), bool)
            one[np.unique(key, return_index=True)[1]] = True
            signs = _signatures(n) & np.repeat(one, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[signs].view(np.int64)), pa.array(np.repeat(key, n)[signs]), pa.array(np.repeat(n, n)[signs].astype(np.int32))],
                ["bucket", "key", "size"])


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of ``bucket, size, key``, those with another
    paragraph in their bucket whose size allows it to be similar."""

    def rows(bucket: np.ndarray, key: np.ndarray, met: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(bucket[met]), pa.array(key[met])], ["bucket", "key"])

    held, known = [np.zeros(0, np.int64)] * 3, np.zeros(0, bool)  # the last row, and whether it has met one
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [np.concatenate((h, c.to_numpy(zero_copy_only=False))) for h, c in zip(held, batch.columns, strict=True)]
        new = np.append(True, (cols[0][1:] != cols[0][:-1]) | (cols[1][1:] != cols[1][:-1]))
        bucket, key, size = (c[new] for c in cols)
        near = (bucket[1:] == bucket[:-1]) & (size[:-1] >= SIMILARITY * size[1:] - _ROUNDING)
        met = np.append(False, near) | np.append(near, False)
        met[: len(known)] |= known
        yield rows(bucket[:-1], key[:-1], met[:-1])
        held, known = [bucket[-1:], key[-1:], size[-1:]], met[-1:]
    yield rows(*held[:2], known)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the wanted paragraphs of each text, and a sketch: a bit for
    the parity of all shingles with the same hash. Each shingle that only
    one of two sets has changes one bit, so sets differ in no fewer shingles
    than their sketches in bits."""
    for batch in batches:
        wanted = batch.column(1).flatten().to_numpy()
        for _, _, _, _, key, n, shingles in _paragraphs(batch.column(0)):
            one = np.zeros(len(key), bool)
            one[np.unique(key, return_index=True)[1]] = True
            one &= np.isin(key, wanted)
            shingles, n, key = shingles[np.repeat(one, n)], n[one], key[one]
            bit = mix(shingles * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            sketch = np.zeros((len(key), SKETCH), np.uint64)
            np.bitwise_xor.at(sketch, (np.repeat(np.arange(len(key)), n), (bit >> np.uint64(6)) % np.uint64(SKETCH)), np.uint64(1) << (bit & np.uint64(63)))
            lists = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), pa.array(values.ravel().view(np.int64)))
                     for size, values in ((np.full(len(key), SKETCH), sketch), (n, shingles))]
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n.astype(np.int32)), *lists], ["key", "size", "sketch", "shingles"])


def _pairs(closest: bool):
    """Pairs of each bucket whose sizes and sketches allow them to be similar, of
    different groups; with ``closest``, only one for each paragraph."""

    def compare(bucket, side, key, root, size, sketch) -> Iterator[pa.RecordBatch]:
        def rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            both = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        least, other = np.full(len(key), 64 * SKETCH + 1), np.zeros(len(key), np.int64)
        at, step = np.arange(len(key)), 0
        while len(at):
            step += 1
            at = at[at < len(key) - step]
            at = at[bucket[at] == bucket[at + step]]
            to = at + step
            meet = (root[at] != root[to]) & ((side[at] == 0) | (side[at] != side[to]))
            meet &= np.minimum(size[at], size[to]) >= SIMILARITY * np.maximum(size[at], size[to]) - _ROUNDING
            a, b = at[meet], to[meet]
            apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
            fits = apart <= (1 - SIMILARITY) / (1 + SIMILARITY) * (size[a] + size[b]) + _ROUNDING
            if closest:
                fits &= apart < least[b]
                least[b[fits]], other[b[fits]] = apart[fits], a[fits]
            elif fits.any():
                yield rows(key[a[fits]], key[b[fits]])
        if closest:
            has = least <= 64 * SKETCH
            yield rows(key[has], key[other[has]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:-1]] + [batch.column(5).flatten().to_numpy().reshape(-1, SKETCH)]
            cols = cols if held is None else [np.concatenate(c) for c in zip(held, cols, strict=True)]
            last = int(np.flatnonzero(cols[0] != cols[0][-1])[-1]) + 1 if cols[0][0] != cols[0][-1] else 0
            yield from compare(*[c[:last] for c in cols])
            held = [c[last:] for c in cols]
        if held is not None:
            yield from compare(*held)

    return run


def _links(dealt: DataFrame, sets: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Similar paragraphs ``a, b`` that meet in a bucket: each with the one that
    looks closest or, given the groups that these make, all of different groups."""
    root = F.col("key") if roots is None else F.coalesce("root", "key")
    rows = (dealt if roots is None else dealt.join(roots, "key", "left")).withColumn("root", root)
    rows = rows.join(sets.select("key", "size", "sketch"), "key").select("bucket", "side", "key", "root", "size", "sketch")
    pairs = rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_pairs(roots is None), "a long, b long").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("key").alias(end), F.col("shingles").alias(f"of_{end}")), end)
    shared = F.size(F.array_intersect("of_a", "of_b"))
    similar = shared >= SIMILARITY * (F.size("of_a") + F.size("of_b") - shared) - _ROUNDING
    return stored(pairs.where(similar).select("a", "b"), "similar")


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph of ``docs (doc_id, text)`` that has near-equal ones:
    ``doc_id, paragraph`` (number of the line), ``first_word, words`` (its part of
    the line), ``kept_doc_id, kept_paragraph, kept_first_word`` (the first of its
    group), ``copies`` (size of the group) and ``removed``."""
    kind, place = dict(docs.dtypes)["doc_id"], ("doc_id", "paragraph", "first_word")
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _describe, f"doc_id {kind}, paragraph long, first_word long, words long, key long"), "paragraphs")
    signs = docs.select("text").mapInArrow(_sign, "bucket long, key long, size int")
    met = stored(signs.repartition("bucket").sortWithinPartitions("bucket", "size", "key").mapInArrow(_meeting, "bucket long, key long"), "meeting")

    # Only paragraphs that meet another are read again, each from one of its documents.
    source = found.join(met.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.min("doc_id").alias("source"))
    wanted = source.groupBy("source").agg(F.collect_list("key").alias("keys"))
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("source"))).select("text", "keys")
    sets = stored(texts.mapInArrow(_sketch, "key long, size int, sketch array<long>, shingles array<long>").dropDuplicates(["key"]), "sets")

    dealt = stored(deal(met, "key", TILE), "dealt")
    close = _links(dealt, sets)
    links = close.unionByName(_links(dealt, sets, connected_components(close).withColumnRenamed("node", "key")))
    roots = connected_components(links).withColumnRenamed("node", "key")

    named = found.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = named.groupBy("root").agg(F.count("*").alias("copies"), F.min(F.struct(*place)).alias("kept")).where("copies > 1")
    return named.join(groups, "root").select(
        *place, "words", *[F.col(f"kept.{c}").alias(f"kept_{c}") for c in place],
        "copies", (~F.struct(*place).eqNullSafe(F.col("kept"))).alias("removed"))
