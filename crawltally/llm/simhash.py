"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in
few bits, chained into groups.

Every distinct fingerprint is compared exactly, as tiles of fingerprints
xor-ed against each other with their differing bits counted; two tiles whose
population counts lie further apart than the radius are skipped. Comparing
every tile with every other would grow with the square of the corpus, so
tiles are cut within buckets that no link can leave: fingerprints at most
``radius`` bits apart agree in full on two of ``radius + 2`` groups of bits.
A bucket of many tiles is dealt out to several tasks.

Null and empty texts have fingerprint zero and are linked like any other;
repeated rows share their group; a null ``doc_id`` never names a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawltally.llm.buckets import deal
from crawltally.llm.components import connected_components, forest
from crawltally.llm.storage import free_name, stored

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints in a tile.
TILE = 1024


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's shingles of ``words`` words, repeats included.

    A-Z is lower-cased and ASCII white space separates words; a text of
    fewer words is one shingle. A bit is set if over half the shingles'
    XXH64 hashes have it.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    k, line = min(words, len(tokens)), b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n, digest = len(tokens) - k + 1, xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[k - 1:].tolist(), strict=True)
    hashes = np.fromiter((digest(line[s:e], SEED) for s, e in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        octets = hashes[i: i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) long column."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _buckets(radius: int) -> Column:
    """One value for each two groups of bits: the bits and which groups."""
    cuts = np.linspace(0, 64, radius + 3).round().astype(int)
    masks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]
    signed = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(masks, 2)]
    return F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def compare(fps: np.ndarray, side: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints sorted by population count, tile by tile.

    ``side`` is 0 for all, or tells apart two tiles (1 and 2) of which only
    links across are wanted.
    """
    found, ones = [], np.bitwise_count(fps).astype(np.int64)
    for i in range(0, len(fps), TILE):
        for j in range(i, len(fps), TILE):
            if ones[j] - ones[min(i + TILE, len(fps)) - 1] > radius:
                break
            near = np.bitwise_count(fps[i: i + TILE, None] ^ fps[None, j: j + TILE]) <= radius
            a, b = np.nonzero(near)
            keep = (a + i < b + j) & ((side[a + i] == 0) | (side[a + i] != side[b + j]))
            found.append((fps[i + a[keep]], fps[j + b[keep]]))
            if sum(len(x) for x, _ in found) > 1_000_000:
                found = [forest(*(np.concatenate(x) for x in zip(*found, strict=True)))]
    if not found:
        return fps[:0], fps[:0]
    return forest(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _links(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def out(parts: pd.DataFrame) -> pd.DataFrame:
            order = np.lexsort((np.bitwise_count(fps := parts["fp"].to_numpy(np.int64).view(np.uint64)), parts["bucket"]))
            bucket, fps, side = parts["bucket"].to_numpy()[order], fps[order], parts["side"].to_numpy()[order]
            found, cuts = [], np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
            sizes = np.diff(cuts)
            small = np.repeat(sizes <= 8, sizes)
            for d in range(1, 8):  # the many small buckets at once: each row with the d-th after it
                at = np.flatnonzero(small[:-d] & (bucket[d:] == bucket[:-d]))
                at = at[np.bitwise_count(fps[at] ^ fps[at + d]) <= radius]
                found.append((fps[at], fps[at + d]))
            found += [compare(fps[s:e], side[s:e], radius) for s, e in zip(cuts[:-1], cuts[1:], strict=True) if e - s > 8]
            a, b = forest(*(np.concatenate(x) for x in zip(*found, strict=True)))
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            if sum(map(len, held)) >= 200_000:  # whole buckets only: the last one may go on
                rows = pd.concat(held)
                last = rows["bucket"].to_numpy() == rows["bucket"].iloc[-1]
                if not last.all():
                    yield out(rows[~last])
                    rows = rows[last]
                held = [rows]
        if held:
            yield out(pd.concat(held))

    return run


def fingerprint_links(fps: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints ``fp`` that keep every
    group of fingerprints chained by at most ``radius`` differing bits."""
    rows = fps.select("fp", F.explode(_buckets(radius)).alias("bucket"))
    dealt = deal(rows, "fp", 16 * TILE)
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_links(radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints
    that differ in at most ``radius`` bits.
    """
    own = stored(docs.select("doc_id", simhash(F.col("text"), words).alias("fp")), "fingerprints")
    classes = stored(own.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "fingerprint-classes")
    roots = connected_components(fingerprint_links(classes, radius)).withColumnRenamed("node", "fp")
    named = classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return own.join(named.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def fingerprint_text(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def keep_first(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with
    the smallest ``doc_id``. Rows equal in ``doc_id`` and text are one document."""
    key = free_name(docs, "key")
    digest = F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.coalesce("text", F.lit(""))).cast("binary"))
    keyed = docs.withColumn(key, F.unhex(digest))
    names = keyed.select(F.struct("doc_id", key).alias("doc_id"), "text")
    first = near_duplicate_groups(names, words, radius).where("doc_id <=> component_id").select(F.col(f"doc_id.{key}").alias(key))
    return keyed.join(first.distinct(), key, "left_semi").dropDuplicates([key]).drop(key)
