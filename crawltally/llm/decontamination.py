"""Benchmark items that documents contain, edits included.

An item may occur with up to ``error_share`` of its characters inserted,
deleted or replaced. Cut into one piece more than it may have errors, at
least one piece must then occur unchanged: an Aho-Corasick automaton finds
such pieces in one pass over a document, and Myers' bit-parallel edit
distance decides at each place. Case is ignored.

Null and empty items match nothing, nor do null and empty texts; repeated
items are each reported. A large benchmark is worked through in slices, so
no task holds more than ``SLICE_CHARS`` characters of it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.05
SLICE_CHARS = 4_000_000
MATCHES = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("distance", pa.int64())]))


def lower(text: str) -> str:
    """Lower case, character by character, so positions stay."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def distances(pattern: str, text: str, anchored: bool) -> Iterator[int]:
    """After each character of ``text``, the edit distance of ``pattern`` to the
    best substring that ends there, or to all of it so far if ``anchored``."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    more, less, score = full, 0, len(pattern)
    for c in text:
        same = places.get(c, 0)
        down = same | less
        across = (((same & more) + more) ^ more) | same
        up, low = less | (full & ~(across | more)), more & across
        score += bool(up & top) - bool(low & top)
        up, low = (up << 1 | anchored) & full, low << 1 & full
        more, less = low | (full & ~(down | up)), up & down
        yield score


def closest(pattern: str, text: str, budget: int) -> tuple[int, int, int] | None:
    """``start, end, distance`` of the substring of ``text`` nearest to
    ``pattern``, if within ``budget`` edits."""
    if (at := text.find(pattern)) >= 0:
        return at, at + len(pattern), 0
    best, end = min(((d, i) for i, d in enumerate(distances(pattern, text, False), 1)), default=(budget + 1, 0))
    if best > budget:
        return None
    back = text[max(0, end - len(pattern) - best): end][::-1]
    length = next(i for i, d in enumerate(distances(pattern[::-1], back, True), 1) if d == best)
    return end - length, end, best


def apart(hits: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``start, end, distance`` of the ``distance, start, end`` that overlap no
    nearer one, in order; of equally near ones the first stays."""
    kept: list[tuple[int, int, int]] = []
    for distance, start, end in sorted(hits):
        at = bisect_left(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (start, end, distance))
    return kept


class Finder:
    """The items' pieces in one automaton."""

    def __init__(self, items: list[tuple[str, str]], error_share: float):
        self.items = [(key, lower(text), int(len(text) * error_share)) for key, text in items if text]
        places = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [i * len(text) // (budget + 1) for i in range(budget + 2)]
            for s, e in zip(cuts[:-1], cuts[1:], strict=True):
                places[text[s:e]].append((n, e))
        self.automaton = ahocorasick.Automaton()
        for piece, at in places.items():
            self.automaton.add_word(piece, at)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Every item in ``text`` with each of its places that overlaps no nearer one."""
        found: dict[int, set[tuple[int, int, int]]] = defaultdict(set)
        if not text or not self.items:
            return []
        text, tried = lower(text), {}
        for last, places in self.automaton.iter(text):
            for n, piece_end in places:
                start = last + 1 - piece_end
                _, item, budget = self.items[n]
                if abs(start - tried.get(n, -(1 << 60))) <= budget:
                    continue
                tried[n] = start
                low = max(0, start - 2 * budget)
                if hit := closest(item, text[low: start + len(item) + 2 * budget], budget):
                    found[n].add((hit[2], low + hit[0], low + hit[1]))
        return [{"item": self.items[n][0], "start": s, "end": e, "distance": d} for n in sorted(found) for s, e, d in apart(found[n])]


def _matches(text: Column, items: list[tuple[str, str]], error_share: float) -> Column:
    built: list[Finder] = []

    @F.arrow_udf("array<struct<item: string, start: bigint, end: bigint, distance: bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Finder(items, error_share))
        return pa.array([built[0].find(t.as_py()) for t in texts], MATCHES)

    return of(text)


def benchmark_matches(text: Column, items: DataFrame, error_share: float = ERROR_SHARE) -> Column:
    """The items of ``items (item_id, text)`` that a text column contains, as an
    array of ``item, start, end, distance`` (``item``: its id as a string)."""
    items = items.where("text <> ''").select(F.col("item_id").cast("string").alias("item"), "text")
    slices = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_CHARS
    own = F.pmod(F.xxhash64("item", "text"), F.lit(slices))
    parts = [[(r.item, r.text) for r in items.where(own == i).orderBy("item", "text").collect()] for i in range(slices)]
    found = [_matches(text, part, error_share) for part in parts]
    return found[0] if len(found) == 1 else F.concat(*found)
