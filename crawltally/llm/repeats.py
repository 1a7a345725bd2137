"""Removal of long strings that occur more than once in a corpus.

Repeats are found with enhanced suffix arrays: suffixes in sorted order with
the length each shares with the next. A scan with a stack turns them into the
tree of common-prefix intervals; an interval whose occurrences are preceded
by different bytes is a maximal repeat, and all its occurrences are reported.

One suffix array over a corpus fits no machine, so texts are first cut down
to where repeats can be:

1. Among the 64-byte grams of any ``length`` bytes, the one with the smallest
   hash is an anchor. Two equal strings have equal anchors at equal places, so
   a repeat shows as an anchor that occurs twice.
2. An anchor's context is the text that all strings with this anchor cover.
   Contexts that occur twice as a whole are repeats as they are.
3. Only the different contexts of an anchor go into a suffix array, those of
   one anchor together, and of their suffixes only those where a repeat can begin. Where an anchor has more than ``CROWD`` different
   contexts, each string of ``length`` bytes is counted by its hash instead,
   which Spark spreads over all tasks.

Passages of a number of words can be looked for as well, as 50 short words may
take up far less than 400 bytes. Their anchors are runs of words, and the
passages around anchors that occur twice are counted by their hashes.

Null and empty texts, and texts below the length, lose nothing. Repeated rows
are repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawltally.llm.storage import stored
from crawltally.llm.substrings import Substrings, text_slices, word_spans

LENGTH = 400
GRAM = 64
#: Different contexts of an anchor that share a suffix array, at most.
CROWD = 2000
#: Bytes of context in a suffix array, unless one anchor has more.
ARRAY_BYTES = 250_000
#: Texts whose anchors go back to Spark together.
ROWS = 1000


def suffix_array(text: bytes, sub: Substrings, ends: np.ndarray, groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``groups`` in the order of the suffixes that begin there, group
    by group, and the number of bytes that each shares with the next. The
    suffix at ``i`` ends at ``ends[i]``."""
    order = np.concatenate([np.array(sorted(g.tolist(), key=lambda p: text[p: ends[p]]), np.int64) for g in groups] or [np.zeros(0, np.int64)])
    a, b = order[:-1], order[1:]
    low, high = np.zeros(max(len(order) - 1, 0), np.int64), np.minimum(ends[a] - a, ends[b] - b)
    while (low < high).any():
        half = (low + high + 1) // 2
        same = sub.hashes(a, a + half) == sub.hashes(b, b + half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    for i, (p, q, n) in enumerate(zip(a.tolist(), b.tolist(), low.tolist(), strict=True)):
        if text[p: p + n] != text[q: q + n]:  # different strings with one hash
            low[i] = next(k for k in range(n) if text[p + k] != text[q + k])
    return order, low


def maximal_repeats(text: np.ndarray, starts: np.ndarray, origin: np.ndarray, least: int) -> Iterator[tuple[int, list[int]]]:
    """``length, positions`` of the maximal repeats of at least ``least`` bytes
    among the strings that begin at ``starts`` in ``text``.

    ``origin`` numbers the place that each byte comes from: where strings
    overlap, a place counts once. A position that longer repeats have
    already reported is left out of the shorter ones that begin there.
    """
    sizes = np.diff(np.append(starts, len(text)))
    ends = np.repeat(starts + sizes, sizes)
    # Of each place, the suffix that reaches furthest stands for all.
    fit = np.flatnonzero(ends - np.arange(len(text)) >= least)
    fit = fit[np.lexsort((fit - ends[fit], origin[fit]))]
    if not len(fit):
        return
    fit = fit[np.concatenate(([True], origin[fit][1:] != origin[fit][:-1]))]

    before = np.concatenate(([0], text[:-1])).astype(np.int64)
    before[starts] = -1 - np.arange(len(starts))  # unknown there: different from all others
    # Suffixes that begin alike form the tops of the interval tree. Where the same byte stands
    # before all of them, the repeat goes on to the left and is reported from there.
    sub = Substrings(text)
    begins = sub.windows(least)[fit]
    by = np.argsort(begins, kind="stable")
    fit, begins = fit[by], begins[by]
    tops = np.flatnonzero(np.concatenate(([True], begins[1:] != begins[:-1])))
    lefts = before[fit]
    diverse = np.minimum.reduceat(lefts, tops) != np.maximum.reduceat(lefts, tops)
    groups = [fit[i:j] for i, j in zip(tops[diverse].tolist(), np.append(tops[1:], len(fit))[diverse].tolist(), strict=True)]
    order, shared = suffix_array(text.tobytes(), sub, ends, groups)
    long = shared >= least
    edges = np.flatnonzero(np.diff(np.concatenate(([False], long, [False])).astype(np.int8)))
    for lo, hi in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        lefts = before[order[lo: hi + 1]]
        # Open intervals: shared length, the byte before (None: different ones), positions not yet reported.
        stack: list[list] = []
        depths = [*shared[lo:hi].tolist(), least - 1]
        for place, left, depth in zip(order[lo: hi + 1].tolist(), lefts.tolist(), depths, strict=True):
            own = [place]
            while stack and stack[-1][0] > depth:
                length, other, places = stack.pop()
                places += own
                own, left = places, left if left == other else None
                if left is None and own:
                    yield length, own
                    own = []
            if stack and stack[-1][0] == depth:
                stack[-1][1] = left if left == stack[-1][1] else None
                stack[-1][2] += own
            else:
                stack.append([depth, left, own])


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest hash among each ``width`` consecutive ones, the
    leftmost of equal ones. The upper halves of the hashes are compared."""
    low = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    done = 1
    while done * 2 <= width:
        low, done = np.minimum(low[:-done], low[done:]), done * 2
    low = np.minimum(low[: len(hashes) - width + 1], low[width - done: len(hashes) - done + 1])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _anchors(length: int):
    def of(text: bytes) -> list[np.ndarray]:
        data = np.frombuffer(text, np.uint8)
        sub = Substrings(data)
        grams = sub.windows(GRAM)
        place, start, count = np.unique(smallest(grams, length - GRAM + 1), return_index=True, return_counts=True)
        end = start + count - 1 + length
        contexts = [xxhash.xxh3_64_intdigest(text[s:e]) for s, e in zip(start.tolist(), end.tolist(), strict=True)]
        return [grams[place].view(np.int64), np.array(contexts, np.uint64).view(np.int64), start, end]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            found, rows = [], []
            for i, text in enumerate(batch.column(1)):
                cols = of(text.as_py())
                # Equal contexts within a text are repeats already: one stands for them, counted
                # twice, and the text they cover is reported at once, as rows without copies.
                _, first, which, count = np.unique(cols[1], return_index=True, return_inverse=True, return_counts=True)
                start, end = (c[count[which] > 1] for c in cols[2:])
                edge = np.concatenate(([True], start[1:] > end[:-1])) if len(start) else np.zeros(0, bool)
                again, last = np.flatnonzero(edge), np.flatnonzero(np.append(edge[1:], True)[: len(edge)])
                none = np.zeros(len(again), np.int64)
                parts = [none, none, start[again], end[last], none]
                found.append([np.concatenate(c) for c in zip([c[first] for c in cols] + [np.minimum(count, 2)], parts, strict=True)])
                rows.append(np.full(len(first) + len(again), i))
            if found:
                keys = batch.column(0).take(pa.array(np.concatenate(rows)))
                cols = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([keys, *cols], ["key", "gram", "context", "start", "end", "copies"])

    return run


def _contexts(length: int):
    """The context of each wanted anchor, or two hashes of each of its strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.int64())

        def rows(out: list[tuple]) -> pa.RecordBatch:
            cols = zip(*out, strict=True) if out else ((),) * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)], ["gram", "key", "start", "body", "other"])

        for batch in batches:
            out: list[tuple] = []
            for i in range(batch.num_rows):
                key, text, wanted = (c[i].as_py() for c in batch.columns)
                if len(out) > 20_000:
                    yield rows(out)
                    out = []
                crowded = [w for w in wanted if w["crowded"]]
                out += [(w["gram"], key, w["start"], text[w["start"]: w["end"]], None) for w in wanted if not w["crowded"]]
                if crowded:
                    strings = Substrings(np.frombuffer(text, np.uint8)).windows(length).view(np.int64)
                    at = np.unique(np.concatenate([np.arange(w["start"], w["end"] - length + 1) for w in crowded]))
                    other = np.array([xxhash.xxh3_64_intdigest(text[s: s + length]) for s in at.tolist()], np.uint64).view(np.int64)
                    out += [(h, key, s, None, o) for h, s, o in zip(strings[at].tolist(), at.tolist(), other.tolist(), strict=True)]
            yield rows(out)

    return run


def _repeats(length: int):
    def spans(rows: list[tuple]) -> pa.RecordBatch:
        """One suffix array over the contexts of several anchors; what two
        anchors' contexts share is a repeat as well."""
        begin = np.cumsum([0] + [len(r[3]) for r in rows[:-1]])
        text = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
        found = set()
        number = {key: i for i, key in enumerate({r[1] for r in rows})}
        origin = np.repeat([(number[r[1]] << 40) + r[2] - b for r, b in zip(rows, begin.tolist(), strict=True)], [len(r[3]) for r in rows]) + np.arange(len(text))
        for size, places in maximal_repeats(text, begin, origin, length):
            of = np.searchsorted(begin, places, "right") - 1
            for i, p in zip(of.tolist(), places, strict=True):
                start = rows[i][2] + p - int(begin[i])
                found.add((rows[i][1], start, start + size))
        return pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], k) for i, k in enumerate((pa.binary(), pa.int64(), pa.int64()))], ["key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > ARRAY_BYTES and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield spans(rows)

    return run


def repeated_strings(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key, start, end``: spans that cover every string of ``length`` bytes
    which occurs twice in ``texts (key, body)``; ``key`` is a digest of the text."""
    texts = texts.where(F.length("body") >= length)
    anchors = stored(texts.mapInArrow(_anchors(length), "key binary, gram long, context long, start long, end long, copies long"), "anchors")
    contexts = stored(
        anchors.where("copies > 0").groupBy("gram", "context")
        .agg(F.sum("copies").alias("copies"), F.min(F.struct("key", "start", "end")).alias("one")), "contexts")
    whole = anchors.where("copies > 0").join(contexts.where("copies > 1").select("gram", "context"), ["gram", "context"]).select("key", "start", "end")
    whole = whole.unionByName(anchors.where("copies = 0").select("key", "start", "end")).distinct()

    varied = contexts.groupBy("gram").agg(F.count("*").alias("n"), F.min("copies").alias("rarest")).where("n > 1 and rarest = 1")
    wanted = contexts.join(varied, "gram").groupBy("one.key").agg(F.collect_list(
        F.struct("gram", "one.start", "one.end", (F.col("n") > CROWD).alias("crowded"))).alias("wanted"))
    single = texts.groupBy("key").agg(F.first("body").alias("body"))
    around = stored(single.join(wanted, "key").select("key", "body", "wanted").mapInArrow(_contexts(length), "gram long, key binary, start long, body binary, other long"), "contexts")

    arrays = around.where("body is not null").drop("other").repartition("gram").sortWithinPartitions("gram")
    maximal = arrays.mapInArrow(_repeats(length), "key binary, start long, end long")
    crowded = around.where("body is null")
    twice = crowded.groupBy("gram", "other").count().where("count > 1").select("gram", "other")
    counted = crowded.join(twice, ["gram", "other"]).select("key", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(maximal).unionByName(counted)


def _passages(column: pa.Array, words: int, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``row, start, end, place, anchor, hash`` of all passages of ``words`` words
    and fewer than ``length`` bytes, for some rows at a time; ``place`` tells apart
    anchors that are equal."""
    run = max(words // 4, 1)
    for first, data, offsets in text_slices(column):
        starts, ends, rows = word_spans(data, offsets)
        n = len(starts) - words + 1
        if n < 1:
            continue
        sub = Substrings(data)
        runs = sub.hashes(starts[: len(starts) - run + 1], ends[run - 1:])
        place, start, end = smallest(runs, words - run + 1), starts[:n], ends[words - 1:]
        fit = (rows[:n] == rows[words - 1:]) & (end - start < length)
        place, start, end, row = place[fit], start[fit], end[fit], rows[:n][fit]
        yield first + row, start - offsets[row], end - offsets[row], place, runs[place].view(np.int64), sub.hashes(start, end).view(np.int64)


def _passage_anchors(words: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, _, place, anchor, _ in _passages(batch.column(1), words, length):
                at = np.unique(place, return_index=True)[1]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[at])), pa.array(anchor[at])], ["key", "anchor"])

    return run


def _passage_hashes(words: int, length: int):
    """Two hashes of each passage around the wanted anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # An anchor that is wanted in one text is wanted in all.
            wanted = np.unique(batch.column(3).flatten().to_numpy())
            for row, start, end, _, anchor, one in _passages(batch.column(1), words, length):
                at = np.flatnonzero(np.isin(anchor, wanted))
                row, start, end = row[at], start[at], end[at]
                other, last, text = np.zeros(len(at), np.uint64), -1, b""
                for i, (r, s, e) in enumerate(zip(row.tolist(), start.tolist(), end.tolist(), strict=True)):
                    if r != last:
                        last, text = r, batch.column(1)[r].as_py()
                    other[i] = xxhash.xxh3_64_intdigest(text[s:e])
                keys, copies = (batch.column(i).take(pa.array(row)) for i in (0, 2))
                yield pa.RecordBatch.from_arrays(
                    [keys, copies, *map(pa.array, (start, end, one[at], other.view(np.int64)))], ["key", "copies", "start", "end", "one", "other"])

    return run


def repeated_passages(texts: DataFrame, words: int, length: int = LENGTH) -> DataFrame:
    """``key, start, end`` of each passage of ``words`` words and fewer than
    ``length`` bytes in ``texts (key, body)`` that occurs twice. White space
    separates words and belongs to the passage."""
    anchors = stored(texts.mapInArrow(_passage_anchors(words, length), "key binary, anchor long"), "anchors")
    twice = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = anchors.join(twice, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("wanted"))
    single = texts.groupBy("key").agg(F.first("body").alias("body"), F.count("*").alias("copies"))
    passages = single.join(wanted, "key").select("key", "body", "copies", "wanted").mapInArrow(
        _passage_hashes(words, length), "key binary, copies long, start long, end long, one long, other long")
    passages = stored(passages, "passages")
    again = passages.groupBy("one", "other").agg(F.sum("copies").alias("n")).where("n > 1").select("one", "other")
    return passages.join(again, ["one", "other"]).select("key", "start", "end")


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_spans(body: Column, spans: Column, whole_characters: bool = False) -> Column:
    """``kept`` (the remaining bytes), ``removed`` and ``runs`` of each text that
    has spans, else null. With ``whole_characters``, parts of characters that a
    cut left over go as well."""

    @F.arrow_udf("struct<kept: binary, removed: bigint, runs: bigint>")
    def of(bodies: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for body, own in zip(bodies, spans, strict=True):
            if not own.is_valid:
                out.append(None)
                continue
            body, runs = body.as_py(), merged(own.as_py())
            starts, ends = [0, *(e for _, e in runs)], [*(s for s, _ in runs), len(body)]
            kept = b"".join(body[s:e] for s, e in zip(starts, ends, strict=True))
            if whole_characters:
                kept = kept.decode("utf-8", "ignore").encode()
            out.append({"kept": kept, "removed": len(body) - len(kept), "runs": len(runs)})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.int64()), ("runs", pa.int64())]))

    # Texts that keep all their bytes do not go to Python. A filter on the result would run a
    # deterministic function once more, in Python workers of its own.
    return of.asNondeterministic()(F.when(spans.isNotNull(), body), spans)


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None, whole_characters: bool = False) -> DataFrame:
    """``doc, cut`` for every row of ``docs``: the row as it was, and its text's
    remaining bytes with the number of bytes and runs removed (see
    ``without_spans``). Strings of ``length`` bytes that occur twice go and, if
    ``words`` is given, so do passages of that many words."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.struct("*").alias("doc"), F.unhex(F.md5(body)).alias("key"))
    texts = docs.select(F.unhex(F.md5(body)).alias("key"), body.alias("body"))
    found = repeated_strings(texts, length)
    if words is not None:
        found = found.unionByName(repeated_passages(texts, words, length))
    spans = stored(found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeats")
    body = F.coalesce(F.col("doc.text"), F.lit("")).cast("binary")
    cut = rows.join(spans, "key", "left").select("doc", body.alias("body"), without_spans(body, F.col("spans"), whole_characters).alias("cut"))
    none = [F.coalesce(f"cut.{c}", F.lit(0)).cast("long").alias(c) for c in ("removed", "runs")]
    return cut.select("doc", F.struct(F.coalesce("cut.kept", "body").alias("kept"), *none).alias("cut"))
