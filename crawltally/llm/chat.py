"""Conversations as training text with a loss mask.

A whole conversation is rendered with marks around each turn, encoded once,
and every token gets its place in the text (a byte-level token is as long as its
bytes, so their running sum gives all places). The places of the assistant's
texts are sorted, and so are the tokens, so two binary searches give the
tokens of each text. Marks are special tokens, so no token reaches across
the edge of a text.

Text that looks like a control string is escaped with a backslash after its
first character, and such backslashes by one more, so reading the rendered
text back gives exactly what went in.

Turns are ordered by ``turn``, then role and text. Null texts and roles are
empty. Rows with a null ``conv_id`` are one conversation.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|turn|>", "<|text|>", "</s>"
#: Strings with a meaning in this or other common chat templates.
CONTROL = (START, TEXT, END, "<s>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
LEARNED_ROLE = "assistant"
#: Columns of the result.
NAMES = ["conv_id", "formatted", "tokens", "starts", "ends", "first", "after"]
#: Characters of formatted text that a task holds at once, and one conversation more.
SLICE = 500_000
#: What a byte-level tokenizer takes for words. White space is cut after 200
#: characters, as the search for the end of a very long run exhausts its stack.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,200}(?!\S)|\s"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] if m[0][1] != "\\" else m[0][0] + m[0][2:], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted text and the places (start, end) of the texts to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns = (turn.removeprefix(START).split(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


class Encoder:
    """A byte-level tokenizer from the lines of a rank file: each token's bytes in
    base 64 and its number. The marks get the numbers after the last."""

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
        top = max(tokens.values()) + 1
        marks = {mark: top + i for i, mark in enumerate((START, TEXT, END))}
        self.encoding = tiktoken.Encoding("chat", pat_str=WORDS, mergeable_ranks=tokens, special_tokens=marks)
        self.sizes = np.zeros(top + len(marks), np.int64)
        for token, rank in (tokens | {m.encode(): n for m, n in marks.items()}).items():
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of ``text`` and their places (start, end); tokens that share
        a character both have its place."""
        tokens = np.array(self.encoding.encode(text, allowed_special="all"), np.int32)
        after = np.cumsum(self.sizes[tokens])
        leads = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        characters = np.concatenate(([0], np.cumsum(leads)))
        return tokens, np.stack((characters[after - self.sizes[tokens] + 1] - 1, characters[after]), axis=1)


def learned_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """For each span of text, its first token and the one after its last.

    ``offsets`` and ``spans`` are sorted (start, end) pairs.
    """
    if not len(offsets):
        return np.zeros_like(spans)
    first = np.searchsorted(offsets[:, 1], spans[:, 0], "right")
    return np.stack((first, np.maximum(first, np.searchsorted(offsets[:, 0], spans[:, 1], "left"))), axis=1)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    """One list of integers per part."""
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32, copy=False)))


def _encode(ranks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held = Encoder(ranks), []

        def rows(keys: pa.Array) -> pa.RecordBatch:
            texts, *lists = zip(*held, strict=True)
            held.clear()
            return pa.RecordBatch.from_arrays([keys, pa.array(texts, pa.string()), *map(_lists, lists)], NAMES)

        for batch in batches:
            turns, done = batch.column(1).flatten(), 0
            turns = zip(turns.field("role").to_pylist(), turns.field("text").to_pylist(), strict=True)
            for i, n in enumerate(batch.column(1).value_lengths().to_pylist(), 1):
                formatted, spans = render(list(islice(turns, n)))
                tokens, places = encoder.encode(formatted)
                held.append((formatted, tokens, *places.astype(np.int32).T, *learned_tokens(places, spans).T))
                if i == batch.num_rows or sum(len(h[0]) for h in held) > SLICE:
                    yield rows(batch.column(0).slice(done, i - done))
                    done = i

    return run


def format_conversations(rows: DataFrame, ranks: str) -> DataFrame:
    """One row per conversation of ``rows (conv_id, turn, role, text)``:
    ``formatted`` text, its ``tokens`` with their ``starts`` and ``ends`` in
    it, and the tokens under the loss mask: for each assistant text the
    ``first`` and the one ``after`` its last. ``ranks`` is the content of a
    byte-level tokenizer's rank file."""
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = rows.select("conv_id").schema["conv_id"].dataType.simpleString()
    lists = ", ".join(f"{name} array<int>" for name in NAMES[2:])
    return turns.mapInArrow(_encode(ranks), f"conv_id {kind}, formatted string, {lists}")


def read_back(done: DataFrame) -> Column:
    """``turns`` and ``learned`` texts of ``format_conversations``' result, as a
    reader of its text and tokens sees them."""
    # Only the places of learned texts go to Python, not those of all tokens.
    runs = F.transform(F.arrays_zip(done["first"], done["after"]), lambda r: F.when(
        r["after"] > r["first"], F.array(F.get(done["starts"], r["first"]), F.get(done["ends"], r["after"] - 1))).otherwise(F.array(F.lit(0), F.lit(0))))

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, learned: array<string>>")
    def of(formatted: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(formatted, runs.to_pylist(), strict=True):
            text = text.as_py()
            out.append({"turns": [{"role": role, "text": t} for role, t in parse(text)], "learned": [unescape(text[s:e]) for s, e in places]})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(out, pa.struct([("turns", pa.list_(turn)), ("learned", pa.list_(pa.string()))]))

    return of(done["formatted"], runs)
