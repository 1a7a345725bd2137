"""Topic mention counting over page text.

A topic is a list of aliases. Its count in a page is the sum, over the
aliases, of the non-overlapping left-to-right occurrences of the lower-cased
alias in the lower-cased text (``str.count`` semantics): no word boundaries,
so ``solarium`` counts ``solar``, and overlapping aliases both count.

Counts are computed with byte lengths: removing every occurrence of an alias
shortens the text by ``occurrences * octet_length(alias)`` bytes. Spark's
``replace`` searches UTF-8 bytes, which for well-formed text is the same as
searching characters, and ``octet_length`` is O(1), so the whole count stays a
flat, code-generated expression. Most texts lack most aliases, and ``contains``
finds that out several times faster than ``replace`` does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_count(lowered_text: Column, alias: str) -> Column:
    """Occurrences of ``alias`` (lower-cased here) in already lower-cased text."""
    needle = alias.lower()
    if not needle:
        raise ValueError("an alias must not be empty")
    width = len(needle.encode("utf-8"))
    removed = F.octet_length(lowered_text) - F.octet_length(F.replace(lowered_text, F.lit(needle), F.lit("")))
    return F.when(~F.contains(lowered_text, F.lit(needle)), F.lit(0)).otherwise((removed / F.lit(width)).cast("int"))


def topic_count(lowered_text: Column, aliases: Sequence[str]) -> Column:
    """Sum of the alias counts of one topic."""
    if not aliases:
        raise ValueError("a topic needs at least one alias")
    total = None
    for alias in aliases:
        c = alias_count(lowered_text, alias)
        total = c if total is None else total + c
    return total.cast("int")


def topic_count_columns(lowered_text: Column, topics: Mapping[str, Sequence[str]]) -> list[Column]:
    """One integer column per topic, named after the topic, in mapping order."""
    return [topic_count(lowered_text, aliases).alias(name) for name, aliases in topics.items()]


def counted(df: DataFrame, lowered_text: Column, topics: Mapping[str, Sequence[str]], keep: Sequence) -> DataFrame:
    """``df`` projected to ``keep`` plus one count column per topic.

    The counts come out of a one-row generator: a later filter on them (such
    as "some topic mentioned") cannot be pushed below it into the scan,
    where it would repeat the text work once per alias; the text is decoded,
    lower-cased and scanned exactly once per record.
    """
    counts = F.struct(*topic_count_columns(lowered_text, topics))
    return df.select(*keep, F.inline(F.array(counts)))


def topics_from_terms(terms: DataFrame, max_terms: int = 10_000) -> dict[str, list[str]]:
    """Read a topic list table ``(topic_ord, topic, alias_ord, alias)``.

    The topic list is a small configuration table (the query's parameters),
    so it is brought to the driver to generate one expression per alias.
    Its size is checked first. Topics keep ``topic_ord`` order, aliases
    ``alias_ord`` order; exact repeated rows count once.
    """
    # One scan of the small table; copies are merged and rows ordered here.
    raw = terms.select("topic_ord", "topic", "alias_ord", "alias").limit(10 * max_terms + 1).collect()
    first = {}
    for r in raw:
        first.setdefault((r["topic_ord"], r["alias_ord"]), r)
    if len(raw) > 10 * max_terms or len(first) > max_terms:
        raise ValueError(f"topic list has more than {max_terms} aliases")
    rows = [first[k] for k in sorted(first)]
    topics: dict[str, list[str]] = {}
    for r in rows:
        topics.setdefault(r["topic"], []).append(r["alias"])
    return topics
