"""What pages say when they mention a topic.

* ``topic_matches``: the words in which each alias is really found, to judge
  how much of a topic's count is noise.
* ``distinctive_words``: the words that set pages with a topic apart from others.
* ``rank_pages``: the pages that are most about a topic.

``pages`` are records as ``texts_of`` gives them, each once. All three work on
the lower-cased text in which mentions are counted, so their numbers agree.
The last two work on small tables of counts, made from the texts in one pass
(``word_counts``, ``alias_counts``) and best stored before they are used.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawltally.functions.counting import alias_count, counted
from crawltally.functions.text import utf8_dropped
from crawltally.operators.mentions import is_conversion
from crawltally.sources.archives import RECORD_KEY, parse_records, single_copies

Topics = Mapping[str, Sequence[str]]

#: Characters of words in which an alias can stand, and those of plain words.
IN_WORDS, LETTERS = r"[\p{L}\p{M}\p{N}]", r"[\p{L}\p{M}]"
#: Put around texts so that no word reaches their ends; stands in no word.
EDGE = "\x01"


def texts_of(wet_records: DataFrame) -> DataFrame:
    """``archive_path, record_idx, uri, length, text`` of complete conversion
    records: ``length`` counts the characters of the page text, ``text`` is lower-cased."""
    records = single_copies(wet_records.select(*RECORD_KEY, "header_text", "payload"))
    parsed = parse_records(records)
    plain = utf8_dropped("payload")
    return parsed.where(is_conversion(parsed)).select(*RECORD_KEY, F.col("target_uri").alias("uri"), F.length(plain).alias("length"), F.lower(plain).alias("text"))


def _quoted(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _edge_run(text: str) -> str:
    """The characters at the beginning of ``text`` that can stand in words."""
    return "".join(takewhile(lambda c: unicodedata.category(c)[0] in "LMN", text))


def surfaces(text: Column, alias: str) -> Column:
    """Each match of ``alias`` in a lower-cased text, widened to the words that it
    stands in: an array of ``surface, n`` with the matches in that place."""
    needle = alias.lower()
    head = _edge_run(needle)
    if head == needle:  # all its matches in one word have that word as surface
        words = F.regexp_extract_all(text, F.lit(f"(?<!{IN_WORDS}){IN_WORDS}*?{_quoted(needle)}{IN_WORDS}*+"), F.lit(0))
        return F.transform(words, lambda w: F.struct(w.alias("surface"), alias_count(w, alias).alias("n")))
    tail = _edge_run(needle[::-1])[::-1]
    parts = F.split(F.concat(F.lit(EDGE), text, F.lit(EDGE)), _quoted(needle), -1)

    def widened(before: Column, after: Column) -> Column:
        left = F.regexp_extract(before, rf"(?<!{IN_WORDS}){IN_WORDS}*+\z", 0)
        right = F.regexp_extract(after, rf"\A{IN_WORDS}*+", 0)
        # A gap without an end of a word joins on to the neighbouring match.
        left = F.when(left == before, F.concat(F.lit(tail), left)).otherwise(left)
        right = F.when(right == after, F.concat(right, F.lit(head))).otherwise(right)
        return F.struct(F.concat(left, F.lit(needle), right).alias("surface"), F.lit(1).alias("n"))

    return F.zip_with(F.slice(parts, 1, F.size(parts) - 1), F.slice(parts, 2, F.size(parts) - 1), widened)


def topic_matches(pages: DataFrame, topics: Topics) -> DataFrame:
    """``topic, alias, surface, occurrences, pages, whole``: where each alias is
    found. ``whole`` says that it stands there alone. An alias listed twice
    counts its occurrences twice, as the topic's count does."""
    found = []
    for topic, aliases in topics.items():
        for alias in aliases:
            named = F.transform(surfaces(F.col("text"), alias), lambda s: F.struct(
                F.lit(topic).alias("topic"), F.lit(alias).alias("alias"), s["surface"].alias("surface"),
                s["n"].cast("long").alias("n"), (s["surface"] == alias.lower()).alias("whole")))
            found.append(F.when(F.contains("text", F.lit(alias.lower())), named))
    rows = pages.select(*RECORD_KEY, F.inline(F.flatten(F.array_compact(F.array(*found)))))
    per_page = rows.groupBy("topic", "alias", "surface", "whole", *RECORD_KEY).agg(F.sum("n").alias("n"))
    return per_page.groupBy("topic", "alias", "surface", "whole").agg(F.sum("n").alias("occurrences"), F.count("*").alias("pages")).select(
        "topic", "alias", "surface", "occurrences", "pages", "whole")


def word_counts(pages: DataFrame, topics: Topics) -> DataFrame:
    """``word, pages, <topic>...``: how many pages hold a word, and how many of
    them mention each topic. The empty word stands for all pages."""
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all("text", F.lit(f"{LETTERS}++"), F.lit(0))))
    marked = counted(pages.select("text", words.alias("words")), F.col("text"), topics, ["words"])
    rows = marked.select(F.explode("words").alias("word"), *topics)
    return rows.groupBy("word").agg(F.count("*").alias("pages"), *[F.count_if(F.col(t) >= 1).alias(t) for t in topics])


def distinctive_words(counts: DataFrame, topics: Topics, k: int = 20) -> DataFrame:
    """``topic, rank, word, pages, other_pages, score``: the ``k`` words with the
    highest log odds of standing on a page with the topic rather than on
    another, in units of their standard error, so that a rare word needs more
    evidence. Words that hold an alias, or are part of one, say nothing new
    and are left out. Ties go by word."""
    aliases = F.lit([[a.lower() for a in own] for own in topics.values()])
    each = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(t).alias("topic"), F.col(t).alias("a")) for i, t in enumerate(topics)])
    rows = counts.select("word", "pages", F.inline(each))
    whole = F.broadcast(rows.where("word = ''").select("topic", F.col("pages").alias("all"), F.col("a").alias("with")))  # one row per topic
    told = F.exists(F.get(aliases, F.col("i")), lambda alias: F.contains(alias, F.col("word")) | F.contains(F.col("word"), alias))
    rows = rows.where((F.col("a") >= 1) & (F.col("word") != "") & ~told).join(whole, "topic")
    p, r = F.col("a") + 0.5, F.col("pages") - F.col("a") + 0.5
    q, s = F.col("with") - F.col("a") + 0.5, (F.col("all") - F.col("with")) - (F.col("pages") - F.col("a")) + 0.5
    score = (F.ln(p / q) - F.ln(r / s)) / F.sqrt(1 / p + 1 / q + 1 / r + 1 / s)
    rows = rows.select("topic", "word", F.col("a").alias("pages"), (F.col("pages") - F.col("a")).alias("other_pages"), score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("score"), "word"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("topic", "rank", "word", "pages", "other_pages", "score")


def _distinct_aliases(topics: Topics) -> list[str]:
    return list(dict.fromkeys(a.lower() for own in topics.values() for a in own))


def alias_counts(pages: DataFrame, topics: Topics) -> DataFrame:
    """``archive_path, record_idx, uri, length, found``: how often each distinct
    alias of the topics, lower-cased, occurs on a page."""
    found = F.array(*[alias_count(F.col("text"), a) for a in _distinct_aliases(topics)])
    return pages.select(*RECORD_KEY, "uri", "length", found.alias("found"))


def rank_pages(counts: DataFrame, topics: Topics, k: int = 20) -> DataFrame:
    """``topic, rank, archive_path, record_idx, uri, score``: the ``k`` pages that
    are most about each topic, by BM25 over its aliases: rare aliases count
    more than common ones, and mentions on short pages more than on long ones.
    Ties go by place."""
    names = _distinct_aliases(topics)
    held = F.array(*[F.count_if(F.get("found", F.lit(i)) >= 1) for i in range(len(names))])
    whole = counts.agg(F.count("*").alias("n"), F.avg("length").alias("usual"), held.alias("holding"))  # one row
    scores = []
    for topic, aliases in topics.items():
        score = F.lit(0.0)
        for i in sorted({names.index(a.lower()) for a in aliases}):
            f, d = F.get("found", F.lit(i)), F.get("holding", F.lit(i))
            size = F.lit(0.25) + 0.75 * F.col("length") / F.col("usual")
            score += F.when(f > 0, F.ln(1 + (F.col("n") - d + 0.5) / (d + 0.5)) * f * 2.2 / (f + 1.2 * size)).otherwise(0.0)
        scores.append(F.struct(F.lit(topic).alias("topic"), score.alias("score")))
    some = counts.where(F.exists("found", lambda f: f > 0)).crossJoin(F.broadcast(whole))
    rows = some.select(*RECORD_KEY, "uri", F.inline(F.array(*scores))).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("score"), *RECORD_KEY))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("topic", "rank", *RECORD_KEY, "uri", "score")
