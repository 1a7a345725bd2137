"""Texts reordered so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and written with
the middle last, behind marks. The places and the form come from a hash of the
row's key, so they never change between runs. A regular expression does the
cutting: its counted quantifiers take so many characters for the prefix and so
many for the middle, without ever giving one back, and one match puts out the
parts in their new order.

A row keeps its text as it is (``plain``) if the text is null, empty or holds a
mark already, and in a share of cases by chance. Null keys are hashed as an
empty text; equal rows get equal results; an empty table gives an empty one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percent of rows left as they are, and of the others that begin with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20
#: Characters counted by one match, so that long texts do not become as many matches.
BLOCK = 1024


def count_characters(text: Column) -> Column:
    """Code points of a text: whole blocks first, then what is left."""
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{BLOCK}}}+")) * BLOCK
    return (blocks + F.regexp_count(F.substr(text, blocks + 1), F.lit("(?s)."))).cast("long")


def _order(first: str, second: str) -> str:
    """A replacement that writes the parts behind their marks, the middle last."""
    marks = {name: re.sub(r"([\\$])", r"\\\1", mark) for name, mark in zip(("1", "3", "2"), MARKS, strict=True)}
    return "".join(f"{marks[part]}${part}" for part in (first, second, "2"))


def _once(**columns: Column) -> Column:
    """New columns from a generator of one row, which Spark computes once however often they are used."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """``doc, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``doc`` is the row as it was and ``n`` its text's length in code points.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, which has no parts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("body"), digest.alias("digest"))
    rows = rows.select("doc", "body", "digest", _once(n=count_characters(F.col("body"))))

    def draw(i: int, sides: int | Column) -> Column:
        return F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") % sides

    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains("body", F.lit(mark))
    form = F.when((F.col("n") == 0) | marked | (draw(2, 100) >= 100 - PLAIN), "plain").when(draw(3, 100) < SUFFIX_FIRST, "spm").otherwise("psm")
    one, other = draw(0, F.col("n") + 1), draw(1, F.col("n") + 1)
    rows = rows.select("doc", "body", "n", _once(form=form, a=F.least(one, other), b=F.greatest(one, other)))

    cut = F.format_string(r"(?s)\A(.{%d}+)(.{%d}+)(.*+)\z", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "spm", _order("3", "1")).otherwise(_order("1", "3"))
    output = F.when(F.col("form") == "plain", F.col("body")).otherwise(F.regexp_replace("body", cut, order))
    split = F.col("form") != "plain"
    return rows.select("doc", "n", "form", F.when(split, F.col("a")).alias("prefix_chars"),
                       F.when(split, F.col("b") - F.col("a")).alias("middle_chars"), _once(output=output))


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    p, s, m = (re.escape(mark) for mark in MARKS)
    return (
        F.when(form == "psm", F.regexp_replace(output, rf"(?s)\A{p}(.*?){s}(.*?){m}(.*+)\z", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, rf"(?s)\A{s}(.*?){p}(.*?){m}(.*+)\z", "$2$3$1")).otherwise(output))
