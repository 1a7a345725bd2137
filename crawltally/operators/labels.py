"""Label analysis: keyword labels for pages, and counts by label, country
and language.

* ``label_pages``: the label of the first dictionary entry (by priority)
  whose keyword is a substring of the page's lower-cased title or URI. Each
  field is tested on its own, never concatenated; position in the text does
  not matter; pages without a match drop out.
* ``label_urls``: the same on the URI alone.
* ``label_detail``: labelled pages per label, country and language.
* ``label_report``: detail, label totals and language totals in one pass
  (grouping sets, told apart by ``grouping_id``).
* ``line_stats``: the outcome of every WAT line a line-oriented job reads.
* ``label_totals``, ``language_totals``, ``sorted_report``: roll-ups.

* ``label_pages_by_index``: as ``label_pages``, for dictionaries of any size.

A usual dictionary is configuration: it is read once and becomes one constant
array, so labelling is a projection over pages in the JVM with no shuffle and
no join. That tests every entry on every page. A large dictionary is indexed by
short pieces of its keywords instead; a page then meets only the entries whose
piece it has, so its cost does not grow with the dictionary.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawltally.functions import wat_json as wj
from crawltally.functions.languages import best_language
from crawltally.functions.urls import country_of

Dictionary = Sequence[tuple[str, str]]


def load_dictionary(dictionary: DataFrame) -> list[tuple[str, str]]:
    """``[(keyword, label), ...]`` in priority order from ``read_dictionary`` rows."""
    rows = dictionary.select("priority", "keyword", "label").collect()
    return [(r["keyword"], r["label"]) for r in sorted(rows, key=lambda r: r["priority"])]


def label_expression(fields: Sequence[Column], entries: Dictionary) -> Column:
    """The label of the first entry whose keyword occurs in one of ``fields``
    (already lower-cased), or null."""
    text = json.dumps([{"keyword": k, "label": label} for k, label in entries])
    known = F.from_json(F.lit(text), "array<struct<keyword: string, label: string>>")

    def first_label(texts: Column) -> Column:
        return F.get(F.filter(known, lambda e: F.exists(texts, lambda t: t.contains(e["keyword"]))), F.lit(0))["label"]

    # Inside the outer array the fields are computed once, not once per entry.
    return F.get(F.transform(F.array(F.array(*fields)), first_label), F.lit(0))


def label_pages(profiles: DataFrame, entries: Dictionary, use_title: bool = True) -> DataFrame:
    """Profiles (``uri``, ``title``) with a ``label``; unlabelled pages dropped."""
    fields = [F.lower(F.col("uri"))]
    if use_title:
        fields.append(F.lower(F.col("title")))
    # The label comes out of a one-row generator, so the filter on it is not
    # pushed below (where the keyword tests would run a second time).
    labelled = profiles.select("*", F.inline(F.array(F.struct(label_expression(fields, entries).alias("label")))))
    return labelled.filter(F.col("label").isNotNull())


#: Entries up to which testing each on every page costs less than looking them up.
FEW_ENTRIES = 2000
#: Characters of a keyword by which it is indexed; a shorter keyword is its own piece.
PIECE = 4
#: Entries of an index that every executor holds, at most; some 100 MB.
MOST_HELD = 1_000_000


def keyword_index(dictionary: DataFrame) -> DataFrame:
    """``piece, priority, keyword, label``: each entry of a dictionary under that
    piece of its keyword which the fewest entries have. Of entries with one
    keyword, the first counts."""
    first = dictionary.groupBy("keyword").agg(F.min(F.struct("priority", "label")).alias("entry"))
    entries = first.where("keyword <> ''").select("keyword", "entry.*", F.explode(F.array_distinct(_pieces("keyword"))).alias("piece"))
    shared = entries.groupBy("piece").count()
    rarest = F.min(F.struct("count", "piece"))["piece"]
    return entries.join(shared, "piece").groupBy("keyword", "priority", "label").agg(rarest.alias("piece")).select("piece", "priority", "keyword", "label")


def _pieces(text: str | Column, size: int = PIECE) -> Column:
    """All runs of ``size`` characters of a text, or the text itself if it is shorter."""
    found = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1))
    return F.when(F.size(found) > 0, found).otherwise(F.array(text))


def label_pages_by_index(profiles: DataFrame, index: DataFrame, key: Sequence[str] = ("archive_path", "record_idx")) -> DataFrame:
    """``label_pages`` with the dictionary as a stored ``keyword_index``. ``key``
    names the columns that tell the pages apart."""
    sizes = sorted(r[0] for r in index.select(F.length("piece")).distinct().collect())  # at most PIECE numbers
    if index.limit(MOST_HELD + 1).count() <= MOST_HELD:
        index = F.broadcast(index)
    fields = [F.lower("uri"), F.lower("title")]
    runs = F.array_distinct(F.flatten(F.array(*[_pieces(f, n) for f in fields for n in sizes]))) if sizes else F.array(F.lit(""))
    pages = profiles.select(F.struct("*").alias("page"), F.array(*fields).alias("texts"), F.explode(runs).alias("piece"))
    found = pages.join(index, "piece").where(F.exists("texts", lambda t: F.contains(t, F.col("keyword"))))
    best = found.groupBy(*[F.col(f"page.{c}").alias(c) for c in key]).agg(F.min(F.struct("priority", "label", "page")).alias("first"))
    return best.select("first.page.*", "first.label")


def label_urls(profiles: DataFrame, entries: Dictionary) -> DataFrame:
    return label_pages(profiles, entries, use_title=False)


def with_page_dimensions(labelled: DataFrame) -> DataFrame:
    return labelled.select(
        "*",
        country_of("uri").alias("country"),
        best_language("detected_language", "content_language").alias("language"),
    )


def label_detail(labelled: DataFrame) -> DataFrame:
    """``label, country, language, pages`` from labelled profiles."""
    return (
        with_page_dimensions(labelled)
        .groupBy("label", "country", "language")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def label_report(labelled: DataFrame, level_col: str = "level") -> DataFrame:
    """``<level>, label, country, language, pages``: ``detail`` rows, per-label
    totals (``label``) and per-language totals (``language``), one pass."""
    dims = with_page_dimensions(labelled)
    grouped = dims.groupingSets(
        [["label", "country", "language"], ["label"], ["language"]], "label", "country", "language"
    ).agg(F.count(F.lit(1)).alias("pages"), F.grouping_id().alias("_g"))
    # grouping_id bits: label, country, language (1 = rolled up)
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 3, "label").otherwise("language")
    return grouped.select(level.alias(level_col), "label", "country", "language", "pages")


def totals_by(detail: DataFrame, key: str) -> DataFrame:
    """``<key>, pages``: detail pages summed per ``key``."""
    return detail.groupBy(key).agg(F.sum("pages").cast("long").alias("pages"))


def sorted_report(detail: DataFrame) -> DataFrame:
    """``kind, pos, key_value, pages``: label and language totals, each in
    ascending code-point order of its key, numbered from 1."""
    labels = totals_by(detail, "label").select(F.lit("label").alias("kind"), F.col("label").alias("key_value"), "pages")
    langs = totals_by(detail, "language").select(F.lit("language").alias("kind"), F.col("language").alias("key_value"), "pages")
    w = Window.partitionBy("kind").orderBy("key_value")
    return labels.unionByName(langs).select(
        "kind", F.row_number().over(w).cast("int").alias("pos"), "key_value", "pages"
    )


LINE_OUTCOMES = ("blank", "non_json", "malformed", "non_response", "skipped", "matched")


def with_line_parse(lines: DataFrame) -> DataFrame:
    """Lines with ``_j``: the envelope parse of lines that start with ``{``,
    computed once per line (the one-element explode keeps it from being
    copied into later expressions)."""
    line = F.col("line")
    return lines.select("*", F.explode(F.array(F.when(line.startswith("{"), wj.parse_envelope(line)))).alias("_j"))


def line_outcome(line: Column, j: Column, entries: Dictionary) -> Column:
    """The outcome of one WAT line (see ``LINE_OUTCOMES``), given its parse."""
    header = j["Envelope"]["WARC-Header-Metadata"]
    uri = F.lower(F.coalesce(wj.uri_of(j), F.lit("")))
    title = F.lower(F.coalesce(wj.title_of(j), F.lit("")))
    label = label_expression([uri, title], entries)
    return (
        F.when(line == "", "blank")
        .when(~line.startswith("{"), "non_json")
        .when(header.isNull(), "malformed")
        .when(F.coalesce(F.lower(header["WARC-Type"]) != "response", F.lit(True)), "non_response")
        .when(label.isNotNull(), "matched")
        .otherwise("skipped")
    )


def line_stats(lines: DataFrame, entries: Dictionary) -> DataFrame:
    """``outcome, lines``: every outcome (zero-filled) plus ``read``.

    Lines of a record's copies count once: each copy has one first blank line,
    so a record's counts are divided by the number of those. Only counts meet
    in a shuffle, whatever the size of the payloads."""
    first = ((F.col("part") == "blank") & (F.col("line_idx") == 0)).alias("first")
    parsed = with_line_parse(lines.select("archive_path", "record_idx", first, "line"))
    outcome = parsed.select("archive_path", "record_idx", "first", line_outcome(F.col("line"), F.col("_j"), entries).alias("o"))
    counts = [F.count(F.lit(1)).alias("read"), *[F.count_if(F.col("o") == k).alias(k) for k in LINE_OUTCOMES]]
    records = outcome.groupBy("archive_path", "record_idx").agg(F.count_if("first").alias("copies"), *counts)
    names = ("read", *LINE_OUTCOMES)
    totals = records.agg(*[F.coalesce(F.sum((F.col(k) / F.col("copies")).cast("long")), F.lit(0)).alias(k) for k in names])
    return totals.select(F.inline(F.array(*[F.struct(F.lit(k).alias("outcome"), F.col(k).alias("lines")) for k in names])))
