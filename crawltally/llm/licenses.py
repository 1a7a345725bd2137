"""License names and notices in documents.

All pairs of neighbouring words of a document are joined by hash to the places
where a template has them. Hits of one copy of a template lie on one diagonal:
their place in the document minus their place in the template is the same.
Counting hits by diagonal finds names that stand there word for word; notices
may have words added, left out or changed, which moves the rest of them to a
neighbouring diagonal, so neighbours are counted together. The words found
there are then compared with the notice: enough of its words must stand in its
order, and the license's name, where the notice has it, word for word.

Null and empty texts have no words. Repeated rows each have their own result.
An empty table of documents gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: License names, found word for word: name, label.
NAMES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: First sentences of license notices, found approximately: notice, label.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-notice"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl-notice"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit-notice"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd-notice"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl-notice"),
    ("this work is licensed under a creative commons attribution", "cc-notice"),
)
#: The words of a notice that name its license.
NAMED = {"apache-notice": "apache license", "gpl-notice": "gnu general public license", "mpl-notice": "mozilla public license", "cc-notice": "creative commons"}
#: Diagonals counted together, to either side.
DRIFT = 3
#: Share of a notice's pairs that must be there, and of its words in their order.
LEAST_SHARE = 0.6
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands after the last word of every document and joins to a row of its own.
END = 0
#: Pairs of templates that are broadcast at once; documents are read again for more.
SLICE_PAIRS = 200_000


def words_of(text: Column) -> Column:
    # lower() turns no other letter into one of a template's, so it finds what lowering A-Z finds.
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_GAP), "")


def template_pairs(spark: SparkSession, notices: DataFrame | None = None) -> DataFrame:
    """``pair, template, place, pairs, exact, label, notice, name``: one row per
    pair of words of the license names and of ``notices (label, text, name)``,
    by default those of this module, and one for the end of a document."""
    names = spark.createDataFrame([(label, text, None, True) for text, label in NAMES], "label string, text string, name string, exact boolean")
    if notices is None:
        notices = spark.createDataFrame([(label, text, NAMED.get(label)) for text, label in NOTICES], "label string, text string, name string")
    rows = names.unionByName(notices.select("label", "text", "name", F.lit(False).alias("exact"))).where("label is not null")
    rows = rows.select("label", "exact", words_of(F.col("text")).alias("notice"), F.array_join(words_of(F.col("name")), " ").alias("name"))
    pairs = F.transform(F.slice("notice", 2, F.size("notice")), lambda word, i: F.struct(
        F.xxhash64(F.get("notice", i), word).alias("pair"), i.alias("place")))
    indexed = rows.distinct().select(
        F.xxhash64("label", "notice", "name", "exact").alias("template"), "label", "exact", "notice", "name", F.size(pairs).alias("pairs"), F.inline(pairs))
    end = spark.range(1).select(F.lit(END).cast("long").alias("pair"), F.lit(0).alias("place"), F.lit(1).alias("pairs"), F.lit(True).alias("exact"))
    return indexed.unionByName(end, allowMissingColumns=True)


def words_in_order(words: Column, notice: Column) -> Column:
    """How many words of ``notice`` stand in ``words`` in the same order."""

    def add(line: Column, word: Column) -> Column:
        def longest(new: Column, i: Column) -> Column:
            same = F.when(F.get(notice, i) == word, F.get(line, i) + 1).otherwise(0)
            return F.array_append(new, F.greatest(F.get(line, i + 1), F.get(new, i), same))

        return F.aggregate(F.sequence(F.lit(0), F.size(notice) - 1), F.array(F.lit(0)), longest)

    return F.array_max(F.aggregate(words, F.array_repeat(F.lit(0), F.size(notice) + 1), add))


def find_licenses(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """For every row of ``docs (doc_id, text)``: ``doc_id``, ``n_words``, the
    ``names`` found (``label, start`` of each place), the ``notices`` found
    (``label, start, end, share`` of the notice's words) and ``score``, the best
    share of any template.

    ``notices (label, text, name)`` are the passages to look for, a sentence or
    a paragraph each; several may have one label. ``name`` is what must stand
    there word for word, or null. Passages of fewer than two words and rows
    without a label are never found."""
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1)).otherwise(F.array().cast("array<int>"))
    pairs = F.transform(places, lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1)))
    pairs = rows.withColumn("all", F.array_append(pairs, F.lit(END).cast("long"))).select("doc_id", "row", "words", F.posexplode("all").alias("at", "pair"))
    templates = template_pairs(docs.sparkSession, notices)
    slices = 1 if notices is None else 1 + templates.count() // SLICE_PAIRS
    own = F.pmod(F.xxhash64("pair", "template", "place"), F.lit(slices))
    hits = reduce(DataFrame.unionByName, [pairs.join(F.broadcast(templates.where(own == i) if slices > 1 else templates), "pair") for i in range(slices)])

    # The words where a notice would stand, with room for added ones.
    begin = F.greatest(F.col("at") - F.col("place") - DRIFT, F.lit(0))
    around = F.when(~F.col("exact"), F.array_join(F.slice("words", begin + 1, F.size("notice") + 2 * DRIFT), " "))
    hits = hits.select("*", around.alias("around")).drop("words")

    kind = ["template", "pairs", "exact", "label"]
    diagonals = hits.groupBy("doc_id", "row", *kind, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("at").alias("start"), (F.max("at") + 2).alias("end"), F.first("around").alias("around"),
        F.first("notice").alias("notice"), F.first("name").alias("name"))
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-DRIFT, DRIFT)
    wide = diagonals.withColumns({
        "share": F.least(F.when(F.col("exact"), F.col("votes")).otherwise(F.sum("votes").over(near)) / F.col("pairs"), F.lit(1.0)),
        "from": F.min("start").over(near), "to": F.max("end").over(near), "best": F.max("votes").over(near)})
    name = F.col("exact") & F.col("label").isNotNull() & (F.col("votes") == F.col("pairs"))
    likely = ~F.col("exact") & (F.col("share") >= LEAST_SHARE) & (F.col("votes") == F.col("best"))
    likely &= F.concat(F.lit(" "), "around", F.lit(" ")).contains(F.when(F.col("name") == "", "").otherwise(F.concat(F.lit(" "), "name", F.lit(" "))))
    in_order = words_in_order(F.split("around", " "), F.col("notice")) / F.size("notice")
    wide = wide.withColumn("share", F.when(F.col("exact"), F.col("share")).when(likely, in_order))
    notice = ~F.col("exact") & (F.col("share") >= LEAST_SHARE)
    return wide.groupBy("doc_id", "row").agg(
        F.max(F.when(F.col("label").isNull(), F.col("diagonal"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(name, F.struct("start", "label")))).alias("names"),
        F.array_sort(F.collect_list(F.when(notice, F.struct(F.col("from").alias("start"), F.col("to").alias("end"), "label", "share")))).alias("notices"),
        F.coalesce(F.max(F.when(name | notice, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")
