"""How pages link to each other, and the weight that links give them.

A page hands its weight on to the pages it links to, in equal parts, and every
page has the same small weight of its own (PageRank). Weight is passed on in
steps until the rest is too small to matter. Only pages that were captured have
links of their own, so a step touches no page that is merely linked to; those
get their weight in one last step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawltally.operators import metadata as W

LINKS_SCHEMA = "Envelope STRUCT<`Payload-Metadata`: STRUCT<`HTTP-Response-Metadata`: STRUCT<`HTML-Metadata`: STRUCT<Links: ARRAY<VARIANT>>>>>"
#: Where a link to another page stands in its HTML.
ANCHOR = "A@/href"
#: Share of its weight that a page hands on.
DAMPING = 0.85
#: Largest relative error of a score.
TOLERANCE = 0.004


def _page(uri: Column) -> Column:
    """A URI without its fragment."""
    return F.substring_index(uri, "#", 1)


def page_links(wat_records: DataFrame) -> DataFrame:
    """``uri, links`` of every response with a URI: the pages that it links to by
    absolute addresses or by paths from its host's root, without fragments."""
    uri = W.wj.uri_of(F.col(W.PARSED))
    html = F.from_json("payload", LINKS_SCHEMA, W.wj.PARSER)["Envelope"]["Payload-Metadata"][W.wj.RESPONSE_KEY]["HTML-Metadata"]
    rows = W.responses(W.parse_wat(wat_records)).select(uri.alias("uri"), html["Links"].alias("found")).where("uri is not null")

    def field(link: Column, name: str) -> Column:
        return W.wj.string_or_null(F.try_variant_get(link, f"$.{name}", "variant"))

    urls = F.transform(F.filter("found", lambda x: field(x, "path") == ANCHOR), lambda x: field(x, "url"))
    host = F.regexp_extract("uri", r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", 0)
    links = F.transform(urls, lambda u: F.when(u.rlike("^https?://"), u).when(u.rlike("^/(?!/)") & (host != ""), F.concat(host, u)))
    return rows.select(_page(F.col("uri")).alias("uri"), F.array_distinct(F.transform(F.array_compact(links), _page)).alias("links"))


def rank_pages(captures: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``uri, captured, links_in, score`` of every page in ``captures (uri, links)``,
    captured or linked to. Links that a page has several times, also in several
    captures, count once, and links to itself do not count. Scores sum to 1.

    ``store`` writes a table and reads it back, so that no step is done twice.
    """
    # Pages are told apart by 128 bits in the steps: addresses can be long.
    key = F.unhex(F.md5("uri"))
    links = captures.select("uri", F.explode("links").alias("target")).where("uri <> target").distinct()
    links = store(links.select(key.alias("source"), F.unhex(F.md5("target")).alias("page"), F.col("target").alias("uri")))
    known = captures.select("uri", F.lit(True).alias("captured"), F.lit(0).alias("link"))
    pages = known.unionByName(links.select("uri", F.lit(False).alias("captured"), F.lit(1).alias("link")))
    pages = pages.groupBy("uri").agg(F.max("captured").alias("captured"), F.sum("link").alias("links_in"))

    sources = store(links.groupBy("source").agg((F.lit(DAMPING) / F.count("*")).alias("part")))
    # Weight that is handed on again goes to pages with links only.
    inner = store(links.join(sources.select(F.col("source").alias("page")), "page", "left_semi").join(sources, "source").select("source", "page", "part"))

    def passed_on(along: DataFrame, weights: DataFrame) -> DataFrame:
        return along.join(weights, "source").groupBy("page").agg(F.sum(F.col("part") * F.col("weight")).alias("weight"))

    step = sources.select("source", F.lit(1.0).alias("weight"))
    steps = [step]
    # What is still to come for a page is at most its weight times the largest part of the last step.
    while (step.agg(F.max("weight")).first()[0] or 0) > TOLERANCE:
        step = store(passed_on(inner, step).withColumnRenamed("page", "source"))
        steps.append(step)
    weights = steps[0]
    for step in steps[1:]:
        weights = weights.unionByName(step)
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))

    given = passed_on(links.join(sources, "source"), weights)
    scored = store(pages.withColumn("page", key).join(given, "page", "left").select(
        "uri", "captured", "links_in", (1 + F.coalesce("weight", F.lit(0.0))).alias("weight")))
    # Pages without links share theirs among all, which lifts every score alike.
    total = scored.agg(F.sum("weight")).first()[0] or 1.0
    return scored.select("uri", "captured", "links_in", (F.col("weight") / total).alias("score"))
