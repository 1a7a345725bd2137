"""Reports over the final page table (one row per joined page).

Counts are **pages** (rows) reaching a threshold, never summed occurrences;
repeated rows count each time. The final table is first unpivoted into long
form, one row per (page, topic), by a narrow generator; every report is then
a small aggregate by ``topic`` and its dimension (month, suffix, host,
country), partially aggregated on every task, so a hot host or month costs
one row per task, and the plan stays the same size whatever the number of
topics. Reports that list every month or suffix are zero-filled by a left
join from a tiny table of their cells, built from the report's parameters
and broadcast.

* ``target_totals``, ``target_shares``
* ``pages_by_month``, ``pages_by_active_month``, ``pages_by_year_month``
* ``pages_by_suffix``, ``pages_by_active_suffix``
* ``top_hosts``, ``top_hosts_all_topics``
* ``topic_cooccurrence``, ``mentions_by_country``
* ``report_mentions``, ``report_cloud_results``: the combined reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawltally.functions.urls import REPORT_SUFFIXES, country_of

MONTHS = tuple(range(1, 13))


def _reaches(topic: str, n: int) -> Column:
    return F.col(topic) >= F.lit(n)


def _long(df: DataFrame, ids: Sequence[str], cells: dict[str, tuple], names: Sequence[str]) -> DataFrame:
    """Unpivot a one-row (or keyed) wide aggregate into long rows.

    ``cells`` maps a wide column name to the tuple of values it stands for,
    named by ``names``; the count lands in ``pages``.
    """
    entries = [
        F.struct(*[F.lit(v).alias(nm) for v, nm in zip(vals, names)], F.col(col).cast("long").alias("pages"))
        for col, vals in cells.items()
    ]
    return df.select(*ids, F.inline(F.array(*entries)))


def topic_rows(final: DataFrame, topics: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (final row, topic): ``*keep, topic, count``.

    Every final row appears once under every topic, so within a topic the
    number of rows is the number of final rows. Aggregating this long form
    by ``topic`` and a dimension keeps every report one small aggregate,
    whatever the number of topics.
    """
    entries = [F.struct(F.lit(t).alias("topic"), F.col(t).alias("count")) for t in topics]
    return final.select(*keep, F.inline(F.array(*entries)))


def _grid(final: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of the report cells to zero-fill (built from the
    report's parameters: topics times months or suffixes)."""
    return F.broadcast(final.sparkSession.createDataFrame(rows, schema))


def _fill(grid: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return grid.join(counts, list(keys), "left").withColumn("pages", F.coalesce(F.col("pages"), F.lit(0)).cast("long"))


def _count(n: int) -> Column:
    return F.count_if(F.col("count") >= F.lit(n)).cast("long").alias("pages")


def target_totals(final: DataFrame, topics: Sequence[str], n: int = 1) -> DataFrame:
    """``topic, pages``: final rows whose topic count is at least ``n``."""
    counts = topic_rows(final, topics, []).groupBy("topic").agg(_count(n))
    grid = _grid(final, [(t,) for t in topics], "topic string")
    return _fill(grid, counts, ["topic"])


def target_shares(final: DataFrame, topics: Sequence[str], n: int = 1) -> DataFrame:
    """``topic, pages, share``: ``share = 100 * pages / max(rows, 1)`` where
    ``rows`` is the number of final rows."""
    counts = topic_rows(final, topics, []).groupBy("topic").agg(_count(n), F.count(F.lit(1)).alias("_rows"))
    grid = _grid(final, [(t,) for t in topics], "topic string")
    return _fill(grid, counts, ["topic"]).select(
        "topic", "pages",
        (F.lit(100.0) * F.col("pages") / F.greatest(F.coalesce(F.col("_rows"), F.lit(0)), F.lit(1))).cast("double").alias("share"),
    )


def _months(final: DataFrame, topics: Sequence[str], n: int) -> DataFrame:
    return (
        topic_rows(final, topics, ["month"])
        .filter(F.col("month").between(1, 12))
        .groupBy("topic", "month")
        .agg(_count(n))
    )


def pages_by_month(final: DataFrame, topics: Sequence[str], n: int = 1) -> DataFrame:
    """``topic, month, pages``: all twelve months per topic, years merged,
    null months excluded, zero-filled."""
    grid = _grid(final, [(t, m) for t in topics for m in MONTHS], "topic string, month int")
    return _fill(grid, _months(final, topics, n), ["topic", "month"]).select("topic", "month", "pages")


def pages_by_active_month(final: DataFrame, topics: Sequence[str], n: int = 1) -> DataFrame:
    """``pages_by_month`` limited to months with at least one final row
    (every final row appears under every topic, so a month present in the
    table is a group of every topic)."""
    return _months(final, topics, n).select("topic", F.col("month").cast("int").alias("month"), "pages")


def pages_by_year_month(final: DataFrame, topics: Sequence[str], n: int = 1) -> DataFrame:
    """``topic, year, month, pages`` for every (year, month) present."""
    return (
        topic_rows(final, topics, ["year", "month"])
        .filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("topic", "year", "month")
        .agg(_count(n))
        .select("topic", "year", "month", "pages")
    )


def _suffixes(final: DataFrame, topics: Sequence[str], n: int, suffixes: Sequence[str]) -> DataFrame:
    ends = F.array(*[F.when(F.col("host").endswith(F.lit(s)), F.lit(s)) for s in suffixes])
    return (
        topic_rows(final, topics, ["host"])
        .select("topic", "count", F.explode(ends).alias("suffix"))
        .filter(F.col("suffix").isNotNull())
        .groupBy("topic", "suffix")
        .agg(_count(n))
    )


def pages_by_suffix(
    final: DataFrame, topics: Sequence[str], n: int = 1, suffixes: Sequence[str] = REPORT_SUFFIXES
) -> DataFrame:
    """``topic, suffix, pages``: rows whose host ends with the suffix exactly
    (case-sensitive; a port defeats the match); zero-filled; no other row."""
    grid = _grid(final, [(t, x) for t in topics for x in suffixes], "topic string, suffix string")
    return _fill(grid, _suffixes(final, topics, n, suffixes), ["topic", "suffix"]).select("topic", "suffix", "pages")


def pages_by_active_suffix(
    final: DataFrame, topics: Sequence[str], n: int = 1, suffixes: Sequence[str] = REPORT_SUFFIXES
) -> DataFrame:
    """``pages_by_suffix`` limited to suffixes ending some final host."""
    return _suffixes(final, topics, n, suffixes).select("topic", "suffix", "pages")


def top_hosts(final: DataFrame, topic: str, n: int = 1, k: int = 10) -> DataFrame:
    """``rank, host, pages``: the ``k`` hosts with most rows reaching ``n``
    for ``topic``; ties by host in code-point order; null hosts skipped.

    A distributed top-k: per-host counts are partially aggregated (a hot
    host costs one row per task), and only ``k`` rows per task reach the
    final ordering.
    """
    if topic not in final.columns:
        raise ValueError(f"unknown topic {topic!r}")
    counts = (
        final.filter(_reaches(topic, n) & F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    top = counts.orderBy(F.desc("pages"), F.asc("host")).limit(int(k))
    w = Window.orderBy(F.desc("pages"), F.asc("host"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "host", "pages")


def top_hosts_all_topics(final: DataFrame, topics: Sequence[str], n: int = 1, k: int = 5) -> DataFrame:
    """``topic, rank, host, pages``: ``top_hosts`` for every topic at once.

    The rank filter lets Spark cut each task's candidates to ``k`` per topic
    before the final ranking, so no topic's host list meets in one task.
    """
    counts = (
        topic_rows(final, topics, ["host"])
        .filter((F.col("count") >= F.lit(n)) & F.col("host").isNotNull())
        .groupBy("topic", "host")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    w = Window.partitionBy("topic").orderBy(F.desc("pages"), F.asc("host"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= int(k))
        .select("topic", "rank", "host", "pages")
    )


def approx_distinct_hosts(final: DataFrame, topics: Sequence[str], lg_k: int = 14) -> DataFrame:
    """``topic, hosts``: distinct hosts of pages mentioning the topic, estimated
    by HyperLogLog (about 1% error with the default size), zeros kept."""
    host = F.when(F.col("count") >= 1, F.col("host"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("host", F.lit(lg_k)))
    hosts = topic_rows(final, topics, ["host"]).select("topic", host.alias("host")).groupBy("topic").agg(estimate.alias("hosts"))
    grid = F.broadcast(final.sparkSession.createDataFrame([(t,) for t in topics], "topic string"))
    return grid.join(hosts, "topic", "left").select("topic", F.coalesce("hosts", F.lit(0)).cast("long").alias("hosts"))


def frequent_hosts(pages: DataFrame, share: float = 0.01) -> DataFrame:
    """``host, pages``: every host with more than ``share`` of the rows and none
    with at most half of that, found in one pass and bounded memory.

    Rows without a host count in the total. Counts may be slightly too high,
    never too low.
    """
    most = int(2 / share)
    top = pages.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(host, {most}, {50 * most})").alias("top"))
    found = top.select("total", F.inline("top")).where("item is not null")
    return found.where(F.col("count") > 0.75 * share * F.col("total")).select(F.col("item").alias("host"), F.col("count").alias("pages"))


def topic_cooccurrence(final: DataFrame, topics: Sequence[str]) -> DataFrame:
    """``topic_a, topic_b, pages``: rows mentioning both topics, every
    unordered pair of distinct topics (``topic_a < topic_b``), zeros kept."""
    present = F.array_compact(F.array(*[F.when(F.col(t) >= 1, F.lit(t)) for t in topics]))
    pages = final.select(present.alias("present"), F.lit(1).alias("pages"))
    # One row with every topic and no page keeps the pairs that never occur.
    every = final.sparkSession.range(1).select(F.array(*map(F.lit, topics)).alias("present"), F.lit(0).alias("pages"))
    pairs = pages.unionByName(every).select("pages", "present", F.explode("present").alias("topic_a"))
    pairs = pairs.select("pages", "topic_a", F.explode(F.filter("present", lambda t: t > F.col("topic_a"))).alias("topic_b"))
    return pairs.groupBy("topic_a", "topic_b").agg(F.sum("pages").alias("pages"))


def mentions_by_dimension(final: DataFrame, topics: Sequence[str], dim: Column, name: str, n: int = 1) -> DataFrame:
    """``topic, <name>, pages`` for every value of ``dim`` present."""
    return (
        topic_rows(final.withColumn("_dim", dim), topics, ["_dim"])
        .groupBy("topic", F.col("_dim").alias(name))
        .agg(_count(n))
        .select("topic", name, "pages")
    )


def mentions_by_country(final: DataFrame, topics: Sequence[str]) -> DataFrame:
    """``topic, country, pages``: rows per approximate country of the URI."""
    return mentions_by_dimension(final, topics, country_of("uri"), "country")


def report_mentions(final: DataFrame, topics: Sequence[str], n: int = 1, k: int = 10,
                    suffixes: Sequence[str] = REPORT_SUFFIXES) -> DataFrame:
    """``report, topic, dim, pages, rank``: totals, months, suffixes and the
    top ``k`` hosts of every topic, at threshold ``n``."""
    none = F.lit(None)
    totals = target_totals(final, topics, n).select(
        F.lit("total").alias("report"), "topic", none.cast("string").alias("dim"), "pages")
    months = pages_by_month(final, topics, n).select(
        F.lit("month").alias("report"), "topic", F.col("month").cast("string").alias("dim"), "pages")
    sfx = pages_by_suffix(final, topics, n, suffixes).select(
        F.lit("suffix").alias("report"), "topic", F.col("suffix").alias("dim"), "pages")
    flat = totals.unionByName(months).unionByName(sfx).withColumn("rank", none.cast("int"))
    hosts = top_hosts_all_topics(final, topics, n, k).select(
        F.lit("top_host").alias("report"), "topic", F.col("host").alias("dim"), "pages", "rank")
    return flat.unionByName(hosts)


def report_cloud_results(final: DataFrame, topics: Sequence[str],
                         suffixes: Sequence[str] = REPORT_SUFFIXES) -> DataFrame:
    """``report, topic, dim, pages, share``: pages with a mention and their
    share of final rows, then pages by active month and by active suffix."""
    none = F.lit(None)
    totals = target_shares(final, topics, 1).select(
        F.lit("total").alias("report"), "topic", none.cast("string").alias("dim"), "pages", "share")
    months = pages_by_active_month(final, topics, 1).select(
        F.lit("month").alias("report"), "topic", F.col("month").cast("string").alias("dim"), "pages",
        none.cast("double").alias("share"))
    sfx = pages_by_active_suffix(final, topics, 1, suffixes).select(
        F.lit("suffix").alias("report"), "topic", F.col("suffix").alias("dim"), "pages",
        none.cast("double").alias("share"))
    return totals.unionByName(months).unionByName(sfx)
