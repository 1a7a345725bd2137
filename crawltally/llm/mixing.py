"""An order of all documents in which sources keep to target weights.

Documents are dealt out in blocks of one source. As in Pfair scheduling, the
``j``-th block of a source with share ``w`` is released at slot
``floor((j - 1) / w)`` and due by slot ``ceil(j / w)``; every slot goes to the
released block that is due earliest. So at any time each source is less than
one block away from its share. The schedule repeats after as many slots as
the integer weights add up to, so only one period is worked out; the slot of
any block follows from it by arithmetic, and the position of any document from
running sums over the blocks, in parallel.

Every document is placed exactly once. When a source has no more documents,
its slots are left out and the others go on in proportion.

A null source is a source of its own. Sources without a weight, or with one
that isn't positive, get the smallest. Rows with equal keys are placed in
either order. An empty table gives an empty result. Input columns named like
the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawltally.llm.storage import stored

#: Documents in a block.
BLOCK = 32
#: Slots in a period, roughly. Weights whose ratios fit into so many slots or fewer are
#: kept exactly, however long the mix; others to one part in so many.
PERIOD = 1000
#: Documents of a source that one task puts in order.
SHARD_ROWS = 2000
#: Slots listed in one run, and slots whose documents one task adds up.
RUN, SPAN = 512, 4096


def _period(sizes: DataFrame) -> DataFrame:
    """One row per slot of a period: ``slot, period`` and the block due there, as
    ``source, nth``. Sources with equal quotas take turns, so a slot is given out
    by looking at each quota once, however many sources there are."""
    slot_type = "struct<source: struct<name: string>, nth: int>"
    pick = """array_min(transform(classes, (c, i) -> if(
        s.done[i] < c.quota * size(c.members) and floor((s.done[i] div size(c.members)) * period / c.quota) <= t,
        named_struct('due', ceil((s.done[i] div size(c.members) + 1) * period / c.quota),
            'owner', c.members[s.done[i] % size(c.members)], 'nth', cast(s.done[i] div size(c.members) as int), 'class', i), null)))"""
    step = f"""(s, t) -> transform(array({pick}), o -> named_struct(
        'done', transform(s.done, (d, i) -> if(i = o.class, d + 1, d)),
        'slots', array_append(s.slots, named_struct('source', o.owner, 'nth', o.nth))))[0]"""
    # An append copies the list, so slots are listed in runs.
    run = f"""aggregate(sequence(k * {RUN}, least(period, (k + 1) * {RUN}) - 1),
        named_struct('done', a.done, 'slots', cast(array() as array<{slot_type}>)), {step})"""
    plan = (
        sizes.groupBy("quota").agg(F.sort_array(F.collect_list("source")).alias("members"))
        .agg(F.collect_list(F.struct("quota", "members")).alias("classes"))
        .selectExpr("*", "aggregate(classes, 0, (s, c) -> s + c.quota * size(c.members)) as period").where("period > 0")
        .selectExpr("period", f"""flatten(aggregate(sequence(0, cast((period - 1) div {RUN} as int)),
            named_struct('done', transform(classes, c -> 0), 'runs', cast(array() as array<array<{slot_type}>>)),
            (a, k) -> transform(array({run}), r -> named_struct('done', r.done, 'runs', array_append(a.runs, r.slots)))[0]).runs) as slots""")
    )
    return plan.select("period", F.posexplode("slots").alias("slot", "at")).select("at.source", "at.nth", "slot", "period")


def _block_places(shards: DataFrame, sizes: DataFrame, block: int) -> DataFrame:
    """``source, shard, first, blocks``: the slot of each block with documents of
    a shard, and the number of documents in earlier slots."""
    blocks = shards.join(F.broadcast(sizes), "source").selectExpr(
        "source", "shard", "first", "docs", "quota", f"explode(sequence(first div {block}, (first + count - 1) div {block})) as number")
    blocks = blocks.withColumn("nth", F.expr("cast(number % quota as int)")).join(F.broadcast(_period(sizes)), ["source", "nth"])
    # A block that two shards share counts where it begins.
    blocks = stored(blocks.selectExpr(
        "source", "shard", "first", "number", "(number div quota) * period + slot as mix_slot",
        f"if(number * {block} >= first, least({block}, docs - number * {block}), 0) as size").withColumn("span", F.expr(f"mix_slot div {SPAN}")), "blocks")
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = blocks.groupBy("span").agg(F.sum("size").alias("size")).select("span", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("span").orderBy("mix_slot").rangeBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(spans, "span")
    place = F.struct("number", "mix_slot", (F.col("before") + F.col("inside")).alias("position"))
    return placed.groupBy("source", "shard", "first").agg(F.sort_array(F.collect_list(place)).alias("blocks"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
    key: tuple[str, ...] = ("doc_id", "text"), block: int = BLOCK,
) -> DataFrame:
    """``docs`` with ``mix_slot`` (the slot of its block) and ``mix_position``
    (0, 1, ... over all documents).

    ``weights`` gives each source's target weight; by default it is the
    square root of its number of documents, which lifts small sources.
    Within a source, documents are ordered by a hash of ``key``.
    """
    kept = [c for c in docs.columns if c.lower() not in ("mix_slot", "mix_position")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), F.struct(F.col(source).cast("string").alias("name")).alias("source"), F.xxhash64(*key).alias("place"))
    sizes = rows.groupBy("source").agg(F.count("*").alias("docs"))
    weight = F.sqrt("docs")
    if weights is not None:
        given = F.map_from_arrays(F.array(*map(F.lit, weights)), F.array(*[F.lit(float(w)) for w in weights.values()]))
        weight = F.greatest(F.coalesce(F.try_element_at(given, F.coalesce("source.name", F.lit(""))), F.lit(0.0)), F.lit(0.0))
    total = sizes.agg(F.sum(weight).alias("weights"), F.collect_list(weight).alias("all"), F.count("*").alias("n"))
    exact = F.filter(F.sequence(F.lit(1), F.lit(PERIOD)), lambda p: F.forall("all", lambda w: (
        (w > 0) & (F.abs(w / F.col("weights") * p - F.round(w / F.col("weights") * p)) < 1e-9 * p))))
    total = total.select("weights", F.coalesce(F.get(exact, F.lit(0)), F.greatest(F.lit(PERIOD), 20 * F.col("n"))).alias("slots"))
    quota = F.greatest(F.lit(1), F.round(weight / F.col("weights") * F.col("slots"))).cast("int")
    sizes = sizes.crossJoin(F.broadcast(total)).select("source", "docs", F.coalesce(quota, F.lit(1)).alias("quota"))

    # Number each source's documents without gathering a source: count its shards, then rows within.
    shards = 1 + docs.count() // SHARD_ROWS
    rows = rows.withColumn("shard", F.pmod(F.shiftrightunsigned("place", 20), F.lit(shards)))
    counts = rows.groupBy("source", "shard").count()
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards_of = counts.select("source", "shard", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("source", "shard").orderBy("place")) - 1
    places = _block_places(shards_of, sizes, block)
    rows = rows.withColumn("number", number).join(places, ["source", "shard"]).withColumn("number", F.col("number") + F.col("first"))
    rows = rows.withColumn("at", F.expr(f"blocks[cast(number div {block} - first div {block} as int)]"))
    return rows.select("doc.*", "at.mix_slot", F.expr(f"at.position + number % {block}").alias("mix_position"))
