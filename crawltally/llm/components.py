"""Connected components of a graph given as a table of links.

Links are re-hung on smaller neighbours until every node hangs directly on
the smallest node it can reach. Each step is a minimum per node, which Spark
pre-aggregates per task, and a join, which it splits when one node has very
many links; no component is ever gathered in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.llm.storage import stored


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(node, smallest node of its component)`` that keep the
    components of the links ``a[i]``-``b[i]``: at most one per node."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new[new] != new).any():
            new = new[new]
        new = new[root]
        if (new == root).all():
            break
        root = new
    hung = root != np.arange(len(nodes))
    return nodes[hung], nodes[root[hung]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)`` other than the roots
    themselves; ``root`` is the smallest node of the component.

    Links with a null end and links of a node to itself say nothing and are
    left out; an empty table of links gives an empty result.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a <> b").distinct(),
        "links",
    )
    seen = None
    while True:
        # Every node hands its larger neighbours on to its smallest neighbour ...
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "links")
        # ... and then hangs itself and its smaller neighbours on the smallest.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        edges = stored(small.select("l.*").where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
