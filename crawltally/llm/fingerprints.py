"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch holds the ``k`` smallest hashes of a text's distinct shingles of five
words. Two sketches estimate how much of the texts' shingles they share; the
sketch of several parts follows from the parts' sketches, so texts may be
sketched piece by piece. Sketches are plain array columns made of SQL functions.

A text of fewer words than a shingle is one shingle. Null, empty and blank
texts have an empty sketch; two of them resemble each other in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawltally.llm.storage import free_name

SHINGLE_WORDS = 5
SIZE = 128
#: Groups of hashes that a merge over rows works on apart before it joins them.
MERGE_PARTS = 64


def with_sketch(df: DataFrame, text: str, name: str, words: int = SHINGLE_WORDS, size: int = SIZE) -> DataFrame:
    """``df`` with the sketch of its column ``text`` as column ``name``."""
    hashes = free_name(df, "word_hashes")
    tokens = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), "")
    df = df.withColumn(hashes, F.transform(tokens, lambda w: F.xxhash64(w)))
    n = F.size(hashes)
    starts = F.sequence(F.lit(0), F.greatest(n - words, F.lit(0)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col(hashes), i + j) for j in range(words)]))
    sketch = F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)
    return df.withColumn(name, F.when(n > 0, sketch).otherwise(F.array().cast("array<bigint>"))).drop(hashes)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_rows(df: DataFrame, keys: list[str], sketch: str, size: int = SIZE) -> DataFrame:
    """``keys, sketch``: one sketch for all parts with equal keys, however many."""
    part, place = free_name(df, "part"), free_name(df, "place")
    hashes = df.select(*keys, F.explode_outer(sketch).alias(sketch)).distinct()
    hashes = hashes.withColumn(part, F.pmod(sketch, F.lit(MERGE_PARTS)))
    # Spark applies the limit on a rank before the shuffle too, so no task gathers all hashes of a key.
    smallest = Window.partitionBy(*keys, part).orderBy(F.col(sketch).asc_nulls_last())
    hashes = hashes.withColumn(place, F.row_number().over(smallest)).where(F.col(place) <= size)
    return hashes.groupBy(*keys).agg(F.slice(F.sort_array(F.collect_list(sketch)), 1, size).alias(sketch))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles of both texts that they have in common."""
    both = merge(a, b, size)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    share = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size) / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(share, F.lit(1.0)))


def sketch_text(sketch: Column) -> Column:
    """A sketch as base 64 text of its hashes, eight bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
