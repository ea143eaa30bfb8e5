"""Item pair counting and frequent itemset mining over baskets.

A basket is one row whose ``items`` column is a sorted array of distinct values. Baskets are never
self-joined, so an item that appears in most of them causes no skew, and combinations are
partially aggregated within each task before the shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tillstream.operators.joins import Lookup
from tillstream.workspace import materialize

_STRIPE_WIDTH = 32


def count_item_pairs(
    baskets: DataFrame, weight: Column | None = None, among: Lookup | None = None
) -> DataFrame:
    """Count co-occurring items as ``(item_a, item_b, baskets)``, where ``item_a < item_b``.

    Each basket contributes 1, or ``weight`` if given. Large baskets are split into stripes, each
    covering the pairs that start with one of 32 items. A single shuffle distributes the stripes
    across tasks and merges duplicate baskets before any pairs are generated. Pairs containing an
    ``item`` that is not in ``among`` may be skipped.
    """

    def filter_items(df: DataFrame, item_col: str) -> DataFrame:
        return among.select(**{item_col: "item"}).prune(df) if among else df

    stripe_offsets = sequence(lit(0), size("items") - 2, lit(_STRIPE_WIDTH))
    stripes = (
        baskets.where(size("items") > 1)
        .withColumn("copies", lit(1) if weight is None else weight)
        .withColumn("start", explode(stripe_offsets))
        .groupBy(_drop_first("items", col("start")).alias("items"))
        .agg(F.sum("copies").alias("copies"))
    )
    item_a = posexplode(F.slice("items", 1, _STRIPE_WIDTH)).alias("index", "item_a")
    item_b = explode(_drop_first("items", col("index") + 1)).alias("item_b")
    first_items = filter_items(stripes.select("items", "copies", item_a), "item_a")
    pairs = filter_items(first_items.select("item_a", item_b, "copies"), "item_b")
    return pairs.groupBy("item_a", "item_b").agg(F.sum("copies").alias("baskets"))


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return ``(items, baskets)`` for itemsets of any size in at least ``min_baskets`` baskets.

    The input must have one row per distinct basket, with its frequency in ``copies``.

    Itemsets grow one item at a time by prefix projection, with one pass over ``baskets`` per size.
    Each projected row holds the id of a frequent itemset found in a basket (``prefix``) and that
    basket's remaining items (``rest``). Only an item that ends a frequent itemset can end a longer
    one, so all others are pruned. Every step is a join or aggregation and can spill to disk,
    whereas the FP-tree for a popular item would have to fit in one task's memory.
    """
    projected = baskets.select(xxhash64("items"), "copies", lit(0), "items")
    projected = projected.toDF("basket", "copies", "prefix", "rest")
    candidates = _explode_suffix_items(projected)
    levels = []
    while True:
        frequent = Lookup.of(
            candidates.groupBy("prefix", "item")
            .agg(F.sum("copies").alias("baskets"))
            .where(col("baskets") >= min_baskets)
            .withColumn("id", monotonically_increasing_id())
        )
        levels.append(_expand_itemsets(frequent.rows, levels[-1] if levels else None))
        if frequent.rows.count() <= len(levels):
            # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
            return reduce(DataFrame.union, levels).drop("id")

        extended = frequent.join_to(
            _explode_suffix_items(projected), ["prefix", "item"], spread=["basket"]
        )
        suffix = _drop_first("rest", col("index") + 1)
        projected = extended.select("basket", "copies", "id", suffix).toDF(
            *projected.columns
        )
        if not frequent.is_small:
            # Later passes can cheaply recompute a broadcast join, but not a shuffle join.
            projected = materialize(projected)
        candidates = frequent.select(item="item").prune(
            _explode_suffix_items(projected)
        )


def _explode_suffix_items(projected: DataFrame) -> DataFrame:
    return projected.select("*", posexplode("rest").alias("index", "item"))


def _expand_itemsets(
    frequent: DataFrame, previous_level: DataFrame | None
) -> DataFrame:
    if previous_level is None:
        return frequent.select("id", array("item").alias("items"), "baskets")
    prefixes = previous_level.select(col("id").alias("prefix"), "items")
    items = array_append("items", col("item")).alias("items")
    return frequent.join(prefixes, "prefix").select("id", items, "baskets")


def _drop_first(array_col: str, count: Column) -> Column:
    return F.slice(array_col, count + 1, size(array_col))
