"""Market basket analysis. A basket is the set of item codes on a current invoice."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    explode,
    size,
    sort_array,
)

from tillstream.functions.numbers import total
from tillstream.operators.graphs import page_rank
from tillstream.operators.itemsets import find_frequent_itemsets, count_item_pairs
from tillstream.operators.joins import Lookup
from tillstream.registry import query
from tillstream.sources.invoices import read_current_invoices
from tillstream.workspace import materialize


def to_baskets(invoices: DataFrame, *columns: str) -> DataFrame:
    """Return each invoice's sorted, distinct item codes as ``items``, dropping empty baskets."""
    item_codes = array_compact(array_distinct("invoice_line_items.item_code"))
    return invoices.select(*columns, sort_array(item_codes).alias("items")).where(
        size("items") > 0
    )


def pair_affinity(invoices: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute lift and two-way confidence for item pairs in at least ``min_baskets`` baskets."""
    baskets = materialize(to_baskets(invoices))
    item_counts = baskets.select(explode("items").alias("item")).groupBy("item").count()
    frequent_items = Lookup.of(item_counts.where(col("count") >= min_baskets))
    pair_count = col("baskets")
    return (
        count_item_pairs(baskets, among=frequent_items)
        .where(pair_count >= min_baskets)
        .join(frequent_items.rows.toDF("item_a", "with_a"), "item_a")
        .join(frequent_items.rows.toDF("item_b", "with_b"), "item_b")
        .select(
            "item_a",
            "item_b",
            "baskets",
            (pair_count / col("with_a")).alias("confidence_ab"),
            (pair_count / col("with_b")).alias("confidence_ba"),
            (pair_count / col("with_a") * baskets.count() / col("with_b")).alias(
                "lift"
            ),
        )
    )


def copurchase_rank(invoices: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute item PageRank, weighting each edge by the number of baskets with both items."""
    edges = count_item_pairs(to_baskets(invoices)).toDF("source", "target", "weight")
    return page_rank(edges, iterations).toDF("item_code", "partners", "score")


def frequent_item_combinations(
    invoices: DataFrame, min_support: Fraction = Fraction(1, 500), min_baskets: int = 5
) -> DataFrame:
    """Return itemsets of any size that meet both ``min_baskets`` and ``min_support``."""
    baskets = materialize(
        to_baskets(invoices).groupBy("items").agg(count("*").alias("copies"))
    )
    basket_count = baskets.agg(total("copies")).first()[0]
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    return find_frequent_itemsets(baskets, min_count).select(
        array_join("items", ",").alias("itemset"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )


@query
def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased item pairs with their confidence and lift."""
    return pair_affinity(read_current_invoices(spark, data_dir))


@query
def item_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's centrality in the co-purchase graph."""
    return copurchase_rank(read_current_invoices(spark, data_dir))


@query
def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of items that are frequently bought together."""
    return frequent_item_combinations(read_current_invoices(spark, data_dir))
