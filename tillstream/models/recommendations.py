"""Recommendations of previously unpurchased items for each loyalty card.

A card's preference vector is the mean vector of its purchased items. Factorizing the card-item
matrix directly would cause skew by sending all buyers of a popular item to one task; this approach
needs only a per-card aggregation.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    sqrt,
    transform,
    unix_millis,
)

from tillstream.functions.nulls import all_not_null
from tillstream.models.item_vectors import DIMENSIONS, learn_item_vectors
from tillstream.operators.joins import Lookup
from tillstream.operators.nested import prune_array_fields
from tillstream.operators.vector_search import find_top_matches
from tillstream.plans.baskets import to_baskets
from tillstream.registry import query
from tillstream.sources.invoices import read_current_invoices
from tillstream.workspace import materialize

_CARD_COLUMN = "customer_card_no"

# Affinity for an unrelated item, so ranking falls back to popularity without a preference signal.
_BASE_AFFINITY = 0.02


def purchases_before(invoices: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each card's purchased ``items`` per invoice before the cutoff, excluding returns."""
    lines = prune_array_fields("invoice_line_items", ["item_code", "item_qty"])
    purchased_lines = F.filter(lines, lambda line: line["item_qty"] > 0)
    is_before_cutoff = col("created_time") < unix_millis(lit(cutoff))
    history = invoices.where(all_not_null(_CARD_COLUMN) & is_before_cutoff)
    return to_baskets(
        history.withColumn("invoice_line_items", purchased_lines), _CARD_COLUMN
    )


def recommend(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend the top items for each card from those purchased only by other cards.

    The ``score`` is the card's affinity for an item times the square root of the item's basket
    count.
    """
    purchases = materialize(purchases)
    card_items = purchases.select(_CARD_COLUMN, explode("items").alias("key"))
    items = _centred_item_vectors(
        card_items.groupBy("key").count(), learn_item_vectors(purchases)
    )

    counts = card_items.groupBy(_CARD_COLUMN, "key").count()
    cards = (
        items.select(key="key", id="id", vector="vector")
        .join_to(counts, ["key"], spread=[_CARD_COLUMN])
        .groupBy(col(_CARD_COLUMN).alias("key"))
        .agg(
            array_append(_mean_vector(), _BASE_AFFINITY).alias("vector"),
            # This list is bounded by the number of distinct items, however often the card is used.
            collect_list("id").alias("excluded"),
        )
    )
    weighted = transform(array_append("vector", 1.0), lambda x: x * sqrt("count"))
    matches = find_top_matches(
        materialize(cards), items.rows.withColumn("vector", weighted), top_n
    )
    recommendations = matches.toDF(_CARD_COLUMN, "item_code", "score", "item_rank")
    return recommendations.select(_CARD_COLUMN, "item_rank", "item_code", "score")


def _centred_item_vectors(counts: DataFrame, vectors: DataFrame) -> Lookup:
    """Centre item vectors on the purchase-weighted mean. Items without a vector get zeros."""
    items = materialize(counts.join(vectors.drop("id"), "key", "left"))
    means = items.where(all_not_null("vector")).agg(_mean_vector()).first()[0]
    centred = [
        coalesce(get("vector", i) - mean, lit(0.0)) for i, mean in enumerate(means)
    ]
    items_with_ids = items.withColumn("id", monotonically_increasing_id())
    return Lookup.of(items_with_ids.withColumn("vector", array(*centred)))


def _mean_vector() -> Column:
    """Return an aggregate expression for the mean of ``vector``, weighted by ``count``."""
    sums = [F.sum(get("vector", index) * col("count")) for index in range(DIMENSIONS)]
    return array(*(component / F.sum("count") for component in sums))


@query
def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 17, tzinfo=UTC),
) -> DataFrame:
    """Recommend ten new items for each loyalty card, based on all purchases before the cutoff."""
    return recommend(purchases_before(read_current_invoices(spark, data_dir), cutoff))
