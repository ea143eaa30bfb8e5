"""Item embeddings learned from basket co-occurrence, used to find substitute items.

Baskets are read once to build an item-item matrix. All later steps scale with the number of
distinct items, not with the number of invoices or cards.
"""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, lit, ln, size, sqrt, transform

from tillstream.operators.graphs import symmetrize_edges
from tillstream.operators.itemsets import count_item_pairs
from tillstream.operators.joins import Lookup
from tillstream.operators.running import with_row_numbers
from tillstream.operators.vector_search import find_top_matches
from tillstream.plans.baskets import to_baskets
from tillstream.registry import query
from tillstream.session import parallelism
from tillstream.sources.invoices import read_current_invoices
from tillstream.sources.tables import read_table
from tillstream.workspace import materialize

DIMENSIONS = 32

_CELLS_PER_BLOCK = 2_000_000


def learn_item_vectors(baskets: DataFrame, seed: int = 0) -> DataFrame:
    """Learn L2-normalized item embeddings, returned as ``(key, id, vector)``.

    Implicit-feedback ALS factorizes the positive pointwise mutual information (PPMI) of basket
    co-occurrence, so items bought with similar items get similar vectors. An item that never
    co-occurs with another gets no vector.
    """
    items, ppmi = _compute_item_ppmi(baskets)
    cell_count = ppmi.count()
    if cell_count == 0:
        return items.withColumn("vector", array().cast("array<double>")).limit(0)

    min_blocks = min(parallelism(baskets.sparkSession), 1 + cell_count // 50_000)
    num_blocks = max(min_blocks, math.ceil(cell_count / _CELLS_PER_BLOCK))
    als_model = ALS(
        userCol="source_id",
        itemCol="target_id",
        ratingCol="strength",
        implicitPrefs=True,
        rank=DIMENSIONS,
        regParam=0.1,
        maxIter=6,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(ppmi)

    norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + x * x))
    factors = als_model.userFactors.withColumn("length", norm).where(col("length") > 0)
    unit_vector = transform("features", lambda x: x / col("length"))
    return materialize(
        items.join(factors, "id").select("key", "id", unit_vector.alias("vector"))
    )


def _compute_item_ppmi(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the item ID mapping and the log lift (PMI) of item pairs with lift above 1.

    Each item's pairs in a basket have a total weight of 1, so bulk orders do not dominate.
    """
    pairs = count_item_pairs(baskets, weight=1 / (size("items") - 1))
    edges = symmetrize_edges(materialize(pairs.toDF("source", "target", "weight")))
    totals = edges.groupBy(col("source").alias("key")).agg(
        F.sum("weight").alias("total")
    )
    items = Lookup.of(with_row_numbers(totals, ["key"], "id"))
    total_weight = items.rows.agg(F.sum("total")).first()[0] or 1.0

    sources = items.select(source="key", source_id="id", source_total="total")
    targets = items.select(target="key", target_id="id", target_total="total")
    edges = targets.join_to(
        sources.join_to(edges, ["source"], ["target"]), ["target"], ["source"]
    )
    lift = col("weight") * total_weight / (col("source_total") * col("target_total"))
    ppmi = edges.where(lift > 1).select(
        "source_id", "target_id", ln(lift).alias("strength")
    )
    return items.rows.select("key", "id"), materialize(ppmi)


def find_substitutes(
    vectors: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Find each item's nearest catalog items by cosine similarity, with both items' categories."""
    candidates = vectors.join(
        catalog.select(col("item_code").alias("key")), "key", "left_semi"
    )
    query_vectors = vectors.withColumn("excluded", array("id"))
    categories = catalog.select("item_code", "category")
    return (
        find_top_matches(query_vectors, candidates, top_n)
        .toDF("item_code", "similar_item", "similarity", "item_rank")
        .join(categories, "item_code", "left")
        .join(categories.toDF("similar_item", "similar_category"), "similar_item")
        .select(
            "item_code",
            "item_rank",
            "similar_item",
            "similarity",
            "category",
            "similar_category",
        )
    )


@query
def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five substitutes for each item, based on basket co-occurrence."""
    vectors = learn_item_vectors(to_baskets(read_current_invoices(spark, data_dir)))
    return find_substitutes(vectors, read_table(spark, data_dir, "item_catalog"))
