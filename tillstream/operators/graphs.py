"""Connected components and PageRank on tables of ``(source, target)`` edges."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillstream.operators.joins import Lookup
from tillstream.workspace import cached, materialize, stored

_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass, preserving any other columns."""
    endpoints = [("source", "target"), ("target", "source")]
    directed = [
        struct(col(a).alias("source"), col(b).alias("target")) for a, b in endpoints
    ]
    return edges.select(
        inline(array(*directed)), *edges.drop("source", "target").columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges``; the label is a component member.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    drops self-loops. The graph shrinks geometrically, so the iteration count is logarithmic in the
    longest path length (see Bögeholz, Brand and Todor, "In-database connected component analysis").
    No adjacency lists are built: a high-degree node costs a partial aggregate and a salted join.
    """
    mappings = []
    current_stack = ExitStack()
    previous_stack = ExitStack()
    with current_stack, previous_stack:
        edges = current_stack.enter_context(stored(edges.select("source", "target")))
        while not mappings or not edges.isEmpty():
            parent = least(F.min(_hash_sort_key("target")), _hash_sort_key("source"))[
                "node"
            ]
            mapping = Lookup.of(
                symmetrize_edges(edges)
                .groupBy("source")
                .agg(parent)
                .toDF("node", "component")
            )
            mappings.append(mapping)
            contracted = (
                _relabel(_relabel(edges, "source", mapping), "target", mapping)
                .where(col("source") != col("target"))
                .select(least("source", "target"), greatest("source", "target"))
            )
            # Delete the previous iteration's edges as soon as the new ones are stored.
            previous_stack.push(current_stack.pop_all())
            edges = current_stack.enter_context(
                stored(contracted.toDF("source", "target").distinct())
            )
            previous_stack.close()

    labels = mappings[0].rows
    for mapping in mappings[1:]:
        labels = _relabel(labels, "component", mapping)
        if not mapping.is_small:
            labels = materialize(labels)
    return labels


def _hash_sort_key(column: str) -> Column:
    return struct(xxhash64(column).alias("hash"), col(column).alias("node"))


def _relabel(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    labels = mapping.select(**{column: "node", "_label": "component"})
    joined = labels.join_to(df, [column], spread=df.columns, how="left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph, returning ``(node, degree, score)``.

    Scores sum to 1. ``edges`` must contain each ``(source, target, weight)`` once. The edges are
    repartitioned once and cached. If the node table's measured size is within the broadcast
    threshold, iterations need no shuffle; otherwise they shuffle only the scores.
    """
    links = symmetrize_edges(materialize(edges))
    nodes = Lookup.of(
        links.groupBy(col("source").alias("node"))
        .agg(count("*").alias("degree"), F.sum("weight").alias("strength"))
        .withColumn("id", monotonically_increasing_id())
    )
    senders = nodes.select(source="node", sender="id", strength="strength")
    links = senders.join_to(links, ["source"], spread=["target"])
    links = nodes.select(target="node", receiver="id").join_to(
        links, ["target"], spread=["source"]
    )
    transition_prob = col("weight") / col("strength")
    transitions = links.select("sender", "receiver", transition_prob.alias("share"))

    node_count = max(nodes.rows.count(), 1)
    updated_score = (1 - damping) / node_count + damping * F.sum(
        col("score") * col("share")
    )
    scores = nodes.rows.select("id", lit(1 / node_count).alias("score"))
    with cached(
        transitions.repartition("receiver" if nodes.is_small else "sender")
    ) as transitions:
        for iteration in range(1, iterations + 1):
            sender_scores = scores.toDF("sender", "score")
            contribs = transitions.join(
                broadcast(sender_scores) if nodes.is_small else sender_scores, "sender"
            )
            scores = contribs.groupBy("receiver").agg(updated_score).toDF("id", "score")
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return nodes.rows.join(scores, "id").select("node", "degree", "score")
