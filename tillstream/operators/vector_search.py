"""Exact top-k search by inner product against a broadcast matrix of candidates."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod

from tillstream.operators.ranking import top_n_per_key
from tillstream.workspace import materialize, ship_package

_MATCH_SCHEMA = "query string, candidate string, score double, match_rank int"
_MAX_SCORES_PER_CHUNK = 2**22


def find_top_matches(
    queries: DataFrame, candidates: DataFrame, limit: int, block_size: int = 200_000
) -> DataFrame:
    """Return the top ``limit`` candidates per query as ``(query, candidate, score, match_rank)``.

    Both inputs have a string ``key`` and a ``vector``. Candidates also have an integer ``id``, and
    queries have an array of ``excluded`` ids. Ties are broken by ascending key.

    Candidates are counted and broadcast, so queries are scored without a shuffle and only their
    top matches are emitted. If there are more than ``block_size`` candidates, they are split into
    blocks, with one pass per block.
    """
    spark = queries.sparkSession
    ship_package(spark)
    num_blocks = max(1, math.ceil(candidates.count() / block_size))
    block_matches = []
    for block in range(num_blocks):
        block_candidates = candidates.where(
            pmod(F.hash("key"), lit(num_blocks)) == block
        )
        table = block_candidates.select("key", "id", "vector").toArrow().sort_by("key")
        broadcast_table = spark.sparkContext.broadcast(table)
        query_vectors = queries.select("key", "vector", "excluded")
        matches = query_vectors.mapInArrow(
            partial(_search, broadcast_table, limit), _MATCH_SCHEMA
        )
        if num_blocks == 1:
            return matches
        block_matches.append(materialize(matches))
        broadcast_table.destroy()
    order = [desc("score"), "candidate"]
    return top_n_per_key(
        reduce(DataFrame.union, block_matches), ["query"], order, limit, "match_rank"
    )


def _search(
    shared: Broadcast, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, ids, vectors = (column.combine_chunks() for column in shared.value.columns)
    if not len(keys):
        return
    matrix = _matrix(vectors).T
    chunk_size = _MAX_SCORES_PER_CHUNK // len(keys) + 1
    k = min(limit, len(keys))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            queries = batch[start : start + chunk_size]
            scores = _matrix(queries["vector"]) @ matrix
            excluded_rows = pc.list_parent_indices(queries["excluded"]).to_numpy()
            excluded_cols = (
                pc.index_in(queries["excluded"].flatten(), ids).fill_null(-1).to_numpy()
            )
            scores[
                excluded_rows[excluded_cols >= 0], excluded_cols[excluded_cols >= 0]
            ] = -np.inf

            kth_scores = np.partition(scores, -k, axis=1)[:, -k, None]
            rows, columns = np.nonzero((scores >= kth_scores) & np.isfinite(scores))
            columns = columns[np.lexsort((-scores[rows, columns], rows))]
            ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(
                np.int32
            )
            arrays = [
                queries["key"].take(rows),
                keys.take(columns),
                scores[rows, columns],
                ranks,
            ]
            names = ["query", "candidate", "score", "match_rank"]
            yield pa.record_batch(arrays, names).filter(ranks <= limit)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
