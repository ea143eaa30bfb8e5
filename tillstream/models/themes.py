"""Topic modelling that finds themes in text lines using a mixture of word distributions.

The mixture is fitted by expectation maximisation (EM), and each pass scans all lines. Words are
hashed into a fixed number of buckets (the ``slot`` column), so model size does not grow with the
vocabulary. Random initialization tends to combine small themes, so training starts with four times
the requested number and then merges those with similar word distributions.

During training the model is a distributed table. Lines are partitioned into blocks, and in each
pass a block receives only the model rows for its own words. Only the final model is collected to
the driver.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tillstream.operators.ranking import top_n_per_key
from tillstream.registry import query
from tillstream.sources.tables import read_table
from tillstream.workspace import (
    cached,
    materialize,
    new_path,
    release_shuffles,
    ship_package,
    stored,
)

_NUM_HASH_BUCKETS = 2**18
_OVERCLUSTERING_FACTOR = 4
_PASSES_BEFORE_MERGING = 9
_PASSES_AFTER_MERGING = 2
_BLOCK_BYTES = 64 * 2**20
_BATCH_LINES = 10_000
_COUNTS_SCHEMA = "slot int, counts binary, blocks array<int>"

# Every block also writes its total word counts to this bucket, so each receives the theme totals.
_TOTALS_BUCKET = -1

# Smoothing pseudo-count: a word must appear in about this many lines to be indicative of a theme.
_PRIOR_LINES = 20


@dataclass(frozen=True)
class ThemeModel:
    """Per-theme line counts, with one row for each used hash bucket in ascending order.

    A partial model holds a subset of the rows, with the full model's column sums in ``totals``.
    """

    slots: np.ndarray
    counts: np.ndarray
    labels: tuple[str, ...] = ()
    totals: np.ndarray | None = None

    @cached_property
    def log_lifts(self) -> np.ndarray:
        """Log ratio of each word's in-theme to overall frequency; about 0 for common words."""
        totals = self.counts.sum(axis=0) if self.totals is None else self.totals
        theme_shares = (totals + 1) / (totals.sum() + len(totals))
        line_counts = self.counts.sum(axis=1, keepdims=True)
        return np.log(
            (self.counts / theme_shares + _PRIOR_LINES) / (line_counts + _PRIOR_LINES)
        )

    def scores(self, buckets: pa.ListArray) -> np.ndarray:
        """Sum log lifts per line and theme. Lines with no in-vocabulary words get NaN."""
        model_rows = pc.index_in(buckets.flatten(), pa.array(self.slots, pa.int32()))
        line_idx = (
            pc.list_parent_indices(buckets).filter(model_rows.is_valid()).to_numpy()
        )
        line_idx, offsets = np.unique(line_idx, return_index=True)
        scores = np.full((len(buckets), self.counts.shape[1]), np.nan)
        scores[line_idx] = np.add.reduceat(
            self.log_lifts[model_rows.drop_null().to_numpy()], offsets
        )
        return scores

    def save(self, spark: SparkSession, path: str) -> None:
        counts = pa.array(list(self.counts), pa.list_(pa.float64()))
        words = spark.createDataFrame(pa.table({"slot": self.slots, "counts": counts}))
        words.write.parquet(f"{path}/words")
        labels = spark.createDataFrame(
            list(enumerate(self.labels)), "theme int, label string"
        )
        labels.coalesce(1).write.parquet(f"{path}/themes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        labels = tuple(
            row.label for row in sorted(spark.read.parquet(f"{path}/themes").collect())
        )
        words = spark.read.parquet(f"{path}/words").toArrow().sort_by("slot")
        counts = pc.list_flatten(words["counts"]).to_numpy().reshape(-1, len(labels))
        return cls(words["slot"].to_numpy(), counts, labels)


def train_themes(lines: DataFrame, themes: int = 12, seed: int = 0) -> ThemeModel:
    """Fit ``themes`` themes on the full corpus and label each with its top five words."""
    init_theme = pmod(
        xxhash64("line_id", lit(seed)), lit(_OVERCLUSTERING_FACTOR * themes)
    )
    spark = lines.sparkSession
    ship_package(spark)
    input_bytes = lines.agg(F.sum(octet_length("line_text"))).first()[0] or 1
    # Each pass is CPU-bound, so even a small input gets one block per core.
    cores = spark.sparkContext.defaultParallelism
    blocks = cores * math.ceil(input_bytes / (cores * _BLOCK_BYTES))
    block = pmod(F.hash("line_id", "line_text"), lit(blocks)).alias("block")
    partitioned = lines.select(
        block, "line_text", init_theme.alias("start")
    ).repartitionById(blocks, "block")

    with cached(
        partitioned.select("block", _word_buckets(), "start")
    ) as features, ExitStack() as stack:

        def run_pass(counts: DataFrame | None, num_themes: int) -> DataFrame:
            """Run one EM pass, store its counts, then release the previous pass's data."""
            with stack.pop_all():
                counts = stack.enter_context(
                    stored(_count_words(features, blocks, counts, num_themes))
                )
            if input_bytes > _BLOCK_BYTES:
                release_shuffles(spark)
            return counts

        counts = run_pass(None, _OVERCLUSTERING_FACTOR * themes)
        for _ in range(_PASSES_BEFORE_MERGING):
            counts = run_pass(counts, _OVERCLUSTERING_FACTOR * themes)
        counts = _merge_similar_themes(counts, _OVERCLUSTERING_FACTOR * themes, themes)
        for _ in range(_PASSES_AFTER_MERGING):
            counts = run_pass(counts, themes)
        model = _to_model(counts.select("slot", "counts").toArrow(), themes)
    return ThemeModel(model.slots, model.counts, _build_theme_labels(model, lines))


def assign_themes(model: ThemeModel, lines: DataFrame) -> DataFrame:
    """Return each line's most likely ``theme``, its probability as ``weight``, and its label.

    Lines with no in-vocabulary words get a null theme and a weight of 0.
    """
    ship_package(lines.sparkSession)
    broadcast_model = lines.sparkSession.sparkContext.broadcast(model)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = _posteriors(broadcast_model.value.scores(batch["slots"]))
            weights = posteriors.max(axis=1)
            theme_ids = pa.array(
                posteriors.argmax(axis=1), pa.int32(), mask=weights == 0
            )
            yield pa.record_batch(
                [batch["line_id"], theme_ids, weights], ["line_id", "theme", "weight"]
            )

    features = lines.select("line_id", _word_buckets())
    assignments = features.mapInArrow(
        assign, "line_id bigint, theme int, weight double"
    )
    return assignments.withColumn("theme_words", get(lit(list(model.labels)), "theme"))


def _words() -> Column:
    lowercased = lower(coalesce("line_text", lit("")))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _hash_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(_NUM_HASH_BUCKETS))


def _word_buckets() -> Column:
    return array_distinct(transform(_words(), _hash_bucket)).alias("slots")


def _posteriors(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return np.nan_to_num(exp_scores / exp_scores.sum(axis=1, keepdims=True))


def _pack(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of doubles to binary, which Spark transfers much faster than an array."""
    row_type = pa.binary(8 * matrix.shape[1])
    data = pa.py_buffer(matrix.ravel())
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def _unpack(rows: pa.Array, width: int) -> np.ndarray:
    rows = rows.cast(pa.binary(8 * width))
    return np.ndarray(
        (len(rows), width), float, rows.buffers()[1] or b"", 8 * width * rows.offset
    )


def _to_model(words: pa.Table, themes: int) -> ThemeModel:
    words = words.sort_by("slot")
    counts = _unpack(words["counts"].combine_chunks(), themes)
    return ThemeModel(
        words["slot"].to_numpy()[1:], counts[1:], totals=counts[:1].sum(axis=0)
    )


def _count_words(
    features: DataFrame, blocks: int, counts: DataFrame | None, themes: int
) -> DataFrame:
    """Run one EM pass, returning each ``slot``, its theme ``counts`` and the ``blocks`` using it."""
    schema = "block int, slot int, counts binary"
    by_block = features.groupBy("block")
    if counts is None:
        parts = by_block.applyInArrow(
            lambda lines: _count_block(lines, None, themes), schema
        )
    else:
        replicated = counts.select(explode("blocks").alias("block"), "slot", "counts")
        cogrouped = by_block.cogroup(
            replicated.repartitionById(blocks, "block").groupBy("block")
        )
        parts = cogrouped.applyInArrow(
            lambda lines, words: _count_block(lines, _to_model(words, themes), themes),
            schema,
        )
    by_bucket = parts.withColumn("group", pmod("slot", blocks)).repartitionById(
        blocks, "group"
    )
    return by_bucket.groupBy("group").applyInArrow(_sum_blocks, _COUNTS_SCHEMA)


def _count_block(lines: pa.Table, model: ThemeModel | None, themes: int) -> pa.Table:
    """Count a block's words per theme, using model posteriors or the random initial assignment."""
    used_buckets = np.insert(
        np.sort(pc.list_flatten(lines["slots"]).unique()), 0, _TOTALS_BUCKET
    )
    sums = np.zeros((len(used_buckets), themes))
    for batch in lines.to_batches(_BATCH_LINES):
        buckets = batch["slots"]
        init_themes = np.array(batch["start"])
        posteriors = (
            _posteriors(model.scores(buckets)) if model else np.eye(themes)[init_themes]
        )
        line_idx = pc.list_parent_indices(buckets).to_numpy()
        encoded = buckets.flatten().dictionary_encode()
        batch_counts = [
            np.bincount(encoded.indices, weights[line_idx]) for weights in posteriors.T
        ]
        sums[np.searchsorted(used_buckets, encoded.dictionary)] += np.transpose(
            batch_counts
        )
    sums[0] = sums.sum(axis=0)
    block = pa.repeat(lines["block"][0], len(used_buckets))
    return pa.table({"block": block, "slot": used_buckets, "counts": _pack(sums)})


def _sum_blocks(parts: pa.Table) -> pa.Table:
    parts = parts.sort_by([("slot", "ascending"), ("block", "ascending")])
    buckets, offsets = np.unique(parts["slot"], return_index=True)
    counts = _unpack(
        parts["counts"].combine_chunks(), len(parts["counts"][0].as_py()) // 8
    )
    blocks = pa.ListArray.from_arrays(
        np.append(offsets, len(parts)), parts["block"].to_numpy()
    )
    sums = _pack(np.add.reduceat(counts, offsets))
    return pa.table({"slot": buckets, "counts": sums, "blocks": blocks})


def _residual_inner_products(counts: DataFrame, totals: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of theme residuals against the overall word distribution."""
    themes = len(totals)

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            observed = _unpack(batch["counts"], themes)
            row_sums = observed.sum(axis=1, keepdims=True)
            residuals = (observed - row_sums * totals / max(totals.sum(), 1)) / np.sqrt(
                row_sums
            )
            partial_products = (residuals.T @ residuals).ravel()
            yield pa.record_batch(
                [np.arange(themes**2), partial_products], ["pair", "product"]
            )

    words = counts.where(col("slot") != _TOTALS_BUCKET).select("counts")
    parts = words.mapInArrow(compute_partial_products, "pair bigint, product double")
    products = np.zeros((themes, themes))
    for pair, product in parts.groupBy("pair").sum("product").collect():
        products.flat[pair] = product
    return products


def _merge_similar_themes(
    counts: DataFrame, num_input_themes: int, themes: int
) -> DataFrame:
    """Greedily merge themes by cosine similarity of their residuals until ``themes`` remain."""
    totals = _to_model(
        counts.where(col("slot") == _TOTALS_BUCKET).toArrow(), num_input_themes
    ).totals
    products = _residual_inner_products(counts, totals)
    clusters = {theme_id: [theme_id] for theme_id in range(num_input_themes)}
    while len(clusters) > themes:
        norms = np.sqrt(np.abs(products.diagonal())) + 1e-9
        pairs = [(a, b) for a in clusters for b in clusters if a < b]
        target, source = max(
            pairs, key=lambda pair: products[pair] / norms[list(pair)].prod()
        )
        products[target] += products[source]
        products[:, target] += products[:, source]
        clusters[target] += clusters.pop(source)
    groups = sorted(clusters.values(), key=lambda group: -totals[group].sum())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_counts = _unpack(batch["counts"], num_input_themes)
            sums = np.column_stack(
                [batch_counts[:, group].sum(axis=1) for group in groups]
            )
            yield batch.set_column(1, "counts", _pack(sums))

    return counts.mapInArrow(merge, _COUNTS_SCHEMA)


def _build_theme_labels(
    model: ThemeModel, lines: DataFrame, top_n: int = 5
) -> tuple[str, ...]:
    """Label each theme with the most frequent word from each of its most distinctive buckets."""
    top_buckets = model.slots[
        np.argsort(-model.counts * model.log_lifts, axis=0)[:top_n]
    ].T.tolist()
    is_top = _hash_bucket(col("word")).isin(
        [b for buckets in top_buckets for b in buckets]
    )
    counts = (
        lines.select(explode(_words()).alias("word"))
        .where(is_top)
        .groupBy("word")
        .count()
    )
    top_word = F.max(struct("count", "word"))["word"]
    word_by_bucket = dict(
        counts.groupBy(_hash_bucket(col("word"))).agg(top_word).collect()
    )
    return tuple(
        " ".join(word_by_bucket[b] for b in buckets) for buckets in top_buckets
    )


def theme_keywords(
    lines: DataFrame, assignments: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each theme's top words by frequency (``lines``) and exclusivity (``share``)."""
    assigned_lines = lines.join(assignments.where(col("theme").isNotNull()), "line_id")
    words = assigned_lines.select(
        "theme", explode(array_distinct(_words())).alias("word")
    )
    counts = materialize(words.groupBy("theme", "word").agg(count("*").alias("lines")))
    totals = counts.groupBy("word").agg(F.sum("lines").alias("all_lines"))
    shares = counts.join(totals, "word").withColumn(
        "share", col("lines") / col("all_lines")
    )
    relevance_desc = (col("lines") * col("share") ** 4).desc()
    ranked = top_n_per_key(
        shares, ["theme"], [relevance_desc, "word"], top_n, "word_rank"
    )
    return ranked.select("theme", "word_rank", "word", "lines", "share")


@query
def text_theme_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a twelve-theme model on the text feed, then assign each line a theme."""
    lines = read_table(spark, data_dir, "text_lines")
    model = train_themes(lines)
    model.save(spark, model_path or new_path(spark, "theme-model"))
    return assign_themes(model, lines)


@query
def forum_theme_keywords(
    spark: SparkSession, data_dir: str, themes: int = 10
) -> DataFrame:
    """Train a theme model on the forum and return the top twenty routing keywords per theme."""
    lines = read_table(spark, data_dir, "forum_lines")
    return theme_keywords(lines, assign_themes(train_themes(lines, themes), lines))
