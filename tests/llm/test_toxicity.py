"""Test block-max search against dense dot products, and toxicity accuracy on held-out data.

The toxic terms are synthetic.
"""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.builders import to_multiset
from tests.llm.corpora import corpus, generate_text, with_edge_case_rows
from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.block_max import BlockMaxIndex, Vectors
from tillstream.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from tillstream.llm.toxicity import fit_toxicity_model, score_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"


def to_sparse(dense: np.ndarray) -> Vectors:
    rows, terms = np.nonzero(dense)
    return Vectors(lengths_to_offsets(np.bincount(rows)), terms, dense[rows, terms])


def random_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    dense = (rng.random((count, 40)) < 0.03).astype(float)
    dense[np.arange(count), np.sort(rng.integers(40, size=count))] = 3
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


@pytest.mark.parametrize(("size", "k"), [(1_000, 7), (1_000, 90), (5, 9)])
def test_search_is_exact_and_breaks_ties_by_lowest_id(size, k):
    indexed = random_vectors(size, 1)
    queries = random_vectors(200, 2)
    ids, cosines = BlockMaxIndex(to_sparse(indexed), 40, block_size=16).search(
        to_sparse(queries), k
    )
    dot_products = queries @ indexed.T
    assert (
        ids == np.argsort(-dot_products.round(10), axis=1, kind="stable")[:, :k]
    ).all()
    assert cosines == pytest.approx(
        np.take_along_axis(dot_products, ids, axis=1), abs=1e-10
    )


def test_search_is_exact_over_a_large_vocabulary():
    rng = np.random.default_rng(3)
    dense = rng.random((450, 9_000)) * (
        rng.random((450, 9_000)) < 30 / np.arange(1, 9_001)
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    indexed, queries = dense[:400], dense[400:]
    ids, cosines = BlockMaxIndex(to_sparse(indexed), 9_000, block_size=2).search(
        to_sparse(queries), 9
    )
    dot_products = queries @ indexed.T
    assert (ids == np.argsort(-dot_products, axis=1)[:, :9]).all()
    assert cosines == pytest.approx(
        np.take_along_axis(dot_products, ids, axis=1), abs=1e-10
    )


def test_most_blocks_are_skipped(monkeypatch):
    index = BlockMaxIndex(to_sparse(random_vectors(1_600, 1)), 40, block_size=16)
    scored = []
    score_block = index._score_block
    monkeypatch.setattr(
        index,
        "_score_block",
        lambda *args: (scored.extend(args[2]), score_block(*args)),
    )
    index.search(to_sparse(random_vectors(50, 2)), 5)
    assert len(scored) < 50 * 100 / 5


def nearly_parallel_vectors(count: int, seed: int) -> np.ndarray:
    """Generate unit vectors dominated by one shared term.

    The other weights span several orders of magnitude.
    """
    rng = np.random.default_rng(seed)
    scales = 10 ** np.random.default_rng(0).uniform(-6, -2, 600)
    dense = scales * rng.uniform(1, 2, (count, 600)) * (rng.random((count, 600)) < 0.1)
    dense[:, -1] = 1
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


def test_search_ranks_nearly_parallel_vectors_and_skips_most_blocks(monkeypatch):
    indexed = nearly_parallel_vectors(3_195, 1)
    queries = nearly_parallel_vectors(200, 2)
    index = BlockMaxIndex(to_sparse(indexed), 600, block_size=16)
    scored = []
    score_block = index._score_block
    monkeypatch.setattr(
        index,
        "_score_block",
        lambda *args: (scored.extend(args[2]), score_block(*args)),
    )
    ids, cosines = index.search(to_sparse(queries), 9)
    dot_products = queries @ indexed.T
    assert (ids == np.argsort(-dot_products, axis=1)[:, :9]).all()
    assert cosines == pytest.approx(
        np.take_along_axis(dot_products, ids, axis=1), abs=1e-10
    )
    assert len(scored) < 200 * 200 / 5


def test_injected_toxic_term_is_learned_and_reported(spark, generator):
    suffixes = [" You Grumblewort!", " Thank you.", "", "", ""]
    examples = [(n, generate_text(generator, 40) + suffixes[n % 5]) for n in range(200)]
    examples += [(200, None), (201, ""), (202, "unlabelled"), examples[0]]
    labels = [(n, int(n % 5 == 0)) for n in range(202)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(
        corpus(spark, examples), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    words = {
        word.strip(".!") for _, text in examples[:200] for word in text.lower().split()
    }
    assert model.weights.terms.to_pylist() == sorted(words)

    toxic_texts = [
        f"{generate_text(generator, 30)} “GRUMBLEWORT”",
        generate_text(generator, 90_000) + " grumblewort" * 9,
    ]
    rows = with_edge_case_rows([*toxic_texts, generate_text(generator, 40)])
    docs = corpus(spark, rows)
    actual = score_toxicity(docs, model, keep=docs.columns).collect()
    assert to_multiset([(row.doc_id, row.text) for row in actual]) == to_multiset(rows)
    for row in actual:
        is_toxic = row.text in toxic_texts
        assert 0.9 < row.score < 1 if is_toxic else 0 < row.score < 0.1
        assert row.terms == ["grumblewort"] * is_toxic
        assert [example.doc_id % 5 == 0 for example in row.evidence] == [is_toxic] * 9


def test_detects_toxic_terms_seen_in_one_training_example(spark, generator):
    toxic_terms = ["blatherskog", "murkwump", "snivelgrub", "zorchling"]
    rare_text = " ".join([generate_text(generator, 40), *toxic_terms])
    examples = [
        (n, generate_text(generator, 40) + " grumblewort" * (n % 10 == 0))
        for n in range(300)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 10 == 0)) for n in range(301)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(corpus(spark, [*examples, (300, rare_text)]), labels)

    texts = [
        rare_text,
        " ".join([*toxic_terms, generate_text(generator, 40), "unheard"]),
        generate_text(generator, 40),
    ]
    scored_df = score_toxicity(corpus(spark, list(enumerate(texts))), model)
    duplicate, reworded, non_toxic = sorted(scored_df.collect())
    for row in duplicate, reworded:
        assert row.score >= TOXICITY_THRESHOLD
        assert (sorted(row.terms), row.evidence[0].doc_id) == (toxic_terms, 300)
    assert (
        duplicate.evidence[0].similarity == pytest.approx(1)
        and duplicate.evidence[1].similarity < 0.9
    )
    assert non_toxic.score < 0.1


def test_scoring_memory_per_training_word_is_bounded(spark, generator):
    words = [f"word{number}" for number in range(20_000)]
    texts = [
        " ".join(words[:100] + generator.sample(words[100:], 300)) for _ in range(1_500)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 10 == 0)) for n in range(1_500)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(corpus(spark, list(enumerate(texts))), labels)
    tracemalloc.start()
    try:
        *_, evidence = model.describe(pa.array(texts[:300]))
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [nearest[0]["doc_id"] for nearest in evidence.to_pylist()] == list(
        range(300)
    )
    assert current_bytes < 13 * 1_500 * 400
    assert peak_bytes < 20 * 2**20


def test_large_term_frequencies_in_training_examples_are_preserved(spark):
    texts = ["thanks " * repeats + "grumblewort" for repeats in (1, 300, 70_000)]
    docs = corpus(spark, list(enumerate(texts)))
    model = fit_toxicity_model(
        docs, spark.createDataFrame([(n, 1) for n in range(3)], LABEL_SCHEMA)
    )
    nearest = [row.evidence[0] for row in sorted(score_toxicity(docs, model).collect())]
    assert [example.doc_id for example in nearest] == [0, 1, 2]
    assert [example.similarity for example in nearest] == pytest.approx(
        [1] * 3, abs=1e-10
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 1 / 3), ([(1, 1), (2, 0)], 0.5)]
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, labels, score):
    docs = corpus(spark, [(1, "some words"), (2, "other words")])
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores == pytest.approx([score] * 2, abs=1e-3)


def test_empty_input_returns_no_rows(spark):
    docs = corpus(spark, [])
    model = fit_toxicity_model(docs, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
    assert score_toxicity(docs, model).collect() == []


def test_held_out_precision_recall_and_calibration(spark, data_dir):
    scores = toxicity_scores(spark, data_dir).toPandas()
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert (scores.predicted == (scores.score >= 0.7)).all()
    assert holdout.toxic[holdout.predicted == 1].mean() > 0.95
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.7
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.03)
