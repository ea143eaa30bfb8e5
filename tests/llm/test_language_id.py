"""Tests for the forward algorithm (against brute-force segmentation) and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import to_multiset
from tests.llm.corpora import corpus, with_edge_case_rows
from tillstream.llm.language_id import fit_language_model, identify_languages
from tillstream.llm.queries import document_languages
from tillstream.llm.segmentation import MAX_WORD_BYTES, Lattice, PieceTrie

PIECES = [
    b" a",
    b"ab",
    b"ba",
    b" ab",
    b"abab",
    b"bbb",
    "é".encode(),
    b" ko",
    b"ko",
    b"zu",
]


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [(i, piece) for i, piece in enumerate(pieces) if word.startswith(piece)]
    return [
        [i, *rest]
        for i, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


def test_likelihoods_and_expected_counts_match_brute_force():
    trie = PieceTrie(PIECES)
    words = ["a", "ababab", "bbbbba", "éab", "xyz"]
    log_probs = np.log(
        np.random.default_rng(1).dirichlet(np.ones(len(trie.pieces)), 2).T
    )
    lattice = Lattice(trie, pa.array(words))
    log_likelihoods = lattice.log_likelihoods(log_probs[lattice.pieces])
    posteriors = lattice.posteriors(log_probs[lattice.pieces, 0])

    expected = np.zeros(len(trie.pieces))
    for word, actual in zip(words, log_likelihoods):
        segmentations = enumerate_segmentations(f" {word}".encode(), trie.pieces)
        probs = np.exp(
            [log_probs[piece_ids].sum(axis=0) for piece_ids in segmentations]
        )
        assert actual == pytest.approx(np.log(probs.sum(axis=0)))
        for piece_ids, posterior in zip(segmentations, probs[:, 0] / probs[:, 0].sum()):
            np.add.at(expected, piece_ids, posterior)
    assert np.bincount(lattice.pieces, posteriors, len(expected)) == pytest.approx(
        expected
    )


def test_oversized_word_is_not_truncated():
    lattice = Lattice(PieceTrie([]), pa.array(["q" * (10 * MAX_WORD_BYTES), "q"]))
    log_likelihoods = lattice.log_likelihoods(
        np.full(len(lattice.pieces), math.log(1 / 256))
    )
    assert log_likelihoods / math.log(1 / 256) == pytest.approx(
        [10 * MAX_WORD_BYTES + 1, 2]
    )


def test_classifies_edge_cases_and_long_texts_without_truncation(spark):
    # Two synthetic languages.
    examples = [
        (1, "abab ba ab", "ab"),
        (2, "Koko zuko kozu", "ko"),
        (3, None, "no"),
        (4, "x"),
    ]
    model = fit_language_model(corpus(spark, examples * 2), PIECES)
    assert model.languages == ["ab", "ko"]

    cases = {
        "BABA!": "ab",
        "zuzu": "ko",
        "ab " * 50_000 + "ko " * 150_000: "ko",
        "12 – €😀": "und",
    }
    rows = with_edge_case_rows(list(cases))
    cases |= dict.fromkeys([None, "", " \t\r\n", "\n\n", "?!"], "und")
    docs = corpus(spark, rows)
    predictions = identify_languages(docs, model, keep=docs.columns).collect()
    assert to_multiset([(row.doc_id, row.text) for row in predictions]) == to_multiset(
        rows
    )
    for row in predictions:
        assert row.lang_pred in (
            [cases[row.text]] if row.text in cases else model.languages
        )
        assert row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1


def test_handles_ties_and_empty_input(spark):
    docs = corpus(spark, [(1, "ab", "y"), (2, "ab", "x")])
    empty_docs = corpus(spark, [])
    predictions = identify_languages(
        docs, fit_language_model(docs, PIECES, iterations=0)
    )
    assert to_multiset(predictions) == to_multiset([(1, "x", 0.5), (2, "x", 0.5)])
    empty_model = fit_language_model(empty_docs, PIECES)
    assert to_multiset(identify_languages(docs, empty_model)) == to_multiset(
        [(1, "und", 0), (2, "und", 0)]
    )
    assert identify_languages(empty_docs, empty_model).collect() == []


def test_held_out_accuracy(spark, data_dir, stored_documents):
    predictions = sorted(document_languages(spark, data_dir).collect())
    assert [row.doc_id for row in predictions] == [
        doc["doc_id"] for doc in stored_documents
    ]
    pairs = zip(predictions, stored_documents)
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert len(is_correct) > len(predictions) / 4 and np.mean(is_correct) > 0.98
