"""Test the word and array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, split_on_whitespace
from tillstream.llm.arrays import (
    chunk_by_weight,
    count_pairs,
    argsort_within_groups,
    concat_ranges,
    sort_with_places,
)
from tillstream.llm.words import NOT_ALPHABETIC, Words


def test_words_and_char_spans_match_regex():
    texts = ["skipped", *EDGE_CASE_TEXTS, "  Two\x0bwörds \x1c"]
    words = Words.split(pa.array(texts)[1:])
    assert words.values.to_pylist() == [
        w for t in texts[1:] for w in split_on_whitespace(ascii_lower(t))
    ]
    assert words.counts.tolist() == [
        len(split_on_whitespace(text)) for text in texts[1:]
    ]

    word_indices = np.arange(len(words.values))
    spans = [
        m.span() for text in texts[1:] for m in re.finditer(r"[^ \t-\r]+", text or "")
    ]
    assert list(zip(*words.char_spans(word_indices, word_indices))) == spans


def test_splits_on_punctuation_and_symbols_and_folds_unicode_case():
    words = Words.split(pa.array(["“Été”—été😀ÉTÉ。7"]), NOT_ALPHABETIC, at_signs=True)
    ids, vocabulary = words.encode(fold_case=True)
    assert (ids.tolist(), vocabulary.to_pylist()) == ([0, 0, 0], ["été"])


def test_word_hashes_are_consistent_and_do_not_collide(generator):
    texts = [
        "".join(generator.choices("ab\x00", k=generator.randrange(20)))
        for _ in range(20_000)
    ]
    words = Words.split(pa.array([*texts, *EDGE_CASE_TEXTS]))
    pairs = set(zip(words.values.to_pylist(), words.hashes()))
    assert len(pairs) == len(set(words.hashes())) == len(words.encode()[1])
    assert len(Words.split(pa.array([None, " "])).hashes()) == 0


@pytest.mark.parametrize("step", [1, 2**60])
def test_argsort_within_groups_compares_all_hash_bits(step):
    hashes = np.array([3, 1, 2, 1, 0], np.uint64) * np.uint64(step)
    assert argsort_within_groups(np.array([0, 0, 0, 5, 5]), hashes).tolist() == [
        1,
        2,
        0,
        4,
        3,
    ]


def test_ragged_array_helpers():
    assert concat_ranges(np.array([5, 9, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]
    pair_counts = count_pairs(np.array([2, 1, 2]), np.array([7, 8, 7]))
    assert [column.tolist() for column in pair_counts] == [[1, 2], [8, 7], [1, 2]]
    assert list(chunk_by_weight(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@pytest.mark.parametrize("large", [9, 2**62])
def test_sorting_is_stable_for_keys_of_any_width(large):
    keys, indices = sort_with_places(np.array([large, 3, large, 0]))
    assert (keys.tolist(), indices.tolist()) == ([0, 3, large, large], [3, 1, 0, 2])
