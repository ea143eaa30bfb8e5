"""Test line deduplication against a brute-force pairwise comparison."""

from fractions import Fraction

import numpy as np
import pytest

from tests.builders import to_multiset
from tests.llm.corpora import (
    ascii_lower,
    corpus,
    generate_text,
    split_on_whitespace,
    with_edge_case_rows,
)
from tillstream.llm import hash_counts, line_dedup
from tillstream.llm.arrays import lengths_to_offsets, splitmix64
from tillstream.llm.documents import map_batches
from tillstream.llm.hash_counts import PARTIAL_COUNTS_SCHEMA, HashCounts, PartialCounts
from tillstream.llm.line_dedup import remove_similar_lines
from tillstream.llm.prefix_filter import JaccardFilter, TokenSets


def jaccard(first: set, second: set) -> Fraction:
    return Fraction(len(first & second), len(first | second) or 1)


def word_set(line: str) -> set[str]:
    return set(split_on_whitespace(ascii_lower(line)))


def generate_similar_sets(generator, sizes: list[int], copies: int) -> list[list[int]]:
    """Generate clusters of integer sets with Jaccard similarities near common thresholds."""
    sets = []
    for size in sizes:
        base = generator.sample(range(4 * size + 8), size)
        for _ in range(copies):
            num_dropped, num_added = (generator.randint(0, size // 6 + 1) for _ in "12")
            retained = generator.sample(base, max(size - num_dropped, 1))
            sets.append(
                sorted({*retained, *generator.sample(range(4 * size + 8), num_added)})
            )
    return generator.sample(sets, len(sets))


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "19/20", "1"])
def test_jaccard_filter_has_no_false_negatives(generator, threshold):
    sets = generate_similar_sets(
        generator, [1, 2, 4, 5, 10, 30, 60, 66, 155, 165, 880, 950], 12
    )
    ids = np.arange(len(sets))
    tokens = splitmix64(np.concatenate(sets))
    lines = TokenSets(ids, ids, lengths_to_offsets(list(map(len, sets))), tokens)
    filters = JaccardFilter(Fraction(threshold))
    is_probe = ids % 3 > 0
    join_sides = (
        filters.prefix_postings(lines, mask) for mask in (is_probe, ~is_probe)
    )
    candidates = {
        pair
        for (_, probe_entries, _), (_, resolved_entries, _) in zip(*join_sides)
        for later, earlier in filters.candidates(probe_entries, resolved_entries)
        for pair in zip(later["doc"], earlier["doc"])
    }
    pairs = {(a, b) for a in ids[is_probe] for b in range(a)}
    similar = {
        (a, b)
        for a, b in pairs
        if jaccard(set(sets[a]), set(sets[b])) >= filters.threshold
    }
    assert similar <= candidates <= pairs
    assert len(candidates) < len(pairs) / 5


def test_minhash_pairs_only_duplicates_with_an_earlier_line():
    sets = [range(10), range(20, 30), range(10), range(40, 50), range(10)]
    ids = np.arange(len(sets))
    filters = JaccardFilter(Fraction(4, 5))
    lines = TokenSets(
        ids, ids, lengths_to_offsets([10] * 5), splitmix64(np.concatenate(sets))
    )

    def find_candidate_pairs(mask: np.ndarray) -> set[tuple[int, int]]:
        return {
            pair
            for postings in filters.min_hash_postings(lines.where(mask))
            for later, earlier in filters.neighbours(postings.entries)
            for pair in zip(later["doc"], earlier["doc"])
        }

    assert find_candidate_pairs(ids >= 0) == {(2, 0), (4, 2)}
    assert find_candidate_pairs(ids < 2) == set()


def test_removes_exactly_the_lines_with_an_earlier_match(spark, as_if_large, generator):
    sets = generate_similar_sets(
        generator, [1, 3, 5, 5, 10, 10, 20, 64, 170, 1_000], 14
    )
    lines = [
        " ".join(f"{generator.choice('wW')}{n}" for n in words) for words in sets
    ] + ["", " "]
    texts = [
        "\n".join(generator.choices(lines, k=generator.randint(1, 9)))
        for _ in range(50)
    ]
    rows = with_edge_case_rows(
        [*texts, generate_text(generator, 50_000, 10**6) + "\nONE"]
    )
    docs = corpus(spark, rows)
    actual = remove_similar_lines(docs, keep=docs.columns, cell_rows=30).collect()

    expected, seen_sets = {}, []
    for doc_id, text in dict(rows).items():
        retained_lines = []
        for line in (text or "").split("\n"):
            if not any(
                jaccard(word_set(line), other) >= Fraction(4, 5) for other in seen_sets
            ):
                retained_lines.append(line)
            seen_sets.append(word_set(line))
        expected[doc_id] = None if text is None else "\n".join(retained_lines)
    cleaned = [(row.doc_id, row.text) for row in actual]
    assert to_multiset(cleaned) == to_multiset(
        [(doc_id, expected[doc_id]) for doc_id, _ in rows]
    )

    lines_by_doc = {
        doc_id: [] if text is None else text.split("\n") for doc_id, text in rows
    }
    for row in actual:
        assert (row.n_lines, row.n_removed) == (
            len(lines_by_doc[row.doc_id]),
            len(row.removed),
        )
        for line_no, match_doc_id, match_line_no, similarity in row.removed:
            pair = (
                lines_by_doc[row.doc_id][line_no],
                lines_by_doc[match_doc_id][match_line_no],
            )
            assert similarity == float(jaccard(*map(word_set, pair))) >= 0.8


def test_large_near_duplicate_cluster_verifies_few_pairs_per_line(spark, monkeypatch):
    original_verify = line_dedup._verify
    pair_counts = []

    def verify_spy(candidates, *args):
        pair_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    words = [f"w{number}" for number in range(40)]
    texts = (
        " ".join([*words[: n % 40], f"own{n}", *words[n % 40 + 1 :]])
        for n in range(3_000)
    )
    rows = list(enumerate(texts))
    unchanged_df = remove_similar_lines(corpus(spark, rows)).where("n_removed = 0")
    assert to_multiset(unchanged_df, "doc_id") == to_multiset([(0,)])
    assert sum(pair_counts) < 2 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("tasks", [8, 70])
def test_token_counts_are_summed_over_all_tasks(spark, monkeypatch, tasks):
    def count_tokens(batches):
        counter = PartialCounts()
        for batch in batches:
            counter.add(splitmix64(np.minimum(batch["id"], 1)))
        return counter.partial_counts()

    monkeypatch.setattr(hash_counts, "parallelism", lambda _: tasks)
    counts = HashCounts.of(
        map_batches(spark.range(0, 256, 1, 4), count_tokens, PARTIAL_COUNTS_SCHEMA)
    )
    assert counts[splitmix64(np.arange(3))].tolist() == [4, 32, 0]
