"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.builders import to_multiset
from tests.llm.corpora import (
    ascii_lower,
    corpus,
    generate_text,
    split_on_whitespace,
    with_edge_case_rows,
)
from tillstream.llm.queries import near_duplicate_groups
from tillstream.llm.simhash import (
    Ring,
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)


def simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return groups


def find_near_duplicate_groups(
    fingerprints, max_distance: int = 3
) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return find_components(fingerprints, edges)


def expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = find_near_duplicate_groups([fp for _, fp in fingerprints])
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (n, fp, min(m for m, other in rows_with_id if other in groups[fp]))
        for n, fp in fingerprints
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ring_filter_covers_every_bit_difference_within_distance(distance):
    ring = Ring(distance)
    subsets = (
        bits for size in range(distance + 1) for bits in combinations(range(64), size)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in subsets], np.uint64
    )
    is_covered = np.zeros(len(differences), bool)
    for start, mask in zip(*ring.patterns()):
        matches = np.flatnonzero(differences & mask == 0)
        is_covered[
            matches[
                ring.within_distance(differences[matches], np.full(len(matches), start))
            ]
        ] = True
    assert is_covered.all()


@pytest.mark.parametrize(("distance", "cell_rows"), [(3, 2_048), (3, 20), (6, 50)])
def test_connected_components_match_brute_force(
    spark, configure, generator, distance, cell_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    fingerprints = set()
    for cluster_size in [400] + [4] * 40:
        base = generator.getrandbits(64) - 2**63
        flippable_bits = generator.sample(range(63), 22)
        for _ in range(cluster_size):
            flipped_bits = generator.sample(flippable_bits, generator.randint(2, 7))
            fingerprints.add(base ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = spark.createDataFrame(
        list(zip(fingerprints)), "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, distance, cell_rows).collect()
    assert find_components(fingerprints, edges) == find_near_duplicate_groups(
        fingerprints, distance
    )


def test_grouping_and_deduplication_handle_edge_cases(spark, generator):
    base_text = generate_text(generator, 300)
    long_text = generate_text(generator, 100_000)
    texts = [
        long_text,
        base_text,
        f"{long_text} end",
        "a B",
        "A\tb",
        *(f"{base_text} x{n}" for n in range(30)),
    ]
    rows = with_edge_case_rows(
        texts + [generate_text(generator, 20) for _ in range(20)]
    )
    docs = corpus(spark, rows)
    expected = expected_rows(rows)
    actual = [
        (doc_id, fp % 2**64, group)
        for doc_id, fp, group in simhash_groups(docs).collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [rows[n] for n in {row[2] for row in expected}]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(corpus(spark, [])).collect() == []


def test_stored_document_groups_match_brute_force(
    spark, as_if_large, data_dir, stored_documents
):
    expected = expected_rows([(doc["doc_id"], doc["text"]) for doc in stored_documents])
    expected_hex = [(doc_id, f"{fp:016x}", group) for doc_id, fp, group in expected]
    assert to_multiset(near_duplicate_groups(spark, data_dir)) == to_multiset(
        expected_hex
    )
