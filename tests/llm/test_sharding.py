"""Test histogram-based bin packing and shard manifests against naive per-item packing."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.builders import to_multiset
from tests.llm.corpora import corpus, generate_text, with_edge_case_rows
from tillstream.llm.bin_packing import best_fit_decreasing, find_min_capacity
from tillstream.llm.queries import shard_manifest
from tillstream.llm.sharding import assign_shards, join_shard_manifest, write_shards


def naive_bin_packing(sizes, capacity: int) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [items for items in bins if sum(items) + size <= capacity]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def test_histogram_packing_matches_naive_packing(generator):
    for _ in range(200):
        sizes = [generator.randint(1, generator.choice([4, 60])) for _ in range(80)]
        capacity = generator.randint(30, 120)
        bins = defaultdict(list)
        for size, first, last, bin_id in best_fit_decreasing(
            Counter(sizes).items(), capacity
        ):
            bins[bin_id] += [size] * (last - first + 1)
        assert list(bins.values()) == naive_bin_packing(sizes, capacity)

        max_bins = generator.randint(1, 30)
        min_capacity = find_min_capacity(Counter(sizes).items(), max_bins)
        assert len(naive_bin_packing(sizes, min_capacity)) <= max_bins
        assert len(naive_bin_packing(sizes, min_capacity - 1)) > max_bins


def test_tree_stays_shallow_when_bins_are_inserted_in_order():
    placements = best_fit_decreasing([(7, 20_000), (3, 20_000)], 10)
    assert [placement.bin for placement in placements] == list(range(20_000)) * 2


def test_manifest_matches_best_fit_decreasing(spark, as_if_large, generator, output):
    texts = [generate_text(generator, generator.randrange(9)) for _ in range(200)] + [
        "hot"
    ] * 900
    rows = with_edge_case_rows(texts + [f"{number:05}" for number in range(1_500)])
    docs = corpus(spark, rows)
    write_shards(join_shard_manifest(docs, assign_shards(docs, capacity=1_000)), output)
    actual = spark.read.parquet(output).collect()
    assert to_multiset([(row.doc_id, row.text) for row in actual]) == to_multiset(rows)

    shards = defaultdict(Counter)
    for row in actual:
        shards[row.shard][row.text] += len((row.text or "").encode()) + 1
    group_sizes = sum(shards.values(), Counter())
    packed = [
        sorted(shards[shard].values(), reverse=True) for shard in range(len(shards))
    ]
    assert packed == naive_bin_packing(group_sizes.values(), 1_000)
    row_counts = Counter(row.shard for row in actual)
    expected_slots = [
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    ]
    assert to_multiset([(row.shard, row.slot) for row in actual]) == to_multiset(
        expected_slots
    )


def test_skewed_group_gets_own_shard_and_other_shards_are_balanced(spark):
    rows = [(n, "é", "en", None if n < 50 else f"s{n}") for n in range(110)]
    manifest = assign_shards(corpus(spark, rows), shards=4, group=col("source"))
    assert to_multiset(manifest, "shard") == Counter(
        {(0,): 50, (1,): 20, (2,): 20, (3,): 20}
    )


def test_accepts_empty_input_and_rejects_invalid_arguments(spark):
    assert assign_shards(corpus(spark, []), shards=16).collect() == []
    for kwargs in ({}, {"shards": 0}, {"shards": 2, "capacity": 9}):
        with pytest.raises(ValueError, match="either"):
            assign_shards(corpus(spark, []), **kwargs)


def test_stored_documents_fill_sixteen_balanced_shards(
    spark, data_dir, stored_documents
):
    manifest = shard_manifest(spark, data_dir).toPandas().sort_values("doc_id")
    contents = [doc["text"].encode() for doc in stored_documents]
    assert manifest["size"].tolist() == [len(content) + 1 for content in contents]
    assert manifest.text_crc32.tolist() == list(map(zlib.crc32, contents))
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() < 1.02 * shard_sizes.min()
    )
