"""Test that source mixes meet their targets and that block contents match reported usage."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import to_multiset
from tests.llm.corpora import corpus, split_on_whitespace
from tillstream.llm.mixing import Schedule, allocate_capped_shares, mix_sources, permute
from tillstream.llm.queries import source_mix, assign_source_weights


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(Fraction(100), [1, 2, 3, 4], [300, 300, 40, 6]) == [
        18,
        36,
        40,
        6,
    ]
    assert allocate_capped_shares(Fraction(100), [1, 1], [0, 30]) == [0, 30]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_each_key_selects_a_permutation(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, k, "u8"))
        for k in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or (permutations[0] != permutations[1]).mean() > 0.7


def test_independently_sampled_shards_sum_to_quotas():
    schedule = Schedule.of(
        [10_003, 400, 0], [Fraction(5_000), Fraction(1_000), 0], 4, 100, seed=3
    )
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.shards))
    ).to_pandas()
    assert slots.groupby("shard").slot.agg(sorted).tolist() == [list(range(100))] * 15
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
    blocks_per_epoch = slots.groupby(["source_no", "epoch"]).size().to_dict()
    assert blocks_per_epoch == {(0, 0): 1_250, (1, 0): 100, (1, 1): 100, (1, 2): 50}
    blocks_per_shard = slots[slots.source_no == 1].groupby("shard").size()
    assert 1.5 < blocks_per_shard.std() < 8


def test_blocks_documents_and_usage_are_consistent(spark, as_if_large, generator):
    sources = ["hot"] * 6 + ["b", "", "unweighted", None]
    rows = [
        (
            n,
            "\t".join(f"{n}.{i}" for i in range(generator.randrange(60))),
            "en",
            sources[n % 10],
        )
        for n in range(120)
    ]
    rows += [
        (200, None),
        (201, " "),
        (None, "no id"),
        (202, "tiny text", "en", "tiny"),
        rows[1],
    ]
    rows += [(203, " ".join(f"203.{i}" for i in range(9_000)), "en", "hot")]
    weights = {"hot": 8, "b": 1, "": 0.1, None: 0.5, "tiny": 5, "absent": 2}
    mix = mix_sources(corpus(spark, rows), weights, block_words=8, shard_blocks=50)

    usage = mix.usage().collect()
    sizes = [(row[0], len(split_on_whitespace(row[1]))) for row in rows]
    assert to_multiset([row[:2] for row in usage]) == to_multiset(sizes)
    assert all(row.taken <= 3 * row.size for row in usage)
    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(size for _, size in sizes))
    assert (targets["tiny"], targets["unweighted"]) == (6, 0)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 4
        )

    blocks = mix.blocks().collect()
    documents = mix.documents().collect()
    assert sorted(50 * row.shard + row.slot for row in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(row.text.split()) != 8 for row in blocks) <= 3 * len(weights)
    word_counts = Counter(word for row in blocks for word in row.text.split())
    assert word_counts == Counter(
        word for row in documents for word in row.text.split()
    )
    assert max(word_counts.values()) == 3
    words_per_doc = Counter(row.doc_id for row in documents for _ in row.text.split())
    assert words_per_doc == Counter(
        row.doc_id for row in usage for _ in range(row.taken)
    )
    assert "\t" in "".join(row.text for row in documents)

    reordered_mix = mix_sources(
        corpus(spark, rows[::-1], 1), weights, block_words=8, shard_blocks=50
    )
    assert to_multiset(reordered_mix.usage()) == to_multiset(usage)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(corpus(spark, []), {}).usage().collect() == []


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = corpus(
        spark, [(1, "", "", source) for source in ["😀", None, "b", "￮", "B", "b"]]
    )
    assert assign_source_weights(docs) == {"B": 1, "b": 2, "￮": 3, "😀": 1, None: 2}


def test_stored_sources_are_within_half_a_block_of_target(spark, data_dir):
    usage = source_mix(spark, data_dir).toPandas()
    sources = usage.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    weights = np.resize([1, 2, 3], len(sources))
    shares = weights / weights.sum()
    assert sources.target.to_numpy() == pytest.approx(shares * sources["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 64
