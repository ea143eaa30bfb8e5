"""Tests for the FM-index and contamination report, using naive search as the reference."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.builders import to_multiset
from tests.llm.corpora import ascii_lower, corpus, generate_text, with_edge_case_rows
from tillstream.llm.decontamination import find_contamination, remove_spans
from tillstream.llm.fm_index import FMIndex, build_suffix_array
from tillstream.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def build_naive_matcher(items: list[tuple]):
    """Build a function that returns a text's matched word positions and sorted benchmark item ids."""
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)

    def search(text: str | None) -> tuple[set[int], list[str]]:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        return hits, sorted(map(str, matched_ids - {None}))

    ngram_lengths = set(map(len, ngram_index))
    return search


@pytest.mark.parametrize(
    ("alphabet", "size"), [(1, 300), (2, 127), (5, 400), (70_000, 63), (1, 0)]
)
def test_fm_index_locates_all_occurrences(generator, alphabet, size):
    text = [generator.randint(1, alphabet) for _ in range(size)] * 2
    terminated = [*text, 0]
    suffix_array = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert build_suffix_array(np.array(terminated)).tolist() == suffix_array

    index = FMIndex(np.array(text), sample_every=5)
    query = [*text[:40], 0, *text[:-30:-1]]
    ends = np.arange(1, len(query) + 1)
    lengths = np.minimum(ends, ends % 7 + 1)
    first_rows, counts = index.search(np.array(query), ends, lengths)
    for end, length, first_row, count in zip(ends, lengths, first_rows, counts):
        pattern = query[end - length : end]
        expected = [
            start
            for start in range(len(text))
            if text[start : start + length] == pattern
        ]
        assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "benchmark_block_bytes": 200}]
)
def test_contamination_matches_naive_search(spark, generator, sizes):
    first = generate_text(generator, 30).split()
    second = generate_text(generator, 20).split()
    items = [(9, " ".join(first)), (10, " ".join(second)), (2, " ".join(first[3:]))]
    items += [(10, "Très short")]
    items += [(3, None), (4, "?!"), (None, "unnamed item"), (5, "ha ha"), items[0]]
    texts = [
        "é😀 " + ", ".join(first[:14]).upper() + "! The end",
        " ".join(first[:12]),
        " ".join(first[12:20]),
        " ".join([*first[:13], *second, "gap", *first[10:]]),
        "TRèS_short ha ha ha, an unnamed item; TRÈS short",
        "ha ha " + generate_text(generator, 38),
        "ha ha " + generate_text(generator, 39),
        generate_text(generator, 100_000) + " " + " ".join(second),
        " ".join(second),
    ]
    rows = with_edge_case_rows(texts)
    search = build_naive_matcher(items)
    docs = corpus(spark, rows)
    result = find_contamination(
        docs, spark.createDataFrame(items, BENCHMARK_SCHEMA), keep=docs.columns, **sizes
    )
    result = result.withColumn(
        "clean", remove_spans(col("text"), col("spans"))
    ).collect()

    assert to_multiset([(row.doc_id, row.text) for row in result]) == to_multiset(rows)
    for row in result:
        words, (hits, item_ids) = tokenize(row.text), search(row.text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hits),
            item_ids,
        )
        assert row.contaminated == (bool(hits) and 20 * len(hits) >= len(words))
        assert [span.first_word for span in row.spans] == sorted(
            i for i in hits if i - 1 not in hits
        )
        assert tokenize(row.clean) == tuple(
            word for i, word in enumerate(words) if i not in hits
        )
        assert hits or row.clean == row.text
    assert {row.clean for row in result if row.doc_id == 0} == {"é😀 ! The end"}


def test_handles_empty_corpus_or_benchmark(spark):
    empty_benchmark, benchmark = (
        spark.createDataFrame(rows, BENCHMARK_SCHEMA) for rows in ([], [(1, "a")])
    )
    assert find_contamination(corpus(spark, []), benchmark).collect() == []
    result = find_contamination(corpus(spark, [(1, "a b")]), empty_benchmark)
    assert result.collect() == [(1, 2, 0, [], [], False)]


def test_report_matches_naive_search_on_stored_documents(
    spark, data_dir, stored_documents
):
    items = pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    search = build_naive_matcher([(item["item_id"], item["text"]) for item in items])
    result = sorted(benchmark_contamination(spark, data_dir).collect())
    for row, doc in zip(result, stored_documents, strict=True):
        hits, item_ids = search(doc["text"])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        counts = len(tokenize(doc["text"])), len(hits), len(item_ids)
        assert row[:5] == (doc["doc_id"], *counts, digest)
    assert any(row.contaminated for row in result)
