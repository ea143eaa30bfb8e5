"""Test the output of each corpus pipeline stage. The corpus and its toxic term are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    split_on_whitespace,
)
from tillstream.workspace import materialize


def write_corpus_tables(
    spark, output_dir, documents: list, labels: list, benchmark_items: list
) -> None:
    corpus(spark, documents).write.parquet(f"{output_dir}/documents.parquet")
    for name, rows, schema in (
        ("labels", labels, "doc_id bigint, toxic int"),
        ("benchmark", benchmark_items, "item_id bigint, text string"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def test_stages_drop_injected_cases_and_keep_clean_documents(
    spark, generator, tmp_path
):
    benchmark_text = generate_text(generator, 30)
    texts = [
        generate_text(generator, 200) + " grumblewort" * 3 * (n % 10 == 0)
        for n in range(300)
    ]
    texts += [
        texts[1],
        texts[2].upper(),
        f"{generate_text(generator, 99)} {benchmark_text}",
    ]
    texts += [f"{generate_text(generator, 900)} {benchmark_text}", *EDGE_CASE_TEXTS]
    rows = [(n, text, None, ["a", "b", None][n % 3]) for n, text in enumerate(texts)]
    labels = [(n, int(n % 10 == 0)) for n in range(250)]
    write_corpus_tables(
        spark, tmp_path, [*rows, rows[3]], labels, [(1, benchmark_text)]
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    non_toxic, deduplicated, decontaminated, mixed, sharded = results

    def exclude_docs(doc_ids: list[int]) -> list[tuple]:
        return [row for row in rows if row[0] not in doc_ids]

    toxic_ids = list(range(0, 300, 10))
    duplicate_ids = [300, 301, 305, 306, 307]
    assert to_multiset([row[:4] for row in non_toxic]) == to_multiset(
        [*exclude_docs(toxic_ids), rows[3]]
    )
    assert to_multiset([row[:4] for row in deduplicated]) == to_multiset(
        exclude_docs(toxic_ids + duplicate_ids)
    )
    assert to_multiset([row[:4] for row in decontaminated]) == to_multiset(
        exclude_docs([*toxic_ids, *duplicate_ids, 302])
    )
    columns = {tuple(result[0].asDict()) for result in results[:-1]}
    assert columns == {corpus_pipeline.DOCUMENT_COLUMNS}

    share = sum(len(split_on_whitespace(row.text)) for row in decontaminated) / 6
    words_per_source = Counter(
        row.source for row in mixed for _ in split_on_whitespace(row.text)
    )
    assert words_per_source == pytest.approx(
        {"a": share, "b": 2 * share, None: 3 * share}, abs=64
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert to_multiset([row[:5] for row in sharded]) == to_multiset(mixed)
    assert {row.shard for row in sharded} == set(range(16))


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_corpus_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
