"""Tests for the corpus jobs' command-line interface."""

from tillstream.llm.__main__ import main


def test_writes_same_fingerprint_for_identical_texts(
    spark, data_dir, output, stored_documents
):
    main(["document-fingerprints", data_dir, output])
    fingerprints = dict(spark.read.parquet(output).collect())
    assert len(fingerprints) == len(stored_documents)
    pairs = {(doc["text"], fingerprints[doc["doc_id"]]) for doc in stored_documents}
    assert len(pairs) == len({doc["text"] for doc in stored_documents})
