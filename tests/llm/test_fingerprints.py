"""Tests for fingerprint diff decoding, using exact set differences as the reference."""

import re

from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_TEXTS
from tillstream.llm.fingerprints import (
    compare_versions,
    diff_fingerprints,
    paragraph_digests,
)

VERSIONS_SCHEMA = (
    "doc_id bigint, text string, new string, fingerprint string, sketches string"
)


def make_paragraphs(numbers) -> str:
    return "\n\n".join(f"Paragraph {number}." for number in numbers)


def test_decoded_diff_matches_paragraph_set_difference(spark, generator):
    def sample_paragraphs() -> str:
        return make_paragraphs(generator.sample(range(40), generator.randrange(25)))

    pairs = [
        (make_paragraphs(range(4_000)), make_paragraphs([*range(1, 4_000), -1])),
        (make_paragraphs(range(2_000)), make_paragraphs(range(1_000, 3_000))),
        ("a\nb", " b\r\n\na\na"),
        *((sample_paragraphs(), sample_paragraphs()) for _ in range(150)),
        *((old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, *pair, "extra", "extra") for doc_id, pair in enumerate(pairs)]
    docs = spark.createDataFrame([*rows, rows[-1]], VERSIONS_SCHEMA).coalesce(2)
    docs = docs.withColumns(
        {f"in_{c}": paragraph_digests(docs[c]) for c in ("text", "new")}
    )
    result = sorted(compare_versions(docs, ["new"], keep=docs.columns).collect())
    assert len(result) == len(rows) + 1
    for row in result:
        old, new = set(row.in_text), set(row.in_new)
        trimmed = {line.strip(" \t\r") for line in (row.text or "").split("\n")}
        assert len(old) == len(trimmed - {""})
        assert (row.new.removed, row.new.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.new.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.fingerprint == row.new.fingerprint) == (old == new)
        assert re.fullmatch("[0-9a-f]{768}", row.fingerprint)
    assert [row.new.cells for row in result[:3]] == [24, 6_144, 24]

    fingerprints = [
        (row.doc_id, row.fingerprint, row.new.fingerprint) for row in result
    ]
    fingerprints = spark.createDataFrame(
        fingerprints, "doc_id bigint, old string, new string"
    ).coalesce(2)
    diffs = fingerprints.select("doc_id", diff_fingerprints(col("old"), col("new")))
    for row, (_, diff) in zip(result, sorted(diffs.collect())):
        assert diff == (row.new[:4] if row.new.cells == 24 else None)


def test_empty_input_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    result = compare_versions(spark.createDataFrame([], VERSIONS_SCHEMA), ["new"])
    result.explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("split(") == 1
    )
    assert result.collect() == []
