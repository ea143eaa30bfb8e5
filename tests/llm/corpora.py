"""Test corpus builders. All texts, including toxic examples, are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "?!",
    "One",
    "Ärger É 漢字。😀 a b\x00c",
    "x" * 5_000,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "key doc row size score fingerprint spans n_words license removed shard slot a.b".split()


def corpus(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; lang and source are optional.

    Extra columns are added to test for name collisions with the operators' own columns.
    """
    padded = [(*row, None, None)[:4] for row in rows]
    docs = spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in padded], DOCUMENT_SCHEMA
    )
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return docs.coalesce(num_partitions).select("*", *extra_columns)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return ``(doc_id, text)`` rows plus edge-case texts, a duplicate row and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[1])]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
