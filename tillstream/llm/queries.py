"""Queries that run the corpus operators on a directory of tables with production settings.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``benchmark (item_id, text)``
and ``labels (doc_id, toxic)``.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from tillstream.llm.decontamination import find_contamination
from tillstream.llm.fingerprints import compare_versions
from tillstream.llm.language_id import fit_language_model, identify_languages
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.line_dedup import remove_similar_lines
from tillstream.llm.mixing import mix_sources
from tillstream.llm.segmentation import read_pieces
from tillstream.llm.sharding import assign_shards
from tillstream.llm.simhash import simhash_groups
from tillstream.llm.token_shards import read_token_shards, write_token_shards
from tillstream.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tillstream.sources.tables import table_path
from tillstream.workspace import new_path

PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)
MAX_SOURCES = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Flag the third of document ids held out from training. Null ids are always held out."""
    bucket = crc32(col("doc_id").cast("string")) % 3
    return coalesce(bucket == 1, lit(True)).alias("held_out")


def assign_source_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, in code point order with null last."""
    sources = docs.select(col("source").cast("string")).distinct()
    names = [row.source for row in sources.take(MAX_SOURCES + 1)]
    if len(names) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before weighing them"
        )
    return dict(
        zip(sorted(names, key=lambda name: (name is None, name)), cycle(SOURCE_WEIGHTS))
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the stored documents, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the coverage and position of every notice."""
    licenses = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    string_cols = {
        "licenses": array_join("licenses", ","),
        "notices": to_json("notices"),
    }
    return licenses.withColumns(string_cols)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and report the removed lines."""
    deduplicated = remove_similar_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("removed", to_json("removed"))


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, using a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = read_pieces(resolve_tokenizer_path(PIECES_FILE, tokenizer_dir))
    model = fit_language_model(docs.where(~is_held_out()), pieces)
    texts = docs.select("doc_id", is_held_out(), "text")
    return identify_languages(texts, model, keep=["doc_id", "held_out"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a weighted source mix."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return mix_sources(docs, assign_source_weights(docs)).usage()


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint, to be stored and compared with later versions."""
    return compare_versions(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, including the matched items and spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        to_json("spans").alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards of similar byte size, co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, shards=NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with the supporting terms and examples."""
    texts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(), "text"
    )
    scored = score_toxicity(
        texts, train_toxicity_model(spark, data_dir), keep=["doc_id", "held_out"]
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("terms", " ").alias("terms"),
        to_json("evidence").alias("evidence"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and summarize each one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_path = new_path(spark, "tokens")
    write_token_shards(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        output_path,
    )
    tokenized = read_token_shards(spark, output_path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
