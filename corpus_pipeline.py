"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``,
``labels`` and ``benchmark``. Every stage except the last returns only the ``documents`` columns.
Texts are evaluated without truncation, nulls in columns that a stage does not use pass through,
and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillstream.llm.decontamination import find_contamination
from tillstream.llm.mixing import mix_sources
from tillstream.llm.queries import (
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    assign_source_weights,
    train_toxicity_model,
)
from tillstream.llm.sharding import assign_shards, join_shard_manifest, write_shards
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.toxicity import score_toxicity
from tillstream.session import build_session
from tillstream.workspace import materialize, release_shuffles

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the ``labels`` table.

    Null and empty texts score as texts with no toxic terms. Duplicate rows get the same result.
    """
    scored = score_toxicity(
        docs, train_toxicity_model(spark, sf_dir), keep=DOCUMENT_COLUMNS
    )
    return scored.where(col("score") < TOXICITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and blank texts form one cluster. Duplicate rows collapse to one, and null ids sort last.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% benchmark overlap, leaving their text unchanged.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    report = find_contamination(docs, benchmark, keep=DOCUMENT_COLUMNS)
    return report.where(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target share of words.

    Upsampled copies keep their id. Null and blank texts are dropped, a null source forms its own
    group, and duplicate rows are counted separately.
    """
    mixed = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), assign_source_weights(docs)
    ).documents()
    return mixed.withColumn("n_chars", length("text").cast("bigint"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, balancing the shards by size in bytes.

    Identical texts, including nulls, share a shard. Each row gets its own slot; ties break by id.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return join_shard_manifest(docs, assign_shards(docs, shards=NUM_SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_shuffles(spark)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
