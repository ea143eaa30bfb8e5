"""Batch jobs for JSON invoice files: document scanning, schema inference and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    floor,
    forall,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstream.functions.numbers import array_size_or_zero
from tillstream.functions.time import timestamp_to_utc_date
from tillstream.operators import json_schema
from tillstream.operators.joins import Lookup
from tillstream.operators.json_decoding import decode_objects, split_json_array
from tillstream.registry import query
from tillstream.schemas import INVOICE_SCHEMA, INVOICE_HEADER_SCHEMA, project_schema
from tillstream.sinks.files import partition_overwrite_writer, write_table
from tillstream.sources.tables import read_table
from tillstream.workspace import new_path


def scan_documents(files: DataFrame, schema: StructType = INVOICE_SCHEMA) -> DataFrame:
    """Parse files containing a JSON object or array of objects into ``(file_name, doc_no, invoice)``.

    ``doc_no`` is 1-based. Any other file yields one row with ``doc_no`` 0 and a null invoice, so
    malformed files are reported without failing the scan.
    """
    texts = col("texts")
    are_objects = forall(texts, lambda text: text.isNotNull())
    validated_texts = when(are_objects, texts).otherwise(
        array(lit(None).cast("string"))
    )
    documents = files.withColumn("texts", split_json_array("file_text")).select(
        "file_name", posexplode(validated_texts).alias("index", "text")
    )
    doc_no = when(col("invoice").isNull(), 0).otherwise(col("index") + 1)
    decoded = decode_objects(documents, col("text"), schema, "invoice")
    return decoded.select("file_name", doc_no.alias("doc_no"), "invoice")


def infer_and_save_schema(lines: DataFrame, output_path: str) -> DataFrame:
    """Infer and save the schema of JSON lines for streaming reads, and describe each field path.

    The schema is saved as a table with one row per path, so it can have any size and nesting depth.
    """
    profile = json_schema.profile_json_paths(lines, "line_text", "landed_at")
    return json_schema.describe_paths(write_table(profile, output_path))


def compact_by_week(
    lines: DataFrame, output_path: str, file_bytes: int = 256_000_000
) -> DataFrame:
    """Compact lines into large files partitioned by week of ``landed_at``, and summarize each week.

    Only empty lines are dropped. Partitions present in ``lines`` are overwritten, so pass complete
    weeks. The number of files and tasks for each week scales with its size.
    """
    week_start = trunc(timestamp_to_utc_date(col("landed_at")), "week")
    non_empty_lines = lines.where(col("line_text") != "").withColumn(
        "week_start", week_start
    )
    file_count = greatest(floor(F.sum(octet_length("line_text")) / file_bytes), lit(1))
    weekly_stats = Lookup.of(
        non_empty_lines.groupBy("week_start").agg(
            count_distinct("file_name").alias("source_files"),
            file_count.alias("file_count"),
        )
    )

    num_partitions = weekly_stats.rows.agg(F.sum("file_count")).first()[0] or 1
    line_key = ["file_name", "line_no"]
    repartitioned = (
        weekly_stats.join_to(non_empty_lines, ["week_start"], spread=line_key)
        .select(
            "week_start",
            pmod(xxhash64(*line_key), "file_count").alias("slot"),
            "line_text",
        )
        .repartition(num_partitions, "week_start", "slot")
    )
    partition_overwrite_writer(repartitioned.drop("slot"), "week_start").text(
        output_path
    )

    output_stats = _summarize_weekly_files(lines.sparkSession, output_path)
    return weekly_stats.rows.drop("file_count").join(output_stats, "week_start")


def _summarize_weekly_files(spark: SparkSession, path: str) -> DataFrame:
    week_start = regexp_extract("file_path", "/week_start=([^/]+)/[^/]+$", 1).try_cast(
        "date"
    )
    return (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .groupBy("_metadata.file_path")
        .agg(
            count("*").alias("lines"), F.sum(octet_length("value")).alias("text_bytes")
        )
        .groupBy(week_start.alias("week_start"))
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "text_bytes")),
            count("*").cast("int").alias("output_files"),
        )
    )


@query
def invoice_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key invoice fields from multi-line JSON documents and flag unreadable files."""
    header_fields = ["InvoiceNumber", "CreatedTime", "StoreID", "TotalAmount"]
    schema = project_schema(
        INVOICE_HEADER_SCHEMA, [*header_fields, "DeliveryAddress", "InvoiceLineItems"]
    )
    is_readable = col("invoice").isNotNull()
    return scan_documents(
        read_table(spark, data_dir, "invoice_documents"), schema
    ).select(
        "file_name",
        "doc_no",
        is_readable.alias("readable"),
        *(f"invoice.{name}" for name in header_fields),
        "invoice.DeliveryAddress.City",
        when(is_readable, array_size_or_zero("invoice.InvoiceLineItems")).alias(
            "line_items"
        ),
    )


@query
def invoice_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save the schema of the invoice files, and show when each field first appeared."""
    lines = read_table(spark, data_dir, "invoice_file_lines")
    return infer_and_save_schema(lines, new_path(spark, "invoice-schema"))


@query
def invoice_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small invoice files into large weekly files without modifying line contents."""
    lines = read_table(spark, data_dir, "invoice_file_lines")
    return compact_by_week(lines, new_path(spark, "compacted-files"))
