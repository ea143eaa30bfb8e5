"""Streaming ingestion of invoice arrivals: deduplication, upserts and enrichment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnull,
    lit,
    max_by,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import extract_serial_number
from tillstream.operators.joins import join_lookup
from tillstream.operators.nested import flatten
from tillstream.operators.ranking import top_n_per_key
from tillstream.registry import query
from tillstream.schemas import (
    BINARY,
    INVOICE_ARRIVAL_SCHEMA,
    LONG,
    STORED_INVOICE_SCHEMA,
    TIMESTAMP,
    extend,
)
from tillstream.sinks.streams import (
    StreamRun,
    create_one_off_run,
    start_append_sink,
    start_foreach_batch,
)
from tillstream.sinks.tables import AppendTable, KeyedTable
from tillstream.sources.invoices import line_count
from tillstream.sources.tables import read_table, replay_in_order, stream_table

ENRICHED_LINE_SCHEMA = (
    "arrival_id bigint, line_no int, item_code string, item_price double, item_qty int, "
    "listed boolean, category string, list_price double, discount double"
)

# Matches the sign of a -0.0 field value, which equals 0.0 but serializes differently in JSON.
_NEGATIVE_ZERO_SIGN_PATTERN = r'-(?<=[a-z]":-)(?=0\.0[,}])'


def fingerprint() -> Column:
    """Return a SHA-256 hash of an invoice's contents, unique per arrival if its number is null."""
    fallback_id = when(~all_not_null("invoice_number"), col("arrival_id")).alias(
        "identity"
    )
    invoice_json = to_json(
        struct(fallback_id, *STORED_INVOICE_SCHEMA.names), {"ignoreNullFields": "true"}
    )
    normalized_json = regexp_replace(invoice_json, _NEGATIVE_ZERO_SIGN_PATTERN, "")
    return unhex(
        sha2(
            when(invoice_json.contains("-0.0"), normalized_json).otherwise(
                invoice_json
            ),
            256,
        )
    )


def passed_invoices(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of full arrival records written by :func:`start_deduplication`."""
    schema = extend(INVOICE_ARRIVAL_SCHEMA, fingerprint=BINARY)
    return AppendTable(spark, output, schema, extract_serial_number("invoice_number"))


def start_deduplication(
    arrivals: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate by content, keeping the first arrival and all arrivals with no invoice number.

    Fingerprints in the output table serve as state, so a duplicate is detected however late it
    arrives. Spark's streaming ``dropDuplicates`` would keep an arbitrary copy from a batch and
    shuffle all copies of an invoice to one task. If the first arrival comes in a later batch than
    its duplicate, the wrong row has already been written, so the stream fails to surface the error.
    """
    output_table = passed_invoices(arrivals.sparkSession, output)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        fingerprinted = batch.withColumn("fingerprint", fingerprint())
        first_arrivals = top_n_per_key(
            fingerprinted, ["fingerprint"], ["arrival_id"], 1, "copy_no"
        )
        existing = output_table.lookup(
            batch.select("invoice_number").dropna(), before=batch_id
        )
        existing = existing.select("fingerprint", col("arrival_id").alias("passed_id"))
        error_message = format_string(
            "arrival %d came after its copy %d", "arrival_id", "passed_id"
        )
        is_out_of_order = col("passed_id") > col("arrival_id")
        is_new = when(is_out_of_order, raise_error(error_message)).otherwise(
            isnull("passed_id")
        )
        output_table.append(
            first_arrivals.join(existing, "fingerprint", "left").where(is_new), batch_id
        )

    return start_foreach_batch(
        arrivals, apply_batch, output, "invoice-deduplication", run
    )


def latest_invoices(spark: SparkSession, output: str) -> KeyedTable:
    """Return the target table of :func:`start_upsert`, usable as current invoices in reports."""
    schema = extend(INVOICE_ARRIVAL_SCHEMA, arrivals=LONG, first_landed_at=TIMESTAMP)
    clustering_key = extract_serial_number("invoice_number")
    return KeyedTable(
        spark, f"{output}/invoices", schema, ["invoice_number"], clustering_key
    )


def invoice_quarantine_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of arrivals quarantined by :func:`start_upsert`."""
    return AppendTable(spark, f"{output}/quarantine", INVOICE_ARRIVAL_SCHEMA)


def start_upsert(arrivals: DataFrame, output: str, run: StreamRun) -> StreamingQuery:
    """Upsert by invoice number, keeping the highest ``arrival_id`` regardless of processing order.

    The table also counts each invoice's ``arrivals``. Rows with no invoice number are quarantined.
    """
    table = latest_invoices(arrivals.sparkSession, output)
    quarantine = invoice_quarantine_table(arrivals.sparkSession, output)

    # The batch is not cached: caching nested rows costs more than reading their files again.
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(batch.where(~all_not_null("invoice_number")), batch_id)
        updates = batch.where(all_not_null("invoice_number")).withColumns(
            {"arrivals": lit(1), "first_landed_at": col("landed_at")}
        )
        merged = (
            updates.unionByName(
                table.lookup(updates.select("invoice_number"), batch_id)
            )
            .groupBy("invoice_number")
            .agg(
                max_by(struct(*INVOICE_ARRIVAL_SCHEMA.names), "arrival_id").alias(
                    "winner"
                ),
                F.sum("arrivals").alias("arrivals"),
                F.min("first_landed_at").alias("first_landed_at"),
            )
        )
        table.upsert(merged.select("winner.*", "arrivals", "first_landed_at"), batch_id)

    return start_foreach_batch(arrivals, apply_batch, output, "invoice-upsert", run)


def enrich_line_items(arrivals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return line items with their catalog category, list price and discount from list price."""
    fields = ["item_code", "item_price", "item_qty"]
    line_items = flatten(
        arrivals, ["arrival_id"], "invoice_line_items", fields, position="line_no"
    )
    catalog_lookup = catalog.select(
        "item_code", lit(True).alias("listed"), "category", "list_price"
    )
    discount = (col("list_price") - col("item_price")) * col("item_qty")
    return join_lookup(
        line_items, catalog_lookup, ["item_code"], ["arrival_id", "line_no"], "left"
    ).select(
        "arrival_id",
        "line_no",
        *fields,
        col("listed").isNotNull().alias("listed"),
        "category",
        "list_price",
        discount.alias("discount"),
    )


def start_enrichment(
    arrivals: DataFrame, catalog: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Append enriched line items exactly once, using the catalog as of stream start."""
    return start_append_sink(
        enrich_line_items(arrivals, catalog), output, "line-enrichment", run
    )


@query
def invoice_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated invoice arrivals, dropping resends but keeping corrections."""
    output, run = create_one_off_run(spark, "invoice-deduplication")
    arrivals = replay_in_order(spark, data_dir, "invoices", ["arrival_id"])
    start_deduplication(arrivals, output, run).awaitTermination()
    deduplicated = passed_invoices(spark, output).read()
    return deduplicated.select(
        "arrival_id", "landed_at", "invoice_number", "total_amount"
    )


@query
def invoice_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the arrivals into a table of latest invoice versions, and return its main columns."""
    output, run = create_one_off_run(spark, "invoice-upsert")
    start_upsert(
        stream_table(spark, data_dir, "invoices"), output, run
    ).awaitTermination()
    invoices = latest_invoices(spark, output).read()
    return invoices.select(
        "invoice_number",
        "arrival_id",
        "created_time",
        "store_id",
        "payment_method",
        "total_amount",
        line_count().alias("line_items"),
        "arrivals",
        "first_landed_at",
    )


@query
def line_item_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment stream and return line items with category, list price and discount."""
    arrivals = stream_table(spark, data_dir, "invoices")
    catalog = read_table(spark, data_dir, "item_catalog")
    output, run = create_one_off_run(spark, "line-enrichment")
    start_enrichment(arrivals, catalog, output, run).awaitTermination()
    return spark.read.schema(ENRICHED_LINE_SCHEMA).parquet(output)
