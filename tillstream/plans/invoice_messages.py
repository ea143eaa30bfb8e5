"""JSON invoice messages: encoding, decoding and reconciliation of the file and topic feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    json_object_keys,
    lit,
    struct,
    to_json,
    when,
)

from tillstream.functions.numbers import HALF_CENT
from tillstream.functions.text import utf8_text
from tillstream.operators.json_decoding import decode_objects, find_dropped_values
from tillstream.registry import query
from tillstream.schemas import (
    INVOICE_SCHEMA,
    INVOICE_HEADER_SCHEMA,
    LONG,
    STORED_INVOICE_SCHEMA,
    project_schema,
)
from tillstream.sinks.files import write_by_status, write_table
from tillstream.sinks.topics import publish, read_published
from tillstream.sources.invoices import (
    decode_lines,
    decode_records,
    select_invoices_with_number,
)
from tillstream.sources.tables import read_table
from tillstream.sources.topics import INVOICE_TOPIC, stored_topics
from tillstream.workspace import new_path

_NESTED_FIELDS = ("DeliveryAddress", "InvoiceLineItems")


def encode_invoices(invoices: DataFrame, topic: str = INVOICE_TOPIC) -> DataFrame:
    """Serialize stored invoices to JSON messages keyed by invoice number, including null fields."""
    payload = struct(*STORED_INVOICE_SCHEMA.names).cast(INVOICE_SCHEMA)
    return invoices.select(
        "arrival_id",
        lit(topic).alias("topic"),
        col("invoice_number").alias("key"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
    )


def publish_invoices(
    invoices: DataFrame, target: str, topic: str = INVOICE_TOPIC
) -> None:
    """Publish stored invoices, preserving the arrival order of each invoice's versions."""
    publish(encode_invoices(invoices, topic), target, ["arrival_id"])


def load_invoice_records(records: DataFrame, output_path: str) -> DataFrame:
    """Decode records in a single pass into a table partitioned by status, and return the table.

    ``status=ok`` holds the nested invoices. ``status=malformed`` holds dead-letter records with
    their raw bytes and offsets. A ``tombstone`` is not an error.
    """
    is_decoded = col("invoice").isNotNull()
    undecoded_status = when(col("msg_value").isNull(), "tombstone").otherwise(
        "malformed"
    )
    classified = decode_records(records).withColumns(
        {
            "status": when(is_decoded, "ok").otherwise(undecoded_status),
            "msg_value": when(~is_decoded, col("msg_value")),
        }
    )
    return write_by_status(
        classified.select(*records.columns, "invoice.*", "status"), output_path
    )


def rescue_dropped_values(records: DataFrame) -> DataFrame:
    """Return the values dropped when decoding with the invoice schema, with their record offsets."""
    dropped = find_dropped_values(records, utf8_text(col("msg_value")), INVOICE_SCHEMA)
    return dropped.select(
        "partition_id", "msg_offset", *dropped.columns[len(records.columns) :]
    )


def reconcile_feeds(file_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return each invoice's record count and latest total per feed, with a reconciliation status."""
    schema = project_schema(INVOICE_SCHEMA, ["InvoiceNumber", "TotalAmount"])

    def summarize_feed(decoded: DataFrame, feed: str, *arrival_order: str) -> DataFrame:
        version = struct(*arrival_order, "invoice.TotalAmount").alias("copy")
        return (
            select_invoices_with_number(decoded, version)
            .groupBy("invoice_number")
            .agg(
                count("*").alias(f"{feed}_copies"),
                F.max("copy")["TotalAmount"].alias(f"{feed}_total"),
            )
        )

    file_summary = summarize_feed(
        decode_lines(file_lines, schema), "file", "landed_at", "file_name", "line_no"
    )
    topic_summary = summarize_feed(
        decode_records(records, schema),
        "topic",
        "msg_time",
        "partition_id",
        "msg_offset",
    )
    file_total = col("file_total")
    topic_total = col("topic_total")
    totals_match = file_total.eqNullSafe(topic_total) | (
        F.abs(file_total - topic_total) <= HALF_CENT
    )
    status = (
        when(col("topic_copies") == 0, "file_only")
        .when(col("file_copies") == 0, "topic_only")
        .when(totals_match, "match")
        .otherwise("mismatch")
    )
    count_cols = ["file_copies", "topic_copies"]
    joined = file_summary.join(topic_summary, "invoice_number", "full").fillna(
        0, count_cols
    )
    return joined.select(
        "invoice_number", *count_cols, file_total, topic_total, status.alias("status")
    )


@query
def encode_invoice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored invoice as JSON, then read the messages back and decode selected fields."""
    target = new_path(spark, "encoded-invoices")
    publish_invoices(read_table(spark, data_dir, "invoices"), target)

    messages = read_published(spark, target, arrival_id=LONG)
    schema = project_schema(INVOICE_HEADER_SCHEMA, ["TotalAmount", *_NESTED_FIELDS])
    return decode_objects(messages, col("value"), schema, "invoice").select(
        "arrival_id",
        "key",
        "value",
        array_size(json_object_keys("value")).alias("field_count"),
        "invoice.TotalAmount",
        "invoice.DeliveryAddress.AddressLine",
        array_size("invoice.InvoiceLineItems").alias("line_items"),
    )


@query
def decode_invoice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoice topic into a typed table, and return every record with its decode status."""
    records = stored_topics(spark, data_dir).read(INVOICE_TOPIC)
    return load_invoice_records(records, new_path(spark, "decoded-invoices")).select(
        "partition_id",
        "msg_offset",
        "status",
        *(name for name in INVOICE_SCHEMA.names if name not in _NESTED_FIELDS),
        "DeliveryAddress.*",
        array_size("InvoiceLineItems").alias("line_items"),
    )


@query
def invoice_decode_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the values dropped during decoding to a table, to detect producer schema drift."""
    records = stored_topics(spark, data_dir).read(INVOICE_TOPIC)
    return write_table(
        rescue_dropped_values(records), new_path(spark, "rescued-values")
    )


@query
def invoice_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file feed with the topic, reporting missing, matching and mismatched invoices."""
    records = stored_topics(spark, data_dir).read(INVOICE_TOPIC)
    return reconcile_feeds(read_table(spark, data_dir, "invoice_file_lines"), records)
