"""Loyalty points: per-record calculation, notifications and per-card ledgers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, lit, struct, to_json

from tillstream.functions.nulls import all_not_null
from tillstream.operators.running import with_running_aggregates
from tillstream.registry import query
from tillstream.schemas import (
    DOUBLE,
    INVOICE_SCHEMA,
    STRING,
    project_schema,
    struct_schema,
)
from tillstream.sinks.topics import publish, read_published
from tillstream.sources.invoices import decode_records, read_current_invoices
from tillstream.sources.topics import INVOICE_TOPIC, stored_topics
from tillstream.workspace import new_path

POINTS_RATE = 0.2
NOTIFICATION_TOPIC = "notifications"
NOTIFICATION_ORDER = ("source_partition", "source_offset")

POINTS_INPUT_SCHEMA = project_schema(
    INVOICE_SCHEMA, ["InvoiceNumber", "CustomerCardNo", "TotalAmount"]
)
NOTIFICATION_SCHEMA = struct_schema(
    CustomerCardNo=STRING, TotalAmount=DOUBLE, EarnedLoyaltyPoints=DOUBLE
)


def points_per_record(records: DataFrame, rate: float = POINTS_RATE) -> DataFrame:
    """Calculate points per invoice record: negative for refunds, null for malformed records."""
    decoded = decode_records(records, POINTS_INPUT_SCHEMA)
    invoices = decoded.select("partition_id", "msg_offset", "invoice.*")
    return invoices.withColumn("EarnedLoyaltyPoints", col("TotalAmount") * rate)


def notification_columns(rate: float = POINTS_RATE) -> list[Column]:
    """Build the notification ``key`` and JSON ``value`` for a decoded ``invoice``, omitting null fields."""
    amount = col("invoice.TotalAmount")
    payload = struct("invoice.CustomerCardNo", amount, amount * rate).cast(
        NOTIFICATION_SCHEMA
    )
    value = to_json(payload, {"ignoreNullFields": "true"})
    return [col("invoice.InvoiceNumber").alias("key"), value.alias("value")]


def notifications(
    records: DataFrame, topic: str, rate: float = POINTS_RATE
) -> DataFrame:
    """Build one message for ``topic`` per invoice record, from a batch or streaming DataFrame.

    Messages are keyed by invoice number so consumers can deduplicate them. Nothing is filtered: a
    record that cannot be decoded becomes ``{}`` with a null key. Messages are sent in source record
    order.
    """
    decoded = decode_records(records, POINTS_INPUT_SCHEMA)
    source_cols = ["partition_id", "msg_offset"]
    messages = decoded.select(lit(topic), *notification_columns(rate), *source_cols)
    return messages.toDF("topic", "key", "value", *NOTIFICATION_ORDER)


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    """Read the notifications published to ``path``, returning key, value and parsed value fields."""
    fields = inline(array(from_json("value", NOTIFICATION_SCHEMA)))
    return read_published(spark, path).select("key", "value", fields)


def points_ledger(invoices: DataFrame, rate: float = POINTS_RATE) -> DataFrame:
    """Return each current invoice's points, with its per-card ``entry_no`` and running ``balance``."""
    order_cols = ["created_time", "arrival_id"]
    entries = invoices.where(all_not_null("customer_card_no", "total_amount")).select(
        "invoice_number",
        "customer_card_no",
        *order_cols,
        (col("total_amount") * rate).alias("points")
    )
    running_aggs = {
        "entry_no": (F.sum, lit(1).cast("bigint")),
        "balance": (F.sum, col("points")),
    }
    ledger = with_running_aggregates(
        entries, ["customer_card_no"], order_cols, running_aggs
    )
    return ledger.select(
        "invoice_number", "customer_card_no", "entry_no", "points", "balance"
    )


@query
def loyalty_points_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read the invoice topic from the earliest offset and calculate points per message."""
    return points_per_record(stored_topics(spark, data_dir).read(INVOICE_TOPIC))


@query
def loyalty_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the notification topic from the entire invoice topic in one batch."""
    target = new_path(spark, "notifications")
    records = stored_topics(spark, data_dir).read(INVOICE_TOPIC)
    publish(notifications(records, NOTIFICATION_TOPIC), target, NOTIFICATION_ORDER)
    return read_notifications(spark, target)


@query
def loyalty_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loyalty card's points ledger, with the running balance after each invoice."""
    return points_ledger(read_current_invoices(spark, data_dir))
