"""End-to-end invoice pipeline: producer, topic, two consumers and a reconciliation report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, max_by, when

from tillstream.functions.numbers import total
from tillstream.plans.invoice_messages import publish_invoices
from tillstream.plans.loyalty import NOTIFICATION_SCHEMA, NOTIFICATION_TOPIC
from tillstream.registry import query
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sinks.streams import await_all, create_one_off_run
from tillstream.sources.tables import read_table
from tillstream.sources.topics import INVOICE_TOPIC, open_topics
from tillstream.streaming.flattening import (
    TOPIC_HEADER_FIELDS,
    flat_schema,
    start_topic_flattener,
)
from tillstream.streaming.loyalty import start_notifier

_COUNT_COLUMNS = ("messages", "line_items", "notifications", "units")


def reconcile_invoices(
    records: DataFrame, line_items: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Return message, line item, notification and unit counts and latest points per invoice number.

    The inputs are unioned and aggregated once, so a frequently resent invoice does not cause skew.
    """
    invoice_number = col("msg_key").cast("string").alias("invoice_number")
    one = lit(1)
    points = from_json(col("msg_value").cast("string"), NOTIFICATION_SCHEMA)[
        "EarnedLoyaltyPoints"
    ]
    points = when(col("msg_key").isNotNull(), points).alias("points")
    line_item_metrics = line_items.select("InvoiceNumber", one, "ItemQty")
    line_item_metrics = line_item_metrics.toDF("invoice_number", "line_items", "units")
    notification_metrics = notifications.select(
        invoice_number, one.alias("notifications"), "msg_offset", points
    )
    return (
        records.select(invoice_number, one.alias("messages"))
        .unionByName(line_item_metrics, allowMissingColumns=True)
        .unionByName(notification_metrics, allowMissingColumns=True)
        .groupBy("invoice_number")
        .agg(
            *(total(name).alias(name) for name in _COUNT_COLUMNS),
            max_by("points", "msg_offset").alias("last_points"),
        )
    )


@query
def invoice_publish_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored invoices, run the flattener and notifier, and reconcile the outputs."""
    folder, run = create_one_off_run(spark, "invoice-round-trip")
    publish_invoices(read_table(spark, data_dir, "invoices"), f"{folder}/invoices")

    topics = open_topics(spark, f"{folder}/invoices")
    records = topics.stream(INVOICE_TOPIC)
    flattener = start_topic_flattener(
        records, f"{folder}/line_items", run.branch("flattener")
    )
    notifier = start_notifier(
        records, f"{folder}/notifications", run.branch("notifier")
    )
    await_all([flattener, notifier])

    return reconcile_invoices(
        topics.read(INVOICE_TOPIC),
        spark.read.json(
            f"{folder}/line_items", flat_schema(TOPIC_HEADER_FIELDS, INVOICE_SCHEMA)
        ),
        open_topics(spark, f"{folder}/notifications").read(NOTIFICATION_TOPIC),
    )
