"""Sales in event-time windows: hourly revenue per store and sliding demand per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    timestamp_millis,
    try_multiply,
    try_subtract,
    unix_micros,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import total
from tillstream.functions.time import HOUR_MS
from tillstream.operators.nested import flatten
from tillstream.registry import query
from tillstream.schemas import (
    DOUBLE,
    INVOICE_ARRIVAL_SCHEMA,
    LINE_ITEM_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    project_schema,
    struct_schema,
)
from tillstream.sinks.streams import (
    StreamRun,
    create_one_off_run,
    start_foreach_batch,
    start_upsert_sink,
)
from tillstream.sinks.tables import AppendTable, KeyedTable
from tillstream.sources.invoices import decode_records
from tillstream.sources.tables import stream_table
from tillstream.sources.topics import INVOICE_TOPIC, stored_topics

_STORE_HOUR_KEY = ["store_id", "window_start"]
_QUANTITIES_SCHEMA = struct_schema(
    InvoiceLineItems=ArrayType(
        project_schema(LINE_ITEM_SCHEMA, ["ItemCode", "ItemQty"])
    )
)


def hourly_revenue(spark: SparkSession, output: str) -> KeyedTable:
    """Return the totals table written by :func:`start_hourly_revenue`, including open windows."""
    schema = struct_schema(
        store_id=STRING, window_start=TIMESTAMP, invoices=LONG, revenue=DOUBLE
    )
    clustering_key = unix_seconds("window_start")
    return KeyedTable(
        spark, f"{output}/totals", schema, _STORE_HOUR_KEY, clustering_key
    )


def arrival_quarantine_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of arrivals quarantined by :func:`start_hourly_revenue`."""
    return AppendTable(spark, f"{output}/set_aside", INVOICE_ARRIVAL_SCHEMA)


def start_hourly_revenue(
    arrivals: DataFrame, output: str, run: StreamRun, tolerance_hours: int = 24
) -> StreamingQuery:
    """Aggregate invoices and revenue per store and event-time hour, regardless of arrival order.

    An arrival is quarantined if ``created_time`` is null or differs from ``landed_at`` by more than
    ``tolerance_hours``. No window state is held in memory between batches: each batch reads back
    only the hours it updates, so closed windows add no cost. A watermark would also evict state,
    but would silently drop the older files of a backlog.
    """
    totals = hourly_revenue(arrivals.sparkSession, output)
    quarantine = arrival_quarantine_table(arrivals.sparkSession, output)
    event_time_ms = col("created_time")
    time_diff_us = try_subtract(
        try_multiply(event_time_ms, lit(1000)), unix_micros("landed_at")
    )
    tolerance_us = tolerance_hours * HOUR_MS * 1000
    is_within_tolerance = time_diff_us.between(-tolerance_us, tolerance_us).eqNullSafe(
        True
    )
    window_start = timestamp_millis(event_time_ms - pmod(event_time_ms, lit(HOUR_MS)))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(batch.where(~is_within_tolerance), batch_id)
        sales = batch.where(is_within_tolerance).select(
            "store_id", window_start, lit(1), "total_amount"
        )
        sales = sales.toDF(*totals.schema.names)
        combined = sales.unionByName(
            totals.lookup(sales.select(*_STORE_HOUR_KEY), before=batch_id)
        )
        sums = [total(name).alias(name) for name in ("invoices", "revenue")]
        totals.upsert(combined.groupBy(*_STORE_HOUR_KEY).agg(*sums), batch_id)

    return start_foreach_batch(arrivals, apply_batch, output, "hourly-revenue", run)


def item_demand(spark: SparkSession, output: str) -> KeyedTable:
    """Return the totals table written by :func:`start_item_demand`, including open windows."""
    schema = struct_schema(
        window_start=TIMESTAMP, item_code=STRING, line_items=LONG, units=LONG
    )
    return KeyedTable(spark, output, schema, ["window_start", "item_code"])


def start_item_demand(
    records: DataFrame,
    output: str,
    run: StreamRun,
    length: str = "24 hours",
    slide: str = "6 hours",
    lateness: str | None = None,
) -> StreamingQuery:
    """Aggregate line item counts and units per item over sliding windows of ``msg_time``.

    By default every window stays open. A ``lateness`` such as ``"7 days"`` sets a watermark, which
    bounds the state by closing older windows and dropping late records for them.
    """
    if lateness:
        records = records.withWatermark("msg_time", lateness)
    demand = (
        flatten(
            decode_records(records, _QUANTITIES_SCHEMA),
            ["msg_time"],
            "invoice.InvoiceLineItems",
        )
        .where(all_not_null("ItemCode"))
        .groupBy(window("msg_time", length, slide), col("ItemCode").alias("item_code"))
        .agg(count("*").alias("line_items"), total("ItemQty").alias("units"))
        .withColumn("window_start", col("window.start"))
    )
    return start_upsert_sink(
        demand, item_demand(records.sparkSession, output), "item-demand", run
    )


@query
def store_revenue_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly revenue per store from the arrival stream, for invoices up to a day late."""
    output, run = create_one_off_run(spark, "hourly-revenue")
    start_hourly_revenue(
        stream_table(spark, data_dir, "invoices"), output, run
    ).awaitTermination()
    return hourly_revenue(spark, output).read()


@query
def item_demand_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per item from the invoice topic, in 24-hour windows sliding by 6 hours."""
    records = stored_topics(spark, data_dir).stream(INVOICE_TOPIC)
    output, run = create_one_off_run(spark, "item-demand")
    start_item_demand(records, output, run).awaitTermination()
    return item_demand(spark, output).read()
