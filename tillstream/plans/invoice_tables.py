"""Tables derived from stored invoices: line items, validated invoices, addresses and prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import HALF_CENT, array_size_or_zero
from tillstream.operators.nested import flatten
from tillstream.registry import query
from tillstream.schemas import STORED_LINE_ITEM_SCHEMA
from tillstream.sinks.files import partition_overwrite_writer, write_table
from tillstream.sources.invoices import (
    read_current_invoices,
    sale_day,
    explode_sold_items,
)
from tillstream.sources.tables import read_table
from tillstream.workspace import new_path

_HEADER_COLUMNS = [
    "invoice_number",
    "created_time",
    "store_id",
    "pos_id",
    "customer_type",
    "payment_method",
    "delivery_type",
]
_REGION_COLUMNS = ["city", "state_name", "pin_code"]


def flatten_stored_invoices(invoices: DataFrame) -> DataFrame:
    """Return one row per line item, with the invoice header, delivery region and ``sale_day``."""
    region_cols = [f"delivery_address.{name}" for name in _REGION_COLUMNS]
    header_cols = ["arrival_id", *_HEADER_COLUMNS, *region_cols, sale_day()]
    return flatten(
        invoices, header_cols, "invoice_line_items", position="line_no"
    ).select(
        "arrival_id",
        "line_no",
        *_HEADER_COLUMNS,
        *_REGION_COLUMNS,
        *STORED_LINE_ITEM_SCHEMA.names,
        "sale_day",
    )


def backfill_line_items(invoices: DataFrame, output_path: str) -> DataFrame:
    """Write line items, overwriting only the input's ``sale_day`` partitions, and return the table.

    Invoices are repartitioned by day before flattening, so each header is shuffled only once.
    Rebalancing splits a large day across several tasks and writes a small day to a single file.
    """
    rebalanced = invoices.withColumn("sale_day", sale_day()).hint(
        "rebalance", "sale_day"
    )
    line_items = flatten_stored_invoices(rebalanced)
    partition_overwrite_writer(line_items, "sale_day").parquet(output_path)
    return invoices.sparkSession.read.schema(line_items.schema).parquet(output_path)


def rejection_reasons() -> Column:
    """Return the comma-separated codes of a stored invoice's failed checks; empty if it is valid."""
    items = col("invoice_line_items")
    lines_total = aggregate(
        items, lit(0.0), lambda acc, item: acc + coalesce(item.total_value, lit(0.0))
    )

    def is_invalid_line(item: Column) -> Column:
        expected_total = item.item_price * item.item_qty
        return item.item_code.isNull() | _is_null_or_mismatched(
            expected_total, item.total_value
        )

    failure_conditions = {
        "no_number": col("invoice_number").isNull(),
        "no_time": col("created_time").isNull() | (col("created_time") <= 0),
        "no_items": array_size_or_zero(items) == 0,
        "bad_line": exists(items, is_invalid_line),
        "bad_count": ~col("number_of_items").eqNullSafe(array_size_or_zero(items)),
        "bad_total": _is_null_or_mismatched(
            col("total_amount"), coalesce(lines_total, lit(0.0))
        ),
    }
    return concat_ws(
        ",", *(when(condition, code) for code, condition in failure_conditions.items())
    )


def _is_null_or_mismatched(left: Column, right: Column) -> Column:
    return coalesce(F.abs(left - right) > HALF_CENT, lit(True))


def validate_invoices(
    invoices: DataFrame, accepted_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid invoices to the accepted table and quarantine the rest with their ``reasons``."""
    validated = invoices.withColumn("reasons", rejection_reasons())
    is_valid = col("reasons") == ""
    return (
        write_table(validated.where(is_valid).drop("reasons"), accepted_path),
        write_table(validated.where(~is_valid), quarantine_path),
    )


def address_book(invoices: DataFrame) -> DataFrame:
    """Return each card's latest delivery address and distinct PIN code count (``pin_codes``)."""
    delivery = struct("created_time", "arrival_id", "delivery_address")
    return (
        invoices.where(all_not_null("customer_card_no", "delivery_address"))
        .groupBy("customer_card_no", "delivery_address.pin_code")
        .agg(F.max(delivery).alias("latest"))
        .groupBy("customer_card_no")
        .agg(F.max("latest").alias("latest"), count("pin_code").alias("pin_codes"))
        .select(
            "customer_card_no",
            "latest.arrival_id",
            "latest.delivery_address.*",
            "pin_codes",
        )
    )


def daily_prices(invoices: DataFrame) -> DataFrame:
    """Return the most frequent price per item and day, breaking ties by lowest price."""
    most_frequent = F.min(struct(-col("count"), "item_price"))
    return (
        explode_sold_items(invoices, [sale_day()], ["item_price"])
        .where(all_not_null("sale_day", "item_price"))
        .groupBy("item_code", "sale_day", "item_price")
        .count()
        .groupBy("item_code", "sale_day")
        .agg(most_frequent["item_price"].alias("item_price"))
    )


def price_periods(invoices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of daily prices. ``valid_to`` is exclusive, or null if current."""
    item_window = Window.partitionBy("item_code").orderBy("sale_day")
    price_changed = ~col("item_price").eqNullSafe(lag("item_price").over(item_window))
    periods = (
        daily_prices(invoices)
        .withColumn("changed", price_changed)
        .withColumn("period", count_if("changed").over(item_window))
        .groupBy("item_code", "period", "item_price")
        .agg(F.min("sale_day").alias("valid_from"), count("*").alias("selling_days"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("item_code").orderBy("period")
    )
    return periods.select(
        "item_code",
        "valid_from",
        valid_to.alias("valid_to"),
        "item_price",
        "selling_days",
    )


@query
def invoice_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current invoices into a line item table for ad hoc analysis."""
    return flatten_stored_invoices(read_current_invoices(spark, data_dir))


@query
def invoice_flatten_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every stored invoice version into a line item table partitioned by day."""
    invoices = read_table(spark, data_dir, "invoices")
    return backfill_line_items(invoices, new_path(spark, "line-items"))


@query
def invoice_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split invoices into accepted and quarantine tables, and return each validation result."""
    output_dir = new_path(spark, "validated-invoices")
    invoices = read_table(spark, data_dir, "invoices")
    accepted, rejected = validate_invoices(
        invoices, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    validated = accepted.withColumn("reasons", lit("")).unionByName(rejected)
    is_valid = (col("reasons") == "").alias("valid")
    return validated.select("arrival_id", "invoice_number", is_valid, "reasons")


@query
def delivery_address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a flat table with the latest delivery address of each loyalty card."""
    addresses = address_book(read_table(spark, data_dir, "invoices"))
    return write_table(addresses, new_path(spark, "address-book"))


@query
def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each item's price history, derived from the prices charged on invoices."""
    periods = price_periods(read_current_invoices(spark, data_dir))
    return write_table(periods, new_path(spark, "price-history"))
