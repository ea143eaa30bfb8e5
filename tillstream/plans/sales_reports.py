"""Sales reports. Inputs must be current invoices, deduplicated by invoice number."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
    ln,
    lower,
    regr_intercept,
    regr_slope,
    trim,
    trunc,
    unix_date,
    when,
)

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import cents, total
from tillstream.functions.text import ascii_upper
from tillstream.operators.nested import flatten
from tillstream.operators.ranking import top_n_per_key
from tillstream.registry import query
from tillstream.sources.invoices import (
    read_current_invoices,
    sale_day,
    explode_sold_items,
)

PAYMENT_METHODS = ("CASH", "CARD", "WALLET")


def region_rollup(invoices: DataFrame) -> DataFrame:
    """Roll up delivered invoices, line items and revenue by pin code, city, state and overall."""
    region_cols = ["state_name", "city", "pin_code"]
    delivered = invoices.where(all_not_null("delivery_address"))
    address_cols = [f"delivery_address.{name}" for name in region_cols]

    # Each invoice has one address, so counting first line items avoids a distinct count.
    pin_totals = (
        flatten(
            delivered,
            address_cols,
            "invoice_line_items",
            ["total_value"],
            position="line_no",
        )
        .groupBy(*region_cols)
        .agg(
            count_if(col("line_no") == 1).alias("invoices"),
            count("*").alias("line_items"),
            total("total_value").alias("revenue"),
        )
    )
    measures = ["invoices", "line_items", "revenue"]
    level = lit(["pin", "city", "state", "all"])[bit_count(grouping_id())]
    rolled_up = pin_totals.rollup(*region_cols).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in measures)
    )
    return rolled_up.select("level", *region_cols, *measures)


def tax_report(invoices: DataFrame) -> DataFrame:
    """Sum revenue and taxes per store and month, in integer cents to keep the totals exact."""
    amount_cols = {
        "total": "total_amount",
        "cgst": "cgst",
        "sgst": "sgst",
        "cess": "cess",
    }
    return invoices.groupBy(
        "store_id", trunc(sale_day(), "month").alias("month_start")
    ).agg(
        count("*").alias("invoices"),
        *(
            total(cents(col(name))).alias(f"{label}_cents")
            for label, name in amount_cols.items()
        ),
        count_if(~all_not_null(*amount_cols.values())).alias("incomplete"),
    )


def settle_tills(invoices: DataFrame) -> DataFrame:
    """Sum each till's daily revenue by payment method, ignoring the method's case and padding."""
    normalized_method = ascii_upper(trim("payment_method"))
    method_category = when(
        normalized_method.isin(*PAYMENT_METHODS), lower(normalized_method)
    ).otherwise("other")

    def sum_payments(method: str) -> Column:
        return total(when(col("method") == method, col("total_amount"))).alias(method)

    return (
        invoices.withColumn("method", method_category)
        .groupBy("store_id", "pos_id", sale_day())
        .agg(
            count("*").alias("invoices"),
            count_if(col("total_amount") < 0).alias("refunds"),
            *(sum_payments(method.lower()) for method in (*PAYMENT_METHODS, "other")),
        )
    )


def revenue_trend(invoices: DataFrame) -> DataFrame:
    """Compute daily revenue per store, with a moving average and lag of seven calendar days."""
    daily_revenue = (
        invoices.where(all_not_null("store_id", "created_time"))
        .groupBy("store_id", sale_day())
        .agg(total("total_amount").alias("revenue"))
    )
    store_window = Window.partitionBy("store_id").orderBy(unix_date("sale_day"))
    return daily_revenue.withColumns(
        {
            "average_7d": F.sum("revenue").over(store_window.rangeBetween(-6, 0)) / 7,
            "week_before": F.sum("revenue").over(store_window.rangeBetween(-7, -7)),
        }
    )


def best_sellers(invoices: DataFrame, per_store: int = 10) -> DataFrame:
    """Return each store's top items by units sold, net of returns."""
    sales = (
        explode_sold_items(invoices, ["store_id"], ["item_qty", "total_value"])
        .groupBy("store_id", "item_code")
        .agg(total("item_qty").alias("units"), total("total_value").alias("revenue"))
    )
    ranked = top_n_per_key(
        sales, ["store_id"], [desc("units"), "item_code"], per_store, "item_rank"
    )
    return ranked.select("store_id", "item_rank", "item_code", "units", "revenue")


def price_elasticity(invoices: DataFrame, min_lines: int = 10) -> DataFrame:
    """Regress ln(quantity) on ln(price) by least squares for each item sold at multiple prices."""
    price = col("item_price")
    quantity = col("item_qty")
    return (
        explode_sold_items(invoices, fields=["item_price", "item_qty"])
        .where((price > 0) & (quantity > 0))
        .select(
            "item_code", "item_price", ln(quantity).alias("y"), ln(price).alias("x")
        )
        .groupBy("item_code")
        .agg(
            count("*").alias("line_items"),
            F.round(regr_slope("y", "x"), 6).alias("elasticity"),
            F.round(regr_intercept("y", "x"), 6).alias("intercept"),
            (F.min(price) < F.max(price)).alias("price_varies"),
        )
        .where(col("price_varies") & (col("line_items") >= min_lines))
        .drop("price_varies")
    )


@query
def delivery_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery totals by pin code, with subtotals for cities and states."""
    return region_rollup(read_current_invoices(spark, data_dir))


@query
def monthly_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, CGST, SGST and cess per store and month, exact to the cent."""
    return tax_report(read_current_invoices(spark, data_dir))


@query
def till_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each till's daily totals for cash, card, wallet and other payments."""
    return settle_tills(read_current_invoices(spark, data_dir))


@query
def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue with its 7-day moving average and prior-week value."""
    return revenue_trend(read_current_invoices(spark, data_dir))


@query
def top_items_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items for each store."""
    return best_sellers(read_current_invoices(spark, data_dir))


@query
def item_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each item."""
    return price_elasticity(read_current_invoices(spark, data_dir))
