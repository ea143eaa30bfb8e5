"""Anomaly detection on daily cashier refunds, voids, price overrides and loyalty card use."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    lit,
    ln,
    min_by,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
)

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import HALF_CENT, array_size_or_zero, total
from tillstream.operators.joins import join_lookup
from tillstream.operators.nested import prune_array_fields
from tillstream.operators.running import with_row_numbers
from tillstream.registry import query
from tillstream.sources.invoices import (
    current_invoices,
    read_current_invoices,
    sale_day,
    explode_sold_items,
)
from tillstream.sources.tables import read_table
from tillstream.workspace import materialize

CASHIER_DAY_KEY = ["store_id", "cashier_id", "sale_day"]

# Maps each event count column to its trial count column (the denominator of its rate).
SIGNALS = {
    "refunds": "invoices",
    "voids": "invoices",
    "price_overrides": "priced_lines",
    "card_repeats": "invoices",
}

_COMMON_PRICE_MIN_SHARE = 0.1


def aggregate_cashier_days(invoices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate the event and trial counts in :data:`SIGNALS` per cashier and day.

    A void has a total of 0, or a null total and no lines. An override is a price that matches
    neither the list price nor one commonly charged by multiple cashiers that week, such as a
    promotional price. ``card_repeats`` counts repeat uses of the day's most used card, which can
    indicate a cashier collecting customers' loyalty points.
    """
    columns = [
        "invoice_number",
        "store_id",
        "cashier_id",
        "created_time",
        "customer_card_no",
    ]
    valid = invoices.where(
        all_not_null("store_id", "cashier_id") & (col("created_time") > 0)
    )
    items = prune_array_fields("invoice_line_items", ["item_code", "item_price"])
    valid = materialize(
        valid.select(*columns, "total_amount", items.alias("invoice_line_items"))
    )
    amount = col("total_amount")
    is_void = coalesce(amount == 0, array_size_or_zero("invoice_line_items") == 0)
    daily_counts = (
        valid.groupBy("store_id", "cashier_id", sale_day(), "customer_card_no")
        .agg(
            count("*").alias("invoices"),
            count_if(amount < 0).alias("refunds"),
            count_if(is_void).alias("voids"),
            greatest(count("customer_card_no") - 1, lit(0)).alias("card_repeats"),
        )
        .groupBy(*CASHIER_DAY_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("invoices", "refunds", "voids")),
            F.max("card_repeats").alias("card_repeats"),
        )
    )
    joined = daily_counts.join(
        _count_price_overrides(valid, catalog), CASHIER_DAY_KEY, "left"
    )
    return joined.fillna(0, ["priced_lines", "price_overrides"])


def _count_price_overrides(invoices: DataFrame, catalog: DataFrame) -> DataFrame:
    header = ["invoice_number", "store_id", "cashier_id", sale_day()]
    lines = explode_sold_items(invoices, header, ["item_price"]).where(
        all_not_null("item_price")
    )
    lines = lines.withColumn("week", trunc("sale_day", "week"))

    price_key = ["item_code", "week", "item_price"]
    cashier_hash = xxhash64("store_id", "cashier_id")
    share = col("lines") / F.sum("lines").over(Window.partitionBy("item_code", "week"))
    is_common_price = col("has_several_cashiers") & (share >= _COMMON_PRICE_MIN_SHARE)
    is_list_price = F.abs(col("item_price") - col("list_price")) <= HALF_CENT
    prices = (
        lines.groupBy(*price_key)
        .agg(
            count("*").alias("lines"),
            (F.min(cashier_hash) < F.max(cashier_hash)).alias("has_several_cashiers"),
        )
        .join(catalog.where(all_not_null("list_price")), "item_code")
        .select(*price_key, (~is_common_price & ~is_list_price).alias("is_override"))
    )
    return (
        join_lookup(lines, prices, price_key, spread=["invoice_number"])
        .groupBy(*CASHIER_DAY_KEY)
        .agg(
            count("*").alias("priced_lines"),
            count_if("is_override").alias("price_overrides"),
        )
    )


def compute_baseline_rates(
    cashier_days: DataFrame, prior_trials: float = 200.0
) -> DataFrame:
    """Compute per-store signal rates, shrinking low-volume stores towards the chain-wide rate."""
    count_columns = sorted({*SIGNALS, *SIGNALS.values()})
    chain_totals = cashier_days.agg(
        *(total(name).alias(name) for name in count_columns)
    ).first()

    def smoothed_rate(signal: str, trials_col: str) -> Column:
        prior_events = (
            prior_trials * (chain_totals[signal] + 1) / (chain_totals[trials_col] + 2)
        )
        return (F.sum(signal) + prior_events) / (F.sum(trials_col) + prior_trials)

    rates = [
        smoothed_rate(name, trials).alias(f"{name}_rate")
        for name, trials in SIGNALS.items()
    ]
    return cashier_days.groupBy("store_id").agg(*rates)


def score_days(cashier_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, its top contributor ``main_signal`` and a global ``anomaly_rank``.

    Each signal's score is the binomial log-likelihood ratio of its observed rate against the
    baseline, or 0 if it does not exceed the baseline. Unlike a z-score, this does not overweight
    a single event on a low-volume day.
    """
    signal_scores = {
        f"_{name}": _log_likelihood_ratio(name, trials)
        for name, trials in SIGNALS.items()
    }
    top_signal = greatest(
        *(
            struct(col(f"_{name}").alias("score"), lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    scored = (
        join_lookup(cashier_days, rates, ["store_id"], spread=CASHIER_DAY_KEY)
        .withColumns(signal_scores)
        .select(
            *cashier_days.columns,
            sum(map(col, signal_scores)).alias("anomaly_score"),
            when(top_signal["score"] > 0, top_signal["name"]).alias("main_signal"),
        )
    )
    return with_row_numbers(
        scored, [desc("anomaly_score"), *CASHIER_DAY_KEY], "anomaly_rank"
    )


def _log_likelihood_ratio(signal: str, trials_col: str) -> Column:
    def log_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * ln(observed / expected)).otherwise(0.0)

    events, trials = col(signal), col(trials_col)
    expected_events = trials * col(f"{signal}_rate")
    ratio = log_term(events, expected_events) + log_term(
        trials - events, trials - expected_events
    )
    return when(events > expected_events, ratio).otherwise(0.0)


@query
def cashier_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cashier days by anomaly score against their store's baseline rates."""
    invoices = read_current_invoices(spark, data_dir)
    cashier_days = materialize(
        aggregate_cashier_days(invoices, read_table(spark, data_dir, "item_catalog"))
    )
    return score_days(cashier_days, compute_baseline_rates(cashier_days))


def build_watchlist(
    scored: DataFrame, expected_false_positives: float = 1.0
) -> DataFrame:
    """Summarize the cashiers with at least one day above the anomaly threshold.

    The threshold allows about ``expected_false_positives`` days in total to be flagged by chance.
    A log-likelihood ratio exceeds ``x`` by chance about once in ``e ** x`` tests, so the threshold
    rises with the number of days and signals tested (a multiple testing correction).
    """
    num_tests = len(SIGNALS) * max(scored.count(), 1)
    flagged = scored.where(
        col("anomaly_score") > math.log(num_tests / expected_false_positives)
    )
    return flagged.groupBy("store_id", "cashier_id").agg(
        count("*").alias("flagged_days"),
        min_by("sale_day", "anomaly_rank").alias("worst_day"),
        F.max("anomaly_score").alias("worst_score"),
        array_join(sort_array(collect_set("main_signal")), ",").alias("signals"),
    )


@query
def outlet_cashier_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cashiers to audit at the high-volume outlets, with their most anomalous day."""
    invoices = current_invoices(read_table(spark, data_dir, "outlet_invoices"))
    cashier_days = materialize(
        aggregate_cashier_days(invoices, read_table(spark, data_dir, "item_catalog"))
    )
    return build_watchlist(
        materialize(score_days(cashier_days, compute_baseline_rates(cashier_days)))
    )
