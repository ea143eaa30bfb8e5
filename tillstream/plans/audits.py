"""Per-store amount quantiles, outlier detection and audit sampling for current invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    percentile_approx,
    try_divide,
    xxhash64,
)

from tillstream.functions.nulls import all_not_null
from tillstream.operators.joins import join_lookup, join_null_safe
from tillstream.operators.medians import exact_medians
from tillstream.operators.ranking import top_n_per_key
from tillstream.registry import query
from tillstream.sources.invoices import read_current_invoices
from tillstream.workspace import materialize


def amount_quantiles(invoices: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate each store's p50, p90 and p99 totals, within a rank error of ``1 / accuracy``."""
    percentiles = [50, 90, 99]
    estimates = percentile_approx(
        "total_amount", [p / 100 for p in percentiles], accuracy
    )
    return (
        invoices.where(all_not_null("total_amount"))
        .groupBy("store_id")
        .agg(
            count("*").alias("invoices"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def amount_outliers(invoices: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return invoices over ``threshold`` median absolute deviations (MAD) from their store median.

    Both the median and the MAD are exact. Stores with a MAD of 0 are excluded because their scores
    are undefined.
    """
    store_key = ["store_id"]
    spread = ["invoice_number"]
    amounts = materialize(
        invoices.where(all_not_null("store_id", "total_amount")).select(
            *spread, *store_key, "total_amount"
        )
    )
    medians = exact_medians(amounts, store_key, "total_amount", "store_median", spread)
    deviation = col("total_amount") - col("store_median")
    deviations = join_lookup(amounts, medians, store_key, spread).withColumn(
        "distance", F.abs(deviation)
    )

    store_mads = exact_medians(deviations, store_key, "distance", "store_mad", spread)
    score = try_divide(deviation, "store_mad")
    return (
        join_lookup(deviations, store_mads, store_key, spread)
        .where(F.abs(score) > threshold)
        .select(*amounts.columns, "store_median", "store_mad", score.alias("score"))
    )


def audit_sample(
    invoices: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` invoices per store, with sampling weights.

    ``weight`` is the number of invoices each sampled row represents. Sampling takes the lowest
    hashes of the seed and invoice number, so it is deterministic regardless of row order,
    partitioning or task retries.
    """
    population = materialize(
        invoices.select("invoice_number", "store_id", "total_amount")
    )
    sort_key = xxhash64(lit(seed), "invoice_number")
    sample = top_n_per_key(
        population, ["store_id"], [sort_key, "invoice_number"], sample_size, "draw_no"
    )
    store_counts = population.groupBy("store_id").count()
    weight = col("count") / least("count", lit(sample_size))
    sample_with_counts = join_null_safe(sample, store_counts, ["store_id"])
    return sample_with_counts.select(*population.columns, weight.alias("weight"))


@query
def invoice_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of invoice totals per store."""
    return amount_quantiles(read_current_invoices(spark, data_dir))


@query
def invoice_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose total is an outlier for their store."""
    return amount_outliers(read_current_invoices(spark, data_dir))


@query
def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 25 invoices per store."""
    return audit_sample(read_current_invoices(spark, data_dir))
