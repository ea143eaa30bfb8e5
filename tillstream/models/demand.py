"""Forecasting of daily invoice counts per store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
    weekday,
)

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import floor_div
from tillstream.registry import query
from tillstream.sources.invoices import read_current_invoices, sale_day
from tillstream.workspace import materialize


def daily_demand(invoices: DataFrame) -> DataFrame:
    """Count invoices per store and day as ``demand``. Days without invoices are omitted."""
    valid = invoices.where(all_not_null("store_id", "created_time"))
    return valid.groupBy("store_id", sale_day()).agg(count("*").alias("demand"))


def fit_weekday_rates(
    demand: DataFrame,
    first_day: date,
    weeks: int,
    weekly_decay: float = 0.8,
    prior_invoices: float = 50.0,
) -> DataFrame:
    """Fit a ``forecast`` per store and ``weekday`` on the weeks before ``first_day``.

    The forecast is the store's exponentially weighted weekly demand times the weekday's share of
    the week. The share is smoothed towards the chain-wide share with a pseudo-count of
    ``prior_invoices``, which stabilizes small stores and has little effect on large ones.
    """
    weeks_ago = floor_div(datediff(lit(first_day), "sale_day") - 1, 7)
    weight = F.pow(lit(weekly_decay), weeks_ago) / sum(
        weekly_decay**lag for lag in range(weeks)
    )
    history = (
        demand.where(weeks_ago.between(0, weeks - 1))
        .groupBy("store_id", weekday("sale_day").alias("weekday"))
        .agg(
            F.sum("demand").alias("demand"),
            F.sum(weight * col("demand")).alias("weighted"),
        )
    )
    totals = dict(history.groupBy("weekday").sum("demand").take(7))
    priors = [
        prior_invoices * totals.get(day, 0) / max(sum(totals.values()), 1)
        for day in range(7)
    ]
    smoothed_demand = coalesce("demand", lit(0)) + lit(priors)[col("weekday")]
    share = smoothed_demand / (col("store_demand") + prior_invoices)
    return (
        history.groupBy("store_id")
        .agg(F.sum("weighted").alias("level"), F.sum("demand").alias("store_demand"))
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .join(history, ["store_id", "weekday"], "left")
        .select("store_id", "weekday", (col("level") * share).alias("forecast"))
    )


def forecast_demand(
    invoices: DataFrame, first_day: date, days: int = 14, training_weeks: int = 10
) -> DataFrame:
    """Forecast demand from ``first_day``, alongside ``actual`` demand and a ``baseline``.

    The baseline is a seasonal naive forecast that repeats the last week before ``first_day``.
    """
    demand = materialize(daily_demand(invoices))
    days_ahead = col("days_ahead")
    weekday_offset = pmod(col("weekday") - first_day.weekday(), lit(7))
    forecasts = (
        fit_weekday_rates(demand, first_day, training_weeks)
        .withColumn(
            "days_ahead", explode(sequence(weekday_offset, lit(days + 6), lit(7)))
        )
        .where(days_ahead < days)
        .withColumn("sale_day", date_add(lit(first_day), days_ahead))
        .withColumn("baseline_day", date_add(lit(first_day), weekday_offset - 7))
    )
    actuals = demand.toDF("store_id", "sale_day", "actual")
    baselines = demand.toDF("store_id", "baseline_day", "baseline")
    return (
        forecasts.join(actuals, ["store_id", "sale_day"], "left")
        .join(baselines, ["store_id", "baseline_day"], "left")
        .fillna(0, ["actual", "baseline"])
        .select("store_id", "sale_day", "actual", "baseline", "forecast")
    )


@query
def store_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 3, 17)
) -> DataFrame:
    """Forecast each store's daily invoice count for two weeks from the previous ten weeks."""
    return forecast_demand(read_current_invoices(spark, data_dir), first_day)
