"""Lapse (churn) model that predicts which loyalty cards will go unused in the coming weeks."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, when

from tillstream.functions.nulls import all_not_null
from tillstream.models.classification import fit_classifier, with_probability
from tillstream.registry import query
from tillstream.sources.invoices import read_current_invoices, sale_day
from tillstream.workspace import materialize, new_path

HORIZON_DAYS = 28

# Idleness saturates after a few years, because a till timestamp of 0 gives decades of idle days.
_FEATURES_SQL = """
SELECT *, sqrt(idle_days / (idle_days + 365.0)) AS idleness, ln(1 + recent_visits) AS activity
FROM __THIS__
"""


def card_visits(invoices: DataFrame) -> DataFrame:
    """Return the distinct days on which each card was used."""
    card_days = invoices.select("customer_card_no", sale_day())
    return card_days.where(all_not_null("customer_card_no", "sale_day")).distinct()


def build_card_features(
    visits: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build features as of the cutoff and the ``lapsed`` label for each card used before it."""
    days_ago = datediff(lit(cutoff), "sale_day")
    return (
        visits.groupBy("customer_card_no")
        .agg(
            F.min(when(days_ago > 0, days_ago)).alias("idle_days"),
            count_if(days_ago.between(1, horizon_days)).alias("recent_visits"),
            (count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
        )
        .where(all_not_null("idle_days"))
    )


def train_lapse_model(
    visits: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> PipelineModel:
    """Train on a snapshot one horizon before the cutoff to avoid leaking future data."""
    card_features = build_card_features(
        visits, cutoff - timedelta(days=horizon_days), horizon_days
    )
    train_df = materialize(card_features.withColumn("label", col("lapsed").cast("int")))
    feature_stages = [
        SQLTransformer(statement=_FEATURES_SQL),
        VectorAssembler(inputCols=["idleness", "activity"], outputCol="features"),
    ]
    return fit_classifier(
        train_df, feature_stages, LogisticRegression(regParam=0.001, tol=1e-4)
    )


@query
def card_lapse_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 3, 3),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a lapse model, then predict each card's probability of four inactive weeks."""
    visits = materialize(card_visits(read_current_invoices(spark, data_dir)))
    model = train_lapse_model(visits, cutoff)
    model.save(model_path or new_path(spark, "lapse-model"))
    scored = with_probability(model, build_card_features(visits, cutoff))
    return scored.select("customer_card_no", "idle_days", "lapsed", "probability")
