"""Shared logistic regression helpers for the models in this package."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tillstream.schemas import DOUBLE


def fit_classifier(
    train_df: DataFrame,
    feature_stages: Sequence[Transformer],
    classifier: LogisticRegression,
) -> PipelineModel:
    """Fit feature stages and a classifier on training data with a ``label`` of 0 or 1.

    If either class is missing, return a constant model that predicts the smoothed base rate.
    """
    num_rows, num_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        base_rate = (num_positives + 1) / (num_rows + 2)
        statement = (
            f"SELECT *, CAST({base_rate} AS DOUBLE) AS probability FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=statement)])
    return Pipeline(stages=[*feature_stages, classifier]).fit(train_df)


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``probability`` column with the predicted probability of the positive class."""
    scored = model.transform(df)
    if scored.schema["probability"].dataType != DOUBLE:
        scored = scored.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return scored.select(*df.columns, "probability")
