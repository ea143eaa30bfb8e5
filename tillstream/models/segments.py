"""Segmentation of loyalty cards by purchase frequency, spend and basket size."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import total
from tillstream.registry import query
from tillstream.sources.invoices import line_count, read_current_invoices
from tillstream.workspace import materialize, new_path

_FEATURES_SQL = """
SELECT *,
    ln(1 + invoices) AS frequency,
    ln(1 + greatest(spend, 0)) AS worth,
    ln(1 + mean_lines) AS breadth
FROM __THIS__
"""


def build_card_profiles(invoices: DataFrame) -> DataFrame:
    """Aggregate each card's invoice count, total spend and mean lines per invoice."""
    return (
        invoices.where(all_not_null("customer_card_no"))
        .groupBy("customer_card_no")
        .agg(
            count("*").alias("invoices"),
            total("total_amount").alias("spend"),
            avg(line_count()).alias("mean_lines"),
        )
    )


def train_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> PipelineModel:
    """Fit k-means on standardized log features. The model adds ``segment`` to card profiles."""
    if profiles.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")]
        )
    stages = [
        SQLTransformer(statement=_FEATURES_SQL),
        VectorAssembler(
            inputCols=["frequency", "worth", "breadth"], outputCol="unscaled"
        ),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
        ),
    ]
    return Pipeline(stages=stages).fit(profiles)


@query
def customer_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Assign each card to one of five segments and save the fitted pipeline for new cards."""
    profiles = materialize(build_card_profiles(read_current_invoices(spark, data_dir)))
    model = train_segments(profiles)
    model.save(model_path or new_path(spark, "segment-model"))
    return model.transform(profiles).select(*profiles.columns, "segment")
