"""Classifier that predicts whether a respondent sought treatment from their other answers."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillstream.functions.nulls import all_not_null
from tillstream.models.classification import fit_classifier, with_probability
from tillstream.plans.survey_reports import distinct_responses
from tillstream.registry import query
from tillstream.schemas import QUESTIONS
from tillstream.sources.tables import read_table
from tillstream.workspace import materialize, new_path

_ANSWER_COLUMNS = [question for question in QUESTIONS if question != "treatment"]
_INPUT_COLUMNS = ["age", "gender", "country", "state_code", *_ANSWER_COLUMNS]

_CLEAN_RESPONDENT_SQL = """
SELECT *,
    CASE WHEN age BETWEEN 15 AND 99 THEN CAST(age DIV 10 AS STRING) END AS age_decade,
    lower(trim(gender)) AS gender_key,
    lower(trim(country)) AS country_key
FROM __THIS__
"""


def labelled_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated responses with model inputs and a ``label`` (Yes=1, No=0, else null)."""
    label = when(col("treatment") == "Yes", 1).when(col("treatment") == "No", 0)
    return distinct_responses(
        responses.withColumn("label", label), "label", *_INPUT_COLUMNS
    )


def train_treatment_model(responses: DataFrame) -> PipelineModel:
    """Fit a sparse logistic regression on hashed answers.

    Feature hashing needs no vocabulary, so free-text and unseen values need no special handling.
    Regularization scales with the inverse square root of the sample size to limit overfitting on
    small samples.
    """
    train_df = materialize(labelled_responses(responses).where(all_not_null("label")))
    feature_columns = [
        "age_decade",
        "gender_key",
        "country_key",
        "state_code",
        *_ANSWER_COLUMNS,
    ]
    feature_stages = [
        SQLTransformer(statement=_CLEAN_RESPONDENT_SQL),
        FeatureHasher(
            inputCols=feature_columns, outputCol="features", numFeatures=2**13
        ),
    ]
    reg_param = 0.75 / max(train_df.count(), 1) ** 0.5
    classifier = LogisticRegression(
        regParam=reg_param, elasticNetParam=0.9, maxIter=25, tol=1e-4
    )
    return fit_classifier(train_df, feature_stages, classifier)


def score_responses(model: PipelineModel, responses: DataFrame) -> DataFrame:
    """Return ``(response_id, label, probability)``. The label is not used for scoring."""
    scored = with_probability(model, labelled_responses(responses))
    return scored.select("response_id", "label", "probability")


@query
def survey_treatment_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 10, tzinfo=UTC),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a treatment model, then score responses submitted at or after the cutoff."""
    responses = read_table(spark, data_dir, "survey_responses")
    is_before_cutoff = col("submitted_at") < lit(cutoff)
    model = train_treatment_model(responses.where(is_before_cutoff))
    model.save(model_path or new_path(spark, "treatment-model"))
    return score_responses(model, responses.where(~is_before_cutoff))
