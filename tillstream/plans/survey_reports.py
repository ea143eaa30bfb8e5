"""Reports on the exported responses to the workplace health survey."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    first,
    grouping_id,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tillstream.plans.survey_uploads import AGE_LIMIT
from tillstream.registry import query
from tillstream.schemas import QUESTIONS
from tillstream.sources.tables import read_table

SKIPPED_ANSWER = "NA"


def distinct_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Select and deduplicate ``response_id`` and the given columns; exports may repeat rows."""
    return responses.select("response_id", *columns).distinct()


def young_respondents(responses: DataFrame, age_limit: int = AGE_LIMIT) -> DataFrame:
    """Return age, gender, country and state for every row with an age below ``age_limit``."""
    filtered = responses.where(col("age") < age_limit)
    return filtered.select("age", "gender", "country", "state_code")


def answer_distribution(
    responses: DataFrame, questions: Sequence[str] = QUESTIONS
) -> DataFrame:
    """Count responses per country, question and answer, with their share of the country total."""
    counts = (
        distinct_responses(responses, "country", *questions)
        .unpivot("country", list(questions), "question", "answer")
        .groupBy("country", "question", "answer")
        .agg(count("*").alias("responses"))
    )
    country_total = F.sum("responses").over(Window.partitionBy("country", "question"))
    return counts.withColumn("share", col("responses") / country_total)


def treatment_cube(responses: DataFrame) -> DataFrame:
    """Compute the treatment rate over a cube of country, age band and company size.

    ``rolled_up`` is the grouping ID, a bitmask of aggregated dimensions: 4, 2 and 1 respectively.
    """
    age = col("age")
    age_band = when(age < AGE_LIMIT, f"under_{AGE_LIMIT}").when(
        age >= AGE_LIMIT, f"{AGE_LIMIT}_plus"
    )
    dimensions = ["country", "age_band", "no_employees"]
    measures = ["responses", "answered", "treated"]

    # Pre-aggregate so the cube's eightfold expansion applies to groups, not individual responses.
    counts = (
        distinct_responses(responses, "country", "age", "no_employees", "treatment")
        .withColumn("age_band", age_band)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("responses"),
            count_if(col("treatment").isin("Yes", "No")).alias("answered"),
            count_if(col("treatment") == "Yes").alias("treated"),
        )
    )
    cube = counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures),
    )
    rate = try_divide("treated", "answered").alias("treated_rate")
    return cube.select("rolled_up", *dimensions, *measures, rate)


def answer_association(
    responses: DataFrame, questions: Sequence[str] = QUESTIONS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V per question pair, excluding skipped answers.

    All contingency tables are built in one pass. Both statistics are null when a question has
    fewer than two distinct answers.
    """
    questions = sorted(questions)
    pair_key = ["index_a", "index_b"]
    observed = col("count")

    def marginal_total(*answer_cols: str) -> Column:
        return (
            F.sum(observed)
            .over(Window.partitionBy(*pair_key, *answer_cols))
            .cast("decimal(19,0)")
        )

    cells = (
        _contingency_cells(responses, questions)
        .repartition(*pair_key)
        .withColumns(
            {
                "size": marginal_total(),
                "margins": marginal_total("answer_a") * marginal_total("answer_b"),
            }
        )
    )
    expected = col("margins").cast("double") / col("size")
    sample_size = first("size")

    # Empty cells contribute their expected counts: the sample size minus those of the other cells.
    empty_cell_term = (sample_size * sample_size - F.sum("margins")).cast(
        "double"
    ) / sample_size
    chi_square = F.sum((observed - expected) ** 2 / expected) + empty_cell_term
    min_dof = least(count_distinct("answer_a"), count_distinct("answer_b")) - 1
    statistics = cells.groupBy(*pair_key).agg(
        F.sum(observed).alias("responses"),
        when(min_dof > 0, chi_square).alias("chi_square"),
        sqrt(try_divide(chi_square, sample_size * min_dof)).alias("cramers_v"),
    )

    indexed_pairs = [
        (i, j, a, b) for (i, a), (j, b) in combinations(enumerate(questions), 2)
    ]
    columns = [lit(list(column)) for column in zip(*indexed_pairs)]
    all_pairs = responses.sparkSession.tvf.inline(arrays_zip(*columns))
    return (
        all_pairs.toDF(*pair_key, "question_a", "question_b")
        .join(statistics, pair_key, "left")
        .fillna({"responses": 0})
        .drop(*pair_key)
    )


def _contingency_cells(responses: DataFrame, questions: Sequence[str]) -> DataFrame:
    later_answers = F.slice("answers", col("index_a") + 2, len(questions))
    return (
        distinct_responses(responses, *questions)
        .select(array(*questions).alias("answers"))
        .select("answers", posexplode("answers").alias("index_a", "answer_a"))
        .where(col("answer_a") != SKIPPED_ANSWER)
        .select(
            "index_a", "answer_a", posexplode(later_answers).alias("step", "answer_b")
        )
        .where(col("answer_b") != SKIPPED_ANSWER)
        .withColumn("index_b", col("index_a") + col("step") + 1)
        .groupBy("index_a", "index_b", "answer_a", "answer_b")
        .count()
    )


@query
def survey_filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age, gender, country and state for respondents under 40."""
    return young_respondents(read_table(spark, data_dir, "survey_responses"))


@query
def survey_answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer distribution for each country and question."""
    return answer_distribution(read_table(spark, data_dir, "survey_responses"))


@query
def survey_treatment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment rates by country, age band and company size, with all subtotals."""
    return treatment_cube(read_table(spark, data_dir, "survey_responses"))


@query
def survey_answer_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between the answers to each pair of questions."""
    return answer_association(read_table(spark, data_dir, "survey_responses"))
