"""Word statistics over lines of text. Words are matched exactly, without normalization."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, unix_date

from tillstream.functions.text import tokens
from tillstream.functions.time import timestamp_to_utc_date
from tillstream.operators.ranking import top_n_per_key
from tillstream.operators.sketches import heavy_hitters
from tillstream.registry import query
from tillstream.sources.tables import read_table


def split_words(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and explode ``line_text`` into ``word`` rows, keeping empty tokens."""
    return lines.select(*columns, explode(tokens("line_text")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for a batch or streaming DataFrame of lines."""
    return split_words(lines).groupBy("word").count()


def frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate counts of words reaching ``min_share`` of all tokens, in bounded memory."""
    estimates = heavy_hitters(split_words(lines), [], "word", min_share)
    return estimates.withColumnRenamed("row_count", "total_tokens")


def rising_words(
    lines: DataFrame, per_day: int = 10, min_occurrences: int = 3
) -> DataFrame:
    """Return the top words per UTC day, ranked by count relative to the previous seven days."""
    timestamped_lines = lines.where(col("written_at").isNotNull())
    daily_counts = (
        split_words(
            timestamped_lines,
            timestamp_to_utc_date(col("written_at")).alias("text_day"),
        )
        .where(col("word") != "")
        .groupBy("text_day", "word")
        .agg(count("*").alias("occurrences"))
    )
    prior_week_window = (
        Window.partitionBy("word").orderBy(unix_date("text_day")).rangeBetween(-7, -1)
    )
    candidates = (
        daily_counts.withColumn(
            "week_before",
            coalesce(F.sum("occurrences").over(prior_week_window), lit(0)),
        )
        .where(col("occurrences") >= min_occurrences)
        .withColumn("score", col("occurrences") / (col("week_before") + 1))
    )
    ranked = top_n_per_key(
        candidates, ["text_day"], [desc("score"), "word"], per_day, "word_rank"
    )
    return ranked.select(
        "text_day", "word_rank", "word", "occurrences", "week_before", "score"
    )


@query
def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the stored lines as a batch, to backfill or validate the streaming count."""
    return count_words(read_table(spark, data_dir, "text_lines"))


@query
def word_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words above 0.1% of all tokens, without counting the whole vocabulary."""
    return frequent_words(read_table(spark, data_dir, "text_lines"))


@query
def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten trending words relative to the previous week."""
    return rising_words(read_table(spark, data_dir, "text_lines"))
