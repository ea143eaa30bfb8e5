"""Parse, aggregate and export lines of the form ``name number``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, split, when

from tillstream.functions.numbers import parse_integer
from tillstream.functions.text import tuple_text
from tillstream.registry import query
from tillstream.sources.tables import read_table
from tillstream.workspace import new_path


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``name``, ``number`` and ``status`` without raising on bad input.

    Lines are split on single spaces and only the first two tokens are used. ``status`` is ``ok``,
    ``no_number`` if the second token is missing, or ``bad_number`` if it is not a 64-bit integer.
    """
    parts = split("line_text", " ", 3)
    number_token = get(parts, 1)
    number = parse_integer(number_token)
    status = (
        when(number.isNotNull(), "ok")
        .when(number_token.isNull(), "no_number")
        .otherwise("bad_number")
    )
    return lines.withColumns(
        {"name": get(parts, 0), "number": number, "status": status}
    )


def aggregate_pairs(pairs: DataFrame) -> DataFrame:
    """Compute the count, exact sum, minimum and maximum of ``number`` per ``name``."""
    return pairs.groupBy("name").agg(
        count("*").alias("pairs"),
        F.sum(col("number").cast("decimal(38,0)")).alias("total"),
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
    )


def export_pairs(
    pairs: DataFrame, output_path: str, single_file: bool = False
) -> DataFrame:
    """Write ``(name, number)`` rows as lines like ``('Ana', 7)``, and return the written lines.

    ``output_path`` must not exist. ``single_file`` writes everything from one task, so use it for
    small exports only.
    """
    lines = pairs.select(tuple_text(col("name"), col("number")))
    (lines.repartition(1) if single_file else lines).write.mode("errorifexists").text(
        output_path
    )
    return pairs.sparkSession.read.text(output_path, lineSep="\n").toDF("line")


def export_pair_lines(
    lines: DataFrame, output_path: str, rejects: str | None, single_file: bool = False
) -> DataFrame:
    """Parse lines, write valid ones with :func:`export_pairs` and the rest as text to ``rejects``.

    If ``rejects`` is None, an invalid line raises ``ValueError`` before anything is written.
    """
    parsed = parse_pair_lines(lines)
    invalid = parsed.where(col("number").isNull())
    if rejects is None and (invalid_row := invalid.first()):
        raise ValueError(
            f"not a pair ({invalid_row.status}): {invalid_row.line_text!r}"
        )
    exported = export_pairs(
        parsed.where(col("number").isNotNull()), output_path, single_file
    )
    if rejects is not None:
        invalid.select("line_text").write.text(rejects)
    return exported


@query
def parse_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ``name number`` line with its parsed fields and parse status."""
    return parse_pair_lines(read_table(spark, data_dir, "pair_lines"))


@query
def pair_totals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, minimum and maximum of the valid pairs for each name."""
    return aggregate_pairs(
        parse_pairs(spark, data_dir).where(col("number").isNotNull())
    )


@query
def pairs_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid pairs as text, one tuple per line, and quarantine invalid lines."""
    base_path = new_path(spark, "pairs")
    lines = read_table(spark, data_dir, "pair_lines")
    return export_pair_lines(
        lines, f"{base_path}/pairs", rejects=f"{base_path}/rejects"
    )
