"""Count, load and validate CSV uploads of the workplace health survey."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    from_csv,
    inline,
    posexplode,
    trim,
    when,
)
from pyspark.sql.types import NumericType, StructType

from tillstream.functions import csv
from tillstream.functions.numbers import parse_decimal, parse_integer, total
from tillstream.functions.time import parse_utc_timestamp
from tillstream.operators.joins import join_lookup
from tillstream.registry import query
from tillstream.schemas import RAW_UPLOAD_SCHEMA, UPLOAD_COLUMNS
from tillstream.sinks.files import write_by_status
from tillstream.sources.files import read_csv, read_split_lines
from tillstream.sources.tables import read_table
from tillstream.workspace import materialize

AGE_LIMIT = 40

_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = (1 << bit for bit in range(5))


def count_by_country(responses: DataFrame, age_limit: int = AGE_LIMIT) -> DataFrame:
    """Count the responses with ``Age`` below the limit per ``Country``.

    A single skipped answer makes the age column infer as string, so strings are parsed leniently:
    a response with a non-numeric age is dropped instead of failing the job.
    """
    age = col("Age")
    if not isinstance(responses.schema["Age"].dataType, NumericType):
        age = parse_decimal(trim(age.cast("string")))
    return responses.where(age < age_limit).groupBy("Country").count()


def count_uploads_by_country(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str | None = None,
    age_limit: int = AGE_LIMIT,
) -> DataFrame:
    """Run :func:`count_by_country` on a CSV directory. Pass ``schema`` to skip schema inference."""
    return count_by_country(read_csv(spark, input_path, schema), age_limit)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed fields and set ``status`` to ``loaded`` or ``rejected``.

    A line with the wrong field count or an unclosed quote is rejected and keeps its raw text.
    An invalid timestamp or age only makes that field null. Empty lines are skipped.
    """
    line = col("line_text")
    is_well_formed = col("is_sound")
    is_header = (col("split_start") == 0) & (col("line_no") == 1)
    fields = from_csv(line, RAW_UPLOAD_SCHEMA.simpleString(), csv.DIALECT)
    return (
        lines.where(~is_header & (line != ""))
        .withColumn("is_sound", csv.has_fields(line, len(UPLOAD_COLUMNS)))
        .select("*", inline(array(when(is_well_formed, fields))))
        .withColumns(
            {
                "Timestamp": parse_utc_timestamp(col("Timestamp")),
                "Age": parse_integer(trim("Age"), "int"),
                "line_text": when(~is_well_formed, line),
                "status": when(is_well_formed, "loaded").otherwise("rejected"),
            }
        )
        .drop("is_sound")
    )


def load_uploads(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load a CSV directory into a typed table in a single scan, and return that table.

    Valid rows go to the ``status=loaded`` partition; the rest are quarantined in ``status=rejected``.
    """
    lines = write_by_status(
        classify_lines(read_split_lines(spark, input_path)), output_path
    )
    return lines.where(col("status") == "loaded").select(*UPLOAD_COLUMNS)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each header column, per file and across all files.

    ``lines`` has columns ``(file_name, line_no, line_text)``. If a file's ``file_type`` matches
    ``folder_type`` while other files are narrower, that file widened the type.
    """
    is_header = col("line_no") == 1
    text = col("text")
    file_types = materialize(
        lines.select(
            "file_name", "line_no", posexplode(csv.split_raw_fields(col("line_text")))
        )
        .withColumn("text", csv.unquote(col("col")))
        .withColumn("kind", when(~is_header & (text != ""), _infer_type_flag(text)))
        .groupBy("file_name", (col("pos") + 1).alias("column_no"))
        .agg(count("kind").alias("filled"), bit_or("kind").alias("file_kinds"))
    )
    column_names = (
        lines.where(is_header)
        .select("file_name", posexplode(csv.split_raw_fields(col("line_text"))))
        .select("file_name", col("pos") + 1, csv.unquote(col("col")))
        .toDF("file_name", "column_no", "column_name")
    )
    folder_types = file_types.groupBy("column_no").agg(
        bit_or("file_kinds").alias("folder_kinds")
    )
    column_types = join_lookup(
        file_types, folder_types, ["column_no"], spread=["file_name"]
    )
    return column_names.join(column_types, ["file_name", "column_no"]).select(
        "file_name",
        "column_no",
        "column_name",
        "filled",
        _type_name(col("file_kinds")).alias("file_type"),
        _type_name(col("folder_kinds")).alias("folder_type"),
    )


def _infer_type_flag(text: Column) -> Column:
    # Fast path: numbers and timestamps start with a sign, dot or digit, which all sort before ":".
    return (
        when(text >= ":", _STRING)
        .when(parse_integer(text, "int").isNotNull(), _INT)
        .when(parse_integer(text).isNotNull(), _BIGINT)
        .when(parse_decimal(text).isNotNull(), _DOUBLE)
        .when(parse_utc_timestamp(text).isNotNull(), _TIMESTAMP)
        .otherwise(_STRING)
    )


def _type_name(type_flags: Column) -> Column:
    return (
        when(type_flags < _BIGINT, "int")
        .when(type_flags < _DOUBLE, "bigint")
        .when(type_flags < _TIMESTAMP, "double")
        .when(type_flags == _TIMESTAMP, "timestamp")
        .otherwise("string")
    )


def count_records(lines: DataFrame) -> DataFrame:
    """Count non-header records and blank lines per file, plus a total row with a null file name."""
    is_data_line = col("line_no") != 1
    is_blank = trim("line_text") == ""
    file_counts = lines.groupBy("file_name").agg(
        count_if(is_data_line & ~is_blank).alias("records"),
        count_if(is_data_line & is_blank).alias("blank_lines"),
    )
    grand_total = file_counts.agg(
        *(total(name).alias(name) for name in ("records", "blank_lines"))
    )
    return file_counts.unionByName(grand_total, allowMissingColumns=True)


@query
def survey_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per CSV file and overall, to find the upload that widened a type."""
    return infer_column_types(read_table(spark, data_dir, "survey_csv_lines"))


@query
def survey_file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per uploaded CSV file and in total, for load reconciliation."""
    return count_records(read_table(spark, data_dir, "survey_csv_lines"))
