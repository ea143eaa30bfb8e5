"""Read and parse invoices from three sources: topic records, JSON lines and stored arrivals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.types import StructType

from tillstream.functions.numbers import array_size_or_zero
from tillstream.functions.text import utf8_text
from tillstream.functions.time import day_of_millis
from tillstream.operators.json_decoding import decode_objects, split_json_array
from tillstream.operators.nested import flatten
from tillstream.operators.ranking import latest_per_key
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sources.tables import read_table


def decode_records(
    records: DataFrame, schema: StructType = INVOICE_SCHEMA
) -> DataFrame:
    """Parse ``msg_value`` into an ``invoice`` column; null if it is not a UTF-8 JSON object."""
    return decode_objects(records, utf8_text(col("msg_value")), schema, "invoice")


def decode_lines(lines: DataFrame, schema: StructType = INVOICE_SCHEMA) -> DataFrame:
    """Parse ``line_text`` into an ``invoice`` column; null if it is not a JSON object."""
    return decode_objects(lines, col("line_text"), schema, "invoice")


def explode_array_lines(lines: DataFrame) -> DataFrame:
    """Explode each JSON array line into one row per element; non-objects become null."""
    return lines.withColumn("line_text", explode(split_json_array("line_text")))


def select_invoices_with_number(
    decoded_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``invoice_number`` and the given columns, dropping invoices with a null number."""
    invoices = decoded_df.select(
        col("invoice.InvoiceNumber").alias("invoice_number"), *columns
    )
    return invoices.where(col("invoice_number").isNotNull())


def current_invoices(arrivals: DataFrame) -> DataFrame:
    """Deduplicate resends and corrections, keeping the latest arrival per invoice number."""
    valid_df = arrivals.where(col("invoice_number").isNotNull())
    return latest_per_key(valid_df, ["invoice_number"], ["arrival_id"])


def read_current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each stored invoice."""
    return current_invoices(read_table(spark, data_dir, "invoices"))


def explode_sold_items(
    invoices: DataFrame,
    header_columns: Sequence[Column | str] = (),
    fields: Sequence[str] = (),
) -> DataFrame:
    """Explode line items into header columns, ``item_code`` and ``fields``, dropping null codes."""
    line_items = flatten(
        invoices, header_columns, "invoice_line_items", ["item_code", *fields]
    )
    return line_items.where(col("item_code").isNotNull())


def line_count() -> Column:
    """Count a stored invoice's line items, using one nested field so that the others are pruned."""
    return array_size_or_zero("invoice_line_items.item_qty")


def sale_day() -> Column:
    """Return the UTC sale date of a stored invoice, based on the till's timestamp."""
    return day_of_millis(col("created_time")).alias("sale_day")
