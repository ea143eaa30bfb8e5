"""Column expressions for exact integer arithmetic, monetary amounts and lenient number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

# Inclusive tolerance for treating two amounts as equal.
HALF_CENT = 0.005

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for 64-bit values."""
    quotient = call_function("div", value, lit(divisor))
    return quotient - (value % divisor < 0).cast("int")


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero."""
    return F.round(amount * 100).cast("bigint")


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def array_size_or_zero(array: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(array), lit(0))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer; return null for other text or on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def extract_serial_number(col_name: str) -> Column:
    """Return the numeric suffix of an identifier such as ``INV-0042``, or its hash if it has none."""
    digits = regexp_extract(col_name, r"[0-9]{1,18}\z", 0)
    return coalesce(digits.try_cast("bigint"), xxhash64(col_name))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double; return null for other text, such as ``NaN`` or ``3d``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
