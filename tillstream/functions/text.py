"""Column expressions for tokenization, UTF-8 decoding and tuple formatting."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, split, translate, try_validate_utf8, when


def tokens(line: Column | str) -> Column:
    """Split a line on single spaces. Empty tokens are preserved, so k spaces give k + 1 tokens."""
    return split(line, " ")


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def ascii_upper(text: Column) -> Column:
    """Uppercase only a to z, so that non-ASCII letters never map to ASCII ones."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def tuple_text(name: Column, number: Column) -> Column:
    """Format a pair as ``('Ana', 7)``. Double-quote names with an apostrophe but no double quote."""
    quote = when(name.contains("'") & ~name.contains('"'), '"').otherwise("'")
    return concat(
        lit("("), quote, name, quote, lit(", "), number.cast("string"), lit(")")
    )
