"""Column expressions for single CSV lines: comma-delimited, optionally quoted, inner quotes doubled."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    when,
)

# Spark's default escape character is a backslash, so override it to handle doubled quotes.
DIALECT = {"quote": '"', "escape": '"'}

# Possessive quantifiers prevent backtracking, keeping match time linear in the field length.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'


def has_fields(line: Column, count: int) -> Column:
    """Return whether a line has exactly ``count`` fields and no unclosed quotes."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}+\z")


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. An unclosed quote runs to the end of the line."""
    return regexp_extract_all(
        concat(lit(","), line), lit(rf"(?s),({_FIELD_PATTERN}|.*)"), 1
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_raw_fields`."""
    is_quoted = field.startswith('"') & field.endswith('"') & (octet_length(field) > 1)
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)
