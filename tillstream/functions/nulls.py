"""Null checks."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*col_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to file scans."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))
