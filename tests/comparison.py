"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.schemas import TABLE_SCHEMAS


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: Path | str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def assert_equals_sql(df: DataFrame, data_dir: Path | str, query: str) -> None:
    """Assert that schema and rows match, ignoring row order, with a tolerance for doubles only."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _normalize_type(kind: pa.DataType) -> str:
    return "instant" if pa.types.is_timestamp(kind) and kind.tz else str(kind)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [_to_comparable_values(column) for column in table.columns]
    key_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(table[i].type)
    )
    return sorted(
        zip(*columns), key=lambda row: [(row[i] is None, row[i]) for i in key_indices]
    )


def _to_comparable_values(column: pa.ChunkedArray) -> list:
    """Return Python values, casting temporal types to int as bad timestamps can overflow datetime."""
    if pa.types.is_temporal(column.type):
        column = column.cast(
            pa.int32() if pa.types.is_date(column.type) else pa.int64()
        )
    return column.to_pylist()


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
