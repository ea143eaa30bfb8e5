"""Test data builders. All names, cards, addresses and numbers are synthetic."""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.schemas import TABLE_SCHEMAS
from tillstream.sources.tables import stream_parquet

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MONDAY_EPOCH_MS = 1_736_121_600_000


def instant(millis: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=millis, microseconds=micros
    )


def line(item_code: str | None, price: float = 10.0, quantity: int = 1) -> dict:
    return {
        "item_code": item_code,
        "item_price": price,
        "item_qty": quantity,
        "total_value": price * quantity,
    }


def arrival(arrival_id: int, **fields) -> dict:
    """Build a valid invoice row with one line item; ``fields`` override the defaults."""
    return {
        "arrival_id": arrival_id,
        "landed_at": instant(MONDAY_EPOCH_MS),
        "invoice_number": f"N{arrival_id}",
        "created_time": MONDAY_EPOCH_MS,
        "store_id": "S1",
        "pos_id": "T1",
        "total_amount": 10.0,
        "number_of_items": 1,
        "invoice_line_items": [line("tea")],
    } | fields


def make_topic_record(
    offset: int, value: dict | list | str | bytes | None = None, **fields
) -> dict:
    """Build a record for the invoices topic, serializing a dict or list value as JSON."""
    if isinstance(value, dict | list):
        value = json.dumps(value)
    return {
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": "invoices",
        "partition_id": 0,
        "msg_offset": offset,
        "msg_time": instant(MONDAY_EPOCH_MS),
        "time_type": 0,
    } | fields


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def to_multiset(rows: DataFrame | list, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


class Feed:
    """A Parquet streaming source that tests append to one file at a time."""

    def __init__(self, spark: SparkSession, data_dir: Path, table: str):
        self.spark = spark
        self.table = table
        self.path = data_dir / f"{table}.parquet"
        self.path.mkdir(parents=True)

    def add(self, rows: list[dict]) -> "Feed":
        staging_path = self.path / "_arriving"
        pq.write_table(make_arrow_table(self.table, rows), staging_path)
        staging_path.rename(self.path / f"{uuid.uuid4().hex}.parquet")
        return self

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, str(self.path), TABLE_SCHEMAS[self.table])
