"""Loyalty streams on the invoice topic: per-invoice notifications and per-card balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, log10
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import extract_serial_number, total
from tillstream.plans.loyalty import (
    NOTIFICATION_ORDER,
    NOTIFICATION_TOPIC,
    POINTS_INPUT_SCHEMA,
    POINTS_RATE,
    notifications,
    read_notifications,
)
from tillstream.registry import query
from tillstream.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct_schema
from tillstream.sinks.ledger import VersionLedger
from tillstream.sinks.streams import StreamRun, create_one_off_run, start_foreach_batch
from tillstream.sinks.tables import KeyedTable
from tillstream.sinks.topics import start_publishing
from tillstream.sources.invoices import decode_records, select_invoices_with_number
from tillstream.sources.topics import INVOICE_TOPIC, stored_topics
from tillstream.workspace import cached

_CARD_COLUMN = "customer_card_no"
_MESSAGE_ORDER = ["msg_time", "partition_id", "msg_offset"]
_EARNING_SCHEMA = struct_schema(
    invoice_number=STRING,
    msg_time=TIMESTAMP,
    partition_id=LONG,
    msg_offset=LONG,
    customer_card_no=STRING,
    points=DOUBLE,
)

_POINTS_TYPE = DecimalType(38, 21)
_BALANCE_SCHEMA = struct_schema(
    customer_card_no=STRING, exponent=INT, invoices=LONG, points=_POINTS_TYPE
)


def start_notifier(
    records: DataFrame,
    target: str,
    run: StreamRun,
    topic: str = NOTIFICATION_TOPIC,
    rate: float = POINTS_RATE,
) -> StreamingQuery:
    """Publish a loyalty notification to ``topic`` at ``target`` for every invoice record."""
    messages = notifications(records, topic, rate)
    return start_publishing(
        messages, target, NOTIFICATION_ORDER, "loyalty-notifier", run
    )


def start_balances(
    records: DataFrame, output: str, run: StreamRun, rate: float = POINTS_RATE
) -> StreamingQuery:
    """Maintain each card's balance, counting only the latest message per invoice number.

    A superseded message's points are retracted, even if they were credited to a different card.
    """
    earnings = select_invoices_with_number(
        decode_records(records, POINTS_INPUT_SCHEMA),
        *_MESSAGE_ORDER,
        col("invoice.CustomerCardNo").alias(_CARD_COLUMN),
        (col("invoice.TotalAmount") * rate).alias("points"),
    )
    spark = records.sparkSession
    ledger = VersionLedger(
        spark, f"{output}/ledger", _EARNING_SCHEMA, "invoice_number", _MESSAGE_ORDER
    )
    balances = _balance_table(spark, output)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            deltas = _to_balance_deltas(ledger.enter(batch, batch_id))
        existing = balances.lookup(deltas.select(_CARD_COLUMN), before=batch_id)
        sums = [total(name).alias(name) for name in ("invoices", "points")]
        updated = (
            deltas.unionByName(existing).groupBy(_CARD_COLUMN, "exponent").agg(*sums)
        )
        balances.upsert(updated, batch_id, delete_when=col("invoices") == 0)

    return start_foreach_batch(earnings, apply_batch, output, "loyalty-balances", run)


def _to_balance_deltas(entries: DataFrame) -> DataFrame:
    """Convert ledger entries to balance deltas.

    Points are summed as decimals so that retractions leave no floating-point error. No decimal type
    covers the full range of doubles, so each amount is divided by the nearest scale factor among
    ..., 1e-10, 1, 1e10, 1e20, ... A card has one row per exponent, in practice a single row.
    """
    points = col("sign") * col("points")
    magnitude = coalesce(F.round(log10(F.abs(points)), -1), lit(0))
    exponent = greatest(least(magnitude, lit(300)), lit(-300)).cast("int")
    return entries.where(all_not_null(_CARD_COLUMN)).select(
        _CARD_COLUMN,
        exponent.alias("exponent"),
        col("sign").alias("invoices"),
        (points / F.pow(lit(10), exponent)).try_cast(_POINTS_TYPE).alias("points"),
    )


def _balance_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/balances",
        _BALANCE_SCHEMA,
        [_CARD_COLUMN],
        extract_serial_number(_CARD_COLUMN),
    )


def read_balances(spark: SparkSession, output: str) -> DataFrame:
    """Return ``(customer_card_no, invoices, balance)`` as of the last completed batch."""
    points = col("points").cast("double") * F.pow(lit(10), "exponent")
    by_card = _balance_table(spark, output).read().groupBy(_CARD_COLUMN)
    return by_card.agg(
        F.sum("invoices").alias("invoices"), F.sum(points).alias("balance")
    )


@query
def loyalty_notifications_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loyalty notifier over the whole invoice topic, and return what it published."""
    records = stored_topics(spark, data_dir).stream(INVOICE_TOPIC)
    target, run = create_one_off_run(spark, "loyalty-notifier")
    start_notifier(records, target, run).awaitTermination()
    return read_notifications(spark, target)


@query
def loyalty_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's points balance from the invoice topic, counting each invoice only once."""
    records = stored_topics(spark, data_dir).stream(INVOICE_TOPIC)
    output, run = create_one_off_run(spark, "loyalty-balances")
    start_balances(records, output, run).awaitTermination()
    return read_balances(spark, output)
