"""Tables maintained incrementally from monthly invoice loads, where the latest arrival wins."""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    max_by,
    posexplode_outer,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import extract_serial_number, total
from tillstream.functions.time import timestamp_to_utc_date
from tillstream.operators.nested import prune_array_fields
from tillstream.registry import query
from tillstream.schemas import DATE, DOUBLE, INT, LONG, STRING, struct_schema
from tillstream.sinks.ledger import VersionLedger
from tillstream.sinks.tables import AppendTable, KeyedTable
from tillstream.sources.invoices import sale_day
from tillstream.sources.tables import read_table
from tillstream.workspace import new_path

_LINE_FIELDS = ["item_code", "item_qty", "total_value"]
_MERGED_LINE_SCHEMA = struct_schema(
    invoice_number=STRING,
    line_no=INT,
    arrival_id=LONG,
    item_code=STRING,
    item_qty=INT,
    total_value=DOUBLE,
    loads=INT,
)
_SALE_SCHEMA = struct_schema(
    invoice_number=STRING,
    arrival_id=LONG,
    store_id=STRING,
    sale_day=DATE,
    customer_card_no=STRING,
    total_amount=DOUBLE,
)
_STORE_DAY_KEY = ["store_id", "sale_day"]
_DAY_ENTRY_SCHEMA = struct_schema(
    store_id=STRING,
    sale_day=DATE,
    customer_card_no=STRING,
    total_amount=DOUBLE,
    sign=INT,
)
_DAILY_SALES_SCHEMA = struct_schema(
    store_id=STRING, sale_day=DATE, invoices=LONG, revenue=DOUBLE, cards=LONG
)


def iter_monthly_loads(arrivals: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(yyyymm, arrivals)`` for each UTC month of ``landed_at``, oldest first."""
    landed_date = timestamp_to_utc_date(col("landed_at"))
    for year, month in sorted(
        arrivals.select(F.year(landed_date), F.month(landed_date)).distinct().collect()
    ):
        start = datetime(year, month, 1, tzinfo=UTC)
        end = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=UTC)
        in_month = (col("landed_at") >= lit(start)) & (col("landed_at") < lit(end))
        yield year * 100 + month, arrivals.where(in_month)


class LineItemTable:
    """The line items of the latest version of every invoice.

    An invoice with no line items keeps a tombstone row, so an older version cannot be reinserted.
    """

    def __init__(self, spark: SparkSession, path: str):
        serial_number = extract_serial_number("invoice_number")
        self.table = KeyedTable(
            spark, path, _MERGED_LINE_SCHEMA, ["invoice_number"], serial_number
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a batch, replacing all stored line items of each invoice unless they are newer.

        The merge is atomic and idempotent.
        """
        line_items = prune_array_fields("invoice_line_items", _LINE_FIELDS)
        incoming = batch.where(all_not_null("invoice_number")).select(
            "invoice_number",
            "arrival_id",
            lit(0).alias("loads"),
            line_items.alias("lines"),
        )
        latest_versions = (
            incoming.unionByName(
                self._stored_versions(incoming.select("invoice_number"), batch_id)
            )
            .groupBy("invoice_number")
            .agg(
                F.max("arrival_id").alias("arrival_id"),
                (F.max("loads") + 1).alias("loads"),
                max_by("lines", "arrival_id").alias("lines"),
            )
        )
        exploded = latest_versions.select("*", posexplode_outer("lines"))
        self.table.upsert(
            exploded.select("*", "col.*", (col("pos") + 1).alias("line_no")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the line items, with ``loads`` counting the batches that contained each invoice."""
        return self.table.read().where(all_not_null("line_no"))

    def _stored_versions(self, invoice_numbers: DataFrame, batch_id: int) -> DataFrame:
        """Look up stored invoices and re-nest their line items to match the incoming schema."""
        line_item = when(all_not_null("line_no"), struct("line_no", *_LINE_FIELDS))
        return (
            self.table.lookup(invoice_numbers, before=batch_id)
            .groupBy("invoice_number", "arrival_id", "loads")
            .agg(sort_array(collect_list(line_item)).alias("lines"))
            .withColumn("lines", prune_array_fields("lines", _LINE_FIELDS))
        )


class DailySalesTable:
    """Invoices, revenue and distinct cards per store and day, over the latest invoice versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = VersionLedger(
            spark,
            f"{path}/ledger",
            _SALE_SCHEMA,
            key="invoice_number",
            order=["arrival_id"],
        )
        self.by_day = AppendTable(
            spark, f"{path}/by_day", _DAY_ENTRY_SCHEMA, unix_date("sale_day")
        )
        self.table = KeyedTable(
            spark, f"{path}/sales", _DAILY_SALES_SCHEMA, _STORE_DAY_KEY
        )

    def refresh(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the store-day rows affected by a batch and delete those left with no invoices.

        Distinct card counts are not additive, so affected days are recomputed from the ledger
        entries, which are also stored by day. Replaying a batch is idempotent, even after a failure.
        """
        valid_invoices = batch.where(all_not_null("invoice_number")).withColumn(
            "sale_day", sale_day()
        )
        new_entries = self.ledger.enter(valid_invoices, batch_id).select(
            *_DAY_ENTRY_SCHEMA.names
        )
        self.by_day.append(new_entries, batch_id)
        prior_entries = self.by_day.lookup(
            new_entries.select(*_STORE_DAY_KEY), before=batch_id
        )

        net_count = col("current")
        daily_sales = (
            new_entries.unionByName(prior_entries)
            .groupBy(*_STORE_DAY_KEY, "customer_card_no", "total_amount")
            .agg(F.sum("sign").alias("current"))
            .groupBy(*_STORE_DAY_KEY)
            .agg(
                F.sum(net_count).alias("invoices"),
                total(net_count * col("total_amount")).alias("revenue"),
                count_distinct(when(net_count > 0, col("customer_card_no"))).alias(
                    "cards"
                ),
            )
        )
        self.table.upsert(daily_sales, batch_id, delete_when=col("invoices") == 0)

    def read(self) -> DataFrame:
        return self.table.read()


@query
def line_item_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the arrivals month by month into a line item table, and return that table."""
    table = LineItemTable(spark, new_path(spark, "merged-line-items"))
    for month, batch in iter_monthly_loads(read_table(spark, data_dir, "invoices")):
        table.merge(batch, month)
    return table.read()


@query
def store_daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily sales per store after each monthly load, and return the final table."""
    table = DailySalesTable(spark, new_path(spark, "daily-sales"))
    for month, batch in iter_monthly_loads(read_table(spark, data_dir, "invoices")):
        table.refresh(batch, month)
    return table.read()
