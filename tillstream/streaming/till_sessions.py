"""Gap-based sessionization of invoices per till, with support for arbitrarily late data.

Spark's session windows either drop late rows or rewrite every session in each batch. Here each
batch is merged with only the stored sessions that it could affect.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import floor_div, total
from tillstream.functions.time import MINUTE_MS
from tillstream.operators.joins import filter_by_keys
from tillstream.operators.ranges import covering_ranges, overlaps_any
from tillstream.registry import query
from tillstream.schemas import DOUBLE, LONG, STRING, struct_schema
from tillstream.sinks.streams import StreamRun, create_one_off_run, start_foreach_batch
from tillstream.sinks.tables import KeyedTable
from tillstream.sources.tables import stream_table
from tillstream.workspace import cached

_TILL_KEY = ["store_id", "pos_id"]
_SESSION_KEY = [*_TILL_KEY, "first_time"]
_SESSION_SCHEMA = struct_schema(
    store_id=STRING,
    pos_id=STRING,
    first_time=LONG,
    last_time=LONG,
    invoices=LONG,
    revenue=DOUBLE,
)


def build_partial_sessions(arrivals: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate invoices into one partial session per till and ``gap_ms`` time bucket.

    A bucket is too short to contain a session gap. Bucketing bounds the number of rows to sort by
    the time range, regardless of invoice volume.
    """
    return (
        arrivals.where(all_not_null(*_TILL_KEY, "created_time"))
        .groupBy(*_TILL_KEY, floor_div(col("created_time"), gap_ms))
        .agg(
            F.min("created_time").alias("first_time"),
            F.max("created_time").alias("last_time"),
            count("*").alias("invoices"),
            total("total_amount").alias("revenue"),
        )
        .select(*_SESSION_SCHEMA.names)
    )


def merge_sessions(fragments: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each till's partial or full sessions that overlap or are at most ``gap_ms`` apart."""
    till_window = Window.partitionBy(*_TILL_KEY).orderBy("first_time", "last_time")
    max_prior_end = F.max("last_time").over(
        till_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("follows_gap", col("first_time") - max_prior_end > gap_ms)
        .withColumn("session_no", count_if("follows_gap").over(till_window))
        .groupBy(*_TILL_KEY, "session_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("invoices").alias("invoices"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("session_no")
    )


def till_sessions(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of :func:`start_sessions`, which includes open sessions."""
    return KeyedTable(spark, output, _SESSION_SCHEMA, _SESSION_KEY, col("first_time"))


def start_sessions(
    arrivals: DataFrame, output: str, run: StreamRun, gap_ms: int = 15 * MINUTE_MS
) -> StreamingQuery:
    """Start the session stream. Each batch upserts changed sessions and deletes superseded ones."""
    table = till_sessions(arrivals.sparkSession, output)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(build_partial_sessions(batch, gap_ms)) as partial_sessions:
            nearby = table.read_part(
                partial(_filter_nearby_sessions, partial_sessions, gap_ms),
                before=batch_id,
            )
            merged = merge_sessions(partial_sessions.unionByName(nearby), gap_ms)

            # Time-range reads require that a session's end time never decreases, even on deletion.
            previous = nearby.select(
                *_SESSION_KEY, struct("last_time", "invoices").alias("former")
            )
            changes = (
                merged.join(previous, _SESSION_KEY, "full")
                .where(~col("invoices").eqNullSafe(col("former.invoices")))
                .withColumn("last_time", coalesce("last_time", "former.last_time"))
            )
            table.upsert(changes, batch_id, delete_when=col("invoices").isNull())

    sales = arrivals.select(*_TILL_KEY, "created_time", "total_amount")
    return start_foreach_batch(sales, apply_batch, output, "till-sessions", run)


def _filter_nearby_sessions(
    fragments: DataFrame, gap_ms: int, sessions: DataFrame
) -> DataFrame:
    """Filter sessions to the batch's tills and padded time ranges.

    A partial session is shorter than ``gap_ms``, so two gaps of padding after its start suffice.
    """
    start_ranges = covering_ranges(fragments, col("first_time"))
    padded_ranges = [
        (first - gap_ms, last + 2 * gap_ms) for first, last in start_ranges
    ]
    overlapping = sessions.where(overlaps_any(padded_ranges, "first_time", "last_time"))
    return filter_by_keys(overlapping, fragments.select(*_TILL_KEY))


@query
def till_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each till's invoices using a 15-minute inactivity gap."""
    output, run = create_one_off_run(spark, "till-sessions")
    start_sessions(
        stream_table(spark, data_dir, "invoices"), output, run
    ).awaitTermination()
    return till_sessions(spark, output).read()
