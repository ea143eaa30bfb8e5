"""Alerts for loyalty cards that are used in two stores in quick succession."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, sequence, stack
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import floor_div
from tillstream.functions.time import MINUTE_MS
from tillstream.operators.joins import salted_join
from tillstream.registry import query
from tillstream.schemas import INVOICE_ARRIVAL_SCHEMA, LONG, extend, project_schema
from tillstream.sinks.streams import StreamRun, create_one_off_run, start_foreach_batch
from tillstream.sinks.tables import AppendTable
from tillstream.sources.tables import stream_table
from tillstream.workspace import cached

_CARD_COLUMN = "customer_card_no"
_CARD_USE_SCHEMA = project_schema(
    INVOICE_ARRIVAL_SCHEMA, ["arrival_id", _CARD_COLUMN, "store_id", "created_time"]
)


def find_suspicious_uses(card_uses: DataFrame, window_ms: int) -> DataFrame:
    """Return card uses that occur 0 to ``window_ms`` after a use of the same card in another store.

    To avoid a pairwise self-join, uses are grouped into time buckets of ``window_ms``, so a use's
    lookback covers the start of its own bucket and the end of the previous one. Checking the two
    earliest stores of its own bucket and the two latest of the previous one is enough, because at
    least one of any two stores differs from the use's store. Each use therefore joins to at most
    four candidates, even for a hot key such as a house card.
    """
    bucketed_uses = card_uses.withColumn("slot", _time_bucket(window_ms))
    store_visits = bucketed_uses.groupBy(_CARD_COLUMN, "slot", "store_id").agg(
        F.min("created_time").alias("earliest"), F.max("created_time").alias("latest")
    )
    bucket_window = Window.partitionBy(_CARD_COLUMN, "slot")
    ranked = store_visits.withColumns(
        {
            "from_start": row_number().over(
                bucket_window.orderBy("earliest", "store_id")
            ),
            "from_end": row_number().over(
                bucket_window.orderBy(desc("latest"), "store_id")
            ),
        }
    )
    stacked_bounds = stack(
        lit(2), "slot", "earliest", "from_start", col("slot") + 1, "latest", "from_end"
    )
    candidates = ranked.select(
        _CARD_COLUMN,
        col("store_id").alias("seen_in"),
        stacked_bounds.alias("slot", "seen_at", "place"),
    ).where(col("place") <= 2)

    elapsed_ms = col("created_time") - col("seen_at")
    join_conditions = [
        col("seen_in") != col("store_id"),
        elapsed_ms.between(0, window_ms),
    ]
    suspicious = salted_join(
        bucketed_uses,
        candidates,
        [_CARD_COLUMN, "slot"],
        ["arrival_id"],
        "left_semi",
        join_conditions,
    )
    return suspicious.select(*_CARD_USE_SCHEMA.names)


def _time_bucket(window_ms: int) -> Column:
    return floor_div(col("created_time"), window_ms)


def card_alerts(spark: SparkSession, output: str) -> AppendTable:
    """Return the alerts table written by :func:`start_card_alerts`."""
    return AppendTable(spark, f"{output}/alerts", _CARD_USE_SCHEMA, col("arrival_id"))


def start_card_alerts(
    arrivals: DataFrame, output: str, run: StreamRun, window_ms: int = 10 * MINUTE_MS
) -> StreamingQuery:
    """Start a stream that appends each card alert exactly once.

    Each batch is evaluated with previously processed uses of its cards in the same and adjacent
    time buckets, so a late-arriving use can also raise alerts for uses from earlier batches.
    """
    spark = arrivals.sparkSession
    alerts = card_alerts(spark, output)
    history = AppendTable(
        spark, f"{output}/uses", extend(_CARD_USE_SCHEMA, slot=LONG), col("slot")
    )
    adjacent_buckets = explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        history.append(batch, batch_id)
        new_uses = history.read_batch(batch_id)
        with cached(
            history.lookup(
                new_uses.select(_CARD_COLUMN, adjacent_buckets), before=batch_id
            )
        ) as prior_uses:
            existing_alerts = alerts.lookup(
                prior_uses.select("arrival_id"), before=batch_id
            )
            suspicious = find_suspicious_uses(
                new_uses.unionByName(prior_uses), window_ms
            )
            alerts.append(
                suspicious.join(existing_alerts, "arrival_id", "left_anti"), batch_id
            )

    valid_arrivals = arrivals.where(
        all_not_null(_CARD_COLUMN, "store_id") & (col("created_time") > 0)
    )
    stream = valid_arrivals.select(
        *_CARD_USE_SCHEMA.names, _time_bucket(window_ms).alias("slot")
    )
    return start_foreach_batch(stream, apply_batch, output, "card-alerts", run)


@query
def card_velocity_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card uses that occurred within ten minutes after a use in another store."""
    output, run = create_one_off_run(spark, "card-alerts")
    start_card_alerts(
        stream_table(spark, data_dir, "invoices"), output, run
    ).awaitTermination()
    return card_alerts(spark, output).read()
