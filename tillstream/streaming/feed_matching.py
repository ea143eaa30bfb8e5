"""Reconcile invoice topic records against invoice file lines.

A stream-stream outer join needs a watermark, which drops late rows and holds back the last
unmatched ones. Both feeds are appended to an event log instead: an unmatched record is emitted
immediately, and its row is replaced if matching lines arrive later.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    sequence,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import floor_div
from tillstream.functions.time import HOUR_MS, millis_between
from tillstream.operators.joins import many_to_many_join, filter_by_keys
from tillstream.registry import query
from tillstream.schemas import (
    INVOICE_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    extend,
    project_schema,
    struct_schema,
)
from tillstream.sinks.streams import StreamRun, create_one_off_run, start_foreach_batch
from tillstream.sinks.tables import AppendTable, KeyedTable
from tillstream.sources.invoices import (
    decode_lines,
    decode_records,
    select_invoices_with_number,
)
from tillstream.sources.tables import stream_table
from tillstream.sources.topics import INVOICE_TOPIC, stored_topics
from tillstream.workspace import cached

_RECORD_ID = ["partition_id", "msg_offset"]
_LINE_ID = ["file_name", "line_no"]
_ID_SCHEMA = struct_schema(
    partition_id=LONG,
    msg_offset=LONG,
    file_name=STRING,
    line_no=LONG,
    invoice_number=STRING,
)
_FEED_EVENT_SCHEMA = extend(
    _ID_SCHEMA, msg_time=TIMESTAMP, landed_at=TIMESTAMP, slot=LONG
)


def match_feed_events(
    records: DataFrame, lines: DataFrame, window_ms: int
) -> DataFrame:
    """Left join records to the file lines with the same invoice number within ``window_ms``.

    Both inputs need a ``slot`` time bucket column. Only the same and adjacent buckets are compared.
    """
    records = records.select(*_RECORD_ID, "invoice_number", "msg_time", "slot")
    lines = lines.select(
        *_LINE_ID, "invoice_number", "landed_at", _explode_adjacent_buckets(1)
    )
    time_diff_us = F.abs(unix_micros("landed_at") - unix_micros("msg_time"))
    delay_ms = millis_between(col("msg_time"), col("landed_at")).alias("delay_ms")
    join_keys = ["invoice_number", "slot"]
    join_conditions = [time_diff_us <= window_ms * 1000]
    matched = many_to_many_join(
        records, lines, join_keys, _RECORD_ID, _LINE_ID, join_conditions
    )
    return matched.select(*_ID_SCHEMA.names, delay_ms)


def _explode_adjacent_buckets(distance: int) -> Column:
    return explode(sequence(col("slot") - distance, col("slot") + distance)).alias(
        "slot"
    )


def feed_matches(spark: SparkSession, output: str) -> KeyedTable:
    """Return the matches table. An unmatched record has one row with a null ``file_name``."""
    return KeyedTable(
        spark, f"{output}/matches", extend(_ID_SCHEMA, delay_ms=LONG), _RECORD_ID
    )


def start_feed_matching(
    records: DataFrame,
    file_lines: DataFrame,
    output: str,
    run: StreamRun,
    window_ms: int = 48 * HOUR_MS,
) -> StreamingQuery:
    """Match streaming topic records to file lines, regardless of which side arrives first."""
    matches = feed_matches(records.sparkSession, output)
    event_log = AppendTable(
        records.sparkSession, f"{output}/sightings", _FEED_EVENT_SCHEMA, col("slot")
    )
    is_record = all_not_null("msg_offset")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        event_log.append(batch, batch_id)
        new_events = event_log.read_batch(batch_id)

        # A new line rematches records up to one bucket away, whose other lines can be two away.
        lookup_keys = new_events.select("invoice_number", _explode_adjacent_buckets(2))
        with cached(event_log.lookup(lookup_keys, before=batch_id)) as prior_events:
            affected_keys = new_events.where(~is_record).select(
                "invoice_number", _explode_adjacent_buckets(1)
            )
            records_to_match = new_events.unionByName(
                filter_by_keys(prior_events, affected_keys)
            ).where(is_record)
            lines = new_events.unionByName(prior_events).where(~is_record)
            matches.upsert(
                match_feed_events(records_to_match, lines, window_ms), batch_id
            )

    key_schema = project_schema(INVOICE_SCHEMA, ["InvoiceNumber"])
    events = select_invoices_with_number(
        decode_records(records, key_schema), *_RECORD_ID, "msg_time"
    )
    events = events.unionByName(
        select_invoices_with_number(
            decode_lines(file_lines, key_schema), *_LINE_ID, "landed_at"
        ),
        allowMissingColumns=True,
    )
    time_bucket = floor_div(unix_millis(coalesce("msg_time", "landed_at")), window_ms)
    return start_foreach_batch(
        events.withColumn("slot", time_bucket), apply_batch, output, "feed-match", run
    )


@query
def invoice_feed_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice message with any file lines that match it within two days."""
    records = stored_topics(spark, data_dir).stream(INVOICE_TOPIC)
    file_lines = stream_table(spark, data_dir, "invoice_file_lines")
    output, run = create_one_off_run(spark, "feed-match")
    start_feed_matching(records, file_lines, output, run).awaitTermination()
    return feed_matches(spark, output).read()
