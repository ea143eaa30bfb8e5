"""CLI commands that run jobs on folders and topics using a given Spark session.

Topics are addressed as ``kafka://host:port`` or as a path to stored records. A trigger is an
interval such as ``30 seconds``, or ``available-now`` to process all available data and stop.
"""

import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tillstream.plans import (
    invoice_files,
    invoice_messages,
    invoice_tables,
    monthly_loads,
    pairs,
    survey_uploads,
    topic_text,
)
from tillstream.plans.group_recovery import GroupRecovery
from tillstream.plans.loyalty import POINTS_RATE
from tillstream.registry import named_queries
from tillstream.schemas import INVOICE_ARRIVAL_SCHEMA, TABLE_SCHEMAS
from tillstream.sinks.streams import StreamRun
from tillstream.sources import files
from tillstream.sources.tables import read_table, stream_table, table_path
from tillstream.sources.topics import INVOICE_TOPIC, open_topics
from tillstream.streaming import (
    card_alerts,
    fan_out,
    feed_matching,
    flattening,
    invoice_intake,
    loyalty,
    sales_windows,
    till_sessions,
    words,
)
from tillstream.streaming.topics import start_archiver, start_lateness_monitor

# Maps each stream name accepted by ``follow`` to its start function and input names.
STREAMS = {
    "archive": (start_archiver, "records"),
    "late-records": (start_lateness_monitor, "records"),
    "fan-out": (fan_out.start_fan_out, "invoice_records"),
    "balances": (loyalty.start_balances, "invoice_records"),
    "item-demand": (sales_windows.start_item_demand, "invoice_records"),
    "feed-match": (
        feed_matching.start_feed_matching,
        "invoice_records",
        "invoice_file_lines",
    ),
    "deduplicate": (invoice_intake.start_deduplication, "invoices"),
    "upsert": (invoice_intake.start_upsert, "invoices"),
    "enrich": (invoice_intake.start_enrichment, "invoices", "item_catalog"),
    "hourly-revenue": (sales_windows.start_hourly_revenue, "invoices"),
    "till-sessions": (till_sessions.start_sessions, "invoices"),
    "card-alerts": (card_alerts.start_card_alerts, "invoices"),
    "hourly-words": (words.start_hourly_count, "text_lines"),
    "vocabulary": (words.start_vocabulary_size, "text_lines"),
}


def run(
    spark: SparkSession,
    query: str,
    data_dir: str,
    output: str | None = None,
    param: Sequence[str] = (),
) -> None:
    """Run a named query on the tables in DATA_DIR; show its first rows or save it as Parquet.

    Each --param NAME=VALUE sets a query parameter, such as moment=2025-03-05T12:00 (UTC).
    """
    query_fn = _get_choice(named_queries(), query)
    result_df = query_fn(spark, data_dir, **_parse_parameters(query_fn, param))
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def count_respondents(
    spark: SparkSession,
    folder: str,
    schema: str | None = None,
    age_limit: int = survey_uploads.AGE_LIMIT,
    rows: int = 300,
) -> None:
    """Show the number of respondents under the age limit per country, from a folder of CSV files.

    Column types are inferred unless a schema is given as "name type, name type, ...".
    """
    counts = survey_uploads.count_uploads_by_country(spark, folder, schema, age_limit)
    counts.orderBy(desc("count"), "Country").show(rows, truncate=False)


def load_responses(spark: SparkSession, folder: str, output: str) -> None:
    """Load CSV responses into OUTPUT/status=loaded, and broken lines into status=rejected."""
    survey_uploads.load_uploads(spark, folder, output)


def export_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Parse "name number" lines and save them as tuples in a new folder.

    Invalid lines go to OUTPUT-rejects or the given folder; with --strict they fail the job.
    """
    rejects = None if strict else rejects or f"{output.rstrip('/')}-rejects"
    pairs.export_pair_lines(
        files.read_lines(spark, source), output, rejects, single_file
    )


def flatten_files(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    infer_schema: bool = False,
    schema_file: str | None = None,
    trigger: str = flattening.EVERY_MINUTE,
) -> None:
    """Watch a folder of JSON invoices and append one JSON row per line item."""
    schema = flattening.FILE_INVOICE_SCHEMA
    if schema_file:
        schema = flattening.load_invoice_schema(spark, schema_file)
    elif infer_schema:
        schema = flattening.infer_invoice_schema(spark, folder, checkpoint)
    stream_run = StreamRun(checkpoint, trigger)
    flattening.start_file_flattener(
        spark, folder, output, stream_run, schema
    ).awaitTermination()


def flatten_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    output: str,
    checkpoint: str,
    from_latest: bool = False,
    trigger: str = flattening.EVERY_MINUTE,
) -> None:
    """Consume JSON invoices from a topic and append one JSON row per line item.

    With --from-latest, the first run skips existing records.
    """
    topics = open_topics(spark, source)
    records = (
        topics.stream_from_latest(topic, checkpoint)
        if from_latest
        else topics.stream(topic)
    )
    stream_run = StreamRun(checkpoint, trigger)
    flattening.start_topic_flattener(records, output, stream_run).awaitTermination()


def notify_loyalty(
    spark: SparkSession,
    source: str,
    source_topic: str,
    target: str,
    target_topic: str,
    checkpoint: str,
    rate: float = POINTS_RATE,
    trigger: str | None = None,
) -> None:
    """Publish a keyed loyalty message for every invoice on a topic."""
    records = open_topics(spark, source).stream(source_topic)
    stream_run = StreamRun(checkpoint, trigger)
    loyalty.start_notifier(
        records, target, stream_run, target_topic, rate
    ).awaitTermination()


def count_words(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str | None = None,
    trigger: str | None = None,
) -> None:
    """Keep a running word count over a folder of text files or socket://host:port.

    Without --output, the most frequent words are printed after each micro-batch.
    """
    lines = files.stream_lines(spark, source)
    words.start_word_count(
        lines, output, StreamRun(checkpoint, trigger)
    ).awaitTermination()


def follow(
    spark: SparkSession,
    stream: str,
    data_dir: str,
    output: str,
    checkpoint: str,
    topics: str | None = None,
    trigger: str | None = None,
    param: Sequence[str] = (),
) -> None:
    """Run a named streaming job on the tables in DATA_DIR, or on the source given by --topics.

    Each --param NAME=VALUE sets a stream parameter, such as "lateness=7 days".
    """
    source = open_topics(spark, topics or table_path(data_dir, "topic_records"))
    custom_readers = {
        "records": source.stream,
        "invoice_records": partial(source.stream, INVOICE_TOPIC),
        "item_catalog": partial(read_table, spark, data_dir, "item_catalog"),
    }
    start_stream, *input_names = _get_choice(STREAMS, stream)
    inputs = [
        (
            custom_readers[name]()
            if name in custom_readers
            else stream_table(spark, data_dir, name)
        )
        for name in input_names
    ]
    parameters = _parse_parameters(start_stream, param)
    start_stream(
        *inputs, output, StreamRun(checkpoint, trigger), **parameters
    ).awaitTermination()


def publish_lines(
    spark: SparkSession,
    source: str,
    target: str,
    topic: str,
    quarantine: str,
    key_separator: str | None = None,
) -> None:
    """Publish the lines of text files to a topic, split into key and value at a separator.

    Files are published in file name order.
    """
    lines = files.read_numbered_lines(spark, source).withColumn("topic", lit(topic))
    order_cols = ["file_name", "line_no"]
    topic_text.publish_lines(
        lines,
        target,
        quarantine,
        *_resolve_key_options(topic, key_separator),
        order_cols,
    )


def dump_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    output: str,
    key_separator: str | None = None,
) -> None:
    """Dump a topic as text from the earliest offset, including keys if a separator is given."""
    records = open_topics(spark, source).read(topic)
    formatted_df = topic_text.format_records(
        records, *_resolve_key_options(topic, key_separator)
    )
    topic_text.write_dump(formatted_df, output)


def encode_invoices(spark: SparkSession, table: str, target: str, topic: str) -> None:
    """Publish a table of stored invoices as JSON messages keyed by invoice number."""
    invoice_messages.publish_invoices(_read_arrivals(spark, table), target, topic)


def decode_invoices(spark: SparkSession, source: str, topic: str, output: str) -> None:
    """Decode an invoice topic into OUTPUT/status=ok, and route dead letters to status=malformed."""
    invoice_messages.load_invoice_records(
        open_topics(spark, source).read(topic), output
    )


def rescue_values(spark: SparkSession, source: str, topic: str, output: str) -> None:
    """Write a table of the unknown and mistyped values dropped when decoding an invoice topic."""
    records = open_topics(spark, source).read(topic)
    invoice_messages.rescue_dropped_values(records).write.parquet(output)


def consume_group(
    spark: SparkSession,
    source: str,
    commits: str,
    group: str,
    topic: str,
    output: str,
    from_earliest: bool = False,
    shift: int = 0,
) -> None:
    """Show a consumer group's lag on a topic and consume its pending records.

    The first run starts from the COMMITS table; later runs resume from the offsets saved in OUTPUT.
    --from-earliest and --shift adjust the offsets before consuming.
    """
    commits_df = spark.read.schema(TABLE_SCHEMAS["offset_commits"]).parquet(commits)
    recovery = GroupRecovery(
        open_topics(spark, source).read(topic), commits_df, group, topic, output
    )
    if from_earliest:
        recovery.reset_to_earliest()
    if shift:
        recovery.shift(shift)
    recovery.lag().orderBy(desc("lag")).show()
    recovery.consume(len(recovery.delivered.batches()) + 1)


def scan_documents(spark: SparkSession, folder: str, output: str) -> None:
    """Load a folder of multi-line JSON documents into a table of invoices."""
    invoice_files.scan_documents(files.read_whole_files(spark, folder)).write.parquet(
        output
    )


def infer_schema(
    spark: SparkSession, folder: str, schema_file: str, rows: int = 300
) -> None:
    """Infer the schema of JSON-lines files, save it for flatten-files, and show its fields."""
    field_paths = invoice_files.infer_and_save_schema(
        files.read_lines(spark, folder), schema_file
    )
    field_paths.orderBy("path").show(rows, truncate=False)


def compact_files(spark: SparkSession, folder: str, output: str) -> None:
    """Compact a folder of small text files into larger files, grouped by arrival week."""
    invoice_files.compact_by_week(
        files.read_numbered_lines(spark, folder), output
    ).show()


def validate_invoices(
    spark: SparkSession, table: str, accepted: str, quarantine: str
) -> None:
    """Validate stored invoices, writing valid ones to ACCEPTED and the rest to QUARANTINE with reasons."""
    invoice_tables.validate_invoices(_read_arrivals(spark, table), accepted, quarantine)


def backfill_lines(spark: SparkSession, table: str, output: str) -> None:
    """Flatten stored invoices into a line item table partitioned by day, overwriting affected days."""
    invoice_tables.backfill_line_items(_read_arrivals(spark, table), output)


def merge_lines(spark: SparkSession, load: str, load_no: str, output: str) -> None:
    """Idempotently merge an invoice load into a line item table. Load numbers must increase."""
    monthly_loads.LineItemTable(spark, output).merge(
        _read_arrivals(spark, load), int(load_no)
    )


def refresh_sales(spark: SparkSession, load: str, load_no: str, output: str) -> None:
    """Idempotently refresh daily sales per store from an invoice load. Load numbers must increase."""
    monthly_loads.DailySalesTable(spark, output).refresh(
        _read_arrivals(spark, load), int(load_no)
    )


def _read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INVOICE_ARRIVAL_SCHEMA).parquet(path)


def _parse_parameters(
    function: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments, converting each to its default's type."""
    parameters = signature(function).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        parse = _PARSERS.get(type(_get_choice(defaults, name)), str)
        kwargs[name] = parse(raw_value)
    return kwargs


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_PARSERS = {
    datetime: _parse_datetime,
    date: date.fromisoformat,
    int: int,
    float: float,
    bool: json.loads,
}


def _resolve_key_options(topic: str, separator: str | None) -> tuple[list[str], str]:
    return ([topic], separator) if separator else ([], topic_text.KEY_SEPARATOR)


def _get_choice(choices: dict, name: str):
    if name not in choices:
        raise SystemExit(f"unknown name {name!r}; choose from: {', '.join(choices)}")
    return choices[name]


COMMANDS = (
    run,
    count_respondents,
    load_responses,
    export_pairs,
    flatten_files,
    flatten_topic,
    notify_loyalty,
    count_words,
    follow,
    publish_lines,
    dump_topic,
    encode_invoices,
    decode_invoices,
    rescue_values,
    consume_group,
    scan_documents,
    infer_schema,
    compact_files,
    validate_invoices,
    backfill_lines,
    merge_lines,
    refresh_sales,
)
