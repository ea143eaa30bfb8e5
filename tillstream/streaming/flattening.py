"""Flatten JSON invoices from a folder or a topic into one JSON row per line item."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType

from tillstream import fs
from tillstream.operators.joins import join_lookup
from tillstream.operators.json_schema import profile_json_paths, to_schema
from tillstream.operators.nested import flatten
from tillstream.registry import query
from tillstream.schemas import (
    INT,
    INVOICE_SCHEMA,
    LINE_ITEM_SCHEMA,
    LONG,
    STRING,
    extend,
    project_schema,
    struct_schema,
)
from tillstream.sinks.files import write_atomically
from tillstream.sinks.streams import (
    StreamRun,
    await_all,
    create_one_off_run,
    start_append_sink,
    start_upsert_sink,
)
from tillstream.sinks.tables import KeyedTable
from tillstream.sources.archive import original_file_name, restore_files, restore_lines
from tillstream.sources.files import read_lines, stream_file_lines
from tillstream.sources.invoices import (
    decode_lines,
    decode_records,
    explode_array_lines,
)
from tillstream.sources.tables import read_table
from tillstream.sources.topics import INVOICE_TOPIC, stored_topics
from tillstream.workspace import new_path, scratch_folder

EVERY_MINUTE = "1 minute"

# Invoice header fields repeated on every line item. The topic output omits StoreID.
FILE_HEADER_FIELDS = (
    "InvoiceNumber",
    "CreatedTime",
    "StoreID",
    "PosID",
    "CustomerType",
    "PaymentMethod",
    "DeliveryType",
)
TOPIC_HEADER_FIELDS = tuple(name for name in FILE_HEADER_FIELDS if name != "StoreID")
REGION_FIELDS = ("City", "State", "PinCode")

# Schema inference reads integers as longs. Widen ItemQty so file output types match either way.
FILE_INVOICE_SCHEMA = extend(
    INVOICE_SCHEMA, InvoiceLineItems=ArrayType(extend(LINE_ITEM_SCHEMA, ItemQty=LONG))
)

_RECORD_COUNT_SCHEMA = struct_schema(partition_id=LONG, records=LONG)


def fields_to_decode(header_fields: Sequence[str], schema: StructType) -> StructType:
    """Prune an invoice schema to the fields needed for flattening."""
    region_schema = project_schema(schema["DeliveryAddress"].dataType, REGION_FIELDS)
    return extend(
        project_schema(schema, [*header_fields, "InvoiceLineItems"]),
        DeliveryAddress=region_schema,
    )


def flat_schema(header_fields: Sequence[str], schema: StructType) -> StructType:
    """Return the schema for reading a flattener's JSON output."""
    region_schema = project_schema(schema["DeliveryAddress"].dataType, REGION_FIELDS)
    item_schema = schema["InvoiceLineItems"].dataType.elementType
    return StructType(
        [*project_schema(schema, header_fields), *region_schema, *item_schema]
    )


def flatten_line_items(
    decoded: DataFrame,
    header_fields: Sequence[str],
    lineage: Sequence[Column | str] = (),
) -> DataFrame:
    """Explode each decoded ``invoice`` to one row per line item, with ``lineage`` columns first."""
    paths = [*header_fields, *(f"DeliveryAddress.{name}" for name in REGION_FIELDS)]
    columns = [*lineage, *(f"invoice.{path}" for path in paths)]
    return flatten(decoded, columns, "invoice.InvoiceLineItems")


def infer_invoice_schema(
    spark: SparkSession, folder: str, checkpoint: str
) -> StructType:
    """Infer the invoice schema's types from the files present when the stream first starts.

    The result is saved with the checkpoint, so a restart neither rereads files nor changes types.
    """
    schema_path = f"{checkpoint}/inferred_schema"
    if not fs.exists(spark, schema_path):
        lines = explode_array_lines(read_lines(spark, folder))
        write_atomically(
            profile_json_paths(lines, "line_text", "landed_at"), schema_path
        )
    return load_invoice_schema(spark, schema_path)


def load_invoice_schema(spark: SparkSession, schema_path: str) -> StructType:
    """Return the invoice schema with the inferred types saved at ``schema_path``.

    Fields missing from the saved schema keep their declared types, so later files can include them.
    """
    return _apply_inferred_types(
        FILE_INVOICE_SCHEMA,
        to_schema(spark.read.parquet(schema_path), within=FILE_INVOICE_SCHEMA),
    )


def _apply_inferred_types(declared: DataType, inferred: DataType | None) -> DataType:
    if isinstance(declared, StructType) and isinstance(inferred, StructType):
        inferred_types = {field.name: field.dataType for field in inferred}
        return struct_schema(
            **{
                f.name: _apply_inferred_types(f.dataType, inferred_types.get(f.name))
                for f in declared
            }
        )
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(
            _apply_inferred_types(declared.elementType, inferred.elementType)
        )
    return (
        inferred
        if isinstance(declared, AtomicType) and isinstance(inferred, AtomicType)
        else declared
    )


def start_file_flattener(
    spark: SparkSession,
    folder: str,
    output: str,
    run: StreamRun,
    schema: StructType = FILE_INVOICE_SCHEMA,
    lineage: Sequence[Column | str] = (),
) -> StreamingQuery:
    """Flatten each JSON-lines file that appears in ``folder``, by default once a minute.

    Lines that contain neither an invoice nor an array of invoices are dropped. ``lineage`` adds
    columns to the output, such as ``source_file``.
    """
    lines = explode_array_lines(stream_file_lines(spark, folder))
    decoded = decode_lines(lines, fields_to_decode(FILE_HEADER_FIELDS, schema))
    line_items = flatten_line_items(decoded, FILE_HEADER_FIELDS, lineage)
    return start_append_sink(
        line_items, output, "file-flattener", run.by_default(EVERY_MINUTE), "json"
    )


def start_topic_flattener(
    records: DataFrame,
    output: str,
    run: StreamRun,
    lineage: Sequence[Column | str] = (),
) -> StreamingQuery:
    """Flatten streaming invoice records, by default once a minute, dropping malformed payloads."""
    decoded = decode_records(
        records, fields_to_decode(TOPIC_HEADER_FIELDS, INVOICE_SCHEMA)
    )
    line_items = flatten_line_items(decoded, TOPIC_HEADER_FIELDS, lineage)
    return start_append_sink(
        line_items, output, "topic-flattener", run.by_default(EVERY_MINUTE), "json"
    )


@query
def invoice_flatten_file_stream(
    spark: SparkSession, data_dir: str, infer_schema: bool = False
) -> DataFrame:
    """Run the file flattener over the archived invoice files, and return the rows it wrote."""
    input_dir = scratch_folder(spark, "inbox")
    restore_lines(read_table(spark, data_dir, "invoice_file_lines"), input_dir)

    output, run = create_one_off_run(spark, "file-flattener")
    schema = (
        infer_invoice_schema(spark, input_dir, run.checkpoint)
        if infer_schema
        else FILE_INVOICE_SCHEMA
    )
    start_file_flattener(spark, input_dir, output, run, schema).awaitTermination()
    return spark.read.json(output, flat_schema(FILE_HEADER_FIELDS, schema))


@query
def invoice_flatten_inferred_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file flattener with types inferred from the files instead of the declared ones."""
    return invoice_flatten_file_stream(spark, data_dir, infer_schema=True)


@query
def invoice_file_stream_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 2, 17, tzinfo=UTC),
) -> DataFrame:
    """Restart the file flattener from its checkpoint and return each file's run number and totals.

    The first run processes the files that landed before ``stop_at``, the second resumes once the
    rest have arrived, and the third has no new input.
    """
    lines = read_table(spark, data_dir, "invoice_file_lines")
    files = lines.groupBy("file_name").agg(
        (F.min("landed_at") < lit(stop_at)).alias("is_early")
    )
    lines = join_lookup(lines, files, ["file_name"], spread=["line_no"])
    input_dir = scratch_folder(spark, "inbox")
    output, run = create_one_off_run(spark, "file-flattener")

    def run_flattener(run_no: int) -> None:
        lineage = ["source_file", lit(run_no).alias("run_no")]
        start_file_flattener(
            spark, input_dir, output, run, lineage=lineage
        ).awaitTermination()

    restore_files(lines.where(col("is_early")), input_dir)
    run_flattener(1)
    restore_files(lines.where(~col("is_early")), input_dir)
    run_flattener(2)
    run_flattener(3)

    schema = extend(
        flat_schema(FILE_HEADER_FIELDS, FILE_INVOICE_SCHEMA),
        source_file=STRING,
        run_no=INT,
    )
    return (
        spark.read.json(output, schema)
        .groupBy(original_file_name(col("source_file")).alias("file_name"), "run_no")
        .agg(count("*").alias("line_items"), F.sum("TotalValue").alias("total_value"))
    )


@query
def invoice_flatten_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic flattener over the whole invoice topic, and return the rows it wrote."""
    records = stored_topics(spark, data_dir).stream(INVOICE_TOPIC)
    output, run = create_one_off_run(spark, "topic-flattener")
    start_topic_flattener(records, output, run).awaitTermination()
    return spark.read.json(output, flat_schema(TOPIC_HEADER_FIELDS, INVOICE_SCHEMA))


@query
def invoice_flatten_from_latest(
    spark: SparkSession,
    data_dir: str,
    subscribed_at: datetime = datetime(2025, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Flatten from the latest offsets and count rows skipped, read and written per partition."""
    topics = stored_topics(spark, data_dir)
    output, run = create_one_off_run(spark, "topic-flattener")
    start_offsets = topics.pin_start_offsets(
        INVOICE_TOPIC, run.checkpoint, as_of=subscribed_at
    )
    new_records = topics.stream_from_latest(INVOICE_TOPIC, run.checkpoint)
    counts_table = KeyedTable(
        spark, new_path(spark, "consumed"), _RECORD_COUNT_SCHEMA, ["partition_id"]
    )
    consumed_counts = new_records.groupBy("partition_id").agg(
        count("*").alias("records")
    )
    flattener = start_topic_flattener(
        new_records, output, run, lineage=["partition_id"]
    )
    await_all(
        [
            flattener,
            start_upsert_sink(
                consumed_counts, counts_table, "record-counter", run.branch("count")
            ),
        ]
    )

    is_skipped = col("msg_offset") < col("start_offset")
    skipped_counts = (
        join_lookup(
            topics.read(INVOICE_TOPIC),
            start_offsets,
            ["partition_id"],
            spread=["msg_offset"],
        )
        .groupBy("partition_id", "start_offset")
        .agg(count_if(is_skipped).alias("skipped"))
    )
    written_counts = (
        spark.read.json(output, struct_schema(partition_id=LONG))
        .groupBy("partition_id")
        .agg(count("*").alias("line_items"))
    )
    stream_counts = counts_table.read().join(written_counts, "partition_id", "left")
    return skipped_counts.join(stream_counts, "partition_id", "left").fillna(0)
