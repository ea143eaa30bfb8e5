"""Fan out a single read of the invoice topic to line items, loyalty messages and dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import total
from tillstream.plans.loyalty import NOTIFICATION_SCHEMA, notification_columns
from tillstream.registry import query
from tillstream.schemas import (
    INVOICE_SCHEMA,
    LONG,
    STRING,
    TOPIC_RECORD_SCHEMA,
    extend,
    struct_schema,
)
from tillstream.sinks.streams import StreamRun, create_one_off_run, start_foreach_batch
from tillstream.sinks.tables import AppendTable
from tillstream.sources.invoices import decode_records
from tillstream.sources.topics import INVOICE_TOPIC, stored_topics
from tillstream.streaming.flattening import (
    TOPIC_HEADER_FIELDS,
    fields_to_decode,
    flat_schema,
    flatten_line_items,
)
from tillstream.workspace import cached

_LINEAGE_FIELDS = {"partition_id": LONG, "msg_offset": LONG}


class FanOut:
    """The three output tables. Appends are idempotent, so a retry writes only missing outputs."""

    def __init__(self, spark: SparkSession, output: str):
        line_item_schema = extend(
            flat_schema(TOPIC_HEADER_FIELDS, INVOICE_SCHEMA), **_LINEAGE_FIELDS
        )
        message_schema = struct_schema(key=STRING, value=STRING, **_LINEAGE_FIELDS)
        self.line_items = AppendTable(spark, f"{output}/line_items", line_item_schema)
        self.notifications = AppendTable(
            spark, f"{output}/notifications", message_schema
        )
        self.dead_letters = AppendTable(
            spark, f"{output}/dead_letters", TOPIC_RECORD_SCHEMA
        )

    def apply_batch(self, decoded: DataFrame, batch_id: int) -> None:
        with cached(decoded):
            invoices = decoded.where(col("invoice").isNotNull())
            self.line_items.append(
                flatten_line_items(
                    invoices, TOPIC_HEADER_FIELDS, list(_LINEAGE_FIELDS)
                ),
                batch_id,
            )
            self.notifications.append(
                invoices.select(*notification_columns(), *_LINEAGE_FIELDS), batch_id
            )
            self.dead_letters.append(decoded.where(col("invoice").isNull()), batch_id)

    def summary(self) -> DataFrame:
        """Return each output's row count and the total notified points, per topic partition."""
        points = from_json("value", NOTIFICATION_SCHEMA)["EarnedLoyaltyPoints"].alias(
            "points"
        )
        metric_names = ["notifications", "line_items", "dead_letters", "points"]

        def select_metrics(
            table: AppendTable, count_column: str, *extra_columns
        ) -> DataFrame:
            return table.read().select(
                "partition_id", lit(1).alias(count_column), *extra_columns
            )

        return (
            select_metrics(self.notifications, "notifications", points)
            .unionByName(
                select_metrics(self.line_items, "line_items"), allowMissingColumns=True
            )
            .unionByName(
                select_metrics(self.dead_letters, "dead_letters"),
                allowMissingColumns=True,
            )
            .groupBy("partition_id")
            .agg(*(total(name).alias(name) for name in metric_names))
        )


def start_fan_out(records: DataFrame, output: str, run: StreamRun) -> StreamingQuery:
    """Decode each record once and write the outputs of :class:`FanOut`."""
    schema = fields_to_decode(
        [*TOPIC_HEADER_FIELDS, "CustomerCardNo", "TotalAmount"], INVOICE_SCHEMA
    )
    malformed_payload = when(col("invoice").isNull(), col("msg_value"))
    decoded = decode_records(records, schema).withColumn("msg_value", malformed_payload)
    outputs = FanOut(records.sparkSession, output)
    return start_foreach_batch(
        decoded, outputs.apply_batch, output, "invoice-fan-out", run
    )


@query
def invoice_topic_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one read of the invoice topic to three outputs and return per-partition counts."""
    records = stored_topics(spark, data_dir).stream(INVOICE_TOPIC)
    output, run = create_one_off_run(spark, "invoice-fan-out")
    start_fan_out(records, output, run).awaitTermination()
    return FanOut(spark, output).summary()
