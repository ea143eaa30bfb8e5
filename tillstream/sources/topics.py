"""Read topic records from a Kafka cluster or a stored copy, using a common schema.

Both sources return ``schemas.TOPIC_RECORD_SCHEMA``, so every topic job runs on either.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillstream import fs
from tillstream.operators.joins import join_lookup
from tillstream.schemas import LONG, TOPIC_RECORD_SCHEMA, extend, struct_schema
from tillstream.session import parallelism
from tillstream.sinks.files import write_atomically
from tillstream.sources.tables import stream_parquet, table_path

KAFKA_SCHEME = "kafka://"
INVOICE_TOPIC = "invoices"
PARTITION_KEY = ["topic", "partition_id"]

_START_OFFSETS_SCHEMA = struct_schema(partition_id=LONG, start_offset=LONG)


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka connector to the topic record schema."""
    return records.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("timestampType").alias("time_type"),
    )


@dataclass(frozen=True)
class KafkaTopics:
    """A topic source backed by Kafka. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    records_per_task: int = 500_000

    def options(self, topic: str | None, starting_offsets: str) -> dict[str, str]:
        """Return the Kafka connector options. Large partitions are split across multiple tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            **({"subscribe": topic} if topic else {"subscribePattern": ".*"}),
            "startingOffsets": starting_offsets,
            "maxRecordsPerPartition": str(self.records_per_task),
        }

    def read(self, topic: str | None = None) -> DataFrame:
        """Read all retained records from one topic, or from all topics."""
        options = self.options(topic, "earliest")
        return from_kafka_columns(self.spark.read.load(format="kafka", **options))

    def stream(self, topic: str | None = None) -> DataFrame:
        """Stream from the earliest retained offsets."""
        return self._stream(topic, "earliest")

    def stream_from_latest(self, topic: str, checkpoint: str) -> DataFrame:
        """Stream from the latest offsets, which the connector itself saves in the checkpoint."""
        return self._stream(topic, "latest")

    def _stream(self, topic: str | None, starting_offsets: str) -> DataFrame:
        max_offsets = self.records_per_task * parallelism(self.spark)
        options = self.options(topic, starting_offsets) | {
            "maxOffsetsPerTrigger": str(max_offsets)
        }
        return from_kafka_columns(self.spark.readStream.load(format="kafka", **options))


@dataclass(frozen=True)
class StoredTopics:
    """A topic source backed by Parquet. Files added to the directory are read as new records."""

    spark: SparkSession
    path: str

    def read(self, topic: str | None = None) -> DataFrame:
        """Read all stored records from one topic, or from all topics."""
        return _filter_by_topic(
            self.spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(self.path), topic
        )

    def stream(self, topic: str | None = None) -> DataFrame:
        """Stream all existing and future records."""
        # Declare the partition column, as the first ``batch=`` directory may not be published yet.
        schema = extend(TOPIC_RECORD_SCHEMA, batch=LONG)
        return _filter_by_topic(stream_parquet(self.spark, self.path, schema), topic)

    def stream_from_latest(self, topic: str, checkpoint: str) -> DataFrame:
        """Stream from the offsets that were latest when ``checkpoint`` was first used."""
        start_offsets = self.pin_start_offsets(topic, checkpoint)
        records = join_lookup(
            self.stream(topic), start_offsets, ["partition_id"], ["msg_offset"], "left"
        )
        is_new = col("start_offset").isNull() | (
            col("msg_offset") >= col("start_offset")
        )
        return records.where(is_new).select(*TOPIC_RECORD_SCHEMA.names)

    def pin_start_offsets(
        self, topic: str, checkpoint: str, as_of: datetime | None = None
    ) -> DataFrame:
        """Save each partition's end offset, either now or at ``as_of``, as its ``start_offset``.

        Offsets are computed on the first call for a checkpoint; later calls return the same values.
        """
        path = f"{checkpoint}/start_offsets"
        if not fs.exists(self.spark, path):
            is_before_cutoff = col("msg_time") < lit(as_of) if as_of else lit(True)
            end_offset = F.max(when(is_before_cutoff, col("msg_offset"))) + 1
            start_offset = coalesce(end_offset, F.min("msg_offset")).alias(
                "start_offset"
            )
            write_atomically(
                self.read(topic).groupBy("partition_id").agg(start_offset), path
            )
        return self.spark.read.schema(_START_OFFSETS_SCHEMA).parquet(path)


def open_topics(spark: SparkSession, address: str) -> KafkaTopics | StoredTopics:
    """Return the topic source for ``kafka://host:port[,host:port]`` or a Parquet path."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, address.removeprefix(KAFKA_SCHEME))
    _validate_record_schema(spark, address)
    return StoredTopics(spark, address)


def _validate_record_schema(spark: SparkSession, path: str) -> None:
    """Reject data missing topic record columns, which would read as null and mimic tombstones."""
    try:
        columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if missing := [name for name in TOPIC_RECORD_SCHEMA.names if name not in columns]:
        raise ValueError(
            f"{path} does not hold topic records; it lacks {', '.join(missing)}"
        )


def stored_topics(spark: SparkSession, data_dir: str) -> StoredTopics:
    """Return a topic source backed by the stored ``topic_records`` table."""
    return StoredTopics(spark, table_path(data_dir, "topic_records"))


def _filter_by_topic(records: DataFrame, topic: str | None) -> DataFrame:
    records = records.select(*TOPIC_RECORD_SCHEMA.names)
    return records.where(col("topic") == topic) if topic else records
