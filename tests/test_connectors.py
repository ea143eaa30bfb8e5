"""Test Kafka and socket connector configuration without connecting to a broker or socket."""

from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from tests.builders import Feed, make_topic_record
from tillstream.schemas import TOPIC_RECORD_SCHEMA
from tillstream.sinks.topics import publish
from tillstream.sources.files import stream_lines
from tillstream.sources.topics import open_topics
from tillstream.streaming.loyalty import start_notifier

KAFKA_URL = "kafka://one.invalid:9092,two.invalid:9092"
BOOTSTRAP_SERVERS = "one.invalid:9092,two.invalid:9092"
CONNECTOR_COLUMNS = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


@pytest.mark.parametrize(
    ("reader", "read", "starting"),
    [
        (DataFrameReader, lambda topics: topics.read("invoices"), "earliest"),
        (DataStreamReader, lambda topics: topics.stream("invoices"), "earliest"),
        (
            DataStreamReader,
            lambda topics: topics.stream_from_latest("invoices", "any"),
            "latest",
        ),
    ],
)
def test_kafka_source_returns_topic_record_schema(
    spark, monkeypatch, reader, read, starting
):
    mock_load = MagicMock(return_value=spark.createDataFrame([], CONNECTOR_COLUMNS))
    monkeypatch.setattr(reader, "load", mock_load)
    assert read(open_topics(spark, KAFKA_URL)).schema == TOPIC_RECORD_SCHEMA
    expected_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "subscribe": "invoices",
        "startingOffsets": starting,
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()


@pytest.fixture
def kafka_writer(monkeypatch) -> MagicMock:
    """Mock the writer returned by `DataFrameWriter.format("kafka")`."""
    mock_writer = MagicMock()

    def fake_format(writer, source):
        assert source == "kafka"
        assert writer._df.dtypes == [
            ("topic", "string"),
            ("key", "binary"),
            ("value", "binary"),
        ]
        mock_writer.sent = writer._df.select(
            spark_partition_id(), "key", "value"
        ).collect()
        return mock_writer

    monkeypatch.setattr(DataFrameWriter, "format", fake_format)
    return mock_writer


def test_batch_publishes_to_configured_brokers_in_order(
    spark, as_if_large, kafka_writer
):
    messages_df = spark.range(99, 0, -1).selectExpr(
        "id", "'t'", "string(id % 5)", "string(id)"
    )
    publish(messages_df.toDF("id", "topic", "key", "value"), KAFKA_URL, ["id"])
    kafka_writer.option.assert_called_once_with(
        "kafka.bootstrap.servers", BOOTSTRAP_SERVERS
    )
    kafka_writer.option().save.assert_called_once()
    assert len({(partition_id, key) for partition_id, key, _ in kafka_writer.sent}) == 5
    assert [int(row.value) for row in kafka_writer.sent if row.key == b"1"] == list(
        range(1, 99, 5)
    )


def test_stream_publishes_to_configured_brokers(spark, kafka_writer, tmp_path, run):
    feed = Feed(spark, tmp_path, "topic_records").add(
        [make_topic_record(0, {"InvoiceNumber": "A"})]
    )
    for _ in range(2):
        start_notifier(feed.stream(), KAFKA_URL, run).awaitTermination()
    kafka_writer.option.assert_called_once_with(
        "kafka.bootstrap.servers", BOOTSTRAP_SERVERS
    )
    assert [row[1:] for row in kafka_writer.sent] == [(b"A", b"{}")]


def test_socket_url_selects_socket_source():
    spark = MagicMock()
    stream_lines(spark, "socket://lines.invalid:9999")
    spark.readStream.format.assert_called_once_with("socket")
    spark.readStream.format().options.assert_called_once_with(
        host="lines.invalid", port=9999
    )
