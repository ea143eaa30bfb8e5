"""Tests for producing to and consuming from topics. All records are synthetic."""

import json
from collections import Counter, defaultdict

import pytest

from tests.builders import Feed, arrival, to_multiset, frame, make_topic_record
from tests.comparison import fetch_sql_rows
from tillstream.plans import consumer_groups, invoice_messages, topic_text
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sinks.streams import StreamRun, start_append_sink
from tillstream.sources.topics import open_topics


def make_pending_lines(spark, numbers: range):
    texts = {
        number: f"k{number % 300 * (number % 3 > 0)}:{number}" for number in numbers
    }
    rows = [
        {"line_id": n << 12, "topic": "bankbranch", "line_text": texts[n]}
        for n in numbers
    ]
    return frame(spark, "producer_lines", rows).repartition(4, "line_text")


def test_successive_publishes_keep_key_partitioning_and_contiguous_offsets(
    spark, as_if_large, output
):
    for numbers in (range(900), range(900, 901), range(0), range(901, 1_200)):
        topic_text.publish_lines(
            make_pending_lines(spark, numbers), f"{output}/topics", f"{output}/rejects"
        )

    values_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for row in (
        open_topics(spark, f"{output}/topics").read().sort("msg_offset").collect()
    ):
        assert row.msg_offset == len(values_by_partition[row.partition_id])
        values_by_partition[row.partition_id].append(int(row.msg_value))
        partitions_by_key[row.msg_key].add(row.partition_id)
    assert (
        sorted(values_by_partition) == list(range(6))
        and sum(map(len, values_by_partition.values())) == 1_200
    )
    assert all(values == sorted(values) for values in values_by_partition.values())
    assert all(len(partition_ids) == 1 for partition_ids in partitions_by_key.values())


def test_consumer_can_start_before_first_publish(spark, tmp_path, output, run):
    (tmp_path / "topics").mkdir()
    records = open_topics(spark, str(tmp_path / "topics")).stream("bankbranch")
    query = start_append_sink(records, output, "copier", StreamRun(run.checkpoint))
    try:
        lines = make_pending_lines(spark, range(9))
        topic_text.publish_lines(lines, f"{tmp_path}/topics", f"{tmp_path}/rejects")
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(output).count() == 9


def test_open_topics_rejects_parquet_without_topic_schema(spark, tmp_path):
    table_path = Feed(spark, tmp_path, "invoices").add([arrival(1)]).path
    with pytest.raises(ValueError, match="lacks msg_key"):
        open_topics(spark, str(table_path))


def test_lines_are_consumed_in_publish_order(spark, tables):
    accepted_sql = "SELECT * FROM producer_lines WHERE topic <> 'bankbranch' OR line_text LIKE '%:%'"
    rows = sorted(topic_text.lines_publish_and_consume(spark, tables).collect())
    expected = sorted(fetch_sql_rows(tables, accepted_sql))
    assert [(row.line_id, row.topic, row.line) for row in rows] == expected
    partition_counts = Counter()
    key_counts = Counter()
    for row in rows:
        partition_counts[row.topic, row.partition_id] += 1
        key_counts[row.topic, row.key] += 1
        assert row.msg_offset == partition_counts[row.topic, row.partition_id] - 1
        assert row.key_seq == key_counts[row.topic, row.key]
        assert row.partition_id in (range(6) if row.topic == "bankbranch" else [0])


def test_every_record_gets_exactly_one_status(spark, output):
    status_by_payload = {
        '{"InvoiceNumber":"8","x":1,"x":2,"TotalAmount":"n/a"}': "ok",
        '{"InvoiceLineItems":[{"ItemCode":"a"},5,{"ItemCode":"b"}]}': "ok",
        '{"InvoiceNumber":"0","TotalAmount":10},"x":1': "malformed",
        None: "tombstone",
    }
    records = frame(
        spark,
        "topic_records",
        [make_topic_record(*pair) for pair in enumerate(status_by_payload)],
    )
    rows = (
        invoice_messages.load_invoice_records(records, output)
        .sort("msg_offset")
        .collect()
    )
    assert [row.status for row in rows] == list(status_by_payload.values())
    assert [item and item.ItemCode for item in rows[1].InvoiceLineItems] == [
        "a",
        None,
        "b",
    ]


def find_parse_losses(value, data_type, parent="", item_no=0, name=""):
    """Recursively yield the unknown and mistyped JSON values that ``data_type`` cannot represent."""
    type_name = data_type and data_type.typeName()
    python_type = type(value)
    if (type_name, python_type) == ("struct", dict):
        for key, field_value in value.items():
            field_type = data_type[key].dataType if key in data_type.names else None
            yield from find_parse_losses(
                field_value, field_type, parent or name, item_no, key
            )
    elif (type_name, python_type) == ("array", list):
        for position, item in enumerate(value, start=1):
            yield from find_parse_losses(
                item, data_type.elementType, name, position, None
            )
    else:
        bound = {"integer": 2**31, "long": 2**63}.get(type_name, 0)
        allowed_types = {"string": (str, int, float), "double": (int, float)}.get(
            type_name, ()
        )
        if not (
            value is None
            or python_type in allowed_types
            or python_type is int
            and -bound <= value < bound
        ):
            yield parent, item_no, name, (
                "mistyped" if type_name else "unknown"
            ), json.dumps(value)


def test_rescued_values_match_python_reference(spark, tables):
    expected = []
    for partition, offset, payload in fetch_sql_rows(
        tables,
        "SELECT partition_id, msg_offset, msg_value FROM topic_records WHERE topic = 'invoices'",
    ):
        try:
            document = json.loads((payload or b"").decode())
        except ValueError:
            continue
        if isinstance(document, dict):
            expected += [
                (partition, offset, *loss)
                for loss in find_parse_losses(document, INVOICE_SCHEMA)
            ]
    actual = invoice_messages.invoice_decode_losses(spark, tables).collect()
    assert to_multiset(
        [(*row[:-1], json.dumps(json.loads(row[-1]))) for row in actual]
    ) == to_multiset(expected)
    assert {row.reason for row in actual} == {"unknown", "mistyped"}


def test_offset_reset_and_replay_are_scoped_to_group_and_topic(
    spark, awkward_dir, output
):
    all_resets_df = consumer_groups.topic_rewind(spark, awkward_dir)
    scoped_resets_df = consumer_groups.topic_rewind(
        spark, awkward_dir, group="app", topic="invoices"
    )
    assert to_multiset(scoped_resets_df) == to_multiset(
        all_resets_df.where("group_name = 'app' AND topic = 'invoices'")
    )

    scoped_resets_df.write.parquet(output)
    replayed_df = consumer_groups.topic_replay(spark, awkward_dir, reset=output)
    counts = to_multiset(replayed_df, *consumer_groups.CONSUMER_KEY)
    assert {key[:2] for key in counts} == {("app", "invoices")}
    assert all(counts[row[:3]] == row.pending for row in scoped_resets_df.collect())
