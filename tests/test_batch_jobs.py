"""Test batch job writes and results that the reference SQL does not cover."""

import json
from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from tests.builders import (
    DAY_MS,
    MONDAY_EPOCH_MS,
    arrival,
    to_multiset,
    frame,
    instant,
    line,
    make_topic_record,
)
from tests.comparison import assert_equals_sql, run_sql, fetch_sql_rows
from tillstream.plans import (
    baskets,
    customers,
    invoice_files,
    invoice_messages,
    invoice_tables,
    loyalty,
    pairs,
    topic_text,
    topic_upkeep,
)
from tillstream.registry import sql_statement
from tillstream.schemas import ADDRESS_SCHEMA, INVOICE_SCHEMA, LINE_ITEM_SCHEMA
from tillstream.sources.files import read_numbered_lines
from tillstream.streaming.flattening import invoice_flatten_inferred_stream
from tillstream.streaming.loyalty import loyalty_notifications_stream


def holders_by_item(tables: str) -> dict[str, set[str]]:
    invoices_by_item = defaultdict(set)
    for invoice, item in fetch_sql_rows(tables, sql_statement("basket_items")):
        invoices_by_item[item].add(invoice)
    return dict(sorted(invoices_by_item.items()))


def test_encoded_invoices_decode_to_the_stored_rows(spark, tables):
    def rename_fields(struct: dict | None, names: list[str]) -> dict | None:
        return struct and dict(zip(names, struct.values(), strict=True))

    messages = {
        r[0]: r
        for r in invoice_messages.encode_invoice_records(spark, tables).collect()
    }
    stored_rows = run_sql(
        tables, "SELECT * EXCLUDE (landed_at) FROM invoices"
    ).to_pylist()
    assert len(messages) == len(stored_rows)
    for row in stored_rows:
        message = messages[row.pop("arrival_id")]
        address, items = row["delivery_address"], row["invoice_line_items"]
        expected = rename_fields(row, INVOICE_SCHEMA.names) | {
            "DeliveryAddress": rename_fields(address, ADDRESS_SCHEMA.names),
            "InvoiceLineItems": items
            and [rename_fields(item, LINE_ITEM_SCHEMA.names) for item in items],
        }
        assert json.dumps(json.loads(message.value)) == json.dumps(expected)
        assert message.key == row["invoice_number"] and "\n" not in message.value
        assert message[3:] == (
            16,
            row["total_amount"],
            address and address["address_line"],
            None if items is None else len(items),
        )


@pytest.mark.parametrize(
    "job", [loyalty.loyalty_notifications, loyalty_notifications_stream]
)
def test_notifications_include_loyalty_points_for_every_record(spark, tables, job):
    messages = job(spark, tables)
    fields = ["CustomerCardNo", "TotalAmount", "EarnedLoyaltyPoints"]
    points_sql = sql_statement("loyalty_points_snapshot")
    statement = f"SELECT InvoiceNumber AS key, {', '.join(fields)} FROM ({points_sql})"
    assert_equals_sql(messages.drop("value"), tables, statement)
    for row in messages.collect():
        non_null_fields = [
            (name, row[name]) for name in fields if row[name] is not None
        ]
        assert list(json.loads(row.value).items()) == non_null_fields


def test_flattening_with_inferred_schema_matches_explicit_schema(spark, data_dir):
    flattened_df = invoice_flatten_inferred_stream(spark, data_dir)
    assert_equals_sql(
        flattened_df, data_dir, sql_statement("invoice_flatten_file_stream")
    )


def test_households_match_breadth_first_search(spark, tables):
    neighbours = defaultdict(set)
    for card, contact in fetch_sql_rows(
        tables,
        """SELECT customer_card_no, delivery_address.contact_number FROM invoices
        WHERE customer_card_no IS NOT NULL""",
    ):
        neighbours[card] |= {(contact,)} if contact else set()
        neighbours[contact,].add(card)

    expected = {}
    for card in sorted(node for node in neighbours if isinstance(node, str)):
        if card in expected:
            continue
        visited, frontier = set(), {card}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        members = [node for node in visited if isinstance(node, str)]
        expected |= {member: (member, card, len(members)) for member in members}
    assert to_multiset(customers.card_households(spark, tables)) == to_multiset(
        list(expected.values())
    )


def test_frequent_itemsets_match_depth_first_search(spark, tables):
    invoices_by_item = holders_by_item(tables)
    all_invoices = set().union(*invoices_by_item.values())
    min_support = max(5, len(all_invoices) / 500)

    def mine_itemsets(
        prefix: list[str], prefix_invoices: set[str], candidates: list[str]
    ):
        frequent = [
            item
            for item in candidates
            if len(prefix_invoices & invoices_by_item[item]) >= min_support
        ]
        for index, item in enumerate(frequent):
            itemset = [*prefix, item]
            invoices = prefix_invoices & invoices_by_item[item]
            yield ",".join(itemset), len(itemset), len(invoices), len(invoices) / len(
                all_invoices
            )
            yield from mine_itemsets(itemset, invoices, frequent[index + 1 :])

    expected = list(mine_itemsets([], all_invoices, list(invoices_by_item)))
    assert to_multiset(baskets.frequent_itemsets(spark, tables)) == to_multiset(
        expected
    )


def test_copurchase_rank_matches_dense_pagerank(spark, tables):
    invoices_by_item = holders_by_item(tables)
    adjacency = np.array(
        [
            [len(a & b) for b in invoices_by_item.values()]
            for a in invoices_by_item.values()
        ],
        float,
    )
    np.fill_diagonal(adjacency, 0)
    has_edges = adjacency.any(axis=0)
    adjacency = adjacency[has_edges][:, has_edges]
    scores = np.full(len(adjacency), 1 / len(adjacency))
    for _ in range(20):
        scores = 0.15 / len(adjacency) + 0.85 * adjacency @ (
            scores / adjacency.sum(axis=0)
        )

    actual = sorted(baskets.item_copurchase_rank(spark, tables).collect())
    assert [row.item_code for row in actual] == [
        item for item, is_linked in zip(invoices_by_item, has_edges) if is_linked
    ]
    assert [row.partners for row in actual] == list((adjacency > 0).sum(axis=0))
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-9)


def test_compaction_preserves_lines_and_writes_one_file_per_small_partition(
    spark, tables
):
    summary = invoice_files.invoice_file_compaction(spark, tables)
    volumes_sql = sql_statement("weekly_line_volumes")
    assert_equals_sql(
        summary, tables, f"SELECT *, 1 AS output_files FROM ({volumes_sql})"
    )


def test_compaction_splits_large_partition_into_multiple_files(
    spark, as_if_large, output
):
    rows = [
        {
            "file_name": "a",
            "line_no": number,
            "landed_at": instant(MONDAY_EPOCH_MS),
            "line_text": "x" * 10,
        }
        for number in range(400)
    ]
    lines = frame(spark, "invoice_file_lines", rows)
    (week,) = invoice_files.compact_by_week(lines, output, file_bytes=1_000).collect()
    assert (week.lines, week.text_bytes) == (400, 4_000)
    assert 1 < week.output_files <= 4


def test_backfill_overwrites_only_affected_date_partitions(spark, output):
    times = [MONDAY_EPOCH_MS, MONDAY_EPOCH_MS + DAY_MS, None]
    history = [
        arrival(arrival_id, created_time=time) for arrival_id, time in enumerate(times)
    ]
    invoice_tables.backfill_line_items(frame(spark, "invoices", history), output)
    backfilled_df = invoice_tables.backfill_line_items(
        frame(spark, "invoices", [arrival(7)]), output
    )
    assert to_multiset(backfilled_df, "arrival_id", "sale_day") == to_multiset(
        [(7, date(2025, 1, 6)), (1, date(2025, 1, 7)), (2, None)]
    )


def test_validation_stores_rows_unchanged(spark, output):
    invoices = frame(
        spark, "invoices", [arrival(1), arrival(2, invoice_line_items=[line(None)])]
    )
    valid, invalid = invoices.collect()
    accepted_df, rejected_df = invoice_tables.validate_invoices(
        invoices, f"{output}/a", f"{output}/q"
    )
    assert accepted_df.collect() == [valid]
    assert rejected_df.collect() == [(*invalid, "bad_line")]


def test_exports_precomputed_pairs(spark, output):
    pairs_df = spark.createDataFrame(
        [("Ana", 23), ("Bo", -8)], "name string, number int"
    )
    assert to_multiset(pairs.export_pairs(pairs_df, output)) == to_multiset(
        [("('Ana', 23)",), ("('Bo', -8)",)]
    )


def test_dump_preserves_offset_order_across_files(spark, as_if_large, output):
    records = [
        make_topic_record(n, str(n), partition_id=int(n % 10 == 0)) for n in range(500)
    ]
    shuffled_df = frame(spark, "topic_records", records).repartition(4, "msg_value")
    topic_text.write_dump(topic_text.format_records(shuffled_df), output)

    part_files = sorted(Path(output, "topic=invoices", "partition_id=0").glob("part-*"))
    assert len(part_files) > 1
    actual = [int(text) for path in part_files for text in path.read_text().split()]
    assert actual == [n for n in range(500) if n % 10]


def test_key_compaction_is_idempotent(spark):
    history = [
        (b"a", "old"),
        (b"b", "gone"),
        (b"", ""),
        (None, "x"),
        (b"a", "new"),
        (b"b", None),
    ]
    records = [
        make_topic_record(n, value, msg_key=key)
        for n, (key, value) in enumerate(history)
    ]
    compacted_df = topic_upkeep.compact_keys(frame(spark, "topic_records", records))
    assert to_multiset(compacted_df, "msg_key", "msg_value", "versions") == to_multiset(
        [(b"a", b"new", 2), (b"", b"", 1)]
    )
    assert to_multiset(
        topic_upkeep.compact_keys(compacted_df).drop("versions")
    ) == to_multiset(compacted_df.drop("versions"))


def test_line_numbers_are_contiguous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "500")
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("\n".join(str(number) for number in range(1, 801)))
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    expected = [(number, str(number)) for number in range(1, 801)] * 2
    assert to_multiset(numbered_df, "line_no", "line_text") == to_multiset(expected)
