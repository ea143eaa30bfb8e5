"""Tests for incrementally updated tables and the shared workspace."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.builders import DAY_MS, MONDAY_EPOCH_MS, arrival, to_multiset, frame, line
from tillstream import workspace
from tillstream.functions.numbers import extract_serial_number
from tillstream.plans.monthly_loads import DailySalesTable, LineItemTable
from tillstream.schemas import INT, STRING, struct_schema
from tillstream.sinks.tables import AppendTable, KeyedTable

SCHEMA = struct_schema(key=STRING, value=INT)


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_append_is_idempotent_per_batch_id(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    assert table.read().collect() == []
    table.append(rows(spark, ("a", 1)), 9)
    table.append(rows(spark, ("b", 2)), 10)
    table.append(rows(spark, ("again", 3)), 10)

    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])
    assert to_multiset(table.read(before=10)) == to_multiset([("a", 1)])
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        [("a", 1, 9), ("b", 2, 10)]
    )


def test_lookup_pushes_down_key_range_filters(spark, output, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "1000")
    table = AppendTable(spark, output, SCHEMA, extract_serial_number("key"))
    table.append(
        rows(spark, *((key, 1) for key in ["N1", "N2", "M2", "N3", "N4", "x", None])), 0
    )
    result_df = table.lookup(
        rows(spark, ("N2", 0), ("N4", 0), ("x", 0), (None, 0)).select("key")
    )

    assert to_multiset(result_df, "key") == to_multiset(
        [("N2",), ("N4",), ("x",), (None,)]
    )
    result_df.explain()
    assert (
        "GreaterThanOrEqual(place,2),LessThanOrEqual(place,2)"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize("merge_every", [2, 16])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, output, merge_every):
    table = KeyedTable(spark, output, SCHEMA, ["key"], merge_every=merge_every)
    batches = [
        [("a", 1), ("a", 2), ("b", 1), (None, 1), ("c", 1)],
        [("a", 3), ("b", None)],
        [(None, 2), ("c", None)],
        [],
        [("b", 5)],
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(rows(spark, *batch), batch_id, delete_when=col("value").isNull())
    table.upsert(rows(spark, ("a", 99)), 1)

    assert to_multiset(table.read()) == to_multiset([("a", 3), ("b", 5), (None, 2)])
    assert to_multiset(table.read(before=2)) == to_multiset(
        [("a", 3), (None, 1), ("c", 1)]
    )
    keys_df = rows(spark, (None, 0), ("c", 0)).select("key")
    assert to_multiset(table.lookup(keys_df)) == to_multiset([(None, 2)])
    assert table.changes.merged_runs() == ([(0, 1), (0, 3)] if merge_every == 2 else [])


def test_upsert_rejects_out_of_order_batch(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"])
    table.upsert(rows(spark, ("a", 1)), 5)
    with pytest.raises(ValueError, match="older"):
        table.upsert(rows(spark, ("a", 2)), 4)


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, output):
    table = LineItemTable(spark, output)
    initial_df = frame(
        spark,
        "invoices",
        [
            arrival(1, invoice_line_items=[line("tea"), line("jam")]),
            arrival(2),
            arrival(9),
        ],
    )
    updates_df = frame(
        spark,
        "invoices",
        [
            arrival(3, invoice_number="N1", invoice_line_items=[line("jam")]),
            arrival(4, invoice_number="N2", invoice_line_items=None),
            arrival(5, invoice_number="N9", invoice_line_items=[line("stale")]),
        ],
    )
    table.merge(initial_df, 1)
    rows_before = to_multiset(table.read())

    failing_col = when(col("arrival_id") == 4, raise_error("disk")).otherwise(
        col("arrival_id")
    )
    with pytest.raises(Exception, match="disk"):
        table.merge(updates_df.repartition(2).withColumn("arrival_id", failing_col), 2)
    assert to_multiset(table.read()) == rows_before

    table.merge(updates_df, 2)
    table.merge(updates_df, 2)
    columns = ("invoice_number", "line_no", "item_code", "loads")
    assert to_multiset(table.read(), *columns) == to_multiset(
        [("N1", 1, "jam", 2), ("N9", 1, "tea", 2)]
    )

    table.merge(initial_df, 3)
    assert to_multiset(table.read(), *columns) == to_multiset(
        [("N1", 1, "jam", 3), ("N9", 1, "tea", 3)]
    )


def test_daily_sales_refresh_rewrites_only_affected_days(spark, output):
    table = DailySalesTable(spark, output)
    table.refresh(frame(spark, "invoices", [arrival(1), arrival(2, store_id="S2")]), 1)
    redated_invoice = arrival(
        3, invoice_number="N1", created_time=MONDAY_EPOCH_MS + DAY_MS, total_amount=7.0
    )
    for load_id in (2, 2, 3):
        table.refresh(frame(spark, "invoices", [redated_invoice]), load_id)

    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)
    assert to_multiset(table.read()) == to_multiset(
        [("S1", tuesday, 1, 7.0, 0), ("S2", monday, 1, 10.0, 0)]
    )
    changes_df = table.table.changes.read_batches([2, 3])
    assert to_multiset(changes_df, "store_id", "sale_day", "is_deleted") == to_multiset(
        [("S1", monday, True), ("S1", tuesday, False)]
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING)).as_uri()
    materialized_df = workspace.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(uri.startswith(shared_uri) for uri in materialized_df.inputFiles())


def test_stored_deletes_files_on_context_exit(spark):
    with workspace.stored(spark.range(3)) as materialized_df:
        files = [
            Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
        ]
        assert materialized_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))
