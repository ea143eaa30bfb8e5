"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tillstream.plans import (
    consumer_groups,
    invoice_messages,
    loyalty,
    pairs,
    sales_reports,
    survey_reports,
    survey_uploads,
)
from tillstream.plans.baskets import to_baskets
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sources.invoices import decode_records, read_current_invoices
from tillstream.sources.topics import stored_topics
from tillstream.streaming.flattening import (
    TOPIC_HEADER_FIELDS,
    fields_to_decode,
    flatten_line_items,
)


@pytest.fixture
def plan_of(configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (\S+)", plan))))


def test_message_jobs_parse_once_in_jvm_without_shuffle(spark, data_dir, plan_of):
    records_df = stored_topics(spark, data_dir).read("invoices")
    decoded_df = decode_records(
        records_df, fields_to_decode(TOPIC_HEADER_FIELDS, INVOICE_SCHEMA)
    )
    messages_df = loyalty.notifications(records_df, "out").select(
        "topic", "key", "value"
    )
    for df in (flatten_line_items(decoded_df, TOPIC_HEADER_FIELDS), messages_df):
        plan = plan_of(df)
        assert plan.count("from_json(StructField(mark_") == 1
        assert not re.search("Exchange|Python|CashierID", plan)
        assert "EqualTo(topic,invoices)" in plan
        assert get_scanned_columns(plan) == {"msg_value", "topic"}


def test_pair_parsing_uses_single_codegen_stage(spark, data_dir, plan_of):
    plan = plan_of(pairs.parse_pairs(spark, data_dir))
    assert set(re.findall(r"\*\((\d)\)", plan)) == {"1"}
    assert not re.search("Exchange|Python", plan)


def test_age_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(survey_reports.survey_filter_project(spark, data_dir))
    assert "LessThan(age,40)" in plan
    assert get_scanned_columns(plan) == {"age", "gender", "country", "state_code"}


def test_invoices_are_partially_deduplicated_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(sales_reports.monthly_tax_report(spark, data_dir))
    assert re.search(
        r"hashpartitioning\(invoice_number.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    ("report", "fields"),
    [
        (
            sales_reports.best_sellers,
            {"store_id", "item_code", "item_qty", "total_value"},
        ),
        (sales_reports.price_elasticity, {"item_code", "item_qty", "item_price"}),
        (to_baskets, {"item_code"}),
    ],
)
def test_unused_line_item_fields_are_pruned(spark, data_dir, plan_of, report, fields):
    plan = plan_of(report(read_current_invoices(spark, data_dir)))
    assert get_scanned_columns(plan) == {
        "arrival_id",
        "invoice_number",
        "invoice_line_items",
        *fields,
    }


@pytest.fixture
def written_plans(monkeypatch, plan_of) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def explain_and_write(writer, *args, **kwargs) -> None:
        plans.append(plan_of(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def test_topic_lag_scans_offsets_once_without_joining_records(
    spark, data_dir, plan_of, written_plans
):
    plan = plan_of(consumer_groups.topic_lag(spark, data_dir))
    (scan_plan,) = written_plans
    assert (
        get_scanned_columns(scan_plan) == {"topic", "partition_id", "msg_offset"}
        and "Join" not in scan_plan
    )
    assert not re.search("Cartesian|NestedLoop|topic_records", plan)


def test_load_jobs_scan_and_validate_input_once(
    spark, data_dir, tmp_path, output, written_plans
):
    (tmp_path / "upload.csv").write_text("header\nline")
    invoice_messages.decode_invoice_records(spark, data_dir)
    survey_uploads.load_uploads(spark, str(tmp_path / "upload.csv"), output)
    records_plan, uploads_plan = written_plans
    assert (
        records_plan.count("from_json(StructField(mark_")
        == uploads_plan.count("RLIKE(line_text")
        == 1
    )
    assert all(
        plan.count("FileScan") == 1 and "Exchange" not in plan for plan in written_plans
    )
