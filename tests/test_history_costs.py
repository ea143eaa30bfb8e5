"""Test that per-batch reads and writes do not grow with a stream's accumulated history."""

import random

import pytest

from tests.builders import (
    DAY_MS,
    MINUTE_MS,
    MONDAY_EPOCH_MS,
    Feed,
    arrival,
    to_multiset,
)
from tillstream.operators.joins import Lookup
from tillstream.sinks.streams import StreamRun
from tillstream.streaming import invoice_intake, till_sessions

BATCHES, ROWS = 25, 8_000


def daily_batches():
    """Yield one batch of sales per day, each with a zero timestamp and three resent invoices."""
    rng = random.Random(5)

    def make_invoice(number: int, arrival_id: int) -> dict:
        day, index = divmod(number, ROWS)
        created_time = (
            MONDAY_EPOCH_MS + day * DAY_MS + index // 200 * 30 * MINUTE_MS
            if index
            else 0
        )
        pos_id = f"T{index % 200}"
        return arrival(
            arrival_id,
            invoice_number=f"N{number}",
            pos_id=pos_id,
            created_time=created_time,
        )

    for day in range(BATCHES):
        duplicates = rng.sample(range(day * ROWS + 3), 3)
        invoice_numbers = [*range(day * ROWS, (day + 1) * ROWS), *duplicates]
        yield [
            make_invoice(number, 2 * day * ROWS + index)
            for index, number in enumerate(invoice_numbers)
        ]


def count_scanned_rows(df) -> int:
    """Return the number of rows decoded by the plan's Parquet scans, before the filter step."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    scans = plan.collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


@pytest.fixture
def follow(spark, monkeypatch, tmp_path, output, run):
    """Provide a stream runner that counts the history rows scanned by each batch but the first."""
    original_prune = Lookup.prune
    scanned_row_counts = []

    def instrumented_prune(lookup, df):
        scanned_row_counts.append(count_scanned_rows(df))
        return original_prune(lookup, df)

    def run_stream(start_query) -> list[int]:
        feed = Feed(spark, tmp_path, "invoices")
        query = start_query(feed.stream(), output, StreamRun(run.checkpoint))
        try:
            for batch in daily_batches():
                feed.add(batch)
                query.processAllAvailable()
        finally:
            query.stop()
        assert len(scanned_row_counts) == BATCHES - 1
        return scanned_row_counts

    monkeypatch.setattr(Lookup, "prune", instrumented_prune)
    return run_stream


def assert_bounded_scan_growth(scanned_row_counts: list[int]) -> None:
    assert max(scanned_row_counts) < ROWS
    assert sum(scanned_row_counts[16:]) < 1.4 * sum(scanned_row_counts[8:16])


def test_deduplication_scans_bounded_history(spark, follow, output):
    assert_bounded_scan_growth(follow(invoice_intake.start_deduplication))
    assert (
        invoice_intake.passed_invoices(spark, output).read().count() == BATCHES * ROWS
    )


def test_sessionization_scans_bounded_history_and_writes_only_changes(
    spark, follow, output
):
    assert_bounded_scan_growth(follow(till_sessions.start_sessions))
    table = till_sessions.till_sessions(spark, output)
    assert table.read().groupBy().sum("invoices").first()[0] == BATCHES * (ROWS + 3)
    write_counts_df = (
        spark.read.parquet(table.changes.path).groupBy(*table.schema.names).count()
    )
    assert set(to_multiset(write_counts_df.select("count").distinct())) == {(1,)}
