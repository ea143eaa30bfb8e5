"""Test streaming queries across stops, restarts, batch retries and late data."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    MONDAY_EPOCH_MS,
    Feed,
    arrival,
    to_multiset,
    instant,
    make_topic_record,
)
from tillstream.schemas import LONG
from tillstream.sinks.streams import (
    AVAILABLE_NOW,
    OutputInUseError,
    StreamRun,
    await_all,
)
from tillstream.sinks.tables import AppendTable
from tillstream.sinks.topics import publish, read_published
from tillstream.sources.topics import StoredTopics
from tillstream.streaming import (
    card_alerts,
    fan_out,
    feed_matching,
    flattening,
    invoice_intake,
    loyalty,
    sales_windows,
    till_sessions,
    topics,
    words,
)


def invoice(number: str, **fields) -> dict:
    return {
        "InvoiceNumber": number,
        "InvoiceLineItems": [{"ItemCode": "tea"}],
        **fields,
    }


@pytest.fixture
def arrivals(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path, "invoices")


@pytest.fixture
def records(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path, "topic_records")


@pytest.fixture
def lines(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path, "text_lines")


@pytest.fixture
def crash_and_resume(monkeypatch, output, run):
    """Return a helper that crashes a job right after its first table write, then restarts it."""
    original_append = AppendTable.append

    def append_and_crash(table, rows, batch_id):
        original_append(table, rows, batch_id)
        raise RuntimeError("planned crash")

    def run_with_restart(start_query, *feeds: Feed) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "append", append_and_crash)
            with pytest.raises(StreamingQueryException, match="planned crash"):
                start_query(
                    *(feed.stream() for feed in feeds), output, run
                ).awaitTermination()
        start_query(*(feed.stream() for feed in feeds), output, run).awaitTermination()

    return run_with_restart


def test_rejects_mismatched_output_and_checkpoint(records, output, run, tmp_path):
    records.add([make_topic_record(0, invoice("A"))])
    flattening.start_topic_flattener(records.stream(), output, run).awaitTermination()

    other_run = StreamRun(str(tmp_path / "other-checkpoint"), AVAILABLE_NOW)
    with pytest.raises(OutputInUseError):
        flattening.start_topic_flattener(records.stream(), output, other_run)
    with pytest.raises(OutputInUseError):
        flattening.start_topic_flattener(
            records.stream(), str(tmp_path / "other-output"), run
        )


def test_batch_publish_rejects_streaming_output_directory(spark, records, output, run):
    loyalty.start_notifier(
        records.add([make_topic_record(0)]).stream(), output, run
    ).awaitTermination()
    with pytest.raises(OutputInUseError):
        publish(read_published(spark, output, msg_offset=LONG), output, ["msg_offset"])


def test_flattener_sets_query_name_and_defaults_to_one_minute_trigger(
    records, output, run
):
    query = flattening.start_topic_flattener(
        records.stream(), output, StreamRun(run.checkpoint)
    )
    try:
        assert query.name.startswith("topic-flattener-")
        assert query._jsq.streamingQuery().trigger().intervalMs() == MINUTE_MS
    finally:
        query.stop()


def test_stream_from_latest_resumes_from_checkpoint(spark, records, output, run):
    def flatten_new_records() -> None:
        source = StoredTopics(spark, str(records.path))
        new_records_df = source.stream_from_latest("invoices", run.checkpoint)
        flattening.start_topic_flattener(new_records_df, output, run).awaitTermination()

    records.add([make_topic_record(7, invoice("old"))])
    flatten_new_records()
    records.add(
        [
            make_topic_record(8, invoice("new")),
            make_topic_record(0, invoice("more"), partition_id=1),
        ]
    )
    flatten_new_records()
    flatten_new_records()
    assert to_multiset(spark.read.json(output), "InvoiceNumber") == to_multiset(
        [("new",), ("more",)]
    )


def test_reads_file_with_old_modification_time(spark, tmp_path, output, run):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for invoice_number, mtime_ms in (
        ("recent", MONDAY_EPOCH_MS),
        ("restored", MONDAY_EPOCH_MS - 400 * DAY_MS),
    ):
        (input_dir / invoice_number).write_text(json.dumps(invoice(invoice_number)))
        os.utime(input_dir / invoice_number, (mtime_ms / 1000, mtime_ms / 1000))
        flattening.start_file_flattener(
            spark, str(input_dir), output, run
        ).awaitTermination()
    assert to_multiset(spark.read.json(output), "InvoiceNumber") == to_multiset(
        [("recent",), ("restored",)]
    )


def test_word_counts_are_complete_after_every_batch(spark, lines, output, run):
    query = words.start_word_count(lines.stream(), output, StreamRun(run.checkpoint))
    table = words.word_count_table(spark, output)
    try:
        lines.add([{"line_text": "to be to"}])
        query.processAllAvailable()
        assert dict(table.read().collect()) == {"to": 2, "be": 1}
        lines.add([{"line_text": "Be  be"}])
        query.processAllAvailable()
        assert dict(table.read().collect()) == {"to": 2, "be": 2, "Be": 1, "": 1}
    finally:
        query.stop()


def test_word_counts_recover_without_rereading_processed_files(
    spark, lines, output, crash_and_resume
):
    crash_and_resume(words.start_word_count, lines.add([{"line_text": "a b a"}]))
    for processed_file in lines.path.iterdir():
        processed_file.write_bytes(b"")
    crash_and_resume(words.start_word_count, lines.add([{"line_text": "a"}]))
    assert dict(words.word_count_table(spark, output).read().collect()) == {
        "a": 3,
        "b": 1,
    }


def test_late_line_emits_only_updated_count(spark, lines, output, run):
    def process_batch(*events: tuple[int, str]) -> None:
        lines.add(
            [{"written_at": instant(ts), "line_text": text} for ts, text in events]
        )
        words.start_hourly_count(lines.stream(), output, run).awaitTermination()

    process_batch((MONDAY_EPOCH_MS, "a b"), (MONDAY_EPOCH_MS + 90 * DAY_MS, "a"))
    process_batch((MONDAY_EPOCH_MS + HOUR_MS - 1, "a"))
    table = words.hourly_counts(spark, output)
    assert to_multiset(table.changes.read_batches([1]), "word", "count") == to_multiset(
        [("a", 2)]
    )
    assert to_multiset(table.read(), "word", "count") == to_multiset(
        [("a", 2), ("b", 1), ("a", 1)]
    )


def test_optional_watermark_closes_old_windows(spark, lines, records, output, run):
    for ts in (MONDAY_EPOCH_MS + 9 * DAY_MS, MONDAY_EPOCH_MS):
        lines.add([{"written_at": instant(ts), "line_text": "a"}])
        records.add([make_topic_record(ts, invoice("A"), msg_time=instant(ts))])
        hourly_query = words.start_hourly_count(
            lines.stream(), f"{output}/a", run.branch("a"), "2 days"
        )
        demand_query = sales_windows.start_item_demand(
            records.stream(), f"{output}/b", run.branch("b"), lateness="2 days"
        )
        await_all([hourly_query, demand_query])
    assert words.hourly_counts(spark, f"{output}/a").read().count() == 1
    assert sales_windows.item_demand(spark, f"{output}/b").read().count() == 4


def test_vocabulary_sketches_persist_across_restarts(
    spark, lines, output, crash_and_resume
):
    for text in ("a b", "b c "):
        crash_and_resume(words.start_vocabulary_size, lines.add([{"line_text": text}]))
    assert to_multiset(words.vocabulary_sizes(spark, output).read()) == to_multiset(
        [(None, 5, 4)]
    )


def test_fan_out_is_idempotent_after_crash_between_writes(
    spark, records, output, crash_and_resume
):
    payloads = [invoice("A", TotalAmount=50, CustomerCardNo="C1"), {}, b"\xff", None]
    records.add(
        [make_topic_record(offset, payload) for offset, payload in enumerate(payloads)]
    )
    crash_and_resume(fan_out.start_fan_out, records)

    outputs = fan_out.FanOut(spark, output)
    assert to_multiset(
        outputs.line_items.read(), "InvoiceNumber", "ItemCode"
    ) == to_multiset([("A", "tea")])
    assert dict(outputs.notifications.read().select("key", "value").collect()) == {
        "A": '{"CustomerCardNo":"C1","TotalAmount":50.0,"EarnedLoyaltyPoints":10.0}',
        None: "{}",
    }
    dead_letters_df = outputs.dead_letters.read().select("msg_offset", "msg_value")
    assert dict(dead_letters_df.collect()) == {2: b"\xff", 3: None}


def test_archiver_writes_each_record_exactly_once_unchanged(
    spark, records, output, run
):
    for offset, payload in enumerate([b"\xff\n", None]):
        records.add([make_topic_record(offset, payload, topic="007", msg_key=b"")])
        topics.start_archiver(records.stream(), output, run).awaitTermination()
    source_df = spark.read.parquet(str(records.path))
    assert to_multiset(
        topics.read_archive(spark, output), *source_df.columns
    ) == to_multiset(source_df)
    assert Path(output, "topic=007", "msg_day=2025-01-06").is_dir()


def test_high_water_marks_persist_across_batches(
    spark, records, output, crash_and_resume
):
    for offset, minutes in enumerate([60, 50, 49]):
        records.add(
            [
                make_topic_record(
                    offset, msg_time=instant(MONDAY_EPOCH_MS + minutes * MINUTE_MS)
                )
            ]
        )
        crash_and_resume(topics.start_lateness_monitor, records)
    late_df = topics.late_records(spark, output).read()
    assert to_multiset(late_df, "msg_offset", "late_ms") == to_multiset(
        [(2, 11 * MINUTE_MS)]
    )


def test_lateness_monitor_rejects_batches_out_of_offset_order(records, output, run):
    def run_monitor(offset: int) -> None:
        stream_df = records.add([make_topic_record(offset)]).stream()
        topics.start_lateness_monitor(stream_df, output, run).awaitTermination()

    run_monitor(5)
    with pytest.raises(StreamingQueryException, match="out of offset order"):
        run_monitor(4)


def test_deduplication_state_persists_across_restarts(
    spark, arrivals, output, crash_and_resume
):
    def make_version(arrival_id: int, **fields) -> dict:
        return arrival(
            arrival_id, **{"invoice_number": "A", "invoice_line_items": []} | fields
        )

    first_batch = [
        make_version(2),
        make_version(1),
        make_version(3, invoice_number=None),
    ]
    second_batch = [
        make_version(4),
        make_version(5, invoice_line_items=None),
        make_version(6, invoice_number=None),
    ]
    for batch in (first_batch, second_batch):
        crash_and_resume(invoice_intake.start_deduplication, arrivals.add(batch))
    deduplicated_df = invoice_intake.passed_invoices(spark, output).read()
    assert to_multiset(deduplicated_df, "arrival_id") == to_multiset(
        [(1,), (3,), (5,), (6,)]
    )


def test_deduplication_fails_when_original_arrives_after_duplicate(
    arrivals, output, run
):
    def deduplicate(*batch: dict) -> None:
        stream_df = arrivals.add(list(batch)).stream()
        invoice_intake.start_deduplication(stream_df, output, run).awaitTermination()

    deduplicate(arrival(9, invoice_number="A"))
    deduplicate(arrival(3))
    with pytest.raises(
        StreamingQueryException, match="arrival 2 came after its copy 9"
    ):
        deduplicate(arrival(2, invoice_number="A"))


def test_upsert_never_overwrites_newer_version_with_older(
    spark, arrivals, output, crash_and_resume
):
    newer = arrival(9, invoice_number="A", total_amount=None)
    older = arrival(2, invoice_number="A")
    for batch in ([newer], [older, arrival(3, invoice_number=None)]):
        crash_and_resume(invoice_intake.start_upsert, arrivals.add(batch))
    latest_df = invoice_intake.latest_invoices(spark, output).read()
    assert to_multiset(
        latest_df, "arrival_id", "total_amount", "arrivals"
    ) == to_multiset([(9, None, 2)])
    assert invoice_intake.invoice_quarantine_table(spark, output).read().count() == 1


def test_retracts_loyalty_points_for_superseded_message(
    spark, records, output, crash_and_resume
):
    def make_message(offset: int, number: str, card: str, amount: float) -> dict:
        return make_topic_record(
            offset, invoice(number, CustomerCardNo=card, TotalAmount=amount)
        )

    first_batch = [
        make_message(1, "A", "C1", 1e300),
        make_message(5, "B", "C2", 10),
        make_message(7, "D", "C2", 1e30),
    ]
    second_batch = [
        make_message(6, "A", "C2", 50),
        make_message(2, "B", "C3", 99),
        make_message(8, "D", None, 1),
    ]
    first_batch += [make_message(9, "E", "C4", 1e40), make_message(10, "F", "C4", 5e11)]
    second_batch += [make_message(11, "E", "C4", 5)]
    for batch in (first_batch, second_batch):
        crash_and_resume(loyalty.start_balances, records.add(batch))
    assert to_multiset(loyalty.read_balances(spark, output)) == to_multiset(
        [("C2", 2, 12.0), ("C4", 2, 1e11 + 1)]
    )


def test_late_invoice_merges_two_sessions(spark, arrivals, output, crash_and_resume):
    for minutes in ([10, 40, 200], [25, 0], [55]):
        arrivals.add(
            [arrival(minute, created_time=minute * MINUTE_MS) for minute in minutes]
        )
        crash_and_resume(till_sessions.start_sessions, arrivals)
    sessions_df = till_sessions.till_sessions(spark, output).read()
    assert to_multiset(
        sessions_df, "first_time", "last_time", "invoices"
    ) == to_multiset([(0, 55 * MINUTE_MS, 5), (200 * MINUTE_MS, 200 * MINUTE_MS, 1)])


def test_late_card_use_triggers_retroactive_alert_once(
    spark, arrivals, output, crash_and_resume
):
    def make_card_use(arrival_id: int, store: str, created_ms: int) -> dict:
        return arrival(
            arrival_id, customer_card_no="C", store_id=store, created_time=created_ms
        )

    start_ms = MONDAY_EPOCH_MS + 5 * MINUTE_MS
    first_batch = [
        make_card_use(1, "A", start_ms + 10 * MINUTE_MS),
        make_card_use(2, "A", start_ms + 10 * MINUTE_MS + 1),
    ]
    for batch in (
        first_batch,
        [make_card_use(3, "B", start_ms)],
        [make_card_use(4, "B", start_ms)],
    ):
        crash_and_resume(card_alerts.start_card_alerts, arrivals.add(batch))
    assert to_multiset(
        card_alerts.card_alerts(spark, output).read(), "arrival_id"
    ) == to_multiset([(1,)])


def test_late_file_matches_previously_unmatched_message(
    spark, records, tmp_path, output, crash_and_resume
):
    files = Feed(spark, tmp_path, "invoice_file_lines")
    table = feed_matching.feed_matches(spark, output)

    records.add(
        [make_topic_record(1, invoice("A")), make_topic_record(2, invoice("B"))]
    )
    crash_and_resume(feed_matching.start_feed_matching, records, files)
    assert to_multiset(table.read(), "msg_offset", "delay_ms") == to_multiset(
        [(1, None), (2, None)]
    )

    for line_no, delay_ms in enumerate([-2 * DAY_MS, 2 * DAY_MS]):
        line_metadata = {
            "file_name": "f",
            "line_no": line_no,
            "landed_at": instant(MONDAY_EPOCH_MS + delay_ms),
        }
        files.add([line_metadata | {"line_text": json.dumps(invoice("A"))}])
        crash_and_resume(feed_matching.start_feed_matching, records, files)
    expected = [(1, -2 * DAY_MS), (1, 2 * DAY_MS), (2, None)]
    assert to_multiset(table.read(), "msg_offset", "delay_ms") == to_multiset(expected)


def test_hourly_revenue_has_no_state_operators_or_data_loss(
    spark, arrivals, output, run
):
    def process_batch(landed_ms: int, *event_times: int | None) -> None:
        rows = [
            arrival(1, landed_at=instant(landed_ms), created_time=ts)
            for ts in event_times
        ]
        query = sales_windows.start_hourly_revenue(
            arrivals.add(rows).stream(), output, run
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []

    process_batch(
        MONDAY_EPOCH_MS, MONDAY_EPOCH_MS + DAY_MS, MONDAY_EPOCH_MS + DAY_MS + 1, None
    )
    process_batch(MONDAY_EPOCH_MS + 9 * DAY_MS, MONDAY_EPOCH_MS + 9 * DAY_MS)
    process_batch(MONDAY_EPOCH_MS, MONDAY_EPOCH_MS - DAY_MS, MONDAY_EPOCH_MS + DAY_MS)
    table = sales_windows.hourly_revenue(spark, output)
    assert to_multiset(table.read(), "invoices") == to_multiset([(1,), (1,), (2,)])
    assert table.changes.read_batch(2).count() == 2
    assert sales_windows.arrival_quarantine_table(spark, output).read().count() == 2
