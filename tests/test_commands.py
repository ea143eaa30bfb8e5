"""Test the CLI against real files. All file contents, including malformed lines, are synthetic."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.awkward_tables import EdgeCaseTables
from tests.builders import Feed, arrival, to_multiset, make_topic_record
from tests.comparison import assert_equals_sql, run_sql
from tillstream.cli import main
from tillstream.commands import STREAMS
from tillstream.plans.monthly_loads import DailySalesTable, LineItemTable
from tillstream.registry import sql_statement
from tillstream.schemas import UPLOAD_COLUMNS
from tillstream.session import BATCH_BYTES_SETTING
from tillstream.sinks.topics import read_published
from tillstream.streaming.card_alerts import card_alerts
from tillstream.streaming.fan_out import FanOut
from tillstream.streaming.feed_matching import feed_matches
from tillstream.streaming.invoice_intake import latest_invoices, passed_invoices
from tillstream.streaming.loyalty import read_balances
from tillstream.streaming.sales_windows import hourly_revenue, item_demand
from tillstream.streaming.till_sessions import till_sessions
from tillstream.streaming.topics import late_records, read_archive
from tillstream.streaming.words import hourly_counts, vocabulary_sizes

pytestmark = pytest.mark.usefixtures("spark")

AVAILABLE_NOW_FLAG = "--trigger=available-now"
INVOICE = {
    "InvoiceNumber": "A",
    "StoreID": "S1",
    "CustomerCardNo": "C1",
    "TotalAmount": 50,
    "InvoiceLineItems": [{"ItemCode": "tea", "ItemQty": 2}] * 2,
}


def command(*args) -> None:
    main([str(arg) for arg in args])


def read_output_lines(output_dir: str | Path) -> list[str]:
    part_files = sorted(Path(output_dir).rglob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def topics(spark, tmp_path) -> Path:
    values = [INVOICE, {"InvoiceNumber": "B", "TotalAmount": 5}, "broken", None]
    records = [make_topic_record(offset, value) for offset, value in enumerate(values)]
    return Feed(spark, tmp_path, "topic_records").add(records).path


def test_list_and_run(spark, data_dir, output, capsys):
    command("list")
    assert "topic_lag" in capsys.readouterr().out
    command("run", "topic_lag", data_dir, "--output", output)
    assert spark.read.parquet(output).count() > 0
    with pytest.raises(SystemExit, match="unknown name"):
        command("run", "nothing", data_dir)


def test_run_with_a_parameter(spark, topics, output):
    args = ["run", "topic_reset_to_time", topics.parent, "--output", output]
    command(*args, "--param", "moment=2025-01-06T00:00:01")
    assert to_multiset(spark.read.parquet(output), "start_offset") == to_multiset(
        [(4,)]
    )
    with pytest.raises(SystemExit, match="choose from: moment"):
        command(*args, "--param", "other=1")


@pytest.mark.parametrize("odd_ages", [[], ["NA", "thirty", ""]])
@pytest.mark.parametrize("options", [[], ["--schema", "Age string, Country string"]])
def test_count_respondents(inbox, capsys, odd_ages, options):
    ages_by_country = {
        "United States": [37, 44, 31, 33, 35, 42],
        "Canada": [32, 39, 40],
        "United Kingdom": [31, *odd_ages],
    }
    for country, ages in ages_by_country.items():
        lines = ['"Age","Country"', *(f'{age},"{country}"' for age in ages)]
        (inbox / f"{country}.csv").write_text("\n".join(lines))

    command("count-respondents", inbox, *options)
    cells = [
        cell.strip()
        for cell in capsys.readouterr().out.split("|")
        if cell[:1].isalnum()
    ]
    assert cells[2:] == ["United States", "4", "Canada", "2", "United Kingdom", "1"]


def test_load_responses(spark, inbox, output):
    valid_line = "2025-01-06 08:00:00, 31 ," + '"a ""b"", c",' + "NA," * 23
    invalid_lines = ["too,short", valid_line + ",", valid_line + '"unclosed', "  "]
    (inbox / "wave.csv").write_text(
        "\n".join([",".join(UPLOAD_COLUMNS), valid_line, "", *invalid_lines])
    )

    command("load-responses", inbox, output)
    loaded_df = spark.read.parquet(f"{output}/status=loaded")
    assert to_multiset(loaded_df, "Age", "Gender", "state", "comments") == to_multiset(
        [(31, 'a "b", c', "NA", None)]
    )
    quarantined = (
        spark.read.parquet(f"{output}/status=rejected").sort("line_no").collect()
    )
    assert [(row.line_no, row.line_text) for row in quarantined] == list(
        enumerate(invalid_lines, 4)
    )
    assert all(row.file_name.endswith("/wave.csv") for row in quarantined)


def test_export_pairs(inbox, output):
    (inbox / "a.txt").write_text("Ana +07 extra\nBo\n")
    (inbox / "b.txt").write_text("D'Or -3\n")
    with pytest.raises(ValueError, match="no_number"):
        command("export-pairs", inbox, output, "--strict")
    assert not Path(output).exists()

    command("export-pairs", inbox, output, "--single-file")
    assert len(list(Path(output).glob("part-*"))) == 1
    assert sorted(read_output_lines(output)) == ['("D\'Or", -3)', "('Ana', 7)"]
    assert read_output_lines(f"{output}-rejects") == ["Bo"]
    with pytest.raises(AnalysisException, match="already exists"):
        command("export-pairs", inbox, output)


@pytest.mark.parametrize("schema", ["declared", "inferred", "saved"])
def test_flatten_files(inbox, output, run, tmp_path, schema):
    (inbox / "first.json").write_text(
        json.dumps(INVOICE) + '\nbroken\n{"storeid":1,"x":1,"x":2}\n'
    )
    options = ["--infer-schema"] if schema == "inferred" else []
    if schema == "saved":
        command("infer-schema", inbox, tmp_path / "schema.json")
        options = ["--schema-file", tmp_path / "schema.json"]
    command(
        "flatten-files", inbox, output, run.checkpoint, AVAILABLE_NOW_FLAG, *options
    )

    delivery_invoice = {
        "DeliveryAddress": {"City": "Oro"},
        "InvoiceLineItems": [{"ItemQty": "two"}],
    }
    (inbox / "second.json").write_text(json.dumps([delivery_invoice]))
    command(
        "flatten-files", inbox, output, run.checkpoint, AVAILABLE_NOW_FLAG, *options
    )

    expected_item = '{"InvoiceNumber":"A","StoreID":"S1","ItemCode":"tea","ItemQty":2}'
    assert sorted(read_output_lines(output)) == [
        '{"City":"Oro"}',
        expected_item,
        expected_item,
    ]


@pytest.mark.parametrize(("options", "copies"), [([], 2), (["--from-latest"], 0)])
def test_flatten_topic(topics, output, run, options, copies):
    command(
        "flatten-topic",
        topics,
        "invoices",
        output,
        run.checkpoint,
        AVAILABLE_NOW_FLAG,
        *options,
    )
    assert (
        read_output_lines(output)
        == ['{"InvoiceNumber":"A","ItemCode":"tea","ItemQty":2}'] * copies
    )


def test_notify_loyalty(spark, topics, output, run):
    for _ in range(2):
        command(
            "notify-loyalty",
            topics,
            "invoices",
            output,
            "points",
            run.checkpoint,
            AVAILABLE_NOW_FLAG,
        )
    with_card = '{"CustomerCardNo":"C1","TotalAmount":50.0,"EarnedLoyaltyPoints":10.0}'
    without_card = '{"TotalAmount":5.0,"EarnedLoyaltyPoints":1.0}'
    malformed_and_tombstone = [("points", None, "{}")] * 2
    assert to_multiset(read_published(spark, output)) == to_multiset(
        [
            ("points", "A", with_card),
            ("points", "B", without_card),
            *malformed_and_tombstone,
        ]
    )


def test_count_words_prints_running_counts(inbox, run, capsys):
    for file_name in ("a.txt", "b.txt"):
        (inbox / file_name).write_text("to be to")
        command("count-words", inbox, run.checkpoint, AVAILABLE_NOW_FLAG)
    last_batch = capsys.readouterr().out.replace(" ", "").split("Batch:1")[1]
    assert "|to|4|\n|be|2|" in last_batch


def make_table_reader(table_factory):
    return lambda spark, output: table_factory(spark, output).read()


# Map each stream to its output reader and the reference SQL for some or all output columns.
OUTPUTS = {
    "archive": (read_archive, "SELECT * FROM topic_records"),
    "late-records": (make_table_reader(late_records), "late_record_stream"),
    "fan-out": (lambda *args: FanOut(*args).summary(), "invoice_topic_fan_out"),
    "balances": (read_balances, "loyalty_balance_stream"),
    "item-demand": (make_table_reader(item_demand), "item_demand_sliding_stream"),
    "feed-match": (make_table_reader(feed_matches), "invoice_feed_match_stream"),
    "deduplicate": (make_table_reader(passed_invoices), "invoice_dedup_stream"),
    "upsert": (make_table_reader(latest_invoices), "invoice_upsert_stream"),
    "enrich": (
        lambda spark, output: spark.read.parquet(output),
        "line_item_enrichment_stream",
    ),
    "hourly-revenue": (
        make_table_reader(hourly_revenue),
        "store_revenue_window_stream",
    ),
    "till-sessions": (make_table_reader(till_sessions), "till_session_stream"),
    "card-alerts": (make_table_reader(card_alerts), "card_velocity_alert_stream"),
    "hourly-words": (make_table_reader(hourly_counts), "word_count_window_stream"),
    "vocabulary": (
        make_table_reader(vocabulary_sizes),
        "SELECT channel_name, sum(len(split(line_text, ' ')))::BIGINT AS tokens "
        "FROM text_lines GROUP BY ALL",
    ),
}
OUT_OF_ORDER_MESSAGES = {
    "deduplicate": "came after its copy",
    "late-records": "out of offset order",
}


def write_backlog(data_dir: Path, newest_first: bool) -> None:
    """Write the edge-case tables, splitting each feed into three files by arrival order."""
    EdgeCaseTables(seed=2).write(data_dir, files=1)
    sort_columns = {
        "invoices": "arrival_id",
        "topic_records": "msg_offset",
        "text_lines": "line_id",
    }
    for table_name, sort_column in sort_columns.items():
        table = pq.read_table(data_dir / f"{table_name}.parquet").sort_by(sort_column)
        rows_per_file = len(table) // 3 + 1
        for file_index in range(3):
            file_path = data_dir / f"{table_name}.parquet" / f"{file_index}.parquet"
            pq.write_table(
                table.slice(file_index * rows_per_file, rows_per_file), file_path
            )
            os.utime(
                file_path, (0, 100 - file_index if newest_first else 100 + file_index)
            )


@pytest.mark.parametrize("stream", STREAMS)
def test_follow_processes_backlog_in_micro_batches(
    spark, configure, inbox, output, run, stream
):
    configure(BATCH_BYTES_SETTING, "1")
    write_backlog(inbox, newest_first=stream not in OUT_OF_ORDER_MESSAGES)
    command("follow", stream, inbox, output, run.checkpoint, AVAILABLE_NOW_FLAG)
    assert Path(run.checkpoint, "commits", "2").exists()

    read_output, statement = OUTPUTS[stream]
    result_df, statement = (
        read_output(spark, output),
        sql_statement(statement) or statement,
    )
    columns = [
        name
        for name in run_sql(inbox, statement).column_names
        if name in result_df.columns
    ]
    assert_equals_sql(
        result_df.select(columns),
        inbox,
        f"SELECT {', '.join(columns)} FROM ({statement})",
    )


@pytest.mark.parametrize("stream", OUT_OF_ORDER_MESSAGES)
def test_follow_fails_on_reversed_backlog_for_order_sensitive_streams(
    configure, inbox, output, run, stream
):
    configure(BATCH_BYTES_SETTING, "1")
    write_backlog(inbox, newest_first=True)
    with pytest.raises(StreamingQueryException, match=OUT_OF_ORDER_MESSAGES[stream]):
        command("follow", stream, inbox, output, run.checkpoint, AVAILABLE_NOW_FLAG)


def test_follow_with_a_parameter(spark, topics, output, run):
    command(
        "follow",
        "balances",
        topics.parent,
        output,
        run.checkpoint,
        AVAILABLE_NOW_FLAG,
        "--param=rate=0.5",
    )
    assert to_multiset(read_balances(spark, output)) == to_multiset([("C1", 1, 25.0)])


def test_publish_lines(spark, inbox, output, tmp_path):
    (inbox / "lines.txt").write_text("7=>a=>b\nbare\n")
    quarantine_dir = tmp_path / "quarantine"
    command(
        "publish-lines", inbox, output, "keyed", quarantine_dir, "--key-separator", "=>"
    )
    command("publish-lines", inbox, output, "plain", quarantine_dir)
    assert to_multiset(read_published(spark, output)) == to_multiset(
        [("keyed", "7", "a=>b"), ("plain", None, "7=>a=>b"), ("plain", None, "bare")]
    )
    assert to_multiset(
        spark.read.parquet(str(quarantine_dir)), "line_text"
    ) == to_multiset([("bare",)])


def test_dump_topic(topics, output):
    command("dump-topic", topics, "invoices", output, "--key-separator", ":")
    assert read_output_lines(output)[2:] == ["null:broken", "null:null"]


def test_publish_and_dump_preserve_line_order(inbox, output, tmp_path):
    lines = [f"line {i}" for i in range(300)]
    (inbox / "a.txt").write_text("\n".join(lines[:200]))
    (inbox / "b.txt").write_text("\n".join(lines[200:]))
    command(
        "publish-lines", inbox, tmp_path / "topics", "news", tmp_path / "quarantine"
    )
    command("dump-topic", tmp_path / "topics", "news", output)
    assert read_output_lines(output) == lines


def test_flatten_topic_reads_encoded_invoices(spark, output, run, tmp_path):
    invoices_path = Feed(spark, tmp_path, "invoices").add([arrival(1)]).path
    for _ in range(2):
        command("encode-invoices", invoices_path, tmp_path / "topics", "out")
        command(
            "flatten-topic",
            tmp_path / "topics",
            "out",
            output,
            run.checkpoint,
            AVAILABLE_NOW_FLAG,
        )
    published_df = read_published(spark, str(tmp_path / "topics"))
    assert to_multiset(published_df, "topic", "key") == to_multiset([("out", "N1")] * 2)
    assert to_multiset(
        spark.read.json(output), "InvoiceNumber", "ItemCode"
    ) == to_multiset([("N1", "tea")] * 2)


def test_decode_invoices_and_rescue_values(spark, topics, output, tmp_path):
    command("decode-invoices", topics, "invoices", output)
    assert to_multiset(
        spark.read.parquet(f"{output}/status=ok"), "InvoiceNumber"
    ) == to_multiset([("A",), ("B",)])
    dead_letter_df = spark.read.parquet(f"{output}/status=malformed")
    assert to_multiset(dead_letter_df, "msg_offset", "msg_value") == to_multiset(
        [(2, b"broken")]
    )
    command("rescue-values", topics, "invoices", tmp_path / "rescued")
    assert spark.read.parquet(str(tmp_path / "rescued")).count() == 0


def test_consume_group_resumes_from_its_committed_offsets(
    spark, topics, output, tmp_path
):
    commit = {"commit_id": 1, "topic": "invoices", "partition_id": 0, "next_offset": 3}
    commits_path = (
        Feed(spark, tmp_path, "offset_commits")
        .add([commit | {"group_name": "app"}])
        .path
    )
    for options in ([], [], ["--shift=-2"], ["--from-earliest"]):
        command(
            "consume-group", topics, commits_path, "app", "invoices", output, *options
        )
    counts_by_run = to_multiset(spark.read.parquet(f"{output}/delivered"), "run_no")
    assert [counts_by_run[run_no,] for run_no in (1, 2, 3, 4)] == [1, 0, 2, 4]


def test_invoice_load_commands(spark, tmp_path, output):
    load_path = (
        Feed(spark, tmp_path, "invoices")
        .add([arrival(1), arrival(2, total_amount=3.0)])
        .path
    )
    command(
        "validate-invoices", load_path, f"{output}/accepted", f"{output}/quarantine"
    )
    for _ in range(2):
        command("backfill-lines", load_path, f"{output}/by-day")
        command("merge-lines", load_path, 202501, f"{output}/merged")
        command("refresh-sales", load_path, 202501, f"{output}/sales")

    assert to_multiset(
        spark.read.parquet(f"{output}/quarantine"), "reasons"
    ) == to_multiset([("bad_total",)])
    assert spark.read.parquet(f"{output}/by-day").count() == 2
    assert LineItemTable(spark, f"{output}/merged").read().count() == 2
    assert to_multiset(
        DailySalesTable(spark, f"{output}/sales").read(), "revenue"
    ) == to_multiset([(13.0,)])


def test_scan_documents(spark, inbox, output):
    (inbox / "two.json").write_text(json.dumps([INVOICE, {}], indent=2))
    (inbox / "cut.json").write_text(json.dumps(INVOICE, indent=2)[:-9])
    (inbox / "strings.json").write_text('["{a", "{b"]')
    (inbox / "quoted.json").write_text(json.dumps([INVOICE, json.dumps(INVOICE)]))
    (inbox / "zero bytes é.json").touch()
    (inbox / "one é %20.json").write_text('{"InvoiceNumber": "B"}')
    command("scan-documents", inbox, output)
    scanned = to_multiset(spark.read.parquet(output), "doc_no", "invoice.InvoiceNumber")
    assert scanned == to_multiset([(1, "A"), (2, None), (1, "B"), *[(0, None)] * 4])


def test_compact_files(inbox, output):
    for i in range(5):
        (inbox / f"{i}.json").write_text("same é\n\n ")
    for _ in range(2):
        command("compact-files", inbox, output)
    assert sorted(read_output_lines(output)) == [" "] * 5 + ["same é"] * 5
    assert len(list(Path(output).rglob("part-*"))) == 1
    assert len(list(inbox.iterdir())) == 5
