"""Tests for the CSV jobs, using the stored uploads written to files with their original headers."""

import csv
import re
from collections import Counter, defaultdict

import pytest

from tests.builders import to_multiset
from tests.comparison import fetch_sql_rows
from tillstream.plans.survey_uploads import count_uploads_by_country, load_uploads
from tillstream.schemas import UPLOAD_COLUMNS


@pytest.fixture
def uploads(data_dir, tmp_path) -> tuple[str, list[str]]:
    """Write the uploads as CSV files and return their folder and non-empty data lines."""
    lines_by_file = defaultdict(list)
    for file_name, _, text in sorted(
        fetch_sql_rows(data_dir, "SELECT * FROM survey_csv_lines")
    ):
        lines_by_file[file_name].append(text)
    (tmp_path / "uploads").mkdir()
    for index, lines in enumerate(lines_by_file.values()):
        (tmp_path / "uploads" / f"{index}.csv").write_text(
            "\n".join(lines), encoding="utf-8"
        )
    data_lines = [
        line for lines in lines_by_file.values() for line in lines[1:] if line
    ]
    return str(tmp_path / "uploads"), data_lines


def fields_of(line: str) -> list[str]:
    return next(csv.reader([line]))


def test_country_counts_match_python_csv_reader(spark, uploads):
    folder, lines = uploads
    expected = Counter(
        fields[3] or None
        for fields in ([*fields_of(line), "", "", ""] for line in lines)
        if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", fields[1]) and float(fields[1]) < 40
    )
    assert dict(count_uploads_by_country(spark, folder).collect()) == expected


def test_load_with_many_input_splits_skips_only_headers(
    spark, configure, uploads, output
):
    configure("spark.sql.files.maxPartitionBytes", "9000")
    configure("spark.sql.files.openCostInBytes", "0")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    folder, lines = uploads
    valid_rows = [
        fields for fields in map(fields_of, lines) if len(fields) == len(UPLOAD_COLUMNS)
    ]
    loaded_df = load_uploads(spark, folder, output)
    assert to_multiset(loaded_df, *UPLOAD_COLUMNS[2:]) == to_multiset(
        [[f or None for f in row[2:]] for row in valid_rows]
    )
    assert spark.read.parquet(f"{output}/status=rejected").count() == len(lines) - len(
        valid_rows
    )
