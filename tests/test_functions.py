"""Test column expressions against Python's standard library on many random inputs."""

import csv
import json
import random
from datetime import date, timedelta
from functools import partial

from pyspark.sql.functions import col, from_csv, isnotnull, lit, transform

from tests.builders import DAY_MS, to_multiset
from tillstream.functions.csv import DIALECT, has_fields, split_raw_fields, unquote
from tillstream.functions.numbers import cents, floor_div
from tillstream.functions.text import tokens, tuple_text, utf8_text
from tillstream.functions.time import day_of_millis
from tillstream.operators.json_decoding import decode_objects
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sources.files import read_csv


def evaluate(spark, column_fn, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    result_df = df.select("place", column_fn(col("value")))
    return [result for _, result in sorted(result_df.collect())]


def random_texts(alphabet: str, count: int, max_length: int) -> list[str]:
    rng = random.Random(alphabet)
    lengths = [rng.randint(0, max_length) for _ in range(count)]
    return ["".join(rng.choices(alphabet, k=length)) for length in lengths]


def test_floor_division_is_exact(spark):
    values = [0, 1, -1, 6, -6, 7, -7, 2**63 - 1, -(2**63)]
    actual = evaluate(spark, partial(floor_div, divisor=7), values, "long")
    assert actual == [value // 7 for value in values]


def test_day_boundary_is_midnight_utc(spark):
    values = [0, -1, DAY_MS - 1, DAY_MS, -DAY_MS, 20_000 * DAY_MS - 1]
    expected = [date(1970, 1, 1) + timedelta(days=value // DAY_MS) for value in values]
    assert evaluate(spark, day_of_millis, values, "long") == expected


def test_cents_rounds_half_away_from_zero(spark):
    values = [0.125, -0.125, 0.625, 1.005, None]
    assert evaluate(spark, cents, values, "double") == [13, -13, 63, 100, None]


def test_tokens_split_on_single_spaces_only(spark):
    lines = random_texts("a  \t\u00a0é", 500, 8)
    assert evaluate(spark, tokens, lines) == [line.split(" ") for line in lines]


def test_tuple_text_matches_python_repr(spark):
    names = random_texts("aé' ", 100, 4) + ['a"b']
    actual = evaluate(spark, partial(tuple_text, number=lit(-7)), names)
    assert actual == [repr((name, -7)) for name in names]


def test_utf8_text_decodes_only_valid_utf8(spark):
    def try_decode(data: bytes) -> str | None:
        try:
            return data.decode()
        except UnicodeDecodeError:
            return None

    texts = random_texts("a\x00\x80\x9f\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4", 3_000, 4)
    values = [text.encode("latin-1") for text in texts]
    assert evaluate(spark, utf8_text, values, "binary") == list(map(try_decode, values))


def test_csv_quoting_round_trip(spark, tmp_path):
    def encode_field(field: str) -> str:
        is_unquoted = len(field) % 2 == 0 and not {",", '"'} & set(field)
        return field if is_unquoted else '"' + field.replace('"', '""') + '"'

    texts = random_texts('a"", \\#\'é\t', 6_000, 5)
    records = [texts[start : start + 3] for start in range(0, len(texts), 3)]
    lines = [",".join(map(encode_field, fields)) for fields in records]
    assert list(csv.reader(lines)) == records

    assert (
        evaluate(spark, lambda line: transform(split_raw_fields(line), unquote), lines)
        == records
    )
    for count in (2, 3, 4):
        assert set(evaluate(spark, partial(has_fields, count=count), lines)) == {
            count == 3
        }

    schema = "a string, b string, c string"
    expected = [tuple(field or None for field in fields) for fields in records]
    assert (
        evaluate(spark, lambda line: from_csv(line, schema, DIALECT), lines) == expected
    )
    (tmp_path / "lines.csv").write_text("\n".join(["a,b,c", *lines]))
    assert to_multiset(read_csv(spark, str(tmp_path), schema)) == to_multiset(expected)


def test_object_detection_matches_python_on_fuzzed_json(spark):
    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Apply random mutations to a synthetic invoice.
    valid_json = json.dumps(
        {
            "InvoiceNumber": "é",
            "DeliveryAddress": {"PinCode": 501},
            "Other": [{"a": True}, "b"],
            "InvoiceLineItems": [{"ItemQty": "x"}, None, {"ItemPrice": 1.5}],
            "TotalAmount": 10,
        }
    )
    rng = random.Random(5)
    mutated_texts = []
    for insertion in random_texts('{}[]",:\\0e- \t', 6_000, 2):
        start = rng.randrange(len(valid_json) + 1)
        mutated_texts.append(
            valid_json[:start]
            + insertion
            + valid_json[start + rng.choice([0, 1, 2, 9]) :]
        )

    df = spark.createDataFrame(list(zip(mutated_texts)), "value string")
    decoded_df = decode_objects(df, col("value"), INVOICE_SCHEMA, "invoice")
    results = decoded_df.select("value", isnotnull("invoice")).collect()
    assert [text for text, is_decoded in results if is_decoded != is_object(text)] == []
