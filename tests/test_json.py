"""Test JSON decoding and schema inference. The malformed inputs are synthetic."""

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds
from pyspark.sql.types import ArrayType

from tests.builders import to_multiset
from tillstream.operators import json_schema
from tillstream.operators.json_decoding import (
    decode_objects,
    find_dropped_values,
    split_json_array,
)
from tillstream.schemas import DOUBLE, INT, STRING, struct_schema

SCHEMA = struct_schema(
    name=STRING, total=DOUBLE, parts=ArrayType(struct_schema(size=INT))
)

NOT_OBJECTS = [
    None,
    "",
    "  ",
    "null",
    "3",
    '"text"',
    '[{"name":"a"}]',
    '{"name":"a"',
    '{"name":"a","parts":[{"size":1}',
    '{"name":"a"} trailing',
    '{"name":"a"}{"name":"b"}',
    '{"name":"a"}}',
    '{"name":"a",}',
    '{"parts":[{"size":1,}],"name":"a"}',
    "{'name':'a'}",
    '{"total":NaN}',
    '{"unknown":tru,"name":"a"}',
    '{"name":"a"},"x":1',
    '{"name":"a"},{"name":"b"}',
    '{"name":"a"},"end"] trailing',
    '{"name":"a"}]} trailing',
    '{"name":"a"}],"x":[{}',
    '{"total":"n/a","unknown":"\\q"}',
    '"{\\"name\\":\\"a\\"}"',
]


def texts(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "place int, text string")
    return df.withColumn("seen_at", timestamp_seconds("place"))


def decode(spark, values, schema=SCHEMA):
    decoded_df = decode_objects(texts(spark, values), col("text"), schema, "doc")
    return [row.doc for row in decoded_df.orderBy("place").collect()]


@pytest.mark.parametrize("schema", [SCHEMA, struct_schema()])
def test_malformed_or_non_object_json_decodes_to_null(spark, schema):
    assert decode(spark, NOT_OBJECTS, schema) == [None] * len(NOT_OBJECTS)


def test_only_missing_or_mistyped_fields_decode_to_null(spark):
    cases = {
        " {} \r\n": (None, None, None),
        '{"NAME":"a","total":2,"extra":{"complete":false}}': (None, 2.0, None),
        '{"name":501,"total":"2.5"}': ("501", None, None),
        '{"total":"NaN","parts":[],"name":"a"}': ("a", None, []),
        '{"parts":[{"size":"x"},null,{"size":2}],"total":1}': (
            None,
            1.0,
            [(None,), None, (2,)],
        ),
        '{"parts":[{"size":4294967296}],"name":"\\u00e9"}': ("é", None, [(None,)]),
        '{"name":"8","x":1,"x":2,"total":"n/a"}': ("8", None, None),
        '{"total":1,"total":"last","name":false,"name":"last"}': ("last", None, None),
        '{"parts":[{"size":1},5,"{}",[],{"size":2}],"total":3}': (
            (None, 3.0, [(1,), None, None, None, (2,)])
        ),
        '{"parts":[{"size":1.0},{"size":1e1},{"size":-0}]}': (
            None,
            None,
            [(None,), (None,), (0,)],
        ),
        '{"name":false,"parts":{"size":1}}': (None, None, None),
        '{"name":{"a":1},"total":-1e-3}': (None, -0.001, None),
        '{"name":["a"]}': (None, None, None),
        '{"name":"false"}': ("false", None, None),
        '{"name":"{\\"s\\\\"}': ('{"s\\', None, None),
        '{"name":"","total":true}': ("", None, None),
    }
    assert decode(spark, cases) == [Row(*fields) for fields in cases.values()]
    assert decode(spark, cases, struct_schema()) == [Row()] * len(cases)
    assert decode(spark, cases, struct_schema(name=STRING)) == [
        fields[:1] for fields in cases.values()
    ]


def test_find_dropped_values_reports_unknown_and_mistyped_values(spark):
    text = """{"Name": "[a\\"]", "name": 1, "name": {"s": ["s"]}, "total": null, "other": null,
        "parts": [{"size": 1}, null, 5, {"size": 1.5, "": true}, {"size": "x", "size": 2}]}"""
    dropped_df = find_dropped_values(
        texts(spark, [text, "{}", *NOT_OBJECTS]), col("text"), SCHEMA
    )
    assert to_multiset(dropped_df.drop("place", "text", "seen_at")) == to_multiset(
        [
            ("", 0, "Name", "unknown", '"[a\\"]"'),
            ("", 0, "name", "mistyped", '{"s":["s"]}'),
            ("parts", 3, None, "mistyped", "5"),
            ("parts", 4, "size", "mistyped", "1.5"),
            ("parts", 4, "", "unknown", "true"),
        ]
    )


def test_filter_does_not_duplicate_json_parsing(spark, capsys):
    decoded_df = decode_objects(texts(spark, ["{}"]), col("text"), SCHEMA, "doc")
    decoded_df.where(col("doc.name").isNotNull()).select("doc.*").explain()
    assert capsys.readouterr().out.count("from_json(StructField(mark_") == 1


def test_arrays_are_split_into_elements(spark):
    cases = {
        ' [{"a":1},{}]': ['{"a":1}', "{}"],
        "[]": [],
        "[{}": None,
        '{"a":[1]}': ['{"a":[1]}'],
    }
    cases |= {
        '[{},"{}",1,[{}]]': ["{}", None, None, None],
        "[{}] x": None,
        "[{}],[]": None,
    }
    split_df = texts(spark, cases).select("text", split_json_array("text"))
    assert dict(split_df.collect()) == cases


def test_profile_reports_paths_types_and_first_seen_timestamps(spark):
    lines_df = texts(
        spark,
        [
            '{"n":1,"x":1,"mixed":{"a":true},"void":null,"empty":[]}',
            '{"n":-2,"x":1.0,"mixed":"text","big":9223372036854775808,"N":1e2}',
            '{"deep":[[{"a":{"b":[null,{"c":"d"}]}}]],"n":null}',
            '[{"ignored":1}]',
            '{"ignored":',
            '{"ignored":NaN}',
            None,
        ],
    )
    profile = json_schema.profile_json_paths(lines_df, "text", "seen_at")
    paths_df = json_schema.describe_paths(profile)
    assert to_multiset(
        paths_df.withColumn("first_seen", unix_seconds("first_seen"))
    ) == to_multiset(
        [
            ("n", "bigint", 2, 0),
            ("x", "double", 2, 0),
            ("mixed", "string", 2, 0),
            ("mixed.a", "boolean", 1, 0),
            ("void", "string", 0, 0),
            ("empty", "array", 1, 0),
            ("big", "double", 1, 1),
            ("N", "double", 1, 1),
            ("deep", "array", 1, 2),
            ("deep[]", "array", 1, 2),
            ("deep[][]", "struct", 1, 2),
            ("deep[][].a", "struct", 1, 2),
            ("deep[][].a.b", "array", 1, 2),
            ("deep[][].a.b[]", "struct", 1, 2),
            ("deep[][].a.b[].c", "string", 1, 2),
        ]
    )


def test_saved_schema_matches_spark_inferred_schema(spark, tmp_path):
    values = [
        '{"a.b":1,"a":{"b":"x"},"list":[{"q":1},{"q":2.5,"r":[]}],"odd[]":true}',
        '{"mixed":{"a":1},"void":null}',
        '{"mixed":[1]}',
    ]
    (tmp_path / "lines.json").write_text("\n".join(values))
    profile = json_schema.profile_json_paths(texts(spark, values), "text", "seen_at")
    inferred_schema = spark.read.json(str(tmp_path)).schema
    assert json_schema.to_schema(profile, within=inferred_schema) == inferred_schema
    assert json_schema.to_schema(
        profile, struct_schema(void=INT, absent=INT)
    ) == struct_schema(void=STRING)


@pytest.mark.parametrize("depth", [600, 2_000])
def test_profile_handles_deep_nesting_and_very_large_numbers(spark, depth):
    values = ['{"a":' * depth + "1" + "}" * depth, '{"huge":' + "9" * 5_000 + "}"]
    profile = json_schema.profile_json_paths(texts(spark, values), "text", "seen_at")
    types_by_path = dict(
        json_schema.describe_paths(profile).select("path", "inferred_type").collect()
    )
    assert len(types_by_path) == depth + 1
    assert (types_by_path[".".join("a" * depth)], types_by_path["huge"]) == (
        "bigint",
        "double",
    )


@pytest.mark.parametrize(
    "inner", [*NOT_OBJECTS[3:], "{1:2}", '{"a" 1}', '{ "a" : [ ] , "b":{}}']
)
def test_parsing_is_consistent_beyond_recursion_limit(inner):
    def parse_at_depth(depth: int) -> object:
        try:
            value = json_schema._parse('{"a":' * depth + inner + "}" * depth)
        except ValueError:
            return "broken"
        for _ in range(depth):
            value = value["a"]
        return value

    assert parse_at_depth(20_000) == parse_at_depth(2)
