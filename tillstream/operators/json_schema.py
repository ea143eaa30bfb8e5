"""Schema inference for JSON objects of any depth, with statistics per field path.

Each value is represented by its path from the root and a bit flag for its type. Flags are merged
per path with bitwise OR, which is order-independent and reduces each batch to one row per path
before the shuffle.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from json.decoder import WHITESPACE

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    substr,
    timestamp_micros,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tillstream.schemas import BOOLEAN, DOUBLE, LONG, STRING, struct_schema
from tillstream.workspace import ship_package

_BIGINT, _DOUBLE, _BOOLEAN, _STRING, _STRUCT, _ARRAY = (1 << bit for bit in range(6))
_TYPE_FLAGS = {
    int: _BIGINT,
    float: _DOUBLE,
    bool: _BOOLEAN,
    str: _STRING,
    dict: _STRUCT,
    list: _ARRAY,
}
_SCALAR_TYPES = {"bigint": LONG, "double": DOUBLE, "boolean": BOOLEAN, "string": STRING}

_PATH_STATS_SCHEMA = struct_schema(
    trail=STRING, kinds=LONG, occurrences=LONG, moment=LONG
)
_CLOSING_BRACKETS = {dict: "}", list: "]"}


def profile_json_paths(df: DataFrame, json_col: str, timestamp_col: str) -> DataFrame:
    """Profile the JSON objects in ``json_col`` as ``(trail, kinds, occurrences, first_seen)``.

    ``trail`` is the path to a value as an array of field names, with null for each array level.
    Column expressions cannot recurse, so the traversal runs in Python on Arrow batches.
    """
    ship_package(df.sparkSession)
    non_null_df = df.where(col(json_col).isNotNull())
    return (
        non_null_df.select(json_col, unix_micros(timestamp_col).alias("moment"))
        .mapInArrow(_profile_batches, _PATH_STATS_SCHEMA)
        .withColumn("trail", from_json("trail", ArrayType(STRING)))
        .groupBy("trail")
        .agg(
            bit_or("kinds").alias("kinds"),
            F.sum("occurrences").alias("occurrences"),
            timestamp_micros(F.min("moment")).alias("first_seen"),
        )
    )


def describe_paths(profile: DataFrame) -> DataFrame:
    """Return ``(path, inferred_type, occurrences, first_seen)``, with paths like ``a[].b``."""
    segments = transform(
        "trail", lambda name: coalesce(concat(lit("."), name), lit("[]"))
    )
    return profile.groupBy(substr(array_join(segments, ""), lit(2)).alias("path")).agg(
        _type_name(bit_or("kinds")).alias("inferred_type"),
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
    )


def to_schema(profile: DataFrame, within: StructType) -> StructType:
    """Build the inferred schema for the fields also present in ``within``, sorted by name.

    Only the rows for those fields are collected, regardless of the size of the profile.
    """
    allowed_paths = [
        json.dumps(p, ensure_ascii=False, separators=(",", ":"))
        for p in _iter_field_paths(within)
    ]
    filtered_profile = profile.where(to_json("trail").isin(allowed_paths))
    path_types = filtered_profile.select("trail", _type_name(col("kinds")))
    children = defaultdict(dict)

    def build_type(path: tuple, type_name: str) -> DataType:
        child_types = children[path]
        if type_name == "struct":
            return StructType(
                [StructField(name, child_types[name]) for name in sorted(child_types)]
            )
        return _SCALAR_TYPES.get(type_name) or ArrayType(child_types.get(None, STRING))

    for path, type_name in sorted(
        path_types.collect(), key=lambda row: -len(row.trail)
    ):
        children[tuple(path[:-1])][path[-1]] = build_type(tuple(path), type_name)
    return build_type((), "struct")


def _iter_field_paths(data_type: DataType) -> Iterator[tuple]:
    if isinstance(data_type, StructType):
        child_types = {field.name: field.dataType for field in data_type}
    else:
        child_types = (
            {None: data_type.elementType} if isinstance(data_type, ArrayType) else {}
        )
    for segment, child_type in child_types.items():
        yield from (
            (segment, *subpath) for subpath in [(), *_iter_field_paths(child_type)]
        )


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path_stats = {}
        for line, timestamp in zip(*batch.sort_by("moment").to_pydict().values()):
            try:
                document = _parse(line)
            except ValueError:
                continue
            if isinstance(document, dict):
                _update_path_stats(document, timestamp, path_stats)
        if path_stats:
            columns = [list(map(json.dumps, path_stats)), *zip(*path_stats.values())]
            yield pa.record_batch(columns, names=_PATH_STATS_SCHEMA.names)


def _update_path_stats(document: dict, timestamp: int, path_stats: dict) -> None:
    stack = [((name,), value) for name, value in document.items()]
    while stack:
        path, value = stack.pop()
        type_flag = _TYPE_FLAGS.get(type(value), 0)
        if type_flag == _STRUCT:
            stack += [((*path, name), member) for name, member in value.items()]
        elif type_flag == _ARRAY:
            stack += [((*path, None), element) for element in value]
        elif type_flag == _BIGINT and not -(2**63) <= value < 2**63:
            type_flag = _DOUBLE
        type_mask, occurrences, first_seen = path_stats.get(path) or (0, 0, timestamp)
        path_stats[path] = (
            type_mask | type_flag,
            occurrences + (type_flag > 0),
            first_seen,
        )


# NaN and Infinity are not valid JSON; passing them to int() rejects the line. Only an integer's
# inferred type matters, and its first 21 characters are enough to determine it.
_DECODER = json.JSONDecoder(
    parse_constant=int, parse_int=lambda digits: int(digits[:21])
)


def _parse(text: str) -> object:
    try:
        return _DECODER.decode(text)
    except RecursionError:
        return _parse_without_recursion(text)


def _parse_without_recursion(text: str) -> object:
    """Parse JSON with an explicit stack of open containers, using the decoder only for scalars."""
    pos = 0

    def consume(token: str) -> bool:
        nonlocal pos
        pos = WHITESPACE.match(text, pos).end()
        matched = text.startswith(token, pos)
        pos += matched
        return matched

    def parse_scalar() -> object:
        nonlocal pos
        if consume("{") or consume("["):
            raise ValueError("a name must be a string")
        value, pos = _DECODER.raw_decode(text, pos)
        return value

    root = []
    stack = [root]
    while not root or len(stack) > 1:
        parent = stack[-1]
        if isinstance(parent, dict) and not (
            isinstance(name := parse_scalar(), str) and consume(":")
        ):
            raise ValueError("expected a name and a colon")
        value = {} if consume("{") else [] if consume("[") else parse_scalar()
        if isinstance(parent, dict):
            parent[name] = value
        else:
            parent.append(value)
        if type(value) in _CLOSING_BRACKETS and not consume(
            _CLOSING_BRACKETS[type(value)]
        ):
            stack.append(value)
            continue
        while len(stack) > 1 and not consume(","):
            if not consume(_CLOSING_BRACKETS[type(stack.pop())]):
                raise ValueError("expected a comma or a closing bracket")
    if not WHITESPACE.fullmatch(text, pos):
        raise ValueError("text after the value")
    return root[0]


def _type_name(type_mask: Column) -> Column:
    return (
        when(type_mask == _BIGINT, "bigint")
        .when(type_mask.isin(_DOUBLE, _BIGINT | _DOUBLE), "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .when(type_mask == _STRUCT, "struct")
        .when(type_mask == _ARRAY, "array")
        .otherwise("string")
    )
