"""Typed JSON decoding that distinguishes malformed JSON from field type mismatches.

On its own, ``from_json`` ignores content after the first value, returns the same all-null struct
for ``{}`` and malformed input, coerces any value into a string field, and nulls a whole array if
one element is mistyped. The fast path therefore parses the input once inside an envelope that
reveals whether any of this may have happened. Only flagged input takes the slow path, which
reparses it level by level with every string *tagged* by a leading ``s``, so each value comes back
as text whose first character identifies its JSON type. Only the slow path rejects input, and it
does so independently of the schema.

The expressions mirror the schema field by field, and are written as SQL to be built in one call.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, inline
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType

from tillstream.schemas import BOOLEAN, DOUBLE, STRING, extend, struct_schema

# Use a random field name so that input cannot spoof part of the envelope.
_SENTINEL = f"mark_{uuid.uuid4().hex[:16]}"

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'suspect')"""
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'


def decode_objects(
    df: DataFrame, json_col: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Add the struct ``output_col``, which is null unless ``json_col`` is exactly one JSON object.

    Field names are case-sensitive, unknown fields are ignored, and duplicate keys take the last
    value. A missing or mistyped field or array element becomes null without affecting the others.
    String fields also accept numbers.
    """
    envelope_schema = struct_schema(
        **{_SENTINEL: ArrayType(extend(schema, **{_SENTINEL: BOOLEAN}))}, suspect=STRING
    )
    envelope_json = (
        f"""concat('{{"{_SENTINEL}":[', _json, ',{{"{_SENTINEL}":true}}]}}')"""
    )
    payload = f"get(frame.{_SENTINEL}, 0)"
    use_fast_path = f"""frame.suspect IS NULL AND get(frame.{_SENTINEL}, 1).{_SENTINEL} AND {payload} IS NOT NULL
        AND ({_may_be_mistyped(payload, schema)}) IS NOT TRUE"""
    fast_path = _struct({name: f"{payload}.`{name}`" for name in schema.names})
    slow_path = _let(
        _parse_tagged_value("_json"), "whole", _cast_tagged_value("whole", schema)
    )
    parsed = f"from_json({envelope_json}, '{envelope_schema.toDDL()}', {_STRICT_JSON_OPTIONS})"
    decoded = expr(
        f"transform(array({parsed}), frame -> if({use_fast_path}, {fast_path}, {slow_path}))"
    )
    # Filters are not pushed down through a generator, so later steps cannot repeat the parse.
    return (
        df.withColumn("_json", json_col)
        .withColumn(output_col, explode(decoded))
        .drop("_json")
    )


def split_json_array(json_col: str) -> Column:
    """Split a JSON array into object strings, or wrap any other input in a one-element array.

    Non-object elements become null. The result is null if the array is malformed.
    """
    quoted_col = f"`{json_col}`"
    tagged, raw = (
        _parts(array, "array<string>")
        for array in (_parse_tagged_value(quoted_col), quoted_col)
    )
    objects = (
        f"zip_with({tagged}, {raw}, (kind, text) -> if(kind LIKE '{{%', text, NULL))"
    )
    return expr(
        rf"if({quoted_col} RLIKE r'\A[ \t\r\n]*+\[', {objects}, array({quoted_col}))"
    )


def find_dropped_values(
    df: DataFrame, json_col: Column, schema: StructType
) -> DataFrame:
    """Return one row per non-null value that :func:`decode_objects` drops from a JSON object.

    Adds ``parent`` (the enclosing field, empty at the top level), ``item_no`` (the 1-based array
    position, otherwise 0), ``field_name`` (null for an array element itself), ``reason``
    (``unknown`` or ``mistyped``) and ``value_json``. Values nested inside a dropped value are not
    reported separately.
    """
    root_expr = _dropped_values_expr("whole", schema, "''", "0", "''")
    dropped_values = _let(
        _parse_tagged_value("_json"),
        "whole",
        f"if(whole LIKE '{{%', {root_expr}, NULL)",
    )
    quoted = "btrim(to_json(array(substr(value_json, 2))), '[]')"
    untagged = f"""regexp_replace(value_json, r'"s{_STRING_TAIL_PATTERN}', '"$1')"""
    return (
        df.withColumn("_json", json_col)
        .select(*df.columns, inline(expr(dropped_values)))
        .withColumn(
            "value_json", expr(f"if(value_json LIKE 's%', {quoted}, {untagged})")
        )
    )


def _may_be_mistyped(value: str, data_type: DataType) -> str:
    """Build SQL that checks a parsed value for strings resembling a boolean, array or object."""
    if isinstance(data_type, StructType):
        predicates = (
            _may_be_mistyped(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " OR ".join(predicates) or "false"
    if isinstance(data_type, ArrayType):
        return f"exists({value}, item -> {_may_be_mistyped('item', data_type.elementType)})"
    if data_type != STRING:
        return "false"
    return rf"({value} >= '[' AND {value} RLIKE r'\A([\[{{]|true\z|false\z)')"


def _parse_tagged_value(json_expr: str) -> str:
    """Build SQL that returns the tagged value, or null unless the input is exactly one JSON value.

    No tagged string can collide with the end sentinel.
    """
    tagged = f"""regexp_replace({json_expr}, r'"{_STRING_TAIL_PATTERN}', '"s$1')"""
    values = _parts(f"""concat('[', {tagged}, ',"end"]')""", "array<string>")
    return _let(values, "found", "if(get(found, 1) = 'end', found[0], NULL)")


def _matches_type(value: str, data_type: DataType) -> str:
    """Build SQL that checks whether a tagged value is compatible with ``data_type``."""
    if isinstance(data_type, IntegralType):
        return f"try_cast({value} AS {data_type.simpleString()}) IS NOT NULL"
    if isinstance(data_type, StructType | ArrayType):
        leading_chars = "{" if isinstance(data_type, StructType) else "["
    else:
        leading_chars = {STRING: "s-0123456789", DOUBLE: "-0123456789", BOOLEAN: "tf"}[
            data_type
        ]
    return f"contains('{leading_chars}', substr({value}, 1, 1))"


def _cast_tagged_value(value: str, data_type: DataType) -> str:
    """Build SQL that casts a tagged value to ``data_type``, returning null on a mismatch."""
    if isinstance(data_type, StructType):
        members = _parts(
            value,
            f"struct<{', '.join(f'`s{name}`: string' for name in data_type.names)}>",
        )
        fields = {
            field.name: _cast_tagged_value(f"members.`s{field.name}`", field.dataType)
            for field in data_type
        }
        cast_expr = _let(members, "members", _struct(fields))
    elif isinstance(data_type, ArrayType):
        items = _parts(value, "array<string>")
        cast_expr = f"transform({items}, item -> {_cast_tagged_value('item', data_type.elementType)})"
    elif data_type == STRING:
        cast_expr = f"if({value} LIKE 's%', substr({value}, 2), {value})"
    else:
        cast_expr = f"try_cast({value} AS {data_type.simpleString()})"
    return f"if({_matches_type(value, data_type)}, {cast_expr}, NULL)"


def _dropped_values_expr(
    value: str, data_type: DataType | None, parent: str, item_no: str, name: str
) -> str:
    """Build SQL that lists the values dropped when casting a tagged value to ``data_type``.

    A ``data_type`` of ``None`` denotes an unknown field, which is dropped entirely.
    """
    nested_dropped = "array()"
    path = f"coalesce({name}, {parent})"
    if isinstance(data_type, StructType):
        known_cases = " ".join(
            f"WHEN member.key = 's{field.name}' THEN "
            + _dropped_values_expr(
                "member.value", field.dataType, path, item_no, f"'{field.name}'"
            )
            for field in data_type
        )
        unknown_case = _dropped_values_expr(
            "member.value", None, path, item_no, "substr(member.key, 2)"
        )
        child_expr = f"CASE {known_cases} WHEN true THEN {unknown_case} END"
        nested_dropped = (
            f"flatten(transform({_deduplicate_members(value)}, member -> {child_expr}))"
        )
    elif isinstance(data_type, ArrayType):
        child_expr = _dropped_values_expr(
            "item", data_type.elementType, path, "place + 1", "string(NULL)"
        )
        nested_dropped = f"flatten(transform({_parts(value, 'array<string>')}, (item, place) -> {child_expr}))"

    is_valid, reason = (
        ("false", "'unknown'")
        if data_type is None
        else (_matches_type(value, data_type), "'mistyped'")
    )
    record = dict(
        parent=parent, item_no=item_no, field_name=name, reason=reason, value_json=value
    )
    return f"if({value} IS NULL, array(), if({is_valid}, {nested_dropped}, array({_struct(record)})))"


def _deduplicate_members(value: str) -> str:
    """Build SQL for a tagged object's ``(key, value)`` members, keeping the last for each key."""
    members = f"reverse(map_entries({_parts(value, 'map<string, string>')}))"
    deduplicated = (
        "filter(pairs, (pair, n) -> array_position(pairs.key, pair.key) = n + 1)"
    )
    return _let(
        members,
        "pairs",
        f"if(array_distinct(pairs.key) = pairs.key, pairs, {deduplicated})",
    )


def _parts(json_expr: str, schema_ddl: str) -> str:
    return f"from_json({json_expr}, '{schema_ddl}', {_STRICT_JSON_OPTIONS})"


def _struct(fields: dict[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )


def _let(value: str, name: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
