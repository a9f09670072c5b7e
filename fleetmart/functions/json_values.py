"""Strict JSON parsing using Spark's VARIANT type.

`from_json` silently coerces numbers to strings and drops unknown fields. A variant preserves every
field and its JSON type, which is required to detect schema drift.

A `document` is the result of `parse_object`, and a `path` is a sequence of field names within it.
Extracting a container from a variant copies all of it, so values are accessed by path where possible.
"""

from collections.abc import Mapping, Sequence
from enum import Enum, auto
from secrets import token_hex

from fleetmart.functions.expressions import text


class JsonType(Enum):
    """The expected JSON type of a field."""

    TEXT = auto()
    INTEGER = auto()
    NUMBER = auto()
    BOOLEAN = auto()
    FLAG = auto()
    OBJECT = auto()
    ARRAY = auto()


# Maps each JSON type to its target Spark type and a predicate that the variant's type must satisfy.
# Containers need no predicate because no other type casts to them.
_TYPE_CONVERSIONS = {
    JsonType.TEXT: ("STRING", "= 'STRING'"),
    JsonType.INTEGER: ("BIGINT", "= 'BIGINT'"),
    JsonType.NUMBER: ("DOUBLE", "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"),
    JsonType.BOOLEAN: ("BOOLEAN", "= 'BOOLEAN'"),
    JsonType.FLAG: ("BIGINT", "IN ('BIGINT', 'BOOLEAN')"),
    JsonType.OBJECT: ("MAP<STRING, VARIANT>", None),
    JsonType.ARRAY: ("ARRAY<VARIANT>", None),
}

# Reading elements as empty structs gives a container's size without copying its contents.
_CONTAINER_SCHEMAS = {
    JsonType.OBJECT: "MAP<STRING, STRUCT<>>",
    JsonType.ARRAY: "ARRAY<STRUCT<>>",
}

# Randomly generated per process so that input data cannot spoof it.
_END_SENTINEL = token_hex(16)


def parse_object(raw_json: str) -> str:
    """Parse `raw_json` into a document, or null unless the entire string is a single JSON object.

    Spark's parser stops after the first value and ignores the rest. Wrapping the input in an array,
    followed by a sentinel, makes trailing garbage a syntax error.
    """
    wrapped = f"""try_parse_json(concat('[', {raw_json}, ',"{_END_SENTINEL}"]'))"""
    is_fully_parsed = f"try_variant_get(parsed, '$[1]', 'STRING') = '{_END_SENTINEL}'"
    is_object = f"{size_at('parsed', (), JsonType.OBJECT)} IS NOT NULL"
    return f"transform(array({wrapped}), parsed -> if({is_fully_parsed} AND {is_object}, parsed, NULL))[0]"


def strict_cast(value: str, kind: JsonType) -> str:
    """Cast a variant to a Spark value, or null on a type mismatch: "12" and 3.5 are not integers."""
    spark_type, type_check = _TYPE_CONVERSIONS[kind]
    cast_expr = f"try_cast({value} AS {spark_type})"
    return (
        f"if(schema_of_variant({value}) {type_check}, {cast_expr}, NULL)"
        if type_check
        else cast_expr
    )


def field_at(document: str, path: Sequence[str], kind: JsonType) -> str:
    """Extract the value at `path`, or null if it is missing or has the wrong type. Objects are returned as maps."""
    spark_type, type_check = _TYPE_CONVERSIONS[kind]
    return (
        strict_cast(_read(document, path, "VARIANT"), kind)
        if type_check
        else _read(document, path, spark_type)
    )


def size_at(document: str, path: Sequence[str], kind: JsonType) -> str:
    """Return the number of fields or elements at `path`, or null if it is not a container of type `kind`."""
    container = _read(document, path, _CONTAINER_SCHEMAS[kind])
    return f"array_size({container if kind is JsonType.ARRAY else f'map_keys({container})'})"


def _read(document: str, path: Sequence[str], spark_type: str) -> str:
    json_path = "".join(f'["{name}"]' for name in path)
    return f"try_variant_get({document}, {text(f'$[0]{json_path}')}, '{spark_type}')"


def drifted_fields_at(
    document: str, path: Sequence[str], schema: Mapping[str, JsonType]
) -> str:
    """Apply `filter_drifted_fields` to the object at `path`. If all fields are valid, return null without copying it."""
    field_exprs = [
        (size_at if kind in _CONTAINER_SCHEMAS else field_at)(
            document, [*path, name], kind
        )
        for name, kind in schema.items()
    ]
    valid_count = " + ".join(f"int({expr} IS NOT NULL)" for expr in field_exprs)
    drifted_fields = filter_drifted_fields(
        field_at(document, path, JsonType.OBJECT), schema
    )
    return f"if({size_at(document, path, JsonType.OBJECT)} > {valid_count}, {drifted_fields}, NULL)"


def filter_drifted_fields(fields: str, schema: Mapping[str, JsonType]) -> str:
    """Keep the `fields` that are not declared in `schema` or have a non-null value of the wrong type."""
    type_mismatch_cases = " ".join(
        f"WHEN {text(name)} THEN {strict_cast('content', kind)} IS NULL AND NOT is_variant_null(content)"
        for name, kind in schema.items()
    )
    return f"map_filter({fields}, (label, content) -> CASE label {type_mismatch_cases} ELSE true END)"


def members(fields: str, prefix: str = "") -> str:
    """Serialize `fields` as JSON without the outer braces, adding `prefix` to each key. Return null if empty."""
    prefixed_fields = (
        f"transform_keys({fields}, (label, content) -> concat({text(prefix)}, label))"
    )
    return f"nullif(regexp_extract(to_json({prefixed_fields}), '(?s)^.(.*).$'), '')"


def build_json_object(*member_lists: str) -> str:
    """Combine `members` fragments into one JSON object. Return null if all of them are null."""
    return (
        f"nullif(concat('{{', concat_ws(',', {', '.join(member_lists)}), '}}'), '{{}}')"
    )
