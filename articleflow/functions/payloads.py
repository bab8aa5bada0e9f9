"""Strict parsers for JSON and Atom payloads. Malformed payloads return null instead of raising."""

import secrets
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from articleflow.functions.expressions import let
from articleflow.scaling.portions import in_portions

# The sentinel key is random so that a payload cannot spoof it.
_SENTINEL = f"mark_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}
_SHALLOW_SCHEMAS = {ArrayType: "ARRAY<STRING>", StructType: "MAP<STRING, STRING>"}
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_ATOM_NAMESPACE = "{http://www.w3.org/2005/Atom}"
_ATOM_FIELDS = ("id", "published", "title", "summary")
_ATOM_ENTRIES_SCHEMA = "ARRAY<STRUCT<id: STRING, published: STRING, title: STRING, summary: STRING, names: ARRAY<STRING>>>"


def _parse_nested_json(text: Column, data_type: DataType) -> Column:
    """Parse valid JSON recursively, reading nested values as strings first so a type mismatch nulls only that value."""
    if isinstance(data_type, ArrayType):
        elements = from_json(text, "ARRAY<STRING>")
        return transform(
            elements, lambda element: _parse_nested_json(element, data_type.elementType)
        )
    if not isinstance(data_type, StructType):
        return text

    def parse_nested_fields(raw_fields: Column) -> Column:
        value = raw_fields
        for field in data_type:
            if shallow_schema := _SHALLOW_SCHEMAS.get(type(field.dataType)):
                # Check the original type: read as STRING, a JSON-encoded string is indistinguishable from nested JSON.
                type_matches = from_json(text, f"`{field.name}` {shallow_schema}")[
                    field.name
                ].isNotNull()
                value = value.withField(
                    field.name,
                    when(
                        type_matches,
                        _parse_nested_json(raw_fields[field.name], field.dataType),
                    ),
                )
        return value

    string_fields = from_json(
        text, ", ".join(f"`{name}` STRING" for name in data_type.names)
    )
    return when(text.startswith("{"), let(string_fields, parse_nested_fields))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse exactly one JSON object into a struct of strings. Array or struct fields with a type mismatch are null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in
    an array with a trailing sentinel and accepted only if that array parses as one value plus the sentinel.
    ``from_json`` is the fast path, but it cannot distinguish malformed JSON from a type mismatch. The variant
    parser can, so it handles the few records that ``from_json`` flags as corrupt. It rejects duplicate keys,
    however, so valid JSON that fails both parsers falls back to ``_parse_nested_json``.
    """
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    wrapper_schema = f"STRUCT<{_SENTINEL}: ARRAY<{schema.removesuffix('>')}, {_SENTINEL}: BOOLEAN>>, problem: STRING>"

    def unwrap_value(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        return when(get(values, 1)[_SENTINEL], values[0].dropFields(_SENTINEL))

    def unwrap_and_parse(parsed: Column) -> Column:
        is_valid = parsed["problem"].isNull() & (
            get(parsed[_SENTINEL], 1) == sentinel_json
        )
        return when(
            is_valid, _parse_nested_json(parsed[_SENTINEL][0], DataType.fromDDL(schema))
        )

    def unwrap_with_fallback(parsed: Column) -> Column:
        variant_result = let(
            try_variant_get(try_parse_json(wrapped), "$", wrapper_schema), unwrap_value
        )
        nested_result = let(
            from_json(
                wrapped,
                f"{_SENTINEL} ARRAY<STRING>, problem STRING",
                _STRICT_JSON_OPTIONS,
            ),
            unwrap_and_parse,
        )
        return when(parsed["problem"].isNull(), unwrap_value(parsed)).otherwise(
            coalesce(variant_result, nested_result)
        )

    return let(
        from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap_with_fallback
    )


def to_json(value: Column) -> Column:
    """Serialize to JSON, keeping null fields and writing timestamps in UTC with microsecond precision."""
    return F.to_json(value, JSON_WRITE_OPTIONS)


def _child_text(element: ElementTree.Element, name: str) -> str | None:
    child = element.find(_ATOM_NAMESPACE + name)
    return None if child is None else "".join(child.itertext()) or None


def _parse_atom(body: str | None) -> list[dict] | None:
    try:
        feed = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    if feed.tag != _ATOM_NAMESPACE + "feed":
        return None
    return [
        {name: _child_text(entry, name) for name in _ATOM_FIELDS}
        | {
            "names": [
                _child_text(author, "name")
                for author in entry.iterfind(_ATOM_NAMESPACE + "author")
            ]
        }
        for entry in feed.iterfind(_ATOM_NAMESPACE + "entry")
    ]


def parse_atom_entries(body: Column) -> Column:
    """Parse the entries of a well-formed Atom feed. Text is not trimmed; missing and empty values are null.

    ``from_xml`` is not strict enough: it ignores namespaces, the root element's name and trailing content.
    """

    @arrow_udf(_ATOM_ENTRIES_SCHEMA)
    @in_portions
    def read_atom(bodies: pa.Array) -> pa.Array:
        entry_type = pa.struct(
            [(name, pa.string()) for name in _ATOM_FIELDS]
            + [("names", pa.list_(pa.string()))]
        )
        return pa.array(
            [_parse_atom(body) for body in bodies.to_pylist()], pa.list_(entry_type)
        )

    return read_atom(body)
