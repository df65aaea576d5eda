"""JSON parsing with strict syntax validation and lenient type handling.

Input that is not exactly one well-formed JSON object yields no fields. In a well-formed object, a
field with a type mismatch becomes null and the other fields are preserved.
"""

import re
import uuid
from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    explode,
    from_json,
    get,
    is_valid_utf8,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cinelake.schemas import build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process to avoid collisions with input data.
_NUMBER_MARKER = f"m{uuid.uuid4().hex}"

# When Spark reads a number with a fraction or exponent as a string, it reformats it via a double.
# These numbers are quoted before parsing to preserve their original text.
_FRACTIONAL = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
_INSIDE_STRING = r'(?:[^"\\]++|\\.)*+'
# Integers and short, plain decimals round-trip unchanged.
_ROUND_TRIP_NUMBER = r"-?(?:\d{1,7}+\.(?:0|(?!000)\d{1,7}+(?<!0))|\d++)(?![\d.eE])"
_UP_TO_FRACTIONAL = rf'(?:"{_INSIDE_STRING}"|[^"\d-]++|{_ROUND_TRIP_NUMBER})*+'


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct, or return null if it is not a well-formed JSON object.

    Returns a generator expression that emits exactly one value per row, so it must be a top-level
    column in a `select`. Unlike a plain `from_json`, Catalyst does not inline a generator into
    downstream filters, so the text is parsed once regardless of how many fields are used.
    """
    # from_json stops at the end of the first object. Wrapping the text in an array with a trailing
    # sentinel item forces the parser to consume the entire input.
    item_schema = StructType([*schema, StructField(_NUMBER_MARKER, BooleanType())])
    sentinel_suffix = lit(f',{{"{_NUMBER_MARKER}":true}}]}}')
    envelope = from_json(
        concat(lit('{"items":['), text, sentinel_suffix),
        build_schema(items=ArrayType(item_schema), fault=StringType()),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )

    def unwrap_envelope(parsed: Column) -> Column:
        items = parsed["items"]
        # A corrupt record may be a type mismatch or a syntax error. Only those few rows, and rows
        # with a number in a string field, are parsed a second time.
        is_well_formed = parsed["fault"].isNull() | json_object_keys(text).isNotNull()
        is_complete = (
            (size(items) == 2) & get(items, 1)[_NUMBER_MARKER] & is_valid_utf8(text)
        )
        fields = get(items, 0).dropFields(_NUMBER_MARKER)
        if any(_iter_text_fields(schema)):
            reparsed = parse_item_fields(_quote_numbers(text, schema), schema)
            fields = when(
                _has_number_as_text(get(items, 0), schema), reparsed
            ).otherwise(fields)
        return when(is_complete & is_well_formed, fields)

    return explode(transform(array(envelope), unwrap_envelope))


def escape_numbers(text: Column) -> Column:
    """Encode each JSON number that the parser would reformat as a marker-prefixed string."""
    return regexp_replace(
        text, rf"\G({_UP_TO_FRACTIONAL})({_FRACTIONAL})", f'$1"{_NUMBER_MARKER}$2"'
    )


def restore_numbers(part: Column) -> Column:
    """Reverse `escape_numbers` on a JSON fragment or an extracted string value."""
    restored = regexp_replace(part, f'"?{_NUMBER_MARKER}([^"]*+)"?', "$1")
    return when(part.contains(_NUMBER_MARKER), restored).otherwise(part)


def field_types(text: Column) -> Column:
    """Return each top-level `field` of a well-formed object with its `json_type`.

    Field order and duplicate keys are preserved.
    """
    # Replace string values with empty strings so each value's type can be inferred from its text.
    key_value_pattern = f'("{_INSIDE_STRING}")(?:\\s*+(:)\\s*+("){_INSIDE_STRING}")?+'
    masked_json = regexp_replace(text, key_value_pattern, "$1$2$3$3")

    def infer_field_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value == "", "text")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("["), "list")
            .when(value.startswith("{"), "object")
            .when(value.contains(".") | value.try_cast("bigint").isNull(), "number")
            .otherwise("integer")
        )
        return struct(entry["key"].alias("field"), json_type.alias("json_type"))

    return transform(
        map_entries(
            from_json(masked_json, "map<string, string>", _STRICT_JSON_OPTIONS)
        ),
        infer_field_type,
    )


def parse_list_field(text: Column, field_name: str, item_type: DataType) -> Column:
    """Parse the array `field_name` from a JSON object, or return null if there is no such array."""
    return from_json(
        text, build_schema(**{field_name: ArrayType(item_type)}), _STRICT_JSON_OPTIONS
    )[field_name]


def mixed_list_as_json(text: Column, field_name: str) -> Column:
    """Return each item of the array `field_name` as a JSON string, regardless of its type."""
    # Parsing as a string drops the quotes from string items; parsing as a variant turns 5.0 into 5.
    return zip_with(
        parse_list_field(text, field_name, StringType()),
        coalesce(parse_list_field(text, field_name, VariantType()), array()),
        lambda item_text, variant: when(
            schema_of_variant(variant) == "STRING", to_json(variant)
        ).otherwise(item_text),
    )


def mixed_list_as_structs(text: Column, field_name: str, schema: StructType) -> Column:
    """Parse each item of the array `field_name` into a struct."""
    items = mixed_list_as_json(_quote_numbers(text, schema), field_name)
    return transform(items, lambda item: parse_item_fields(item, schema))


def parse_item_fields(item: Column, schema: StructType) -> Column:
    """Parse well-formed JSON into a struct. Non-object items yield null fields."""
    return from_json(item, schema, _STRICT_JSON_OPTIONS)


def _quote_numbers(text: Column, schema: StructType) -> Column:
    """Quote floating-point literals in the schema's string fields to preserve their text."""
    names_pattern = "|".join(map(re.escape, dict.fromkeys(_iter_text_fields(schema))))
    if not names_pattern:
        return text
    return regexp_replace(
        text, rf'("(?:{names_pattern})"\s*+:\s*+)({_FRACTIONAL})', '$1"$2"'
    )


def _has_number_as_text(value: Column, data_type: DataType) -> Column:
    """Check whether any string in a parsed value may be a number that the parser reformatted."""
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda item: _has_number_as_text(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            field for field in data_type if any(_iter_text_fields(StructType([field])))
        ]
        return reduce(
            or_, (_has_number_as_text(value[f.name], f.dataType) for f in fields)
        )
    return (value < ":") & value.rlike(r'\A(?:-?\d++\.\d|"-?Infinity)')


def _iter_text_fields(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_text_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            if field.dataType == StringType():
                yield field.name
            yield from _iter_text_fields(field.dataType)
