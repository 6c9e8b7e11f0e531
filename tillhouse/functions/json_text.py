"""Strict parsing of JSON string columns."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StructType,
    VariantType,
)

from tillhouse.functions.bands import translate
from tillhouse.schemas import TEXT, build_schema

# For objects with an unknown schema: capture every field, or only validate that it is an object.
VARIANT_MAP_TYPE = MapType(TEXT, VariantType())
EMPTY_SCHEMA = StructType()

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The name is random so that input cannot inject the sentinel and close the envelope early.
_SENTINEL_FIELD = f"closed_{uuid.uuid4().hex}"

# Variants store integers that overflow 64 bits as decimals with scale 0.
_LARGE_INTEGER_PATTERN = r"^DECIMAL\((19|[23]\d),0\)"
# Maps each variant type that JSON can produce to a column type.
_COLUMN_TYPES = {
    "STRING": "string",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "OBJECT": "string",
    "ARRAY": "string",
}


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON value of ``data_type``, returning null for any other input.

    On its own, ``from_json`` ignores anything after the first value and returns partial results
    for truncated input. Wrapping the input in an envelope means the parser only reaches the
    trailing sentinel field if the value is complete and has no trailing content.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"values":['), text, F.lit(f'],"{_SENTINEL_FIELD}":true}}')),
        build_schema(
            values=ArrayType(data_type), fault=TEXT, **{_SENTINEL_FIELD: BooleanType()}
        ),
        _STRICT_JSON_OPTIONS,
    )
    valid_envelopes = F.filter(
        F.array(envelope),
        lambda parsed: (
            parsed[_SENTINEL_FIELD]
            & parsed["fault"].isNull()
            & (F.size(parsed["values"]) == 1)
        ),
    )
    return F.get(F.get(valid_envelopes, 0)["values"], 0)


def parse_object_array(
    text: Column, object_type: StructType | MapType = VARIANT_MAP_TYPE
) -> Column:
    """Parse a single JSON array containing only objects, returning null for any other input."""
    valid_arrays = F.filter(
        F.array(parse_json_strict(text, ArrayType(object_type))),
        lambda items: F.forall(items, lambda item: item.isNotNull()),
    )
    return F.get(valid_arrays, 0)


def to_lenient_schema(schema: StructType) -> StructType:
    """Convert non-string fields to variant so that type mismatches do not fail parsing."""
    return build_schema(
        **{
            field.name: TEXT if field.dataType == TEXT else VariantType()
            for field in schema
        }
    )


def value_type(value: Column) -> Column:
    """Infer a variant's type (boolean, bigint, double or string), or null if null or missing."""
    variant_type = F.regexp_replace(
        F.schema_of_variant(value), _LARGE_INTEGER_PATTERN, "BIGINT"
    )
    without_precision = F.substring_index(variant_type, "(", 1)
    return translate(F.substring_index(without_precision, "<", 1), _COLUMN_TYPES)


def typed_value(value: Column, type_name: str) -> Column:
    """Cast a ``to_lenient_schema`` field to its declared type, or null on a type mismatch."""
    if type_name == "string":
        return value
    accepted_types = ["bigint", "double"] if type_name == "double" else [type_name]
    return F.when(value_type(value).isin(accepted_types), value.try_cast(type_name))
