"""JSON serialization of nested records and strictly typed field extraction from untrusted JSON."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StructType

from tradelake.functions.numbers import as_column, try_parse_int


def to_canonical_json(record: Column | str, data_type: DataType) -> Column:
    """Serialize to compact JSON with sorted keys and explicit nulls, so equal records produce identical strings.

    Spark quotes ``NaN`` and ``Infinity``. In a record's double fields they are written unquoted, so
    that Python and DuckDB, like Spark, read them back as numbers.
    """
    text = to_json(
        _with_sorted_keys(as_column(record), data_type), {"ignoreNullFields": "false"}
    )
    fields = data_type.fields if isinstance(data_type, StructType) else []
    key_pattern = "|".join(
        re.escape(field.name) for field in fields if field.dataType == DoubleType()
    )
    return (
        regexp_replace(text, rf'([{{,]"(?:{key_pattern})":)"(NaN|-?Infinity)"', "$1$2")
        if key_pattern
        else text
    )


def _with_sorted_keys(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _with_sorted_keys(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        keys = sort_array(map_keys(value))
        map_values = transform(
            keys, lambda key: _with_sorted_keys(value[key], data_type.valueType)
        )
        return map_from_arrays(keys, map_values)
    if isinstance(data_type, StructType):
        fields = [
            _with_sorted_keys(value[name], data_type[name].dataType).alias(name)
            for name in sorted(data_type.names)
        ]
        return when(value.isNotNull(), struct(*fields))
    return value


def json_object(text: Column | str, fields: Sequence[str]) -> Column:
    """Parse ``fields`` from a well-formed JSON object into a struct of variants; return null for any other input.

    Spark's parser ignores trailing content after the first value. To detect it, the input is parsed as the first
    element of a two-element array. The second is a sentinel holding the input's own hash, which the input cannot
    forge. For duplicate keys, the last value is used.
    """
    text = as_column(text)
    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    checksum = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), checksum, lit('"}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal: string>>", strict_options
    )

    def unwrap_if_valid(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1)["_seal"] == checksum),
            get(items, 0).dropFields("_seal"),
        )

    return transform(array(parsed), unwrap_if_valid)[0]


def integer_field(value: Column) -> Column:
    """Parse a JSON integer or a digit string with optional sign and surrounding whitespace; otherwise return null."""
    return when(
        schema_of_variant(value).isin("BIGINT", "STRING"),
        try_parse_int(value.cast("string")),
    )


def number_field(value: Column) -> Column:
    """Cast a JSON number to double; return null for other types, including quoted numbers and booleans."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def string_field(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
