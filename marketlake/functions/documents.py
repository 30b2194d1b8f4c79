"""Helpers for parsing the JSON bodies of API responses."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    json_array_length,
    lit,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    StructType,
)

from marketlake import schemas

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_OPTIONS = _STRICT_JSON | {"columnNameOfCorruptRecord": "unread"}


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once, even inside array lambdas."""
    return transform(array(value), func)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it exactly once per row.

    Spark inlines a projected expression into every downstream filter that references it, which
    would parse the same body several times. Generator output is not inlined.
    """
    return df.select("*", inline(array(struct_col)))


def decode_json(body: Column, schema: DataType) -> Column:
    """Parse ``body`` into a struct of ``document`` and ``is_json``, or null for invalid JSON.

    Spark's parsers ignore anything after the first value, so the body is parsed wrapped in an
    object and wrapped in an array. Only a single complete value is valid in both. Valid JSON that
    doesn't match the schema falls back to a slower parser that nulls only the mismatched values.
    """
    wrapped_body = concat(lit('{"document":'), body, lit(',"is_json":true}'))
    is_single_value = json_array_length(concat(lit("["), body, lit("]"))) == 1
    wrapper_schema = schemas.struct(
        document=schema, is_json=BooleanType(), unread=schemas.STRING
    )
    is_json = from_json(
        wrapped_body, schemas.struct(is_json=BooleanType()), _STRICT_JSON
    )["is_json"]
    fallback = struct(
        _parse_partial_json(body, schema).alias("document"), lit(True).alias("is_json")
    )

    def apply_fallback(parsed: Column) -> Column:
        matches_schema = parsed["unread"].isNull() & parsed["is_json"]
        return when(matches_schema, parsed.dropFields("unread")).when(is_json, fallback)

    return when(
        is_single_value,
        let(
            from_json(wrapped_body, wrapper_schema, _CORRUPT_RECORD_OPTIONS),
            apply_fallback,
        ),
    )


def _parse_partial_json(body: Column, schema: DataType) -> Column:
    """Parse valid JSON, keeping only the values that match the schema.

    Numbers are cast via string, because a direct cast would turn ``true`` into 1.
    """

    def cast_variant(variant: Column) -> Column:
        as_strings = when(
            variant.isNotNull(), variant.try_cast(_doubles_to_strings(schema))
        )
        return as_strings.otherwise(
            _parse_json_by_level(body, _doubles_to_strings(schema))
        ).try_cast(schema)

    return let(try_parse_json(body), cast_variant)


def _doubles_to_strings(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return schemas.struct(
            **{field.name: _doubles_to_strings(field.dataType) for field in schema}
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_doubles_to_strings(schema.elementType))
    return schemas.STRING if isinstance(schema, DoubleType) else schema


def _parse_json_by_level(text: Column, schema: DataType) -> Column:
    """Parse JSON one level at a time to handle duplicate keys, which the variant parser rejects."""

    def parse_fields(raw_fields: Column) -> Column:
        return struct(
            *[
                _parse_json_by_level(raw_fields[f.name], f.dataType).alias(f.name)
                for f in schema
            ]
        )

    if isinstance(schema, ArrayType):
        elements = when(
            text.rlike(r"^\s*\["), from_json(text, ArrayType(schemas.STRING))
        )
        return transform(
            elements, lambda element: _parse_json_by_level(element, schema.elementType)
        )
    if isinstance(schema, StructType):
        raw_fields = from_json(text, schemas.string_schema(*schema.names))
        return when(text.rlike(r"^\s*\{"), let(raw_fields, parse_fields))
    if isinstance(schema, MapType):
        return when(text.rlike(r"^\s*\{"), from_json(text, schema))
    return text


def with_parsed_document(
    responses: DataFrame, schema: DataType, is_valid: Column, invalid_reason: str
) -> DataFrame:
    """Add each response's parsed ``document`` and its rejection ``reason``, if any.

    The reason is ``no_body``, ``not_json``, or ``invalid_reason`` when the document fails the
    ``is_valid`` check. The HTTP status is ignored because a 200 response can still be truncated.
    """
    reason = (
        when(is_valid, None)
        .when(col("is_json"), invalid_reason)
        .when(col("body").rlike(r"(?U)\S"), "not_json")
        .otherwise("no_body")
    )
    parsed = with_struct_fields(responses, _build_decode_expr(schema))
    return parsed.withColumn("reason", reason).drop("is_json")


@cache
def _build_decode_expr(schema: DataType) -> Column:
    """Build the decode expression. Cached per schema because building it takes many JVM calls."""
    return decode_json(col("body"), schema)


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses with a rejection ``reason``, keeping the columns needed to retry."""
    return parsed.filter(col("reason").isNotNull()).drop("document")
