"""Strict parsing of a ``payload`` column of JSON text."""

import uuid
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from playmart.operators.sizing import repartition_if_small

# Spark's parser stops after the first JSON value. To detect trailing content, wrap the payload in an array,
# followed by a sentinel with a random key. The sentinel comes second only if the payload is exactly one value.
_WRAPPER_KEY = f"frame_{uuid.uuid4().hex}"
_WRAPPED_PAYLOAD_SQL = (
    f"""concat('{{"{_WRAPPER_KEY}":[', payload, ',{{"{_WRAPPER_KEY}":true}}]}}')"""
)

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"""


def parse_payloads(df: DataFrame, schema: str) -> DataFrame:
    """Add ``parseable``, true if the entire payload is valid JSON, and the parsed ``body``.

    A value that does not match the schema, such as a string in place of an object, becomes null without
    affecting its siblings. Unknown keys are ignored, and duplicate keys take the last value. The body of an
    unparseable payload is null. Spark's parser supports at most 1,000 levels of nesting.
    """
    body_schema = StructType.fromDDL(schema)
    element_schema = StructType([*body_schema, StructField(_WRAPPER_KEY, StringType())])
    fields = ", ".join(
        f"'{name}', _typed.{_WRAPPER_KEY}[0].`{name}`" for name in body_schema.names
    )
    is_valid_sql = f"size(_typed.{_WRAPPER_KEY}) = 2 AND get(_typed.{_WRAPPER_KEY}, 1).{_WRAPPER_KEY} IS NOT NULL"
    parse_sql = f"if(_typed.misfit IS NULL, {_body_if_valid_sql(is_valid_sql, f'named_struct({fields})')}, {_fallback_parse_sql(schema)})"

    # The generator blocks predicate pushdown, so downstream filters cannot repeat the parsing.
    return (
        repartition_if_small(df)
        .withColumn("_typed", F.expr(_parse_wrapped_payload_sql(element_schema)))
        .withColumn("_parsed", F.expr(f"explode(array({parse_sql}))"))
        .selectExpr(
            "* EXCEPT (_typed, _parsed)",
            "_parsed IS NOT NULL AS parseable",
            "_parsed.body",
        )
    )


def _parse_wrapped_payload_sql(element_type: DataType) -> str:
    wrapper_schema = (
        f"STRUCT<{_WRAPPER_KEY}: ARRAY<{element_type.simpleString()}>, misfit: STRING>"
    )
    return (
        f"from_json({_WRAPPED_PAYLOAD_SQL}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})"
    )


def _body_if_valid_sql(is_valid_sql: str, body_sql: str) -> str:
    return f"if({is_valid_sql}, named_struct('body', {body_sql}), NULL)"


@cache
def _fallback_parse_sql(schema: str) -> str:
    """Build fallback SQL for the rare payload that ``from_json`` flags as corrupt.

    ``from_json`` discards an entire array if one element does not match the schema. The fallback reads arrays of
    objects as arrays of strings, then parses each element separately with ``from_json``, so the same rules apply.
    """
    is_valid_sql = f"frame.misfit IS NULL AND size(frame.{_WRAPPER_KEY}) = 2 AND contains(get(frame.{_WRAPPER_KEY}, 1), '{_WRAPPER_KEY}')"
    body_sql = _parse_object_sql(
        f"frame.{_WRAPPER_KEY}[0]", StructType.fromDDL(schema), depth=0
    )
    body_sql = rf"if(payload RLIKE r'^\s*\{{', {body_sql}, NULL)"
    return f"transform(array({_parse_wrapped_payload_sql(StringType())}), frame -> {_body_if_valid_sql(is_valid_sql, body_sql)})[0]"


def _parse_object_sql(json_sql: str, schema: StructType, depth: int) -> str:
    name = f"object{depth}"
    shallow_parse_sql = (
        f"from_json({json_sql}, '{_with_text_elements(schema).simpleString()}')"
    )
    return f"transform(array({shallow_parse_sql}), {name} -> {_parse_elements_sql(name, schema, json_sql, depth)})[0]"


def _parse_elements_sql(
    value_sql: str, data_type: DataType, json_sql: str, depth: int
) -> str:
    if data_type == _with_text_elements(data_type):
        return value_sql
    if isinstance(data_type, StructType):
        fields = (
            f"'{f.name}', {_parse_elements_sql(f'{value_sql}.`{f.name}`', f.dataType, json_sql, depth)}"
            for f in data_type
        )
        return f"if({value_sql} IS NULL, NULL, named_struct({', '.join(fields)}))"
    # contains() rejects string-encoded objects, whose quotes are escaped in the parent JSON.
    name = f"element{depth}"
    parse_sql = _parse_object_sql(name, data_type.elementType, depth + 1)
    return f"transform({value_sql}, {name} -> if(startswith({name}, '{{') AND contains({json_sql}, {name}), {parse_sql}, NULL))"


def _with_text_elements(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_text_elements(field.dataType))
                for field in data_type
            ]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type
