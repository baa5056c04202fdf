"""Parse JSON broker messages with strict schema validation.

``from_json`` rejects invalid values for numeric columns, but it coerces any value to a string
column and ignores trailing content after the object. A second, lighter parse catches both cases.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    isnull,
    lit,
    locate,
    make_valid_utf8,
    octet_length,
    schema_of_variant,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from finishline.functions.dates import to_utc_timestamp_ntz
from finishline.functions.sql_text import quote_identifier
from finishline.sources.json_text import simplify_json

# Payloads below this size in bytes cannot hit the JSON parser's number length or nesting limits.
_PARSER_LIMIT = 900

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def from_kafka(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the ``topic_messages`` schema."""
    return records.select(
        col("offset").alias("offset_no"),
        col("partition").cast("bigint").alias("partition_no"),
        "topic",
        to_utc_timestamp_ntz(col("timestamp")).alias("broker_time"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


def parse_payloads(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse payloads into the schema's columns plus ``defect``: empty, malformed, mistyped or null.

    Field names must match exactly. Unknown fields are ignored and missing fields are null.
    """
    payload = col("_payload")
    envelope = col("_outline")
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    parse_schema = StructType([*schema, StructField("_corrupt", StringType())])
    parse_results = struct(
        from_json(payload, parse_schema, _STRICT_JSON_OPTIONS).alias("_fields"),
        _parse_with_sentinel(payload, string_fields).alias("_outline"),
    )
    simplified = messages.withColumn(
        "_payload", _simplify_complex_payload(col("payload"), schema)
    )
    # Unpack through a generator so the optimiser does not repeat the parse for every reference.
    parsed = simplified.select("*", inline(array(parse_results)))

    body, trailer = (get(envelope["values"], index) for index in (0, 1))
    is_single_object = (
        payload.rlike(r"^\s*\{")
        & envelope["_corrupt"].isNull()
        & trailer["_seal"].eqNullSafe(_payload_sentinel(payload))
    )
    is_mistyped = col("_fields._corrupt").isNotNull()
    for name in string_fields:
        is_mistyped |= ~schema_of_variant(body[name]).isin("STRING", "VOID")
    defect = (
        when(isnull("payload") | (trim("payload") == ""), "empty")
        .when(~is_single_object, "malformed")
        .when(is_mistyped, "mistyped")
    )
    fields = (col("_fields")[name].alias(name) for name in schema.names)
    return parsed.select(*messages.columns, *fields, defect.alias("defect"))


def _simplify_complex_payload(payload: Column, schema: StructType) -> Column:
    """Simplify the rare long or nested payloads. Only these are sent to the Python UDF."""
    field_names = frozenset(schema.names)

    @arrow_udf("string")
    def simplify_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(
            (
                text and simplify_json(text, field_names)
                for text in payloads.to_pylist()
            ),
            pa.string(),
        )

    is_complex = (octet_length(payload) > _PARSER_LIMIT) | (locate("{", payload, 2) > 0)
    return coalesce(
        simplify_payloads(when(is_complex, make_valid_utf8(payload))), payload
    )


def _parse_with_sentinel(payload: Column, string_fields: list[str]) -> Column:
    """Parse the payload and a trailing sentinel as the array ``values``.

    The sentinel is the second element only if the payload is exactly one JSON value.
    ``string_fields`` are read as variants to preserve their JSON types.
    """
    envelope = concat(
        lit('{"values":['),
        payload,
        lit(',{"_seal":"'),
        _payload_sentinel(payload),
        lit('"}]}'),
    )
    fields_ddl = ", ".join(
        [
            "_seal string",
            *(f"{quote_identifier(name)} variant" for name in string_fields),
        ]
    )
    return from_json(
        envelope,
        f"values array<struct<{fields_ddl}>>, _corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _payload_sentinel(payload: Column) -> Column:
    """Return the payload's hash as a sentinel, since a payload is very unlikely to contain it."""
    return xxhash64(payload).cast("string")
