"""Strict decoding of topic messages into sale events. Malformed messages never fail the stream.

Spark's JSON parser is too lenient on its own: it coerces any value in a string field to a string, and ignores
trailing content after the first object. This module rejects both cases.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    instr,
    isnull,
    length,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from tillworks.functions.dates import ISO_TIMESTAMP_PATTERN, parse_timestamp
from tillworks.functions.reuse import built_once
from tillworks.operators.evaluation import with_column_evaluated_once
from tillworks.sales.enrich import with_non_finite_as_null
from tillworks.schemas import SALE_EVENTS, to_ddl

EMPTY = "empty"
NOT_AN_OBJECT = "not_an_object"
NO_EVENT_ID = "no_event_id"
BAD_FIELD = "bad_field"

# `unreadable` is the corrupt record column. The parser populates it if a numeric or boolean field has the wrong type.
_FIELDS = {
    name: sql_type
    for name, sql_type in SALE_EVENTS.items()
    if name != "event_timestamp"
}
_FIELDS |= {"timestamp": "string", "unreadable": "string"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _with_object_check(parsed_df: DataFrame) -> DataFrame:
    """Add `is_one_object`, which is true if the payload is exactly one JSON object.

    The fast path accepts a payload that parsed without error, starts with a brace and ends at its first closing
    brace. Any other payload is reparsed as the first element of an array, followed by a sentinel holding its hash.
    The sentinel is parsed as the second element only if the payload is complete and has no trailing content.
    """
    payload = col("payload")
    is_simple_object = (
        isnull("unreadable")
        & payload.startswith("{")
        & (instr(payload, "}") == length(payload))
    )
    sentinel = xxhash64(payload).cast("string")
    wrapped = when(
        ~is_simple_object,
        concat(lit("["), payload, lit(',{"seal":'), sentinel, lit("}]")),
    )
    reparsed_df = with_column_evaluated_once(
        parsed_df,
        "elements",
        from_json(wrapped, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS),
    )
    sentinel_matches = get("elements", 0).isNotNull() & get("elements", 1)[
        "seal"
    ].eqNullSafe(sentinel)
    return reparsed_df.withColumn("is_one_object", is_simple_object | sentinel_matches)


def _is_not_a_string(name: str) -> Column:
    """Check whether a string field held a non-string JSON value. Only values that look like one are reparsed."""
    as_variant = from_json("payload", f"{name} variant", _STRICT_JSON_OPTIONS)[name]
    may_be_non_string = col(name).rlike(r'\A(?:[-0-9{\[]|true|false|"?-?Infinity)')
    return when(
        may_be_non_string, ~schema_of_variant(as_variant).eqNullSafe("STRING")
    ).otherwise(False)


@built_once
def _quarantine_reason() -> Column:
    string_fields = [
        name
        for name, sql_type in SALE_EVENTS.items()
        if sql_type == "string" and name != "event_id"
    ]
    has_bad_timestamp = col("timestamp").isNotNull() & col("event_timestamp").isNull()
    has_bad_field = reduce(
        or_,
        map(_is_not_a_string, string_fields),
        col("unreadable").isNotNull() | has_bad_timestamp,
    )
    return (
        when(coalesce("payload", lit("")) == "", EMPTY)
        .when(~col("is_one_object"), NOT_AN_OBJECT)
        .when(col("event_id").isNull() | _is_not_a_string("event_id"), NO_EVENT_ID)
        .when(has_bad_field, BAD_FIELD)
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add the 15 event columns and a `reason` column holding the first validation failure, or null if valid.

    A valid event is a single JSON object with a string ID. Its other known fields are absent, null or correctly typed.
    """
    parsed_df = with_column_evaluated_once(
        messages, "fields", from_json("payload", to_ddl(_FIELDS), _STRICT_JSON_OPTIONS)
    )
    typed_df = parsed_df.select("*", "fields.*").withColumn(
        "event_timestamp", parse_timestamp(col("timestamp"), ISO_TIMESTAMP_PATTERN)
    )
    validated_df = with_column_evaluated_once(
        _with_object_check(with_non_finite_as_null(typed_df)),
        "reason",
        _quarantine_reason(),
    )
    return validated_df.selectExpr(*messages.columns, *SALE_EVENTS, "reason")
