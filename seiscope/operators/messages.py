"""Decoding, validating and enriching keyed event messages.

A record is identified by (partition, offset); rows repeating both are copies of one record.
Each value is parsed once into a variant, from which typed fields and the first failing
validation reason are read with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscope.functions.events import geo_point, severity
from seiscope.functions.json import (
    json_double,
    json_int,
    json_is_number,
    json_string,
    json_time,
    json_type,
)
from seiscope.operators.rows import with_computed
from seiscope.schema import EVENT_FIELDS
from seiscope.session import spread_rows

RECORD_KEY = ["topic_partition", "topic_offset"]

# Validation reasons, in the order they are checked.
NULL_VALUE = "null_value"
BAD_JSON = "bad_json"
MISSING_ID = "missing_id"
BAD_TIME = "bad_time"
BAD_COORDINATES = "bad_coordinates"


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): delivered copies are identical, any one is kept."""
    return messages.dropDuplicates(RECORD_KEY)


def _typed(v: Column, name: str, dtype) -> Column:
    path = f"$.{name}"
    kind = dtype.typeName()
    if kind == "string":
        return json_string(v, path)
    if kind == "double":
        return json_double(v, path)
    if kind == "integer":
        return json_int(v, path)
    if kind == "timestamp":
        return json_time(v, path)
    raise TypeError(f"no decoder for {kind}")


def message_reason(value: Column, v: Column) -> Column:
    """The first validation failure of a message value, or null for a storable record."""
    is_object = F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))
    id_ok = F.coalesce(json_string(v, "$.id") != "", F.lit(False))
    time_ok = json_time(v, "$.time").isNotNull() & json_time(v, "$.updated").isNotNull()
    coords_ok = json_is_number(v, "$.longitude") & json_is_number(v, "$.latitude") & json_is_number(v, "$.depth")
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(v.isNull() | ~is_object, F.lit(BAD_JSON))
        .when(~id_ok, F.lit(MISSING_ID))
        .when(~time_ok, F.lit(BAD_TIME))
        .when(~coords_ok, F.lit(BAD_COORDINATES))
    )


def parse_messages(records: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``_v`` (the parsed value) and ``reason`` (null when valid) to each record.

    The parser stops at the end of the first value; as the only element of a list, the text must be
    one value and nothing else.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value_col, F.lit("]"))) == 1
    parsed = with_computed(records, {"_v": F.when(alone, F.try_parse_json(F.col(value_col)))})
    return with_computed(parsed, {"reason": message_reason(F.col(value_col), F.col("_v"))})


def decoded_fields(v: Column) -> list[Column]:
    """The twenty event fields read from a parsed value; absent or ill-typed values are null."""
    return [_typed(v, name, dtype).alias(name) for name, dtype in EVENT_FIELDS]


def decode_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid records as typed events, keyed by (partition, offset)."""
    records = distinct_records(messages) if dedupe else spread_rows(messages)
    parsed = parse_messages(records)
    return parsed.where(F.col("reason").isNull()).select(*RECORD_KEY, *decoded_fields(F.col("_v")))


def invalid_messages(messages: DataFrame) -> DataFrame:
    """The quarantine: one row per invalid record with its key as delivered and the reason."""
    parsed = parse_messages(distinct_records(messages))
    return parsed.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "msg_key", "reason")


def enrich(events: DataFrame) -> DataFrame:
    """Add the event timestamp, the map point and the severity class; the same expression is
    used by batch jobs and by streams."""
    return events.withColumn("event_ts", F.col("time")).withColumn(
        "location", geo_point("latitude", "longitude")
    ).withColumn("severity", severity("magnitude"))
