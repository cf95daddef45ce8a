"""Typed access to JSON held as a Spark variant.

A variant keeps what a fixed struct schema loses: whether a key was absent (SQL null) or an
explicit JSON null (a variant null), and which JSON type a value has. Values whose JSON type does
not fit the wanted column type read as null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON numbers in a variant are stored as one of these types (decimals as DECIMAL(p,s)).
_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOATING = ["FLOAT", "DOUBLE"]
ISO_TIME = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d([.]\d{1,9})?)?(Z|[+-]\d\d:?\d\d)?)?$"
EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)  # the years 1 to 9999


def _at(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def json_type(v: Column, path: str = "$") -> Column:
    """The JSON type of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``, ...)."""
    return F.schema_of_variant(_at(v, path))


def json_present(v: Column, path: str) -> Column:
    """True when the key exists, even if its value is JSON null."""
    return _at(v, path).isNotNull()


def _is_numeric_type(t: Column) -> Column:
    return t.isin(*_INTEGRAL, *_FLOATING) | t.startswith("DECIMAL")


def json_is_number(v: Column, path: str) -> Column:
    return F.coalesce(_is_numeric_type(json_type(v, path)), F.lit(False))


def json_string(v: Column, path: str) -> Column:
    """The text at ``path`` if it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def geojson_features(text: Column, parsed: Column) -> Column:
    """The ``features`` of a FeatureCollection as variants, given its text and the parsed text.

    One variant holds at most 128 MB. A longer collection has a null ``parsed``, and its features
    are then parsed one by one.
    """
    one_by_one = F.transform(F.from_json(text, "features array<string>")["features"], lambda f: F.try_parse_json(f))
    return F.when(parsed.isNotNull(), F.try_variant_get(parsed, "$.features", "array<variant>")).otherwise(one_by_one)


def json_double(v: Column, path: str) -> Column:
    """The number at ``path`` as a double, else null."""
    return F.when(json_is_number(v, path), F.try_variant_get(v, path, "double"))


def json_int(v: Column, path: str) -> Column:
    """The whole number at ``path`` as an int (null when out of range), else null."""
    return F.when(json_type(v, path).isin(*_INTEGRAL), F.try_variant_get(v, path, "int"))


def json_epoch_ms(v: Column, path: str) -> Column:
    """The time given as a number of epoch milliseconds; null outside the years 1 to 9999."""
    millis = F.when(json_is_number(v, path), F.try_variant_get(v, path, "bigint"))
    return F.when(millis.between(*EPOCH_MS_RANGE), F.timestamp_millis(millis))


def json_time(v: Column, path: str) -> Column:
    """A time given either as ISO 8601 text with a date, or as epoch milliseconds, in UTC."""
    text = json_string(v, path)
    return F.coalesce(F.when(text.rlike(ISO_TIME), F.try_to_timestamp(text)), json_epoch_ms(v, path))
