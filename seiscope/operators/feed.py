"""Feed pages: parse GeoJSON bodies, list their features, validate and flatten them.

A body is parsed once into a variant; features stay variants, so an absent key (default
applies) is told apart from an explicit JSON null (stays null), and JSON types are checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscope.functions.events import geo_point, severity
from seiscope.functions.json import (
    geojson_features,
    json_double,
    json_epoch_ms,
    json_int,
    json_is_number,
    json_present,
    json_string,
)
from seiscope.operators.rows import with_computed
from seiscope.schema import EVENT_COLUMNS, INDEX_COLUMNS
from seiscope.session import spread_rows

OK = 200
LONG_BODY_BYTES = 16_000_000  # a variant holds 128 MB, and small values take more room in it than as text
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
MISSING_ID = "missing_id"
BAD_TIME = "bad_time"
BAD_COORDINATES = "bad_coordinates"

# Defaults for keys absent from a feature's properties (an explicit null stays null).
PROPERTY_DEFAULTS = {
    "place": "",
    "title": "",
    "status": "",
    "net": "",
    "url": "",
    "type": "earthquake",
    "tsunami": 0,
    "sig": 0,
    "magType": "",
}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``_body`` (the parsed body) and ``page_reason`` to each page row.

    A body counts as readable when it parses as JSON and its first non-blank character opens an
    object; testing that character avoids walking a large body to learn its type. A body too large
    for one variant has a null ``_body``; its features are parsed one by one.
    """
    body = F.col("body")
    parsed = with_computed(spread_rows(pages), {"_body": F.try_parse_json(body)})
    long_object = (F.octet_length(body) > LONG_BODY_BYTES) & F.json_object_keys(body).isNotNull()
    is_object = body.rlike(r"^[ \t\r\n]*\{") & (F.col("_body").isNotNull() | long_object)
    reason = (
        F.when(F.col("http_status") != OK, F.lit(HTTP_ERROR))
        .when(body.isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit(BAD_BODY))
    )
    return with_computed(parsed, {"page_reason": reason})


def explode_features(parsed_pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``features`` of each readable page, with its 0-based position.
    Pages without a features array give no rows."""
    keep = keep or ["page_id"]
    ok = parsed_pages.where(F.col("page_reason").isNull())
    return ok.select(*keep, F.posexplode(geojson_features(F.col("body"), F.col("_body"))).alias("position", "_f")).withColumn(
        "position", F.col("position").cast("int")
    )


def _coord(f: Column, i: int) -> str:
    return f"$.geometry.coordinates[{i}]"


def feature_reason(f: Column) -> Column:
    """First reason a feature cannot be stored, or null."""
    id_ok = F.coalesce(json_string(f, "$.id") != "", F.lit(False))
    time_ok = _epoch_ms(f, "$.properties.time").isNotNull() & _epoch_ms(f, "$.properties.updated").isNotNull()
    coords_ok = json_is_number(f, _coord(f, 0)) & json_is_number(f, _coord(f, 1)) & json_is_number(f, _coord(f, 2))
    return F.when(~id_ok, F.lit(MISSING_ID)).when(~time_ok, F.lit(BAD_TIME)).when(~coords_ok, F.lit(BAD_COORDINATES))


def raw_features(features: DataFrame) -> DataFrame:
    """Feature rows before any flattening or defaults: id, mag, time_ms, place, coordinates."""
    f = F.col("_f")
    return features.select(
        "page_id",
        "position",
        F.try_variant_get(f, "$.id", "string").alias("id"),
        F.try_variant_get(f, "$.properties.mag", "double").alias("mag"),
        F.try_variant_get(f, "$.properties.time", "bigint").alias("time_ms"),
        F.try_variant_get(f, "$.properties.place", "string").alias("place"),
        F.try_variant_get(f, "$.geometry.coordinates", "array<double>").alias("coordinates"),
    )


def _prop(f: Column, key: str, typed) -> Column:
    path = f"$.properties.{key}"
    value = typed(f, path)
    if key in PROPERTY_DEFAULTS:
        return F.when(json_present(f, path), value).otherwise(F.lit(PROPERTY_DEFAULTS[key]))
    return value


def _epoch_ms(f: Column, path: str) -> Column:
    return json_epoch_ms(f, path)


def flatten_features(features: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Valid features as flat events (twenty fields), keeping page_id and position (and, with
    ``keep_invalid``, every feature with its ``feature_id`` and ``reason`` columns).

    Absent keys take their defaults; explicit nulls stay null. Coordinates are longitude,
    latitude and depth in that order.
    """
    f = F.col("_f")
    valid = features if keep_invalid else with_computed(features, {"_reason": feature_reason(f)}).where(
        F.col("_reason").isNull()
    )
    extra = ["feature_id", "reason"] if keep_invalid else []
    cols = {
        "id": json_string(f, "$.id"),
        "magnitude": json_double(f, "$.properties.mag"),
        "place": _prop(f, "place", json_string),
        "time": _epoch_ms(f, "$.properties.time"),
        "updated": _epoch_ms(f, "$.properties.updated"),
        "type": _prop(f, "type", json_string),
        "title": _prop(f, "title", json_string),
        "status": _prop(f, "status", json_string),
        "tsunami": _prop(f, "tsunami", json_int),
        "sig": _prop(f, "sig", json_int),
        "net": _prop(f, "net", json_string),
        "nst": json_int(f, "$.properties.nst"),
        "dmin": json_double(f, "$.properties.dmin"),
        "rms": json_double(f, "$.properties.rms"),
        "gap": json_double(f, "$.properties.gap"),
        "mag_type": _prop(f, "magType", json_string),
        "longitude": json_double(f, _coord(f, 0)),
        "latitude": json_double(f, _coord(f, 1)),
        "depth": json_double(f, _coord(f, 2)),
        "url": _prop(f, "url", json_string),
    }
    return valid.select("page_id", "position", *extra, *[cols[c].alias(c) for c in EVENT_COLUMNS])


def enrich_flat(events: DataFrame) -> DataFrame:
    """Add the stored-table enrichment (map point, severity) to flat events."""
    return events.withColumn("location", geo_point("latitude", "longitude")).withColumn(
        "severity", severity("magnitude")
    )


def invalid_items(parsed_pages: DataFrame) -> DataFrame:
    """The quarantine of the feed ingest: failed or unreadable pages (position -1) and features
    that cannot be stored, each with its reason."""
    bad_pages = parsed_pages.where(F.col("page_reason").isNotNull()).select(
        "page_id",
        F.lit(-1).cast("int").alias("position"),
        F.lit(None).cast("string").alias("feature_id"),
        F.col("page_reason").alias("reason"),
    )
    feats = explode_features(parsed_pages)
    f = F.col("_f")
    bad_feats = (
        feats.withColumn("reason", feature_reason(f))
        .where(F.col("reason").isNotNull())
        .select("page_id", "position", json_string(f, "$.id").alias("feature_id"), "reason")
    )
    return bad_pages.unionByName(bad_feats)


def feed_items(parsed_pages: DataFrame) -> DataFrame:
    """Everything one parse of the pages yields, in one table: a row per failed or unreadable
    page (position -1) and a row per feature, each with its reason (null when storable) and the
    flat event fields. Jobs that need both the stored rows and the quarantine derive them from
    this table, so each body is parsed and exploded once."""
    page_reason = F.col("page_reason")
    feats = F.when(page_reason.isNull(), geojson_features(F.col("body"), F.col("_body")))
    rows = parsed_pages.select("page_id", "page_reason", F.posexplode_outer(feats).alias("position", "_f"))
    # A readable page without features yields nothing; a failed page yields its one row.
    rows = rows.where(page_reason.isNotNull() | F.col("position").isNotNull())
    f = F.col("_f")
    rows = rows.select(
        "page_id",
        F.coalesce(F.col("position").cast("int"), F.lit(-1)).alias("position"),
        "_f",
        json_string(f, "$.id").alias("feature_id"),
        F.coalesce(page_reason, feature_reason(f)).alias("reason"),
    )
    return flatten_features(rows, keep_invalid=True)


def stored_rows(flat: DataFrame) -> DataFrame:
    return enrich_flat(flat).select(*INDEX_COLUMNS)
