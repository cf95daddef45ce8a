"""Fixed schemas of the event data. Nothing in this library infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty fields of a flat event, in message and table order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("magnitude", T.DoubleType()),
    ("place", T.StringType()),
    ("time", T.TimestampType()),
    ("updated", T.TimestampType()),
    ("type", T.StringType()),
    ("title", T.StringType()),
    ("status", T.StringType()),
    ("tsunami", T.IntegerType()),
    ("sig", T.IntegerType()),
    ("net", T.StringType()),
    ("nst", T.IntegerType()),
    ("dmin", T.DoubleType()),
    ("rms", T.DoubleType()),
    ("gap", T.DoubleType()),
    ("mag_type", T.StringType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("depth", T.DoubleType()),
    ("url", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

LOCATION_TYPE = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

# The stored (keyed) event table: the flat event plus the enrichment columns.
INDEX_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in EVENT_FIELDS]
    + [T.StructField("location", LOCATION_TYPE), T.StructField("severity", T.StringType())]
)
INDEX_COLUMNS = [f.name for f in INDEX_SCHEMA.fields]

# A record of the event topic as delivered.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

# One landed response of the public feed.
FEED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("phase", T.StringType()),
        T.StructField("range_start", T.TimestampType()),
        T.StructField("range_end", T.TimestampType()),
        T.StructField("min_magnitude", T.DoubleType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# A feed body: only the feature list is read; each feature stays a variant so that an absent
# key can be told from an explicit JSON null, and a value's JSON type can be checked.
FEED_BODY_SCHEMA = T.StructType([T.StructField("features", T.ArrayType(T.VariantType()))])

SAVED_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("min_magnitude", T.DoubleType()),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

STOP_WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("lang", T.StringType())])
