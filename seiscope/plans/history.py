"""The history of every event: its versions with the time during which each was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscope.operators import messages as msg_ops
from seiscope.plans.common import load_messages
from seiscope.schema import EVENT_COLUMNS
from seiscope.sources.sinks import stored


def event_versions_of(messages: DataFrame) -> DataFrame:
    """One row per version of an event: version, valid_from, valid_to (null for the last) and the event's fields.

    At any moment the valid record with the greatest offset delivered until then is the event's row. A record that
    arrives with a smaller offset, or with the same values as the row before, starts no version.
    """
    parsed = msg_ops.parse_messages(msg_ops.distinct_records(messages)).where(F.col("reason").isNull())
    records = parsed.select("msg_time", F.struct("topic_offset", "topic_partition").alias("arrival"), *msg_ops.decoded_fields(F.col("_v")))
    by_time = Window.partitionBy("id").orderBy("msg_time")
    rows = records.withColumn("greatest", F.max("arrival").over(by_time)).where(F.col("arrival") == F.col("greatest"))
    values = F.struct(*[c for c in EVENT_COLUMNS if c != "id"])
    rows = rows.withColumn("first", F.row_number().over(by_time) == 1).withColumn("before", F.lag(values).over(by_time))
    starts = rows.where(F.col("first") | ~values.eqNullSafe(F.col("before")))
    return starts.select(
        "id",
        F.row_number().over(by_time).alias("version"),
        F.col("msg_time").alias("valid_from"),
        F.lead("msg_time").over(by_time).alias("valid_to"),
        *[c for c in EVENT_COLUMNS if c != "id"],
    )


def as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The whole event table as it stood at ``moment``."""
    then = F.lit(moment)
    valid = (F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))
    return versions.where(valid).select(*EVENT_COLUMNS)


def as_of_each(rows: DataFrame, versions: DataFrame, moment: str) -> DataFrame:
    """Add to ``rows`` (id and a time in column ``moment``) the struct ``event``, the version valid at that time.

    It is null where the event was not known yet.
    """
    known = versions.select(F.col("id").alias("id_"), "valid_from", "valid_to", F.struct("version", *EVENT_COLUMNS[1:]).alias("event"))
    then = F.col(moment)
    valid = (F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))
    return rows.join(known, (F.col("id") == F.col("id_")) & valid, "left").drop("id_", "valid_from", "valid_to")


def event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all versions and return them; :func:`as_of` gives the table at any moment from that."""
    return stored(event_versions_of(load_messages(spark, data_dir)), "event_versions")
