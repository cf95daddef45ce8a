"""History first, then live events, into one keyed sink."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seiscope.plans.common import load_index
from seiscope.plans.timelines import BACKFILL_AS_OF, history_and_live
from seiscope.session import new_output_dir
from seiscope.streaming.keyed import KeyedChangeLog

SINK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("phase", T.StringType()),
    ]
)
HISTORY_BATCH, LIVE_BATCH = 0, 1


def backfill_then_live_of(events: DataFrame, sink_path: str, as_of: dt.datetime = BACKFILL_AS_OF) -> DataFrame:
    """Write the history part (as batch 0), then the live part (batch 1) into one keyed sink,
    live starting exactly where history ends; return the sink's table (one row per id)."""
    spark = events.sparkSession
    history, live = history_and_live(events, as_of)
    sink = KeyedChangeLog(sink_path, "id", [])
    sink.write_batch(history, HISTORY_BATCH)
    sink.write_batch(live, LIVE_BATCH)
    return sink.table(spark, SINK_SCHEMA)


def backfill_then_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_then_live_of(load_index(spark, data_dir), new_output_dir(spark, "backfill_then_live"))
