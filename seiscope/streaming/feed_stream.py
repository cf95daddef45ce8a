"""Live feed responses as a stream into the keyed event table.

Pages are taken as they land (a trigger about every minute); the checkpoint records which files
were read, so a restart neither skips nor repeats a page. The time window of a
failed or unreadable poll is written out beside the table, so that the poller can ask for it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seiscope.functions.events import severity
from seiscope.operators import feed as feed_ops
from seiscope.session import new_output_dir
from seiscope.streaming.keyed import KeyedChangeLog, newest_in_batch
from seiscope.streaming.sources import feed_page_stream

LIVE_COLUMNS = ["id", "magnitude", "place", "time", "updated", "type", "mag_type", "longitude", "latitude", "depth", "severity"]
ARRIVAL = ["page_id", "position"]
LIVE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("updated", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("mag_type", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def live_rows(pages: DataFrame, min_magnitude: float = 1.0) -> DataFrame:
    """Valid features of successful live pages at ``min_magnitude`` and up, flattened."""
    live = pages.where((F.col("phase") == "live") & (F.col("http_status") == feed_ops.OK))
    flat = feed_ops.flatten_features(feed_ops.explode_features(feed_ops.parse_pages(live)))
    flat = flat.where(F.col("magnitude") >= min_magnitude).withColumn("severity", severity("magnitude"))
    return flat.select(*LIVE_COLUMNS, *ARRIVAL)


def polls_to_repeat(pages: DataFrame) -> DataFrame:
    """The time windows of live polls that failed or whose body cannot be read."""
    live = feed_ops.parse_pages(pages.where(F.col("phase") == "live"))
    return live.where(F.col("page_reason").isNotNull()).select("page_id", "range_start", "range_end", "min_magnitude")


def run_live_feed(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = False, interval: str = "60 seconds"):
    """Start the keyed ingest of live pages; polls to repeat go to ``polls_to_repeat`` in the table's folder."""
    table = KeyedChangeLog(table_path, "id", ARRIVAL)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(newest_in_batch(live_rows(batch), "id", ARRIVAL), batch_id)
        lost = polls_to_repeat(batch)
        lost.write.mode("errorifexists").parquet(f"{table_path}/polls_to_repeat/batch={batch_id}/attempt={uuid.uuid4().hex}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def live_feed_stream(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Take every landed live page once (the run stops when nothing more is available) and
    return the keyed table: one row per id from the greatest page, then the last in it.

    Table and progress are kept at ``location``, where a later call resumes; by default each call
    starts anew.
    """
    out = location or new_output_dir(spark, "live_feed")
    query = run_live_feed(feed_page_stream(spark, data_dir), f"{out}/table", f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return KeyedChangeLog(f"{out}/table", "id", ARRIVAL).table(spark, LIVE_SCHEMA, LIVE_COLUMNS)
