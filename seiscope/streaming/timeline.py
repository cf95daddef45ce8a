"""The weekly timeline of the events as they stand, kept current while the topic is read."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seiscope.functions import week_start
from seiscope.operators import messages as msg_ops
from seiscope.plans.timelines import weekly_timeline_from
from seiscope.session import new_output_dir
from seiscope.streaming.sources import message_stream
from seiscope.streaming.topic_stream import FILES_PER_BATCH

SHARE = "week int, mag_type string, magnitude double, depth double"
SHARE_COLUMNS = ["week", "mag_type", "magnitude", "depth"]
ID_GROUPS = 10_000  # fixed for as long as a checkpoint is used


def replaced_shares(records: DataFrame) -> DataFrame:
    """What each event adds to its week, and what it takes back when a newer record replaces its row.

    ``records`` is a stream of valid records with id, topic_offset and an event's share in the timeline. The state holds
    each id's current record, the one with the greatest offset; a replacement gives the old share with sign -1
    and the new one with sign 1. Late, repeated and older records change nothing. Ids are kept in groups, since
    calling Python for each id would take far longer than the work on it.
    """
    columns = ["id", "topic_offset", *SHARE_COLUMNS]

    def replace(key: tuple[int], batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat([b[columns] for b in batches]).sort_values("topic_offset").drop_duplicates("id", keep="last")
        if state.exists:
            old = pd.DataFrame(dict(zip(columns, state.get)))
            known = new["id"].map(dict(zip(old["id"], old["topic_offset"])))
            new = new[~(new["topic_offset"] <= known)]
            gone = old["id"].isin(new["id"])
            kept, back = old[~gone], old[gone]
            now = pd.concat([kept, new]) if len(kept) else new
            shares = pd.concat([back.assign(sign=-1), new.assign(sign=1)]) if len(back) else new.assign(sign=1)
        else:
            now, shares = new, new.assign(sign=1)
        if len(new):
            state.update(tuple(now[c].astype(object).where(now[c].notna(), None).tolist() for c in columns))
            yield shares[["sign", *SHARE_COLUMNS]]

    kept = "id array<string>, topic_offset array<long>, week array<int>, mag_type array<string>, magnitude array<double>, depth array<double>"
    return records.withColumn("ids", F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS))).groupBy("ids").applyInPandasWithState(
        replace, f"sign int, {SHARE}", kept, "append", GroupStateTimeout.NoTimeout
    )


def run_timeline(stream: DataFrame, out: str, available_now: bool = True, interval: str = "60 seconds"):
    """Start keeping the shares of all weeks at ``out``; returns the streaming query.

    Every micro-batch appends the changes of the weeks it touches. Spark's file sink and checkpoint make sure that a
    restart neither loses nor repeats one.
    """
    parsed = msg_ops.parse_messages(stream).where(F.col("reason").isNull())
    events = parsed.select("topic_offset", *msg_ops.decoded_fields(F.col("_v")))
    week = F.unix_date(week_start("time")).alias("week")
    shares = replaced_shares(events.select("id", "topic_offset", week, "mag_type", "magnitude", "depth"))
    writer = shares.writeStream.format("parquet").option("path", f"{out}/shares").option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def current_timeline(spark: SparkSession, out: str) -> DataFrame:
    """The weekly timeline as of the last micro-batch."""
    shares = spark.read.schema(f"sign int, {SHARE}").parquet(f"{out}/shares")
    left = shares.groupBy("week", "mag_type", "magnitude").agg(
        F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("depth")).alias("depth"), F.sum(F.when(F.col("depth").isNotNull(), F.col("sign"))).alias("c")
    )
    n_with = F.when(F.col("magnitude").isNotNull(), F.col("n"))
    fine = left.where("n > 0").groupBy(F.date_from_unix_date("week").alias("week"), "mag_type").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("magnitude")).alias("s_mag"),
        F.sum(n_with).alias("c_mag"),
        F.max("magnitude").alias("max_mag"),
        F.min("magnitude").alias("min_mag"),
        F.sum("depth").alias("s_depth"),
        F.sum("c").alias("c_depth"),
        F.sum(F.when(F.col("magnitude") >= 4.0, F.col("n")).otherwise(0)).alias("n_ge_4_0"),
    )
    return weekly_timeline_from(fine)


def live_weekly_timeline(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Read the topic until nothing more is available and return the weekly timeline of the events as they stand.

    Shares and progress are kept at ``location``, where a later call resumes; by default each call starts anew.
    """
    out = location or new_output_dir(spark, "live_timeline")
    run_timeline(message_stream(spark, data_dir, max_files_per_trigger=FILES_PER_BATCH), out).awaitTermination()
    return current_timeline(spark, out)
