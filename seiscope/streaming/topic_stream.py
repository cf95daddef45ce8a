"""Consuming the event topic as a stream: keyed ingest with quarantine, and a one-off drain.

No watermark and no deduplication state are used: the only state is the keyed table, late
events are stored whatever their event time, and the newest arrival per id wins.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seiscope.operators import messages as msg_ops
from seiscope.schema import INDEX_COLUMNS, INDEX_SCHEMA
from seiscope.session import new_output_dir
from seiscope.streaming.keyed import KeyedChangeLog, newest_in_batch
from seiscope.streaming.sources import message_stream

# Rows that a task orders by key at a time, some 60 MB; more rows make more tasks.
ROWS_PER_TASK = 200_000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Files a micro-batch takes at most; the next one takes what is left.
FILES_PER_BATCH = 1000

ARRIVAL = ["topic_offset", "topic_partition"]
CHANGE_SCHEMA = T.StructType(
    list(INDEX_SCHEMA.fields)
    + [T.StructField("topic_partition", T.IntegerType()), T.StructField("topic_offset", T.LongType())]
)


def _tasks_for(rows: DataFrame) -> int:
    return math.ceil(rows.count() / ROWS_PER_TASK)


def topic_batch_writer(table: KeyedChangeLog, quarantine_path: str):
    """The foreachBatch function: decode, enrich, thin to one row per id, write the batch's
    rows and its quarantine under the batch id (a retried batch writes identical rows)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Typed fields are kept, not the texts and parsed values, which take several times the memory.
        parsed = msg_ops.parse_messages(batch)
        invalid = F.col("reason").isNotNull()
        fields = msg_ops.decoded_fields(F.when(~invalid, F.col("_v")))
        parsed = parsed.select(*msg_ops.RECORD_KEY, F.when(invalid, F.col("msg_key")).alias("msg_key"), "reason", *fields).persist()
        conf = batch.sparkSession.conf  # the stream's own
        conf.set(SHUFFLE_PARTITIONS, str(max(int(conf.get(SHUFFLE_PARTITIONS)), _tasks_for(parsed))))
        rows = msg_ops.enrich(parsed.where(~invalid).drop("msg_key", "reason")).select(*INDEX_COLUMNS, *msg_ops.RECORD_KEY)
        table.write_batch(newest_in_batch(rows, "id", ARRIVAL), batch_id)
        bad = parsed.where(invalid).select(*msg_ops.RECORD_KEY, "msg_key", "reason").dropDuplicates(
            msg_ops.RECORD_KEY
        )
        bad.write.mode("errorifexists").parquet(f"{quarantine_path}/batch={int(batch_id)}/attempt={uuid.uuid4().hex}")
        parsed.unpersist()

    return write


def run_topic_ingest(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, interval: str = "60 seconds"
):
    """Start the keyed ingest of a message stream; returns the streaming query."""
    table = KeyedChangeLog(table_path, "id", ARRIVAL)
    writer = stream.writeStream.foreachBatch(topic_batch_writer(table, f"{table_path}/quarantine")).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ingest_topic_stream(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Consume the topic from the earliest record until nothing more is available, keeping
    the newest valid record per id; return the keyed table.

    Table and progress are kept at ``location``, where a later call resumes; by default each call
    starts anew.
    """
    out = location or new_output_dir(spark, "topic_ingest")
    query = run_topic_ingest(message_stream(spark, data_dir, max_files_per_trigger=FILES_PER_BATCH), f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return KeyedChangeLog(f"{out}/table", "id", ARRIVAL).table(spark, CHANGE_SCHEMA, INDEX_COLUMNS, ROWS_PER_TASK)


def drain_count_of(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Read everything available once, then stop; count distinct records per partition.

    Each micro-batch stores its record keys under its batch id; copies of a record may land in
    different batches, so distinct offsets are counted after the stream has stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*msg_ops.RECORD_KEY).write.mode("errorifexists").parquet(
            f"{out}/records/batch={int(batch_id)}/attempt={uuid.uuid4().hex}"
        )

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    keys = spark.read.schema("topic_partition int, topic_offset bigint, batch bigint, attempt string").parquet(
        f"{out}/records"
    )
    return (
        keys.select(*msg_ops.RECORD_KEY)
        .distinct()
        .groupBy("topic_partition")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("topic_offset").alias("min_offset"),
            F.max("topic_offset").alias("max_offset"),
        )
    )


def drain_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return drain_count_of(spark, message_stream(spark, data_dir), new_output_dir(spark, "drain"))
