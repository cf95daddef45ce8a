"""Streaming sources: the event topic (Kafka) or landed files with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.schema import FEED_PAGE_SCHEMA, MESSAGE_SCHEMA
from seiscope.session import use_utc


def _as_glob(folder: str, name: str) -> str:
    """``name`` in ``folder`` as a pattern, which a stream reads whether it is a file or a folder of part files."""
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def message_stream(
    spark: SparkSession,
    folder: str | None = None,
    file_glob: str = "quake_messages.parquet",
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """The event topic as a stream of (topic_partition, topic_offset, msg_key, msg_value, msg_time).

    With ``kafka`` options (bootstrap servers and topic) the Kafka source is read from the
    earliest offset; otherwise Parquet files matching ``file_glob`` in ``folder`` (and, with
    ``recursive``, in its sub-folders) are read in arrival order, each file once.
    """
    use_utc(spark)
    if kafka:
        raw = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .options(**kafka)
            .load()
        )
        return raw.select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("msg_time"),
        )
    if folder is None:
        raise ValueError("a folder or kafka options are needed")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        return reader.option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true").parquet(folder)
    return reader.parquet(_as_glob(folder, file_glob))


def feed_page_stream(
    spark: SparkSession, folder: str, file_glob: str = "feed_pages.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed feed responses as a stream, each file read once, in arrival order."""
    use_utc(spark)
    reader = spark.readStream.schema(FEED_PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(folder, file_glob))
