"""Writing results: JSON records, CSV with a header, full-table exports and keyed messages.

Writes raise on error; nothing is swallowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seiscope.functions.time import epoch_ms_to_iso
from seiscope.schema import EVENT_COLUMNS
from seiscope.session import new_output_dir

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """JSON records with ISO 8601 UTC times; null fields are written out."""
    (
        df.write.mode(mode)
        .option("timestampFormat", ISO_TIMESTAMP)
        .option("ignoreNullFields", "false")
        .json(path)
    )
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """CSV with a header line. Nested columns are written as JSON text."""
    flat = df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    flat.write.mode(mode).option("header", True).option("timestampFormat", ISO_TIMESTAMP).csv(path)
    return path


def export_table(df: DataFrame, path: str) -> str:
    """Dump every row of a table as JSON records into a new folder."""
    return write_json(df, path)


def to_messages(df: DataFrame, key: str = "id", keep: Sequence[str] = ()) -> DataFrame:
    """Keyed JSON messages of flat events: ``msg_key`` is the id (null when it is ""), and
    ``msg_value`` holds the twenty event fields with nulls written out and times as UTC ISO
    8601 text ending in Z. Columns named in ``keep`` stay beside the message."""
    fields = []
    for c in EVENT_COLUMNS:
        if c in ("time", "updated"):
            fields.append(epoch_ms_to_iso(F.col(c)).alias(c))
        else:
            fields.append(F.col(c))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(*keep, F.nullif(F.col(key), F.lit("")).alias("msg_key"), value.alias("msg_value"))


def write_messages(messages: DataFrame, target: str, fmt: str = "json", topic: str | None = None) -> str:
    """Publish messages to a Kafka topic (``fmt="kafka"``, ``target`` = bootstrap servers) or to
    files at ``target`` (one JSON record per message)."""
    if fmt == "kafka":
        if not topic:
            raise ValueError("a topic is needed for kafka")
        (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target)
            .option("topic", topic)
            .save()
        )
        return topic
    messages.write.mode("errorifexists").option("ignoreNullFields", "false").json(target)
    return target


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    Later steps then read what was written: rows keep their values even where computing them again
    would give others, and a lost executor costs one step and not all before it.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
