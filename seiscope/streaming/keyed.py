"""A keyed table fed by micro-batches, on plain Parquet.

Plain Parquet has no MERGE. Each micro-batch writes its rows into a new folder below its batch
id (one per attempt), and nothing written is ever deleted. A batch retried after a failure, or
replayed, writes the same rows again; reading resolves the newest row per key across all
folders by the arrival columns, and identical copies resolve to the same row, so a replay
changes nothing. Spark commits each folder atomically, so a failed attempt leaves no rows.
``compact`` writes the resolved table as a snapshot.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seiscope.operators.upsert import latest_per_key

BATCH_COLUMN = "batch"


class KeyedChangeLog:
    """Rows appended per micro-batch; the table view keeps the newest row per key."""

    def __init__(self, path: str, key: str, arrival: Sequence[str]):
        self.path = path.rstrip("/")
        self.key = key
        self.arrival = list(arrival)

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    def batch_path(self, batch_id: int) -> str:
        return f"{self.changes_path}/{BATCH_COLUMN}={int(batch_id)}/attempt={uuid.uuid4().hex}"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows into a new attempt folder of its batch."""
        rows.write.mode("errorifexists").parquet(self.batch_path(batch_id))

    def read_changes(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        with_batch = T.StructType(
            list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType()), T.StructField("attempt", T.StringType())]
        )
        try:
            return spark.read.schema(with_batch).parquet(self.changes_path).drop("attempt")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return spark.createDataFrame([], with_batch).drop("attempt")

    def table(
        self, spark: SparkSession, schema: T.StructType, columns: Sequence[str] | None = None, rows_per_task: int | None = None
    ) -> DataFrame:
        """The newest row per key over every batch written so far (batch id breaks ties).

        With ``rows_per_task`` the keys are dealt to as many tasks as the rows need, where the session's number is lower.
        """
        changes = self.read_changes(spark, schema)
        if rows_per_task:
            tasks = math.ceil(changes.count() / rows_per_task)
            if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
                changes = changes.repartition(tasks, self.key)
        latest = latest_per_key(changes, self.key, [*self.arrival, BATCH_COLUMN])
        return latest.select(*(columns or [f.name for f in schema.fields]))

    def compact(self, spark: SparkSession, schema: T.StructType, snapshot_path: str) -> str:
        """Write the resolved table as a new Parquet snapshot."""
        self.table(spark, schema).write.mode("errorifexists").parquet(snapshot_path)
        return snapshot_path


def newest_in_batch(rows: DataFrame, key: str, arrival: Sequence[str]) -> DataFrame:
    """Thin a micro-batch to one row per key before it is written."""
    return latest_per_key(rows, key, list(arrival))
