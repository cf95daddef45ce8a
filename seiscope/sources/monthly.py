"""Event tables in Spark's catalogue, stored by month and changed month by month."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.operators.upsert import upsert
from seiscope.session import new_output_dir
from seiscope.sources.tables import create_table


class MonthlyTable:
    """A catalogue table with one row per id, partitioned by the UTC month of ``time``.

    Changes write the months they touch anew, into another folder, and then point the catalogue's partitions
    there; all other months keep their files. No file is changed or removed, so running readers are not disturbed.
    A merge that is lost halfway is put right by repeating it. One job writes at a time.
    """

    def __init__(self, spark: SparkSession, name: str | None = None):
        """The table ``name``, or a new one."""
        self.spark, self.name = spark, name or f"events_{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def note(self, **values: object) -> None:
        """Keep ``values`` in the table's properties, such as how far a source has been read."""
        pairs = ", ".join(f"'{k}' = '{json.dumps(v)}'" for k, v in values.items())
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({pairs})")

    def noted(self, key: str) -> object:
        if not self.exists():
            return None
        found = [r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect() if r.key == key]
        return json.loads(found[0]) if found else None

    def read(self) -> DataFrame:
        """The table with its column ``month``."""
        return self.spark.table(self.name)

    def create(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Store ``rows`` in place of any earlier table of this name."""
        folder = create_table(rows, new_output_dir(self.spark, "tables"), rows.schema)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns}, month date) USING parquet PARTITIONED BY (month) LOCATION '{folder}'"
        )
        self.spark.catalog.recoverPartitions(self.name)
        if notes:
            self.note(**notes)
        return self.read()

    def merge(self, changes: DataFrame, arrival: str, **notes: object) -> DataFrame:
        """Let the latest of ``changes`` by ``arrival`` replace the row of its id, whatever month that was in.

        ``changes`` is read more than once and should be stored.
        """
        current = self.read()
        columns = [f for f in current.schema if f.name != "month"]
        replaced = current.select("id", "month").join(changes.select("id").distinct(), "id", "left_semi").select("month")
        months = replaced.unionAll(changes.select(F.trunc("time", "month"))).distinct()
        touched = {r.month for r in months.collect()}  # a value for each calendar month
        if touched:
            merged = upsert(current.where(F.col("month").isin(touched)), changes, "id", arrival, [f.name for f in columns])
            folder = create_table(merged, new_output_dir(self.spark, "tables"), type(current.schema)(columns))
            left = {r.month for r in self.spark.read.parquet(folder).select("month").distinct().collect()}
            for month in sorted(touched):
                partition = f"PARTITION (month = DATE'{month}')"
                if month in left:
                    self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition} LOCATION '{folder}/month={month}'")
                    self.spark.sql(f"ALTER TABLE {self.name} {partition} SET LOCATION '{folder}/month={month}'")
                else:
                    self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition}")
        if notes:
            self.note(**notes)
        self.spark.catalog.refreshTable(self.name)
        return self.read()
