"""Keyed replacement: the last arrival for a key replaces the whole row.

Arrival order (for example topic offset) decides, never a field such as ``updated``. The newest
version per key is picked with ``row_number() = 1``, which Spark plans with a partial per-key
limit before the shuffle, so repeated versions of a key are thinned map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_desc: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first row when ordered by ``order_desc`` (all descending)."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [(F.col(c) if isinstance(c, str) else c).desc() for c in order_desc]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(current: DataFrame, changes: DataFrame, key: str, arrival: str, columns: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``current``: a key with changes takes its latest change (by
    ``arrival``) as a whole row, nulls included; other keys keep their current row.

    The stored rows are only tested against the changed keys, never sorted with the changes.
    ``changes`` is read twice; store it first where computing it is dear.
    """
    cols = list(columns)
    latest = latest_per_key(changes.where(F.col(key).isNotNull()), key, [arrival]).select(*cols)
    return current.select(*cols).join(latest.select(key), key, "left_anti").select(*cols).unionByName(latest)
