"""Running totals over rows, however many one group holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seiscope.sources.sinks import stored


def running_totals(df: DataFrame, order: Sequence[str], totals: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """Add, for each row, the sum of every column of ``totals`` up to and including it.

    Rows are taken in the order of ``order`` (ascending, nulls first) within each combination of
    ``by``; equal rows follow each other in any order. A plain window would sort a whole group in one
    task. Here the rows are dealt by ranges of (``by``, ``order``) and stored; the ranges' own
    sums, a few rows for each, then give what comes before each range. They are added up in the order of the
    rows, so that totals of doubles which aren't negative never fall from one range to the next. ``df`` is read
    twice, once for the bounds of the ranges, so store it first if it is costly.
    """
    rows = df.select("*", *[c.alias(n) for n, c in totals.items()])
    rows = stored(rows.repartitionByRange(*by, *order).withColumn("range_", F.spark_partition_id()), "ordered")
    keys = {f"by{i}_": c for i, c in enumerate(by)}
    in_order = Window.partitionBy("range_", *by).orderBy(*order)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = rows.select("range_", *by, *[F.sum(n).over(whole).alias(n) for n in totals])
    sums = sums.groupBy("range_", *by).agg(*[F.max(n).alias(n) for n in totals])
    earlier = Window.partitionBy(*by).orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        F.col("range_").alias("before_range_"),
        *[F.col(c).alias(k) for k, c in keys.items()],
        *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before_") for n in totals],
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumns({n: F.sum(n).over(so_far) for n in totals})
    same = F.col("range_") == F.col("before_range_")
    for k, c in keys.items():
        same &= F.col(c).eqNullSafe(F.col(k))
    joined = within.join(before, same)
    return joined.withColumns({n: F.col(n) + F.col(f"{n}_before_") for n in totals}).select(*df.columns, *totals)
