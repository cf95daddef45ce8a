"""Moving means and running totals over bucket rows.

These run on already-aggregated buckets (one row per day, week or slice), so the ordered,
unpartitioned window sees a few thousand rows at most, however large the event table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moving_avg(value: str, order: str, rows: int = 3, include_current: bool = True) -> Column:
    """Mean of ``value`` over this row and the ``rows - 1`` before it, or over the ``rows``
    rows before it when ``include_current`` is false. Neighbouring rows, not calendar units;
    nulls are skipped and an empty frame gives null."""
    w = Window.orderBy(order)
    frame = w.rowsBetween(-(rows - 1), 0) if include_current else w.rowsBetween(-rows, -1)
    return F.avg(F.col(value)).over(frame)


def cumulative_sum(value: str, order: str) -> Column:
    """Running total of ``value`` in ``order``."""
    return F.sum(F.col(value)).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
