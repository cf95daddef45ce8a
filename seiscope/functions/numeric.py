"""Exact means and half-away-from-zero rounding.

Doubles such as 4.1 are taken at their shortest decimal spelling (Spark casts a double to decimal
through that spelling), summed as decimals and rounded as decimals, so a mean of 3.125 rounds to
3.13 instead of wobbling with binary summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,18)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_avg(c: str | Column) -> Column:
    """Mean of the non-null values, computed in decimal arithmetic (a decimal Column)."""
    return F.avg(_col(c).cast(EXACT))


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals; returns a double."""
    return F.round(_col(c).cast(EXACT), digits).cast("double")
