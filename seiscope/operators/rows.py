"""Computing expensive columns once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add columns that are computed exactly once per row.

    When a filter is pushed beneath a projection, Spark substitutes the projected expressions
    into it, so a filter on a column derived from an expensive expression (a JSON parse, a
    regular-expression split) would evaluate that expression again for the filter. Producing the
    columns through a one-row generator keeps any later filter above the computation.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))
