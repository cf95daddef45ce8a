"""Metric Columns usable under any grouping, plus distinct-count and percentile operators.

Every metric here is a built-in aggregate with a partial (map-side) phase, so a grouped
aggregation shuffles one small buffer per group and task, never the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_where(pred: Column) -> Column:
    """Rows where ``pred`` is true (null counts as false)."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def extended_stats(c: str | Column, prefix: str = "", sigma: float = 2.0) -> list[Column]:
    """Count, min, max, avg, sum, sum of squares, population and sample variance and deviation,
    and avg +/- ``sigma`` deviations in both forms, over the non-null values of ``c``.

    Sample figures are null for a single value. Names are ``prefix`` + the statistic.
    """
    x = _col(c).cast("double")
    avg, sd_pop, sd_samp = F.avg(x), F.stddev_pop(x), F.stddev_samp(x)
    p = prefix
    return [
        F.count(x).alias(f"{p}count"),
        F.min(x).alias(f"{p}min"),
        F.max(x).alias(f"{p}max"),
        avg.alias(f"{p}avg"),
        F.sum(x).alias(f"{p}sum"),
        F.sum(x * x).alias(f"{p}sum_of_squares"),
        F.var_pop(x).alias(f"{p}variance"),
        F.var_samp(x).alias(f"{p}variance_sample"),
        sd_pop.alias(f"{p}std_deviation"),
        sd_samp.alias(f"{p}std_deviation_sample"),
        (avg + F.lit(sigma) * sd_pop).alias(f"{p}upper"),
        (avg - F.lit(sigma) * sd_pop).alias(f"{p}lower"),
        (avg + F.lit(sigma) * sd_samp).alias(f"{p}upper_sample"),
        (avg - F.lit(sigma) * sd_samp).alias(f"{p}lower_sample"),
    ]


def percentiles(
    c: str | Column, percents: Sequence[float], names: Sequence[str] | None = None, frequency: str | int = 1
) -> list[Column]:
    """Exact percentiles, interpolated linearly at rank p/100*(n-1) of the sorted non-null values.

    ``frequency`` names a column that says how often each value counts.

    Spark's exact ``percentile`` keeps one counter per distinct value of the group in its
    partial buffer, so its memory follows the number of distinct values, not of rows.
    """
    names = names or [f"p{_pct_name(p)}" for p in percents]
    arr = F.percentile(_col(c).cast("double"), [p / 100.0 for p in percents], _col(frequency))
    return [arr[i].alias(n) for i, n in enumerate(names)]


def approx_percentiles(
    c: str | Column, percents: Sequence[float], accuracy: int = 1000, names: Sequence[str] | None = None
) -> list[Column]:
    """Percentiles from a mergeable quantile sketch; each is an actual value of the column.

    The rank error is at most n / ``accuracy``.
    """
    names = names or [f"p{_pct_name(p)}" for p in percents]
    arr = F.percentile_approx(_col(c).cast("double"), [p / 100.0 for p in percents], accuracy)
    return [arr[i].alias(n) for i, n in enumerate(names)]


def approx_median(c: str | Column, accuracy: int = 10000) -> Column:
    """A median that is a real value of the column (not interpolated), rank error n / accuracy."""
    return F.percentile_approx(_col(c).cast("double"), 0.5, accuracy)


def _pct_name(p: float) -> str:
    return str(int(p)) if float(p).is_integer() else str(p).replace(".", "_")


def approx_distinct_by_group(
    df: DataFrame,
    group: str,
    value: str,
    rsd: float = 0.01,
    exact_below: int = 100,
    count_name: str = "exact_events",
    distinct_name: str = "approx_distinct",
) -> DataFrame:
    """Rows per group and an estimate of the distinct non-null ``value`` strings per group.

    Large groups use the HyperLogLog++ sketch (relative error ``rsd``). Sketches are not exact
    for small sets, so groups whose estimate is near or below ``exact_below`` are recounted
    exactly: only their rows take part in a second, distinct-pair aggregation. Null group keys
    form a group of their own.
    """
    est = df.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.approx_count_distinct(F.col(value), rsd).alias("_estimate"),
    )
    # Recount with margin: an estimate can undershoot by a few percent.
    small = est.where(F.col("_estimate") < int(exact_below * 2) + 10).select(F.col(group).alias("_g"))
    rows = df.where(F.col(value).isNotNull()).select(group, value)
    exact = (
        rows.join(small, rows[group].eqNullSafe(small["_g"]), "left_semi")
        .groupBy(group)
        .agg(F.count_distinct(F.col(value)).alias("_exact"))
        .withColumnRenamed(group, "_g2")
    )
    out = est.join(exact, est[group].eqNullSafe(exact["_g2"]), "left")
    return out.select(
        F.col(group),
        F.col(count_name),
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias(distinct_name),
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null; null below 2 pairs or for a
    constant variable (no division error under ANSI mode)."""
    xs, ys = _col(x).cast("double"), _col(y).cast("double")
    both = xs.isNotNull() & ys.isNotNull()
    xb, yb = F.when(both, xs), F.when(both, ys)
    denom = F.stddev_samp(xb) * F.stddev_samp(yb)
    return F.when(F.count_if(both) >= 2, F.try_divide(F.covar_samp(xb, yb), F.when(denom != 0, denom)))
