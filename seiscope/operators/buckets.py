"""Bucket operators: top terms with the rest counted, named ranges, histograms with filled gaps,
calendar histograms, top-n per parent bucket, map cells and two-way heatmaps.

Each groups with a partial aggregation first; gap filling and empty ranges come from a spine that
Spark derives from the one-row extent of the data (or from the caller's fixed range list) and
left-joins onto the small per-bucket result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate (exactly one row) to every row of ``df``.

    The right side is a single-row aggregate, so this is a broadcast of one row, not a
    product of two inputs.
    """
    return df.crossJoin(F.broadcast(one_row))


def top_terms(
    df: DataFrame,
    field: str,
    size: int,
    metrics: Sequence[Column] = (),
    count_name: str = "n_events",
    keep_null: bool = False,
) -> DataFrame:
    """The ``size`` most frequent values of ``field`` by count desc then value asc (code point
    order), with ``rank`` and ``n_other`` = rows with a non-null key outside the kept values.

    The cut is a distributed top-k (each partition sends at most ``size`` rows).
    """
    base = df if keep_null else df.where(F.col(field).isNotNull())
    counts = base.groupBy(field).agg(F.count(F.lit(1)).alias(count_name), *metrics)
    order = [F.col(count_name).desc(), F.col(field).asc()]
    top = counts.orderBy(*order).limit(size)
    # The total comes from the grouped counts, whose shuffle Spark reuses: one scan of the input.
    total = counts.agg(F.sum(count_name).alias("_total"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    out = with_scalars(ranked, total)
    out = out.withColumn(
        "n_other", (F.col("_total") - F.sum(count_name).over(Window.partitionBy(F.lit(1)))).cast("bigint")
    )
    return out.drop("_total")


def range_buckets(
    df: DataFrame,
    field: str,
    ranges: Sequence[tuple[str, float | None, float | None]],
    metrics: Sequence[Column],
    key_name: str = "range_key",
) -> DataFrame:
    """Named ``[from, to)`` ranges (either end may be open) in declared order.

    A value lands in every range that holds it; values in none are dropped. All ranges are
    returned, empty ones with null metrics, plus ``range_from``, ``range_to`` and ``range_order``.
    """
    spark = df.sparkSession
    spine = spark.createDataFrame(
        [(k, None if a is None else float(a), None if b is None else float(b), i) for i, (k, a, b) in enumerate(ranges)],
        T.StructType(
            [
                T.StructField(key_name, T.StringType()),
                T.StructField("range_from", T.DoubleType()),
                T.StructField("range_to", T.DoubleType()),
                T.StructField("range_order", T.IntegerType()),
            ]
        ),
    )
    v = F.col(field)
    keys = []
    for k, a, b in ranges:
        cond = v.isNotNull()
        if a is not None:
            cond = cond & (v >= F.lit(float(a)))
        if b is not None:
            cond = cond & (v < F.lit(float(b)))
        keys.append(F.when(cond, F.lit(k)))
    hit = df.withColumn("_keys", F.filter(F.array(*keys), lambda x: x.isNotNull()))
    hit = hit.where(F.size("_keys") > 0).withColumn(key_name, F.explode("_keys"))
    agg = hit.groupBy(key_name).agg(*metrics)
    return spine.join(agg, key_name, "left").orderBy("range_order")


def histogram(
    df: DataFrame, field: str, interval: float, count_name: str = "n_events", key_name: str = "bucket"
) -> DataFrame:
    """Counts per ``floor(v / interval) * interval``, ascending, with every bucket between the
    first and last present (empty ones at 0). No rows when the field is all null."""
    idx = F.floor(F.col(field) / F.lit(interval)).cast("bigint")
    counts = df.where(F.col(field).isNotNull()).groupBy(idx.alias("_i")).agg(F.count(F.lit(1)).alias(count_name))
    extent = counts.agg(F.min("_i").alias("_lo"), F.max("_i").alias("_hi")).where(F.col("_lo").isNotNull())
    spine = extent.select(F.explode(F.sequence("_lo", "_hi")).alias("_i"))
    out = spine.join(counts, "_i", "left").select(
        (F.col("_i") * F.lit(interval)).cast("double").alias(key_name),
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
    )
    return out.orderBy(key_name)


_STEP = {"week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH", "day": "INTERVAL 1 DAY"}


def calendar_key(ts: str | Column, unit: str) -> Column:
    """UTC day, Monday week or calendar month of a timestamp, as a date."""
    if unit not in _STEP:
        raise ValueError(f"unit must be one of {sorted(_STEP)}")
    return F.date_trunc(unit, _col(ts)).cast("date")


def date_histogram(
    df: DataFrame,
    ts: str,
    unit: str,
    metrics: Sequence[Column],
    key_name: str,
    fill_gaps: bool = True,
) -> DataFrame:
    """Metrics per UTC calendar bucket (``day``, ``week`` starting Monday, or ``month``).

    With ``fill_gaps`` every bucket from the first to the last is returned; empty ones carry
    null metrics (the caller coalesces counts to 0).
    """
    keyed = df.where(F.col(ts).isNotNull()).withColumn(key_name, calendar_key(ts, unit))
    agg = keyed.groupBy(key_name).agg(*metrics)
    if not fill_gaps:
        return agg.orderBy(key_name)
    extent = agg.agg(F.min(key_name).alias("_lo"), F.max(key_name).alias("_hi")).where(F.col("_lo").isNotNull())
    spine = extent.select(F.explode(F.expr(f"sequence(_lo, _hi, {_STEP[unit]})")).alias(key_name))
    return spine.join(agg, key_name, "left").orderBy(key_name)


def nested_terms(
    df: DataFrame,
    parent: str,
    field: str,
    size: int,
    count_name: str = "n_events",
    flat: bool = False,
    presummed: str | None = None,
) -> DataFrame:
    """The ``size`` most frequent non-null ``field`` values inside each ``parent`` bucket, by count
    desc then value asc. With ``presummed`` the rows are already counts per (parent, field) held
    in that column.

    ``flat`` returns one row per kept (parent, value) with ``rank``; otherwise one row per parent
    with an ordered ``array<struct<field, count>>``. Spark applies the per-parent limit before
    the shuffle (window group limit), so only the leading candidates of each task move.
    """
    base = df.where(F.col(field).isNotNull())
    if presummed:
        counts = base.groupBy(parent, field).agg(F.sum(presummed).cast("bigint").alias(count_name))
    else:
        counts = base.groupBy(parent, field).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(parent).orderBy(F.col(count_name).desc(), F.col(field).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= size)
    if flat:
        return ranked
    items = F.sort_array(F.collect_list(F.struct("rank", field, count_name)))
    return ranked.groupBy(parent).agg(
        F.transform(items, lambda s: F.struct(s[field].alias(field), s[count_name].alias(count_name))).alias("items")
    )


def geo_grid(df: DataFrame, location: str, cell_deg: float, metrics: Sequence[Column]) -> DataFrame:
    """Metrics per map cell ``(floor(lat / cell), floor(lon / cell))``; negative values round down."""
    loc = F.col(location)
    keyed = df.where(loc.isNotNull() & loc["lat"].isNotNull() & loc["lon"].isNotNull())
    return keyed.groupBy(
        F.floor(loc["lat"] / F.lit(cell_deg)).cast("int").alias("cell_lat"),
        F.floor(loc["lon"] / F.lit(cell_deg)).cast("int").alias("cell_lon"),
    ).agg(*metrics)


def heatmap(df: DataFrame, x: Column, y: Column, metrics: Sequence[Column]) -> DataFrame:
    """Metrics per (x, y) bucket pair that has rows."""
    return df.groupBy(x, y).agg(*metrics)
