"""Time series of the stored events: weekly and monthly timelines with top magnitude types,
backfill slices, time-range extraction and the history-then-live feed."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.operators.buckets import calendar_key, nested_terms
from seiscope.operators.metrics import count_where
from seiscope.operators.series import cumulative_sum, moving_avg
from seiscope.plans.common import load_index
from seiscope.plans.profiles import global_extended_stats_of

EMPTY_TYPES = "array<struct<mag_type:string,n_events:bigint>>"


def _fine_counts(events: DataFrame, unit: str, key: str) -> DataFrame:
    """Partial figures per (calendar bucket, magnitude type): the only pass over the events.

    Bucket metrics and the leading types are both rolled up from this small table, and Spark
    reuses its shuffle for both, so the event table is scanned once.
    """
    keyed = events.select(calendar_key("time", unit).alias(key), "mag_type", "magnitude", "depth").where(
        F.col(key).isNotNull()
    )
    return keyed.groupBy(key, "mag_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("magnitude").alias("s_mag"),
        F.count("magnitude").alias("c_mag"),
        F.max("magnitude").alias("max_mag"),
        F.min("magnitude").alias("min_mag"),
        F.sum("depth").alias("s_depth"),
        F.count("depth").alias("c_depth"),
        count_where(F.col("magnitude") >= 4.0).alias("n_ge_4_0"),
        count_where(F.col("magnitude") >= 4.5).alias("n_ge_4_5"),
    )


def _top_types(fine: DataFrame, key: str, size: int) -> DataFrame:
    counts = fine.where(F.col("mag_type").isNotNull()).select(key, "mag_type", F.col("n").alias("n_events"))
    return nested_terms(counts, key, "mag_type", size, presummed="n_events").withColumnRenamed(
        "items", "top_mag_types"
    )


def _filled(buckets: DataFrame, key: str, unit: str) -> DataFrame:
    step = {"week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}[unit]
    extent = buckets.agg(F.min(key).alias("_lo"), F.max(key).alias("_hi")).where(F.col("_lo").isNotNull())
    spine = extent.select(F.explode(F.expr(f"sequence(_lo, _hi, {step})")).alias(key))
    return spine.join(buckets, key, "left")


def _with_types(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    out = df.join(top, key, "left")
    return out.withColumn("top_mag_types", F.coalesce(F.col("top_mag_types"), F.expr(f"CAST(array() AS {EMPTY_TYPES})")))


def weekly_timeline_of(events: DataFrame) -> DataFrame:
    """One row per Monday week from the first to the last event's week, empty weeks included:
    counts, magnitude stats, significant events (>= 4.0), the five leading magnitude types, the
    mean of the previous three weekly means, and the running count."""
    return weekly_timeline_from(_fine_counts(events, "week", "week"))


def weekly_timeline_from(fine: DataFrame) -> DataFrame:
    """The weekly timeline from partial figures per week and magnitude type."""
    weeks = fine.groupBy("week").agg(
        F.sum("n").alias("n_events"),
        (F.sum("s_mag") / F.sum("c_mag")).alias("mag_avg"),
        F.max("max_mag").alias("mag_max"),
        F.min("min_mag").alias("mag_min"),
        (F.sum("s_depth") / F.sum("c_depth")).alias("depth_avg"),
        F.sum("n_ge_4_0").alias("n_significant"),
    )
    weeks = _filled(weeks, "week", "week").select(
        "week",
        F.date_format("week", "yyyy-MM-dd").alias("week_key"),
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
        "mag_avg",
        "mag_max",
        "mag_min",
        "depth_avg",
        F.coalesce(F.col("n_significant"), F.lit(0)).cast("bigint").alias("n_significant"),
    )
    weeks = _with_types(weeks, _top_types(fine, "week", 5), "week")
    # The windows below run over one row per week.
    weeks = weeks.withColumn("moving_mag_avg", moving_avg("mag_avg", "week", rows=3, include_current=False))
    weeks = weeks.withColumn("cumulative_events", cumulative_sum("n_events", "week").cast("bigint"))
    return weeks.select(
        "week", "week_key", "n_events", "mag_avg", "mag_max", "mag_min", "depth_avg", "n_significant",
        "top_mag_types", "moving_mag_avg", "cumulative_events",
    ).orderBy("week")


def monthly_breakdown_of(events: DataFrame) -> DataFrame:
    """One row per calendar month from the first to the last event's month, empty months
    included: counts, events >= 4.5, mean magnitude and the ten leading magnitude types."""
    fine = _fine_counts(events, "month", "month")
    months = fine.groupBy("month").agg(
        F.sum("n").alias("n_events"),
        F.sum("n_ge_4_5").alias("n_significant"),
        (F.sum("s_mag") / F.sum("c_mag")).alias("mag_avg"),
    )
    months = _filled(months, "month", "month").select(
        "month",
        F.date_format("month", "yyyy-MM").alias("month_key"),
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce(F.col("n_significant"), F.lit(0)).cast("bigint").alias("n_significant"),
        "mag_avg",
    )
    return _with_types(months, _top_types(fine, "month", 10), "month").select(
        "month", "month_key", "n_events", "n_significant", "mag_avg", "top_mag_types"
    ).orderBy("month")


_WEEK_SQL = "CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE)"
_MONTH_SQL = "CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE)"

WEEKLY_TIMELINE_SQL = f"""
WITH e AS (SELECT {_WEEK_SQL} AS week, mag_type, magnitude, depth FROM quake_index),
w AS (SELECT week, count(*) AS n_events, avg(magnitude) AS mag_avg, max(magnitude) AS mag_max,
             min(magnitude) AS mag_min, avg(depth) AS depth_avg,
             count(*) FILTER (WHERE magnitude >= 4.0) AS n_significant
      FROM e GROUP BY week),
spine AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM w),
t AS (SELECT week, mag_type, count(*) AS n,
             row_number() OVER (PARTITION BY week ORDER BY count(*) DESC, mag_type) AS rk
      FROM e WHERE mag_type IS NOT NULL GROUP BY week, mag_type),
tt AS (SELECT week, list({{'mag_type': mag_type, 'n_events': n}} ORDER BY rk) AS top_mag_types
       FROM t WHERE rk <= 5 GROUP BY week),
f AS (SELECT s.week, strftime(s.week, '%Y-%m-%d') AS week_key, coalesce(w.n_events, 0) AS n_events,
             w.mag_avg, w.mag_max, w.mag_min, w.depth_avg, coalesce(w.n_significant, 0) AS n_significant,
             coalesce(tt.top_mag_types, []) AS top_mag_types
      FROM spine s LEFT JOIN w USING (week) LEFT JOIN tt USING (week))
SELECT *, avg(mag_avg) OVER (ORDER BY week ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS moving_mag_avg,
       sum(n_events) OVER (ORDER BY week) AS cumulative_events
FROM f ORDER BY week
"""

MONTHLY_BREAKDOWN_SQL = f"""
WITH e AS (SELECT {_MONTH_SQL} AS month, mag_type, magnitude FROM quake_index),
m AS (SELECT month, count(*) AS n_events, count(*) FILTER (WHERE magnitude >= 4.5) AS n_significant,
             avg(magnitude) AS mag_avg FROM e GROUP BY month),
spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
t AS (SELECT month, mag_type, count(*) AS n,
             row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, mag_type) AS rk
      FROM e WHERE mag_type IS NOT NULL GROUP BY month, mag_type),
tt AS (SELECT month, list({{'mag_type': mag_type, 'n_events': n}} ORDER BY rk) AS top_mag_types
       FROM t WHERE rk <= 10 GROUP BY month)
SELECT s.month, strftime(s.month, '%Y-%m') AS month_key, coalesce(m.n_events, 0) AS n_events,
       coalesce(m.n_significant, 0) AS n_significant, m.mag_avg, coalesce(tt.top_mag_types, []) AS top_mag_types
FROM spine s LEFT JOIN m USING (month) LEFT JOIN tt USING (month) ORDER BY s.month
"""


@dataclass
class Timeline:
    weekly: DataFrame
    global_stats: DataFrame
    monthly: DataFrame


def timeline_of(events: DataFrame) -> Timeline:
    """The weekly timeline with its two side outputs: global extended stats and the months."""
    return Timeline(weekly_timeline_of(events), global_extended_stats_of(events), monthly_breakdown_of(events))


def weekly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_timeline_of(load_index(spark, data_dir))


def monthly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_breakdown_of(load_index(spark, data_dir))


def weekly_top_types_of(events: DataFrame, size: int = 5) -> DataFrame:
    """The ``size`` leading magnitude types of each week as flat rows with their rank."""
    keyed = events.withColumn("week", calendar_key("time", "week"))
    return nested_terms(keyed, "week", "mag_type", size, flat=True).select(
        "week", "mag_type", F.col("n_events").cast("bigint").alias("n_events"), "rank"
    )


def weekly_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_top_types_of(load_index(spark, data_dir))


WEEKLY_TOP_TYPES_SQL = """
SELECT week, mag_type, n_events, CAST(rank AS INTEGER) AS rank FROM (
  SELECT week, mag_type, n_events, row_number() OVER (PARTITION BY week ORDER BY n_events DESC, mag_type ASC) AS rank
  FROM (SELECT CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week, mag_type, count(*) AS n_events
        FROM quake_index WHERE mag_type IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""


# --- backfill and time ranges ----------------------------------------------------------------

BACKFILL_AS_OF = dt.datetime(2026, 1, 27, tzinfo=dt.timezone.utc)
LIVE_END = dt.datetime(2026, 2, 17, tzinfo=dt.timezone.utc)


def _ts(value: dt.datetime):
    """A UTC instant as a timestamp literal (independent of the Python process's zone)."""
    return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")


def backfill_slices_of(
    events: DataFrame, as_of: dt.datetime = BACKFILL_AS_OF, slices: int = 12, days: int = 30, min_value: float = 2.0
) -> DataFrame:
    """History in ``slices`` slices of ``days`` days ending at ``as_of`` (UTC midnight), with
    the events at or above ``min_value`` per slice and the running total; empty slices kept."""
    spark = events.sparkSession
    start = as_of - dt.timedelta(days=days * slices)
    sel = events.where(
        (F.col("time") >= _ts(start)) & (F.col("time") < _ts(as_of)) & (F.col("magnitude") >= min_value)
    )
    secs = F.unix_micros(F.col("time")) - F.lit(int(start.timestamp() * 1_000_000))
    slice_no = (F.floor(secs / F.lit(days * 86_400 * 1_000_000)) + 1).cast("int")
    counts = sel.groupBy(slice_no.alias("slice_no")).agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(1, slices + 1).select(F.col("id").cast("int").alias("slice_no"))
    spine = spine.select(
        "slice_no",
        (_ts(start) + F.make_dt_interval(days=(F.col("slice_no") - 1) * days)).alias("slice_start"),
        (_ts(start) + F.make_dt_interval(days=F.col("slice_no") * days)).alias("slice_end"),
    )
    out = spine.join(counts, "slice_no", "left").withColumn("n_events", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    out = out.withColumn("running_total", cumulative_sum("n_events", "slice_no").cast("bigint"))
    return out.select("slice_no", "slice_start", "slice_end", "n_events", "running_total").orderBy("slice_no")


def backfill_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_slices_of(load_index(spark, data_dir))


BACKFILL_SLICES_SQL = """
WITH s AS (SELECT k AS slice_no,
                  TIMESTAMPTZ '2026-01-27 00:00:00+00' - INTERVAL (30 * (13 - k)) DAY AS slice_start,
                  TIMESTAMPTZ '2026-01-27 00:00:00+00' - INTERVAL (30 * (12 - k)) DAY AS slice_end
           FROM range(1, 13) t(k))
SELECT CAST(slice_no AS INTEGER) AS slice_no, slice_start, slice_end, n_events,
       sum(n_events) OVER (ORDER BY slice_no) AS running_total
FROM (SELECT s.*, (SELECT count(*) FROM quake_index q WHERE q.time >= s.slice_start AND q.time < s.slice_end
                   AND q.magnitude >= 2.0) AS n_events FROM s)
ORDER BY slice_no
"""


def extract_range_of(
    events: DataFrame, start: dt.datetime = BACKFILL_AS_OF, end: dt.datetime = LIVE_END, min_value: float = 1.0
) -> DataFrame:
    """Events with ``start <= time < end`` and magnitude >= ``min_value``, ordered by time then
    id, as the feed returns them. The bounds reach the Parquet scan as pushed filters."""
    sel = events.where(
        (F.col("time") >= _ts(start)) & (F.col("time") < _ts(end)) & (F.col("magnitude") >= min_value)
    )
    return sel.select("id", "time", "magnitude", "place", "depth", "mag_type").orderBy("time", "id")


def extract_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_range_of(load_index(spark, data_dir))


EXTRACT_RANGE_SQL = """
SELECT id, time, magnitude, place, depth, mag_type FROM quake_index
WHERE time >= TIMESTAMPTZ '2026-01-27 00:00:00+00' AND time < TIMESTAMPTZ '2026-02-17 00:00:00+00'
  AND magnitude >= 1.0
ORDER BY time, id
"""


def history_and_live(
    events: DataFrame,
    as_of: dt.datetime = BACKFILL_AS_OF,
    history_days: int = 360,
    history_min: float = 2.0,
    live_min: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """The two parts of one feed: history ``[as_of - history_days, as_of)`` at ``history_min``
    and up, and live from ``as_of`` on at ``live_min`` and up. Live starts exactly where
    history ends, so no window is lost between them."""
    start = as_of - dt.timedelta(days=history_days)
    cols = ["id", "time", "magnitude", "place"]
    hist = events.where(
        (F.col("time") >= _ts(start)) & (F.col("time") < _ts(as_of)) & (F.col("magnitude") >= history_min)
    ).select(*cols, F.lit("history").alias("phase"))
    live = events.where((F.col("time") >= _ts(as_of)) & (F.col("magnitude") >= live_min)).select(
        *cols, F.lit("live").alias("phase")
    )
    return hist, live


BACKFILL_THEN_LIVE_SQL = """
SELECT id, time, magnitude, place, 'history' AS phase FROM quake_index
WHERE time >= TIMESTAMPTZ '2026-01-27 00:00:00+00' - INTERVAL 360 DAY
  AND time < TIMESTAMPTZ '2026-01-27 00:00:00+00' AND magnitude >= 2.0
UNION ALL
SELECT id, time, magnitude, place, 'live' AS phase FROM quake_index
WHERE time >= TIMESTAMPTZ '2026-01-27 00:00:00+00' AND magnitude >= 1.0
"""
