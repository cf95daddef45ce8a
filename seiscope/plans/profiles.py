"""Distribution profiles of the stored events: per magnitude type, per depth range and global;
top places, histograms, map cells, heatmaps, and approximate figures for very large tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscope.functions import extract_region, severity, week_start
from seiscope.operators.buckets import geo_grid as grid_cells
from seiscope.operators.buckets import heatmap, histogram, top_terms
from seiscope.operators.metrics import (
    approx_distinct_by_group,
    approx_percentiles,
    count_where,
    extended_stats,
    percentiles,
)
from seiscope.plans.common import load_index
from seiscope.sources.sinks import stored

PROFILE_TYPES = 10
TYPE_PERCENTS = [25, 50, 75, 90, 99]
GLOBAL_PERCENTS = [10, 25, 50, 75, 90, 95, 99]

# Named depth ranges in km, [from, to); the last one is open.
DEPTH_RANGES = [
    ("superficiel (0-10 km)", 0.0, 10.0),
    ("peu profond (10-70 km)", 10.0, 70.0),
    ("intermediaire (70-300 km)", 70.0, 300.0),
    ("profond (300+ km)", 300.0, None),
]


def depth_range_key(depth: str = "depth"):
    d = F.col(depth)
    expr = F.when(d.isNull(), F.lit(None).cast("string"))
    for key, lo, hi in DEPTH_RANGES:
        cond = d >= lo if hi is None else (d >= lo) & (d < hi)
        expr = expr.when(cond, F.lit(key))
    return expr


@dataclass
class DistributionProfile:
    """The three results of a profile."""

    by_type: DataFrame
    depth_ranges: DataFrame
    global_percentiles: DataFrame


_MAG_STATS = [
    "count", "min", "max", "avg", "sum", "sum_of_squares", "variance", "variance_sample",
    "std_deviation", "std_deviation_sample", "upper", "lower", "upper_sample", "lower_sample",
]


def profile_counts(events: DataFrame) -> DataFrame:
    """All that the profile needs, from one scan: figures by magnitude type and by depth range, and how often each
    magnitude, and each place, occurs with each type. ``part`` tells the four groupings apart."""
    keyed = events.select("mag_type", "place", "magnitude", "depth", "tsunami", depth_range_key().alias("range_key"))
    keyed = keyed.withColumn("mag", F.col("magnitude"))
    groupings = [["mag_type"], ["range_key"], ["mag_type", "mag"], ["mag_type", "place"]]
    parts = keyed.groupingSets(groupings, "mag_type", "range_key", "mag", "place").agg(
        F.grouping_id("mag_type", "range_key", "mag", "place").alias("part"),
        F.count(F.lit(1)).alias("n_events"),
        *extended_stats("magnitude", prefix="mag_"),
        F.avg("depth").alias("depth_avg"),
        count_where(F.col("tsunami") == 1).alias("n_tsunami"),
    )
    names = {0b0111: "type", 0b1011: "range", 0b0101: "type_magnitude", 0b0110: "type_place"}
    part = F.coalesce(*[F.when(F.col("part") == k, v) for k, v in names.items()])
    return parts.withColumn("part", part)


def profile_by_type_of(counts: DataFrame, size: int = PROFILE_TYPES) -> DataFrame:
    """The ``size`` most frequent magnitude types with their statistics, from :func:`profile_counts`."""
    typed = counts.where(F.col("mag_type").isNotNull())
    order = F.col("n_events").desc(), F.col("mag_type").asc()
    top = typed.where("part = 'type'").orderBy(*order).limit(size)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    top = top.select("mag_type", "rank", "n_events", *[f"mag_{s}" for s in _MAG_STATS], "depth_avg")
    of_type = typed.where("part in ('type_magnitude', 'type_place')").groupBy("mag_type").agg(
        *percentiles("mag", TYPE_PERCENTS, frequency="n_events"), F.count("place").alias("distinct_places")
    )
    return top.join(of_type, "mag_type").orderBy("rank").select(
        "mag_type", "rank", "n_events", *[f"mag_{s}" for s in _MAG_STATS], *[f"p{p}" for p in TYPE_PERCENTS], "depth_avg", "distinct_places"
    )


def depth_ranges_of(counts: DataFrame) -> DataFrame:
    """Figures of every named depth range in order, those without events included, from :func:`profile_counts`."""
    figures = counts.where("part = 'range' and range_key is not null").select("range_key", "n_events", "mag_avg", "mag_max", "n_tsunami")
    spine = counts.sparkSession.createDataFrame(
        [(k, lo, hi, i) for i, (k, lo, hi) in enumerate(DEPTH_RANGES)],
        "range_key string, range_from double, range_to double, range_order int",
    )
    return spine.join(figures, "range_key", "left").orderBy("range_order").select(
        "range_key",
        "range_from",
        "range_to",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        "mag_avg",
        "mag_max",
        F.coalesce("n_tsunami", F.lit(0)).cast("bigint").alias("n_tsunami"),
    )


def global_percentiles_of(counts: DataFrame) -> DataFrame:
    return counts.where("part = 'type_magnitude'").agg(*percentiles("mag", GLOBAL_PERCENTS, frequency="n_events"))


def distribution_profile_of(events: DataFrame) -> DistributionProfile:
    """Profile per magnitude type and per named depth range, and global percentiles, from one scan of ``events``."""
    counts = stored(profile_counts(events), "profile_counts")
    return DistributionProfile(profile_by_type_of(counts), depth_ranges_of(counts), global_percentiles_of(counts))


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three results of a profile and return the one by magnitude type."""
    profile = distribution_profile_of(load_index(spark, data_dir))
    stored(profile.depth_ranges, "depth_ranges")
    stored(profile.global_percentiles, "magnitude_percentiles")
    return stored(profile.by_type, "profile_by_type").orderBy("rank")


def depth_range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    figures = load_index(spark, data_dir).groupBy(depth_range_key().alias("range_key")).agg(
        F.lit("range").alias("part"),
        F.count(F.lit(1)).alias("n_events"),
        F.avg("magnitude").alias("mag_avg"),
        F.max("magnitude").alias("mag_max"),
        count_where(F.col("tsunami") == 1).alias("n_tsunami"),
    )
    return depth_ranges_of(figures)


def magnitude_percentiles_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_index(spark, data_dir).agg(*percentiles("magnitude", GLOBAL_PERCENTS))


DEPTH_RANGE_BUCKETS_SQL = """
WITH spine(range_key, range_from, range_to, ord) AS (VALUES
  ('superficiel (0-10 km)', 0.0, 10.0, 0), ('peu profond (10-70 km)', 10.0, 70.0, 1),
  ('intermediaire (70-300 km)', 70.0, 300.0, 2), ('profond (300+ km)', 300.0, NULL, 3))
SELECT s.range_key, s.range_from::DOUBLE AS range_from, s.range_to::DOUBLE AS range_to,
       count(q.depth) AS n_events, avg(q.magnitude) AS mag_avg, max(q.magnitude) AS mag_max,
       count(*) FILTER (WHERE q.tsunami = 1) AS n_tsunami
FROM spine s LEFT JOIN quake_index q
  ON q.depth >= s.range_from AND (s.range_to IS NULL OR q.depth < s.range_to)
GROUP BY s.range_key, s.range_from, s.range_to, s.ord ORDER BY s.ord
"""

MAGNITUDE_PERCENTILES_GLOBAL_SQL = """
SELECT quantile_cont(magnitude, 0.10) AS p10, quantile_cont(magnitude, 0.25) AS p25,
       quantile_cont(magnitude, 0.50) AS p50, quantile_cont(magnitude, 0.75) AS p75,
       quantile_cont(magnitude, 0.90) AS p90, quantile_cont(magnitude, 0.95) AS p95,
       quantile_cont(magnitude, 0.99) AS p99
FROM quake_index
"""

DISTRIBUTION_PROFILE_SQL = """
WITH t AS (
  SELECT mag_type, count(*) AS n_events, count(magnitude) AS mag_count, min(magnitude) AS mag_min,
         max(magnitude) AS mag_max, avg(magnitude) AS mag_avg, sum(magnitude) AS mag_sum,
         sum(magnitude * magnitude) AS mag_sum_of_squares, var_pop(magnitude) AS mag_variance,
         var_samp(magnitude) AS mag_variance_sample, stddev_pop(magnitude) AS mag_std_deviation,
         stddev_samp(magnitude) AS mag_std_deviation_sample,
         avg(magnitude) + 2 * stddev_pop(magnitude) AS mag_upper, avg(magnitude) - 2 * stddev_pop(magnitude) AS mag_lower,
         avg(magnitude) + 2 * stddev_samp(magnitude) AS mag_upper_sample,
         avg(magnitude) - 2 * stddev_samp(magnitude) AS mag_lower_sample,
         quantile_cont(magnitude, 0.25) AS p25, quantile_cont(magnitude, 0.5) AS p50,
         quantile_cont(magnitude, 0.75) AS p75, quantile_cont(magnitude, 0.9) AS p90,
         quantile_cont(magnitude, 0.99) AS p99, avg(depth) AS depth_avg,
         count(DISTINCT place) AS distinct_places
  FROM quake_index WHERE mag_type IS NOT NULL GROUP BY mag_type)
SELECT mag_type, CAST(row_number() OVER (ORDER BY n_events DESC, mag_type ASC) AS INTEGER) AS rank, * EXCLUDE (mag_type)
FROM t ORDER BY n_events DESC, mag_type ASC LIMIT 10
"""


# --- global extended statistics ---------------------------------------------------------------

def global_extended_stats_of(events: DataFrame) -> DataFrame:
    """One row of extended statistics over all non-null magnitudes."""
    return events.agg(*extended_stats("magnitude")).withColumn("count", F.col("count").cast("bigint"))


def global_extended_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_extended_stats_of(load_index(spark, data_dir))


GLOBAL_EXTENDED_STATS_SQL = """
SELECT count(magnitude) AS count, min(magnitude) AS min, max(magnitude) AS max, avg(magnitude) AS avg,
       sum(magnitude) AS sum, sum(magnitude * magnitude) AS sum_of_squares,
       var_pop(magnitude) AS variance, var_samp(magnitude) AS variance_sample,
       stddev_pop(magnitude) AS std_deviation, stddev_samp(magnitude) AS std_deviation_sample,
       avg(magnitude) + 2 * stddev_pop(magnitude) AS upper, avg(magnitude) - 2 * stddev_pop(magnitude) AS lower,
       avg(magnitude) + 2 * stddev_samp(magnitude) AS upper_sample,
       avg(magnitude) - 2 * stddev_samp(magnitude) AS lower_sample
FROM quake_index
"""


# --- approximate figures ----------------------------------------------------------------------

def approx_percentiles_by_type_of(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Magnitude percentiles per magnitude type from a quantile sketch (rank error <= n/accuracy)."""
    e = events.where(F.col("mag_type").isNotNull() & F.col("magnitude").isNotNull())
    return e.groupBy("mag_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), *approx_percentiles("magnitude", TYPE_PERCENTS, accuracy)
    )


def approx_percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_percentiles_by_type_of(load_index(spark, data_dir))


def approx_distinct_places_of(events: DataFrame) -> DataFrame:
    """Events and an estimate of distinct place strings per network (null and "" are groups)."""
    return approx_distinct_by_group(events, "net", "place", rsd=0.01, exact_below=100, distinct_name="approx_places")


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_places_of(load_index(spark, data_dir))


# --- top places, histograms, cells, heatmap ----------------------------------------------------

def top_places_with_other_of(events: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` most frequent exact place strings and the events left out."""
    return top_terms(events, "place", size).select("place", "rank", "n_events", "n_other")


def top_places_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_places_with_other_of(load_index(spark, data_dir))


TOP_PLACES_WITH_OTHER_SQL = """
WITH c AS (SELECT place, count(*) AS n_events FROM quake_index WHERE place IS NOT NULL GROUP BY place),
     top AS (SELECT place, CAST(row_number() OVER (ORDER BY n_events DESC, place ASC) AS INTEGER) AS rank, n_events
             FROM c ORDER BY n_events DESC, place ASC LIMIT 10)
SELECT place, rank, n_events, (SELECT sum(n_events) FROM c) - (SELECT sum(n_events) FROM top) AS n_other FROM top
"""


def magnitude_histogram_of(events: DataFrame, interval: float = 0.5) -> DataFrame:
    return histogram(events, "magnitude", interval)


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return magnitude_histogram_of(load_index(spark, data_dir))


MAGNITUDE_HISTOGRAM_SQL = """
WITH c AS (SELECT CAST(floor(magnitude / 0.5) AS BIGINT) AS i, count(*) AS n FROM quake_index
           WHERE magnitude IS NOT NULL GROUP BY 1),
     s AS (SELECT unnest(range(min(i), max(i) + 1)) AS i FROM c HAVING count(*) > 0)
SELECT s.i * 0.5 AS bucket, coalesce(c.n, 0) AS n_events FROM s LEFT JOIN c USING (i) ORDER BY bucket
"""


def geo_grid_of(events: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Counts and magnitudes per map cell, the data behind the event map."""
    return grid_cells(
        events,
        "location",
        cell_deg,
        [
            F.count(F.lit(1)).alias("n_events"),
            F.max("magnitude").alias("mag_max"),
            F.avg("magnitude").alias("mag_avg"),
            count_where(F.col("magnitude") >= 7).cast("bigint").alias("n_major"),
        ],
    )


def geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_grid_of(load_index(spark, data_dir))


GEO_GRID_SQL = """
SELECT CAST(floor(location.lat) AS INTEGER) AS cell_lat, CAST(floor(location.lon) AS INTEGER) AS cell_lon,
       count(*) AS n_events, max(magnitude) AS mag_max, avg(magnitude) AS mag_avg,
       count(*) FILTER (WHERE magnitude >= 7) AS n_major
FROM quake_index WHERE location IS NOT NULL GROUP BY 1, 2
"""


def heatmap_week_severity_of(events: DataFrame) -> DataFrame:
    """Counts and mean magnitude per (Monday week, severity class derived from magnitude)."""
    e = events.where(F.col("magnitude").isNotNull())
    return heatmap(
        e,
        week_start("time").alias("week"),
        severity("magnitude").alias("severity"),
        [F.count(F.lit(1)).alias("n_events"), F.avg("magnitude").alias("mag_avg")],
    )


def heatmap_week_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return heatmap_week_severity_of(load_index(spark, data_dir))


HEATMAP_WEEK_SEVERITY_SQL = """
SELECT CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week,
       CASE WHEN magnitude >= 7 THEN 'major' WHEN magnitude >= 5 THEN 'moderate'
            WHEN magnitude >= 3 THEN 'light' ELSE 'minor' END AS severity,
       count(*) AS n_events, avg(magnitude) AS mag_avg
FROM quake_index WHERE magnitude IS NOT NULL GROUP BY 1, 2
"""


# --- regions ----------------------------------------------------------------------------------

def extract_region_of(events: DataFrame) -> DataFrame:
    return events.select("id", extract_region("place").alias("region"))


def extract_region_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_region_of(load_index(spark, data_dir))


_REGION_SQL = """CASE WHEN place IS NULL THEN 'Region inconnue'
            WHEN strpos(place, ' of ') > 0 THEN trim(string_split(place, ' of ')[-1], ' ')
            ELSE place END"""

EXTRACT_REGION_SQL = f"SELECT id, {_REGION_SQL} AS region FROM quake_index"


def region_weekly_counts_of(events: DataFrame) -> DataFrame:
    """Events and largest magnitude per (region, Monday week).

    One region may hold a large share of all events; the grouping key is (region, week), so the
    hot region is spread over its weeks, and the partial aggregation shrinks it to one buffer per
    key and task before the shuffle. Adaptive execution splits any partition that stays skewed.
    """
    keyed = events.select(extract_region("place").alias("region"), week_start("time").alias("week"), "magnitude")
    return keyed.groupBy("region", "week").agg(
        F.count(F.lit(1)).alias("n_events"), F.max("magnitude").alias("mag_max")
    )


def region_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_weekly_counts_of(load_index(spark, data_dir))


REGION_WEEKLY_COUNTS_SQL = f"""
SELECT {_REGION_SQL} AS region, CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week,
       count(*) AS n_events, max(magnitude) AS mag_max
FROM quake_index GROUP BY 1, 2
"""


# --- severity over time -----------------------------------------------------------------------

SEVERITY_ORDER = ["minor", "light", "moderate", "major"]


def severity_timeline_of(events: DataFrame) -> DataFrame:
    """Weekly event counts per severity class, every Monday week from the first to the last
    event week crossed with every class, empty cells at 0: the data behind stacked activity
    charts. Events without a magnitude have no class and are left out; the class is derived
    from the magnitude, as in the heatmap."""
    e = events.where(F.col("magnitude").isNotNull() & F.col("time").isNotNull())
    counts = e.groupBy(week_start("time").alias("week"), severity("magnitude").alias("severity")).agg(
        F.count(F.lit(1)).alias("n")
    )
    extent = counts.agg(F.min("week").alias("_lo"), F.max("week").alias("_hi")).where(F.col("_lo").isNotNull())
    weeks = extent.select(F.explode(F.expr("sequence(_lo, _hi, INTERVAL 7 DAYS)")).alias("week"))
    classes = F.array(*[F.lit(c) for c in SEVERITY_ORDER])
    spine = weeks.select("week", F.posexplode(classes).alias("severity_order", "severity"))
    out = spine.join(counts, ["week", "severity"], "left")
    return out.select(
        "week",
        "severity",
        F.col("severity_order").cast("int").alias("severity_order"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_events"),
    ).orderBy("week", "severity_order")


def severity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_timeline_of(load_index(spark, data_dir))


SEVERITY_TIMELINE_SQL = """
WITH c AS (SELECT CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week,
                  CASE WHEN magnitude >= 7 THEN 'major' WHEN magnitude >= 5 THEN 'moderate'
                       WHEN magnitude >= 3 THEN 'light' ELSE 'minor' END AS severity, count(*) AS n
           FROM quake_index WHERE magnitude IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2),
w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM c),
k(severity, severity_order) AS (VALUES ('minor', 0), ('light', 1), ('moderate', 2), ('major', 3))
SELECT w.week, k.severity, k.severity_order, coalesce(c.n, 0) AS n_events
FROM w CROSS JOIN k LEFT JOIN c ON c.week = w.week AND c.severity = k.severity
ORDER BY w.week, k.severity_order
"""


# --- regions over months -----------------------------------------------------------------------


def region_monthly_profile_of(events: DataFrame) -> DataFrame:
    """Per (region, UTC calendar month) with events: counts, magnitude mean, sample deviation
    and maximum over non-null magnitudes, and mean depth; the data behind regional charts.

    The region comes from the place text as in ``extract_region``. One region may hold a large
    share of the events; the (region, month) key spreads it over its months and the partial
    aggregation shrinks it to one buffer per key and task before the shuffle.
    """
    keyed = events.select(
        extract_region("place").alias("region"),
        F.date_trunc("month", F.col("time")).cast("date").alias("month"),
        "magnitude",
        "depth",
    ).where(F.col("month").isNotNull())
    return keyed.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count("magnitude").alias("n_with_magnitude"),
        F.avg("magnitude").alias("mag_avg"),
        F.stddev_samp("magnitude").alias("mag_stddev"),
        F.max("magnitude").alias("mag_max"),
        F.avg("depth").alias("depth_avg"),
    )


def region_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_monthly_profile_of(load_index(spark, data_dir))


REGION_MONTHLY_PROFILE_SQL = f"""
SELECT {_REGION_SQL} AS region, CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_events, count(magnitude) AS n_with_magnitude, avg(magnitude) AS mag_avg,
       stddev_samp(magnitude) AS mag_stddev, max(magnitude) AS mag_max, avg(depth) AS depth_avg
FROM quake_index WHERE time IS NOT NULL GROUP BY 1, 2
"""
