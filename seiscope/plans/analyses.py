"""The batch analyses of the stored events and the run that writes them all.

Every analysis reads the events with a non-null magnitude. Means that are reported rounded are
computed in decimal arithmetic and rounded half away from zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.functions import (
    depth_band,
    depth_band_order,
    exact_avg,
    extract_region,
    round_half_away,
    utc_date,
)
from seiscope.operators.metrics import approx_median, count_where, pearson
from seiscope.operators.series import moving_avg
from seiscope.plans.common import load_index
from seiscope.schema import INDEX_SCHEMA
from seiscope.session import new_output_dir, use_utc
from seiscope.sources.sinks import write_csv, write_json
from seiscope.sources.tables import load_with_fallback, read_json, table_path

REQUIRED_COLUMNS = ["magnitude", "depth"]
ANALYSED_COLUMNS = ["magnitude", "depth", "tsunami", "place", "time", "mag_type"]


def _mean_sql(col: str, digits: int) -> str:
    """DuckDB text for the mean of ``col`` rounded half away from zero, in exact integer
    arithmetic on micro-units (DuckDB divides decimals into doubles)."""
    units = f"CAST(round(sum({col}::DECIMAL(38,6)) * 1000000) AS HUGEINT)"
    n = f"count({col})"
    scale = 10**digits
    return f"(sign({units}) * ((abs({units}) * {2 * scale} + {n} * 1000000) // ({n} * 2000000)) / {scale}.0)"



def with_magnitude(events: DataFrame) -> DataFrame:
    """The rows every batch analysis uses: events with a magnitude."""
    return events.where(F.col("magnitude").isNotNull())


# --- global figures ---------------------------------------------------------------------------

def global_stats_of(events: DataFrame) -> DataFrame:
    """One row: count, magnitude mean (3 dp), sample deviation (3 dp), range, depth mean (2 dp)
    and maximum, and the number of tsunami alerts."""
    e = with_magnitude(events)
    return e.agg(
        F.count(F.lit(1)).alias("n_events"),
        round_half_away(exact_avg("magnitude"), 3).alias("mag_avg"),
        round_half_away(F.stddev_samp("magnitude"), 3).alias("mag_stddev"),
        F.min("magnitude").alias("mag_min"),
        F.max("magnitude").alias("mag_max"),
        round_half_away(exact_avg("depth"), 2).alias("depth_avg"),
        F.max("depth").alias("depth_max"),
        count_where(F.col("tsunami") == 1).cast("bigint").alias("n_tsunami"),
    )


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_stats_of(load_index(spark, data_dir))


GLOBAL_STATS_SQL = f"""
SELECT count(*) AS n_events,
       {_mean_sql("magnitude", 3)} AS mag_avg,
       round(stddev_samp(magnitude), 3) AS mag_stddev,
       min(magnitude) AS mag_min, max(magnitude) AS mag_max,
       {_mean_sql("depth", 2)} AS depth_avg, max(depth) AS depth_max,
       count(*) FILTER (WHERE tsunami = 1) AS n_tsunami
FROM quake_index WHERE magnitude IS NOT NULL
"""


# --- regions ----------------------------------------------------------------------------------

def top_regions_of(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` regions with most events (ties by region, code point order), region being the
    text after the last " of " in place."""
    e = with_magnitude(events).withColumn("region", extract_region("place"))
    per_region = e.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_events"),
        round_half_away(exact_avg("magnitude"), 2).alias("mag_avg"),
        round_half_away(F.max("magnitude"), 1).alias("mag_max"),
        round_half_away(exact_avg("depth"), 1).alias("depth_avg"),
    )
    return per_region.orderBy(F.col("n_events").desc(), F.col("region").asc()).limit(n)


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_regions_of(load_index(spark, data_dir))


_REGION_SQL = """CASE WHEN place IS NULL THEN 'Region inconnue'
            WHEN strpos(place, ' of ') > 0
            THEN trim(string_split(place, ' of ')[-1], ' ')
            ELSE place END"""

TOP_REGIONS_SQL = f"""
SELECT region, count(*) AS n_events,
       {_mean_sql("magnitude", 2)} AS mag_avg,
       round(max(magnitude)::DECIMAL(38,18), 1) AS mag_max,
       {_mean_sql("depth", 1)} AS depth_avg
FROM (SELECT *, {_REGION_SQL} AS region FROM quake_index WHERE magnitude IS NOT NULL)
GROUP BY region ORDER BY n_events DESC, region ASC LIMIT 20
"""


# --- daily activity ---------------------------------------------------------------------------

def daily_activity_of(events: DataFrame) -> DataFrame:
    """Per UTC day with events: count, mean (2 dp) and maximum magnitude, and the mean count of
    this row and the two rows before it (1 dp). Days without events get no row."""
    e = with_magnitude(events).withColumn("date", utc_date("time"))
    daily = e.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_events"),
        round_half_away(exact_avg("magnitude"), 2).alias("mag_avg"),
        F.max("magnitude").alias("mag_max"),
    )
    # The moving mean runs over one row per day; its input is small whatever the table size.
    return daily.withColumn(
        "n_events_moving_avg", round_half_away(moving_avg("n_events", "date", rows=3), 1)
    ).orderBy("date")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_activity_of(load_index(spark, data_dir))


DAILY_ACTIVITY_SQL = f"""
SELECT date, n_events, mag_avg, mag_max,
       round(avg(n_events::DECIMAL(38,18)) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 1)
         AS n_events_moving_avg
FROM (SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS n_events,
             {_mean_sql("magnitude", 2)} AS mag_avg, max(magnitude) AS mag_max
      FROM quake_index WHERE magnitude IS NOT NULL GROUP BY 1)
ORDER BY date
"""


# --- depth bands and correlation --------------------------------------------------------------

def depth_band_stats_of(events: DataFrame) -> DataFrame:
    """Count and mean magnitude (2 dp) per depth band; negative depths in the first band."""
    e = with_magnitude(events).where(F.col("depth").isNotNull())
    return (
        e.groupBy(depth_band("depth").alias("depth_band"), depth_band_order("depth").alias("band_order"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            round_half_away(exact_avg("magnitude"), 2).alias("mag_avg"),
        )
        .orderBy("band_order")
    )


def depth_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return depth_band_stats_of(load_index(spark, data_dir))


DEPTH_BAND_STATS_SQL = f"""
SELECT depth_band, band_order, count(*) AS n_events, {_mean_sql("magnitude", 2)} AS mag_avg
FROM (SELECT magnitude,
        CASE WHEN depth < 10 THEN '0-10 km' WHEN depth < 50 THEN '10-50 km' WHEN depth < 100 THEN '50-100 km'
             WHEN depth < 300 THEN '100-300 km' ELSE '300+ km' END AS depth_band,
        CASE WHEN depth < 10 THEN 0 WHEN depth < 50 THEN 1 WHEN depth < 100 THEN 2
             WHEN depth < 300 THEN 3 ELSE 4 END AS band_order
      FROM quake_index WHERE magnitude IS NOT NULL AND depth IS NOT NULL)
GROUP BY depth_band, band_order ORDER BY band_order
"""


def magnitude_depth_correlation_of(events: DataFrame) -> DataFrame:
    """One row: the number of (magnitude, depth) pairs and their Pearson coefficient (4 dp)."""
    pairs = events.where(F.col("magnitude").isNotNull() & F.col("depth").isNotNull())
    return pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        round_half_away(pearson("magnitude", "depth"), 4).alias("pearson"),
    )


def magnitude_depth_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return magnitude_depth_correlation_of(load_index(spark, data_dir))


MAGNITUDE_DEPTH_CORRELATION_SQL = """
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(magnitude) > 0 AND stddev_samp(depth) > 0
            THEN round(corr(magnitude, depth), 4) END AS pearson
FROM quake_index WHERE magnitude IS NOT NULL AND depth IS NOT NULL
"""


# --- magnitude types --------------------------------------------------------------------------

def mag_type_stats_of(events: DataFrame) -> DataFrame:
    """Per magnitude type ("" included, case kept): count, mean magnitude (2 dp), a median that is
    an actual magnitude (2 dp), and mean depth (1 dp); most frequent first."""
    e = with_magnitude(events).where(F.col("mag_type").isNotNull())
    return e.groupBy("mag_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        round_half_away(exact_avg("magnitude"), 2).alias("mag_avg"),
        round_half_away(approx_median("magnitude"), 2).alias("mag_median"),
        round_half_away(exact_avg("depth"), 1).alias("depth_avg"),
    ).orderBy(F.col("n_events").desc(), F.col("mag_type").asc())


def mag_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag_type_stats_of(load_index(spark, data_dir))


# --- the whole run ----------------------------------------------------------------------------

@dataclass
class BatchRunOutputs:
    """Where one batch run wrote its results."""

    root: str
    analyses: dict[str, str]
    correlation: str


def run_batch_analyses(events: DataFrame, out_dir: str) -> tuple[dict[str, DataFrame], BatchRunOutputs]:
    """Compute the five analyses and the correlation over the validated events and write each
    analysis as JSON records and as CSV with a header, and the coefficient as one JSON record.

    Each small result is computed once and written twice. Any write error raises. Returns the
    analyses as read back from what was written.
    """
    results = {
        "global_stats": global_stats_of(events),
        "top_regions": top_regions_of(events),
        "daily_activity": daily_activity_of(events),
        "depth_band_stats": depth_band_stats_of(events),
        "mag_type_stats": mag_type_stats_of(events),
    }
    written, stored = {}, {}
    for name, df in results.items():
        written[name] = f"{out_dir}/{name}"
        path = write_json(df, f"{out_dir}/{name}/json")
        stored[name] = read_json(df.sparkSession, path, df.schema)
        write_csv(stored[name], f"{out_dir}/{name}/csv")
    corr_path = write_json(magnitude_depth_correlation_of(events).select("pearson").coalesce(1), f"{out_dir}/correlation")
    return stored, BatchRunOutputs(out_dir, written, corr_path)


def load_events_for_analysis(spark: SparkSession, primary: str, fallback_json: str) -> DataFrame:
    """The columns that the analyses use, from the primary store or, if that cannot be read, from
    its JSON export; validated to hold magnitude and depth and at least one row, and persisted."""
    return load_with_fallback(
        lambda: spark.read.schema(INDEX_SCHEMA).parquet(primary).select(*ANALYSED_COLUMNS),
        lambda: read_json(spark, fallback_json, INDEX_SCHEMA).select(*ANALYSED_COLUMNS),
        REQUIRED_COLUMNS,
    )


def batch_analysis_run(spark: SparkSession, data_dir: str, export: str | None = None) -> DataFrame:
    """Load and validate the stored events, run all analyses, write them below the shared
    folder, and return the global figures read back from what was written.

    If the stored table cannot be read, its JSON export is used: ``export``, or by default
    ``quake_index.json`` beside the table.
    """
    use_utc(spark)
    primary = table_path(data_dir, "quake_index")
    events = load_events_for_analysis(spark, primary, export or f"{data_dir.rstrip('/')}/quake_index.json")
    try:
        return run_batch_analyses(events, new_output_dir(spark, "batch_analysis"))[0]["global_stats"]
    finally:
        events.unpersist()


def analysis_report(spark: SparkSession, primary: str, export: str) -> DataFrame:
    """The whole batch run as one report: per analysis and group, events and mean magnitude.

    Reads the table at ``primary``, or the JSON records at ``export`` if that fails.
    """
    use_utc(spark)
    events = load_events_for_analysis(spark, primary, export)
    try:
        stored, _ = run_batch_analyses(events, new_output_dir(spark, "analysis_report"))
    finally:
        events.unpersist()
    groups = {
        "global": ("global_stats", F.lit("all")),
        "region": ("top_regions", F.col("region")),
        "day": ("daily_activity", F.date_format("date", "yyyy-MM-dd")),
        "depth": ("depth_band_stats", F.col("depth_band")),
        "mag_type": ("mag_type_stats", F.col("mag_type")),
    }
    parts = [
        stored[name].select(F.lit(analysis).alias("analysis"), group.alias("group_key"), "n_events", "mag_avg")
        for analysis, (name, group) in groups.items()
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("group_key").isNotNull())
