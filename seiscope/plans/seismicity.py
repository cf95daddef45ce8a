"""What the event catalogue says about the earth and about itself: aftershocks, swarms, seismic
zones, revised magnitudes and misspelt regions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscope.functions import extract_region, utc_date
from seiscope.operators import messages as msg_ops
from seiscope.operators.fuzzy import auto_edits, deletion_variants, osa_within
from seiscope.plans.common import load_index, load_messages

EARTH_RADIUS_KM = 6371.0
DAY_MICROS = 86_400_000_000

# --- aftershocks ------------------------------------------------------------------------------


def _space_cell(axis: Column, size_km: float) -> Column:
    return F.floor(axis * F.lit(EARTH_RADIUS_KM / size_km)).cast("int")


def _unit_vector(lat: str, lon: str) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Distance along the sphere between two points given in degrees."""
    half_lat = F.sin((F.radians(lat2) - F.radians(lat1)) / 2)
    half_lon = F.sin((F.radians(lon2) - F.radians(lon1)) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * F.lit(2 * EARTH_RADIUS_KM)


def aftershock_sequences_of(
    events: DataFrame, min_magnitude: float = 6.0, radius_km: float = 100.0, days: int = 7
) -> DataFrame:
    """Per strong event, the smaller events within ``radius_km`` in the ``days`` after it.

    Events are put in cubes of space and slots of time a little larger than the reach, so a main
    shock meets only events of its own and the neighbouring cubes, in its slot and the next.
    Cubes have no seam at the date line or the poles. Only the few main shocks are repeated.
    """
    size_km, slot = radius_km * 1.01, days * DAY_MICROS
    e = events.where(F.col("magnitude").isNotNull()).select(
        "id", "time", "magnitude", "latitude", "longitude",
        *[_space_cell(a, size_km).alias(n) for a, n in zip(_unit_vector("latitude", "longitude"), ["_x", "_y", "_z"])],
        F.floor(F.unix_micros("time") / F.lit(slot)).alias("_slot"),
    )
    main = e.where(F.col("magnitude") >= min_magnitude)
    for axis in ["_x", "_y", "_z"]:
        main = main.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    main = main.withColumn("_slot", F.explode(F.array(F.col("_slot"), F.col("_slot") + 1)))
    later = e.select(
        "_x", "_y", "_z", "_slot", F.col("time").alias("_time"), F.col("magnitude").alias("_magnitude"),
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
    )
    delay = F.unix_micros("_time") - F.unix_micros("time")
    follows = (
        (delay > 0) & (delay <= slot) & (F.col("_magnitude") < F.col("magnitude"))
        & (great_circle_km("latitude", "longitude", "_lat", "_lon") <= radius_km)
    )
    same_cell = [main[c] == later[c] for c in ["_x", "_y", "_z", "_slot"]]
    on = follows
    for c in same_cell:
        on = c & on
    return main.join(later, on, "left").groupBy("id", "time", "magnitude").agg(
        F.count("_time").alias("n_aftershocks"),
        F.max("_magnitude").alias("largest_aftershock"),
        F.max("_time").alias("last_aftershock"),
    )


def aftershock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return aftershock_sequences_of(load_index(spark, data_dir))


AFTERSHOCK_SEQUENCES_SQL = """
WITH e AS (SELECT id, time, magnitude, radians(latitude) AS la, radians(longitude) AS lo
           FROM quake_index WHERE magnitude IS NOT NULL)
SELECT m.id, m.time, m.magnitude, count(a.id) AS n_aftershocks,
       max(a.magnitude) AS largest_aftershock, max(a.time) AS last_aftershock
FROM e m LEFT JOIN e a
  ON a.magnitude < m.magnitude AND a.time > m.time AND a.time <= m.time + INTERVAL 168 HOURS
 AND 6371 * acos(greatest(-1, least(1, sin(m.la) * sin(a.la) + cos(m.la) * cos(a.la) * cos(m.lo - a.lo)))) <= 100
WHERE m.magnitude >= 6.0
GROUP BY m.id, m.time, m.magnitude
"""

# --- swarms -----------------------------------------------------------------------------------


def activity_alerts_of(
    events: DataFrame,
    first_date: dt.date = dt.date(2025, 3, 3),
    min_magnitude: float = 2.0,
    min_events: int = 5,
    factor: int = 5,
    window_days: int = 30,
) -> DataFrame:
    """Days on which a region had at least ``factor`` times its mean daily count of the
    ``window_days`` before, and ``min_events`` at least.

    Events are counted per region and day first; the window then runs over one row per day.
    """
    daily = (
        events.where(F.col("magnitude") >= min_magnitude)
        .groupBy(extract_region("place").alias("region"), utc_date("time").alias("date"))
        .agg(F.count(F.lit(1)).alias("n_events"), F.max("magnitude").alias("mag_max"))
    )
    before = Window.partitionBy("region").orderBy(F.unix_date("date")).rangeBetween(-window_days, -1)
    counted = daily.withColumn("_before", F.coalesce(F.sum("n_events").over(before), F.lit(0)))
    alert = (
        (F.col("date") >= F.lit(first_date))
        & (F.col("n_events") >= min_events)
        & (F.col("n_events") * window_days >= F.col("_before") * factor)
    )
    return counted.where(alert).select(
        "region", "date", "n_events", (F.col("_before") / F.lit(float(window_days))).alias("baseline"), "mag_max"
    )


def activity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_alerts_of(load_index(spark, data_dir))


ACTIVITY_ALERTS_SQL = """
WITH daily AS (
  SELECT CASE WHEN place IS NULL THEN 'Region inconnue'
              WHEN strpos(place, ' of ') > 0 THEN trim(string_split(place, ' of ')[-1], ' ')
              ELSE place END AS region,
         CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS n_events, max(magnitude) AS mag_max
  FROM quake_index WHERE magnitude >= 2.0 GROUP BY 1, 2
), counted AS (
  SELECT d.region, d.date, d.n_events, d.mag_max, coalesce(sum(b.n_events), 0) AS n_before
  FROM daily d LEFT JOIN daily b ON b.region = d.region AND b.date < d.date AND b.date >= d.date - 30
  GROUP BY ALL
)
SELECT region, date, n_events, n_before / 30.0 AS baseline, mag_max
FROM counted WHERE date >= DATE '2025-03-03' AND n_events >= 5 AND n_events * 30 >= 5 * n_before
"""

# --- zones ------------------------------------------------------------------------------------


def _zone_labeller(per_mille: int):
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        cells = pd.concat(held, ignore_index=True)
        active = cells[cells.n_events * 1000 >= cells.n_events.sum() * per_mille].sort_values(["lat", "lon"])
        waiting = dict.fromkeys(zip(active.lat, active.lon))
        zone = {}
        for start in list(waiting):
            reached = [start] if start in waiting else []
            while reached:
                cell = reached.pop()
                if cell not in waiting:
                    continue
                del waiting[cell]
                zone[cell] = start
                around = [(cell[0] + i, (cell[1] + j + 180) % 360 - 180) for i in (-1, 0, 1) for j in (-1, 0, 1)]
                reached += [c for c in around if c in waiting]
        starts = [zone[c] for c in zip(active.lat, active.lon)]
        yield active.assign(zone_lat=[s[0] for s in starts], zone_lon=[s[1] for s in starts])

    return label


def seismic_zones_of(events: DataFrame, per_mille: int = 1) -> DataFrame:
    """Connected groups of one-degree cells that each hold ``per_mille`` thousandths of the events.

    Events are counted per cell on the cluster. The globe has at most 65,160 such cells however
    many events there are, so one task links the counted cells.
    """
    cells = (
        events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(
            F.floor("latitude").cast("int").alias("lat"),
            (F.pmod(F.floor("longitude") + 180, F.lit(360)) - 180).cast("int").alias("lon"),
        )
        .agg(F.count(F.lit(1)).alias("n_events"), F.max("magnitude").alias("mag_max"))
    )
    columns = "lat int, lon int, n_events bigint, mag_max double, zone_lat int, zone_lon int"
    zones = cells.repartition(1).mapInPandas(_zone_labeller(per_mille), columns)
    mag_max = F.max(F.nanvl("mag_max", F.lit(None).cast("double")))
    return zones.groupBy("zone_lat", "zone_lon").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n_events").alias("n_events"), mag_max.alias("mag_max")
    )


def seismic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return seismic_zones_of(load_index(spark, data_dir))


# --- revised magnitudes -----------------------------------------------------------------------


def magnitude_revisions_of(messages: DataFrame) -> DataFrame:
    """Per network, how many events changed magnitude between their first and latest version.

    ``updated`` orders the versions, the offset breaks ties. Copies of a record change nothing,
    so they are not removed first: one aggregation per event carries the two versions.
    """
    records = msg_ops.decode_messages(messages, dedupe=False).where(F.col("magnitude").isNotNull())
    order = F.struct("updated", "topic_offset")
    versions = records.groupBy("id").agg(
        F.min_by("magnitude", order).alias("first"), F.max_by(F.struct("magnitude", "net"), order).alias("latest")
    )
    change = F.abs(F.col("latest.magnitude") - F.col("first"))
    revised = F.when(change > 0, change)
    return versions.groupBy(F.col("latest.net").alias("net")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(revised).alias("n_revised"),
        F.avg(revised).alias("mean_change"),
        F.max(revised).alias("max_change"),
    )


def magnitude_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return magnitude_revisions_of(load_messages(spark, data_dir))


# --- misspelt regions -------------------------------------------------------------------------

# Names up to this length are matched by the strings that deletions leave, longer ones by pieces.
SHORT_NAME = 16


def _piece_keys(name: str, length: str, shifts: str) -> str:
    """SQL text: the five pieces of a name of ``length`` characters, read at each shift."""
    start = f"(i * {length}) div 5"
    size = f"((i + 1) * {length}) div 5 - {start}"
    piece = f"substring({name}, cast({start} + d + 1 as int), cast({size} as int))"
    within = f"filter({shifts}, d -> {start} + d >= 0)"
    return f"flatten(transform(sequence(0, 4), i -> transform({within}, d -> concat_ws(':', {length}, i, {piece}))))"


def region_spelling_fixes_of(events: DataFrame, times: int = 10) -> DataFrame:
    """Regions within a spelling mistake or two of a region with ``times`` as many events.

    Names meet on shared keys, never all with all. Short names share a string left by deleting
    characters. Of a longer name cut in five, two edits leave one piece whole, since an edit
    touches two pieces at most, and move it by two places at most.
    """
    regions = (
        events.where(F.col("place").isNotNull())
        .groupBy(extract_region("place").alias("region"))
        .agg(F.count(F.lit(1)).alias("n_events"))
        .withColumn("_n", F.length("region"))
    )
    rare = regions.withColumn("_k", auto_edits(F.col("_n"))).where(F.col("_k") > 0)
    rare_keys = F.when(F.col("_n") <= SHORT_NAME, deletion_variants(F.col("region"), F.col("_k"))).otherwise(
        F.expr(_piece_keys("region", "_n", "array(0)"))
    )
    rare = rare.select("region", "n_events", "_k", F.explode(rare_keys).alias("_key"))
    lengths = f"filter(sequence(_n - 2, _n + 2), m -> m > {SHORT_NAME})"
    frequent_keys = F.concat(
        F.when(F.col("_n") <= SHORT_NAME + 2, deletion_variants(F.col("region"), 2)).otherwise(F.expr("array()")),
        F.expr(f"flatten(transform({lengths}, m -> {_piece_keys('region', 'm', 'sequence(-2, 2)')}))"),
    )
    frequent = regions.where(F.col("n_events") >= times).select(
        F.col("region").alias("suggestion"), F.col("n_events").alias("n_suggestion"),
        F.explode(F.array_distinct(frequent_keys)).alias("_key"),
    )
    pairs = (
        rare.join(frequent, "_key")
        .where(F.col("n_suggestion") >= F.col("n_events") * times)
        .where(F.abs(F.length("region") - F.length("suggestion")) <= F.col("_k"))
        .select("region", "n_events", "_k", "suggestion", "n_suggestion")
        .distinct()
        .withColumn("distance", osa_within(F.col("region"), F.col("suggestion"), F.col("_k")))
        .where(F.col("distance") <= F.col("_k"))
    )
    best = F.min(F.struct("distance", (-F.col("n_suggestion")).alias("_fewer"), "suggestion")).alias("_best")
    return pairs.groupBy("region", "n_events").agg(best).select(
        "region", "_best.suggestion", "_best.distance", "n_events", (-F.col("_best._fewer")).alias("n_suggestion")
    )


def region_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_spelling_fixes_of(load_index(spark, data_dir))
