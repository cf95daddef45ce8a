"""Ingest jobs: from the event topic and from landed feed responses to the keyed event table,
with quarantines of what cannot be stored; plus exports and messages of the stored table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscope.functions import utc_date
from seiscope.operators import feed as feed_ops
from seiscope.operators import messages as msg_ops
from seiscope.operators.upsert import latest_per_key, upsert
from seiscope.plans.common import load_feed_pages, load_index, load_messages
from seiscope.schema import EVENT_FIELDS, INDEX_COLUMNS, INDEX_SCHEMA
from seiscope.session import new_output_dir
from seiscope.sources.monthly import MonthlyTable
from seiscope.sources.sinks import export_table, stored, to_messages, write_messages
from seiscope.sources.tables import read_json, read_table, table_path

# --- the event topic --------------------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid topic records as typed event fields, one row per (partition, offset)."""
    return msg_ops.decode_messages(load_messages(spark, data_dir))


def invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that cannot be stored, with the first failing reason."""
    return msg_ops.invalid_messages(load_messages(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record with its event timestamp, map point and severity class."""
    decoded = msg_ops.decode_messages(load_messages(spark, data_dir))
    return msg_ops.enrich(decoded).select(*msg_ops.RECORD_KEY, "id", "event_ts", "location", "severity")


def debug_sample_of(messages: DataFrame, n: int = 100) -> DataFrame:
    """Every ``n``-th record (offset + 1 divisible by ``n``), as delivered.

    The offset test runs before the copies are removed, so only the sampled records are shuffled.
    """
    picked = messages.where((F.col("topic_offset") + 1) % n == 0)
    return msg_ops.distinct_records(picked).select(*msg_ops.RECORD_KEY, "msg_key", "msg_value")


def debug_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return debug_sample_of(load_messages(spark, data_dir))


DEBUG_SAMPLE_SQL = """
SELECT DISTINCT topic_partition, topic_offset, msg_key, msg_value FROM quake_messages
WHERE (topic_offset + 1) % 100 = 0
"""


def stale_overwrites_of(messages: DataFrame) -> DataFrame:
    """Ids whose newest arrival (greatest offset) carries an older ``updated`` than another of
    their valid records: the cases where arrival order overruled revision time."""
    decoded = msg_ops.decode_messages(messages, dedupe=False)
    per_id = decoded.groupBy("id").agg(
        F.count_distinct(*msg_ops.RECORD_KEY).alias("n_records"),
        F.max("topic_offset").alias("winner_offset"),
        F.max_by("updated", "topic_offset").alias("winner_updated"),
        F.max("updated").alias("newest_updated"),
    )
    return per_id.where(F.col("winner_updated") < F.col("newest_updated")).select(
        "id", F.col("n_records").cast("bigint"), "winner_offset", "winner_updated", "newest_updated"
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_overwrites_of(load_messages(spark, data_dir))


def topic_changes(messages: DataFrame) -> DataFrame:
    """Valid records as stored-table rows with their offset, copies not yet removed (the upsert
    keeps one row per id anyway, and identical copies are interchangeable)."""
    decoded = msg_ops.decode_messages(messages, dedupe=False)
    return msg_ops.enrich(decoded).select(*INDEX_COLUMNS, "topic_partition", "topic_offset")


def merge_topic_into_index_of(current: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert every valid topic record into the stored table: the greatest offset per id
    replaces the whole row, even when its ``updated`` is older; other ids keep their row."""
    return upsert(current.select(*INDEX_COLUMNS), topic_changes(messages), "id", "topic_offset", INDEX_COLUMNS)


def write_table(df: DataFrame, path: str) -> str:
    """Write a keyed table as Parquet into a new folder (never over the table being read)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def merge_topic_into_index(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the topic into the catalogue table ``table``, rewriting only the months it touches, and return it.

    The first merge starts from the landed table; without a name each call works on a new one.
    """
    events, messages = MonthlyTable(spark, table), load_messages(spark, data_dir)
    if not events.exists():
        return events.create(merge_topic_into_index_of(load_index(spark, data_dir), messages)).select(*INDEX_COLUMNS)
    changes = latest_per_key(topic_changes(messages), "id", ["topic_offset"])
    return events.merge(stored(changes, "changes"), "topic_offset").select(*INDEX_COLUMNS)


def refresh_index(events: MonthlyTable, landed: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply the topic records that the table has not taken in yet, and report what each day brought.

    The table keeps the greatest offset applied for each partition, so a later call goes on exactly there, be it
    in the middle of a day, and a repeated call changes nothing. A valid record replaces the row of its id;
    the greatest offset of the latest day wins. Several waiting days are merged in one pass, which
    gives the same table and the same report as a merge per day. Invalid records are stored with a reason.

    Returns per day with new records: ``n_records``, ``n_invalid``, ``n_new`` ids, ``n_replaced`` ids and
    ``n_events``, the rows of the table after that day.
    """
    before = events.read().select(*INDEX_COLUMNS) if events.exists() else landed.select(*INDEX_COLUMNS)
    applied = events.noted("applied_offsets") or {}
    if applied:
        known = F.create_map(*[F.lit(x) for p, o in applied.items() for x in (int(p), int(o))])
        messages = messages.where(F.col("topic_offset") > F.coalesce(F.try_element_at(known, F.col("topic_partition")), F.lit(-1)))
    parsed = msg_ops.parse_messages(msg_ops.distinct_records(messages))
    decoded = parsed.select(
        *msg_ops.RECORD_KEY, "msg_key", "reason", utc_date("msg_time").alias("run_date"), *msg_ops.decoded_fields(F.col("_v"))
    )
    records = stored(msg_ops.enrich(decoded).drop("event_ts"), "refresh_records")
    valid = records.where(F.col("reason").isNull())

    daily = records.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_records"), F.count("reason").alias("n_invalid")
    )
    ids = valid.select("id", "run_date").distinct()
    ids = ids.withColumn("_first", F.col("run_date") == F.min("run_date").over(Window.partitionBy("id")))
    ids = ids.join(before.select("id", F.lit(True).alias("_stored")), "id", "left")
    new = F.col("_first") & F.col("_stored").isNull()
    changed = ids.groupBy("run_date").agg(F.count_if(new).alias("n_new"), F.count_if(~new).alias("n_replaced"))
    # One row per day from here on.
    so_far = F.sum("n_new").over(Window.orderBy("run_date"))
    report = daily.join(changed, "run_date", "left").na.fill(0, ["n_new", "n_replaced"]).select(
        "run_date", "n_records", "n_invalid", "n_new", "n_replaced", (so_far + before.count()).alias("n_events")
    )
    report = stored(report, "refresh_report")  # before the table changes

    offsets = records.groupBy("topic_partition").agg(F.max("topic_offset").alias("last")).collect()
    if offsets:
        stored(records.where(F.col("reason").isNotNull()).select(*msg_ops.RECORD_KEY, "msg_key", "reason", "run_date"), "quarantine")
        arrived = valid.withColumn("_arrival", F.struct("run_date", "topic_offset"))
        now = applied | {str(r.topic_partition): r.last for r in offsets}
        if events.exists():
            events.merge(arrived, "_arrival", applied_offsets=now)
        else:
            events.create(upsert(before, arrived, "id", "_arrival", INDEX_COLUMNS), applied_offsets=now)
    return report


def daily_index_refresh(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Bring the catalogue table ``table`` (a new one by default) up to date with the topic and report what each
    day added and replaced."""
    return refresh_index(MonthlyTable(spark, table), load_index(spark, data_dir), load_messages(spark, data_dir))


def create_event_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store every landed event in a typed table by month, in place of whatever the catalogue table ``table`` (a
    new one by default) held before, and return it."""
    return MonthlyTable(spark, table).create(load_index(spark, data_dir))


# --- landed feed responses --------------------------------------------------------------------


def read_feed_features_of(pages: DataFrame) -> DataFrame:
    return feed_ops.raw_features(feed_ops.explode_features(feed_ops.parse_pages(pages)))


def read_feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature of every readable page, before flattening or defaults."""
    return read_feed_features_of(load_feed_pages(spark, data_dir))


def normalize_features_of(pages: DataFrame) -> DataFrame:
    return feed_ops.flatten_features(feed_ops.explode_features(feed_ops.parse_pages(pages)))


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid feature occurrence flattened to the twenty event fields with defaults."""
    return normalize_features_of(load_feed_pages(spark, data_dir))


def invalid_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the feed ingest."""
    return feed_ops.invalid_items(feed_ops.parse_pages(load_feed_pages(spark, data_dir)))


@dataclass
class FeedIngest:
    table: DataFrame
    quarantine: DataFrame


def feed_ingest_from_items(items: DataFrame) -> FeedIngest:
    """Stored rows and quarantine from the items of one parse (see ``feed_items``): one row per
    id, the occurrence from the greatest page, then the last in that page, as a whole row."""
    valid = items.where(F.col("reason").isNull())
    latest = latest_per_key(valid, "id", ["page_id", "position"])
    quarantine = items.where(F.col("reason").isNotNull()).select("page_id", "position", "feature_id", "reason")
    return FeedIngest(feed_ops.stored_rows(latest), quarantine)


def ingest_feed_of(pages: DataFrame) -> FeedIngest:
    return feed_ingest_from_items(feed_ops.feed_items(feed_ops.parse_pages(pages)))


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed feed pages into a new keyed table below the shared folder, with its
    quarantine beside it, and return the table read back. Bodies are parsed once into an items
    table written to the shared folder (which also cuts the lineage); the keyed table and the
    quarantine are both read from it. Reruns write identical tables."""
    out = new_output_dir(spark, "feed_ingest")
    pages = load_feed_pages(spark, data_dir)
    feed_ops.feed_items(feed_ops.parse_pages(pages)).write.mode("errorifexists").parquet(f"{out}/items")
    result = feed_ingest_from_items(spark.read.parquet(f"{out}/items"))
    result.quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    path = write_table(result.table, f"{out}/quake_index")
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def publish_feed(pages: DataFrame, out: str) -> DataFrame:
    """Publish every event of the landed GeoJSON documents to the topic below ``out``, repeated
    events included, and return the messages with the page and position they come from.

    History is published in full before anything live. Unreadable documents and features that
    cannot be stored go to the quarantine beside the topic, each with its reason.
    """
    spark, origin = pages.sparkSession, ["page_id", "position"]
    historic = F.col("phase").eqNullSafe("history")
    for part, chosen in (("1-history", historic), ("2-live", ~historic)):
        landed = pages.where(chosen & (F.col("http_status") == feed_ops.OK))
        items_path = write_table(feed_ops.feed_items(feed_ops.parse_pages(landed)), f"{out}/items/{part}")
        items = spark.read.parquet(items_path)
        refused = items.where(F.col("reason").isNotNull()).select(*origin, "feature_id", "reason")
        write_table(refused, f"{out}/quarantine/{part}")
        write_messages(to_messages(items.where(F.col("reason").isNull()), keep=origin), f"{out}/topic/{part}")
    return spark.read.schema("page_id bigint, position int, msg_key string, msg_value string").json(f"{out}/topic/*")


def collect_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector over the landed feed responses and return the fields of each message as a
    consumer of the topic reads them, times as text."""
    messages = publish_feed(load_feed_pages(spark, data_dir), new_output_dir(spark, "collector"))
    fields = ", ".join(
        f"{name} {'string' if name in ('time', 'updated') else kind.simpleString()}" for name, kind in EVENT_FIELDS
    )
    return messages.select("page_id", "position", "msg_key", F.from_json("msg_value", fields).alias("_event")).select(
        "page_id", "position", "msg_key", "_event.*"
    )


def lost_poll_windows_of(pages: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Failed live polls (status other than 200) whose time window no successful live page
    covers: the windows whose events the feed ingest may have missed.

    Coverage is an interval-containment test done as a bucketed equi-join: each successful
    window is listed under every time bucket it touches, each failed window under the bucket of
    its start, and only pairs sharing a bucket are compared. No failed window is compared with
    every page.
    """
    live = feed_ops.parse_pages(pages.where(F.col("phase") == "live"))
    failed = live.where(F.col("page_reason").isNotNull()).select(
        "page_id", "requested_at", "http_status", "range_start", "range_end"
    )

    def bucket(ts):
        return F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds)).cast("bigint")

    ok = live.where(F.col("page_reason").isNull()).select(
        F.col("page_id").alias("_by"),
        F.col("range_start").alias("_s"),
        F.col("range_end").alias("_e"),
        F.explode(F.sequence(bucket(F.col("range_start")), bucket(F.col("range_end")))).alias("_b"),
    )
    starts = failed.select("page_id", "range_start", "range_end", bucket(F.col("range_start")).alias("_b"))
    covered = (
        starts.join(ok, "_b")
        .where((F.col("_s") <= F.col("range_start")) & (F.col("_e") >= F.col("range_end")))
        .select("page_id")
        .distinct()
    )
    lost = failed.join(covered, "page_id", "left_anti")
    return lost.select(
        "page_id", "requested_at", "http_status", "range_start", "range_end",
        ((F.unix_micros("range_end") - F.unix_micros("range_start")) / F.lit(60_000_000.0)).alias("minutes"),
    )


def lost_poll_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_poll_windows_of(load_feed_pages(spark, data_dir))


LOST_POLL_WINDOWS_SQL = """
WITH p AS (
  SELECT *, http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS readable
  FROM feed_pages WHERE phase = 'live'
)
SELECT f.page_id, f.requested_at, f.http_status, f.range_start, f.range_end,
       (epoch_us(f.range_end) - epoch_us(f.range_start)) / 60000000.0 AS minutes
FROM p f
WHERE NOT f.readable
  AND NOT EXISTS (SELECT 1 FROM p s WHERE s.readable
                  AND s.range_start <= f.range_start AND s.range_end >= f.range_end)
"""


# --- the stored table -------------------------------------------------------------------------


def read_index_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the stored table without ``location``, with "" read as null."""
    load_index(spark, data_dir)
    return read_table(spark, table_path(data_dir, "quake_index"), INDEX_SCHEMA, exclude=["location"])


READ_INDEX_PROJECTION_SQL = """
SELECT id, nullif(magnitude, NULL) AS magnitude, nullif(place, '') AS place, time, updated,
       nullif(type, '') AS type, nullif(title, '') AS title, nullif(status, '') AS status, tsunami, sig,
       nullif(net, '') AS net, nst, dmin, rms, gap, nullif(mag_type, '') AS mag_type, longitude, latitude, depth,
       nullif(url, '') AS url, nullif(severity, '') AS severity
FROM quake_index
"""


def export_index_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump every stored event as JSON records and return the dump read back with the table's
    own schema."""
    path = export_table(load_index(spark, data_dir), new_output_dir(spark, "export"))
    return read_json(spark, path, INDEX_SCHEMA)


def publish_messages_of(events: DataFrame) -> DataFrame:
    return to_messages(events)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored event as a keyed JSON message (to files here; ``write_messages``
    also takes a Kafka target) and return the messages read back."""
    msgs = publish_messages_of(load_index(spark, data_dir))
    path = write_messages(msgs, new_output_dir(spark, "messages"))
    return spark.read.schema("msg_key string, msg_value string").json(path)
