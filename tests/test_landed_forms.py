"""Tables that land as several part files, and records with impossible times or trailing text (all made up)."""

from pyspark.sql import functions as F

from seiscope.operators.messages import invalid_messages
from seiscope.plans.ingest import lost_poll_windows
from seiscope.schema import MESSAGE_SCHEMA
from seiscope.streaming.feed_stream import live_feed_stream
from seiscope.streaming.topic_stream import drain_count, ingest_topic_stream


def test_streams_read_part_files(spark, small_dir, scratch):
    for name in ("quake_messages", "feed_pages"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (ingest_topic_stream, live_feed_stream, drain_count):
        n = job(spark, small_dir).count()
        assert n > 0 and job(spark, scratch).count() == n


def test_impossible_times_and_trailing_text(spark):
    event = '{"id": "zz1", "time": %s, "updated": "2025-03-01T00:00:00Z", "longitude": 1.0, "latitude": 2.0, "depth": 3.0}'
    values = [event % '"2025-03-01T01:02:03Z"', event % "10000000000000000", event % '"12:30:00"', event % "1740000000000" + " xyz"]
    rows = [(0, i, "zz1", v, None) for i, v in enumerate(values)]
    got = invalid_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("topic_offset").collect()
    assert [(r.topic_offset, r.reason) for r in got] == [(1, "bad_time"), (2, "bad_time"), (3, "bad_json")]


def test_unreadable_pages_cover_no_window(spark, data_root):
    assert lost_poll_windows(spark, f"{data_root}/sf0.1").select(F.count("*")).first()[0] == 10
