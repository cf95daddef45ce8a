import math

import pytest
from pyspark.sql import functions as F

from seiscope.operators.upsert import latest_per_key
from seiscope.plans.common import load_messages
from seiscope.plans.ingest import topic_changes
from seiscope.plans.timelines import weekly_timeline_of
from seiscope.streaming import timeline
from seiscope.streaming.sources import message_stream
from seiscope.streaming.timeline import current_timeline, run_timeline


def same(a, b) -> bool:
    return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


@pytest.mark.parametrize("folder,batches", [("sf0.001", 1), ("sf0.001", 3), ("odd", 4)])
def test_any_split_gives_the_timeline_of_the_table(spark, data_root, scratch, folder, batches):
    messages = load_messages(spark, f"{data_root}/{folder}")
    events = latest_per_key(topic_changes(messages), "id", ["topic_offset"])
    want = weekly_timeline_of(events).collect()
    # Records are dealt by their offset, so that newer versions arrive both before and after older ones.
    for i in range(batches):
        part = messages.where(F.pmod("topic_offset", F.lit(batches)) == i)
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        run_timeline(message_stream(spark, f"{scratch}/topic", "*.parquet", max_files_per_trigger=1, recursive=True), f"{scratch}/out").awaitTermination()
    got = current_timeline(spark, f"{scratch}/out").collect()
    assert [r.week for r in got] == [r.week for r in want]
    for g, w in zip(got, want):
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)


def test_ids_that_share_a_group_keep_their_own_records(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(timeline, "ID_GROUPS", 3)
    test_any_split_gives_the_timeline_of_the_table(spark, data_root, scratch, "sf0.001", 3)
