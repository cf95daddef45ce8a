"""Analyses of the whole catalogue and the history of events, against slow versions of the same rules."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seiscope.operators import messages as msg_ops
from seiscope.operators.ordered import running_totals
from seiscope.plans import history, profiles
from seiscope.plans.analyses import top_regions
from seiscope.plans.common import load_index, load_messages
from seiscope.schema import EVENT_COLUMNS

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return load_index(spark, data_dir).collect()


def test_running_totals_over_groups_ties_and_nulls(spark):
    rows = [(g, k % 7 if k % 5 else None, k) for g in ("a", "b", None) for k in range(200)]
    df = spark.createDataFrame(rows, "g string, k int, n int").repartition(5)
    found = running_totals(df, ["k", "n"], {"row": F.lit(1), "total": F.col("n")}, ["g"]).collect()
    for g in ("a", "b", None):
        mine = sorted((r for r in found if r.g == g), key=lambda r: r.row)
        assert [(r.k, r.n) for r in mine] == sorted(((k, n) for h, k, n in rows if h == g), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        assert [r.row for r in mine] == list(range(1, 201))
        assert [r.total for r in mine] == [sum(r.n for r in mine[: i + 1]) for i in range(200)]


def adaptive_cells(points, most, levels, level=0, south=-90.0, west=-180.0):
    """Quarter a cell until it is small enough."""
    if not points:
        return []
    if len(points) <= most or level == levels:
        return [(level, south, west, len(points), max((m for _, _, m in points if m is not None), default=None))]
    height, width = 180 / 2 ** (level + 1), 360 / 2 ** (level + 1)
    parts = defaultdict(list)
    for lat, lon, m in points:
        parts[lat >= south + height, lon >= west + width].append((lat, lon, m))
    return [c for (n, e), some in parts.items() for c in adaptive_cells(some, most, levels, level + 1, south + n * height, west + e * width)]


def test_versions_against_replaying_the_topic(spark, data_dir):
    messages = load_messages(spark, data_dir)
    parsed = msg_ops.parse_messages(msg_ops.distinct_records(messages)).where("reason is null")
    records = parsed.select("msg_time", "topic_offset", *msg_ops.decoded_fields(F.col("_v"))).collect()
    by_time = defaultdict(list)
    for r in records:
        by_time[r.msg_time].append(r)
    table, versions = {}, defaultdict(list)
    middle = sorted(by_time)[len(by_time) // 2]
    for moment in sorted(by_time):
        changed = set()
        for r in by_time[moment]:
            if r.id not in table or r.topic_offset > table[r.id].topic_offset:
                table[r.id] = r
                changed.add(r.id)
        for i in changed:
            if not versions[i] or versions[i][-1][1] != table[i][2:]:
                versions[i].append((moment, table[i][2:]))
        if moment == middle:
            stood = {i: r[2:] for i, r in table.items()}
    found = history.event_versions(spark, data_dir)
    rows = sorted(found.collect(), key=lambda r: (r.id, r.version))
    got = defaultdict(list)
    for r in rows:
        got[r.id].append((r.valid_from, tuple(r[c] for c in EVENT_COLUMNS)))
        assert r.version == len(got[r.id])
        assert r.valid_to == (versions[r.id][r.version][0] if r.version < len(versions[r.id]) else None)
    assert got == versions
    assert {r.id: tuple(r) for r in history.as_of(found, middle).collect()} == stood
    asked = found.select("id", F.lit(middle).alias("at")).distinct()
    assert {r.id: r.event and (r.id, *r.event[1:]) for r in history.as_of_each(asked, found, "at").collect()} == {i: stood.get(i) for i in got}


def test_profile_scans_the_events_once(spark, data_dir, capsys):
    stored_events = load_index(spark, data_dir)
    profiles.profile_counts(stored_events).explain("formatted")
    assert capsys.readouterr().out.count(") Scan parquet") == 1
    profile = profiles.distribution_profile_of(stored_events)
    for result in (profile.by_type, profile.depth_ranges, profile.global_percentiles):
        assert not set(result.inputFiles()) & set(stored_events.inputFiles())
    assert profile.depth_ranges.collect() == profiles.depth_range_buckets(spark, data_dir).collect()
    assert profile.global_percentiles.collect() == profiles.magnitude_percentiles_global(spark, data_dir).collect()
