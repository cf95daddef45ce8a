"""Exports checked by exact round trips against the stored table."""

import datetime as dt
import json

import pytest

from seiscope.plans import ingest
from seiscope.plans.common import load_index
from seiscope.schema import EVENT_COLUMNS, INDEX_COLUMNS


def _rows(df, cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_json_export_round_trip(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert _rows(ingest.export_index_json(spark, data_dir), INDEX_COLUMNS) == _rows(load_index(spark, data_dir), INDEX_COLUMNS)


def _iso(ts):
    if ts is None:
        return None
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    return text + ("Z" if ts.microsecond == 0 else f".{ts.microsecond:06d}Z")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_published_messages_parse_back(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    table = {r["id"]: r for r in load_index(spark, data_dir).collect()}
    msgs = ingest.publish_messages(spark, data_dir).collect()
    assert len(msgs) == len(table)
    for m in msgs:
        doc = json.loads(m.msg_value)
        assert list(doc) == EVENT_COLUMNS
        row = table[doc["id"]]
        assert m.msg_key == (row["id"] or None)
        for c in EVENT_COLUMNS:
            want = _iso(row[c]) if isinstance(row[c], dt.datetime) else row[c]
            assert doc[c] == want, (c, doc[c], want)


def test_fallback_validation_and_batch_outputs(spark, data_root, scratch):
    import os

    from seiscope.plans.analyses import load_events_for_analysis, run_batch_analyses
    from seiscope.sources.sinks import export_table
    from seiscope.sources.tables import ValidationError

    data_dir = f"{data_root}/sf0.001"
    export = export_table(load_index(spark, data_dir), f"{scratch}/export")
    # An unreadable primary (made-up text in place of a table) falls back to the JSON export.
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as fh:
        fh.write("not a parquet file")
    events = load_events_for_analysis(spark, f"{scratch}/broken", export)
    assert events.count() == load_index(spark, data_dir).count()
    # An empty but readable primary fails validation and does not fall back.
    load_index(spark, data_dir).limit(0).write.parquet(f"{scratch}/empty")
    with pytest.raises(ValidationError):
        load_events_for_analysis(spark, f"{scratch}/empty", export)
    from seiscope.sources.tables import validate

    with pytest.raises(ValidationError):
        validate(load_index(spark, data_dir).drop("depth"), ["magnitude", "depth"])

    stats, out = run_batch_analyses(events, f"{scratch}/run")
    for name in ["global_stats", "top_regions", "daily_activity", "depth_band_stats", "mag_type_stats"]:
        assert spark.read.json(f"{out.analyses[name]}/json").count() > 0
        assert spark.read.option("header", True).csv(f"{out.analyses[name]}/csv").count() > 0
    assert spark.read.json(out.correlation).columns == ["pearson"]


def test_suite_records_errors_and_goes_on(spark, data_root, scratch):
    from seiscope.operators.text import Analyzer
    from seiscope.plans import suite
    from seiscope.plans.common import load_stop_words

    data_dir = f"{data_root}/sf0.001"
    events = load_index(spark, data_dir)
    analyzer = Analyzer.from_table(load_stop_words(spark, data_dir))

    def failing(events, analyzer):
        raise RuntimeError("made-up failure for the test")

    queries = {"ranked_search": suite.STANDING_QUERIES["ranked_search"], "broken": failing,
               "weekly_timeline": suite.STANDING_QUERIES["weekly_timeline"]}
    report = {r[0]: r[1:] for r in suite.run_suite(events, analyzer, f"{scratch}/suite", queries)}
    assert report["broken"] == ("error", None, None)
    assert report["ranked_search"][0] == "ok" and report["ranked_search"][2] <= 15
    assert report["weekly_timeline"] == ("ok", events.count(), 0)
    assert spark.read.json(f"{scratch}/suite/ranked_search/hits").count() == report["ranked_search"][2]
