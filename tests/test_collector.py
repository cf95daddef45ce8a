"""The collector: landed feed documents published to the topic, checked against Python's json."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from seiscope.functions.json import geojson_features
from seiscope.plans.ingest import collect_feed_to_topic, publish_feed
from seiscope.schema import FEED_PAGE_SCHEMA

TEXTS = {"place": "", "title": "", "status": "", "net": "", "url": "", "type": "earthquake", "tsunami": 0, "sig": 0}


def is_time(ms):
    return type(ms) in (int, float) and -62_135_596_800_000 <= ms <= 253_402_300_799_999


def as_text(ms):
    when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return when.isoformat(timespec="microseconds" if when.microsecond else "seconds") + "Z"


def expected(data_dir):
    for page_id, body in duckdb.sql(
        f"SELECT page_id, body FROM '{data_dir}/feed_pages.parquet' WHERE http_status = 200"
    ).fetchall():
        try:
            document = json.loads(body or "")
        except ValueError:
            continue
        for position, feature in enumerate(document.get("features") or [] if isinstance(document, dict) else []):
            about, at = feature.get("properties") or {}, (feature.get("geometry") or {}).get("coordinates") or []
            if not feature.get("id") or not is_time(about.get("time")) or not is_time(about.get("updated")):
                continue
            if len(at) < 3 or any(type(c) not in (int, float) for c in at[:3]):
                continue
            yield (page_id, position), {
                "msg_key": feature["id"], "id": feature["id"], "magnitude": about.get("mag"),
                "mag_type": about.get("magType", ""), "time": as_text(about["time"]), "updated": as_text(about["updated"]),
                **{name: about.get(name) for name in ("nst", "dmin", "rms", "gap")},
                **{name: about.get(name, default) for name, default in TEXTS.items()},
                **dict(zip(("longitude", "latitude", "depth"), at)),
            }


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_messages_match_python_json(spark, data_root, folder):
    rows = [r.asDict() for r in collect_feed_to_topic(spark, f"{data_root}/{folder}").collect()]
    got = {(r.pop("page_id"), r.pop("position")): r for r in rows}
    assert len(got) == len(rows) > 0
    assert got == dict(expected(f"{data_root}/{folder}"))


def pages_of(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, phase string, http_status int, body string")
    return pages.select(*[
        F.col(f.name) if f.name in pages.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_PAGE_SCHEMA
    ])


def test_refused_items_have_reasons_and_nulls_are_written(spark, scratch):
    # Made-up documents.
    good = {"id": "zz1", "properties": {"mag": None, "time": 0, "updated": 1}, "geometry": {"coordinates": [1, 2, 3]}}
    body = json.dumps({"features": [good, {**good, "id": ""}, good]})
    rows = [(1, "live", 200, body), (2, "history", 200, body), (3, "live", 200, '{"features": ['), (4, "live", 503, None)]
    messages = publish_feed(pages_of(spark, rows), f"{scratch}/run").collect()
    assert sorted((m.page_id, m.position) for m in messages) == [(1, 0), (1, 2), (2, 0), (2, 2)]
    assert all('"magnitude":null' in m.msg_value for m in messages)
    refused = spark.read.parquet(f"{scratch}/run/quarantine/*").collect()
    assert {(r.page_id, r.position, r.reason) for r in refused} == {
        (1, 1, "missing_id"), (2, 1, "missing_id"), (3, -1, "bad_body")
    }


def test_features_parsed_one_by_one_are_the_same(spark):
    text = '{"type": "FeatureCollection", "features": [{"id": "é", "n": 1.5, "b": null}, null, {"id": [1, {}]}]}'
    rows = spark.createDataFrame([(text,)], "text string").select("text", F.try_parse_json("text").alias("parsed"))
    too_long = F.try_parse_json(F.lit("{"))  # null, as for a text that is too long for one variant
    whole, single = (
        rows.select(F.posexplode(geojson_features(F.col("text"), parsed)).alias("i", "f")).select("i", F.to_json("f")).collect()
        for parsed in (F.col("parsed"), too_long)
    )
    assert [r[1] for r in whole][::2] == [r[1] for r in single][::2] and len(single) == 3
