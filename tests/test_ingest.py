"""Decoding, quarantine, defaults, upserts and stream replay on made-up records."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from seiscope.operators import feed as feed_ops
from seiscope.operators import messages as msg_ops
from seiscope.plans import ingest
from seiscope.schema import FEED_PAGE_SCHEMA, INDEX_COLUMNS, MESSAGE_SCHEMA
from seiscope.streaming.keyed import KeyedChangeLog
from seiscope.streaming.sources import message_stream
from seiscope.streaming.topic_stream import ARRIVAL, CHANGE_SCHEMA, run_topic_ingest


def event(eid, **over):
    base = {
        "id": eid, "magnitude": 3.1, "place": "10 km N of Testville", "time": "2025-09-05T01:18:10.114000Z",
        "updated": "2025-09-06T00:00:00Z", "type": "earthquake", "title": "M 3.1 - 10 km N of Testville",
        "status": "reviewed", "tsunami": 0, "sig": 150, "net": "tx", "nst": 12, "dmin": 0.5, "rms": 0.2,
        "gap": 90.0, "mag_type": "ml", "longitude": -150.5, "latitude": 60.25, "depth": 12.0, "url": "u",
    }
    base.update(over)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


# Made-up topic records, including deliberately broken ones.
MESSAGES = [
    (0, 0, "a", event("a")),
    (0, 0, "a", event("a")),  # a delivered copy
    (0, 1, "b", event("b", time=1757035090114, type=...)),  # epoch ms, no type key
    (0, 2, None, None),
    (0, 3, "c", '{"id": "c", "time": '),
    (0, 4, "d", "[1, 2]"),
    (0, 5, None, event("")),
    (1, 0, "e", event(5)),
    (1, 1, "f", event("f", time=...)),
    (1, 2, "g", event("g", updated="not a time")),
    (1, 3, "h", event("h", depth=None)),
    (1, 4, "i", event("i", longitude="12.5")),
    (1, 5, "a2", event("a2", magnitude=None, extra_key=1, time="2025-09-05")),
    (0, 6, "a", event("a", magnitude=4.4, updated="2025-09-01T00:00:00Z", gap=None)),
]
MSG_SCHEMA = "topic_partition int, topic_offset bigint, msg_key string, msg_value string"


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame(MESSAGES, MSG_SCHEMA).withColumn("msg_time", F.current_timestamp())


def test_quarantine_reasons(messages):
    got = {(r.topic_partition, r.topic_offset): r.reason for r in msg_ops.invalid_messages(messages).collect()}
    assert got == {
        (0, 2): "null_value", (0, 3): "bad_json", (0, 4): "bad_json", (0, 5): "missing_id",
        (1, 0): "missing_id", (1, 1): "bad_time", (1, 2): "bad_time", (1, 3): "bad_coordinates",
        (1, 4): "bad_coordinates",
    }


def test_decode_types_and_times(messages):
    rows = {(r.topic_partition, r.topic_offset): r for r in msg_ops.decode_messages(messages).collect()}
    assert sorted(rows) == [(0, 0), (0, 1), (0, 6), (1, 5)]
    assert rows[(0, 1)].time.isoformat() == "2025-09-05T01:18:10.114000" and rows[(0, 1)].type is None
    assert rows[(1, 5)].time.isoformat() == "2025-09-05T00:00:00" and rows[(1, 5)].magnitude is None


def test_upsert_by_arrival_and_stale_report(spark, messages):
    current = spark.createDataFrame([], CHANGE_SCHEMA).select(*INDEX_COLUMNS)
    merged = {r.id: r for r in ingest.merge_topic_into_index_of(current, messages).collect()}
    assert merged["a"].magnitude == 4.4 and merged["a"].gap is None and merged["a"].severity == "light"
    stale = {r.id: (r.n_records, r.winner_offset) for r in ingest.stale_overwrites_of(messages).collect()}
    assert stale == {"a": (2, 6)}


# Made-up feed pages: a good page with defaults to fill, a failed poll, an HTML body, a body
# without features, and broken features.
FEATURES = [
    {"id": "f1", "properties": {"mag": 2.5, "time": 1757035090114, "updated": 1757035090999, "place": "X"}, "geometry": {"coordinates": [1.0, 2.0, 3.0]}},
    {"id": "f2", "properties": {"mag": None, "time": 1757035090000, "updated": 1757035090000, "type": None, "magType": "ml", "tsunami": 1, "nst": 7}, "geometry": {"coordinates": [0, 0, -1.5]}},
    {"properties": {"time": 1, "updated": 1}, "geometry": {"coordinates": [1, 2, 3]}},
    {"id": "f4", "properties": {"time": "2025-01-01", "updated": 1}, "geometry": {"coordinates": [1, 2, 3]}},
    {"id": "f5", "properties": {"time": 1, "updated": 1}, "geometry": {"coordinates": [1, 2]}},
]
PAGES = [
    (1, "history", 200, json.dumps({"type": "FeatureCollection", "features": FEATURES})),
    (2, "live", 500, None),
    (3, "live", 200, "<html>busy</html>"),
    (4, "live", 200, json.dumps({"type": "FeatureCollection", "metadata": {}})),
    (5, "live", 200, json.dumps({"features": [dict(FEATURES[0], properties=dict(FEATURES[0]["properties"], mag=3.5))]})),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = spark.createDataFrame(PAGES, "page_id bigint, phase string, http_status int, body string")
    ts = F.lit("2026-01-27T00:00:00Z").cast("timestamp")
    return rows.select(
        "page_id", ts.alias("requested_at"), "phase", ts.alias("range_start"), ts.alias("range_end"),
        F.lit(1.0).alias("min_magnitude"), "http_status", "body",
    ).select(*[f.name for f in FEED_PAGE_SCHEMA.fields])


def test_feed_quarantine(pages):
    got = {(r.page_id, r.position): (r.feature_id, r.reason) for r in feed_ops.invalid_items(feed_ops.parse_pages(pages)).collect()}
    assert got == {
        (2, -1): (None, "http_error"), (3, -1): (None, "bad_body"),
        (1, 2): (None, "missing_id"), (1, 3): ("f4", "bad_time"), (1, 4): ("f5", "bad_coordinates"),
    }


def test_feed_defaults_and_nulls(pages):
    flat = {(r.page_id, r.position): r for r in ingest.normalize_features_of(pages).collect()}
    assert sorted(flat) == [(1, 0), (1, 1), (5, 0)]
    f1, f2 = flat[(1, 0)], flat[(1, 1)]
    assert (f1.type, f1.mag_type, f1.tsunami, f1.sig, f1.nst, f1.title) == ("earthquake", "", 0, 0, None, "")
    assert (f2.type, f2.mag_type, f2.tsunami, f2.magnitude, f2.depth) == (None, "ml", 1, None, -1.5)
    assert f1.time.isoformat() == "2025-09-05T01:18:10.114000"


def test_feed_ingest_keeps_greatest_page(pages):
    table = {r.id: r for r in ingest.ingest_feed_of(pages).table.collect()}
    assert table["f1"].magnitude == 3.5 and table["f1"].severity == "light"
    assert table["f2"].location.lat == 0.0 and table["f2"].severity is None


def _write_messages(spark, rows, path):
    spark.createDataFrame(rows, MSG_SCHEMA).withColumn("msg_time", F.current_timestamp()).select(
        *[f.name for f in MESSAGE_SCHEMA.fields]
    ).coalesce(1).write.parquet(path)


def test_stream_resumes_and_replay_changes_nothing(spark, scratch):
    src = f"{scratch}/topic"
    _write_messages(spark, MESSAGES[:7], f"{src}/part-1")
    table_path, ckpt = f"{scratch}/table", f"{scratch}/ckpt"

    def run(checkpoint):
        stream = message_stream(spark, src, file_glob="*.parquet", recursive=True)
        run_topic_ingest(stream, table_path, checkpoint).awaitTermination()
        return {r.id: r for r in KeyedChangeLog(table_path, "id", ARRIVAL).table(spark, CHANGE_SCHEMA, INDEX_COLUMNS).collect()}

    first = run(ckpt)
    assert set(first) == {"a", "b"} and first["a"].magnitude == 3.1
    _write_messages(spark, MESSAGES[7:], f"{src}/part-2")
    second = run(ckpt)
    assert set(second) == {"a", "b", "a2"} and second["a"].magnitude == 4.4
    again = run(ckpt)
    assert again == second
    replayed = run(f"{scratch}/ckpt-replay")
    assert replayed == second


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _is_time(v):
    if _is_number(v):
        return True
    if isinstance(v, str):
        try:
            dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
            return True
        except ValueError:
            return False
    return False


def _message_reason(value):
    if value is None:
        return "null_value"
    try:
        doc = json.loads(value)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "bad_json"
    if not isinstance(doc.get("id"), str) or doc["id"] == "":
        return "missing_id"
    if not (_is_time(doc.get("time")) and _is_time(doc.get("updated"))):
        return "bad_time"
    if not all(_is_number(doc.get(c)) for c in ("longitude", "latitude", "depth")):
        return "bad_coordinates"
    return None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_topic_quarantine_matches_python_json(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duckdb.sql(
        f"SELECT DISTINCT topic_partition, topic_offset, msg_value FROM '{data_dir}/quake_messages.parquet'"
    ).fetchall()
    want = {(p, o): r for p, o, v in rows if (r := _message_reason(v))}
    got = {(r.topic_partition, r.topic_offset): r.reason for r in ingest.invalid_messages(spark, data_dir).collect()}
    assert got == want


def _feature_reason(f):
    if not isinstance(f, dict) or not isinstance(f.get("id"), str) or f["id"] == "":
        return "missing_id"
    props = f.get("properties") if isinstance(f.get("properties"), dict) else {}
    if not (_is_number(props.get("time")) and _is_number(props.get("updated"))):
        return "bad_time"
    geom = f.get("geometry") if isinstance(f.get("geometry"), dict) else {}
    coords = geom.get("coordinates")
    if not isinstance(coords, list) or len(coords) < 3 or not all(_is_number(c) for c in coords[:3]):
        return "bad_coordinates"
    return None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_feed_quarantine_and_defaults_match_python_json(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = duckdb.sql(f"SELECT page_id, http_status, body FROM '{data_dir}/feed_pages.parquet'").fetchall()
    want_bad, want_type = {}, {}
    for page_id, status, body in pages:
        if status != 200:
            want_bad[(page_id, -1)] = "http_error"
            continue
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            want_bad[(page_id, -1)] = "bad_body"
            continue
        feats = doc.get("features")
        for pos, f in enumerate(feats if isinstance(feats, list) else []):
            reason = _feature_reason(f)
            if reason:
                want_bad[(page_id, pos)] = reason
            else:
                props = f["properties"]
                want_type[(page_id, pos)] = props.get("type", "earthquake") if "type" in props else "earthquake"
    got_bad = {(r.page_id, r.position): r.reason for r in ingest.invalid_feed_items(spark, data_dir).collect()}
    assert got_bad == want_bad
    got_type = {(r.page_id, r.position): r.type for r in ingest.normalize_features(spark, data_dir).collect()}
    assert got_type == want_type


def test_geojson_files_and_typed_table(spark, scratch):
    from seiscope.schema import INDEX_SCHEMA
    from seiscope.sources.tables import create_table, read_geojson

    # Made-up feed files: one collection with two features, one without features, one broken.
    with open(f"{scratch}/a.json", "w") as fh:
        json.dump({"type": "FeatureCollection", "features": FEATURES[:2]}, fh)
    with open(f"{scratch}/b.json", "w") as fh:
        json.dump({"type": "FeatureCollection"}, fh)
    with open(f"{scratch}/c.json", "w") as fh:
        fh.write('{"features": [')
    rows = read_geojson(spark, f"{scratch}/*.json").collect()
    assert sorted(r.position for r in rows) == [0, 1]
    events = spark.createDataFrame(
        [("x1", "2.5", "2025-09-05T01:18:10Z"), ("x2", "bad", "2025-10-01T00:00:00Z")],
        "id string, magnitude string, time string",
    )
    path = create_table(events, f"{scratch}/table", INDEX_SCHEMA)
    back = {r.id: (r.magnitude, r.month) for r in spark.read.parquet(path).collect()}
    assert back == {"x1": (2.5, dt.date(2025, 9, 1)), "x2": (None, dt.date(2025, 10, 1))}


def test_live_feed_stream_restarts_without_skips_or_repeats(spark, scratch):
    from seiscope.streaming.feed_stream import ARRIVAL as FEED_ARRIVAL
    from seiscope.streaming.feed_stream import LIVE_COLUMNS, LIVE_SCHEMA, run_live_feed

    src = f"{scratch}/pages"
    ts = F.lit("2026-01-27T00:00:00Z").cast("timestamp")

    def land(rows, name):
        df = spark.createDataFrame(rows, "page_id bigint, phase string, http_status int, body string")
        df.select(
            "page_id", ts.alias("requested_at"), "phase", ts.alias("range_start"), ts.alias("range_end"),
            F.lit(1.0).alias("min_magnitude"), "http_status", "body",
        ).coalesce(1).write.parquet(f"{src}/{name}")

    def run():
        stream = spark.readStream.schema(FEED_PAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        run_live_feed(stream, f"{scratch}/table", f"{scratch}/ckpt", available_now=True).awaitTermination()
        table = KeyedChangeLog(f"{scratch}/table", "id", FEED_ARRIVAL).table(spark, LIVE_SCHEMA, LIVE_COLUMNS)
        return {r.id: r.magnitude for r in table.collect()}

    land([PAGES[0], PAGES[1]], "a")
    # page 1 is a history page and page 2 a failed poll: nothing live yet
    assert run() == {}
    land([PAGES[4], (6, "live", 200, PAGES[0][3])], "b")
    assert run() == {"f1": 2.5}
    assert run() == {"f1": 2.5}


def test_drain_counts_each_record_once(spark, scratch):
    from seiscope.streaming.topic_stream import drain_count_of

    src = f"{scratch}/topic"
    _write_messages(spark, MESSAGES[:7], f"{src}/part-1")
    _write_messages(spark, MESSAGES[:3] + MESSAGES[7:], f"{src}/part-2")
    stream = message_stream(spark, src, file_glob="*.parquet", recursive=True, max_files_per_trigger=1)
    got = {r.topic_partition: (r.n_records, r.min_offset, r.max_offset) for r in drain_count_of(spark, stream, f"{scratch}/drain").collect()}
    assert got == {0: (7, 0, 6), 1: (6, 0, 5)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stream_equals_batch(spark, data_root, folder):
    from seiscope.plans.common import load_messages
    from seiscope.streaming.topic_stream import ingest_topic_stream

    data_dir = f"{data_root}/{folder}"
    streamed = {r.id: tuple(r) for r in ingest_topic_stream(spark, data_dir).collect()}
    empty = spark.createDataFrame([], CHANGE_SCHEMA).select(*INDEX_COLUMNS)
    batch = {r.id: tuple(r) for r in ingest.merge_topic_into_index_of(empty, load_messages(spark, data_dir)).collect()}
    assert streamed == batch


def _epoch(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def _py_time(v):
    if _is_number(v):
        return _epoch(int(v))
    d = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    return d.astimezone(dt.timezone.utc).replace(tzinfo=None) if d.tzinfo else d


def _typed(v, kind):
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "double":
        return float(v) if _is_number(v) else None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    return None


_KINDS = {
    "id": "string", "magnitude": "double", "place": "string", "type": "string", "title": "string",
    "status": "string", "tsunami": "int", "sig": "int", "net": "string", "nst": "int", "dmin": "double",
    "rms": "double", "gap": "double", "mag_type": "string", "longitude": "double", "latitude": "double",
    "depth": "double", "url": "string",
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decoded_values_match_python_json(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duckdb.sql(
        f"SELECT DISTINCT topic_partition, topic_offset, msg_value FROM '{data_dir}/quake_messages.parquet'"
    ).fetchall()
    want = {}
    for p, o, v in rows:
        if _message_reason(v) is None:
            doc = json.loads(v)
            rec = {c: _typed(doc.get(c), k) for c, k in _KINDS.items()}
            rec["time"], rec["updated"] = _py_time(doc["time"]), _py_time(doc["updated"])
            want[(p, o)] = rec
    got = {(r.topic_partition, r.topic_offset): r.asDict() for r in ingest.decode_messages(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, rec in want.items():
        for c, v in rec.items():
            assert got[key][c] == v, (key, c, got[key][c], v)


_FEED_DEFAULTS = {"place": "", "title": "", "status": "", "net": "", "url": "", "type": "earthquake", "tsunami": 0, "sig": 0, "magType": ""}
_FEED_KINDS = {
    "magnitude": ("mag", "double"), "place": ("place", "string"), "type": ("type", "string"), "title": ("title", "string"),
    "status": ("status", "string"), "tsunami": ("tsunami", "int"), "sig": ("sig", "int"), "net": ("net", "string"),
    "nst": ("nst", "int"), "dmin": ("dmin", "double"), "rms": ("rms", "double"), "gap": ("gap", "double"),
    "mag_type": ("magType", "string"), "url": ("url", "string"),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_feed_ingest_values_match_python_json(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = duckdb.sql(f"SELECT page_id, http_status, body FROM '{data_dir}/feed_pages.parquet' ORDER BY page_id").fetchall()
    want = {}
    for page_id, status, body in pages:
        try:
            doc = json.loads(body) if status == 200 and body is not None else None
        except ValueError:
            doc = None
        feats = doc.get("features") if isinstance(doc, dict) else None
        for f in feats if isinstance(feats, list) else []:
            if _feature_reason(f) is not None:
                continue
            props = f["properties"]
            rec = {}
            for c, (key, kind) in _FEED_KINDS.items():
                rec[c] = _typed(props[key], kind) if key in props else _FEED_DEFAULTS.get(key)
            coords = f["geometry"]["coordinates"]
            rec.update(id=f["id"], time=_epoch(props["time"]), updated=_epoch(props["updated"]),
                       longitude=float(coords[0]), latitude=float(coords[1]), depth=float(coords[2]))
            want[f["id"]] = rec  # later pages and later positions replace earlier ones
    got = {r.id: r.asDict() for r in ingest.ingest_feed_files(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, rec in want.items():
        for c, v in rec.items():
            assert got[key][c] == v, (key, c, got[key][c], v)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_upsert_rule_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duckdb.sql(
        f"SELECT DISTINCT topic_partition, topic_offset, msg_value FROM '{data_dir}/quake_messages.parquet'"
    ).fetchall()
    versions = {}
    for p, o, v in rows:
        if _message_reason(v) is None:
            doc = json.loads(v)
            versions.setdefault(doc["id"], []).append((o, p, _py_time(doc["updated"]), doc))
    want_stale = {}
    winners = {}
    for i, vs in versions.items():
        vs.sort(key=lambda x: (x[0], x[1]))
        win = vs[-1]
        winners[i] = win[3]
        newest = max(x[2] for x in vs)
        if win[2] < newest:
            want_stale[i] = (len(vs), win[0], win[2], newest)
    got_stale = {r.id: (r.n_records, r.winner_offset, r.winner_updated, r.newest_updated) for r in ingest.stale_overwrites(spark, data_dir).collect()}
    assert got_stale == want_stale

    stored = {i: m for (i, m) in duckdb.sql(f"SELECT id, magnitude FROM '{data_dir}/quake_index.parquet'").fetchall()}
    merged = {r.id: r.magnitude for r in ingest.merge_topic_into_index(spark, data_dir).collect()}
    want = dict(stored)
    for i, doc in winners.items():
        want[i] = _typed(doc.get("magnitude"), "double")
    assert merged == want


def test_topic_ingest_makes_more_tasks_for_more_rows(spark, small_dir, monkeypatch):
    from seiscope.streaming import topic_stream

    whole = topic_stream.ingest_topic_stream(spark, small_dir)
    monkeypatch.setattr(topic_stream, "ROWS_PER_TASK", 20)
    spread = topic_stream.ingest_topic_stream(spark, small_dir)
    assert spread.rdd.getNumPartitions() >= whole.count() / 20 > 8
    assert sorted(map(str, spread.collect())) == sorted(map(str, whole.collect()))
