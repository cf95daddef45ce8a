"""Catalogue analyses against plain Python, on the given tables and on small made-up events."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from seiscope.operators.messages import decode_messages
from seiscope.plans import seismicity
from seiscope.plans.common import load_index, load_messages

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 5, 1, tzinfo=UTC)


def region_of(place):
    return place.rsplit(" of ", 1)[1].strip(" ") if " of " in place else place


def edits(a, b):
    """Edit distance with neighbour swaps, each pair edited once."""
    d = {(i, -1): i + 1 for i in range(-1, len(a))} | {(-1, j): j + 1 for j in range(-1, len(b))}
    for i in range(len(a)):
        for j in range(len(b)):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i] != b[j]))
            if i and j and a[i] == b[j - 1] and a[i - 1] == b[j]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a) - 1, len(b) - 1]


def expected_fixes(counts):
    found = {}
    for r, n in counts.items():
        k = 0 if len(r) <= 2 else 1 if len(r) <= 5 else 2
        near = [
            (edits(r, s), -m, s) for s, m in counts.items() if m >= 10 * n and abs(len(r) - len(s)) <= k
        ]
        near = [c for c in near if c[0] <= k]
        if near:
            distance, m, s = min(near, key=lambda c: (c[0], c[1], c[2].encode()))
            found[r] = (s, distance, n, -m)
    return found


def fixes(df):
    return {r.region: (r.suggestion, r.distance, r.n_events, r.n_suggestion) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spelling_fixes_equal_all_pairs(spark, data_root, folder):
    events = load_index(spark, f"{data_root}/{folder}")
    counts = Counter(region_of(r.place) for r in events.select("place").collect() if r.place is not None)
    assert fixes(seismicity.region_spelling_fixes_of(events)) == expected_fixes(counts)


def test_spelling_fixes_of_short_and_long_names(spark):
    # Made-up names: two edits at every place of a name, around the length where the keys change.
    names = []
    for base in ["Alaska", "Sixteen letters!", "Seventeen letters", "Eighteen letters !", "A far longer name of a region, with commas"]:
        base = base.replace(" of ", " in ")
        names += [base] * 20
        for i in range(len(base) - 1):
            swapped = base[:i] + base[i + 1] + base[i] + base[i + 2 :]
            names += [swapped, swapped[:3] + swapped[4:], "x" + swapped, base[:i] + "é" + base[i:] + "é"]
    names += ["", "ab", None]
    counts = Counter(n for n in names if n is not None)
    df = spark.createDataFrame([(n,) for n in names], "place string")
    got = fixes(seismicity.region_spelling_fixes_of(df))
    assert len(got) > 100
    assert got == expected_fixes(counts)


def test_aftershocks_across_the_date_line_and_at_the_limits(spark):
    rows = [
        ("main", T0, 7.0, 10.0, 179.9),
        ("over the line", T0 + dt.timedelta(days=1), 4.0, 10.0, -179.9),
        ("last moment", T0 + dt.timedelta(days=7), 5.0, 10.5, 179.5),
        ("too late", T0 + dt.timedelta(days=7, microseconds=1), 5.0, 10.0, 179.9),
        ("same time", T0, 5.0, 10.0, 179.9),
        ("too far", T0 + dt.timedelta(days=1), 5.0, 11.0, 179.9),
        ("as large", T0 + dt.timedelta(days=1), 7.0, 10.0, 179.9),
        ("unknown", T0 + dt.timedelta(days=1), None, 10.0, 179.9),
        ("pole", T0, 6.0, 89.9, 0.0),
        ("behind the pole", T0 + dt.timedelta(hours=1), 1.0, 89.9, 180.0),
    ]
    df = spark.createDataFrame(rows, "id string, time timestamp, magnitude double, latitude double, longitude double")
    got = {r.id: r for r in seismicity.aftershock_sequences_of(df).collect()}
    assert set(got) == {"main", "as large", "pole"}
    assert (got["main"].n_aftershocks, got["main"].largest_aftershock) == (2, 5.0)
    assert got["pole"].n_aftershocks == 1
    assert (got["as large"].n_aftershocks, got["as large"].last_aftershock is not None) == (2, True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zones_hold_every_active_cell_once(spark, data_root, folder):
    events = load_index(spark, f"{data_root}/{folder}")
    cells = defaultdict(list)
    for r in events.select("latitude", "longitude", "magnitude").collect():
        if r.latitude is not None and r.longitude is not None:
            lon = int(r.longitude // 1)
            cells[int(r.latitude // 1), -180 if lon == 180 else lon].append(r.magnitude)
    total = sum(map(len, cells.values()))
    active = {c for c, m in cells.items() if len(m) * 1000 >= total}
    label = {c: c for c in active}
    changed = True
    while changed:
        changed = False
        for a in active:
            for b in active:
                if abs(a[0] - b[0]) <= 1 and (a[1] - b[1]) % 360 in (0, 1, 359) and label[b] < label[a]:
                    label[a], changed = label[b], True
    want = {}
    for zone in set(label.values()):
        members = [c for c in active if label[c] == zone]
        magnitudes = [m for c in members for m in cells[c]]
        want[zone] = (len(members), len(magnitudes), max((m for m in magnitudes if m is not None), default=None))
    got = {(r.zone_lat, r.zone_lon): (r.n_cells, r.n_events, r.mag_max) for r in seismicity.seismic_zones_of(events).collect()}
    assert got == want


def test_zones_join_over_the_date_line_and_may_lack_magnitudes(spark):
    rows = [(0.5, 179.5, None), (1.5, 180.0, None), (40.0, 0.0, 3.0)]
    df = spark.createDataFrame(rows, "latitude double, longitude double, magnitude double")
    got = sorted(tuple(r) for r in seismicity.seismic_zones_of(df).collect())
    assert got == [(0, 179, 2, 2, None), (40, 0, 1, 1, 3.0)]
    assert seismicity.seismic_zones_of(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_follow_updated_not_arrival(spark, data_root, folder):
    messages = load_messages(spark, f"{data_root}/{folder}")
    versions = defaultdict(list)
    for r in decode_messages(messages).where("magnitude is not null").collect():
        versions[r.id].append((r.updated, r.topic_offset, r.magnitude, r.net))
    nets = defaultdict(list)
    for v in versions.values():
        first, latest = min(v, key=lambda x: x[:2]), max(v, key=lambda x: x[:2])
        nets[latest[3]].append(abs(latest[2] - first[2]))
    got = {r.net: r for r in seismicity.magnitude_revisions_of(messages).collect()}
    assert set(got) == set(nets)
    for net, changes in nets.items():
        revised = [c for c in changes if c > 0]
        r = got[net]
        assert (r.n_events, r.n_revised, r.max_change) == (len(changes), len(revised), max(revised, default=None))
        assert r.mean_change == (pytest.approx(sum(revised) / len(revised)) if revised else None)
