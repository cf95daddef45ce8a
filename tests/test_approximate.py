"""Approximate figures against exact values and their stated error bounds."""

import math

import duckdb
import pytest

from seiscope.plans import analyses, profiles


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_distinct_places_within_bound(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = dict(
        ((n, (e, d)) for n, e, d in duckdb.sql(
            f"SELECT net, count(*), count(DISTINCT place) FROM '{data_dir}/quake_index.parquet' GROUP BY net"
        ).fetchall())
    )
    got = {r.net: (r.exact_events, r.approx_places) for r in profiles.approx_distinct_places(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for net, (events, distinct) in exact.items():
        assert got[net][0] == events
        if distinct < 100:
            assert got[net][1] == distinct
        else:
            assert abs(got[net][1] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_type_percentiles_within_rank_window(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    values = {}
    for t, m in duckdb.sql(
        f"SELECT mag_type, magnitude FROM '{data_dir}/quake_index.parquet' "
        "WHERE mag_type IS NOT NULL AND magnitude IS NOT NULL ORDER BY magnitude"
    ).fetchall():
        values.setdefault(t, []).append(m)
    got = {r.mag_type: r for r in profiles.approx_percentiles_by_type(spark, data_dir).collect()}
    assert set(got) == set(values)
    for t, ms in values.items():
        n = len(ms)
        assert got[t].n == n
        prev = -math.inf
        for p in (25, 50, 75, 90, 99):
            lo = max(0, math.floor(p / 100 * (n - 1) - 0.01 * n))
            hi = min(n - 1, math.ceil(p / 100 * (n - 1) + 0.01 * n))
            est = got[t][f"p{p}"]
            assert ms[lo] <= est <= ms[hi]
            assert est >= prev
            prev = est


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_median_is_a_value_near_the_middle(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    values = {}
    for t, m in duckdb.sql(
        f"SELECT mag_type, magnitude FROM '{data_dir}/quake_index.parquet' "
        "WHERE mag_type IS NOT NULL AND magnitude IS NOT NULL ORDER BY magnitude"
    ).fetchall():
        values.setdefault(t, []).append(m)
    for r in analyses.mag_type_stats(spark, data_dir).collect():
        ms = values[r.mag_type]
        n = len(ms)
        mid = math.ceil(n / 2)
        allowed = {round(ms[i - 1], 2) for i in range(1, n + 1) if abs(i - mid) <= n / 1000}
        assert r.mag_median in allowed
