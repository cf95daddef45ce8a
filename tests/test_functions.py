"""Hand-made edge cases for the scalar functions and small operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seiscope.functions import (
    depth_band,
    depth_band_order,
    exact_avg,
    extract_region,
    geo_point,
    round_half_away,
    severity,
)
from seiscope.operators.buckets import histogram, range_buckets, top_terms
from seiscope.operators.metrics import approx_median, extended_stats, pearson, percentiles
from seiscope.operators.series import cumulative_sum, moving_avg
from seiscope.operators.upsert import upsert


def test_severity_classes(spark):
    df = spark.createDataFrame([(None,), (0.0,), (2.99,), (3.0,), (5.0,), (7.0,)], "m double")
    got = [r[0] for r in df.select(severity("m")).collect()]
    assert got == [None, "minor", "minor", "light", "moderate", "major"]


def test_geo_point_needs_both_parts(spark):
    df = spark.createDataFrame([(0.0, 0.0), (None, 10.0)], "lat double, lon double")
    got = [r[0] for r in df.select(geo_point("lat", "lon")).collect()]
    assert got[0] is not None and (got[0].lat, got[0].lon) == (0.0, 0.0)
    assert got[1] is None


def test_extract_region(spark):
    rows = [("88 km SSE of Adak, Alaska",), ("north of Gulf of Mexico",), ("Drake Passage",), (None,), ("",), ("5 km N of  Spaced ",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(extract_region("p")).collect()]
    assert got == ["Adak, Alaska", "Mexico", "Drake Passage", "Region inconnue", "", "Spaced"]


def test_extract_region_keeps_other_spaces(spark):
    df = spark.createDataFrame([("1 km N of Kessik ",)], "p string")
    assert df.select(extract_region("p")).first()[0] == "1 km N of Kessik "


def test_depth_bands(spark):
    df = spark.createDataFrame([(-1.0,), (10.0,), (50.0,), (300.0,), (None,)], "d double")
    got = [(r[0], r[1]) for r in df.select(depth_band("d"), depth_band_order("d")).collect()]
    assert got == [("0-10 km", 0), ("10-50 km", 1), ("50-100 km", 2), ("300+ km", 4), (None, None)]


def test_round_half_away_from_zero_on_exact_mean(spark):
    df = spark.createDataFrame([(3.12,), (3.13,)], "x double")
    assert df.agg(round_half_away(exact_avg("x"), 2)).first()[0] == 3.13
    neg = spark.createDataFrame([(-1.005,)], "x double")
    assert neg.select(round_half_away("x", 2)).first()[0] == -1.01


def test_extended_stats_two_values(spark):
    df = spark.createDataFrame([(2.2,), (2.4,), (None,)], "m double")
    r = df.agg(*extended_stats("m")).first()
    assert r["count"] == 2
    assert r["variance"] == pytest.approx(0.01)
    assert r["variance_sample"] == pytest.approx(0.02)
    assert r["lower"] == pytest.approx(2.1)
    assert r["upper"] == pytest.approx(2.5)


def test_extended_stats_one_value_has_null_sample_figures(spark):
    df = spark.createDataFrame([(2.2,)], "m double")
    r = df.agg(*extended_stats("m")).first()
    assert r["variance_sample"] is None and r["upper_sample"] is None and r["variance"] == 0.0


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(2.2,), (2.4,)], "m double")
    r = df.agg(*percentiles("m", [25, 50, 75, 90, 99])).first()
    assert [round(x, 6) for x in r] == [2.25, 2.3, 2.35, 2.38, 2.398]


def test_approx_median_is_a_value(spark):
    df = spark.createDataFrame([(2.2,), (2.4,)], "m double")
    assert df.agg(approx_median("m")).first()[0] == 2.2


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 4.0)], "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] is None


def test_histogram_fills_gaps(spark):
    df = spark.createDataFrame([(6.2,), (7.3,), (None,)], "m double")
    got = [(r.bucket, r.n_events) for r in histogram(df, "m", 0.5).collect()]
    assert got == [(6.0, 1), (6.5, 0), (7.0, 1)]


def test_histogram_empty_input(spark):
    df = spark.createDataFrame([(None,)], "m double")
    assert histogram(df, "m", 0.5).collect() == []


def test_range_buckets_keep_empty_and_drop_outside(spark):
    ranges = [("a", 0, 10), ("b", 10, 70), ("c", 70, 300), ("d", 300, None)]
    df = spark.createDataFrame([(-1.0,), (0.0,), (10.0,), (70.0,), (None,)], "d double")
    got = {r.range_key: r.n for r in range_buckets(df, "d", ranges, [F.count(F.lit(1)).alias("n")]).collect()}
    assert got == {"a": 1, "b": 1, "c": 1, "d": None}


def test_top_terms_ties_and_other(spark):
    rows = [("113 km",)] * 3 + [("112 km",)] * 3 + [("z",)] + [(None,)]
    df = spark.createDataFrame(rows, "place string")
    got = [(r.place, r.rank, r.n_events, r.n_other) for r in top_terms(df, "place", 2).orderBy("rank").collect()]
    assert got == [("112 km", 1, 3, 1), ("113 km", 2, 3, 1)]


def test_moving_means_and_running_total(spark):
    df = spark.createDataFrame([(1, 95), (2, 73), (3, 77), (4, 90)], "k int, n int")
    w1 = [round(r[0], 1) for r in df.select(moving_avg("n", "k", 3)).orderBy("k").collect()]
    assert w1 == [95.0, 84.0, 81.7, 80.0]
    weekly = spark.createDataFrame([(1, 3.31), (2, 3.26), (3, 3.15), (4, 3.29), (5, 3.56)], "k int, m double")
    w2 = [r[0] for r in weekly.select(moving_avg("m", "k", 3, include_current=False)).collect()]
    assert w2[0] is None
    assert [round(x, 2) for x in w2[1:]] == [3.31, 3.29, 3.24, 3.23]
    counts = spark.createDataFrame([(1, 456), (2, 656), (3, 961), (4, 717)], "k int, n int")
    assert [r[0] for r in counts.select(cumulative_sum("n", "k")).collect()] == [456, 1112, 2073, 2790]


def test_upsert_takes_last_arrival_whole_row(spark):
    cur = spark.createDataFrame([("a", 1.0, "old"), ("b", 2.0, "keep")], "id string, v double, s string")
    chg = spark.createDataFrame(
        [("a", 5.0, "first", 10), ("a", None, "second", 11)], "id string, v double, s string, off bigint"
    )
    got = {r.id: (r.v, r.s) for r in upsert(cur, chg, "id", "off", ["id", "v", "s"]).collect()}
    assert got == {"a": (None, "second"), "b": (2.0, "keep")}


def test_classify_and_band_generic(spark):
    from seiscope.functions import band, classify

    df = spark.createDataFrame([(None,), (-5.0,), (4.0,), (12.0,)], "v double")
    lab, order = band("v", [(0.0, "neg"), (10.0, "low")], "high")
    got = [(r[0], r[1], r[2]) for r in df.select(classify("v", [(10.0, "big"), (0.0, "small")], "tiny"), lab, order).collect()]
    assert got == [(None, None, None), ("tiny", "neg", 0), ("small", "low", 1), ("big", "high", 2)]
