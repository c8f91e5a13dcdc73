"""Hand-built edge cases for the operators' documented semantics."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from blightcast.functions import geo
from blightcast.functions.dates import parse_survey_date
from blightcast.operators import splits, timeseries
from blightcast.operators import panel as panel_ops
from blightcast.operators import weather as wx
from blightcast.operators.locations import nearest_neighbours, validate_coordinates

# Grid points and their WGS84 positions (three-term Krueger series).
PROJECTION_POINTS = [
    (500000, 6500000, 15.000000, 58.640297),
    (386000, 6175000, 13.185709, 55.707345),
    (674000, 6580000, 18.057965, 59.322873),
    (900000, 7300000, 23.690449, 65.572928),
    (500000, 6000000, 15.000000, 54.148104),
]


def test_projection_points_and_round_trip(spark):
    df = spark.createDataFrame([(float(e), float(n)) for e, n, _, _ in PROJECTION_POINTS],
                               "e double, n double")
    out = geo.with_lat_lon(df, F.col("n"), F.col("e"))
    back = geo.with_grid(out, F.col("latitude"), F.col("longitude"), "n2", "e2").collect()
    for row, (e, n, lon, lat) in zip(back, PROJECTION_POINTS):
        assert abs(row["latitude"] - lat) < 1e-6 and abs(row["longitude"] - lon) < 1e-6
        assert abs(row["n2"] - n) < 1e-3 and abs(row["e2"] - e) < 1e-3


def test_coordinate_validation_rules(spark):
    rows = [(1, "6580000x", "674000"), (2, "abc", "674000"), (3, None, "674000"),
            (4, "6500000", "500000"), (5, "6000000", "500000")]
    out = {r["doc_id"]: r for r in validate_coordinates(
        spark.createDataFrame(rows, "doc_id int, northing string, easting string")).collect()}
    assert set(out) == {1, 4, 5}
    assert out[1]["latitude"] is None and out[1]["in_box"] is False
    assert out[4]["in_box"] is True and out[5]["in_box"] is False


def test_survey_dates(spark):
    texts = ["2016-05-23", "2016-05-18T00:00:00", "18/05/2016", None, "2016-02-30",
             "2016-05-18T12:00:00"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_survey_date(F.col("t"))).collect()]
    assert got == [dt.date(2016, 5, 23), dt.date(2016, 5, 18), None, None, None, None]


def test_pivot_first_non_null_and_zero_fill(spark):
    rows = [(1, dt.date(2020, 5, 1), 0, 0, "brown rust", None, 30.0, "x"),
            (1, dt.date(2020, 5, 1), 0, 1, "brown rust", 5.0, 30.0, "x"),
            (1, dt.date(2020, 5, 1), 1, 0, "brown rust", 9.0, 50.0, "x"),
            (1, dt.date(2020, 5, 1), 1, 1, "scald", None, None, "x")]
    df = spark.createDataFrame(rows, "doc_id int, obs_date date, visit_pos int, grading_pos int, "
                                     "pest string, severity double, stage double, crop string")
    out = panel_ops.pivot_pests(df, ["brown rust", "scald", "tan spot"], first_cols=("crop",))
    r = out.first()
    assert (r["brown_rust"], r["scald"], r["tan_spot"]) == (5.0, 0.0, 0.0)
    assert r["stage"] == pytest.approx(110.0 / 3)


def test_trailing_week_sum_needs_all_days(spark):
    days = [dt.date(2020, 5, 1) + dt.timedelta(days=i) for i in range(8)]
    daily = spark.createDataFrame(
        [(7, 5, d, float(i + 1), float(i + 1), float(i + 1), float(i + 1), 1) for i, d in
         enumerate(days)],
        "station_key long, param_id int, day date, min_value double, max_value double, "
        "sum_value double, mean_value double, n_values long")
    nb = spark.createDataFrame([("a", "b", 5, 7)], "n string, e string, param_id int, station_key long")
    targets = spark.createDataFrame([("a", "b", d) for d in days], "n string, e string, day date")
    out = wx.location_day_weather(targets, nb, daily, [(5, "sum")], ["n", "e"])
    got = [r["value"] for r in out.orderBy("day").collect()]
    assert got == [None] * 6 + [28.0, 35.0]


def test_blend_skips_nulls_and_silent_stations(spark):
    d = dt.date(2020, 5, 1)
    daily = spark.createDataFrame(
        [(1, 2, d, 2.0, 2.0, 2.0, 2.0, 1), (2, 2, d, None, None, 0.0, None, 0),
         (3, 2, d, 4.0, 4.0, 4.0, 4.0, 1)],
        "station_key long, param_id int, day date, min_value double, max_value double, "
        "sum_value double, mean_value double, n_values long")
    nb = spark.createDataFrame([("a", 2, s) for s in (1, 2, 3, 4)],
                               "loc string, param_id int, station_key long")
    targets = spark.createDataFrame([("a", d)], "loc string, day date")
    out = wx.location_day_weather(targets, nb, daily, [(2, "mean")], ["loc"], window_days=1)
    assert out.first()["value"] == pytest.approx(3.0)


def test_gap_masking(spark):
    base = dt.date(2020, 4, 1)
    rows = [(1, base, 1.0), (1, base + dt.timedelta(days=30), 2.0),
            (1, base + dt.timedelta(days=61), 3.0), (2, base + dt.timedelta(days=61), 4.0)]
    df = spark.createDataFrame([(d, o, "n", "e", v, 10.0) for d, o, v in rows],
                               "doc_id int, obs_date date, northing string, easting string, "
                               "value double, stage double")
    out = timeseries.mask_large_gaps(df, ["northing", "easting"], "obs_date", "doc_id",
                                     ["value", "stage"], 30).orderBy("obs_date", "doc_id").collect()
    assert [r["gap_days"] for r in out] == [None, 30, 31, 0]
    assert [r["value"] for r in out] == [1.0, 2.0, None, 4.0]


def test_linear_interpolation_inside_only(spark):
    base = dt.date(2020, 5, 1)
    df = spark.createDataFrame([(1, base, 0.0), (1, base + dt.timedelta(days=4), 8.0),
                                (1, base + dt.timedelta(days=5), None)],
                               "doc_id int, obs_date date, value double")
    cal = timeseries.daily_calendar(df, "doc_id", "obs_date")
    out = timeseries.interpolate_inside(cal, "doc_id", "day", ["value"]).orderBy("day")
    assert [r["value"] for r in out.collect()] == [0.0, 2.0, 4.0, 6.0, 8.0, None]


def test_grid_knn_equals_brute_force(spark):
    rng = random.Random(5)
    pts = [(i, rng.uniform(0, 300000), rng.uniform(0, 900000)) for i in range(60)]
    cands = [(g, 100 + j, rng.uniform(0, 300000), rng.uniform(0, 900000))
             for g in (1, 2) for j in range(25 if g == 1 else 4)]
    pdf = spark.createDataFrame([(i, g, x, y) for i, x, y in pts for g in (1, 2)],
                                "pid int, g int, x double, y double")
    cdf = spark.createDataFrame(cands, "g int, cid int, x double, y double")
    got = {(r["pid"], r["g"], r["rank"]): r["cid"] for r in
           nearest_neighbours(pdf, cdf, ["pid"], "cid", 3, ["g"], base_cell=20000.0).collect()}
    for i, x, y in pts:
        for g in (1, 2):
            ranked = sorted((math.hypot(x - cx, y - cy), cid) for gg, cid, cx, cy in cands
                            if gg == g)[:3]
            for rank, (_, cid) in enumerate(ranked, start=1):
                assert got[(i, g, rank)] == cid


def test_group_kfold_tests_every_series_once(spark):
    df = spark.createDataFrame([(i, j) for i in range(23) for j in range(3)], "s int, v int")
    folds = splits.group_kfold(df, "s", 10, 42).select("s", "fold").distinct().collect()
    assert len(folds) == 23 and all(0 <= r["fold"] < 10 for r in folds)
    sizes = [sum(1 for r in folds if r["fold"] == f) for f in range(10)]
    assert max(sizes) - min(sizes) <= 1
    kept = splits.group_kfold(df, "s", 10, 42, drop_remainder=True).where(
        F.col("fold").isNotNull()).select("s").distinct().count()
    assert kept == 20


def test_contiguous_folds(spark):
    df = spark.range(12).select(F.col("id").alias("i"))
    folds = [r[0] for r in df.select(splits.contiguous_fold(F.col("i"), F.lit(12), 5)).collect()]
    assert folds == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_quadratic_spline_reproduces_a_parabola(spark):
    base = dt.date(2020, 5, 1)
    known = [0, 3, 7, 8, 12, 20]
    rows = [(1, base + dt.timedelta(days=d), float((d - 5) ** 2 + 1)) for d in known]
    rows.append((1, base + dt.timedelta(days=21), None))
    df = spark.createDataFrame(rows, "doc_id int, obs_date date, value double")
    cal = timeseries.daily_calendar(df, "doc_id", "obs_date").select("doc_id", "day", "measured",
                                                                      "value")
    out = timeseries.spline_fill(cal, "doc_id", "day", ["value"], order=2).orderBy("day").collect()
    for i, r in enumerate(out):
        if i <= 20:
            assert r["value"] == pytest.approx((i - 5) ** 2 + 1, abs=1e-6)
        else:
            assert r["value"] is None
