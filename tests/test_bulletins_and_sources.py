"""County bulletin, caller's aggregates, and gridded against station weather."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from blightcast.operators.panel import resample
from blightcast.plans import bulletin, survey, weather_sources
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert assert_matches(survey.resample_by_map(spark, root), root, survey.RESAMPLE_BY_MAP_SQL, ["doc_id", "period_start"])
    assert assert_matches(bulletin.weekly_county_bulletin(spark, root), root, bulletin.WEEKLY_COUNTY_BULLETIN_SQL,
                          ["county", "crop", "pest", "method", "week_start"])
    assert assert_matches(weather_sources.compare_weather_sources(spark, root), root,
                          weather_sources.COMPARE_WEATHER_SOURCES_SQL, ["northing", "easting", "measure"])


def test_resampling_takes_any_period_and_skips_nulls(spark):
    day = dt.date
    df = spark.createDataFrame([(1, day(2021, 1, 1), None, "b"), (1, day(2021, 1, 3), 4.0, None), (1, day(2021, 1, 4), 2.0, "a"),
                                (1, day(2021, 12, 31), None, None), (1, None, 9.0, "z")], "k int, d date, x double, s string")
    weeks = {r["period_start"]: r for r in resample(df, ["k"], "d", "week", {"x": "sum", "s": "last"}).collect()}
    assert weeks.keys() == {day(2020, 12, 28), day(2021, 1, 4), day(2021, 12, 27)}
    assert (weeks[day(2020, 12, 28)]["x_sum"], weeks[day(2020, 12, 28)]["s_last"]) == (4.0, "b")
    assert (weeks[day(2021, 12, 27)]["x_sum"], weeks[day(2021, 12, 27)]["s_last"]) == (None, None)
    year = resample(df, ["k"], "d", "year", {"s": "first", "x": "last", "d": "count"}).collect()
    assert [tuple(r) for r in year] == [(1, day(2021, 1, 1), "b", 2.0, 4)]
    for period, how in (("day", {"x": "sum"}), ("week", {"x": "median"}), ("week", {})):
        with pytest.raises(ValueError):
            resample(df, ["k"], "d", period, how)


def test_bulletin_compares_the_same_fields(spark):
    rows = [(1, "2021-06-07", 10.0), (1, "2021-06-09", 20.0), (2, "2021-06-07", 0.0), (1, "2021-06-14", 5.0), (3, "2021-06-14", 90.0),
            (1, "2020-06-08", 30.0), (4, "2021-06-14", None)]
    df = spark.createDataFrame([(i, dt.date.fromisoformat(d), "A", "wheat", "rust", "%", s) for i, d, s in rows],
                               "doc_id long, obs_date date, county string, crop string, pest string, method string, severity double")
    found = {str(r["week_start"]): r for r in bulletin.county_weeks(df).collect()}
    second, third = found["2021-06-07"], found["2021-06-14"]
    assert (second["n_fields"], second["n_affected"], second["severity"], second["change"]) == (2, 1, 7.5, None)
    assert (third["n_fields"], third["severity"], third["change"], third["normal"]) == (2, 47.5, -10.0, 30.0)
    assert second["normal"] is None
