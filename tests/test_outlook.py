"""Forecasts one week ahead and season by season, on severities made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from blightcast.plans import outlook
from tests.synthetic import planted_feature_table


def _visits(spark, fields: int):
    """Rust doubles every week, the other pest stays as it is."""
    draw = random.Random(5)
    rows = []
    for field in range(fields):
        rust, other, rise = draw.uniform(0.5, 3), draw.uniform(0, 50), None
        for week in range(5):
            day = dt.date(2021, 5, 3) + dt.timedelta(days=7 * week)
            last = week == 4
            rows.append((field, day, 40.0, 15.0, None, 70.0, rust, other, 18 + week, rise, None if week == 0 else 0.0,
                         None if last else day + dt.timedelta(days=7), None if last else 2 * rust, None if last else other))
            rust, rise = 2 * rust, rust
    return spark.createDataFrame(rows, "doc_id long, obs_date date, stage double, warmth double, rain double, humidity double, "
                                 "brown_rust double, scald double, week int, rise_brown_rust double, rise_scald double, "
                                 "next_date date, next_brown_rust double, next_scald double")


def test_outlook_learns_growth_and_leaves_the_rest(spark, scratch_dir):
    found = outlook.outlook(_visits(spark, 120), ("brown rust", "scald"), "2021-05-20", rounds=30, model_path=f"{scratch_dir}/m").collect()
    assert len(found) == 240 and {r["forecast_date"] - r["last_date"] for r in found} == {dt.timedelta(days=7)}
    rust = [r for r in found if r["pest"] == "brown rust"]
    error = sum((r["predicted"] - min(100, 2 * r["last_severity"])) ** 2 for r in rust)
    assert error < 0.5 * sum((r["last_severity"] - min(100, 2 * r["last_severity"])) ** 2 for r in rust)
    assert all(r["predicted"] == pytest.approx(r["last_severity"], abs=0.01) for r in found if r["pest"] == "scald")


def test_outlook_without_earlier_pairs_repeats_the_last_severity(spark):
    only = _visits(spark, 3).where("next_date IS NULL")
    found = outlook.outlook(only, ("brown rust", "scald"), "2021-05-20", rounds=2).collect()
    assert len(found) == 6 and all(r["predicted"] == r["last_severity"] for r in found)
    assert outlook.outlook(only, ("brown rust", "scald"), "2022-01-01", rounds=2).count() == 0


def test_seasons_learn_from_earlier_seasons_only(spark):
    table = planted_feature_table(spark, n_series=45)
    found = outlook.backtest(table, trees=20).toPandas()
    counts = {r["y"]: r["count"] for r in table.groupBy(F.year("obs_date").alias("y")).count().collect()}
    assert set(found["season"]) == {2021, 2022} and len(found) == counts[2021] + counts[2022]
    assert set(found.loc[found.season == 2022, "n_train"]) == {counts[2020] + counts[2021]}
    assert ((found.predicted - found.actual) ** 2).mean() < found.actual.var()
    changed = outlook.backtest(table.where(F.year("obs_date") < 2022), trees=20).toPandas()
    assert set(changed["season"]) == {2021}
    assert outlook.backtest(table.where("false")).count() == 0
