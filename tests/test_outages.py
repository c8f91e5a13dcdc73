"""Station outages: planted gaps, and the whole job against its reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from blightcast.plans import outages
from tests.conftest import data_root
from tests.oracle import assert_matches


def test_runs_reach_to_the_edges_of_the_period(spark):
    days = [dt.date(2020, 1, d) for d in (3, 4, 8)]
    live = spark.createDataFrame([(1, 2, d) for d in days], "station_key long, param_id int, day date")
    found = outages.silent_runs(live, "2020-01-01", "2020-01-11").orderBy("first_day").collect()
    assert [(r["first_day"].day, r["last_day"].day, r["n_days"]) for r in found] == [(1, 2, 2), (5, 7, 3), (9, 10, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outages_match_reference_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert assert_matches(outages.station_outages(spark, root), root, outages.STATION_OUTAGES_SQL,
                          ["station_key", "param_id", "first_day"])
