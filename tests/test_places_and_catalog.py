"""Location history, source catalogue and UTM positions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blightcast.functions import geo
from blightcast.plans import catalog, places, survey
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_listings_match_reference_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert assert_matches(places.location_history(spark, root), root, places.LOCATION_HISTORY_SQL,
                          ["northing", "easting", "crop", "pest", "period", "period_start"])
    assert assert_matches(catalog.source_catalog(spark, root), root, catalog.SOURCE_CATALOG_SQL, ["kind", "name"])


def test_positions_equal_the_survey_grid_in_zone_33(spark):
    root = os.path.join(data_root(), "sf0.001")
    placed = places.utm_positions(spark, root)
    assert {r["kind"] for r in placed.select("kind").distinct().collect()} == {"field", "station"}
    assert [r["zone"] for r in placed.select("zone").distinct().collect()] == [33]
    grid = survey.valid_documents(spark, root).select(
        F.col("doc_id").alias("id"), geo.decimal_or_null(F.col("northing")).alias("n"),
        geo.decimal_or_null(F.col("easting")).alias("e"))
    worst = placed.where("kind = 'field'").join(grid, "id").agg(
        F.max(F.hypot(F.col("northing") - F.col("n"), F.col("easting") - F.col("e")))).first()[0]
    assert worst < 0.02


def test_other_zones_follow_the_meridian(spark):
    zone = geo.utm_zone_of(20.0)
    point = spark.createDataFrame([(60.0, 21.0)], "lat double, lon double")
    row = geo.with_grid(point, F.col("lat"), F.col("lon"), tm=geo.utm_zone_grid(zone)).first()
    assert zone == 34 and abs(row["easting"] - 500000) < 1e-3
    assert abs(row["northing"] - 0.9996 * 6654072.819) < 2e-3  # length of the meridian from the equator to 60 degrees
