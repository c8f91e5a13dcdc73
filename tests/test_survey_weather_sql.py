"""Survey and weather jobs against their DuckDB reference SQL on the landed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blightcast.plans import survey, weather
from tests.oracle import assert_matches

CASES = {
    "flatten_latest_gradings": (survey.flatten_latest_gradings, survey.FLATTEN_LATEST_GRADINGS_SQL,
                                ["doc_id", "visit_pos", "grading_pos"]),
    "filter_observations": (survey.filter_observations, survey.FILTER_OBSERVATIONS_SQL,
                            ["doc_id", "visit_pos", "grading_pos"]),
    "pivot_pest_panel": (survey.pivot_pest_panel, survey.PIVOT_PEST_PANEL_SQL,
                         ["doc_id", "obs_date"]),
    "validate_coordinates": (survey.validate_coordinates, survey.VALIDATE_COORDINATES_SQL,
                             ["doc_id"]),
    "season_span_filter": (survey.season_span_filter, survey.SEASON_SPAN_FILTER_SQL, ["doc_id"]),
    "group_counts": (survey.group_counts, survey.GROUP_COUNTS_SQL, ["crop", "harvest_year"]),
    "rows_at_location": (survey.rows_at_location, survey.ROWS_AT_LOCATION_SQL,
                         ["doc_id", "visit_pos", "grading_pos"]),
    "busiest_location": (survey.busiest_location, survey.BUSIEST_LOCATION_SQL,
                         ["doc_id", "visit_pos", "grading_pos"]),
    "melt_panel": (survey.melt_panel, survey.MELT_PANEL_SQL, ["doc_id", "obs_date", "pest"]),
    "one_hot_field_attributes": (survey.one_hot_field_attributes,
                                 survey.ONE_HOT_FIELD_ATTRIBUTES_SQL, ["doc_id", "feature"]),
    "susceptibility_enrich": (survey.susceptibility_enrich, survey.SUSCEPTIBILITY_ENRICH_SQL,
                              ["doc_id", "pest"]),
    "linked_pests": (survey.linked_pests, survey.LINKED_PESTS_SQL, ["pest_id"]),
    "resample_by_series": (survey.resample_by_series, survey.RESAMPLE_BY_SERIES_SQL,
                           ["doc_id", "pest", "week_start"]),
    "seasonal_profile": (survey.seasonal_profile, survey.SEASONAL_PROFILE_SQL, ["year", "week"]),
    "calendar_features": (survey.calendar_features, survey.CALENDAR_FEATURES_SQL,
                          ["doc_id", "obs_date"]),
    "ordered_head": (survey.ordered_head, survey.ORDERED_HEAD_SQL, ["pos"]),
    "sample_series": (survey.sample_series, survey.SAMPLE_SERIES_SQL, ["doc_id", "obs_date"]),
    "wkt_points": (survey.wkt_points, survey.WKT_POINTS_SQL, ["doc_id"]),
    "eligible_stations": (weather.eligible_stations, weather.ELIGIBLE_STATIONS_SQL,
                          ["station_key"]),
    "nearest_stations": (weather.nearest_stations, weather.NEAREST_STATIONS_SQL,
                         ["northing", "easting", "param_id", "rank"]),
    "normalize_readings": (weather.normalize_readings, weather.NORMALIZE_READINGS_SQL,
                           ["station_key", "param_id", "ts"]),
    "station_daily_summary": (weather.station_daily_summary, weather.STATION_DAILY_SUMMARY_SQL,
                              ["station_key", "param_id", "day"]),
    "weekly_location_weather": (weather.weekly_location_weather,
                                weather.WEEKLY_LOCATION_WEATHER_SQL,
                                ["northing", "easting", "param_id", "agg", "day"]),
    "station_overlap": (weather.station_overlap, weather.STATION_OVERLAP_SQL,
                        ["station_key", "relation"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, folder):
    import os
    from tests.conftest import data_root
    root = os.path.join(data_root(), folder)
    fn, sql, key = CASES[name]
    assert_matches(fn(spark, root), root, sql, key, tol=1e-6)


def test_approx_distinct_within_bounds(spark):
    import os
    from tests.conftest import data_root
    root = os.path.join(data_root(), "sf0.01")
    got = {(r["county"], r["harvest_year"]): r for r in
           survey.approx_distinct_locations(spark, root).collect()}
    exact = {(r["county"], r["harvest_year"]): r for r in survey.latest_gradings(spark, root)
             .groupBy("county", "harvest_year").agg(
                 F.countDistinct("doc_id").alias("s"),
                 F.countDistinct(F.when(F.col("northing").isNotNull() & F.col("easting").isNotNull(),
                                        F.struct("northing", "easting"))).alias("l")).collect()}
    assert got.keys() == exact.keys()
    for k, r in got.items():
        for est, true in ((r["approx_series"], exact[k]["s"]), (r["approx_locations"], exact[k]["l"])):
            assert est == true if true <= 100 else abs(est - true) <= 0.05 * true


def test_approx_quantiles_within_rank_bounds(spark):
    import os
    import numpy as np
    from tests.conftest import data_root
    root = os.path.join(data_root(), "sf0.01")
    got = survey.approx_severity_quantiles(spark, root).collect()
    obs = survey.observations(spark, root).where(F.col("severity").isNotNull()).select(
        "crop", "pest", "severity").toPandas()
    for r in got:
        vals = np.sort(obs[(obs.crop == r["crop"]) & (obs.pest == r["pest"])].severity.to_numpy())
        n = len(vals)
        assert r["n"] == n
        for q, c in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            # With tied values a value covers the ranks from (count < v) + 1 to (count <= v).
            below = int(np.searchsorted(vals, r[c], side="left"))
            upto = int(np.searchsorted(vals, r[c], side="right"))
            assert r[c] in vals
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_approx_reading_quantiles_within_rank_bounds(spark):
    import os
    import numpy as np
    from tests.conftest import data_root
    root = os.path.join(data_root(), "sf0.01")
    got = weather.approx_reading_quantiles(spark, root).collect()
    vals_df = weather.clean_readings(spark, root, start=None, end=None).where(
        F.col("value").isNotNull()).select("station_key", "param_id", "value").toPandas()
    groups = {k: np.sort(g.value.to_numpy()) for k, g in vals_df.groupby(["station_key", "param_id"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["station_key"], r["param_id"])]
        n = len(vals)
        assert (r["n"], r["min_value"], r["max_value"]) == (n, vals[0], vals[-1])
        for q, c in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            below = int(np.searchsorted(vals, r[c], side="left"))
            upto = int(np.searchsorted(vals, r[c], side="right"))
            assert r[c] in vals and below - 0.001 * n <= q * n <= upto + 0.001 * n
