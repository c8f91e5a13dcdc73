"""Panel-level jobs against their DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from blightcast.plans import archives, panels, weather
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = {
    "visit_weather_slice": (weather.visit_weather_slice, weather.VISIT_WEATHER_SLICE_SQL,
                            ["doc_id", "obs_date"]),
    "gridded_weather_lookup": (weather.gridded_weather_lookup, weather.GRIDDED_WEATHER_LOOKUP_SQL,
                               ["doc_id", "obs_date"]),
    "plan_archive_fetches": (archives.plan_archive_fetches, archives.PLAN_ARCHIVE_FETCHES_SQL,
                             ["param_id", "station_key"]),
    "build_pest_panel": (panels.build_pest_panel, panels.BUILD_PEST_PANEL_SQL,
                         ["doc_id", "obs_date"]),
    "build_single_pest_panel": (panels.build_single_pest_panel, panels.BUILD_SINGLE_PEST_PANEL_SQL,
                                ["northing", "easting", "week_start"]),
    "field_trend_lines": (panels.field_trend_lines, panels.FIELD_TREND_LINES_SQL, ["week_start"]),
    "survey_quality_report": (panels.cleaning_stage_counts, panels.SURVEY_QUALITY_REPORT_SQL,
                              ["stage_order"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    fn, sql, key = CASES[name]
    assert_matches(fn(spark, root), root, sql, key, tol=1e-6)


def test_panel_write_is_partitioned_and_rerun_safe(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "panel")
    first = sorted(tuple(r) for r in panels.write_pest_panel(spark, root, out).collect())
    second = sorted(tuple(r) for r in panels.write_pest_panel(spark, root, out).collect())
    assert first == second and len(first) == panels.build_pest_panel(spark, root).count()
    assert any(name.startswith("crop=") for name in os.listdir(out))
