"""Work on tables that grow is dealt over tasks and never sent whole to every executor."""

from __future__ import annotations

from pyspark.sql import functions as F

from blightcast.operators import locations
from blightcast.operators import weather as wx
from blightcast.plans import survey, weather


def test_points_of_one_partition_are_searched_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(locations, "POINTS_PER_TASK", 100, raising=False)
    points = spark.range(0, 1000, 1, 1).select(F.col("id").alias("p"), (F.col("id") % 37).cast("double").alias("x"),
                                               (F.col("id") % 41).cast("double").alias("y"))
    sites = spark.range(40).select(F.col("id").alias("s"), F.col("id").cast("double").alias("x"), F.lit(0.0).alias("y"))
    found = locations.nearest_neighbours(points, sites, ["p"], "s", 3)
    assert found.count() == 3000
    assert found.select(F.spark_partition_id()).distinct().count() > 5


def test_weather_of_many_days_is_not_broadcast(spark, capsys):
    targets = spark.sql("SELECT 'a' AS loc, DATE'2020-05-08' AS day UNION ALL SELECT 'b', DATE'2020-05-08'")
    near = spark.sql("SELECT loc, 5 AS param_id, explode(array(7L, 8L)) AS station_key FROM VALUES ('a'), ('b') AS t(loc)")
    daily = spark.sql("""SELECT 7L AS station_key, 5 AS param_id, explode(sequence(DATE'2020-05-01', DATE'2020-05-09')) AS day,
                                1D AS min_value, 1D AS max_value, 1D AS sum_value, 1D AS mean_value, 1L AS n_values""")
    found = wx.location_day_weather(targets, near, daily, [(5, "sum")], ["loc"])
    assert sorted((r["loc"], r["value"]) for r in found.collect()) == [("a", 7.0), ("b", 7.0)]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_documents_of_the_weather_slice_are_not_broadcast(spark, sf001, capsys):
    weather.visit_weather_slice(spark, sf001).explain()
    assert "BroadcastHashJoin [doc_id" not in capsys.readouterr().out


def test_readings_are_dealt_over_tasks_by_their_number(spark, sf001, monkeypatch, capsys):
    usual = {tuple(r) for r in weather.normalize_readings(spark, sf001).collect()}
    monkeypatch.setattr(weather, "READINGS_PER_TASK", weather.tables.all_readings(spark, sf001).count() // 40, raising=False)
    found = weather.normalize_readings(spark, sf001)
    found.explain()
    assert "day#" in (plan := capsys.readouterr().out) and any(f", {n})" in plan for n in (41, 42))
    assert {tuple(r) for r in found.collect()} == usual


def test_documents_are_dealt_over_tasks_by_their_number(spark, sf001, monkeypatch, capsys):
    usual = {tuple(r) for r in survey.latest_gradings(spark, sf001).collect()}
    landed = survey.tables.survey_docs(spark, sf001).count()
    monkeypatch.setattr(survey, "DOCUMENTS_PER_TASK", 1, raising=False)
    found = survey.latest_gradings(spark, sf001)
    found.explain()
    assert "hashpartitioning(doc_id#" in (plan := capsys.readouterr().out) and f", {landed + 1})" in plan
    assert {tuple(r) for r in found.collect()} == usual
