"""Streaming and incremental jobs reach the same final state as the batch jobs."""

from __future__ import annotations

import os

from blightcast.plans import archives, survey, weather
from blightcast.streaming import jobs
from tests.conftest import data_root
from tests.oracle import assert_matches


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def test_ingest_survey_docs_matches_latest_flatten(spark, scratch_dir):
    root = os.path.join(data_root(), "odd")
    got = jobs.ingest_survey_docs_to(spark, root, os.path.join(scratch_dir, "ingest"))
    want = survey.latest_gradings(spark, root)
    cols = [c for c in jobs.INGEST_COLUMNS if c != "fetched_at"]
    assert _rows(got.select(*cols)) == _rows(want.select(*cols))


def test_ingest_rerun_changes_nothing(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    work = os.path.join(scratch_dir, "again")
    first = _rows(jobs.ingest_survey_docs_to(spark, root, work))
    second = _rows(jobs.ingest_survey_docs_to(spark, root, work))
    assert first == second


def test_stream_panel_matches_batch_panel(spark, scratch_dir):
    root = os.path.join(data_root(), "odd")
    got = jobs.stream_survey_panel_to(spark, root, os.path.join(scratch_dir, "panel"))
    want = survey.pest_panel(spark, root).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_stream_station_daily_matches_batch(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    got = jobs.stream_station_daily_to(spark, root, os.path.join(scratch_dir, "daily"))
    want = weather.station_daily_summary(spark, root)
    a = {(r[0], r[1], r[2]): r for r in got.collect()}
    b = {(r[0], r[1], r[2]): r for r in want.select(*got.columns).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k][3:], b[k][3:]):
            assert (x is None and y is None) or abs(x - y) < 1e-9


def test_archive_parse_rejects_and_winner(spark):
    # Made-up archive text for the test: one instant file with a bad value line.
    lines = [("2-99.csv", 1, "Stationsnamn;Stationsnummer"), ("2-99.csv", 2, "X;99"),
             ("2-99.csv", 3, "Datum;Tid (UTC);Lufttemperatur;Kvalitet;;Tidsutsnitt:"),
             ("2-99.csv", 4, "2023-09-01;06:00:00;11.5;G;;remark"),
             ("2-99.csv", 5, "2023-09-02;06:00:00;;G;;"),
             ("2-99.csv", 6, "2023-09-03;06:00:00;abc;G;;"),
             ("2-99.csv", 7, "")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    ok, bad = archives.parse_archive_lines(df)
    got = sorted((r["ts"].day, r["value"]) for r in ok.collect())
    assert got == [(1, 11.5), (2, None)]
    assert [r["line_no"] for r in bad.collect()] == [6]


def test_ingest_in_several_batches_with_late_old_delivery(spark, scratch_dir):
    import time
    from pyspark.sql import functions as F
    from blightcast.sources import tables
    root = os.path.join(data_root(), "odd")
    docs = tables.survey_docs(spark, root)
    cut = docs.agg(F.expr("percentile_approx(fetched_at, 0.5)")).first()[0]
    land = os.path.join(scratch_dir, "landing")
    # Newer half lands first, the older half afterwards: old copies must not win.
    for i, part in enumerate([docs.where(F.col("fetched_at") >= cut),
                              docs.where(F.col("fetched_at") < cut)]):
        part.coalesce(1).write.parquet(os.path.join(scratch_dir, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(scratch_dir, f"part{i}")) if f.endswith(".parquet")][0]
        os.makedirs(land, exist_ok=True)
        os.rename(os.path.join(scratch_dir, f"part{i}", src),
                  os.path.join(land, f"survey_docs_{i}.parquet"))
        time.sleep(1.1)
    got = jobs.ingest_survey_docs_to(spark, land, os.path.join(scratch_dir, "work"))
    want = survey.latest_gradings(spark, root)
    cols = [c for c in jobs.INGEST_COLUMNS if c != "fetched_at"]
    assert _rows(got.select(*cols)) == _rows(want.select(*cols))


def test_archive_merge_rerun_changes_nothing(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    out, bad = os.path.join(scratch_dir, "readings"), os.path.join(scratch_dir, "rejects")
    first = _rows(archives.write_merged_readings(spark, root, out, bad))
    second = _rows(archives.write_merged_readings(spark, root, out, bad))
    assert first == second
    assert any(name.startswith("param_id=") for name in os.listdir(out))


def test_tables_landed_as_folders_are_streamed(spark, sf001, scratch_dir):
    docs = spark.read.parquet(f"{sf001}/survey_docs.parquet")
    docs.repartition(3).write.parquet(f"{scratch_dir}/survey_docs.parquet")
    stream = jobs.table_stream(spark, scratch_dir, "survey_docs", 2)
    query = stream.writeStream.format("memory").queryName("landed_folder").option(
        "checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed_folder").count() == docs.count()


def test_late_readings_and_corrections_change_their_day(spark, scratch_dir):
    import time
    from blightcast.sources import tables
    # Made-up readings: the second delivery corrects one value, adds one, and brings an outdated and a repeated one.
    deliveries = [[("06:00:00", 5.0, 2), ("12:00:00", 7.0, 2)],
                  [("06:00:00", 1.0, 3), ("12:00:00", 9.0, 1), ("12:00:00", 7.0, 2), ("18:00:00", 4.0, 3)]]
    for i, readings in enumerate(deliveries):
        values = ", ".join(f"('{t}', {v}D, {day})" for t, v, day in readings)
        made = {"station_key": "7", "param_id": "2", "obs_day": "DATE'2020-05-01'", "obs_time": "t", "value": "v",
                "loaded_at": "to_timestamp_ntz(concat('2020-06-0', d))"}
        rows = spark.sql(f"SELECT * FROM VALUES {values} AS r(t, v, d)").selectExpr(
            *[f"CAST({made.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in tables.STATION_READING_SCHEMA])
        rows.coalesce(1).write.parquet(f"{scratch_dir}/landing/station_readings_{i}.parquet")
        time.sleep(1.1)
    found = jobs.stream_station_daily_to(spark, f"{scratch_dir}/landing", f"{scratch_dir}/work").collect()
    assert [tuple(r)[3:] for r in found] == [(1.0, 7.0, 12.0, 4.0, 3)]
