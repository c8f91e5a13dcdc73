"""Panel builds: the weather-enriched pest panel, the weekly single-pest series,
their cleaning report and the trend lines of the busiest location.

The builds are one lazy plan each.  The survey branch shuffles on the series;
the weather branch aggregates readings once on (station, parameter, day) and
joins the neighbour table; one join on (location, day) merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightcast.functions import dates
from blightcast.ledger import shared_folder
from blightcast.operators import panel as panel_ops
from blightcast.operators import timeseries as ts
from blightcast.operators.locations import validate_coordinates
from blightcast.plans import params as P
from blightcast.plans import survey, weather
from blightcast.plans.sql_parts import (LATEST_GRADINGS_CTE, decimal_sql, inverse_tm_sql,
                                        observations_cte, pest_panel_cte, prefix_ok_sql,
                                        sql_list, valid_coordinates_cte)
from blightcast.plans.weather import _weekly_sql
from blightcast.sinks import write_table
from blightcast.sources import tables

PANEL_ATTRS = ("crop", "variety", "county", "northing", "easting", "harvest_year")


def _crop_panel(spark: SparkSession, root: str, crop: str, pests, methods=P.PANEL_METHODS
                ) -> DataFrame:
    obs = (survey.latest_gradings(spark, root)
           .where((F.col("crop") == F.lit(crop)) & F.col("obs_date").isNotNull()))
    obs = panel_ops.filter_observations(obs, methods, pests)
    return panel_ops.pivot_pests(obs, pests, first_cols=PANEL_ATTRS)


def cleaned_panel(spark: SparkSession, root: str, crop: str = "winter wheat",
                  pests=P.WHEAT_PESTS, start_weeks=(15, 19), stop_weeks=(26, 29),
                  box=P.COUNTRY_BOX) -> DataFrame:
    """Pivoted crop panel after the incomplete-row, season-span and coordinate rules."""
    wide = _crop_panel(spark, root, crop, pests)
    complete = wide.na.drop(subset=["obs_date", "stage", "northing", "easting"])
    spans = complete.groupBy("doc_id").agg(F.min("obs_date").alias("_first"),
                                          F.max("obs_date").alias("_last"))
    kept = spans.where(dates.iso_week(F.col("_first")).between(*start_weeks)
                       & dates.iso_week(F.col("_last")).between(*stop_weeks)).select("doc_id")
    spanned = complete.join(kept, "doc_id", "left_semi").withColumn(
        "week", dates.iso_week(F.col("obs_date")))
    located = validate_coordinates(spanned, box=box)
    return located.where(F.col("in_box")).drop("in_box")


def pest_weather_panel(spark: SparkSession, root: str, crop: str = "winter wheat",
                       pests=P.WHEAT_PESTS, k: int = P.NEAREST_K, start: str = P.PERIOD_START,
                       end: str = P.PERIOD_END) -> DataFrame:
    """Field-by-visit panel of pest severities with nine trailing-week weather columns."""
    base = cleaned_panel(spark, root, crop, pests)
    pairs = tuple(P.PANEL_WEATHER_COLUMNS)
    targets = base.select("northing", "easting", F.col("obs_date").alias("day")).where(
        F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).distinct()
    locs = (base.select("northing", "easting").distinct()
            .withColumn("x", F.col("easting").cast("double"))
            .withColumn("y", F.col("northing").cast("double")))
    wx = weather.weather_at_locations(spark, root, pairs=pairs, k=k, start=start, end=end,
                                      targets=targets, locations=locs)
    cols = []
    for (param, agg), name in P.PANEL_WEATHER_COLUMNS.items():
        cols.append(F.max(F.when((F.col("param_id") == param) & (F.col("agg") == agg),
                                 F.col("value"))).alias(name))
    wide_wx = wx.groupBy("northing", "easting", F.col("day").alias("obs_date")).agg(*cols)
    pest_cols = [p.replace(" ", "_") for p in pests]
    out = base.join(wide_wx, ["northing", "easting", "obs_date"], "left")
    return out.select("doc_id", "obs_date", "week", "variety", "county", "stage", "latitude",
                      "longitude", *pest_cols, *P.PANEL_WEATHER_COLUMNS.values(),
                      "crop", "harvest_year")


def build_pest_panel(spark: SparkSession, root: str) -> DataFrame:
    """The winter-wheat pest panel with trailing-week weather, kept in ``pest_panel`` in the shared folder.

    Beside it, ``pest_panel_cleaning`` counts the rows that each cleaning rule removes.
    """
    folder = shared_folder(spark)
    write_table(cleaning_stage_counts(spark, root), f"{folder}/pest_panel_cleaning")
    return write_pest_panel(spark, root, f"{folder}/pest_panel").drop("crop", "harvest_year")


def write_pest_panel(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Build the panel and write it partitioned by crop and harvest year.

    The whole table is replaced, so a rerun after a stop leaves the same output
    instead of adding to it.
    """
    panel = pest_weather_panel(spark, root)
    write_table(panel, out_path, partition_by=["crop", "harvest_year"])
    return spark.read.schema(panel.schema).parquet(out_path)


def cleaning_stage_counts(spark: SparkSession, root: str, box=P.COUNTRY_BOX) -> DataFrame:
    """Rows removed by each cleaning rule of the panel job, in order."""
    docs = tables.survey_docs(spark, root).select("doc_id")
    wide = survey.pest_panel(spark, root)
    complete = wide.na.drop(subset=["obs_date", "stage", "northing", "easting"])
    span_ok = survey.season_span_filter(spark, root).select("doc_id")
    spanned = complete.join(span_ok, "doc_id", "left_semi")
    valid = survey.valid_documents(spark, root, box=box).select("doc_id", "in_box")
    located = spanned.join(valid, "doc_id", "left_semi")
    boxed = located.join(valid.where(F.col("in_box")), "doc_id", "left_semi")
    counts = [
        docs.agg(F.count(F.lit(1)).alias("n"), F.lit(0).alias("stage_order")),
        docs.agg(F.countDistinct("doc_id").alias("n"), F.lit(1).alias("stage_order")),
        wide.agg(F.count(F.lit(1)).alias("n"), F.lit(2).alias("stage_order")),
        complete.agg(F.count(F.lit(1)).alias("n"), F.lit(3).alias("stage_order")),
        spanned.agg(F.count(F.lit(1)).alias("n"), F.lit(4).alias("stage_order")),
        located.agg(F.count(F.lit(1)).alias("n"), F.lit(5).alias("stage_order")),
        boxed.agg(F.count(F.lit(1)).alias("n"), F.lit(6).alias("stage_order")),
    ]
    n = counts[0]
    for c in counts[1:]:
        n = n.unionByName(c)
    levels = n.groupBy().pivot("stage_order", list(range(7))).agg(F.first("n"))
    stages = [(1, "latest", "0", "1"), (2, "incomplete", "2", "3"), (3, "span", "3", "4"),
              (4, "coordinates", "4", "5"), (5, "box", "5", "6")]
    rows = None
    for order, name, before, after in stages:
        r = levels.select(F.lit(order).alias("stage_order"), F.lit(name).alias("stage"),
                          F.col(before).cast("long").alias("rows_in"),
                          (F.col(before) - F.col(after)).cast("long").alias("rows_removed"),
                          F.col(after).cast("long").alias("rows_out"))
        rows = r if rows is None else rows.unionByName(r)
    return rows


def single_pest_weekly(spark: SparkSession, root: str, crop: str = "winter wheat",
                       pest: str = "septoria leaf blotch", start: str = "2020-01-07",
                       end: str = P.PERIOD_END, k: int = 4, box=P.COUNTRY_BOX) -> DataFrame:
    """Weekly per-location series of one crop and pest with susceptibility and weather."""
    g = survey.latest_gradings(spark, root).where(
        (F.col("crop") == F.lit(crop)) & (F.col("pest") == F.lit(pest)))
    g = g.na.drop(subset=["obs_date", "stage", "northing", "easting"])
    ident = ["doc_id", "obs_date", "pest", "severity", "stage", "northing", "easting", "variety"]
    g = g.groupBy(*ident).agg(F.min(F.struct("visit_pos", "grading_pos")).alias("_pos"))
    g = validate_coordinates(g, box=box).where(F.col("in_box"))
    g = g.withColumn("week_start", dates.week_start(F.col("obs_date")))
    order = F.struct("obs_date", "doc_id", "_pos")
    weekly = g.groupBy("northing", "easting", "week_start").agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"),
        panel_ops.first_non_null(F.col("variety"), order).alias("variety"),
        F.avg("severity").alias("severity"), F.avg("stage").alias("stage"))
    lookup = tables.susceptibility(spark, root).select(
        "variety", F.col(pest.replace(" ", "_")).alias("susceptibility"))
    weekly = weekly.join(F.broadcast(lookup), "variety", "left")
    targets = weekly.select("northing", "easting", F.col("week_start").alias("day")).where(
        F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).distinct()
    locs = (weekly.select("northing", "easting").distinct()
            .withColumn("x", F.col("easting").cast("double"))
            .withColumn("y", F.col("northing").cast("double")))
    wx = weather.weather_at_locations(spark, root, pairs=((2, "mean"), (5, "sum")), k=k,
                                      start=start, end=end, targets=targets, locations=locs)
    wide_wx = wx.groupBy("northing", "easting", F.col("day").alias("week_start")).agg(
        F.max(F.when(F.col("param_id") == 2, F.col("value"))).alias("temp_mean"),
        F.max(F.when(F.col("param_id") == 5, F.col("value"))).alias("rain_sum"))
    out = weekly.join(wide_wx, ["northing", "easting", "week_start"], "left")
    return out.select("northing", "easting", "week_start", "latitude", "longitude", "variety",
                      "severity", "stage", "susceptibility", "temp_mean", "rain_sum")


def build_single_pest_panel(spark: SparkSession, root: str) -> DataFrame:
    """Weekly septoria series per winter-wheat location, kept in ``single_pest_panel`` in the shared folder."""
    return write_single_pest_panel(spark, root, f"{shared_folder(spark)}/single_pest_panel")


def write_single_pest_panel(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Build the weekly series and overwrite the table at ``out_path``."""
    write_table(single_pest_weekly(spark, root), out_path)
    return spark.read.parquet(out_path)


def field_trend_lines(spark: SparkSession, root: str, gap_days: int = 30) -> DataFrame:
    """Weekly trend lines of the busiest location: gaps blanked, with smoothed companions."""
    weekly = single_pest_weekly(spark, root)
    counts = weekly.groupBy("northing", "easting").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), "northing", "easting").limit(1)
    rows = weekly.join(F.broadcast(top.select("northing", "easting")), ["northing", "easting"])
    w = Window.partitionBy("northing", "easting").orderBy("week_start")
    rows = rows.withColumn("gap_days", F.datediff("week_start", F.lag("week_start", 1).over(w)))
    blank = F.coalesce(F.col("gap_days") > gap_days, F.lit(False))
    rows = (rows.withColumn("severity", F.when(~blank, F.col("severity")))
            .withColumn("stage", F.when(~blank, F.col("stage")))
            .withColumn("_key", F.concat_ws("|", "northing", "easting")))
    width = F.greatest(F.lit(5), F.floor(F.col("_n") / 45))
    smooth = ts.trailing_mean_varwidth(rows, "_key", "week_start", [
        ("severity_smooth", "severity", width), ("stage_smooth", "stage", width)])
    return smooth.select("northing", "easting", "week_start", F.col("gap_days").cast("int"),
                         "severity", "stage", "severity_smooth", "stage_smooth")


def pest_panel_sql(crop: str = "winter wheat", pests=P.WHEAT_PESTS) -> str:
    pest_cols = [x.replace(" ", "_") for x in pests]
    lat, lon = inverse_tm_sql(decimal_sql("northing"), decimal_sql("easting"))
    weather_cols = ",\n       ".join(
        f"max(value) FILTER (WHERE param_id = {p} AND agg = '{a}') AS {name}"
        for (p, a), name in P.PANEL_WEATHER_COLUMNS.items())
    return f"""WITH {LATEST_GRADINGS_CTE},
obs AS (SELECT * FROM latest_gradings WHERE crop = '{crop}' AND obs_date IS NOT NULL
          AND method IN ({sql_list(P.PANEL_METHODS)}) AND pest IN ({sql_list(pests)})),
{pest_panel_cte(pests, source="obs", name="wide", first_cols=("variety", "county", "northing", "easting"))},
complete AS (SELECT * FROM wide WHERE stage IS NOT NULL AND northing IS NOT NULL AND easting IS NOT NULL),
spans AS (SELECT doc_id FROM complete GROUP BY doc_id
          HAVING weekofyear(min(obs_date)) BETWEEN 15 AND 19 AND weekofyear(max(obs_date)) BETWEEN 26 AND 29),
placed AS (SELECT c.*, {lat} AS latitude, {lon} AS longitude FROM complete c JOIN spans USING (doc_id)
           WHERE {prefix_ok_sql('northing', 7)} AND {prefix_ok_sql('easting', 6)}),
located AS (SELECT * FROM placed WHERE latitude BETWEEN 55 AND 70 AND longitude BETWEEN 10 AND 25),
w AS ({_weekly_sql(tuple(P.PANEL_WEATHER_COLUMNS))}),
wp AS (SELECT northing, easting, day, {weather_cols} FROM w GROUP BY northing, easting, day)
SELECT l.doc_id, l.obs_date, CAST(weekofyear(l.obs_date) AS INTEGER) AS week, variety, county, stage,
       latitude, longitude, {", ".join(pest_cols)}, {", ".join(P.PANEL_WEATHER_COLUMNS.values())}
FROM located l LEFT JOIN wp ON wp.northing = l.northing AND wp.easting = l.easting AND wp.day = l.obs_date"""


BUILD_PEST_PANEL_SQL = pest_panel_sql()

SURVEY_QUALITY_REPORT_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)},
{pest_panel_cte(P.OBSERVATION_PESTS)},
{valid_coordinates_cte()},
span_ok AS (SELECT doc_id FROM latest_gradings WHERE obs_date IS NOT NULL GROUP BY doc_id
            HAVING weekofyear(min(obs_date)) BETWEEN 15 AND 19 AND weekofyear(max(obs_date)) BETWEEN 26 AND 29),
complete AS (SELECT * FROM panel WHERE stage IS NOT NULL AND northing IS NOT NULL AND easting IS NOT NULL),
spanned AS (SELECT * FROM complete WHERE doc_id IN (SELECT doc_id FROM span_ok)),
located AS (SELECT * FROM spanned WHERE doc_id IN (SELECT doc_id FROM valid_docs)),
boxed AS (SELECT * FROM located WHERE doc_id IN (SELECT doc_id FROM valid_docs WHERE in_box)),
n AS (SELECT (SELECT count(*) FROM survey_docs) AS n0, (SELECT count(DISTINCT doc_id) FROM survey_docs) AS n1,
             (SELECT count(*) FROM panel) AS n2, (SELECT count(*) FROM complete) AS n3,
             (SELECT count(*) FROM spanned) AS n4, (SELECT count(*) FROM located) AS n5,
             (SELECT count(*) FROM boxed) AS n6)
SELECT * FROM (
  SELECT 1 AS stage_order, 'latest' AS stage, n0 AS rows_in, n0 - n1 AS rows_removed, n1 AS rows_out FROM n
  UNION ALL SELECT 2, 'incomplete', n2, n2 - n3, n3 FROM n
  UNION ALL SELECT 3, 'span', n3, n3 - n4, n4 FROM n
  UNION ALL SELECT 4, 'coordinates', n4, n4 - n5, n5 FROM n
  UNION ALL SELECT 5, 'box', n5, n5 - n6, n6 FROM n)"""


def _single_pest_sql() -> str:
    lat, lon = inverse_tm_sql(decimal_sql("northing"), decimal_sql("easting"))
    start, end = "2020-01-07", P.PERIOD_END
    head = f"""{LATEST_GRADINGS_CTE},
g AS (SELECT * FROM latest_gradings WHERE crop = 'winter wheat' AND pest = 'septoria leaf blotch'
        AND obs_date IS NOT NULL AND stage IS NOT NULL AND northing IS NOT NULL AND easting IS NOT NULL),
d AS (SELECT doc_id, obs_date, pest, severity, stage, northing, easting, variety,
             min(struct_pack(v := visit_pos, g := grading_pos)) AS pos
      FROM g GROUP BY doc_id, obs_date, pest, severity, stage, northing, easting, variety),
v AS (SELECT * FROM (SELECT d.*, {lat} AS latitude, {lon} AS longitude FROM d
                     WHERE {prefix_ok_sql('northing', 7)} AND {prefix_ok_sql('easting', 6)})
      WHERE latitude BETWEEN 55 AND 70 AND longitude BETWEEN 10 AND 25),
wk AS (SELECT northing, easting, CAST(date_trunc('week', obs_date) AS DATE) AS week_start,
              any_value(latitude) AS latitude, any_value(longitude) AS longitude,
              arg_min(variety, struct_pack(o := obs_date, d := doc_id, p := pos))
                FILTER (WHERE variety IS NOT NULL) AS variety,
              avg(severity) AS severity, avg(stage) AS stage
       FROM v GROUP BY northing, easting, CAST(date_trunc('week', obs_date) AS DATE))"""
    weekly = _weekly_sql(((2, "mean"), (5, "sum")), k=4, start=start, end=end, head=head,
                         locs="SELECT DISTINCT northing, easting FROM wk",
                         targets=f"""SELECT DISTINCT northing, easting, week_start AS day FROM wk
                                     WHERE week_start BETWEEN DATE '{start}' AND DATE '{end}'""")
    body = weekly.split("WITH ", 1)[1]
    final = body.rsplit("SELECT northing, easting, CAST(param_id AS INTEGER)", 1)
    return f"""WITH {final[0].rstrip()},
w AS (SELECT northing, easting, CAST(param_id AS INTEGER){final[1]})
SELECT wk.northing, wk.easting, wk.week_start, wk.latitude, wk.longitude, wk.variety,
       wk.severity, wk.stage, s.septoria_leaf_blotch AS susceptibility,
       (SELECT value FROM w WHERE w.northing = wk.northing AND w.easting = wk.easting
          AND w.day = wk.week_start AND w.param_id = 2) AS temp_mean,
       (SELECT value FROM w WHERE w.northing = wk.northing AND w.easting = wk.easting
          AND w.day = wk.week_start AND w.param_id = 5) AS rain_sum
FROM wk LEFT JOIN susceptibility s ON s.variety = wk.variety"""


BUILD_SINGLE_PEST_PANEL_SQL = _single_pest_sql()

FIELD_TREND_LINES_SQL = f"""WITH sp AS ({BUILD_SINGLE_PEST_PANEL_SQL}),
top AS (SELECT northing, easting FROM sp GROUP BY northing, easting
        ORDER BY count(*) DESC, northing, easting LIMIT 1),
r AS (SELECT sp.*, count(*) OVER () AS n,
             CAST(week_start - lag(week_start) OVER (ORDER BY week_start) AS INTEGER) AS gap_days
      FROM sp JOIN top USING (northing, easting)),
m AS (SELECT northing, easting, week_start, gap_days, n,
             CASE WHEN gap_days > 30 THEN NULL ELSE severity END AS severity,
             CASE WHEN gap_days > 30 THEN NULL ELSE stage END AS stage,
             row_number() OVER (ORDER BY week_start) AS rn FROM r)
SELECT northing, easting, week_start, gap_days, severity, stage,
       CASE WHEN severity IS NOT NULL THEN (SELECT avg(q.severity) FROM m q WHERE q.rn <= m.rn
            AND q.rn > m.rn - greatest(5, m.n // 45)) END AS severity_smooth,
       CASE WHEN stage IS NOT NULL THEN (SELECT avg(q.stage) FROM m q WHERE q.rn <= m.rn
            AND q.rn > m.rn - greatest(5, m.n // 45)) END AS stage_smooth
FROM m"""
