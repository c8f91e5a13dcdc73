"""Weather jobs: eligible stations, nearest stations, clean readings, daily and
trailing-week weather at field locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.operators import weather as wx
from blightcast.operators.locations import nearest_neighbours
from blightcast.plans import params as P
from blightcast.plans import survey
from blightcast.plans.sql_parts import (LATEST_DOCS_CTE, LATEST_GRADINGS_CTE, forward_tm_sql,
                                        observations_cte, pest_panel_cte,
                                        valid_coordinates_cte)
from blightcast.session import cut_lineage
from blightcast.sources import tables

LOCATION = ("northing", "easting")
READINGS_PER_TASK = 1_000_000


# --- building blocks -------------------------------------------------------------------

def stations(spark: SparkSession, root: str, start: str = P.PERIOD_START,
             end: str = P.PERIOD_END, param_ids=P.WEATHER_PARAMS) -> DataFrame:
    return wx.eligible_stations(tables.station_catalog(spark, root), start, end,
                                param_ids=param_ids)


def field_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct in-box location texts, placed at the texts read as grid metres."""
    v = survey.valid_documents(spark, root).where(F.col("in_box"))
    return (v.select(*LOCATION).distinct()
            .withColumn("x", F.col("easting").cast("double"))
            .withColumn("y", F.col("northing").cast("double")))


def location_neighbours(spark: SparkSession, root: str, k: int = P.NEAREST_K,
                        start: str = P.PERIOD_START, end: str = P.PERIOD_END,
                        param_ids=P.WEATHER_PARAMS, max_dist: float | None = None,
                        locations: DataFrame | None = None) -> DataFrame:
    """k nearest eligible stations of every field location, per weather parameter."""
    locs = locations if locations is not None else field_locations(spark, root)
    # Each location is searched once per weather parameter (a fixed short list).
    per_param = locs.withColumn("param_id", F.explode(F.array(*[F.lit(p) for p in param_ids])))
    st = stations(spark, root, start, end, param_ids).select(
        "param_id", "station_key", F.col("easting").alias("x"), F.col("northing").alias("y"))
    return nearest_neighbours(per_param, st, list(LOCATION), "station_key", k, ["param_id"],
                              max_dist=max_dist)


def clean_readings(spark: SparkSession, root: str, start: str | None = P.PERIOD_START,
                   end: str | None = P.PERIOD_END, stations_used: DataFrame | None = None,
                   readings: DataFrame | None = None) -> DataFrame:
    """Normalised readings, optionally only of the (param, station) pairs in use.

    Without ``readings`` these are the ones of the running delivery.  Every task
    sorts its readings, so large tables are dealt over tasks by their number.
    """
    tasks = tables.all_readings(spark, root).count() // READINGS_PER_TASK + 1
    raw = readings if readings is not None else tables.station_readings(spark, root)
    if stations_used is not None:
        # Bounded by the station catalogue, so the semi-join side is broadcast.
        raw = raw.join(F.broadcast(stations_used.select("param_id", "station_key").distinct()),
                       ["param_id", "station_key"], "left_semi")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return wx.normalize_readings(raw, start, end, tasks if tasks > usual else None)


def daily_weather(spark: SparkSession, root: str, start: str | None = P.PERIOD_START,
                  end: str | None = P.PERIOD_END, stations_used: DataFrame | None = None
                  ) -> DataFrame:
    return wx.station_daily(clean_readings(spark, root, start, end, stations_used))


def observation_days(spark: SparkSession, root: str, start: str = P.PERIOD_START,
                     end: str = P.PERIOD_END) -> DataFrame:
    """Distinct (location, day) of latest-copy observations inside the period."""
    g = survey.latest_gradings(spark, root)
    return (g.where(F.col("obs_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .select(*LOCATION, F.col("obs_date").alias("day")).distinct())


def weather_at_locations(spark: SparkSession, root: str, pairs=P.WEATHER_PAIRS,
                         k: int = P.NEAREST_K, start: str = P.PERIOD_START,
                         end: str = P.PERIOD_END, targets: DataFrame | None = None,
                         locations: DataFrame | None = None) -> DataFrame:
    """Trailing-week weather per (location, param, agg, day) at observation days.

    Readings of the backfill count like those of the running delivery.  Only
    days that some observation looks back on are shuffled; the list of them is
    as long as the period at most, so it is broadcast.
    """
    params = sorted({p for p, _ in pairs})
    locs = cut_lineage(locations if locations is not None else field_locations(spark, root))
    # The neighbour table is small (locations x parameters x k) and used twice.
    nb = cut_lineage(location_neighbours(spark, root, k, start, end, params, locations=locs))
    tgt = targets if targets is not None else observation_days(spark, root, start, end)
    tgt = cut_lineage(tgt.join(locs.select(*LOCATION), list(LOCATION), "left_semi"))
    days = tgt.select(F.explode(F.sequence(F.date_sub("day", 6), "day")).alias("day")).distinct()
    raw = tables.all_readings(spark, root).withColumn("day", F.to_date(wx.reading_time(
        F.col("obs_day"), F.col("obs_time"), F.col("period_from"))))
    raw = raw.join(F.broadcast(days), "day", "left_semi").drop("day")
    daily = wx.station_daily(clean_readings(spark, root, start, end, nb, raw))
    return wx.location_day_weather(tgt, nb, daily, pairs, LOCATION)


# --- jobs -----------------------------------------------------------------------------

def eligible_stations(spark: SparkSession, root: str, param_id: int = 2) -> DataFrame:
    """Core-network stations of one parameter valid over the whole period."""
    return stations(spark, root, param_ids=[param_id]).select(
        "station_key", "latitude", "longitude", "easting", "northing", "valid_from", "valid_to")


_ST_N, _ST_E = forward_tm_sql("latitude", "longitude")
ELIGIBLE_STATIONS_SQL = f"""SELECT station_key, latitude, longitude, {_ST_E} AS easting,
       {_ST_N} AS northing, make_timestamp(valid_from_ms * 1000) AS valid_from,
       make_timestamp(valid_to_ms * 1000) AS valid_to
FROM station_catalog
WHERE param_id = 2 AND network = 'CORE' AND valid_from_ms < 1451606400000
  AND valid_to_ms > 1704067200000"""


def nearest_stations(spark: SparkSession, root: str) -> DataFrame:
    """k = 3 nearest eligible stations of each field location for each parameter."""
    return location_neighbours(spark, root).select(
        "northing", "easting", "param_id", "rank", "station_key", "distance")


NEAREST_STATIONS_SQL = f"""WITH {LATEST_DOCS_CTE},
{valid_coordinates_cte()},
locs AS (SELECT DISTINCT northing, easting FROM valid_docs WHERE in_box),
st AS (SELECT param_id, station_key, {_ST_E} AS x, {_ST_N} AS y FROM station_catalog
       WHERE param_id IN (2, 5, 10, 39, 6, 24) AND network = 'CORE'
         AND valid_from_ms < 1451606400000 AND valid_to_ms > 1704067200000),
pairs AS (SELECT l.northing, l.easting, s.param_id, s.station_key,
                 sqrt(power(CAST(l.easting AS DOUBLE) - s.x, 2) + power(CAST(l.northing AS DOUBLE) - s.y, 2)) AS distance
          FROM locs l CROSS JOIN st s)
SELECT northing, easting, param_id, CAST(rank AS INTEGER) AS rank, station_key, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY northing, easting, param_id
                               ORDER BY distance, station_key) AS rank FROM pairs)
WHERE rank <= 3"""


def normalize_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with one timestamp, latest version only, strictly inside the period."""
    return clean_readings(spark, root).select("station_key", "param_id", "ts", "value", "quality")


ALL_READINGS_SQL = "(SELECT * FROM station_readings UNION ALL BY NAME SELECT * FROM station_backfill)"


def _readings_cte(start: str = P.PERIOD_START, end: str = P.PERIOD_END, source: str = "station_readings") -> str:
    return f"""timed AS (
  SELECT station_key, param_id,
         coalesce(CASE WHEN obs_day IS NOT NULL AND obs_time IS NOT NULL
                       THEN try_strptime(CAST(obs_day AS VARCHAR) || ' ' || obs_time, '%Y-%m-%d %H:%M:%S') END,
                  period_from) AS ts,
         value, quality, loaded_at
  FROM {source}),
readings AS (
  SELECT station_key, param_id, ts, value, quality FROM (
    SELECT *, row_number() OVER (PARTITION BY station_key, param_id, ts
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST, quality DESC NULLS LAST) AS _rn
    FROM timed WHERE ts IS NOT NULL AND ts > TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}')
  WHERE _rn = 1)"""


READINGS_CTE = _readings_cte()

NORMALIZE_READINGS_SQL = f"""WITH {READINGS_CTE}
SELECT * FROM readings"""


def station_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Station-day minimum, maximum, sum and mean of normalised readings."""
    return daily_weather(spark, root).select(
        "station_key", "param_id", "day", "min_value", "max_value", "sum_value", "mean_value",
        "n_values")


def daily_cte(start: str = P.PERIOD_START, end: str = P.PERIOD_END, source: str = "station_readings") -> str:
    return _readings_cte(start, end, source) + """,
daily AS (
  SELECT station_key, param_id, CAST(ts AS DATE) AS day, min(value) AS min_value,
         max(value) AS max_value, coalesce(sum(value), 0) AS sum_value, avg(value) AS mean_value,
         count(value) AS n_values
  FROM readings GROUP BY ALL)"""


DAILY_CTE = daily_cte()

STATION_DAILY_SUMMARY_SQL = f"""WITH {DAILY_CTE}
SELECT * FROM daily"""


def weekly_location_weather(spark: SparkSession, root: str) -> DataFrame:
    """Blended, trailing-week weather at every field location and observation day."""
    return weather_at_locations(spark, root).select(
        "northing", "easting", "param_id", "agg", "day", "value")


def _weekly_sql(pairs, k: int = P.NEAREST_K, start: str = P.PERIOD_START,
                end: str = P.PERIOD_END, head: str | None = None, locs: str | None = None,
                targets: str | None = None) -> str:
    """Trailing-week weather SQL; ``head`` CTEs define the tables ``locs``/``targets`` use."""
    pair_rows = ", ".join(f"({p}, '{a}')" for p, a in pairs)
    head = head or f"{LATEST_GRADINGS_CTE},\n{valid_coordinates_cte()}"
    locs = locs or "SELECT DISTINCT northing, easting FROM valid_docs WHERE in_box"
    targets = targets or f"""SELECT DISTINCT g.northing, g.easting, g.obs_date AS day
            FROM latest_gradings g JOIN locs USING (northing, easting)
            WHERE g.obs_date BETWEEN DATE '{start}' AND DATE '{end}'"""
    return f"""WITH {head},
{daily_cte(start, end, ALL_READINGS_SQL)},
locs AS ({locs}),
st AS (SELECT param_id, station_key, {_ST_E} AS x, {_ST_N} AS y FROM station_catalog
       WHERE network = 'CORE' AND valid_from_ms < {wx.epoch_ms(start)} AND valid_to_ms > {wx.epoch_ms(end)}),
nb AS (SELECT * FROM (
         SELECT l.northing, l.easting, s.param_id, s.station_key,
                row_number() OVER (PARTITION BY l.northing, l.easting, s.param_id ORDER BY
                  sqrt(power(CAST(l.easting AS DOUBLE) - s.x, 2) + power(CAST(l.northing AS DOUBLE) - s.y, 2)),
                  s.station_key) AS rank
         FROM locs l CROSS JOIN st s) WHERE rank <= {k}),
pairs(param_id, agg) AS (VALUES {pair_rows}),
targets AS ({targets}),
window_days AS (SELECT t.northing, t.easting, t.day, CAST(t.day - INTERVAL (i) DAY AS DATE) AS wday
                FROM targets t, range(7) r(i)),
blend AS (
  SELECT w.northing, w.easting, w.day, p.param_id, p.agg, w.wday,
         avg(CASE p.agg WHEN 'min' THEN d.min_value WHEN 'max' THEN d.max_value
                        WHEN 'sum' THEN d.sum_value ELSE d.mean_value END) AS b
  FROM window_days w CROSS JOIN pairs p
  LEFT JOIN nb ON nb.northing = w.northing AND nb.easting = w.easting AND nb.param_id = p.param_id
  LEFT JOIN daily d ON d.station_key = nb.station_key AND d.param_id = p.param_id AND d.day = w.wday
  GROUP BY w.northing, w.easting, w.day, p.param_id, p.agg, w.wday)
SELECT northing, easting, CAST(param_id AS INTEGER) AS param_id, agg, day,
       CASE WHEN count(b) = 7 THEN
         CASE agg WHEN 'min' THEN min(b) WHEN 'max' THEN max(b) WHEN 'sum' THEN sum(b) ELSE avg(b) END
       END AS value
FROM blend GROUP BY northing, easting, param_id, agg, day"""


WEEKLY_LOCATION_WEATHER_SQL = _weekly_sql(P.WEATHER_PAIRS)


def visit_weather_slice(spark: SparkSession, root: str) -> DataFrame:
    """Per field visit: pest severities, previous brown rust, and last week's rain."""
    from pyspark.sql import Window
    valid = survey.valid_documents(spark, root).where(F.col("in_box")).select("doc_id")
    # There are as many documents as fields and seasons, too many to broadcast.
    wide = survey.pest_panel(spark, root).join(valid.hint("merge"), "doc_id", "left_semi")
    w = Window.partitionBy("doc_id").orderBy("obs_date")
    wide = wide.withColumn("prev_brown_rust", F.lag("brown_rust", 1).over(w))
    targets = wide.select(*LOCATION, F.col("obs_date").alias("day")).where(
        F.col("day").between(F.lit(P.PERIOD_START).cast("date"), F.lit(P.PERIOD_END).cast("date"))
    ).distinct()
    rain = weather_at_locations(spark, root, pairs=((5, "sum"),), targets=targets).select(
        *LOCATION, F.col("day").alias("obs_date"), F.col("value").alias("rain_7d"))
    out = wide.join(rain, [*LOCATION, "obs_date"], "left")
    return out.select("doc_id", "obs_date", "brown_rust", "yellow_rust", "scald",
                      "powdery_mildew", "leaf_spot_fungi", "prev_brown_rust", "rain_7d")


def station_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Stations reporting both temperature and rain; temperature but not dew point."""
    r = clean_readings(spark, root).select("station_key", "param_id")
    has = r.groupBy("station_key").agg(
        F.max((F.col("param_id") == 2).cast("int")).alias("_t"),
        F.max((F.col("param_id") == 5).cast("int")).alias("_r"),
        F.max((F.col("param_id") == 39).cast("int")).alias("_d"))
    both = has.where((F.col("_t") == 1) & (F.col("_r") == 1)).select(
        "station_key", F.lit("both_2_5").alias("relation"))
    only = has.where((F.col("_t") == 1) & (F.col("_d") == 0)).select(
        "station_key", F.lit("only_2_not_39").alias("relation"))
    return both.unionByName(only)


STATION_OVERLAP_SQL = f"""WITH {READINGS_CTE},
s2 AS (SELECT DISTINCT station_key FROM readings WHERE param_id = 2),
s5 AS (SELECT DISTINCT station_key FROM readings WHERE param_id = 5),
s39 AS (SELECT DISTINCT station_key FROM readings WHERE param_id = 39)
(SELECT station_key, 'both_2_5' AS relation FROM (SELECT * FROM s2 INTERSECT SELECT * FROM s5))
UNION ALL
(SELECT station_key, 'only_2_not_39' FROM (SELECT * FROM s2 EXCEPT SELECT * FROM s39))"""


def approx_reading_quantiles(spark: SparkSession, root: str, accuracy: int = 20000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each station's parameter history."""
    r = clean_readings(spark, root, start=None, end=None).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    return r.groupBy("station_key", "param_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), q.alias("_q"),
        F.max("value").alias("max_value")).select(
        "station_key", "param_id", "n", "min_value", F.col("_q")[0].alias("p01"),
        F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"), "max_value")


def gridded_weather_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Daily gridded weather at each field visit's 0.1-degree cell and date."""
    valid = survey.valid_documents(spark, root).where(F.col("in_box")).select(
        "doc_id", "latitude", "longitude")
    wide = survey.pest_panel(spark, root).select("doc_id", "obs_date").join(valid, "doc_id")
    # Cell corners are compared on a 1e-6 degree integer grid to avoid float equality.
    cells = wide.select("doc_id", "obs_date",
                        F.floor(F.col("latitude") * 10).cast("long").alias("_ci"),
                        F.floor(F.col("longitude") * 10).cast("long").alias("_cj"))
    grid = tables.grid_weather(spark, root).select(
        F.round(F.col("cell_lat") * 10).cast("long").alias("_ci"),
        F.round(F.col("cell_lon") * 10).cast("long").alias("_cj"),
        F.col("day").alias("obs_date"), "avg_temp", "min_temp", "max_temp",
        "precipitation").dropDuplicates(["_ci", "_cj", "obs_date"])
    return cells.join(grid, ["_ci", "_cj", "obs_date"], "left").select(
        "doc_id", "obs_date", "avg_temp", "min_temp", "max_temp", "precipitation")



VISIT_WEATHER_SLICE_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)},
{pest_panel_cte(P.OBSERVATION_PESTS)},
{valid_coordinates_cte()},
w AS ({_weekly_sql(((5, 'sum'),))})
SELECT p.doc_id, p.obs_date, brown_rust, yellow_rust, scald, powdery_mildew, leaf_spot_fungi,
       lag(brown_rust) OVER (PARTITION BY p.doc_id ORDER BY p.obs_date) AS prev_brown_rust,
       w.value AS rain_7d
FROM panel p LEFT JOIN w ON w.northing = p.northing AND w.easting = p.easting AND w.day = p.obs_date
WHERE p.doc_id IN (SELECT doc_id FROM valid_docs WHERE in_box)"""

GRIDDED_WEATHER_LOOKUP_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)},
{pest_panel_cte(P.OBSERVATION_PESTS)},
{valid_coordinates_cte()},
g AS (SELECT DISTINCT * FROM grid_weather)
SELECT p.doc_id, p.obs_date, g.avg_temp, g.min_temp, g.max_temp, g.precipitation
FROM panel p JOIN valid_docs v ON v.doc_id = p.doc_id AND v.in_box
LEFT JOIN g ON abs(g.cell_lat - floor(10 * v.latitude) / 10) < 1e-9
           AND abs(g.cell_lon - floor(10 * v.longitude) / 10) < 1e-9 AND g.day = p.obs_date"""
