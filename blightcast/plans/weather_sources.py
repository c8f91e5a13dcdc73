"""Gridded weather against station weather, to decide which source should feed the weather features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.operators import weather as wx
from blightcast.plans import survey, weather
from blightcast.plans.sql_parts import LATEST_DOCS_CTE, valid_coordinates_cte
from blightcast.session import cut_lineage
from blightcast.sources import tables

#: Column of the grid, with the station parameter and daily aggregate that measure the same.
MEASURES = {"avg_temp": (2, "mean"), "min_temp": (2, "min"), "max_temp": (2, "max"), "precipitation": (5, "sum")}
CELL = ("cell_row", "cell_column")


def compare_weather_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mean, bias and mean absolute difference of both sources at every surveyed location, over days that both cover.

    Locations in one cell with the same nearest stations have the same weather
    in both sources.  Each such neighbourhood is compared once, and its figures
    then go to its locations, so the work follows the map and not the surveys.
    """
    places = survey.valid_documents(spark, root).where("in_box").select(
        *weather.LOCATION, F.floor(F.col("latitude") * 10).cast("long").alias(CELL[0]),
        F.floor(F.col("longitude") * 10).cast("long").alias(CELL[1])).distinct()
    params = sorted({param for param, _ in MEASURES.values()})
    nearest = cut_lineage(weather.location_neighbours(spark, root, param_ids=params))
    near = nearest.groupBy(*weather.LOCATION, "param_id").agg(F.sort_array(F.collect_list("station_key")).alias("stations"))
    members = cut_lineage(places.join(near, list(weather.LOCATION)))

    grid = tables.grid_weather(spark, root).select(
        F.round(F.col("cell_lat") * 10).cast("long").alias(CELL[0]),
        F.round(F.col("cell_lon") * 10).cast("long").alias(CELL[1]), "day", *MEASURES).dropDuplicates([*CELL, "day"])
    raw = tables.all_readings(spark, root).withColumn("day", F.to_date(wx.reading_time(
        F.col("obs_day"), F.col("obs_time"), F.col("period_from"))))
    # As long as the calendar at most.
    raw = raw.join(F.broadcast(grid.select("day").distinct()), "day", "left_semi").drop("day")
    daily = wx.station_daily(weather.clean_readings(spark, root, stations_used=nearest, readings=raw))

    around = [*CELL, "param_id", "stations"]
    blend = (members.select(*around).distinct().withColumn("station_key", F.explode("stations"))
             .join(daily, ["station_key", "param_id"]).groupBy(*around, "day")
             .agg(*[F.avg(wx.daily_column(a)).alias(a) for a in ("min", "max", "sum", "mean")]))
    both = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.lit(param).alias("of"), F.col(name).alias("grid"), F.col(agg).alias("station"))
        for name, (param, agg) in MEASURES.items()]))
    days = blend.join(grid, [*CELL, "day"]).select(*around, both.alias("v")).select(*around, "v.*").where(
        "of = param_id AND grid IS NOT NULL AND station IS NOT NULL")
    gap = F.col("grid") - F.col("station")
    figures = days.groupBy(*around, "measure").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("grid").alias("grid_mean"), F.avg("station").alias("station_mean"),
        F.avg(gap).alias("bias"), F.avg(F.abs(gap)).alias("mae"))
    return members.join(figures, around).select(
        *weather.LOCATION, "measure", "n_days", "grid_mean", "station_mean", "bias", "mae")


COMPARE_WEATHER_SOURCES_SQL = f"""WITH {LATEST_DOCS_CTE},
{valid_coordinates_cte()},
{weather.daily_cte(source=weather.ALL_READINGS_SQL)},
nb AS ({weather.NEAREST_STATIONS_SQL}),
blend AS (
  SELECT nb.northing, nb.easting, nb.param_id, d.day, avg(d.min_value) AS mn, avg(d.max_value) AS mx,
         avg(d.sum_value) AS total, avg(d.mean_value) AS mean
  FROM nb JOIN daily d USING (station_key, param_id) WHERE nb.param_id IN (2, 5) GROUP BY ALL),
places AS (SELECT DISTINCT northing, easting, latitude, longitude FROM valid_docs WHERE in_box),
cells AS (SELECT DISTINCT p.northing, p.easting, g.* FROM places p
          JOIN grid_weather g ON abs(g.cell_lat - floor(10 * p.latitude) / 10) < 1e-9
                             AND abs(g.cell_lon - floor(10 * p.longitude) / 10) < 1e-9),
both_sources AS (
  SELECT northing, easting, unnest([
           {{'measure': 'avg_temp', 'of': 2, 'grid': avg_temp, 'station': mean}},
           {{'measure': 'min_temp', 'of': 2, 'grid': min_temp, 'station': mn}},
           {{'measure': 'max_temp', 'of': 2, 'grid': max_temp, 'station': mx}},
           {{'measure': 'precipitation', 'of': 5, 'grid': precipitation, 'station': total}}]) AS v, param_id
  FROM cells JOIN blend USING (northing, easting, day))
SELECT northing, easting, v.measure AS measure, count(*) AS n_days, avg(v.grid) AS grid_mean, avg(v.station) AS station_mean,
       avg(v.grid - v.station) AS bias, avg(abs(v.grid - v.station)) AS mae
FROM both_sources WHERE v.of = param_id AND v.grid IS NOT NULL AND v.station IS NOT NULL GROUP BY ALL"""
