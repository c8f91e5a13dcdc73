"""What is known by place: the long history of each surveyed location, and positions in metres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.functions import geo
from blightcast.operators.locations import validate_coordinates
from blightcast.plans import params as P
from blightcast.plans import survey, weather
from blightcast.plans.sql_parts import (LATEST_GRADINGS_CTE, decimal_sql, inverse_tm_sql, prefix_ok_sql)

SERIES = ("northing", "easting", "crop", "pest")


def location_history(spark: SparkSession, root: str, box=P.COUNTRY_BOX) -> DataFrame:
    """Monthly and yearly severity and growth stage at every surveyed location, per crop and pest.

    Rows that repeat an observation count once.  Observations are summed by
    month; years are put together from the far fewer months.
    """
    g = survey.latest_gradings(spark, root).na.drop(subset=["obs_date", "stage", "northing", "easting", "pest"])
    g = g.groupBy("doc_id", "obs_date", "severity", "stage", "variety", *SERIES).agg(
        F.min(F.struct("visit_pos", "grading_pos")).alias("pos"))
    g = validate_coordinates(g, box=box).where("in_box")
    named = F.when(F.col("variety").isNotNull(), F.struct("obs_date", "doc_id", "pos", "variety"))
    months = g.groupBy(*SERIES, F.trunc("obs_date", "month").alias("month")).agg(
        F.sum("severity").alias("severity"), F.count("severity").alias("graded"),
        F.sum("stage").alias("stage"), F.count(F.lit(1)).alias("n_rows"), F.min(named).alias("named"))
    periods = F.explode(F.array(F.struct(F.lit("month").alias("period"), F.col("month").alias("period_start")),
                                F.struct(F.lit("year").alias("period"), F.trunc("month", "year").alias("period_start"))))
    return (months.select("*", periods.alias("p")).groupBy(*SERIES, "p.period", "p.period_start")
            .agg(F.try_divide(F.sum("severity"), F.sum("graded")).alias("severity"),
                 (F.sum("stage") / F.sum("n_rows")).alias("stage"),
                 F.min("named")["variety"].alias("variety"), F.sum("n_rows").alias("n_rows")))


def _location_history_sql() -> str:
    lat, lon = inverse_tm_sql(decimal_sql("northing"), decimal_sql("easting"))
    return f"""WITH {LATEST_GRADINGS_CTE},
d AS (SELECT doc_id, obs_date, severity, stage, variety, northing, easting, crop, pest,
             min(struct_pack(v := visit_pos, g := grading_pos)) AS pos
      FROM latest_gradings
      WHERE obs_date IS NOT NULL AND stage IS NOT NULL AND northing IS NOT NULL AND easting IS NOT NULL AND pest IS NOT NULL
      GROUP BY ALL),
placed AS (SELECT * FROM (SELECT d.*, {lat} AS lat, {lon} AS lon FROM d
                          WHERE {prefix_ok_sql('northing', 7)} AND {prefix_ok_sql('easting', 6)})
           WHERE lat BETWEEN 55 AND 70 AND lon BETWEEN 10 AND 25),
p AS (SELECT *, unnest(['month', 'year']) AS period FROM placed)
SELECT northing, easting, crop, pest, period, CAST(date_trunc(period, obs_date) AS DATE) AS period_start,
       avg(severity) AS severity, avg(stage) AS stage,
       arg_min(variety, struct_pack(o := obs_date, d := doc_id, p := pos)) FILTER (WHERE variety IS NOT NULL) AS variety,
       count(*) AS n_rows
FROM p GROUP BY northing, easting, crop, pest, period, CAST(date_trunc(period, obs_date) AS DATE)"""


LOCATION_HISTORY_SQL = _location_history_sql()


def utm_positions(spark: SparkSession, root: str) -> DataFrame:
    """Fields and temperature stations in metres of the one UTM zone that lies closest around the fields.

    The zone holds the midpoint between the westernmost and the easternmost
    field.  Without fields there is no zone, and no row.
    """
    fields = survey.valid_documents(spark, root).where("in_box")
    west, east = fields.agg(F.min("longitude"), F.max("longitude")).first()
    known = west is not None
    zone = geo.utm_zone_of((west + east) / 2) if known else 0
    places = fields.select(F.lit("field").alias("kind"), F.col("doc_id").alias("id"), "latitude", "longitude").unionByName(
        weather.eligible_stations(spark, root).select(
            F.lit("station").alias("kind"), F.col("station_key").alias("id"), "latitude", "longitude"))
    placed = geo.with_grid(places.where(F.lit(known)), F.col("latitude"), F.col("longitude"), tm=geo.utm_zone_grid(zone))
    return placed.select("kind", "id", F.lit(zone).alias("zone"), "easting", "northing")
