"""Silent periods of the weather stations that fields depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightcast.plans import params as P
from blightcast.plans import survey, weather
from blightcast.session import cut_lineage

STATION = ("station_key", "param_id")


def silent_runs(live: DataFrame, start: str, end: str) -> DataFrame:
    """Runs of days in [start, end) on which a station, which has other days in ``live``, has none there.

    A station has at most one row per calendar day, so its window stays small.
    """
    edges = live.select(*STATION).distinct().select(*STATION, F.explode(F.array(
        F.date_sub(F.lit(start).cast("date"), 1), F.lit(end).cast("date"))).alias("day"))
    before = F.lag("day").over(Window.partitionBy(*STATION).orderBy("day"))
    return (live.select(*STATION, "day").unionByName(edges).withColumn("before", before)
            .where(F.datediff("day", "before") > 1)
            .select(*STATION, F.date_add("before", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"),
                    (F.datediff("day", "before") - 1).alias("n_days")))


def station_outages(spark: SparkSession, root: str, start: str = P.PERIOD_START, end: str = P.PERIOD_END,
                    reach: int = 7) -> DataFrame:
    """Outages of the stations nearest to fields, with the field visits whose trailing week they touch.

    Visits are counted per station and day first; each then looks up the
    ``reach`` days that its weather features cover among the silent days.
    """
    near = cut_lineage(weather.location_neighbours(spark, root).select("northing", "easting", *STATION))
    live = weather.daily_weather(spark, root, start, end, stations_used=near).where("n_values > 0")
    outages = cut_lineage(silent_runs(live, start, end))
    visits = (survey.latest_gradings(spark, root).where("obs_date is not null").select("northing", "easting", "obs_date").distinct()
              .join(near, ["northing", "easting"]).groupBy(*STATION, "obs_date").agg(F.count(F.lit(1)).alias("visits")))
    covered = visits.withColumn("day", F.explode(F.sequence(F.date_sub("obs_date", reach - 1), F.col("obs_date"))))
    silent = outages.select(*STATION, "first_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    touched = (covered.join(silent, [*STATION, "day"]).select(*STATION, "first_day", "obs_date", "visits").distinct()
               .groupBy(*STATION, "first_day").agg(F.sum("visits").alias("n_visits")))
    fields = near.groupBy(*STATION).agg(F.count(F.lit(1)).alias("n_locations"))
    return (outages.join(fields, list(STATION)).join(touched, [*STATION, "first_day"], "left")
            .select(*STATION, "first_day", "last_day", "n_days", "n_locations",
                    F.coalesce("n_visits", F.lit(0)).cast("long").alias("n_visits")))


STATION_OUTAGES_SQL = f"""WITH near AS ({weather.NEAREST_STATIONS_SQL}),
live AS (SELECT station_key, param_id, day FROM ({weather.STATION_DAILY_SUMMARY_SQL}) WHERE n_values > 0),
used AS (SELECT station_key, param_id, count(*) AS n_locations FROM near GROUP BY ALL),
calendar AS (SELECT CAST(unnest(generate_series(DATE '{P.PERIOD_START}', DATE '{P.PERIOD_END}' - 1, INTERVAL 1 DAY)) AS DATE) AS day),
silent AS (SELECT station_key, param_id, day FROM used SEMI JOIN live USING (station_key, param_id) CROSS JOIN calendar
           EXCEPT SELECT station_key, param_id, day FROM live),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_key, param_id ORDER BY day) AS INTEGER) AS run FROM silent),
outages AS (SELECT station_key, param_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days
            FROM runs GROUP BY station_key, param_id, run),
visits AS (SELECT n.station_key, n.param_id, v.obs_date
           FROM (SELECT DISTINCT northing, easting, obs_date FROM ({survey.FLATTEN_LATEST_GRADINGS_SQL})) v
           JOIN near n USING (northing, easting))
SELECT o.station_key, o.param_id, o.first_day, o.last_day, o.n_days, any_value(u.n_locations) AS n_locations,
       count(v.obs_date) AS n_visits
FROM outages o JOIN used u USING (station_key, param_id)
LEFT JOIN visits v ON v.station_key = o.station_key AND v.param_id = o.param_id
  AND v.obs_date BETWEEN o.first_day AND o.last_day + 6
GROUP BY o.station_key, o.param_id, o.first_day, o.last_day, o.n_days"""
