"""The weekly bulletin of each county for farmers and authorities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightcast.functions import dates
from blightcast.ledger import Ledger
from blightcast.plans import survey
from blightcast.plans.sql_parts import LATEST_GRADINGS_CTE

AREA = ("county", "crop", "pest", "method")


def county_weeks(gradings: DataFrame) -> DataFrame:
    """How many fields of a county have each pest in a week, how badly, and against last week and earlier years.

    A field's level is the mean of its gradings of the week.  ``change``
    compares only fields that were also visited in the week before; ``normal``
    is the mean severity in the same week number of all earlier ISO years.
    Gradings that lack the date, county, pest, method or severity don't count.
    """
    known = gradings.na.drop(subset=["obs_date", "county", "pest", "method", "severity"])
    levels = known.groupBy("doc_id", *AREA, dates.week_start(F.col("obs_date")).alias("week_start")).agg(
        F.avg("severity").alias("level"))
    visits = Window.partitionBy("doc_id", *AREA).orderBy("week_start")
    adjacent = F.lag("week_start").over(visits) == F.date_sub("week_start", 7)
    levels = levels.withColumn("rise", F.when(adjacent, F.col("level") - F.lag("level").over(visits)))
    weeks = levels.groupBy(*AREA, "week_start").agg(
        F.count(F.lit(1)).alias("n_fields"), F.count_if(F.col("level") > 0).alias("n_affected"),
        F.avg("level").alias("severity"), F.avg("rise").alias("change"))
    # The Thursday of a week lies in its ISO year.
    years = (Window.partitionBy(*AREA, dates.iso_week(F.col("week_start"))).orderBy(F.year(F.date_add("week_start", 3)))
             .rowsBetween(Window.unboundedPreceding, -1))
    return weeks.withColumn("normal", F.avg("severity").over(years))


def weekly_county_bulletin(spark: SparkSession, root: str) -> DataFrame:
    """The bulletin of all counties and weeks, kept as a table in the shared folder."""
    bulletin = county_weeks(survey.latest_gradings(spark, root))
    return Ledger(spark, "weekly_county_bulletin", root, ["survey_docs"]).saved("bulletin", bulletin)


WEEKLY_COUNTY_BULLETIN_SQL = f"""WITH {LATEST_GRADINGS_CTE},
levels AS (
  SELECT doc_id, county, crop, pest, method, CAST(date_trunc('week', obs_date) AS DATE) AS week_start, avg(severity) AS level
  FROM latest_gradings
  WHERE obs_date IS NOT NULL AND county IS NOT NULL AND pest IS NOT NULL AND method IS NOT NULL AND severity IS NOT NULL
  GROUP BY ALL),
weeks AS (
  SELECT a.county, a.crop, a.pest, a.method, a.week_start, count(*) AS n_fields, count(*) FILTER (WHERE a.level > 0) AS n_affected,
         avg(a.level) AS severity, avg(a.level - b.level) AS change
  FROM levels a LEFT JOIN levels b ON b.doc_id = a.doc_id AND b.pest = a.pest AND b.method = a.method
                                  AND b.week_start = a.week_start - INTERVAL 7 DAY
  GROUP BY ALL)
SELECT w.*, (SELECT avg(e.severity) FROM weeks e
             WHERE e.county = w.county AND e.crop = w.crop AND e.pest = w.pest AND e.method = w.method
               AND week(e.week_start) = week(w.week_start) AND isoyear(e.week_start) < isoyear(w.week_start)) AS normal
FROM weeks w"""
