"""Early warnings: next week's severity of every pest, and how accurate such forecasts would have been in the past."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightcast.functions import dates
from blightcast.ledger import Ledger
from blightcast.operators import boosting, forest, metrics
from blightcast.operators import panel as panel_ops
from blightcast.plans import params as P
from blightcast.plans import survey, weather
from blightcast.plans.features import FEATURE_COLUMNS, INPUTS, stored_feature_table
from blightcast.session import cut_lineage

OUTLOOK_PESTS = ("leaf spot fungi", "brown rust", "septoria leaf blotch", "yellow rust", "powdery mildew")
LAST_WEEK = {(2, "mean"): "warmth", (5, "sum"): "rain", (6, "mean"): "humidity"}
DAYS_AHEAD, LONGEST_STEP, PARTS = 7, 14, 2
LEAST_ROWS = 10
FORECASTS = "doc_id bigint, obs_date date, season int, n_train bigint, actual double, baseline double, predicted double"


# --- one week ahead ----------------------------------------------------------------------

def known_visits(spark: SparkSession, root: str, as_of: str, crop: str, pests) -> DataFrame:
    """Field visits before ``as_of`` with severities, what changed since the visit before, and the week's weather.

    The weather ends on the day before the visit, so that daily rain, which is
    read the next morning, was complete by then.
    """
    seen = survey.latest_gradings(spark, root).where((F.col("crop") == crop) & (F.col("obs_date") < F.lit(as_of).cast("date")))
    wide = cut_lineage(panel_ops.pivot_pests(panel_ops.filter_observations(seen, P.PANEL_METHODS, pests), pests))
    targets = wide.select(*weather.LOCATION, F.date_sub("obs_date", 1).alias("day")).distinct()
    found = weather.weather_at_locations(spark, root, pairs=tuple(LAST_WEEK), end=as_of, targets=targets)
    found = found.groupBy(*weather.LOCATION, F.date_add("day", 1).alias("obs_date")).agg(
        *[F.max(F.when((F.col("param_id") == param) & (F.col("agg") == agg), F.col("value"))).alias(name)
          for (param, agg), name in LAST_WEEK.items()])
    visits = Window.partitionBy("doc_id").orderBy("obs_date")
    names = [p.replace(" ", "_") for p in pests]
    return wide.join(found, [*weather.LOCATION, "obs_date"], "left").select(
        "doc_id", "obs_date", "stage", *LAST_WEEK.values(), *names, dates.iso_week(F.col("obs_date")).alias("week"),
        *[(F.col(n) - F.lag(n).over(visits)).alias(f"rise_{n}") for n in names],
        F.lead("obs_date").over(visits).alias("next_date"), *[F.lead(n).over(visits).alias(f"next_{n}") for n in names])


def outlook(visits: DataFrame, pests, since: str, rounds: int = 40, model_path: str | None = None) -> DataFrame:
    """Severity of each pest a week after the latest visit of every field that was visited from ``since`` on.

    Boosted trees learn how severities change up to the next visit.  How far
    they can be trusted is measured on fields that they did not learn from: the
    forecast change is scaled by the factor, from 0 to 1, that fits those best.
    Without any earlier pair of visits the last severity stands.
    """
    names = [p.replace(" ", "_") for p in pests]
    days = F.datediff("next_date", "obs_date")
    visits = cut_lineage(visits.withColumn("days", F.coalesce(days, F.lit(DAYS_AHEAD))))
    pairs = visits.where(F.col("next_date").isNotNull() & (F.col("days") <= LONGEST_STEP)).select(
        "*", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"),
        *[(F.col(f"next_{n}") - F.col(n)).alias(f"change_{n}") for n in names])
    features = ["days", "week", "stage", *LAST_WEEK.values(), *names, *[f"rise_{n}" for n in names]]
    changes = [f"change_{n}" for n in names]
    plans = [boosting.Boosting(label=i, left_out=part, rounds=rounds) for i in range(len(names)) for part in (None, *range(PARTS))]
    fitted = boosting.fit(pairs, features, changes, plans, fold="part")
    if model_path:
        fitted.save(visits.sparkSession, model_path)

    checked = fitted.predict(pairs, ["part", *changes])
    sums = []
    for i, change in enumerate(changes):
        unseen = F.element_at("predictions", F.col("part") + F.lit(i * (PARTS + 1) + 2))
        sums += [F.sum(unseen * F.col(change)), F.sum(unseen * unseen)]
    found = checked.agg(*sums).first()
    trust = [min(1.0, max(0.0, found[2 * i] / found[2 * i + 1])) if found[2 * i + 1] else 0.0 for i in range(len(names))]

    latest = visits.where(F.col("next_date").isNull() & (F.col("obs_date") >= F.lit(since).cast("date")))
    rows = F.explode(F.array(*[F.struct(
        F.lit(pest).alias("pest"), F.col(name).alias("last_severity"),
        (F.col(name) + F.lit(trust[i]) * F.col("predictions")[i * (PARTS + 1)]).alias("expected"))
        for i, (pest, name) in enumerate(zip(pests, names))]))
    return fitted.predict(latest, ["doc_id", "obs_date", *names]).select("doc_id", "obs_date", rows.alias("r")).select(
        "doc_id", "r.pest", F.col("obs_date").alias("last_date"), "r.last_severity",
        F.date_add("obs_date", DAYS_AHEAD).alias("forecast_date"),
        F.least(F.greatest("r.expected", F.lit(0.0)), F.lit(100.0)).alias("predicted"))


def weekly_outlook(spark: SparkSession, root: str, as_of: str = "2022-06-15", crop: str = "winter wheat",
                   pests=OUTLOOK_PESTS) -> DataFrame:
    """Forecasts for the fields visited in the two weeks before ``as_of``, from what was known that day.

    Models and forecasts are kept in the shared folder.
    """
    ledger = Ledger(spark, "weekly_outlook", root, INPUTS, as_of=as_of, crop=crop, pests=list(pests))
    since = dt.date.fromisoformat(as_of) - dt.timedelta(days=LONGEST_STEP)
    visits = known_visits(spark, root, as_of, crop, pests)
    return ledger.saved("forecasts", outlook(visits, pests, since.isoformat(), model_path=ledger.path("models")))


# --- seasons in hindsight -------------------------------------------------------------------

def backtest(table: DataFrame, features=FEATURE_COLUMNS, trees: int = 100, parallelism: int = 4) -> DataFrame:
    """Forecast every season but the first with a forest that has learned from all earlier seasons and nothing else."""
    table = cut_lineage(table.withColumn("season", F.year("obs_date")))
    sizes = sorted(tuple(r) for r in table.groupBy("season").count().collect())

    def forecast(i: int) -> DataFrame:
        season, earlier = sizes[i][0], sum(n for _, n in sizes[:i])
        fitted = forest.fit(table.where(F.col("season") < season), features, "target", trees, least_rows=LEAST_ROWS, share=1 / 3)
        return fitted.predict(table.where(F.col("season") == season)).select(
            "doc_id", "obs_date", "season", F.lit(earlier).cast("bigint").alias("n_train"), F.col("target").alias("actual"),
            F.col("prev_brown_rust").alias("baseline"), F.col("prediction").alias("predicted"))

    with ThreadPoolExecutor(parallelism) as pool:
        seasons = list(pool.map(forecast, range(1, len(sizes))))
    return reduce(DataFrame.unionByName, seasons, table.sparkSession.createDataFrame([], FORECASTS))


def season_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Brown rust forecasts of every later season, kept with each season's accuracy in the shared folder."""
    ledger = Ledger(spark, "season_backtest", root, INPUTS)
    forecasts = ledger.saved("forecasts", backtest(stored_feature_table(spark, root)))
    ledger.saved("accuracy", metrics.regression_metrics(forecasts, "actual", "predicted", ["season"]))
    return forecasts
