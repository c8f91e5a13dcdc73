"""Weather stations: eligibility, reading clean-up, daily aggregates, blending.

The readings table is the largest input.  Its plan reads only the needed
columns, prunes stations and dates early, and hash-partitions once on
(station, parameter, day): that single exchange serves both the
latest-version de-duplication of a reading and the daily aggregate, because
the reading key (station, parameter, day, time) is finer than the day key.
Hash partitioning on the day spreads even a station that reports every few
seconds over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blightcast.functions import geo
from blightcast.functions.dates import day_number

DAILY_AGGS = ("min", "max", "sum", "mean")


def epoch_ms(day: str) -> int:
    """Epoch milliseconds of UTC midnight of an ISO date."""
    d = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp() * 1000)


def eligible_stations(catalog: DataFrame, start: str, end: str, network: str = "CORE",
                      param_ids: Sequence[int] | None = None,
                      tm: geo.TransverseMercator = geo.NATIONAL_GRID) -> DataFrame:
    """Stations of the network valid over the whole period, both bounds strict.

    Keeps key, parameter, point and validity; projects the point forward to
    the grid (``northing``/``easting`` in metres).
    """
    rows = catalog.where((F.col("network") == F.lit(network))
                         & (F.col("valid_from_ms") < F.lit(epoch_ms(start)))
                         & (F.col("valid_to_ms") > F.lit(epoch_ms(end))))
    if param_ids is not None:
        rows = rows.where(F.col("param_id").isin(list(param_ids)))
    placed = geo.with_grid(rows, F.col("latitude"), F.col("longitude"), tm=tm)
    return placed.select(
        "param_id", "station_key", "latitude", "longitude", "easting", "northing",
        F.timestamp_millis("valid_from_ms").alias("valid_from"),
        F.timestamp_millis("valid_to_ms").alias("valid_to"),
    )


def reading_time(obs_day: Column, obs_time: Column, period_from: Column) -> Column:
    """Date + time for instant readings, else the interval start."""
    instant = F.try_to_timestamp(F.concat_ws(" ", obs_day.cast("string"), obs_time),
                                 F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return F.coalesce(F.when(obs_day.isNotNull() & obs_time.isNotNull(), instant),
                      period_from)


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Add ``ts`` (one timestamp per reading) and ``day``; drop rows without a time."""
    ts = reading_time(F.col("obs_day"), F.col("obs_time"), F.col("period_from"))
    return (readings.select("station_key", "param_id", ts.alias("ts"), "value", "quality",
                            "loaded_at")
            .where(F.col("ts").isNotNull())
            .withColumn("day", F.to_date("ts")))


def bound_period(df: DataFrame, start: str | None, end: str | None, ts: str = "ts") -> DataFrame:
    """Keep ``start < ts < end`` (strict), bounds as ISO dates at midnight."""
    if start is not None:
        df = df.where(F.col(ts) > F.lit(dt.datetime.fromisoformat(start)))
    if end is not None:
        df = df.where(F.col(ts) < F.lit(dt.datetime.fromisoformat(end)))
    return df


def latest_versions(readings: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per (station, parameter, ts): the version with the greatest ``loaded_at``.

    The input must carry ``day``.  Rows are hash-partitioned on (station,
    parameter, day) so that the daily aggregate that usually follows reuses
    the same exchange.  Equal ``loaded_at`` ties resolve by value, then quality.
    """
    keys = ["station_key", "param_id", "day"]
    part = (readings.repartition(num_partitions, *keys) if num_partitions
            else readings.repartition(*keys))
    best = F.max(F.struct("loaded_at", "value", "quality")).alias("_best")
    return (part.groupBy(*keys, "ts").agg(best)
            .select("station_key", "param_id", "day", "ts",
                    F.col("_best.value").alias("value"), F.col("_best.quality").alias("quality"),
                    F.col("_best.loaded_at").alias("loaded_at")))


def scan_period_filter(start: str | None, end: str | None) -> Column | None:
    """A coarse filter on raw reading columns that Parquet can push to the scan.

    It keeps every row whose derived timestamp can fall inside the open period:
    instant rows by their day (one day of slack before the start), interval
    rows by their start time.  The exact bound is applied after timestamping.
    """
    if start is None and end is None:
        return None
    day_ok = F.lit(True)
    from_ok = F.lit(True)
    if start is not None:
        s = dt.date.fromisoformat(start)
        day_ok = day_ok & (F.col("obs_day") >= F.lit(s - dt.timedelta(days=1)))
        from_ok = from_ok & (F.col("period_from") > F.lit(dt.datetime.fromisoformat(start)))
    if end is not None:
        e = dt.date.fromisoformat(end)
        day_ok = day_ok & (F.col("obs_day") <= F.lit(e))
        from_ok = from_ok & (F.col("period_from") < F.lit(dt.datetime.fromisoformat(end)))
    return day_ok | from_ok


def normalize_readings(readings: DataFrame, start: str | None, end: str | None,
                       num_partitions: int | None = None) -> DataFrame:
    """Timestamp, de-duplicate to the latest version, keep the open period."""
    coarse = scan_period_filter(start, end)
    if coarse is not None:
        readings = readings.where(coarse)
    timed = bound_period(with_reading_time(readings), start, end)
    return latest_versions(timed, num_partitions)


def station_daily(readings: DataFrame) -> DataFrame:
    """Station-day aggregates over non-null values of normalised readings.

    ``sum_value`` is 0 on a day whose readings are all null; days without
    rows give no row.
    """
    v = F.col("value")
    return readings.groupBy("station_key", "param_id", "day").agg(
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("sum_value"),
        F.avg(v).alias("mean_value"), F.count(v).alias("n_values"))


def daily_column(agg: str) -> str:
    return {"min": "min_value", "max": "max_value", "sum": "sum_value",
            "mean": "mean_value"}[agg]


def trailing_aggregate(agg: str, values: Column, window) -> Column:
    fn = {"min": F.min, "max": F.max, "sum": F.sum, "mean": F.avg}[agg]
    return fn(values).over(window)


def location_day_weather(targets: DataFrame, neighbours: DataFrame, daily: DataFrame,
                         pairs: Sequence[tuple[int, str]], location_cols: Sequence[str],
                         window_days: int = 7, min_periods: int | None = None) -> DataFrame:
    """Trailing-window weather at each target (location, day) for each (param, agg) pair.

    ``targets``: distinct ``location_cols`` + ``day``.  ``neighbours``:
    ``location_cols, param_id, station_key``.  ``daily``: station-day
    aggregates.  For each pair the stations' daily ``agg`` values are blended
    by an unweighted null-skipping mean, then ``agg`` runs over the
    ``window_days`` days ending at the target day; the value is null unless
    at least ``min_periods`` (default: all) of those days have a blend.
    Only the days that some target's window needs are built.

    Locations with the same stations have the same weather, so it is worked out
    once for each set of stations.  The joins name their way, as a table whose
    rows were multiplied is larger than Spark's estimate and must not be broadcast.
    """
    loc = list(location_cols)
    need = min_periods or window_days
    params = sorted({p for p, _ in pairs})
    # Every location carries every parameter, with no stations where it has no neighbour for it.
    def sites_of(param: int) -> Column:
        near = F.filter("_near", lambda s: s.param_id == param)
        return F.struct(F.lit(param).alias("param_id"), F.array_sort(F.transform(near, lambda s: s.station_key)).alias("_sites"))

    by_param = F.collect_list(F.struct("param_id", "station_key"))
    near = neighbours.where(F.col("param_id").isin(params)).groupBy(*loc).agg(by_param.alias("_near"))
    placed = targets.select(*loc, "day").na.drop(subset=loc).join(near.hint("merge"), loc, "left").withColumn(
        "_near", F.coalesce("_near", F.array().cast(near.schema["_near"].dataType)))
    wanted = placed.select(*loc, "day", F.explode(F.array(*map(sites_of, params))).alias("_s")).select(*loc, "day", "_s.param_id", "_s._sites")
    group = ["param_id", "_sites"]
    spine = (wanted.select(*group, "day").distinct()
             .withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
             .select(*group, F.date_sub("day", F.col("_back")).alias("day"), (F.col("_back") == 0).alias("_target"))
             .groupBy(*group, "day").agg(F.max("_target").alias("_target")))
    demand = spine.withColumn("station_key", F.explode_outer("_sites"))
    blended = (demand.join(daily.hint("merge"), ["station_key", "param_id", "day"], "left")
               .groupBy(*group, "day")
               .agg(F.max("_target").alias("_target"),
                    *[F.avg(daily_column(a)).alias(f"_b_{a}") for a in DAILY_AGGS]))
    w = (Window.partitionBy(*group).orderBy(day_number(F.col("day")))
         .rangeBetween(-(window_days - 1), 0))
    rolled = blended.select(
        *group, "day", "_target",
        *[F.when(F.count(f"_b_{a}").over(w) >= need,
                 trailing_aggregate(a, F.col(f"_b_{a}"), w)).alias(f"_r_{a}")
          for a in DAILY_AGGS])
    stacked = F.array(*[F.struct(F.lit(p).alias("param_id"), F.lit(a).alias("agg"))
                        for p, a in pairs])
    found = wanted.join(rolled.where(F.col("_target")).drop("_target").hint("merge"), [*group, "day"])
    picked = (found.select(*loc, "day", F.col("param_id").alias("_pid"),
                           *[f"_r_{a}" for a in DAILY_AGGS], F.explode(stacked).alias("_pair"))
              .where(F.col("_pair.param_id") == F.col("_pid")))
    value = F.coalesce(*[F.when(F.col("_pair.agg") == a, F.col(f"_r_{a}")) for a in DAILY_AGGS])
    return picked.select(*loc, F.col("_pair.param_id").cast("int").alias("param_id"),
                         F.col("_pair.agg").alias("agg"), "day", value.alias("value"))
