"""Survey jobs: flatten, filter, pivot, validate and summarise field observations.

Each job takes the session and the folder of landed tables and returns a
lazy DataFrame.  The ``*_SQL`` constants are DuckDB statements over the same
tables that state each job's result; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightcast.functions import dates, geo, ranking
from blightcast.operators import panel as panel_ops
from blightcast.operators.locations import validate_coordinates as validate_ops
from blightcast.plans import params as P
from blightcast.plans.sql_parts import (LATEST_DOCS_CTE, LATEST_GRADINGS_CTE,
                                        observations_cte, pest_panel_cte,
                                        valid_coordinates_cte)
from blightcast.sources import surveys, tables

GRADING_COLUMNS = ("doc_id", "visit_pos", "grading_pos", "obs_date", "visit_type", "stage",
                   "pest", "method", "severity", "crop", "variety", "county", "subregion",
                   "northing", "easting", "soil", "previous_crop", "sowing_date",
                   "harvest_year")
DOCUMENTS_PER_TASK = 10_000


# --- building blocks shared by many jobs -------------------------------------------------

def document_tasks(docs: DataFrame) -> int | None:
    """How many tasks a large table needs, as each sorts all gradings of its documents; None if the usual number will do."""
    tasks = docs.count() // DOCUMENTS_PER_TASK + 1
    return tasks if tasks > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def latest_gradings(spark: SparkSession, root: str) -> DataFrame:
    """One row per grading of each document's latest delivery."""
    docs = tables.survey_docs(spark, root)
    return surveys.latest_gradings(docs, tasks=document_tasks(docs)).select(*GRADING_COLUMNS)


def observations(spark: SparkSession, root: str, methods=P.PANEL_METHODS,
                 pests=P.OBSERVATION_PESTS) -> DataFrame:
    return panel_ops.filter_observations(latest_gradings(spark, root), methods, pests)


def pest_panel(spark: SparkSession, root: str, methods=P.PANEL_METHODS,
               pests=P.OBSERVATION_PESTS) -> DataFrame:
    """Wide panel: one row per (doc_id, obs_date) with one severity column per pest."""
    obs = observations(spark, root, methods, pests).where(F.col("obs_date").isNotNull())
    return panel_ops.pivot_pests(obs, pests)


def valid_documents(spark: SparkSession, root: str, box=P.COUNTRY_BOX) -> DataFrame:
    """Latest copies whose coordinates pass validation, with WGS84 and ``in_box``."""
    docs = surveys.latest_copies(
        tables.survey_docs(spark, root).select("doc_id", "fetched_at", "northing", "easting"))
    return validate_ops(docs.select("doc_id", "northing", "easting"), box=box)


# --- jobs -----------------------------------------------------------------------------

def flatten_latest_gradings(spark: SparkSession, root: str) -> DataFrame:
    """Each document's latest delivery as one row per grading, with a parsed date."""
    return latest_gradings(spark, root)


FLATTEN_LATEST_GRADINGS_SQL = f"""WITH {LATEST_GRADINGS_CTE}
SELECT * FROM latest_gradings"""


def filter_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations graded by the panel methods for the observation pests."""
    return observations(spark, root).select(
        "doc_id", "visit_pos", "grading_pos", "obs_date", "pest", "method", "severity", "stage")


FILTER_OBSERVATIONS_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)}
SELECT doc_id, visit_pos, grading_pos, obs_date, pest, method, severity, stage FROM observations"""


def pivot_pest_panel(spark: SparkSession, root: str) -> DataFrame:
    """Observation panel: per (doc_id, obs_date) one severity column per pest, 0 if ungraded."""
    return pest_panel(spark, root)


PIVOT_PEST_PANEL_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)},
{pest_panel_cte(P.OBSERVATION_PESTS)}
SELECT doc_id, obs_date, crop, variety, northing, easting, stage,
       brown_rust, yellow_rust, scald, powdery_mildew, leaf_spot_fungi FROM panel"""


def validate_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with numeric coordinate texts, placed in WGS84 with a country-box flag."""
    return valid_documents(spark, root)


VALIDATE_COORDINATES_SQL = f"""WITH {LATEST_DOCS_CTE},
{valid_coordinates_cte()}
SELECT * FROM valid_docs"""


def season_span_filter(spark: SparkSession, root: str, start_weeks=(15, 19),
                       stop_weeks=(26, 29)) -> DataFrame:
    """Series whose earliest and latest visit weeks fall in the usual ranges."""
    obs = latest_gradings(spark, root).where(F.col("obs_date").isNotNull())
    spans = obs.groupBy("doc_id").agg(F.min("obs_date").alias("first_date"),
                                      F.max("obs_date").alias("last_date"))
    spans = spans.withColumn("first_week", dates.iso_week(F.col("first_date"))).withColumn(
        "last_week", dates.iso_week(F.col("last_date")))
    return spans.where(F.col("first_week").between(*start_weeks)
                       & F.col("last_week").between(*stop_weeks))


SEASON_SPAN_FILTER_SQL = f"""WITH {LATEST_GRADINGS_CTE}
SELECT * FROM (
  SELECT doc_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
         CAST(weekofyear(min(obs_date)) AS INTEGER) AS first_week,
         CAST(weekofyear(max(obs_date)) AS INTEGER) AS last_week
  FROM latest_gradings WHERE obs_date IS NOT NULL GROUP BY doc_id)
WHERE first_week BETWEEN 15 AND 19 AND last_week BETWEEN 26 AND 29"""


def group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Series, rows and distinct locations per crop and harvest year."""
    g = latest_gradings(spark, root)
    loc = F.when(F.col("northing").isNotNull() & F.col("easting").isNotNull(),
                 F.struct("northing", "easting"))
    return g.groupBy("crop", "harvest_year").agg(
        F.countDistinct("doc_id").alias("n_series"), F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(loc).alias("n_locations"))


GROUP_COUNTS_SQL = f"""WITH {LATEST_GRADINGS_CTE}
SELECT crop, harvest_year, count(DISTINCT doc_id) AS n_series, count(*) AS n_rows,
       count(DISTINCT CASE WHEN northing IS NOT NULL AND easting IS NOT NULL
                           THEN struct_pack(n := northing, e := easting) END) AS n_locations
FROM latest_gradings GROUP BY crop, harvest_year"""


def rows_at_location(spark: SparkSession, root: str, northing: str = "6461637",
                     easting: str = "414344") -> DataFrame:
    """Every observation recorded at exactly one location (texts compared exactly)."""
    g = latest_gradings(spark, root)
    return g.where((F.col("northing") == F.lit(northing)) & (F.col("easting") == F.lit(easting))
                   ).select("doc_id", "visit_pos", "grading_pos", "obs_date", "pest", "method",
                            "severity", "stage", "variety", "harvest_year")


ROWS_AT_LOCATION_SQL = f"""WITH {LATEST_GRADINGS_CTE}
SELECT doc_id, visit_pos, grading_pos, obs_date, pest, method, severity, stage, variety, harvest_year
FROM latest_gradings WHERE northing = '6461637' AND easting = '414344'"""


def busiest_location(spark: SparkSession, root: str) -> DataFrame:
    """All observations at the location with the most observations."""
    g = latest_gradings(spark, root).where(
        F.col("northing").isNotNull() & F.col("easting").isNotNull())
    counts = g.groupBy("northing", "easting").agg(F.count(F.lit(1)).alias("n_location_rows"))
    top = counts.orderBy(F.col("n_location_rows").desc(), "northing", "easting").limit(1)
    return g.join(F.broadcast(top), ["northing", "easting"]).select(
        "doc_id", "visit_pos", "grading_pos", "northing", "easting", "obs_date", "pest",
        "severity", "n_location_rows")


BUSIEST_LOCATION_SQL = f"""WITH {LATEST_GRADINGS_CTE},
located AS (SELECT * FROM latest_gradings WHERE northing IS NOT NULL AND easting IS NOT NULL),
top AS (SELECT northing, easting, count(*) AS n_location_rows FROM located
        GROUP BY northing, easting ORDER BY n_location_rows DESC, northing, easting LIMIT 1)
SELECT doc_id, visit_pos, grading_pos, northing, easting, obs_date, pest, severity, n_location_rows
FROM located JOIN top USING (northing, easting)"""


def melt_panel(spark: SparkSession, root: str) -> DataFrame:
    """The observation panel back in long form; missing values stay as rows."""
    wide = pest_panel(spark, root)
    cols = [p.replace(" ", "_") for p in P.OBSERVATION_PESTS]
    return panel_ops.melt_columns(wide, ["doc_id", "obs_date", "stage"], cols).select(
        "doc_id", "obs_date", "pest", "value", "stage")


MELT_PANEL_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)},
{pest_panel_cte(P.OBSERVATION_PESTS)}
SELECT doc_id, obs_date, pest, value, stage FROM (
  UNPIVOT (SELECT doc_id, obs_date, stage, brown_rust, yellow_rust, scald, powdery_mildew,
                  leaf_spot_fungi FROM panel)
  ON brown_rust, yellow_rust, scald, powdery_mildew, leaf_spot_fungi
  INTO NAME pest VALUE value)"""


def one_hot_field_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Boolean indicator per observed soil and previous-crop category of each document."""
    docs = surveys.latest_copies(tables.survey_docs(spark, root).select(
        "doc_id", "fetched_at", "soil", "previous_crop"))
    return panel_ops.one_hot(docs, "doc_id", ["soil", "previous_crop"])


ONE_HOT_FIELD_ATTRIBUTES_SQL = f"""WITH {LATEST_DOCS_CTE},
cats AS (SELECT DISTINCT 'soil' AS attr, soil AS cat FROM latest_docs WHERE soil IS NOT NULL
         UNION ALL
         SELECT DISTINCT 'previous_crop', previous_crop FROM latest_docs WHERE previous_crop IS NOT NULL)
SELECT d.doc_id, c.attr || '_' || c.cat AS feature,
       coalesce(CASE c.attr WHEN 'soil' THEN d.soil ELSE d.previous_crop END = c.cat, false) AS flag
FROM latest_docs d CROSS JOIN cats c"""


def susceptibility_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Variety susceptibility per observed (doc, pest); unknowns get the lookup's median."""
    from blightcast.operators.enrich import lookup_enrich
    pairs = latest_gradings(spark, root).select("doc_id", "variety", "pest").distinct()
    lookup = tables.susceptibility(spark, root)
    return lookup_enrich(pairs, lookup, key="variety", item_col="pest", fill="median")


SUSCEPTIBILITY_ENRICH_SQL = f"""WITH {LATEST_GRADINGS_CTE},
pairs AS (SELECT DISTINCT doc_id, variety, pest FROM latest_gradings
          WHERE replace(pest, ' ', '_') IN ('brown_rust', 'yellow_rust', 'septoria_leaf_blotch',
                                             'powdery_mildew', 'tan_spot')),
long AS (UNPIVOT susceptibility ON brown_rust, yellow_rust, septoria_leaf_blotch, powdery_mildew,
         tan_spot INTO NAME col VALUE score),
med AS (SELECT col, median(score) AS med FROM long GROUP BY col)
SELECT p.doc_id, p.variety, p.pest, coalesce(l.score, m.med) AS score, l.score IS NULL AS filled
FROM pairs p JOIN med m ON m.col = replace(p.pest, ' ', '_')
LEFT JOIN long l ON l.variety = p.variety AND l.col = m.col"""


def linked_pests(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued pests that occur in gradings of their crop."""
    g = latest_gradings(spark, root).select("crop", "pest")
    cat = tables.pest_catalog(spark, root)
    return cat.join(g, ["crop", "pest"], "left_semi").select(
        "pest_id", "pest", "crop", "method", "graded_since")


LINKED_PESTS_SQL = f"""WITH {LATEST_GRADINGS_CTE}
SELECT * FROM pest_catalog c
WHERE EXISTS (SELECT 1 FROM latest_gradings g WHERE g.crop = c.crop AND g.pest = c.pest)"""


def resample_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (Monday-start) aggregates of each series's observations of each pest."""
    obs = observations(spark, root).where(F.col("obs_date").isNotNull())
    return obs.groupBy("doc_id", "pest", dates.week_start(F.col("obs_date")).alias(
        "week_start")).agg(F.avg("severity").alias("mean_severity"),
                           F.max("severity").alias("max_severity"),
                           F.avg("stage").alias("mean_stage"),
                           F.count(F.lit(1)).alias("n_rows"))


RESAMPLE_BY_SERIES_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)}
SELECT doc_id, pest, CAST(date_trunc('week', obs_date) AS DATE) AS week_start,
       avg(severity) AS mean_severity, max(severity) AS max_severity, avg(stage) AS mean_stage,
       count(*) AS n_rows
FROM observations WHERE obs_date IS NOT NULL GROUP BY ALL"""


#: What a monthly overview shows of each panel column.
MONTHLY = {"brown_rust": "max", "yellow_rust": "mean", "stage": "last", "variety": "first", "obs_date": "count"}


def resample_by_map(spark: SparkSession, root: str, period: str = "month", how=MONTHLY) -> DataFrame:
    """Each field's panel by week, month or year, with the aggregate of each column chosen by the caller."""
    return panel_ops.resample(pest_panel(spark, root), ["doc_id"], "obs_date", period, how)


RESAMPLE_BY_MAP_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)},
{pest_panel_cte(P.OBSERVATION_PESTS)}
SELECT doc_id, CAST(date_trunc('month', obs_date) AS DATE) AS period_start, max(brown_rust) AS brown_rust_max,
       avg(yellow_rust) AS yellow_rust_mean, arg_max(stage, obs_date) FILTER (WHERE stage IS NOT NULL) AS stage_last,
       arg_min(variety, obs_date) FILTER (WHERE variety IS NOT NULL) AS variety_first, count(obs_date) AS obs_date_count
FROM panel GROUP BY doc_id, CAST(date_trunc('month', obs_date) AS DATE)"""


def seasonal_profile(spark: SparkSession, root: str, pest_col: str = "brown_rust") -> DataFrame:
    """Mean severity of one pest per ISO week of each calendar year."""
    wide = pest_panel(spark, root)
    return wide.groupBy(F.year("obs_date").alias("year"),
                        dates.iso_week(F.col("obs_date")).alias("week")).agg(
        F.avg(pest_col).alias("mean_severity"), F.count(F.lit(1)).alias("n_rows"))


SEASONAL_PROFILE_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)},
{pest_panel_cte(P.OBSERVATION_PESTS)}
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(weekofyear(obs_date) AS INTEGER) AS week,
       avg(brown_rust) AS mean_severity, count(*) AS n_rows
FROM panel GROUP BY ALL"""


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year, ISO week, week/month starts, 30-day look-back and date text."""
    wide = pest_panel(spark, root)
    d = F.col("obs_date")
    return wide.select("doc_id", "obs_date", F.year(d).alias("year"),
                       dates.iso_week(d).alias("iso_week"), dates.week_start(d).alias("week_start"),
                       dates.month_start(d).alias("month_start"),
                       F.date_sub(d, 30).alias("back_30"),
                       F.date_format(d, "yyyy-MM-dd").alias("date_text"))


CALENDAR_FEATURES_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)},
{pest_panel_cte(P.OBSERVATION_PESTS)}
SELECT doc_id, obs_date, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(weekofyear(obs_date) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', obs_date) AS DATE) AS week_start,
       CAST(date_trunc('month', obs_date) AS DATE) AS month_start,
       CAST(obs_date - INTERVAL 30 DAY AS DATE) AS back_30, strftime(obs_date, '%Y-%m-%d') AS date_text
FROM panel"""


def ordered_head(spark: SparkSession, root: str, n: int = 1000, batch: int = 32) -> DataFrame:
    """First rows of the panel in (doc_id, obs_date) order, a whole number of batches."""
    wide = pest_panel(spark, root).select("doc_id", "obs_date", "brown_rust")
    head = wide.orderBy("doc_id", "obs_date").limit(n)
    # At most ``n`` rows remain here, so one ordered window over them is cheap.
    w = Window.orderBy("doc_id", "obs_date")
    numbered = head.select(F.row_number().over(w).cast("long").alias("pos"), "doc_id",
                           "obs_date", "brown_rust",
                           F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("_m"))
    return numbered.where(F.col("pos") <= F.col("_m") - F.col("_m") % batch).drop("_m")


ORDERED_HEAD_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)},
{pest_panel_cte(P.OBSERVATION_PESTS)},
numbered AS (SELECT row_number() OVER (ORDER BY doc_id, obs_date) AS pos, doc_id, obs_date, brown_rust
             FROM panel),
m AS (SELECT least(1000, count(*)) AS m FROM panel)
SELECT pos, doc_id, obs_date, brown_rust FROM numbered, m WHERE pos <= m.m - m.m % 32"""


def sample_series(spark: SparkSession, root: str, n: int = 278, seed: int = 7) -> DataFrame:
    """A reproducible sample of ``n`` whole series and all their panel rows."""
    wide = pest_panel(spark, root).select("doc_id", "obs_date", "brown_rust")
    return wide.join(F.broadcast(sampled_series_ids(wide, n, seed)), "doc_id", "left_semi")


def sampled_series_ids(rows: DataFrame, n: int, seed: int, key: str = "doc_id") -> DataFrame:
    """The ``n`` keys of smallest seeded md5, ties by key; a top-n, so bounded by ``n``."""
    ids = rows.select(key).distinct().withColumn("_h", ranking.seeded_md5(seed, F.col(key)))
    return ids.orderBy("_h", key).limit(n).select(key)


SAMPLE_SERIES_SQL = f"""WITH {LATEST_GRADINGS_CTE},
{observations_cte(P.PANEL_METHODS, P.OBSERVATION_PESTS)},
{pest_panel_cte(P.OBSERVATION_PESTS)},
ids AS (SELECT doc_id FROM (SELECT DISTINCT doc_id FROM panel)
        ORDER BY md5('7:' || CAST(doc_id AS VARCHAR)), doc_id LIMIT 278)
SELECT doc_id, obs_date, brown_rust FROM panel WHERE doc_id IN (SELECT doc_id FROM ids)"""


def wkt_points(spark: SparkSession, root: str) -> DataFrame:
    """Each field's WGS84 position as point text, and the numbers read back from it."""
    v = valid_documents(spark, root).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    wkt = geo.point_wkt(F.col("longitude"), F.col("latitude"))
    return v.select("doc_id", wkt.alias("wkt")).select(
        "doc_id", "wkt", geo.wkt_x(F.col("wkt")).alias("lon_back"),
        geo.wkt_y(F.col("wkt")).alias("lat_back"))


WKT_POINTS_SQL = f"""WITH {LATEST_DOCS_CTE},
{valid_coordinates_cte()}
SELECT doc_id, 'POINT (' || printf('%.7f', longitude) || ' ' || printf('%.7f', latitude) || ')' AS wkt,
       round(longitude, 7) AS lon_back, round(latitude, 7) AS lat_back
FROM valid_docs WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""


def approx_severity_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of severity per crop and pest."""
    obs = observations(spark, root).where(F.col("severity").isNotNull())
    q = F.percentile_approx("severity", [0.25, 0.5, 0.75, 0.9], accuracy)
    return obs.groupBy("crop", "pest").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "crop", "pest", "n", *[F.col("_q")[i].alias(c) for i, c in
                               enumerate(("q25", "q50", "q75", "q90"))])


def approx_distinct_locations(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct locations and series per county and harvest year.

    Uses mergeable HLL sketches (``hll_sketch_agg``): exact while a group's
    sketch is still in its small-set mode (hundreds of values) and within about
    1 % relative error beyond, with partial aggregation before the shuffle.
    """
    g = latest_gradings(spark, root)
    loc = F.when(F.col("northing").isNotNull() & F.col("easting").isNotNull(),
                 F.concat_ws("\u0001", "northing", "easting"))
    return g.groupBy("county", "harvest_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(loc, lg_k)).alias("approx_locations"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("doc_id"), lg_k)).alias("approx_series"))


def survey_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by each cleaning rule, in the order the panel job applies them."""
    from blightcast.plans.panels import cleaning_stage_counts
    return cleaning_stage_counts(spark, root)

