"""Shared DuckDB SQL fragments for the reference SQL of each job.

The reference SQL states what a job returns over the landed tables,
registered as views under their table names.  It is used by the test-suite
to check the Spark plans on small tables.
"""

from __future__ import annotations

from blightcast.functions.geo import NATIONAL_GRID, TransverseMercator


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def survey_date_sql(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T00:00:00)?') "
            f"THEN CAST(try_strptime(substr({text}, 1, 10), '%Y-%m-%d') AS DATE) END)")


DECIMAL_SQL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"


def decimal_sql(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, {DECIMAL_SQL}) THEN CAST({text} AS DOUBLE) END)"


def prefix_ok_sql(text: str, n: int) -> str:
    return f"coalesce(regexp_full_match(substr({text}, 1, {n}), {DECIMAL_SQL}), false)"


def inverse_tm_sql(n: str, e: str, tm: TransverseMercator = NATIONAL_GRID) -> tuple[str, str]:
    """(latitude, longitude) SQL from northing/easting SQL, three-term series."""
    r = tm.radius
    xi = f"(({n}) - {tm.false_northing!r}) / {r!r}"
    eta = f"(({e}) - {tm.false_easting!r}) / {r!r}"
    b = tm.beta
    d = tm.delta
    xi_p = (f"({xi} - {b[0]!r}*sin(2*{xi})*cosh(2*{eta}) - {b[1]!r}*sin(4*{xi})*cosh(4*{eta})"
            f" - {b[2]!r}*sin(6*{xi})*cosh(6*{eta}))")
    eta_p = (f"({eta} - {b[0]!r}*cos(2*{xi})*sinh(2*{eta}) - {b[1]!r}*cos(4*{xi})*sinh(4*{eta})"
             f" - {b[2]!r}*cos(6*{xi})*sinh(6*{eta}))")
    chi = f"asin(sin({xi_p}) / cosh({eta_p}))"
    phi = (f"({chi} + {d[0]!r}*sin(2*{chi}) + {d[1]!r}*sin(4*{chi}) + {d[2]!r}*sin(6*{chi}))")
    lat = f"degrees({phi})"
    lon = f"({tm.lon0_deg!r} + degrees(atan2(sinh({eta_p}), cos({xi_p}))))"
    return lat, lon


def forward_tm_sql(lat: str, lon: str, tm: TransverseMercator = NATIONAL_GRID) -> tuple[str, str]:
    """(northing, easting) SQL from latitude/longitude SQL, three-term series."""
    r = tm.radius
    e = tm.e
    a = tm.alpha
    phi = f"radians({lat})"
    dl = f"radians(({lon}) - {tm.lon0_deg!r})"
    t = f"sinh(atanh(sin({phi})) - {e!r}*atanh({e!r}*sin({phi})))"
    xi = f"atan2({t}, cos({dl}))"
    eta = f"atanh(sin({dl}) / sqrt(1 + {t}*{t}))"
    north = (f"({r!r} * ({xi} + {a[0]!r}*sin(2*{xi})*cosh(2*{eta}) + {a[1]!r}*sin(4*{xi})*cosh(4*{eta})"
             f" + {a[2]!r}*sin(6*{xi})*cosh(6*{eta})))")
    east = (f"({tm.false_easting!r} + {r!r} * ({eta} + {a[0]!r}*cos(2*{xi})*sinh(2*{eta})"
            f" + {a[1]!r}*cos(4*{xi})*sinh(4*{eta}) + {a[2]!r}*cos(6*{xi})*sinh(6*{eta})))")
    return north, east


LATEST_DOCS_CTE = """latest_docs AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC) AS _rn
    FROM survey_docs) WHERE _rn = 1)"""

LATEST_GRADINGS_CTE = LATEST_DOCS_CTE + f""",
_visits AS (
  SELECT doc_id, crop, variety, county, subregion, northing, easting, soil, previous_crop,
         sowing_date, harvest_year,
         generate_subscripts(visits, 1) - 1 AS visit_pos, unnest(visits) AS visit
  FROM latest_docs),
_gradings AS (
  SELECT *, generate_subscripts(visit.gradings, 1) - 1 AS grading_pos,
         unnest(visit.gradings) AS grading
  FROM _visits),
latest_gradings AS (
  SELECT doc_id, CAST(visit_pos AS INTEGER) AS visit_pos, CAST(grading_pos AS INTEGER) AS grading_pos,
         {survey_date_sql('visit.obs_date')} AS obs_date, visit.visit_type AS visit_type,
         visit.stage AS stage, regexp_replace(grading.pest, '^\\s+|\\s+$', '', 'g') AS pest,
         grading.method AS method, grading.severity AS severity, crop, variety, county,
         subregion, northing, easting, soil, previous_crop,
         {survey_date_sql('sowing_date')} AS sowing_date, harvest_year
  FROM _gradings)"""


def observations_cte(methods, pests, name: str = "observations") -> str:
    return f"""{name} AS (
  SELECT * FROM latest_gradings
  WHERE method IN ({sql_list(methods)}) AND pest IN ({sql_list(pests)}))"""


def pest_panel_cte(pests, source: str = "observations", name: str = "panel",
                   first_cols=("crop", "variety", "northing", "easting")) -> str:
    """Pivot of ``source`` rows with non-null obs_date: first non-null severity per pest."""
    cols = []
    stages = []
    for p in pests:
        c = p.replace(" ", "_")
        cols.append(f"coalesce(arg_min(severity, struct_pack(v := visit_pos, g := grading_pos)) "
                    f"FILTER (WHERE pest = '{p}' AND severity IS NOT NULL), 0) AS {c}")
        stages.append(f"avg(stage) FILTER (WHERE pest = '{p}')")
    firsts = ",\n         ".join(
        f"arg_min({c}, struct_pack(v := visit_pos, g := grading_pos)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in first_cols)
    stage_list = "[" + ", ".join(stages) + "]"
    return f"""{name} AS (
  SELECT doc_id, obs_date,
         {firsts},
         list_avg(list_filter({stage_list}, lambda x: x IS NOT NULL)) AS stage,
         {', '.join(cols)}
  FROM {source} WHERE obs_date IS NOT NULL
  GROUP BY doc_id, obs_date)"""


def valid_coordinates_cte(name: str = "valid_docs", box=(55.0, 70.0, 10.0, 25.0)) -> str:
    lat, lon = inverse_tm_sql(decimal_sql("northing"), decimal_sql("easting"))
    return f"""{name} AS (
  SELECT doc_id, northing, easting, lat AS latitude, lon AS longitude,
         coalesce(lat BETWEEN {box[0]} AND {box[1]} AND lon BETWEEN {box[2]} AND {box[3]}, false) AS in_box
  FROM (SELECT doc_id, northing, easting, {lat} AS lat, {lon} AS lon
        FROM latest_docs
        WHERE {prefix_ok_sql('northing', 7)} AND {prefix_ok_sql('easting', 6)}))"""
