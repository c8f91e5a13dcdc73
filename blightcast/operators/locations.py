"""Field locations: coordinate validation, reprojection and nearest neighbours.

Nearest neighbours are an exact k-nearest-neighbour join expressed as
equi-joins on grid cells.  Each query point looks at the 3 x 3 block of cells
around its own cell; its answer is final once the k-th distance is at most the
cell size, because every point outside the block is farther than that.  Points
left unresolved are retried with wider cells, until they have met every
candidate.  No pair outside the searched blocks is formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blightcast.functions import geo
from blightcast.session import cut_lineage

WORLD = 1e9  # wider than any planar grid, in metres
POINTS_PER_TASK = 10_000  # each meets about a hundred candidates, which its task sorts


def coordinate_prefix_ok(text, length: int):
    """The first ``length`` characters read as a plain decimal number."""
    return F.coalesce(F.substring(text, 1, length).rlike(geo.DECIMAL_TEXT), F.lit(False))


def validate_coordinates(docs: DataFrame, northing: str = "northing", easting: str = "easting",
                         north_digits: int = 7, east_digits: int = 6,
                         box: tuple[float, float, float, float] = (55.0, 70.0, 10.0, 25.0),
                         tm: geo.TransverseMercator = geo.NATIONAL_GRID) -> DataFrame:
    """Keep rows whose coordinate texts start with numbers; add WGS84 and ``in_box``.

    A row passes when the first ``north_digits`` characters of the northing
    and the first ``east_digits`` of the easting are decimal numbers.
    ``latitude``/``longitude`` project the whole texts (null when either is
    not a number); ``in_box`` tests the inclusive (lat_min, lat_max, lon_min,
    lon_max) box.  Coordinate texts pass unchanged.
    """
    ok = coordinate_prefix_ok(F.col(northing), north_digits) & coordinate_prefix_ok(
        F.col(easting), east_digits)
    n_m = geo.decimal_or_null(F.col(northing))
    e_m = geo.decimal_or_null(F.col(easting))
    staged = docs.where(ok).withColumn("_n_m", n_m).withColumn("_e_m", e_m)
    placed = geo.with_lat_lon(staged, F.col("_n_m"), F.col("_e_m"), tm=tm)
    lat_min, lat_max, lon_min, lon_max = box
    return (placed
            .withColumn("in_box", geo.in_box(F.col("latitude"), F.col("longitude"),
                                             lat_min, lat_max, lon_min, lon_max))
            .drop("_n_m", "_e_m"))


def nearest_neighbours(points: DataFrame, candidates: DataFrame, point_keys: Sequence[str],
                       candidate_key: str, k: int, group_cols: Sequence[str] = (),
                       max_dist: float | None = None, base_cell: float | None = None,
                       x: str = "x", y: str = "y") -> DataFrame:
    """Exact k nearest ``candidates`` of every point within its group, by planar distance.

    ``points`` has ``point_keys``, ``group_cols`` and ``x``/``y``;
    ``candidates`` has ``group_cols``, ``candidate_key`` and ``x``/``y``.  A
    point only meets candidates of its own group (for example the same weather
    parameter or the same day).  Returns ``point_keys, group_cols, rank,
    candidate_key, distance`` for ranks 1..k, ordered by distance then
    candidate key; with ``max_dist`` only distances strictly below it count,
    so a point may get fewer than k rows.

    Cells are as wide as the density of the group asks for (about 2k candidates
    in each) unless ``base_cell`` is given.  A point is done once its k-th
    candidate is nearer than a cell is wide, or once it has met its whole group;
    the few others look again in cells four times as wide.  Points are few bytes
    but meet many candidates, so they are dealt over tasks by their number.
    """
    groups, keys = [*group_cols, "_all"], [*point_keys, *group_cols]
    # Every pass reads the candidates; materialise them once.
    cand = cut_lineage(candidates.select(*group_cols, candidate_key, F.lit(0).alias("_all"),
                                         F.col(x).alias("_cx"), F.col(y).alias("_cy")))
    bounds = cand.groupBy(*groups).agg(
        F.count("*").alias("_size"), F.min("_cx").alias("_x0"), F.max("_cx").alias("_x1"),
        F.min("_cy").alias("_y0"), F.max("_cy").alias("_y1"))
    area = F.greatest(F.col("_x1") - F.col("_x0"), F.lit(1.0)) * F.greatest(F.col("_y1") - F.col("_y0"), F.lit(1.0))
    # A group no larger than what nine cells would hold anyway is one cell.
    width = F.when(F.col("_size") <= 18 * k, F.lit(WORLD)).otherwise(F.sqrt(2.0 * k * area / F.col("_size")))
    bounds = bounds.withColumn("_cell", F.lit(float(base_cell)) if base_cell else width)
    # How far a point must look to meet every candidate that counts.
    reach = F.greatest(F.col("_px") - F.col("_x0"), F.col("_x1") - F.col("_px"),
                       F.col("_py") - F.col("_y0"), F.col("_y1") - F.col("_py"))
    if max_dist is not None:
        reach = F.least(reach, F.lit(float(max_dist)))
    pending = (points.select(*keys, F.lit(0).alias("_all"), F.col(x).alias("_px"), F.col(y).alias("_py"))
               .join(bounds, groups).select(*keys, "_all", "_px", "_py", "_size", "_cell", reach.alias("_reach")))
    placed = cand.join(bounds.select(*groups, "_cell"), groups)
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    every = Window.partitionBy(*keys)
    results = []
    while True:
        pending = cut_lineage(pending)
        left = pending.count()
        if results and not left:
            return reduce(DataFrame.unionByName, results)
        cell = F.col("_cell") * F.lit(4.0 ** len(results))
        dealt = pending.repartition(left // POINTS_PER_TASK + 1, *keys)
        probes = (dealt.withColumn("_gx", F.explode(around)).withColumn("_gy", F.explode(around))
                  .withColumn("_gx", F.col("_gx") + F.floor(F.col("_px") / cell))
                  .withColumn("_gy", F.col("_gy") + F.floor(F.col("_py") / cell)))
        tiles = placed.select(*groups, candidate_key, "_cx", "_cy", F.floor(F.col("_cx") / cell).alias("_gx"),
                              F.floor(F.col("_cy") / cell).alias("_gy"))
        pairs = probes.join(tiles, [*groups, "_gx", "_gy"]).withColumn(
            "distance", F.hypot(F.col("_px") - F.col("_cx"), F.col("_py") - F.col("_cy")))
        if max_dist is not None:
            pairs = pairs.where(F.col("distance") < F.lit(max_dist))
        nearest = pairs.withColumn("rank", F.row_number().over(every.orderBy("distance", candidate_key))).where(F.col("rank") <= k)
        found, farthest = F.count("*").over(every), F.max("distance").over(every)
        done = (cell >= F.col("_reach")) | (found == F.col("_size")) | ((found == k) & (farthest <= cell))
        nearest = cut_lineage(nearest.withColumn("_done", done)).where("_done")
        results.append(nearest.select(*keys, F.col("rank").cast("int").alias("rank"), candidate_key, "distance"))
        pending = pending.where(cell < F.col("_reach")).join(nearest.where("rank = 1").select(*keys), keys, "left_anti")
