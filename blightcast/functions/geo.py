"""Point maths as Spark column expressions.

Transverse Mercator projection on the GRS80 ellipsoid with the three-term
Krüger series (Karney, 2011), written as JVM-side expressions so that a
projection stays inside whole-stage code generation.  The default grid is the
national Swedish grid (central meridian 15 E, scale 0.9996, false easting
500 km), which equals UTM zone 33 on the same ellipsoid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


@dataclass(frozen=True)
class TransverseMercator:
    """Projection parameters; defaults are the national grid on GRS80."""

    a: float = 6378137.0
    inv_f: float = 298.257222101
    lon0_deg: float = 15.0
    k0: float = 0.9996
    false_easting: float = 500000.0
    false_northing: float = 0.0

    @property
    def n(self) -> float:
        f = 1.0 / self.inv_f
        return f / (2.0 - f)

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(f * (2.0 - f))

    @property
    def radius(self) -> float:
        n = self.n
        return self.k0 * self.a / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0)

    @property
    def alpha(self) -> tuple[float, float, float]:
        n = self.n
        return (n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16,
                13 * n ** 2 / 48 - 3 * n ** 3 / 5,
                61 * n ** 3 / 240)

    @property
    def beta(self) -> tuple[float, float, float]:
        n = self.n
        return (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96,
                n ** 2 / 48 + n ** 3 / 15,
                17 * n ** 3 / 480)

    @property
    def delta(self) -> tuple[float, float, float]:
        n = self.n
        return (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3,
                7 * n ** 2 / 3 - 8 * n ** 3 / 5,
                56 * n ** 3 / 15)


NATIONAL_GRID = TransverseMercator()


def utm_zone_grid(zone: int) -> TransverseMercator:
    """UTM parameters of a northern-hemisphere zone on WGS84."""
    return TransverseMercator(inv_f=298.257223563, lon0_deg=zone * 6.0 - 183.0)


def utm_zone_of(lon_deg: float) -> int:
    """UTM zone whose strip holds a longitude."""
    return int(math.floor((lon_deg + 180.0) / 6.0)) % 60 + 1


def decimal_or_null(text: Column) -> Column:
    """Read a plain decimal text (digits, optional sign and point) as double."""
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def with_lat_lon(df: DataFrame, northing: Column, easting: Column, lat_name: str = "latitude",
                 lon_name: str = "longitude",
                 tm: TransverseMercator = NATIONAL_GRID) -> DataFrame:
    """Add (latitude, longitude) in degrees from grid metres (inverse projection).

    The series terms are staged in successive projections so that each
    intermediate is computed once (Catalyst keeps projections apart when a
    non-trivial expression is referenced several times).
    """
    r = tm.radius
    out = df.withColumn("_tm_xi", (northing - F.lit(tm.false_northing)) / F.lit(r)) \
            .withColumn("_tm_eta", (easting - F.lit(tm.false_easting)) / F.lit(r))
    xi, eta = F.col("_tm_xi"), F.col("_tm_eta")
    xi_p, eta_p = xi, eta
    for j, b in enumerate(tm.beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2 * j) * xi) * F.cosh(F.lit(2 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2 * j) * xi) * F.sinh(F.lit(2 * j) * eta)
    out = out.withColumn("_tm_xip", xi_p).withColumn("_tm_etap", eta_p)
    out = out.withColumn("_tm_chi", F.asin(F.sin(F.col("_tm_xip")) / F.cosh(F.col("_tm_etap"))))
    chi = F.col("_tm_chi")
    phi = chi
    for j, d in enumerate(tm.delta, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2 * j) * chi)
    lam = F.atan2(F.sinh(F.col("_tm_etap")), F.cos(F.col("_tm_xip")))
    return (out.withColumn(lat_name, F.degrees(phi))
            .withColumn(lon_name, F.lit(tm.lon0_deg) + F.degrees(lam))
            .drop("_tm_xi", "_tm_eta", "_tm_xip", "_tm_etap", "_tm_chi"))


def with_grid(df: DataFrame, lat_deg: Column, lon_deg: Column, north_name: str = "northing",
              east_name: str = "easting", tm: TransverseMercator = NATIONAL_GRID) -> DataFrame:
    """Add grid (northing, easting) in metres from degrees (forward projection), staged."""
    e = tm.e
    r = tm.radius
    out = df.withColumn("_tm_sphi", F.sin(F.radians(lat_deg))) \
            .withColumn("_tm_dlam", F.radians(lon_deg - F.lit(tm.lon0_deg)))
    sin_phi = F.col("_tm_sphi")
    out = out.withColumn("_tm_t", F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi)))
    t, dlam = F.col("_tm_t"), F.col("_tm_dlam")
    out = out.withColumn("_tm_xip", F.atan2(t, F.cos(dlam))) \
             .withColumn("_tm_etap", F.atanh(F.sin(dlam) / F.sqrt(F.lit(1.0) + t * t)))
    xi_p, eta_p = F.col("_tm_xip"), F.col("_tm_etap")
    north, east = xi_p, eta_p
    for j, a in enumerate(tm.alpha, start=1):
        north = north + F.lit(a) * F.sin(F.lit(2 * j) * xi_p) * F.cosh(F.lit(2 * j) * eta_p)
        east = east + F.lit(a) * F.cos(F.lit(2 * j) * xi_p) * F.sinh(F.lit(2 * j) * eta_p)
    return (out.withColumn(north_name, F.lit(tm.false_northing) + F.lit(r) * north)
            .withColumn(east_name, F.lit(tm.false_easting) + F.lit(r) * east)
            .drop("_tm_sphi", "_tm_dlam", "_tm_t", "_tm_xip", "_tm_etap"))


def in_box(lat: Column, lon: Column, lat_min: float = 55.0, lat_max: float = 70.0,
           lon_min: float = 10.0, lon_max: float = 25.0) -> Column:
    """True inside an inclusive latitude/longitude box, false otherwise or on null."""
    return F.coalesce(lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max),
                      F.lit(False))


def planar_distance(n1: Column, e1: Column, n2: Column, e2: Column) -> Column:
    """Euclidean distance in grid metres."""
    return F.hypot(n1 - n2, e1 - e2)


def point_wkt(lon: Column, lat: Column, decimals: int = 7) -> Column:
    """``POINT (lon lat)`` text with a fixed number of decimals and no exponent."""
    fmt = f"%.{decimals}f"
    return F.concat(F.lit("POINT ("), F.format_string(fmt, lon), F.lit(" "),
                    F.format_string(fmt, lat), F.lit(")"))


WKT_POINT = r"^POINT \((-?[0-9]+(?:[.][0-9]+)?) (-?[0-9]+(?:[.][0-9]+)?)\)$"


def wkt_x(wkt: Column) -> Column:
    """First coordinate of ``POINT (x y)`` text, null when the text has another form."""
    return F.when(wkt.rlike(WKT_POINT), F.regexp_extract(wkt, WKT_POINT, 1).cast("double"))


def wkt_y(wkt: Column) -> Column:
    """Second coordinate of ``POINT (x y)`` text, null when the text has another form."""
    return F.when(wkt.rlike(WKT_POINT), F.regexp_extract(wkt, WKT_POINT, 2).cast("double"))
