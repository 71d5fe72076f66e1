"""Position expressions: fixes, parsing, polygon tests, distances, ECEF.

All functions return Columns (or SQL text for lambda bodies), so they stay
inside Catalyst and whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used for equirectangular metres.
EARTH_RADIUS_M = 6371008.8
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_B = WGS84_A * (1.0 - WGS84_F)
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)
WGS84_EP2 = (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2

NO_FIX_LOCATION = "0.0000,0.0000"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_fix(lat="lat", lon="lon") -> Column:
    """A GPS fix: both coordinates present and not both exactly zero."""
    lat, lon = _c(lat), _c(lon)
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0))


def location_part(location="location", index: int = 0) -> Column:
    """One number of a ``"lat,lon"`` text (white space ignored); null if unparsable."""
    parts = F.split(_c(location), ",")
    return F.when(F.size(parts) == 2,
                  F.trim(F.element_at(parts, index + 1)).try_cast("double"))


def parse_location(location="location") -> tuple[Column, Column]:
    """(lat, lon) of a location text; null for null, unparsable or the no-fix text."""
    loc = _c(location)
    valid = loc.isNotNull() & (F.regexp_replace(loc, r"\s", "") != NO_FIX_LOCATION)
    lat = location_part(loc, 0)
    lon = location_part(loc, 1)
    ok = valid & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def equirect_xy(lat, lon, lat0, lon0, ref_lat=None) -> tuple[Column, Column]:
    """Metres east and north of (lat0, lon0), scaled at ``ref_lat`` (default lat0)."""
    lat, lon, lat0, lon0 = _c(lat), _c(lon), _c(lat0), _c(lon0)
    ref = lat0 if ref_lat is None else _c(ref_lat)
    east = (lon - lon0) * F.cos(F.radians(ref)) * METRES_PER_DEGREE
    north = (lat - lat0) * METRES_PER_DEGREE
    return east, north


def equirect_distance(lat1, lon1, lat2, lon2, ref_lat=None) -> Column:
    """Equirectangular metres between two points (scaled at ref_lat, default lat1)."""
    east, north = equirect_xy(lat2, lon2, lat1, lon1, ref_lat if ref_lat is not None else lat1)
    return F.sqrt(east * east + north * north)


# ---------------------------------------------------------------- SQL bodies
# Lambda bodies are written as SQL text because Spark's higher-order
# functions take SQL lambdas; every caller passes plain column/field names.

def ring_contains_sql(ring: str, x: str, y: str) -> str:
    """SQL boolean: point (x, y) strictly inside the polygon ``ring``.

    ``ring`` is an array<struct<lat, lon>> without a closing repeat; x is the
    latitude and y the longitude.  Even-odd crossing rule; a point on an
    edge or a vertex (zero cross product within the edge's box) is outside,
    so the result does not depend on ring orientation.
    """
    n = f"size({ring})"
    a = f"{ring}[i]"
    b = f"{ring}[(i + 1) % {n}]"
    on_edge = (
        f"exists(sequence(0, {n} - 1), i -> "
        f"({b}.lat - {a}.lat) * ({y} - {a}.lon) - ({b}.lon - {a}.lon) * ({x} - {a}.lat) = 0 "
        f"AND {x} BETWEEN least({a}.lat, {b}.lat) AND greatest({a}.lat, {b}.lat) "
        f"AND {y} BETWEEN least({a}.lon, {b}.lon) AND greatest({a}.lon, {b}.lon))"
    )
    crossings = (
        f"size(filter(sequence(0, {n} - 1), i -> "
        f"(({a}.lon > {y}) <> ({b}.lon > {y})) AND "
        f"{x} < {a}.lat + try_divide(({b}.lat - {a}.lat) * ({y} - {a}.lon), {b}.lon - {a}.lon)))"
    )
    return f"({n} >= 3 AND NOT {on_edge} AND {crossings} % 2 = 1)"


def segment_distance_sql(plat: str, plon: str, lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL double: equirectangular metres from a point to a segment.

    Coordinates are projected to metres around the point, scaled by the
    cosine of the point's latitude; a zero-length segment gives the distance
    to its single point.
    """
    kx = f"(cos(radians({plat})) * {METRES_PER_DEGREE!r})"
    ky = f"{METRES_PER_DEGREE!r}"
    ax = f"(({lon1}) - ({plon})) * {kx}"
    ay = f"(({lat1}) - ({plat})) * {ky}"
    dx = f"((({lon2}) - ({lon1})) * {kx})"
    dy = f"((({lat2}) - ({lat1})) * {ky})"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (f"CASE WHEN {len2} = 0 THEN 0D ELSE "
         f"greatest(0D, least(1D, try_divide(-(({ax}) * {dx} + ({ay}) * {dy}), {len2}))) END")
    ex = f"(({ax}) + ({t}) * {dx})"
    ey = f"(({ay}) + ({t}) * {dy})"
    return f"sqrt({ex} * {ex} + {ey} * {ey})"


def ring_distance_sql(ring: str, plat: str, plon: str) -> str:
    """SQL double: metres from a point to the nearest edge of a closed ring."""
    n = f"size({ring})"
    a = f"{ring}[i]"
    b = f"{ring}[(i + 1) % {n}]"
    body = segment_distance_sql(plat, plon, f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon")
    return f"array_min(transform(sequence(0, {n} - 1), i -> {body}))"


def open_ring(ring="ring") -> Column:
    """The ring without a closing repeat of its first point."""
    r = _c(ring)
    closed = (F.size(r) > 1) & (F.element_at(r, 1) == F.element_at(r, -1))
    return F.when(closed, F.slice(r, 1, F.size(r) - 1)).otherwise(r)


# ---------------------------------------------------------------- ECEF

def geodetic_to_ecef(lat, lon, alt) -> tuple[Column, Column, Column]:
    """WGS-84 latitude/longitude (degrees) and height (m) to earth-centred metres."""
    phi, lam, h = F.radians(_c(lat)), F.radians(_c(lon)), _c(alt)
    n = F.lit(WGS84_A) / F.sqrt(1.0 - WGS84_E2 * F.sin(phi) * F.sin(phi))
    x = (n + h) * F.cos(phi) * F.cos(lam)
    y = (n + h) * F.cos(phi) * F.sin(lam)
    z = (n * (1.0 - WGS84_E2) + h) * F.sin(phi)
    return x, y, z


def ecef_to_geodetic(df, x: str, y: str, z: str, lat: str = "lat", lon: str = "lon",
                     height: str = "alt"):
    """Add WGS-84 latitude/longitude (degrees) and height (m) of earth-centred x, y, z.

    Closed form (Heikkinen 1982 / Zhu 1993), exact to well below a
    millimetre near the earth's surface.  Intermediates are named columns so
    the optimizer evaluates each once instead of inlining a deep tree.
    """
    a, b, e2, ep2 = WGS84_A, WGS84_B, WGS84_E2, WGS84_EP2
    X, Y, Z = F.col(x), F.col(y), F.col(z)
    steps = [
        ("_g_p", F.sqrt(X * X + Y * Y)),
        ("_g_f", 54.0 * b * b * Z * Z),
        ("_g_g", F.col("_g_p") * F.col("_g_p") + (1 - e2) * Z * Z - e2 * (a * a - b * b)),
        ("_g_c", e2 * e2 * F.col("_g_f") * F.col("_g_p") * F.col("_g_p")
         / (F.col("_g_g") * F.col("_g_g") * F.col("_g_g"))),
        ("_g_s", F.cbrt(1.0 + F.col("_g_c") + F.sqrt(F.col("_g_c") * F.col("_g_c") + 2.0 * F.col("_g_c")))),
        ("_g_k", F.col("_g_s") + 1.0 + 1.0 / F.col("_g_s")),
        ("_g_pp", F.col("_g_f") / (3.0 * F.col("_g_k") * F.col("_g_k") * F.col("_g_g") * F.col("_g_g"))),
        ("_g_q", F.sqrt(1.0 + 2.0 * e2 * e2 * F.col("_g_pp"))),
        ("_g_r0", -(F.col("_g_pp") * e2 * F.col("_g_p")) / (1.0 + F.col("_g_q"))
         + F.sqrt(a * a / 2.0 * (1.0 + 1.0 / F.col("_g_q"))
                  - F.col("_g_pp") * (1 - e2) * Z * Z / (F.col("_g_q") * (1.0 + F.col("_g_q")))
                  - F.col("_g_pp") * F.col("_g_p") * F.col("_g_p") / 2.0)),
        ("_g_u", F.sqrt(F.pow(F.col("_g_p") - e2 * F.col("_g_r0"), 2) + Z * Z)),
        ("_g_v", F.sqrt(F.pow(F.col("_g_p") - e2 * F.col("_g_r0"), 2) + (1 - e2) * Z * Z)),
        ("_g_z0", b * b * Z / (a * F.col("_g_v"))),
    ]
    for name, expr in steps:
        df = df.withColumn(name, expr)
    df = (df.withColumn(height, F.col("_g_u") * (1.0 - b * b / (a * F.col("_g_v"))))
          .withColumn(lat, F.degrees(F.atan((Z + ep2 * F.col("_g_z0")) / F.col("_g_p"))))
          .withColumn(lon, F.degrees(F.atan2(Y, X))))
    return df.drop(*[name for name, _ in steps])
