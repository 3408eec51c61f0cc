"""Spherical geometry and space-time keys as native Spark column expressions.

Distances use the haversine formula on a sphere whose radius is the mean
Earth radius expressed in nautical miles. Everything here returns a
``Column`` so that Catalyst can fold constants and keep the work inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres and the kilometre-to-nautical-mile factor;
# their product (about 3440.0695) is the sphere radius in nautical miles.
EARTH_RADIUS_KM = 6371.0088
KM_TO_NM = 0.539956803
EARTH_RADIUS_NM = EARTH_RADIUS_KM * KM_TO_NM

# Default area of interest: centre latitude, centre longitude, radius in NM.
DEFAULT_CENTER_LAT = 55.225
DEFAULT_CENTER_LON = 14.245
DEFAULT_RADIUS_NM = 50.0

# Grid used by the encounter search: epoch-aligned minute buckets and square
# cells of 0.004 degrees (about 0.24 NM north-south).
TIME_BUCKET_SECONDS = 60
CELL_SIZE_DEG = 0.004


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def haversine_nm(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in nautical miles between two points in degrees.

    Arguments are column names, columns or numbers. NULL inputs give NULL.
    The haversine term is capped at 1 so rounding never yields NaN near
    antipodal points (``least`` would not do: it skips NULLs).
    """
    p1 = F.radians(_c(lat1))
    p2 = F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2.0), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    c = F.atan2(F.sqrt(a), F.sqrt(1.0 - a)) * 2.0
    return c * F.lit(EARTH_RADIUS_NM)


def valid_position(lat="latitude", lon="longitude") -> Column:
    """True for a non-NULL position with latitude in [-90, 90] and longitude in [-180, 180]."""
    la, lo = _c(lat), _c(lon)
    return la.isNotNull() & lo.isNotNull() & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)


def epoch_seconds(ts="timestamp") -> Column:
    """Whole seconds since the epoch of a timestamp column, independent of the session zone."""
    return F.unix_seconds(_c(ts))


def time_bucket(ts="timestamp", seconds: int = TIME_BUCKET_SECONDS) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` containing ``ts``, in epoch seconds."""
    return (F.floor(epoch_seconds(ts) / F.lit(seconds)) * F.lit(seconds)).cast("long")


def grid_index(value, size_deg: float = CELL_SIZE_DEG) -> Column:
    """Index of the grid row or column: degrees divided by the cell size, rounded down."""
    return F.floor(_c(value) / F.lit(float(size_deg))).cast("long")


def utc_day(ts="timestamp") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(86400)).cast("int"))


def utc_truncate(ts, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (a UTC minute, hour...)."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def mid_time(t1, t2) -> Column:
    """Mean of two timestamps, rounded down to a whole second, computed in epoch seconds."""
    return F.timestamp_seconds(F.floor((epoch_seconds(t1) + epoch_seconds(t2)) / F.lit(2.0)))


def mid_longitude_wrapped(lon1, lon2) -> Column:
    """Mean of two longitudes taken the short way round, in [-180, 180)."""
    a, b = _c(lon1), _c(lon2)
    m = (a + b) / 2.0
    m = F.when(F.abs(a - b) > 180.0, m + 180.0).otherwise(m)
    return F.when(m >= 180.0, m - 360.0).otherwise(m)


def bounding_box(center_lat: float, center_lon: float, radius_nm: float):
    """Latitude and longitude bounds of a box that contains the whole circle.

    Returns ``(lat_min, lat_max, lon_min, lon_max)``; the longitude bounds are
    ``None`` when the circle reaches a pole or crosses the antimeridian, in
    which case only latitude can prune. The half-widths are never smaller than
    the simple ``r/60`` and ``r/(60 cos lat)`` rule, so the box is a safe
    prefilter for an exact distance test at any centre and radius.
    """
    ang = radius_nm / EARTH_RADIUS_NM
    dlat = max(radius_nm / 60.0, math.degrees(ang))
    lat_min, lat_max = center_lat - dlat, center_lat + dlat
    if lat_max >= 90.0 or lat_min <= -90.0:
        return max(lat_min, -90.0), min(lat_max, 90.0), None, None
    cos0 = math.cos(math.radians(center_lat))
    ratio = math.sin(min(ang, math.pi / 2)) / cos0
    exact = math.degrees(math.asin(ratio)) if ratio < 1.0 else 180.0
    dlon = max(radius_nm / (60.0 * cos0), exact)
    lon_min, lon_max = center_lon - dlon, center_lon + dlon
    if lon_min < -180.0 or lon_max > 180.0:
        return lat_min, lat_max, None, None
    return lat_min, lat_max, lon_min, lon_max


def unit_cube_keys(lat, lon, side_nm: float, prefix: str = "c"):
    """Cube coordinates of a point on the sphere for distance joins.

    The point is mapped to 3-D Cartesian coordinates scaled to nautical
    miles and divided into cubes of ``2 * side_nm``. Returns three array
    columns: for each axis the one or two cube indices that the interval
    ``[x - side_nm, x + side_nm]`` touches. A chord is never longer than its
    arc, so two points within ``side_nm`` great-circle distance always share
    a cube of one side's own index set, which makes the search exact across
    cell edges, the antimeridian and the poles.
    """
    phi = F.radians(_c(lat))
    lmb = F.radians(_c(lon))
    r = F.lit(EARTH_RADIUS_NM)
    xyz = (r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi))
    size = 2.0 * side_nm
    spans = []
    for v in xyz:
        lo = F.floor((v - side_nm) / size)
        hi = F.floor((v + side_nm) / size)
        spans.append(F.array_distinct(F.array(lo, hi)))
    own = [F.floor(v / size) for v in xyz]
    return spans, own


def _hilbert_steps() -> list[int]:
    """What two levels of the Hilbert curve do to each of its four turns and the 16 cells below.

    Entry ``16 * turn + 4 * x + y`` holds ``16 * next turn + place``, the cell's place
    along the curve. A turn's lower bit swaps ``x`` and ``y``, the upper one mirrors both.
    """
    steps = []
    for turn, x, y in ((turn, x, y) for turn in range(4) for x in range(4) for y in range(4)):
        place = 0
        for level in (1, 0):
            right, up = (x >> level & 1) ^ (turn >> 1), (y >> level & 1) ^ (turn >> 1)
            if turn & 1:
                right, up = up, right
            place = 4 * place + (1 + right if up else 3 * right)
            turn ^= 0 if up else 1 + 2 * right
        steps.append(16 * turn + place)
    return steps


def hilbert_index(lat="latitude", lon="longitude", bits: int = 16) -> Column:
    """Place of a position along a Hilbert curve over the whole globe, in ``4 ** bits`` steps.

    Places close on the curve are close on the globe, so files sorted by it
    cover small areas. At each level the curve enters a quarter of the square,
    which may be turned or mirrored; two levels at a time are looked up.
    """
    def cell(value, least: float, span: float) -> Column:
        at = F.floor((_c(value) - least) / span * (1 << bits)).cast("int")
        return F.least(F.greatest(at, F.lit(0)), F.lit((1 << bits) - 1))

    x, y = cell(lon, -180.0, 360.0), cell(lat, -90.0, 180.0)
    steps = F.array(*map(F.lit, _hilbert_steps()))
    # An odd number of levels has an empty one before it, after which the curve must lie as at its start.
    step, place = F.lit(16 * (bits % 2)), F.lit(0).cast("long")
    for low in reversed(range(0, bits, 2)):
        below = F.shiftright(x, low).bitwiseAND(3) * 4 + F.shiftright(y, low).bitwiseAND(3)
        step = F.get(steps, step.bitwiseAND(48) + below)
        place = place + F.shiftleft(step.bitwiseAND(15).cast("long"), 2 * low)
    return place
