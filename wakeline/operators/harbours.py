"""Harbours and anchorages: areas where many vessels lie still close to each other.

Stays within a set distance are neighbours. A stay is crowded when its neighbours
come from several vessels; crowded neighbours form a zone, with everything next to
them. Space is cut into cubes so small that all stays in one are neighbours. So a
busy harbour is joined cube by cube, and stays are compared one by one
only at the fringe and where two cubes may just fail to touch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_nm, unit_cube_keys
from wakeline.operators.graph import connected_components
from wakeline.sources.tables import stored

NEIGHBOUR_NM = 0.3
MIN_VESSELS = 5
_STAY = ["mmsi", "start_time"]
_AXIS = 1 << 16  # cubes along each axis; one number names a cube


def _cube(reach_nm: float) -> Column:
    side = 0.999 * reach_nm / math.sqrt(3.0)  # its diagonal is shorter than the reach
    _, (x, y, z) = unit_cube_keys("latitude", "longitude", side / 2.0)
    return (((x + _AXIS // 2) * _AXIS + y + _AXIS // 2) * _AXIS + z + _AXIS // 2).cast("long")


def _near_cubes(stays: DataFrame) -> DataFrame:
    """Pairs of occupied cubes that can hold neighbours, in both orders, each with itself too."""
    steps = range(-2, 3)
    offsets = F.array(*[F.lit((i * _AXIS + j) * _AXIS + k).cast("long") for i in steps for j in steps for k in steps])
    cubes = stays.select("cube").distinct()
    return cubes.select("cube", F.explode(F.transform(offsets, lambda o: F.col("cube") + o)).alias("other")).join(
        cubes.select(F.col("cube").alias("other")), "other"
    ).select("cube", "other")


def _neighbours(stays: DataFrame, near: DataFrame, others: DataFrame, reach_nm: float) -> DataFrame:
    """Each of ``stays`` with each of ``others`` in reach; columns of the latter start with ``n_``."""
    other = others.select(*[F.col(c).alias("other" if c == "cube" else f"n_{c}") for c in others.columns])
    apart = haversine_nm("latitude", "longitude", "n_latitude", "n_longitude")
    return stays.join(near, "cube").join(other, "other").filter(apart <= float(reach_nm))


def crowded_stays(stays: DataFrame, near: DataFrame, reach_nm: float, min_vessels: int) -> DataFrame:
    """Stays whose neighbours, themselves included, come from at least ``min_vessels`` vessels."""
    vessels = stays.groupBy("cube").agg(F.count_distinct("mmsi").alias("vessels"))
    full = vessels.filter(F.col("vessels") >= min_vessels)
    fringe = _neighbours(stays.join(full, "cube", "left_anti"), near, stays, reach_nm)
    enough = fringe.groupBy(*_STAY).agg(F.count_distinct("n_mmsi").alias("vessels")).filter(F.col("vessels") >= min_vessels)
    return stays.join(full, "cube", "left_semi").unionByName(stays.join(enough, _STAY, "left_semi"))


def _joined_cubes(crowded: DataFrame, near: DataFrame, reach_nm: float) -> DataFrame:
    """``cube`` and ``zone`` of all cubes with crowded stays."""
    cubes = crowded.groupBy("cube").agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    middle = cubes.select(F.col("cube").alias("other"), "lat", "lon")
    pairs = near.filter(F.col("cube") != F.col("other")).join(middle, "other")
    # Of each cube, the stay closest to the other cube's middle: nearly all links show between these two.
    facing = crowded.join(pairs, "cube").groupBy("cube", "other").agg(
        F.min_by(F.struct("latitude", "longitude"), haversine_nm("latitude", "longitude", "lat", "lon")).alias("at")
    )
    facing = stored(facing, "facing-stays")
    back = facing.select(F.col("cube").alias("other"), F.col("other").alias("cube"), F.col("at").alias("to"))
    apart = haversine_nm("at.latitude", "at.longitude", "to.latitude", "to.longitude")
    links = facing.join(back, ["cube", "other"]).filter(apart <= float(reach_nm)).select("cube", "other")

    def labels(edges: DataFrame) -> DataFrame:
        found = connected_components(edges).select(F.col("node").alias("cube"), "component")
        return cubes.select("cube").join(found, "cube", "left").select("cube", F.coalesce("component", "cube").alias("zone"))

    zones = stored(labels(links), "cube-zones")
    # Only cubes that are still apart need all their stays compared.
    apart_still = near.join(zones, "cube").join(
        zones.select(F.col("cube").alias("other"), F.col("zone").alias("other_zone")), "other"
    ).filter(F.col("zone") < F.col("other_zone")).select("cube", "other")
    more = _neighbours(crowded, apart_still, crowded, reach_nm).select("cube", "other").distinct()
    return labels(links.unionByName(more))


def harbour_zones(periods: DataFrame, reach_nm: float = NEIGHBOUR_NM, min_vessels: int = MIN_VESSELS) -> DataFrame:
    """One row per zone of stationary periods: centre, radius, and how many stays and vessels it has.

    A zone is named by its crowded stay of the smallest vessel id, then start. A stay that
    isn't crowded counts in every zone that it borders on. The centre is a
    plain mean, so a zone across the antimeridian has no useful one.
    """
    stays = periods.select(*_STAY, F.col("mean_latitude").alias("latitude"), F.col("mean_longitude").alias("longitude"))
    stays = stored(stays.withColumn("cube", _cube(reach_nm)), "stays")
    near = stored(_near_cubes(stays), "near-cubes")
    crowded = stored(crowded_stays(stays, near, reach_nm, min_vessels), "crowded-stays")
    core = stored(crowded.join(_joined_cubes(crowded, near, reach_nm), "cube"), "zone-cores")
    edge = _neighbours(stays.join(crowded, _STAY, "left_anti"), near, core.drop(*_STAY), reach_nm)
    edge = edge.select(*_STAY, "latitude", "longitude", F.col("n_zone").alias("zone")).distinct()
    members = stored(core.select(*edge.columns, F.lit(True).alias("core")).unionByName(edge.withColumn("core", F.lit(False))), "zone-members")
    zones = members.groupBy("zone").agg(
        F.min(F.when(F.col("core"), F.struct(*_STAY))).alias("first"),
        F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"),
        F.count(F.lit(1)).alias("n_periods"), F.count_distinct("mmsi").alias("n_vessels"),
    )
    reach = members.join(zones, "zone").groupBy("zone").agg(
        F.max(haversine_nm("latitude", "longitude", "center_lat", "center_lon")).alias("radius_nm")
    )
    return zones.join(reach, "zone").select(
        F.col("first.mmsi").alias("first_mmsi"), F.col("first.start_time").alias("first_start"),
        "center_lat", "center_lon", "radius_nm", "n_periods", "n_vessels",
    )


def zones_as_areas(zones: DataFrame) -> DataFrame:
    """The zones in the form of the areas table, which the per-area jobs take."""
    name = F.format_string("harbour at %.3f, %.3f", "center_lat", "center_lon")
    return zones.select(
        F.xxhash64("first_mmsi", "first_start").alias("area_id"), name.alias("area_name"), "center_lat", "center_lon", "radius_nm"
    )
