"""Traffic density over grid cells: exact and bounded-memory variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import CELL_SIZE_DEG, grid_index, utc_truncate


def density_grid(pings: DataFrame, cell_deg: float = CELL_SIZE_DEG) -> DataFrame:
    """Pings and distinct vessels per grid cell."""
    return pings.groupBy(
        grid_index("latitude", cell_deg).alias("lat_cell"), grid_index("longitude", cell_deg).alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("n_pings"), F.count_distinct("mmsi").alias("n_vessels"))


def hourly_density(pings: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Distinct vessels, pings and mean sog per UTC hour and coarse cell."""
    return pings.groupBy(
        utc_truncate("timestamp", 3600).alias("hour"),
        grid_index("latitude", cell_deg).alias("cell_lat"),
        grid_index("longitude", cell_deg).alias("cell_lon"),
    ).agg(
        F.count_distinct("mmsi").alias("n_vessels"),
        F.count(F.lit(1)).alias("n_pings"),
        F.avg("sog").alias("mean_sog"),
    )


def approx_density_grid(pings: DataFrame, cell_deg: float = CELL_SIZE_DEG, rsd: float = 0.02) -> DataFrame:
    """Per grid cell: distinct vessels from a HyperLogLog++ sketch and exact pings.

    Each cell keeps a fixed-size sketch however many vessels pass through,
    so memory stays bounded over arbitrarily long histories.
    """
    return pings.groupBy(
        grid_index("latitude", cell_deg).alias("lat_cell"), grid_index("longitude", cell_deg).alias("lon_cell")
    ).agg(F.approx_count_distinct("mmsi", rsd).alias("approx_vessels"), F.count(F.lit(1)).alias("n_pings"))


def busiest_cells(pings: DataFrame, k: int = 20, cell_deg: float = CELL_SIZE_DEG) -> DataFrame:
    """The ``k`` cells with most pings, ranked, in one aggregation pass.

    The state is one counter per cell of the area, which is bounded by the
    area and cell size (not by the number of reports); counters combine on
    every task before the shuffle and only the top ``k`` rows leave each
    task of the final ranking.
    """
    counts = pings.groupBy(
        grid_index("latitude", cell_deg).alias("lat_cell"), grid_index("longitude", cell_deg).alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("approx_pings"))
    order = [F.col("approx_pings").desc(), F.col("lat_cell").asc(), F.col("lon_cell").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "lat_cell", "lon_cell", "approx_pings"
    )
