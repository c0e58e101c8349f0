"""Grid density of catchment outlets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def density_grid(sites: DataFrame, cell_deg: float = 1.0, radius_cells: int = 0) -> DataFrame:
    """Sites and area per grid cell, optionally spread to neighbouring cells.

    Cells are ``floor(lat / cell_deg), floor(lon / cell_deg)``.  With a radius,
    each site also counts in every cell at Chebyshev distance ``d <= radius``
    and adds ``area * (1 - d / (radius + 1))`` there.  Each site expands into a
    fixed ``(2r + 1)^2`` rows before a partially aggregated group-by, so the
    work grows linearly with the number of sites.
    """
    if cell_deg <= 0:
        raise ValueError("cell_deg must be positive")
    r = int(radius_cells)
    if r < 0:
        raise ValueError("radius_cells must be non-negative")
    pts = sites.filter(F.col("lat_outlet").isNotNull() & F.col("long_outlet").isNotNull()).select(
        F.floor(F.col("lat_outlet") / F.lit(float(cell_deg))).cast("int").alias("_cy"),
        F.floor(F.col("long_outlet") / F.lit(float(cell_deg))).cast("int").alias("_cx"),
        F.coalesce(F.col("catchment_area"), F.lit(0.0)).alias("_a"),
    )
    if r > 0:
        offs = F.sequence(F.lit(-r), F.lit(r))
        pts = pts.withColumn("_dy", F.explode(offs)).withColumn("_dx", F.explode(offs))
        d = F.greatest(F.abs("_dy"), F.abs("_dx"))
        pts = pts.select(
            (F.col("_cy") + F.col("_dy")).alias("_cy"),
            (F.col("_cx") + F.col("_dx")).alias("_cx"),
            (F.col("_a") * (F.lit(1.0) - d / F.lit(float(r + 1)))).alias("_a"),
        )
    return pts.groupBy(F.col("_cy").alias("cell_lat"), F.col("_cx").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_a").alias("area")
    )
