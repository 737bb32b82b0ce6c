"""Spatial reports: grid hot spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions import geo

c = F.col


def grid_hotspots(acts: DataFrame, cells_per_degree: int = 100, n: int = 50) -> DataFrame:
    """The ``n`` busiest map cells of 1/``cells_per_degree`` degree."""
    placed = acts.where(geo.in_range(c("latitude"), c("longitude")))
    counts = placed.groupBy(
        F.floor(c("latitude") * float(cells_per_degree)).cast("long").alias("lat_cell"),
        F.floor(c("longitude") * float(cells_per_degree)).cast("long").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("activations"),
          F.count_distinct("mac_hardware").alias("distinct_devices"))
    top = counts.orderBy(c("activations").desc(), "lat_cell", "lon_cell").limit(n)
    w = Window.orderBy(c("activations").desc(), "lat_cell", "lon_cell")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lat_cell", "lon_cell",
                      "activations", "distinct_devices")
