"""Counts that can be published without pointing at anybody."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions import geo

c = F.col


def activity_map(acts: DataFrame, people: int = 10, cells_per_degree: int = 100, levels: int = 8) -> DataFrame:
    """Activations per map cell, as fine as possible with at least ``people`` phones in each.

    Cells of 1/``cells_per_degree`` degree with fewer phones pass their rows on
    to cells of twice the width, and so on over ``levels`` widths; rows still
    among too few people then are left out.  Every row counts in one cell at most.
    """
    phones = (acts.where(geo.in_range(c("latitude"), c("longitude")))
              .groupBy(F.floor(c("latitude") * float(cells_per_degree)).cast("long").alias("lat_cell"),
                       F.floor(c("longitude") * float(cells_per_degree)).cast("long").alias("lon_cell"),
                       "cliente_fone").agg(F.count(F.lit(1)).alias("n")))
    counts = phones.groupBy("lat_cell", "lon_cell").agg(F.sum("n").alias("activations"),
                                                        F.count("cliente_fone").alias("people"))
    # Only cells with few phones carry them along, so no list grows with the data.
    few = (phones.where("cliente_fone IS NOT NULL").join(counts.where(c("people") < people), ["lat_cell", "lon_cell"])
           .groupBy("lat_cell", "lon_cell").agg(F.collect_list("cliente_fone").alias("phones")))
    cells = counts.join(few, ["lat_cell", "lon_cell"], "left").withColumn("level", F.lit(0))
    for level in range(1, levels):
        # A published cell is a group of its own; the others join their neighbours.
        passed = c("people") < people
        merged = F.array_distinct(F.flatten(F.collect_list("phones")))
        cells = (cells.select(F.when(passed, level).otherwise(c("level")).alias("level"),
                              *(F.when(passed, F.shiftright(x, 1)).otherwise(c(x)).alias(x) for x in ("lat_cell", "lon_cell")),
                              "activations", F.when(~passed, c("people")).alias("people"),
                              F.when(passed, c("phones")).alias("phones"))
                 .groupBy("level", "lat_cell", "lon_cell")
                 .agg(F.sum("activations").alias("activations"),
                      F.coalesce(F.max("people"), F.size(merged).cast("long")).alias("people"), merged.alias("phones")))
    return cells.where(c("people") >= people).select(c("level").cast("int"), "lat_cell", "lon_cell", "activations", "people")
