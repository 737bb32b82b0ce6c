"""Dense-position clusters: core positions linked within a radius.

A position is core when the rows at positions within ``radius_km`` (itself
included) reach ``min_weight``; clusters are connected components of core
positions, two cores linked when within the radius.

Positions are placed on the unit sphere and bucketed into cubes of side
chord(radius)/sqrt(3), so any two positions in one cube are within the radius:

* a cube holding ``min_weight`` rows makes all its positions core, with no
  pairwise work;
* a lighter cube holds fewer than ``min_weight`` positions, and only those are
  compared with the positions of the cubes around them (at most two cubes away
  per axis), so that work is linear in the number of positions;
* all cores of a cube are mutually linked, so linking happens between cubes.
  Two neighbouring cubes are linked at once when some pair of their occupied
  sub-cubes (side 1/8 of a cube) lies entirely within the radius; only when no
  such pair exists are positions of sub-cubes near the radius compared.  The
  sub-cube test is bounded by the sub-cube count, whatever the density.

Components of the cube graph come from :mod:`vigia.operators.graph`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions import geo
from vigia.operators.graph import components
from vigia.session import stored

c = F.col
SUB = 8
_OFFSET = 1 << 20


def _cell_id(i, j, k):
    return ((i + _OFFSET) * (1 << 21) + (j + _OFFSET)) * (1 << 21) + (k + _OFFSET)


def _block(cell):
    """Id of the 16 x 16 x 16 block of cubes holding ``cell``."""
    mask = (1 << 21) - 1
    i = F.shiftright(cell, 42)
    j = F.shiftright(cell, 21).bitwiseAND(mask)
    k = cell.bitwiseAND(mask)
    return (F.shiftleft(F.shiftright(i, 4), 42) + F.shiftleft(F.shiftright(j, 4), 21)
            + F.shiftright(k, 4))


def _neighbours(cells):
    """Pairs ``cell``, ``ncell`` of different occupied cubes at most two apart per axis.

    Cubes look each other up by blocks of 8 x 8 x 8, so each is sent to eight blocks
    at most, and positions only ever to cubes that are occupied."""
    near, far = cells, cells.select(*(c(x).alias(f"n{x}") for x in cells.columns))
    for axis in ("x", "y", "z"):
        ends = (F.floor((c(f"c{axis}") + reach) / 8) for reach in (-2, 2))
        near = near.withColumn(f"b{axis}", F.explode(F.array_distinct(F.array(*ends))))
        far = far.withColumn(f"b{axis}", F.floor(c(f"nc{axis}") / 8))
    within = [F.abs(c(f"c{axis}") - c(f"nc{axis}")) <= 2 for axis in ("x", "y", "z")]
    return (near.join(far, ["bx", "by", "bz"]).where(within[0] & within[1] & within[2] & (c("cell") != c("ncell")))
            .select("cell", "ncell"))


def position_clusters(acts: DataFrame, radius_km: float = 0.1, min_weight: int = 5) -> DataFrame:
    eps = geo.chord_for_km(radius_km)
    side = eps / math.sqrt(3) * (1 - 1e-9)
    sub = side / SUB
    x, y, z = geo.unit_vector(c("latitude"), c("longitude"))
    points = (acts.where(geo.in_range(c("latitude"), c("longitude")))
              .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("weight"))
              .select("latitude", "longitude", "weight", x.alias("x"), y.alias("y"), z.alias("z")))
    for axis in ("x", "y", "z"):
        points = (points.withColumn(f"c{axis}", F.floor(c(axis) / side))
                  .withColumn(f"s{axis}", F.floor(c(axis) / sub)))
    points = points.withColumn("cell", _cell_id(c("cx"), c("cy"), c("cz")))
    cells = points.groupBy("cell", "cx", "cy", "cz").agg(F.sum("weight").alias("cell_weight"))
    placed = points.join(cells.select("cell", "cell_weight"), "cell")
    neighbours = stored(_neighbours(cells.select("cell", "cx", "cy", "cz")), "cluster-cubes")

    # Core test: heavy cubes wholesale; light cubes' positions against neighbours.
    light = placed.where(c("cell_weight") < min_weight)
    probes = light.join(neighbours, "cell").select(
        c("latitude").alias("plat"), c("longitude").alias("plon"), "ncell")
    near = (probes.join(points.select(c("cell").alias("ncell"), c("latitude").alias("qlat"),
                                      c("longitude").alias("qlon"), c("weight").alias("qw")), "ncell")
            .where(geo.haversine_km(c("plat"), c("plon"), c("qlat"), c("qlon")) <= radius_km))
    around = near.groupBy("plat", "plon").agg(F.sum("qw").alias("around"))
    light_core = (light.join(around, (light["latitude"] == around["plat"])
                             & (light["longitude"] == around["plon"]), "left")
                  .where(c("cell_weight") + F.coalesce(c("around"), F.lit(0)) >= min_weight)
                  .select(*points.columns))
    cores = placed.where(c("cell_weight") >= min_weight).select(*points.columns).unionByName(light_core)

    # Links between neighbouring cubes through occupied sub-cubes.
    subs = cores.groupBy("cell", "cx", "cy", "cz", "sx", "sy", "sz").agg(F.count(F.lit(1)).alias("n"))
    a = subs.select(*[c(col).alias("a_" + col) for col in subs.columns])
    b = subs.select(*[c(col).alias("b_" + col) for col in subs.columns])
    once = neighbours.where(c("cell") < c("ncell")).select(c("cell").alias("a_cell"), c("ncell").alias("b_cell"))
    pairs = a.join(once, "a_cell").join(b, "b_cell")

    def gap(lo_a, lo_b):
        # Least and greatest distance along one axis between two sub-cubes.
        d = F.abs(lo_a - lo_b)
        return (F.greatest(d - 1, F.lit(0)) * sub, (d + 1) * sub)

    lows, highs = zip(*[gap(c(f"a_s{ax}"), c(f"b_s{ax}")) for ax in ("x", "y", "z")])
    least = F.sqrt(sum(lo * lo for lo in lows))
    most = F.sqrt(sum(hi * hi for hi in highs))
    pairs = pairs.where(least <= eps).withColumn("sure", most <= eps)
    sure = pairs.where(c("sure")).select(c("a_cell").alias("u"), c("b_cell").alias("v")).distinct()
    maybe = (pairs.where(~c("sure")).join(sure, (c("a_cell") == c("u")) & (c("b_cell") == c("v")), "left_anti")
             .select("a_cell", "b_cell", "a_sx", "a_sy", "a_sz", "b_sx", "b_sy", "b_sz"))
    core_pts = cores.select("cell", "sx", "sy", "sz", "latitude", "longitude")
    checked = (maybe
               .join(core_pts.select(*[c(col).alias("a_" + col) for col in core_pts.columns]),
                     ["a_cell", "a_sx", "a_sy", "a_sz"])
               .join(core_pts.select(*[c(col).alias("b_" + col) for col in core_pts.columns]),
                     ["b_cell", "b_sx", "b_sy", "b_sz"])
               .where(geo.haversine_km(c("a_latitude"), c("a_longitude"), c("b_latitude"),
                                       c("b_longitude")) <= radius_km)
               .select(c("a_cell").alias("u"), c("b_cell").alias("v")).distinct())
    edges = sure.unionByName(checked)

    # Linked cubes are at most two apart, so most links stay inside one block
    # of 16 x 16 x 16 cubes; grouping by block lets tasks contract them, and a
    # block holds at most 16^3 cubes with a fixed number of neighbours each.
    roots = components(edges, locality=_block(c("u")))
    core_cells = cores.select("cell").distinct()
    cell_root = (core_cells.join(roots, core_cells["cell"] == roots["node"], "left")
                 .select("cell", F.coalesce("root", "cell").alias("cluster")))
    labelled = cores.join(cell_root, "cell")
    summary = labelled.groupBy("cluster").agg(
        F.min(F.struct("latitude", "longitude")).alias("first"),
        F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(summary, "cluster").select(
        "latitude", "longitude", "weight",
        c("first.latitude").alias("cluster_lat"), c("first.longitude").alias("cluster_lon"),
        "cluster_size")
