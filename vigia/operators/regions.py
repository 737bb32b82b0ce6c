"""Region labels from a table of latitude/longitude boxes.

Containment is a range join.  Instead of testing every activation against
every box, boxes are listed under the grid cells they overlap and each
activation looks up its own cell by an equi-join, then tests the few boxes
listed there.  Boxes covering many fine cells are listed on a coarse grid
instead, so no box expands into an unbounded number of cells.  Coordinates are
clipped to +-``CLIP_DEG`` before bucketing; clipping is monotone, so a point
inside a box always falls in one of the box's cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions import geo
from vigia.session import stored

FINE_DEG = 0.05
COARSE_DEG = 10.0
MAX_FINE_CELLS = 4096
CLIP_DEG = 1000.0

c = F.col


def _cell(x, size: float):
    clipped = F.least(F.greatest(x, F.lit(-CLIP_DEG)), F.lit(CLIP_DEG))
    return F.when(~F.isnan(x), F.floor(clipped / F.lit(size)))


def _box_cells(boxes: DataFrame, level: str, size: float) -> DataFrame:
    spans = boxes.select(
        "*",
        _cell(c("lat_min"), size).alias("_i0"), _cell(c("lat_max"), size).alias("_i1"),
        _cell(c("lon_min"), size).alias("_j0"), _cell(c("lon_max"), size).alias("_j1"),
    )
    # Whether a box is too wide for the fine grid is decided on fine cells,
    # whichever level is being built, so every box lands on exactly one level.
    fine_cells = ((_cell(c("lat_max"), FINE_DEG) - _cell(c("lat_min"), FINE_DEG) + 1)
                  * (_cell(c("lon_max"), FINE_DEG) - _cell(c("lon_min"), FINE_DEG) + 1))
    wide = fine_cells > MAX_FINE_CELLS
    chosen = spans.where(wide if level == "coarse" else ~wide)
    cells = (chosen
             .withColumn("_i", F.explode(F.sequence("_i0", "_i1")))
             .withColumn("_j", F.explode(F.sequence("_j0", "_j1"))))
    entry = F.struct("priority", "box_id", "regiao", "lat_min", "lat_max", "lon_min", "lon_max")
    return cells.groupBy("_i", "_j").agg(F.array_sort(F.collect_list(entry)).alias(f"_{level}_boxes"))


def cell_index(boxes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fine and coarse cell tables: cell -> boxes sorted by (priority, box_id).

    Boxes whose bounds are swapped contain nothing and are left out.
    """
    valid = boxes.where((c("lat_min") <= c("lat_max")) & (c("lon_min") <= c("lon_max")))
    return _box_cells(valid, "fine", FINE_DEG), _box_cells(valid, "coarse", COARSE_DEG)


def label_by_boxes(acts: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add ``box_id`` and ``regiao`` to every row of ``acts``.

    A missing coordinate gives 'Sem sinal GPS'; otherwise the containing box
    with the lowest priority, ties by lowest box_id; with none, 'Região não
    mapeada' and a NULL box_id.
    """
    fine, coarse = cell_index(boxes)
    # Stored, their sizes are known, so the planner broadcasts them if small.
    fine, coarse = stored(fine, "fine-cells"), stored(coarse, "coarse-cells")
    lat, lon = c("latitude"), c("longitude")
    # No box has cells up there: rows without a position spread over the tasks.
    nowhere = F.lit(1_000_000) + F.pmod(F.xxhash64(*acts.columns), F.lit(1_000_000))
    keyed = acts.select(
        "*",
        F.coalesce(_cell(lat, FINE_DEG), nowhere).alias("_fi"), _cell(lon, FINE_DEG).alias("_fj"),
        F.coalesce(_cell(lat, COARSE_DEG), nowhere).alias("_ci"), _cell(lon, COARSE_DEG).alias("_cj"),
    )
    joined = (keyed
              .join(fine.withColumnRenamed("_i", "_fi").withColumnRenamed("_j", "_fj"),
                    ["_fi", "_fj"], "left")
              .join(coarse.withColumnRenamed("_i", "_ci").withColumnRenamed("_j", "_cj"),
                    ["_ci", "_cj"], "left"))

    def contains(b):
        return ((b["lat_min"] <= lat) & (lat <= b["lat_max"])
                & (b["lon_min"] <= lon) & (lon <= b["lon_max"]))

    # Entries sort by (priority, box_id); least() skips a missing cell list.
    best = F.least(F.array_min(F.filter(c("_fine_boxes"), contains)),
                   F.array_min(F.filter(c("_coarse_boxes"), contains)))
    missing = lat.isNull() | lon.isNull()
    regiao = (F.when(missing, F.lit(geo.NO_SIGNAL))
              .otherwise(F.coalesce(best["regiao"], F.lit(geo.UNMAPPED))))
    box_id = F.when(missing, F.lit(None).cast("int")).otherwise(best["box_id"].cast("int"))
    return joined.select(*acts.columns, box_id.alias("box_id"), regiao.alias("regiao"))
