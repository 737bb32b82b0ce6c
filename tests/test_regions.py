"""Region-box labelling against brute-force containment, on made-up boxes
that exercise the fine grid, the coarse grid, overlaps, ties and swapped bounds."""

from __future__ import annotations

import random

from vigia.functions.geo import NO_SIGNAL, UNMAPPED
from vigia.operators.regions import label_by_boxes

BOXES = [
    # box_id, label, lat_min, lat_max, lon_min, lon_max, priority
    (1, "Centro", -23.525, -23.510, -46.205, -46.185, 10),
    (2, "Largo", -30.0, 10.0, -60.0, -20.0, 500),          # wide: coarse grid
    (3, "Mundo", -90.0, 90.0, -180.0, 180.0, 900),         # whole globe: coarse grid
    (4, "Sobreposto", -23.52, -23.50, -46.20, -46.19, 10),  # overlaps box 1, same priority
    (5, "Invertido", -23.40, -23.45, -46.60, -46.55, 1),    # swapped bounds: contains nothing
    (6, "Longe", 100.0, 200.0, 300.0, 400.0, 5),            # beyond valid range
]


def brute(lat, lon):
    if lat is None or lon is None:
        return None, NO_SIGNAL
    hits = [b for b in BOXES if b[2] <= lat <= b[3] and b[4] <= lon <= b[5]]
    if not hits:
        return None, UNMAPPED
    best = min(hits, key=lambda b: (b[6], b[0]))
    return best[0], best[1]


def test_labels_match_brute_force(spark):
    rng = random.Random(7)
    points = [(-23.515, -46.195), (-23.525, -46.185), (-23.510, -46.205), (-23.4, -46.58),
              (0.0, -40.0), (10.0, -20.0), (10.0000001, -20.0), (150.0, 350.0), (123.4, 567.8),
              (None, -46.0), (-23.0, None), (None, None), (-90.0, 180.0), (89.99, -179.99)]
    points += [(rng.uniform(-95, 95), rng.uniform(-190, 190)) for _ in range(300)]
    points += [(rng.uniform(-23.53, -23.50), rng.uniform(-46.21, -46.18)) for _ in range(200)]
    acts = spark.createDataFrame([(i, lat, lon) for i, (lat, lon) in enumerate(points)],
                                 "i long, latitude double, longitude double")
    boxes = spark.createDataFrame(BOXES, "box_id int, regiao string, lat_min double, lat_max double, "
                                         "lon_min double, lon_max double, priority int")
    got = {r["i"]: (r["box_id"], r["regiao"]) for r in label_by_boxes(acts, boxes).collect()}
    assert got == {i: brute(lat, lon) for i, (lat, lon) in enumerate(points)}
