"""Paths the stored tables are too small to reach: summaries that must shrink,
and components of a long chain.  Inputs are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from vigia.operators.approx import heavy_hitters
from vigia.operators.graph import components


def test_heavy_hitters_shrink_keeps_error_bound(spark):
    rng = random.Random(3)
    keys = [f"hot{i}" for i in range(4)]
    rows = [rng.choice(keys) if rng.random() < 0.5 else f"k{rng.randrange(3000)}" for _ in range(20000)]
    rows += [None] * 500
    df = spark.createDataFrame([(k,) for k in rows], "mac string").repartition(6)
    k = 50
    got = {r["mac"]: r["approx_rows"] for r in heavy_hitters(df, "mac", support=0.05, k=k).collect()}
    exact = Counter(x for x in rows if x is not None)
    n = sum(exact.values())
    assert {key for key, c in exact.items() if c >= 0.05 * n} <= set(got)
    for key, est in got.items():
        assert exact[key] - n / (k + 1) <= est <= exact[key]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    star = [("s000", f"s{i:03d}") for i in range(1, 50)]
    rng = random.Random(5)
    rng.shuffle(chain)
    edges = spark.createDataFrame(chain + star, "u string, v string")
    roots = {r["node"]: r["root"] for r in components(edges).collect()}
    assert all(roots[f"n{i:04d}"] == "n0000" for i in range(301))
    assert all(roots[f"s{i:03d}"] == "s000" for i in range(50))
