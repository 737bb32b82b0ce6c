"""Approximate, graph and model queries against brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb


def _acts(path):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    return con.sql(f"SELECT * FROM read_parquet('{path}/activations.parquet')").df()


def _gaps(acts):
    gaps = defaultdict(list)
    for mac, g in acts[acts.mac_hardware.notna() & acts.data_hora.notna()].groupby("mac_hardware"):
        times = sorted(set(g.data_hora))
        gaps[mac] = sorted(int((b - a).total_seconds()) for a, b in zip(times, times[1:]))
    return gaps


def _brute_clusters(acts, radius_km=0.1, min_weight=5):
    import numpy as np
    placed = acts[acts.latitude.notna() & acts.longitude.notna()
                  & acts.latitude.abs().le(90) & acts.longitude.abs().le(180)]
    pts = placed.groupby(["latitude", "longitude"]).size().reset_index(name="w")
    lat = np.radians(pts.latitude.to_numpy())
    lon = np.radians(pts.longitude.to_numpy())
    w = pts.w.to_numpy()
    n = len(pts)
    near = []
    for i in range(n):
        a = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat) * np.sin((lon - lon[i]) / 2) ** 2
        d = 2 * 6371.0088 * np.arcsin(np.sqrt(np.clip(a, 0, 1)))
        near.append(np.nonzero(d <= radius_km)[0])
    core = [w[nb].sum() >= min_weight for nb in near]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(n):
        if core[i]:
            for j in near[i]:
                if core[j]:
                    ri, rj = find(i), find(j)
                    if ri != rj:
                        parent[max(ri, rj)] = min(ri, rj)
    groups = defaultdict(list)
    for i in range(n):
        if core[i]:
            groups[find(i)].append(i)
    out = {}
    for members in groups.values():
        first = min((pts.latitude[i], pts.longitude[i]) for i in members)
        for i in members:
            out[(pts.latitude[i], pts.longitude[i])] = (int(w[i]), first[0], first[1], len(members))
    return out


def test_gap_histogram_matches_brute_force(spark, odd):
    from vigia.plans import sequences
    gaps = _gaps(_acts(odd))
    bounds = [1, 10, 60, 600, 3600, 86400]
    want = Counter()
    for mac, g in gaps.items():
        for gap in g:
            want[(mac, next((b for b in bounds if gap < b), None))] += 1
    got = {(r["mac_hardware"], r["bin_upper_s"]): r["gaps"]
           for r in sequences.device_gap_histogram(spark, odd).collect()}
    assert got == dict(want)
