"""Physical plans: no cross products, no row-at-a-time Python, no global
single-task step over full rows, top-k where a limit is the feature."""

from __future__ import annotations

import inspect

import pytest

from vigia.plans import pipeline, reports, sequences

QUERIES = {name: fn for module in (pipeline, reports, sequences,)
           for name, fn in inspect.getmembers(module, inspect.isfunction)
           if fn.__module__ == module.__name__ and not name.startswith("_")
           and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, sf001, name):
    df = QUERIES[name](spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan, f"{name} plans {banned}"
    # A single-partition exchange may only gather aggregates: partition
    # counts of the id numbering, scalar totals, per-date summaries.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate" in lines[i + 1], f"{name}: {lines[i + 1].strip()}"


def test_gallery_is_a_top_k(spark, sf001):
    from vigia.operators import enrich, gallery
    from vigia.operators.ingest import instant
    from vigia.sources.listing_pages import read_table
    en = enrich.enrich(read_table(spark, sf001, "activations"), instant("2025-01-01 00:00:00"))
    plan = _plan(gallery.latest_photos(en, 12))
    assert "TakeOrderedAndProject" in plan
