"""Every query with DuckDB SQL for it returns what the SQL returns, on the
regular tables and on the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_result
from vigia.plans import oracle, pipeline, reports, sequences

QUERIES = {}
for module in (pipeline, reports, sequences):
    for name in oracle.all_sql():
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(oracle.all_sql()))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_query_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert name in QUERIES, f"no query for {name}"
    expected = duckdb_result(oracle.all_sql()[name], data_dir)
    # The card's markup has tests of its own.
    assert_same(QUERIES[name](spark, data_dir).drop("card_html"), expected)
