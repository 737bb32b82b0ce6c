"""Gap-free numbering on more keys than range sampling can place exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigia.operators import ids


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ids_have_no_gaps_or_repeats(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        keys = spark.range(1_000_000).select(F.sha1(F.col("id").cast("string")).alias("key"))
        found = ids.key_ids(keys, "key", "number").agg(
            F.count_distinct("number"), F.min("number"), F.max("number")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (1_000_000, 1, 1_000_000)
