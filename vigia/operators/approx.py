"""Bounded-memory estimates: distinct people, gap quantiles, heaviest devices."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions import calendar
from vigia.operators.sequences import gap_rows
from vigia.session import stored

c = F.col


def daily_distinct_users(acts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct phones per date.

    With a relative standard deviation of 1% the estimate stays well inside
    5%; small counts are estimated by linear counting, which is near exact.
    """
    dated = acts.where(c("data_hora").isNotNull())
    return dated.groupBy(calendar.event_date(c("data_hora")).alias("data_only")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("cliente_fone", rsd).alias("approx_users"))


def gap_quantiles(acts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device, the number of gaps and approximate 50th and 90th percentile
    gaps (values that occur; rank error at most n / accuracy)."""
    gaps = gap_rows(acts).where(c("gap_s").isNotNull())
    q = F.percentile_approx("gap_s", [0.5, 0.9], accuracy)
    return gaps.groupBy("mac_hardware").agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("_q")).select(
        "mac_hardware", "n_gaps", c("_q")[0].cast("long").alias("p50_s"),
        c("_q")[1].cast("long").alias("p90_s"))


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("count", T.LongType(), False),
])


def _shrink(counters: dict, k: int) -> dict:
    # Misra-Gries reduction: subtract the (k+1)-th largest counter from all and
    # keep the positive ones, so at most k remain.
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {key: n - cut for key, n in counters.items() if n > cut}


def _summaries(batches, column: str, k: int):
    """``mapInArrow`` body: one Misra-Gries summary of at most ``k`` counters
    per task, plus a row with a NULL key holding the task's row count."""
    counters: dict = {}
    total = 0
    for batch in batches:
        values = batch.column(column).drop_null()
        total += len(values)
        counts = pc.value_counts(values)
        for key, n in zip(counts.field("values").to_pylist(), counts.field("counts").to_pylist()):
            counters[key] = counters.get(key, 0) + n
        counters = _shrink(counters, k)
    keys = list(counters) + [None]
    ns = list(counters.values()) + [total]
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(ns, pa.int64())],
                                     names=["key", "count"])


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, k: int = 2000) -> DataFrame:
    """Keys holding at least ``support`` of the non-NULL rows, with estimated
    counts, from one pass with at most ``k`` counters per task.

    Each task keeps a Misra-Gries summary; summed summaries undercount any key
    by at most N/(k+1).  Keys whose estimate reaches ``support`` minus that
    error are reported, so every key at or above ``support`` is included.
    """
    body = partial(_summaries, column=column, k=k)
    # Stored, since the row count and the keys are both read from it.
    summed = stored(df.select(column).mapInArrow(body, _SUMMARY_SCHEMA)
                    .groupBy("key").agg(F.sum("count").alias("approx_rows")), "key-summary")
    n = summed.where(c("key").isNull()).agg(F.sum("approx_rows")).scalar()
    threshold = (F.lit(support) - F.lit(1.0 / (k + 1))) * n
    return (summed.where(c("key").isNotNull() & (c("approx_rows") >= threshold))
            .select(c("key").alias(column), c("approx_rows").cast("long").alias("approx_rows")))
