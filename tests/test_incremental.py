"""Incremental ingest resumes without repeats; upserts are idempotent.

The listing pages built here are made up for the tests.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.test_ingest import page, row
from vigia.plans import pipeline
from vigia.schemas import RAW_COLUMNS


def _pages(spark, n):
    rows = [(i, "https://h.example/", f"2024-01-0{i} 10:00:00", page(row(who=f"P{i} (00){i}-1")))
            for i in range(1, n + 1)]
    return (spark.createDataFrame(rows, "page_id long, url string, fetched_at string, html string")
            .withColumn("fetched_at", F.col("fetched_at").cast("timestamp")))


def test_incremental_ingest_resumes_after_a_stop_between_writes(spark):
    run = uuid.uuid4().hex[:8]
    raw, done = f"default.inc_raw_{run}", f"default.inc_done_{run}"
    pages = _pages(spark, 4)
    assert pipeline.incremental_ingest(pages.where("page_id <= 2"), raw, done) == 2
    # A run that stopped after appending page 3's rows but before marking it done.
    pipeline.fetched_rows(pages.where("page_id = 3")).select(*RAW_COLUMNS, "page_id") \
        .write.mode("append").saveAsTable(raw)
    assert pipeline.incremental_ingest(pages, raw, done) == 1
    assert pipeline.incremental_ingest(pages, raw, done) == 0
    stored = spark.table(raw)
    assert sorted(r["page_id"] for r in stored.collect()) == [1, 2, 3, 4]
    assert sorted(r["page_id"] for r in spark.table(done).collect()) == [1, 2, 3, 4]
    assert stored.where(F.col("ingested_at") == F.lit("2024-01-04 10:00:00").cast("timestamp")).count() == 1
