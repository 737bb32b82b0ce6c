"""Per-page parse report and new rows per fetch, on made-up listing pages."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.test_ingest import page, row
from vigia.plans import pipeline

URL_A, URL_B = "https://a.example/", "https://b.example/"


def _write_pages(spark, rows):
    folder = tempfile.mkdtemp(prefix="vigia-pages-")
    (spark.createDataFrame(rows, "page_id long, url string, fetched_at string, html string")
     .withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
     .write.parquet(f"{folder}/listing_pages.parquet"))
    return folder


def test_page_parse_report_counts(spark):
    short = "<tr><td>x</td><td>y</td></tr>"
    pages = [
        (1, URL_A, "2024-01-01 10:00:00", page(row(), row(when="sem data", photo="-"), short)),
        (2, URL_A, "2024-01-01 11:00:00", "<p>erro</p>"),
        (3, URL_B, "2024-01-01 12:00:00", None),
        (4, URL_B, "2024-01-01 13:00:00", page()),
    ]
    folder = _write_pages(spark, pages)
    got = {r["page_id"]: (r["has_table"], r["data_rows"], r["kept_rows"], r["short_rows"],
                          r["null_time_rows"], r["photo_rows"], r["gps_rows"])
           for r in pipeline.page_parse_report(spark, folder).collect()}
    assert got == {1: (True, 3, 2, 1, 1, 1, 2), 2: (False, 0, 0, 0, 0, 0, 0),
                   3: (False, 0, 0, 0, 0, 0, 0), 4: (True, 0, 0, 0, 0, 0, 0)}


def test_new_rows_per_fetch(spark):
    a, b, c = row(who="A (00)1-1"), row(who="B (00)2-2"), row(who="C (00)3-3")
    pages = [
        (1, URL_A, "2024-01-01 10:00:00", page(a, b, b)),
        (2, URL_A, "2024-01-01 11:00:00", page(c, a, b)),
        (3, URL_B, "2024-01-01 09:00:00", page(a)),
        (4, URL_A, "2024-01-01 11:00:00", page(c, a)),      # same time as page 2: later by id
        (5, URL_A, "2024-01-01 12:00:00", "<p>erro</p>"),  # no table: no row
        (6, URL_B, "2024-01-01 12:00:00", page()),          # table without rows
    ]
    folder = _write_pages(spark, pages)
    got = {r["page_id"]: (r["kept_rows"], r["distinct_rows"], r["new_rows"])
           for r in pipeline.new_rows_per_fetch(spark, folder).collect()}
    assert got == {1: (3, 2, 2), 2: (3, 3, 1), 3: (1, 1, 1), 4: (2, 2, 0), 6: (0, 0, 0)}


def test_site_fetch_health(spark):
    a, b = row(who="A (00)1-1"), row(who="B (00)2-2")
    pages = [
        (1, URL_A, "2024-01-01 10:00:00", page(a, b)),
        (2, URL_A, "2024-01-01 10:30:00", page(a)),
        (3, URL_A, "2024-01-01 11:00:00", "<p>erro</p>"),
        (4, URL_B, "2024-01-01 12:00:00", page()),
    ]
    folder = _write_pages(spark, pages)
    got = {r["url"]: r.asDict() for r in pipeline.site_fetch_health(spark, folder).collect()}
    assert (got[URL_A]["fetches"], got[URL_A]["pages_without_table"], got[URL_A]["empty_tables"],
            got[URL_A]["kept_rows"], got[URL_A]["new_rows"]) == (3, 1, 0, 3, 2)
    assert got[URL_A]["mean_minutes_between_fetches"] == 30.0
    assert (got[URL_B]["fetches"], got[URL_B]["empty_tables"], got[URL_B]["kept_rows"]) == (1, 1, 0)
    assert got[URL_B]["mean_minutes_between_fetches"] is None


def test_parsed_pages_are_read_by_column(spark, sf001):
    files = pipeline.new_rows_per_fetch(spark, sf001).inputFiles()
    assert files and all("parsed-pages" in name for name in files)
