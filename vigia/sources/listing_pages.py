"""Listing-page sources: stored page tables and folders of HTML files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.schemas import PARSED_PAGE_SCHEMA
from vigia.sources import html_table

PAGE_COLUMNS = ("page_id", "url", "fetched_at")

# Pages reach the parser in Arrow batches; a byte bound keeps a batch of many or
# large pages from filling a worker's memory.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = str(8 * 1024 * 1024)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing pages, dealt over the session's shuffle partitions.

    Parsing a page costs a hundred times what moving it does, so tasks should
    get equal shares however the pages are stored.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_table(spark, data_dir, "listing_pages").repartition(partitions, "page_id")


def parse_pages(pages: DataFrame, min_cells: int = 6,
                keep: tuple[str, ...] = PAGE_COLUMNS) -> DataFrame:
    """Parse every page's first table on the executors.

    ``pages`` needs ``html`` and ``page_id``; the columns of ``keep`` that it
    has are carried to every output record.  The result has one summary
    record per page (``row_idx`` NULL, with ``has_table`` and ``data_rows``,
    the number of rows after the first) and one record per data row with at
    least ``min_cells`` td cells.  Pages are parsed where they
    are: spread those of a few large files first (:func:`stored_pages`).  Unless the session sets its own, Arrow batches handed to the
    parser are capped at 8 MiB.
    """
    carried = [c for c in keep if c in pages.columns]
    source = pages.select(*carried, "html")
    conf = pages.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES, None) is None:
        conf.set(ARROW_BATCH_BYTES, DEFAULT_BATCH_BYTES)
    parsed_fields = [f for f in PARSED_PAGE_SCHEMA.fields if f.name != "page_id"]
    schema = T.StructType([source.schema[c] for c in carried] + parsed_fields)
    body = partial(html_table.parse_batches, min_cells=min_cells, passthrough=carried)
    return source.mapInArrow(body, schema)


def data_rows(parsed: DataFrame) -> DataFrame:
    """The kept table rows of :func:`parse_pages` output."""
    return parsed.where(F.col("row_idx").isNotNull())


def page_summaries(parsed: DataFrame) -> DataFrame:
    """The per-page summary records of :func:`parse_pages` output."""
    return parsed.where(F.col("row_idx").isNull())
