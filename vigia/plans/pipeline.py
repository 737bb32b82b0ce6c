"""Queries over the ingest, enrich and gallery pipeline.

Each function takes a session and the folder holding the stored tables
(``listing_pages``, ``activations``, ``region_boxes`` as Parquet) and returns
a DataFrame.  Jobs that must leave a table behind write it to the session
catalog and return it read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia import sinks
from vigia.operators import enrich as enrich_ops
from vigia.operators import gallery, ids, quality, regions
from vigia.operators.ingest import instant, raw_projection
from vigia.plans import jobs
from vigia.schemas import ENRICHED_COLUMNS, RAW_COLUMNS
from vigia.session import cut_lineage, stored, use_utc
from vigia.sources.listing_pages import data_rows, parse_pages, read_table, stored_pages

# Fixed clock of the stored-table queries, so results are reproducible.
PIPELINE_NOW = "2025-01-01 00:00:00"

c = F.col


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stored_pages(spark, data_dir)


def _activations(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "activations")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_ops.enrich(_activations(spark, data_dir), instant(PIPELINE_NOW))


def _table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(sinks.quoted(name))


def ingest_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored page and replace the raw activations table."""
    jobs.ingest(_pages(spark, data_dir), jobs.RAW_TABLE, jobs.DATABASE, PIPELINE_NOW)
    return _table(spark, jobs.qualified(jobs.DATABASE, jobs.RAW_TABLE))


def ingest_whole_word_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with the corrected status rule: only the whole word marks a device active."""
    jobs.ingest(_pages(spark, data_dir), "activations_raw_whole_word", jobs.DATABASE,
                PIPELINE_NOW, whole_word_status=True)
    return _table(spark, jobs.qualified(jobs.DATABASE, "activations_raw_whole_word"))


def listing_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows of every page's first table as cell texts, map link and photo source."""
    rows = data_rows(parse_pages(_pages(spark, data_dir)))
    return rows.select(
        "page_id", "row_idx", "n_cells",
        F.transform("cells", lambda cell: F.array_join(cell["texts"], " ")).alias("cell_texts"),
        F.coalesce(F.get(c("cells"), 5)["href"], F.get(c("cells"), 4)["href"]).alias("map_href"),
        F.try_element_at(c("cells"), F.lit(-1))["src"].alias("photo_src"),
    )


def page_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: table found, data rows, kept and short rows, undated, photo and GPS rows.

    One aggregation over the parse output; a page's records never leave its
    task before the partial aggregate.
    """
    parsed = parse_pages(_pages(spark, data_dir))
    typed = raw_projection(parsed, instant(PIPELINE_NOW),
                           extra=("page_id", "url", "fetched_at", "has_table", "data_rows", "row_idx"))
    kept = c("row_idx").isNotNull()
    report = typed.groupBy("page_id", "url", "fetched_at").agg(
        F.max("has_table").alias("has_table"),
        F.max("data_rows").alias("data_rows"),
        F.count("row_idx").cast("int").alias("kept_rows"),
        F.count_if(kept & c("data_hora").isNull()).cast("int").alias("null_time_rows"),
        F.count_if(kept & c("imagem_url").isNotNull()).cast("int").alias("photo_rows"),
        F.count_if(kept & c("latitude").isNotNull() & c("longitude").isNotNull())
        .cast("int").alias("gps_rows"),
    )
    return report.select("page_id", "url", "fetched_at", "has_table", "data_rows", "kept_rows",
                         (c("data_rows") - c("kept_rows")).alias("short_rows"),
                         "null_time_rows", "photo_rows", "gps_rows")


def fetched_rows(pages: DataFrame) -> DataFrame:
    """Raw records of every page stamped with the page's fetch time, plus page_id."""
    return jobs.parsed_rows(pages, ingested_at=F.col("fetched_at"), extra=("page_id",))


def _fetch_rows(parsed: DataFrame) -> DataFrame:
    """Per fetched page with a table: kept rows, distinct contents and contents
    no earlier fetch of the same URL showed (fetch order: time, then page id).

    A content is new on the first fetch of its URL that shows it, so each
    (url, content) is grouped once and credited to that fetch.
    """
    rows = raw_projection(data_rows(parsed), instant(PIPELINE_NOW),
                          extra=("page_id", "url", "fetched_at"))
    content = [x for x in RAW_COLUMNS if x != "ingested_at"]
    per_page = rows.groupBy("page_id", "url", "fetched_at", *content).agg(
        F.count(F.lit(1)).alias("_n"))
    first = per_page.groupBy("url", *content).agg(
        F.min(F.struct("fetched_at", "page_id")).alias("_first"))
    new = first.groupBy(c("_first.page_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("new_rows"))
    totals = per_page.groupBy("page_id").agg(
        F.sum("_n").cast("int").alias("kept_rows"),
        F.count(F.lit(1)).cast("int").alias("distinct_rows"))
    with_table = parsed.where(c("row_idx").isNull() & c("has_table")).select("page_id", "url",
                                                                              "fetched_at")
    return (with_table.join(totals, "page_id", "left")
            .join(new, "page_id", "left")
            .select("page_id", "url", "fetched_at",
                    F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
                    F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
                    F.coalesce("new_rows", F.lit(0)).cast("int").alias("new_rows")))


def new_rows_per_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fetch of a URL, the row contents no earlier fetch of it showed."""
    # Stored once: the parse feeds both the row contents and the page list.
    parsed = stored(parse_pages(_pages(spark, data_dir)), "parsed-pages")
    return _fetch_rows(parsed)


def site_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing URL: how its fetches went.

    fetches, pages without a table (error pages, NULL or empty bodies),
    tables without kept rows, kept rows, new rows contributed (contents no
    earlier fetch of the URL showed), first and last fetch, and the mean
    minutes between consecutive fetches (NULL for a single fetch).
    """
    parsed = stored(parse_pages(_pages(spark, data_dir)), "parsed-pages")
    pages = parsed.where(c("row_idx").isNull()).select("page_id", "url", "fetched_at", "has_table")
    fetched = pages.join(_fetch_rows(parsed).select("page_id", "kept_rows", "new_rows"),
                         "page_id", "left")
    span_minutes = (F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))) / 6e7
    return fetched.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~c("has_table")).alias("pages_without_table"),
        F.count_if(c("has_table") & (c("kept_rows") == 0)).alias("empty_tables"),
        F.coalesce(F.sum("kept_rows"), F.lit(0)).cast("long").alias("kept_rows"),
        F.coalesce(F.sum("new_rows"), F.lit(0)).cast("long").alias("new_rows"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.when(F.count(F.lit(1)) > 1, span_minutes / (F.count(F.lit(1)) - 1))
        .alias("mean_minutes_between_fetches"),
    )


def enrich_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the enriched table from the stored raw activations."""
    sinks.overwrite_table(_enriched(spark, data_dir), jobs.ENRICHED_TABLE, database=jobs.DATABASE)
    return _table(spark, jobs.qualified(jobs.DATABASE, jobs.ENRICHED_TABLE))


def enrich_with_region_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, labelling regions from the region box table."""
    enriched = _enriched(spark, data_dir)
    boxes = read_table(spark, data_dir, "region_boxes")
    labelled = regions.label_by_boxes(enriched.drop("regiao"), boxes).select(*ENRICHED_COLUMNS)
    sinks.overwrite_table(labelled, "activations_enriched_boxes", database=jobs.DATABASE)
    return _table(spark, jobs.qualified(jobs.DATABASE, "activations_enriched_boxes"))


def region_labels_by_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activation with the box id and label of the highest-priority region box containing it."""
    acts = _activations(spark, data_dir)
    return regions.label_by_boxes(acts.select(*RAW_COLUMNS), read_table(spark, data_dir, "region_boxes"))


def activation_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activation with id_registro: 1..N by time, NULL first, ties broken by the other columns."""
    acts = _activations(spark, data_dir).select(*RAW_COLUMNS)
    return enrich_ops.with_record_ids(acts)


def phone_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct phone (NULL as one value) with its dense-rank user id and row count."""
    ranked = ids.key_ids(_activations(spark, data_dir), "cliente_fone", "id_usuario")
    return ranked.select("cliente_fone", "id_usuario", "n_rows")


def latest_photo_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen gallery columns of the twelve newest enriched activations with a photo."""
    return gallery.latest_photos_from_raw(_activations(spark, data_dir), instant(PIPELINE_NOW), 12)


def photo_gallery_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display cards (badges, labels, escaped HTML) of the twelve newest photo activations."""
    latest = gallery.latest_photos_from_raw(_activations(spark, data_dir), instant(PIPELINE_NOW), 12)
    return gallery.with_card_fields(latest)


def all_photo_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display cards of every enriched activation with a photo, for bulk export."""
    return gallery.all_photo_cards(_enriched(spark, data_dir))


def gallery_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve newest photo cards, newest first, in one titled HTML document."""
    return gallery.gallery_document(photo_gallery_cards(spark, data_dir))


def latest_photos_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three newest photo activations of every built-in region label, ranked."""
    return gallery.latest_photos_per_region_from_raw(_activations(spark, data_dir),
                                                     instant(PIPELINE_NOW), 3)


def pages_to_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, enrich and render from the stored pages, writing both tables."""
    return jobs.pages_to_gallery(_pages(spark, data_dir), PIPELINE_NOW)


def incremental_ingest(pages: DataFrame, raw_table: str, done_table: str) -> int:
    """Append the rows of pages not yet ingested and record them as done.

    Rows carry ``page_id`` and the page's fetch time as ``ingested_at``.  A run
    stopped between its two writes leaves rows of pages not marked done: those
    pages are marked now, without parsing them again.  They are looked up only
    among rows with the open pages' fetch times.  Returns the rows appended.
    """
    spark = pages.sparkSession
    todo = pages
    if sinks.table_exists(spark, done_table):
        todo = pages.join(_table(spark, done_table).select("page_id"), "page_id", "left_anti")
    open_pages = cut_lineage(todo.select("page_id", "fetched_at"))
    first, last = open_pages.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    if first is None:
        return 0
    if sinks.table_exists(spark, raw_table):
        landed = _table(spark, raw_table).where(c("ingested_at").between(F.lit(first), F.lit(last)))
        todo = todo.join(landed.select("page_id").distinct(), "page_id", "left_anti")
    appended = sinks.append_table(fetched_rows(todo), raw_table)
    sinks.append_table(open_pages, done_table)
    return appended


def incremental_page_ingest(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Ingest pages in runs ordered by fetch time, then once more to show that
    a repeated run adds nothing."""
    pages = _pages(spark, data_dir)
    run = uuid.uuid4().hex[:12]
    raw_table = jobs.qualified(jobs.DATABASE, f"activations_incremental_{run}")
    done_table = jobs.qualified(jobs.DATABASE, f"ingested_pages_{run}")
    sinks.create_database(spark, jobs.DATABASE)
    fractions = [i / runs for i in range(1, runs)]
    cutoffs = pages.agg(F.percentile_approx("fetched_at", fractions).alias("q")).first()["q"]
    for cutoff in list(cutoffs) + [None]:
        batch = pages if cutoff is None else pages.where(c("fetched_at") <= F.lit(cutoff))
        incremental_ingest(batch, raw_table, done_table)
    incremental_ingest(pages, raw_table, done_table)
    return _table(spark, raw_table).select(*RAW_COLUMNS, "page_id")


def upsert_activations(incoming: DataFrame, table: str) -> int:
    """Merge ``incoming`` raw rows into ``table`` so each content appears once
    with its earliest sighting.  Only the dates of incoming activations are
    rewritten.  Re-running with the same rows changes nothing.  Returns the
    rows written."""
    return sinks.merge_table(incoming.select(*RAW_COLUMNS), table, F.to_date("data_hora"), quality.merge_earliest)


def activation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored activations, merge the parsed pages into them twice."""
    table = jobs.qualified(jobs.DATABASE, f"activations_store_{uuid.uuid4().hex[:12]}")
    sinks.create_database(spark, jobs.DATABASE)
    upsert_activations(_activations(spark, data_dir), table)
    incoming = stored(fetched_rows(_pages(spark, data_dir)).select(*RAW_COLUMNS), "page-rows")
    upsert_activations(incoming, table)
    upsert_activations(incoming, table)
    return _table(spark, table)
