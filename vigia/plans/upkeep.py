"""Jobs that keep stored tables complete, current and safe to share."""

from __future__ import annotations

import secrets
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia import sinks
from vigia.functions import calendar, labels
from vigia.functions.privacy import pseudonym
from vigia.operators import enrich, ids, quality, regions, sequences
from vigia.operators.ingest import conform_raw_schema, instant, raw_projection
from vigia.plans import jobs
from vigia.plans.pipeline import PIPELINE_NOW
from vigia.schemas import CONTENT_COLUMNS, RAW_COLUMNS
from vigia.session import cut_lineage, stored, use_utc
from vigia.sources.listing_pages import data_rows, parse_pages, read_table, stored_pages

c = F.col


def save_records(records: DataFrame, table: str = jobs.RAW_TABLE, database: str | None = jobs.DATABASE,
                 fmt: str = sinks.DEFAULT_FORMAT, run: str | None = None, kept: int | None = sinks.KEPT) -> int:
    """Replace the raw table with ``records``, matching columns by name: missing
    ones are NULL, unknown ones are left out.  Returns the rows written.  ``run``
    and ``kept`` are those of :func:`vigia.sinks.overwrite_table`."""
    return sinks.overwrite_table(conform_raw_schema(records), table, fmt, database, run, kept)


def all_versions(spark: SparkSession, table: str) -> DataFrame:
    """The rows of every stored version of a replaced table, with its number as ``version``."""
    shown = [spark.table(sinks.quoted(v.table)).withColumn("version", F.lit(v.number)) for v in sinks.versions(spark, table)]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), shown)


def raw_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw table by the records of each month of scrapes in turn, and read all versions back."""
    use_utc(spark)
    acts = read_table(spark, data_dir, "activations")
    name = f"activations_monthly_{uuid.uuid4().hex[:12]}"
    month = F.trunc("ingested_at", "month")
    for row in acts.select(month.alias("first")).distinct().orderBy("first").collect():
        begin = F.lit(row["first"]).cast("timestamp")
        scraped = acts.where((c("ingested_at") >= begin) & (c("ingested_at") < F.add_months(F.lit(row["first"]), 1).cast("timestamp")))
        save_records(scraped, name, run=str(row["first"]), kept=None)
    return all_versions(spark, jobs.qualified(jobs.DATABASE, name))


def extend_enriched(raw: DataFrame, table: str, now: Column) -> int:
    """Add the rows of ``raw`` scraped since the last run to the enriched ``table``.

    Record ids continue in scrape order and users in order of their first
    record, so ids given earlier stay.  ``table_people`` holds every phone with
    its id, and ``table_mark`` how far the last complete run came; it is written
    last.  A run that stopped before is repeated over what it left behind, so
    nothing is lost or doubled.  Only the scrape dates of new rows are rewritten,
    and no others are read.  Returns the rows added.
    """
    spark = raw.sparkSession
    mark = sinks.rows_of(spark, f"{table}_mark")
    upto, records, users = mark.select("upto", "records", "users").first() if mark is not None else (None, 0, 0)
    new = raw.select(*RAW_COLUMNS)
    if upto is not None:
        new = new.where(c("ingested_at") > F.lit(upto))
    numbered = ids.record_ids(new, ["ingested_at", *CONTENT_COLUMNS])
    numbered = stored(numbered.withColumn("id_registro", c("id_registro") + records), "new-records")
    last = numbered.agg(F.max("ingested_at"), F.max("id_registro")).first()
    if last[1] is None and mark is not None:
        return 0

    def extend(column, given):
        return lambda before, added: before.where(c(column) <= given).unionByName(added)

    phones = numbered.groupBy("cliente_fone").agg(F.min(F.struct("id_registro", "ingested_at")).alias("first"))
    people = sinks.rows_of(spark, f"{table}_people")
    if people is not None:
        known = people.where(c("id_usuario") <= users).select(c("cliente_fone").alias("_known"))
        phones = phones.join(known, c("cliente_fone").eqNullSafe(c("_known")), "left_anti")
    fresh = ids.record_ids(phones.select("cliente_fone", "first.*"), ["id_registro"], "id_usuario").select(
        "cliente_fone", (c("id_usuario") + users).alias("id_usuario"), c("ingested_at").alias("since"))
    sinks.merge_table(fresh, f"{table}_people", F.to_date("since"), extend("id_usuario", users))
    people = sinks.rows_of(spark, f"{table}_people").select(c("cliente_fone").alias("_phone"), "id_usuario")
    joined = numbered.join(people, c("cliente_fone").eqNullSafe(c("_phone")))
    sinks.merge_table(enrich.enriched_projection(joined, now), table, F.to_date("ingested_at"), extend("id_registro", records))
    done = people.agg(F.max("id_usuario").alias("users")).select(
        F.lit(last[0]).cast("timestamp").alias("upto"), F.lit(last[1] or 0).alias("records"), F.coalesce("users", F.lit(0)).alias("users"))
    sinks.overwrite_table(done, f"{table}_mark")
    return (last[1] or records) - records


def incremental_enrich(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Enrich the stored activations in runs by scrape time, then once more to
    show that a repeated run adds nothing."""
    use_utc(spark)
    acts = read_table(spark, data_dir, "activations")
    table = jobs.qualified(jobs.DATABASE, f"activations_extended_{uuid.uuid4().hex[:12]}")
    sinks.create_database(spark, jobs.DATABASE)
    cuts = acts.agg(F.percentile_approx("ingested_at", [i / runs for i in range(1, runs)])).first()[0]
    for cut in [*(cuts or []), None, None]:
        arrived = acts if cut is None else acts.where(c("ingested_at") <= F.lit(cut))
        extend_enriched(arrived, table, instant(PIPELINE_NOW))
    return spark.table(sinks.quoted(table))


def coverage_gaps(parsed: DataFrame) -> DataFrame:
    """Neighbouring fetches of a URL without a common row, from parsed pages.

    Fetches without rows are passed over.  ``parsed`` is read twice.
    """
    rows = raw_projection(data_rows(parsed), instant(PIPELINE_NOW), extra=("page_id", "url", "fetched_at"))
    fetches = rows.groupBy("page_id", "url", "fetched_at").agg(
        F.min("data_hora").alias("oldest"), F.max("data_hora").alias("newest"))
    pairs = sequences.with_previous(
        fetches, ["url"], ["fetched_at", "page_id"], ["page_id", "fetched_at", "newest"],
        sequences.bucket_of(c("fetched_at"), 86400), "previous_").where(c("previous_page_id").isNotNull())
    pairs = cut_lineage(pairs)
    # Each page's rows count for the pair it ends and for the pair it begins.
    sides = pairs.select("page_id", c("page_id").alias("_pair"), F.lit(1).alias("_side")).unionByName(
        pairs.select(c("previous_page_id").alias("page_id"), c("page_id").alias("_pair"), F.lit(0).alias("_side")))
    common = (rows.select("page_id", *CONTENT_COLUMNS).join(sides, "page_id")
              .groupBy("_pair", *CONTENT_COLUMNS).agg((F.min("_side") < F.max("_side")).alias("_both"))
              .where("_both").select(c("_pair").alias("page_id")).distinct())
    return pairs.join(common, "page_id", "left_anti").select(
        "page_id", "url", "previous_page_id", "previous_fetched_at", "fetched_at",
        c("previous_newest").alias("newest_before"), c("oldest").alias("oldest_after"))


def scrape_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring fetches between which a site may have shown unseen activations."""
    use_utc(spark)
    return coverage_gaps(stored(parse_pages(stored_pages(spark, data_dir)), "parsed-pages"))


def pseudonymised(acts: DataFrame, boxes: DataFrame, secret: str) -> DataFrame:
    """Activations without names, phones, addresses, places or exact times;
    keys made with ``secret`` still tell people and devices apart."""
    return regions.label_by_boxes(acts.select(*RAW_COLUMNS), boxes).select(
        pseudonym(c("cliente_fone"), secret, "person").alias("person_key"),
        pseudonym(c("mac_hardware"), secret, "device").alias("device_key"),
        calendar.event_date(c("data_hora")).alias("data_only"), calendar.event_hour(c("data_hora")).alias("hora"),
        "regiao", labels.camera_label(c("status_cam")).alias("status_cam_descricao"),
        labels.device_active(c("mac_status")).alias("dispositivo_ativo"),
        c("imagem_url").isNotNull().alias("has_photo"))


def pseudonymised_export(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Write the activations as a table to share with outside analysts.  Without
    a ``secret`` a new one is drawn, and keys match no other export."""
    use_utc(spark)
    shared = pseudonymised(read_table(spark, data_dir, "activations"), read_table(spark, data_dir, "region_boxes"),
                           secret or secrets.token_hex(32))
    sinks.overwrite_table(shared, "activations_shared", database=jobs.DATABASE)
    return spark.table(sinks.quoted(jobs.qualified(jobs.DATABASE, "activations_shared")))


def correct_stored_statuses(pages: DataFrame, table: str) -> int:
    """Correct the device status of the activations in ``table`` that ``pages`` still
    show, by the whole word listed there.  ``table`` needs a column ``source_page_id``
    for the page behind each correction.  Only the dates that the pages show are
    rewritten; repeating a run changes nothing.  Returns the rows written."""
    shown = jobs.parsed_rows(pages, ingested_at=c("fetched_at"), extra=("page_id",), whole_word_status=True)
    return sinks.merge_table(quality.latest_statuses(shown), table, F.to_date("data_hora"), quality.correct_statuses)


def repair_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the activations and correct their device status from the listing pages."""
    use_utc(spark)
    acts = read_table(spark, data_dir, "activations").select(*RAW_COLUMNS, F.lit(None).cast("long").alias("source_page_id"))
    name = f"activations_repaired_{uuid.uuid4().hex[:12]}"
    sinks.overwrite_table(acts, name, database=jobs.DATABASE)
    table = jobs.qualified(jobs.DATABASE, name)
    correct_stored_statuses(stored_pages(spark, data_dir), table)
    return spark.table(sinks.quoted(table))
