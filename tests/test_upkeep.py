"""Saved records, growing enriched tables, coverage gaps and shared exports."""

from __future__ import annotations

import hashlib
import hmac
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tests.test_sinks import Stopped, stop_at
from vigia.functions.privacy import pseudonym
from vigia.operators.enrich import enriched_projection
from vigia.operators.ingest import instant, raw_projection
from vigia.plans import pipeline, upkeep
from vigia.schemas import RAW_COLUMNS, RAW_SCHEMA
from vigia.sources.listing_pages import data_rows, parse_pages


def test_saved_records_take_the_raw_schema(spark, odd):
    table = f"saved_{uuid.uuid4().hex[:8]}"
    acts = spark.read.parquet(f"{odd}/activations.parquet")
    given = acts.select(*(x for x in reversed(RAW_COLUMNS) if x != "imagem_url"), F.lit("x").alias("unknown"))
    assert upkeep.save_records(given, table) == acts.count()
    stored = spark.table(f"monitoring.{table}")
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in RAW_SCHEMA]
    assert_same(stored, spark_rows(acts.select(*RAW_COLUMNS).withColumn("imagem_url", F.lit(None).cast("string"))))
    assert upkeep.save_records(given.limit(0), table) == 0
    assert spark.table(f"monitoring.{table}").columns == RAW_COLUMNS


def test_runs_give_the_same_ids_as_one_pass(spark, odd, sf001):
    for data_dir in (odd, sf001):
        rows = spark_rows(spark.read.parquet(f"{data_dir}/activations.parquet").select(*RAW_COLUMNS))
        order = ["ingested_at", *(x for x in RAW_COLUMNS if x != "ingested_at")]
        keys = [tuple((v is not None and v == v, v if v == v else None) for v in r) for r in rows[order].itertuples(index=False)]
        rows = rows.iloc[sorted(range(len(rows)), key=lambda i: [(k, v) if k else (k,) for k, v in keys[i]])]
        phones = {}
        people = [phones.setdefault(p if isinstance(p, str) else None, len(phones) + 1) for p in rows["cliente_fone"]]
        expected = list(zip(range(1, len(rows) + 1), people, rows["cliente_nome"]))
        got = upkeep.incremental_enrich(spark, data_dir)
        assert [tuple(r) for r in got.select("id_registro", "id_usuario", "cliente_nome").orderBy("id_registro").collect()] == expected
        acts = spark.read.parquet(f"{data_dir}/activations.parquet")
        once = enriched_projection(acts.withColumns({"id_registro": F.lit(0), "id_usuario": F.lit(0)}), instant(pipeline.PIPELINE_NOW))
        assert_same(got.drop("id_registro", "id_usuario"), spark_rows(once.drop("id_registro", "id_usuario")))


@pytest.mark.parametrize("step", [2, 4, 7, 8, 10])
def test_a_stopped_run_is_repeated_without_loss_or_repeats(spark, sf001, monkeypatch, step):
    acts = spark.read.parquet(f"{sf001}/activations.parquet").limit(300).cache()
    half = acts.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    now, table = instant(pipeline.PIPELINE_NOW), f"default.extended_{uuid.uuid4().hex[:8]}"
    first = upkeep.extend_enriched(acts.where(F.col("ingested_at") <= F.lit(half)), table, now)
    given = {tuple(row) for row in spark.table(table).collect()}
    with monkeypatch.context() as patched:
        stop_at(patched, step)
        with pytest.raises(Stopped):
            upkeep.extend_enriched(acts.where(F.col("ingested_at") <= F.lit(half) + F.expr("INTERVAL 9 DAYS")), table, now)
    rest = upkeep.extend_enriched(acts, table, now)
    rows = {tuple(row) for row in spark.table(table).collect()}
    assert first + rest == spark.table(table).count() == acts.count() and given <= rows
    whole = f"{table}_once"
    upkeep.extend_enriched(acts, whole, now)
    assert {tuple(row) for row in spark.table(whole).collect()} == rows


def test_every_month_of_scrapes_stays_readable(spark, odd):
    acts = spark.read.parquet(f"{odd}/activations.parquet").select(*RAW_COLUMNS)
    got = upkeep.raw_table_versions(spark, odd)
    assert_same(got.drop("version"), spark_rows(acts))
    months = got.groupBy("version").agg(F.min(F.trunc("ingested_at", "month")).alias("a"), F.max(F.trunc("ingested_at", "month")).alias("b"))
    rows = months.orderBy("version").collect()
    assert [r["version"] for r in rows] == list(range(1, len(rows) + 1)) and all(r["a"] == r["b"] for r in rows)
    assert [r["a"] for r in rows] == sorted({r["a"] for r in rows})


def test_gaps_match_a_walk_over_the_fetches(spark, odd, sf001):
    for data_dir in (odd, sf001):
        pages = spark.read.parquet(f"{data_dir}/listing_pages.parquet")
        rows = raw_projection(data_rows(parse_pages(pages)), instant("2025-01-01"), extra=("page_id", "url", "fetched_at"))
        shown = {}
        for row in rows.collect():
            shown.setdefault((row["url"], row["fetched_at"], row["page_id"]), set()).add(tuple(row)[:9])
        fetches = sorted(shown)
        expected = {(b[2], a[2]) for a, b in zip(fetches, fetches[1:]) if a[0] == b[0] and not shown[a] & shown[b]}
        got = upkeep.scrape_coverage_gaps(spark, data_dir)
        assert {(r["page_id"], r["previous_page_id"]) for r in got.collect()} == expected


def test_export_hides_people_but_tells_them_apart(spark, odd):
    acts = spark.read.parquet(f"{odd}/activations.parquet")
    shared = upkeep.pseudonymised_export(spark, odd, "made up for this test")
    assert shared.count() == acts.count()
    for key, column in (("person_key", "cliente_fone"), ("device_key", "mac_hardware")):
        sizes = [sorted(r[0] for r in df.where(F.col(x).isNotNull()).groupBy(x).count().select("count").collect())
                 for df, x in ((shared, key), (acts, column))]
        assert sizes[0] == sizes[1]
    value = spark.createDataFrame([("é1",), (None,)], "v string").select(pseudonym(F.col("v"), "s", "k")).toPandas()
    key = hashlib.sha256(b"k\0s").digest()
    assert value.iloc[0, 0] == hmac.new(key, "é1".encode(), "sha256").hexdigest() and pd.isna(value.iloc[1, 0])
