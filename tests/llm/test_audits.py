"""Filter interactions, source differences and languages, on stored documents
and on small ones made up for the tests."""

from __future__ import annotations

from itertools import permutations
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from vigia.llm import divergence, interactions, language

SQL = Path(interactions.__file__).parent


def reference(name, **tables):
    con = duckdb.connect()
    for view, source in tables.items():
        con.register(view, source) if not isinstance(source, str) else con.sql(f"CREATE VIEW {view} AS FROM '{source}'")
    return con.sql((SQL / f"{name}.sql").read_text()).df()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_filter_interactions_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = reference("interactions", **{t: f"{folder}/{t}.parquet" for t in ("documents", "labels")})
    assert_same(interactions.filter_interactions(spark, folder), expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_source_divergence_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = reference("divergence", documents=f"{folder}/documents.parquet")
    assert_same(divergence.divergence_report(spark, folder), expected)


def test_every_order_passes_each_step_once():
    orders = interactions.edge_orders(4)
    assert len(orders) == 4 * 2 ** 3
    passed = [(sum(1 << j for j in order[:k]), i) for order in permutations(range(4)) for k, i in enumerate(order)]
    assert all(passed.count(edge) == n for edge, n in orders.items())


def test_copies_are_told_apart_by_id_only(spark):
    # Rows 1 and 1 share an id; one row has none; a column is named like one of the report.
    rows = [(1, "same", "a"), (1, "same", "b"), (2, "same", None), (3, "same", "a"), (None, "same", "a"), (4, None, "a"), (5, "", "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([(3, 1, 0), (3, 1, 1), (2, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    counts = interactions.failure_counts(docs, labels, {"short": F.length("text") < 2}).where("docs > 0")
    assert {tuple(row) for row in counts.collect()} == {
        ("a", 0, 2, 0, 0), ("b", 0, 1, 0, 0), ("", 2, 1, 0, 1), ("a", 2, 1, 1, 1), ("a", 1, 1, 0, 0), ("", 3, 1, 0, 0)}
    edges = interactions.edge_report(counts, 2)
    report = {(r["part"], r["filter_order"], r["step"]): r for r in interactions.order_report(edges, "SE").collect()}
    assert len(report) == 3 * 2 * 2
    assert report["", "SE", 1]["removed"] == 1 and report["", "SE", 2]["removed"] == 1 and report["", "SE", 2]["redundant"] == 1
    assert report["", "ES", 1]["removed"] == 2 and report["", "ES", 1]["shapley"] == 3 and report["", "ES", 2]["kept"] == 0


def test_audits_of_nothing_are_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = interactions.failure_counts(docs, labels, interactions.text_filters(F.col("text")))
    assert interactions.order_report(interactions.edge_report(counts, 5), "ABCDE").count() == 0
    assert divergence.source_divergence(docs).count() == 0
    assert docs.select(language.language(F.col("text"), language.train_model(docs))).count() == 0


def test_sources_without_shared_terms_do_not_differ(spark):
    docs = spark.createDataFrame([("en", "a", "one"), ("en", None, "two"), ("en", "c", None), (None, "a", "été " * 3)],
                                 "lang string, source string, text string")
    got = {tuple(row) for row in divergence.source_divergence(docs).collect()}
    assert got == {("en", source, "pair", item, 0, i) for source in ("", "a", "c")
                   for i, item in enumerate(sorted({"", "a", "c"} - {source}), 1)}


def test_large_counts_give_exact_shares(spark):
    n, whole = 12_345_678_901, 98_765_432_109
    got = spark.createDataFrame([(n, whole)], "n long, whole long").select(divergence.share("n", "whole")).first()[0]
    assert got == 1 + 10 ** 9 * (n + 1) // whole


def test_languages_of_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language.language_report(spark, sf01).where("held_out").join(truth, "doc_id")
    right, all_of_them = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.98 and all_of_them > 200


def test_unseen_words_fall_back_to_shorter_pieces(spark):
    docs = spark.createDataFrame([("xx", "gallo gallina"), ("yy", "kurre kurvig"), (None, "gallo"), ("xx", None)],
                                 "lang string, text string")
    model = language.train_model(docs)
    assert model["langs"] == ["xx", "yy"] and "gallo" in model[0][0]
    asked = ["GALLO", "gallery", "kur", "ü", "", None, "123 !?", "gallo " * 50_000, "k" * 5000]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(asked)], "i int, text string")
    got = [row["r"] for row in rows.select("i", language.language(F.col("text"), model).alias("r")).orderBy("i").collect()]
    assert [r["lang_pred"] for r in got] == ["xx", "xx", "yy", "xx", "und", "und", "und", "xx", "yy"]
    assert all(0 <= r["score"] <= 1 for r in got) and got[3]["score"] == 0.5
    untaught = language.train_model(docs.where("lang IS NULL"))
    assert rows.where("i = 0").select(language.language(F.col("text"), untaught).alias("r")).first()["r"]["lang_pred"] == "und"
