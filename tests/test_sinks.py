"""Tables replaced and merged without a gap: stops at every step, versions, parts, appends."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from vigia import sinks


@pytest.fixture
def name():
    return f"default.sink_{uuid.uuid4().hex[:8]}"


def ids(spark, table):
    return sorted(row["id"] for row in spark.table(table).collect())


class Stopped(Exception):
    """Stands for a run that is stopped."""


def stop_at(monkeypatch, step):
    """Let the ``step``-th catalog change or write from now on stop the run, before or after it took effect."""
    done = []

    def counted(action, *args):
        done.append(action)
        if len(done) == step:
            raise Stopped
        result = action(*args)
        done.append(action)
        if len(done) == step:
            raise Stopped
        return result

    for place in ("_point", "_write", "_drop"):
        action = getattr(sinks, place)
        monkeypatch.setattr(sinks, place, lambda *args, action=action: counted(action, *args))


def test_overwrite_in_another_format_with_a_reserved_name(spark):
    database = f"sink_{uuid.uuid4().hex[:8]}"
    table = "order"  # a reserved word: the sink must quote it
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    assert sinks.overwrite_table(df, table, fmt="orc", database=database) == 2
    stored = spark.table(sinks.quoted(f"{database}.{table}"))
    assert sorted(r["x"] for r in stored.collect()) == [1, 2]
    replaced = spark.createDataFrame([("z",)], "w string")
    assert sinks.overwrite_table(replaced, table, fmt="orc", database=database) == 1
    assert spark.table(sinks.quoted(f"{database}.{table}")).columns == ["w"]


def test_append_counts_rows_and_creates_the_table(spark, name):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    assert not sinks.table_exists(spark, name)
    assert sinks.append_table(df, name) == 3
    assert sinks.append_table(df.limit(1), name) == 1
    assert spark.table(name).count() == 4
    assert sinks.overwrite_table(df, name) == 3
    assert sinks.append_table(df, name) == 3
    assert spark.table(name).count() == 6


def test_a_failed_write_keeps_the_old_rows(spark, name):
    sinks.overwrite_table(spark.range(5), name)
    with pytest.raises(Exception, match="stop"):
        sinks.overwrite_table(spark.range(9).select(F.raise_error(F.lit("stop")).cast("int").alias("id")), name)
    assert spark.table(name).count() == 5
    assert sinks.overwrite_table(spark.range(7), name) == 7
    assert spark.table(name).count() == 7


@pytest.mark.parametrize("step", range(1, 7))
def test_a_replacement_stopped_anywhere_leaves_one_complete_version(spark, name, monkeypatch, step):
    for run in "abc":
        sinks.overwrite_table(spark.range(ord(run)), name, run=run)
    with monkeypatch.context() as patched:
        stop_at(patched, step)
        with pytest.raises(Stopped):
            sinks.overwrite_table(spark.range(3), name, run="d")
    assert spark.table(name).count() in (ord("c"), 3)
    assert sinks.overwrite_table(spark.range(3), name, run="d") == 3
    assert ids(spark, name) == [0, 1, 2]
    assert [v.run for v in sinks.versions(spark, name)].count("d") == 1


def test_a_table_from_elsewhere_is_taken_over(spark, name, monkeypatch):
    spark.range(5).write.saveAsTable(name)
    with monkeypatch.context() as patched:
        stop_at(patched, 1)  # set aside under another name, and nothing in its place yet
        with pytest.raises(Stopped):
            sinks.overwrite_table(spark.range(2), name)
    assert not spark.catalog.tableExists(name)
    assert sinks.rows_of(spark, name).count() == 5
    assert sinks.overwrite_table(spark.range(2), name) == 2
    assert [(v.number, v.rows) for v in sinks.versions(spark, name)] == [(0, None), (1, 2)]


def test_old_readers_can_finish_and_old_versions_go(spark, name):
    sinks.overwrite_table(spark.range(1), name)
    began = spark.table(name)
    sinks.overwrite_table(began.union(began), name)  # reads what it replaces
    sinks.overwrite_table(spark.range(3), name)
    assert began.count() == 1
    sinks.overwrite_table(spark.range(4), name)
    known = sinks.versions(spark, name)
    assert [v.number for v in known] == [2, 3, 4] and all(spark.catalog.tableExists(v.table) for v in known)
    kept = f"{name}_kept"
    for n in range(1, 6):
        sinks.overwrite_table(spark.range(n), kept, kept=None)
    assert [spark.table(v.table).count() for v in sinks.versions(spark, kept)] == [1, 2, 3, 4, 5]


def add_up(stored, new):
    return stored.unionByName(new).groupBy("id").agg(F.sum("n").alias("n"))


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "id long, n long")


def test_a_merge_rewrites_only_the_parts_it_touches(spark, name):
    part = F.floor(F.col("id") / 10)
    assert sinks.merge_table(rows(spark, (1, 1), (11, 1), (12, 1), (None, 1)), name, part, add_up) == 4
    files = {row["id"]: row["file"] for row in spark.table(name).select("id", F.input_file_name().alias("file")).collect()}
    assert sinks.merge_table(rows(spark, (12, 5), (30, 1)), name, part, add_up) == 3
    assert {tuple(row) for row in spark.table(name).collect()} == {(1, 1), (11, 1), (12, 6), (None, 1), (30, 1)}
    now = {row["id"]: row["file"] for row in spark.table(name).select("id", F.input_file_name().alias("file")).collect()}
    assert {i for i in files if files[i] == now[i]} == {1, None}
    assert sinks.merge_table(rows(spark), name, part, add_up) == 0 and spark.table(name).count() == 5
    with pytest.raises(ValueError, match="parts"):
        sinks.append_table(rows(spark), name)


def test_old_parts_go_after_some_merges(spark, name):
    for n in range(1, 6):
        sinks.merge_table(rows(spark, (1, 1)), name, F.lit("all"), add_up)
        assert [tuple(row) for row in spark.table(name).collect()] == [(1, n)]
    home = sinks._properties(spark, name, "parts")[""]
    assert spark.table(home).count() == 3


@pytest.mark.parametrize("step", range(1, 5))
def test_a_merge_stopped_anywhere_can_be_repeated(spark, name, monkeypatch, step):
    def newest(stored, new):
        return stored.join(new, "id", "left_anti").unionByName(new)

    sinks.overwrite_table(rows(spark, (1, 1), (2, 1), (3, 1)), name)  # not in parts yet
    with monkeypatch.context() as patched:
        stop_at(patched, step)
        with pytest.raises(Stopped):
            sinks.merge_table(rows(spark, (3, 7)), name, F.col("id"), newest)
    assert {row["id"] for row in spark.table(name).collect()} == {1, 2, 3}
    sinks.merge_table(rows(spark, (3, 7)), name, F.col("id"), newest)
    assert {tuple(row) for row in spark.table(name).collect()} == {(1, 1), (2, 1), (3, 7)}


def test_merging_nothing_makes_an_empty_table(spark, name):
    assert sinks.merge_table(rows(spark), name, F.col("id"), add_up) == 0
    assert spark.table(name).columns == ["id", "n"] and spark.table(name).count() == 0
