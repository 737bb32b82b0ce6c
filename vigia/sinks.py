"""Catalog tables that are replaced or merged without a gap, and row counts of writes.

A replaced table is a view.  Each replacement writes its rows as a table of
their own, a version, and then points the view at it: one change of a catalog
entry.  So readers find a complete table at every moment, wherever a run
stops, and a query that began on the version before can finish it.

A merged table is a view too, over one table partitioned by part.  A merge
writes new partitions for the parts it touches and then points the view at
them; the files of all other parts stay as they were.

What a stopped run has written is never shown.  Old versions and partitions
made by this process are dropped after ``KEPT`` further replacements; those of
earlier processes stay until someone drops them (:func:`versions` lists them).
Each table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigia.session import stored

DEFAULT_FORMAT = "parquet"
KEPT = 2
_PART = "_part"
# What this process made, and, by table, what of it was replaced: name and drop statement.
_made: set[str] = set()
_replaced: dict[str, list[dict[str, str]]] = defaultdict(list)


class Version(NamedTuple):
    """One stored state of a replaced table.  ``run`` names the run that wrote it;
    ``rows`` is None for a table that was there before its first replacement."""
    number: int
    table: str
    rows: int | None = None
    run: str | None = None


def quoted(name: str) -> str:
    """Quote a dotted table name part by part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _is_view(spark: SparkSession, table: str) -> bool:
    return spark.catalog.getTable(quoted(table)).tableType == "VIEW"


def _point(spark: SparkSession, table: str, query: str, properties: dict[str, str]) -> None:
    """Let ``table`` show ``query`` from now on, in one change of the catalog."""
    listed = ", ".join(f"{_literal(key)} = {_literal(value)}" for key, value in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(table)} TBLPROPERTIES ({listed}) AS {query}")


def _show_version(spark: SparkSession, table: str, known: list[Version]) -> None:
    """Let ``table`` show the last of its ``known`` versions."""
    _point(spark, table, f"SELECT * FROM {quoted(known[-1].table)}",
           {f"version.{v.number}": json.dumps([v.table, v.rows, v.run]) for v in known})


def _properties(spark: SparkSession, table: str, prefix: str) -> dict[str, str]:
    """Properties of the view ``table`` that begin with ``prefix``, without it.

    A table that was no view yet, and one whose first replacement stopped right
    after it was set aside, becomes version 0 of a view first.
    """
    aside = f"{table}__v0"
    if table_exists(spark, quoted(table)):
        if not _is_view(spark, table):
            spark.sql(f"ALTER TABLE {quoted(table)} RENAME TO {quoted(aside)}")
            _show_version(spark, table, [Version(0, aside)])
    elif table_exists(spark, quoted(aside)):
        _show_version(spark, table, [Version(0, aside)])
    else:
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {quoted(table)}").collect()
    return {row["key"][len(prefix):]: row["value"] for row in rows if row["key"].startswith(prefix)}


def versions(spark: SparkSession, table: str) -> list[Version]:
    """Stored versions of a replaced table, oldest first; the last is the current one."""
    found = _properties(spark, table, "version.")
    return sorted(Version(int(number), *json.loads(value)) for number, value in found.items())


def rows_of(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows ``table`` shows now, or None if there is no such table."""
    _properties(spark, table, "")
    return spark.table(quoted(table)) if table_exists(spark, quoted(table)) else None


def _due(table: str, replaced: dict[str, str], kept: int | None) -> dict[str, str]:
    """Note what was ``replaced`` (name: drop statement); return what to drop now."""
    if kept is None:
        return {}
    queue = _replaced[table]
    queue.append({name: drop for name, drop in replaced.items() if name in _made})
    return queue.pop(0) if len(queue) > kept else {}


def _drop(spark: SparkSession, due: dict[str, str]) -> None:
    for name, statement in due.items():
        spark.sql(statement)
        _made.discard(name)


def _write(df: DataFrame, table: str, fmt: str, *partition: str) -> int:
    """Append ``df`` to a plain table, created when absent.  The row count comes
    from an observation of the write itself, not from a second pass."""
    observation = Observation("rows_written")
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("append")
    (writer.partitionBy(*partition) if partition else writer).saveAsTable(quoted(table))
    return int(observation.get["rows"])


def overwrite_table(df: DataFrame, table: str, fmt: str = DEFAULT_FORMAT, database: str | None = None,
                    run: str | None = None, kept: int | None = KEPT) -> int:
    """Replace the rows and schema of ``table`` with ``df``; return the row count.

    With ``database`` given it is created first if absent and ``table`` is
    taken inside it.  ``df`` may read ``table`` itself.  A ``run`` that already
    has a version is not written again, so a stopped job can repeat all its
    runs.  ``kept=None`` keeps every version.
    """
    spark = df.sparkSession
    if database:
        create_database(spark, database)
        table = f"{database}.{table}"
    known = versions(spark, table)
    for version in known:
        if run is not None and version.run == run:
            return version.rows
    number = known[-1].number + 1 if known else 1
    name = f"{table}__v{number}_{uuid.uuid4().hex[:8]}"
    rows = _write(df, name, fmt)
    _made.add(name)
    due = _due(table, {v.table: f"DROP TABLE IF EXISTS {quoted(v.table)}" for v in known[-1:]}, kept)
    _show_version(spark, table, [v for v in known if v.table not in due] + [Version(number, name, rows, run)])
    _drop(spark, due)
    return rows


def merge_table(incoming: DataFrame, table: str, part: Column, merge: Callable[[DataFrame, DataFrame], DataFrame],
                fmt: str = DEFAULT_FORMAT, kept: int = KEPT) -> int:
    """Merge ``incoming`` into ``table``, rewriting only the parts its rows fall into.

    ``part`` gives a row's part, such as its date; one view entry stands for each,
    so there should be thousands at most.  ``merge`` gets the stored and the
    incoming rows of those parts and returns the rows to store, which stay in
    their parts.  A table replaced as a whole before is split into parts by
    its first merge.  Returns the number of rows written.
    """
    spark = incoming.sparkSession
    key = F.coalesce(part.cast("string"), F.lit("none"))
    incoming = stored(incoming, "merge")
    known = _properties(spark, table, "part.")
    home = _properties(spark, table, "parts").get("")
    if home:
        touched = [row[0] for row in incoming.select(key).distinct().collect()]
        replaced = {at: known[at] for at in touched if at in known}
        before = spark.table(quoted(home)).where(F.col(_PART).isin(list(replaced.values()))).drop(_PART)
    else:
        before, replaced = rows_of(spark, table), {}
        before = incoming.where(F.lit(False)) if before is None else before
        home = f"{table}__parts_{uuid.uuid4().hex[:8]}"
    token = uuid.uuid4().hex[:8]
    merged = merge(before, incoming).withColumn(_PART, F.concat(key, F.lit(f"~{token}")))
    rows = _write(merged.hint("rebalance", _PART), home, fmt, _PART)
    new = spark.table(quoted(home)).where(F.col(_PART).endswith(f"~{token}")).select(_PART).distinct()
    written = {row[0].rpartition("~")[0]: row[0] for row in new.collect()}
    _made.update(written.values())
    shown = {at: name for at, name in known.items() if at not in replaced} | written
    columns = ", ".join(quoted(column) for column in merged.columns if column != _PART)
    names = ", ".join(map(_literal, shown.values())) or "''"
    _point(spark, table, f"SELECT {columns} FROM {quoted(home)} WHERE {_PART} IN ({names})",
           {"parts": home} | {f"part.{at}": name for at, name in shown.items()})
    _drop(spark, _due(table, {name: f"ALTER TABLE {quoted(home)} DROP IF EXISTS PARTITION ({_PART} = {_literal(name)})"
                              for name in replaced.values()}, kept))
    return rows


def append_table(df: DataFrame, table: str, fmt: str = DEFAULT_FORMAT) -> int:
    """Append ``df`` to ``table`` (created when absent); return the row count.
    Rows for a replaced table join its current version."""
    spark = df.sparkSession
    if table_exists(spark, quoted(table)) and _is_view(spark, table):
        known = versions(spark, table)
        if not known:
            raise ValueError(f"{table} is kept in parts: add rows with merge_table")
        table = known[-1].table
    return _write(df, table, fmt)
