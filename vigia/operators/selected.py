"""Enrichment of a few selected rows without numbering the whole table.

A gallery needs ids for a dozen rows, but the ids are global: a row's record
id is one plus the number of rows ordered before it, and its user id is one
plus the number of distinct phones before its phone.  Numbering every row
costs a full sort of the table.  Here the selected rows' keys (a bounded
top-k) are compared against the table in one aggregation pass, and against its
distinct phones in another, so the cost is two scans whatever the table size.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.operators.enrich import enriched_projection
from vigia.schemas import RAW_COLUMNS

c = F.col


def _is_time(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.TimestampType)


def encode_times(df: DataFrame) -> DataFrame:
    """Timestamps as epoch microseconds, so collected rows carry exact values
    rather than wall-clock datetimes of the driver's local zone."""
    return df.select(*[F.unix_micros(f.name).alias(f.name) if _is_time(f) else c(f.name)
                       for f in df.schema.fields])


def _value(v, field: T.StructField) -> Column:
    if _is_time(field):
        return F.timestamp_micros(F.lit(v).cast("long"))
    return F.lit(v).cast(field.dataType)


def _literal(row: Row, fields: list[T.StructField]) -> Column:
    return F.struct(*[_value(row[f.name], f).alias(f.name) for f in fields])


def _key(row: Row) -> tuple:
    return tuple(row[x] for x in RAW_COLUMNS)


def enrich_rows(raw: DataFrame, picked: list[Row], now: Column,
                region: Column | None = None) -> DataFrame:
    """Enriched versions of ``picked`` (rows of ``raw`` collected through
    :func:`encode_times`), with the ids the full enrichment of ``raw`` would
    give them.

    Record ids order rows by all raw columns ascending with NULL first; rows
    identical in every column take consecutive ids, and selected copies take
    the highest of their group, as a newest-first selection would.
    """
    spark = raw.sparkSession
    table = raw.select(*RAW_COLUMNS)
    fields = table.schema.fields
    encoded = [T.StructField(f.name, T.LongType()) if _is_time(f) else f for f in fields]
    out_schema = T.StructType(encoded + [T.StructField("id_registro", T.IntegerType()),
                                         T.StructField("id_usuario", T.IntegerType())])

    def decoded(df: DataFrame) -> DataFrame:
        return enriched_projection(df.select(
            *[F.timestamp_micros(f.name).alias(f.name) if _is_time(f) else c(f.name) for f in fields],
            "id_registro", "id_usuario"), now, region)

    if not picked:
        return decoded(spark.createDataFrame([], out_schema))

    copies = Counter(_key(r) for r in picked)
    keys = list(copies)
    by_key = {_key(r): r for r in picked}
    whole = F.struct(*RAW_COLUMNS)
    aggs = []
    for i, k in enumerate(keys):
        lit = _literal(by_key[k], fields)
        aggs += [F.count_if(whole < lit).alias(f"lt{i}"), F.count_if(whole.eqNullSafe(lit)).alias(f"eq{i}")]
    positions = table.agg(*aggs).first()

    phones = sorted({r["cliente_fone"] for r in picked if r["cliente_fone"] is not None})
    distinct = table.select("cliente_fone").distinct()
    phone_aggs = [F.count_if(c("cliente_fone").isNull()).alias("has_null")]
    phone_aggs += [F.count_if(c("cliente_fone") < F.lit(p)).alias(f"p{i}") for i, p in enumerate(phones)]
    phone_counts = distinct.agg(*phone_aggs).first()
    null_first = 1 if phone_counts["has_null"] else 0
    user_id = {p: phone_counts[f"p{i}"] + null_first + 1 for i, p in enumerate(phones)}

    rows = []
    for i, k in enumerate(keys):
        top = positions[f"lt{i}"] + positions[f"eq{i}"]
        phone = by_key[k]["cliente_fone"]
        uid = 1 if phone is None else user_id[phone]
        for j in range(copies[k]):
            rows.append(tuple(k) + (top - j, uid))
    return decoded(spark.createDataFrame(rows, out_schema))


def newest_first_raw() -> list[Column]:
    """Raw-row order equal to newest first by time, then record id descending."""
    return [c(x).desc_nulls_last() for x in RAW_COLUMNS]
