"""Remove passages that documents repeat from one another.

Texts are cut into units: lines, and sentences within them.  Digests of the
normalised units are grouped over all documents; the earliest occurrence (by
id, then place) stays.  Short units in a row, as in lists, verse and tables, are
compared together with those that follow.  Neighbouring repeated units form a passage, and
passages of enough words are removed, each with its offsets in the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from vigia.llm.text import content_hash, pack, table, unpack

_UNIT = re.compile(r"[^\n]*?(?:[.!?]+(?=\s)|(?=\n)|\Z)")
# Shorter units recur in unrelated prose.  Alone they never end a passage; in a
# row they count where SHORTEST_PASSAGE words of the row recur, or all of it.
SHORTEST_UNIT = 4
SHORTEST_PASSAGE = 20

_TYPE = pa.list_(pa.struct([("digest", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()),
                           ("reach", pa.int32()), ("more", pa.int32())]))


def _digest(words: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63)


def _short_units(row: list[tuple[int, int, list[str]]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Units of neighbouring short ones, each compared with what follows in the
    row; the last ones with what precedes them."""
    words = [word for _, _, own in row for word in own]
    before = [0]
    for _, _, own in row:
        before.append(before[-1] + len(own))
    last = max((i for i in range(len(row)) if before[-1] - before[i] >= SHORTEST_PASSAGE), default=0)
    to = 0
    for i, (start, end, own) in enumerate(row):
        first = min(i, last)
        while to < len(row) and before[to] - before[first] < SHORTEST_PASSAGE:
            to += 1
        yield (_digest(words[before[first]:before[to]]) ^ (i - first), start, end, len(own), row[to - 1][1],
               before[to] - before[i + 1])


def text_units(text: str) -> list[tuple[int, int, int, int, int, int]]:
    """Digest, start, end and words of each unit, the end of what its digest
    covers, and the words from the unit to there.  Case and spacing do not
    count, nor do fewer than ``SHORTEST_UNIT`` words between longer units."""
    found, row, size = [], [], 0
    for match in _UNIT.finditer(text):
        words = match[0].lower().split()
        if len(words) >= SHORTEST_UNIT:
            if size >= SHORTEST_UNIT:
                found += _short_units(row)
            if row:
                row, size = [], 0
            start, end = match.span()
            found.append((_digest(words), start, end, len(words), end, 0))
        elif words:
            row.append((*match.span(), words))
            size += len(words)
    if size >= SHORTEST_UNIT:
        found += _short_units(row)
    return found


@F.arrow_udf(from_arrow_type(_TYPE))
def units(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        offsets, found = [0], []
        for text in batch.to_pylist():
            found += text_units(text or "")
            offsets.append(len(found))
        kinds = list(_TYPE.value_type)
        columns = [pa.array(values, kind.type) for values, kind in zip(zip(*found) if found else [()] * len(kinds), kinds)]
        yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=kinds))


def _rank(doc_id: Column, text: Column) -> Column:
    """Documents in the order in which they keep a passage: by id; rows without
    one come last, told apart by their content."""
    return F.coalesce(doc_id.cast("long"), F.shiftrightunsigned(content_hash(text), 2).bitwiseOR(F.lit(1 << 62)))


def repeated_passages(docs: DataFrame, shortest: int = SHORTEST_PASSAGE) -> DataFrame:
    """Passages to remove: ``doc_id``, ``rank`` (of the document), ``start``,
    ``end`` (code points, end exclusive), ``words`` and ``kept_in``, the ids of
    the documents that keep them.  Repeated rows count as one document."""
    cut = (docs.select("doc_id", _rank(docs["doc_id"], docs["text"]).alias("rank"), units("text").alias("units"))
           .select("doc_id", "rank", F.posexplode("units").alias("at", "unit"))
           .select("doc_id", "rank", "at", "unit.*"))
    first = (cut.groupBy("digest", "words")
             .agg(F.min(F.struct("rank", "at", "doc_id", "reach")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select(F.col("digest").alias("_digest"), F.col("words").alias("_words"), "first"))
    extra = (cut.join(first, (F.col("digest") == F.col("_digest")) & (F.col("words") == F.col("_words")))
             .where((F.col("rank") != F.col("first.rank")) | (F.col("start") >= F.col("first.reach")))
             .select("doc_id", "rank", "at", "start", "words", "reach", "more", F.col("first.doc_id").alias("keeper")).distinct())
    order = Window.partitionBy("rank").orderBy("at")
    run = F.col("at") - F.row_number().over(order)
    return (extra.withColumn("_run", run).groupBy("doc_id", "rank", "_run")
            .agg(F.min("start").alias("start"), F.max("reach").alias("end"),
                 (F.sum("words") + F.max_by("more", "at")).alias("words"),
                 F.array_sort(F.collect_set("keeper")).alias("kept_in"))
            .where(F.col("words") >= shortest).drop("_run"))


def drop_passages(docs: DataFrame, shortest: int = SHORTEST_PASSAGE) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and their original
    offsets in ``removed``, an array of (start, end)."""
    spans = (repeated_passages(docs, shortest).groupBy(F.col("rank").alias("_rank"))
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans")))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = F.aggregate("_spans", begin, lambda done, span: F.struct(
        F.concat(done["text"], F.substring("text", done["at"] + 1, span["start"] - done["at"])).alias("text"),
        span["end"].alias("at")), lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    rows = pack(docs, "doc_id", "text")
    joined = rows.join(spans, _rank(rows["doc_id"], rows["text"]) == F.col("_rank"), "left")
    cut = joined.withColumns({"text": F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rest),
                              "removed": F.coalesce("_spans", F.array().cast("array<struct<start:int,end:int>>"))})
    return unpack(cut, docs, "removed")


def repeated_passage_report(spark, data_dir: str) -> DataFrame:
    """Every passage that a document repeats from an earlier one."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages(docs).drop("rank")
