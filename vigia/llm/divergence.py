"""Audit how far the sources of each language differ in their word use.

A source's share of a term depends only on how often it uses the term, so two
sources are compared by their counts: for each source and count there is a
bitmap of the terms used that often.  Two bitmaps ANDed and their bits counted
give the number of terms with that pair of counts, and the difference for the
pair is computed once, not once a term.  Terms a source never uses are the
complement of its bitmaps.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.text import letter_runs, portions, table, utf8
from vigia.session import stored

LEAST_DOCS = 3
RANKS = 200
# Shares are in parts of this.
WHOLE = 1_000_000_000
_COUNTED = "lang string, source string, term string, n long, docs long"
_PAIR = "lang string, group long, other long, value long"
# Count bitmaps compared at once, in 64-bit words.
_BLOCK = 1 << 21


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source uses a term, and in how many documents, per batch."""
    for batch in (part for whole in batches for part in portions(whole, whole["text"])):
        groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"])
        names = sorted({(g["lang"], g["source"]) for g in groups.to_pylist()})
        number = {name: i for i, name in enumerate(names)}
        group = np.array([number[g["lang"], g["source"]] for g in groups.to_pylist()], np.int64)
        doc, code, terms = letter_runs(map(utf8, batch["text"]))
        size = max(len(terms), 1)
        found, n = np.unique(doc.astype(np.int64) * size + code, return_counts=True)
        used, at, docs = np.unique(group[found // size] * size + found % size, return_inverse=True, return_counts=True)
        owner = used // size
        yield pa.RecordBatch.from_arrays(
            [pa.array([name[0] for name in names], pa.string()).take(pa.array(owner)),
             pa.array([name[1] for name in names], pa.string()).take(pa.array(owner)),
             terms.take(pa.array(used % size)).cast(pa.string()),
             pa.array(np.bincount(at, n, len(used)).astype(np.int64)), pa.array(docs)],
            ["lang", "source", "term", "n", "docs"])


def shared_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Terms in at least ``least_docs`` documents of their language: ``lang``,
    ``term``, ``total`` and ``uses``, an array of ``source`` and ``n``."""
    counted = docs.mapInArrow(_term_counts, _COUNTED).repartition("lang", "term")
    return (counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                                         F.collect_list(F.struct("source", "n")).alias("uses"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def share(n: Column | str, whole: str) -> Column:
    """Smoothed share of a term used ``n`` times, in billionths; never 0."""
    count = F.col(n) if isinstance(n, str) else n
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.col(whole).cast("decimal(20,0)")) + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare(rows: pa.Table) -> pa.Table:
    """Differences between all groups over the terms of one slot.

    A row gives the ``share`` of a group's ``n`` uses of the term at a ``position``;
    each group also has a row with ``n`` 0 at position -1.
    """
    group, n, position, p = (rows[c].to_numpy() for c in ("group", "n", "position", "share"))
    order = np.lexsort((n, group))
    group, n, position, p = group[order], n[order], position[order], p[order]
    starts = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(n, prepend=-1) != 0))
    level = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(n)]))
    terms, used = position.max() + 1, position >= 0
    bits = np.zeros((len(starts), -(-terms // 64)), np.uint64)
    np.bitwise_or.at(bits, (level[used], position[used] >> 6), np.uint64(1) << (position[used] & 63).astype(np.uint64))
    zero, p = np.flatnonzero(n[starts] == 0), p[starts]
    everything = np.packbits(np.arange(bits.shape[1] * 64) < terms, bitorder="little").view(np.uint64)
    bits[zero] = everything & ~np.bitwise_or.reduceat(bits, zero)
    total = np.zeros((len(zero), len(zero)), np.int64)
    owner = np.repeat(np.arange(len(zero)), np.diff(np.r_[zero, len(starts)]))
    step = max(_BLOCK // bits.size, 1)
    for i in range(0, len(bits), step):
        cells = np.bitwise_count(bits[i:i + step, None] & bits).sum(2, dtype=np.int64)
        values = np.add.reduceat(cells * _difference(p[i:i + step, None], p), zero, 1)
        np.add.at(total, owner[i:i + step], values)
    one, other = np.nonzero(~np.eye(len(zero), dtype=bool))
    names = group[starts][zero]
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(one), pa.string()),
                     "group": names[one], "other": names[other], "value": total[one, other]})


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, ranks: int = RANKS) -> DataFrame:
    """Compare the sources of each language (``lang``, ``source``, ``text``; nulls count as '').

    Part ``pair`` ranks the other sources by their difference; part ``term`` ranks the
    terms that a source uses more than its language does, up to ``ranks``.  Ties go by
    code point.  A source without terms is compared like any other; where a language
    keeps no term, all differences are 0.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = stored(shared_terms(docs, least_docs), "shared-terms")
    uses = kept.select("lang", "term", "total", F.explode("uses").alias("use")).select("lang", "term", "total", "use.*")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("total"))
    groups = (docs.select("lang", "source").distinct()
              .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["n", "terms", "total"])
              .select("lang", "source", F.monotonically_increasing_id().alias("group"),
                      (F.col("n") + F.col("terms")).alias("whole"), (F.col("total") + F.col("terms")).alias("lang_whole")))
    groups = stored(groups, "term-groups")

    p, q = F.col("p"), F.col("q")
    telling = (uses.join(groups, ["lang", "source"]).withColumns({"p": share("n", "whole"), "q": share("total", "lang_whole")})
               .where(p > q).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                    F.expr("(p - q) * (p - q) div q").alias("value")))
    pairs = (groups.select("lang", "source", "group")
             .join(groups.select("lang", F.col("source").alias("item"), F.col("group").alias("other")), "lang")
             .where(F.col("group") != F.col("other"))
             .join(pair_differences(kept, groups), ["lang", "group", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return telling.withColumn("rank", rank).where(F.col("rank") <= ranks).unionByName(pairs.withColumn("rank", rank))


def pair_differences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Difference of each pair of ``groups`` of a language, summed over its ``kept`` terms.

    Terms are dealt into slots, each compared in one call.  Rare terms have few
    different counts, so many of them share a slot; common ones get small slots,
    which bounds the work a term whatever its count.
    """
    kept = kept.withColumn("band", F.floor(F.log2("total")).cast("int"))
    size = F.expr("greatest(64, shiftright(8192, least(band, 13)))")
    # Stored, so that the planner knows how small it is and leaves the terms where they are.
    bands = stored(kept.groupBy("lang", "band").agg(F.ceil(F.count(F.lit(1)) / size).alias("slots")), "term-bands")
    slot = ["lang", "band", "slot"]
    placed = (kept.join(bands, ["lang", "band"]).withColumn("slot", F.pmod(F.xxhash64("term"), "slots"))
              .withColumn("position", F.row_number().over(Window.partitionBy(*slot).orderBy("term")) - 1))
    used = (placed.select(*slot, "position", F.explode("uses").alias("use")).select(*slot, "position", "use.*")
            .join(groups, ["lang", "source"]))
    unused = (bands.select("lang", "band", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"))
              .join(groups, "lang").withColumns({"position": F.lit(-1), "n": F.lit(0).cast("long")}))
    columns = [*slot, "position", "group", "n", share("n", "whole").alias("share")]
    rows = used.select(*columns).unionByName(unused.select(*columns))
    return (rows.groupBy(*slot).applyInArrow(_compare, _PAIR)
            .groupBy("lang", "group", "other").agg(F.sum("value").alias("value")))


def divergence_report(spark, data_dir: str) -> DataFrame:
    """How the sources of all documents differ in word use, language by language."""
    return source_divergence(table(spark, data_dir, "documents"))
