"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a word budget.  Complete passes over the source come first;
what remains is filled in the order of Efraimidis-Spirakis keys, exponential
variates divided by a document's quality weight, so better documents tend to
come earlier.  A document's variate is a hash of its id and text: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.text import WORD, pack, table, unpack

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
# Slices of a source's key range; each is sorted in a task of its own.
SLICES = 4096
_NOISE = r"[#$%&*|!<>{}\[\]\\^~=+_/]+"


def quality_weight(text: Column) -> Column:
    """Between 0.01 and 1; falls as symbols take up more of the text."""
    clean = F.length(F.regexp_replace(text, _NOISE, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.pow(F.coalesce(clean, F.lit(0.0)), F.lit(8.0)), F.lit(0.01))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   most: float = MOST_EPOCHS) -> DataFrame:
    """Word budgets for ``sizes``, one row (``source``, ``source_size``) a source.

    Sources in code point order, null last, take ``weights`` in turn and split
    ``share`` times all words by weight.  A budget stops at ``most`` times its
    source; the excess goes to the others by weight until none is above.  With
    sources ordered by how early they fill up, that fixed point is the first
    place where the budget left, split over the weights left, fills no source,
    so running sums find it.  One row a source passes through these windows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    cap = F.col("source_size") * float(most)
    order = Window.orderBy(cap / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) * float(share)
    level = (budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    levelled = (weighted.withColumn("_level", level)
                .withColumn("_open", F.col("_level") * F.col("_weight") < cap))
    final = F.min(F.when(F.col("_open"), F.struct(cap / F.col("_weight"), F.col("_level").alias("level")))).over(
        everything)["level"]
    return (levelled.withColumn("_final", final)
            .select("source", "source_size",
                    F.when(F.col("_final").isNull(), cap)
                    .otherwise(F.least(cap, F.col("_final") * F.col("_weight"))).alias("target")))


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``taken`` to ``docs``.

    ``taken`` counts the words the mix takes from a document, repeats
    included: its size for each complete pass, once more if sampled.  The
    document on which a budget ends gives just the words still missing.  Empty
    and null texts have size and ``taken`` 0; rows without a source form one.
    Columns of these names are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    rows = pack(docs, "doc_id", "source", "text")
    body = F.coalesce("text", F.lit(""))
    variate = (F.xxhash64(F.lit("mix"), "doc_id", body).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    key = -F.log(variate) / quality_weight(body)
    sized = rows.select("*", F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"), key.alias("_key"))
    # key / (1 + key) rises with the key and spreads keys of any weight over 0..1.
    sized = sized.withColumn("_slice", F.floor(F.col("_key") / (1 + F.col("_key")) * SLICES))
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share)
    plan = (slices.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
            .join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
            .select(F.col("source").alias("_source"), F.col("_slice").alias("_at"), "_before", "source_size", "target"))
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_at")))
    within = (Window.partitionBy("source", "_slice").orderBy("_key", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    ahead = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - ahead))
    return unpack(placed.withColumn("taken", taken.cast("long")), docs, *added)


def source_mix(spark, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of all documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
