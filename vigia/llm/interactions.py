"""Audit how quality filters interact when they run one after another.

A filter that runs early removes documents that a later one would have removed
too, so its count depends on the order.  Every set of filters already applied
is a state; applying one more is an edge to the next state.  Which documents a
state has left over follows from the set alone, so one count a state answers
for all orders.  Counting the orders that reach a state and those that leave it
gives the number of orders through each edge: its removals times that number,
added up, are the filter's removals over all orders (its Shapley value).
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.text import WORD, table

_SPACE = r"[\x20\x09-\x0D]+"
# What is counted of the documents left over in a state.
_COUNTS = ("docs", "good", "toxic")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: A short, B repetitive, C capitals, D symbols."""
    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    return {
        "A": F.regexp_count(text, F.lit(WORD)) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Documents for each source (``part``) and set of failed filters (``failed``).

    ``filters`` read the column ``text``.  The last bit of ``failed`` stands for a
    text that a smaller doc_id has as well; equal texts fail the same filters, so
    copies are counted per text and source before they meet, however many there are.
    Rows that share a doc_id aren't copies of each other, and rows without one are
    neither copies nor originals.  Of repeated labels the highest counts.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    marks = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    failed = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values()))
    marks = marks.select("doc_id", "part", F.sha2("text", 256).alias("digest"), failed.alias("failed"))
    known = (labels.where("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)")
             .groupBy("doc_id").agg(*(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c)
                                      for c in ("quality", "toxic"))))
    one = ["digest", "part", "failed", "quality", "toxic"]
    rows = (marks.join(known, "doc_id", "left").fillna(0, ["quality", "toxic"])
            .groupBy("doc_id", *one).agg(F.count(F.lit(1)).alias("n")))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    texts = rows.groupBy(*one).agg(F.sum("n").alias("n"), first.alias("first"),
                                   F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    original = F.min("first.doc_id").over(Window.partitionBy("digest"))
    unique = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("original"), F.col("first.n")).otherwise(0)
    split = texts.withColumn("original", original).select(*one[1:], F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), unique.alias("n")),
        F.struct(F.lit(1 << len(filters)).alias("copy"), (F.col("n") - unique).alias("n")))).alias("of"))
    return split.groupBy("part", (F.col("failed") + F.col("of.copy")).alias("failed")).agg(
        F.sum("of.n").alias("docs"), F.sum(F.col("of.n") * F.col("quality")).alias("good"),
        F.sum(F.col("of.n") * F.col("toxic")).alias("toxic"))


def edge_orders(n: int) -> dict[tuple[int, int], int]:
    """For every state and filter not in it: how many of the orders of ``n``
    filters pass that edge, namely those reaching its start times those leaving its end."""
    states = range(1 << n)
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    edges = [(state, i) for state in states for i in range(n) if not state >> i & 1]
    for state, i in edges:
        reaching[state | 1 << i] += reaching[state]
    for state, i in reversed(edges):
        leaving[state] += leaving[state | 1 << i]
    return {(state, i): reaching[state] * leaving[state | 1 << i] for state, i in edges}


def edge_report(counts: DataFrame, n: int) -> DataFrame:
    """One row for each part, state and next filter, from ``failure_counts``.

    ``left`` maps a state to the documents that fail none of its filters.
    """
    states = F.explode(F.array(*map(F.lit, range(1 << n)))).alias("state")
    stays = F.col("failed").bitwiseAND(F.col("state")) == 0
    left = (counts.select("*", states).groupBy("part", "state")
            .agg(F.struct(*(F.sum(F.when(stays, F.col(c)).otherwise(0)).alias(c) for c in _COUNTS)).alias("counts"))
            .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("state", "counts"))).alias("left")))
    edges = F.explode(F.array(*(F.struct(F.lit(state).alias("state"), F.lit(i).alias("filter"), F.lit(orders).alias("orders"))
                                for (state, i), orders in edge_orders(n).items()))).alias("edge")
    every = (1 << n) - 1

    def removed(state, what="docs"):
        after = state.bitwiseOR(F.col("bit"))
        return F.col("left")[state][what] - F.col("left")[after][what]

    here = F.col("state")
    return (left.select("part", "left", edges).select("part", "left", "edge.*")
            .withColumn("bit", F.expr("shiftleft(1, filter)"))
            .select("part", "state", "filter", "orders",
                    F.col("left")[here.bitwiseOR(F.col("bit"))]["docs"].alias("kept"), removed(here).alias("removed"),
                    (removed(F.lit(0)) - removed(here)).alias("redundant"),
                    removed(F.lit(every).bitwiseXOR(F.col("bit"))).alias("unique_fails"),
                    removed(here, "good").alias("good_lost"), removed(here, "toxic").alias("toxic_lost"))
            .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))))


def order_report(edges: DataFrame, names: str) -> DataFrame:
    """Every step of every order of the filters ``names``, read from their edges.
    There are n! orders: meant for up to seven filters."""
    steps = []
    for order in permutations(range(len(names))):
        state = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(names[j] for j in order), step, state, i))
            state |= 1 << i
    walks = edges.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return (edges.join(F.broadcast(walks), ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                    "good_lost", "toxic_lost", "shapley"))


def filter_interactions(spark, data_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of them.

    A null text counts as empty and a null source as ''.  Without documents there are no rows.
    """
    filters = text_filters(F.col("text"))
    counts = failure_counts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), filters)
    names = "".join(filters) + "E"
    return order_report(edge_report(counts, len(names)), names)
