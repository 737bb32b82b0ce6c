"""Prepare a text corpus for language-model training, stage by stage.

Toxic documents go first, then exact copies, near copies and documents that
leak benchmark questions; what remains is mixed by source.  Every stage reads
what its predecessor stored, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.llm.copies import drop_copies
from vigia.llm.leaks import drop_leaks
from vigia.llm.mixing import mix_sources
from vigia.llm.near import drop_near_copies
from vigia.llm.text import arrow_rows, table
from vigia.llm.toxicity import drop_toxic
from vigia.session import work_path

# Whole texts that a Python worker receives at once, to spare memory: Spark's
# default is 10,000.
TEXTS_AT_ONCE = 1000


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return drop_toxic(docs, table(spark, data_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, on runs of five words."""
    return drop_near_copies(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return drop_leaks(docs, table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with ``taken``, the words to take from each."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_copies", remove_copies),
    ("near_copies", remove_near_copies),
    ("benchmark_leaks", remove_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stored = work_path(spark, f"corpus-{name}")
        with arrow_rows(spark, TEXTS_AT_ONCE):
            stage(spark, docs, data_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
