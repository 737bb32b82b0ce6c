"""Exact deduplication through an exchange of compressed fingerprints.

Tasks never ship texts to find copies.  Each block of documents sends the
sorted, distinct fingerprints of its texts to the owners of their hash ranges,
as Golomb-Rice coded gaps.  An owner answers every block with a bitmap of the
fingerprints that other documents hold too.  Only texts behind those bits are
shuffled, grouped by their full bytes and confirmed as copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vigia.llm.text import pack, table, unpack, utf8
from vigia.session import cut_lineage, stored

# Short fingerprints compress well; chance matches only cost a comparison.
FINGERPRINT_BITS = 44
BLOCK = 1 << 20

_BLOCKS = "block string, owner int, n int, shift int, quotients binary, remainders binary, repeated binary"


@F.arrow_udf(StringType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 (lower-case hex) of each text with A-Z in lower case; null is empty."""
    return pa.array([hashlib.sha256(utf8(value).lower()).hexdigest() for value in texts])


@F.arrow_udf(StringType())
def folded(texts: pa.Array) -> pa.Array:
    return pa.array([utf8(value).lower().decode() for value in texts])


def fingerprint(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, FINGERPRINT_BITS // 4), 16, 10).cast("long")


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of ascending integers: the remainder width, unary
    quotients and fixed-width remainders of the gaps."""
    gaps = np.diff(values, prepend=0)
    shift = max(int(gaps.mean()).bit_length() - 1, 0)
    ends = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(shift)) & 1
    return shift, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def decode(n: int, shift: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    high = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * shift).reshape(n, shift)
    return np.cumsum((high << shift) + bits @ (1 << np.arange(shift)))


def _send(owners: int):
    """Pack the fingerprints of each block, one row per owner of a hash range."""
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def rows(name, values):
        values, counts = np.unique(values, return_counts=True)
        for part in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values // width)) + 1):
            owner = int(values[part[0]] // width)
            yield {"block": name, "owner": owner, "n": len(part),
                   **dict(zip(("shift", "quotients", "remainders"), encode(values[part] - owner * width))),
                   "repeated": np.packbits(counts[part] > 1).tobytes()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, block, task = [], 0, 0, TaskContext.get().partitionId()
        for batch in batches:
            held.append(batch["fingerprint"].to_numpy(np.int64))
            size += len(batch)
            if size >= BLOCK:
                yield pd.DataFrame(rows(f"{task}-{block}", np.concatenate(held)))
                held, size, block = [], 0, block + 1
        if size:
            yield pd.DataFrame(rows(f"{task}-{block}", np.concatenate(held)))

    return run


def _answer(group: pd.DataFrame) -> pd.DataFrame:
    """An owner marks, for each block, the fingerprints held more than once."""
    parts = [decode(*row) for row in group[["n", "shift", "quotients", "remainders"]].itertuples(index=False)]
    repeated = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for bits, n in zip(group["repeated"], group["n"])]
    _, place, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    several = counts > 1
    several[place[np.concatenate(repeated).astype(bool)]] = True
    marks = np.split(several[place], np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"block": group["block"], "owner": group["owner"],
                         "duplicates": [np.packbits(m).tobytes() for m in marks]})


def _read_answers(owners: int):
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                marks = np.unpackbits(np.frombuffer(row.duplicates, np.uint8), count=row.n).astype(bool)
                values = decode(row.n, row.shift, row.quotients, row.remainders)[marks]
                yield pd.DataFrame({"fingerprint": values + row.owner * width})

    return run


def suspects(fingerprints: DataFrame) -> DataFrame:
    """The distinct values of column ``fingerprint`` that occur more than once.
    Owners grow in number with the rows, so that each holds about ``BLOCK`` of them."""
    owners = fingerprints.count() // BLOCK + 1
    sent = cut_lineage(fingerprints.mapInPandas(_send(owners), _BLOCKS))
    answers = sent.groupBy("owner").applyInPandas(_answer, "block string, owner int, duplicates binary")
    return (sent.join(answers, ["block", "owner"])
            .mapInPandas(_read_answers(owners), "fingerprint long").distinct())


def mark_copies(docs: DataFrame) -> DataFrame:
    """Add ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` to ``docs``.

    Texts are copies if they are equal after lower-casing A-Z; null counts as
    empty.  The row with the largest id stays, and a row with an id before one
    without.  Repeated rows share that id and are all marked as kept.  Columns
    of these names are replaced.
    """
    docs = docs.drop("text_sha256", "keep_id", "group_size", "kept")
    hashed = docs.withColumn("text_sha256", text_digest("text"))
    # Stored, so that the planner knows the sizes: while the suspects and their
    # groups are few it sends them to the texts, which then stay where they are.
    several = stored(suspects(hashed.select(fingerprint(F.col("text_sha256")).alias("fingerprint"))), "suspects")
    # Grouping by the text itself compares all bytes; equal texts of one task
    # are combined before the shuffle, so a hot text costs one row a task.
    groups = (hashed.select("doc_id", "text_sha256", "text")
              .join(several, fingerprint(F.col("text_sha256")) == several["fingerprint"], "left_semi")
              .groupBy("text_sha256", folded("text").alias("folded"))
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    groups = stored(groups.select(F.col("text_sha256").alias("_digest"), "keep_id", "group_size"), "copies")
    keep = F.when(F.col("_digest").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (hashed.join(groups, F.col("text_sha256") == F.col("_digest"), "left")
            .select(*docs.columns, "text_sha256", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of copies."""
    marked = mark_copies(pack(docs, "doc_id", "text")).where("kept")
    single = marked.where("group_size = 1")
    return unpack(single.unionByName(marked.where("group_size > 1").dropDuplicates(["text_sha256"])), docs)


def copy_report(spark, data_dir: str) -> DataFrame:
    """For every document: which copy of its text stays, and how many there are."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
