"""Text conventions shared by the corpus operators.

Words are runs of anything but ASCII white space, and case folding touches A-Z
only: on UTF-8 bytes these are ``bytes.split()`` and ``bytes.lower()``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


# A-Z to a-z, any other ASCII character but a letter to a space.
_LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)) + bytes(range(128, 256))


def letter_runs(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of letters in UTF-8 ``texts``, every character beyond ASCII counting as
    one: for each run the number of its text and of its spelling, and the spellings."""
    runs = pc.ascii_split_whitespace(pa.array([text.translate(_LETTERS).strip() for text in texts], pa.large_string()))
    owner, coded = pc.list_parent_indices(runs).to_numpy(), pc.list_flatten(runs).dictionary_encode()
    codes, full = coded.indices.to_numpy(), pc.binary_length(coded.dictionary).to_numpy() > 0
    return owner[full[codes]], codes[full[codes]], coded.dictionary


def portions(rows, texts: pa.Array, most: int = 8 << 20) -> Iterator:
    """Consecutive slices of ``rows`` whose ``texts`` take about ``most`` bytes each,
    so that the memory a batch needs doesn't grow with the length of its texts."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = [0, *np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=0)), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield rows.slice(start, end - start)


def utf8(value) -> bytes:
    """Bytes of one Arrow string value; a null counts as empty."""
    return value.as_buffer().to_pybytes() if value.is_valid else b""


def fold_is(doc_id: Column, modulus: int, remainder: int) -> Column:
    """True for ids in one cross-validation fold: crc32 of the id as text.
    Rows without an id belong to no fold."""
    fold = F.crc32(doc_id.cast("string")) % modulus
    return F.coalesce(fold == remainder, F.lit(False))


def content_hash(text: Column) -> Column:
    """Tells apart rows whose ids are missing or repeated."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


@contextmanager
def arrow_rows(spark: SparkSession, most: int) -> Iterator[None]:
    """Within this block, hand Python workers at most ``most`` rows at a time.
    It must enclose the action that runs them."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def pack(docs: DataFrame, *needed: str) -> DataFrame:
    """Only the ``needed`` columns, with all others in one struct, so that no
    column an operator adds can clash with them; :func:`unpack` restores them."""
    others = [docs[c] for c in docs.columns if c not in needed]
    return docs.select(*needed, (F.struct(*others) if others else F.lit(None)).alias("_others"))


def unpack(packed: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of ``docs`` from packed rows, followed by ``added`` ones,
    which replace columns of the same name."""
    inner = getattr(packed.schema["_others"].dataType, "names", [])
    return packed.select(*((F.col("_others")[c] if c in inner else F.col(c)).alias(c)
                           for c in docs.columns if c not in added), *added)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
