"""Near-duplicate groups by MinHash, odd sketches and full comparison.

Documents are sets of word shingles.  Bands of MinHash samples bring similar
sets into common buckets.  The least shingle of each of many bins, a second set
of MinHash samples, is folded into a parity bitmap (an odd sketch, Mitzenmacher
et al. 2014): the set bits of two sketches' XOR count the samples that differ,
which is precise just where similarity is high.  Pairs that pass are compared on
their full sets; links join documents into groups.

No bucket is expanded into all its pairs.  Every member is compared with the
bucket's centre, the one that shares most buckets with others.  Members then
connected to it, directly or not, need no comparison with each other, so only
the rest still meet the others, and only pairs with close sketches leave the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.text import arrow_rows, content_hash, pack, table, unpack, utf8
from vigia.operators.graph import components
from vigia.session import stored

SHINGLE, SIMILAR = 5, 80
# 32 bands of 5 samples miss a pair of similarity 0.8 once in 300,000.
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
BINS = 2048
SKETCH_WORDS = 32
# Standard deviations by which a sketch may overstate a difference: it then
# hides a pair of just the least similarity once in 300,000.
SPREAD = 4.5

_draw = np.random.default_rng(11)
_FACTORS = (_draw.integers(0, 1 << 32, (SAMPLES, 1), np.uint64) | 1).astype(np.uint32)
_TERMS = _draw.integers(0, 1 << 32, (SAMPLES, 1), np.uint64).astype(np.uint32)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORDS_KEPT = 200_000
_PART = 2048


class _Hashes(dict):
    def __missing__(self, word):
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_set(words: list[bytes], size: int, hashes: dict) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; fewer words form a
    single run, none an empty set."""
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(codes))
    rows = np.full(len(codes) - width + 1, np.uint64(width))
    for at in range(width):
        rows = _mixed(rows * _ODD + codes[at:at + len(rows)])
    return np.unique(rows)


def _samples(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), _PART):
        least = np.minimum(least, ((low[start:start + _PART] ^ _TERMS) * _FACTORS).min(1))
    return least


def _odd_sketch(shingles: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of filled bins, and the parity bitmap of their least shingles."""
    least = np.zeros(BINS, np.uint64)
    falling = shingles[::-1]
    least[falling % np.uint64(BINS)] = falling
    least = least[least > 0]
    places = _mixed(least * _ODD) % np.uint64(64 * SKETCH_WORDS)
    parity = np.bincount(places.astype(int), minlength=64 * SKETCH_WORDS) & 1
    return len(least), np.packbits(parity.astype(np.uint8)).view(np.int64)


def _sketches(size: int):
    kind = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())), ("bins", pa.int64()),
                      ("sketch", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])
    number = np.arange(SAMPLES, dtype=np.uint64)

    @F.arrow_udf("struct<n:bigint,digest:binary,bands:array<bigint>,bins:bigint,sketch:array<bigint>,"
                 "shingles:array<bigint>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _Hashes()
        for batch in batches:
            rows = []
            for value in batch:
                if len(hashes) > _WORDS_KEPT:
                    hashes = _Hashes()
                shingles = shingle_set(utf8(value).lower().split(), size, hashes)
                if not len(shingles):
                    rows.append({"n": 0})
                    continue
                marked = _mixed(_samples(shingles).astype(np.uint64) + (number << np.uint64(32)))
                bands = np.zeros(BANDS, np.uint64)
                for column in marked.reshape(BANDS, ROWS).T:
                    bands = _mixed(bands * _ODD + column)
                bins, sketch = _odd_sketch(shingles)
                rows.append({"n": len(shingles), "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
                             "bands": bands.view(np.int64), "shingles": shingles.view(np.int64),
                             "bins": bins, "sketch": sketch})
            yield pa.array(rows, kind)

    return sketch


def _toggled(a: Column, b: Column) -> Column:
    """Set bits of the XOR of two sketches."""
    return reduce(lambda x, y: x + y, (F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(SKETCH_WORDS)))


def _may_link(a: Column, b: Column, similar: int) -> Column:
    """Whether the sizes and sketches of two sets (structs of ``n``, ``bins`` and
    ``sketch``) allow a similarity of ``similar`` percent."""
    share, bits = similar / 100, 64.0 * SKETCH_WORDS

    def fill(n):
        return 1 - F.exp(-n / BINS)

    # Sets no more similar than that have this many shingles together, and agree
    # in that share of the bins that either fills.
    union = (a["n"] + b["n"]) / (1 + share)
    filled = (a["bins"] + b["bins"]) * fill(union) / (fill(a["n"]) + fill(b["n"]))
    differ = a["bins"] + b["bins"] - 2 * share * filled
    chance = 4 * share * (1 - share) * filled * F.greatest(F.lit(0.0), 1 - filled / union)
    # Samples that fall on the same bit cancel each other.
    left = F.exp(-4 * differ / bits)
    chance += F.greatest(F.lit(0.0), bits / 4 * (1 - left) - differ * left)
    most = bits / 2 * (1 - F.sqrt(left)) + SPREAD * F.sqrt(chance) + 1
    return ((100 * F.least(a["n"], b["n"]) >= similar * F.greatest(a["n"], b["n"]))
            & (_toggled(a["sketch"], b["sketch"]) <= most))


def _links(pairs: DataFrame, sketched: DataFrame, similar: int) -> DataFrame:
    """Those ``pairs`` (``u``, ``v``) whose full sets are similar enough.  Only
    the sets of documents in some pair are moved."""
    pairs = stored(pairs, "near-pairs")
    needed = stored(pairs.select(F.explode(F.array("u", "v")).alias("row")).distinct(), "near-rows")
    sets = sketched.select("row", "n", "shingles").join(needed, "row", "left_semi")
    sides = [sets.select(F.col("row").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"set_{name}"))
             for name in ("u", "v")]
    return (pairs.join(sides[0], "u").join(sides[1], "v")
            .withColumn("common", F.size(F.array_intersect("set_u", "set_v")))
            .where(100 * F.col("common") >= similar * (F.col("n_u") + F.col("n_v") - F.col("common")))
            .select("u", "v"))


def near_groups(docs: DataFrame, size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """Groups of documents linked by sets with at least ``similar`` percent in
    common (Jaccard) of their distinct runs of ``size`` words.

    One row per document: ``doc_id``, ``content`` (hash of its text),
    ``n_shingles``, ``component_id`` (the smallest id in its group) and
    ``kept`` (it has that id).  Documents without words are linked with
    nothing.  A document without an id is kept only if its whole group has none.
    """
    # A batch and its shingle sets take several times the texts' memory.
    with arrow_rows(docs.sparkSession, 250):
        sketched = stored(docs.select("doc_id", content_hash(docs["text"]).alias("content"),
                                      F.monotonically_increasing_id().alias("row"), _sketches(size)("text").alias("s"))
                          .select("doc_id", "content", "row", "s.*"), "near-sketches")
    filled = sketched.where("n > 0")
    # Equal sets form one node, so copies take part once.
    nodes = filled.groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"))
    banded = (filled.select(F.col("row").alias("node"), "bands").join(nodes.select("node"), "node", "left_semi")
              .select("node", F.explode("bands").alias("bucket")))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(banded.join(shared, "bucket"), "near-buckets")
    reach = members.groupBy("node").agg(F.sum("members").alias("reach"))
    centres = members.join(reach, "node").groupBy("bucket").agg(F.max_by("node", F.struct("reach", "node")).alias("centre"))
    members = stored(members.join(centres, "bucket").where("node != centre"), "near-members")
    sketches = filled.select(F.col("row").alias("node"), F.struct("n", "bins", "sketch", "bands").alias("s"))

    def close(pairs):
        a = sketches.select(F.col("node").alias("u"), F.col("s").alias("a"))
        b = sketches.select(F.col("node").alias("v"), F.col("s").alias("b"))
        return pairs.join(a, "u").join(b, "v").where(_may_link(F.col("a"), F.col("b"), similar)).select("u", "v")

    to_centre = members.select(F.least("centre", "node").alias("u"), F.greatest("centre", "node").alias("v")).distinct()
    linked = stored(_links(close(to_centre), sketched, similar), "near-links")
    # Documents connected through any bucket need no further comparison.
    connected = stored(components(linked), "near-connected")
    roots = [connected.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root")) for name in ("node", "centre")]
    others = (members.where("members > 2").join(roots[0], "node", "left").join(roots[1], "centre", "left")
              .withColumn("root", F.coalesce("node_root", "node"))
              .withColumn("apart", F.col("root") != F.coalesce("centre_root", "centre")))
    # A bucket whose members are all connected to its centre is done.
    others = stored(others.join(others.where("apart").select("bucket").distinct(), "bucket", "left_semi")
                    .join(sketches, "node").select("bucket", "node", "root", "apart", "s"), "near-others")
    lone = others.where("apart").select("bucket", F.col("node").alias("lone"), F.col("s").alias("own"),
                                        F.col("root").alias("own_root"))
    among = (lone.join(others, "bucket")
             .where((F.col("own_root") != F.col("root")) & _may_link(F.col("own"), F.col("s"), similar))
             # A pair leaves the join once, from the least bucket it shares.
             .where(F.col("bucket") == F.array_min(F.array_intersect("own.bands", "s.bands")))
             .select(F.least("lone", "node").alias("u"), F.greatest("lone", "node").alias("v")).distinct())
    edges = linked.unionByName(_links(among, sketched, similar))
    roots = components(edges)
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(least, "root").select("digest", F.lit(True).alias("_filled"), "component_id")
    group = F.when(F.col("_filled"), F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketched.select("doc_id", "content", "n", "digest").join(named, "digest", "left")
            .select("doc_id", "content", F.col("n").alias("n_shingles"), group.alias("component_id"),
                    F.col("doc_id").eqNullSafe(group).alias("kept")))


def drop_near_copies(docs: DataFrame, size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the
    smallest id.  Repeated rows share an id: drop exact copies first."""
    extra = (near_groups(docs, size, similar).where(~F.col("kept"))
             .select(F.col("doc_id").alias("_id"), F.col("content").alias("_content")).distinct())
    rows = pack(docs, "doc_id", "text")
    return unpack(rows.join(extra, rows["doc_id"].eqNullSafe(F.col("_id"))
                            & (content_hash(rows["text"]) == F.col("_content")), "left_anti"), docs)


def near_copy_report(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on pairs of words."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return near_groups(docs, size=2).drop("content")
