"""Find benchmark questions in documents, also with changed numbers and names.

Numbers, names and units become typed placeholders.  Windows of the resulting
template are hashed and joined with those of the benchmark.  Windows that line
up, but for a few words put in or left out, must cover enough of the question.
Names must correspond one to one, and where few ordinary words agree, numbers
too: unrelated text of the same shape is no leak.  Questions of a few words, or
without a telling window, are searched in their exact words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.text import content_hash, pack, table, unpack, utf8
from vigia.session import stored

# Words in a window, and how many of them must not be placeholders.
WINDOW, LITERALS = 8, 5
# The same for items of at most SHORT_ITEM words, in which one edit breaks most long windows.
SHORT_WINDOW, SHORT_LITERALS, SHORT_ITEM = 5, 3, 40
# Share of an item's words that matching windows must cover, besides the first few.
ENOUGH, FIRST_FEW = 0.4, 4
# Words that edits may put in or leave out between matching windows.
DRIFT = 16
# With this share of an item's ordinary words found, its numbers may be any.
TELLING = 0.6

UNITS = frozenset(b"""mm cm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons
ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months
year years dollar dollars euro euros cent cents percent degree degrees""".split())
_NUMBER = re.compile(rb"[-+$]?\d[\d.,:/]*%?")
_STRIP = b".,;:!?\"'()[]{}"

# The filter has a fixed size; if a benchmark fills it, more windows reach the
# join and none is lost.
FILTER_BITS = 26
_WORDS_KEPT = 500_000
_NUM, _NAME, _UNIT = 1, 2, 3
_SLOT = pa.struct([("at", pa.int32()), ("name", pa.bool_()), ("value", pa.string())])
_TYPE = pa.list_(pa.struct([("window", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("exact", pa.bool_()),
                            ("first", pa.int32()), ("last", pa.int32()), ("n", pa.int32()), ("ordinary", pa.int32()),
                            ("slots", pa.list_(_SLOT))]))
_KIND = ("array<struct<window:bigint,at:int,size:int,exact:boolean,first:int,last:int,n:int,ordinary:int,"
         "slots:array<struct<at:int,name:boolean,value:string>>>>")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Lexicon(dict):
    """Words seen so far, numbered; ``codes``, ``exact`` (codes
    without placeholders) and ``flags`` describe them."""

    def __init__(self):
        super().__init__()
        self.codes, self.exact, self.flags = np.zeros(1024, np.uint64), np.zeros(1024, np.uint64), np.zeros(1024, np.uint8)

    def __missing__(self, word: bytes) -> int:
        number = len(self)
        if number == len(self.codes):
            self.codes, self.exact, self.flags = (np.resize(a, 2 * number) for a in (self.codes, self.exact, self.flags))
        core = word.strip(_STRIP)
        folded = core.lower()
        self.exact[number] = xxhash.xxh3_64_intdigest(folded) | 4
        self.codes[number] = _NUM if _NUMBER.fullmatch(core) else _UNIT if folded in UNITS else self.exact[number]
        name = core[:1].isupper() and core[1:].islower()
        self.flags[number] = name | (word[-1:] in b".!?:") << 1 | (word[-1:] in b",;") << 2
        self[word] = number
        return number


def template(words: list[bytes], lexicon: _Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The template of a text: the code of each word (placeholders below 4),
    its place in the text, and the codes of the exact words.  A capitalised word
    within a sentence is a name; several in a row are one."""
    ids = np.fromiter(map(lexicon.__getitem__, words), np.int64, len(words))
    codes, flags = lexicon.codes[ids], lexicon.flags[ids]
    codes[1:][(flags[1:] & 1).astype(bool) & (flags[:-1] & 2 == 0) & (codes[1:] > 3)] = _NAME
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != _NAME) | (codes[:-1] != _NAME) | (flags[:-1] & 4 > 0)
    return codes[kept], np.flatnonzero(kept), lexicon.exact[ids]


def _hashes(codes: np.ndarray, sizes: list[int], exact: bool) -> Iterator[np.ndarray]:
    """For each size, the hash of the window starting at each code."""
    powers = np.full(len(codes) + 1, _BASE, np.uint64)
    inverse = np.full(len(codes) + 1, _INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.r_[np.uint64(0), np.cumsum(codes * inverse[:-1])]
    for size in sizes:
        n = max(len(codes) - size + 1, 0)
        hashes = (sums[size:size + n] - sums[:n]) * powers[:n] + np.uint64(2 * size + exact)
        hashes ^= hashes >> np.uint64(29)
        yield hashes * np.uint64(0xBF58476D1CE4E5B9)


def _windows(present: np.ndarray | None, lengths: list[int] = ()):
    """Column function from text to its windows.  Without ``present`` the text is
    an item, with the kind of windows that suits it.  With it, a bitmap by the
    leading hash bits, only windows that a benchmark may hold, also exact ones
    of the given ``lengths``."""

    def cut(words, lexicon):
        codes, places, exact = template(words, lexicon)
        literals = np.r_[0, np.cumsum(codes > 3)]
        kinds = [(WINDOW, LITERALS), (SHORT_WINDOW, SHORT_LITERALS)]
        if present is None:
            kinds = kinds[len(codes) <= SHORT_ITEM:][:len(words) >= WINDOW]
        found = []

        def add(hashes, enough, size, is_exact, places, n):
            if present is not None:
                top = hashes >> np.uint64(64 - FILTER_BITS)
                enough = enough & (present[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            for at, window in zip(np.flatnonzero(enough).tolist(), hashes[enough].view(np.int64).tolist()):
                slots = [] if is_exact else [
                    {"at": i, "name": bool(codes[i] == _NAME),
                     "value": words[places[i]].strip(_STRIP).lower().decode(errors="replace")}
                    for i in range(at, at + size) if codes[i] < 4]
                found.append({"window": window, "at": at, "size": size, "exact": is_exact, "first": int(places[at]),
                              "last": int(places[at + size - 1]), "n": n, "ordinary": int(literals[-1]), "slots": slots})

        for (size, least), hashes in zip(kinds, _hashes(codes, [size for size, _ in kinds], False)):
            add(hashes, literals[size:size + len(hashes)] - literals[:len(hashes)] >= least, size, False, places, len(codes))
        # One word alone occurs anywhere.
        whole = lengths if present is not None else [len(words)] if not found and len(words) > 1 else []
        if whole:
            for size, hashes in zip(whole, _hashes(exact, whole, True)):
                add(hashes, np.ones(len(hashes), bool), size, True, np.arange(len(words)), len(words))
        return found

    @F.arrow_udf(_KIND)
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = _Lexicon()
        for batch in batches:
            found = []
            for value in batch:
                if len(lexicon) > _WORDS_KEPT:
                    lexicon = _Lexicon()
                found.append(cut(utf8(value).split(), lexicon))
            yield pa.array(found, _TYPE)

    return windows


def _filter(windows: DataFrame) -> np.ndarray:
    """Bitmap of the windows' leading hash bits, of fixed size at any input."""
    top = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    rows = (windows.groupBy((top / 64).cast("int").alias("at"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (top % 64).cast("int"))).alias("bits"))
            .toPandas())
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[rows["at"]] = rows["bits"]
    return words.view(np.uint8)


def find_leaks(docs: DataFrame, benchmark: DataFrame, enough: float = ENOUGH) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that occur in ``docs``.

    One row per document and item: ``doc_id``, ``content`` (hash of the
    document's text), ``item_id``, ``share`` of the item's words found,
    ``first_word`` and ``last_word`` of the passage in the document, and
    ``altered``, true if values behind placeholders differ.  Items of a single
    word, null and empty texts match nothing.
    """
    items = stored(benchmark.select("item_id", F.explode(_windows(None)("text")).alias("i")), "benchmark-windows")
    lengths = [row[0] for row in items.where("i.exact").select("i.size").distinct().collect()]
    cut = docs.select("doc_id", content_hash(docs["text"]).alias("content"), F.explode(
        _windows(_filter(items.select("i.window")), lengths)("text")).alias("w"))
    shift = F.col("w.at") - F.col("i.at")
    block = F.floor(shift / DRIFT)
    # Windows at one shift, and those at shifts less than DRIFT apart, which share a block.
    near = F.array(*(F.struct(F.lit(exact).alias("one_shift"), at.cast("long").alias("at"))
                     for exact, at in ((True, shift), (False, block), (False, block + 1))))
    lined_up = (cut.join(items, F.col("w.window") == F.col("i.window"))
                .withColumn("near", F.explode(near))
                .groupBy("doc_id", "content", "item_id", "near")
                .agg(F.collect_set("i.at").alias("places"), F.first("i.size").alias("size"), F.first("i.n").alias("n"),
                     F.first("i.ordinary").alias("ordinary"), F.first("i.exact").alias("exact"),
                     F.min("w.first").alias("first_word"), F.max("w.last").alias("last_word"),
                     F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(
                         F.col("i.slots").alias("asked"), F.col("w.slots").alias("given"))))).alias("slots")))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "places", lambda at: F.sequence(at, at + F.col("size") - 1)))))
    ordinary = F.col("covered") - F.size(F.array_distinct("slots.asked.at"))

    def one_to_one(slots):
        pairs = F.array_distinct(F.transform(slots, lambda s: F.struct(
            s["asked"]["value"].alias("asked"), s["given"]["value"].alias("given"))))
        return ((F.size(F.array_distinct(pairs["asked"])) == F.size(pairs))
                & (F.size(F.array_distinct(pairs["given"])) == F.size(pairs)))

    alike = one_to_one(F.filter("slots", lambda s: s["asked"]["name"])) & (
        (ordinary >= TELLING * F.col("ordinary")) | one_to_one(F.col("slots")))
    altered = F.exists("slots", lambda s: s["asked"]["value"] != s["given"]["value"])
    return (lined_up.withColumn("covered", covered)
            .where(F.col("exact") | (F.col("covered") >= F.least(F.col("n"), enough * F.col("n") + FIRST_FEW)) & alike)
            .withColumn("share", F.col("covered") / F.col("n"))
            .groupBy("doc_id", "content", "item_id")
            .agg(F.max_by(F.struct("share", "first_word", "last_word", altered.alias("altered")),
                          F.struct("share", "near.one_shift", -F.col("first_word"))).alias("best"))
            .select("doc_id", "content", "item_id", "best.*"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("content").alias("_content")).distinct()
    rows = pack(docs, "doc_id", "text")
    return unpack(rows.join(leaked, rows["doc_id"].eqNullSafe(F.col("_id"))
                            & (content_hash(rows["text"]) == F.col("_content")), "left_anti"), docs)


def leak_report(spark, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, table(spark, data_dir, "benchmark").select("item_id", "text")).drop("content")
