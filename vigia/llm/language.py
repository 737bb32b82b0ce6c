"""Identify the language of a text, word by word.

A word the model knows counts with its log frequency in each language.  An
unseen word falls back to its character n-grams: the longest that are known in
some language speak for it, and only if there are none do shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.text import fold_is, letter_runs, portions, table, utf8
from vigia.session import stored

# Lengths of n-grams, longest first; 0 stands for whole words.
SIZES = (4, 3, 2, 1)
# The model holds the most frequent words, and as many n-grams of each length.
# It takes 4 bytes for each of them and each language.
ENTRIES = 50_000
UNKNOWN = "und"
# Longer runs of letters, as in scripts without spaces, count as several words.
_LONGEST = 30
_CACHED = 200_000
_LETTER = re.compile(r"[^\W\d_]")


def _parts(word: str) -> list[str]:
    return [word[i:i + _LONGEST] for i in range(0, len(word), _LONGEST)]


def _grams(word: str, size: int) -> list[str]:
    """n-grams of a word, a space marking where it begins and ends."""
    padded = f" {word} "
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def _texts(values: pa.Array) -> list[bytes]:
    return [utf8(value).decode().lower().encode() for value in values]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in portions(whole, whole["text"])):
        lang = batch["lang"].dictionary_encode()
        text, code, words = letter_runs(_texts(batch["text"]))
        size = max(len(words), 1)
        used, n = np.unique(lang.indices.to_numpy()[text].astype(np.int64) * size + code, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(used // size)), words.take(pa.array(used % size)).cast(pa.string()), pa.array(n)],
            ["lang", "word", "n"])


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (size 0) and of their n-grams, from counted words."""
    for batch in batches:
        found = defaultdict(Counter)
        for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "word", "n"))):
            for part in _parts(word):
                found[lang, 0][part] += n
                for size in SIZES:
                    counts = found[lang, size]
                    for gram in _grams(part, size):
                        counts[gram] += n
        rows = [(lang, size, entry, n) for (lang, size), counts in found.items() for entry, n in counts.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in
             zip(zip(*rows) if rows else [[]] * 4, (pa.string(), pa.int32(), pa.string(), pa.int64()))],
            ["lang", "size", "entry", "n"])


def train_model(docs: DataFrame, entries: int = ENTRIES) -> dict:
    """Count the words of all ``docs`` (``lang``, ``text``; rows without a language are
    left out) and keep the ``entries`` most frequent ones of each length.

    An entry ranks by its greatest share in any language, so rare languages keep theirs.
    """
    words = (docs.where("lang IS NOT NULL").select("lang", "text").mapInArrow(_count_words, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    counts = stored(words.mapInArrow(_count_entries, "lang string, size int, entry string, n long")
                    .groupBy("lang", "size", "entry").agg(F.sum("n").alias("n")), "language-counts")
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    langs = sorted(row["lang"] for row in docs.where("lang IS NOT NULL").select("lang").distinct().collect())
    found = {(row["lang"], row["size"]): row for row in totals.collect()}
    shares = (counts.join(totals, ["lang", "size"]).groupBy("size", "entry")
              .agg(F.max(F.col("n") / F.col("total")).alias("share"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n")))
    model = {"langs": langs}
    for size in (0, *SIZES):
        rows = shares.where(F.col("size") == size).orderBy(F.desc("share"), "entry").limit(entries).collect()
        n = np.array([[row["n"].get(lang, 0) for lang in langs] for row in rows], float).reshape(len(rows), len(langs))
        whole = np.array([found[lang, size]["total"] + found[lang, size]["kinds"] / 2 if (lang, size) in found else 1
                          for lang in langs])
        model[size] = {row["entry"]: i for i, row in enumerate(rows)}, np.log((n + 0.5) / whole).astype(np.float32)
    return model


def word_evidence(word: str, model: dict) -> np.ndarray:
    """Log frequency of one lower-case word in each language; 0 if nothing of it is known."""
    known, logs = model[0]
    if word in known:
        return logs[known[word]]
    for size in SIZES:
        known, logs = model[size]
        at = [known[gram] for gram in _grams(word, size) if gram != " " and gram in known]
        if at:
            return logs[at].mean(0)
    return np.zeros(len(model["langs"]), np.float32)


def _predict(texts: list[bytes], model: dict, cache: dict) -> tuple[np.ndarray, np.ndarray]:
    """Best language of each text and its probability, its words weighing less the more there are."""
    owner, code, words = letter_runs(texts)
    vectors = np.zeros((len(words), len(model["langs"])), np.float32)
    for i, word in enumerate(words.to_pylist()):
        if word not in cache:
            cache[word] = np.sum([word_evidence(part, model) for part in _parts(word)], 0)
        vectors[i] = cache[word]
    total = np.stack([np.bincount(owner, column[code], len(texts)) for column in vectors.T], 1)
    total = total / np.sqrt(np.maximum(np.bincount(owner, minlength=len(texts)), 1))[:, None]
    odds = np.exp(total - total.max(1, keepdims=True))
    return odds.argmax(1), 1 / odds.sum(1)


def language(text: Column, model: dict) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1).  A null text, one without a
    letter, and any text if no language was learned are ``und`` with score 0.
    Ties go to the first language by code point."""

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = {}
        for batch in batches:
            names, score = [], []
            for part in portions(batch, batch):
                texts = _texts(part)
                lettered = [bool(model["langs"] and _LETTER.search(text.decode())) for text in texts]
                if len(cache) > _CACHED:
                    cache = {}
                best, sure = _predict(texts, model, cache) if any(lettered) else ([0] * len(texts), [0.0] * len(texts))
                names += [model["langs"][b] if known else UNKNOWN for b, known in zip(best, lettered)]
                score += [float(s) if known else 0.0 for s, known in zip(sure, lettered)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    return identify(text)


def language_report(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = fold_is(F.col("doc_id"), 4, 2)
    model = train_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))
