"""Recognise software and content licences in documents.

Licence templates are indexed by word and position.  For each template whose key
phrase occurs, a document looks up the rarest of the template's words that it has
(highest inverse document frequency over all documents); where several of them
stand at the same distances as in the template, it carries that licence.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.text import pack, table, unpack
from vigia.session import cut_lineage

# Digits, letters and everything beyond ASCII.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence on their own.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Terms of a Creative Commons attribution licence and their label.
_ATTRIBUTION = {
    "": "cc-by", "noncommercial": "cc-by-nc", "sharealike": "cc-by-sa", "noderivatives": "cc-by-nd",
    "noncommercial sharealike": "cc-by-nc-sa", "noncommercial noderivatives": "cc-by-nc-nd",
}
_GNU = {"": "gpl", "lesser ": "lgpl", "affero ": "agpl"}


def _creative_commons(terms: str, label: str) -> tuple:
    name = f"attribution {terms}".strip()
    # What follows tells the licence from those with further terms.
    keys = tuple(f"{name} {after}" for after in ("1", "2", "3", "4", "international", "license", "unported"))
    return label, f"this work is licensed under a creative commons {name} 4 0 international license", keys


# Label, wording and key phrases: without one of them the wording proves nothing.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction",
     ("hereby granted free of charge",)),
    ("mit", "released under the mit license", ("mit license",)),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license", ("apache license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", ("source and binary forms",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", ("with or without fee",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ("mozilla public license",)),
    *((label, f"this work is licensed under the gnu {kind}general public license version 3", (f"gnu {kind}general public license",))
      for kind, label in _GNU.items()),
    *((label, f"you can redistribute it and or modify it under the terms of the gnu {kind}general public license as "
              "published by the free software foundation", (f"gnu {kind}general public license",))
      for kind, label in _GNU.items()),
    *(_creative_commons(terms, label) for terms, label in _ATTRIBUTION.items()),
)

# Too common in any prose to look up.
COMMON = frozenset("a and any are as by can except following for free in is it may met not of or person provided "
                   "that the this to use with without work you 0 2 3 4 v".split())
LOOKED_UP = 8
# Share of a template's indexed words (at least two) that must line up.
ENOUGH = 0.6


def _template_words() -> list[tuple[int, int, str]]:
    return [(number, at, word) for number, (_, wording, _) in enumerate(TEMPLATES)
            for at, word in enumerate(wording.split()) if word not in COMMON]


def _strings(values) -> Column:
    return F.array(*map(F.lit, values))


def _places(phrase: str) -> Column:
    """Word numbers (from 0) at which the words of ``phrase`` stand in a row."""
    first, *rest = phrase.split()

    def match(word, at):
        same = word == first
        for offset, other in enumerate(rest, 1):
            same = same & (F.get("_words", at + offset) == other)
        return F.when(same, at.cast("long"))

    found = F.array_compact(F.transform("_words", match))
    return F.when(F.array_contains("_words", rest[-1]) & F.array_contains("_words", first), found).otherwise(
        F.array().cast("array<bigint>"))


def license_words(docs: DataFrame) -> DataFrame:
    """One small row per document: word count, base phrase places, the
    positions of indexed licence words, and the key phrases present."""
    vocabulary = sorted({word for _, _, word in _template_words()})
    # lower() also folds letters beyond ASCII; they stay word characters, and no
    # phrase or template below holds a letter that one of them could turn into.
    words = docs.select(*docs.columns, F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(LICENSE_WORD), F.lit(0)).alias("_words")).drop("text")
    relevant = words.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_words", F.when(F.arrays_overlap("_words", _strings(sorted({*vocabulary, "cc"}))), F.col("_words"))
        .otherwise(F.array().cast("array<string>")))
    hits = F.filter(F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda hit: F.array_contains(_strings(vocabulary), hit["word"]))
    line = F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))
    proven = F.array_compact(F.array(*(
        F.when(reduce(or_, (F.contains(line, F.lit(f" {key} ")) for key in keys)), F.lit(number))
        for number, (_, _, keys) in enumerate(TEMPLATES))))
    places = F.map_from_arrays(_strings(BASE_PHRASES), F.array(*map(_places, BASE_PHRASES)))
    return relevant.select(*(c for c in docs.columns if c != "text"), "n_words", places.alias("places"),
                           hits.alias("hits"), proven.alias("proven"))


def word_weights(found: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every indexed licence word over all
    documents; as many entries as the templates have words."""
    total = found.count()
    seen = (found.select(F.explode(F.array_distinct("hits.word")).alias("word"))
            .groupBy("word").count().collect())
    return {row["word"]: math.log((total + 1) / (row["count"] + 0.5)) for row in seen}


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences of each document, without its text.

    Adds ``n_words``, ``places`` (base phrase to word numbers), ``labels``
    (sorted) and ``score``, the best share of a template's words that lines up
    or 1 for a base phrase; columns of these names are replaced.  A text without words has no labels and score 0.
    """
    given, docs = docs.drop("text"), pack(docs, "text")
    found = cut_lineage(license_words(docs).withColumn("_row", F.monotonically_increasing_id()))
    weights = word_weights(found)
    ranked = sorted(weights, key=lambda w: (-weights[w], w))
    spark = docs.sparkSession
    own = [{word for number, _, word in _template_words() if number == n} for n in range(len(TEMPLATES))]
    by_rarity = F.array(*(_strings([w for w in ranked if w in words] or [""]) for words in own))
    rarest = F.transform("proven", lambda t: F.struct(t.alias("template"), F.slice(F.filter(
        F.element_at(by_rarity, t + 1), lambda w: F.array_contains("_present", w)), 1, LOOKED_UP).alias("words")))
    looked_up = (found.where(F.size("proven") > 0).withColumn("_present", F.array_distinct("hits.word"))
                 .select("_row", "hits", F.explode(rarest).alias("own"))
                 .select("_row", F.col("own.template").alias("_template"), F.explode(F.filter(
                     "hits", lambda hit: F.array_contains("own.words", hit["word"]))).alias("hit")))
    index = spark.createDataFrame(_template_words(), "template int, place int, word string")
    # As many rows as the templates above have words.
    matched = (looked_up.join(F.broadcast(index), (F.col("hit.word") == index["word"]) & (F.col("_template") == index["template"]))
               .groupBy("_row", "template", (F.col("hit.at") - F.col("place")).alias("shift"))
               .agg(F.count_distinct("place").alias("aligned")))
    size = F.element_at(F.array(*(F.lit(min(len(words), LOOKED_UP)) for words in own)), F.col("template") + 1)
    share = F.least(F.col("aligned") / size, F.lit(1.0))
    label = F.element_at(_strings([label for label, _, _ in TEMPLATES]), F.col("template") + 1)
    labelled = (matched.where((share >= ENOUGH) & (F.col("aligned") >= 2))
                .groupBy("_row").agg(F.collect_set(label).alias("_more"), F.max(share).alias("_share")))
    base = F.array_sort(F.array_distinct(F.transform(
        F.filter(F.map_entries("places"), lambda e: F.size(e["value"]) > 0),
        lambda e: F.create_map(*(F.lit(x) for pair in BASE_PHRASES.items() for x in pair))[e["key"]])))
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("_more", F.array().cast("array<string>"))))
    score = F.when(F.size("base_labels") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0)))
    marked = found.join(labelled, "_row", "left").withColumn("base_labels", base).withColumns({"labels": labels, "score": score})
    return unpack(marked, given, "n_words", "places", "base_labels", "labels", "score")


def license_report(spark, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases."""
    found = find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    places = F.flatten(F.map_values("places"))
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
