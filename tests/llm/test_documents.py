"""Corpus operators against brute force, on small documents made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from vigia.llm import copies, leaks, licenses, mixing, near, passages, secrets, tokens, toxicity

WORDS = [a + b for a in "ba de fi go lu mi no pa re su".split() for b in "lan dor ven mis tok".split()]
SCHEMA = "doc_id long, text string, source string, kept string, size string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, repeated rows, odd columns; invented secrets."""
    long = prose(1, 120)
    rows = [(1, long), (2, long.upper()), (3, long + " extra"), (4, prose(2, 60)), (5, None), (6, ""), (7, "   "),
            (8, "password: 'abcdefghijklmnop' é AKIA" + "Q" * 16 + " " + "0f" * 10), (9, "Under the MIT License. cc by-nc"),
            (None, prose(3, 50)), (4, prose(2, 60)), (10, prose(4, 30) + " " + long[:400] + " " + prose(5, 30))]
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 2}" if i != 6 else None, "x", "y") for i, t in rows], SCHEMA)


def test_exact_copies_keep_the_largest_id(docs):
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in copies.mark_copies(docs).collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (5, 6, 2, False), (4, 4, 2, True), (None, None, 1, True)} <= found
    left = copies.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == 9 and {r["kept"] for r in left.collect()} == {"x"}


def test_fingerprints_survive_coding():
    for n in (1, 2, 500):
        values = np.unique(np.random.default_rng(n).integers(0, 1 << 40, n))
        assert copies.decode(len(values), *copies.encode(values)).tolist() == values.tolist()


def test_near_groups_match_all_pairs(spark):
    base = [prose(s, 80).split() for s in range(4)]
    texts = {i: " ".join(random.Random(i).choice(WORDS) if random.Random(i * 999 + k).random() < (i % 7) / 60 else w
                         for k, w in enumerate(base[i % 4])) for i in range(60)}
    texts |= {100: "", 101: "alone", 102: "alone"}
    sets = {i: set(zip(t.split(), t.split()[1:])) or set(t.split()) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = near.near_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == root
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_sketches_hide_no_pair_of_just_the_least_similarity(spark):
    def side(values):
        values = np.unique(values)
        bins, sketch = near._odd_sketch(values)
        return len(values), bins, sketch.tolist()

    draw, rows = np.random.default_rng(3), []
    for size in (1, 5, 40, 160, 1000, 20_000):
        for own in np.linspace(0, size // 5, 20).astype(int):
            all_of_both = draw.integers(1, 1 << 64, size, dtype=np.uint64)
            common = size - size // 5
            rows.append((side(all_of_both[:common + own]), side(np.r_[all_of_both[:common], all_of_both[common + own:]])))
        rows.append((side(all_of_both), side(all_of_both)))
    kind = "struct<n:bigint,bins:bigint,sketch:array<bigint>>"
    pairs = spark.createDataFrame(rows, f"a {kind}, b {kind}")
    assert pairs.where(near._may_link(pairs["a"], pairs["b"], 80)).count() == len(rows)


def test_secrets_and_their_places(docs):
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]]
             for r in secrets.find_secrets(docs).collect()}
    assert found[8] == [("assign", 0, 28 - 1), ("access", 31, 51), ("hex", 52, 72)] and found[5] == found[1] == []
    assert secrets.trigram_query("[0-9a-f]+") is None
    assert secrets.trigram_query("(?i:abcd|xyz)+[0-9]") == ("or", (("and", ("abc", "bcd")), "xyz"))


def test_licenses(docs):
    found = {r["doc_id"]: (r["n_words"], r["base_labels"], r["score"]) for r in licenses.find_licenses(docs).collect()}
    assert found[9] == (7, ["cc-by-nc", "mit"], 1.0) and found[5] == (0, [], 0.0)


def test_each_licence_of_a_text_is_found(spark):
    (mit, bsd), gpl = [licenses.TEMPLATES[i][1] for i in (0, 3)], next(
        wording for label, wording, _ in licenses.TEMPLATES if label == "gpl")
    docs = spark.createDataFrame([(1, f"{mit}. {bsd}."), (2, f"{mit}. {gpl}. {bsd}."), (3, bsd)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.find_licenses(docs).collect()}
    assert found == {1: ["bsd", "mit"], 2: ["bsd", "gpl", "mit"], 3: ["bsd"]}


# Opening words of well-known licence notices.
NOTICES = {
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc": "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
           "any later version.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation; either version 2.1 of the License.",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
            "General Public License as published by the Free Software Foundation, either version 3 of the License.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:",
    "mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
           'documentation files (the "Software"), to deal in the Software without restriction, including without limitation',
    "apache-2": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                'compliance with the License.',
}


def test_every_notice_gets_its_own_label_only(spark):
    rows = [(label, f"{prose(1, 20)}\n{notice}\n{prose(2, 20)}", 1) for label, notice in NOTICES.items()]
    docs = spark.createDataFrame([*rows, ("", prose(3, 90), 1), ("", None, 1)], "label string, text string, hits int")
    assert {(r["label"], ",".join(r["labels"])) for r in licenses.find_licenses(docs).collect()} == {(x, x) for x in (*NOTICES, "")}


def test_long_lists_and_many_rules_of_secrets(spark):
    # Made-up checksums and token names.
    text = "\n".join(f"{i:064x}" for i in range(5000))
    rules = (*secrets.RULES, *(secrets.Rule(f"rule{i}", f"{a}{b}key{i}=[a-z]+") for i, (a, b) in enumerate(
        (a, b) for a in WORDS[:10] for b in WORDS[10:15])))
    docs = spark.createDataFrame([(text, "a"), (f"x {WORDS[9]}{WORDS[14]}key49=abc", "b"), (None, "c")], "text string, _own string")
    found = {r["_own"]: r["secrets"] for r in secrets.find_secrets(docs, rules).collect()}
    assert [s["start"] for s in found["a"]] == list(range(0, 5000 * 65, 65)) and found["c"] == []
    assert [s["kind"] for s in found["b"]] == ["rule49"] and found["b"][0]["start"] == 2


def test_piece_counts_match_greedy_search(spark):
    pieces = [bytes([b]) for b in range(256)] + [b" a", b" ab", b"abc", b"bcd", b"cde", b" abcdex", b"dex", b"ca"]

    def greedy(text):
        n = 0
        while text:
            text = text[max(len(p) for p in pieces if text.startswith(p)):]
            n += 1
        return n

    automaton = tokens.PieceCounter(pieces)
    for seed in range(300):
        text = b" " + "".join(random.Random(seed).choices("abcdex", k=seed % 20)).encode()
        assert automaton.count(text) == greedy(text)
    counted = spark.createDataFrame([(None,), ("",), ("ab ab",)], "text string").select(tokens.piece_count("text", pieces))
    assert [r[0] for r in counted.collect()] == [0, 0, 2]


def test_mix_meets_targets_and_repeats_itself(docs):
    rows = mixing.mix_sources(docs).collect()
    assert rows == mixing.mix_sources(docs).collect() or sorted(map(str, rows)) == sorted(
        map(str, mixing.mix_sources(docs).collect()))
    assert all(r["taken"] <= 2 * r["size"] for r in rows) and {r["kept"] for r in rows} == {"x"}
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_repeated_passages_keep_their_first_place(spark):
    passage = ". ".join(prose(s, 9) for s in range(8)) + "."
    docs = spark.createDataFrame([(1, passage), (2, f"Before it.\n{passage}\nAfter it."), (3, prose(50, 40)), (4, None)],
                                 "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert [(r["doc_id"], r["kept_in"]) for r in found] == [(2, [1])] and found[0]["words"] == 72
    left = {r["doc_id"]: r for r in passages.drop_passages(docs).collect()}
    assert re.sub(r"\s+", " ", left[2]["text"]) == "Before it. After it." and left[1]["text"] == passage
    assert [tuple(s) for s in left[2]["removed"]] == [(found[0]["start"], found[0]["end"])]


def test_repeated_lists_of_short_lines_are_passages(spark):
    lines = "\n".join(prose(1, 60).split())
    docs = spark.createDataFrame([(1, lines), (2, lines), (3, f"other\nlines\n{lines}\nfollow\nhere"), (4, "0\n" * 50),
                                  (5, "\n".join(prose(9, 60).split()))], "doc_id long, text string")
    found = {r["doc_id"]: (r["start"], r["end"], r["words"], r["kept_in"]) for r in passages.repeated_passages(docs).collect()}
    assert found == {2: (0, len(lines), 60, [1]), 3: (12, 12 + len(lines), 60, [1]), 4: (40, 99, 30, [4])}


def test_leaked_questions_with_other_values(spark):
    asked = "a farmer called Ana packs 12 crates of pears and 7 kg of plums before Ana drives to the market with 12 crates"
    other = asked.replace("Ana", "Rui").replace("12", "40")
    mixed = asked.replace("12", "40", 1)
    docs = spark.createDataFrame([(1, f"{prose(1, 30)} {asked} {prose(2, 30)}"), (2, f"{prose(3, 9)} {other}"),
                                  (3, mixed), (4, prose(4, 90)), (5, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["altered"] for r in leaks.find_leaks(
        docs, spark.createDataFrame([(7, asked), (8, ""), (9, None)], "item_id long, text string")).collect()}
    assert found == {1: False, 2: True, 3: True}


def test_edited_and_short_questions_are_leaks(spark):
    asked = {1: "the baker Maria sells 2 loaves and 2 buns then counts how many coins remain",
             2: "what is the capital of peru", 3: "add 1 2 3 4 5 6 7 8 9 10 11 12",
             4: "why"}
    texts = {1: asked[1].replace("Maria", "Anna Lee"), 2: asked[1].replace("then", "and later"),
             3: asked[1].replace("counts", "checks"), 4: asked[1].replace("2 loaves and 2", "3 loaves and 5"),
             5: f"{prose(1, 20)} What is the capital of Peru? {prose(2, 20)}", 6: asked[3], 7: asked[3].replace("12", "13"),
             8: "why does the baker sell 2 loaves and count how many hours remain", 9: prose(3, 60)}
    found = leaks.find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                             spark.createDataFrame(list(asked.items()), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 3)}


def test_toxicity_tolerates_inserted_characters():
    clean = [prose(s, 40).encode() for s in range(60)]
    rude = [f"{prose(s, 20)} grumblewort. {prose(s + 1, 20)}".encode() for s in range(60, 100)]
    model = toxicity.fit(clean + rude, np.array([0] * 60 + [1] * 40))
    known = toxicity._Words(model["landmarks"])

    def score(text):
        words = text.encode().split()
        known.add(set(words))
        margin = (toxicity.sentence_vectors(words, known) @ model["weights"]).max() + model["bias"]
        return 1 / (1 + np.exp(-model["slope"] * margin - model["shift"]))

    assert score("a grumblewort") > 0.5 and score("a grum.ble-wort") > 0.5
    assert score("a grumbxlewort") > score("a plain word") and score(prose(7, 30)) < 0.5 and score("") < 0.5


def test_pipeline_keeps_any_columns(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(150)
    odd = docs.selectExpr("*", "'x' AS _id", "'y' AS _content", "'z' AS removed", "1 AS _digest")
    odd.unionByName(odd.limit(3)).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(odd.columns) < set(mixed.columns) and 0 < mixed.count() <= 150
    assert {tuple(r) for r in mixed.select("_id", "_content", "removed", "_digest").distinct().collect()} == {("x", "y", "z", 1)}


def test_pipeline_stages_get_few_texts_at_once(spark, tmp_path, monkeypatch):
    def sizes(spark, docs, data_dir):
        return docs.coalesce(1).select("text").mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [batch.num_rows]}) for batch in batches), "n long")

    spark.range(4000).selectExpr("id AS doc_id", "'x' AS text").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    found = [row["n"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) == 4000 and max(found) <= corpus_pipeline.TEXTS_AT_ONCE
