"""Corpus operators against plain versions over whole small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from math import isclose
from zlib import crc32

from vigia.llm import copies


def _fold(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _rows(spark, folder, name="documents"):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_exact_copies(spark, odd):
    groups = defaultdict(list)
    rows = _rows(spark, odd)
    for row in rows:
        groups[_fold(row["text"])].append(row["doc_id"])
    wanted = []
    for row in rows:
        same = groups[_fold(row["text"])]
        keep = max((i for i in same if i is not None), default=None)
        wanted.append((row["doc_id"], keep, len(same), row["doc_id"] == keep,
                       hashlib.sha256(_fold(row["text"]).encode()).hexdigest()))
    assert sorted(map(tuple, copies.copy_report(spark, odd).collect()), key=repr) == sorted(wanted, key=repr)


def test_no_documents(spark, odd):
    none = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    assert copies.mark_copies(none).count() == 0
    assert copies.drop_copies(none).columns == none.columns
