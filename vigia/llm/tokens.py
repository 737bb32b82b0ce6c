"""Count word pieces of texts with a linear longest-match automaton.

Greedy longest-match tokenisation needs no backtracking when the vocabulary
trie has failure links (Song et al., "Fast WordPiece Tokenization", 2021): a
node's link leads to the state after the longest pieces that the text so far
ends in have been popped.  Only their number matters here, so each link stores
that count and no piece is ever built.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.text import table, utf8

VOCABULARY = "byte_bpe_50k.tiktoken"
_KNOWN_WORDS = 1_000_000


def read_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of a vocabulary file, one base64 piece and its rank a line.
    Default: the byte-level vocabulary in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """The automaton.  Its vocabulary must hold every single byte, so that any
    text splits into pieces."""

    def __init__(self, pieces: list[bytes]):
        self.child: dict[int, int] = {}
        size = 1
        for piece in pieces:
            node = 0
            for byte in piece:
                node = self.child.setdefault(node << 8 | byte, size)
                size += node == size
        self.link, self.popped = [0] * size, [0] * size
        self._fill(set(pieces), size)

    def _fill(self, whole, size):
        below = [[] for _ in range(size)]
        for key, node in self.child.items():
            below[key >> 8].append((key & 255, node))
        level = [(0, b"")]
        while level:
            deeper = []
            for parent, text in level:
                for byte, node in below[parent]:
                    name = text + bytes([byte])
                    if name in whole:
                        self.popped[node] = 1
                    else:
                        state, count = self.link[parent], self.popped[parent]
                        while (state << 8 | byte) not in self.child:
                            count += self.popped[state]
                            state = self.link[state]
                        self.link[node], self.popped[node] = self.child[state << 8 | byte], count
                    deeper.append((node, name))
            level = deeper

    def count(self, text: bytes) -> int:
        """Number of pieces that greedy longest match splits ``text`` into."""
        child, link, popped = self.child, self.link, self.popped
        state = total = 0
        for byte in text:
            while (following := child.get(state << 8 | byte)) is None:
                total += popped[state]
                state = link[state]
            state = following
        while state:
            total += popped[state]
            state = link[state]
        return total


def piece_count(text: Column, pieces: list[bytes]) -> Column:
    """Word pieces of each text: every white-space separated word, with a
    leading space, is split on its own.  Null and empty texts have none."""

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = PieceCounter(pieces)

        class Counts(dict):
            def __missing__(self, word):
                n = automaton.count(b" " + word)
                if len(self) < _KNOWN_WORDS:
                    self[word] = n
                return n

        known = Counts()
        for batch in batches:
            yield pa.array([sum(map(known.__getitem__, utf8(value).split())) for value in batch], pa.int64())

    return counted(text)


def token_counts(spark, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Characters and word pieces of every document, for sizing training runs."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       piece_count(F.col("text"), read_pieces(vocabulary)).alias("n_pieces"))
