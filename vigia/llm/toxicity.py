"""Score texts for toxicity with a string-kernel support vector machine.

Words are compared by the gapped three-letter subsequences they share, so an
insult with inserted, doubled or missing characters stays close to itself.
Landmark words chosen from labelled documents turn each sentence into a short
vector (Nystroem approximation); a linear SVM trained on sentences separates
them.  A document is as toxic as its worst sentence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.text import fold_is, table, utf8

# The classifier is fitted on at most so many labelled documents of each label.
SAMPLE = 2000
LANDMARKS = 80
DECAY = 0.7
SHARPNESS = 8
# Words less similar than this to every landmark count as plain.
_PLAIN = 0.6
_SPAN = 5
_PIECE = 20
_WORDS_KEPT = 100_000
_CHUNK = 200_000
_OFFSETS = [(a, a + b) for a in range(1, _SPAN) for b in range(1, _SPAN - a + 1)]
_SIGNS = bytes(c for c in range(128) if not chr(c).isalnum() and chr(c) not in "@$")
# Letters in alphabetical order, then digits and signs that stand in for letters.
_LETTERS = np.zeros(128, np.int32)
_LETTERS[np.arange(97, 123)] = np.arange(1, 27)
_LETTERS[[ord(c) for c in "013457@$"]] = [ord(c) - 96 for c in "oieastas"]


def _codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each lower-case word as numbers below 32, signs left out, and
    the word of each row: a long word takes several overlapping rows."""
    clean = [word.translate(None, _SIGNS).decode() for word in words]
    pieces, owner = clean, np.arange(len(words))
    if max(map(len, clean), default=0) > _PIECE:
        cut = [[w[i:i + _PIECE] for i in range(0, max(len(w) - _PIECE // 2, 1), _PIECE // 2)] for w in clean]
        pieces, owner = [piece for parts in cut for piece in parts], np.repeat(owner, [len(parts) for parts in cut])
    points = np.array(pieces, f"U{_PIECE + _SPAN}").view(np.uint32).reshape(len(pieces), -1).astype(np.int32)
    return np.where(points < 128, _LETTERS[np.minimum(points, 127)], 27 + points % 5), owner


def _triples(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every gapped triple of letters in each row, and its weight (0: none)."""
    first = codes[:, :_PIECE] << 10
    triples = [first + (codes[:, a:a + _PIECE] << 5) + codes[:, b:b + _PIECE] for a, b in _OFFSETS]
    weights = [(codes[:, b:b + _PIECE] > 0) * np.float32(DECAY ** (b - 2)) for _, b in _OFFSETS]
    weights = np.concatenate(weights, 1)
    return np.concatenate(triples, 1), weights / np.maximum(np.sqrt((weights ** 2).sum(1, keepdims=True)), 1e-6)


def subsequence_table(words: list[bytes]) -> np.ndarray:
    """Column j: the weight of every gapped triple in word j, at unit length."""
    triples, weights = _triples(_codes(words)[0])
    table_ = np.zeros((1 << 15, len(triples)), np.float32)
    np.add.at(table_, (triples, np.arange(len(triples))[:, None]), weights)
    return table_ / np.maximum(np.sqrt((table_ ** 2).sum(0)), 1e-6)


def similarities(words: list[bytes], landmarks: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Sharpened string kernel between words and the columns of a subsequence
    table, 0 for plain words.  ``highest`` holds the table's row maxima."""
    out = np.zeros((len(words), landmarks.shape[1]), np.float32)
    for start in range(0, len(words), 4096):
        codes, owner = _codes(words[start:start + 4096])
        triples, weights = _triples(codes)
        for row in np.flatnonzero((highest[triples] * weights).sum(1) > _PLAIN):
            near = np.minimum(weights[row] @ landmarks[triples[row]], 1)
            place = start + owner[row]
            out[place] = np.maximum(out[place], np.where(near > _PLAIN, near, 0) ** SHARPNESS)
    return out


class _Words(dict):
    """Words met so far.  Each has twice the number of its kernel vector (0:
    plain), plus one if it ends a sentence."""

    def __init__(self, landmarks):
        super().__init__()
        self.landmarks, self.highest = landmarks, landmarks.max(1)
        self.near = np.zeros((1, landmarks.shape[1]), np.float32)

    def add(self, words: set[bytes]) -> None:
        new = [word for word in words if word not in self]
        if new:
            near = similarities(new, self.landmarks, self.highest)
            telling = near.any(1)
            numbers = np.where(telling, len(self.near) - 1 + np.cumsum(telling), 0)
            self.near = np.concatenate([self.near, near[telling]])
            self.update(zip(new, (2 * numbers + [w[-1:] in b".!?" for w in new]).tolist()))


def sentence_vectors(words: list[bytes], known: _Words) -> np.ndarray:
    """For each sentence, the best similarity of its words to each landmark;
    sentences of plain words share one row of zeros."""
    at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    telling = np.flatnonzero(at > 1)
    if not len(telling):
        return known.near[:1]
    sentence = (np.cumsum(at & 1) - (at & 1))[telling]
    starts = np.flatnonzero(np.diff(sentence, prepend=-1))
    return np.concatenate([known.near[:1], np.maximum.reduceat(known.near[at[telling] >> 1], starts)])


def _landmarks(texts: list[list[bytes]], toxic: np.ndarray) -> list[bytes]:
    """Words that most often occur under the toxic label and hardly without."""
    held = [Counter(), Counter()]
    for words, label in zip(texts, toxic):
        held[int(label)].update({w.translate(None, _SIGNS) for w in words})
    clean, bad = (max((toxic == label).sum(), 1) for label in (0, 1))

    def telling(word):
        return held[1][word] * np.log((held[1][word] / bad) / ((held[0][word] + 0.5) / clean))

    ranked = sorted((w for w in held[1] if len(w) > 2), key=lambda w: (-telling(w), w))
    return [w for w in ranked[:LANDMARKS] if telling(w) > 0]


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear SVM with squared hinge loss, by accelerated gradient descent;
    the last weight is the bias."""
    x = np.c_[x, np.ones(len(x))]
    step = 1 / (2 * np.linalg.norm(x * np.sqrt(cost)[:, None], 2) ** 2 + 1)
    w, ahead = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for i in range(400):
        slack = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - step * (1e-3 * ahead - 2 * x.T @ (cost * y * slack))
        ahead, w = new + i / (i + 3) * (new - w), new
    return w


def fit(texts: list[bytes], toxic: np.ndarray) -> dict:
    """Train on labelled texts.  Every sentence of a clean text is clean; of a
    toxic text the sentence that looks worst so far is toxic."""
    split = [text.lower().split() for text in texts]
    words = _landmarks(split, toxic) or [b"none"]
    table_ = subsequence_table(words)
    known = _Words(table_)
    known.add(set().union(*split))
    values, vectors = np.linalg.eigh(similarities(words, table_, known.highest).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    per_text = [sentence_vectors(w, known) @ root for w in split]
    clean = [v for v, label in zip(per_text, toxic) if not label]
    w = np.r_[root @ np.ones(len(words)), 0.0]
    for _ in range(3):
        worst = [v[np.argmax(v @ w[:-1])] for v, label in zip(per_text, toxic) if label]
        if not worst or not clean:
            w = np.r_[np.zeros(len(words)), -1.0]
            break
        x = np.concatenate([*clean, np.stack(worst)])
        y = np.r_[-np.ones(len(x) - len(worst)), np.ones(len(worst))]
        w = _svm(x, y, np.where(y > 0, 1 / len(worst), 1 / (len(x) - len(worst))) * 100)
    margins = np.array([(v @ w[:-1]).max() + w[-1] for v in per_text])
    return {"landmarks": table_, "weights": root @ w[:-1], "bias": w[-1], **_calibrate(margins, toxic)}


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> dict:
    """Logistic curve from margin to probability."""
    slope, shift = 2.0, 0.0
    for _ in range(500 if 0 < toxic.sum() < len(toxic) else 0):
        off = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30))) - toxic
        slope, shift = max(slope - (off * margins).mean() - 1e-3 * (slope - 2), 0.1), shift - off.mean()
    return {"slope": slope, "shift": shift}


def toxicity(text: Column, model: dict) -> Column:
    """Score between 0 and 1; a null or empty text scores as one without words."""

    def margins(known, texts):
        known.add(set().union(*texts))
        return [(sentence_vectors(words, known) @ model["weights"]).max() + model["bias"] for words in texts]

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Words(model["landmarks"])
        for batch in batches:
            found, texts, size = [], [], 0
            for value in batch:
                texts.append(utf8(value).lower().split())
                size += len(texts[-1])
                if size > _CHUNK:
                    found += margins(known, texts)
                    texts, size = [], 0
                    if len(known) > _WORDS_KEPT:
                        known = _Words(model["landmarks"])
            found += margins(known, texts) if texts else []
            yield pa.array(1 / (1 + np.exp(-np.clip(model["slope"] * np.array(found) + model["shift"], -30, 30))))

    return score(text)


def train_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict:
    """Fit on at most ``sample`` documents of each label (``doc_id``, ``toxic``)
    outside the held-out fold, chosen by a hash of the id."""
    usable = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~fold_is(F.col("doc_id"), 5, 0))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    # At most twice the sample.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return fit([(row["text"] or "").encode() for row in rows], np.array([row["toxic"] for row in rows], int))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return docs.where(toxicity(F.col("text"), train_model(docs, labels)) < threshold)


def toxicity_report(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_model(docs, table(spark, data_dir, "labels"))
    return (docs.select("doc_id", fold_is(F.col("doc_id"), 5, 0).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
