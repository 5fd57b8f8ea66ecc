"""Language identification by averaged subword embeddings and a linear softmax.

A subword is a run of two to four bytes of a text in lower case, hashed to a
table of embeddings.  A text is the mean of its subwords' embeddings, and a
linear layer with softmax names the language.  Both are trained together by
stochastic gradient descent.  As the mean and the layer are linear, each
subword's share in every language's score is worked out once; a text costs one
lookup for each subword and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.llm.samples import held_out, sample
from qualivault.llm.words import LOWER, Texts, text_slices

UNKNOWN = "und"
BUCKETS = 1 << 14
SIZES = (2, 3, 4)
DIMENSIONS = 16
SAMPLE_ROWS = 1000
PRECISION = 0.99
_SPREAD = np.uint32(0x9E3779B1)
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def subwords(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: the bucket of every subword, and how many begin before each byte."""
    data = LOWER[texts.data].astype(np.uint32)
    rest = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(len(data))
    key = data.copy()
    for size in range(2, max(SIZES) + 1):
        key[:len(data) - size + 1] |= data[size - 1:] << np.uint32(8 * (size - 1)) if len(data) >= size else np.uint32(0)
        if size in SIZES:
            fits = rest >= size
            bucket = ((key[fits] ^ np.uint32(size * 0x01000193)) * _SPREAD) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            yield bucket, np.concatenate([[0], np.cumsum(fits)])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's subwords as bytes: bucket and share in the text, as 32-bit numbers."""
    for batch in batches:
        packed = []
        for texts in text_slices(batch["text"]):
            found = list(subwords(texts))
            for row in range(texts.n_rows):
                a, b = texts.offsets[row], texts.offsets[row + 1]
                count = np.bincount(np.concatenate([bucket[before[a]:before[b]] for bucket, before in found]).astype(np.int64), minlength=1)
                at = np.flatnonzero(count)
                packed.append(at.astype("<i4").tobytes() + (count[at] / max(count.sum(), 1)).astype("<f4").tobytes())
        if packed:
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(packed, pa.binary())], names=["lang", "subwords"])


class Model(NamedTuple):
    languages: list[str]
    shares: np.ndarray  # of each bucket in each language's score
    bias: np.ndarray
    accept: float  # least score of an accepted prediction

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        logits = means + self.bias
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def fit(rows: list[tuple[str, bytes]], epochs: int = 12, batch: int = 32, rate: float = 8.0, seed: int = 3) -> Model:
    """Trains on four fifths of the rows; the others set the temperature and the least accepted score."""
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    rng = np.random.default_rng(seed)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    truth = np.array([languages.index(lang) for lang, _ in rows])

    def dense(part: list[tuple[str, bytes]]) -> np.ndarray:
        x = np.zeros((len(part), BUCKETS), np.float32)
        for line, (_, packed) in zip(x, part):
            half = len(packed) // 2
            line[np.frombuffer(packed[:half], "<i4")] = np.frombuffer(packed[half:], "<f4")
        return x

    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    n_train = max(1, len(rows) * 4 // 5)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for first in range(0, n_train, batch):
            mine = slice(first, min(first + batch, n_train))
            x = dense(rows[mine])
            mean = x @ embedding
            error = Model(languages, embedding, bias, 0).probabilities(mean @ layer).astype(np.float32)
            error[np.arange(len(x)), truth[mine]] -= 1
            error /= len(x)
            back = error @ layer.T
            layer -= step * 0.1 * mean.T @ error
            bias -= step * 0.1 * error.sum(0)
            embedding -= step * 10 * x.T @ back
    shares, rest = embedding @ layer, slice(n_train, None) if len(rows) > n_train else slice(0, None)
    means = np.concatenate([dense(rows[rest][i:i + batch]) @ shares for i in range(0, len(rows[rest]), batch)])

    def loss(scale: float) -> float:
        p = Model(languages, shares, bias * scale, 0).probabilities(means * scale)
        return -float(np.log(p[np.arange(len(p)), truth[rest]] + 1e-9).mean())

    scale = min(2.0 ** np.arange(-4, 5), key=loss)
    p = Model(languages, shares, bias * scale, 0).probabilities(means * scale)
    order = np.argsort(-p.max(1))
    right = np.cumsum((p.argmax(1) == truth[rest])[order]) / np.arange(1, len(p) + 1)
    good = np.flatnonzero(right >= PRECISION)
    return Model(languages, (shares * scale).astype(np.float32), bias * scale, float(p.max(1)[order[good[-1]]]) if len(good) else 1.0)


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Model = model.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            if not batch.num_rows:
                continue
            best, top = [], []
            for texts in text_slices(batch["text"]):
                means, total = np.zeros((texts.n_rows, len(known.languages))), np.zeros(texts.n_rows)
                for bucket, before in subwords(texts):
                    edge = before[texts.offsets]
                    total += np.diff(edge)
                    for i in range(len(known.languages)):
                        means[:, i] += np.diff(np.concatenate([[0], np.cumsum(known.shares[:, i][bucket], dtype=np.float64)])[edge])
                letter = np.diff(np.concatenate([[0], np.cumsum(_IS_LETTER[texts.data])])[texts.offsets]) > 0
                for row in np.flatnonzero(~letter):
                    letter[row] = any(map(str.isalpha, texts.data[texts.offsets[row]:texts.offsets[row + 1]].tobytes().decode("utf-8", "replace")))
                letter &= len(known.languages) > 0
                p = known.probabilities(means / np.maximum(total, 1)[:, None]) if known.languages else np.zeros((texts.n_rows, 1))
                best.append(np.where(letter, p.argmax(1), len(names) - 1))
                top.append(np.where(letter, p.max(1), 0.0))
            score = np.concatenate(top)
            lang = names[np.concatenate(best)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(lang, pa.string()), pa.array(score), pa.array((score >= known.accept) & (lang != UNKNOWN))],
                                             names=["doc_id", "held_out", "lang_pred", "score", "accepted"])

    return run


def identify_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted`` of every document.

    The model learns from about ``sample_rows`` whole texts of each value of
    ``lang_col``, none of them held out; a prediction sees only the text.
    ``accepted`` is false where the score is below the one from which 99 % of
    the predictions on texts kept from training were right.

    A null text, and one without a letter, is ``und`` with score 0.  Null
    languages are not learned from; without any, all texts are ``und``.  Repeated
    rows get equal predictions, and a row without an id is predicted but not
    learned from.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    known = rows.where("doc_id is not null and text <> '' and lang is not null").where(~held_out(F.col("doc_id")))
    chosen = sample(known.select("doc_id", "lang"), "lang", sample_rows)
    picked = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("lang", "text").mapInArrow(_counts, "lang string, subwords binary")
    model = docs.sparkSession.sparkContext.broadcast(fit(sorted((r.lang, bytes(r.subwords)) for r in picked.collect())))
    return (rows.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
            .mapInArrow(_predict(model), "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean"))
