"""Text quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one for each feature, and one for each pair
of features that explains what the single ones leave over.  Shallow trees are
boosted in turn, feature by feature, each on the bins of its feature, and add up
to the tables.  A score is the sum of the bins that a text falls in, so every
table can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.llm.frames import filtered, keep
from qualivault.llm.samples import held_out, sample
from qualivault.llm.words import BYTES, LOWER, SPACED, split_words, text_slices, word_hashes

FEATURES = ["words", "word_length", "upper_share", "symbol_share", "digit_share", "symbol_end_share", "bare_share", "repeat_share", "distinct_share", "words_per_line"]
THRESHOLD = 0.3
SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6

_UPPER = (BYTES >= 0x41) & (BYTES <= 0x5A)
_DIGIT = (BYTES >= 0x30) & (BYTES <= 0x39)
_ALNUM = _UPPER | _DIGIT | ((BYTES >= 0x61) & (BYTES <= 0x7A)) | (BYTES >= 0x80)
_SENTENCE = np.isin(BYTES, [ord(c) for c in ".,;:?'\"()-"])
_SYMBOL = SPACED & ~_ALNUM & ~_SENTENCE


def text_features(column: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for every text; null and empty texts are all zero."""
    out = []
    for texts in text_slices(column):
        words, n_rows = split_words(texts, SPACED), texts.n_rows
        n = np.diff(words.of_row)
        many, size = np.maximum(n, 1), np.maximum(np.diff(texts.offsets), 1)

        def share_of_bytes(kind: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(kind[texts.data])])[texts.offsets]) / size

        def share_of_words(hit: np.ndarray) -> np.ndarray:
            return np.bincount(words.row[hit], minlength=n_rows) / many

        h = word_hashes(texts, words, LOWER)
        order = np.lexsort((h, words.row))
        new = np.ones(len(h), bool)
        new[1:] = (h[order][1:] != h[order][:-1]) | (words.row[order][1:] != words.row[order][:-1])
        again = np.zeros(len(h), bool)
        again[1:] = (h[1:] == h[:-1]) & (words.row[1:] == words.row[:-1])
        letters = np.concatenate([[0], np.cumsum(_ALNUM[texts.data])])
        last = texts.data[words.end - 1] if len(h) else np.zeros(0, np.uint8)
        lines = share_of_bytes(BYTES == 0x0A) * size + 1
        out.append(np.stack([
            np.log1p(n), np.bincount(words.row, words.end - words.start, n_rows) / many, share_of_bytes(_UPPER), share_of_bytes(_SYMBOL),
            share_of_bytes(_DIGIT), share_of_words(_SYMBOL[last]), share_of_words(letters[words.end] == letters[words.start]), share_of_words(again),
            share_of_words(new[np.argsort(order)]) if len(h) else np.zeros(n_rows), np.log1p(n / lines)], axis=1))
    return np.concatenate(out) if out else np.zeros((0, len(FEATURES)))


class Model(NamedTuple):
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(x), self.base)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, i], "right")]
        small = [np.searchsorted(edges, x[:, i], "right") for i, edges in enumerate(self.pair_edges)]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[small[i], small[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.arange(1, bins) / bins))


def shallow_tree(grad: np.ndarray, hess: np.ndarray, leaves: int = 4, ridge: float = 1.0) -> np.ndarray:
    """Values of a tree with few leaves over ordered bins, from each bin's sums of gradient and curvature."""
    g, h = np.concatenate([[0], np.cumsum(grad)]), np.concatenate([[0], np.cumsum(hess)])
    cuts = [0, len(grad)]
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + ridge)
    while len(cuts) <= leaves:
        best = (1e-9, 0)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                mid = np.arange(a + 1, b)
                more = gain(a, mid) + gain(mid, b) - gain(a, b)
                best = max(best, (float(more.max()), int(mid[more.argmax()])))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (h[b] - h[a] + ridge)) for a, b in zip(cuts, cuts[1:])])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 0.15) -> Model:
    """Boosts the tables of single features in turn, then those of the pairs that explain most of the rest."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    if not len(y):
        return Model(base, [], [], [], [], [])
    total = np.full(len(y), base)

    def sums(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, y - p, size), np.bincount(bins, p * (1 - p), size)

    edges = [_edges(c, BINS) for c in x.T]
    bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    for _ in range(rounds):
        for table, b in zip(tables, bins):
            step = rate * shallow_tree(*sums(b, len(table)))
            table += step
            total += step[b]
    pair_edges = [_edges(c, PAIR_BINS) for c in x.T]
    small = [np.searchsorted(e, c, "right") for e, c in zip(pair_edges, x.T)]

    def cell(i: int, j: int) -> np.ndarray:
        return small[i] * (len(pair_edges[j]) + 1) + small[j]

    def gain(pair: tuple[int, int]) -> float:
        g, h = sums(cell(*pair), (len(pair_edges[pair[0]]) + 1) * (len(pair_edges[pair[1]]) + 1))
        return float((g**2 / (h + 1)).sum())

    pairs = sorted(combinations(range(x.shape[1]), 2), key=gain, reverse=True)[:PAIRS]
    pair_tables = [np.zeros((len(pair_edges[i]) + 1, len(pair_edges[j]) + 1)) for i, j in pairs]
    for _ in range(rounds // 4):
        for (i, j), table in zip(pairs, pair_tables):
            g, h = (s.reshape(table.shape) for s in sums(cell(i, j), table.size))
            # the first feature's tree, and in each of its leaves one of the second
            rows = shallow_tree(g.sum(1), h.sum(1), leaves=2)
            for leaf in np.unique(rows):
                mine = rows == leaf
                table[mine] += (step := rate * shallow_tree(g[mine].sum(0), h[mine].sum(0), leaves=2))
                hit = mine[small[i]]
                total[hit] += step[small[j][hit]]
    return Model(base, edges, tables, pair_edges, pairs, pair_tables)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = text_features(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in x.T)], names=["doc_id", *FEATURES])


def _scores(model, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch[f].to_numpy() for f in FEATURES], axis=1)
            score = model.value.score(x)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                                             names=["doc_id", "held_out", "score", "predicted"])

    return run


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return keep(rows.mapInArrow(_features, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)))


def _labelled(rows: DataFrame, labels: DataFrame, id_col: str, quality_col: str) -> DataFrame:
    """Rows with a label that are not held out, and their ``quality``."""
    marks = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(quality_col).cast("int").alias("quality")).where("quality in (0, 1)")
    return rows.where(~held_out(F.col("doc_id"))).join(marks, "doc_id")


def learn(features: DataFrame, labels: DataFrame, id_col: str, quality_col: str, sample_rows: int) -> Model:
    """The model, from a bounded sample of the labelled documents that are not held out."""
    known = _labelled(features, labels, id_col, quality_col)
    learned = np.array([list(r) for r in sample(known, "quality", sample_rows).select(*FEATURES, "quality").collect()], float).reshape(-1, len(FEATURES) + 1)
    learned = learned[np.lexsort(learned.T)]
    return fit(learned[:, :-1], learned[:, -1])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality",
                  threshold: float = THRESHOLD, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) of every document.

    The model is fitted on at most about ``sample_rows`` labelled documents for each
    label, none of them held out; only the text is an input.

    Null and empty texts are scored as texts without words.  Repeated rows are
    scored alike, and a row without an id is scored but never learned from.
    Null labels are ignored; without labels every score is 0.5.  Other columns
    are ignored.
    """
    features = _rows(docs, id_col, text_col)
    model = docs.sparkSession.sparkContext.broadcast(learn(features, labels, id_col, quality_col, sample_rows))
    return (features.withColumn("held_out", held_out(F.col("doc_id")))
            .mapInArrow(_scores(model, threshold), "doc_id long, held_out boolean, score double, predicted int"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality",
                   threshold: float = THRESHOLD, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that ``score_quality`` predicts to be good, with all their columns."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # the sample is drawn from ids alone, so only its own texts are worked on before all are scored
    ids = sample(_labelled(rows.select("doc_id"), labels, id_col, quality_col), "quality", sample_rows).select("doc_id").distinct()
    chosen = _rows(rows.join(F.broadcast(keep(ids)), "doc_id", "left_semi"), "doc_id", "text")
    model = docs.sparkSession.sparkContext.broadcast(learn(chosen, labels, id_col, quality_col, sample_rows))
    return filtered(docs, text_col, lambda texts: model.value.score(text_features(texts)) >= threshold)
