"""Removal of benchmark passages from training texts.

The benchmark's word windows form a hash set that is sent to every executor, so
the documents are read once and never shuffled.  A hash that is found is compared
word by word before it counts.

What an executor holds is bounded: a benchmark of more than ``BLOCK_BYTES`` is
cut into blocks, the documents are read once for each, and the finds of all blocks
are put together by text.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualivault.llm.frames import filtered, keep
from qualivault.llm.words import ALPHANUMERIC, LOWER, fitting, split_words, text_slices, window_hashes, word_hashes

WINDOW = 13
SHARE = 0.05
BLOCK_BYTES = 16 << 20
PIECE_BYTES = 1 << 20
FOUND = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>, spans array<struct<start: int, end: int>>"
_FOUND = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string()), ("contaminated", pa.bool_()),
          ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]


class Windows:
    """Every window of some benchmark texts: for each length the sorted hashes and the first words' numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items = [item for item, _ in items]
        data, starts, ends, rows, found = [np.zeros(0, np.uint8)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], defaultdict(list)
        n_bytes = n_words = 0
        for texts in text_slices(pa.array([text for _, text in items], pa.string())):
            words = split_words(texts, ALPHANUMERIC)
            hashes = word_hashes(texts, words, LOWER)
            widths = np.minimum(np.diff(words.of_row), window)
            for width in np.unique(widths[widths > 0]).tolist():
                at = np.flatnonzero(fitting(words, width))
                at = at[widths[words.row[at]] == width]
                found[width].append((window_hashes(hashes, width)[at], (at + n_words).astype(np.int32)))
            data.append(LOWER[texts.data])
            starts.append((words.start + n_bytes).astype(np.int32))
            ends.append((words.end + n_bytes).astype(np.int32))
            rows.append((words.row + texts.first).astype(np.int32))
            n_bytes, n_words = n_bytes + len(texts.data), n_words + len(hashes)
        self.data, self.start, self.end, self.row = map(np.concatenate, (data, starts, ends, rows))
        self.windows = {}
        for width, parts in found.items():
            hashes, at = map(np.concatenate, zip(*parts))
            order = np.argsort(hashes)
            self.windows[width] = hashes[order], at[order]

    def items_with(self, words: tuple[bytes, ...], h: np.uint64) -> frozenset[str]:
        """The items that have these words as a window; ``h`` is their hash."""
        hashes, at = self.windows[len(words)]
        same = at[np.searchsorted(hashes, h):np.searchsorted(hashes, h, "right")].tolist()
        return frozenset(self.items[self.row[i]] for i in same if words == plain_words(self.data, self.start, self.end, i, len(words)))


def plain_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, i: int, width: int) -> tuple[bytes, ...]:
    return tuple(data[a:b].tobytes() for a, b in zip(start[i:i + width], end[i:i + width]))


def _summary(n_words: int, items: set[str], spans: list[tuple[int, int]], share: float) -> tuple:
    """The columns of ``FOUND``; ``spans`` don't overlap."""
    names, n_hit = sorted(items), sum(b - a for a, b in spans)
    return (n_words, n_hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), n_hit > 0 and n_hit >= share * n_words, names,
            [{"start": a, "end": b} for a, b in spans])


def _with_summaries(batch: pa.RecordBatch, carried: list[str], out: list[tuple]) -> pa.RecordBatch:
    columns = zip(*out) if out else [[]] * len(_FOUND)
    return pa.RecordBatch.from_arrays([*(batch[c] for c in carried), *(pa.array(c, kind) for c, (_, kind) in zip(columns, _FOUND))],
                                      names=[*carried, *(name for name, _ in _FOUND)])


def _scan(windows, share: float, carried: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Judges the rows' ``text``; the columns ``carried`` are returned as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = windows.value
        items_with = lru_cache(1 << 12)(known.items_with)
        for batch in batches:
            out = []
            for texts in text_slices(batch["text"]):
                words = split_words(texts, ALPHANUMERIC)
                hashes, data = word_hashes(texts, words, LOWER), LOWER[texts.data]
                hit, items = np.zeros(len(hashes), bool), defaultdict(set)
                for width, (wanted, _) in known.windows.items():
                    found = window_hashes(hashes, width)
                    at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                    for i in np.flatnonzero((wanted[at] == found) & fitting(words, width)).tolist():
                        if mine := items_with(plain_words(data, words.start, words.end, i, width), found[i]):
                            hit[i:i + width] = True
                            items[int(words.row[i])] |= mine
                for row in range(texts.n_rows):
                    a, b = words.of_row[row:row + 2].tolist()
                    spans = []
                    if row in items:
                        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]]).astype(np.int8)))
                        spans = edge.reshape(-1, 2).tolist()
                    out.append(_summary(b - a, items.get(row, set()), spans, share))
            yield _with_summaries(batch, carried, out)

    return run


def _united(share: float):
    """Puts together what several blocks found in a text: ``n_words``, and lists of their ``items`` and ``spans``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for n_words, items, spans in zip(*(batch[c].to_pylist() for c in ("n_words", "items", "spans"))):
                union = []
                for a, b in sorted((s["start"], s["end"]) for part in spans or () for s in part):
                    if union and a <= union[-1][1]:
                        union[-1][1] = max(union[-1][1], b)
                    else:
                        union.append([a, b])
                out.append(_summary(n_words, {x for part in items or () for x in part}, union, share))
            yield _with_summaries(batch, ["doc_id", *TEXT_KEY], out)

    return run


TEXT_KEY = ["k1", "k2"]


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text), F.hash(text)]


def _find_in_blocks(rows: DataFrame, blocks: list, share: float) -> DataFrame:
    """``doc_id``, ``TEXT_KEY`` and ``FOUND`` of each row (``doc_id``, ``text``), for a benchmark in several blocks.

    Equal texts have equal finds, so these are grouped and joined by the text's hashes.
    """
    keyed = rows.select("doc_id", "text", *(k.alias(name) for k, name in zip(_text_key(F.col("text")), TEXT_KEY)))
    scans = [keyed.mapInArrow(_scan(block, share, TEXT_KEY), f"k1 long, k2 int, {FOUND}").where("n_hit > 0").select(*TEXT_KEY, "items", "spans", F.lit(i).alias("block"))
             for i, block in enumerate(blocks)]
    once = reduce(DataFrame.unionAll, scans).groupBy(*TEXT_KEY, "block").agg(F.first("items").alias("items"), F.first("spans").alias("spans"))
    finds = once.groupBy(*TEXT_KEY).agg(F.collect_list("items").alias("items"), F.collect_list("spans").alias("spans"))
    counted = keyed.mapInArrow(_count_words, "doc_id long, k1 long, k2 int, n_words long")
    return counted.join(finds, TEXT_KEY, "left").mapInArrow(_united(share), f"doc_id long, k1 long, k2 int, {FOUND}")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(split_words(texts, ALPHANUMERIC).of_row) for texts in text_slices(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["k1"], batch["k2"], pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())],
                                         names=["doc_id", *TEXT_KEY, "n_words"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """Benchmark text in each document.

    A window is ``window`` consecutive words of an item, in lower case; a shorter
    item is one window.  Returns per row ``doc_id``, ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``n_items``, ``items`` (ids as
    sorted strings) and their SHA-256, ``contaminated`` (at least ``share`` of
    the words are hit) and ``spans`` (ranges of hit words).

    Null and empty texts have no words, and items without words find nothing.
    Repeated rows are judged alike, one by one; null ids stay null.  Other
    columns are ignored.  The benchmark may have any size; the documents are
    read once for each of its blocks.
    """
    blocks = _blocks(benchmark, item_id_col, item_text_col, window)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if len(blocks) > 1:
        return _find_in_blocks(rows, blocks, share).drop(*TEXT_KEY)
    return rows.mapInArrow(_scan(blocks[0], share, ["doc_id"]), f"doc_id long, {FOUND}")


def clean_documents(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                    window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """The documents that ``find_benchmark_text`` doesn't call contaminated, with all their columns."""
    blocks = _blocks(benchmark, item_id_col, item_text_col, window)
    if len(blocks) > 1:
        texts = docs.select(F.lit(None).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        bad = keep(_find_in_blocks(texts, blocks, share).where("contaminated").select(*TEXT_KEY).distinct())
        same = [k == bad[name] for k, name in zip(_text_key(docs[text_col]), TEXT_KEY)]
        return docs.join(bad, same, "left_anti")

    def clean(texts: pa.Array) -> np.ndarray:
        found = _scan(blocks[0], share, [])(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]))
        return ~next(found)["contaminated"].to_numpy(zero_copy_only=False)

    return filtered(docs, text_col, clean)


def _pieces(window: int, size: int):
    """Cuts texts into pieces of about ``size`` bytes so that every window lies in one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, pieces, names = [], [], batch["item"].to_pylist()
            for texts in text_slices(batch["text"]):
                words = split_words(texts, ALPHANUMERIC)
                for row in range(texts.n_rows):
                    a, last = words.of_row[row:row + 2].tolist()
                    while a < last:
                        b = int(np.searchsorted(words.start, words.start[a] + size))
                        b = min(max(b, a + window), last)
                        items.append(names[texts.first + row])
                        pieces.append(texts.data[words.start[a]:words.end[b - 1]].tobytes())
                        a = b - window + 1 if b < last else last
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(pieces, pa.binary()).cast(pa.string())], names=["item", "text"])

    return run


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> list:
    """The benchmark's windows as broadcasts of a bounded size."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("None")).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    pieces = items.mapInArrow(_pieces(window, PIECE_BYTES), "item string, text string")
    size = pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # dealt by hash, blocks differ in size: twice as many leave room for that
    n = 1 if size <= BLOCK_BYTES else math.ceil(2 * size / BLOCK_BYTES)
    dealt = keep(pieces.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(n)))) if n > 1 else pieces.withColumn("block", F.lit(0))
    send = benchmark.sparkSession.sparkContext.broadcast
    return [send(Windows([tuple(r) for r in dealt.where(F.col("block") == i).select("item", "text").collect()], window)) for i in range(n)]
