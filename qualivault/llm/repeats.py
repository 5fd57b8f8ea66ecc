"""Removal of passages that occur more than once in a corpus.

A passage is ``width`` consecutive words.  Passages are compared by a hash of all
their words, and overlapping repeats join to longer ones.  The work is divided by
minimisers, so that most passages never leave their document:

1. Each passage is filed under its minimiser: the run of ``MINIMISER_WORDS`` words with the
   smallest hash among those in its ``width`` words.  Equal passages choose the
   same one.  Passages whose minimiser occurs once are dropped.
2. The passages left are dealt out by minimiser, and a task finds equal ones by
   sorting their hashes.  Where a minimiser has more passages than a task should,
   they are dealt by their own hash, and the copies of one over several tasks.
3. Those tasks report each passage once, and a second step joins their findings.

Hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.llm.frames import keep, row_key
from qualivault.llm.words import SPACED, Texts, Words, fitting, split_words, text_slices, window_hashes, word_hashes

WIDTH = 35
MINIMISER_WORDS = 16
GROUP_ROWS = 1000


def sliding(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every n consecutive values."""
    done = 1
    while done * 2 <= n:
        values = pick(values[:len(values) - done], values[done:])
        done *= 2
    rest = n - done
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def passages(texts: Texts, words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and minimiser hash of every passage of at least ``width`` words."""
    hashes = word_hashes(texts, words)
    starts = np.flatnonzero(fitting(words, width))
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    length = min(MINIMISER_WORDS, width)
    minimiser = sliding(window_hashes(hashes, length), width - length + 1, np.minimum)
    return starts, window_hashes(hashes, width)[starts], minimiser[starts]


def minimiser_places(texts: Texts, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and minimiser hash of every place where a minimiser that some passage is filed under begins."""
    hashes = word_hashes(texts, words)
    fits = fitting(words, width)
    if not fits.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    length = min(MINIMISER_WORDS, width)
    span = width - length + 1
    here = window_hashes(hashes, length)
    chosen = np.where(fits, sliding(here, span, np.minimum), 0)
    # a place counts if it has the smallest hash of any passage it lies in
    edge = np.zeros(span - 1, np.uint64)
    at = np.flatnonzero(here == sliding(np.concatenate([edge, chosen, edge]), span, np.maximum))
    return words.row[at], here[at]


def _minimiser_rows(width: int):
    schema = pa.schema([("k1", pa.int64()), ("k2", pa.int32()), ("minimiser", pa.int64()), ("here", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k1, k2 = batch["k1"].to_numpy(), batch["k2"].to_numpy()
            for texts in text_slices(batch["text"]):
                rows, minimiser = minimiser_places(texts, split_words(texts, SPACED), width)
                # one row for each document and minimiser
                order = np.lexsort((minimiser, rows))
                rows, minimiser = rows[order], minimiser[order]
                first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (minimiser[1:] != minimiser[:-1])])[:len(rows)])
                here = np.diff(np.append(first, len(rows)))
                at = texts.first + rows[first]
                yield pa.RecordBatch.from_arrays([pa.array(k1[at]), pa.array(k2[at]), pa.array(minimiser[first].view(np.int64)), pa.array(here.astype(np.int32))], schema=schema)

    return run


def _passage_rows(width: int, group_rows: int):
    """Rows of passages by group.

    ``cells`` holds the hashes of consecutive passages, the first at word ``at``.
    """
    schema = pa.schema([("g", pa.int64()), ("deal", pa.int32()), ("k1", pa.int64()), ("k2", pa.int32()), ("at", pa.int32()), ("cells", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k1, k2 = batch["k1"].to_numpy(), batch["k2"].to_numpy()
            for texts in text_slices(batch["text"]):
                words = split_words(texts, SPACED)
                starts, hashed, minimiser = passages(texts, words, width)
                if not len(starts):
                    continue
                mine = batch["shared"].slice(texts.first, texts.n_rows)
                lists = mine.flatten()
                known = lists.field("minimiser").to_numpy().view(np.uint64)
                count = lists.field("n").to_numpy()
                owner = np.repeat(np.arange(texts.n_rows), pc.list_value_length(mine).to_numpy())
                row = words.row[starts]
                # minimisers shared by documents of this slice, looked up per row
                key, known_key = _pair(row, minimiser), _pair(owner, known)
                order = np.argsort(known_key)
                known_key, count = known_key[order], count[order]
                found = np.minimum(np.searchsorted(known_key, key), len(known_key) - 1)
                live = known_key[found] == key
                starts, hashed, minimiser, row, n = starts[live], hashed[live], minimiser[live], row[live], count[found[live]]
                if not len(starts):
                    continue
                hot = n > group_rows
                new = np.ones(len(starts), bool)
                new[1:] = hot[1:] | (starts[1:] != starts[:-1] + 1) | (minimiser[1:] != minimiser[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                group = np.where(hot, hashed, minimiser)[first].view(np.int64)
                doc = texts.first + row[first]
                deal = np.where(hot[first], 1 + (k1[doc] * 31 + starts[first]) % (n[first] // group_rows + 1), 0)
                data = hashed.tobytes()
                cells = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(np.append(first, len(starts)).astype(np.int32) * 8), pa.py_buffer(data)])
                at = starts[first] - words.of_row[row[first]]
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(deal.astype(np.int32)), pa.array(k1[doc]), pa.array(k2[doc]), pa.array(at.astype(np.int32)), cells], schema=schema)

    return run


def _pair(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """One sortable key for a row number within a slice and a hash."""
    return value ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def whole_groups(batches: Iterator[pa.RecordBatch], by: tuple[str, ...]) -> Iterator[pa.Table]:
    """Batches of sorted rows, cut anew so that no group is split."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, bool)
        for name in by:
            values = batch[name].to_numpy(zero_copy_only=False)
            last &= values == values[-1]
        cut = int(np.argmin(last[::-1])) if not last.all() else batch.num_rows
        if cut == batch.num_rows:
            same = rest and all(rest[-1][name][-1] == batch[name][-1] for name in by)
            if rest and not same:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch)
            continue
        rest.append(batch.slice(0, batch.num_rows - cut))
        yield pa.Table.from_batches(rest)
        rest = [batch.slice(batch.num_rows - cut)]
    if rest:
        yield pa.Table.from_batches(rest)


FOUND = pa.schema([("g", pa.int64()), ("open", pa.bool_()), ("copies", pa.int32()), ("k1", pa.int64()), ("k2", pa.int32()), ("at", pa.int32()), ("n", pa.int32())])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages that occur twice or more in their group.

    Groups dealt over several tasks also report one copy of each (``open``).
    """
    for table in whole_groups(batches, ("g", "deal")):
        table = table.combine_chunks()
        cells = table["cells"].chunk(0)
        sizes = pc.binary_length(cells).to_numpy() // 8
        _, offsets, data = cells.buffers()
        begin = np.frombuffer(offsets, np.int32)[cells.offset]
        hashed = np.frombuffer(data, np.uint8)[begin:begin + int(sizes.sum()) * 8].view(np.uint64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        group = table["g"].to_numpy().view(np.uint64)[owner] + table["deal"].to_numpy()[owner].astype(np.uint64)
        order = np.lexsort((hashed, group))
        apart = np.ones(len(order) + 1, bool)
        apart[1:-1] = (hashed[order][1:] != hashed[order][:-1]) | (group[order][1:] != group[order][:-1])
        alike = np.flatnonzero(apart)
        copies = np.empty(len(order), np.int64)
        copies[order] = np.repeat(np.diff(alike), np.diff(alike))
        at = table["at"].to_numpy()[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        dealt = table["deal"].to_numpy()[owner] > 0
        yield from _runs(table, owner, at, copies > 1)
        one = order[alike[:-1]]
        one = one[dealt[one]]
        yield _found(table, owner[one], at[one], np.ones(len(one)), hashed[one].view(np.int64), True, copies[one])


def _runs(table: pa.Table, owner: np.ndarray, at: np.ndarray, hit: np.ndarray) -> Iterator[pa.RecordBatch]:
    owner, at = owner[hit], at[hit]
    if len(owner):
        first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1)]))
        yield _found(table, owner[first], at[first], np.diff(np.append(first, len(owner))), None, False, np.zeros(len(first)))


def _found(table, rows, at, n, g, is_open, copies) -> pa.RecordBatch:
    k1, k2 = table["k1"].to_numpy()[rows], table["k2"].to_numpy()[rows]
    return pa.RecordBatch.from_arrays([pa.array(k1 if g is None else g), pa.array(np.full(len(rows), is_open)), pa.array(copies.astype(np.int32)), pa.array(k1), pa.array(k2), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32))], schema=FOUND)


def _repeated_elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reported copies that were alone in their task but not over all tasks; other rows pass."""
    out = pa.schema([FOUND.field(x) for x in ("k1", "k2", "at", "n")])
    for table in whole_groups(batches, ("open", "g")):
        table = table.combine_chunks()
        is_open, g = table["open"].to_numpy(), table["g"].to_numpy()
        wanted = ~is_open
        _, alike, size = np.unique(g[is_open], return_inverse=True, return_counts=True)
        wanted[is_open] = (table["copies"].to_numpy()[is_open] == 1) & (size[alike] > 1)
        for batch in table.select(out.names).filter(pa.array(wanted)).to_batches():
            yield batch.cast(out)


def covered(n_words: int, at: np.ndarray, n: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a passage, given runs of n passages that begin at consecutive words."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + n - 1 + width, -1)
    return np.cumsum(edges[:-1]) > 0


def _without_repeats(width: int, digest: bool):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256" if digest else "text", pa.string()), ("repeats", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for texts in text_slices(batch["text"]):
                words = split_words(texts, SPACED)
                data = texts.data.tobytes()
                for row in range(texts.n_rows):
                    mine = slice(words.of_row[row], words.of_row[row + 1])
                    start, end = words.start[mine], words.end[mine]
                    gone = np.zeros(len(start), bool)
                    if (hits := batch["hits"][texts.first + row]).is_valid:
                        gone = covered(len(start), hits.values.field("at").to_numpy(), hits.values.field("n").to_numpy(), width)
                    kept = b" ".join([data[a:b] for a, b in zip(start[~gone].tolist(), end[~gone].tolist())])
                    edge = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8)))
                    columns[0].append(len(start))
                    columns[1].append(int(gone.sum()))
                    columns[2].append(hashlib.sha256(kept).hexdigest() if digest else kept.decode("utf-8", "replace"))
                    columns[3].append([{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t.type) for c, t in zip(columns, list(schema)[1:]))], schema=schema)

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                   group_rows: int = GROUP_ROWS, digest: bool = False) -> DataFrame:
    """Each document without the words of passages that occur elsewhere too.

    A passage is ``width`` consecutive words of one text, separated by ASCII
    white space.  Every occurrence is removed, also those within one text.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (ranges of
    removed words, end exclusive) and ``text`` (kept words joined by one
    space), or its SHA-256 as ``kept_sha256`` if ``digest``.

    A null or empty text has no words.  Repeated rows are separate documents, so
    they lose what they share.  A null id stays null.  Other columns of ``docs``
    are ignored.  ``group_rows`` bounds the passages of one minimiser in a task.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    source = source.select(*row_key(F.col("doc_id"), F.col("text")), "doc_id", "text")
    places = source.select("k1", "k2", "text").mapInArrow(_minimiser_rows(width), "k1 long, k2 int, minimiser long, here int")
    shared = keep(places.groupBy("minimiser").agg(F.sum("here").alias("n")).where("n > 1"))
    by_doc = (places.select("k1", "k2", "minimiser").join(shared, "minimiser")
              .groupBy("k1", "k2").agg(F.collect_set(F.struct("minimiser", "n")).alias("shared")))
    copies = (source.join(by_doc, ["k1", "k2"]).select("k1", "k2", "text", "shared")
              .mapInArrow(_passage_rows(width, group_rows), "g long, deal int, k1 long, k2 int, at int, cells binary"))
    found = (copies.repartition("g", "deal").sortWithinPartitions("g", "deal")
             .mapInArrow(_repeated, "g long, open boolean, copies int, k1 long, k2 int, at int, n int"))
    hits = (found.repartition("open", "g", F.when(~F.col("open"), F.col("at"))).sortWithinPartitions("open", "g")
            .mapInArrow(_repeated_elsewhere, "k1 long, k2 int, at int, n int")
            .groupBy("k1", "k2").agg(F.collect_set(F.struct("at", "n")).alias("hits")))
    return (source.join(hits, ["k1", "k2"], "left").select("doc_id", "text", "hits")
            .mapInArrow(_without_repeats(width, digest), f"doc_id long, n_words long, n_removed long, {'kept_sha256' if digest else 'text'} string, repeats array<struct<start: int, end: int>>"))
