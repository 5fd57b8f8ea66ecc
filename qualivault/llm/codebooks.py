"""Compression of vectors into short codes, by ball k-means.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry in a codebook of its own.  The entries are means found by Lloyd's rounds.  An
entry and the parts that belong to it form a ball (Xia and others' ball k-means):
only entries closer than twice the ball's radius can win one of its parts.  A part
near the centre stays without a comparison, and the others are compared with as many
neighbours as their distance from the centre calls for.  By the triangle inequality
the outcome is that of comparing every part with every entry.

All numbers are integers that doubles hold exactly, so results don't depend on how
the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.llm.frames import keep
from qualivault.llm.vectors import matrix

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Larger components would take squared distances beyond what doubles hold exactly.
MAX_COMPONENT = 1024


class Codebook(NamedTuple):
    """Entries of one part, and each entry's neighbours by squared distance, itself first."""

    entries: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray


def codebook(entries: np.ndarray, radius: np.ndarray) -> Codebook:
    """``radius`` bounds each entry's ball: entries beyond twice the widest one are no neighbours."""
    lengths = (entries**2).sum(1)
    gaps = lengths[:, None] - 2 * entries @ entries.T + lengths
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, axis=1)
    within = gaps <= 4 * radius[:, None] ** 2
    most = max(1, int(within.sum(1).max()))
    return Codebook(entries, order[:, :most], np.where(within, gaps, np.inf)[:, :most])


def reassign(x: np.ndarray, own: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (ties to the lower number) and its squared distance; ``own`` is the entry so far."""
    distance = ((x - book.entries[own]) ** 2).sum(1)
    reach = (book.gaps[own] <= 4 * distance[:, None]).sum(1)  # entries that may be as near as the own one
    nearest, ring = own.copy(), np.ceil(np.log2(np.maximum(reach, 1))).astype(np.int64)
    lengths = (book.entries**2).sum(1)
    open_ = np.flatnonzero(reach > 1)  # all others lie in the stable core of their ball
    open_ = open_[np.lexsort((ring[open_], own[open_]))]
    edges = np.flatnonzero((np.diff(own[open_]) != 0) | (np.diff(ring[open_]) != 0)) + 1
    for rows in np.split(open_, edges) if len(open_) else []:
        near = np.sort(book.neighbours[own[rows[0]], :reach[rows].max()])
        apart = lengths[near] - 2 * x[rows] @ book.entries[near].T
        at = apart.argmin(1)
        nearest[rows] = near[at]
        distance[rows] = apart[np.arange(len(rows)), at] + (x[rows] ** 2).sum(1)
    return nearest, distance


def _assign(books: list[Codebook]):
    """Every row's entries and squared distances, part by part."""
    width = books[0].entries.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["cells"], width * len(books))
            own = matrix(batch["entry"], len(books)).astype(np.int64)
            found = [reassign(x[:, i * width:(i + 1) * width], own[:, i], book) for i, book in enumerate(books)]
            lists = [_lists(np.stack(columns, axis=1)) for columns in zip(*found)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("vec_id", "label", "cells")), *lists], names=["vec_id", "label", "cells", "entry", "distance"])

    return run


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1] or 1, dtype=np.int32)), pa.array(rows.ravel().astype(np.int64)))


def _totals(parts: int, entries: int, width: int):
    """For each entry of each part: the number of its vectors, the farthest one's squared distance, and sums by position."""
    names = ["part", "entry", "n", "far", *(f"s{i}" for i in range(width))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, 2 + width), np.int64)
        for batch in batches:
            x = matrix(batch["cells"], width * parts).astype(np.int64).reshape(-1, width)
            at = (matrix(batch["entry"], parts).astype(np.int64) + np.arange(parts) * entries).ravel()
            np.maximum.at(total[:, 1], at, matrix(batch["distance"], parts).astype(np.int64).ravel())
            order = np.argsort(at, kind="stable")
            first = np.flatnonzero(np.diff(at[order], prepend=-1))
            if len(order):
                total[at[order][first], 0] += np.diff(np.append(first, len(order)))
                total[at[order][first], 2:] += np.add.reduceat(x[order], first, axis=0)
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used // entries, used % entries, *total[used].T)], names=names)

    return run, ", ".join(f"{name} long" for name in names)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) that they refer to.

    A component x counts as the integer floor(``scale`` * x).  A codebook starts as
    the parts of the ``entries`` smallest ids.  Each round assigns every part to its
    nearest entry, then moves each entry to the floor of its parts' mean; an entry
    without parts stays.  The codes follow from a last assignment.

    Returns ``vec_id``, ``label``, ``entry`` (numbers from 0, one for each part) and
    ``distance`` (squared, one for each part).  A vector that is null or has a null
    or non-finite component, or one beyond ``MAX_COMPONENT``, is left out.  Shorter
    vectors are filled up with zeros.  Repeated rows count as often as they occur, null
    ids come after all others, and null labels are kept.  Other columns are ignored.
    Without a vector left, the result is empty, and so are the codebooks.

    Between rounds, integers and entries stay on the executors' disks; what is lost
    with an executor is computed again from the table.
    """
    component = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("int"))
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) <= MAX_COMPONENT, F.lit(False)))
    rows = (vectors.where(F.col(vector_col).isNotNull()).where(usable)
            .select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), component.alias("cells")))
    longest = rows.agg(F.max(F.size("cells"))).first()[0] or 0
    width = -(-longest // parts)
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "cells").select("cells").limit(entries).collect()
    if not start or not width:
        none = F.array_repeat(F.lit(0).cast("long"), parts)
        return rows.select("vec_id", "label", none.alias("entry"), none.alias("distance")), np.zeros((parts, 0, width), np.int64)
    first = np.zeros((len(start), parts * width))
    for i, row in enumerate(start):
        first[i, :len(row.cells)] = row.cells
    books = first.reshape(len(start), parts, width).transpose(1, 0, 2)
    radius = np.full(books.shape[:2], np.inf)
    kind = f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, cells array<int>, entry array<long>, distance array<long>"
    add_up, total_columns = _totals(parts, len(start), width)
    state = rows.withColumn("entry", F.array_repeat(F.lit(0).cast("long"), parts))
    before = None
    for _ in range(rounds):
        state = state.mapInArrow(_assign([codebook(*x) for x in zip(books, radius)]), kind).persist(StorageLevel.DISK_ONLY)
        totals = state.mapInArrow(add_up, total_columns).groupBy("part", "entry").agg(
            F.sum("n"), F.max("far"), *[F.sum(f"s{i}") for i in range(width)]).collect()
        moved, radius = books.copy(), np.zeros(books.shape[:2])
        for part, entry, n, far, *sums in totals:
            moved[part, entry] = [x // n for x in sums]
            shift = np.sqrt(((moved[part, entry] - books[part, entry]) ** 2).sum())
            radius[part, entry] = (np.sqrt(far) + shift) * (1 + 1e-9)
        books = moved
        if before is not None:
            before.unpersist()
        before = state
    coded = keep(state.mapInArrow(_assign([codebook(*x) for x in zip(books, radius)]), kind).drop("cells"))
    if before is not None:
        before.unpersist()
    return coded, books.astype(np.int64)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``error``, the vector's squared distance, and ``label_error``, its sum over the vectors of the label."""
    rows = coded.withColumn("error", F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b))
    by_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")
