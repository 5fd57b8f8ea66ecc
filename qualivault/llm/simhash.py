"""Near-duplicate documents by SimHash fingerprints and covering masks.

A fingerprint has 64 bits; bit i says whether more than half of the document's
shingle hashes have bit i set.  Documents are near duplicates if their
fingerprints differ in at most ``radius`` bits.

Candidates come from covering locality-sensitive hashing.  Every bit position
gets a vector of ``radius + 1`` bits, and each nonzero vector v of that length
makes a mask: the positions whose vector has an odd product with v.  At most
``radius`` vectors cannot span the space, so some v is orthogonal to the
vectors of all differing bits; its mask leaves those bits out, and the pair
agrees in that table.  No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from qualivault.llm.components import components, roots
from qualivault.llm.frames import keep
from qualivault.llm.repeats import whole_groups
from qualivault.llm.words import LOWER, SPACED, Texts, split_words, text_slices

SHINGLE = 3
RADIUS = 3
SEED = 42
BUCKET_ROWS = 2000


def shingle_hashes(texts: Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of a slice, and where each row's shingles begin."""
    words = split_words(texts, SPACED)
    # all words in lower case, one space after each
    data = np.append(LOWER[texts.data], np.uint8(0x20))
    within = np.append(SPACED[texts.data], False)
    size = words.end - words.start
    start = np.cumsum(size + 1) - size - 1
    joined = np.full(int((size + 1).sum()), 0x20, np.uint8)
    joined[np.delete(np.arange(len(joined)), start + size)] = data[within]
    n_words = np.diff(words.of_row)
    last = np.minimum(np.arange(len(size)) + shingle, words.of_row[words.row + 1]) - 1
    whole = (np.arange(len(size)) + shingle <= words.of_row[words.row + 1]) | ((n_words[words.row] < shingle) & (np.arange(len(size)) == words.of_row[words.row]))
    begin, end = start[whole], (start + size)[last[whole]]
    text = joined.tobytes()
    hashes = np.fromiter(map(xxh64_intdigest, map(text.__getitem__, map(slice, begin.tolist(), end.tolist())), repeat(SEED)), np.uint64, len(begin))
    return hashes, np.searchsorted(words.row[whole], np.arange(texts.n_rows + 1))


def majority_bits(hashes: np.ndarray, of_row: np.ndarray) -> np.ndarray:
    """For each row, the number whose bits are set in over half of its hashes; 0 for a row without any."""
    n = np.diff(of_row)
    out = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts = np.add.reduceat(bits, of_row[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(counts * 2 > n[some, None], axis=1).view(">u8").ravel()
    return out


def _fingerprints(shingle: int):
    schema = pa.schema([("doc_id", pa.int64()), ("fp", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [majority_bits(*shingle_hashes(texts, shingle)) for texts in text_slices(batch["text"])]
            if found:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(found).view(np.int64))], schema=schema)

    return run


def covering_masks(radius: int, positions: list[int]) -> list[int]:
    """Masks such that any ``radius`` of the positions are left out together by one of them."""
    width = radius + 1
    vectors = {p: 1 + i % (2**width - 1) for i, p in enumerate(positions)}
    return [sum(1 << p for p, u in vectors.items() if (u & v).bit_count() % 2) for v in range(1, 2**width)]


def signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _near(radius: int):
    """Links that join the fingerprints of each bucket which lie within the radius."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ("t", "key")):
            fp, t, key = (table[x].to_numpy() for x in ("fp", "t", "key"))
            same = np.cumsum(np.concatenate([[0], (t[1:] != t[:-1]) | (key[1:] != key[:-1])]))
            bits = fp.view(np.uint64)
            root, step, left = np.arange(len(fp)), 1, np.arange(len(fp) - 1)
            while len(left := left[left < len(fp) - step]):
                left = left[same[left] == same[left + step]]  # buckets longer than the step
                close = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= radius]
                close = close[root[close] != root[close + step]]
                if len(close):
                    root = root[roots(len(fp), np.concatenate([close, np.arange(len(fp))]), np.concatenate([close + step, root]))]
                step += 1
            joined = root != np.arange(len(fp))
            yield pa.RecordBatch.from_arrays([pa.array(fp[root[joined]]), pa.array(fp[joined])], schema=schema)

    return run


def _finer(radius: int):
    """Rows of large buckets dealt out anew, by covering masks over the bits in which a bucket varies."""
    schema = pa.schema([("t", pa.int32()), ("key", pa.int64()), ("fp", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks: dict[int, np.ndarray] = {}
        for batch in batches:
            t, key, fp, varied = (batch[x].to_numpy() for x in ("t", "key", "fp", "varied"))
            for v in np.unique(varied).tolist():
                if v not in masks:
                    masks[v] = np.array([signed(m) for m in covering_masks(radius, [p for p in range(64) if v >> p & 1])], np.int64)
                rows = np.flatnonzero(varied == v)
                for i, mask in enumerate(masks[v]):
                    finer = (fp[rows] & mask) ^ (key[rows] * 0x2545F4914F6CDD1D)
                    yield pa.RecordBatch.from_arrays([pa.array((100 + t[rows] * 100 + i).astype(np.int32)), pa.array(finer), pa.array(fp[rows])], schema=schema)

    return run


def near_fingerprints(fingerprints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct values of ``fp`` within ``radius`` bits, directly or by steps.

    A bucket of more than ``bucket_rows`` fingerprints is divided by a second set
    of covering masks, laid over the bits in which its members differ.
    """
    keys = [F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("key"))
            for i, m in enumerate(covering_masks(radius, list(range(64))))]
    rows = fingerprints.select("fp").distinct().select("fp", F.explode(F.array(*keys)).alias("at")).select("at.t", "at.key", "fp")
    large = keep(rows.groupBy("t", "key").agg(F.count("*").alias("n"), F.bit_or("fp").bitwiseXOR(F.bit_and("fp")).alias("varied"))
                 .where(F.col("n") > bucket_rows).drop("n"))
    finer = rows.join(large, ["t", "key"]).select("t", "key", "fp", "varied").mapInArrow(_finer(radius), "t int, key long, fp long")
    return (rows.join(large, ["t", "key"], "left_anti").union(finer)
            .repartition("t", "key").sortWithinPartitions("t", "key")
            .mapInArrow(_near(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest id that links reach.  Shingles are
    ``shingle`` consecutive words, A-Z in lower case; a shorter text is one
    shingle, and one without words (empty or null) has fingerprint zero.

    Rows with equal ids stay separate rows.  A row without an id gets the
    component of its group, null if no member has an id.  Other columns of
    ``docs`` are ignored.
    """
    prints = keep(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                  .mapInArrow(_fingerprints(shingle), "doc_id long, fp long"))
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    root = components(near_fingerprints(classes, radius, bucket_rows))
    classes = keep(classes.join(root.withColumnRenamed("node", "fp"), "fp", "left")
                   .select("fp", "first", F.coalesce("root", "fp").alias("root"), F.col("root").isNotNull().alias("linked")))
    smallest = classes.groupBy("root", "linked").agg(F.min("first").alias("component_id"))
    named = keep(classes.join(smallest, ["root", "linked"]).select("fp", "component_id"))
    return prints.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
