"""Packing of tokenised documents into sequences of fixed length.

How to fill sequences is decided on the histogram of piece lengths alone, which
has at most one entry for each length up to the sequence length.  A pattern is a
set of lengths that fits one sequence.  The linear program over all patterns
(least number of sequences that hold every piece) is solved by multiplicative
weights: lengths that are still short of sequences gain weight, and a knapsack
dynamic program finds the patterns of the highest weight.  The solution is
rounded down, and best fit packs what is left.  The pieces are then dealt to the
patterns' places in parallel, by their rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualivault.llm.frames import keep

SEQUENCE = 2048
ROUNDS = 150
#: Pieces whose ids a task unpacks at once.
DEAL_ROWS = 1000
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary's texts are cut before their parts are encoded.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that goes on for so long that searching it takes more memory than the search may use.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a file with one base64 token and rank a line."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text.

    Long white space is encoded by itself.  Its last character belongs to what
    follows, unless that is the end of a text.
    """
    parts, at = [], 0
    for space in LONG_SPACE.finditer(text):
        last = space.end() == len(text) or text.startswith(END_OF_TEXT, space.end())
        end = space.end() if last else space.end() - 1
        parts += [encoding.encode_to_numpy(text[at:space.start()], allowed_special="all"), encoding._encode_single_piece(text[space.start():end])]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")]).astype("<u4")


def _pieces(ranks_file: str, length: int, with_ids: bool):
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks_file)
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(token_ids(encoding, text.as_py() or ""), np.uint32(0))
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, piece, a, b - a, crc32(ids[a:b].tobytes()), *[pa.compress(ids[a:b].tobytes(), "zstd", asbytes=True)] * with_ids))
                held += len(ids) * with_ids
                if held > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return run


def heaviest_patterns(weight: np.ndarray, lengths: np.ndarray, capacity: int, slack: float = 0.002) -> list[np.ndarray]:
    """Patterns within ``slack`` of the highest weight that a sequence can hold, one for each first length at most."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        n = np.searchsorted(lengths, room, "right")
        value = best[room - lengths[:n]] + weight[:n]
        choice[room] = k = int(value.argmax())
        best[room] = value[k]
    first = best[capacity - lengths] + weight
    out = []
    for k in np.flatnonzero(first >= first.max() * (1 - slack)):
        room, pattern = capacity, []
        while k >= 0:
            pattern.append(int(k))
            room -= int(lengths[k])
            k = choice[room]
        out.append(np.array(sorted(pattern)))
    return out


def solve(counts: dict[int, int], capacity: int, rounds: int = ROUNDS) -> list[tuple[tuple[int, ...], float]]:
    """Patterns and how often to use each, so that every length is covered on average."""
    lengths = np.array(sorted(counts))
    need = np.array([counts[int(x)] for x in lengths], float)
    target = max(1.0, float(lengths @ need) / capacity)
    used: Counter[tuple[int, ...]] = Counter()
    covered = np.zeros(len(lengths))
    for i in range(rounds):
        short = 1 - covered / need * rounds / max(i, 1) if i else np.ones(len(lengths))
        weight = np.exp(np.clip(3 * short, -8, 8)) / need * need.mean() * lengths / capacity
        patterns = heaviest_patterns(weight, lengths, capacity)
        for pattern in patterns:
            share = target / rounds / len(patterns)
            np.add.at(covered, pattern, share)
            used[tuple(lengths[pattern].tolist())] += share
    return used.most_common()


def fill(counts: dict[int, int], capacity: int, first: list[tuple[tuple[int, ...], float]]) -> list[tuple[tuple[int, ...], int]]:
    """Whole numbers of the given patterns, then best fit for the pieces left."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    out: Counter[tuple[int, ...]] = Counter()

    def use(pattern: tuple[int, ...], times: int) -> None:
        times = min([times, *(int(left[x]) // n for x, n in Counter(pattern).items())])
        if times > 0:
            out[pattern] += times
            for x in pattern:
                left[x] -= times

    for pattern, times in first:
        use(pattern, int(times))
    while left.any():  # the longest piece, then the longest that still fits
        room, pattern, there = capacity, [], left.copy()
        while (fits := np.flatnonzero(there[:room + 1])).size:
            pattern.append(int(fits[-1]))
            there[fits[-1]] -= 1
            room -= int(fits[-1])
        use(tuple(sorted(pattern)), int(left.max()))
    return sorted(out.items())


def plan(counts: dict[int, int], capacity: int = SEQUENCE, rounds: int = ROUNDS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and whole numbers of sequences that hold exactly the counted pieces.

    Rounding costs up to a sequence for each pattern, so best fit alone stands
    where it needs fewer.
    """
    full = [((capacity,), counts[capacity])] if counts.get(capacity) else []
    rest = {length: n for length, n in counts.items() if length < capacity}
    packed = [fill(rest, capacity, first) for first in ((solve(rest, capacity, rounds), []) if rest else ([],))]
    return full + min(packed, key=lambda patterns: sum(times for _, times in patterns))


class Places:
    """Where the pieces of each length go: runs of ranks, and the sequences and offset of each run."""

    def __init__(self, patterns: list[tuple[tuple[int, ...], int]]):
        runs: list[tuple[int, int, int, int]] = []  # length, times, first sequence, offset
        sequence = 0
        for pattern, times in patterns:
            offset = 0
            for length in pattern:
                runs.append((length, times, sequence, offset))
                offset += length
            sequence += times
        runs.sort()
        table = np.array(runs, np.int64).reshape(-1, 4)
        self.length, self.times, self.sequence, self.offset = table.T
        self.begin = np.cumsum(self.times) - self.times

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the piece with this rank (from 0) among those of its length."""
        place = self.begin[np.searchsorted(self.length, length)] + rank
        run = np.searchsorted(self.begin, place, "right") - 1
        return self.sequence[run] + place - self.begin[run], self.offset[run]


def _lists(compressed: pa.Array, length: np.ndarray) -> pa.Array:
    """Lists of ids from their compressed bytes."""
    data = b"".join(pa.decompress(x.as_buffer(), n * 4, "zstd", asbytes=True) for x, n in zip(compressed, length.tolist()))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(np.frombuffer(data, "<i4")))


def _deal(places):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, DEAL_ROWS):
                batch = whole.slice(first, DEAL_ROWS)
                length = batch["length"].to_numpy()
                sequence, offset = places.value.of(length, batch["rank"].to_numpy())
                kept = {x: _lists(batch[x], length) if x == "ids" else batch[x] for x in batch.schema.names if x != "rank"}
                yield pa.RecordBatch.from_arrays([*kept.values(), pa.array(sequence), pa.array(offset)], names=[*kept, "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents and their places in as few sequences as the program finds.

    A document is its token ids and a closing 0.  One of more than ``length`` ids
    is cut into pieces of ``length``, the first of which may be shorter; no other
    is cut.  Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``sequence_id``, ``offset`` and
    with ``with_ids`` the ``ids`` themselves.

    Null and empty texts are one piece with the closing 0.  Repeated rows are
    packed one by one, and null ids stay null.  Other columns are ignored.
    ``ranks_file`` is a vocabulary file that every executor can open.

    Ids are compressed until the pieces have their places.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = keep(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                  .mapInArrow(_pieces(ranks_file, length, with_ids), columns + ", ids binary" * with_ids))
    counts = {r.length: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places(plan(counts, length)))
    # ranks by length: within buckets, so that a frequent length is no single group
    buckets = int(sum(counts.values()) ** 0.5) + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = keep(sizes.select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32"))
    return (pieces.withColumn("within", within).join(before, ["length", "bucket"])
            .select(*(x for x in pieces.columns if x != "bucket"), (F.col("before") + F.col("within") - 1).cast("long").alias("rank"))
            .mapInArrow(_deal(places), f"{columns}{', ids array<int>' * with_ids}, sequence_id long, offset long"))
