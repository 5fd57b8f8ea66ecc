"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations that balance the bits of a vector's signs are learned from a bounded
sample (Gong and Lazebnik's iterative quantisation).  Their signs form a code,
which is cut into pieces; each piece is the key of one table.  Vectors that
share a piece and a label are compared by the cosine of the original vectors.

How often two vectors share a piece depends on what all vectors have in common.  So
the number of tables follows from the sample, too: each of its vectors is paired with
one at the lowest cosine that counts, and there are as many tables as it takes for
nearly all of these pairs to meet.  Closer vectors are found almost surely.

Equal vectors are compared once, for all of them, and a vector is sent only to those
entries of a table where it has company.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualivault.llm.components import components, roots
from qualivault.llm.frames import keep
from qualivault.llm.repeats import whole_groups

COSINE = 0.98
RECALL = 0.998
FIRST_TABLES, MOST_TABLES = 16, 128
PIECE_BITS = 16
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 512


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the sample, and directions (a column for each bit) whose signs are the code."""
    mean = sample.mean(0)
    centred = sample - mean
    _, vectors = np.linalg.eigh(centred.T @ centred)
    basis = vectors[:, ::-1][:, :64]
    reduced = centred @ basis
    rng, found = np.random.default_rng(seed), []
    while sum(x.shape[1] for x in found) < bits:
        rotation = np.linalg.qr(rng.standard_normal((basis.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
            rotation = (u @ v).T
        found.append(basis @ rotation)
    return mean, np.concatenate(found, axis=1)[:, :bits]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of one length, shorter ones filled with zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def pieces(x: np.ndarray, mean: np.ndarray, directions: np.ndarray, bits: int = PIECE_BITS) -> np.ndarray:
    """The pieces of unit vectors' codes, as integers."""
    signs = ((x - mean) @ directions >= 0).reshape(len(x), -1, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def tables_for(unit: np.ndarray, cosine: float, bits: int, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and directions, with as many pieces as pairs at the limit need to share one with probability ``recall``."""
    x = unit[:2000]
    aside = np.random.default_rng(11).standard_normal(x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    partner = cosine * x + np.sqrt(1 - cosine**2) * aside / np.where(length > 1e-9, length, 1)
    most = FIRST_TABLES
    while True:
        mean, directions = learn_rotations(unit, most * bits)
        shared = (pieces(x, mean, directions, bits) == pieces(partner, mean, directions, bits)).mean(0)
        enough = np.flatnonzero(np.cumprod(1 - shared) <= 1 - recall)
        if len(enough) or most >= MOST_TABLES:
            tables = int(enough[0]) + 1 if len(enough) else most
            return mean, directions[:, :tables * bits]
        most *= 2


def _codes(mean: np.ndarray, directions: np.ndarray, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], len(mean))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            found = pieces(x, mean, directions, bits).astype(np.int32)
            codes = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], names=[*batch.schema.names, "code"])

    return run


GROUP = ("t", "cell", "low", "high")


def _compare(cosine: float, width: int):
    """Links between the two blocks of each group: how many vectors each is linked to, and some links that join them."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("other", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP):
            table = table.combine_chunks()
            keys = np.stack([table[x].to_numpy() for x in GROUP])
            edge = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0), [True]]))
            ids, block, copies, kind = (table[x].to_numpy() for x in ("id", "block", "copies", "label"))
            size = pc.list_value_length(table["vector"]).to_numpy()
            count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for first, last in zip(edge[:-1].tolist(), edge[1:].tolist()):
                if last - first > 1:
                    t, low, high = (int(keys[i, first]) for i in (0, 2, 3))
                    part = table.slice(first, last - first)
                    x = matrix(part["vector"].combine_chunks(), width)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    a, b = np.nonzero(np.triu(x @ x.T >= cosine, 1))
                    mine = (kind[first + a] == kind[first + b]) & (size[first + a] == size[first + b])
                    if low != high:  # pairs within a block are compared where the block meets itself
                        mine &= block[first + a] != block[first + b]
                    a, b = a[mine], b[mine]
                    code = np.stack(part["code"].to_numpy())
                    for earlier in range(t):  # a pair counts in the first table that it shares
                        new = code[a, earlier] != code[b, earlier]
                        a, b = a[new], b[new]
                    root[first:last] = first + roots(last - first, a, b)
                    many = copies[first:last]
                    count[first:last] += (np.bincount(a, many[b], last - first) + np.bincount(b, many[a], last - first)).astype(np.int64)
            linked = count > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(count[linked]), pa.array(ids[root[linked]])], schema=schema)

    return run


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           cosine: float = COSINE, recall: float = RECALL, piece_bits: int = PIECE_BITS,
                           sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors of one label are linked if their cosine is at least ``cosine``.
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    vector that stands for its component.

    A vector that is null, empty or zero, or has a null or non-finite component,
    has no links, nor has one without a label or an id.  Only vectors of equal
    length are compared.  Repeated rows are one vector, but each is returned.  Rows
    with one id and different vectors have links of their own.  Other columns are ignored.

    The rotations are learned from ``sample_rows`` vectors, chosen by a hash of
    their id; every vector is in the tables.  A table entry with more than
    ``block_rows`` different vectors is compared in pairs of blocks, by several tasks.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(kind).alias("vector"),
                          F.col(label_col).cast("long").alias("label"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector"))
    rows = rows.withColumns({x: F.when(usable, h) for x, h in (("h1", F.xxhash64("label", "vector")), ("h2", F.hash("vector", "label")))})
    good = rows.where("h1 is not null")
    # one row for all equal vectors of a label; narrow rows count them
    members = keep(rows.select("vec_id", "h1", "h2"))
    copies = members.where("h1 is not null").distinct().groupBy("h1", "h2").agg(F.count("*").alias("copies"), F.min("vec_id").alias("id"))
    distinct = keep(good.groupBy("h1", "h2", "label").agg(F.first("vector").alias("vector")).join(copies, ["h1", "h2"]))
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    sample = [] if width is None else [r.vector for r in distinct.where(F.size("vector") == width).orderBy(F.xxhash64("id"), "id").select("vector").limit(sample_rows).collect()]
    sample = np.array(sample) if len(sample) > 1 else np.eye(width or 1)
    mean, directions = tables_for(sample / np.linalg.norm(sample, axis=1, keepdims=True), cosine, piece_bits, recall)
    coded = keep(distinct.select("id", "copies", "label", "vector")
                 .mapInArrow(_codes(mean, directions, piece_bits), f"id long, copies long, label long, vector {kind}, code array<int>"))
    entries = coded.select("id", F.posexplode("code").alias("t", "piece"), "label").select("id", "t", F.xxhash64("t", "piece", "label").alias("cell"))
    crowded = entries.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    company = entries.join(crowded, "cell").groupBy("id").agg(F.collect_list(F.struct("t", "cell", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))).alias("cells"))
    placed = coded.join(company, "id").select("*", F.inline("cells")).drop("cells").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = (placed.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}))
    found = keep(dealt.select(*GROUP, "block", "id", "copies", "label", "vector", "code").repartition(*GROUP).sortWithinPartitions(*GROUP)
                 .mapInArrow(_compare(cosine, len(mean)), "id long, n long, other long"))
    groups = keep(components(found, "id", "other"))
    smallest = groups.groupBy("root").agg(F.min("node").alias("component_id"))
    linked = (found.groupBy("id").agg(F.sum("n").alias("n"))
              .join(groups.join(smallest, "root").select(F.col("node").alias("id"), "component_id"), "id"))
    each = distinct.select("h1", "h2", "id", "copies").join(linked, "id", "left").select(
        "h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return (members.join(each, ["h1", "h2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
