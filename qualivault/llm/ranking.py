"""Ranked search of a corpus by term-at-a-time evaluation with limited accumulators.

Counts over the whole corpus give each term its weight.  Executors then index their
documents in blocks and take one query after the other.  A query's terms come rarest
first, and a document gets an accumulator when a term first finds it.  Once as many
accumulators as results are wanted lie above all that the remaining terms can add,
no others are created; those that exist are still updated to their exact scores
(Moffat and Zobel's "continue" strategy).  The best of each block compete for the
final ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualivault.llm.words import ALPHANUMERIC, LOWER, split_words, text_slices, word_hashes

RESULTS = 50
#: Entries of a block's index; a longer text is a block of its own.
BLOCK_POSTINGS = 4_000_000
#: Text of the queries that executors hold at once; more of them are searched in several passes.
QUERY_BYTES = 16 << 20
#: Part of a document's length that counts, in hundredths.
LENGTH_SHARE = 50
NO_ID = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """Ids, all distinct terms (hashes, ascending), and each query's terms as places among them."""

    ids: list[int | None]
    terms: np.ndarray
    of_query: list[np.ndarray]


def read_queries(rows: list[tuple[int | None, str]]) -> Queries:
    """Rows of one id are one query with the terms of all of them."""
    terms: dict[int | None, list[np.ndarray]] = {}
    for id_, text in rows:
        for texts in text_slices(pa.array([text], pa.string())):
            terms.setdefault(id_, []).append(word_hashes(texts, split_words(texts, ALPHANUMERIC), LOWER))
    each = [np.unique(np.concatenate(x)) for x in terms.values()]
    known = np.unique(np.concatenate(each)) if each else np.zeros(0, np.uint64)
    return Queries(list(terms), known, [np.searchsorted(known, x) for x in each])


class Postings(NamedTuple):
    """Where query terms occur: document, term and number of times; and every document's number of words."""

    doc: np.ndarray
    term: np.ndarray
    times: np.ndarray
    n_words: np.ndarray


def index(column: pa.Array, terms: np.ndarray) -> Iterator[Postings]:
    """The postings of each slice of texts; documents are numbered from 0 in each."""
    for texts in text_slices(column):
        words = split_words(texts, ALPHANUMERIC)
        hashes = word_hashes(texts, words, LOWER)
        at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
        hit = np.flatnonzero(terms[at] == hashes) if len(terms) else np.zeros(0, np.int64)
        pairs, times = np.unique(words.row[hit] * max(len(terms), 1) + at[hit], return_counts=True)
        yield Postings(pairs // max(len(terms), 1), pairs % max(len(terms), 1), times, np.diff(words.of_row))


def _count(queries):
    """Documents that hold each term; as term -1 those with any word, as -2 the number of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = queries.value.terms
        found, docs, words = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for part in index(batch["text"], terms):
                found += np.bincount(part.term, minlength=len(terms))
                docs += np.count_nonzero(part.n_words)
                words += int(part.n_words.sum())
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2])), pa.array(np.append(found[used], [docs, words]))], names=["term", "n"])

    return run


def weights(found: np.ndarray, docs: int) -> np.ndarray:
    """Weight of terms by the number of documents that hold them, in thousandths."""
    return np.floor(1000 * np.log((2 * docs + 2) / (2 * found + 1))).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, equal ones by ascending id."""
    if len(scores) > most:
        kept = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:most]


def accumulate(terms: np.ndarray, first: np.ndarray, doc: np.ndarray, gain: np.ndarray, most_gain: np.ndarray, n_docs: int, most: int, to_beat: int) -> np.ndarray:
    """One query's scores of a block's documents; those that can't be among the ``most`` best may stay 0.

    ``terms`` come rarest first.  Postings are grouped by term, from ``first`` on.  ``to_beat`` is
    the lowest score that already has a place among the best.
    """
    remaining = np.append(np.cumsum(most_gain[terms][::-1])[::-1], 0)
    scores, creating = np.zeros(n_docs, np.int64), True
    for i, term in enumerate(terms.tolist()):
        if creating and (remaining[i] < to_beat or i and np.count_nonzero(scores > remaining[i]) >= most):
            creating = False
        mine = slice(first[term], first[term + 1])
        at = doc[mine]
        if creating:
            scores[at] += gain[mine]
        else:
            scores[at] += np.where(scores[at] > 0, gain[mine], 0)
    return scores


def _search(queries, weight: np.ndarray, order: list[np.ndarray], docs: int, words: int, most: int, block_postings: int):
    """The best documents of the task's share for every query."""
    def search_block(block: list[Postings], ids: np.ndarray, top: list[tuple[np.ndarray, np.ndarray]]) -> None:
        offsets = np.cumsum([0] + [len(p.n_words) for p in block])
        doc = np.concatenate([p.doc + o for p, o in zip(block, offsets)])
        term, times = (np.concatenate([p[i] for p in block]) for i in (1, 2))
        n_words = np.concatenate([p.n_words for p in block]).astype(np.int64)
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * n_words * docs // max(words, 1)
        by_term = np.argsort(term, kind="stable")
        doc, term, times = doc[by_term], term[by_term], times[by_term]
        gain = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
        first = np.searchsorted(term, np.arange(len(weight) + 1))
        most_gain = np.zeros(len(weight), np.int64)
        np.maximum.at(most_gain, term, gain)
        for q, terms in enumerate(order):
            had, had_ids = top[q]
            scores = accumulate(terms, first, doc, gain, most_gain, len(n_words), most, had[-1] if len(had) == most else 0)
            new = np.flatnonzero(scores)
            scores, new_ids = np.append(had, scores[new]), np.append(had_ids, ids[new])
            kept = best(scores, new_ids, most)
            top[q] = scores[kept], new_ids[kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in known.ids]
        block, ids, size = [], [], 0
        for batch in batches:
            ids.append(batch["doc_id"].fill_null(NO_ID).to_numpy())
            for part in index(batch["text"], known.terms):
                block.append(part)
                size += len(part.doc) + len(part.n_words)
            if size >= block_postings:
                search_block(block, np.concatenate(ids), top)
                block, ids, size = [], [], 0
        if block:
            search_block(block, np.concatenate(ids), top)
        for id_, (scores, found) in zip(known.ids, top):
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array([id_] * len(scores), pa.int64()), pa.array(found, mask=found == NO_ID), pa.array(scores)],
                                                 names=["item_id", "doc_id", "score"])

    return run


def _ranked(found: DataFrame, *keys: str, most: int) -> DataFrame:
    order = Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
           most: int = RESULTS, query_bytes: int = QUERY_BYTES, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """The ``most`` best documents for the text of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII, with A-Z
    in lower case.  A term counts by its rarity and, with falling returns, by its number
    in the document; long documents need more of them.  Scores are whole numbers.

    Null and empty texts have no terms: such an item finds nothing, and such a document
    isn't found.  Rows with the same item id are one item with the terms of all.  Each
    row of ``docs`` is a document, repeated or not; null ids rank behind others of the
    same score.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // query_bytes + 1
    found = None
    for i in range(passes):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        part = _pass(docs, read_queries([tuple(r) for r in mine]), most, block_postings)
        found = part if found is None else found.unionByName(part)
    # two steps, as every task of the search brings its own best
    local = _ranked(found.withColumn("slot", F.spark_partition_id() % 64), "slot", most=most)
    return _ranked(local, most=most).select("item_id", "rank", "doc_id", "score")


def _pass(docs: DataFrame, queries: Queries, most: int, block_postings: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    counts = dict(docs.mapInArrow(_count(shared), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n_docs, n_words = counts.pop(-1, 0), counts.pop(-2, 0)
    found = np.zeros(len(queries.terms), np.int64)
    found[list(counts)] = list(counts.values())
    order = [terms[np.argsort(found[terms], kind="stable")] for terms in queries.of_query]
    return docs.mapInArrow(_search(shared, weights(found, n_docs), order, n_docs, n_words, most, block_postings), "item_id long, doc_id long, score long")
