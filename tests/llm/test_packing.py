"""Packed pieces lead back to every text, and fill sequences without gaps."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qualivault.llm.packing import encoder, pack, plan, token_ids
from qualivault.llm.queries import vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_and_places(spark, tokenizer):
    rng = random.Random(4)  # made-up texts
    text = lambda n: "".join(rng.choice(["The ", "cats' ", "don't\n\n", "été ", "42 ", "!!? ", "  x", "漢字", "\t"]) for _ in range(n))
    rows = [(i, text(rng.choice([0, 1, 5, 20, 40, 300]))) for i in range(150)]
    rows += [(500, None), (501, ""), (None, text(9)), rows[3], rows[3], (502, "a <|endoftext|> b"), (503, "word " * 63)]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumn("rank", F.lit("x")), vocabulary(), length=64, with_ids=True).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        docs[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    want = defaultdict(list)
    for doc, x in rows:
        want[doc].append([*tokenizer.encode(x or "", add_special_tokens=False).ids, 0])
    for doc, texts in want.items():
        if len(texts) == 1:
            pieces = sorted(docs[doc])
            assert [i for _, _, ids in pieces for i in ids] == texts[0]
            assert [p for p, _, _ in pieces] == list(range(-(-len(texts[0]) // 64)))
            assert all(len(ids) == 64 for _, _, ids in pieces[1:])
        else:
            assert sum(len(ids) for _, _, ids in docs[doc]) == sum(map(len, texts))
    total = sum(len(x) for texts in want.values() for x in texts)
    assert len(sequences) <= -(-total // 64) * 1.05 + 1


@pytest.mark.parametrize("space", [" ", "\t", "\n", "\u3000 ", "\r\n"])
def test_long_white_space(tokenizer, space):
    run = space * (1_000_000 // len(space))
    for text in (run, f"a{run}b", f"a {run}", f"{run}<|endoftext|>{run}9", f"{run}!{run} c"):
        assert token_ids(encoder(vocabulary()), text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_holds_exactly_the_pieces():
    rng = np.random.default_rng(0)
    counts = {int(k): int(n) for k, n in zip(*np.unique(np.append(rng.integers(1, 33, 3000), rng.integers(33, 65, 300)), return_counts=True))}
    used = defaultdict(int)
    patterns = plan(counts, 64)
    for pattern, times in patterns:
        assert sum(pattern) <= 64
        for x in pattern:
            used[x] += times
    assert used == counts
    assert sum(times for _, times in patterns) <= 1.01 * sum(k * n for k, n in counts.items()) / 64 + 1
    # halves and thirds leave no room
    assert sum(times for _, times in plan({32: 10, 16: 20, 21: 30}, 64)) == 20


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary()).collect() == []
