"""SimHash groups against a comparison of every two fingerprints."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from qualivault.llm.components import components
from qualivault.llm.simhash import covering_masks, near_duplicates, near_fingerprints


def fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def groups(values, near):
    """Smallest member that each value reaches."""
    out = {v: v for v in values}
    for a in values:
        for b in values:
            if near(a, b) and out[a] != out[b]:
                low, high = sorted((out[a], out[b]))
                out = {k: low if v == high else v for k, v in out.items()}
    return out


def test_groups_documents(spark):
    rng = random.Random(5)  # made-up texts
    base = [[rng.choice(["ab", "Cd", "é", "gh", "ij", "k9", "lm"]) + str(rng.randint(0, 9)) for _ in range(80)] for _ in range(12)]
    rows = []
    for i in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(80)] = "new"
        rows.append((i, rng.choice([" ", "  \n"]).join(words)))
    rows += [(200, None), (201, ""), (202, " \t"), (203, "one"), (204, "one two"), (205, "ONE"), (None, "ONE"), (205, "one"), (206, "x " * 5000)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("fp", F.lit("other")))
    prints = {x: fingerprint(x) for _, x in rows}
    group = groups(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for i, x in rows:
        if i is not None:
            first[group[prints[x]]] = min(i, first.get(group[prints[x]], i))
    want = sorted(((i, f"{prints[x]:016x}", first[group[prints[x]]]) for i, x in rows), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == want


@pytest.mark.parametrize("bucket_rows", [2000, 3])
def test_links_join_exactly_the_near_fingerprints(spark, bucket_rows):
    rng = random.Random(bucket_rows)
    values = [rng.getrandbits(63) for _ in range(6)]
    for _ in range(150):
        values.append(rng.choice(values) ^ sum({1 << rng.randrange(63) for _ in range(rng.randint(1, 5))}))
    values = sorted(set(values))
    links = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 3, bucket_rows)
    assert all(bin(a ^ b).count("1") for a, b in links.collect())
    found = {}
    for node, root in components(links).collect():
        found.setdefault(root, set()).add(node)
    want = {}
    for v, g in groups(values, lambda a, b: (a ^ b).bit_count() <= 3).items():
        want.setdefault(g, set()).add(v)
    assert sorted(map(sorted, found.values())) == sorted(sorted(x) for x in want.values() if len(x) > 1)


def test_masks_leave_out_any_three_bits():
    masks = covering_masks(3, list(range(64)))
    rng = random.Random(1)
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & bits for m in masks)
    assert len(masks) == 15


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 200)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    odd = [(5000, 5000), (7, 6), (6, 7)]
    got = components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()
    by_root = {}
    for node, root in got:
        by_root.setdefault(root, []).append(node)
    assert sorted(map(len, by_root.values())) == [200, 201]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
