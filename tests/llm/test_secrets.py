"""Credentials in texts against a plain search; all credentials here are made up for the test."""

import hashlib
import re

from pyspark.sql import functions as F

from qualivault.llm.secrets import find_secrets, listed, masked

PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
TEXTS = [
    "password=abcdefgh1 x", "é𝄞 Token : 'AAAA.bbbb-9' and API_KEY=short secret=token=\"longvalue123\"", "AKIAABCDEFGHIJKL AKIA123 xAKIAZZZZZZZZZZZZZZ9",
    "deadbeef" * 4 + " " + "0" * 31 + " password=" + "ab" * 16, None, "", "nothing here", "passwd:AKIAABCDEFGHIJKL9", "secret=" + "x" * 9 + "\n" * 3 + "secret=yyyyyyyy",
    ("word " * 2000 + "password=abcdefgh1 ") * 20,
]


def test_base_findings(spark):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]
    want = []
    for doc, text in rows:
        found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, good)) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text or "") if good(m)]
        want.append((doc, ",".join(x for _, _, x in sorted(found))))
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string").withColumn("base", F.lit(1)))
    got = got.select("doc_id", listed(F.col("base")), listed(F.col("spans"))).collect()
    assert sorted(((d, b) for d, b, _ in got), key=str) == sorted(want, key=str)
    assert all(set(b.split(",")) <= set(s.split(",")) for _, b, s in got if b)


def test_weak_findings_need_their_other_half(spark):
    random = "Zx9" + "aB3" * 8
    rows = [(1, f"login: bob\nkey {random}"), (2, "login: bob and nothing else"), (3, f"only {random}"), (4, f"login: bob {'far ' * 300} {random}"),
            (5, f"https://db.example.org {random}"), (6, "https://db.example.org login: bob"), (7, "AKIAABCDEFGHIJKL9 " + random)]
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["user", "random"], 2: [], 3: [], 4: [], 5: ["endpoint", "random"], 6: [], 7: ["access", "random"]}


def test_long_findings_are_linked_on_both_sides(spark):
    key = "MIIEvQ9b" * 250
    rows = []
    for at in range(0, 1200, 150):
        rows += [(len(rows), f"{'.' * at} {key}\nclient_id=bob"), (len(rows) + 1, f"{'.' * at} client_id=bob\n{key}"), (len(rows) + 2, f"{'.' * at} {key}{' ' * 401}client_id=bob")]
    got = {r.doc_id: [(s.kind, s.end - s.start) for s in r.spans] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    user, random = ("user", len("client_id=bob")), ("random", 2000)
    assert got == {i: [[random, user], [user, random], []][i % 3] for i in range(len(rows))}


def test_masks(spark):
    rows = [(1, "é password=abcdefgh1 and " + "0a" * 16 + "."), (2, "clean"), (3, None), (4, "token=AKIAABCDEFGHIJKL9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tags", F.create_map(F.lit("a"), "doc_id"))
    got = find_secrets(docs, carried=["text", "tags"]).select("doc_id", masked(F.col("carried.text"), F.col("spans")), "carried.tags").collect()
    assert sorted(map(tuple, got)) == [(1, "é [secret] and [secret].", {"a": 1}), (2, "clean", {"a": 2}), (3, None, {"a": 3}), (4, "[secret]", {"a": 4})]


def test_digest_of_no_findings(spark):
    empty = find_secrets(spark.createDataFrame([(1, "x")], "doc_id long, text string")).select(F.sha2(listed(F.col("base")), 256)).first()[0]
    assert empty == hashlib.sha256(b"").hexdigest()
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
