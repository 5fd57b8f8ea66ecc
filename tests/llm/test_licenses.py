"""Licence notices against a comparison of each notice with every place of a text."""

import random
import re

import pytest
from pyspark.sql import functions as F

from qualivault.llm import licenses
from qualivault.llm.licenses import NOTICES, find_licenses


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def expected(rows):
    """Document and notice, where four fifths of its shingles are within its length of each other."""
    out = set()
    for doc, text in rows:
        w = words(text)
        at = {}
        for width in range(1, 6):
            for i in range(len(w) - width + 1):
                at.setdefault(tuple(w[i:i + width]), []).append(i)
        for _, notice in NOTICES:
            n = words(notice)
            width = min(5, len(n))
            wanted = {tuple(n[i:i + width]) for i in range(len(n) - width + 1)}
            places = sorted((p, s) for s in wanted for p in at.get(s, ()))
            run = []
            for p, s in [*places, (10**9, None)]:
                if run and p - run[-1][0] > len(n):
                    if len({x for _, x in run}) >= 0.8 * len(wanted):
                        out.add((doc, notice, run[0][0], run[-1][0] + width))
                    run = []
                run.append((p, s))
    return out


@pytest.mark.parametrize("sent", [licenses.MAX_SENT_SHINGLES, 0])
def test_finds_notices(spark, monkeypatch, sent):
    monkeypatch.setattr(licenses, "MAX_SENT_SHINGLES", sent)
    rng = random.Random(8)  # made-up texts around real notices
    filler = lambda n: " ".join(rng.choice(["the", "license", "under", "this", "lorem", "version"]) for _ in range(n))
    rows = []
    for i in range(150):
        notice = rng.choice(NOTICES)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            notice[rng.randrange(len(notice))] = "changed"
        parts = [filler(rng.randint(0, 200)), rng.choice([" ", "\n * "]).join(notice), filler(rng.randint(0, 90)), rng.choice(NOTICES)[1].upper() if i % 5 == 0 else ""]
        rows.append((i, " ".join(parts)))
    rows += [(900, None), (901, ""), (902, "MIT"), (903, NOTICES[0][1] * 3), (904, filler(20_000))]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string").withColumn("shingle", F.lit("x"))).collect()
    assert {(r.doc_id, r.notice, r.start, r.end) for r in got} == expected(rows)
    assert len(got) == len(expected(rows))


def test_tells_related_licences_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or any later version"
    rows = [("LGPL-3.0", gnu.format("Lesser General Public License", "3")), ("LGPL-2.1", gnu.format("Lesser General Public License", "2.1")),
            ("AGPL-3.0", gnu.format("Affero General Public License", "3")), ("GPL-3.0", gnu.format("General Public License", "3")),
            ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."), ("AGPL-3.0", "Uses the GNU Affero General Public License version 3."),
            ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"), ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0 which"),
            ("BSL-1.0", "// Distributed under the Boost Software License, Version 1.0."),
            ("MIT", "It is licensed under the MIT license."), ("MIT", "You may use it under the terms of the MIT license."),
            ("Apache-2.0", "Code is under the Apache 2.0 license."), ("BSD-3-Clause", "See the BSD 3-Clause License"),
            ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"), ("GPL-3.0", "# SPDX-License-Identifier: GPL-3.0-or-later"),
            ("MIT", "// SPDX-License-Identifier: MIT"), ("MIT", "SPDX-License-Identifier: MIT"), ("GPL-3.0", "It is licensed under GPLv3."),
            ("Zlib", "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable for any damages\narising from the use of this software.")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_whole_licences_and_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x Released under the MIT License."), (None, "x Released under the MIT License.")], "doc_id long, text string")
    assert [tuple(r)[:2] for r in find_licenses(docs).collect()] == [(None, "MIT")]
    assert find_licenses(docs.limit(0)).collect() == []
    assert find_licenses(docs, spark.createDataFrame([("A", "..."), ("B", None)], "license string, notice string")).collect() == []
    long = " ".join(f"w{i}" for i in range(3000))  # made up
    docs = spark.createDataFrame([(1, f"before {long} after"), (2, long[:9000])], "doc_id long, text string")
    found = find_licenses(docs, spark.createDataFrame([("A", long), (None, "before w0")], "license string, notice string"))
    assert sorted(map(tuple, found.drop("notice").collect()), key=str) == [(1, "A", 1, 3001, 1.0), (1, None, 0, 2, 1.0)]
