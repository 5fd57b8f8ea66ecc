"""Search for licence notices in texts.

Notices are compared by shingles of five words; a shorter notice is one shingle of all
its words.  Windows of a text retrieve the
notices they may hold by MinHash: with 32 bands of one row, a window that shares
a fifth of its shingles with a notice meets it in some band with probability
0.999.  What is retrieved is then verified by exact containment.

Shingles that no notice has say nothing about any, so they are dropped while the
text is read, and only the rare others are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualivault.llm.frames import keep, row_key

SHINGLE = 5
CONTAINMENT = 0.8
BANDS = 32
#: More shingles than these aren't sent to every executor but joined by shuffles.
MAX_SENT_SHINGLES = 1_000_000
#: Up to so many notices, short ones are looked for only at words that one of them begins with.
MAX_BEGINS = 10_000
#: Notices by the identifier of their licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v2.0"),
    ("EPL-1.0", "under the terms of the Eclipse Public License v1.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("MIT", "licensed under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("Apache-2.0", "under the terms of the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1"),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0"),
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("EPL-2.0", "SPDX-License-Identifier: EPL-2.0"),
    ("BSL-1.0", "SPDX-License-Identifier: BSL-1.0"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Zlib", "SPDX-License-Identifier: Zlib"),
    ("Unlicense", "SPDX-License-Identifier: Unlicense"),
    ("GPL-3.0", "licensed under GPLv3"),
    ("GPL-3.0", "licensed under the GPLv3"),
    ("GPL-2.0", "licensed under GPLv2"),
    ("GPL-2.0", "licensed under the GPLv2"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def notices(spark: SparkSession) -> DataFrame:
    """``NOTICES`` as a table of ``license`` and ``notice``."""
    return spark.createDataFrame(NOTICES, "license string, notice string")


def _words(rows: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """The words of a text: runs of letters and digits in lower case."""
    return rows.select(*keys, F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)).alias("words"))


def _positions(words: DataFrame, keys: list[str], widths: list[int | Column], begins: list[str] | None = None) -> DataFrame:
    """A row for every run of so many words: width, place and hash.

    Runs shorter than ``SHINGLE`` count only where they start with a word of ``begins``, if given.
    """
    def runs(width: int | Column) -> Column:
        at = F.sequence(F.lit(1), F.size("words") - width + 1)
        if begins is not None and width < SHINGLE:
            at = F.filter(at, lambda i: F.element_at("words", i).isin(begins))
        return F.when(F.size("words") >= width, F.transform(at, lambda i: F.struct(
            F.lit(width).alias("width"), (i - 1).alias("at"), F.xxhash64(F.slice("words", i, F.lit(width))).alias("shingle"))))

    return words.select(*keys, F.explode(F.array(*map(runs, widths))).alias("runs")).select(*keys, F.inline("runs"))


def _min_hashes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each set of shingles and band, the smallest of the band's hashes."""
    lows = rows.groupBy(*keys).agg(*(F.min(F.xxhash64("shingle", F.lit(i))).alias(f"b{i}") for i in range(BANDS)))
    return lows.select(*keys, F.posexplode(F.array(*(f"b{i}" for i in range(BANDS)))).alias("band", "low"))


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licence notices in documents: ``doc_id``, ``license``, ``notice``, ``start``, ``end``, ``containment``.

    A row is a run of words (``start`` to ``end``, exclusive) that has at least
    ``containment`` of a notice's shingles.  Copies of a notice that follow each
    other within its length are one run.  ``templates`` has ``license`` and
    ``notice``, which may be a whole licence; ``NOTICES`` where it isn't given.

    Texts that are null, empty or shorter than a notice don't have it, and
    templates without words find none.  Repeated rows count as one; null ids stay null.  Other columns are
    ignored.
    """
    templates = notices(docs.sparkSession) if templates is None else templates
    templates = templates.select("license", "notice").distinct().withColumn("template", F.xxhash64("license", "notice"))
    words = _words(templates, "notice", ["template"]).where(F.size("words") > 0)
    wanted = keep(_positions(words.withColumn("n_words", F.least(F.size("words"), F.lit(SHINGLE))), ["template"], [F.col("n_words")]))
    # windows of twice the notice's length, rounded up to a power of two, overlap by half
    sets = keep(wanted.groupBy("template", "width").agg(F.count_distinct("shingle").alias("n"), (F.max("at") + F.col("width")).alias("words"))
                .withColumn("step", F.pow(F.lit(2), F.ceil(F.log2("words"))).cast("int")))
    n_shingles, n_sets = wanted.count(), sets.count()
    send = F.broadcast if max(n_shingles, BANDS * n_sets) <= MAX_SENT_SHINGLES else lambda rows: rows
    steps = {r.width: sorted(r.steps) for r in sets.groupBy("width").agg(F.collect_set("step").alias("steps")).collect()} or {SHINGLE: [1]}

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = _words(rows.select(*row_key(F.col("doc_id"), F.col("text")), "doc_id", "text"), "text", ["k1", "k2", "doc_id"])
    begins = None
    if n_sets <= MAX_BEGINS:
        short = words.where(F.size("words") < SHINGLE).select(F.element_at("words", 1).alias("word")).distinct()
        begins = [r.word for r in short.collect()]
    known = keep(_positions(texts, ["k1", "k2", "doc_id"], list(steps), begins).join(send(wanted.select("width", "shingle").distinct()), ["width", "shingle"]).distinct())
    own_steps = reduce(lambda other, width: F.when(F.col("width") == width, F.array(*map(F.lit, steps[width]))).otherwise(other), steps, F.lit(None))
    windows = (known.withColumn("step", F.explode(own_steps))
               .withColumn("window", F.explode(F.array(F.floor(F.col("at") / F.col("step")), F.floor(F.col("at") / F.col("step")) - 1))))
    bands = _min_hashes(windows, ["k1", "k2", "width", "step", "window"])
    of_notices = _min_hashes(wanted.join(sets, ["template", "width"]), ["template", "width", "step"])
    candidates = bands.join(send(of_notices), ["width", "step", "band", "low"]).select("k1", "k2", "template").distinct()

    shared = (known.join(send(wanted.select("template", "width", "shingle").distinct()), ["width", "shingle"])
              .join(candidates, ["k1", "k2", "template"], "left_semi").join(send(sets.select("template", "n", "words")), "template"))
    in_text = Window.partitionBy("k1", "k2", "template").orderBy("at")
    runs = (shared.withColumn("new", F.coalesce(F.col("at") - F.lag("at").over(in_text) > F.col("words"), F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(in_text)))
    return (runs.groupBy("k1", "k2", "template", "run")
            .agg(F.first("doc_id").alias("doc_id"), F.min("at").alias("start"), F.max(F.col("at") + F.col("width")).alias("end"), (F.count_distinct("shingle") / F.first("n")).alias("containment"))
            .where(F.col("containment") >= containment).join(templates, "template").select("doc_id", "license", "notice", "start", "end", "containment"))
