"""Mixing sources to target weights by entropy balancing.

Each source is to give a set number of words.  Of all ways to repeat and drop its
documents, entropy balancing (Hainmueller) takes the one that stays closest to one
copy of each: rates of exp(tilt * words), up to the most copies allowed.  The tilts
solve a convex dual problem by Newton's method.  Only the number of documents of each
source and length matters for it, so its rounds run over that small table.  Rates are
then rounded into whole copies along the documents' order by length, which keeps a
source's words within about one document of its target.

Everything is DataFrame operations.  Sums are of integers, so reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualivault.llm.frames import keep
from qualivault.operators.joins import bounded_broadcast
from qualivault.operators.ranking import number_rows

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Rates are whole numbers of so many parts.
UNIT = 1_000_000
#: How far a source's expected words may be from its target, as a share of its size.
TOLERANCE = 1e-5
MAX_ROUNDS = 100


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with ``place``, in order of name with null last, and ``target``.

    Targets add up to all sizes, in proportion to the weights, which repeat.  None is
    above ``most`` times its source's size; the rest goes to the others.
    """
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "place", "long")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1).cast("int") % len(weights) + 1)
    each = keep(numbered.withColumns({"weight": weight, "cap": F.col("source_size") * most}))
    total, shares = each.agg(F.sum("source_size"), F.sum("weight")).first()
    rest, before = total, None
    while before != (rest, shares):
        before = rest, shares
        capped = F.col("cap").cast("double") * (shares or 0) <= F.col("weight") * float(rest or 0)
        above, shares = each.agg(F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))).first()
        rest = (total or 0) - (above or 0)
    target = F.when(capped, F.col("cap").cast("double")).otherwise(F.col("weight") * float(rest or 0) / (shares or 1))
    return each.select("source", "source_size", "place", target.alias("target"))


def rate(most: int) -> Column:
    """Copies of a document, in parts of ``UNIT``, by its source's tilt."""
    tilted = F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(most) + 1)))
    return F.round(F.least(tilted, F.lit(float(most))) * UNIT).cast("long")


def solve_tilts(lengths: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``targets`` with the ``tilt`` at which the source's expected words meet its target.

    ``lengths`` has the number ``n`` of documents by ``place`` and ``size``.  Each round is
    a Newton step of every source on the logarithm of its words.  The solution lies in a
    known interval, which each round narrows; a step that leaves it is replaced by its middle.
    """
    ratio = F.col("target") / F.col("source_size")
    state = targets.where("source_size > 0").withColumns({
        "tilt": F.when(ratio >= most, F.lit(math.log(most))).otherwise(F.lit(0.0)),
        "low": F.least(F.log(ratio), F.lit(0.0)), "high": F.when(ratio < 1, F.lit(0.0)).otherwise(F.lit(math.log(most))), "met": F.lit(False)})
    exact = "decimal(38,0)"
    words = (F.col("n") * F.col("size")).cast("decimal(19,0)") * F.col("rate").cast("decimal(9,0)")
    free = F.when(F.col("rate") < most * UNIT, words.cast("decimal(28,0)") * F.col("size").cast("decimal(10,0)"))
    for _ in range(MAX_ROUNDS):
        sums = (lengths.join(bounded_broadcast(state.where("not met")), "place").withColumn("rate", rate(most))
                .groupBy("place").agg((F.sum(words).cast(exact) / UNIT).cast("double").alias("words"), (F.sum(free).cast(exact) / UNIT).cast("double").alias("slope")))
        over = F.col("words") > F.col("target")
        moved = state.join(sums, "place", "left").withColumns({
            "met": F.col("met") | (F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("source_size")),
            "low": F.when(over, F.col("low")).otherwise(F.coalesce(F.when(F.col("words").isNotNull(), F.col("tilt")), F.col("low"))),
            "high": F.when(over, F.col("tilt")).otherwise(F.col("high"))})
        step = F.col("tilt") - F.log(F.col("words") / F.col("target")) * F.try_divide(F.col("words"), F.col("slope"))
        inside = F.coalesce((step > F.col("low")) & (step < F.col("high")), F.lit(False))
        tilt = F.when(F.col("met"), F.col("tilt")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
        state = keep(moved.withColumn("tilt", tilt).select(state.columns))
        if state.where("not met").isEmpty():
            break
    return state


def whole_copies(rated: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``rated`` with ``copies``: rates rounded up or down so that their sum stays within half a copy all along ``order``."""
    placed = keep(rated.orderBy(*order)).withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = placed.groupBy("part").agg(F.sum("rate").alias("own")).select("part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("offset"))
    so_far = F.sum("rate").over(Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    up_to = placed.join(F.broadcast(offsets), "part").withColumn("up_to", F.col("offset") + so_far + UNIT // 2)
    copies = F.floor(F.col("up_to") / UNIT) - F.floor((F.col("up_to") - F.col("rate")) / UNIT)
    return up_to.withColumn("copies", copies).drop("part", "at", "offset", "up_to")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How many copies of each document a mix takes, so that its sources have the wanted weights.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size`` and ``target`` (words of
    the source, and those that it is to give), ``copies`` (0 to ``most``) and ``taken``
    (words, repeats counted).  ``source_targets`` says how targets are set.

    Null and empty texts have no words; they keep no place for others and are taken
    once or not at all.  Documents without a source form a source of their own.  Each
    row counts, repeated or not, and null ids stay null.  Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = keep(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")))
    by_length = keep(rows.groupBy("source", "size").agg(F.count("*").alias("n")))
    targets = keep(source_targets(by_length.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights, most))
    same = F.col("source").eqNullSafe(F.col("of"))
    named = bounded_broadcast(targets.select(F.col("source").alias("of"), "place"))
    tilts = solve_tilts(keep(by_length.where("size > 0").join(named, same).select("place", "size", "n")), targets.drop("source"), most)
    known = targets.join(tilts.select("place", "tilt"), "place", "left").withColumnRenamed("source", "of")
    rated = rows.join(bounded_broadcast(known), same).withColumn("rate", F.when(F.col("size") > 0, rate(most)).otherwise(F.lit(0)))
    mixed = whole_copies(rated.drop("of", "tilt"), ["place", "size", F.xxhash64("doc_id"), "doc_id"])
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
