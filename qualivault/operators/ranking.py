"""Numbering all rows of a DataFrame in a total order, without a global window.

The rows are range-partitioned and sorted by the order (a distributed sort:
no key group is gathered into one task when the order is total), and the
sorted result is checkpointed into the shared folder so that partition ids
and in-partition positions are stable.  Rows per partition (a table with one
row per partition) give each partition's offset; a row's number is its
partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualivault.session import shared_folder


def number_rows(df: DataFrame, order: Sequence[Column], name: str, kind: str = "int") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... of type ``kind``, following ``order`` (which must be total)."""
    shared_folder(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    placed = ordered.withColumn("_PID", F.spark_partition_id()) \
        .withColumn("_MID", F.monotonically_increasing_id())
    per_partition = placed.groupBy("_PID").agg(F.count(F.lit(1)).alias("_N"),
                                               F.min("_MID").alias("_FIRST"))
    before = Window.orderBy("_PID").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select("_PID", "_FIRST",
                                   F.coalesce(F.sum("_N").over(before), F.lit(0)).alias("_OFFSET"))
    numbered = placed.join(F.broadcast(offsets), "_PID")
    position = F.col("_OFFSET") + F.col("_MID") - F.col("_FIRST") + 1
    return numbered.withColumn(name, position.cast(kind)).drop("_PID", "_MID", "_FIRST", "_OFFSET")


def running_total(df: DataFrame, order: Sequence[Column], amount: str, name: str) -> DataFrame:
    """``df`` with ``name`` = sum of ``amount`` up to and including each row in ``order`` (which must be total)."""
    shared_folder(df.sparkSession)
    placed = df.orderBy(*order).checkpoint(eager=True).withColumn("_PID", F.spark_partition_id())
    before = Window.orderBy("_PID").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_PID").agg(F.sum(amount).alias("_N")) \
        .select("_PID", F.coalesce(F.sum("_N").over(before), F.lit(0)).alias("_OFFSET"))
    within = Window.partitionBy("_PID").orderBy(*order)
    return placed.join(F.broadcast(offsets), "_PID") \
        .withColumn(name, F.col("_OFFSET") + F.sum(amount).over(within)).drop("_PID", "_OFFSET")
