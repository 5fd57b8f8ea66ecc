"""Bounded samples of rows for fitting a model on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_: Column) -> Column:
    """Whether a row is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(id_.cast("string")) % 5 == 0, F.lit(False))


def sample(rows: DataFrame, by: str, per_class: int, seed: int = 11) -> DataFrame:
    """About ``per_class`` rows of each value of ``by``, or all where there are fewer.

    Rows are chosen by a hash of their values.  A class is at most a few per cent
    over its share, and the number of classes is that of ``by``.
    """
    counts = rows.groupBy(by).agg(F.count("*").alias("n_of_class"))
    return (rows.join(F.broadcast(counts), by)
            .where(F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1 << 30)) < F.lit(float(1 << 30)) * per_class / F.col("n_of_class"))
            .drop("n_of_class"))
