"""Small helpers the operators share: row keys and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualivault.session import shared_folder


def keep(df: DataFrame) -> DataFrame:
    """``df`` stored once in the cluster's checkpoint folder.

    Later steps read the stored rows, so neither a lost executor nor a second
    reader computes them again.
    """
    shared_folder(df.sparkSession)  # names the folder where the session has none
    return df.checkpoint(eager=True)


def row_key(id_: Column, text: Column) -> list[Column]:
    """Two columns (``k1`` long, ``k2`` int) that only equal rows share.

    Null ids are replaced by a hash of the text, and rows that repeat an id
    with another text differ in ``k2``.
    """
    return [F.coalesce(id_.cast("long"), F.xxhash64(text)).alias("k1"), F.hash(text).alias("k2")]


def filtered(docs: DataFrame, text_col: str, keeps: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text ``keeps`` marks, with all their columns and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(keeps(batch.column(at))))

    at = docs.columns.index(text_col)
    return docs.mapInArrow(run, docs.schema)
