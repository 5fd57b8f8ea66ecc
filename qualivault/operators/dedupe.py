"""Row selection per key without windows over whole key groups.

``latest_per_key`` keeps, per key, the row that is greatest by the given
ordering columns.  It is one hash-partitioned aggregation of
``max(struct(order..., payload...))``: map-side partial aggregation reduces
each input partition to one row per key before the shuffle, so a key holding
a third of all rows costs no more than any other key.  The payload columns
take part in the comparison as final tie-breaks, so the pick is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None,
                   drop_null_keys: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    Nulls in an ordering column rank lowest (so "latest, nulls last").
    ``columns`` limits the payload carried (default: all other columns).
    """
    keys = list(keys)
    order = list(order)
    payload = [c for c in (columns if columns is not None else df.columns)
               if c not in keys and c not in order]
    if drop_null_keys:
        cond = None
        for k in keys:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        df = df.filter(cond)
    packed = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_pick")
    out = df.groupBy(*keys).agg(packed)
    wanted = set(keys + order + payload)
    return out.select(*[F.col(c) if c in keys else F.col("_pick")[c].alias(c)
                        for c in df.columns if c in wanted])


def distinct_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Collapse rows that are copies of one delivery (equal in ``keys``).

    Only valid where the feed promises that rows equal in ``keys`` are
    identical; the narrow projection keeps the shuffle small.
    """
    cols = list(dict.fromkeys(list(keys) + list(columns)))
    return df.select(*cols).dropDuplicates(list(keys))
