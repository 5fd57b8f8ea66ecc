"""Generic hub, link and satellite loaders (new rows = candidates not yet stored).

Every loader is a pure function ``(source rows, existing rows) -> rows to
append``: candidates are reduced per key with one aggregation (first load
time = min of the load column), then anti-joined with what the target already
holds.  Keys are compared null-safely, so a null change column equals a null
already stored and is not inserted again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.functions.columns import sha256_hex

LOAD_TS = "_RAW_LOAD_TS"


def _not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def hub_candidates(source: DataFrame, key: str, hash_name: str, record_source: str) -> DataFrame:
    """One row per non-null business key: hash key and first load time."""
    rows = _not_null(source.select(key, LOAD_TS), [key]).groupBy(key) \
        .agg(F.min(LOAD_TS).alias("LOAD_DATE"))
    return rows.select(sha256_hex(key).alias(hash_name), key, "LOAD_DATE",
                       F.lit(record_source).alias("RECORD_SOURCE"))


def link_candidates(source: DataFrame, keys: Sequence[str], hub_hashes: Sequence[str],
                    record_source: str, extra_aggs: Sequence = ()) -> DataFrame:
    """One row per distinct non-null key tuple: link hash, hub hashes, first load time."""
    keys = list(keys)
    rows = _not_null(source, keys).groupBy(*keys).agg(F.min(LOAD_TS).alias("LOAD_DATE"),
                                                      *extra_aggs)
    extra = [c for c in rows.columns if c not in keys and c != "LOAD_DATE"]
    return rows.select(sha256_hex(*keys).alias("HK_LINK"),
                       *[sha256_hex(k).alias(h) for k, h in zip(keys, hub_hashes)],
                       *keys, "LOAD_DATE", *extra, F.lit(record_source).alias("RECORD_SOURCE"))


def sat_first_seen(source: DataFrame, key: str, hash_name: str, change_cols: Sequence[str],
                   record_source: str) -> DataFrame:
    """One row per key and combination of change columns, with its first load time."""
    cols = [key, *change_cols]
    rows = _not_null(source, [key]).groupBy(*cols).agg(F.min(LOAD_TS).alias("LOAD_DATE"))
    return rows.select(sha256_hex(key).alias(hash_name), *cols, "LOAD_DATE",
                       F.lit(record_source).alias("RECORD_SOURCE"))


def sat_versions(source: DataFrame, key: str, hash_name: str, version_cols: Sequence[str],
                 attributes: Sequence[str], record_source: str) -> DataFrame:
    """One row per key and version columns (rows equal in them are copies)."""
    cols = list(dict.fromkeys([key, LOAD_TS, *version_cols, *attributes]))
    rows = _not_null(source.select(*cols), [key]).dropDuplicates([key, LOAD_TS, *version_cols])
    return rows.select(sha256_hex(key).alias(hash_name), key,
                       F.col(LOAD_TS).alias("LOAD_DATE"),
                       *[c for c in cols if c not in (key, LOAD_TS)],
                       F.lit(record_source).alias("RECORD_SOURCE"))


def not_yet_stored(candidates: DataFrame, existing: DataFrame | None, keys: Sequence[str],
                   never_null: bool = False) -> DataFrame:
    """Candidates whose ``keys`` the target does not hold.

    They are compared null-safely, unless they are ``never_null``: then candidates that were
    grouped by the keys are matched where they are, without another shuffle.
    """
    if existing is None:
        return candidates
    stored = existing.select(*keys)
    cond = [candidates[k] == stored[k] if never_null else candidates[k].eqNullSafe(stored[k]) for k in keys]
    return candidates.join(stored, cond, "left_anti")


def mark_current(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """IS_CURRENT on the greatest row per key by ``order`` (nulls lowest).

    The greatest ``order`` per key is one partially aggregated maximum; rows
    are flagged by a null-safe join back on key and order, so a key with very
    many versions is never sorted in one task.
    """
    order = list(order)
    latest = df.groupBy(key).agg(F.max(F.struct(*order)).alias("_L"))
    latest = latest.select(F.col(key).alias("_K"), *[F.col("_L")[c].alias(f"_L_{c}") for c in order],
                           F.lit(True).alias("_HIT"))
    cond = [df[key] == latest["_K"]] + [df[c].eqNullSafe(latest[f"_L_{c}"]) for c in order]
    flagged = df.join(latest, cond, "left")
    return flagged.withColumn("IS_CURRENT", F.coalesce(F.col("_HIT"), F.lit(False))) \
        .drop("_K", "_HIT", *[f"_L_{c}" for c in order])
