"""Data-quality jobs on the raw feeds: record-id checks, row-hash backfill and the account of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.functions.columns import sha256_hex
from qualivault.operators.vault import mark_current
from qualivault.plans.features import NO_BATCH, batch_ids
from qualivault.sources.feeds import FEED_SPECS, Feeds

HASH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def key_quality(feed: DataFrame, name: str, key: str) -> DataFrame:
    """One row: rows, null/blank ids, distinct ids, ids on several rows, repeated rows.

    Two aggregations per feed: rows per id (the id counts follow from that
    small result) and distinct whole rows.
    """
    k = F.col(key)
    blank = k.isNull() | (F.trim(k) == "")
    stats = feed.groupBy(key).agg(F.count(F.lit(1)).alias("_N")).agg(
        F.sum("_N").alias("ROWS"),
        F.sum(F.when(blank, F.col("_N")).otherwise(0)).alias("NULL_KEYS"),
        F.count(k).alias("DISTINCT_KEYS"),
        F.count(F.when(k.isNotNull() & (F.col("_N") > 1), 1)).alias("DUPLICATE_KEYS")).first()
    distinct_rows = feed.distinct().count()
    rows = stats["ROWS"] or 0
    spark = feed.sparkSession
    return spark.createDataFrame(
        [(name, rows, stats["NULL_KEYS"] or 0, stats["DISTINCT_KEYS"], stats["DUPLICATE_KEYS"],
          rows - distinct_rows)],
        "FEED string, ROWS bigint, NULL_KEYS bigint, DISTINCT_KEYS bigint, DUPLICATE_KEYS bigint, "
        "REPEATED_ROWS bigint")


def key_quality_check(feeds: Feeds) -> DataFrame:
    """Record-id quality of every feed (key = the feed's first column)."""
    out = None
    for name, spec in FEED_SPECS.items():
        part = key_quality(feeds.table(name), name, spec.key)
        out = part if out is None else out.unionByName(part)
    return out


def row_hash_filled(batch_master: DataFrame) -> DataFrame:
    """Delivered row hash, or SHA-256 of id, status and update time when missing."""
    text_time = F.coalesce(F.date_format(F.col("UPDATED_AT"), HASH_TIME_FORMAT), F.lit(""))
    computed = sha256_hex(F.concat(F.col("BATCH_ID"), F.coalesce(F.col("BATCH_STATUS"), F.lit("")),
                                   text_time))
    return batch_master.withColumn("_ROW_HASH_FILLED", F.coalesce(F.col("_ROW_HASH"), computed)) \
        .withColumn("WAS_FILLED", F.col("_ROW_HASH").isNull())


def row_hash_backfill(feeds: Feeds) -> DataFrame:
    return row_hash_filled(feeds.batch_master).select(
        "BATCH_ID", "_RAW_LOAD_TS", "UPDATED_AT", "_ROW_HASH_FILLED", "WAS_FILLED")


RECORD_FEEDS = {"sensor_readings": "INGESTED_AT", "lab_tests": "_RAW_LOAD_TS", "deviations": "_RAW_LOAD_TS",
                "material_purchases": "_RAW_LOAD_TS", "batch_fulfillment": "_RAW_LOAD_TS"}
FATES = ["REPEATED", "SUPERSEDED", "NO_BATCH", "UNKNOWN_BATCH", "USED"]


def record_fates(feeds: Feeds, name: str) -> DataFrame:
    """What became of a feed's records: FEED, RECORD_ID, BATCH_ID, FATE, and ROWS, which counts equal ones.

    Rows are told apart by two hashes of all their columns, next to their id, so that
    long texts are not shuffled.
    """
    rows, key = feeds.table(name), FEED_SPECS[name].key
    values = [*rows.columns, *[F.isnull(c) for c in rows.columns]]
    distinct = rows.select(F.col(key).alias("RECORD_ID"), F.col(RECORD_FEEDS[name]).alias("_AT"), "BATCH_ID", F.xxhash64(*values).alias("_H"), F.hash(*values).alias("_H2")) \
        .groupBy("RECORD_ID", "_AT", "BATCH_ID", "_H", "_H2").agg(F.count(F.lit(1)).alias("_N"))
    known = batch_ids(feeds).withColumn("_KNOWN", F.lit(True))
    marked = mark_current(distinct, "RECORD_ID", ["_AT", "_H", "_H2"]).join(known, "BATCH_ID", "left")
    fate = (F.when(~F.col("IS_CURRENT"), "SUPERSEDED").when(F.col("BATCH_ID").isNull() | (F.col("BATCH_ID") == NO_BATCH), "NO_BATCH")
            .when(F.col("_KNOWN").isNull(), "UNKNOWN_BATCH").otherwise("USED"))
    fates = F.array(F.struct(fate.alias("FATE"), F.lit(1).cast("long").alias("ROWS")), F.struct(F.lit("REPEATED").alias("FATE"), (F.col("_N") - 1).alias("ROWS")))
    return marked.select(F.lit(name).alias("FEED"), "RECORD_ID", "BATCH_ID", F.inline(fates)).where("ROWS > 0")


def fate_summary(fates: DataFrame) -> DataFrame:
    """Rows and batches of each feed and fate, 0 where there are none."""
    every = fates.sparkSession.createDataFrame([(feed, fate) for feed in RECORD_FEEDS for fate in FATES], "FEED string, FATE string")
    per_batch = fates.groupBy("FEED", "FATE", "BATCH_ID").agg(F.sum("ROWS").alias("ROWS"))
    found = per_batch.groupBy("FEED", "FATE").agg(F.sum("ROWS").alias("ROWS"), F.count("BATCH_ID").alias("BATCHES"))
    return every.join(found, ["FEED", "FATE"], "left").fillna(0)
