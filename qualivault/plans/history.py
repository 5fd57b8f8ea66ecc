"""Batch records over time: the review record of each batch, and the evidence
that was on file when it was released."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualivault.functions.columns import text_is_true
from qualivault.operators.dedupe import distinct_by, latest_per_key
from qualivault.operators.ranking import number_rows
from qualivault.plans import features as fe
from qualivault.sources.feeds import Feeds


# ------------------------------------------------------------------ review record

def _events(rows: DataFrame, source: str, record_id: str, time: str, detail: str) -> DataFrame:
    return rows.select("BATCH_ID", F.col(time).cast("timestamp_ntz").alias("EVENT_TIME"), F.lit(source).alias("SOURCE"),
                       F.col(record_id).alias("RECORD_ID"), F.col(detail).alias("DETAIL"))


def batch_events(feeds: Feeds) -> DataFrame:
    """Status changes, out-of-range readings, lab results, deviations, deliveries and
    audited actions of the known batches, each record by its latest copy."""
    versions = distinct_by(feeds.batch_master, ["BATCH_ID", "UPDATED_AT"], ["BATCH_STATUS"])
    readings = fe.current_readings(feeds, ["BATCH_ID", "EVENT_TIMESTAMP", "SENSOR_TYPE", "IS_OUT_OF_RANGE"])
    tests = fe.current_tests(feeds, ["BATCH_ID", "TEST_TIMESTAMP", "RESULT_STATUS"])
    deviations = fe.current_deviations(feeds, ["BATCH_ID", "REPORTED_AT", "SEVERITY"])
    deliveries = latest_per_key(feeds.batch_fulfillment, ["FULFILLMENT_ID"], ["_RAW_LOAD_TS"],
                                ["BATCH_ID", "FULFILLMENT_DATE", "DELIVERY_STATUS"])
    actions = latest_per_key(feeds.audit_trail, ["AUDIT_ID"], ["_RAW_LOAD_TS"], ["BATCH_ID", "EVENT_TIMESTAMP", "ACTION_TYPE"])
    events = [_events(versions, "BATCH", "BATCH_ID", "UPDATED_AT", "BATCH_STATUS"),
              _events(readings.where(text_is_true("IS_OUT_OF_RANGE")), "SENSOR", "READING_ID", "EVENT_TIMESTAMP", "SENSOR_TYPE"),
              _events(tests, "LAB_TEST", "TEST_ID", "TEST_TIMESTAMP", "RESULT_STATUS"),
              _events(deviations, "DEVIATION", "DEVIATION_ID", "REPORTED_AT", "SEVERITY"),
              _events(deliveries, "DELIVERY", "FULFILLMENT_ID", "FULFILLMENT_DATE", "DELIVERY_STATUS"),
              _events(actions, "AUDIT", "AUDIT_ID", "EVENT_TIMESTAMP", "ACTION_TYPE")]
    return reduce(DataFrame.unionByName, events).join(fe.batch_ids(feeds), "BATCH_ID", "left_semi")


def batch_event_history(feeds: Feeds) -> DataFrame:
    """The events of each batch, numbered from 1 in time order (unknown times last).

    All events are numbered in one distributed sort, and each batch's first number
    is taken off, so that a batch with very many events isn't one task's work.
    """
    order = [F.col("BATCH_ID"), F.col("EVENT_TIME").asc_nulls_last(), F.col("SOURCE"), F.col("RECORD_ID")]
    placed = number_rows(batch_events(feeds), order, "_PLACE", "bigint")
    first = placed.groupBy("BATCH_ID").agg(F.min("_PLACE").alias("_FIRST"))
    return placed.join(first, "BATCH_ID").select(
        "BATCH_ID", (F.col("_PLACE") - F.col("_FIRST") + 1).alias("EVENT_NO"), "EVENT_TIME", "SOURCE", "RECORD_ID", "DETAIL")


# ------------------------------------------------------------------ evidence at release

def _findings(rows: DataFrame, key: str, order: str, kind: str, counts: Column, columns: list[str]) -> DataFrame:
    """Findings per batch and the time they were on file: from the load of a record's
    copy up to the load of the first newer copy (null: still on file)."""
    copies = distinct_by(rows.where(F.col(key).isNotNull()), [key, order], ["BATCH_ID", "_RAW_LOAD_TS", *columns])
    newer = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    dated = copies.withColumn("_UNTIL", F.min("_RAW_LOAD_TS").over(newer))
    return dated.where(counts & F.col("BATCH_ID").isNotNull()) \
        .groupBy("BATCH_ID", F.lit(kind).alias("_KIND"), F.col("_RAW_LOAD_TS").alias("_FROM"), "_UNTIL") \
        .agg(F.count(F.lit(1)).alias("_N"))


def retrospective_release_audit(feeds: Feeds) -> DataFrame:
    """Findings against each released batch: those on file at its release, and those known now."""
    released = feeds.batch_master.where("BATCH_STATUS = 'RELEASED'").groupBy("BATCH_ID") \
        .agg(F.min("_RAW_LOAD_TS").alias("RELEASED_AT"))
    kinds = ["FAILED_TESTS", "IOT_VIOLATIONS", "CRITICAL_DEVIATIONS"]
    failed = _findings(feeds.lab_tests, "TEST_ID", "_RAW_LOAD_TS", kinds[0],
                       F.col("RESULT_STATUS").isin(*fe.FAIL_STATES), ["RESULT_STATUS"])
    violations = _findings(feeds.sensor_readings, "READING_ID", "INGESTED_AT", kinds[1],
                           text_is_true("IS_OUT_OF_RANGE"), ["IS_OUT_OF_RANGE"])
    critical = _findings(feeds.deviations, "DEVIATION_ID", "_RAW_LOAD_TS", kinds[2],
                         F.upper("SEVERITY") == "CRITICAL", ["SEVERITY"])
    findings = failed.unionByName(violations).unionByName(critical)
    now = F.col("_UNTIL").isNull()
    then = (F.col("_FROM") <= F.col("RELEASED_AT")) & (now | (F.col("_UNTIL") > F.col("RELEASED_AT")))
    counts = [F.coalesce(F.sum(F.when((F.col("_KIND") == kind) & on_file, F.col("_N"))), F.lit(0)).alias(f"{kind}_{name}")
              for kind in kinds for name, on_file in (("THEN", then), ("NOW", now))]
    worse = reduce(Column.__or__, [F.col(f"{kind}_NOW") > F.col(f"{kind}_THEN") for kind in kinds])
    return released.join(findings, "BATCH_ID", "left").groupBy("BATCH_ID", "RELEASED_AT").agg(*counts) \
        .withColumn("LOOKS_WORSE", worse)
