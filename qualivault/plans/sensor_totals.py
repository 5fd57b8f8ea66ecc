"""Sensor features kept up to date by what new readings change.

A batch's features follow from sums over its current readings.  A reading that is sent
again adds its new copy to these sums and takes the earlier one back.  The sums are exact
decimals, so what is taken back leaves no trace, and they can be stored as differences:
one small table for each delivery or micro-batch, added up when features are read.  Once
there are ``MERGE_AT`` of them, one table with their sums takes their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.functions.columns import count_where, safe_div
from qualivault.operators.dedupe import latest_per_key
from qualivault.plans.features import SENSOR_COLUMNS, reading_facts
from qualivault.plans.landing import LandedFeeds
from qualivault.plans.warehouse import Warehouse, part_id

FEATURE, TOTALS = "FEATURE", "SENSOR_TOTALS"
MERGE_AT, MERGED = 16, "-merged"
ORDER = ["INGESTED_AT", "_RAW_LOAD_TS"]
COPY = ["READING_ID", *ORDER, *SENSOR_COLUMNS]
#: Values count to six decimals and up to a billion.
VALUE, SQUARE = "decimal(15,6)", "decimal(31,12)"
COUNTS = ["TEMP_VIOLATIONS", "HUMIDITY_VIOLATIONS", "PRESSURE_VIOLATIONS", "VIOLATIONS"]


def reading_totals(readings: DataFrame, sign: str = "SIGN") -> DataFrame:
    """Per batch the sums of its readings, each counted ``sign`` times (1, or -1 to take it back)."""
    facts = readings.where(F.col("BATCH_ID").isNotNull()).select("BATCH_ID", F.col(sign).cast("int").alias("_S"), *reading_facts())
    s, value, deviation = F.col("_S"), F.col("TEMP_VALUE").try_cast(VALUE), F.col("TEMP_DEVIATION").try_cast(VALUE)

    def total(amount, kind: str = "bigint"):
        return F.coalesce(F.sum(s * amount), F.lit(0)).cast(kind)

    return facts.groupBy("BATCH_ID").agg(
        total(F.lit(1)).alias("READINGS"), total(value.isNotNull().cast("int")).alias("TEMPS"), total(value, "decimal(38,6)").alias("TEMP_SUM"),
        total((value * value).cast(SQUARE), "decimal(38,12)").alias("TEMP_SQUARES"),
        total(deviation.isNotNull().cast("int")).alias("DEVIATIONS"), total(deviation, "decimal(38,6)").alias("DEVIATION_SUM"),
        *[total(F.col(c).cast("int")).alias(c) for c in COUNTS])


def _added_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy("BATCH_ID").agg(*[F.sum(c).alias(c) for c in totals.columns if c != "BATCH_ID"])


def add_totals(wh: Warehouse, layer: str, totals: DataFrame, load_id: str, state: str = "") -> None:
    """Store how sums change.  Ids of loads begin with the ``state`` that they belong to and sort by age."""
    wh.append(layer, TOTALS, totals, load_id)
    loads = _current_loads(wh, layer, state)
    if len(loads) >= MERGE_AT:
        wh.append(layer, TOTALS, _added_up(read_totals(wh, layer, state)), loads[-1] + MERGED)


def _current_loads(wh: Warehouse, layer: str, state: str) -> list[str]:
    """The last table of merged sums, if there is one, and all loads after it."""
    loads = [load for load in wh.loads(layer, TOTALS) if load.startswith(state)]
    merged = [i for i, load in enumerate(loads) if load.endswith(MERGED)]
    return loads[merged[-1]:] if merged else loads


def read_totals(wh: Warehouse, layer: str, state: str = "") -> DataFrame:
    """The stored sums, in parts."""
    loads = _current_loads(wh, layer, state)
    return wh.read_appended(layer, TOTALS, with_load_id=True).where(F.col("LOAD_ID").isin(loads)).drop("LOAD_ID")


def features_from_totals(totals: DataFrame) -> DataFrame:
    """The columns of the sensor aggregates, from sums in any number of parts."""
    sums = _added_up(totals).where("READINGS > 0")
    n, total, squares = F.col("TEMPS"), F.col("TEMP_SUM"), F.col("TEMP_SQUARES")
    exact = (n.cast("decimal(10,0)") * squares.try_cast("decimal(27,12)")) - total.try_cast("decimal(18,6)") * total.try_cast("decimal(18,6)")
    rough = n * squares.cast("double") - total.cast("double") ** 2
    variance = safe_div(F.coalesce(exact.cast("double"), rough), n.cast("double") * (n - 1))
    return sums.select(
        "BATCH_ID", safe_div(total.cast("double"), n).alias("TEMP_AVG"), F.when(n > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("TEMP_STDDEV"),
        F.col("TEMP_VIOLATIONS").alias("TEMP_VIOLATION_COUNT"), safe_div(F.col("DEVIATION_SUM").cast("double"), "DEVIATIONS").alias("AVG_TEMP_DEVIATION_C"),
        (F.col("TEMP_VIOLATIONS") * 5).alias("TEMP_MAX_EXCURSION_MINS"), F.col("HUMIDITY_VIOLATIONS").alias("HUMIDITY_VIOLATION_COUNT"),
        F.col("PRESSURE_VIOLATIONS").alias("PRESSURE_VIOLATION_COUNT"), F.col("VIOLATIONS").alias("TOTAL_IOT_VIOLATIONS"),
        F.col("READINGS").alias("TOTAL_SENSOR_READINGS"))


def changed_totals(new: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """How ``new`` readings change the sums over ``earlier`` ones.

    Only earlier copies of the new readings are looked up; the others are neither
    shuffled nor sorted.
    """
    new = latest_per_key(new, ["READING_ID"], ORDER, SENSOR_COLUMNS).select(COPY)
    if earlier is None:
        return reading_totals(new.withColumn("SIGN", F.lit(1)))
    copies = earlier.select(COPY).join(new.select("READING_ID"), "READING_ID", "left_semi")
    old = latest_per_key(copies, ["READING_ID"], ORDER, SENSOR_COLUMNS).select(COPY)
    now = latest_per_key(new.unionByName(old), ["READING_ID"], ORDER, SENSOR_COLUMNS).select(COPY)
    return reading_totals(now.withColumn("SIGN", F.lit(1)).unionByName(old.withColumn("SIGN", F.lit(-1))))


def stored_sensor_features(feeds: LandedFeeds, wh: Warehouse) -> DataFrame:
    """Sensor aggregates of all landed readings, once the parts landed since the last call are added.

    Sums are kept for each state of the raw table: after a correction they start anew.
    """
    parts = {part_id(part): part for part in feeds.parts("sensor_readings")}
    state = f"{next(iter(parts))}+"  # loads are named after the table's first part and the last one taken in
    done = [load.removeprefix(state).removesuffix(MERGED) for load in wh.loads(FEATURE, TOTALS) if load.startswith(state)]
    new = feeds.after("sensor_readings", parts[max(done)] if done else None)
    if new:
        earlier = feeds.read("sensor_readings", list(parts.values())[:-len(new)]) if done else None
        add_totals(wh, FEATURE, changed_totals(feeds.read("sensor_readings", new), earlier), state + part_id(new[-1]), state)
    return features_from_totals(read_totals(wh, FEATURE, state))
