"""Pipeline configuration kept as a key-value table in the warehouse.

Default rows are inserted only where their key is absent (an anti-join and
an append), so operators can change a value and later runs keep it.  The
decision thresholds are read from it into ``Thresholds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.functions.decision import Thresholds
from qualivault.plans.warehouse import Warehouse

APP = "APP"
CONFIG = "PIPELINE_CONFIG"
CONFIG_SCHEMA = "CONFIG_KEY string, CONFIG_VALUE string, DESCRIPTION string"

# Failure-probability cut points of the recommended action.
RELEASE, RETEST, HOLD = (f"ML_FAILURE_THRESH_{action}" for action in ("RELEASE", "RETEST", "HOLD"))
DEFAULTS = [
    (RELEASE, "0.20", "failure probability at or below which the model recommends RELEASE"),
    (RETEST, "0.40", "failure probability at or below which the model recommends RETEST"),
    (HOLD, "0.65", "failure probability at or below which the model recommends HOLD"),
]


def ensure_defaults(wh: Warehouse) -> int:
    """Insert default rows whose key is not configured yet; returns rows inserted."""
    defaults = wh.spark.createDataFrame(DEFAULTS, CONFIG_SCHEMA)
    existing = wh.read_appended(APP, CONFIG)
    missing = defaults if existing is None else defaults.join(
        existing.select("CONFIG_KEY"), "CONFIG_KEY", "left_anti")
    return wh.append(APP, CONFIG, missing.coalesce(1))


def set_value(wh: Warehouse, key: str, value: str, description: str = "") -> None:
    """Record a new value for a key (the latest load wins)."""
    wh.append(APP, CONFIG, wh.spark.createDataFrame([(key, value, description)], CONFIG_SCHEMA))


def current_config(wh: Warehouse) -> DataFrame:
    """One row per key: the value of its latest load."""
    df = wh.read_appended(APP, CONFIG, with_load_id=True)
    if df is None:
        df = wh.spark.createDataFrame([], CONFIG_SCHEMA + ", LOAD_ID string")
    picked = df.groupBy("CONFIG_KEY").agg(F.max(F.struct("LOAD_ID", "CONFIG_VALUE")).alias("_V"))
    return picked.select("CONFIG_KEY", F.col("_V.CONFIG_VALUE").alias("CONFIG_VALUE"))


def thresholds(wh: Warehouse) -> Thresholds:
    ensure_defaults(wh)
    values = {r.CONFIG_KEY: float(r.CONFIG_VALUE) for r in current_config(wh).collect()}
    return Thresholds(release=values[RELEASE], retest=values[RETEST],
                      hold=values[HOLD])
