"""Layer builds and the full refresh: load the vault, rebuild the feature and gold
layers, with a run log and health summary.

Each layer is a sequence of Spark jobs writing Parquet under one warehouse
root.  The run log gets a STARTED row before a layer and a COMPLETED or
FAILED row after it; the first failing layer stops the refresh.  Writing the
log never replaces the original error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.functions.decision import ml_action
from qualivault.plans import config
from qualivault.plans.gold import BatchContext, with_decision
from qualivault.plans.landing import RAW, LandedFeeds, ingest_raw_feeds, raw_feeds
from qualivault.plans.model import ReleaseModel, load_model
from qualivault.plans.sensor_totals import stored_sensor_features
from qualivault.plans.silver import SILVER, VAULT_NAMES, load_vault
from qualivault.plans.views import numbered
from qualivault.plans.warehouse import Warehouse, new_id
from qualivault.sources import fs
from qualivault.sources.feeds import FEED_SPECS, Feeds

FEATURE, GOLD = "FEATURE", "GOLD"

# Frames of a batch context, and the tables that store them.
FEATURE_FRAMES = {"quality": "FEAT_BATCH_QUALITY_FEATURES", "ml_input": "FEAT_ML_INPUT",
                  "violations": "FEAT_FDA_RULE_VIOLATIONS", "financial": "FEAT_FINANCIAL_FEATURES",
                  "enhanced": "FEAT_ML_ENHANCED"}
GOLD_FRAMES = {"predictions": "ML_PREDICTIONS", "overrides": "RULE_ENGINE_OVERRIDES", "fact": "BATCH_FACT"}
# Frames that are built first, side by side; the others of their layer are built from them.
FIRST = {"quality", "financial", "enhanced", "predictions", "overrides"}
FEATURE_TABLES = list(FEATURE_FRAMES.values())
GOLD_TABLES = list(GOLD_FRAMES.values())


# ------------------------------------------------------------------ layers

def build_silver(feeds: Feeds, wh: Warehouse, as_of: datetime | None = None,
                 stop_after: str | None = None) -> list[tuple[str, int]]:
    return load_vault(feeds, wh, as_of=as_of, stop_after=stop_after)


def _replace_all(ctx: BatchContext, wh: Warehouse, layer: str, frames: dict[str, str]) -> list[tuple[str, int]]:
    """Replace a layer's tables together: the first ones side by side, then the others from these."""
    counts = {}
    with wh.change() as change, ThreadPoolExecutor(max_workers=len(frames)) as pool:
        def replace(attr: str) -> None:
            counts[attr] = change.replace(layer, frames[attr], getattr(ctx, attr), key="BATCH_ID")
            ctx.__dict__[attr] = change.read(layer, frames[attr])

        for first in (True, False):
            list(pool.map(replace, [attr for attr in frames if (attr in FIRST) == first]))
    return [(name, counts[attr]) for attr, name in frames.items()]


def build_features(feeds: Feeds, wh: Warehouse) -> list[tuple[str, int]]:
    """Replace the five feature tables."""
    sensors = stored_sensor_features(feeds, wh) if isinstance(feeds, LandedFeeds) else None
    return _replace_all(BatchContext(feeds, sensors=sensors), wh, FEATURE, FEATURE_FRAMES)


def stored_context(feeds: Feeds, wh: Warehouse, frames: dict[str, tuple[str, str]], model: ReleaseModel | None = None) -> BatchContext:
    """A context that reads the given frames from the tables that store them."""
    ctx = BatchContext(feeds, model=model, thresholds=config.thresholds(wh))
    for attr, (layer, table) in frames.items():
        df = wh.read(layer, table)
        if df is None:
            raise FileNotFoundError(f"{layer} table {table} is missing in {wh.root}; run a refresh")
        ctx.__dict__[attr] = df
    return ctx


STORED_FEATURES = {attr: (FEATURE, table) for attr, table in FEATURE_FRAMES.items()}
STORED = STORED_FEATURES | {attr: (GOLD, table) for attr, table in GOLD_FRAMES.items()}


def stored_ml_input(wh: Warehouse) -> DataFrame:
    """The model input as the feature layer stores it."""
    return wh.read(FEATURE, FEATURE_FRAMES["ml_input"])


def build_gold(feeds: Feeds, wh: Warehouse, model: ReleaseModel) -> list[tuple[str, int]]:
    """Replace predictions, overrides and the batch fact, from the stored feature tables and limits."""
    return _replace_all(stored_context(feeds, wh, STORED_FEATURES, model), wh, GOLD, GOLD_FRAMES)


# ------------------------------------------------------------------ full refresh

def run_logged(wh: Warehouse, run_id: str, step: int, layer: str, work):
    """Run one layer between a STARTED and a COMPLETED/FAILED run-log row.

    ``work()`` returns (table, rows) pairs; their rows are the layer's
    ROWS_PROCESSED.  A failure is logged and then re-raised unchanged.
    """
    wh.log(run_id, step, layer, "STARTED")
    try:
        counts = work()
    except Exception as err:  # the layer failed: record it, then re-raise the same error
        try:
            wh.log(run_id, step + 1, layer, "FAILED", error=f"{type(err).__name__}: {err}")
        finally:
            raise err
    wh.log(run_id, step + 1, layer, "COMPLETED", rows=sum(n for _, n in counts))
    return counts


def run_full_refresh(feeds: Feeds, wh: Warehouse, model_dir: str | Callable[[DataFrame], str]) -> DataFrame:
    """SILVER, FEATURE and GOLD in order; returns this run's log rows with the outcome.

    ``model_dir`` is the folder of a trained model, or gives it for the stored model
    input: training is then part of GOLD.
    The decision thresholds come from the warehouse's pipeline configuration.
    """
    run_id = new_id()

    def model() -> ReleaseModel:
        return load_model(model_dir(stored_ml_input(wh)) if callable(model_dir) else model_dir)

    steps = [("SILVER", lambda: build_silver(feeds, wh)),
             ("FEATURE", lambda: build_features(feeds, wh)),
             ("GOLD", lambda: build_gold(feeds, wh, model()))]
    result = "SUCCESS"
    for i, (layer, work) in enumerate(steps):
        try:
            run_logged(wh, run_id, 2 * i + 1, layer, work)
        except Exception:
            result = f"FAILED_AT_{layer}"
            break
    log = wh.run_log().where(F.col("RUN_ID") == run_id)
    return log.select("STEP_NO", "LAYER", "STATUS", "ROWS_PROCESSED", "ERROR_MESSAGE",
                      F.lit(result).alias("RUN_RESULT"))


def table_counts(wh: Warehouse) -> list[tuple[str, str, int]]:
    """Layer, name and rows of every table of a refreshed warehouse."""
    raw = raw_feeds(wh)
    return [*((RAW, name, raw.table(name).count()) for name in FEED_SPECS),
            *((SILVER, name, wh.count(SILVER, name, appended=True)) for name in VAULT_NAMES),
            *((FEATURE, name, wh.count(FEATURE, name, appended=False)) for name in FEATURE_TABLES),
            *((GOLD, name, wh.count(GOLD, name, appended=False)) for name in GOLD_TABLES)]


def refresh_with_deliveries(wh: Warehouse, deliveries: Sequence[Feeds], trained: Callable[[Feeds, DataFrame], str]) -> DataFrame:
    """Land and refresh with one delivery after the other, in the same warehouse.

    ``trained`` gives the folder of a model for all that has been landed, and its stored model input.  Returns every table's rows after the first delivery and after the last.
    """
    counts = []
    for delivery in deliveries:
        ingest_raw_feeds(delivery, wh)
        raw = raw_feeds(wh)
        last = run_full_refresh(raw, wh, partial(trained, raw)).orderBy(F.col("STEP_NO").desc()).first()
        if last.RUN_RESULT != "SUCCESS":
            raise RuntimeError(f"refresh of {wh.root} ended with {last.RUN_RESULT}: {last.ERROR_MESSAGE}")
        counts.append(table_counts(wh))
    rows = [(*first, last[-1]) for first, last in zip(counts[0], counts[-1])]
    return wh.spark.createDataFrame(rows, "LAYER string, TABLE_NAME string, ROWS_BEFORE bigint, ROWS_AFTER bigint")


def change_release_threshold(wh: Warehouse, release: float) -> DataFrame:
    """Store a new release limit and decide every batch anew from its stored probability.

    Rewrites the stored predictions and the batch fact; returns each batch's old and
    new decision and profit.  Later refreshes use the stored limit.
    """
    config.set_value(wh, config.RELEASE, str(release))
    limits = config.thresholds(wh)
    predictions, old = wh.read(GOLD, "ML_PREDICTIONS"), wh.read(GOLD, "BATCH_FACT")
    action = ml_action("FAILURE_PROBABILITY", limits)
    with wh.change() as change:
        change.replace(GOLD, "ML_PREDICTIONS", predictions.withColumn("ML_ACTION", action), key="BATCH_ID")
        change.replace(GOLD, "BATCH_FACT", with_decision(old.withColumn("ML_ACTION", action)), key="BATCH_ID")
    new = wh.read(GOLD, "BATCH_FACT").select(
        "BATCH_ID", F.col("FINAL_DECISION").alias("NEW_DECISION"), F.col("FINAL_PROFIT").alias("NEW_PROFIT"))
    return old.join(new, "BATCH_ID").select(
        "BATCH_ID", "FAILURE_PROBABILITY", F.col("FINAL_DECISION").alias("OLD_DECISION"), "NEW_DECISION",
        F.col("FINAL_PROFIT").alias("OLD_PROFIT"), "NEW_PROFIT")


def warehouse_health(wh: Warehouse) -> DataFrame:
    """Tables, rows and last successful run per layer."""
    spark = wh.spark
    rows = []
    raw = raw_feeds(wh)
    raw_total = sum(raw.table(name).count() for name in FEED_SPECS if wh.current_version(RAW, name))
    rows.append(("RAW", len(FEED_SPECS), raw_total))
    rows.append(("SILVER", len(VAULT_NAMES),
                 sum(wh.count(SILVER, n, appended=True) for n in VAULT_NAMES)))
    rows.append(("FEATURE", len(FEATURE_TABLES),
                 sum(wh.count(FEATURE, n, appended=False) for n in FEATURE_TABLES)))
    rows.append(("GOLD", len(GOLD_TABLES), sum(wh.count(GOLD, n, appended=False) for n in GOLD_TABLES)))
    counts = spark.createDataFrame(rows, "LAYER string, TABLES int, TOTAL_ROWS bigint")
    last = wh.run_log().where(F.col("STATUS") == "COMPLETED").groupBy("LAYER") \
        .agg(F.max("STARTED_AT").alias("LAST_SUCCESS_AT"))
    return counts.join(last, "LAYER", "left").select("LAYER", "TABLES", "TOTAL_ROWS",
                                                     "LAST_SUCCESS_AT")


def run_log_recent(wh: Warehouse, n: int = 20) -> DataFrame:
    log = wh.run_log()
    out = numbered(log, "ROW_NO", [F.col("STARTED_AT").desc(), F.col("RUN_ID")], n)
    return out.select("ROW_NO", "RUN_ID", "LAYER", "STATUS", "ROWS_PROCESSED", "ERROR_MESSAGE",
                      "STARTED_AT")


def run_log_failures(wh: Warehouse, n: int = 5) -> DataFrame:
    log = wh.run_log().where(F.col("STATUS") == "FAILED")
    out = numbered(log, "ROW_NO", [F.col("STARTED_AT").desc(), F.col("RUN_ID")], n)
    return out.select("ROW_NO", "RUN_ID", "LAYER", "ERROR_MESSAGE", "STARTED_AT")


# ------------------------------------------------------------------ space

def remove_old_versions(wh: Warehouse, keep_hours: float = 0) -> DataFrame:
    """Delete contents that newer ones replaced more than ``keep_hours`` ago; rows and bytes per table, before and after.

    Readers that started earlier can finish if they take no longer.  Only folders that
    this process wrote are deleted; bytes that others left stay visible in the result.
    Logs, settings and models are not touched.
    """
    tables = [*((RAW, name) for name in FEED_SPECS), *((SILVER, name) for name in VAULT_NAMES),
              *((FEATURE, name) for name in FEATURE_TABLES), *((GOLD, name) for name in GOLD_TABLES)]

    def sizes() -> list[tuple[int, int]]:
        rows = {name: n for _, name, n in table_counts(wh)}
        return [(rows[name], fs.stored_bytes(wh.spark, wh.path(layer, name))) for layer, name in tables]

    before = sizes()
    for layer, name in tables:
        wh.remove_replaced(layer, name, keep_hours)
    counts = [(*table, rows, after, size, left) for table, (rows, size), (after, left) in zip(tables, before, sizes())]
    return wh.spark.createDataFrame(counts, "LAYER string, TABLE_NAME string, ROWS_BEFORE long, ROWS_AFTER long, BYTES_BEFORE long, BYTES_AFTER long")
