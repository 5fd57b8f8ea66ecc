"""Runnable jobs: one function per report or load, each taking ``(spark, source_dir)``.

``source_dir`` holds the delivered feed tables as ``<name>.parquet``.  Jobs
that write tables take ``warehouse``, the folder of a warehouse to continue;
without it they start a new one below the shared folder that
``spark.checkpoint.dir`` names.  Jobs that need the failure model train it once
per set of feeds and reuse it.  Reports on scored batches read the stored batch fact,
which is built the first time one of them needs it.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualivault.functions.decision import ml_action
from qualivault.operators import vault as VT
from qualivault.operators.metrics import BATCHES, SIMULATIONS, metric_query
from qualivault.plans import assistant, checks, features as fe, finance as fin, gold, history, landing
from qualivault.plans import model as ml, recalls, refresh, reports, rules, silver, views, whatif
from qualivault.plans.config import thresholds
from qualivault.plans.model_store import ensure_trained, release_model
from qualivault.plans.warehouse import Warehouse, new_id, utc_now
from qualivault.session import shared_folder
from qualivault.sources.feeds import FEED_SPECS, QUESTION_TABLE, SCENARIO_TABLE, Feeds
from qualivault.sources.ingest import read_csv_feed


def feeds_of(spark: SparkSession, source_dir: str) -> Feeds:
    return Feeds(spark, source_dir)


def context(spark: SparkSession, source_dir: str, scored: bool = True) -> gold.BatchContext:
    feeds = feeds_of(spark, source_dir)
    return reports.context_of(spark, feeds) if scored else gold.BatchContext(feeds)


def open_warehouse(spark: SparkSession, purpose: str, folder: str | None = None) -> Warehouse:
    """The warehouse in ``folder``, or a new one."""
    return Warehouse(spark, folder or f"{shared_folder(spark)}/qualivault/warehouses/{purpose}-{new_id()}")


def replaced(spark: SparkSession, layer: str, table: str, rows: DataFrame, folder: str | None) -> DataFrame:
    """``rows``, written as the new version of a warehouse table."""
    wh = open_warehouse(spark, table.lower(), folder)
    wh.replace(layer, table, rows)
    return wh.read(layer, table)


# ------------------------------------------------------------------ raw and quality checks

def ingest_raw_feeds(spark, source_dir, warehouse=None):
    """Land the nine feeds as typed raw tables with quarantine; counts per feed."""
    return landing.ingest_raw_feeds(feeds_of(spark, source_dir), open_warehouse(spark, "ingest", warehouse))


def _csv_files(spark, folder):
    return lambda name: read_csv_feed(spark, f"{folder}/{name}.csv", FEED_SPECS[name])


def ingest_csv_deliveries(spark, folders, warehouse=None):
    """Land folders of CSV files one after another; counts per delivery and feed, with the rows then stored."""
    return landing.land_deliveries(open_warehouse(spark, "ingest", warehouse), [_csv_files(spark, folder) for folder in folders])


def ingest_csv_feeds(spark, source_dir, warehouse=None):
    """Land the nine feeds from ``<name>.csv`` files or folders with header lines; counts per feed.

    Load columns that a file lacks become the run's time, the file's name and null.
    Files landed before are skipped.
    """
    return landing.land_delivery(open_warehouse(spark, "ingest", warehouse), _csv_files(spark, source_dir))


def replace_batch_records(spark, source_dir, warehouse, pattern="%"):
    """Replace a warehouse's raw records of the batches with an id LIKE ``pattern`` by those in ``source_dir``."""
    return landing.replace_batch_records(feeds_of(spark, source_dir), Warehouse(spark, warehouse), pattern)


def key_quality_check(spark, source_dir):
    """Record-id quality of every feed: rows, null ids, distinct and repeated ids, repeated rows."""
    return checks.key_quality_check(feeds_of(spark, source_dir))


def row_hash_backfill(spark, source_dir, warehouse=None):
    """Fill missing source row hashes of batch records from id, status and update time.

    Rewrites the warehouse's batch records, which are landed first if it has none.
    """
    feeds, wh = feeds_of(spark, source_dir), open_warehouse(spark, "hashes", warehouse)
    landing.fill_row_hashes(feeds, wh)
    return checks.row_hash_backfill(feeds)


def reconcile_records(spark, source_dir, warehouse=None):
    """Every record's fate (used, repeated, superseded, without or with an unknown batch), stored; rows and batches per feed and fate."""
    feeds, wh = feeds_of(spark, source_dir), open_warehouse(spark, "reconciled", warehouse)
    fates = reduce(DataFrame.unionByName, [checks.record_fates(feeds, name) for name in checks.RECORD_FEEDS])
    wh.replace("APP", "RECORD_FATES", fates)
    return checks.fate_summary(wh.read("APP", "RECORD_FATES"))


CURRENT_ROW_LEAD = ["BATCH_ID", "PRODUCT_ID", "BATCH_STATUS", "START_TIME", "END_TIME", "UPDATED_AT",
                    "_RAW_LOAD_TS"]


def current_batch_rows(spark, source_dir):
    """Latest delivered record of each batch: identifying columns first, then the rest."""
    cur = fe.current_batch_rows(feeds_of(spark, source_dir))
    return cur.select(*CURRENT_ROW_LEAD, *[c for c in cur.columns if c not in CURRENT_ROW_LEAD])


# ------------------------------------------------------------------ vault

def _load(spark, source_dir, names, purpose, feeds=None, warehouse=None):
    wh = open_warehouse(spark, purpose, warehouse)
    feeds = feeds or feeds_of(spark, source_dir)
    as_of = utc_now()
    objs = {o.name: o for o in silver.VAULT_OBJECTS}
    for n in names:
        silver.load_object(objs[n], feeds, wh, as_of)
    return wh


def _stored(wh, name):
    return wh.read_appended(silver.SILVER, name)


HUB_KEYS = [("PRODUCT", "HUB_PRODUCT", "PRODUCT_ID", "HK_PRODUCT"),
            ("CUSTOMER", "HUB_CUSTOMER", "CUSTOMER_ID", "HK_CUSTOMER"),
            ("AGREEMENT", "HUB_AGREEMENT", "AGREEMENT_ID", "HK_AGREEMENT"),
            ("SENSOR", "HUB_SENSOR", "SENSOR_ID", "HK_SENSOR"),
            ("LAB_TEST", "HUB_LAB_TEST", "TEST_ID", "HK_LAB_TEST"),
            ("DEVIATION", "HUB_DEVIATION", "DEVIATION_ID", "HK_DEVIATION"),
            ("FDA_RULE", "HUB_FDA_RULE", "PENALTY_RULE_ID", "HK_FDA_RULE")]


def hub_batch_load(spark, source_dir):
    """Batch hub rows of a first load: one per batch id with its hash key and first load time."""
    wh = _load(spark, source_dir, ["HUB_BATCH"], "hub")
    return _stored(wh, "HUB_BATCH").select("HK_BATCH", "BATCH_ID", "LOAD_DATE")


def hub_keys_load(spark, source_dir):
    """First load of the product, customer, agreement, sensor, lab-test, deviation and rule hubs."""
    wh = _load(spark, source_dir, [h[1] for h in HUB_KEYS], "hubs")
    out = None
    for hub, table, key, hk in HUB_KEYS:
        part = _stored(wh, table).select(F.lit(hub).alias("HUB"), F.col(key).alias("BUSINESS_KEY"),
                                         F.col(hk).alias("HASH_KEY"), "LOAD_DATE")
        out = part if out is None else out.unionByName(part)
    return out


def load_cutoff(batch_master: DataFrame) -> datetime:
    """A cutoff inside the load history: the median distinct load time."""
    times = batch_master.select("_RAW_LOAD_TS").distinct()
    return times.agg(F.percentile_approx("_RAW_LOAD_TS", 0.5)).first()[0]


def hub_incremental_watermark(spark, source_dir, cutoff: datetime | None = None):
    """Rows the second, incremental batch-hub load appends after a first load up to a cutoff."""
    feeds = feeds_of(spark, source_dir)
    cutoff = cutoff or load_cutoff(feeds.batch_master)
    early = Feeds(spark, source_dir, lambda name: feeds.table(name).where(
        F.col("_RAW_LOAD_TS") <= F.lit(cutoff)))
    wh = _load(spark, source_dir, ["HUB_BATCH"], "watermark", feeds=early)
    first_run = _stored(wh, "HUB_BATCH")  # lists the first load's files only
    _load_into(wh, feeds, "HUB_BATCH")
    all_rows = _stored(wh, "HUB_BATCH")
    if first_run is None:
        return all_rows.select("HK_BATCH", "BATCH_ID", "LOAD_DATE")
    return all_rows.join(first_run.select("HK_BATCH"), "HK_BATCH", "left_anti") \
        .select("HK_BATCH", "BATCH_ID", "LOAD_DATE")


def _load_into(wh, feeds, name):
    obj = {o.name: o for o in silver.VAULT_OBJECTS}[name]
    return silver.load_object(obj, feeds, wh, utc_now())


LINK_PAIRS = [("BATCH_PRODUCT", "LNK_BATCH_PRODUCT", "BATCH_ID", "PRODUCT_ID"),
              ("CUSTOMER_AGREEMENT", "LNK_CUSTOMER_AGREEMENT", "CUSTOMER_ID", "AGREEMENT_ID"),
              ("AGREEMENT_PRODUCT", "LNK_AGREEMENT_PRODUCT", "AGREEMENT_ID", "PRODUCT_ID"),
              ("BATCH_LAB_TEST", "LNK_BATCH_LAB_TEST", "BATCH_ID", "TEST_ID"),
              ("BATCH_DEVIATION", "LNK_BATCH_DEVIATION", "BATCH_ID", "DEVIATION_ID")]


def link_pairs_load(spark, source_dir):
    """First load of the five two-way links (batch-product, customer-agreement, ...)."""
    wh = _load(spark, source_dir, [p[1] for p in LINK_PAIRS], "links")
    out = None
    for link, table, k1, k2 in LINK_PAIRS:
        part = _stored(wh, table).select(F.lit(link).alias("LINK"), F.col(k1).alias("KEY_1"),
                                         F.col(k2).alias("KEY_2"), "HK_LINK", "LOAD_DATE")
        out = part if out is None else out.unionByName(part)
    return out


def link_batch_sensor(spark, source_dir):
    """Batch-sensor link rows with the distinct readings of each pair."""
    feeds = feeds_of(spark, source_dir)
    wh = _load(spark, source_dir, ["LNK_BATCH_SENSOR"], "sensorlink", feeds)
    readings = feeds.sensor_readings.where(F.col("BATCH_ID").isNotNull() & F.col("SENSOR_ID").isNotNull()) \
        .groupBy("BATCH_ID", "SENSOR_ID").agg(F.count_distinct("READING_ID").alias("READINGS"))
    return _stored(wh, "LNK_BATCH_SENSOR").select("BATCH_ID", "SENSOR_ID", "HK_LINK", "LOAD_DATE") \
        .join(readings, ["BATCH_ID", "SENSOR_ID"], "left")


def link_batch_agreement(spark, source_dir):
    """First load of the batch-agreement-product link from deliveries with a batch."""
    wh = _load(spark, source_dir, ["LNK_BATCH_AGREEMENT"], "agreementlink")
    return _stored(wh, "LNK_BATCH_AGREEMENT").select("BATCH_ID", "AGREEMENT_ID", "PRODUCT_ID",
                                                     "HK_LINK", "LOAD_DATE")


def sat_batch_history(spark, source_dir):
    """Every delivered version of a batch's attributes, with the current one marked."""
    wh = _load(spark, source_dir, ["SAT_BATCH"], "satbatch")
    rows = _stored(wh, "SAT_BATCH")
    return VT.mark_current(rows, "HK_BATCH", ["LOAD_DATE", "UPDATED_AT"]).select(
        "HK_BATCH", "BATCH_ID", "LOAD_DATE", "UPDATED_AT", "BATCH_STATUS", "PRODUCT_ID",
        "START_TIME", "END_TIME", "BATCH_SIZE", "IS_CURRENT")


def sat_name_change(spark, source_dir):
    """Product and customer versions recorded when a name/type/market combination first appears."""
    wh = _load(spark, source_dir, ["SAT_PRODUCT", "SAT_CUSTOMER"], "satnames")
    p = _stored(wh, "SAT_PRODUCT").select(
        F.lit("PRODUCT").alias("SATELLITE"), F.col("PRODUCT_ID").alias("BUSINESS_KEY"),
        F.col("PRODUCT_NAME").alias("NAME"), F.col("PRODUCT_TYPE").alias("TYPE"),
        F.lit(None).cast("string").alias("MARKET"), "LOAD_DATE")
    c = _stored(wh, "SAT_CUSTOMER").select(
        F.lit("CUSTOMER").alias("SATELLITE"), F.col("CUSTOMER_ID").alias("BUSINESS_KEY"),
        F.col("CUSTOMER_NAME").alias("NAME"), F.col("CUSTOMER_TYPE").alias("TYPE"),
        F.col("REGULATORY_MARKET").alias("MARKET"), "LOAD_DATE")
    return p.unionByName(c)


def sat_sensor_profile(spark, source_dir):
    """Each sensor's type and location combinations with their first load time."""
    wh = _load(spark, source_dir, ["SAT_SENSOR"], "satsensor")
    return _stored(wh, "SAT_SENSOR").select("HK_SENSOR", "SENSOR_ID", "SENSOR_TYPE", "LOCATION",
                                            "LOAD_DATE")


def sat_material_cost(spark, source_dir):
    """Material lots bought per batch with total and unit cost."""
    wh = _load(spark, source_dir, ["SAT_MATERIAL_COST"], "satmaterial")
    return _stored(wh, "SAT_MATERIAL_COST").select(
        "MATERIAL_ID", "BATCH_ID", "MATERIAL_CATEGORY", "LOAD_DATE", "QUANTITY",
        "TOTAL_MATERIAL_COST", "COST_PER_UNIT")


def sat_fulfillment(spark, source_dir):
    """Delivery versions on the batch-agreement link."""
    wh = _load(spark, source_dir, ["SAT_BATCH_FULFILLMENT"], "satdelivery")
    return _stored(wh, "SAT_BATCH_FULFILLMENT").select(
        "FULFILLMENT_ID", "HK_LINK", "LOAD_DATE", "FULFILLED_QTY", "FULFILLMENT_DATE",
        "DELIVERY_STATUS", "DELAY_DAYS")


SATS_BY_LOAD = [("AGREEMENT", "SAT_AGREEMENT", "AGREEMENT_ID", "HK_AGREEMENT"),
                ("LAB_TEST", "SAT_LAB_TEST", "TEST_ID", "HK_LAB_TEST"),
                ("DEVIATION", "SAT_DEVIATION", "DEVIATION_ID", "HK_DEVIATION"),
                ("FDA_RULE", "SAT_FDA_RULE", "PENALTY_RULE_ID", "HK_FDA_RULE")]


def sat_by_load_time(spark, source_dir):
    """Agreement, lab-test, deviation and rule versions by load time, current one marked."""
    wh = _load(spark, source_dir, [s[1] for s in SATS_BY_LOAD], "satload")
    out = None
    for sat, table, key, hk in SATS_BY_LOAD:
        rows = _stored(wh, table).select(F.lit(sat).alias("SATELLITE"),
                                         F.col(key).alias("BUSINESS_KEY"),
                                         F.col(hk).alias("HASH_KEY"), "LOAD_DATE")
        part = VT.mark_current(rows, "HASH_KEY", ["LOAD_DATE"])
        out = part if out is None else out.unionByName(part)
    return out


def silver_rule_links(spark, source_dir, warehouse=None):
    """Add the batch-rule links that raw lab, sensor and deviation records trigger; all links."""
    wh = _load(spark, source_dir, ["LNK_BATCH_FDA_RULE"], "rulelinks", warehouse=warehouse)
    return _stored(wh, "LNK_BATCH_FDA_RULE").select("BATCH_ID", "PENALTY_RULE_ID", "HK_LINK")


def build_silver_vault(spark, source_dir, warehouse=None):
    """Load what is new into the 26 vault objects; rows inserted per object."""
    feeds = feeds_of(spark, source_dir)
    wh = open_warehouse(spark, "silver", warehouse)
    run_id = new_id()
    counts = refresh.run_logged(wh, run_id, 1, "SILVER", lambda: refresh.build_silver(feeds, wh))
    return spark.createDataFrame(counts, "OBJECT string, ROWS_INSERTED bigint")


def silver_rerun_idempotent(spark, source_dir, stop_after: str = "LNK_BATCH_PRODUCT"):
    """Stop a vault load after one object, restart it, then run it once more."""
    feeds = feeds_of(spark, source_dir)
    wh = open_warehouse(spark, "rerun")
    as_of = utc_now()
    try:
        silver.load_vault(feeds, wh, as_of=as_of, stop_after=stop_after)
    except silver.LoadStopped:
        pass
    silver.load_vault(feeds, wh, as_of=as_of)
    last = silver.load_vault(feeds, wh, as_of=as_of)
    totals = silver.vault_counts(wh)
    return spark.createDataFrame([(n, c, totals[n]) for n, c in last],
                                 "OBJECT string, ROWS_INSERTED bigint, ROWS_TOTAL bigint")


# ------------------------------------------------------------------ features

def lab_features(spark, source_dir):
    """Per-batch test counts by status, failure flags and spec distance."""
    return fe.lab_features(feeds_of(spark, source_dir))


def repeat_test_counts(spark, source_dir):
    """Repeated lab tests per batch id."""
    return fe.repeat_test_counts(feeds_of(spark, source_dir))


def sensor_features(spark, source_dir):
    """Per-batch temperature statistics and violation counts."""
    return fe.sensor_features(feeds_of(spark, source_dir))


def deviation_features(spark, source_dir):
    """Per-batch deviation counts by severity and type, and weighted score."""
    return fe.deviation_features(feeds_of(spark, source_dir))


def batch_duration_hours(spark, source_dir):
    """Per-batch duration in hour boundaries and descriptive attributes."""
    return fe.batch_duration_hours(feeds_of(spark, source_dir))


def quality_features(spark, source_dir, warehouse=None):
    """Per-batch quality features: rates, densities and interactions."""
    rows = fe.quality_feature_table(feeds_of(spark, source_dir))
    return replaced(spark, "FEATURE", "FEAT_BATCH_QUALITY_FEATURES", rows, warehouse).select(*fe.QUALITY_COLUMNS)


def temporal_buckets(spark, source_dir):
    """Per-batch start-time features and size/duration buckets."""
    return fe.temporal_buckets(feeds_of(spark, source_dir))


def ml_input_features(spark, source_dir):
    """The 39-feature model input per batch."""
    return fe.ml_input_features(feeds_of(spark, source_dir))


def delivery_metrics(spark, source_dir):
    """Per-batch delivery counts and on-time rate."""
    return fe.delivery_metrics(feeds_of(spark, source_dir))


def ml_enhanced_features(spark, source_dir, warehouse=None):
    """Per-batch start-time features with delivery counts."""
    rows = fe.ml_enhanced_features(feeds_of(spark, source_dir))
    return replaced(spark, "FEATURE", "FEAT_ML_ENHANCED", rows, warehouse)


def build_feature_layer(spark, source_dir, warehouse=None):
    """Land the feeds, then rebuild the five feature tables; rows per table."""
    wh = open_warehouse(spark, "feature", warehouse)
    landing.ingest_raw_feeds(feeds_of(spark, source_dir), wh)
    counts = refresh.run_logged(wh, new_id(), 1, "FEATURE",
                                lambda: refresh.build_features(landing.raw_feeds(wh), wh))
    return spark.createDataFrame(counts, "TABLE_NAME string, ROWS bigint")


# ------------------------------------------------------------------ rules and money

def active_rule_versions(spark, source_dir):
    """Regulatory rules in force with their flags as booleans."""
    return rules.active_rule_versions(feeds_of(spark, source_dir))


def rule_violations(spark, source_dir, warehouse=None):
    """Every active rule each batch violates, with estimated penalty."""
    rows = rules.rule_violations(feeds_of(spark, source_dir))
    return replaced(spark, "FEATURE", "FEAT_FDA_RULE_VIOLATIONS", rows, warehouse)


def rule_overrides(spark, source_dir, warehouse=None):
    """Per-batch summary of rule violations: flags, hold days, counts, penalty."""
    rows = rules.rule_overrides(feeds_of(spark, source_dir))
    return replaced(spark, "GOLD", "RULE_ENGINE_OVERRIDES", rows, warehouse)


def recall_customer_list(spark, source_dir):
    """Deliveries of batches that break a rule with a recall class, with the customer to tell."""
    feeds = feeds_of(spark, source_dir)
    return recalls.recall_customer_list(feeds, rules.rule_violations(feeds))


def rule_change_impact(spark, source_dir, new_rules: DataFrame | None = None):
    """Violations, blocks, penalties and decisions of every batch under the rules in force and under ``new_rules``."""
    ctx = context(spark, source_dir)
    return gold.rule_change_impact(ctx, ctx.active_rules if new_rules is None else new_rules)


def agreement_settlement(spark, source_dir):
    """Quantity delivered and open, revenue and delay penalty of every agreement."""
    return fin.agreement_settlement(feeds_of(spark, source_dir))


def fulfillment_revenue(spark, source_dir):
    """Delivery revenue and delay penalties per delivered batch id."""
    return fin.fulfillment_revenue(feeds_of(spark, source_dir))


def prorata_agreement_revenue(spark, source_dir):
    """Live agreement value and penalty spread over the product's batches."""
    return fin.prorata_agreement_revenue(feeds_of(spark, source_dir))


def material_cost_per_batch(spark, source_dir):
    """Purchased material cost per batch."""
    return fin.material_cost_per_batch(feeds_of(spark, source_dir))


def financial_features(spark, source_dir, warehouse=None):
    """Per-batch revenue, cost, margin and penalty exposure."""
    rows = fin.financial_features(feeds_of(spark, source_dir))
    return replaced(spark, "FEATURE", "FEAT_FINANCIAL_FEATURES", rows, warehouse)


def financial_risk_score(spark, source_dir):
    """Per-batch financial risk from penalty ratio and on-time shortfall."""
    ctx = context(spark, source_dir, scored=False)
    return ctx.financial_risk


def pnl_by_decision(spark, source_dir):
    """Revenue, profit and penalty of every batch under each decision."""
    return context(spark, source_dir, scored=False).pnl


def batch_meta_dosage(spark, source_dir):
    """Descriptive batch facts and dosage form from the current record."""
    return context(spark, source_dir, scored=False).meta


def risk_tags(spark, source_dir):
    """Three prioritised regulatory risk tags per batch."""
    return context(spark, source_dir, scored=False).tags


def top3_deviations(spark, source_dir):
    """Up to three deviation types per batch by priority and recency."""
    return gold.top3_deviations(feeds_of(spark, source_dir))


def violation_share(spark, source_dir):
    """Whole-percent shares of the main risk contributors per batch."""
    return views.violation_share(context(spark, source_dir, scored=False).quality)


def temperature_top10(spark, source_dir):
    """Ten batches with the most temperature violations."""
    return views.temperature_top10(context(spark, source_dir, scored=False).quality)


def deviation_top10(spark, source_dir):
    """Ten batches with the most critical deviations."""
    return views.deviation_top10(context(spark, source_dir, scored=False).quality)


def fda_violations_top15(spark, source_dir):
    """First fifteen rule violations by category and penalty."""
    return views.fda_violations_top15(context(spark, source_dir, scored=False).violations)


def product_type_options(spark, source_dir):
    """Distinct product types of current batch records, numbered."""
    return views.product_type_options(context(spark, source_dir, scored=False).current)


# ------------------------------------------------------------------ model

def class_balance(spark, source_dir):
    """Batches per release label and their share."""
    return ml.class_balance(fe.current_batch_rows(feeds_of(spark, source_dir)))


def risk_label(spark, source_dir):
    """Linear quality risk score labelled against its exact 58th percentile."""
    ctx = context(spark, source_dir, scored=False)
    return ml.risk_label(ctx.quality, ctx.temporal)


def risk_label_approx(spark, source_dir):
    """Risk labels with an approximate (sketch) 58th-percentile cutoff."""
    ctx = context(spark, source_dir, scored=False)
    return ml.risk_label(ctx.quality, ctx.temporal, approximate=True)


def train_release_model(spark, source_dir):
    """Train (or reuse) the failure model for these feeds; its evaluation row."""
    model_dir = ensure_trained(spark, feeds_of(spark, source_dir), cross_validated=True)
    return ml.metrics_frame(spark, ml.saved_metrics(spark, model_dir))


def feature_importance_top15(spark, source_dir):
    """The fifteen most important model features."""
    model_dir = ensure_trained(spark, feeds_of(spark, source_dir))
    return ml.importances_top(spark, model_dir, 15)


def model_classification_report(spark, source_dir):
    """Precision, recall and F1 per class of the failure model on its held-out batches."""
    ctx = context(spark, source_dir)
    return ml.classification_report(ctx.ml_input, ctx.current, ctx.model)


def backtest_release_model(spark, source_dir):
    """How well models of all earlier half-years rank the failures of the next."""
    ctx = context(spark, source_dir, scored=False)
    return ml.backtest(ctx.ml_input, ctx.current)


def score_batch_failure(spark, source_dir, warehouse=None):
    """Failure probability, release score and recommended action per batch, by the warehouse's limits."""
    ctx = context(spark, source_dir)
    rows = ctx.predictions
    if warehouse:
        rows = rows.withColumn("ML_ACTION", ml_action("FAILURE_PROBABILITY", thresholds(Warehouse(spark, warehouse))))
    return replaced(spark, "GOLD", "ML_PREDICTIONS", rows, warehouse)


def probability_range_check(spark, source_dir):
    """Scoring smoke check; raises when it does not pass."""
    ctx = context(spark, source_dir)
    out = ml.probability_range_check(ctx.predictions, ctx.ml_input).cache()
    if not out.first()["PASSED"]:
        raise AssertionError(f"probability range check failed: {out.first().asDict()}")
    return out


# ------------------------------------------------------------------ gold and views

def final_decision(spark, source_dir):
    """Final decision and override reason per scored batch."""
    return context(spark, source_dir).decisions


def overall_risk_score(spark, source_dir):
    """Blend of failure probability and financial risk per batch."""
    return context(spark, source_dir).overall_risk


def decision_reason_text(spark, source_dir):
    """Narrative reason for each batch's decision."""
    return gold.decision_reasons(context(spark, source_dir))


def batch_fact(spark, source_dir):
    """The one-row-per-batch fact table."""
    return context(spark, source_dir).fact


def batch_list_view(spark, source_dir):
    """Every batch for the dashboard list, numbered newest and riskiest first."""
    return views.batch_list_view(context(spark, source_dir).fact)


def kpi_summary(spark, source_dir):
    """One-row KPI strip over all batches."""
    return views.kpi_summary(context(spark, source_dir).fact)


def simulation_base(spark, source_dir):
    """Per-batch what-if base: originals, mutable and fixed inputs, derived features."""
    ctx = context(spark, source_dir)
    return views.simulation_base(ctx.fact, ctx.ml_input)


def risk_bands(spark, source_dir):
    """Probability risk band and a detail band that weighs critical deviations."""
    ctx = context(spark, source_dir)
    return views.risk_bands(ctx.predictions, ctx.quality)


def riskiest_batch(fact: DataFrame) -> str | None:
    row = fact.orderBy(F.col("FAILURE_PROBABILITY").desc(), F.col("BATCH_ID")).select("BATCH_ID").first()
    return row[0] if row else None


def batch_drilldown(spark, source_dir, batch_id: str | None = None):
    """One batch's decision detail (by default the riskiest batch)."""
    ctx = context(spark, source_dir)
    return views.batch_drilldown(ctx.fact, batch_id or riskiest_batch(ctx.fact))


def batch_improvement_lookup(spark, source_dir, batch_id: str | None = None):
    """A batch's decision facts with each violated rule (by default the batch with most violations)."""
    ctx = context(spark, source_dir)
    if batch_id is None:
        row = ctx.violations.groupBy("BATCH_ID").count() \
            .orderBy(F.col("count").desc(), F.col("BATCH_ID")).first()
        batch_id = row[0] if row else riskiest_batch(ctx.fact)
    return views.batch_improvement_lookup(ctx.fact, ctx.violations, batch_id)


def failed_batches_top10(spark, source_dir):
    """Ten rejected or held batches with the highest failure probability."""
    return views.failed_batches_top10(context(spark, source_dir).fact)


def high_risk_top10(spark, source_dir):
    """Ten riskiest batches above the overall-risk or probability limits."""
    return views.high_risk_top10(context(spark, source_dir).fact)


def released_top10(spark, source_dir):
    """Ten released batches with the best release score."""
    return views.released_top10(context(spark, source_dir).fact)


def financial_summary(spark, source_dir):
    """Portfolio revenue, penalty exposure, margin and decision counts."""
    return views.financial_summary(context(spark, source_dir).fact)


def product_type_summary(spark, source_dir):
    """Per product type: batches, average failure, rejections and money."""
    return views.product_type_summary(context(spark, source_dir).fact)


def batch_list_filtered(spark, source_dir, decision: str | None = "REJECT",
                        product_type: str | None = None):
    """First hundred batch-list rows for a decision and product type; null means any."""
    return views.batch_list_filtered(context(spark, source_dir).fact, decision, product_type)


def metric_layer_query(spark, source_dir, by=("PRODUCT_TYPE", "FINAL_DECISION"), measures=None, filters=None):
    """Measures of the batch fact (all, if none are named) by some dimensions, for the rows that filters leave."""
    return metric_query(context(spark, source_dir).fact, BATCHES, by, measures, filters)


def build_gold_layer(spark, source_dir, warehouse=None):
    """Land the feeds, build features, then rebuild the three gold tables; rows per table."""
    wh = open_warehouse(spark, "gold", warehouse)
    landing.ingest_raw_feeds(feeds_of(spark, source_dir), wh)
    raw = landing.raw_feeds(wh)
    refresh.build_features(raw, wh)
    counts = refresh.run_logged(wh, new_id(), 1, "GOLD", lambda: refresh.build_gold(
        raw, wh, release_model(spark, raw, refresh.stored_ml_input(wh))))
    return spark.createDataFrame(counts, "TABLE_NAME string, ROWS bigint")


# ------------------------------------------------------------------ batch records over time

def batch_event_history(spark, source_dir):
    """Every batch's review record: its events from six feeds in time order."""
    return history.batch_event_history(feeds_of(spark, source_dir))


def retrospective_release_audit(spark, source_dir):
    """Released batches whose evidence looks worse now than when they were released."""
    return history.retrospective_release_audit(feeds_of(spark, source_dir))


# ------------------------------------------------------------------ full refresh and operations

def run_full_refresh(spark, source_dir, warehouse=None):
    """Land the feeds and run SILVER, FEATURE and GOLD with the run log.

    The model is trained on everything that the warehouse has landed.
    """
    wh = open_warehouse(spark, "fullrefresh", warehouse)
    landing.ingest_raw_feeds(feeds_of(spark, source_dir), wh)
    raw = landing.raw_feeds(wh)
    return refresh.run_full_refresh(raw, wh, lambda ml_input: ensure_trained(spark, raw, ml_input=ml_input))


def publish_reports(spark, warehouse):
    """Write the dashboard reports of a refreshed warehouse as tables; rows per report."""
    return reports.publish(Warehouse(spark, warehouse))


def dashboard_report(spark, warehouse, report="batch_list_view"):
    """One dashboard report, from the stored tables of a refreshed warehouse."""
    return reports.REPORTS[report](reports.warehouse_context(Warehouse(spark, warehouse)))


def stored_batch(spark, warehouse, batch_id: str | None = None):
    """One batch's decision detail (by default the riskiest batch) from the stored fact, which is ordered by batch."""
    fact = Warehouse(spark, warehouse).read("GOLD", "BATCH_FACT")
    return views.batch_drilldown(fact, batch_id or riskiest_batch(fact))


def remove_old_versions(spark, warehouse, keep_hours=0):
    """Free the space of replaced table contents; rows and bytes per table."""
    return refresh.remove_old_versions(Warehouse(spark, warehouse), keep_hours)


def change_release_threshold(spark, warehouse, release=0.15):
    """Change a warehouse's release limit and decide its batches anew; old and new decision and profit."""
    return refresh.change_release_threshold(Warehouse(spark, warehouse), release)


def warehouse_health(spark, warehouse):
    """Tables, rows and last successful run per layer of a warehouse."""
    return refresh.warehouse_health(Warehouse(spark, warehouse))


def run_log_recent(spark, warehouse):
    """The twenty most recent run-log rows of a warehouse."""
    return refresh.run_log_recent(Warehouse(spark, warehouse))


def run_log_failures(spark, warehouse):
    """The five most recent failed layer runs of a warehouse."""
    return refresh.run_log_failures(Warehouse(spark, warehouse))


# ------------------------------------------------------------------ what-if and assistant

def _scenarios(spark, source_dir):
    return feeds_of(spark, source_dir).table(SCENARIO_TABLE)


def whatif_effective_inputs(spark, source_dir):
    """Each scenario's ten inputs: override or batch value, clipped."""
    ctx = context(spark, source_dir, scored=False)
    return whatif.effective_inputs(_scenarios(spark, source_dir), ctx.quality)


def whatif_recommendations(spark, source_dir):
    """Improvement actions each scenario calls for."""
    return whatif.recommendations(whatif_effective_inputs(spark, source_dir))


def whatif_rescore_batch(spark, source_dir):
    """Every scenario re-scored: probability, decision, P&L and deltas."""
    ctx = context(spark, source_dir)
    return whatif.rescore(ctx, _scenarios(spark, source_dir), ctx.model)


def whatif_outcome(spark, source_dir):
    """Each scenario's decision change classified as improved, worse, ..."""
    return whatif.outcome(whatif_rescore_batch(spark, source_dir))


def simulation_log_append(spark, source_dir, warehouse=None):
    """Re-score the scenarios and append one log row each to the simulation log."""
    wh = open_warehouse(spark, "simlog", warehouse)
    ctx, scenarios, run_id = context(spark, source_dir), _scenarios(spark, source_dir), new_id()
    rescored = whatif.rescore(ctx, scenarios, ctx.model)
    wh.append("GOLD", "BATCH_SIMULATION_LOG", whatif.simulation_log_rows(rescored, scenarios, run_id, utc_now()))
    log = wh.read_appended("GOLD", "BATCH_SIMULATION_LOG")
    return log.where(F.col("SIM_RUN_ID") == run_id).select(*whatif.SIM_LOG_COLUMNS)


def simulation_log_metrics(spark, warehouse, by=("SIM_ML_DECISION", "DECISION_CHANGED"), measures=("SIM_FAILURE_PROB", "DELTA_PP"), filters=None):
    """Measures of a warehouse's simulation log by some dimensions, for the rows that filters leave."""
    return metric_query(Warehouse(spark, warehouse).read_appended("GOLD", "BATCH_SIMULATION_LOG"), SIMULATIONS, by, measures, filters)


def question_routing(spark, source_dir):
    """The canned query each assistant question routes to."""
    return assistant.route_questions(feeds_of(spark, source_dir).table(QUESTION_TABLE))


def assistant_answer_questions(spark, source_dir):
    """Route every question and answer it from the stored fact and violations."""
    ctx = context(spark, source_dir)
    return assistant.answer_questions(feeds_of(spark, source_dir).table(QUESTION_TABLE), ctx.fact, ctx.violations)
