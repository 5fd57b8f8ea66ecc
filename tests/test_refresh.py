"""Full refresh: layer order, run log, stop at the first failure, health and log views.

The model here is a small one (3 trees): these tests check the orchestration
and the layer contents, not model quality.
"""

from __future__ import annotations

import tempfile
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from qualivault import jobs
from qualivault.plans import config, landing, refresh, reports, sensor_totals
from qualivault.plans.gold import BatchContext
from qualivault.plans.model import ModelParams, train_release_model
from qualivault.plans import silver, warehouse
from qualivault.plans.features import SENSOR_COLUMNS, current_readings, sensor_reading_aggregates
from qualivault.plans.sensor_totals import stored_sensor_features
from qualivault.plans.silver import VAULT_NAMES
from qualivault.plans.warehouse import Warehouse
from qualivault.sources.feeds import Feeds


@pytest.fixture(scope="module")
def refreshed(spark, odd):
    sources = Feeds(spark, odd)
    model_dir = tempfile.mkdtemp(prefix="model-")
    ctx = BatchContext(sources)
    train_release_model(spark, ctx.ml_input, ctx.current, model_dir, ModelParams(trees=3, folds=2))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="refresh-"))
    landed = landing.ingest_raw_feeds(sources, wh).toPandas()
    raw = landing.raw_feeds(wh)
    ok = refresh.run_full_refresh(raw, wh, model_dir).toPandas().sort_values("STEP_NO")
    failed = refresh.run_full_refresh(raw, wh, f"{wh.root}/missing-model").toPandas().sort_values("STEP_NO")
    return sources, wh, landed, ok, failed, model_dir


@pytest.fixture(scope="module")
def small_model(refreshed):
    return refreshed[5]


def test_landing_counts(refreshed):
    sources, _, landed, *_ = refreshed
    assert (landed.ROWS_READ == landed.ROWS_LOADED + landed.ROWS_REJECTED).all()
    bm = landed.set_index("FEED").loc["batch_master"]
    assert bm.ROWS_READ == sources.batch_master.count()


def test_successful_run_log(refreshed):
    ok = refreshed[3]
    assert list(ok.STEP_NO) == [1, 2, 3, 4, 5, 6]
    assert list(ok.LAYER) == ["SILVER", "SILVER", "FEATURE", "FEATURE", "GOLD", "GOLD"]
    assert list(ok.STATUS) == ["STARTED", "COMPLETED"] * 3
    assert ok[ok.STATUS == "STARTED"].ROWS_PROCESSED.isna().all()
    assert ok[ok.STATUS == "COMPLETED"].ROWS_PROCESSED.notna().all()
    assert ok.ERROR_MESSAGE.isna().all()
    assert (ok.RUN_RESULT == "SUCCESS").all()


def test_failed_run_stops_and_keeps_the_error(refreshed):
    failed = refreshed[4]
    assert list(failed.STATUS)[-1] == "FAILED"
    assert list(failed.LAYER)[-1] == "GOLD"
    assert (failed.RUN_RESULT == "FAILED_AT_GOLD").all()
    assert isinstance(failed.ERROR_MESSAGE.iloc[-1], str) and failed.ERROR_MESSAGE.iloc[-1]
    assert failed.ERROR_MESSAGE.iloc[:-1].isna().all()


def test_gold_tables_and_fact_grain(refreshed, spark):
    wh = refreshed[1]
    fact = wh.read(refresh.GOLD, "BATCH_FACT")
    ml_input = wh.read(refresh.FEATURE, "FEAT_ML_INPUT")
    assert fact.count() == ml_input.count() == fact.select("BATCH_ID").distinct().count()
    p = fact.agg(F.min("FAILURE_PROBABILITY"), F.max("FAILURE_PROBABILITY")).first()
    assert 0 <= p[0] <= p[1] <= 1


def test_health_and_log_views(refreshed):
    wh = refreshed[1]
    health = refresh.warehouse_health(wh).toPandas().set_index("LAYER")
    assert list(health.TABLES.loc[["RAW", "SILVER", "FEATURE", "GOLD"]]) == [9, len(VAULT_NAMES), 5, 3]
    assert health.LAST_SUCCESS_AT.isna().loc["RAW"]
    assert not health.LAST_SUCCESS_AT.isna().loc["GOLD"]
    recent = refresh.run_log_recent(wh).toPandas().sort_values("ROW_NO")
    assert len(recent) == 12 and list(recent.ROW_NO) == list(range(1, 13))
    assert recent.STARTED_AT.is_monotonic_decreasing
    fails = refresh.run_log_failures(wh).toPandas()
    assert len(fails) == 1 and fails.LAYER.iloc[0] == "GOLD"


def test_second_run_inserts_nothing_into_the_vault(refreshed):
    ok, failed = refreshed[3:5]
    silver_rows = failed[(failed.LAYER == "SILVER") & (failed.STATUS == "COMPLETED")].ROWS_PROCESSED
    assert int(silver_rows.iloc[0]) == 0
    assert int(ok[(ok.LAYER == "SILVER") & (ok.STATUS == "COMPLETED")].ROWS_PROCESSED.iloc[0]) > 0


def test_jobs_continue_a_warehouse(spark, odd, small_model, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ensure_trained", lambda *_, **__: small_model)
    folder = str(tmp_path / "warehouse")
    config.set_value(Warehouse(spark, folder), "ML_FAILURE_THRESH_RELEASE", "-1")  # no batch is below it
    added = []
    for _ in range(2):
        log = jobs.run_full_refresh(spark, odd, folder)
        added.append(log.where("LAYER = 'SILVER' and STATUS = 'COMPLETED'").first().ROWS_PROCESSED)
    assert added[0] > 0 and added[1] == 0
    assert jobs.run_log_recent(spark, folder).count() == 12 and jobs.run_log_failures(spark, folder).count() == 0
    predictions = Warehouse(spark, folder).read(refresh.GOLD, "ML_PREDICTIONS")
    assert predictions.count() > 0 and predictions.where("ML_ACTION = 'RELEASE'").count() == 0


@pytest.mark.parametrize("job, layer, table", [
    ("quality_features", "FEATURE", "FEAT_BATCH_QUALITY_FEATURES"), ("financial_features", "FEATURE", "FEAT_FINANCIAL_FEATURES"),
    ("ml_enhanced_features", "FEATURE", "FEAT_ML_ENHANCED"), ("rule_violations", "FEATURE", "FEAT_FDA_RULE_VIOLATIONS"),
    ("rule_overrides", "GOLD", "RULE_ENGINE_OVERRIDES")])
def test_jobs_replace_their_table(spark, odd, tmp_path, job, layer, table):
    for _ in range(2):
        rows = getattr(jobs, job)(spark, odd, str(tmp_path))
    stored = Warehouse(spark, str(tmp_path)).read(layer, table)
    assert rows.count() == stored.count() == stored.distinct().count() > 0


def test_rule_links_are_added_once(spark, odd, tmp_path):
    first, again = (jobs.silver_rule_links(spark, odd, str(tmp_path)).count() for _ in range(2))
    assert first == again > 0


def test_row_hashes_are_filled_in_the_warehouse(spark, odd, tmp_path):
    wanted = {r[0] for r in jobs.row_hash_backfill(spark, odd, str(tmp_path)).where("BATCH_ID is not null").select("_ROW_HASH_FILLED").collect()}
    landed = landing.raw_feeds(Warehouse(spark, str(tmp_path))).batch_master
    assert {r[0] for r in landed.select("_ROW_HASH").collect()} == wanted and None not in wanted


def test_csv_feeds_are_landed(spark, odd, tmp_path):
    for name in refresh.FEED_SPECS:
        feed = spark.read.parquet(f"{odd}/{name}.parquet").drop("_RAW_LOAD_TS", "_SOURCE_FILE", "_ROW_HASH")
        feed.write.option("header", True).option("escape", '"').csv(f"{tmp_path}/in/{name}.csv")
    landed = jobs.ingest_csv_feeds(spark, f"{tmp_path}/in", f"{tmp_path}/warehouse").toPandas()
    assert (landed.ROWS_READ == landed.ROWS_LOADED + landed.ROWS_REJECTED).all() and (landed.ROWS_LOADED > 0).all()
    batches = landing.raw_feeds(Warehouse(spark, f"{tmp_path}/warehouse")).batch_master
    assert batches.where("_RAW_LOAD_TS is null or _SOURCE_FILE is null").count() == 0


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_second_delivery_is_read_alone(spark, odd, small_model, tmp_path, monkeypatch):
    """A refresh after new readings gives what one refresh with all of them does, without reading the earlier ones again."""
    monkeypatch.setattr(sensor_totals, "MERGE_AT", 2)
    sources, time = Feeds(spark, odd), F.col("_RAW_LOAD_TS")
    cutoff = F.lit("2026-07-01").cast("timestamp_ntz")
    wh, whole = Warehouse(spark, str(tmp_path / "two")), Warehouse(spark, str(tmp_path / "one"))
    for part in (time <= cutoff, time > cutoff):
        landing.ingest_raw_feeds(Feeds(spark, odd, lambda name: sources.table(name).where(part)), wh)
        raw, read = landing.raw_feeds(wh), []
        plain = raw.read
        raw.read = lambda name, parts: read.append((name, len(parts))) or plain(name, parts)
        dict(silver.load_vault(raw, wh))
        assert {n for name, n in read if name == "sensor_readings"} == {1}
        refresh.build_features(raw, wh)
    landing.ingest_raw_feeds(sources, whole)
    silver.load_vault(landing.raw_feeds(whole), whole)
    refresh.build_features(landing.raw_feeds(whole), whole)
    assert [load.endswith("-merged") for load in wh.loads("FEATURE", "SENSOR_TOTALS")] == [False, False, True]
    for name in VAULT_NAMES[:-1]:
        keys = list(next(o.keys for o in silver.VAULT_OBJECTS if o.name == name))
        assert same_rows(*(w.read_appended("SILVER", name).select(keys) for w in (wh, whole))), name
    for name in refresh.FEATURE_TABLES:
        assert same_rows(wh.read("FEATURE", name), whole.read("FEATURE", name)), name
    assert all(n == 0 for _, n in silver.load_vault(landing.raw_feeds(wh), wh))


def test_sensor_totals_start_anew_after_a_correction(spark, odd, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    landing.ingest_raw_feeds(Feeds(spark, odd), wh)
    stored_sensor_features(landing.raw_feeds(wh), wh)
    landing.replace_batch_records(Feeds(spark, odd, lambda name: Feeds(spark, odd).table(name).where("BATCH_ID like '%3'")), wh, "%7")
    raw = landing.raw_feeds(wh)
    got = stored_sensor_features(raw, wh).toPandas().set_index("BATCH_ID").sort_index()
    exp = sensor_reading_aggregates(current_readings(raw, SENSOR_COLUMNS)).toPandas().set_index("BATCH_ID").sort_index()
    assert list(got.index) == list(exp.index) and not any(i.endswith("7") for i in got.index)
    assert ((got - exp[got.columns]).abs().fillna(0) < 1e-9).all().all() and (got.isna() == exp[got.columns].isna()).all().all()


def test_stopped_build_leaves_the_old_tables(refreshed, monkeypatch):
    wh = refreshed[1]
    before = {name: wh.current_version("FEATURE", name) for name in refresh.FEATURE_TABLES}
    monkeypatch.setattr(refresh.BatchContext, "financial", property(lambda self: 1 / 0))
    with pytest.raises(ZeroDivisionError):
        refresh.build_features(landing.raw_feeds(wh), wh)
    assert {name: wh.current_version("FEATURE", name) for name in refresh.FEATURE_TABLES} == before


def test_reports_come_from_the_stored_tables(refreshed, spark):
    wh = refreshed[1]
    fact, ml_input = wh.read("GOLD", "BATCH_FACT"), wh.read("FEATURE", "FEAT_ML_INPUT")
    counts = {r.REPORT: r.ROWS for r in jobs.publish_reports(spark, wh.root).collect()}
    n = fact.count()
    assert len(counts) == 13 and all(counts[x] == n for x in ("batch_list_view", "simulation_base", "risk_bands", "violation_share"))
    assert counts["kpi_summary"] == counts["financial_summary"] == 1
    base = wh.read("REPORT", "SIMULATION_BASE").toPandas().set_index("BATCH_ID").sort_index()
    facts, inputs = (df.toPandas().set_index("BATCH_ID").sort_index() for df in (fact, ml_input))
    assert (base.ORIG_FINAL_PROFIT.fillna(0) == facts.FINAL_PROFIT.fillna(0)).all() and (base.FAILED_TESTS == inputs.FAILED_TESTS).all()
    assert (base.REVENUE_DATA_QUALITY == (facts.TOTAL_COMMITTED_REVENUE > 0).map({True: "ACTUAL", False: "ESTIMATED"})).all()
    money = wh.read("REPORT", "FINANCIAL_SUMMARY").first()
    assert money.TOTAL_REVENUE == pytest.approx(facts.TOTAL_COMMITTED_REVENUE.sum()) and money.REJECTED == (facts.FINAL_DECISION == "REJECT").sum()
    assert money.REJECTED_PENALTY == pytest.approx(facts.TOTAL_PENALTY_EXPOSURE[facts.FINAL_DECISION == "REJECT"].sum())
    one = facts.index[5]
    assert jobs.stored_batch(spark, wh.root, one).first().FINAL_DECISION == facts.FINAL_DECISION[one]
    reports.open_views(wh)
    assert spark.sql("select count(*) from BATCH_FACT join risk_bands using (BATCH_ID)").first()[0] == n
    scans = jobs.dashboard_report(spark, wh.root, "kpi_summary").inputFiles()
    assert scans and all("/GOLD/BATCH_FACT/" in path for path in scans)


def test_removal_keeps_what_is_current(spark, odd, small_model, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ensure_trained", lambda *_, **__: small_model)
    folder = str(tmp_path / "wh")
    for _ in range(2):
        jobs.run_full_refresh(spark, odd, folder)
    wh = Warehouse(spark, folder)
    fact = wh.read("GOLD", "BATCH_FACT").toPandas()
    kept = jobs.remove_old_versions(spark, folder, keep_hours=1).toPandas()
    assert (kept.BYTES_BEFORE == kept.BYTES_AFTER).all()
    got = jobs.remove_old_versions(spark, folder).toPandas().set_index("TABLE_NAME")
    assert (got.ROWS_BEFORE == got.ROWS_AFTER).all() and len(got) == 43
    assert got.BYTES_AFTER["BATCH_FACT"] < 0.6 * got.BYTES_BEFORE["BATCH_FACT"]
    assert wh.read("GOLD", "BATCH_FACT").toPandas().equals(fact)
    again = jobs.remove_old_versions(spark, folder).toPandas()
    assert (again.BYTES_BEFORE == again.BYTES_AFTER).all()
    monkeypatch.setattr(warehouse, "_OWN", set())  # as in another process
    jobs.run_full_refresh(spark, odd, folder)
    assert jobs.warehouse_health(spark, folder).count() == 4


def test_a_refresh_trains_on_the_model_input_that_it_stores(spark, odd, tmp_path, monkeypatch, small_model):
    given = []
    monkeypatch.setattr(jobs, "ensure_trained", lambda *_, ml_input, **__: given.extend(ml_input.inputFiles()) or small_model)
    log = jobs.run_full_refresh(spark, odd, str(tmp_path))
    assert log.first().RUN_RESULT == "SUCCESS"
    assert given and all("/FEATURE/FEAT_ML_INPUT/" in file for file in given)


def test_tables_that_need_no_other_are_built_side_by_side(spark, monkeypatch, tmp_path):
    together, read = Barrier(3, timeout=20), []

    def replace(change, layer, name, rows, key):
        if rows in ("quality", "financial", "enhanced"):
            together.wait()  # fails unless all three are under way
        else:
            assert ctx.quality == "stored FEAT_BATCH_QUALITY_FEATURES"
        read.append(rows)
        return len(rows)

    monkeypatch.setattr(warehouse.Change, "replace", replace)
    monkeypatch.setattr(warehouse.Change, "read", lambda change, layer, name: f"stored {name}")
    ctx = SimpleNamespace(**{frame: frame for frame in refresh.FEATURE_FRAMES})
    counts = refresh._replace_all(ctx, Warehouse(spark, str(tmp_path)), refresh.FEATURE, refresh.FEATURE_FRAMES)
    assert counts == [(name, len(frame)) for frame, name in refresh.FEATURE_FRAMES.items()]
    assert set(read[3:]) == {"ml_input", "violations"}
