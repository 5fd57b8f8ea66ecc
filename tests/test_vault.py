"""Vault loads: idempotent reruns, restart after a stop, no repeated keys."""

from __future__ import annotations

import tempfile
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from qualivault.plans import silver
from qualivault.plans.warehouse import Warehouse
from qualivault.sources.feeds import Feeds


@pytest.fixture(scope="module")
def loads(spark, odd):
    feeds = Feeds(spark, odd)
    uninterrupted = Warehouse(spark, tempfile.mkdtemp(prefix="vault-a-"))
    first = dict(silver.load_vault(feeds, uninterrupted))
    restarted = Warehouse(spark, tempfile.mkdtemp(prefix="vault-b-"))
    with pytest.raises(silver.LoadStopped):
        silver.load_vault(feeds, restarted, stop_after="SAT_CUSTOMER")
    silver.load_vault(feeds, restarted)
    rerun = dict(silver.load_vault(feeds, restarted))
    return feeds, uninterrupted, first, restarted, rerun


def test_every_object_loaded(loads):
    _, _, first, _, _ = loads
    assert list(first) == silver.VAULT_NAMES
    assert len(first) == 26
    assert all(first[n] > 0 for n in ["HUB_BATCH", "SAT_BATCH", "LNK_BATCH_SENSOR", "SAT_SENSOR"])


def test_rerun_inserts_nothing(loads):
    _, _, _, _, rerun = loads
    assert all(v == 0 for v in rerun.values()), rerun


def test_restart_matches_uninterrupted_load(loads):
    _, a, first, b, _ = loads
    totals = silver.vault_counts(b)
    for name, n in first.items():
        assert totals[name] == n, name
    assert silver.vault_counts(a) == totals


@pytest.mark.parametrize("obj", silver.VAULT_OBJECTS, ids=lambda o: o.name)
def test_no_key_stored_twice(loads, obj):
    _, _, _, wh, _ = loads
    df = wh.read_appended(silver.SILVER, obj.name)
    if df is None:
        return
    keys = list(obj.keys)
    # null-safe grouping: nulls in change columns form one group
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).count()
    assert dup == 0


def test_hub_batch_watermark_skips_loaded_rows(spark, odd):
    feeds = Feeds(spark, odd)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vault-c-"))
    objs = {o.name: o for o in silver.VAULT_OBJECTS}
    cutoff = feeds.batch_master.agg(F.percentile_approx("_RAW_LOAD_TS", 0.5)).first()[0]
    early = Feeds(spark, odd, lambda name: feeds.table(name).where(F.col("_RAW_LOAD_TS") <= F.lit(cutoff)))
    from datetime import datetime
    n1 = silver.load_object(objs["HUB_BATCH"], early, wh, datetime(2027, 1, 1))
    n2 = silver.load_object(objs["HUB_BATCH"], feeds, wh, datetime(2027, 1, 1))
    n3 = silver.load_object(objs["HUB_BATCH"], feeds, wh, datetime(2027, 1, 1))
    hub = wh.read_appended(silver.SILVER, "HUB_BATCH")
    ids = feeds.batch_master.where(F.col("BATCH_ID").isNotNull()).select("BATCH_ID").distinct().count()
    assert n1 + n2 == hub.count() == ids
    assert n3 == 0
    assert hub.select("BATCH_ID").distinct().count() == hub.count()


def test_config_defaults_inserted_once_and_overridable(spark):
    from qualivault.plans import config
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="config-"))
    assert config.ensure_defaults(wh) == 3
    assert config.ensure_defaults(wh) == 0
    assert config.thresholds(wh).release == 0.20
    config.set_value(wh, "ML_FAILURE_THRESH_RELEASE", "0.15")
    t = config.thresholds(wh)
    assert (t.release, t.retest, t.hold) == (0.15, 0.40, 0.65)


def test_failed_object_is_named_and_stops_the_load(spark, odd):
    feeds = Feeds(spark, odd)

    def reader(name):
        if name == "deviations":
            raise FileNotFoundError("deviations feed not delivered")
        return feeds.table(name)

    broken = Feeds(spark, odd, reader)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vault-d-"))
    with pytest.raises(silver.VaultLoadError, match="HUB_DEVIATION"):
        silver.load_vault(broken, wh)
    assert wh.read_appended(silver.SILVER, "HUB_LAB_TEST") is not None
    assert wh.read_appended(silver.SILVER, "SAT_BATCH") is None


def test_rerun_job_reports_zero_inserts_and_full_totals(spark, odd):
    from qualivault import jobs
    rerun = {r.OBJECT: r for r in jobs.silver_rerun_idempotent(spark, odd).collect()}
    built = {r.OBJECT: r.ROWS_INSERTED for r in jobs.build_silver_vault(spark, odd).collect()}
    assert set(rerun) == set(built) == set(silver.VAULT_NAMES)
    assert all(r.ROWS_INSERTED == 0 for r in rerun.values())
    assert all(rerun[n].ROWS_TOTAL == built[n] for n in built)


def test_watermark_job_adds_only_new_batches(spark, odd):
    from qualivault import jobs
    second = jobs.hub_incremental_watermark(spark, odd).toPandas()
    full = jobs.hub_batch_load(spark, odd).toPandas()
    assert second.BATCH_ID.is_unique
    assert set(second.BATCH_ID) <= set(full.BATCH_ID)
    merged = second.merge(full, on="BATCH_ID", suffixes=("", "_ALL"))
    assert (merged.HK_BATCH == merged.HK_BATCH_ALL).all()
    assert (merged.LOAD_DATE == merged.LOAD_DATE_ALL).all()


@pytest.mark.parametrize("name", ["HUB_LAB_TEST", "LNK_BATCH_SENSOR"])
def test_a_rerun_shuffles_candidates_and_stored_keys_once(loads, name):
    feeds, wh, *_ = loads
    obj = next(o for o in silver.VAULT_OBJECTS if o.name == name)
    stored = wh.read_appended(silver.SILVER, name).hint("merge")
    new = obj.new_rows(obj.build(feeds, stored, None), stored)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and new.count() == 0


def test_objects_of_one_kind_load_side_by_side(monkeypatch):
    together, loaded = Barrier(2, timeout=20), []

    def load(obj, feeds, wh, as_of):
        if obj.name in ("HUB_BATCH", "HUB_PRODUCT", "LNK_BATCH_PRODUCT", "LNK_CUSTOMER_AGREEMENT"):
            together.wait()  # fails unless both are under way
        loaded.append(obj.kind)
        return 1

    monkeypatch.setattr(silver, "load_object", load)
    assert [name for name, _ in silver.load_vault(None, None)] == silver.VAULT_NAMES
    assert loaded == sorted(loaded, key=["HUB", "SAT", "LNK", "RULES"].index)
