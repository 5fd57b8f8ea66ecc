"""Sensor stream jobs equal the batch jobs, however the stream is cut or restarted."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from qualivault.plans import sensor_totals, silver
from qualivault.plans.features import sensor_features
from qualivault.plans.warehouse import Warehouse
from qualivault.sources.feeds import Feeds
from qualivault.streaming import sensor_stream as S


def land_chunks(feed, landing, chunks):
    """Write the feed as files in load order; each chunk is its own write."""
    cuts = feed.agg(F.percentile_approx("_RAW_LOAD_TS", [i / chunks for i in range(1, chunks)], 1000)).first()[0]
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        p = feed
        if lo is not None:
            p = p.where(F.col("_RAW_LOAD_TS") > F.lit(lo))
        if hi is not None:
            p = p.where(F.col("_RAW_LOAD_TS") <= F.lit(hi))
        parts.append(p)
    return [lambda p=p: p.coalesce(1).write.mode("append").parquet(landing) for p in parts]


def run(spark, feed, start, chunks=3):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    wh = Warehouse(spark, f"{root}/wh")
    writers = land_chunks(feed, landing, chunks)
    writers[0]()
    start(spark, landing, wh, checkpoint, files_per_batch=1).awaitTermination()
    for w in writers[1:]:
        w()
    start(spark, landing, wh, checkpoint, files_per_batch=1).awaitTermination()
    start(spark, landing, wh, checkpoint, files_per_batch=1).awaitTermination()  # nothing new
    return wh


@pytest.fixture(scope="module")
def feeds(spark, odd):
    return Feeds(spark, odd)


def test_vault_stream_equals_batch_load(spark, feeds):
    wh = run(spark, feeds.sensor_readings, S.start_vault_stream)
    batch = Warehouse(spark, tempfile.mkdtemp(prefix="stream-batch-"))
    objs = {o.name: o for o in silver.VAULT_OBJECTS}
    from datetime import datetime
    for name in S.SENSOR_OBJECTS:
        silver.load_object(objs[name], feeds, batch, datetime(2027, 1, 1))
        a = wh.read_appended(silver.SILVER, name).drop("RECORD_SOURCE")
        b = batch.read_appended(silver.SILVER, name).drop("RECORD_SOURCE")
        assert a.count() == b.count(), name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


@pytest.mark.parametrize("merge_at", [2, 3])
def test_feature_stream_equals_batch_features(spark, feeds, monkeypatch, merge_at):
    monkeypatch.setattr(sensor_totals, "MERGE_AT", merge_at)
    wh = run(spark, feeds.sensor_readings, S.start_feature_stream, chunks=4)
    got = S.streamed_sensor_features(wh, feeds.batch_master).toPandas().set_index("BATCH_ID").sort_index()
    exp = sensor_features(feeds).toPandas().set_index("BATCH_ID").sort_index()
    assert list(got.columns) == list(exp.columns) and list(got.index) == list(exp.index)
    for c in got.columns:
        a, b = got[c], exp[c]
        assert ((a - b).abs().fillna(0) < 1e-9).all() and (a.isna() == b.isna()).all(), c


def test_vault_stream_reads_only_the_columns_it_needs(spark, odd, tmp_path, monkeypatch):
    Feeds(spark, odd).sensor_readings.limit(5).write.parquet(str(tmp_path / "landing"))
    seen = []
    monkeypatch.setattr(S, "apply_to_vault", lambda batch, wh: seen.append(sorted(batch.columns)))
    S.start_vault_stream(spark, str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "state")).awaitTermination()
    assert seen == [["BATCH_ID", "LOCATION", "SENSOR_ID", "SENSOR_TYPE", "_RAW_LOAD_TS"]]
