"""Exact stratified split, risk labels and class balance on built and real rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualivault.plans import model as ml
from qualivault.plans.gold import BatchContext
from qualivault.sources.feeds import Feeds


@pytest.mark.parametrize("n_pos,n_neg", [(91, 189), (7, 3), (1, 40), (0, 12), (500, 2503)])
def test_stratified_split_is_exact(spark, n_pos, n_neg):
    rows = [(f"B{i:05d}", 1) for i in range(n_pos)] + [(f"B{i:05d}", 0) for i in range(n_pos, n_pos + n_neg)]
    df = spark.createDataFrame(rows, "BATCH_ID string, LABEL int")
    out, info = ml.stratified_split(df, ml.ModelParams())
    got = out.toPandas()
    assert len(got) == n_pos + n_neg and got.BATCH_ID.is_unique
    for label, n in [(1, n_pos), (0, n_neg)]:
        part = got[got.LABEL == label]
        assert abs(part.TEST.sum() - 0.2 * n) <= 1
        folds = part[~part.TEST].FOLD.value_counts()
        if len(folds):
            assert folds.max() - folds.min() <= 1
        assert part[part.TEST].FOLD.isna().all()
    again = ml.stratified_split(df, ml.ModelParams())[0].toPandas()
    assert sorted(got[got.TEST].BATCH_ID) == sorted(again[again.TEST].BATCH_ID)


@pytest.fixture(scope="module")
def ctx(spark, sf001):
    return BatchContext(Feeds(spark, sf001))


def test_risk_label_matches_numpy(ctx):
    got = ml.risk_label(ctx.quality, ctx.temporal).toPandas()
    scores = got.RISK_SCORE.to_numpy()
    cutoff = np.quantile(scores, 0.58)  # linear interpolation at 0.58 * (n - 1)
    assert got.CUTOFF.nunique() == 1
    assert abs(got.CUTOFF.iloc[0] - cutoff) < 1e-9
    assert ((got.RISK_SCORE > cutoff).astype(int) == got.RISK_LABEL).all()


def test_risk_label_approx_within_bounds(ctx):
    exact = ml.risk_label(ctx.quality, ctx.temporal).toPandas().set_index("BATCH_ID")
    approx = ml.risk_label(ctx.quality, ctx.temporal, approximate=True).toPandas().set_index("BATCH_ID")
    n = len(exact)
    cut = approx.CUTOFF.iloc[0]
    share = (exact.RISK_SCORE <= cut).mean()
    assert 0.57 - 1 / n <= share <= 0.59 + 1 / n
    differ = (exact.RISK_LABEL != approx.RISK_LABEL.reindex(exact.index)).sum()
    assert differ <= max(1, 0.02 * n)


def test_class_balance_shares_add_to_one(ctx):
    got = ml.class_balance(ctx.current).toPandas()
    assert abs(got.SHARE.sum() - 1) < 1e-12
    cur = ctx.current.toPandas()
    assert got.set_index("LABEL").BATCHES.get(0, 0) == (cur.BATCH_STATUS == "RELEASED").sum()


def test_model_frame_defaults(spark):
    df = spark.createDataFrame([("B1",)], "BATCH_ID string")
    for c in ml.CATEGORICAL_FEATURES:
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ml.NUMERIC_FEATURES:
        df = df.withColumn(c, F.lit(None).cast("long"))
    row = ml.model_frame(df).first()
    assert all(row[c] == ml.UNKNOWN for c in ml.CATEGORICAL_FEATURES)
    assert dict(ml.model_frame(df).dtypes)["TOTAL_TESTS"] == "double"


def test_stopped_training_goes_on_where_it_ended(spark, ctx, tmp_path, monkeypatch):
    params = ml.ModelParams(trees=2, max_depth=2, folds=2)
    fit, calls = ml.fit_release_model, []
    monkeypatch.setattr(ml, "fit_release_model", lambda *a: calls.append(1) or fit(*a))
    folder = str(tmp_path / "model")
    got = ml.train_release_model(spark, ctx.ml_input, ctx.current, folder, params)[0].first()
    assert len(calls) == 3 and got.TRAIN_ROWS + got.TEST_ROWS == got.POSITIVES + got.NEGATIVES == ctx.current.count()
    assert 0.5 < got.TEST_AUC <= 1 and 0.5 < got.CV_AUC_MEAN <= 1 and 0 <= got.CV_AUC_STD < 0.5
    folds = ml.cross_validate_saved(spark, ctx.ml_input, ctx.current, folder, params)
    assert len(calls) == 3 and sum(folds) / 2 == pytest.approx(got.CV_AUC_MEAN)


def test_classification_report_counts_the_held_out_batches(spark, ctx, tmp_path):
    params = ml.ModelParams(trees=2, max_depth=2)
    metrics, model = ml.train_release_model(spark, ctx.ml_input, ctx.current, str(tmp_path / "model"), params, cross_validate=False)
    held_out = ml.stratified_split(ml.training_rows(ctx.ml_input, ctx.current), params)[0].where("TEST")
    scored = ml.failure_probability(model, held_out).toPandas()
    right = (scored._P_MODEL > 0.5) == (scored.LABEL == 1)
    got = ml.classification_report(ctx.ml_input, ctx.current, model, params).toPandas().set_index("CLASS")
    assert got.SUPPORT.sum() == got.PREDICTED.sum() == metrics.first().TEST_ROWS
    for name, label in (("PASS", 0), ("FAIL", 1)):
        row, own = got.loc[name], scored.LABEL == label
        assert (row.SUPPORT, row.CORRECT) == (own.sum(), (own & right).sum())
        assert row.RECALL == pytest.approx(row.CORRECT / row.SUPPORT) and row.ACCURACY == pytest.approx(right.mean())
        assert row.F1 == pytest.approx(2 * row.CORRECT / (row.SUPPORT + row.PREDICTED))
    nothing = ml.classification_report(ctx.ml_input.limit(0), ctx.current, model, params).toPandas()
    assert len(nothing) == 2 and (nothing[["SUPPORT", "PRECISION", "RECALL", "F1", "ACCURACY"]] == 0).all().all()
