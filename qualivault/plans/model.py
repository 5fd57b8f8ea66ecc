"""Batch-failure model: labels, stratified split, gradient-boosted trees, evaluation, scoring with the sterility hard rule, feature
importances, and the linear risk-score labelling.

Training rows are one per batch.  The split and the cross-validation folds
are exact per class without sorting a class in one task: rows are hashed
into buckets, bucket counts per class (a bounded table) give each bucket's
starting rank, and rows are ranked only inside their bucket.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualivault.functions.columns import clip, count_where, round_half_up, safe_div
from qualivault.functions.decision import Thresholds, ml_action
from qualivault.operators.boosting import TreeParams, Trees, fit_trees, load_trees, probability, save_trees
from qualivault.operators.ranking import running_total
from qualivault.plans.features import CATEGORICAL_FEATURES, MODEL_FEATURES, NUMERIC_FEATURES
from qualivault.session import shared_folder
from qualivault.sources import fs

LABEL = "LABEL"
UNKNOWN = "UNKNOWN"
SPLIT_BUCKETS = 1024


@dataclass(frozen=True)
class ModelParams(TreeParams):
    test_fraction: float = 0.2
    folds: int = 5


@dataclass(frozen=True)
class ReleaseModel:
    """Preparation of the inputs (codes of texts, medians for missing numbers), and the trees."""

    prepare: PipelineModel
    trees: Trees

    def save(self, path: str) -> None:
        self.prepare.write().overwrite().save(f"{path}/prepare")
        save_trees(SparkSession.active(), self.trees, f"{path}/trees")

    @classmethod
    def load(cls, path: str) -> ReleaseModel:
        return cls(PipelineModel.load(f"{path}/prepare"), load_trees(SparkSession.active(), f"{path}/trees"))


# --------------------------------------------------------------------------
# labels and split
# --------------------------------------------------------------------------

def release_labels(current: DataFrame) -> DataFrame:
    """LABEL 0 when the current record's status is exactly RELEASED, else 1."""
    return current.select("BATCH_ID", F.when(F.col("BATCH_STATUS") == "RELEASED", 0)
                          .otherwise(1).alias(LABEL))


def class_balance(current: DataFrame) -> DataFrame:
    """Training batches per release label and their share of all batches."""
    counts = release_labels(current).groupBy(LABEL).agg(F.count(F.lit(1)).alias("BATCHES"))
    total = F.sum("BATCHES").over(Window.partitionBy())
    return counts.select(LABEL, "BATCHES", (F.col("BATCHES") / total).alias("SHARE"))


def stratified_split(df: DataFrame, params: ModelParams) -> tuple[DataFrame, dict]:
    """Add TEST (bool) and FOLD (0..folds-1, train rows) exactly stratified by LABEL.

    Per class the first round(test_fraction * n) rows in hash order form the
    test set; the remaining rows are dealt round-robin into folds.
    """
    u = F.xxhash64(F.col("BATCH_ID"), F.lit(params.seed))
    df = df.withColumn("_U", u).withColumn(
        "_B", F.pmod(F.col("_U"), F.lit(SPLIT_BUCKETS)).cast("int"))
    counts = df.groupBy(LABEL, "_B").count().collect()  # at most 2 x SPLIT_BUCKETS rows
    per_class: dict[int, int] = {}
    for r in counts:
        per_class[r[LABEL]] = per_class.get(r[LABEL], 0) + r["count"]
    starts = []
    for label in per_class:
        running = 0
        for r in sorted((r for r in counts if r[LABEL] == label), key=lambda r: r["_B"]):
            starts.append((label, r["_B"], running))
            running += r["count"]
    spark = df.sparkSession
    start_df = spark.createDataFrame(starts, f"{LABEL} int, _B int, _START long")
    n_test = {label: int(math.floor(n * params.test_fraction + 0.5)) for label, n in per_class.items()}
    test_expr = None
    for label, k in n_test.items():
        cond = (F.col(LABEL) == label) & (F.col("_RANK") <= k)
        test_expr = cond if test_expr is None else test_expr | cond
    w = Window.partitionBy(LABEL, "_B").orderBy("_U", "BATCH_ID")
    ranked = df.join(F.broadcast(start_df), [LABEL, "_B"]) \
        .withColumn("_RANK", F.col("_START") + F.row_number().over(w))
    test_n = F.lit(0)
    for label, k in n_test.items():
        test_n = F.when(F.col(LABEL) == label, F.lit(k)).otherwise(test_n)
    out = ranked.withColumn("TEST", test_expr if test_expr is not None else F.lit(False)) \
        .withColumn("FOLD", F.when(~F.col("TEST"),
                                   F.pmod(F.col("_RANK") - test_n - 1, F.lit(params.folds)))
                    .cast("int")) \
        .drop("_U", "_B", "_START", "_RANK")
    return out, {"classes": per_class, "test": n_test}


# --------------------------------------------------------------------------
# model
# --------------------------------------------------------------------------

def model_frame(df: DataFrame) -> DataFrame:
    """Model inputs with text features defaulted to UNKNOWN and numbers as double."""
    cats = [F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in CATEGORICAL_FEATURES]
    nums = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    keep = [c for c in df.columns if c not in MODEL_FEATURES]
    return df.select(*keep, *cats, *nums)


def _encoders(train: DataFrame) -> PipelineModel:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__IDX", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=indexers).fit(train)


INPUTS = [*(f"{c}__CODE" for c in CATEGORICAL_FEATURES), *(f"{c}__IMP" for c in NUMERIC_FEATURES)]


def fit_release_model(train: DataFrame, params: ModelParams, weight: float) -> ReleaseModel:
    """Ordinal codes (unseen -> -1), median imputation, and the boosted trees; ``weight`` is that of a failure."""
    enc = _encoders(train)
    sizes = {s.getOutputCol(): len(s.labels) for s in enc.stages}
    recode = ", ".join(
        f"CASE WHEN `{col}` >= {n} THEN -1.0 ELSE `{col}` END AS `{col[:-5]}__CODE`"
        for col, n in sizes.items())
    to_codes = SQLTransformer(statement=f"SELECT *, {recode} FROM __THIS__")
    imputer = Imputer(strategy="median", inputCols=NUMERIC_FEATURES,
                      outputCols=[f"{c}__IMP" for c in NUMERIC_FEATURES])
    encoded = enc.transform(train.withColumn("_WEIGHT", F.when(F.col(LABEL) == 1, F.lit(weight)).otherwise(1.0)))
    prepare = Pipeline(stages=[to_codes, imputer]).fit(encoded)
    rows = prepare.transform(encoded).select("BATCH_ID", *INPUTS, LABEL, "_WEIGHT").persist()
    trees = fit_trees(rows, INPUTS, LABEL, "_WEIGHT", "BATCH_ID", params)
    rows.unpersist()
    return ReleaseModel(PipelineModel(stages=[*enc.stages, *prepare.stages]), trees)


def failure_probability(model: ReleaseModel, df: DataFrame) -> DataFrame:
    """Append _P_MODEL, the model's positive-class probability."""
    prepared = model.prepare.transform(model_frame(df))
    return prepared.withColumn("_P_MODEL", probability(model.trees, INPUTS)).drop(*INPUTS)


def area_under_roc(scored: DataFrame) -> float:
    """Share of pairs of a failed and a released batch that _P_MODEL ranks rightly, equal ones counting half."""
    return float(BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="_P_MODEL", metricName="areaUnderROC", numBins=0).evaluate(scored))


def auc(model: ReleaseModel, df: DataFrame) -> float:
    return area_under_roc(failure_probability(model, df).withColumn(LABEL, F.col(LABEL).cast("double")))


def feature_importances(model: ReleaseModel) -> list[tuple[str, float]]:
    return list(zip(MODEL_FEATURES, model.trees.importances(len(MODEL_FEATURES)).tolist()))


# --------------------------------------------------------------------------
# training job
# --------------------------------------------------------------------------

def training_rows(ml_input: DataFrame, current: DataFrame) -> DataFrame:
    return model_frame(ml_input).join(release_labels(current), "BATCH_ID")


def _prepared(ml_input: DataFrame, current: DataFrame, params: ModelParams):
    rows = training_rows(ml_input, current)
    split, info = stratified_split(rows, params)
    n = sum(info["classes"].values())
    pos = info["classes"].get(1, 0)
    neg = info["classes"].get(0, 0)
    return split, info, n, pos, neg, neg / max(pos, 1)


def _fold_auc(train: DataFrame, fold: int, model_dir: str, params: ModelParams, weight: float) -> float:
    """AUC on one fold of a model trained on the others, saved so that a stopped run can go on."""
    spark, path = train.sparkSession, f"{model_dir}/folds/{fold}"
    saved = _read_metadata(spark, path)
    if saved is None:
        model = fit_release_model(train.where(F.col("FOLD") != fold), params, weight)
        saved = {"auc": auc(model, train.where(F.col("FOLD") == fold))}
        _write_metadata(spark, path, saved)
    return saved["auc"]


def train_release_model(spark: SparkSession, ml_input: DataFrame, current: DataFrame,
                        model_dir: str, params: ModelParams = ModelParams(),
                        cross_validate: bool = True) -> tuple[DataFrame, ReleaseModel]:
    """Train on the stratified 80%, evaluate on the 20%, save model, importances and
    metadata; with ``cross_validate`` also run the stratified folds of the 80%.

    The final fit and the fold fits run concurrently, each on a task of its own, and
    each is saved as it ends.  ``model_dir`` belongs
    to one set of rows and parameters.  Returns the one-row metrics frame and the model.
    """
    split, info, n, pos, neg, weight = _prepared(ml_input, current, params)
    split = split.cache()
    train = split.where(~F.col("TEST"))
    folds = params.folds if cross_validate else 0
    with ThreadPoolExecutor(max_workers=folds + 1) as pool:
        fold_auc = [pool.submit(_fold_auc, train, k, model_dir, params, weight) for k in range(folds)]
        model = fit_release_model(train, params, weight)
        train_rows = n - sum(info["test"].values())
        metrics = {"TRAIN_ROWS": train_rows, "TEST_ROWS": n - train_rows, "POSITIVES": pos,
                   "NEGATIVES": neg, "TEST_AUC": auc(model, split.where(F.col("TEST"))), **_cv_summary([])}
        model.save(f"{model_dir}/model")
        ranked = sorted(feature_importances(model), key=lambda kv: (-kv[1], kv[0]))
        spark.createDataFrame([(i + 1, name, float(v)) for i, (name, v) in enumerate(ranked)],
                              "RANK_NO int, FEATURE_NAME string, IMPORTANCE double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/importances")
        _write_metadata(spark, f"{model_dir}/metadata", {
            "features": MODEL_FEATURES, "categorical": CATEGORICAL_FEATURES, "params": asdict(params),
            "positive_weight": weight, "class_counts": info["classes"], **metrics})
        fold_auc = [f.result() for f in fold_auc]
    if fold_auc:
        _write_metadata(spark, f"{model_dir}/cross_validation", {"fold_auc": fold_auc})
    split.unpersist()
    return metrics_frame(spark, {**metrics, **_cv_summary(fold_auc)}), model


def cross_validate_saved(spark: SparkSession, ml_input: DataFrame, current: DataFrame,
                         model_dir: str, params: ModelParams = ModelParams()) -> list[float]:
    """Run the stratified folds that a saved model still lacks."""
    split, *_, weight = _prepared(ml_input, current, params)
    split = split.cache()
    train = split.where(~F.col("TEST"))
    with ThreadPoolExecutor(max_workers=params.folds) as pool:
        fold_auc = list(pool.map(lambda k: _fold_auc(train, k, model_dir, params, weight), range(params.folds)))
    split.unpersist()
    _write_metadata(spark, f"{model_dir}/cross_validation", {"fold_auc": fold_auc})
    return fold_auc


def _cv_summary(fold_auc: list[float]) -> dict:
    if not fold_auc:
        return {"CV_AUC_MEAN": None, "CV_AUC_STD": None}
    mean = sum(fold_auc) / len(fold_auc)
    std = math.sqrt(sum((a - mean) ** 2 for a in fold_auc) / len(fold_auc))
    return {"CV_AUC_MEAN": mean, "CV_AUC_STD": std}


def _write_metadata(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta, default=str),)], "METADATA string") \
        .coalesce(1).write.mode("overwrite").json(path)


def metrics_frame(spark: SparkSession, metrics: dict) -> DataFrame:
    return spark.createDataFrame(
        [(metrics["TRAIN_ROWS"], metrics["TEST_ROWS"], metrics["POSITIVES"], metrics["NEGATIVES"],
          metrics["TEST_AUC"], metrics["CV_AUC_MEAN"], metrics["CV_AUC_STD"])],
        "TRAIN_ROWS bigint, TEST_ROWS bigint, POSITIVES bigint, NEGATIVES bigint, "
        "TEST_AUC double, CV_AUC_MEAN double, CV_AUC_STD double")


def _read_metadata(spark: SparkSession, path: str) -> dict | None:
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        return None
    return json.loads(spark.read.json(path).first()["METADATA"])


def saved_metrics(spark: SparkSession, model_dir: str) -> dict | None:
    """Saved metadata of a trained model, with cross-validation results when present."""
    meta = _read_metadata(spark, f"{model_dir}/metadata")
    if meta is None:
        return None
    cv = _read_metadata(spark, f"{model_dir}/cross_validation")
    if cv is not None:
        meta["fold_auc"] = cv["fold_auc"]
        meta.update(_cv_summary(cv["fold_auc"]))
    return meta


def load_model(model_dir: str) -> ReleaseModel:
    return ReleaseModel.load(f"{model_dir}/model")


def importances_top(spark: SparkSession, model_dir: str, n: int = 15) -> DataFrame:
    return spark.read.parquet(f"{model_dir}/importances").where(F.col("RANK_NO") <= n)


def classification_report(ml_input: DataFrame, current: DataFrame, model: ReleaseModel,
                          params: ModelParams = ModelParams()) -> DataFrame:
    """Precision, recall and F1 per class over the batches that training held out.

    A failure probability above 0.5 counts as a predicted failure.
    """
    split, _ = stratified_split(training_rows(ml_input, current), params)
    scored = failure_probability(model, split.where(F.col("TEST")))
    failing, predicted = F.col(LABEL) == 1, F.coalesce(F.col("_P_MODEL") > 0.5, F.lit(False))
    counts = scored.agg(F.count(F.lit(1)).alias("_ALL"), count_where(failing == predicted).alias("_RIGHT"), *[
        F.struct(F.lit(name).alias("CLASS"), count_where(actual).alias("SUPPORT"), count_where(guess).alias("PREDICTED"),
                 count_where(actual & guess).alias("CORRECT")).alias(name)
        for name, actual, guess in (("PASS", ~failing, ~predicted), ("FAIL", failing, predicted))])

    def share(part, whole):
        return F.coalesce(safe_div(part, whole), F.lit(0.0))

    return counts.select("_ALL", "_RIGHT", F.inline(F.array("PASS", "FAIL"))).select(
        "CLASS", "SUPPORT", "PREDICTED", "CORRECT", share("CORRECT", "PREDICTED").alias("PRECISION"),
        share("CORRECT", "SUPPORT").alias("RECALL"),
        share(2 * F.col("CORRECT"), F.col("PREDICTED") + F.col("SUPPORT")).alias("F1"), share("_RIGHT", "_ALL").alias("ACCURACY"))


def backtest(ml_input: DataFrame, current: DataFrame, params: ModelParams = ModelParams()) -> DataFrame:
    """How well a model of all earlier half-years ranks the failures of each half-year.

    Half-years begin in January and July, by the batches' start; the first is only
    learned from.  Their models are fitted side by side.
    """
    start = F.trunc("START_TIME", "year")
    begin = F.when(F.month("START_TIME") >= 7, F.add_months(start, 6)).otherwise(start)
    rows = training_rows(ml_input, current).join(current.select("BATCH_ID", begin.alias("PERIOD_START")), "BATCH_ID").where("PERIOD_START is not null").persist()
    counts = {r.PERIOD_START: (r.N, r.FAILED) for r in rows.groupBy("PERIOD_START").agg(F.count(F.lit(1)).alias("N"), F.sum(LABEL).alias("FAILED")).collect()}

    def period(begins) -> tuple:
        earlier = [v for k, v in counts.items() if k < begins]
        n, failed = map(sum, zip(*earlier))
        tested, test_failed = counts[begins]
        mean = area = None
        if 0 < failed < n:
            model = fit_release_model(rows.where(F.col("PERIOD_START") < begins), params, (n - failed) / failed)
            scored = failure_probability(model, rows.where(F.col("PERIOD_START") == begins)).select(F.col(LABEL).cast("double").alias(LABEL), "_P_MODEL").persist()
            mean = scored.agg(F.avg("_P_MODEL")).first()[0]
            area = area_under_roc(scored) if 0 < test_failed < tested else None
            scored.unpersist()
        return begins, n, tested, test_failed, mean, area

    with ThreadPoolExecutor(max_workers=8) as pool:
        found = list(pool.map(period, sorted(counts)[1:]))
    rows.unpersist()
    return ml_input.sparkSession.createDataFrame(
        found, "PERIOD_START date, TRAIN_BATCHES long, TEST_BATCHES long, TEST_FAILED long, MEAN_PROBABILITY double, AUC double")


# --------------------------------------------------------------------------
# scoring
# --------------------------------------------------------------------------

def score_batches(ml_input: DataFrame, model: ReleaseModel,
                  thresholds: Thresholds = Thresholds(), key: str = "BATCH_ID") -> DataFrame:
    """Failure probability per row with the sterility hard rule, and the model's action."""
    scored = failure_probability(model, ml_input)
    hard = (F.col("STERILITY_FAIL_FLAG") == 1) & (F.col("ENDOTOXIN_FAIL_FLAG") == 1)
    p = F.when(hard, F.lit(1.0)).otherwise(
        round_half_up(clip("_P_MODEL", 0.0, 1.0), 6))
    return scored.select(key, p.alias("FAILURE_PROBABILITY")).select(
        key, "FAILURE_PROBABILITY",
        (1 - F.col("FAILURE_PROBABILITY")).alias("RELEASE_SCORE"),
        ml_action("FAILURE_PROBABILITY", thresholds).alias("ML_ACTION"))


def probability_range_check(predictions: DataFrame, ml_input: DataFrame) -> DataFrame:
    """One-row smoke check of a scoring run."""
    p = F.col("FAILURE_PROBABILITY")
    flags = ml_input.select("BATCH_ID", "STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG")
    hard = (F.col("STERILITY_FAIL_FLAG") == 1) & (F.col("ENDOTOXIN_FAIL_FLAG") == 1)
    stats = predictions.join(flags, "BATCH_ID", "left").agg(
        F.count(F.lit(1)).alias("ROWS_SCORED"),
        F.count_distinct("BATCH_ID").alias("DISTINCT_BATCHES"),
        F.count(F.when(p.isNull(), 1)).alias("NULL_PROBABILITIES"),
        F.count(F.when((p < 0) | (p > 1), 1)).alias("OUT_OF_RANGE"),
        F.count(F.when(hard & ~F.coalesce(p == 1.0, F.lit(False)), 1)).alias("HARD_RULE_MISSES"))
    expected = ml_input.agg(F.count_distinct("BATCH_ID")).first()[0]
    out = stats.withColumn("_EXPECTED", F.lit(expected))
    return out.select(
        "ROWS_SCORED", "DISTINCT_BATCHES", "NULL_PROBABILITIES", "OUT_OF_RANGE",
        "HARD_RULE_MISSES",
        ((F.col("ROWS_SCORED") == F.col("DISTINCT_BATCHES"))
         & (F.col("DISTINCT_BATCHES") == F.col("_EXPECTED"))
         & (F.col("NULL_PROBABILITIES") == 0) & (F.col("OUT_OF_RANGE") == 0)
         & (F.col("HARD_RULE_MISSES") == 0)).alias("PASSED"))


# --------------------------------------------------------------------------
# linear risk-score labels
# --------------------------------------------------------------------------

# Weights of the linear quality risk score; rates enter on a 0-100 scale.
RISK_WEIGHTS = [("FAIL_RATE_PCT", 0.035, 100), ("OOS_RATE_PCT", 0.060, 100),
                ("STERILITY_FAIL_FLAG", 0.850, 1), ("ENDOTOXIN_FAIL_FLAG", 0.750, 1),
                ("TEMP_VIOLATION_COUNT", 0.090, 1), ("TOTAL_DEVIATIONS", 0.060, 1),
                ("CRITICAL_DEVIATION_COUNT", 0.180, 1), ("PROCESS_VARIANCE", 0.500, 1),
                ("IS_NIGHT_SHIFT", 0.120, 1)]
RISK_QUANTILE = 0.58


def risk_scores(quality: DataFrame, temporal: DataFrame) -> DataFrame:
    df = quality.join(temporal.select("BATCH_ID", "IS_NIGHT_SHIFT"), "BATCH_ID", "left")
    score = None
    for name, weight, scale in RISK_WEIGHTS:
        value = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        term = F.lit(weight) * (F.lit(float(scale)) * value if scale != 1 else value)
        score = term if score is None else score + term
    return df.select("BATCH_ID", score.alias("RISK_SCORE"))


def exact_quantile(scores: DataFrame, q: float) -> float | None:
    """Linear-interpolated quantile, from the scores' ranks in a distributed sort."""
    per_value = scores.where("RISK_SCORE IS NOT NULL").groupBy("RISK_SCORE").agg(F.count(F.lit(1)).alias("_N"))
    counted = running_total(per_value, [F.col("RISK_SCORE")], "_N", "_UP_TO")
    total = counted.agg(F.max("_UP_TO")).first()[0]
    if total is None:
        return None
    place = q * (total - 1)
    low, high = (counted.where(F.col("_UP_TO") > rank).agg(F.min("RISK_SCORE")).first()[0]
                 for rank in (math.floor(place), math.ceil(place)))
    return low + (high - low) * (place - math.floor(place))


def approx_quantile(scores: DataFrame, q: float, accuracy: int = 10_000) -> float | None:
    """Streaming-sketch quantile: rank error at most n / accuracy."""
    return scores.agg(F.percentile_approx("RISK_SCORE", q, accuracy).alias("Q")).first()["Q"]


def label_by_cutoff(scores: DataFrame, cutoff: float | None) -> DataFrame:
    c = F.lit(cutoff).cast("double")
    return scores.select("BATCH_ID", "RISK_SCORE", c.alias("CUTOFF"),
                         F.when(F.col("RISK_SCORE") > c, 1).otherwise(0).alias("RISK_LABEL"))


def risk_label(quality: DataFrame, temporal: DataFrame, approximate: bool = False) -> DataFrame:
    scores = risk_scores(quality, temporal)
    cutoff = approx_quantile(scores, RISK_QUANTILE) if approximate else \
        exact_quantile(scores, RISK_QUANTILE)
    return label_by_cutoff(scores, cutoff)

