"""Trained models kept in the shared folder, keyed by the data they were trained on.

A model directory is named after the training feeds' file signatures and the
model parameters; if it holds complete metadata the model is reused, else it
is trained once (guarded against concurrent training in this process).
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from qualivault.plans.model import (ModelParams, ReleaseModel, cross_validate_saved, load_model, saved_metrics,
                                    train_release_model)
from qualivault.session import shared_folder
from qualivault.sources.feeds import Feeds

TRAINING_FEEDS = ["batch_master", "lab_tests", "sensor_readings", "deviations"]

_LOCK = threading.Lock()
_LOADED: dict[str, ReleaseModel] = {}


def model_dir_for(spark: SparkSession, feeds: Feeds, params: ModelParams) -> str:
    sig = "\n".join(map(feeds.signature, TRAINING_FEEDS))
    digest = hashlib.sha256((sig + repr(params)).encode("utf-8")).hexdigest()[:24]
    return f"{shared_folder(spark)}/qualivault/models/{digest}"


def ensure_trained(spark: SparkSession, feeds: Feeds, params: ModelParams = ModelParams(),
                   cross_validated: bool = False, ml_input: DataFrame | None = None) -> str:
    """Directory of a trained model for these feeds, training it if needed.

    ``ml_input`` has the feeds' model input, if it is stored already: then training
    doesn't work it out again.

    Scoring only needs the model; ``cross_validated`` also makes sure the
    stratified cross-validation of the training rows has been run.
    """
    from qualivault.plans.gold import BatchContext
    with _LOCK:
        model_dir = model_dir_for(spark, feeds, params)
        meta = saved_metrics(spark, model_dir)
        if meta is None:
            ctx = BatchContext(feeds)
            _, model = train_release_model(spark, ctx.ml_input if ml_input is None else ml_input, ctx.current, model_dir, params,
                                           cross_validate=cross_validated)
            _LOADED[model_dir] = model
        elif cross_validated and meta.get("CV_AUC_MEAN") is None:
            ctx = BatchContext(feeds)
            cross_validate_saved(spark, ctx.ml_input if ml_input is None else ml_input, ctx.current, model_dir, params)
        return model_dir


def remember(model_dir: str, model: ReleaseModel) -> None:
    """Keep a model just trained into ``model_dir`` for reuse in this process."""
    with _LOCK:
        _LOADED[model_dir] = model


def release_model(spark: SparkSession, feeds: Feeds, ml_input: DataFrame | None = None,
                  params: ModelParams = ModelParams()) -> ReleaseModel:
    model_dir = ensure_trained(spark, feeds, params, ml_input=ml_input)
    with _LOCK:
        if model_dir not in _LOADED:
            _LOADED[model_dir] = load_model(model_dir)
        return _LOADED[model_dir]
