"""Watching the deployed model: shifts of its inputs, and the reasons behind its alerts."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions import json_decode as jd
from tabscore.operators import distributions, features as fe
from tabscore.operators.manifest import split_by_role
from tabscore.plans import inputs, messages, scoring, training
from tabscore.plans.messages import POSITION


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature: missing shares and distance between the labelled training rows and the decoded messages.

    A large distance, or a changed share of missing values, says that the model sees other data than it learned from.
    Corrupt messages are left out.
    """
    names = inputs.manifest(spark, data_dir)
    base = inputs.model_frame(spark, data_dir, names)
    _, text, numeric = split_by_role(base.schema, names)
    current = messages.decoded(spark, data_dir).where(~F.col(jd.CORRUPT))
    shifts = distributions.distribution_shift(base, current, numeric, text)
    positions = spark.createDataFrame(list(enumerate(names))[1:], "manifest_pos int, feature_name string")
    return positions.join(shifts, "feature_name").select(
        "manifest_pos", "feature_name", F.col("base_missing").alias("training_missing"),
        F.col("current_missing").alias("message_missing"), "distance")


def reasons(df: DataFrame, pipeline: PipelineModel, model: LogisticRegressionModel, slot_means: np.ndarray,
            names: list[str]) -> DataFrame:
    """``df`` scored, with one row for each feature of each row whose prediction is class 1.

    Adds ``feature_name``, ``log_odds``, ``contribution`` and ``reason_rank`` (1 pushes the score up most, ties in the
    order of ``names``). A contribution is the sum over the feature's vector slots of coefficient x (value - mean), so a
    row's contributions add up to its log-odds less the same constant everywhere. Only the one slot that a category
    sets is looked up; the means' part is a constant for each feature. No shuffle and no Python worker.
    """
    weights = model.coefficients.toArray()
    lookup = F.lit(weights)
    entries = []
    for b in fe.slot_blocks(pipeline):
        own = slice(b.first, b.first + b.slots)
        usual = float(weights[own] @ slot_means[own])
        value = F.col(f"`{b.column}`")
        if b.one_hot:
            moved = F.when(value < b.slots, F.get(lookup, (value + b.first).cast("int"))).otherwise(0.0)
        else:
            moved = value * float(weights[b.first])
        entries.append(F.struct((F.lit(usual) - moved).alias("down"), F.lit(names.index(b.feature_name)).alias("pos"),
                                F.lit(b.feature_name).alias("feature_name")))
    flagged = model.transform(pipeline.transform(df)).where(F.col("prediction") == 1.0)
    ranked = flagged.select(*df.columns, fe.as_array("rawPrediction")[1].alias("log_odds"),
                            F.posexplode(F.array_sort(F.array(*entries))).alias("__at", "__reason"))
    return ranked.select(*df.columns, "__reason.feature_name", "log_odds", (-F.col("__reason.down")).alias("contribution"),
                         (F.col("__at") + 1).alias("reason_rank"))


def fraud_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature pushed the score of every message that the saved model predicts as fraud."""
    t = training.trained_models(spark, data_dir)
    pipeline, model = scoring.load_models(t.pipeline_path, t.logistic_path)
    means = spark.read.parquet(t.slot_means_path).first()["mean"].toArray()
    decoded = messages.decoded(spark, data_dir)
    return reasons(decoded, pipeline, model, means, inputs.manifest(spark, data_dir)).select(
        *POSITION, "feature_name", "log_odds", "contribution", "reason_rank")
