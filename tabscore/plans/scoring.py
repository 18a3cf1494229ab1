"""Batch scoring with the saved pipeline and logistic model.

Scoring is a chain of projections (decode, index, encode, assemble, predict): no shuffle and no
Python worker, so it pipelines with the scan and the write in one stage per input split.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions import json_decode as jd
from tabscore.operators import features as fe, models
from tabscore.plans import inputs, training
from tabscore.plans.inputs import KEY, LABEL
from tabscore.session import fresh_dir

POSITION = ["topic", "kafka_partition", "kafka_offset"]
SUMMARY = POSITION + ["transaction_id", "amount", "corrupt", "prediction"]


def load_models(pipeline_path: str, logistic_path: str) -> tuple[PipelineModel, LogisticRegressionModel]:
    """Load the saved pipeline and logistic model (once per job)."""
    return models.load_pipeline(pipeline_path), models.load_logistic(logistic_path)


def score(pipeline: PipelineModel, model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """``df`` with ``prediction`` and ``probability`` appended (intermediate columns dropped)."""
    out = model.transform(pipeline.transform(df))
    return out.select(*df.columns, "prediction", "probability")


def score_messages(pipeline: PipelineModel, model: LogisticRegressionModel, messages: DataFrame,
                   fields: list[tuple[int, str, str]]) -> DataFrame:
    """Decode raw messages and score them: position, typed fields, corrupt, prediction.

    Works unchanged on a streaming DataFrame.
    """
    decoded = jd.decode(messages, fields, keep=[c for c in POSITION if c in messages.columns])
    return score(pipeline, model, decoded).drop("probability")


def batch_fraud_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every labelled joined row with the saved models and write the scores to a folder."""
    t = training.trained_models(spark, data_dir)
    pipeline, lr = load_models(t.pipeline_path, t.logistic_path)
    fraud_idx = fe_label_index(pipeline, "1")
    scored = score(pipeline, lr, inputs.model_frame(spark, data_dir))
    out = scored.select(KEY, LABEL, models.class_probability(fraud_idx).alias("fraud_probability"),
                        F.col("prediction"))
    out_dir = out_dir or fresh_dir(spark, "batch_scores")
    out.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def fe_label_index(pipeline: PipelineModel, value: str) -> int:
    return fe.label_values_of(pipeline).index(value)


def message_batch_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-score all stored messages in one batch and write typed fields plus prediction."""
    t = training.trained_models(spark, data_dir)
    pipeline, lr = load_models(t.pipeline_path, t.logistic_path)
    scored = score_messages(pipeline, lr, inputs.messages(spark, data_dir), inputs.fields(spark, data_dir))
    out_dir = out_dir or fresh_dir(spark, "message_scores")
    scored.write.parquet(out_dir)
    return spark.read.parquet(out_dir).select(*SUMMARY)


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages with the predicted class index mapped back to the label value."""
    t = training.trained_models(spark, data_dir)
    pipeline, lr = load_models(t.pipeline_path, t.logistic_path)
    scored = score_messages(pipeline, lr, inputs.messages(spark, data_dir), inputs.fields(spark, data_dir))
    return scored.select(*POSITION, "prediction",
                         models.decode_index("prediction", fe.label_values_of(pipeline)).alias("predicted_is_fraud"))


def score_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction day of the message stream: volume, predicted fraud share, mean probability.

    Watches the deployed model for drift: a change in the share of messages flagged, or in the
    mean fraud probability, from one day to the next. Corrupt messages (no decodable time) form
    the group with a null day. One aggregate over the scored messages, keyed by day.
    """
    t = training.trained_models(spark, data_dir)
    pipeline, lr = load_models(t.pipeline_path, t.logistic_path)
    fraud_idx = fe_label_index(pipeline, "1")
    decoded = jd.decode(inputs.messages(spark, data_dir), inputs.fields(spark, data_dir), keep=POSITION)
    scored = score(pipeline, lr, decoded).select(
        F.floor(F.col("txn_dt") / 86400).cast("int").alias("txn_day"), "corrupt",
        (F.col("prediction") == float(fraud_idx)).alias("flagged"),
        models.class_probability(fraud_idx).alias("p"))
    return scored.groupBy("txn_day").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("flagged").alias("predicted_fraud"),
        F.avg(F.col("flagged").cast("double")).alias("predicted_fraud_share"),
        F.avg("p").alias("mean_fraud_probability"), F.count_if("corrupt").alias("corrupt"))


def holdout_probability_calibration(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Hold-out rows bucketed by predicted fraud probability, with the observed fraud rate.

    Shows how well the logistic model's probabilities match reality and helps pick a decision
    threshold other than 0.5. One aggregate over the scored hold-out, keyed by bucket.
    """
    t = training.trained_models(spark, data_dir)
    fraud_idx = t.stats.label_values.index("1")
    scored = t.logistic.transform(t.holdout_vectors).select(
        LABEL, models.class_probability(fraud_idx).alias("p"))
    bucket = F.least(F.floor(F.col("p") * buckets), F.lit(buckets - 1)).cast("int")
    agg = scored.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("fraud_rows"),
        F.avg("p").alias("mean_fraud_probability"))
    return agg.select("bucket", (F.col("bucket") / buckets).alias("lower"), ((F.col("bucket") + 1) / buckets).alias("upper"),
                      "rows", "fraud_rows", (F.col("fraud_rows") / F.col("rows")).alias("observed_fraud_rate"),
                      "mean_fraud_probability")
