"""Rebalancing, splitting and evaluation jobs over the labelled joined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.draws import keyed_draw
from tabscore.operators import evaluation as ev, profile, rebalance
from tabscore.plans import inputs
from tabscore.plans.inputs import KEY, LABEL
from tabscore.sources import tables

DEFAULT_SEED = 42


def _labelled_key_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled joined rows reduced to key and label (the scan reads only those columns)."""
    return inputs.labelled(spark, data_dir).select(KEY, LABEL)


def _class_counts(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    counts = profile.keyed_label_counts(tables.read_transactions(spark, data_dir),
                                        tables.read_identity(spark, data_dir), KEY, LABEL)
    r = profile.class_ratio(counts, LABEL).first()
    return int(r.majority_rows), int(r.minority_rows)


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genuine row once, every fraud row ``round(ratio)`` times (copies numbered)."""
    genuine, fraud = _class_counts(spark, data_dir)
    if not genuine or not fraud:
        raise ValueError("both classes must be present to oversample")
    copies = rebalance.copies_for(genuine / fraud)
    out = rebalance.oversample(_labelled_key_label(spark, data_dir), LABEL, copies)
    return out.select(KEY, LABEL, F.col("copy_no").cast("int"))


def undersample_majority(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every fraud row and each genuine row independently with probability 1/ratio."""
    genuine, fraud = _class_counts(spark, data_dir)
    if not genuine or not fraud:
        raise ValueError("both classes must be present to undersample")
    return rebalance.undersample(_labelled_key_label(spark, data_dir), LABEL, fraud / genuine, seed, majority=0)


def holdout_split(spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every labelled row with ``train`` or ``holdout``; all rows of an id share the split."""
    return _labelled_key_label(spark, data_dir).withColumn("split", rebalance.split_column(KEY, share, seed))


def keyed_uniform_draw(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       salt: str = "holdout") -> DataFrame:
    """One repeatable uniform draw per distinct transaction id."""
    ids = tables.read_transactions(spark, data_dir).select(KEY).distinct()
    return ids.select(KEY, keyed_draw(seed, salt, KEY).alias("draw"))


def replicate_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every transaction row ``n`` times, copies numbered 1..n."""
    txn = tables.read_transactions(spark, data_dir).select(KEY, LABEL, "amount")
    return rebalance.replicate_rows(txn, n).select(KEY, LABEL, "amount", F.col("copy_no").cast("int"))


def _stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with a rule-based prediction (amount above 500), for the metric jobs."""
    df = inputs.labelled(spark, data_dir).select(LABEL, "amount")
    return df.select(F.col(LABEL).alias("label"),
                     F.when(F.col("amount") > 500, 1).otherwise(0).alias("prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_stand_in_predictions(spark, data_dir), "label", "prediction")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(_stand_in_predictions(spark, data_dir), "label", "prediction")
