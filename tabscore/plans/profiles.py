"""Profiles of the labelled training rows and the statistics the feature pipeline is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators import features as fe, manifest as mf, profile
from tabscore.plans import inputs
from tabscore.plans.inputs import KEY, LABEL
from tabscore.sources import tables


def _numeric_features(df: DataFrame, names: list[str]) -> list[tuple[int, str]]:
    _, _, nums = mf.split_by_role(df.schema, names)
    pos = inputs.manifest_positions(names)
    return [(pos[c], c) for c in nums]


def _categorical_features(df: DataFrame, names: list[str]) -> list[str]:
    return mf.split_by_role(df.schema, names)[1]


def class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genuine and fraud rows of the labelled joined table, their ratio and the copy count.

    Counted from per-key counts of each side, so the wide join is never built.
    """
    counts = profile.keyed_label_counts(tables.read_transactions(spark, data_dir),
                                        tables.read_identity(spark, data_dir), KEY, LABEL)
    return profile.class_ratio(counts, LABEL)


def distinct_label_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_label_count(tables.read_transactions(spark, data_dir),
                                        tables.read_identity(spark, data_dir), KEY, LABEL)


def kurtosis_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    names = inputs.manifest(spark, data_dir)
    df = inputs.labelled(spark, data_dir)
    return profile.kurtosis_profile(df, _numeric_features(df, names))


def heavy_tailed_features(spark: SparkSession, data_dir: str, lower: float = -2.0, upper: float = 2.0) -> DataFrame:
    return profile.heavy_tailed(kurtosis_profile(spark, data_dir), lower, upper)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    names = inputs.manifest(spark, data_dir)
    return profile.missing_value_profile(inputs.joined(spark, data_dir), list(enumerate(names)))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    names = inputs.manifest(spark, data_dir)
    df = inputs.labelled(spark, data_dir)
    return fe.category_frequencies(df, _categorical_features(df, names))


def mode_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    names = inputs.manifest(spark, data_dir)
    df = inputs.labelled(spark, data_dir)
    cats = _categorical_features(df, names)
    return fe.mode_values(fe.category_frequencies(df, cats), cats)


def _numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    names = inputs.manifest(spark, data_dir)
    df = inputs.labelled(spark, data_dir)
    return fe.numeric_statistics(df, _numeric_features(df, names))


def mean_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _numeric_stats(spark, data_dir).select("feature_name", "n", "mean_value")


def scaler_std_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _numeric_stats(spark, data_dir).where("selected").select("feature_name", "std_value")


def label_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.label_index_map(inputs.labelled(spark, data_dir).select(LABEL), LABEL)


def feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector length: distinct categories of each categorical feature plus the numeric ones."""
    names = inputs.manifest(spark, data_dir)
    df = inputs.labelled(spark, data_dir)
    cats = _categorical_features(df, names)
    n_num = len(_numeric_features(df, names))
    slots = fe.category_frequencies(df, cats).agg(F.count(F.lit(1)).alias("one_hot_slots"))
    return slots.select((F.col("one_hot_slots") + n_num).cast("int").alias("width"),
                        F.col("one_hot_slots").cast("int"), F.lit(n_num).cast("int").alias("numeric_slots"))


def fitted_features(spark: SparkSession, data_dir: str):
    """``(pipeline, stats, labelled model frame)`` fitted on all labelled joined rows."""
    names = inputs.manifest(spark, data_dir)
    df = inputs.stored_frame(spark, data_dir, names)
    pipeline, stats = fe.fit_feature_pipeline(df, names)
    return pipeline, stats, df


def feature_slot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    _, stats, _ = fitted_features(spark, data_dir)
    return spark.createDataFrame(stats.slot_layout(), "slot int, feature_name string, category string, block string")


def model_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled joined row as (key, ML vector, class index)."""
    pipeline, _, df = fitted_features(spark, data_dir)
    return pipeline.transform(df).select(KEY, fe.FEATURES, F.col(fe.LABEL_INDEX).alias("label"))


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled joined row as (key, all slots as doubles, class index)."""
    return model_vectors(spark, data_dir).withColumn("features", fe.as_array())
