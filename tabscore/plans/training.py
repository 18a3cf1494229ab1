"""Training and evaluating the fraud classifiers.

The labelled joined rows are split by transaction id (keyed draw) before anything is fitted.
The joined rows are checkpointed to the shared folder so that the statistics, the
vectorisation of both parts and the iterative model fits re-read them instead of recomputing the join; when they
arrive in fewer partitions than there are cores they are spread, since the iterative fits
parallelise by partition. Fraud
rows are oversampled to balance the classes: as row weights for the logistic model (for whole
weights its loss and standardisation equal those of replicated rows) and as replicated rows for
the bootstrapped forest, where the two are not equivalent.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.draws import keyed_draw
from tabscore.operators import evaluation as ev, features as fe, models, rebalance
from tabscore.plans import inputs
from tabscore.plans.inputs import KEY, LABEL
from tabscore.session import fresh_dir, reliable_checkpoint
from tabscore.sources import tables

DEFAULT_SEED = 42
DEFAULT_HOLDOUT = 0.2


@dataclass
class TrainedModels:
    """Fitted pipeline and classifiers with the training and hold-out vectors they were evaluated on."""

    pipeline: PipelineModel
    stats: fe.FeatureStats
    logistic: LogisticRegressionModel
    pipeline_path: str
    logistic_path: str
    train_vectors: DataFrame
    holdout_vectors: DataFrame
    train_rows: int
    copies: int
    seed: int
    slot_means_path: str

    @cached_property
    def forest(self) -> RandomForestClassificationModel:
        """Random forest on the oversampled training vectors, fitted when first asked for: scoring doesn't need it."""
        return models.random_forest(rebalance.oversample(self.train_vectors, LABEL, self.copies), seed=self.seed)


_CACHE: dict = {}
_CACHE_LOCK = threading.Lock()


def split_frame(spark: SparkSession, data_dir: str, holdout_share: float, seed: int):
    """``(train, holdout)`` parts of the labelled model frame, split by transaction id. The join runs once for both."""
    return rebalance.holdout_split(inputs.stored_frame(spark, data_dir), KEY, holdout_share, seed)


def vectorise(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    return pipeline.transform(df).select(KEY, LABEL, fe.FEATURES, fe.LABEL_INDEX)


def class_counts(df: DataFrame) -> tuple[int, int]:
    r = df.agg(F.count_if(F.col(LABEL) == 0).alias("g"), F.count_if(F.col(LABEL) == 1).alias("f")).first()
    return int(r.g), int(r.f)


def train_fraud_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       holdout_share: float = DEFAULT_HOLDOUT, with_forest: bool = True,
                       model_dir: str | None = None) -> TrainedModels:
    """Split, fit the feature pipeline, oversample, fit the classifiers, and save the pipeline and logistic model.

    Without ``with_forest`` the forest is fitted when it is first used.
    """
    train_raw, holdout_raw = split_frame(spark, data_dir, holdout_share, seed)
    names = inputs.manifest(spark, data_dir)
    pipeline, stats = fe.fit_feature_pipeline(train_raw, names)
    vectors = reliable_checkpoint(vectorise(pipeline, train_raw))
    genuine, fraud = class_counts(vectors)
    copies = rebalance.copies_for(genuine / fraud if fraud else None)
    weighted = vectors.withColumn("weight", F.when(F.col(LABEL) == 1, float(copies)).otherwise(1.0))
    logistic = models.logistic_regression(weighted, max_iter=10, weight_col="weight")
    model_dir = model_dir or fresh_dir(spark, "models")
    pipeline_path = models.save_model(pipeline, f"{model_dir}/pipeline")
    logistic_path = models.save_model(logistic, f"{model_dir}/logistic")
    slot_means_path = f"{model_dir}/slot_means"
    vectors.select(Summarizer.mean(F.col(fe.FEATURES)).alias("mean")).write.parquet(slot_means_path)
    trained = TrainedModels(pipeline, stats, logistic, pipeline_path, logistic_path, vectors,
                            reliable_checkpoint(vectorise(pipeline, holdout_raw)), genuine + copies * fraud, copies, seed,
                            slot_means_path)
    if with_forest:
        trained.forest
    return trained


def trained_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                   holdout_share: float = DEFAULT_HOLDOUT) -> TrainedModels:
    """Train once per session and state of the input files; later calls reuse the saved models."""
    version = tables.files_version(spark, data_dir, tables.TRANSACTIONS, tables.IDENTITY, tables.FEATURE_MANIFEST)
    key = (spark.sparkContext.applicationId, data_dir, version, seed, holdout_share)
    with _CACHE_LOCK:
        if key not in _CACHE:
            _CACHE[key] = train_fraud_models(spark, data_dir, seed, holdout_share, with_forest=False)
        return _CACHE[key]


def predicted_label(model, vectors: DataFrame, label_values: list[str]) -> DataFrame:
    """Vectors with the model's prediction decoded back to a label value."""
    return model.transform(vectors).withColumn("predicted_label", models.decode_index("prediction", label_values))


def _quality_row(spark, name: str, preds: DataFrame, train_rows: int, width: int) -> DataFrame:
    m = ev.class_metrics(preds, LABEL, "predicted_label", positive=1)
    return m.select(F.lit(name).alias("classifier"), F.lit(int(train_rows)).cast("bigint").alias("train_rows"),
                    F.col("rows").alias("holdout_rows"), F.lit(int(width)).cast("int").alias("feature_width"),
                    F.col("precision").alias("fraud_precision"), F.col("recall").alias("fraud_recall"),
                    F.col("f1").alias("fraud_f1"))


def fraud_model_training(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         holdout_share: float = DEFAULT_HOLDOUT) -> DataFrame:
    """Train both classifiers and report hold-out quality of the fraud class for each."""
    t = trained_models(spark, data_dir, seed, holdout_share)
    labels = t.stats.label_values
    rows = [_quality_row(spark, "logistic_regression", predicted_label(t.logistic, t.holdout_vectors, labels),
                         t.train_rows, t.stats.width),
            _quality_row(spark, "random_forest", predicted_label(t.forest, t.holdout_vectors, labels),
                         t.train_rows, t.stats.width)]
    return rows[0].unionByName(rows[1])


def fraud_model_evaluation(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           holdout_share: float = DEFAULT_HOLDOUT) -> DataFrame:
    """Classification report of each classifier on the hold-out."""
    t = trained_models(spark, data_dir, seed, holdout_share)
    labels = t.stats.label_values
    out = None
    for name, model in (("logistic_regression", t.logistic), ("random_forest", t.forest)):
        rep = ev.classification_report(predicted_label(model, t.holdout_vectors, labels), LABEL, "predicted_label")
        rep = rep.select(F.lit(name).alias("classifier"), "*")
        out = rep if out is None else out.unionByName(rep)
    return out


def undersampled_fraud_training(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                                holdout_share: float = DEFAULT_HOLDOUT) -> DataFrame:
    """Logistic model on all fraud rows plus a keyed random share 1/ratio of genuine rows."""
    train_raw, holdout_raw = split_frame(spark, data_dir, holdout_share, seed)
    pipeline, stats = fe.fit_feature_pipeline(train_raw, inputs.manifest(spark, data_dir))
    genuine, fraud = class_counts(train_raw)
    if not genuine or not fraud:
        raise ValueError("both classes must be present in the training part")
    kept = rebalance.undersample(train_raw, LABEL, fraud / genuine, seed, majority=0)
    vectors = reliable_checkpoint(vectorise(pipeline, kept))
    kept_genuine, kept_fraud = class_counts(vectors)
    model = models.logistic_regression(vectors, max_iter=10)
    m = ev.class_metrics(predicted_label(model, vectorise(pipeline, holdout_raw), stats.label_values),
                         LABEL, "predicted_label")
    return m.select(F.lit(kept_fraud).cast("bigint").alias("fraud_rows"),
                    F.lit(kept_genuine).cast("bigint").alias("kept_genuine"),
                    F.col("rows").alias("holdout_rows"), F.col("precision").alias("fraud_precision"),
                    F.col("recall").alias("fraud_recall"), F.col("f1").alias("fraud_f1"))


def neural_fraud_training(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                          holdout_share: float = DEFAULT_HOLDOUT, hidden: int = 10,
                          validation_share: float = 0.1, max_iter: int = 25) -> DataFrame:
    """One-hidden-layer network on the unbalanced training vectors, 10% kept for validation.

    Spark's perceptron uses sigmoid hidden units, a softmax output and L-BFGS; the input width
    is the feature vector's length and there is one output per distinct label.
    """
    t = trained_models(spark, data_dir, seed, holdout_share)
    vec = t.train_vectors
    is_val = keyed_draw(seed, "validation", KEY) < F.lit(float(validation_share))
    fit_part, val_part = vec.where(~is_val), vec.where(is_val)
    n_out = len(t.stats.label_values)
    layers = [t.stats.width, hidden, n_out]
    model = models.neural_classifier(fit_part, layers, seed=seed, max_iter=max_iter)
    scored = model.transform(val_part)
    acc = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("prediction") == F.col(fe.LABEL_INDEX)).cast("double")).alias("acc"))
    return acc.select(F.lit(layers[0]).cast("int").alias("input_width"), F.lit(hidden).cast("int").alias("hidden_units"),
                      F.lit(n_out).cast("int").alias("output_units"), F.col("n").alias("validation_rows"),
                      F.coalesce(F.col("acc"), F.lit(0.0)).alias("validation_accuracy"))


def _full_fit(spark: SparkSession, data_dir: str):
    """Pipeline and oversampled logistic model fitted on all labelled joined rows."""
    names = inputs.manifest(spark, data_dir)
    frame = inputs.stored_frame(spark, data_dir, names)
    pipeline, stats = fe.fit_feature_pipeline(frame, names)
    vectors = reliable_checkpoint(vectorise(pipeline, frame))
    genuine, fraud = class_counts(vectors)
    copies = rebalance.copies_for(genuine / fraud if fraud else None)
    weighted = vectors.withColumn("weight", F.when(F.col(LABEL) == 1, float(copies)).otherwise(1.0))
    return pipeline, stats, models.logistic_regression(weighted, max_iter=10, weight_col="weight"), frame


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coefficient per vector slot (with its feature and category) plus the intercept."""
    _, stats, lr, _ = _full_fit(spark, data_dir)
    coef = lr.coefficients.toArray().tolist()
    rows = [(slot, name, cat, float(coef[slot])) for slot, name, cat, _ in stats.slot_layout()]
    rows.append((-1, "intercept", None, float(lr.intercept)))
    return spark.createDataFrame(rows, "slot int, feature_name string, category string, coefficient double")


def model_reload_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save pipeline and model, reload both, and count rows whose scores differ."""
    pipeline, stats, lr, frame = _full_fit(spark, data_dir)
    model_dir = fresh_dir(spark, "models")
    models.save_model(pipeline, f"{model_dir}/pipeline")
    models.save_model(lr, f"{model_dir}/logistic")
    pipeline2 = models.load_pipeline(f"{model_dir}/pipeline")
    lr2 = models.load_logistic(f"{model_dir}/logistic")
    fraud_idx = stats.label_values.index("1")

    # Both scorings run in one pass over the same rows: the second model scores the first one's
    # output, so rows pair up without a join.
    a = lr.transform(pipeline.transform(frame)).select(
        "*", F.col("prediction").alias("p_a"), models.class_probability(fraud_idx).alias("q_a"))
    a = a.drop("prediction", "probability", "rawPrediction", fe.FEATURES, fe.LABEL_INDEX)
    a = a.select(*[c for c in a.columns if not c.startswith("__")])
    b = lr2.transform(pipeline2.transform(a))
    b = b.select("p_a", "q_a", F.col("prediction").alias("p_b"), models.class_probability(fraud_idx).alias("q_b"))
    differs = ~F.col("p_a").eqNullSafe(F.col("p_b")) | ~F.col("q_a").eqNullSafe(F.col("q_b"))
    return b.agg(F.count(F.lit(1)).alias("rows_compared"), F.count_if(differs).alias("rows_differing"))
