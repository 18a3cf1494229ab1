"""Classifiers, scoring and model persistence.

Gradients and split statistics are aggregated on the executors; only coefficients and trees reach the driver. Spark's own
estimators do the fitting, except for networks and forests (see ``neural`` and ``forest``). Seeds are always explicit.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       MultilayerPerceptronClassificationModel, RandomForestClassificationModel)
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.operators import forest, neural
from tabscore.operators.features import FEATURES, LABEL_INDEX


def logistic_regression(df: DataFrame, max_iter: int = 10, weight_col: str | None = None,
                        features: str = FEATURES, label: str = LABEL_INDEX, penalty: float = 0.0) -> LogisticRegressionModel:
    """Logistic regression with intercept and threshold 0.5; ``penalty`` weighs half the squared coefficients.

    With ``weight_col`` a row of weight w counts as w copies; for whole-number weights the loss
    and the standardisation statistics equal those of replicated rows, so oversampling can be
    expressed as weights instead of extra rows.
    """
    lr = LogisticRegression(maxIter=max_iter, regParam=penalty, elasticNetParam=0.0, fitIntercept=True,
                            threshold=0.5, featuresCol=features, labelCol=label)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr.fit(df)


def random_forest(df: DataFrame, seed: int, num_trees: int = 20, max_depth: int = 5,
                  features: str = FEATURES, label: str = LABEL_INDEX):
    """Random forest with Spark's defaults (Gini, 32 bins, bootstrap) and an explicit seed, as Spark's model."""
    shape = df.agg(F.max(F.coalesce(F.unwrap_udt(features)["size"], F.size(F.unwrap_udt(features)["values"]))), F.max(label)).first()
    width, classes = int(shape[0]), max(2, int(shape[1]) + 1)
    trees = forest.fit_trees(df, width, classes, seed, num_trees, max_depth, features, label)
    gateway = df.sparkSession.sparkContext._gateway
    ml = "org.apache.spark.ml"

    def node(tree: dict, at: int):
        counts = gateway.new_array(gateway.jvm.double, classes)
        for i, n in enumerate(tree["counts"][at]):
            counts[i] = float(n)
        total = tree["counts"][at].sum()
        stats = JavaWrapper._new_java_obj("org.apache.spark.mllib.tree.impurity.GiniCalculator", counts, int(total))
        outcome = float(tree["counts"][at].argmax()), float(stats.calculate())
        if tree["slot"][at] < 0:
            return JavaWrapper._new_java_obj(f"{ml}.tree.LeafNode", *outcome, stats)
        split = JavaWrapper._new_java_obj(f"{ml}.tree.ContinuousSplit", int(tree["slot"][at]), float(tree["threshold"][at]))
        return JavaWrapper._new_java_obj(f"{ml}.tree.InternalNode", *outcome, float(tree["gain"][at]),
                                         node(tree, 2 * at), node(tree, 2 * at + 1), split, stats)

    fitted = gateway.new_array(gateway.jvm.org.apache.spark.ml.classification.DecisionTreeClassificationModel, len(trees))
    for i, tree in enumerate(trees):
        fitted[i] = JavaWrapper._new_java_obj(f"{ml}.classification.DecisionTreeClassificationModel",
                                              f"tree_{uuid.uuid4().hex[:12]}", node(tree, 1), width, classes)
    model = RandomForestClassificationModel(JavaWrapper._new_java_obj(
        f"{ml}.classification.RandomForestClassificationModel", f"forest_{uuid.uuid4().hex[:12]}", fitted, width, classes))
    return model._set(numTrees=num_trees, maxDepth=max_depth, seed=seed, featuresCol=features, labelCol=label)


def neural_classifier(df: DataFrame, layers: list[int], seed: int, max_iter: int = 100,
                      features: str = FEATURES, label: str = LABEL_INDEX) -> MultilayerPerceptronClassificationModel:
    """Feed-forward network (sigmoid hidden layers, softmax output, L-BFGS) as Spark's perceptron model."""
    weights = neural.fit_network(df, layers, seed, max_iter, features, label)
    model = MultilayerPerceptronClassificationModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.MultilayerPerceptronClassificationModel",
        f"network_{uuid.uuid4().hex[:12]}", _py2java(df.sparkSession.sparkContext, Vectors.dense(weights))))
    return model._set(layers=layers, featuresCol=features, labelCol=label)


def class_probability(index: int, col: str = "probability") -> Column:
    """Probability of class ``index`` from a probability vector."""
    return vector_to_array(F.col(col))[index]


def decode_index(prediction: str | Column, label_values: list[str], cast: str = "int") -> Column:
    """Map a class index back to its label value."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    expr = None
    for i, v in enumerate(label_values):
        cond = p == float(i)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.cast(cast)


def save_model(model, path: str) -> str:
    """Persist a fitted model or pipeline; fails rather than overwrite an existing path."""
    model.save(path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_logistic(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)
