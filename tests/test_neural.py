"""Networks fitted to mostly empty vectors."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabscore.operators import models


def test_wide_one_hot_vectors_train_a_network(spark):
    # Made-up rows: far more slots than memory could hold for every row; the class is whether exactly one of two signs is set.
    width = 200_000
    rows = [(Vectors.sparse(width, {i % 8: 1.0, width - 1: 1.0 if i % 3 else -1.0}), float((i % 2 == 0) ^ (i % 3 == 0)))
            for i in range(1200)]
    df = spark.createDataFrame(rows, ["features", "label"])
    model = models.neural_classifier(df, [width, 4, 2], seed=3, max_iter=60)
    scored = model.transform(df.limit(60))
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0
