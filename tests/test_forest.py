import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from tabscore.operators import models


def _rows(spark, n=3000, width=60, seed=3):
    """Vectors made up for the test: slot 0 is a number that decides the label with slot 5, the rest is noise."""
    rng = np.random.default_rng(seed)
    amount, group, noise = rng.normal(size=n), rng.integers(5, 8, n), rng.integers(8, width, n)
    label = ((amount > 0.4) | (group == 5)).astype(float)
    return spark.createDataFrame(
        [(Vectors.sparse(width, {0: float(a), int(g): 1.0, int(s): 1.0}), float(y)) for a, g, s, y in zip(amount, group, noise, label)],
        ["features", "label"]).repartition(3)


def _accuracy(model, df):
    return df.count() and model.transform(df).where("prediction = label").count() / df.count()


def test_forest_is_as_good_as_sparks_and_ranks_slots_alike(spark):
    df = _rows(spark).cache()
    ours = models.random_forest(df, seed=1)
    sparks = RandomForestClassifier(numTrees=20, maxDepth=5, seed=1).fit(df)
    assert _accuracy(ours, df) >= _accuracy(sparks, df) - 0.05
    assert set(np.argsort(-ours.featureImportances.toArray())[:2]) == {0, 5}
    assert ours.getNumTrees == 20 and ours.numFeatures == 60
