"""Feature pipeline: statistics edge cases and every vector slot against a pandas computation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabscore.operators import features as fe
from tabscore.operators.profile import kurtosis_profile
from tabscore.plans import inputs, messages, profiles


def test_kurtosis_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 0.0, 1.0), (2.0, 0.0, 1.0), (3.0, 1.0, 1.0), (4.0, 1.0, 1.0),
                                (100.0, None, 1.0)], "a double, b double, c double")
    got = {r.feature_name: r.kurtosis for r in kurtosis_profile(df, [(1, "a"), (2, "b"), (3, "c")]).collect()}
    assert got["a"] == pytest.approx(4.986866, abs=1e-6)
    assert got["b"] == pytest.approx(-6.0)
    assert got["c"] is None


def test_nan_is_missing_for_kurtosis(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (None,)], "a double")
    r = kurtosis_profile(df, [(1, "a")]).first()
    assert r.n == 2 and r.kurtosis is None


def test_vocabulary_order_mode_and_means(spark):
    # Made-up rows: b, b, a, a, c and nulls; integers 1, 2, 2 and a null.
    rows = [("b", 1, 1), ("b", 2, 0), ("a", 2, 0), ("a", None, 0), ("c", 5, 0), (None, 7, 1), (None, 1, 0),
            (None, 2, 0)]
    df = spark.createDataFrame(rows, "cat string, num int, is_fraud int")
    pipeline, stats = fe.fit_feature_pipeline(df, ["is_fraud", "cat", "num"])
    assert stats.vocab["cat"] == ["a", "b", "c"]
    assert stats.means["num"] == pytest.approx(20 / 7)
    probe = spark.createDataFrame([("z", None, 0), (None, 3, 1), ("b", 2, 0)], "cat string, num int, is_fraud int")
    vecs = [r.a for r in pipeline.transform(probe).select(fe.as_array().alias("a")).collect()]
    assert vecs[0][:3] == [0.0, 0.0, 0.0] and vecs[0][3] == pytest.approx(20 / 7)
    assert vecs[1][:3] == [0.0, 0.0, 0.0] and vecs[1][3] == 3.0
    assert vecs[2][:3] == [0.0, 1.0, 0.0]
    assert fe.label_values_of(pipeline) == ["0", "1"]


def test_scaling_divides_by_sample_std_without_centring(spark):
    df = spark.createDataFrame([(float(x), 7.0, 0) for x in (2, 4, 6)] + [(1000.0, 7.0, 1)],
                               "x double, k double, is_fraud int")
    stats = fe.fit_feature_stats(df, ["is_fraud", "x", "k"], lower=-1.0, upper=1.0)
    pipeline = fe.build_feature_pipeline(spark, stats, df.schema)
    vals = [r.a for r in pipeline.transform(df).select(fe.as_array().alias("a")).collect()]
    s = float(np.std([2, 4, 6, 1000], ddof=1))
    assert "x" in stats.selected
    assert [v[-1] for v in vals if "x" == stats.selected[-1]] == pytest.approx([2 / s, 4 / s, 6 / s, 1000 / s])


def _pandas_vectors(frame: pd.DataFrame, stats: fe.FeatureStats) -> np.ndarray:
    cols = []
    for c in stats.categorical:
        vocab = {v: i for i, v in enumerate(stats.vocab[c])}
        block = np.zeros((len(frame), len(vocab)))
        for r, v in enumerate(frame[c]):
            if v is not None and v in vocab:
                block[r, vocab[v]] = 1.0
        cols.append(block)
    for c in stats.unselected:
        x = frame[c].astype(float)
        cols.append(x.fillna(stats.means[c]).to_numpy()[:, None])
    for c in stats.selected:
        x = frame[c].astype(float).fillna(stats.means[c]).to_numpy()
        s = stats.stds[c]
        cols.append((x / s if s else np.zeros_like(x))[:, None])
    return np.hstack(cols)


def test_labelled_vectors_match_pandas(spark, sf001):
    pipeline, stats, frame = profiles.fitted_features(spark, sf001)
    pdf = frame.toPandas()
    t = pd.read_parquet(f"{sf001}/txn_train.parquet")
    i = pd.read_parquet(f"{sf001}/txn_identity.parquet")
    j = t.merge(i, on="transaction_id")
    lab = j[j.is_fraud.isin([0, 1])]
    for c in stats.numeric:
        x = lab[c].astype(float)
        assert stats.means[c] == pytest.approx(x.mean(), rel=1e-12)
    expected = _pandas_vectors(pdf, stats)
    got = np.array([r.a for r in pipeline.transform(frame).select(fe.as_array().alias("a")).collect()])
    assert got.shape == expected.shape == (len(lab), stats.width)
    assert np.allclose(got, expected, rtol=1e-12, atol=0)


def test_slot_layout_blocks_in_order(spark, sf001):
    layout = profiles.feature_slot_layout(spark, sf001).orderBy("slot").collect()
    blocks = [r.block for r in layout]
    assert blocks == sorted(blocks, key=["one_hot", "numeric", "scaled"].index)
    assert [r.slot for r in layout] == list(range(len(layout)))


def test_message_views_agree_with_vectors(spark, sf001):
    width = profiles.feature_width(spark, sf001).first().width
    vecs = messages.message_feature_vectors(spark, sf001)
    assert vecs.select(F.size("features").alias("n")).distinct().collect()[0].n == width
    counts = {r.feature_name: r for r in messages.unseen_category_counts(spark, sf001).collect()}
    assert all(r.nulls + r.seen + r.unseen == r.messages for r in counts.values())
    hot = messages.one_hot_encode(spark, sf001)
    assert hot.where(F.col("hot_slot") >= F.col("width")).count() == 0


def test_impute_mode_fills_nulls_only(spark):
    df = spark.createDataFrame([("x",), (None,), (" ",)], "c string")
    out = [r.c for r in fe.impute_mode(df, {"c": "m"}).collect()]
    assert out == ["x", "m", " "]


def test_stored_rows_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def note(x: int) -> int:
        seen.add(1)
        return x
    grouped = spark.range(40, numPartitions=8).groupBy(F.udf(note, "long")("id").alias("id")).count()
    assert inputs.stored(grouped).count() == 40
    assert seen.value == 40
