"""Training, persistence and scoring on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabscore.plans import profiles, scoring, training
from tabscore.sources import tables


def test_models_train_save_and_report(spark, sf0001):
    out = {r.classifier: r for r in training.fraud_model_training(spark, sf0001).collect()}
    assert set(out) == {"logistic_regression", "random_forest"}
    t = training.trained_models(spark, sf0001)
    for r in out.values():
        assert r.feature_width == t.stats.width and r.train_rows == t.train_rows
        assert 0 <= r.fraud_precision <= 1 and 0 <= r.fraud_recall <= 1
    assert t.holdout_vectors.count() == out["random_forest"].holdout_rows


def test_reload_parity(spark, sf0001):
    r = training.model_reload_parity(spark, sf0001).first()
    assert r.rows_compared > 0 and r.rows_differing == 0


def test_batch_scores_are_probabilities(spark, sf0001):
    scored = scoring.batch_fraud_scoring(spark, sf0001)
    bad = scored.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)
                       | ((F.col("fraud_probability") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0


def test_coefficients_cover_every_slot(spark, sf0001):
    coef = training.logistic_coefficients(spark, sf0001)
    width = profiles.feature_width(spark, sf0001).first().width
    assert coef.count() == width + 1
    assert coef.where("slot = -1 AND feature_name = 'intercept'").count() == 1


def test_drift_report_covers_every_message(spark, sf0001):
    rep = scoring.score_drift_report(spark, sf0001)
    total = rep.agg(F.sum("messages").alias("m"), F.sum("predicted_fraud").alias("f")).first()
    assert total.m == spark.read.parquet(f"{sf0001}/txn_messages.parquet").count()
    scored = scoring.message_batch_scoring(spark, sf0001)
    assert total.f == scored.where("prediction = 1.0").count()


def test_calibration_covers_the_holdout(spark, sf0001):
    cal = scoring.holdout_probability_calibration(spark, sf0001).collect()
    t = training.trained_models(spark, sf0001)
    assert sum(r.rows for r in cal) == t.holdout_vectors.count()
    assert all(0 <= r.bucket < 10 and r.lower < r.upper for r in cal)


def test_files_version_follows_the_files(spark, tmp_path):
    rows, path = spark.range(3), f"{tmp_path}/numbers.parquet"
    rows.write.parquet(path)
    first = tables.files_version(spark, str(tmp_path), "numbers")
    assert tables.files_version(spark, str(tmp_path), "numbers") == first
    rows.write.mode("append").parquet(path)
    assert tables.files_version(spark, str(tmp_path), "numbers") != first


def test_scoring_fits_no_forest(spark, sf0001, monkeypatch):
    monkeypatch.setattr(training, "_CACHE", {})
    trained = training.trained_models(spark, sf0001)
    monkeypatch.setattr(training.models, "random_forest", None)
    assert scoring.batch_fraud_scoring(spark, sf0001).count() > 0
    assert "forest" not in vars(trained)
