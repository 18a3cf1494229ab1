"""Sampling and splitting properties: counts, binomial bounds, repeatability, independence."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tabscore.functions.draws import keyed_draw
from tabscore.operators import joins, rebalance
from tabscore.plans import profiles, sampling
from tabscore.sources import tables


def test_oversample_row_count(spark, sf001):
    ratio = profiles.class_ratio(spark, sf001).first()
    out = sampling.oversample_minority(spark, sf001)
    assert out.count() == ratio.majority_rows + ratio.copies * ratio.minority_rows
    assert out.where("is_fraud = 0 AND copy_no <> 1").count() == 0


def test_copies_round_half_to_even():
    assert rebalance.copies_for(2.5) == 2 and rebalance.copies_for(3.5) == 4 and rebalance.copies_for(0.2) == 1


def test_undersample_within_binomial_bounds_and_repeatable(spark, sf001):
    ratio = profiles.class_ratio(spark, sf001).first()
    out = sampling.undersample_majority(spark, sf001, seed=3)
    n, p = ratio.majority_rows, ratio.minority_rows / ratio.majority_rows
    kept = out.where("is_fraud = 0").count()
    assert abs(kept - n * p) <= 5 * math.sqrt(n * p * (1 - p))
    assert out.where("is_fraud = 1").count() == ratio.minority_rows
    again = sampling.undersample_majority(spark, sf001, seed=3)
    a = sorted(tuple(r) for r in out.collect())
    b = sorted(tuple(r) for r in again.repartition(3).collect())
    assert a == b


def test_undersample_keeps_copies_independently(spark):
    # One made-up row repeated 20,000 times (above the exact limit) and 500 times (below it).
    rows = spark.range(20500).select(F.when(F.col("id") < 20000, 1).otherwise(2).cast("long").alias("k"),
                                     F.lit(0).alias("y"))
    out = rebalance.undersample(rows, "y", 0.25, seed=9, majority=0)
    for key, n in ((1, 20000), (2, 500)):
        kept = out.where(F.col("k") == key).count()
        assert abs(kept - n * 0.25) <= 5 * math.sqrt(n * 0.25 * 0.75)


def test_holdout_split_by_key_and_partitioning(spark, sf001):
    a = sampling.holdout_split(spark, sf001, share=0.2, seed=11)
    per_key = a.groupBy("transaction_id").agg(F.countDistinct("split").alias("n"))
    assert per_key.where("n > 1").count() == 0
    n = a.select("transaction_id").distinct().count()
    h = a.where("split = 'holdout'").select("transaction_id").distinct().count()
    assert abs(h - 0.2 * n) <= 5 * math.sqrt(n * 0.2 * 0.8)
    b = sampling.holdout_split(spark, sf001, share=0.2, seed=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.repartition(5).collect()))


def test_keyed_draws_uniform_and_independent(spark, sf001):
    draws = sampling.keyed_uniform_draw(spark, sf001)
    other = draws.select("transaction_id", keyed_draw(42, "other", "transaction_id").alias("d2"))
    pdf = draws.join(other, "transaction_id").toPandas()
    n = len(pdf)
    counts = np.histogram(pdf["draw"], bins=10, range=(0, 1))[0]
    assert ((pdf["draw"] >= 0) & (pdf["draw"] < 1)).all()
    assert np.all(np.abs(counts - n / 10) <= 5 * math.sqrt(n * 0.09))
    assert abs(np.corrcoef(pdf["draw"], pdf["d2"])[0, 1]) < 5 / math.sqrt(n)
    assert pdf["transaction_id"].is_unique


def test_replicate_rows(spark, sf001):
    out = sampling.replicate_rows(spark, sf001, n=4)
    base = tables.read_transactions(spark, sf001).count()
    assert out.count() == 4 * base
    assert sorted(r.copy_no for r in out.select("copy_no").distinct().collect()) == [1, 2, 3, 4]


def test_undersample_draws_each_copy_of_a_very_frequent_row(spark):
    df = spark.range(60_000).selectExpr("0 AS label", "1.5 AS x").union(spark.createDataFrame([(1, 2.5)] * 3, "label int, x double"))
    kept = {r["label"]: r["count"] for r in rebalance.undersample(df, "label", 0.25, seed=3).groupBy("label").count().collect()}
    assert kept[1] == 3
    assert abs(kept[0] - 15_000) < 6 * (60_000 * 0.25 * 0.75) ** 0.5


def test_values_in_other_columns_make_other_rows(spark):
    df = spark.createDataFrame([(1, 5.0, None), (1, None, 5.0), (1, None, 5.0)], "id long, a double, b double")
    row = joins.key_duplicates(df, "id").first()
    assert (row["identity_rows"], row["distinct_versions"]) == (3, 2)
