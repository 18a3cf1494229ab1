"""Ranking quality, distribution distances and merged feature statistics against plain Python."""

from __future__ import annotations

import math
import random

import pytest

from tabscore.operators import features as fe


def _distance(a: list, b: list, numbers: bool) -> float | None:
    if not a or not b:
        return None
    share = (lambda rows, x: sum(v <= x for v in rows) / len(rows)) if numbers else (lambda rows, x: rows.count(x) / len(rows))
    return max(abs(share(a, x) - share(b, x)) for x in {*a, *b})


def test_merged_summaries_equal_one_summary(spark):
    rng = random.Random(7)
    rows = [(p, rng.randrange(2), rng.choice(["a", "b", None]), rng.choice([None, math.nan, rng.gauss(p * 50, 1 + p) ** 3]), 4.0,
             None if p else 1.5) for p in range(4) for _ in range(50)]
    df = spark.createDataFrame(rows, "part int, y int, c string, x double, same double, early double")
    names = ["y", "c", "x", "same", "early"]
    whole = fe.fit_feature_stats(df.where("part < 3"), names)
    parts = fe.feature_summary(df, "y", ["c"], ["x", "same", "early"], by="part")
    merged = fe.stats_of_summary(fe.merge_summaries(parts.where("part < 3")), df.schema, names)
    assert (merged.vocab, merged.selected, merged.label_values) == (whole.vocab, whole.selected, whole.label_values)
    assert merged.means == pytest.approx(whole.means) and merged.stds == pytest.approx(whole.stds)
    key = ["kind", "feature_name", "category"]
    once = {tuple(r[k] for k in key): r.g for r in fe.feature_summary(df.where("part < 3"), "y", ["c"], ["x"]).collect()}
    again = {tuple(r[k] for k in key): r.g for r in fe.merge_summaries(parts.where("part < 3")).collect()}
    assert again["num", "x", None] == pytest.approx(once["num", "x", None])


def test_missing_categories_take_the_mode(spark):
    schema = "y int, c string, d string, x double"
    df = spark.createDataFrame([(0, "b", "u", 1.0), (0, "b", None, 2.0), (1, "a", "v", 3.0), (0, None, "v", 4.0)], schema)
    stats = fe.fit_feature_stats(df, ["y", "c", "d", "x"])
    new = spark.createDataFrame([(0, None, "v", 1.0), (0, "new", "u", 1.0), (1, "a", None, 1.0)], schema)

    def slots(missing: str) -> list:
        pipeline = fe.build_feature_pipeline(spark, stats, df.schema, missing)
        assert [(b.feature_name, b.first, b.slots) for b in fe.slot_blocks(pipeline)] == [("c", 0, 2), ("d", 2, 2), ("x", 4, 1)]
        return [r[0][:4] for r in pipeline.transform(new).select(fe.as_array()).collect()]
    assert slots("own") == [[0, 0, 1, 0], [0, 0, 0, 1], [0, 1, 0, 0]]
    assert slots("mode") == [[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0]]
