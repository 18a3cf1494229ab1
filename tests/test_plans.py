"""Physical plans: scoring stays a shuffle-free JVM projection; scans read only needed columns."""

from __future__ import annotations

import re

from tabscore.plans import inputs, profiles, scoring, training
from tabscore.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_shuffle_and_no_python(spark, sf0001):
    t = training.trained_models(spark, sf0001)
    pipeline, lr = scoring.load_models(t.pipeline_path, t.logistic_path)
    raw = tables.read_table(spark, sf0001, tables.MESSAGES)
    plan = _plan(scoring.score_messages(pipeline, lr, raw, inputs.fields(spark, sf0001)))
    assert "Exchange" not in plan
    assert not re.search(r"Python|ArrowEval|BatchEval", plan)
    assert plan.count("from_json") == 1


def test_class_ratio_reads_only_key_and_label(spark, sf0001):
    plan = _plan(profiles.class_ratio(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(re.findall(r"(\w+):", s)) <= {"transaction_id", "is_fraud"} for s in schemas)


def test_label_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(profiles.kurtosis_profile(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(is_fraud", plan)
