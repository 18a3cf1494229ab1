"""Model selection, the retraining replay, feature selection, drift and reason codes on the smallest tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tabscore.operators import models
from tabscore.plans import inputs, monitoring, scoring
from tabscore.sources import tables


def test_reasons_add_up_to_the_score(spark, sf0001):
    names = inputs.manifest(spark, sf0001)
    by_message = defaultdict(list)
    for r in monitoring.fraud_reason_codes(spark, sf0001).collect():
        by_message[r.topic, r.kafka_partition, r.kafka_offset].append(r)
    flagged = scoring.message_batch_scoring(spark, sf0001).where("prediction = 1.0").count()
    assert len(by_message) == flagged > 0
    rest = []
    for rows in by_message.values():
        assert {r.feature_name for r in rows} == set(names[1:]) and rows[0].log_odds > 0
        rows.sort(key=lambda r: (-r.contribution, names.index(r.feature_name)))
        assert [r.reason_rank for r in rows] == list(range(1, len(names)))
        rest.append(rows[0].log_odds - sum(r.contribution for r in rows))
    assert max(rest) - min(rest) < 1e-6


def test_drift_report_covers_every_feature(spark, sf0001):
    rows = sorted(monitoring.feature_drift_report(spark, sf0001).collect())
    assert [r.feature_name for r in rows] == inputs.manifest(spark, sf0001)[1:]
    assert all(r.distance is None or 0 <= r.distance <= 1 for r in rows)
