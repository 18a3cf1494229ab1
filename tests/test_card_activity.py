"""Card activity: the same totals in one batch, in many, in any order of arrival and across a restart."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from datetime import date, timedelta

from tabscore.sources import messages as msg_sources
from tabscore.streaming import card_activity as ca

FIELDS = [(1, "transaction_id", "bigint"), (2, "card1", "int"), (3, "txn_dt", "int"), (4, "amount", "double"), (5, "id-01", "double")]


def _messages():
    """Made-up transactions: repeated deliveries, one id with two amounts, missing fields and a broken payload."""
    rng = random.Random(5)
    rows = [{"transaction_id": i, "card1": rng.choice([7, 7, 7, 8, 9]), "txn_dt": rng.randrange(-90_000, 300_000),
             "amount": rng.choice([None, 0.5, 12.25])} for i in range(60)]
    rows += [{**rows[0], "amount": 99.0}, {"transaction_id": 1, "card1": None, "txn_dt": 5, "amount": 1.0},
             {"transaction_id": 2, "card1": 7, "amount": 1.0}, {"transaction_id": 900, "card1": 55, "txn_dt": 86_400, "amount": None}]
    payloads = [json.dumps(r) for r in rows] + ['{"transaction_id": 3, "card1": 7, "txn_dt"']
    return rows, payloads + payloads[::3] + payloads[:5]


def _expected(rows):
    seen = {(r["transaction_id"], r.get("card1"), r.get("txn_dt"), r["amount"]) for r in rows}
    days = defaultdict(list)
    for _, card, seconds, amount in seen:
        if card is not None and seconds is not None:
            days[card, date(2026, 1, 1) + timedelta(days=seconds // 86_400)].append(amount)
    return {k: (len(v), sum(a for a in v if a is not None) if any(a is not None for a in v) else None) for k, v in days.items()}


def _write(spark, folder, payloads, first):
    rows = [("t", 0, first + i, None, None, bytearray(p, "utf-8")) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, msg_sources.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, sink, checkpoint, files):
    stream = msg_sources.file_source(spark, folder, max_files_per_trigger=files)
    query = ca.start_card_activity(stream, FIELDS, sink, checkpoint, available_now=True)
    query.awaitTermination()


def _read(spark, sink):
    rows = ca.read_card_activity(spark, sink).collect()
    out = {(r.card1, r.txn_day): (r.transactions, r.total_amount) for r in rows}
    assert len(out) == len(rows)
    return out


def _same(got, want):
    assert got.keys() == want.keys()
    for key, (n, total) in want.items():
        assert got[key][0] == n
        assert got[key][1] is None if total is None else math.isclose(got[key][1], total)


def test_one_batch_many_batches_and_a_restart_agree(spark, tmp_path):
    rows, payloads = _messages()
    want = _expected(rows)
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    _write(spark, one, payloads, 0)
    _run(spark, one, str(tmp_path / "sink1"), str(tmp_path / "cp1"), 100)
    _same(_read(spark, str(tmp_path / "sink1")), want)

    random.Random(6).shuffle(payloads)
    sink, checkpoint = str(tmp_path / "sink2"), str(tmp_path / "cp2")
    for first in range(0, len(payloads), 40):
        _write(spark, many, payloads[first:first + 40], first)
        _run(spark, many, sink, checkpoint, 1)
    _run(spark, many, sink, checkpoint, 1)
    _same(_read(spark, sink), want)

    # a batch that was written again after a failure
    spark.read.parquet(sink).where("batch_id = 1").write.mode("append").parquet(sink)
    _same(_read(spark, sink), want)


def test_no_messages(spark, tmp_path):
    _write(spark, str(tmp_path / "in"), [], 0)
    _run(spark, str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "cp"), 1)
    assert _read(spark, str(tmp_path / "sink")) == {}
