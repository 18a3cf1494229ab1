"""Message decoding: made-up payloads for each rule, and a full comparison with a plain-Python
decoder over every stored message."""

from __future__ import annotations

import json
import math
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabscore.functions import json_decode as jd
from tabscore.plans import messages
from tabscore.sources import tables

FIELDS = [(1, "a_1", "int"), (2, "b", "double"), (3, "id-01", "double"), (4, "s", "string"),
          (5, "big", "bigint")]
LIMITS = {"int": 2 ** 31, "bigint": 2 ** 63}


def _decode_rows(spark, payloads):
    # Payloads below are made up for the test.
    df = spark.createDataFrame([(i, p if p is None else p.encode()) for i, p in enumerate(payloads)],
                               "pos int, value binary")
    out = jd.decode(df, FIELDS, keep=["pos"]).orderBy("pos").collect()
    return [r.asDict() for r in out]


def test_numbers_bare_quoted_and_padded(spark):
    rows = _decode_rows(spark, ['{"a_1":1.50,"b":"2","big":5000003546.0}', '{"a_1":" 12 ","b":" 3.5 ","big":"7"}'])
    assert rows[0]["a_1"] == 1 and rows[0]["b"] == 2.0 and rows[0]["big"] == 5000003546
    assert rows[1]["a_1"] == 12 and rows[1]["b"] == 3.5 and rows[1]["big"] == 7
    assert not rows[0]["corrupt"] and not rows[1]["corrupt"]


@pytest.mark.parametrize("text,as_int,as_double", [
    ("12", 12, 12.0), ("12.0", 12, 12.0), ("12.7", 12, 12.7), ("-12.7", -12, -12.7), ("+3", 3, 3.0),
    (" 7 ", 7, 7.0), ("5.", 5, 5.0), (".5", 0, 0.5), ("3000000000", None, 3000000000.0),
    ("NaN", None, None), ("abc", None, None), ("", None, None)])
def test_cast_truth_table(spark, text, as_int, as_double):
    payload = json.dumps({"a_1": text, "b": text})
    row = _decode_rows(spark, [payload])[0]
    assert row["a_1"] == as_int
    assert row["b"] == as_double


def test_hyphenated_keys_and_underscore_priority(spark):
    rows = _decode_rows(spark, ['{"id-01":4.5}', '{"id_01":1.0,"id-01":2.0}'])
    assert rows[0]["id_01"] == 4.5
    assert rows[1]["id_01"] == 1.0


def test_case_nan_and_nested_values_are_null_not_corrupt(spark):
    rows = _decode_rows(spark, ['{"A_1":1,"b":NaN,"s":"x","big":{"z":1}}', '{"b":"NaN","s":" W "}'])
    assert rows[0]["a_1"] is None and rows[0]["b"] is None and rows[0]["big"] is None
    assert rows[0]["s"] == "x" and not rows[0]["corrupt"]
    assert rows[1]["b"] is None and rows[1]["s"] == " W " and not rows[1]["corrupt"]


def test_nested_values_in_string_fields(spark):
    # made-up payloads: objects and lists are no strings, but strings may look like them
    rows = _decode_rows(spark, ['{"s":{"b":1}}', '{"s":[1,2]}', '{"s":"{\\"b\\":1}"}', '{"s":"[1,2]"}', '{"s":"[not a list"}', '{"s":[]}', '{"s":{}}'])
    assert [r["s"] for r in rows] == [None, None, '{"b":1}', "[1,2]", "[not a list", None, None]
    assert not any(r["corrupt"] for r in rows)
    df = spark.createDataFrame([(b'{"s":{"b":1}}',), (b'{"s":"{1}"}',), (b'{"s":[1]}',)], "value binary")
    failed = {r.field_name: (r.present, r.failed) for r in jd.field_presence(df, FIELDS).collect()}
    assert failed["s"] == (3, 2) and failed["b"] == (0, 0)


@pytest.mark.parametrize("payload,reason", [
    ("oops", "not_json"), ('{"a_1":1', "not_json"), ('[{"a_1":1}]', "not_object"), ("12", "not_object"),
    ("", "empty"), ("   ", "empty"), ("null", "not_object"), ("NaN", "not_json"), ('{"a_1":1},"x":2', "not_json"),
    ('{"a_1":1},"list":[{"a_1":5}]', "not_json"), ('{"a_1":1},{"a_1":2}', "not_json"), ('{"a_1":1}],"x":[2', "not_json"),
    ('{"a_1":1} {"b":2}', "not_json"), ('{"a_1":1}}', "not_json")])
def test_corrupt_payloads(spark, payload, reason):
    df = spark.createDataFrame([(payload.encode(),)], "value binary")
    parsed = jd.parse_messages(df, FIELDS)
    row = parsed.select(jd.CORRUPT, jd.corrupt_reason().alias("reason"), *jd.typed_columns(FIELDS)).first()
    assert row.corrupt and row.reason == reason
    assert all(row[c] is None for c in ("a_1", "b", "id_01", "s", "big"))


def _py_convert(v, ftype):
    if v is None or isinstance(v, (dict, list, bool)):
        return None
    if ftype == "string":
        return v if isinstance(v, str) else None
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        if d.is_nan() or d.is_infinite():
            return None
    else:
        if isinstance(v, float) and math.isnan(v):
            return None
        d = Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    if ftype == "double":
        return float(d)
    i = int(d)  # truncates toward zero
    return i if -LIMITS[ftype] <= i < LIMITS[ftype] else None


def _py_decode(value: bytes, fields):
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        obj = None
    if not isinstance(obj, dict):
        return None
    out = {}
    for _, name, ftype in fields:
        alt = name.replace("-", "_")
        raw = obj.get(alt) if obj.get(alt) is not None else obj.get(name)
        out[alt] = _py_convert(raw, ftype)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_plain_python(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    fields = tables.read_event_fields_table(spark, data_dir)
    got = messages.decoded(spark, data_dir).toPandas()
    raw = pd.read_parquet(f"{data_dir}/txn_messages.parquet")
    assert len(got) == len(raw)
    got = got.set_index(["kafka_partition", "kafka_offset"])
    mismatches = []
    for rec in raw.itertuples():
        exp = _py_decode(rec.value, fields)
        row = got.loc[(rec.kafka_partition, rec.kafka_offset)]
        assert bool(row["corrupt"]) == (exp is None)
        if exp is None:
            continue
        for name, v in exp.items():
            g = row[name]
            g = None if g is None or (isinstance(g, float) and math.isnan(g)) or g is pd.NA else g
            if isinstance(v, float) and g is not None:
                ok = math.isclose(v, float(g), rel_tol=1e-12, abs_tol=0.0)
            else:
                ok = (v == g) or (v is None and g is None)
            if not ok:
                mismatches.append((rec.kafka_offset, name, v, g))
    assert not mismatches, mismatches[:10]


def test_field_cast_failures_match_plain_python(spark, sf001):
    fields = tables.read_event_fields_table(spark, sf001)
    got = {r.field_name: (r.present, r.failed) for r in messages.field_cast_failures(spark, sf001).collect()}
    raw = pd.read_parquet(f"{sf001}/txn_messages.parquet")
    present = {n: 0 for _, n, _ in fields}
    failed = {n: 0 for _, n, _ in fields}
    for value in raw["value"]:
        try:
            obj = json.loads(value.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(obj, dict):
            continue
        for _, name, ftype in fields:
            alt = name.replace("-", "_")
            v = obj.get(alt) if obj.get(alt) is not None else obj.get(name)
            if v is None:
                continue
            present[name] += 1
            if _py_convert(v, ftype) is None:
                failed[name] += 1
    assert got == {n: (present[n], failed[n]) for n in present}


def test_decode_is_one_parse(spark, sf001):
    plan = messages.decoded(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_arrival_lag_covers_every_message(spark, sf001):
    lag = messages.stream_arrival_lag(spark, sf001).collect()
    raw = pd.read_parquet(f"{sf001}/txn_messages.parquet")
    assert sum(r.messages for r in lag) == len(raw)
    assert sorted(r.kafka_partition for r in lag) == sorted(raw["kafka_partition"].unique().tolist())
    assert all(r.timed <= r.messages and r.late <= r.timed for r in lag)
    assert all(r.median_lag_s is None or r.median_lag_s <= r.max_lag_s for r in lag)


@pytest.mark.parametrize("payload", ['{"a":1} junk', '{"a":1}{"a":2}', "{'a':1}", "[1]", "", "oops"])
def test_payload_that_is_not_one_object_is_corrupt(spark, payload):
    df = spark.createDataFrame([(payload,)], "value string")
    assert jd.decode(df, [(1, "a", "int")], keep=["value"]).first()["corrupt"]


@pytest.mark.parametrize("text, kind, want", [
    ("Infinity", "double", None), ("12f", "double", None), ("1.5d", "double", None), ("0x1p3", "double", None), ("1e3", "double", 1000.0),
    ("0.99999999999999999999", "int", 0), ("-7.9", "int", -7), (".5", "int", 0), (" 12 ", "bigint", 12), ("12.0", "int", 12)])
def test_only_decimal_text_is_a_number(spark, text, kind, want):
    df = spark.createDataFrame([('{"a":"%s"}' % text,)], "value string")
    assert jd.decode(df, [(1, "a", kind)], keep=["value"]).first()["a"] == want
