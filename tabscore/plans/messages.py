"""Jobs over the stored message stream: decoding, quarantine, redelivery and feature views.

Feature views apply the pipeline fitted on the labelled joined training rows to every decoded
message (corrupt ones included, with all fields null) and unpivot the per-feature results into
one row per message and feature with a single ``inline`` -- no shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions import json_decode as jd
from tabscore.operators import features as fe
from tabscore.plans import inputs, profiles
from tabscore.session import fresh_dir

POSITION = ["topic", "kafka_partition", "kafka_offset"]


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into typed fields (declared order) plus ``corrupt``."""
    return jd.decode(inputs.messages(spark, data_dir), inputs.fields(spark, data_dir), keep=POSITION)


def _unpivot(df: DataFrame, rows: list[Column]) -> DataFrame:
    return df.select(*POSITION, F.inline(F.array(*rows)))


def decode_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write decoded messages as a typed table; return one row per message and field."""
    flds = inputs.fields(spark, data_dir)
    out_dir = out_dir or fresh_dir(spark, "decoded_messages")
    decoded(spark, data_dir).write.parquet(out_dir)
    table = spark.read.parquet(out_dir)
    rows = []
    for _, name, ftype in flds:
        c = F.col(jd.output_name(name))
        rows.append(F.struct(
            F.lit(jd.output_name(name)).alias("field_name"),
            (c.cast("bigint") if ftype in ("int", "bigint") else F.lit(None).cast("bigint")).alias("long_value"),
            (c if ftype == "double" else F.lit(None).cast("double")).alias("double_value"),
            (c if ftype == "string" else F.lit(None).cast("string")).alias("string_value"),
            F.col(jd.CORRUPT).alias("corrupt")))
    return _unpivot(table, rows)


def corrupt_message_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write messages whose payload is not one JSON object to their own table."""
    msgs = inputs.messages(spark, data_dir)
    parsed = jd.parse_messages(msgs, inputs.fields(spark, data_dir))
    bad = parsed.where(F.col(jd.CORRUPT)).select(
        *POSITION, "msg_ts", F.col("value").cast("string").alias("raw_text"), jd.corrupt_reason().alias("reason"))
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    bad.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that repeat an earlier message's key and payload byte for byte.

    The first message of each group (earliest arrival, then partition, then offset) comes from a
    ``min`` aggregate, which combines partially before the shuffle, so a heavily redelivered
    payload costs one row per map task, not one task holding all its copies. The join back is on
    the (null-safe) key and payload; adaptive execution splits a skewed group's partition.
    """
    msgs = inputs.messages(spark, data_dir).select(*POSITION, "msg_ts", "msg_key", "value")
    first = (msgs.groupBy("msg_key", "value")
             .agg(F.min(F.struct("msg_ts", "kafka_partition", "kafka_offset")).alias("_first"))
             .select(F.col("msg_key").alias("_k"), F.col("value").alias("_v"), "_first"))
    j = msgs.join(first, msgs["msg_key"].eqNullSafe(first["_k"]) & (msgs["value"] == first["_v"]))
    is_first = ((F.col("kafka_partition") == F.col("_first.kafka_partition"))
                & (F.col("kafka_offset") == F.col("_first.kafka_offset")))
    return j.where(~is_first).select(*POSITION, "msg_ts",
                                     F.col("_first.kafka_partition").alias("first_partition"),
                                     F.col("_first.kafka_offset").alias("first_offset"))


def field_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return jd.field_presence(inputs.messages(spark, data_dir), inputs.fields(spark, data_dir))


def _scored_features(spark: SparkSession, data_dir: str):
    pipeline, stats, _ = profiles.fitted_features(spark, data_dir)
    return pipeline.transform(decoded(spark, data_dir)), stats


def message_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    df, st = _scored_features(spark, data_dir)
    rows = [F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("string").alias("category"),
                     F.col(fe.idx_col(c)).cast("int").alias("category_index"),
                     F.lit(len(st.vocab[c])).cast("int").alias("vocabulary_size")) for c in st.categorical]
    return _unpivot(df, rows)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    df, st = _scored_features(spark, data_dir)
    rows = []
    for c in st.categorical:
        k = len(st.vocab[c])
        idx = F.col(fe.idx_col(c)).cast("int")
        rows.append(F.struct(F.lit(c).alias("feature_name"), F.lit(k).cast("int").alias("width"),
                             F.when(idx < k, idx).alias("hot_slot")))
    return _unpivot(df, rows)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    df, st = _scored_features(spark, data_dir)
    rows = []
    for c in st.categorical:
        mode = st.vocab[c][0] if st.vocab[c] else None
        rows.append(F.struct(F.lit(c).alias("feature_name"),
                             F.coalesce(F.col(c).cast("string"), F.lit(mode).cast("string")).alias("filled_value")))
    return _unpivot(df, rows)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    df, st = _scored_features(spark, data_dir)
    rows = []
    for c in st.numeric:
        x = F.col(c).cast("double")
        filled = F.coalesce(F.when(~F.isnan(x), x), F.lit(st.means[c]).cast("double"))
        rows.append(F.struct(F.lit(c).alias("feature_name"), filled.alias("filled_value")))
    return _unpivot(df, rows)


def scale_std(spark: SparkSession, data_dir: str) -> DataFrame:
    df, st = _scored_features(spark, data_dir)
    rows = [F.struct(F.lit(c).alias("feature_name"), F.col(fe.scaled_col(c)).alias("scaled_value"))
            for c in st.selected]
    if not rows:
        return df.sparkSession.createDataFrame(
            [], "topic string, kafka_partition int, kafka_offset bigint, feature_name string, scaled_value double")
    return _unpivot(df, rows)


def message_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    df, _ = _scored_features(spark, data_dir)
    return df.select(*POSITION, fe.as_array().alias("features"))


def unseen_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical feature: messages with null, seen and unseen values."""
    df, st = _scored_features(spark, data_dir)
    entries = []
    for c in st.categorical:
        v, idx = F.col(c), F.col(fe.idx_col(c))
        entries.append(F.struct(F.lit(c).alias("feature_name"), v.isNull().alias("z"),
                                (v.isNotNull() & (idx < len(st.vocab[c]))).alias("s")))
    long = df.select(F.inline(F.array(*entries)))
    return long.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("z").alias("nulls"), F.count_if("s").alias("seen"),
        F.count_if(~F.col("z") & ~F.col("s")).alias("unseen"))


def stream_arrival_lag(spark: SparkSession, data_dir: str, epoch: str = "2026-01-01 00:00:00",
                       late_after_s: int = 3600) -> DataFrame:
    """Per topic partition: how long after the transaction time messages arrive.

    The lag is arrival time minus transaction time (``txn_dt`` seconds after ``epoch``, UTC),
    for messages whose time decodes. Quantiles are approximate (``percentile_approx``), so the
    aggregate stays partial before the shuffle; ``late`` counts lags above ``late_after_s`` --
    the figures needed to size a watermark for windowed monitoring of the stream.
    """
    dec = jd.decode(inputs.messages(spark, data_dir), inputs.fields(spark, data_dir), keep=POSITION + ["msg_ts"])
    base = datetime.fromisoformat(epoch).replace(tzinfo=timezone.utc).timestamp()
    lag = F.unix_micros("msg_ts") / 1e6 - (F.lit(base) + F.col("txn_dt"))
    timed = dec.select("kafka_partition", lag.alias("lag_s"))
    return timed.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count("lag_s").alias("timed"),
        F.percentile_approx("lag_s", 0.5).alias("median_lag_s"), F.percentile_approx("lag_s", 0.99).alias("p99_lag_s"),
        F.max("lag_s").alias("max_lag_s"), F.count_if(F.col("lag_s") > late_after_s).alias("late"))
