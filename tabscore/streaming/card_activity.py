"""Transactions per card and day, kept up to date from the message stream.

A burst of transactions on one card is an early sign of fraud. Messages may be delivered again or arrive days late, so
a transaction is remembered for good: equal messages count once however far apart they arrive, and no watermark ever
closes a day. The state therefore grows by one small row per transaction; ``build_session`` keeps it in RocksDB, on disk,
and saves it with the stream's checkpoint.

Each micro-batch appends the new totals of the cards and days that it changed, with its batch id. Readers take the totals
of the latest batch, so a batch written twice after a failure changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabscore.functions import json_decode as jd
from tabscore.plans import inputs
from tabscore.session import fresh_dir
from tabscore.sources import messages as msg_sources, tables
from tabscore.streaming import scoring as ss

FIRST_DAY = date(2026, 1, 1)
_FIELDS = ("transaction_id", "card1", "txn_dt", "amount")
_SINK_SCHEMA = "card1 int, txn_day date, transactions bigint, total_amount double, batch_id bigint"


def card_days(messages: DataFrame, fields: list[tuple[int, str, str]], first_day: date = FIRST_DAY) -> DataFrame:
    """``(card1, txn_day, transactions, total_amount)`` of batch or streaming messages.

    Messages without a transaction id, card or time, corrupt ones among them, are left out. Messages equal in these and
    in the amount are one transaction. ``txn_dt`` counts seconds from the start of ``first_day``, UTC. ``total_amount``
    is null if no transaction of the day has an amount.
    """
    decoded = jd.decode(messages, [f for f in fields if f[1] in _FIELDS], keep=[])
    known = decoded.select("transaction_id", "card1", "txn_dt", (F.col("amount") + F.lit(0.0)).alias("amount"))
    once = known.dropna(subset=["transaction_id", "card1", "txn_dt"]).dropDuplicates(list(_FIELDS))
    day = F.date_add(F.lit(first_day), F.floor(F.col("txn_dt") / 86400).cast("int"))
    return once.groupBy("card1", day.alias("txn_day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))


def start_card_activity(messages: DataFrame, fields: list[tuple[int, str, str]], sink_path: str, checkpoint: str,
                        available_now: bool = False, first_day: date = FIRST_DAY) -> StreamingQuery:
    """Keep the table at ``sink_path`` up to date from streaming ``messages``, with progress and state in ``checkpoint``.

    The number of shuffle partitions at the first start holds for the life of the checkpoint.
    """
    messages.sparkSession.createDataFrame([], _SINK_SCHEMA).write.mode("append").parquet(sink_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink_path)

    writer = (card_days(messages, fields, first_day).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_card_activity(spark: SparkSession, sink_path: str) -> DataFrame:
    """The latest totals of every card and day."""
    latest = F.max(F.struct("batch_id", "transactions", "total_amount")).alias("latest")
    rows = spark.read.schema(_SINK_SCHEMA).parquet(sink_path).groupBy("card1", "txn_day").agg(latest)
    return rows.select("card1", "txn_day", "latest.transactions", "latest.total_amount")


def stream_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off the stored message stream and return each card's transactions and amount per day."""
    sink, checkpoint = fresh_dir(spark, "card_activity"), fresh_dir(spark, "card_activity_checkpoint")
    source = msg_sources.stored_files(spark, tables.table_path(data_dir, tables.MESSAGES))
    stream = msg_sources.file_source(spark, *source, max_files_per_trigger=1_000)
    ss.run_until_done(start_card_activity(stream, inputs.fields(spark, data_dir), sink, checkpoint, available_now=True))
    return read_card_activity(spark, sink)
