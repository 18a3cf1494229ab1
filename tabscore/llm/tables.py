"""Intermediate tables in the cluster's shared folder, and row numbers that no single task has to hand out."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscore.session import fresh_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the session's shared work folder and read it back.

    Later steps then see the same rows however often they run, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, group: str, order: str, name: str, block_rows: int = 100_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in the order of ``order``.

    ``order`` holds uniform draws from [0, 1). They cut a large group into blocks of about
    ``block_rows`` rows; each block is numbered by a task of its own, from the summed sizes of the
    blocks before it. ``df`` must give the same rows each time, as a saved table does.
    """
    largest = df.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, math.ceil(largest / block_rows))
    df = df.withColumn("_block", F.floor(F.col(order) * blocks))
    before = Window.partitionBy(group).orderBy("_block")
    starts = (df.groupBy(group, "_block").count()
              .select(group, "_block", (F.sum("count").over(before) - F.col("count")).alias("_start")))
    own = Window.partitionBy(group, "_block").orderBy(order)
    return (df.join(starts, [group, "_block"])
            .withColumn(name, F.col("_start") + F.row_number().over(own) - 1)
            .drop("_block", "_start"))


def with_totals(df: DataFrame, key: str, spread: str, rows: int, *totals: Column) -> DataFrame:
    """Add ``totals``, aggregates over all rows with the same ``key``, to every row that has one.

    The rows of a hot key go to several tasks, by their value of ``spread``. ``rows`` is the number of rows or a bound
    for it. A key is hot above a share of them that leaves 100,000 hot keys at most, so these are few enough to broadcast.
    """
    limit = max(10_000, rows // 100_000)
    parts = F.ceil(F.col("_rows") / limit).cast("int")
    found = df.groupBy(key).agg(F.count("*").alias("_rows"), *totals).withColumn("_parts", parts)
    hot = found.where("_parts > 1").select(key, "_parts")
    part = F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(spread), F.col("_parts"))).cast("int")
    placed = df.join(F.broadcast(hot), key, "left").withColumn("_part", part).drop("_parts")
    each = found.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts", "_rows")
    return placed.join(each, [key, "_part"]).drop("_part")


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add or to use for itself.

    Own results replace columns of the same names, and names that begin with an underscore are the operators' own.
    """
    return df.drop(*names, *(c for c in df.columns if c.startswith("_")))
