"""Uniform shuffling of a table into shards of exact size."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.llm.tables import number_rows, saved, without

#: The matrix of bounds is broadcast up to this size; a larger one is joined by a shuffle.
BROADCAST_BYTES = 8 << 20


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good`` + ``bad`` without replacement are good.

    Inverts the distribution around its mode. Neighbouring probabilities have a rational ratio, so
    no population is too large.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mode = min(max((draws + 1) * (good + 1) // (total + 2), low), high)
    spread = int(12 * (draws * (good / total) * (bad / total)) ** 0.5) + 12
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=float)
    here = k[:-1]
    ratio = np.log((good - here) * (draws - here)) - np.log((here + 1) * (bad - draws + here + 1))
    weight = np.concatenate([[0.0], np.cumsum(ratio)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1], side="right").clip(0, len(k) - 1)])


def communication_matrix(counts: dict[int, int], sizes: list[int], seed: int) -> dict[int, list[int]]:
    """For each partition, how many of its rows go to each shard.

    The law is that of a uniform shuffle: rows of the matrix sum to ``counts``, columns to ``sizes``.
    """
    rng, free, matrix = random.Random(seed), list(sizes), {}
    for part in sorted(counts):
        left, others, row = counts[part], sum(free), []
        for s, room in enumerate(free):
            others -= room
            row.append(hypergeometric(rng, room, others, left))
            left -= row[-1]
        free = [room - n for room, n in zip(free, row)]
        matrix[part] = row
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Every arrangement of the rows over shards whose sizes differ by one at most is equally likely:

    1. each partition puts its rows in random order;
    2. a communication matrix says how many of a partition's rows each shard gets; the driver draws
       it from the row counts of the partitions alone;
    3. each shard puts what it received in random order, in blocks, so that no task holds a shard.

    Contents don't matter: nulls and repeated rows are rows like any other, and an empty table gives
    an empty result. Existing columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = without(rows, "shard", "slot")
    local = (rows.withColumn("_part", F.spark_partition_id())
             .withColumn("_turn", F.rand(seed)).withColumn("_place", F.rand(seed + 1))
             .sortWithinPartitions("_turn")
             .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    local = saved(local.drop("_turn"), "shards")
    counts = {r["_part"]: r["count"] for r in local.groupBy("_part").count().collect()}
    total = sum(counts.values())
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix(counts, sizes, seed)
    bounds = spark.createDataFrame(
        [(part, np.cumsum(row).tolist()) for part, row in matrix.items()],
        T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_upto", T.ArrayType(T.LongType()))]))
    if len(matrix) * shards * 8 <= BROADCAST_BYTES:
        bounds = F.broadcast(bounds)
    dealt = (local.join(bounds, "_part")
             .withColumn("shard", F.size(F.filter("_upto", lambda upto: upto <= F.col("_at"))))
             .drop("_part", "_at", "_upto"))
    return number_rows(dealt, "shard", "_place", "slot").drop("_place")
