"""Class rebalancing and random splits.

All randomness comes from keyed draws (``functions.draws``), so results depend on the seed only,
never on partitioning or row order. Replication is a narrow ``explode``: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.functions.draws import keyed_draw
from tabscore.operators.profile import null_flags


def replicate_rows(df: DataFrame, n: int, copy_col: str = "copy_no") -> DataFrame:
    """Each row ``n`` times, copies numbered 1..n."""
    if int(n) < 1:
        raise ValueError("n must be at least 1")
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.lit(int(n)))))


def copies_for(ratio: float | None) -> int:
    """Whole number of copies for a class ratio: rounded half to even, at least 1."""
    if ratio is None:
        raise ValueError("the minority class is empty")
    return max(1, round(ratio))


def oversample(df: DataFrame, label: str, copies: int, minority=1, copy_col: str = "copy_no") -> DataFrame:
    """Keep every row once and repeat minority rows ``copies`` times in total."""
    reps = F.when(F.col(label) == minority, F.sequence(F.lit(1), F.lit(int(copies)))).otherwise(F.array(F.lit(1)))
    return df.withColumn(copy_col, F.explode(reps))


#: Identical rows are drawn in blocks of at most so many copies.
BLOCK_COPIES = 10_000


def undersample(df: DataFrame, label: str, keep_share: float, seed: int,
                majority=0, salt: str = "undersample") -> DataFrame:
    """Keep all non-majority rows and each majority row independently with ``keep_share``.

    Identical rows are first counted together (partial aggregation, so even a row repeated a
    huge number of times never gathers in one task). Their copies are then split into blocks of
    fixed size, which are spread over the tasks, and every copy gets a draw of its own from the
    seed, the row and the copy's number. The outcome does not depend on partitioning.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    row_hash = F.xxhash64(null_flags(cols), *[F.col(c) for c in cols])
    last = F.floor((F.col("_n") - 1) / BLOCK_COPIES)
    blocks = counted.withColumn("_hash", row_hash).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), last))).hint("rebalance")
    copies = F.sequence(F.lit(1), F.least(F.lit(BLOCK_COPIES), F.col("_n") - F.col("_block") * BLOCK_COPIES).cast("int"))
    drawn = F.filter(copies, lambda i: keyed_draw(seed, salt, F.col("_hash"), F.col("_block"), i) < F.lit(float(keep_share)))
    kept = F.when(F.col(label) == majority, drawn).otherwise(copies)
    return blocks.withColumn("_copy", F.explode(kept)).select(*cols)


def split_column(key: str, share: float, seed: int, salt: str = "holdout",
                 names: tuple[str, str] = ("train", "holdout")) -> F.Column:
    """``holdout`` for keys whose draw is below ``share``; all rows of a key agree."""
    return F.when(keyed_draw(seed, salt, key) < F.lit(float(share)), F.lit(names[1])).otherwise(F.lit(names[0]))


def holdout_split(df: DataFrame, key: str, share: float, seed: int,
                  salt: str = "holdout") -> tuple[DataFrame, DataFrame]:
    """``(train, holdout)`` parts split by key."""
    d = keyed_draw(seed, salt, key)
    return df.where(d >= F.lit(float(share))), df.where(d < F.lit(float(share)))
