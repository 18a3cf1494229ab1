"""Joining transactions with identity rows, and the data-quality views around that join.

Both sides grow with the data, so nothing is broadcast by force: Spark picks a sort-merge join
on the key and adaptive execution splits skewed key partitions or switches to a broadcast when a
side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.operators.profile import null_flags, row_fingerprint


def identity_join(transactions: DataFrame, identity: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Inner equi-join keeping one key column.

    Every matching pair is a row, so repeated keys on either side multiply. The result has the
    transaction columns in their order, then the identity columns other than the key.
    """
    right = [c for c in identity.columns if c != key]
    joined = transactions.join(identity, on=key, how="inner")
    return joined.select(*[transactions[c] if c != key else F.col(key) for c in transactions.columns],
                         *[identity[c] for c in right])


def labelled_rows(df: DataFrame, label: str = "is_fraud", classes: tuple = (0, 1)) -> DataFrame:
    """Rows whose label is one of ``classes`` (null and other labels are dropped)."""
    return df.where(F.col(label).isin(*classes))


def unmatched_transactions(transactions: DataFrame, identity: DataFrame, key: str = "transaction_id",
                           carry: tuple[str, ...] = ("is_fraud", "txn_dt", "amount")) -> DataFrame:
    """Distinct transactions without an identity row, with how often each occurs.

    An anti-join on the key, then an aggregate on the same key: the aggregate reuses the join's
    hash partitioning, so there is one shuffle per side.
    """
    missing = transactions.join(identity.select(key), on=key, how="left_anti")
    return (missing.groupBy(key)
            .agg(*[F.any_value(c).alias(c) for c in carry], F.count(F.lit(1)).alias("txn_rows")))


def key_duplicates(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keys with more than one row: the row count and the number of distinct whole rows.

    Two aggregation steps instead of a per-key collection: first whole rows are counted by their
    96-bit fingerprint (nulls agree, strings compare exactly), then per key. Partial aggregation
    runs before each shuffle, so even a key holding a large share of the rows never lands in one
    task whole, and the first shuffle carries a few bytes per row rather than every column.
    """
    versions = df.groupBy(key, *row_fingerprint(df.columns)).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(F.sum("_n").alias("identity_rows"),
                                        F.count(F.lit(1)).alias("distinct_versions"))
    return per_key.where(F.col("identity_rows") > 1)


def pick_one_per_key(df: DataFrame, key: str, seed: int, salt: str = "pick") -> DataFrame:
    """Keep one row per key, chosen at random but repeatably.

    Each row gets a draw from a hash of the seed and the whole row; the row with the largest
    (draw, row hash) wins via ``max_by``, which aggregates partially before the shuffle, so a
    hot key never sends all of its rows to one task. Identical rows are interchangeable.
    """
    cols = df.columns
    row_hash = F.xxhash64(F.lit(seed), F.lit(salt), null_flags(cols), *[F.col(c) for c in cols])
    ranked = df.select(F.struct(*cols).alias("_row"), row_hash.alias("_h"))
    picked = ranked.groupBy(F.col("_row")[key].alias("_k")).agg(F.max_by("_row", "_h").alias("_row"))
    return picked.select("_row.*")
