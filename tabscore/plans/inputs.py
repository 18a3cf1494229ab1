"""Inputs shared by the jobs: the joined table, the labelled rows and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscore.operators import joins
from tabscore.session import reliable_checkpoint
from tabscore.sources import tables

KEY = "transaction_id"
LABEL = "is_fraud"


def joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions inner-joined with identity rows on the key (every matching pair a row)."""
    return joins.identity_join(tables.read_transactions(spark, data_dir), tables.read_identity(spark, data_dir), KEY)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows whose label is 0 or 1."""
    return joins.labelled_rows(joined(spark, data_dir), LABEL)


def manifest(spark: SparkSession, data_dir: str) -> list[str]:
    return tables.read_manifest_table(spark, data_dir)


def manifest_positions(names: list[str]) -> dict[str, int]:
    return {n: i for i, n in enumerate(names)}


def model_frame(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Labelled rows reduced to the key and the manifest columns (the scan reads only those)."""
    names = names or manifest(spark, data_dir)
    cols = [KEY] + [n for n in names if n != KEY]
    return labelled(spark, data_dir).select(*cols)


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for jobs that read it several times, in at least as many partitions as there are cores."""
    # counting a join's partitions would run the join, while those of a checkpoint are known
    kept = reliable_checkpoint(df)
    wide = tables.spread(kept)
    return kept if wide is kept else reliable_checkpoint(wide)


def stored_frame(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """``model_frame``, joined once and stored."""
    return stored(model_frame(spark, data_dir, names))


def fields(spark: SparkSession, data_dir: str) -> list[tuple[int, str, str]]:
    return tables.read_event_fields_table(spark, data_dir)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_messages(spark, data_dir)
