"""Batch table readers.

Training data arrives as two tables keyed by transaction id (transactions with the label, and
identity/device rows), a feature manifest and the declared message schema. Readers take explicit
paths; Parquet keeps its declared types and CSV can be given an explicit schema so that no
inference pass runs over the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TRANSACTIONS = "txn_train"
IDENTITY = "txn_identity"
MESSAGES = "txn_messages"
EVENT_FIELDS = "event_fields"
FEATURE_MANIFEST = "feature_manifest"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table; selecting ``columns`` lets the scan prune the rest."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, infer: bool = False) -> DataFrame:
    """Read a CSV file with a header from any Hadoop-supported URI.

    With ``schema`` the declared types are applied and no inference pass runs. Without it, types
    are inferred only if ``infer`` is set; otherwise every column is a string.
    """
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input read in fewer splits than the cluster has cores.

    A single unsplittable file (one Parquet row group) is one task; before CPU-heavy per-row work
    such as JSON decoding, a round-robin repartition puts every core to work. Inputs that already
    have enough splits -- any large table -- are returned unchanged, with no shuffle.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df._jdf.rdd().getNumPartitions() < target else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def files_version(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """A value that changes when a file of the tables ``names`` is added, removed or written anew. No content is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(data_dir, name) for name in names]))
    version = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(version)).first())


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTIONS)


def read_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IDENTITY)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored message stream, spread over the cores when it arrives in few splits."""
    return spread(read_table(spark, data_dir, MESSAGES))


def read_manifest(spark: SparkSession, path: str, pos_col: str = "manifest_pos",
                  name_col: str = "feature_name") -> list[str]:
    """Ordered feature names of a manifest table, label first.

    The manifest is a fixed, small list of column names (it defines the model's inputs), so
    collecting it is bounded by the model definition, not by the data.
    """
    df = spark.read.parquet(path) if path.endswith(".parquet") else read_csv(spark, path, infer=True)
    rows = df.select(F.col(pos_col).cast("int").alias("p"), F.col(name_col).alias("n")).orderBy("p").collect()
    return [r.n for r in rows]


def read_manifest_table(spark: SparkSession, data_dir: str) -> list[str]:
    return read_manifest(spark, table_path(data_dir, FEATURE_MANIFEST))


def read_event_fields(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    """Declared message fields as ``(position, name, type)``, in position order.

    Like the manifest this is a fixed schema definition, bounded by the number of fields.
    """
    rows = (spark.read.parquet(path)
            .select(F.col("field_pos").cast("int"), "field_name", "field_type")
            .orderBy("field_pos").collect())
    return [(r.field_pos, r.field_name, r.field_type) for r in rows]


def read_event_fields_table(spark: SparkSession, data_dir: str) -> list[tuple[int, str, str]]:
    return read_event_fields(spark, table_path(data_dir, EVENT_FIELDS))
