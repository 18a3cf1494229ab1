"""Data-quality jobs on the raw training inputs and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators import joins, manifest as mf, profile
from tabscore.plans import inputs
from tabscore.plans.inputs import KEY, LABEL
from tabscore.session import fresh_dir
from tabscore.sources import tables


def identity_join(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the full inner join of transactions and identity rows, return its main columns.

    The join is written once as Parquet (all columns of both inputs, one key column) and the
    result is read back from that table.
    """
    out_dir = out_dir or fresh_dir(spark, "identity_join")
    inputs.joined(spark, data_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir).select(
        "transaction_id", "is_fraud", "txn_dt", "amount", "card1", "product_cd",
        "id_01", "id_15", "id_31", "device_type", "device_info")


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that the training join drops because they have no identity row."""
    return joins.unmatched_transactions(tables.read_transactions(spark, data_dir),
                                        tables.read_identity(spark, data_dir), KEY)


def identity_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with several identity rows: row count and number of distinct versions."""
    return joins.key_duplicates(tables.read_identity(spark, data_dir), KEY)


def random_pick_per_group(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """One randomly chosen (but repeatable) identity row per transaction id."""
    ident = tables.read_identity(spark, data_dir)
    return joins.pick_one_per_key(ident, KEY, seed).select(*ident.columns)


def training_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.training_data_validation(tables.read_transactions(spark, data_dir),
                                            tables.read_identity(spark, data_dir), KEY, LABEL)


def manifest_projection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the joined table reduced to the manifest's columns; report each column.

    Fails naming any manifest column the joined table lacks. The report (type, rows, nulls per
    column) is one aggregate over the written table.
    """
    names = inputs.manifest(spark, data_dir)
    projected = mf.manifest_project(inputs.joined(spark, data_dir), names)
    out_dir = out_dir or fresh_dir(spark, "manifest_projection")
    projected.write.parquet(out_dir)
    written = spark.read.parquet(out_dir)
    types = {f.name: mf.sql_type_name(f.dataType) for f in written.schema.fields}
    entries = [F.struct(F.lit(i).cast("int").alias("manifest_pos"), F.lit(n).alias("feature_name"),
                        F.lit(types[n]).alias("data_type"), F.col(n).isNull().alias("z"))
               for i, n in enumerate(names)]
    return (profile.unpivot(written, entries).groupBy("manifest_pos", "feature_name", "data_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("z").alias("null_rows")))


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.problems_frame(spark, inputs.joined(spark, data_dir).schema, inputs.manifest(spark, data_dir))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.roles_frame(spark, inputs.joined(spark, data_dir).schema, inputs.manifest(spark, data_dir))


def stream_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.schema_conformance(spark, inputs.fields(spark, data_dir), inputs.joined(spark, data_dir).schema)

