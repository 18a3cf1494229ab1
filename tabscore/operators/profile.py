"""Column and table profiles: class balance, tail heaviness, missing values, data quality.

Column profiles unpivot the columns with ``inline`` and aggregate per column in one pass; only
the small result reaches the driver, never the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_double(c: str | Column) -> Column:
    """The value as a double with NaN turned into null (missing)."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(~F.isnan(x), x)


def bias_corrected_kurtosis(n: Column, g2: Column) -> Column:
    """Sample excess kurtosis G2 from the population excess kurtosis g2 over n values.

    ``G2 = ((n + 1) g2 + 6)(n - 1) / ((n - 2)(n - 3))``, the estimator pandas and most
    statistics packages report. Null when n < 4 or g2 is undefined (constant values).
    """
    n = n.cast("double")
    return F.when((n >= 4) & g2.isNotNull() & ~F.isnan(g2),
                  ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def unpivot(df: DataFrame, entries: list[Column], keep: list[str] | None = None) -> DataFrame:
    """One row per input row and entry (each entry a struct with the same fields).

    ``inline`` runs inside the scan's generated code, and the per-feature aggregates that follow
    are short, code-generated hash aggregations keyed by feature (partial aggregation leaves one
    row per feature per task), unlike one aggregate with hundreds of buffers, whose generated
    code outgrows the JVM method limit and falls back to slow interpretation.
    """
    return df.select(*(keep or []), F.inline(F.array(*entries)))


def kurtosis_profile(df: DataFrame, columns: list[tuple[int, str]]) -> DataFrame:
    """``(manifest_pos, feature_name, n, kurtosis)`` for each ``(position, column)``.

    Per column: the count of values that are neither null nor NaN and Spark's numerically stable
    population kurtosis, bias-corrected afterwards.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "manifest_pos int, feature_name string, n bigint, kurtosis double")
    long = unpivot(df, [F.struct(F.lit(p).cast("int").alias("manifest_pos"), F.lit(c).alias("feature_name"),
                                 as_double(c).alias("x")) for p, c in columns])
    agg = long.groupBy("manifest_pos", "feature_name").agg(F.count("x").alias("n"), F.kurtosis("x").alias("g"))
    return agg.select("manifest_pos", "feature_name", "n", bias_corrected_kurtosis(F.col("n"), F.col("g")).alias("kurtosis"))


def heavy_tailed(profile: DataFrame, lower: float = -2.0, upper: float = 2.0) -> DataFrame:
    """Features whose kurtosis lies strictly outside ``[lower, upper]``."""
    k = F.col("kurtosis")
    return profile.where(k.isNotNull() & ((k < lower) | (k > upper))).select("manifest_pos", "feature_name", "kurtosis")


def missing_value_profile(df: DataFrame, columns: list[tuple[int, str]]) -> DataFrame:
    """Nulls and NaNs per column with their share of all rows; empty strings are values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for p, c in columns:
        nan = F.isnan(F.col(c)) if isinstance(types[c], (T.DoubleType, T.FloatType)) else F.lit(False)
        entries.append(F.struct(F.lit(p).cast("int").alias("manifest_pos"), F.lit(c).alias("feature_name"),
                                F.col(c).isNull().alias("is_null"), F.coalesce(nan, F.lit(False)).alias("is_nan")))
    agg = unpivot(df, entries).groupBy("manifest_pos", "feature_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_null").alias("nulls"), F.count_if("is_nan").alias("nans"))
    return agg.select("manifest_pos", "feature_name", "rows", "nulls", "nans",
                      F.try_divide(F.col("nulls") + F.col("nans"), F.col("rows")).cast("double").alias("missing_share"))


def null_flags(columns: list[str]) -> Column:
    """Which of the columns are null, as one value to hash."""
    return F.array(*(F.col(c).isNull() for c in columns))


def row_fingerprint(columns: list[str]) -> list[Column]:
    """A 96-bit fingerprint of whole rows (64-bit xxHash and 32-bit Murmur3 over all columns).

    Grouping by key plus fingerprint counts distinct whole rows while shuffling a few bytes per
    row; two different rows of the same key would have to agree in all 96 bits to be merged.
    Spark's hashes skip nulls, so which columns are null is hashed along: a value that stands in
    another column makes another row. NaN and -0.0 hash consistently, so equal rows always agree.
    """
    cols = [null_flags(columns), *(F.col(c) for c in columns)]
    return [F.xxhash64(*cols).alias("_fp1"), F.hash(*cols).alias("_fp2")]


def keyed_label_counts(transactions: DataFrame, identity: DataFrame, key: str, label: str) -> DataFrame:
    """Rows per label value in the inner join of the two tables, without building the join.

    Each side is first reduced to counts per key (partial aggregation before the shuffle), and
    the join multiplies the counts. A key that holds a large share of both sides therefore costs
    one row, not the product of its rows.
    """
    t = transactions.groupBy(key, label).agg(F.count(F.lit(1)).alias("_nt"))
    i = identity.groupBy(key).agg(F.count(F.lit(1)).alias("_ni"))
    return (t.join(i, on=key).groupBy(label)
            .agg(F.sum(F.col("_nt") * F.col("_ni")).alias("rows")))


def class_ratio(label_counts: DataFrame, label: str = "is_fraud", majority=0, minority=1) -> DataFrame:
    """Majority and minority row counts, their ratio and the whole number of copies.

    ``copies`` rounds half to even (as the rebalancer does) and is at least 1; ratio and copies
    are null when the minority class is empty.
    """
    agg = label_counts.agg(
        F.coalesce(F.sum(F.when(F.col(label) == majority, F.col("rows"))), F.lit(0)).cast("bigint").alias("majority_rows"),
        F.coalesce(F.sum(F.when(F.col(label) == minority, F.col("rows"))), F.lit(0)).cast("bigint").alias("minority_rows"))
    ratio = F.try_divide(F.col("majority_rows").cast("double"), F.col("minority_rows").cast("double"))
    ratio = F.when(F.col("minority_rows") > 0, ratio)
    return agg.select("majority_rows", "minority_rows", ratio.alias("ratio"),
                      F.when(ratio.isNotNull(), F.greatest(F.bround(ratio, 0), F.lit(1.0)).cast("bigint")).alias("copies"))


def distinct_label_count(transactions: DataFrame, identity: DataFrame, key: str, label: str) -> DataFrame:
    """Number of distinct label values (null counts as one) among joined rows."""
    matched = transactions.select(key, label).join(identity.select(key), on=key, how="left_semi")
    return matched.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).agg(F.count(F.lit(1)).alias("labels"))


def training_data_validation(transactions: DataFrame, identity: DataFrame, key: str = "transaction_id",
                             label: str = "is_fraud") -> DataFrame:
    """One-row quality report on the raw training inputs.

    Transactions are first counted per whole row (repeats) -- keyed by the row's fingerprint, so
    the shuffle carries a few bytes per row instead of every column -- then per key; identity
    rows per key.
    The two per-key tables share the key's hash partitioning, so their full outer join needs no
    further shuffle, and the final report is a single global aggregate over per-key counts.
    """
    versions = transactions.groupBy(key, label, *row_fingerprint(transactions.columns)).agg(
        F.count(F.lit(1)).alias("_n"))
    t = versions.groupBy(key).agg(
        F.sum("_n").alias("tn"), F.count(F.lit(1)).alias("tv"),
        F.sum(F.when(F.col(label).isNull(), F.col("_n")).otherwise(0)).alias("tnull"),
        F.sum(F.when(F.col(label).isNotNull() & ~F.col(label).isin(0, 1), F.col("_n")).otherwise(0)).alias("tother"))
    i = identity.groupBy(key).agg(F.count(F.lit(1)).alias("inn"))
    per_key = t.join(i, on=key, how="full_outer")
    z = F.lit(0)
    return per_key.agg(
        F.coalesce(F.sum("tn"), z).cast("bigint").alias("txn_rows"),
        F.count("tn").alias("txn_ids"),
        F.coalesce(F.sum(F.col("tn") - F.col("tv")), z).cast("bigint").alias("txn_repeat_rows"),
        F.coalesce(F.sum("tnull"), z).cast("bigint").alias("null_labels"),
        F.coalesce(F.sum("tother"), z).cast("bigint").alias("other_labels"),
        F.coalesce(F.sum("inn"), z).cast("bigint").alias("identity_rows"),
        F.count("inn").alias("identity_ids"),
        F.count_if(F.col("inn") > 1).alias("identity_repeat_ids"),
        F.coalesce(F.sum(F.when(F.col("tn").isNull(), F.col("inn"))), z).cast("bigint").alias("identity_orphan_rows"),
        F.count_if(F.col("tn").isNotNull() & F.col("inn").isNull()).alias("txn_ids_without_identity"),
        F.coalesce(F.sum(F.col("tn") * F.col("inn")), z).cast("bigint").alias("joined_rows"))
