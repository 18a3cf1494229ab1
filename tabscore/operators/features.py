"""Feature pipeline fitted from a manifest and a labelled table.

The fitted vector is, in order:

1. one-hot blocks for the categorical features (manifest order), K slots each for the K
   distinct non-null values seen in training, ordered by descending frequency then code point;
   null and unseen values set no slot;
2. the numeric features not selected for scaling, with null and NaN filled by the training mean;
3. the numeric features whose bias-corrected excess kurtosis lies outside ``[lower, upper]``,
   filled likewise and divided by their sample standard deviation after filling (no centring;
   a zero deviation gives 0).

All statistics come from two distributed passes over the training rows -- one per-feature
aggregate of counts, means, variances and kurtosis over the unpivoted numeric columns, one
partial-aggregated ``groupBy`` for the category frequencies -- instead of one pass per estimator. The result is a
stock ``PipelineModel`` (SQLTransformer, StringIndexerModel, OneHotEncoderModel,
VectorAssembler), so it saves and loads without custom classes and applies to batch and
streaming DataFrames alike. Only the fitted statistics reach the driver: their size is set by the
vocabularies and the number of features, not by the number of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.operators.manifest import split_by_role
from tabscore.operators.profile import as_double, bias_corrected_kurtosis, unpivot

FEATURES = "features"
LABEL_INDEX = "label"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit_double(v: float | None) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "CAST(NULL AS DOUBLE)"
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def idx_col(c: str) -> str:
    return f"__idx__{c}"


def mode_col(c: str) -> str:
    return f"__mode__{c}"


def onehot_col(c: str) -> str:
    return f"__oh__{c}"


def num_col(c: str) -> str:
    return f"__num__{c}"


def scaled_col(c: str) -> str:
    return f"__sc__{c}"


def cat_input_col(c: str) -> str:
    return f"__cat__{c}"


# ---------------------------------------------------------------------------------------------
# Distributed statistics
# ---------------------------------------------------------------------------------------------

def numeric_statistics(df: DataFrame, columns: list[tuple[int, str]], lower: float = -2.0,
                       upper: float = 2.0) -> DataFrame:
    """Per numeric feature: n, mean, kurtosis, standard deviation after mean filling, selection.

    One pass over the table, unpivoted into (feature, value) and aggregated per feature. Missing
    means null or NaN. The deviation after filling follows from the moments: filled values add
    nothing to the sum of squares, so ``std = sqrt(var_pop * n / (rows - 1))``.
    """
    schema = ("manifest_pos int, feature_name string, n bigint, mean_value double, kurtosis double, "
              "std_value double, selected boolean")
    if not columns:
        return df.sparkSession.createDataFrame([], schema)
    long = unpivot(df, [F.struct(F.lit(p).cast("int").alias("manifest_pos"), F.lit(c).alias("feature_name"),
                                 as_double(c).alias("x")) for p, c in columns])
    agg = long.groupBy("manifest_pos", "feature_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("x").alias("n"), F.avg("x").alias("mean_value"),
        F.var_pop("x").alias("v"), F.kurtosis("x").alias("g"))
    n = F.col("n")
    k = bias_corrected_kurtosis(n, F.col("g"))
    std = F.when((F.col("rows") > 1) & (n > 0), F.sqrt(F.col("v") * n / (F.col("rows") - 1)))
    return agg.select("manifest_pos", "feature_name", "n", "mean_value", k.alias("kurtosis"), std.alias("std_value"),
                      (k.isNotNull() & ((k < lower) | (k > upper))).alias("selected"))


def category_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(feature_name, category, frequency, category_index)`` over the table.

    The categorical columns are unpivoted with ``inline`` and counted with a partial
    aggregation, so each map task ships at most one row per distinct (feature, value). The index
    numbers each feature's values by descending frequency, ties by ascending code point (Spark
    compares strings by their UTF-8 bytes, which orders by code point).
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "feature_name string, category string, frequency bigint, category_index int")
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("string").alias("category")) for c in columns])))
    counts = (pairs.where(F.col("category").isNotNull())
              .groupBy("feature_name", "category").agg(F.count(F.lit(1)).alias("frequency")))
    w = Window.partitionBy("feature_name").orderBy(F.col("frequency").desc(), F.col("category").asc())
    return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))


def mode_values(frequencies: DataFrame, columns: list[str]) -> DataFrame:
    """Most frequent value per categorical feature (index 0); null and 0 when it has none."""
    spark = frequencies.sparkSession
    feats = spark.createDataFrame([(c,) for c in columns], "feature_name string")
    top = frequencies.where(F.col("category_index") == 0).select(
        "feature_name", F.col("category").alias("mode_value"), "frequency")
    return (feats.join(top, on="feature_name", how="left")
            .select("feature_name", "mode_value", F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency")))


def impute_mode(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    """Fill null values of each categorical column with its mode (e.g. from ``mode_values``).

    White-space-only strings are values, not missing. As a pipeline step it changes nothing
    after indexing with ``keep`` (missing values already form their own index K); use it before
    indexing to fold missing values into the commonest category instead.
    """
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(m).cast("string")) for c, m in modes.items()})


def label_index_map(df: DataFrame, label: str) -> DataFrame:
    """``(label_value, rows, label_index)``: commonest label 0.0, ties by ascending text."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).where(F.col(label).isNotNull())
    w = Window.orderBy(F.col("rows").desc(), F.col(label).cast("string").asc())
    return counts.select(F.col(label).alias("label_value"), "rows",
                         (F.row_number().over(w) - 1).cast("double").alias("label_index"))


# ---------------------------------------------------------------------------------------------
# Fitted state and pipeline assembly
# ---------------------------------------------------------------------------------------------

@dataclass
class FeatureStats:
    """Statistics a feature pipeline is built from (all bounded by the model, not the data)."""

    label: str
    categorical: list[str]
    numeric: list[str]
    vocab: dict[str, list[str]]
    means: dict[str, float | None]
    stds: dict[str, float | None]
    selected: list[str]
    label_values: list[str]
    boolean_categorical: list[str] = field(default_factory=list)

    @property
    def unselected(self) -> list[str]:
        return [c for c in self.numeric if c not in set(self.selected)]

    @property
    def width(self) -> int:
        return sum(len(self.vocab[c]) for c in self.categorical) + len(self.numeric)

    def slot_layout(self) -> list[tuple[int, str, str | None, str]]:
        """``(slot, feature_name, category, block)`` for every vector slot."""
        out = []
        for c in self.categorical:
            for v in self.vocab[c]:
                out.append((len(out), c, v, "one_hot"))
        for c in self.unselected:
            out.append((len(out), c, None, "numeric"))
        for c in self.selected:
            out.append((len(out), c, None, "scaled"))
        return out


def feature_summary(df: DataFrame, label: str, categorical: list[str], numeric: list[str],
                    by: str | None = None) -> DataFrame:
    """Everything the pipeline is fitted from: value frequencies and numeric moments.

    Two passes turn the columns of a row into entries ``(place, value)``: one counts the categorical values and the
    label as text (one group per value), the other takes the moments of the numeric ones as doubles (one group per
    feature). Entries are plain values keyed by a number, since building and hashing named ones costs several times the
    statistics. Partial aggregation before the shuffle leaves at most one row per group per task.
    Result size: vocabulary sizes plus the number of numeric features, independent of rows.
    As ``df`` is read twice, hand over a stored table rather than a join.

    With ``by``, each value of that column gets its own summary, and ``merge_summaries`` adds any of them up.
    """
    parts, texts = [by] if by else [], [label, *categorical]

    def entries(columns: list[Column], kind: str) -> DataFrame:
        return df.select(*parts, F.posexplode(F.array(*columns).cast(f"array<{kind}>")).alias("place", "x"))

    def name(names: list[str]) -> Column:
        return F.array(*[F.lit(c) for c in names]).cast("array<string>")[F.col("place")].alias("feature_name")

    counts = entries([F.col(c).cast("string") for c in texts], "string").where(F.col("x").isNotNull()).groupBy(
        *parts, "place", F.col("x").alias("category")).agg(F.count(F.lit(1)).alias("rows"), F.lit(0).cast("bigint").alias("n"))
    moments = entries([as_double(c) for c in numeric], "double").groupBy(*parts, "place").agg(
        F.count(F.lit(1)).alias("rows"), F.count("x").alias("n"), F.avg("x").alias("mean_value"),
        F.var_pop("x").alias("v"), F.kurtosis("x").alias("g"), *([F.skewness("x").alias("s")] if by else []))
    counts = counts.withColumns({"kind": F.when(F.col("place") == 0, "label").otherwise("cat"), "feature_name": name(texts)})
    moments = moments.withColumns({"kind": F.lit("num"), "feature_name": name(numeric), "category": F.lit(None).cast("string")})
    return moments.unionByName(counts, allowMissingColumns=True).drop("place")


def merge_summaries(parts: DataFrame) -> DataFrame:
    """One summary from those of several parts of a table, without reading the table again.

    Central moments of the whole follow from each part's moments and its mean's distance to the common mean.
    """
    key = ["kind", "feature_name", "category"]
    n, v = F.col("n"), F.col("v")
    d = F.col("mean_value") - F.col("common")
    third = F.coalesce(F.when(v > 0, F.col("s")), F.lit(0.0)) * F.pow(v, 1.5)
    fourth = F.coalesce(F.when(v > 0, F.col("g") + 3), F.lit(0.0)) * v * v
    common = F.try_divide(F.sum(F.col("mean_value") * n).over(Window.partitionBy(*key)), F.sum("n").over(Window.partitionBy(*key)))
    sums = parts.withColumn("common", common).groupBy(*key).agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.first("common").alias("mean_value"),
        F.sum(n * (v + d * d)).alias("m2"), F.sum(n * (fourth + 4 * d * third + 6 * d * d * v + d * d * d * d)).alias("m4"))
    return sums.select(*key, "rows", "n", "mean_value", F.try_divide("m2", "n").alias("v"),
                       (F.try_divide(n * F.col("m4"), F.col("m2") * F.col("m2")) - 3).alias("g"))


def _kurtosis(n: int, g2: float | None) -> float | None:
    if g2 is None or n < 4 or math.isnan(g2):
        return None
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


def fit_feature_stats(df: DataFrame, manifest: list[str], lower: float = -2.0, upper: float = 2.0) -> FeatureStats:
    """Compute the statistics of the feature pipeline on the labelled training rows ``df``.

    Two distributed passes (``feature_summary``); the small summary is ordered on the driver:
    categories by descending frequency then code point (Python and Spark both compare strings by
    code point), labels by descending frequency then text.
    """
    label, cats, nums = split_by_role(df.schema, manifest)
    return stats_of_summary(feature_summary(df, label, cats, nums), df.schema, manifest, lower, upper)


def stats_of_summary(summary: DataFrame, schema: T.StructType, manifest: list[str], lower: float = -2.0,
                     upper: float = 2.0) -> FeatureStats:
    """The pipeline's statistics from a summary of the training rows, which have ``schema``."""
    label, cats, nums = split_by_role(schema, manifest)
    bools = [c for c in cats if isinstance(schema[c].dataType, T.BooleanType)]
    rows = summary.collect()
    counts: dict[str, list[tuple[int, str]]] = {c: [] for c in cats}
    label_counts: list[tuple[int, str]] = []
    num_rows = {}
    for r in rows:
        if r.kind == "cat":
            counts[r.feature_name].append((-r.rows, r.category))
        elif r.kind == "label":
            label_counts.append((-r.rows, r.category))
        else:
            num_rows[r.feature_name] = r
    vocab = {c: [v for _, v in sorted(counts[c])] for c in cats}
    means, stds, selected = {}, {}, []
    for c in nums:
        r = num_rows.get(c)
        n = r.n if r else 0
        means[c] = r.mean_value if r else None
        stds[c] = math.sqrt(r.v * n / (r.rows - 1)) if r and r.rows > 1 and n > 0 and r.v is not None else None
        k = _kurtosis(n, r.g if r else None)
        if k is not None and (k < lower or k > upper):
            selected.append(c)
    return FeatureStats(label=label, categorical=cats, numeric=nums, vocab=vocab, means=means, stds=stds,
                        selected=selected, label_values=[v for _, v in sorted(label_counts)],
                        boolean_categorical=bools)


def multi_column_indexer(spark: SparkSession, vocabularies: list[list[str]], input_cols: list[str],
                         output_cols: list[str], handle_invalid: str = "keep") -> StringIndexerModel:
    """One ``StringIndexerModel`` indexing several columns, each with its own label order.

    The labels go to the JVM as a ragged ``String[][]`` built row by row: a rectangular array
    would pad shorter vocabularies with nulls and change each column's K.
    """
    gw = spark.sparkContext._gateway
    jstr = gw.jvm.java.lang.String
    outer = gw.new_array(jstr, len(vocabularies), 0)
    for i, labels in enumerate(vocabularies):
        inner = gw.new_array(jstr, len(labels))
        for j, v in enumerate(labels):
            inner[j] = v
        outer[i] = inner
    model = StringIndexerModel._create_from_java_class("org.apache.spark.ml.feature.StringIndexerModel", outer)
    return model.setInputCols(input_cols).setOutputCols(output_cols).setHandleInvalid(handle_invalid)


def build_feature_pipeline(spark: SparkSession, stats: FeatureStats, input_schema: T.StructType,
                           missing_categories: str = "own") -> PipelineModel:
    """Assemble the fitted ``PipelineModel`` from ``stats``.

    A null or unseen category sets no slot; with ``missing_categories="mode"`` it takes the feature's most frequent value.

    The numeric preparation (cast to double, mean fill, scaling) is a single SQLTransformer with
    the fitted constants inlined, so it stays inside whole-stage code generation.
    """
    exprs = []
    for c in stats.boolean_categorical:
        exprs.append(f"CAST({_q(c)} AS STRING) AS {_q(cat_input_col(c))}")
    selected = set(stats.selected)
    for c in stats.numeric:
        x = f"CAST({_q(c)} AS DOUBLE)"
        filled = f"coalesce(nanvl({x}, CAST(NULL AS DOUBLE)), {_lit_double(stats.means[c])})"
        if c in selected:
            s = stats.stds[c]
            if s is None or s == 0 or math.isnan(s):
                exprs.append(f"CASE WHEN {filled} IS NULL THEN CAST(NULL AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS {_q(scaled_col(c))}")
            else:
                exprs.append(f"{filled} / {_lit_double(s)} AS {_q(scaled_col(c))}")
        else:
            exprs.append(f"{filled} AS {_q(num_col(c))}")
    stages = []
    if exprs:
        stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__"))
    cats = stats.categorical
    if cats:
        inputs = [cat_input_col(c) if c in stats.boolean_categorical else c for c in cats]
        stages.append(multi_column_indexer(spark, [stats.vocab[c] for c in cats], inputs,
                                           [idx_col(c) for c in cats]))
        # The encoder reads the category counts from the indexer's column metadata, so fitting
        # it on an empty frame with that schema costs no pass over the data.
        probe = spark.createDataFrame([], input_schema)
        for st in stages:
            probe = st.transform(probe)
        encoder = OneHotEncoder(inputCols=[idx_col(c) for c in cats], outputCols=[onehot_col(c) for c in cats],
                                dropLast=True).fit(probe)
        if missing_categories == "mode":
            # indexes follow frequency: 0 is the most frequent value, K stands for null and unseen ones
            filled = [f"CASE WHEN {_q(idx_col(c))} < {len(stats.vocab[c])} THEN {_q(idx_col(c))} ELSE 0D END AS {_q(mode_col(c))}"
                      for c in cats]
            stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(filled) + " FROM __THIS__"))
            encoder = encoder.setInputCols([mode_col(c) for c in cats])
        stages.append(encoder)
    assembled = ([onehot_col(c) for c in cats] + [num_col(c) for c in stats.unselected]
                 + [scaled_col(c) for c in stats.selected])
    stages.append(VectorAssembler(inputCols=assembled, outputCol=FEATURES, handleInvalid="keep"))
    stages.append(StringIndexerModel.from_labels(stats.label_values, inputCol=stats.label,
                                                 outputCol=LABEL_INDEX, handleInvalid="error"))
    return PipelineModel(stages=stages)


def fit_feature_pipeline(df: DataFrame, manifest: list[str], lower: float = -2.0,
                         upper: float = 2.0) -> tuple[PipelineModel, FeatureStats]:
    """Fit statistics on ``df`` (labelled training rows) and build the pipeline."""
    stats = fit_feature_stats(df, manifest, lower, upper)
    return build_feature_pipeline(df.sparkSession, stats, df.schema), stats


def label_values_of(pipeline: PipelineModel) -> list[str]:
    """Label text of each class index, read from the pipeline's label indexer."""
    for st in pipeline.stages:
        if isinstance(st, StringIndexerModel) and st.getOrDefault("outputCol") == LABEL_INDEX:
            return list(st.labels)
    raise ValueError("pipeline has no label indexer")


@dataclass
class SlotBlock:
    """The vector slots of one feature: the first, their number, and the pipeline column that they are made from."""

    feature_name: str
    first: int
    slots: int
    column: str
    one_hot: bool


def slot_blocks(pipeline: PipelineModel) -> list[SlotBlock]:
    """Where each feature stands in the vector, read from a fitted or loaded pipeline."""
    encoded = {}
    for st in pipeline.stages:
        if isinstance(st, OneHotEncoderModel):
            encoded = dict(zip(st.getOutputCols(), zip(st.getInputCols(), st.categorySizes)))
    assembler = next(st for st in pipeline.stages if isinstance(st, VectorAssembler))
    blocks, first = [], 0
    for c in assembler.getInputCols():
        column, size = encoded.get(c, (c, 2))
        blocks.append(SlotBlock(c.split("__", 2)[2], first, size - 1, column, c in encoded))
        first += size - 1
    return blocks


def as_array(col: str = FEATURES) -> F.Column:
    """A vector column as ``array<double>`` (all slots, zeros included)."""
    return vector_to_array(F.col(col), "float64")
