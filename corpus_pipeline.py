"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents the last one kept and the data folder, and returns documents again; the
last returns packed pieces. ``run`` saves the result of each stage and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm import decontamination, near_duplicates, packing, personal_data, quality
from tabscore.llm.tables import saved


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or break a rule learned from the quality labels."""
    rules = quality.fit_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    # a filter on an exploded value stays above the statistics; on the verdict itself it would compute them once more
    judged = quality.judge_quality(docs, rules).select(*docs.columns, F.explode_outer(F.array("kept")).alias("_kept"))
    return judged.where("_kept").drop("_kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.join_near_duplicates(docs, shingle=5, percent=80).where("is_first").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or all words of a shorter one."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark)
    return found.where("size(hits) = 0").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.find_personal_data(docs).withColumn("text", personal_data.mask(F.col("text"), F.col("personal")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, length=2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
