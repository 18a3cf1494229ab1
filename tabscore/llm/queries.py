"""The operators applied to whole tables of a data folder, with digests of their results.

Every function takes the session and a folder of Parquet tables and returns one row for each document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm import (archives, decontamination, language_id, lexical_search, near_duplicates, packing, personal_data, quality, sharding,
                          url_filter, vector_search)
from tabscore.llm import repeated_passages as passages

#: Sites and sections whose pages are taken or left without looking at the address any further.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to 24 shards in random order, none more than a row larger than another."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by rules learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality.fit_rules(docs, _table(spark, data_dir, "labels"))
    return quality.judge_quality(docs, rules).select("doc_id", *quality.COUNTS, "base_failed", "kept", "rule")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model, ["doc_id", "held_out"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of ten words that documents share with benchmark items."""
    found = decontamination.find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"])
    n_hit = decontamination.hit_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL alone."""
    judged = url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, equal ones once, and read the archives back."""
    records = archives.read_bundles(archives.archive_pages(_table(spark, data_dir, "pages")), payloads=False)
    number = lambda column: F.regexp_extract(column, "([0-9-]+)$", 1).try_cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List personal data in every document; patterns and checksums alone decide on the first four kinds' digest."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("personal", personal_data.is_base)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every document and pack the pieces into sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), length=2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connect documents that share nine tenths of their three-word shingles."""
    joined = near_duplicates.join_near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"), shingle=3, percent=90)
    return joined.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all words in passages of 35 words that occur more than once in the corpus."""
    cleaned = passages.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"), 35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents by the words they share with each benchmark item."""
    index = lexical_search.index_texts(_table(spark, data_dir, "documents"))
    return (lexical_search.rank_texts(index, _table(spark, data_dir, "benchmark"))
            .select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest of all embeddings for every twentieth of them."""
    vectors = _table(spark, data_dir, "embeddings")
    index = vector_search.index_vectors(vectors, "vec_id", "embedding")
    return (vector_search.nearest_vectors(index, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
