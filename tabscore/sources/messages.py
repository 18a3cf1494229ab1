"""Message stream sources.

Both sources produce the same columns -- topic, kafka_partition, kafka_offset, msg_ts, msg_key,
value -- so decoding and scoring do not care where messages come from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, msg_ts timestamp, "
                  "msg_key binary, value binary")


def kafka_source(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 min_partitions: int | None = None, max_offsets_per_trigger: int | None = None,
                 **options: str) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka connector on the classpath).

    ``min_partitions`` lets Spark split large topic partitions into several tasks, which spreads
    the partitions that a hot message key makes much larger than the others.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select("topic", F.col("partition").alias("kafka_partition"),
                                F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("msg_ts"),
                                F.col("key").alias("msg_key"), "value")


def stored_files(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder and the name filter with which ``file_source`` streams the table at ``path``.

    A folder of part files is streamed whole; a single file is picked by its name from the folder it lies in.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return (path, None) if files.getFileStatus(place).isDirectory() else os.path.split(path)


def file_source(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, spread_to: int | None = None) -> DataFrame:
    """Stream stored messages from the Parquet files of ``folder`` (optionally only those whose
    name matches ``file_glob``); new files are picked up as they arrive.

    ``spread_to`` repartitions each micro-batch round-robin, for files that are few and large
    relative to the number of cores.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    return df.repartition(spread_to) if spread_to else df
