"""Stream scoring: messages in, decoded fields plus prediction out.

The stream is stateless: each micro-batch is decoded and scored by projections only, then
written to Spark's Parquet file sink (exactly once: its commit log and the checkpoint agree on
which batches are done) or handed to a ``foreachBatch`` function such as the JDBC sink, which
carries the batch id as a column so readers can deduplicate a replayed batch. Progress is
checkpointed, so a restart resumes after the last committed batch.

The pipeline and model are loaded once when the query starts; every micro-batch reuses them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabscore.plans import scoring
from tabscore.sources import messages as msg_sources, sinks

BATCH_ID = "batch_id"


def jdbc_sink(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer appending each batch, with its id, to a JDBC table.

    A batch replayed after a failure between the write and the checkpoint commit is appended
    again under the same batch id, so readers deduplicate on (batch id, position).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.jdbc_append(batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")), url, table, properties)
    return write


def start_scoring(messages: DataFrame, fields: list[tuple[int, str, str]], pipeline_path: str,
                  logistic_path: str, checkpoint: str, sink_path: str | None = None,
                  batch_sink: Callable[[DataFrame, int], None] | None = None, available_now: bool = False,
                  processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start scoring a streaming message DataFrame with progress in ``checkpoint``.

    With ``sink_path`` the rows go to Spark's Parquet file sink, which commits each micro-batch
    through its own log together with the checkpoint: a restart neither loses nor repeats a
    committed batch, and readers of the folder see only committed files. With ``batch_sink`` each
    micro-batch is handed to that function (for example ``jdbc_sink``). ``available_now``
    processes what is there and stops; otherwise micro-batches run back to back (or every
    ``processing_time``) until stopped.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    if (sink_path is None) == (batch_sink is None):
        raise ValueError("give exactly one of sink_path and batch_sink")
    pipeline, model = scoring.load_models(pipeline_path, logistic_path)
    scored = scoring.score_messages(pipeline, model, messages, fields)
    writer = scored.writeStream.option("checkpointLocation", checkpoint)
    if sink_path is not None:
        writer = writer.format("parquet").option("path", sink_path).outputMode("append")
    else:
        writer = writer.foreachBatch(batch_sink)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_folder_sink(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def kafka_messages(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    return msg_sources.kafka_source(spark, servers, topic, **options)
