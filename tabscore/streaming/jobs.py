"""Stream scoring jobs over a data folder, with restart and batch-parity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.plans import inputs, scoring, training
from tabscore.session import fresh_dir
from tabscore.sources import messages as msg_sources, tables
from tabscore.streaming import scoring as ss

POSITION = scoring.POSITION


def score_stream_to_folder(spark: SparkSession, path: str, fields, pipeline_path: str, logistic_path: str,
                           sink_dir: str, checkpoint: str,
                           max_files_per_trigger: int = 1_000, spread_to: int | None = None) -> None:
    """Score every message of the table at ``path``, a file or a folder of part files, into ``sink_dir`` and stop.

    A backlog is worked off in batches of ``max_files_per_trigger`` files. Messages are shuffled only if ``spread_to``
    asks for it, which helps with fewer files than cores.
    """
    stream = msg_sources.file_source(spark, *msg_sources.stored_files(spark, path), max_files_per_trigger, spread_to)
    q = ss.start_scoring(stream, fields, pipeline_path, logistic_path, checkpoint, sink_path=sink_dir,
                         available_now=True)
    ss.run_until_done(q)


def _stream_once(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    t = training.trained_models(spark, data_dir)
    sink_dir, checkpoint = fresh_dir(spark, "stream_sink"), fresh_dir(spark, "stream_checkpoint")
    score_stream_to_folder(spark, tables.table_path(data_dir, tables.MESSAGES), inputs.fields(spark, data_dir),
                           t.pipeline_path, t.logistic_path, sink_dir, checkpoint)
    return sink_dir, checkpoint


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream with the saved models into a sink folder; return the sink."""
    sink_dir, _ = _stream_once(spark, data_dir)
    return ss.read_folder_sink(spark, sink_dir).select(*scoring.SUMMARY)


def stream_restart_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run to the end, stop, restart from the checkpoint; the sink must hold each message once."""
    t = training.trained_models(spark, data_dir)
    fields = inputs.fields(spark, data_dir)
    sink_dir, checkpoint = _stream_once(spark, data_dir)
    first = ss.read_folder_sink(spark, sink_dir).count()
    score_stream_to_folder(spark, tables.table_path(data_dir, tables.MESSAGES), fields,
                           t.pipeline_path, t.logistic_path, sink_dir, checkpoint)
    sink = ss.read_folder_sink(spark, sink_dir)
    after = sink.count()
    repeated = sink.groupBy(*POSITION).count().where("count > 1").count()
    if repeated:
        raise AssertionError(f"{repeated} messages occur more than once in the sink")
    n = inputs.messages(spark, data_dir).count()
    return spark.createDataFrame([(n, first, after)],
                                 "messages bigint, sink_rows_first bigint, sink_rows_after_restart bigint")


def stream_batch_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stream and batch scoring of the same messages, row by row."""
    t = training.trained_models(spark, data_dir)
    sink_dir, _ = _stream_once(spark, data_dir)
    stream_rows = ss.read_folder_sink(spark, sink_dir)
    pipeline, lr = scoring.load_models(t.pipeline_path, t.logistic_path)
    batch_rows = scoring.score_messages(pipeline, lr, inputs.messages(spark, data_dir), inputs.fields(spark, data_dir))
    cols = [c for c in batch_rows.columns if c not in POSITION]
    s = stream_rows.select(*POSITION, F.struct(*cols).alias("s"), F.lit(1).alias("in_s"))
    b = batch_rows.select(*POSITION, F.struct(*cols).alias("b"), F.lit(1).alias("in_b"))
    j = s.join(b, on=POSITION, how="full_outer")
    differs = F.col("in_s").isNull() | F.col("in_b").isNull() | ~F.col("s").eqNullSafe(F.col("b"))
    return j.agg(F.count("in_s").alias("stream_rows"), F.count("in_b").alias("batch_rows"),
                 F.count_if(differs).alias("rows_differing"))
