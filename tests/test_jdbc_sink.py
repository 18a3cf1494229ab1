"""The JDBC sink, against an in-memory Derby database that lives inside the Spark JVM only."""

from __future__ import annotations

import uuid

from tabscore.plans import inputs, training
from tabscore.session import fresh_dir
from tabscore.sources import messages as msg_sources
from tabscore.streaming import scoring as ss

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_stream_appends_every_message_once(spark, sf0001):
    t = training.trained_models(spark, sf0001)
    url = f"jdbc:derby:memory:sink{uuid.uuid4().hex[:8]};create=true"
    stream = msg_sources.file_source(spark, sf0001, "txn_messages.parquet")
    checkpoint = fresh_dir(spark, "jdbc_checkpoint")
    q = ss.start_scoring(stream, inputs.fields(spark, sf0001), t.pipeline_path, t.logistic_path, checkpoint,
                         batch_sink=ss.jdbc_sink(url, "SCORES", DERBY), available_now=True)
    ss.run_until_done(q)
    sink = spark.read.jdbc(url, "SCORES", properties={**DERBY, "pushDownPredicate": "false"})
    n = inputs.messages(spark, sf0001).count()
    assert sink.count() == n
    assert sink.select("topic", "kafka_partition", "kafka_offset").distinct().count() == n
    assert {"prediction", "corrupt", "batch_id"} <= {c.lower() for c in sink.columns}
