"""Stream scoring: restart from the checkpoint adds nothing, and stream equals batch."""

from __future__ import annotations

import os

from tabscore.sources import tables
from tabscore.streaming import jobs


def test_restart_neither_loses_nor_repeats(spark, sf0001):
    r = jobs.stream_restart_check(spark, sf0001).first()
    assert r.messages == r.sink_rows_first == r.sink_rows_after_restart


def test_stream_equals_batch(spark, sf0001):
    r = jobs.stream_batch_parity(spark, sf0001).first()
    assert r.stream_rows == r.batch_rows and r.rows_differing == 0


def test_every_part_file_of_a_folder_is_scored(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "txn_messages.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    messages = tables.read_table(spark, sf0001, tables.MESSAGES)
    messages.repartition(5).write.parquet(tables.table_path(str(tmp_path), tables.MESSAGES))
    r = jobs.stream_batch_parity(spark, str(tmp_path)).first()
    assert r.stream_rows == r.batch_rows == messages.count() and r.rows_differing == 0
