"""Top-k searches over an index whose parts are searched apart: lists merge, and early results spare later work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscore.llm.tables import saved

FOUND = "query int, id long, score long"


class Best:
    """The ``k`` highest scores of each query so far, equal scores by rising id, and the score that gets one in."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.floors = k, floors.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in floors]

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            known_ids, known_scores = self.found[query]
            ids, scores = np.concatenate([known_ids, ids]), np.concatenate([known_scores, scores])
            order = np.lexsort((ids, -scores))[:self.k]
            self.found[query] = ids[order], scores[order]
            if len(order) == self.k:
                self.floors[query] = max(self.floors[query], scores[order[-1]])

    def batch(self) -> pa.RecordBatch:
        ids, scores = (np.concatenate([f[i] for f in self.found] or [np.zeros(0, np.int64)]) for i in range(2))
        query = np.repeat(np.arange(len(self.found), dtype=np.int32), [len(f[0]) for f in self.found])
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["query", "id", "score"])


def top(found: DataFrame, k: int) -> DataFrame:
    """Add ``rank`` (from 1) and keep the ``k`` best rows of each ``query``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_parts(index: DataFrame, search: Callable[[DataFrame, np.ndarray], DataFrame], floors: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best rows of each query over all of ``index``, a saved table with a number ``part`` in each row.

    ``search`` takes some rows of the index and the least score of interest for each query. A sixteenth of the parts
    comes first. Every task over the others then begins with the ``k``-th score found there, so that it skips more and
    returns few rows, however many tasks there are. Both together cover every part.
    """
    early = F.pmod(F.xxhash64("part"), F.lit(16)) == 0
    first = saved(top(search(index.where(early), floors), k).drop("rank"), "early-results")
    floors = floors.copy()
    for row in first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k).toLocalIterator():
        floors[row.query] = max(floors[row.query], row.least)
    return top(first.union(search(index.where(~early), floors)), k)
