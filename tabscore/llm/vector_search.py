"""Exact search for the vectors with the highest inner products, by blocks whose bounds rule most of them out."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.ranking import FOUND, Best, search_parts
from tabscore.llm.tables import saved
from tabscore.session import fresh_dir

#: Vectors in a block, which has one bound, and in a part of the index, which has one row.
BLOCK, PART = 64, 16_384
#: Numbers in the vectors of queries that are searched together: 32 MiB at most are sent to every task.
QUERY_NUMBERS = 4 << 20
#: Whole components beyond this are left out: their products might not fit 64 bits.
LARGEST = 1 << 26
_INDEX = "part long, size int, ids binary, vectors binary, high binary, low binary"


def _usable(vectors: DataFrame, id: str, vector: str, scale: float) -> DataFrame:
    """``id`` and the whole ``vector`` of all rows that have both, without null, NaN or infinite components."""
    whole = F.transform(F.col(vector), lambda x: F.when(F.abs(x.cast("double") * scale) < LARGEST, F.floor(x.cast("double") * scale)).cast("int"))
    rows = vectors.select(F.col(id).cast("long").alias("id"), whole.alias("vector"))
    return rows.where("id is not null and size(vector) > 0 and forall(vector, x -> x is not null)")


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, as one matrix for each length that vectors have."""
    lists = batch.column("vector")
    first = lists.offsets.to_numpy().astype(np.int64)
    first, size = first[:-1] - first[0], np.diff(first)
    ids, numbers = batch.column("id").to_numpy(), lists.flatten().to_numpy()
    for n in np.unique(size):
        rows = np.flatnonzero(size == n)
        yield ids[rows], numbers[first[rows][:, None] + np.arange(n)]


def _alike(matrix: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Cut rows into blocks of similar vectors: halve them where they differ most, again and again."""
    if len(rows) <= BLOCK:
        return [rows]
    column = matrix[rows, int(np.argmax(matrix[rows].var(axis=0)))]
    half = BLOCK * math.ceil(len(rows) / BLOCK / 2)
    order = np.argpartition(column, half)
    return _alike(matrix, rows[order[:half]]) + _alike(matrix, rows[order[half:]])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    part = TaskContext.get().partitionId() << 32

    def row(n: int) -> pa.RecordBatch:
        nonlocal part
        part += 1
        ids, matrix = (np.concatenate(x) for x in zip(*waiting.pop(n)))
        blocks = _alike(matrix, np.arange(len(ids)))
        order, start = np.concatenate(blocks), np.cumsum([0, *map(len, blocks[:-1])])
        matrix = matrix[order]
        data = (ids[order], matrix, np.maximum.reduceat(matrix, start), np.minimum.reduceat(matrix, start))
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([n], pa.int32()), *(pa.array([x.tobytes()]) for x in data)],
                                          names=["part", "size", "ids", "vectors", "high", "low"])

    for batch in filter(len, batches):
        for ids, matrix in _matrices(batch):
            n = matrix.shape[1]
            waiting.setdefault(n, []).append((ids, matrix))
            if sum(len(x) for x, _ in waiting[n]) >= PART:
                yield row(n)
    for n in list(waiting):
        yield row(n)


def index_vectors(vectors: DataFrame, id: str, vector: str, scale: float = 64.0) -> DataFrame:
    """Save an index of all vectors, their components multiplied by ``scale`` and rounded down.

    Each row is a part: about 16,384 vectors in blocks of 64 similar ones, and each component's highest and lowest
    value in every block. Rows without id, and vectors that are null or empty or hold a null, NaN or infinite
    component, aren't indexed.
    """
    return saved(_usable(vectors, id, vector, scale).mapInArrow(_index, _INDEX), "vector-index")


def _exact(size: int, left: np.ndarray, right: np.ndarray) -> type:
    """The fastest number type in which inner products of the two are exact."""
    most = size * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def _search(batches: Iterator[pa.RecordBatch], queries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], floors: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """``queries`` has, for each length of vector, the numbers, ids and vectors of the queries."""
    best = Best(floors, k)
    for batch in batches:
        for size, *data in zip(batch.column("size").to_pylist(), *(batch.column(c) for c in ("ids", "vectors", "high", "low"))):
            if size not in queries:
                continue
            ids = np.frombuffer(data[0].as_buffer(), np.int64)
            vectors, high, low = (np.frombuffer(x.as_buffer(), np.int32).reshape(-1, size) for x in data[1:])
            number, own, wanted = queries[size]
            kind = _exact(size, wanted, vectors)
            vectors, high, low = vectors.astype(kind), high.astype(kind), low.astype(kind)
            for at in range(0, len(number), 2048):
                _search_part(best, number[at:at + 2048], own[at:at + 2048], wanted[at:at + 2048].astype(kind), ids, vectors, high, low)
    yield best.batch()


def _search_part(best: Best, number: np.ndarray, own: np.ndarray, wanted: np.ndarray, ids: np.ndarray, vectors: np.ndarray, high: np.ndarray, low: np.ndarray) -> None:
    """Score the blocks of a part from each query's most promising one on, in steps that double, while bounds allow."""
    bound = np.maximum(wanted, 0) @ high.T + np.minimum(wanted, 0) @ low.T
    place = np.argsort(np.argsort(-bound, axis=1), axis=1)
    done, step = 0, 1
    # all but the last block of a part may be a little smaller than BLOCK only if vectors ran out
    starts = np.append(np.arange(0, len(ids), BLOCK), len(ids))
    while done < len(high):
        now = (place >= done) & (place < done + step) & (bound >= best.floors[number][:, None])
        if not (now | (place >= done + step) & (bound >= best.floors[number][:, None])).any():
            break
        which, rows, scores = [], [], []
        for block in np.flatnonzero(now.any(axis=0)):
            asking = np.flatnonzero(now[:, block])
            low_row, high_row = starts[block], starts[block + 1]
            score = wanted[asking] @ vectors[low_row:high_row].T
            query, row = np.nonzero((score >= best.floors[number[asking]][:, None]) & (ids[low_row:high_row] != own[asking][:, None]))
            which.append(asking[query])
            rows.append(row + low_row)
            scores.append(score[query, row])
        if which:
            which, rows, scores = map(np.concatenate, (which, rows, scores))
            order = np.argsort(which, kind="stable")
            some, start = np.unique(which[order], return_index=True)
            for query, found in zip(some, np.split(order, start[1:])):
                best.add(number[query], ids[rows[found]], scores[found].astype(np.int64))
        done, step = done + step, 2 * step


def nearest_vectors(index: DataFrame, queries: DataFrame, id: str, vector: str, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` indexed vectors with the highest inner products.

    Equal scores rank by rising id. Vectors under the query's own id aren't its candidates, nor are vectors of another
    length. If there are fewer than ``k``, all are listed. Queries that couldn't be indexed have no rows; one that
    occurs several times has its rows as often. Queries are taken together as far as their vectors hold
    ``QUERY_NUMBERS`` numbers, and each such group is a search of its own over the whole index.
    """
    spark = queries.sparkSession
    usable = saved(_usable(queries, id, vector, scale), "queries")
    groups = math.ceil((usable.agg(F.sum(F.size("vector"))).first()[0] or 0) / QUERY_NUMBERS)
    path = fresh_dir(spark, "nearest-vectors")
    schema = "query_id long, rank int, id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for group in range(groups):
        table = usable.where(F.pmod(F.xxhash64("id", "vector"), F.lit(groups)) == group).toArrow()
        matrices, ids = {}, []
        for batch in filter(len, table.to_batches()):
            for own, matrix in _matrices(batch):
                matrices.setdefault(matrix.shape[1], []).append((np.arange(len(own), dtype=np.int64) + sum(map(len, ids)), own, matrix))
                ids.append(own)
        if not ids:
            continue
        matrices = {n: tuple(map(np.concatenate, zip(*parts))) for n, parts in matrices.items()}
        search = lambda parts, floors: parts.mapInArrow(lambda batches: _search(batches, matrices, floors, k), FOUND)
        found = search_parts(index, search, np.full(sum(map(len, ids)), np.iinfo(np.int64).min // 2), k)
        names = spark.createDataFrame(pa.table({"query": np.arange(sum(map(len, ids)), dtype=np.int32), "query_id": np.concatenate(ids)}))
        found.join(names, "query").select("query_id", "rank", "id", "score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
