"""Ranked search for texts by their words, over compressed lists of which bounds leave most unread."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.ranking import FOUND, Best, search_parts
from tabscore.llm.tables import saved
from tabscore.llm.words import ALPHANUMERIC, find_words, ranges, slices
from tabscore.session import fresh_dir

#: Documents in a block of a term's list; a block has one bound and is decompressed as a whole.
BLOCK = 64
#: A part of the index, which is one row, is closed once it has so many entries. A longer document is a part of its own.
PART_ENTRIES = 1 << 20
#: Distinct terms of queries that are searched together; every task gets them.
QUERY_TERMS = 1 << 18
_COLUMNS = ("ids", "damping", "terms", "first_block", "first_doc", "count", "bound", "width", "data")
_INDEX = "part long, " + ", ".join(f"{c} binary" for c in _COLUMNS)
_TYPES = (np.int64, np.int64, np.uint64, np.int32, np.int32, np.uint8, np.int32, np.uint8, np.uint8)


@dataclass
class LexicalIndex:
    """A saved index with the number of documents that have terms, and of all their terms."""

    parts: DataFrame
    documents: int
    terms: int


def _strength(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """How much a term's occurrences say about a document, up to a million: more add less, and less in long texts."""
    return 1_000_000_000 * count // (1000 * count + 12 * damping)


def _entries(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, text and number of occurrences, for each distinct term of each text, and the length of each text in terms."""
    found = find_words(text, ALPHANUMERIC, lower=True)
    hashes = found.hashes()
    order = np.argsort(hashes, kind="stable")
    term, doc = hashes[order], found.text_of[order]
    start = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1]))) if len(term) else order
    return term[start], doc[start], np.diff(np.append(start, len(term))), found.counts


def _pack(values: np.ndarray, width: np.ndarray) -> np.ndarray:
    """``values`` as little-endian numbers of ``width`` bytes each."""
    end = np.cumsum(width)
    data = np.zeros(int(end[-1]) if len(end) else 0, dtype=np.uint8)
    for byte in range(4):
        some = np.flatnonzero(width > byte)
        data[end[some] - width[some] + byte] = (values[some] >> 8 * byte) & 255
    return data


def _unpack(data: np.ndarray, start: np.ndarray, width: np.ndarray) -> np.ndarray:
    values = data[start].astype(np.int64)
    for byte in range(1, int(width.max(initial=1))):
        some = np.flatnonzero(width > byte)
        values[some] |= data[start[some] + byte].astype(np.int64) << 8 * byte
    return values


def _width(values: np.ndarray) -> np.ndarray:
    """Bytes that each value needs."""
    return 1 + (values >> 8 > 0).astype(np.int64) + (values >> 16 > 0) + (values >> 24 > 0)


def _part(ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, doc: np.ndarray, count: np.ndarray, documents: int, terms: int) -> list[np.ndarray]:
    by_id = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), dtype=np.int64)
    place[by_id] = np.arange(len(ids))
    ids, damping = ids[by_id], 75 + 25 * lengths[by_id] * documents // terms
    doc = place[doc]
    order = np.lexsort((doc, term))
    term, doc, count = term[order], doc[order], count[order]
    first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
    size = np.diff(np.append(first, len(term)))
    within = np.arange(len(term)) - np.repeat(first, size)
    start = np.flatnonzero(within % BLOCK == 0)
    blocks = np.diff(np.append(start, len(term)))
    gap = np.append(0, np.diff(doc))
    gap[start] = 0
    width = np.stack([np.maximum.reduceat(_width(x), start) for x in (gap, count)])
    # the gaps of a block come first, then its counts
    values = np.empty(2 * len(term), dtype=np.int64)
    at = np.arange(len(term)) + np.repeat(start, blocks)
    values[at], values[at + np.repeat(blocks, blocks)] = gap, count
    data = _pack(values, np.repeat(width.T.reshape(-1), np.repeat(blocks, 2)))
    first_block = np.append(0, np.cumsum(-(-size // BLOCK)))
    bound = np.maximum.reduceat(_strength(count, damping[doc]), start)
    return [ids, damping, term[first], first_block, doc[start], blocks, bound, width[0] + 16 * width[1], data]


def _index(batches: Iterator[pa.RecordBatch], documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    waiting, texts, entries, part = [], 0, 0, TaskContext.get().partitionId() << 32

    def row() -> pa.RecordBatch:
        nonlocal part, texts, entries
        part += 1
        found = _part(*(np.concatenate(x) for x in zip(*waiting)), documents, terms)
        waiting.clear()
        texts = entries = 0
        return pa.RecordBatch.from_arrays([pa.array([part]), *(pa.array([x.astype(t).tobytes()], pa.binary()) for x, t in zip(found, _TYPES))], names=["part", *_COLUMNS])

    for batch in filter(len, batches):
        ids, text = batch.column("id").to_numpy(), batch.column("text")
        for low, high in slices(text):
            term, doc, count, lengths = _entries(text.slice(low, high - low))
            if len(term):
                waiting.append((ids[low:high], lengths, term, doc + texts, count))
                texts, entries = texts + high - low, entries + len(term)
            if entries >= PART_ENTRIES:
                yield row()
    if waiting:
        yield row()


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        text = batch.column("text")
        counts = np.concatenate([find_words(text.slice(low, high - low), ALPHANUMERIC).counts for low, high in slices(text)])
        yield pa.RecordBatch.from_arrays([pa.array([int((counts > 0).sum())]), pa.array([int(counts.sum())])], names=["documents", "terms"])


def index_texts(docs: DataFrame, id: str = "doc_id", text: str = "text") -> LexicalIndex:
    """Save an index of the whole texts of all documents with an ``id`` (long).

    Terms are runs of digits, ASCII letters (A-Z in lower case) and characters beyond ASCII; they are told apart by
    64-bit hashes. Each row is a part of the index, with about a million entries (a document and one of its terms).
    A term's entries are in blocks, each compressed and with the highest strength of the term in it. Texts are read
    twice: for their mean length, which strengths depend on, and for their terms. Nothing is shuffled. Null and blank
    texts have no terms and are never found. A task's memory grows with the longest text, by some 25 times its size.
    """
    rows = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    count = rows.select("text").mapInArrow(_lengths, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    documents, terms = (int(n or 0) for n in count)
    return LexicalIndex(saved(rows.mapInArrow(lambda batches: _index(batches, documents, max(1, terms)), _INDEX), "lexical-index"), documents, terms)


class _Lists:
    """One part of the index, and what it holds of some terms."""

    def __init__(self, row: dict, terms: np.ndarray):
        for name, kind in zip(_COLUMNS, _TYPES):
            setattr(self, name, np.frombuffer(row[name].as_buffer(), kind))
        self.count = self.count.astype(np.int64)
        self.widths = self.width & 15, self.width >> 4
        size = self.count * (self.widths[0] + self.widths[1])
        self.start = np.cumsum(size) - size
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = self.terms[place] == terms
        self.blocks = np.where(held, self.first_block[place], 0), np.where(held, self.first_block[place + 1], 0)
        self.top = np.where(held, np.maximum.reduceat(self.bound, self.first_block[:-1])[place], 0).astype(np.int64)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decompress blocks: for each entry its place in ``blocks``, its document and the term's strength there."""
        count = self.count[blocks]
        which, place = ranges(np.zeros(len(blocks), np.int64), count)
        values = []
        start = self.start[blocks]
        for width in self.widths:
            width = width[blocks].astype(np.int64)
            values.append(_unpack(self.data, start[which] + place * width[which], width[which]))
            start = start + count * width
        total = np.cumsum(values[0])
        first = np.cumsum(count) - count
        # the first gap of a block is zero
        doc = total - np.repeat(total[first], count) + self.first_doc[blocks][which]
        return which, doc, _strength(values[1], self.damping[doc])

    def search(self, terms: np.ndarray, weight: np.ndarray, floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score of at least ``floor``, and their scores.

        Lists are taken by falling bound. The first are essential: a document in none of them can't reach ``floor``.
        Only theirs are read in full. The bounds of the others' blocks then rule out documents, and of the blocks only
        those are decompressed that hold a document still in question.
        """
        top = weight * self.top[terms]
        order = np.argsort(-top, kind="stable")[:np.count_nonzero(top)]
        terms, weight, top = terms[order], weight[order], top[order]
        low, high = (x[terms].astype(np.int64) for x in self.blocks)
        rest = np.cumsum(top[::-1])[::-1]
        essential = int(np.count_nonzero(rest >= floor))
        if floor <= 1 and k:
            # no bound yet: the strongest lists that hold k documents give one
            enough = 1 + int(np.searchsorted(np.cumsum((high - low) * BLOCK), 4 * k))
            if enough < essential:
                scores = np.sort(self._scores(low, high, weight, enough, floor)[1])
                if len(scores) >= k:
                    return self.search(terms, weight, int(scores[-k]), 0)
        return self._scores(low, high, weight, essential, floor)

    def _scores(self, low: np.ndarray, high: np.ndarray, weight: np.ndarray, essential: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        lists, blocks = ranges(low[:essential], high[:essential] - low[:essential])
        which, doc, strength = self.read(blocks)
        # sums stay below 2^53, so doubles are exact
        score = np.bincount(doc, strength * weight[lists[which]], len(self.ids))
        doc = np.flatnonzero(score)
        score = score[doc].astype(np.int64)
        holding = np.empty((len(low) - essential, len(doc)), dtype=np.int64)
        bounds = np.zeros_like(holding)
        for i in range(len(holding)):
            at = low[essential + i] + np.searchsorted(self.first_doc[low[essential + i]:high[essential + i]], doc, side="right") - 1
            holding[i] = at
            bounds[i] = np.where(at >= low[essential + i], self.bound[at], 0) * weight[essential + i]
        limit = score + bounds.sum(axis=0)
        left = np.flatnonzero(limit >= floor)
        for i in range(len(holding)):
            if not len(left):
                break
            asked = left[bounds[i, left] > 0]
            if len(asked):
                blocks = np.unique(holding[i, asked])
                _, found, strength = self.read(blocks)
                at = np.minimum(np.searchsorted(found, doc[asked]), len(found) - 1)
                gain = np.where(found[at] == doc[asked], strength[at], 0) * weight[essential + i]
                score[asked] += gain
                limit[asked] += gain - bounds[i, asked]
                left = left[limit[left] >= floor]
        left = left[score[left] >= max(floor, 1)]
        return doc[left], score[left]


def _frequencies(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(terms), dtype=np.int64)
    for batch in batches:
        for term, first, count in zip(*(batch.column(c) for c in ("terms", "first_block", "count"))):
            known = np.frombuffer(term.as_buffer(), np.uint64)
            held = np.add.reduceat(np.frombuffer(count.as_buffer(), np.uint8).astype(np.int64), np.frombuffer(first.as_buffer(), np.int32)[:-1])
            at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            total += np.where(known[at] == terms, held[at], 0)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])


def _search(batches: Iterator[pa.RecordBatch], terms: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], floors: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    best = Best(floors, k)
    for batch in batches:
        for row in range(len(batch)):
            lists = _Lists({c: batch.column(c)[row] for c in _COLUMNS}, terms)
            for query, (own, weight) in enumerate(queries):
                docs, scores = lists.search(own, weight, int(best.floors[query]), k)
                best.add(query, lists.ids[docs], scores)
    yield best.batch()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        text = batch.column("text")
        for low, high in slices(text):
            term, doc, count, _ = _entries(text.slice(low, high - low))
            row = batch.column("row").slice(low, high - low)
            yield pa.RecordBatch.from_arrays([row.take(pa.array(doc)), pa.array(term.view(np.int64)), pa.array(count)], names=["row", "term", "n"])


def rank_texts(index: LexicalIndex, queries: DataFrame, id: str = "item_id", text: str = "text", k: int = 20) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` documents with the highest scores above 0 for each query.

    A document's score sums its terms' strengths, weighted by the terms' rarity and their number in the query. All
    numbers are whole, so results don't depend on the order of work. Equal scores rank by rising id; ids may repeat.
    If there are fewer than ``k`` documents, all are listed; queries without terms, or whose terms occur nowhere, have
    no rows. Queries are searched together up to ``QUERY_TERMS`` terms, and each such group passes over the index.
    """
    spark = queries.sparkSession
    rows = saved(queries.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("query_id"), F.col(text).cast("string").alias("text")), "queries")
    terms = saved(rows.select("row", "text").mapInArrow(_query_terms, "row long, term long, n long"), "query-terms")
    groups = math.ceil(terms.count() / QUERY_TERMS)
    schema = rows.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).schema
    path = fresh_dir(spark, "ranked-texts")
    spark.createDataFrame([], schema).write.parquet(path)
    for group in range(groups):
        table = terms.where(F.pmod(F.xxhash64("row"), F.lit(groups)) == group).toArrow()
        if not len(table):
            continue
        wanted, own = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
        holding = np.zeros(len(wanted), dtype=np.int64)
        counted = index.parts.select("terms", "first_block", "count").mapInArrow(lambda batches: _frequencies(batches, wanted), "term long, n long")
        for r in counted.groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
            holding[r.term] = r.n
        rarity = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) if n else 0 for n in holding.tolist()], dtype=np.int64)
        order = np.argsort(table["row"].to_numpy(), kind="stable")
        row, first = np.unique(table["row"].to_numpy()[order], return_index=True)
        weight = rarity[own] * table["n"].to_numpy()
        asked = [(own[o], weight[o]) for o in np.split(order, first[1:])]
        search = lambda parts, floors: parts.mapInArrow(lambda batches: _search(batches, wanted, asked, floors, k), FOUND)
        found = search_parts(index.parts, search, np.ones(len(asked), dtype=np.int64), k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(row), dtype=np.int32), "row": row})).join(rows.select("row", "query_id"), "row")
        found.join(names, "query").select("query_id", "rank", "id", "score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
