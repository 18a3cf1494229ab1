"""Finding passages of benchmark items in documents by a prefix-filtered join of word windows."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.llm.tables import without
from tabscore.llm.words import ALPHANUMERIC, Words, find_words, inside_texts, ranges, slices, windows

#: Benchmark text indexed at a time. A larger benchmark is searched in several such blocks, each over all documents.
BLOCK_BYTES = 16 << 20

_SPANS = "array<struct<start:int,end:int>>"


class _Keys:
    """A sorted set of hashes that tells quickly which of many values it holds."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.values & np.uint64(len(self.seen) - 1)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` that are keys, and the numbers of these keys."""
        at = np.flatnonzero(self.seen[values & np.uint64(len(self.seen) - 1)])
        key = np.searchsorted(self.values, values[at]).clip(0, len(self.values) - 1)
        same = self.values[key] == values[at]
        return at[same], key[same]


@dataclass
class _Group:
    """Item windows that are found by shingles of ``size`` words."""

    size: int
    keys: _Keys
    frequency: np.ndarray


class ItemWindows:
    """All windows of a block of benchmark items, each filed under its rarest shingle."""

    def __init__(self, item_ids: list[str], texts: pa.Array, window: int, shingle: int):
        found = find_words(texts, ALPHANUMERIC, lower=True)
        hashes, counts = found.hashes(), found.counts
        lengths = np.minimum(counts, window)
        item, start = ranges(found.first[:-1], np.where(counts > 0, counts - lengths + 1, 0))
        length = lengths[item]
        column = np.arange(window)
        words = hashes[np.minimum(start[:, None] + column, max(len(hashes) - 1, 0))] if len(start) else np.zeros((0, window), np.uint64)
        words = np.where(column < length[:, None], words, 0).astype(np.uint64)
        self.words, same = np.unique(words, axis=0, return_inverse=True) if len(words) else (words, np.zeros(0, int))
        same = same.reshape(-1)
        self.lengths = np.zeros(len(self.words), dtype=np.int64)
        self.lengths[same] = length
        pairs = np.unique(np.stack([same, item], axis=1), axis=0) if len(same) else np.zeros((0, 2), int)
        self.items = pairs[:, 1]
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(self.words) + 1))
        self.item_ids = np.array(item_ids, dtype=object)
        self.groups = []
        for size in sorted({min(shingle, int(n)) for n in set(self.lengths.tolist())}):
            keys = _Keys(np.concatenate([self._shingles(w, size)[0] for w in self._of(size, shingle)]))
            self.groups.append(_Group(size, keys, np.zeros(len(keys.values), dtype=np.int64)))
        self.shingle = shingle

    def _of(self, size: int, shingle: int) -> np.ndarray:
        return np.flatnonzero(np.minimum(self.lengths, shingle) == size)

    def _shingles(self, window: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        values = windows(self.words[window, :self.lengths[window]], size)
        return values, np.arange(len(values))

    def file(self) -> None:
        """Choose for each window its shingle with the lowest document frequency, as counted into the groups."""
        self.filed = []
        for group in self.groups:
            own = self._of(group.size, self.shingle)
            key, offset = np.zeros((2, len(own)), dtype=np.int64)
            for i, window in enumerate(own):
                numbers = np.searchsorted(group.keys.values, self._shingles(window, group.size)[0])
                offset[i] = group.frequency[numbers].argmin()
                key[i] = numbers[offset[i]]
            order = np.argsort(key, kind="stable")
            chosen, first = np.unique(key[order], return_index=True)
            self.filed.append((group.size, _Keys(group.keys.values[chosen]), np.append(first, len(own)), own[order], offset[order]))

    def find(self, found: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start words and numbers of all windows that occur in the texts."""
        starts, numbers = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        text_of = found.text_of
        for size, keys, first, window, offset in self.filed:
            at, key = keys.find(windows(hashes, size))
            hit, entry = ranges(first[key], first[key + 1] - first[key])
            start, number = at[hit] - offset[entry], window[entry]
            text = text_of[at[hit]]
            fits = (start >= found.first[text]) & (start + self.lengths[number] <= found.first[text + 1])
            start, number = start[fits], number[fits]
            for i in range(self.words.shape[1]):
                same = i >= self.lengths[number]
                same |= hashes[np.minimum(start + i, len(hashes) - 1)] == self.words[number, i]
                start, number = start[same], number[same]
            starts.append(start)
            numbers.append(number)
        return np.concatenate(starts), np.concatenate(numbers)


def _scan(text: pa.Array, index: ItemWindows) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, covered spans of words and found items of each text."""
    found = find_words(text, ALPHANUMERIC, lower=True)
    start, number = index.find(found, found.hashes())
    change = np.zeros(found.first[-1] + 1, dtype=np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + index.lengths[number], -1)
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edge = np.zeros(len(covered) - 1, dtype=bool)
    edge[found.first] = True
    low = np.flatnonzero(covered[1:] & (edge | ~covered[:-1]))
    high = np.flatnonzero(covered[:-1] & (edge | ~covered[1:]))
    first = np.searchsorted(low, found.first)
    base = np.repeat(found.first[:-1], np.diff(first))
    spans = pa.StructArray.from_arrays([pa.array(low - base, pa.int32()), pa.array(high - base, pa.int32())], ["start", "end"])
    hit, entry = ranges(index.first_item[number], np.diff(index.first_item)[number])
    text_of = found.text_of
    pairs = np.unique(text_of[start[hit]] * len(index.item_ids) + index.items[entry])
    items = pa.array(index.item_ids[pairs % len(index.item_ids)], pa.string())
    item_first = np.searchsorted(pairs // len(index.item_ids), np.arange(len(text) + 1))
    return (pa.array(found.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans),
            pa.ListArray.from_arrays(pa.array(item_first, pa.int32()), items))


def _document_frequency(docs: DataFrame, index: ItemWindows) -> None:
    """Count in how many documents each item shingle occurs; at most one row per task and shingle is shuffled."""
    groups = index.groups

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(g.keys.values), dtype=np.int64) for g in groups]
        for batch in batches:
            for low, high in slices(batch.column(0)):
                found = find_words(batch.column(0).slice(low, high - low), ALPHANUMERIC, lower=True)
                hashes, text_of = found.hashes(), found.text_of
                for group, total in zip(groups, totals):
                    values = windows(hashes, group.size)
                    at, key = group.keys.find(values)
                    inside = inside_texts(found.first, group.size, len(values))[at]
                    once = np.unique(text_of[at[inside]] * len(total) + key[inside])
                    np.add.at(total, once % len(total), 1)
        for number, total in enumerate(totals):
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), number), pa.int32()), pa.array(seen), pa.array(total[seen])],
                                             names=["group", "key", "n"])

    counted = docs.select("text").mapInArrow(count, "group int, key long, n long")
    for row in counted.groupBy("group", "key").agg(F.sum("n").alias("n")).collect():
        groups[row["group"]].frequency[row["key"]] = row["n"]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 3,
                            keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Locate every window of ``window`` consecutive item words in the whole text of every document.

    Words are runs of digits, letters and characters beyond ASCII, in lower case. An item with fewer words is one
    window; one without words has none. Each window is filed under the shingle of it that the fewest documents
    contain. A document joins a window where it has this shingle, if the window then lies within the document, and
    all words are compared.

    Adds ``n_words``, ``hits`` (covered spans of word numbers, end exclusive) and ``items`` (ids, as strings, of the
    items found, each once and in order) to the columns ``keep`` (default: all). Rows stay in place: nothing is shuffled but the counts of
    item shingles. Null and empty texts have no words; repeated rows and null ids are treated like any others.
    """
    docs = without(docs, "n_words", "hits", "items")
    keep = [c for c in docs.columns if keep is None or c in keep]
    sized = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"),
                             F.col("text").cast("string").alias("text"))
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    marked = docs.select(*keep, F.col("text").cast("string").alias("_text"), F.lit(0).cast("long").alias("n_words"),
                         F.array().cast(_SPANS).alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        table = sized.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = pa.concat_arrays(table["text"].chunks) if len(table) else pa.array([], pa.string())
        index = ItemWindows(table["item_id"].to_pylist(), texts, window, shingle)
        _document_frequency(docs, index)
        index.file()
        marked = marked.mapInArrow(_marker(index), marked.schema)
        marked = marked.withColumn("items", F.array_sort(F.array_distinct("items")))
    return marked.drop("_text")


def _marker(index: ItemWindows):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            text = batch.column(names.index("_text"))
            for low, high in slices(text):
                part = batch.slice(low, high - low)
                counts, hits, items = _scan(part.column(names.index("_text")), index)
                columns = dict(zip(names, part.columns))
                if len(columns["hits"].flatten()) or len(columns["items"].flatten()):
                    hits = pa.array([_union(a + b) for a, b in zip(columns["hits"].to_pylist(), hits.to_pylist())], hits.type)
                    items = pa.array([a + b for a, b in zip(columns["items"].to_pylist(), items.to_pylist())], items.type)
                columns |= {"n_words": counts, "hits": hits, "items": items}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)
    return mark


def _union(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def hit_words() -> F.Column:
    """Number of words inside ``hits``."""
    return F.aggregate("hits", F.lit(0).cast(T.LongType()), lambda n, s: n + s["end"] - s["start"])
