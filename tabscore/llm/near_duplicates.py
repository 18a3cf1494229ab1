"""Joining documents whose word shingles have a high Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.graphs import connected
from tabscore.llm.tables import saved, with_totals, without
from tabscore.llm.words import NON_BLANK, find_words, inside_texts, mix, ranges, slices, windows

#: Texts compared in one task. Larger candidate groups are compared block by block.
BLOCK_TEXTS = 2_000
#: Places of candidates are broadcast up to this size; beyond it, texts and places are shuffled.
BROADCAST_BYTES = 16 << 20
#: Counters for the frequency of shingles, and how many of them are summed in one task. All tasks get 16 MiB of them.
COUNTERS, SEGMENT = 1 << 22, 1 << 16
#: Text that a task hashes and sorts at a time. This takes some 50 times as much memory, beside a heap that is full by then.
SORTED_BYTES = 1 << 19
_COUNTER = np.uint64(42)


def _shingles(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in rising order, one text after the other, and where each text's begin.

    A text with fewer words than a shingle, but not none, has its whole word sequence as the only one.
    """
    found = find_words(column, NON_BLANK, lower=True)
    hashes, text_of, counts = found.hashes(), found.text_of, found.counts
    values = windows(hashes, shingle)
    inside = inside_texts(found.first, shingle, len(values))
    parts, texts = [values[inside]], [text_of[:len(values)][inside]]
    for size in range(1, shingle):
        short = found.first[:-1][counts == size]
        if len(short):
            parts.append(windows(hashes, size)[short])
            texts.append(text_of[short])
    value, text = np.concatenate(parts), np.concatenate(texts)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def _overlap(size, percent: int):
    """Shingles that a set of ``size`` must share with any set linked to it."""
    return -(-size * percent // 100)


def _count(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of all shingles in a task's texts, by counter; a row for each segment of counters."""
    total = np.zeros(COUNTERS, dtype=np.uint32)
    for batch in batches:
        text = batch.column("text")
        for low, high in slices(text, SORTED_BYTES):
            np.add.at(total, (_shingles(text.slice(low, high - low), shingle)[0] >> _COUNTER).astype(np.int64), np.uint32(1))
    parts = np.minimum(total, 255, out=total).astype(np.uint8).reshape(-1, SEGMENT)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array([part.tobytes() for part in parts])], names=["segment", "counts"])


def _add(table: pa.Table) -> pa.Table:
    total = np.zeros(SEGMENT, dtype=np.int64)
    for part in table["counts"]:
        total += np.frombuffer(part.as_buffer(), np.uint8)
    return pa.table({"segment": table["segment"][:1], "counts": pa.array([np.minimum(total, (1 << 32) - 1).astype(np.uint32).tobytes()])})


def estimate_frequencies(texts: DataFrame, shingle: int) -> np.ndarray:
    """How often shingles occur in all of ``text``, by counter; a task adds 255 to each at most.

    The estimate only puts shingles in an order, rare ones first. Results don't depend on how good it is.
    """
    counts = np.zeros((COUNTERS // SEGMENT, SEGMENT), dtype=np.uint32)
    parts = texts.mapInArrow(lambda batches: _count(batches, shingle), "segment int, counts binary")
    for part in parts.groupBy("segment").applyInArrow(_add, "segment int, counts binary").toLocalIterator():
        counts[part.segment] = np.frombuffer(part.counts, np.uint32)
    return counts.reshape(-1)


def _prefixes(values: np.ndarray, first: np.ndarray, counts: np.ndarray, percent: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes by which linked texts meet, and how many each text has.

    The shingles of two linked texts, in the same order, differ in few places, so that somewhere near the front ``run``
    of them follow one another in both. The longer the run, the longer the prefix in which it must begin and end, and
    the fewer texts meet by chance. Texts too small for that meet by single shingles, as do those nearly as small.
    """
    size = np.diff(first)
    order = np.lexsort((counts[(values >> _COUNTER).astype(np.int64)], np.repeat(np.arange(len(size)), size)))
    values = values[order]
    least = run * (100 + percent) / (2 * (100 - (100 - percent) * run)) if run > 1 else 0
    parts, texts = [], []
    for n, some in ((1, size < (least * 100 / percent if run > 1 else np.inf)), (run, size >= least))[:1 if run == 1 else 2]:
        length = np.minimum(n * (100 - percent) * size // 100 + n, size) - n + 1
        which, at = ranges(first[:-1], np.where(some, np.maximum(length, 0), 0))
        hashes = values[at]
        for next in range(1, n):
            hashes = mix(hashes + values[at + next])
        parts.append(hashes)
        texts.append(which)
    texts = np.concatenate(texts)
    return np.concatenate(parts)[np.argsort(texts, kind="stable")], np.bincount(texts, minlength=len(size))


def _mark(batches: Iterator[pa.RecordBatch], shingle: int, percent: int, counts: np.ndarray, run: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        text = batch.column(names.index("text"))
        for low, high in slices(text, SORTED_BYTES):
            values, first = _shingles(text.slice(low, high - low), shingle)
            size = np.diff(first)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(7)))])
            same = mix(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64))
            prefix, length = _prefixes(values, first, counts, percent, run)
            offsets = np.concatenate([[0], np.cumsum(length)])
            columns = dict(zip(names, batch.slice(low, high - low).columns)) | {
                "n_shingles": pa.array(size, pa.int64()), "_set": pa.array(same.view(np.int64)),
                "_prefix": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(prefix.view(np.int64)))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some sets, the first set of its component, where sets with enough similarity are linked.

    An inverted index holds every set's shingles from rare to frequent. A set looks up its prefix and gets the sets
    that share one shingle of theirs. If these would cost more to compare than a longer prefix to look up, the prefix
    grows by a shingle and one more match is asked for, and so on. Sets that are connected already aren't compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), dtype=np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    token = rank[token]
    order = np.lexsort((token, owner))
    token = token[order]
    first = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(len(token)) - np.repeat(first[:-1], sizes)
    by_token = np.argsort(token, kind="stable")
    owners, places = owner[by_token], place[by_token]
    starts = np.searchsorted(token[by_token], np.arange(len(count) + 1))
    prefix = sizes - _overlap(sizes, percent) + 1
    component, marked = np.arange(n), np.zeros(len(count), dtype=bool)
    for i in range(1, n):
        own = token[first[i]:first[i + 1]]
        matches = 1
        while True:
            look = own[:prefix[i] + matches - 1]
            _, at = ranges(starts[look], starts[look + 1] - starts[look])
            near = owners[at]
            near = near[(near < i) & (places[at] < prefix[near] + matches - 1)]
            near, shared = np.unique(near, return_counts=True)
            near = near[(shared >= matches) & (component[near] != component[i])
                        & (100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i]))]
            if sizes[near].sum() <= 4 * len(at) or matches >= _overlap(sizes[i], percent) // 2:
                break
            matches *= 2
        marked[own] = True
        while len(near):
            some, near = near[:32], near[32:]
            which, at = ranges(first[some], sizes[some])
            common = np.bincount(which, marked[token[at]], len(some))
            linked = some[100 * common >= percent * (sizes[some] + sizes[i] - common)]
            for j in linked.tolist():
                one, other = sorted((component[i], component[j]))
                component[component == other] = one
            near = near[component[near] != component[i]]
        marked[own] = False
    return component


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link sorted rows with the same ``_token`` to the first of them.

    The first and the last token of a task may go on in the next one, so their first rows are returned with them.
    """
    token, hub, edge = None, None, []
    for batch in filter(len, batches):
        tokens, rows = batch.column("_token").to_numpy(), batch.column("_row").to_numpy()
        start = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        first = np.repeat(rows[start], np.diff(np.append(start, len(rows))))
        if token is None:
            edge.append((int(rows[0]), int(tokens[0])))
        elif tokens[0] == token:
            first[:start[1] if len(start) > 1 else None] = hub
        token, hub = tokens[-1], first[-1]
        linked = np.unique(np.stack([rows, first])[:, first != rows], axis=1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, linked), pa.nulls(linked.shape[1], pa.int64())], names=["a", "b", "token"])
    if token is not None:
        edge.append((int(hub), int(token)))
        yield pa.RecordBatch.from_arrays([pa.array([e[0] for e in edge]), pa.nulls(2, pa.int64()), pa.array([e[1] for e in edge])], names=["a", "b", "token"])


def _meeting(prefixes: DataFrame) -> DataFrame:
    """``node, component``: texts whose prefixes share a hash, directly or over others, are in one component.

    Hashes are sorted with their texts, so one that very many texts hold is spread over several tasks.
    """
    tokens = prefixes.select("_row", F.explode("_prefix").alias("_token"))
    found = saved(tokens.repartitionByRange("_token", "_row").sortWithinPartitions("_token", "_row").mapInArrow(_stars, "a long, b long, token long"), "candidates")
    ends = found.where("token is not null").select("a", "token")
    across = ends.join(ends.groupBy("token").agg(F.min("a").alias("b")), "token").select("a", "b")
    return connected(found.where("token is null").select("a", "b").union(across))


def join_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``is_first`` to every document.

    Two documents are linked if the distinct ``shingle``-word shingles of their whole texts (A-Z in lower case) have
    a Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` that links lead
    to, and ``is_first`` is true for one document of each component, that with the smallest id.

    Texts with equal shingles count as one until the end, so exact copies cost nothing. Prefixes of rare shingles bring
    texts that may be linked into a group, and each group is compared with prefixes that adapt to its contents. No pair
    is ever written down. Null, empty and blank texts have no shingles and are alone. Ids may repeat; rows without id
    come after all others, and a component of such rows has a null ``component_id``. A task's memory grows with the
    longest text, by some 25 times its size.
    """
    docs = without(docs, "n_shingles", "component_id", "is_first")
    # pairs of shingles keep chance meetings rare in any corpus; below this similarity no pair is sure to be shared
    run = 2 if 2 * (100 - percent) < 100 else 1
    counts = estimate_frequencies(docs.select(F.col("text").cast("string").alias("text")), shingle)
    rows = docs.withColumns({"text": F.col("text").cast("string"), "_row": F.monotonically_increasing_id(), "n_shingles": F.lit(0).cast("long"),
                             "_set": F.lit(0).cast("long"), "_prefix": F.array().cast("array<long>")})
    rows = saved(rows.mapInArrow(lambda batches: _mark(batches, shingle, percent, counts, run), rows.schema), "shingles")
    # texts without shingles are equal to nothing
    rows = rows.withColumn("_set", F.when(F.col("n_shingles") == 0, F.col("_row")).otherwise(F.col("_set")))
    first = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    sets = rows.groupBy("_set", "n_shingles").agg(F.min(first).alias("_first"), F.min("_row").alias("_row"))
    groups = saved(_meeting(rows.select("_row", "_prefix")).join(sets.select(F.col("_row").alias("node")), "node"), "groups")
    links = _compare(rows, groups, shingle, percent)
    classes = sets.join(links, sets["_row"] == links["node"], "left").withColumn("_root", F.coalesce("component", "_row"))
    found = (with_totals(classes.select("_set", "n_shingles", "_root", "_first"), "_root", "_set", rows.count(), F.min("_first").alias("_best"))
             .select("_set", "n_shingles", "_best"))
    return (rows.drop("_prefix").join(found, ["_set", "n_shingles"])
            .select(*docs.columns, "n_shingles", F.col("_best.id").alias("component_id"), (F.col("_row") == F.col("_best.row")).alias("is_first")))


def _compare(rows: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``node, component`` of the true links inside candidate groups.

    Small groups share tasks of about ``BLOCK_TEXTS`` texts. A larger one is cut into blocks, and each pair of its
    blocks is a task; what the tasks connect is then connected across them.
    """
    sizes = groups.groupBy("component").count()
    total, large = sizes.agg(F.sum("count"), F.max("count")).first()
    if not total:
        return groups.limit(0)
    blocks = F.ceil(F.col("count") / BLOCK_TEXTS).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    others = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.col("component").alias("group"), F.least(block, other).alias("one"), F.greatest(block, other).alias("two")))
    batch = F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(math.ceil(total / BLOCK_TEXTS))).alias("group"),
                             F.lit(-1).alias("one"), F.lit(-1).alias("two")))
    tasks = with_totals(groups, "component", "node", total, F.count("*").alias("count")).select(
        F.col("node").alias("_row"), F.explode(F.when(blocks > 1, others).otherwise(batch)).alias("task")).select("_row", "task.*")
    if total * 48 * math.ceil(large / BLOCK_TEXTS) <= BROADCAST_BYTES:
        tasks = F.broadcast(tasks)

    def compare(table: pa.Table) -> pa.Table:
        row, sets = table["_row"].to_numpy(), []
        text = pa.concat_arrays(table["text"].chunks)
        for low, high in slices(text, SORTED_BYTES):
            values, first = _shingles(text.slice(low, high - low), shingle)
            sets += np.split(values, first[1:-1])
        component = link(sets, percent)
        linked = np.flatnonzero(component != np.arange(len(row)))
        return pa.table({"a": row[linked], "b": row[component[linked]]})

    edges = rows.select("_row", "text").join(tasks, "_row").groupBy("group", "one", "two").applyInArrow(compare, "a long, b long")
    edges = saved(edges, "links")
    if large > BLOCK_TEXTS:
        return saved(connected(edges), "links")
    # every component lies within a task, which has linked all of it to its first text
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
