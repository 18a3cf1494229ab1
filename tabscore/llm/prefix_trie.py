"""A trie of conversation openings: which conversations begin alike, how far, and what sharing those turns would save.

Most conversations are alone after a few turns. A count-min sketch of all prefixes proves that for nearly all of them,
so their tails are written where they are, and only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscore.llm.tables import saved, with_totals
from tabscore.llm.words import mix, ranges

#: A segment of the sketch has so many counters. Segments are summed in tasks of their own.
SEGMENT = 1 << 16
#: Most segments of a sketch row: two rows of 2^28 counters with a bit each are 64 MiB, the most that is broadcast.
MAX_SEGMENTS = 1 << 12
_ROWS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all prefixes of each conversation, the empty one included, and the characters up to there."""
    for batch in filter(len, batches):
        turns = batch.column("_turns")
        first = turns.offsets.to_numpy().astype(np.int64)
        size = np.diff(first)
        inner = turns.flatten()
        place = np.arange(len(inner)) - np.repeat(first[:-1] - first[0], size)
        # one more place for the empty prefix of each conversation
        low = first[:-1] - first[0] + np.arange(len(size))
        at = place + 1 + np.repeat(low, size)
        words = np.zeros((len(inner) + len(size), 2), dtype=np.uint64)
        for i, base in enumerate(_BASES):
            value = inner.field(i).to_numpy(zero_copy_only=False).view(np.uint64)
            terms = np.zeros(len(words), dtype=np.uint64)
            terms[at] = mix(value) * _powers(base, int(size.max(initial=0)))[place]
            total = np.cumsum(terms)
            depth = np.arange(len(words)) - np.repeat(low, size + 1)
            words[:, i] = mix(total - np.repeat(total[low], size + 1) + depth.astype(np.uint64))
        chars = np.zeros(len(words), dtype=np.int64)
        chars[at] = inner.field(2).to_numpy(zero_copy_only=False)
        chars = np.cumsum(chars)
        chars -= np.repeat(chars[low], size + 1)
        offsets = pa.array(np.append(low, len(words)), pa.int32())
        nodes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(words), [None, pa.py_buffer(words)]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("_row"), pa.ListArray.from_arrays(offsets, nodes),
             pa.ListArray.from_arrays(offsets, pa.array(chars))], names=["conv_id", "_row", "_nodes", "_chars"])


def _counters(nodes: pa.Array, segments: int) -> list[np.ndarray]:
    """The counter of each digest in every row of the sketch."""
    keys = np.frombuffer(nodes.cast(pa.binary(16)).buffers()[1], np.uint64)[2 * nodes.offset:2 * (nodes.offset + len(nodes)):2]
    return [(mix(keys * row) % np.uint64(segments * SEGMENT)).astype(np.int64) for row in _ROWS]


def _count(batches: Iterator[pa.RecordBatch], segments: int) -> Iterator[pa.RecordBatch]:
    """For each row and segment of the sketch, the counters that a batch adds to: a number twice if more than once."""
    for batch in filter(len, batches):
        for row, counter in enumerate(_counters(batch.column("_nodes").flatten(), segments)):
            counter = np.sort(counter)
            # of equal numbers, two are enough to tell that a counter is above one
            counter = counter[np.append([True, True], counter[2:] != counter[:-2])[:len(counter)]]
            segment, start = np.unique(counter // SEGMENT, return_index=True)
            offsets = 2 * np.append(start, len(counter))
            data = (counter % SEGMENT).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(segment), row, np.int32)), pa.array(segment.astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(segment), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])],
                names=["row", "segment", "counters"])


def _add(table: pa.Table) -> pa.Table:
    """One bit for each counter of a segment: whether it is above one."""
    total = np.zeros(SEGMENT, dtype=np.int64)
    for part in table["counters"]:
        total += np.bincount(np.frombuffer(part.as_buffer(), np.uint16), minlength=SEGMENT)
    return pa.table({"row": table["row"][:1], "segment": table["segment"][:1], "bits": pa.array([np.packbits(total > 1).tobytes()], pa.binary())})


def shared_sketch(prefixes: DataFrame, segments: int) -> np.ndarray:
    """Count-min sketch of all digests in ``_nodes``, with a bit for each counter: set if it is above one.

    A digest with an unset bit in any row occurs once. The driver receives ``segments`` times 16 KiB at most.
    """
    parts = prefixes.mapInArrow(lambda batches: _count(batches, segments), "row int, segment int, counters binary")
    bits = np.zeros((len(_ROWS), segments, SEGMENT // 8), dtype=np.uint8)
    for part in parts.groupBy("row", "segment").applyInArrow(_add, "row int, segment int, bits binary").toLocalIterator():
        bits[part.row, part.segment] = np.frombuffer(part.bits, np.uint8)
    return bits.reshape(len(_ROWS), -1)


def _screen(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut each conversation's prefixes after the first that no other conversation has."""
    for batch in filter(len, batches):
        lists = batch.column("_nodes")
        first = lists.offsets.to_numpy().astype(np.int64)
        first, size, nodes = first[:-1] - first[0], np.diff(first), lists.flatten()
        alone = np.zeros(len(nodes), dtype=bool)
        for row, counter in zip(bits, _counters(nodes, bits.shape[1] * 8 // SEGMENT)):
            alone |= (row[counter >> 3] >> (7 - (counter & 7)).astype(np.uint8)) & 1 == 0
        depth = np.arange(len(nodes)) - np.repeat(first, size)
        last = np.minimum.reduceat(np.where(alone, depth, np.repeat(size - 1, size)), first)
        at = ranges(first, last + 1)[1]
        offsets = pa.array(np.append(0, np.cumsum(last + 1)), pa.int32())
        kept = [pa.ListArray.from_arrays(offsets, values.take(pa.array(at))) for values in (nodes, batch.column("_chars").flatten())]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("_row"), *kept, pa.array(size - 1, pa.int64())],
                                         names=["conv_id", "_row", "_nodes", "_chars", "_length"])


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows of the same node, each as one text of ids."""
    for batch in filter(len, batches):
        node, ids = batch.column("_node").cast(pa.binary(16)), batch.column("conv_id")
        key = np.frombuffer(node.buffers()[1], np.uint64).reshape(-1, 2)[node.offset:node.offset + len(node)]
        start = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        text = ids.cast(pa.string())
        runs = pa.ListArray.from_arrays(pa.array(np.append(start, len(batch)), pa.int32()), text)
        yield pa.RecordBatch.from_arrays([batch.column("_node").take(pa.array(start)), ids.take(pa.array(start)), pc.binary_join(runs, ",")],
                                         names=["_node", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's runs, which arrive in order, without holding more than a batch of them."""
    node, digest = None, None
    names = ["_node", "ends_sha256"]
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("_node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))], names=names)
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=names)


def _ends(steps: DataFrame) -> DataFrame:
    """``_node, ends_sha256``: the ids of the conversations that end at a node, in rising order.

    A hash over one text can't be split, but its text can be prepared in parallel: a node at which very many
    conversations end is cut into runs first, and the task that hashes them reads a row for each run.
    """
    ends = steps.where("_depth = _length").select("_node", "conv_id")
    runs = (ends.repartitionByRange("_node", "conv_id").sortWithinPartitions("_node", "conv_id")
            .mapInArrow(_join_ids, "_node binary, first long, ids string"))
    return runs.repartition("_node").sortWithinPartitions("_node", "first").mapInArrow(_hash_ids, "_node binary, ends_sha256 string")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations in ``conv_id`` (long), ``turns`` (array of role and text).

    A node at ``depth`` d is a sequence of d turns with which at least one conversation begins; the root has none.
    Its conversations, of which it has ``n_convs``, are those that begin so:

    * ``conv_id``: the smallest of them, and ``parent_conv_id`` that of the node one turn before (root: null);
    * ``n_children``, ``n_leaves``: nodes one turn on, and nodes without such in the subtree, itself included;
    * ``saved_tokens``: characters that needn't be stored or computed again if the subtree's turns were kept once;
    * ``ends_sha256``: hash of the comma-joined ids of the conversations that end here.

    Null roles, texts and turns count as empty, and so does a null list. Conversations without an id take no part. Ids
    that repeat stand for conversations of their own. An empty table has no nodes. Other columns are left out. A task
    holds some 40 bytes for each turn of the conversations of an Arrow batch, besides their texts.
    """
    text = lambda column: F.coalesce(column.cast("string"), F.lit(""))
    turn = lambda t: F.struct(F.xxhash64(F.lit(1), text(t["role"]), text(t["text"])).alias("a"),
                              F.xxhash64(F.lit(2), text(t["text"]), text(t["role"])).alias("b"),
                              F.char_length(text(t["text"])).cast("long").alias("chars"))
    turns = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), turn)
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.monotonically_increasing_id().alias("_row"), turns.alias("_turns"))
    prefixes = saved(rows.mapInArrow(_digest, "conv_id long, _row long, _nodes array<binary>, _chars array<long>"), "prefixes")
    total = prefixes.agg(F.sum(F.size("_nodes"))).first()[0] or 0
    bits = shared_sketch(prefixes, min(MAX_SEGMENTS, 1 + 4 * total // SEGMENT))
    cut = saved(prefixes.mapInArrow(lambda batches: _screen(batches, bits), "conv_id long, _row long, _nodes array<binary>, _chars array<long>, _length long"), "openings")

    # the conversation alone from a node on: all below it is known without looking further
    empty = F.sha2(F.lit("").cast("binary"), 256)
    own = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = cut.where("_length >= size(_nodes)").select(
        "conv_id", F.explode(F.sequence(F.size("_nodes").cast("long"), F.col("_length"))).alias("depth"), "_length").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), (F.col("depth") < F.col("_length")).cast("long").alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens"), F.when(F.col("depth") == F.col("_length"), own).otherwise(empty).alias("ends_sha256"))

    steps = cut.select("conv_id", "_row", "_length", (F.size("_nodes") - 1).cast("long").alias("_last"),
                       F.posexplode(F.arrays_zip("_nodes", "_chars")).alias("_depth", "_step")).select(
        "conv_id", "_row", "_length", "_last", "_depth", F.col("_step._nodes").alias("_node"), F.col("_step._chars").alias("_chars"))
    member = F.struct("conv_id", "_row")
    known = with_totals(steps, "_node", "_row", total, F.min(member).alias("_first"), F.max(F.col("_depth") < F.col("_last")).alias("_inner"))
    # a conversation that is a node's first is so on all nodes after it, so one place tells where others stand for it
    follows = F.col("_first._row") != F.col("_row")
    conversation = Window.partitionBy("_row")
    known = known.withColumns({
        "_own": F.count_if(follows).over(conversation),
        "_before": F.max_by("_first.conv_id", F.when(follows, F.col("_depth"))).over(conversation),
        "_shared": F.max(F.when(follows, F.col("_chars"))).over(conversation),
        "_leaf": F.max(~follows & ~F.col("_inner")).over(conversation)})
    last = F.coalesce(F.lag("_chars").over(conversation.orderBy("_depth")), F.lit(0))
    parent = F.when(F.col("_depth") > F.col("_own"), F.col("conv_id")).when(F.col("_depth") > 0, F.col("_before"))
    nodes = known.select(
        "_node", "_depth", F.struct("conv_id", "_row", parent.alias("parent")).alias("_member"), F.col("_leaf").cast("long").alias("_leaf"),
        ((F.col("_own") <= F.col("_depth") + 1) & (F.col("_depth") < F.col("_length"))).cast("long").alias("_child"),
        F.when(follows, F.col("_shared") - last).otherwise(0).alias("_saved")).groupBy("_node").agg(
        F.min("_member").alias("_member"), F.max("_depth").cast("long").alias("depth"), F.count("*").alias("n_convs"), F.sum("_child").alias("n_children"),
        F.sum("_leaf").alias("n_leaves"), F.sum("_saved").alias("saved_tokens"))
    shared = nodes.join(_ends(steps), "_node", "left").select(
        F.col("_member.conv_id").alias("conv_id"), "depth", F.col("_member.parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", empty).alias("ends_sha256"))
    return shared.unionByName(tails)
