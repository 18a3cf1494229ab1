"""Removing passages that occur more than once, found by automata of confirmed phrases."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscore.llm.tables import saved, without
from tabscore.llm.words import Words, find_words, inside_texts, mix, ranges, slices, windows

#: Documents that share automata.
SHARD_ROWS = 256
#: Words of passages behind one automaton, which bounds its memory; a shard has as many automata as it needs.
AUTOMATON_WORDS = 1_000_000
#: Places that a seed may stand for.
SEED_PLACES = 8
#: Words of the short phrase that stands for a window when candidates are counted.
ANCHOR_WORDS = 8
#: Size of the sketch of repeated anchors, in bits. When it fills up, more windows are counted; results don't change.
SKETCH_BITS = 1 << 26


def _anchors(found: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the place of each one's anchor, and all anchor hashes by place.

    The anchor is the phrase inside the window with the smallest hash, the first of several. Equal windows have equal
    anchors, and neighbours mostly share theirs, so there are far fewer anchors than windows.
    """
    size = min(ANCHOR_WORDS, window)
    phrases = windows(hashes, size)
    starts = np.flatnonzero(inside_texts(found.first, window, max(len(hashes) - window + 1, 0)))
    if not len(starts):
        return starts, starts, phrases
    places = np.uint64((1 << 31) - 1)
    least, span, choices = (phrases & ~places) | np.arange(len(phrases), dtype=np.uint64), 1, window - size + 1
    while 2 * span <= choices:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[starts], least[starts + choices - span])
    return starts, (least & places).astype(np.int64), phrases


def _count_anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch.column(0)):
            found = find_words(batch.column(0).slice(low, high - low))
            _, place, phrases = _anchors(found, found.hashes(), window)
            anchor, n = np.unique(phrases[np.unique(place)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n)], names=["anchor", "n"])


def _repeated_anchors(rows: DataFrame, window: int) -> np.ndarray:
    """A sketch of fixed size with the bits of all anchors that occur at two places or more."""
    counted = rows.select("text").mapInArrow(lambda batches: _count_anchors(batches, window), "anchor long, n long")
    bit = F.pmod("anchor", F.lit(SKETCH_BITS)) + 1
    repeated = counted.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select(bit.alias("bit"))
    maps = repeated.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    sketch = np.zeros(SKETCH_BITS // 8, dtype=np.uint8)
    for row in maps.collect():
        own = np.frombuffer(row["bits"], np.uint8)
        start = (row["bucket"] - 1) * len(own)
        sketch[start:start + len(own)] = own
    return sketch


def _list_windows(batches: Iterator[pa.RecordBatch], window: int, sketch: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows that may recur, each with its number and one place in every shard of a slice.

    A place is a row of the shard and a word of its text, in one number. Places stay in order, which compresses well.
    """
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for low, high in slices(batch.column(1)):
            found = find_words(batch.column(1).slice(low, high - low))
            hashes = found.hashes()
            start, place, phrases = _anchors(found, hashes, window)
            bit = phrases[place].view(np.int64) % SKETCH_BITS
            start = start[(sketch[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0]
            row = rows[low + found.text_of[start]]
            phrase = windows(hashes, window)[start]
            shard, place = row // SHARD_ROWS, (row % SHARD_ROWS << 32) + start - found.first[found.text_of[start]]
            _, one, n = np.unique(mix(phrase + mix(shard.astype(np.uint64))), return_index=True, return_counts=True)
            order = np.argsort(one)
            one, n = one[order], n[order]
            for part in np.array_split(np.arange(len(one)), -(-len(one) // 50_000) or 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(phrase[one[part]].view(np.int64)), pa.array(shard[one[part]]), pa.array(place[one[part]]), pa.array(n[part], pa.int32())],
                    names=["phrase", "_shard", "place", "n"])


@dataclass
class Seeds:
    """Word sequences to look for: ``size`` words from ``at`` on, inside the part ``low`` to ``high`` of a passage.

    Seeds of equal words have the same ``key``.
    """

    at: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    key: np.ndarray


def _seeds(hashes: np.ndarray, phrases: np.ndarray, window: int) -> Seeds:
    """Cut passages into blocks of half a window, so that each of their windows holds a whole block.

    Phrases that start at consecutive words form one passage. A block that stands in many different places gives way
    to the whole windows around it, as each of its occurrences would be compared with all these places.
    """
    phrases, half = np.unique(phrases), (window + 1) // 2
    first = np.flatnonzero(np.diff(phrases, prepend=-2) != 1)
    low, high = phrases[first], phrases[np.append(first[1:], len(phrases)) - 1] + window
    passage, number = ranges(np.zeros(len(low), dtype=np.int64), (high - low) // half)
    at, low, high = low[passage] + half * number, low[passage], high[passage]
    low, high = np.maximum(low, at + half - window), np.minimum(high, at + window)
    key = windows(hashes, half)[at]
    _, same, n = np.unique(key, return_inverse=True, return_counts=True)
    rare = n[same] <= SEED_PLACES
    _, around = ranges(low[~rare], (high - low - window + 1)[~rare])
    whole, one = np.unique(windows(hashes, window)[around], return_index=True)
    around = around[one]
    return Seeds(np.append(at[rare], around), np.repeat([half, window], [rare.sum(), len(around)]),
                 np.append(low[rare], around), np.append(high[rare], around + window), np.append(key[rare], whole))


def cover(found: Words, phrases: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in an occurrence of the phrases of ``window`` words that start at the words ``phrases``.

    Automata locate the seeds of all passages; an occurrence counts where it extends to a whole window of its passage.
    Words become letters, so that an automaton reads a text word by word.
    """
    import ahocorasick

    if not len(phrases):
        return np.zeros(len(found.starts), dtype=bool)
    hashes = found.hashes()
    seeds = _seeds(hashes, phrases, window)
    # all texts in one row of letters, with an end mark after each and room for comparisons at both ends
    spot = np.arange(len(hashes)) + found.text_of + window
    change = np.zeros(len(hashes) + len(found.first) + 2 * window, dtype=np.int64)
    by_key = np.argsort(seeds.key, kind="stable")
    for part in np.array_split(by_key, -(-len(by_key) * 2 * window // AUTOMATON_WORDS)):
        at, size, low, high = seeds.at[part], seeds.size[part], seeds.low[part], seeds.high[part]
        known = np.unique(hashes[ranges(low, high - low)[1]])
        place = np.searchsorted(known, hashes).clip(0, len(known) - 1)
        # 0 is a word that no passage has and the end of a text; surrogates can't be letters
        letter = np.where(known[place] == hashes, place + 1, 0)
        letter[letter >= 0xD800] += 0x800
        letters = np.zeros(len(change), dtype="<u4")
        letters[spot] = letter
        texts = letters.tobytes().decode("utf-32-le")
        _, first, places = np.unique(seeds.key[part], return_index=True, return_counts=True)
        automaton = ahocorasick.Automaton()
        for number, (start, length) in enumerate(zip(spot[at[first]].tolist(), size[first].tolist())):
            automaton.add_word(texts[start:start + length], number)
        automaton.make_automaton()
        located = np.fromiter(automaton.iter(texts), dtype=np.dtype((np.int64, 2)))
        # every occurrence beside every place that its seed was taken from
        which, seed = ranges(first[located[:, 1]], places[located[:, 1]])
        begin, origin = located[which, 0] + 1 - size[seed], spot[at[seed]]
        before, after = at[seed] - low[seed], high[seed] - at[seed] - size[seed]
        left = _matching(letters, begin - 1, origin - 1, before, -1)
        right = _matching(letters, begin + size[seed], origin + size[seed], after, 1)
        whole = left + size[seed] + right >= window
        np.add.at(change, (begin - left)[whole], 1)
        np.add.at(change, (begin + size[seed] + right)[whole], -1)
    return np.cumsum(change)[spot] > 0


def _matching(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters from ``a`` and from ``b`` on are equal, ``most`` at most."""
    n, same = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
    for far in range(int(most.max(initial=0))):
        same = same[most[same] > far]
        same = same[letters[a[same] + step * far] == letters[b[same] + step * far]]
        n[same] += 1
    return n


def _join_words(found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    chosen, text = np.flatnonzero(kept), found.text_of[kept]
    last = np.ones(len(chosen), dtype=bool)
    last[:-1] = text[1:] != text[:-1]
    size = found.ends[chosen] - found.starts[chosen] + ~last
    _, byte = ranges(found.starts[chosen], size)
    data = np.append(found.data, np.uint8(0x20))[byte]
    data[(np.cumsum(size) - 1)[~last]] = 0x20
    upto = np.concatenate([[0], np.cumsum(size)])
    offsets = upto[np.searchsorted(text, np.arange(len(found.first)))]
    return pa.Array.from_buffers(pa.large_string(), len(found.first) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that is covered by ``window`` consecutive words which also start anywhere else.

    1. Windows that may recur are found by their anchors, and those that do are confirmed by counting them.
    2. Each shard of documents gets places of every confirmed phrase it has, joins them to passages and compiles
       these into automata.
    3. The shard's documents stream through its automata, which locate every occurrence.

    A passage that a third of all documents share is thus listed once for each shard, not for each document.

    ``text`` becomes the kept words of the whole text, joined by one blank; ``n_words`` and ``n_removed`` are added.
    All windows are judged on the input. Words are runs without ASCII white space; null, empty and blank texts have
    none and become empty. Repeated rows remove each other's words. Ids aren't read.
    """
    docs = without(docs, "n_words", "n_removed")
    rows = saved(docs.withColumns({"text": F.coalesce(F.col("text").cast("string"), F.lit("")), "_row": F.monotonically_increasing_id()}), "passages")
    sketch = _repeated_anchors(rows, window)
    listed = rows.select("_row", "text").mapInArrow(lambda batches: _list_windows(batches, window, sketch), "phrase long, _shard long, place long, n int")
    confirmed = listed.withColumn("n", F.sum("n").over(Window.partitionBy("phrase"))).where("n > 1").select("_shard", "place")
    rows = rows.withColumn("_shard", F.expr(f"_row div {SHARD_ROWS}"))
    schema = docs.withColumns({"text": F.lit(""), "n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    def locate(table: pa.Table, phrases: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("_row")
        row, place = table["_row"].to_numpy() % SHARD_ROWS, phrases["place"].to_numpy()
        found = find_words(pa.concat_arrays(table["text"].chunks) if len(table) else pa.array([], pa.string()))
        starts = found.first[np.searchsorted(row, place >> 32)] + (place & 0xFFFFFFFF)
        removed = cover(found, starts, window)
        gone = np.concatenate([[0], np.cumsum(removed)])[found.first]
        columns = {name: table[name] for name in schema.names if name in table.column_names}
        columns |= {"text": _join_words(found, ~removed), "n_words": pa.array(found.counts), "n_removed": pa.array(np.diff(gone))}
        return pa.table(columns)

    return rows.groupBy("_shard").cogroup(confirmed.groupBy("_shard")).applyInArrow(locate, schema)
