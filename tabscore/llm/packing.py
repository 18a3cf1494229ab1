"""Cutting texts into token pieces and packing the pieces into sequences of fixed length."""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.tables import number_rows, saved, without
from tabscore.llm.words import slices, span_hashes

END_OF_TEXT = 0
#: A worker forgets its known words beyond this number.
KNOWN_WORDS = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _character_classes() -> np.ndarray:
    """For each code point: 0 other, 1 letter, 2 number, 3 white space, 4 not the same in every Unicode version."""
    old = unicodedata.ucd_3_2_0
    kinds = np.full(0x110000, 4, dtype=np.uint8)
    for point in range(0x110000):
        kind = old.category(chr(point))
        if kind != "Cn" and kind == unicodedata.category(chr(point)):
            kinds[point] = {"L": 1, "N": 2, "Z": 3}.get(kind[0], 0)
    kinds[[9, 10, 11, 12, 13, 0x85]] = 3
    kinds[0x1C:0x20] = kinds[0x180E] = kinds[0x200B] = 4
    return kinds


def _visible_bytes() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of texts, from ids of their distinct words.

    The byte-level vocabulary never merges across the words of its own split pattern, so a word has the
    same ids wherever it stands. Cutting is done for a whole slice of texts at once; the vocabulary itself
    sees a word once. Texts with characters whose class depends on the Unicode version, or with
    the name of an added token such as <|endoftext|>, go to it whole.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = _character_classes()
        self.visible = _visible_bytes()
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def learn(self, word: str) -> int:
        shown = word.encode("utf-8").decode("latin-1").translate(self.visible)
        self.ids.extend([token.id for token in self.model.tokenize(shown)])
        self.ends.append(len(self.ids))
        number = self.known[word] = len(self.known)
        return number

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids end."""
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        cuts = self.cuts(points, offsets)
        starts, ends = cuts[:-1], cuts[1:]
        # equal words of the slice are found by hash, then known by their characters
        _, at, which = np.unique(span_hashes(points, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        get, learn = self.known.get, self.learn
        numbers = np.array([learn(w) if (n := get(w := joined[s:e])) is None else n
                            for s, e in zip(starts[at].tolist(), ends[at].tolist())], dtype=np.int64)
        bounds = np.array(self.ends)
        number = numbers[which]
        lengths = bounds[number + 1] - bounds[number]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.array(self.ids, dtype=np.uint32)[np.repeat(bounds[number] - upto[:-1], lengths) + np.arange(upto[-1])]
        text_ends = upto[np.searchsorted(starts, offsets[1:])]
        unsure = np.diff(np.concatenate([[0], np.cumsum(self.kinds[points] == 4)])[offsets]) > 0
        for name in self.added:
            if name in joined:
                unsure |= np.array([name in t for t in texts])
        if unsure.any():
            each = np.split(ids, text_ends[:-1])
            for t in np.flatnonzero(unsure).tolist():
                each[t] = np.array(self.tokenizer.encode(texts[t], add_special_tokens=False).ids, dtype=np.uint32)
            ids, text_ends = np.concatenate(each), np.cumsum([len(e) for e in each])
        return ids, text_ends

    def cuts(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words start, by the vocabulary's split pattern, and the end of the last one.

        The pattern takes, in this order: 's 't 're 've 'm 'll 'd; letters, numbers or other characters with at
        most one blank before them; white space up to the last character before a word; white space.
        """
        n = len(points)
        if not n:
            return np.zeros(1, dtype=np.int64)
        kind = self.kinds[points]
        edge = np.zeros(n + 1, dtype=bool)
        edge[offsets] = True
        new = np.ones(n, dtype=bool)
        new[1:] = kind[1:] != kind[:-1]
        new |= edge[:-1]
        space = kind == 3
        # the last white space before a word leaves its run; a blank joins the word
        last = np.zeros(n, dtype=bool)
        last[:-1] = space[:-1] & ~space[1:] & ~edge[1:-1]
        joins = last & (points == 0x20)
        start = new | last
        after = np.flatnonzero(joins) + 1
        start[after] = False
        # contractions: an apostrophe that starts a word of its own, then letters
        quote = np.flatnonzero((points == 0x27) & start)
        for letters in ("s", "t", "re", "ve", "m", "ll", "d"):
            fits = quote[quote + len(letters) < n]
            for i, letter in enumerate(letters, 1):
                fits = fits[(points[fits + i] == ord(letter)) & ~edge[fits + i]]
            start[fits + 1] = False
            rest = fits + 1 + len(letters)
            rest = rest[rest < n]
            start[rest] = True
        return np.append(np.flatnonzero(start), n)


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    """Kept by a Python worker for its next tasks."""
    return WordTokenizer(vocabulary)


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(vocabulary)
    for batch in batches:
        doc_ids, column = batch.column(0), batch.column(1)
        for low, high in slices(column):
            texts = [t or "" for t in column.slice(low, high - low).to_pylist()]
            ids, ends = tokenizer(texts)
            ids = np.insert(ids, ends, END_OF_TEXT).astype("<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            starts = np.concatenate([[0], ends[:-1]])
            sizes = ends - starts
            count = -(-sizes // length)
            doc = np.repeat(np.arange(len(texts)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            short = sizes - (count - 1) * length
            start = np.where(piece == 0, 0, short[doc] + (piece - 1) * length)
            size = np.where(piece == 0, short[doc], length)
            bounds = np.concatenate([[0], np.cumsum(size)]) * 4
            data = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(doc + low)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), data.cast(pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048) -> DataFrame:
    """Tokenise every text, end it with id 0 and cut it into pieces of at most ``length`` tokens.

    Returns ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit). Only texts longer than
    ``length`` are cut; then the first piece holds what the full ones leave over. Null and empty texts give one
    piece with id 0 alone. ``doc_id`` may be null or repeated. ``tokenizer_file`` is a byte-level vocabulary
    for the ``tokenizers`` library, by default byte_bpe_50k.json in the folder TOKENIZER_DIR; the driver reads it.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(lambda batches: _cut(batches, vocabulary, length), PIECES))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Best-two-fit on a histogram of lengths: ``(how many sequences, lengths in each)``.

    A sequence is filled greedily with the longest piece that fits. Then its shortest piece gives way to two
    unpacked ones if they fill the gap it leaves more tightly. The same sequence is made as often as the
    remaining pieces allow, so the work depends on the number of different lengths, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in counts.items():
        left[size] = n
    plan = []
    while left.any():
        rest, chosen, gap = left.copy(), [], capacity
        while gap and (fit := np.flatnonzero(rest[:gap + 1])).size:
            chosen.append(int(fit[-1]))
            rest[fit[-1]] -= 1
            gap -= chosen[-1]
        if gap and len(chosen) > 1:
            room = gap + chosen[-1]
            one = np.flatnonzero(rest[:room])
            best = np.maximum.accumulate(np.where(rest[:room + 1] > 0, np.arange(room + 1), 0))
            two = best[room - one]
            # a length that is left once can't be taken twice
            twice = (two == one) & (rest[one] < 2)
            two[twice] = best[one[twice] - 1]
            both = np.where(two > 0, one + two, 0)
            if both.size and both.max() > chosen[-1]:
                pick = int(both.argmax())
                chosen[-1:] = sorted((int(one[pick]), int(two[pick])), reverse=True)
        sizes, need = np.unique(chosen, return_counts=True)
        times = int((left[sizes] // need).min())
        left[sizes] -= need * times
        plan.append((times, chosen))
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: the ranks from which on a kind of sequence takes pieces, its first number, pieces in each, their offsets."""
    found: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, sizes in plan:
        offsets = np.cumsum([0, *sizes[:-1]])
        for size in set(sizes):
            own = [int(o) for o, s in zip(offsets, sizes) if s == size]
            found.setdefault(size, []).append((used.get(size, 0), sequence, own))
            used[size] = used.get(size, 0) + len(own) * times
        sequence += times
    result = {}
    for size, rows in found.items():
        per = np.array([len(own) for _, _, own in rows])
        result[size] = (np.array([r for r, _, _ in rows]), np.array([q for _, q, _ in rows]), per,
                        np.cumsum(per) - per, np.concatenate([own for _, _, own in rows]))
    return result


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, using few sequences of ``capacity`` tokens.

    ``length`` says how long a piece is, from 1 to ``capacity``; other columns are kept as they are, and
    existing columns with the two names are replaced. The driver plans with the number of pieces of each length only. Equal lengths are
    interchangeable, so a piece finds its place by its rank among those of its length.
    """
    pieces = saved(without(pieces, "sequence_id", "offset").withColumn("_place", F.rand(5)), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))
    ranked = number_rows(pieces, "length", "_place", "_rank").drop("_place")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            ranks = batch.column("_rank").to_numpy(zero_copy_only=False)
            sequence, offset = np.zeros((2, len(lengths)), dtype=np.int64)
            for size in np.unique(lengths).tolist():
                here = np.flatnonzero(lengths == size)
                first, number, per, at, offsets = places[size]
                kind = np.searchsorted(first, ranks[here], side="right") - 1
                nth = ranks[here] - first[kind]
                sequence[here] = number[kind] + nth // per[kind]
                offset[here] = offsets[at[kind] + nth % per[kind]]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(sequence), pa.array(offset)],
                names=[*(batch.schema.names[i] for i in kept), "sequence_id", "offset"])

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)
