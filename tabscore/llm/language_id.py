"""Language identification by unigram piece models, summed over all segmentations of a word."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.tables import without
from tabscore.llm.words import ALPHANUMERIC, Words, find_words, mix, slices

#: Training texts for each language, at most.
TEXTS_PER_LANGUAGE = 400
#: Bytes of a word that are scored at once. The sums over segmentations go on from there to the next bytes.
STEP_BYTES = 24
#: In training, pieces of longer words are counted in parts of so many bytes.
PART_BYTES = 48
#: A worker forgets its scored words beyond this number.
KNOWN_WORDS = 1_000_000
#: Keeps products of many small probabilities in range, for pieces up to the length below. It scales all languages alike.
BYTE_SCALE, LONGEST_PIECE = 1e5, 48

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of a public vocabulary of byte sequences (base64 and rank on each line) that can stand in a word.

    The default is byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR. A leading blank marks a word's start.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        pieces = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
    pieces = {p for p in pieces if p == p.lower() and ALPHANUMERIC[list(p.removeprefix(b" "))].all()}
    return sorted(pieces | {bytes([b]) for b in range(256)})


class PieceTable:
    """Numbers of vocabulary pieces by their bytes."""

    def __init__(self, pieces: list[bytes]):
        self.sizes = np.array([len(p) for p in pieces])
        self.longest = int(self.sizes.max())
        if self.longest > LONGEST_PIECE:
            raise ValueError(f"pieces may have {LONGEST_PIECE} bytes at most")
        values = np.zeros(len(pieces), dtype=np.uint64)
        for size in np.unique(self.sizes).tolist():
            own = np.flatnonzero(self.sizes == size)
            letters = np.frombuffer(b"".join(pieces[i] for i in own), np.uint8).reshape(-1, size)
            value = np.zeros(len(own), dtype=np.uint64)
            for i in range(size):
                value = self.step(value, letters[:, i])
            values[own] = value
        self.order = np.argsort(values)
        self.values = values[self.order]
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.values & np.uint64(len(self.seen) - 1)] = True

    @staticmethod
    def step(value: np.ndarray, letter: np.ndarray) -> np.ndarray:
        return mix(value * _FACTOR + letter.astype(np.uint64) + np.uint64(1))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The piece with each value; the number of pieces where there is none."""
        result = np.full(len(values), len(self.values), dtype=np.int32)
        at = np.flatnonzero(self.seen[values & np.uint64(len(self.seen) - 1)])
        near = np.searchsorted(self.values, values[at]).clip(0, len(self.values) - 1)
        same = self.values[near] == values[at]
        result[at[same]] = self.order[near[same]]
        return result

    def lattice(self, letters: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """For words of one length (a row each), the piece from each byte to each later one, where any word has one."""
        size, found = letters.shape[1], {}
        for start in range(size):
            value = np.zeros(len(letters), dtype=np.uint64)
            for end in range(start + 1, min(start + self.longest, size) + 1):
                value = self.step(value, letters[:, end - 1])
                piece = self.find(value)
                if piece.min() < len(self.values):
                    found[start, end] = piece
        return found


def forward(lattice: dict[tuple[int, int], np.ndarray], chances: np.ndarray, size: int, n: int,
            before: np.ndarray | None = None) -> np.ndarray:
    """Probability of each prefix of each word in each language, summed over its segmentations.

    ``before`` holds the first of them where the word's beginning is known already.
    """
    known = 1 if before is None else len(before)
    total = np.zeros((size + 1, n, chances.shape[1]))
    total[:known] = 1 if before is None else before
    for (start, end), piece in sorted(lattice.items(), key=lambda entry: entry[0][::-1]):
        if end >= known:
            total[end] += total[start] * chances[piece]
    return total


def _backward(lattice: dict[tuple[int, int], np.ndarray], chances: np.ndarray, size: int, n: int) -> np.ndarray:
    total = np.zeros((size + 1, n, chances.shape[1]))
    total[size] = 1
    for start in range(size - 1, -1, -1):
        for end in range(start + 1, size + 1):
            if (start, end) in lattice:
                total[start] += total[end] * chances[lattice[start, end]]
    return total


def _parts(found: Words) -> Words:
    """The same words, those over ``PART_BYTES`` cut into parts."""
    sizes = found.ends - found.starts
    if not len(sizes) or sizes.max() <= PART_BYTES:
        return found
    count = -(-sizes // PART_BYTES)
    upto = np.concatenate([[0], np.cumsum(count)])
    nth = np.arange(upto[-1]) - np.repeat(upto[:-1], count)
    starts = np.repeat(found.starts, count) + nth * PART_BYTES
    return Words(found.data, starts, np.minimum(starts + PART_BYTES, np.repeat(found.ends, count)), upto[found.first])


def _by_length(found: Words, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``chosen`` of words of one length, and their bytes after a leading blank."""
    sizes = (found.ends - found.starts)[chosen]
    for size in np.unique(sizes).tolist():
        same = np.flatnonzero(sizes == size)
        for own in np.array_split(same, -(-len(same) // 20_000)):
            letters = np.full((len(own), size + 1), 0x20, dtype=np.uint8)
            letters[:, 1:] = found.data[found.starts[chosen[own]][:, None] + np.arange(size)]
            yield own, letters


class LanguageModel:
    """Probabilities of pieces in each language."""

    def __init__(self, pieces: list[bytes], languages: list[str]):
        self.table, self.languages = PieceTable(pieces), languages
        scale = BYTE_SCALE ** self.table.sizes[:, None]
        self.scale = np.vstack([scale, [[0.0]]])
        self.chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.scores = array("d")

    def fit(self, texts: dict[str, list[str]], rounds: int = 4) -> None:
        """Expectation maximisation: pieces are counted in proportion to the segmentations they are part of."""
        columns = [pa.array(texts[language], pa.large_string()) for language in self.languages]
        found = _parts(find_words(pa.concat_arrays(columns), ALPHANUMERIC, lower=True))
        language = np.repeat(np.arange(len(columns)), [len(c) for c in columns])[found.text_of]
        _, at, which = np.unique(found.hashes(), return_index=True, return_inverse=True)
        weight = np.zeros((len(at), len(columns)))
        np.add.at(weight, (which, language), 1)
        groups = [(own, letters.shape[1], self.table.lattice(letters)) for own, letters in _by_length(found, at)]
        for _ in range(rounds):
            counts = np.zeros_like(self.chances)
            chances = self.chances * self.scale
            for own, size, lattice in groups:
                before, after = forward(lattice, chances, size, len(own)), _backward(lattice, chances, size, len(own))
                share = weight[own] / before[size]
                for (start, end), piece in lattice.items():
                    part = before[start] * chances[piece] * after[end] * share
                    for i in range(len(columns)):
                        counts[:, i] += np.bincount(piece, part[:, i], len(counts))
            counts = counts[:-1]
            # rare pieces lean on all languages together
            common = (counts.sum(axis=1, keepdims=True) + 0.01) / (counts.sum() + 0.01 * len(counts))
            self.chances[:-1] = (counts + 200 * common) / (counts.sum(axis=0) + 200)

    def _score_long(self, found: Words, chosen: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log probabilities of words of any length, with memory for one step of each.

        Each step starts from the sums of the last prefixes, as far back as a piece can reach. They are kept relative to
        the newest one, whose logarithm is added up.
        """
        back, starts = self.table.longest, found.starts[chosen] - 1
        sizes = found.ends[chosen] - starts
        result = np.zeros((len(chosen), chances.shape[1]))
        live = np.arange(len(chosen))
        before = np.zeros((back + 1, len(chosen), chances.shape[1]))
        before[back] = 1
        for done in range(0, int(sizes.max(initial=0)), STEP_BYTES):
            at = starts[live, None] + np.arange(done - back, done + STEP_BYTES)
            letters = found.data[at.clip(0, len(found.data) - 1)]
            if done <= back:
                letters[:, back - done] = 0x20
            total = forward(self.table.lattice(letters), chances, back + STEP_BYTES, len(live), before)
            upto = np.minimum(sizes[live] - done, STEP_BYTES)
            result[live] += np.log(total[back + upto, np.arange(len(live))])
            more = sizes[live] > done + STEP_BYTES
            live, before = live[more], total[STEP_BYTES:, more]
            before = before / before[-1]
        return result

    def score(self, column: pa.Array) -> np.ndarray:
        """Log probability of each text in each language, up to a constant for each text."""
        found = find_words(column, ALPHANUMERIC, lower=True)
        values, at, which = np.unique(found.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        values = values.tolist()
        get = self.known.get
        rows = np.array([get(v, -1) for v in values], dtype=np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            chances, scores = self.chances * self.scale, np.zeros((len(new), len(self.languages)))
            long = (found.ends - found.starts)[at[new]] >= STEP_BYTES
            short = np.flatnonzero(~long)
            for own, letters in _by_length(found, at[new[short]]):
                size = letters.shape[1]
                scores[short[own]] = np.log(forward(self.table.lattice(letters), chances, size, len(own))[size])
            long = np.flatnonzero(long)
            for own in np.array_split(long, -(-len(long) // 2_000) or 1):
                scores[own] = self._score_long(found, at[new[own]], chances)
            rows[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip((values[i] for i in new.tolist()), rows[new].tolist()))
            self.scores.frombytes(scores.tobytes())
        known = np.array(self.scores).reshape(-1, len(self.languages))
        total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(known[rows][which], axis=0)])
        return total[found.first[1:]] - total[found.first[:-1]]


def fit_languages(labelled: DataFrame, pieces: list[bytes] | None = None, texts_per_language: int = TEXTS_PER_LANGUAGE,
                  seed: int = 3) -> LanguageModel:
    """Learn from ``text`` and ``lang``: a random ``texts_per_language`` whole texts of each language at most.

    Rows without text or language are left out.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, min(1.0, 1.3 * texts_per_language / count)).otherwise(share)
    texts: dict[str, list[str]] = {language: [] for language in sorted(counts)}
    for row in labelled.where(F.rand(seed) < share).collect():
        if len(texts[row["lang"]]) < texts_per_language:
            texts[row["lang"]].append(row["text"])
    texts = {language: own for language, own in texts.items() if own}
    model = LanguageModel(read_pieces() if pieces is None else pieces, list(texts))
    if texts:
        model.fit(texts)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability among the learned languages, from the whole text alone.

    Texts that are null or have no letter, and all texts if the model knows no language, get ``und`` and 0. On a tie
    the language that comes first in the alphabet wins. ``keep`` names the columns to return (default: all).
    """
    docs = without(docs, "lang_pred", "score")
    keep = [c for c in docs.columns if keep is None or c in keep]
    if not model.languages:
        return docs.select(*keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    model.forget()
    languages = np.array(model.languages, dtype=object)
    text = F.col("text").cast("string")
    rows = docs.select(*keep, F.when(text.rlike(r"\p{L}"), text).alias("_text"))
    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for low, high in slices(column):
                part = column.slice(low, high - low)
                score = model.score(part)
                best = score.argmax(axis=1)
                chance = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
                none = part.is_null().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(low, high - low).columns[:-1], pa.array(np.where(none, "und", languages[best]), pa.string()),
                     pa.array(np.where(none, 0.0, chance))], names=[*keep, "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)
