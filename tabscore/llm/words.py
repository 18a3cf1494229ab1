"""Words and word windows of whole text columns, as numpy arrays over Arrow's own UTF-8 buffers.

Separators are ASCII bytes, which never occur inside a multi-byte UTF-8 character, so a text can be
cut into words without decoding it. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about so many bytes, which bounds a task's memory. A longer text is one slice.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20260101)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but blank, tab, line feed, vertical tab, form feed and carriage return.
NON_BLANK = ~_byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, ASCII letters and every character beyond ASCII.
ALPHANUMERIC = _byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """Words of consecutive texts: text ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, from its bytes and its length."""
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each span of bytes or code points; equal spans have equal hashes."""
    n = len(data)
    values = _BYTE_VALUES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(1))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, n)[:n], out=total[1:])
    value = (total[ends] - total[starts]) * _power(_INVERSE, n)[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) <= n:
        kept = n < 2 * SLICE_BYTES
        known = np.full(1 << n.bit_length() if kept else n + 1, base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if kept:
            _powers[int(base)] = known
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` that hold about ``size`` bytes each, in order."""
    offsets = utf8(column)[1]
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if not wide and not pa.types.is_string(column.type):
        column, wide = column.cast(pa.large_string()), True
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def find_words(column: pa.Array, kept: np.ndarray = NON_BLANK, lower: bool = False) -> Words:
    """The maximal runs of ``kept`` bytes in every text; ``lower`` turns A-Z into a-z first."""
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kept[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last ``size - 1`` positions have none.

    Built by doubling, so the work per word grows with the logarithm of ``size``.
    """
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    power, span, result, done = hashes, 1, None, 0
    while True:
        if size & span:
            if result is None:
                result = power
            else:
                tail = power[done:]
                result = mix(result[:len(tail)] * _BASE + tail)
            done += span
        if done == size:
            return result[:len(hashes) - size + 1]
        power = mix(power[:len(power) - span] * _INVERSE + power[span:])
        span *= 2


def inside_texts(first: np.ndarray, size: int, n: int) -> np.ndarray:
    """For ``n`` window starts, whether the window of ``size`` words ends in the text it starts in."""
    ends = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + size <= ends


def ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``counts`` numbers from ``starts`` on: which range each number is of, and the number."""
    which = np.repeat(np.arange(len(starts)), counts)
    return which, starts[which] + np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
