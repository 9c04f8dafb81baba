"""Words and word windows of whole Arrow text batches as numpy arrays.

Texts are read as UTF-8 bytes. Both word patterns used by the operators are byte classes, as every
byte of a non-ASCII character is 0x80 or higher, so one table lookup per byte splits a whole batch.
A word's 64-bit hash is a polynomial over its bytes, a window's is a polynomial over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Text bytes worked on at once; a longer document is worked on alone.
SLICE_BYTES = 2_000_000

_BYTE = np.arange(256)
SPACES = np.isin(_BYTE, [0x20, *range(0x09, 0x0E)])
#: Words between ASCII white space, and words of letters, digits and non-ASCII characters.
SPACED = ~SPACES
ALPHANUMERIC = (((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x41) & (_BYTE <= 0x5A))
                | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80))
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    v = values.astype(np.uint64)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES_LOWER = _CODES[LOWER]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:size]


@dataclass
class Words:
    """Words of consecutive documents: byte bounds in data, and each document's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; lower: of the word with A-Z in lower case."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        size = len(self.data)
        total = np.zeros(size + 1, dtype=np.uint64)
        np.multiply((_CODES_LOWER if lower else _CODES)[self.data], _power_table(_BASE, size), out=total[1:])
        np.cumsum(total, out=total)
        back = _power_table(pow(_BASE, -1, 1 << 64), size)
        return mix((total[self.ends] - total[self.starts]) * back[self.starts])

    def room(self) -> np.ndarray:
        """Words from each word to its document's end, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def docs(self) -> np.ndarray:
        """Each word's document, counted from 0."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the length words from each word on, built by doubling; the last length - 1 are missing."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    done, have, power = np.zeros(len(hashes) - length + 1, dtype=np.uint64), 0, 1
    level, size = hashes, 1
    while True:
        if length & size:
            done += level[have:have + len(done)] * np.uint64(power)
            have += size
            power = pow(_WORD_BASE, have, 1 << 64)
        if have == length:
            return mix(done)
        level = level[:-size] + level[size:] * np.uint64(pow(_WORD_BASE, size, 1 << 64))
        size *= 2


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and each text's bounds in them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split(texts: pa.Array, kind: np.ndarray) -> Words:
    """Words of every text; a null text has none. kind: a table that tells word bytes."""
    data, bounds = text_bytes(texts)
    inside = kind[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts], closes[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about size bytes of text each, so that memory stays bounded."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(text).cast(pa.large_string())).fill_null(0)
        group = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
