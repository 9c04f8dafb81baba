"""Removal of word sequences that an earlier document holds already, by level-wise doubling.

Windows of about half the wanted length are looked at first: of all half-length windows inside a full
one, the one with the smallest hash speaks for it. Only where that one stands in several slices of the
corpus is the window extended to its full length and compared again. Most text is unique and drops out
at the first level, at a fraction of its windows. Inside a slice, windows are compared directly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.llm import words as W
from revline.llm.slices import ROWS, Answers, ask, each_slice, key_rows, store_slices, with_answers

SCHEMA = "doc_id long, n_words long, n_removed long, kept string"
_NO_ID = np.iinfo(np.int64).max


def _levels(length: int) -> list[int]:
    """Window lengths from the first to the wanted one, each at most twice the one before."""
    return [length] if length < 4 else [(length + 1) // 2, length]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of width neighbours from each value on."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out, done = np.minimum(out[:-step], out[step:]), done + step
    return out


class Windows:
    """All full-length windows of a slice: first word, document, own hash, and hash at the first level."""

    def __init__(self, ids: pa.Array, texts: pa.Array, length: int):
        self.words = W.split(texts, W.SPACED)
        hashes = self.words.hashes()
        half = _levels(length)[0]
        full = W.windows(hashes, length)
        self.first = np.flatnonzero(self.words.room()[:len(full)] >= length)
        self.own = full[self.first]
        self.half = _smallest(W.windows(hashes, half), length - half + 1)[self.first] if len(full) else full
        self.doc = self.words.docs()[self.first]
        self.ids = ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False)

    def least(self, half: Answers | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct window hashes and the smallest doc_id of the slice that holds each; half: only of windows whose half is told of."""
        chosen = half.has(self.half) if half else np.ones(len(self.own), bool)
        keys, which = np.unique(self.own[chosen], return_inverse=True)
        least = np.full(len(keys), _NO_ID)
        np.minimum.at(least, which, self.ids[self.doc[chosen]])
        return keys, least

    def removed(self, told: Answers, length: int) -> np.ndarray:
        """Words covered by a window that a document with a smaller doc_id holds too."""
        keys, least = self.least()
        earlier = told.of(keys, least)[np.searchsorted(keys, self.own)] < self.ids[self.doc]
        cover = np.zeros(len(self.words.starts) + 1, np.int32)
        at = self.first[earlier]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + length, -1)
        return np.cumsum(cover)[:-1] > 0


def remove_repeated(docs: DataFrame, length: int = 13, digest: bool = False,
                    doc_id: str = "doc_id", text: str = "text", slice_bytes: int = W.SLICE_BYTES) -> DataFrame:
    """doc_id, n_words, n_removed and kept: the words left of every row, joined by one space.

    A word goes if it lies in a window of length words that also starts in a document with a smaller
    doc_id, judged on the texts as given. Words stand between ASCII white space. Null, empty and short
    texts lose nothing. Rows that share an id don't shorten each other; a row without an id gives way
    to every other. Windows are compared by 64-bit hashes. digest: give kept as its SHA-256 in hex.
    slice_bytes: text worked on at once.
    """
    slices = store_slices(docs, doc_id, text, slice_bytes)

    def halves(number: int, ids: pa.Array, texts: pa.Array) -> pa.Table:
        keys = np.unique(Windows(ids, texts, length).half)
        return key_rows(number, keys, np.ones(len(keys)))

    def extended(number: int, ids: pa.Array, texts: pa.Array, shared: Answers) -> pa.Table:
        return key_rows(number, *Windows(ids, texts, length).least(shared))

    def cut(number: int, ids: pa.Array, texts: pa.Array, least: Answers) -> pa.Table:
        found = Windows(ids, texts, length)
        gone = found.removed(least, length)
        words, kept = found.words, []
        counts = np.concatenate([[0], np.cumsum(gone)])[words.first]
        for i, value in enumerate(texts.cast(pa.binary()).to_pylist()):
            left = (value or b"").split()
            if counts[i + 1] > counts[i]:
                left = [w for w, g in zip(left, gone[words.first[i]:words.first[i + 1]].tolist()) if not g]
            joined = b" ".join(left)
            kept.append(hashlib.sha256(joined).hexdigest() if digest else joined.decode())
        return pa.table([ids, pa.array(words.counts), pa.array(np.diff(counts)), pa.array(kept, pa.string())],
                        names=["doc_id", "n_words", "n_removed", "kept"])

    shared = ask(each_slice(slices, halves, ROWS), F.sum)
    earlier = ask(with_answers(slices, shared, extended, ROWS), F.min)
    return with_answers(slices, earlier, cut, SCHEMA)
