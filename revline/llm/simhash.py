"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

Two fingerprints that differ in at most d bits agree in two of d + 2 blocks of bits, so each distinct
fingerprint is dealt out once per two blocks, to the task of their value. There the fingerprints are
sorted by that value and by Gray rank, which puts those that share many bits side by side. Upper nodes
cover runs of neighbours and hold the bits that all of a run share. Pairs of nodes are compared from
the top; a pair whose shared bits differ in more than d places is dropped with all that lies below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.llm import words as W
from revline.llm.components import components
from revline.settings import materialize

#: Entries under one node, and node pairs worked on at once.
FANOUT, PAIRS = 4, 32_768

_LOWER = W.LOWER.tobytes()
#: For each byte value its eight bits, highest first, as the eight bytes of one number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).copy().view(np.uint64)[:, 0]


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the shingles' XXH64 values (seed 42); no words: 0."""
    found = (text or b"").translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    last = ends[min(shingle_words, len(found)) - 1:] - 1
    first = np.concatenate([[0], ends])[:len(last)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())])
    lanes = _SPREAD[np.frombuffer(hashes, np.uint8).reshape(-1, 8)]
    counts = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(lanes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the 64-bit fingerprint (a signed long) of every row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            values = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "fingerprint"])

    return docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text").mapInArrow(
        run, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the Gray code's order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Groups of fingerprints that link at max_bits or fewer differing bits and agree in the bits of block."""

    def __init__(self, prints: np.ndarray, max_bits: int, block: int):
        self.order = np.lexsort((gray_rank(prints), prints & np.uint64(block)))
        leaves = prints[self.order]
        self.max_bits, self.block = max_bits, np.uint64(block)
        #: By level, from the leaves up: bits set in all of a node's entries, and bits set in any.
        self.levels = [(leaves, leaves)]
        while len(self.levels[-1][0]) > 1:
            every, some = self.levels[-1]
            at = np.arange(0, len(every), FANOUT)
            self.levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)))
        self.parent = np.arange(len(leaves))
        self.groups: list[np.ndarray] = []
        self._note_groups()

    def _note_groups(self) -> None:
        """By level: the group that holds all of a node's entries, or -1."""
        self.groups = [self.parent]
        for _ in self.levels[1:]:
            below = self.groups[-1]
            at = np.arange(0, len(below), FANOUT)
            low, high = np.minimum.reduceat(below, at), np.maximum.reduceat(below, at)
            self.groups.append(np.where(low == high, low, -1))

    def _near(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Node pairs whose shared bits don't rule out a link, without those in one group already."""
        every, some = self.levels[level]
        apart = (every[a] & ~some[b]) | (every[b] & ~some[a])
        group = self.groups[level]
        return ((np.bitwise_count(apart) <= self.max_bits) & (apart & self.block == 0)
                & ((group[a] != group[b]) | (group[a] < 0)))

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        if not len(a):
            return
        while len(a):
            x, y = self.parent[a], self.parent[b]
            np.minimum.at(self.parent, np.maximum(x, y), np.minimum(x, y))
            while (self.parent != (up := self.parent[self.parent])).any():
                self.parent = up
            left = self.parent[a] != self.parent[b]
            a, b = a[left], b[left]
        self._note_groups()

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places in the input of each grouped fingerprint and of one that stands for its group."""
        top = len(self.levels) - 1
        open_pairs = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        step = np.arange(FANOUT)
        while open_pairs:
            level, a, b = open_pairs.pop()
            if len(a) > PAIRS:
                open_pairs.append((level, a[PAIRS:], b[PAIRS:]))
                a, b = a[:PAIRS], b[:PAIRS]
            near = self._near(level, a, b)
            a, b = a[near], b[near]
            if level == 0:
                self._unite(a, b)
            elif len(a):
                a, b = (np.repeat(a * FANOUT, FANOUT ** 2) + np.tile(np.repeat(step, FANOUT), len(a)),
                        np.repeat(b * FANOUT, FANOUT ** 2) + np.tile(step, len(b) * FANOUT))
                real = (a <= b) & (b < len(self.levels[level - 1][0])) if level > 1 else (a < b) & (b < len(self.parent))
                open_pairs.append((level - 1, a[real], b[real]))
        grouped = np.flatnonzero(self.parent != np.arange(len(self.parent)))
        return self.order[grouped], self.order[self.parent[grouped]]


def block_masks(max_bits: int) -> list[int]:
    """The bits of each two of max_bits + 2 blocks that make up 64 bits."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint and component_id of every row.

    Documents link when their fingerprints differ in at most max_bits bits; component_id is the
    smallest doc_id reached over any number of links. Texts of no words, null ones too, have
    fingerprint 0 and link like others. Rows that repeat an id are fingerprinted one by one and each
    gets the group of its own text. Rows without an id join a group but never name or link one.
    Equal fingerprints are one entry of the index, so exact copies cost nothing beyond their own row.
    """
    prints = materialize(fingerprints(docs, shingle_words, doc_id, text))
    entries = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    masks = block_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = entries.where("first_id is not null").select("fingerprint", "first_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("value"))
        for i, mask in enumerate(signed)])).alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        for i, mask in enumerate(masks if rows else []):
            own = rows.filter(pa.compute.equal(rows.column("block"), i))
            if own.num_rows > 1:
                ids = own.column("first_id").to_numpy()
                a, b = GrayIndex(own.column("fingerprint").to_numpy().view(np.uint64), max_bits, mask).links()
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    edges = (dealt.select("fingerprint", "first_id", "part.block", "part.value").repartition("block", "value")
             .select("fingerprint", "first_id", "block").mapInArrow(run, "a long, b long"))
    found = components(edges)
    groups = entries.join(found, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(materialize(groups), "fingerprint").select("doc_id", "fingerprint", "component_id")
