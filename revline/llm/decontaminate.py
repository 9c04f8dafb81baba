"""Benchmark decontamination by a prefix-filtered set join and exact checks.

A window is a fixed number of consecutive words of a benchmark item. Seen as a set of short shingles,
a document can only hold a window if it holds all of its shingles, so it is enough to look for the
window's rarest one. The join on that shingle is followed by bounds on place and length and by an
exact comparison of the words.

Documents are read once. A bitmap of fixed size that marks the benchmark's shingles leaves only the
stretches of text around possible matches; a very large benchmark fills it and lets more text
through, but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revline.llm import words as W
from revline.settings import materialize

#: Bits of the shingle bitmap, as a power of two: 512 KB.
BITMAP_BITS = 22
#: Longer stretches are cut into pieces that overlap by a window, as every shingle carries its piece along.
PIECE_WORDS = 40

_STRETCHES = "doc_id long, n_words long, stretches array<struct<start: long, words: string>>"
_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def item_words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_extract_all(lower, F.lit(_WORD), F.lit(1))


def _pieces(words: str, length: Column, wanted: str) -> Column:
    """All runs of so many words, joined by spaces, with their places from 0."""
    return F.posexplode(F.transform(F.sequence(F.lit(1), F.size(words) - length + 1),
                                    lambda i: F.array_join(F.slice(words, i, length), " "))).alias("place", wanted)


def item_windows(items: DataFrame, window_words: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """item_id, window and its length for every distinct window; a shorter item is one window."""
    found = items.select(F.col(item_id).alias("item_id"), item_words(F.col(text)).alias("w")).where("size(w) > 0")
    found = found.withColumn("length", F.least(F.size("w"), F.lit(window_words)))
    return found.select("item_id", "length", _pieces("w", F.col("length"), "window")).drop("place").distinct()


def _slots(words: W.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all shingles of so many words within one text, and their bits in the bitmap."""
    hashes = W.windows(words.hashes(lower=True), size)
    at = np.flatnonzero(words.room()[:len(hashes)] >= size)
    return at, (W.mix(hashes[at] + np.uint64(size)) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _bitmap(windows: DataFrame, sizes: list[int]) -> np.ndarray:
    """Bits of all shingles of the windows. Its size is fixed, and so is that of what is collected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "window"):
            words = W.split(batch.column("window"), W.ALPHANUMERIC)
            bits = [_slots(words, size)[1] for size in sizes]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(bits)))], ["bit"])

    marked = np.zeros(1 << BITMAP_BITS, dtype=bool)
    marked[[row.bit for row in windows.select("window").mapInArrow(run, "bit long").distinct().toLocalIterator()]] = True
    return np.packbits(marked)


def _stretches(docs: DataFrame, bitmap: np.ndarray, sizes: list[int], window_words: int) -> DataFrame:
    """Every row's number of words, and pieces of the stretches that may hold a window, with enough words around."""
    schema = to_arrow_schema(StructType.fromDDL(_STRETCHES))
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.tobytes())
    lower = W.LOWER.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(np.frombuffer(shared.value, np.uint8)).view(bool)
        for batch in W.slices(batches):
            words = W.split(batch.column("text"), W.ALPHANUMERIC)
            near = np.zeros(len(words.starts) + 1, dtype=np.int32)
            first, last = words.first[:-1], words.first[1:]
            for size in sizes:
                at, bits = _slots(words, size)
                at = at[marked[bits]]
                doc = np.searchsorted(words.first, at, side="right") - 1
                around = window_words - size
                np.add.at(near, np.maximum(at - around, first[doc]), 1)
                np.add.at(near, np.minimum(at + size + around, last[doc]), -1)
            inside = np.cumsum(near)[:-1] > 0
            begins = inside.copy()
            begins[1:] &= ~inside[:-1]
            ends = inside.copy()
            ends[:-1] &= ~inside[1:]
            cuts = words.first[(words.first > 0) & (words.first < len(inside))]
            begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            found: list[list] = [[] for _ in range(batch.num_rows)]
            pieces = ((doc, at, min(at + PIECE_WORDS + window_words - 1, b))
                      for doc, a, b in zip((np.searchsorted(words.first, begins, side="right") - 1).tolist(), begins.tolist(), ends.tolist())
                      for at in range(a, b, PIECE_WORDS) if at == a or b - at >= window_words)
            for doc, a, b in pieces:
                text = b" ".join([words.data[s:e].tobytes() for s, e in zip(words.starts[a:b], words.ends[a:b])])
                found[doc].append({"start": a - int(words.first[doc]), "words": text.translate(lower).decode()})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(found, schema.field("stretches").type)], schema=schema)

    return docs.mapInArrow(run, _STRETCHES)


def benchmark_overlap(docs: DataFrame, items: DataFrame, window_words: int = 10, shingle_words: int = 5,
                      doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of every document stands in benchmark windows, and of which items.

    Returns one row per input row: doc_id, n_words, n_hit (words inside any window's occurrence),
    n_items and items (sorted as strings). Null and empty texts have no words and no hits, on either
    side. Repeated documents give repeated rows; repeated items count once. Hits of an item without
    an id count, but the item isn't listed. An empty benchmark hits nothing.
    """
    windows = materialize(item_windows(items, window_words, item_id, item_text).withColumn(
        "size", F.least("length", F.lit(shingle_words))))
    sizes = [row[0] for row in windows.select("size").distinct().collect()]
    read = materialize(_stretches(docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text"),
                                  _bitmap(windows, sizes), sizes, window_words)
                       .withColumn("row", F.monotonically_increasing_id()))

    stretch = read.select("row", F.explode("stretches").alias("s")).select(
        "row", "s.start", F.split("s.words", " ").alias("w"))
    shingles = stretch.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>"))).where("size(w) >= size").select(
        "row", "start", "w", _pieces("w", F.col("size"), "shingle"))
    counts = shingles.groupBy("shingle").count()
    parts = windows.withColumn("v", F.split("window", " ")).select(
        "item_id", "window", "length", _pieces("v", F.col("size"), "shingle"))
    rarest = (parts.join(counts, "shingle", "left").groupBy("item_id", "window", "length")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "shingle", F.col("place").alias("offset"))).alias("least"))
              .where("least.n > 0").select("item_id", "window", "length", "least.shingle", "least.offset"))
    # both sides grow with their tables, and repeated words look small once they are compressed
    hits = (shingles.join(rarest.hint("merge"), "shingle").withColumn("at", F.col("place") - F.col("offset"))
            .where("at >= 0 and at + length <= size(w)")
            .where(F.array_join(F.slice("w", F.col("at") + 1, F.col("length")), " ") == F.col("window"))
            .select("row", "item_id", (F.col("start") + F.col("at")).alias("first"), (F.col("start") + F.col("at") + F.col("length")).alias("end")))
    hits = materialize(hits)
    before = Window.partitionBy("row").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    covered = (hits.groupBy("row", "first").agg(F.max("end").alias("end"))
               .withColumn("done", F.greatest("first", F.coalesce(F.max("end").over(before), F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("done"), F.lit(0))).alias("n_hit")))
    listed = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (read.select("row", "doc_id", "n_words").join(covered, "row", "left").join(listed, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
