"""Questions that slices of a corpus ask about the whole corpus.

Documents are stored once in slices of bounded size. A slice gives one row for each of its distinct
keys, such as word windows. Each row is joined with the total of its key over all slices, and the
answers meet the slices that asked. Only keys that stand in several slices have an answer; a slice
knows all about the others itself. Texts aren't shuffled, as the stored slices are bucketed by their number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.llm import words as W
from revline.settings import ensure_checkpoint_dir

#: What a slice asks, and what it is told.
ROWS = "slice long, key long, value long"


def store_slices(docs: DataFrame, doc_id: str, text: str, slice_bytes: int) -> DataFrame:
    """slice, doc_ids and texts: every row once, about slice_bytes of text a slice."""
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(W.slices(batches, size=slice_bytes)):
            whole = lambda column: pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), column)
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + number]), whole(batch.column("doc_id")), whole(batch.column("text").cast(pa.string()))],
                ["slice", "doc_ids", "texts"])

    name = f"slices_{uuid.uuid4().hex}"
    (docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text")
     .mapInArrow(run, "slice long, doc_ids array<long>, texts array<string>")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "slice").format("parquet").option("compression", "zstd")
     .option("path", f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}").saveAsTable(name))
    return spark.table(name)


def key_rows(number: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """A slice's distinct uint64 keys with a whole number for each, as ROWS."""
    return pa.table([np.full(len(keys), number, np.int64), keys.view(np.int64), values.astype(np.int64)], names=["slice", "key", "value"])


def each_slice(slices: DataFrame, work: Callable[[int, pa.Array, pa.Array], pa.Table], schema: str) -> DataFrame:
    """The rows that work makes of each slice's number, doc_ids and texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from work(batch["slice"][i].as_py(), batch["doc_ids"][i].values, batch["texts"][i].values).to_batches()

    return slices.mapInArrow(run, schema)


def ask(rows: DataFrame, combine: Callable[[str], Column]) -> DataFrame:
    """As ROWS: for each row, the combined value of all slices that hold its key, where it differs from the row's own.

    combine: F.sum of positive values, so that a key has answers if other slices hold it too, or F.min, so that only slices
    with a larger value have one. A window joins each row with its key's total in one shuffle. A key that every slice holds
    has a row for each of them, which Spark reads in turn and spills if need be.
    """
    whole = combine("value").over(Window.partitionBy("key"))
    return rows.withColumn("whole", whole).where("whole <> value").select("slice", "key", F.col("whole").alias("value"))


class Answers:
    """What a slice was told: keys in order, with their values."""

    def __init__(self, told: pa.Table):
        keys = told["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], told["value"].to_numpy()[order]

    def of(self, keys: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The values of the keys; own: the slice's values, which hold for keys without an answer."""
        told, place = self.has(keys), np.searchsorted(self.keys, keys)
        out = own.copy()
        out[told] = self.values[place[told]]
        return out

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key has an answer."""
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys


def with_answers(slices: DataFrame, told: DataFrame, work: Callable[[int, pa.Array, pa.Array, Answers], pa.Table], schema: str) -> DataFrame:
    """Like each_slice, with what each slice was told."""

    def run(own: pa.Table, answers: pa.Table) -> pa.Table:
        return work(own["slice"][0].as_py(), own["doc_ids"][0].values, own["texts"][0].values, Answers(answers))

    return slices.groupBy("slice").cogroup(told.groupBy("slice")).applyInArrow(run, schema)
