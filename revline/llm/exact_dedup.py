"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is reduced to one row per
digest, freed of known digests by a sort-merge anti-join that reads the index without shuffling it,
and the rest is appended. Texts themselves are never shuffled, only their 32-byte digests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.settings import materialize


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space read as one space; null is empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """The digests seen so far and the document that was kept for each.

    path: the index's folder, which must be shared on a cluster; it is created on first use.
    buckets: fixed when the index is created, by default the number of shuffle partitions; choose it so that one bucket of the full index fits a
    task, as later batches are joined bucket by bucket. It is kept beside the index, in <path>.layout, for later sessions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        layout = f"{path.rstrip('/')}.layout"
        wanted = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.createDataFrame([(wanted,)], "buckets int").coalesce(1).write.mode("ignore").parquet(layout)
        self.buckets = buckets = spark.read.parquet(layout).first().buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Index a batch and tell which of its documents stay.

        Returns one row per input row: doc_id, keep_id, group_size (equal texts in this batch),
        kept and digest. Of new equal texts the smallest doc_id stays; a text that the index holds
        already keeps its earlier document. Adding a batch again, as after a lost run, changes
        nothing. A null text equals an empty one. Rows that repeat a doc_id are one document and
        share its fate; rows without an id stay only if no equal text has one. No rows, no result.
        """
        seen = materialize(docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_digest(text).alias("digest")))
        groups = materialize(seen.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")))
        fresh = groups.join(self.read().hint("merge"), "digest", "left_anti")
        fresh.select("digest", F.col("first_id").alias("keep_id")).repartition(self.buckets, "digest").write.insertInto(self.table)
        known = materialize(groups.join(self.read().hint("merge"), "digest").select("digest", "keep_id", "group_size"))
        return seen.join(known, "digest").select(
            "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "digest")
