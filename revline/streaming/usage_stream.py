"""Monthly product usage per account, maintained from telemetry read as a stream.

Two stateful Structured Streaming queries read the event files of a landing
folder, apply the staging rule and keep:

* ``counts``: events and feature/action counts per (account, month), an
  additive aggregation whose state is one row per account-month;
* ``distinct``: the distinct (account, month, user) and (account, month,
  feature) keys via ``dropDuplicates``, counted per account-month.  Its state
  is keyed by user, so a hot account spreads over the state partitions.

A late event updates its own month however late it arrives (no watermark
drops it).  Both queries run in update mode: a micro-batch writes only the
account-months it changed, with their new totals, to its own ``epoch=<id>``
folder, so the work per trigger follows the new events, not the size of the
rollup.  A replayed epoch overwrites its own folder with the same rows, and
the file source's checkpoint records which files were read, so a restart
neither skips nor double counts a file.  ``read_usage_rollup`` takes the
latest version of each account-month (one aggregate over the written
changes) and joins the two tables into the rollup.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.functions import count_where, month_start
from revline.operators.rollups import FEATURE_COUNTS
from revline.operators.staging import stg_product_events
from revline.settings import DEFAULT_AS_OF
from revline.sources import RAW_SCHEMAS

ROLLUP_COLUMNS = ("account_id", "usage_month", "active_users", "total_events", "unique_features_used",
                  *[name for name, _ in FEATURE_COUNTS], "create_actions", "view_actions")


def table_stream(spark: SparkSession, landing_dir: str, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """One export in a landing folder as an unbounded stream in file order: files, or folders of files, ``<name>*.parquet``."""
    return (spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", True).parquet(f"{landing_dir}/{name}*.parquet"))


def usage_counts(events: DataFrame) -> DataFrame:
    feat, act = F.col("feature"), F.col("action")
    return events.groupBy("account_id", "usage_month").agg(
        F.count(F.lit(1)).alias("total_events"),
        *[count_where(feat == value).alias(name) for name, value in FEATURE_COUNTS],
        count_where(act == "create").alias("create_actions"),
        count_where(act == "view").alias("view_actions"))


def usage_distincts(events: DataFrame) -> DataFrame:
    keys = F.array(F.struct(F.lit("user").alias("kind"), F.col("product_user_id").cast("string").alias("value")),
                   F.struct(F.lit("feature").alias("kind"), F.col("feature").alias("value")))
    kv = events.select("account_id", "usage_month", F.explode(keys).alias("kv")).select(
        "account_id", "usage_month", "kv.kind", "kv.value")
    unique = kv.where(F.col("value").isNotNull()).dropDuplicates(["account_id", "usage_month", "kind", "value"])
    return unique.groupBy("account_id", "usage_month").agg(
        count_where(F.col("kind") == "user").alias("active_users"),
        count_where(F.col("kind") == "feature").alias("unique_features_used"))


def write_epochs(path: str):
    """A sink that writes each batch to a folder of its own, again if the batch is repeated."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
    return write


def latest_rows(changes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The row of each key from its latest epoch (null keys form their own group)."""
    values = [c for c in changes.columns if c not in keys and c != "epoch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def as_of_root(root: str, as_of: str) -> str:
    """State and tables of one as_of, as another one lets other events through."""
    return f"{root.rstrip('/')}/as_of_{re.sub('[^0-9A-Za-z]+', '-', as_of)}"


def start_usage_rollup(spark: SparkSession, landing_dir: str, root: str, as_of: str = DEFAULT_AS_OF,
                       available_now: bool = False, files_per_trigger: int = 1000):
    """Start both streaming queries; returns them (callers await or stop them)."""
    root = as_of_root(root, as_of)
    events = stg_product_events(table_stream(spark, landing_dir, "product_events", files_per_trigger), as_of)
    events = events.withColumn("usage_month", month_start("event_timestamp"))
    started = []
    for name, frame in (("counts", usage_counts(events)), ("distinct", usage_distincts(events))):
        writer = (frame.writeStream.outputMode("update")
                  .option("checkpointLocation", f"{root}/checkpoints/{name}")
                  .foreachBatch(write_epochs(f"{root}/tables/{name}")))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        started.append(writer.start())
    return started


def read_usage_rollup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The current rollup: one row per (account_id, usage_month)."""
    root = as_of_root(root, as_of)
    keys = ("account_id", "usage_month")
    counts = latest_rows(spark.read.parquet(f"{root}/tables/counts"), keys)
    distinct = latest_rows(spark.read.parquet(f"{root}/tables/distinct"), keys)
    keys = [counts["account_id"].eqNullSafe(distinct["account_id"]),
            counts["usage_month"] == distinct["usage_month"]]
    joined = counts.join(distinct.hint("merge"), keys, "inner").select(
        counts["account_id"], counts["usage_month"], "active_users", "total_events",
        "unique_features_used", *[n for n, _ in FEATURE_COUNTS], "create_actions", "view_actions")
    return joined.select(*ROLLUP_COLUMNS)


def run_usage_rollup(spark: SparkSession, landing_dir: str, root: str,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Process every file available now (resuming from the checkpoints), then read the rollup."""
    for query in start_usage_rollup(spark, landing_dir, root, as_of, available_now=True):
        query.awaitTermination()
    return read_usage_rollup(spark, root, as_of)
