"""Product sessions and call alerts, kept up to date from export files read as streams.

Both streams are plain aggregations in update mode, without a watermark: a row counts however late it comes. Each batch
writes only the groups that it changed to a folder of its own, and readers take the latest state of each group. A batch
that is repeated after a stop writes its folder again, and the checkpoint knows which files were read, so nothing is lost
or counted twice. The result is then stored as a table under the same root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.operators.staging import stg_call_trackers, stg_calls, stg_product_events
from revline.plans.refresh import read_table, replace_table
from revline.settings import DEFAULT_AS_OF
from revline.streaming.usage_stream import as_of_root, latest_rows, table_stream, write_epochs


def _run(changes: DataFrame, root: str) -> DataFrame:
    """Take in every file that is available now, from where the last run stopped; returns all changes so far."""
    (changes.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
     .foreachBatch(write_epochs(f"{root}/changes")).trigger(availableNow=True).start().awaitTermination())
    return changes.sparkSession.read.schema(changes.schema.add("epoch", "long")).parquet(f"{root}/changes")


def session_parts(events: DataFrame, gap: str) -> DataFrame:
    """Each user's events in fixed stretches as long as the gap; those of one stretch are always in one session."""
    return events.groupBy("product_user_id", F.window("event_timestamp", gap).start.alias("stretch")).agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"),
        F.count(F.lit(1)).alias("events"), F.collect_set("feature").alias("features"))


def sessions(parts: DataFrame, gap: str) -> DataFrame:
    """Join a user's stretches where the next begins at most gap after the one before."""
    in_order = Window.partitionBy("product_user_id").orderBy("stretch")
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr(f"interval {gap}"), F.lit(True))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("product_user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("features")))).cast("long").alias("features")).drop("session")


def product_sessions(spark: SparkSession, landing_dir: str, root: str, as_of: str = DEFAULT_AS_OF, gap: str = "24 hours",
                     files_per_trigger: int = 1000) -> DataFrame:
    """Read new event files, then store and return every user's sessions.

    A session is a longest run of one user's events in which each comes at most gap after the one before.
    """
    root = as_of_root(f"{root}/{gap.replace(' ', '-')}", as_of)
    events = stg_product_events(table_stream(spark, landing_dir, "product_events", files_per_trigger), as_of)
    parts = latest_rows(_run(session_parts(events, gap), root), ("product_user_id", "stretch"))
    replace_table(sessions(parts, gap), f"{root}/sessions")
    return read_table(spark, f"{root}/sessions")


def call_risks(calls: DataFrame, trackers: DataFrame) -> DataFrame:
    """Calls on which risks or objections were raised, with how often.

    Calls and trackers are gathered under the call's id, whichever comes first; a call without the other isn't reported yet.
    """
    values = ("opp_id", "owner_id", "call_date", "next_steps_mentioned")
    mentions = lambda category: F.coalesce(F.sum(F.when(F.col("category") == category, F.col("mention_count"))), F.lit(0)).cast("long")
    rows = calls.select("call_id", F.struct(*values).alias("call")).unionByName(
        trackers.where(F.col("tracker_category").isin("Risk", "Objection"))
        .select("call_id", F.col("tracker_category").alias("category"), "mention_count"), allowMissingColumns=True)
    found = rows.groupBy("call_id").agg(F.max("call").alias("call"), mentions("Risk").alias("risk_mentions"),
                                        mentions("Objection").alias("objection_mentions"))
    return found.where("call is not null and risk_mentions + objection_mentions > 0").select(
        "call_id", *[F.col(f"call.{v}").alias(v) for v in values], "risk_mentions", "objection_mentions")


def call_risk_alerts(spark: SparkSession, landing_dir: str, root: str, as_of: str = DEFAULT_AS_OF, files_per_trigger: int = 1000) -> DataFrame:
    """Read new call and tracker files, then store and return the alerts: one for each call, with its latest counts."""
    root = as_of_root(root, as_of)
    calls = stg_calls(table_stream(spark, landing_dir, "calls", files_per_trigger), as_of)
    trackers = stg_call_trackers(table_stream(spark, landing_dir, "call_trackers", files_per_trigger))
    replace_table(latest_rows(_run(call_risks(calls, trackers), root), ("call_id",)), f"{root}/alerts")
    return read_table(spark, f"{root}/alerts")
