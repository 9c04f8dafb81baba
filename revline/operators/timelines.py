"""What was true at the time of an event, and how long deals last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.functions import flag


def latest_before(rows: DataFrame, events: DataFrame, key: str, at: str, when: str, tie: str, values: Sequence[str]) -> DataFrame:
    """Add the values of each row's latest event: same key, and its time ``when`` at or before the row's time ``at``.

    Of events at one time the one with the largest ``tie`` counts. Every row stays once; without such an event, a key or
    a time, the values are null. Each day of a key is worked on by itself, and only the last event of a day is carried on
    to later ones, so a busy key is spread over many tasks.
    """
    event = F.struct(F.col(when).alias("t"), F.col(tie).alias("tie"), *values)
    known = events.where(F.col(key).isNotNull() & F.col(when).isNotNull()).select(
        F.col(key).alias("k"), F.col(when).cast("date").alias("day"), event.alias("event"))
    placed = rows.select(F.col(key).alias("k"), F.col(at).cast("date").alias("day"), F.struct(*rows.columns).alias("row"))
    can_match = F.col("k").isNotNull() & F.col("day").isNotNull()

    ends = known.groupBy("k", "day").agg(F.max("event").alias("event"))
    asked = placed.where(can_match).select("k", "day").distinct()
    earlier = Window.partitionBy("k").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (ends.unionByName(asked, allowMissingColumns=True).groupBy("k", "day").agg(F.max("event").alias("event"))
            .select("k", "day", F.max("event").over(earlier).alias("carried")).where("carried is not null"))

    so_far = Window.partitionBy("k", "day").orderBy("t", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    same_day = (placed.where(can_match).withColumn("t", F.col(f"row.{at}"))
                .unionByName(known.withColumn("t", F.col("event.t")), allowMissingColumns=True)
                .withColumn("event", F.max("event").over(so_far)).where("row is not null").drop("t"))
    found = same_day.join(days, ["k", "day"], "left").withColumn("event", F.coalesce("event", "carried"))
    found = found.unionByName(placed.where(~can_match), allowMissingColumns=True)
    return found.select("row.*", *[F.col(f"event.{v}").alias(v) for v in values])


def call_deal_stages(calls: DataFrame, opps: DataFrame, history: DataFrame) -> DataFrame:
    """Each call with the stage that its deal was in at that time, and the present one."""
    entered = history.select("opp_id", F.col("stage").alias("stage_at_call"), F.col("entered_at").alias("stage_entered_at"), "stage_history_id")
    then = latest_before(calls.select("call_id", "opp_id", "call_date"), entered, "opp_id", "call_date", "stage_entered_at",
                         "stage_history_id", ["stage_at_call", "stage_entered_at"])
    return then.join(opps.select("opp_id", F.col("stage").alias("present_stage")), "opp_id", "left").select(
        "call_id", "opp_id", "call_date", "stage_at_call", "stage_entered_at", "present_stage")


def deal_time_to_close(opps: DataFrame) -> DataFrame:
    """Per account segment and day of age at which deals closed: the share still open after it (Kaplan-Meier), and the median.

    Open deals count as long as they were watched. Deals are counted per day first, so the running sums are over days.
    """
    days = opps.where("cycle_days is not null").groupBy("account_segment", F.col("cycle_days").cast("long").alias("day")).agg(
        F.count("*").alias("deals"), F.count_if(flag(F.col("is_closed"))).alias("closed_deals"))
    in_order = Window.partitionBy("account_segment").orderBy("day")
    at_risk = F.sum("deals").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    left = days.withColumn("at_risk", at_risk).where("closed_deals > 0").withColumn(
        "share_open", F.product(1 - F.col("closed_deals") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    median = F.min(F.when(F.round("share_open", 9) <= 0.5, F.col("day"))).over(Window.partitionBy("account_segment"))
    return left.select("account_segment", "day", "at_risk", "closed_deals", "share_open", median.alias("median_days"))
