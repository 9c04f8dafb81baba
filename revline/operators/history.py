"""Reports that follow deals, users and campaign touches over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import month_start
from revline.settings import DEFAULT_AS_OF, as_of_literal


def usage_retention(events: DataFrame) -> DataFrame:
    """Per cohort (month of a user's first event) and later month: users still active.

    Events are reduced to one row per user and month before users meet their cohort.
    """
    active = events.where("product_user_id is not null").groupBy(
        "product_user_id", month_start("event_timestamp").cast("date").alias("month")).agg(F.lit(1).alias("one"))
    first = active.groupBy("product_user_id").agg(F.min("month").alias("cohort_month"))
    months = active.join(first, "product_user_id").groupBy("cohort_month", "month").agg(F.count("*").alias("active_users"))
    size = months.where("month = cohort_month").select("cohort_month", F.col("active_users").alias("cohort_users"))
    return months.join(size, "cohort_month").select(
        "cohort_month", F.round(F.months_between("month", "cohort_month")).cast("long").alias("months_since"),
        "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def stage_snapshots(opps: DataFrame, history: DataFrame, first_month: str = "2022-01", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per month's end and stage: deals that were then open in it, and their present amount.

    A deal's last stage of each month holds until the month of its next one, so the history is cut to
    one row per deal and month and then spread over the months that it covers.
    """
    start = F.to_date(F.lit(first_month + "-01"))
    last = F.add_months(F.trunc(as_of_literal(as_of).cast("date"), "month"), -1)
    entered = history.where("entered_at is not null").groupBy(
        "opp_id", F.trunc(F.col("entered_at").cast("date"), "month").alias("month")).agg(
        F.max_by("stage", F.struct("entered_at", "stage_history_id")).alias("stage"))
    spans = entered.groupBy("opp_id").agg(F.sort_array(F.collect_list(F.struct("month", "stage"))).alias("s")).select(
        "opp_id", F.explode(F.transform("s", lambda x, i: F.struct(
            F.greatest(x["month"], start).alias("first"), x["stage"].alias("stage"),
            F.least(F.coalesce(F.add_months(F.get("s", i + 1)["month"], -1), last), last).alias("last")))).alias("x"))
    held = spans.where("x.first <= x.last and x.stage not in ('Closed Won', 'Closed Lost')")
    return (held.join(opps.select("opp_id", "amount"), "opp_id")
            .select(F.explode(F.sequence("x.first", "x.last", F.expr("interval 1 month"))).alias("month"), "x.stage", "amount")
            .groupBy(F.last_day("month").alias("month_end"), "stage")
            .agg(F.count("*").alias("deals"), F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount")))


def campaign_attribution(campaigns: DataFrame, activities: DataFrame, leads: DataFrame, opps: DataFrame) -> DataFrame:
    """Per campaign: touches of leads before they became won deals, and its equal shares of those deals.

    Touches are counted per deal and campaign first, so a busy campaign is small before it is joined.
    """
    won = opps.where("is_won").select("opp_id", F.coalesce("amount", F.lit(0)).alias("amount"))
    converted = leads.select("lead_id", F.col("converted_opp_id").alias("opp_id"), "converted_date").join(won, "opp_id")
    known = campaigns.select("campaign_id").distinct()
    touches = (activities.join(converted, "lead_id").where(F.col("activity_date").cast("date") <= F.col("converted_date"))
               .groupBy("opp_id", "campaign_id").agg(F.count("*").alias("n"), F.max("amount").alias("amount"))
               .join(known, "campaign_id", "left_semi"))
    total = touches.groupBy("opp_id").agg(F.sum("n").alias("all_touches"))
    credited = touches.join(total, "opp_id").groupBy("campaign_id").agg(
        F.sum("n").alias("touches"), F.count("*").alias("won_deals"),
        F.sum(F.col("amount") * F.col("n") / F.col("all_touches")).alias("revenue"))
    revenue = F.coalesce("revenue", F.lit(0.0))
    return campaigns.join(credited, "campaign_id", "left").select(
        "campaign_id", F.col("name").alias("campaign_name"), "cost",
        F.coalesce("touches", F.lit(0)).cast("long").alias("touches"), F.coalesce("won_deals", F.lit(0)).cast("long").alias("won_deals"),
        revenue.alias("attributed_revenue"),
        F.when(F.col("cost") != 0, (revenue - F.col("cost")) / F.col("cost")).alias("return_on_cost"))
