"""Deal, forecast and rep reports over the deal fact and the rep dimension.

``opps`` is ``fct_opportunities``: one row per staged deal (its opp_id is
unique, since staging keeps one row per deal and the account key is
unique), so "distinct deals" is a plain conditional count and every report
is one partial-plus-final aggregation over a handful of groups.

Terms: open is ``is_closed = false`` (null is neither open nor closed), won
is ``is_won = true``, lost is stage 'Closed Lost', closed is
``is_closed = true``.  Conditional sums add the amount where the condition
holds and 0 elsewhere, so they are null only when every term is null.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import (avg_where, business_order, count_where, month_start,
                               quarter_start, ratio, sum_where)


def is_open():
    return ~F.col("is_closed")


def is_won():
    return F.col("is_won")


def is_lost():
    return F.col("stage") == "Closed Lost"


def is_closed():
    return F.col("is_closed")


STAGE_ORDER = ("Prospecting", "Discovery", "Qualification", "Proposal", "Negotiation")
FORECAST_ORDER = ("Closed", "Commit", "Best Case", "Pipeline", "Omitted")
# Probability of closing applied to the open amount of each forecast category.
FORECAST_WEIGHTS = (("Commit", "0.90"), ("Best Case", "0.50"), ("Pipeline", "0.20"))


def _desc(name: str):
    return F.col(name).desc_nulls_last()


def deal_summary(opps: DataFrame) -> DataFrame:
    """One row: deal counts, open pipeline, won revenue, mean won size and cycle."""
    return opps.agg(
        F.count(F.lit(1)).alias("total_opportunities"),
        count_where(is_open()).alias("open_deals"),
        count_where(is_won()).alias("won_deals"),
        sum_where(is_open(), "amount").alias("open_pipeline"),
        sum_where(is_won(), "amount").alias("closed_won_revenue"),
        avg_where(is_won(), "amount").alias("avg_won_deal_size"),
        avg_where(is_won(), "cycle_days").alias("avg_sales_cycle_days"),
    )


def stage_distribution(opps: DataFrame) -> DataFrame:
    """Open deals and amount per stage, in funnel order."""
    out = opps.where(is_open()).groupBy("stage").agg(
        F.count(F.lit(1)).alias("deal_count"), F.sum("amount").alias("total_amount"))
    return out.orderBy(business_order("stage", STAGE_ORDER), F.col("stage").asc_nulls_last())


def monthly_deal_flow(opps: DataFrame) -> DataFrame:
    """Per creation month: amount still open, amount won and deals created."""
    out = opps.groupBy(month_start("created_date").alias("month")).agg(
        sum_where(is_open(), "amount").alias("pipeline_created"),
        sum_where(is_won(), "amount").alias("closed_won"),
        F.count(F.lit(1)).alias("deals_created"))
    return out.orderBy(F.col("month").asc_nulls_last())


def segment_deals(opps: DataFrame) -> DataFrame:
    """Per account segment: deals, open pipeline, won revenue, mean won size."""
    out = opps.groupBy("account_segment").agg(
        F.count(F.lit(1)).alias("deals"),
        sum_where(is_open(), "amount").alias("open_pipeline"),
        sum_where(is_won(), "amount").alias("closed_won"),
        avg_where(is_won(), "amount").alias("avg_deal_size"))
    return out.orderBy(_desc("open_pipeline"))


def region_deals(opps: DataFrame) -> DataFrame:
    """Per non-null account region: deals, open pipeline and won revenue."""
    out = opps.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("deals"),
        sum_where(is_open(), "amount").alias("open_pipeline"),
        sum_where(is_won(), "amount").alias("closed_won"))
    return out.orderBy(_desc("open_pipeline"))


def win_loss(opps: DataFrame) -> DataFrame:
    """Won, lost and open deals compared."""
    outcome = (F.when(is_won(), F.lit("Won")).when(is_lost(), F.lit("Lost")).otherwise(F.lit("Open")))
    out = opps.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_deal_size"),
        F.avg("cycle_days").alias("avg_cycle_days"),
        F.avg("total_calls").alias("avg_calls_per_deal"))
    return out.orderBy(_desc("total_amount"))


def win_rate_segment(opps: DataFrame) -> DataFrame:
    """Per segment: won, lost, closed and the win rate as a fraction."""
    out = opps.groupBy("account_segment").agg(
        count_where(is_won()).alias("won"), count_where(is_lost()).alias("lost"),
        count_where(is_closed()).alias("total_closed"))
    out = out.withColumn("win_rate_pct", ratio("won", "total_closed"))
    return out.orderBy(_desc("win_rate_pct"))


def loss_reasons(opps: DataFrame) -> DataFrame:
    """Lost deals per non-null loss reason."""
    out = opps.where(is_lost() & F.col("loss_reason").isNotNull()).groupBy("loss_reason").agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.sum("amount").alias("total_amount_lost"),
        F.avg("amount").alias("avg_deal_size"))
    return out.orderBy(_desc("deal_count"))


def competitor_analysis(opps: DataFrame) -> DataFrame:
    """Per named competitor: deals, wins, losses, win rate and mean mentions."""
    out = opps.where(F.col("competitor").isNotNull()).groupBy("competitor").agg(
        F.count(F.lit(1)).alias("deals"),
        count_where(is_won()).alias("won"),
        count_where(is_lost()).alias("lost"),
        ratio(count_where(is_won()), count_where(is_closed())).alias("win_rate_pct"),
        F.avg("competitor_mentions").alias("avg_competitor_mentions"))
    return out.orderBy(_desc("deals"))


def call_insights(opps: DataFrame) -> DataFrame:
    """Closed deals, won against not won: means of per-deal call activity."""
    outcome = F.when(is_won(), F.lit("Won")).otherwise(F.lit("Lost"))
    return opps.where(is_closed()).groupBy(outcome.alias("outcome")).agg(
        F.avg("total_calls").alias("avg_calls"),
        F.avg("total_call_minutes").alias("avg_total_minutes"),
        F.avg("avg_talk_ratio").alias("avg_rep_talk_ratio"),
        F.avg("avg_questions_per_call").alias("avg_questions"),
        F.avg("calls_with_next_steps").alias("avg_next_steps_calls"),
        F.avg("competitor_mentions").alias("avg_competitor_mentions"),
        F.avg("pricing_mentions").alias("avg_pricing_mentions"),
        F.avg("risk_mentions").alias("avg_risk_mentions"))


def stage_conversion(stage_history: DataFrame, deals: DataFrame) -> DataFrame:
    """Per non-closed stage: deals that reached it, later won, and the share.

    History rows are first reduced to distinct (deal, stage) pairs, so a
    deal's repeated rows count once and the join moves one row per pair.
    """
    reached = (stage_history.where(~F.col("stage").isin("Closed Won", "Closed Lost"))
               .select("opp_id", "stage").distinct())
    joined = reached.join(deals.select("opp_id", "is_won"), "opp_id", "inner")
    out = joined.groupBy("stage").agg(
        F.count(F.lit(1)).alias("total_deals"),
        count_where(is_won()).alias("eventually_won"))
    out = out.withColumn("pct_eventually_won", ratio("eventually_won", "total_deals"))
    return out.orderBy(business_order("stage", STAGE_ORDER), F.col("stage").asc_nulls_last())


def like_to_regex(pattern: str) -> str:
    """A LIKE pattern ('%' any run, '_' one character, all else literal) as a
    whole-string regular expression."""
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "(?s)^" + "".join(parts) + "$"


def filtered_deals(opps: DataFrame, segment: str = "%", limit: int = 50) -> DataFrame:
    """The largest deals whose account segment matches a LIKE pattern.

    The pattern is a literal parameter compiled to a regular expression on
    the driver, so a backslash in it is an ordinary character.
    """
    matched = opps.where(F.col("account_segment").rlike(like_to_regex(segment)))
    top = matched.orderBy(F.col("amount").desc_nulls_last(), F.col("opp_id").asc()).limit(limit)
    return top.select("opp_name", "account_name", "account_segment", "stage", "amount",
                      "close_date", "total_calls", "competitor", "cycle_days")


def forecast_summary(opps: DataFrame) -> DataFrame:
    """Open deals and closed-won bookings per forecast category."""
    out = opps.where(is_open() | (F.col("forecast_category") == "Closed")).groupBy("forecast_category").agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_deal_size"))
    return out.orderBy(business_order("forecast_category", FORECAST_ORDER),
                       F.col("forecast_category").asc_nulls_last())


def weighted_forecast(opps: DataFrame) -> DataFrame:
    """Open amount per category, plain and weighted by close probability.

    The weighted sum is exact decimal arithmetic, kept to 2 places.
    """
    cat = F.col("forecast_category")
    weight = None
    for name, w in FORECAST_WEIGHTS:
        lit = F.lit(Decimal(w))
        weight = F.when(cat == name, lit) if weight is None else weight.when(cat == name, lit)
    weight = weight.otherwise(F.lit(Decimal("0.00")))
    weighted = F.col("amount").cast("decimal(20,0)") * weight
    out = opps.where(is_open()).groupBy("forecast_category").agg(
        F.sum("amount").alias("unweighted"),
        F.sum(weighted).cast("decimal(38,2)").alias("weighted"))
    return out.orderBy(business_order("forecast_category", [n for n, _ in FORECAST_WEIGHTS]),
                       F.col("forecast_category").asc_nulls_last())


def quarterly_trends(opps: DataFrame) -> DataFrame:
    """Per close quarter: won, still open and lost amount, and deals won."""
    out = opps.groupBy(quarter_start("close_date").alias("quarter")).agg(
        sum_where(is_won(), "amount").alias("closed_won"),
        sum_where(is_open(), "amount").alias("still_open"),
        sum_where(is_lost(), "amount").alias("closed_lost"),
        count_where(is_won()).alias("won_count"))
    return out.orderBy(F.col("quarter").asc_nulls_last())


def rep_performance(reps: DataFrame) -> DataFrame:
    """Rep leaderboard by won revenue."""
    return reps.select("rep_name", "closed_won_revenue", "open_pipeline", "commit_amount",
                       "best_case_amount", "won_deals", "win_rate", "avg_deal_size",
                       "total_calls", "completed_calls").orderBy(_desc("closed_won_revenue"))


def rep_commit(reps: DataFrame) -> DataFrame:
    """Reps with Commit or Best Case forecast, by Commit amount."""
    return (reps.where((F.col("commit_amount") > 0) | (F.col("best_case_amount") > 0))
            .select("rep_name", "commit_amount", "best_case_amount", "open_pipeline",
                    "closed_won_revenue").orderBy(_desc("commit_amount")))


def source_win_rate(opps: DataFrame) -> DataFrame:
    """Per deal lead source: deals, wins, won revenue, win rate, won cycle."""
    out = opps.where(F.col("lead_source").isNotNull()).groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("deals"),
        count_where(is_won()).alias("won"),
        sum_where(is_won(), "amount").alias("won_revenue"),
        ratio(count_where(is_won()), count_where(is_closed())).alias("win_rate_pct"),
        avg_where(is_won(), "cycle_days").alias("avg_cycle_days"))
    return out.orderBy(_desc("won_revenue"))


def velocity_by_segment(opps: DataFrame) -> DataFrame:
    """Closed deals per segment: mean won and lost cycle and mean won amount."""
    out = opps.where(is_closed()).groupBy("account_segment").agg(
        avg_where(is_won(), "cycle_days").alias("avg_won_cycle_days"),
        avg_where(is_lost(), "cycle_days").alias("avg_lost_cycle_days"),
        avg_where(is_won(), "amount").alias("avg_won_amount"))
    return out.orderBy(F.col("avg_won_cycle_days").asc_nulls_last())


# Stage order of the duration report: the open stages, then the two closed ones.
DURATION_STAGE_ORDER = STAGE_ORDER + ("Closed Won", "Closed Lost")


def stage_durations(stage_history: DataFrame) -> DataFrame:
    """Time spent per pipeline stage, over the staged stage history.

    Per stage: stage visits, distinct deals, visits that have ended, visits
    still open (no exit time), and the mean and longest recorded days in the
    stage (open visits carry no days and are left out of both).  Deals that
    re-enter a stage count each visit.
    """
    days = F.col("days_in_stage")
    out = stage_history.groupBy("stage").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("opp_id").alias("deals"),
        count_where(F.col("exited_at").isNotNull()).alias("completed_visits"),
        count_where(F.col("exited_at").isNull()).alias("open_visits"),
        F.avg(days).alias("avg_days_in_stage"),
        F.max(days).alias("max_days_in_stage"))
    return out.orderBy(business_order("stage", DURATION_STAGE_ORDER), F.col("stage").asc_nulls_last())
