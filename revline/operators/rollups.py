"""Child-table rollups that the marts attach by key.

Each rollup aggregates before it is joined, so a parent never fans out, and
each is a plain ``groupBy().agg()``: Spark combines partial aggregates on the
map side, so a hot key (one account holding a large share of deals, calls
or events) is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import avg_where, count_where, month_start, ratio, sum_where


def is_open():
    return ~F.col("is_closed")


def is_won():
    return F.col("is_won")


def is_lost():
    return F.col("stage") == "Closed Lost"


def is_completed():
    return F.col("disposition") == "Completed"


PRICING_CATEGORIES = ("Pricing", "Discount", "Budget")


def account_deal_stats(opps: DataFrame) -> DataFrame:
    """Deal counts, open pipeline, won revenue and deal dates per account."""
    return opps.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_opportunities"),
        count_where(is_open()).alias("open_opportunities"),
        count_where(is_won()).alias("won_opportunities"),
        count_where(is_lost()).alias("lost_opportunities"),
        sum_where(is_open(), "amount").alias("open_pipeline"),
        sum_where(is_won(), "amount").alias("closed_won_revenue"),
        avg_where(is_won(), "amount").alias("avg_won_deal_size"),
        F.min("created_date").alias("first_opp_date"),
        F.max("created_date").alias("last_opp_date"),
    )


def account_contact_stats(contacts: DataFrame) -> DataFrame:
    """Contacts, Champions and Economic Buyers per account."""
    return contacts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("contact_count"),
        count_where(F.col("role") == "Champion").alias("champion_count"),
        count_where(F.col("role") == "Economic Buyer").alias("economic_buyer_count"),
    )


def rep_deal_stats(opps: DataFrame) -> DataFrame:
    """Pipeline, forecast amounts, win rate and accounts worked per owner."""
    closed = count_where(F.col("is_closed"))
    won = count_where(is_won())
    return opps.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("total_opportunities"),
        count_where(is_open()).alias("open_opportunities"),
        won.alias("won_deals"),
        count_where(is_lost()).alias("lost_deals"),
        sum_where(is_open(), "amount").alias("open_pipeline"),
        sum_where(is_won(), "amount").alias("closed_won_revenue"),
        sum_where(F.col("forecast_category") == "Commit", "amount").alias("commit_amount"),
        sum_where(F.col("forecast_category") == "Best Case", "amount").alias("best_case_amount"),
        avg_where(is_won(), "amount").alias("avg_deal_size"),
        F.coalesce(ratio(won, closed), F.lit(0.0)).alias("win_rate_raw"),
        F.countDistinct("account_id").alias("accounts_worked"),
    )


def rep_call_stats(calls: DataFrame) -> DataFrame:
    """Calls, completed calls and completed-call means per owner."""
    return calls.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("total_calls"),
        count_where(is_completed()).alias("completed_calls"),
        avg_where(is_completed(), "duration_minutes").alias("avg_call_duration"),
        avg_where(is_completed(), "talk_ratio_rep").alias("avg_talk_ratio"),
        avg_where(is_completed(), "question_count").alias("avg_questions_per_call"),
    )


def deal_call_stats(calls: DataFrame) -> DataFrame:
    """Call counts, completed minutes, means and first/last call per deal id."""
    return calls.groupBy("opp_id").agg(
        F.count(F.lit(1)).alias("total_calls"),
        count_where(is_completed()).alias("completed_calls"),
        F.coalesce(sum_where(is_completed(), "duration_minutes"), F.lit(0)).cast("long")
        .alias("total_call_minutes"),
        avg_where(is_completed(), "talk_ratio_rep").alias("avg_talk_ratio"),
        avg_where(is_completed(), "question_count").alias("avg_questions_per_call"),
        count_where(F.col("next_steps_mentioned")).alias("calls_with_next_steps"),
        F.min("call_date").alias("first_call_date"),
        F.max("call_date").alias("last_call_date"),
    )


def _mention_sums(category: str = "tracker_category", mentions: str = "mention_count") -> list:
    cat = F.col(category)

    def total(cond):
        return sum_where(cond, mentions).cast("long")

    return [
        total(cat == "Competitor").alias("competitor_mentions"),
        total(cat.isin(*PRICING_CATEGORIES)).alias("pricing_mentions"),
        total(cat == "Risk").alias("risk_mentions"),
        total(cat == "Buying Signal").alias("buying_signal_mentions"),
        total(cat == "Objection").alias("objection_mentions"),
        total(cat == "Security").alias("security_mentions"),
        total(cat == "Technical").alias("technical_mentions"),
    ]


def deal_mentions(calls: DataFrame, trackers: DataFrame) -> DataFrame:
    """Topic mention totals per deal, over the trackers of its staged calls.

    Trackers are summed per call first (map-side combinable), then joined to
    the one-row-per-call side and summed per deal, so the join carries at
    most one row per call.  A sum is null only when every term is null, at
    both levels, so it equals the flat sum over the deal's trackers.
    """
    per_call = trackers.groupBy("call_id").agg(*_mention_sums())
    names = [c for c in per_call.columns if c != "call_id"]
    joined = per_call.join(calls.select("call_id", "opp_id"), "call_id", "inner")
    return joined.groupBy("opp_id").agg(*[F.sum(n).cast("long").alias(n) for n in names])


def deal_stakeholders(roles: DataFrame) -> DataFrame:
    """Buying-committee counts per deal."""
    role = F.col("role")
    return roles.groupBy("opp_id").agg(
        F.count(F.lit(1)).alias("stakeholder_count"),
        count_where(role == "Champion").alias("champion_count"),
        count_where(role == "Economic Buyer").alias("economic_buyer_count"),
        count_where(role == "Technical Evaluator").alias("technical_evaluator_count"),
        count_where(role == "Executive Sponsor").alias("executive_sponsor_count"),
        count_where(role == "Blocker").alias("blocker_count"),
        count_where(F.col("is_primary")).alias("primary_contact_count"),
    )


def deal_lead_attribution(leads: DataFrame) -> DataFrame:
    """Smallest lead id and smallest lead source per converted deal, independently."""
    return (leads.where(F.col("converted_opp_id").isNotNull())
            .groupBy(F.col("converted_opp_id").alias("opp_id"))
            .agg(F.min("lead_id").alias("attributed_lead_id"),
                 F.min("source").alias("attributed_lead_source")))


def call_topics(trackers: DataFrame) -> DataFrame:
    """Distinct topics and categories, total mentions and category sums per call."""
    return trackers.groupBy("call_id").agg(
        F.countDistinct("tracker_name").alias("unique_topics"),
        F.countDistinct("tracker_category").alias("unique_categories"),
        F.coalesce(F.sum("mention_count"), F.lit(0)).cast("long").alias("total_mentions"),
        *_mention_sums(),
    )


def lead_engagement(activities: DataFrame) -> DataFrame:
    """Activity counts, campaigns touched and first/last touch per lead."""
    t = F.col("activity_type")
    return activities.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.countDistinct("campaign_id").alias("campaigns_touched"),
        F.min("activity_date").alias("first_activity_date"),
        F.max("activity_date").alias("last_activity_date"),
        count_where(t == "Form Fill").alias("form_fills"),
        count_where(t == "Email Click").alias("email_clicks"),
        count_where(t == "Webinar Attended").alias("webinars_attended"),
        count_where(t == "Content Download").alias("content_downloads"),
    )


def first_touch(activities: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign of each lead's earliest touch that names a known campaign.

    Touches are joined to the campaign attributes first, and the earliest is
    a ``min`` over (activity_date, activity_id, campaign fields): an
    aggregate with a map-side partial, so a lead with a very large number of
    touches never lands in one sort.  Ending in the per-lead aggregate also
    tells the optimizer the result is unique per lead, so a mart that uses
    none of its columns drops the whole rollup, activity scan included.
    """
    camp = campaigns.select(
        "campaign_id", F.col("name").alias("first_campaign_name"),
        F.col("channel").alias("first_campaign_channel"), F.col("type").alias("first_campaign_type"),
        F.abs("cost").alias("first_campaign_cost"))
    touches = (activities.where(F.col("campaign_id").isNotNull())
               .select("lead_id", "activity_date", "activity_id", "campaign_id")
               .join(camp, "campaign_id", "inner"))
    fields = ("first_campaign_name", "first_campaign_channel", "first_campaign_type", "first_campaign_cost")
    first = touches.groupBy("lead_id").agg(
        F.min(F.struct("activity_date", "activity_id", "campaign_id", *fields)).alias("t"))
    return first.select("lead_id", F.col("t.campaign_id").alias("first_campaign_id"),
                        *[F.col(f"t.{c}").alias(c) for c in fields])


FEATURE_COUNTS = (
    ("api_events", "API"),
    ("report_events", "Reports"),
    ("dashboard_events", "Dashboard Builder"),
    ("integration_events", "Integrations"),
    ("automation_events", "Workflow Automation"),
    ("export_events", "Data Export"),
)


def account_month_usage(events: DataFrame) -> DataFrame:
    """Users, features, events and feature/action counts per account and month.

    Users and features are grouped apart, each on its few columns, so that no event is
    copied for the distinct counts and no task holds events by all columns at once.
    """
    month = ["account_id", "usage_month"]
    dated = events.withColumn("usage_month", month_start("event_timestamp"))
    users = dated.select(*month, "product_user_id").distinct().groupBy(*month).agg(
        F.count("product_user_id").alias("active_users"))
    by_feature = dated.groupBy(*month, "feature").agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("action") == "create").alias("create_actions"),
        count_where(F.col("action") == "view").alias("view_actions"))
    features = by_feature.groupBy(*month).agg(
        F.sum("n").alias("total_events"),
        F.count("feature").alias("unique_features_used"),
        *[F.sum(F.when(F.col("feature") == value, F.col("n")).otherwise(0)).alias(name) for name, value in FEATURE_COUNTS],
        F.sum("create_actions").alias("create_actions"),
        F.sum("view_actions").alias("view_actions"))
    # the two halves of a month are added up, not joined, as a key may be null
    halves = users.unionByName(features, allowMissingColumns=True)
    return halves.groupBy(*month).agg(*[F.sum(name).alias(name) for name in halves.columns if name not in month])


def usage_trend(monthly: DataFrame) -> DataFrame:
    """Previous active month's events and the relative change against it."""
    from pyspark.sql import Window

    w = Window.partitionBy("account_id").orderBy("usage_month")
    prev = F.lag("total_events").over(w)
    with_prev = monthly.withColumn("prev_month_events", prev)
    return with_prev.withColumn(
        "usage_trend_pct",
        ratio(F.col("total_events") - F.col("prev_month_events"), F.col("prev_month_events")))
