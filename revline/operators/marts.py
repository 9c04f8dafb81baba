"""The six marts: denormalised facts and dimensions over the staged tables.

Every mart attaches rollups that were aggregated per key beforehand, so the
left joins are one-to-one on the mart's grain and never fan out.  The
rollups and the mart grain share the join key, so Spark reuses the
aggregation's hash partitioning for the join instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revline.functions import days_between, flag, round_half_away, segment
from revline.operators import rollups as R
from revline.settings import DEFAULT_AS_OF, DEFAULT_ROSTER, as_of_date


def _zero(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def _account_columns(accounts: DataFrame, **columns: str) -> DataFrame:
    """One row per account id with the named columns, each read from the given one.

    Grouping tells Spark that the id is unique, so that it leaves the join out of
    reports that read none of the columns. Of repeated ids the smallest row counts.
    """
    row = F.struct(*[F.col(source).alias(name) for name, source in columns.items()])
    return accounts.groupBy("account_id").agg(F.min(row).alias("row")).select("account_id", "row.*")


def _left_join_known(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join in which rows without a key, which match nothing, are not shuffled."""
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema if f.name != key]
    joined = left.where(F.col(key).isNotNull()).join(right, key, "left")
    return joined.unionByName(left.where(F.col(key).isNull()).select("*", *empty))


def dim_accounts(accounts: DataFrame, opps: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each staged account with its pipeline, revenue, contacts and segment."""
    deals = R.account_deal_stats(opps)
    people = R.account_contact_stats(contacts)
    joined = accounts.join(deals, "account_id", "left").join(people, "account_id", "left")
    return joined.select(
        "account_id", "name", "industry", "employee_count", "arr", "region", "owner_id", "created_at",
        _zero("total_opportunities"), _zero("open_opportunities"), _zero("won_opportunities"),
        _zero("lost_opportunities"), _zero("open_pipeline"), _zero("closed_won_revenue"),
        "avg_won_deal_size", "first_opp_date", "last_opp_date",
        _zero("contact_count"), _zero("champion_count"), _zero("economic_buyer_count"),
        segment("employee_count").alias("segment"),
    )


def roster_frame(spark: SparkSession, roster: Iterable[tuple[int, str]] = DEFAULT_ROSTER) -> DataFrame:
    """The rep roster as a (owner_id, rep_name) table."""
    schema = T.StructType([T.StructField("owner_id", T.LongType(), False),
                           T.StructField("rep_name", T.StringType(), True)])
    return spark.createDataFrame([(int(i), n) for i, n in roster], schema)


def dim_reps(reps: DataFrame, opps: DataFrame, calls: DataFrame) -> DataFrame:
    """Each rostered rep's pipeline, forecast, win rate and call activity.

    Owners off the roster vanish in the join.
    """
    deals = R.rep_deal_stats(opps)
    talk = R.rep_call_stats(calls)
    joined = reps.join(deals, "owner_id", "left").join(talk, "owner_id", "left")
    return joined.select(
        "owner_id", "rep_name",
        _zero("total_opportunities"), _zero("open_opportunities"), _zero("won_deals"),
        _zero("lost_deals"), _zero("open_pipeline"), _zero("closed_won_revenue"),
        _zero("commit_amount"), _zero("best_case_amount"), "avg_deal_size",
        F.coalesce(round_half_away("win_rate_raw", 3), F.lit(0.0)).alias("win_rate"),
        _zero("accounts_worked"), _zero("total_calls"), _zero("completed_calls"),
        "avg_call_duration", "avg_talk_ratio", "avg_questions_per_call",
    )


def fct_opportunities(opps: DataFrame, accounts: DataFrame, calls: DataFrame, trackers: DataFrame,
                      roles: DataFrame, leads: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each staged deal with account, segment, call stats, topics, committee and lead.

    Account attributes and the four per-deal rollups hold each key once, so a
    report that reads none of their columns neither computes nor joins them.
    """
    a = _account_columns(accounts, account_name="name", industry="industry", employee_count="employee_count",
                         account_arr="arr", region="region")
    cs = R.deal_call_stats(calls)
    ti = R.deal_mentions(calls, trackers)
    st = R.deal_stakeholders(roles)
    la = R.deal_lead_attribution(leads)
    o = opps.withColumnRenamed("name", "opp_name")
    joined = (o.join(a, "account_id", "left").join(cs, "opp_id", "left").join(ti, "opp_id", "left")
              .join(st, "opp_id", "left").join(la, "opp_id", "left"))
    cycle = F.when(F.col("is_closed"), days_between("created_date", "close_date")).otherwise(
        days_between("created_date", as_of_date(as_of)))
    return joined.select(
        "opp_id", "opp_name", "stage", "amount", "close_date", "created_date", "lead_source",
        "forecast_category", "is_won", "is_closed", "competitor", "loss_reason", "days_in_stage",
        "next_step", "opportunity_type",
        "account_id", "account_name", "industry", "employee_count", "account_arr", "region",
        segment("employee_count").alias("account_segment"),
        "owner_id",
        _zero("total_calls"), _zero("completed_calls"), _zero("total_call_minutes"),
        "avg_talk_ratio", "avg_questions_per_call", _zero("calls_with_next_steps"),
        "first_call_date", "last_call_date",
        _zero("competitor_mentions"), _zero("pricing_mentions"), _zero("risk_mentions"),
        _zero("buying_signal_mentions"), _zero("objection_mentions"), _zero("security_mentions"),
        _zero("technical_mentions"),
        _zero("stakeholder_count"), _zero("champion_count"), _zero("economic_buyer_count"),
        _zero("technical_evaluator_count"), _zero("executive_sponsor_count"),
        _zero("blocker_count"), _zero("primary_contact_count"),
        "attributed_lead_id", "attributed_lead_source",
        cycle.alias("cycle_days"),
        "created_at",
    )


TOPIC_COLUMNS = ("unique_topics", "unique_categories", "total_mentions", "competitor_mentions",
                 "pricing_mentions", "risk_mentions", "security_mentions",
                 "buying_signal_mentions", "objection_mentions", "technical_mentions")


def fct_calls(calls: DataFrame, opps: DataFrame, accounts: DataFrame, trackers: DataFrame) -> DataFrame:
    """Each staged call with its deal, the deal's account and its topic totals.

    Calls on dropped or unknown deals keep null deal and account columns.
    """
    o = opps.select("opp_id", F.col("name").alias("opp_name"), F.col("stage").alias("opp_stage"),
                    F.col("amount").alias("opp_amount"), "forecast_category",
                    F.col("account_id"))
    a = _account_columns(accounts, account_name="name", industry="industry", region="region")
    topics = R.call_topics(trackers)
    joined = (calls.join(o, "opp_id", "left").join(a, "account_id", "left")
              .join(topics, "call_id", "left"))
    return joined.select(
        "call_id", "call_date", "duration_minutes", "direction", "call_type", "disposition",
        "num_participants", "talk_ratio_rep", "longest_monologue_sec", "question_count",
        "next_steps_mentioned", "opp_id", "opp_name", "opp_stage", "opp_amount",
        "forecast_category", "account_id", "account_name", "industry", "region", "owner_id",
        *[_zero(c) for c in TOPIC_COLUMNS],
    )


def fct_funnel(leads: DataFrame, activities: DataFrame, campaigns: DataFrame,
               opps: DataFrame) -> DataFrame:
    """Each staged lead with engagement, first touch, converted deal outcome and flags.

    Most leads name no deal; they skip the join with the deals.
    """
    eng = R.lead_engagement(activities)
    ft = R.first_touch(activities, campaigns)
    o = opps.select(F.col("opp_id").alias("converted_opp_id"), F.col("stage").alias("opp_stage"),
                    F.col("amount").alias("opp_amount"), F.col("is_won").alias("opp_is_won"),
                    F.col("is_closed").alias("opp_is_closed"),
                    F.col("close_date").alias("opp_close_date"),
                    F.col("created_date").alias("opp_created_date")).dropDuplicates(["converted_opp_id"])
    joined = (_left_join_known(leads, o, "converted_opp_id")
              .join(eng, "lead_id", "left").join(ft, "lead_id", "left"))
    status = F.col("status")
    converted = F.col("converted_opp_id").isNotNull()
    return joined.select(
        "lead_id", "first_name", "last_name", "email", "company",
        F.col("source").alias("lead_source"), F.col("status").alias("lead_status"),
        F.col("score").alias("lead_score"), F.col("created_at").alias("lead_created_at"),
        "converted_opp_id", "converted_account_id", "converted_date",
        converted.alias("is_converted"),
        _zero("total_activities"), _zero("campaigns_touched"), "first_activity_date",
        "last_activity_date", _zero("form_fills"), _zero("email_clicks"),
        _zero("webinars_attended"), _zero("content_downloads"),
        "first_campaign_id", "first_campaign_name", "first_campaign_channel",
        "first_campaign_type", "first_campaign_cost",
        "opp_stage", "opp_amount", "opp_is_won", "opp_is_closed", "opp_close_date",
        "opp_created_date",
        flag(status.isin("MQL", "SQL", "Converted")).alias("reached_mql"),
        flag(status.isin("SQL", "Converted")).alias("reached_sql"),
        converted.alias("reached_opportunity"),
        flag(F.col("opp_is_won")).alias("reached_closed_won"),
    )


def fct_product_usage(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly usage per account with trend, account attributes and engagement tier."""
    monthly = R.usage_trend(R.account_month_usage(events))
    a = _account_columns(accounts, account_name="name", industry="industry", account_arr="arr",
                         employee_count="employee_count")
    joined = monthly.join(a, "account_id", "left")
    ev = F.col("total_events")
    tier = (F.when((ev >= 100) & (F.col("unique_features_used") >= 5), F.lit("Power User"))
            .when(ev >= 30, F.lit("Regular")).when(ev >= 5, F.lit("Occasional"))
            .otherwise(F.lit("Rare")))
    return joined.select(
        "account_id", "account_name", "industry", "account_arr",
        segment("employee_count").alias("account_segment"),
        "usage_month", "active_users", "total_events", "unique_features_used",
        *[name for name, _ in R.FEATURE_COUNTS], "create_actions", "view_actions",
        "prev_month_events", "usage_trend_pct", tier.alias("engagement_tier"),
    )
