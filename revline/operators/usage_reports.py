"""Product adoption reports over ``fct_product_usage``.

The mart has one row per (account_id, usage_month), the null account being
one group, so per-month account counts are plain counts; counts across
months need a distinct count.  Means are over account-month rows and round
half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import business_order, month_start, round_half_away

TIER_ORDER = ("Power User", "Regular", "Occasional", "Rare")

# Feature label and its event-count column, in report order.
TRACKED_FEATURES = (
    ("Dashboard Builder", "dashboard_events"),
    ("Reports", "report_events"),
    ("API", "api_events"),
    ("Integrations", "integration_events"),
    ("Workflow Automation", "automation_events"),
    ("Data Export", "export_events"),
)


def usage_overview(usage: DataFrame) -> DataFrame:
    """One row: active accounts, events, user-months and per-row means."""
    return usage.agg(
        F.countDistinct("account_id").alias("active_accounts"),
        F.sum("total_events").alias("total_events"),
        F.sum("active_users").alias("total_user_months"),
        round_half_away(F.avg("total_events"), 1).alias("avg_events_per_account_month"),
        round_half_away(F.avg("active_users"), 1).alias("avg_users_per_account_month"),
        round_half_away(F.avg("unique_features_used"), 1).alias("avg_features_used"))


def monthly_usage(usage: DataFrame) -> DataFrame:
    """Per month: active accounts, summed active users and events."""
    out = usage.groupBy("usage_month").agg(
        F.count("account_id").alias("active_accounts"),
        F.sum("active_users").alias("active_users"),
        F.sum("total_events").alias("total_events"))
    return out.orderBy(F.col("usage_month").asc_nulls_last())


def segment_usage(usage: DataFrame) -> DataFrame:
    """Per segment: accounts, mean events, users and features, API and automation totals."""
    out = usage.groupBy("account_segment").agg(
        F.countDistinct("account_id").alias("accounts"),
        round_half_away(F.avg("total_events"), 0).alias("avg_events"),
        round_half_away(F.avg("active_users"), 1).alias("avg_users"),
        round_half_away(F.avg("unique_features_used"), 1).alias("avg_features"),
        F.sum("api_events").alias("total_api_events"),
        F.sum("automation_events").alias("total_automation_events"))
    return out.orderBy(F.col("avg_events").desc_nulls_last())


def feature_adoption(usage: DataFrame) -> DataFrame:
    """Event totals of six tracked features, one row each, largest first."""
    totals = usage.agg(*[F.sum(c).alias(c) for _, c in TRACKED_FEATURES])
    rows = F.array(*[F.struct(F.lit(label).alias("feature"), F.col(c).alias("events"))
                     for label, c in TRACKED_FEATURES])
    return totals.select(F.inline(rows)).orderBy(F.col("events").desc_nulls_last())


def engagement_tiers(usage: DataFrame) -> DataFrame:
    """Per tier: accounts ever in it and mean monthly events, users, features."""
    out = usage.groupBy("engagement_tier").agg(
        F.countDistinct("account_id").alias("accounts"),
        round_half_away(F.avg("total_events"), 0).alias("avg_events"),
        round_half_away(F.avg("active_users"), 1).alias("avg_users"),
        round_half_away(F.avg("unique_features_used"), 1).alias("avg_features"))
    return out.orderBy(business_order("engagement_tier", TIER_ORDER))


def usage_vs_arr(usage: DataFrame) -> DataFrame:
    """Paying accounts per segment and tier: accounts, mean ARR and events."""
    out = usage.where(F.col("account_arr") > 0).groupBy("account_segment", "engagement_tier").agg(
        F.countDistinct("account_id").alias("accounts"),
        round_half_away(F.avg("account_arr"), 0).alias("avg_arr"),
        round_half_away(F.avg("total_events"), 0).alias("avg_events"))
    return out.orderBy(F.col("account_segment").asc_nulls_last(), F.col("avg_arr").desc_nulls_last())


def top_accounts(usage: DataFrame, limit: int = 25) -> DataFrame:
    """The accounts (by name, segment and ARR) with the most product events."""
    keys = ["account_name", "account_segment", "account_arr"]
    out = usage.where(F.col("account_name").isNotNull()).groupBy(*keys).agg(
        F.sum("total_events").alias("total_events"),
        F.max("active_users").alias("peak_users"),
        round_half_away(F.avg("unique_features_used"), 0).alias("avg_features"),
        F.max("engagement_tier").alias("latest_tier"))
    return out.orderBy(F.col("total_events").desc_nulls_last(),
                       *[F.col(k).asc_nulls_last() for k in keys]).limit(limit)


def active_users_approx(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per account and month, with exact event counts.

    Uses DataSketches HLL sketches with 2^lg_config_k buckets.  A group's
    sketch starts as a short list of hashed users and only becomes a fixed
    HLL array (at most 2^(lg_config_k - 1) bytes) once it holds many, so small
    groups stay small and near exact, while the relative standard error of a
    large group is about 1.04 / sqrt(2^lg_config_k) (0.8% at 14).  Sketches
    merge map-side, so a hot account costs one sketch per task, not its events.
    """
    out = events.groupBy("account_id", month_start("event_timestamp").alias("usage_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_user_id", lg_config_k)).alias("approx"),
        F.count(F.lit(1)).alias("total_events"))
    return out.select("account_id", "usage_month",
                      F.greatest(F.col("approx"), F.lit(1)).cast("long").alias("approx_active_users"),
                      "total_events")
