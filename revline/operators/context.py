"""Each account's context for outreach, built for all accounts at once.

The deal, call and lead lists are flat tables with a 1-based ``position``
per account (no length cap), computed by ``positions_within`` so a very
large account never sorts in a single task.  ``account_context`` nests the
same lists, cut into pages of bounded size, next to the profile and latest
usage month, so no record grows with the largest account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions.ranking import SortKey, first_within, positions_within

SUMMARY_COLUMNS = ("account_id", "name", "industry", "employee_count", "arr", "region", "segment",
                   "total_opportunities", "open_opportunities", "won_opportunities",
                   "lost_opportunities", "open_pipeline", "closed_won_revenue", "contact_count",
                   "champion_count", "economic_buyer_count")

OPPORTUNITY_FIELDS = ("opp_name", "stage", "amount", "close_date", "forecast_category", "next_step",
                      "competitor", "loss_reason", "total_calls", "buying_signal_mentions",
                      "risk_mentions", "objection_mentions", "pricing_mentions")
# Open deals first, then closed, then unknown; latest close first; then id.
OPPORTUNITY_ORDER = (SortKey("is_closed", rank_values=(False, True, None)),
                     SortKey("close_date", descending=True), SortKey("opp_id"))

CALL_FIELDS = ("call_date", "call_type", "duration_minutes", "next_steps_mentioned",
               "buying_signal_mentions", "risk_mentions", "objection_mentions",
               "competitor_mentions", "pricing_mentions")
CALL_ORDER = (SortKey("call_date", descending=True), SortKey("call_id"))

MARKETING_FIELDS = ("first_name", "last_name", "email", "lead_source", "lead_status", "lead_score",
                    "total_activities", "campaigns_touched", "email_clicks", "webinars_attended",
                    "content_downloads", "first_campaign_name", "first_campaign_channel")
MARKETING_ORDER = (SortKey("lead_score", descending=True), SortKey("lead_id"))

USAGE_FIELDS = ("usage_month", "active_users", "total_events", "unique_features_used",
                "usage_trend_pct", "engagement_tier", "api_events", "dashboard_events",
                "integration_events", "automation_events")


def context_summary(dim_accounts: DataFrame) -> DataFrame:
    """Profile and pipeline fields of every account."""
    return dim_accounts.select(*SUMMARY_COLUMNS)


def context_opportunities(fct_opportunities: DataFrame, group_size: str | None = None) -> DataFrame:
    """Every deal of every account, ordered open first then latest close."""
    src = fct_opportunities.select("account_id", "opp_id", "is_closed", *OPPORTUNITY_FIELDS)
    ranked = positions_within(src, "account_id", OPPORTUNITY_ORDER, group_size=group_size)
    extra = [group_size] if group_size else []
    return ranked.select("account_id", "position", *OPPORTUNITY_FIELDS, *extra)


def context_calls(fct_calls: DataFrame, group_size: str | None = None) -> DataFrame:
    """Every call reached through an account's deals, newest first."""
    src = fct_calls.select("account_id", "call_id", *CALL_FIELDS)
    ranked = positions_within(src, "account_id", CALL_ORDER, group_size=group_size)
    extra = [group_size] if group_size else []
    return ranked.select("account_id", "position", *CALL_FIELDS, *extra)


def context_marketing(fct_funnel: DataFrame, group_size: str | None = None) -> DataFrame:
    """Every lead converted into an account, highest score first."""
    src = fct_funnel.select(F.col("converted_account_id").alias("account_id"), "lead_id",
                            *MARKETING_FIELDS)
    ranked = positions_within(src, "account_id", MARKETING_ORDER, group_size=group_size)
    extra = [group_size] if group_size else []
    return ranked.select("account_id", "position", *MARKETING_FIELDS, *extra)


def context_usage(fct_product_usage: DataFrame) -> DataFrame:
    """Each account's latest month of product usage (one aggregate, no sort)."""
    latest = (fct_product_usage.where(F.col("account_id").isNotNull()).groupBy("account_id")
              .agg(F.max_by(F.struct(*USAGE_FIELDS), "usage_month").alias("u")))
    return latest.select("account_id", *[F.col(f"u.{c}").alias(c) for c in USAGE_FIELDS])


def first_opportunity(fct_opportunities: DataFrame) -> DataFrame:
    """Position 1 of each account's deal list."""
    return first_within(fct_opportunities, "account_id", OPPORTUNITY_ORDER, OPPORTUNITY_FIELDS)


def first_call(fct_calls: DataFrame) -> DataFrame:
    """Position 1 of each account's call list."""
    return first_within(fct_calls, "account_id", CALL_ORDER, CALL_FIELDS)


def first_lead(fct_funnel: DataFrame) -> DataFrame:
    """Position 1 of each account's converted-lead list."""
    src = fct_funnel.withColumn("account_id", F.col("converted_account_id"))
    return first_within(src, "account_id", MARKETING_ORDER, MARKETING_FIELDS)


def _pages(ranked: DataFrame, fields, page_size: int, name: str) -> DataFrame:
    """List entries grouped into pages of at most ``page_size``, in list order."""
    page = (F.floor((F.col("position") - 1) / F.lit(page_size)) + 1).cast("long")
    return (ranked.withColumn("page", page)
            .groupBy("account_id", "page")
            .agg(F.array_sort(F.collect_list(F.struct("position", *fields))).alias(name),
                 F.max("__size").alias(f"{name}_count")))


def account_context(dim_accounts: DataFrame, fct_opportunities: DataFrame, fct_calls: DataFrame,
                    fct_funnel: DataFrame, fct_product_usage: DataFrame,
                    page_size: int = 500) -> DataFrame:
    """Nested records per account: summary, ordered lists and latest usage.

    Every list entry is kept.  Lists are cut into pages of at most
    ``page_size`` entries, one record per (account, page), so a record's size
    stays bounded however many deals, calls or leads an account has.  An
    account whose lists all fit in one page has exactly one record (page 1);
    every account has a page 1, with empty lists where it has no entries.
    An account id that only the lists name gets a null summary.
    Each record repeats the summary, the latest usage month and the full
    list lengths; ``page_count`` says how many records the account has.
    """
    summary = context_summary(dim_accounts)
    opps = _pages(context_opportunities(fct_opportunities, "__size"), OPPORTUNITY_FIELDS,
                  page_size, "opportunities")
    calls = _pages(context_calls(fct_calls, "__size"), CALL_FIELDS, page_size, "calls")
    leads = _pages(context_marketing(fct_funnel, "__size"), MARKETING_FIELDS, page_size,
                   "marketing")
    usage = context_usage(fct_product_usage)
    usage = usage.select("account_id", F.struct(*USAGE_FIELDS).alias("product_usage"))
    summary = summary.select("account_id", F.struct(*SUMMARY_COLUMNS).alias("summary"))

    # The list lengths live on each list's pages; spread them to every page.
    counts = (opps.select("account_id", F.col("opportunities_count").alias("oc"),
                          F.lit(None).cast("long").alias("cc"), F.lit(None).cast("long").alias("lc"))
              .unionByName(calls.select("account_id", F.lit(None).cast("long").alias("oc"),
                                        F.col("calls_count").alias("cc"), F.lit(None).cast("long").alias("lc")))
              .unionByName(leads.select("account_id", F.lit(None).cast("long").alias("oc"),
                                        F.lit(None).cast("long").alias("cc"), F.col("marketing_count").alias("lc")))
              .groupBy("account_id")
              .agg(F.coalesce(F.max("oc"), F.lit(0)).alias("opportunity_count"),
                   F.coalesce(F.max("cc"), F.lit(0)).alias("call_count"),
                   F.coalesce(F.max("lc"), F.lit(0)).alias("lead_count")))
    pages_needed = F.greatest(F.lit(1), *[F.ceil(F.col(c) / F.lit(page_size))
                                          for c in ("opportunity_count", "call_count", "lead_count")])
    # Accounts outside dim_accounts keep their lists, with a null summary.
    per_account = (summary.join(counts, "account_id", "full")
                   .fillna(0, ["opportunity_count", "call_count", "lead_count"])
                   .withColumn("page_count", pages_needed.cast("long"))
                   .join(usage, "account_id", "left"))
    # One row per page; only accounts with more than one page make more than one.
    frame = per_account.withColumn("page", F.explode(F.sequence(F.lit(1).cast("long"), F.col("page_count"))))
    out = (frame.join(opps.drop("opportunities_count"), ["account_id", "page"], "left")
           .join(calls.drop("calls_count"), ["account_id", "page"], "left")
           .join(leads.drop("marketing_count"), ["account_id", "page"], "left"))
    empty = F.array()
    return out.select(
        "account_id", "page", "page_count", "summary",
        F.coalesce("opportunities", empty.cast(opps.schema["opportunities"].dataType)).alias("opportunities"),
        F.col("opportunity_count").cast("long").alias("opportunity_count"),
        F.coalesce("calls", empty.cast(calls.schema["calls"].dataType)).alias("calls"),
        F.col("call_count").cast("long").alias("call_count"),
        F.coalesce("marketing", empty.cast(leads.schema["marketing"].dataType)).alias("marketing"),
        F.col("lead_count").cast("long").alias("lead_count"),
        "product_usage")
