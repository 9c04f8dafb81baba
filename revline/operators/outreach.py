"""Rule-based outreach emails as column expressions over each account's context.

The first deal, first call and first lead are position 1 of the context
lists (found with a map-side ``min`` per account); the usage row is the
account's latest month.  Template fields that are null print as ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.functions import as_text, format_money
from revline.operators import context as C

NO_INFORMATION = "No information found about this account/prospect"
# Fixed email lines around the opening and reason sentences.
GREETING = "Hello, "
PLEASANTRY = "I hope you're doing well."
CLOSING_QUESTION = ("Would it be worth finding a few minutes this week to compare priorities and "
                    "see if there is a useful next step?")
SIGN_OFF = "Best,"
SIGNATURE = "<Name>"

REASON_NEXT_STEP = "The next step listed is {}, so I thought it would be useful to reconnect to discuss next steps."
REASON_BUYING = "This seemed like a timely moment to followup due to previous interest in purchase."
REASON_RISK = ("I also saw some risk or objection signals in recent calls, which may be worth "
               "addressing directly.")
REASON_USAGE = "The product usage trend also looked like a useful signal for a conversation."
REASON_DEFAULT = "I thought there may be a useful reason to compare priorities and see where we can help."


def signals(dim_accounts: DataFrame, fct_opportunities: DataFrame, fct_calls: DataFrame,
            fct_funnel: DataFrame, fct_product_usage: DataFrame) -> DataFrame:
    """One row per account with the first deal, first call, first lead and usage fields."""
    opp = C.first_opportunity(fct_opportunities).select(
        "account_id", F.lit(True).alias("has_deal"), F.col("stage").alias("deal_stage"),
        F.col("amount").alias("deal_amount"), F.col("next_step").alias("deal_next_step"),
        F.col("buying_signal_mentions").alias("deal_buying_signals"))
    call = C.first_call(fct_calls).select(
        "account_id", F.col("risk_mentions").alias("call_risk"),
        F.col("objection_mentions").alias("call_objections"))
    lead = C.first_lead(fct_funnel).select(
        "account_id", F.lit(True).alias("has_lead"), F.col("email").alias("lead_email"),
        F.col("first_campaign_name").alias("lead_campaign"))
    usage = C.context_usage(fct_product_usage).select(
        "account_id", F.lit(True).alias("has_usage"), "engagement_tier", "active_users",
        "usage_trend_pct")
    return (dim_accounts.select("account_id", "name", "industry")
            .join(opp, "account_id", "left").join(call, "account_id", "left")
            .join(lead, "account_id", "left").join(usage, "account_id", "left"))


def opening_sentence() -> Column:
    """First sentence: from the first deal, else usage, else a lead, else the profile."""
    name = as_text("name")
    campaign = F.when(F.col("lead_campaign").isNull() | (F.col("lead_campaign") == ""),
                      F.lit("your marketing programs")).otherwise(F.col("lead_campaign"))
    return (F.when(F.col("has_deal"), F.concat(
                F.lit("I noticed "), name, F.lit(" has an opportunity in "), as_text("deal_stage"),
                F.lit(" with "), format_money("deal_amount"), F.lit(" in scope.")))
            .when(F.col("has_usage"), F.concat(
                F.lit("I noticed "), name, F.lit(" is currently in the "), as_text("engagement_tier"),
                F.lit(" product usage tier with "), as_text("active_users"), F.lit(" active users.")))
            .when(F.col("has_lead"), F.concat(
                F.lit("I saw recent engagement from "), as_text("lead_email"), F.lit(" around "),
                campaign, F.lit(".")))
            .otherwise(F.concat(F.lit("I was looking at "), name, F.lit(" and your work in "),
                                as_text("industry"), F.lit("."))))


def reason_sentence() -> Column:
    """Second sentence: the first signal that holds, in priority order."""
    head, tail = REASON_NEXT_STEP.split("{}")
    next_step = F.col("deal_next_step")
    return (F.when(F.col("has_deal") & next_step.isNotNull() & (next_step != ""),
                   F.concat(F.lit(head), next_step, F.lit(tail)))
            .when(F.col("has_deal") & (F.coalesce(F.col("deal_buying_signals"), F.lit(0)) > 0),
                  F.lit(REASON_BUYING))
            .when((F.coalesce(F.col("call_risk"), F.lit(0)) > 0)
                  | (F.coalesce(F.col("call_objections"), F.lit(0)) > 0), F.lit(REASON_RISK))
            .when(F.col("has_usage") & F.col("usage_trend_pct").isNotNull(), F.lit(REASON_USAGE))
            .otherwise(F.lit(REASON_DEFAULT)))


def email_text(opening: Column, reason: Column) -> Column:
    """The full email, each line ended by a line feed; a nameless account gets a fixed notice."""
    lines = [F.lit(GREETING), F.lit(""), F.lit(PLEASANTRY), F.lit(""), opening, F.lit(""), reason,
             F.lit(""), F.lit(CLOSING_QUESTION), F.lit(""), F.lit(SIGN_OFF), F.lit(SIGNATURE)]
    body = F.concat(*[piece for line in lines for piece in (line, F.lit("\n"))])
    nameless = F.col("name").isNull() | (F.col("name") == "")
    return F.when(nameless, F.lit(NO_INFORMATION)).otherwise(body)


def outreach_opening(sig: DataFrame) -> DataFrame:
    return sig.select("account_id", opening_sentence().alias("opening"))


def outreach_reason(sig: DataFrame) -> DataFrame:
    return sig.select("account_id", reason_sentence().alias("reason"))


def draft_emails(sig: DataFrame) -> DataFrame:
    return sig.select("account_id", email_text(opening_sentence(), reason_sentence()).alias("email_text"))


def money_text(opps: DataFrame) -> DataFrame:
    """Each deal amount as display money text."""
    return opps.select("opp_id", format_money("amount").alias("amount_text"))


def outreach(best: DataFrame, drafts: DataFrame) -> DataFrame:
    """Each resolved input with the draft of its best account.

    An input whose account has no dim_accounts row (no id, or an id unknown
    to the marts) gets the fixed "No information found" notice.
    """
    d = drafts.select("account_id", "email_text")
    joined = best.join(d, "account_id", "left")
    return joined.select("input_id", "query", "input_type", "account_id", "account_name", "confidence",
                         "reason", "source_table", "source_column", "matched_value",
                         F.coalesce("email_text", F.lit(NO_INFORMATION)).alias("email_text"))
