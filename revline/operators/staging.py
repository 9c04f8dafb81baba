"""Cleaning rules that turn each raw table into its staged table.

Every rule keeps all raw columns in raw order and type.  Filters run before
deduplication, so an invalid newer row of a deal is removed and an older
valid row of that id survives.  Dedup ties are broken by the other raw
columns in schema order, ascending, nulls last, so the winner does not depend
on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import (clamp, fix_sign, keep_first, replace_columns, tie_break_order,
                               valid_email)
from revline.settings import DEFAULT_AS_OF, as_of_literal


def require(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_future(df: DataFrame, ts: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Keep rows dated at or before as_of; a null date drops the row."""
    return df.where(F.col(ts) <= as_of_literal(as_of))


def stg_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with an id; sign errors in head count and revenue fixed."""
    df = require(accounts, "account_id")
    return replace_columns(df, {"employee_count": fix_sign("employee_count"), "arr": fix_sign("arr")})


def stg_opportunities(opportunities: DataFrame) -> DataFrame:
    """One current, valid row per deal id.

    Rows need an id, an account and a close date on or after the creation
    date.  Amount is made absolute and days_in_stage clamped to 0..365; the
    latest created_at wins per opp_id.
    """
    df = require(opportunities, "opp_id", "account_id").where(
        F.col("close_date") >= F.col("created_date"))
    df = replace_columns(df, {"amount": fix_sign("amount"),
                              "days_in_stage": clamp("days_in_stage", 0, 365)})
    order = [F.col("created_at").desc_nulls_last()] + tie_break_order(df, ["opp_id", "created_at"])
    return keep_first(df, ["opp_id"], order)


def stg_stage_history(stage_history: DataFrame) -> DataFrame:
    """Complete stage rows; negative stage durations floored at zero."""
    df = require(stage_history, "stage_history_id", "opp_id", "stage")
    return replace_columns(df, {
        "entered_at": F.col("entered_at").cast("timestamp_ntz"),
        "exited_at": F.col("exited_at").cast("timestamp_ntz"),
        "days_in_stage": clamp("days_in_stage", 0),
    })


def stg_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts with contact and account ids; malformed emails nulled."""
    df = require(contacts, "contact_id", "account_id")
    return replace_columns(df, {"email": valid_email("email")})


def stg_contact_roles(contact_roles: DataFrame) -> DataFrame:
    """One role row per (contact, deal): the smallest contact_role_id."""
    df = require(contact_roles, "contact_role_id", "contact_id", "opp_id")
    order = [F.col("contact_role_id").asc()] + tie_break_order(
        df, ["contact_role_id", "contact_id", "opp_id"])
    return keep_first(df, ["contact_id", "opp_id"], order)


def stg_leads(leads: DataFrame) -> DataFrame:
    """Leads with an id; malformed emails nulled and negative scores fixed."""
    df = require(leads, "lead_id")
    return replace_columns(df, {"email": valid_email("email"), "score": fix_sign("score")})


def stg_calls(calls: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Past calls with an id; signs fixed and the rep talk ratio clamped to 0..1."""
    df = drop_future(require(calls, "call_id"), "call_date", as_of)
    return replace_columns(df, {
        "duration_minutes": fix_sign("duration_minutes"),
        "talk_ratio_rep": clamp("talk_ratio_rep", 0.0, 1.0),
        "longest_monologue_sec": fix_sign("longest_monologue_sec"),
    })


def stg_call_trackers(call_trackers: DataFrame) -> DataFrame:
    """Topic detections with id, call and name; mention counts made absolute."""
    df = require(call_trackers, "tracker_id", "call_id", "tracker_name")
    return replace_columns(df, {"mention_count": fix_sign("mention_count")})


def stg_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns with an id; negative costs fixed."""
    df = require(campaigns, "campaign_id")
    return replace_columns(df, {"cost": fix_sign("cost")})


def stg_lead_activities(lead_activities: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Past marketing touches with id and lead; null or unknown campaigns kept."""
    return drop_future(require(lead_activities, "activity_id", "lead_id"), "activity_date", as_of)


def stg_product_users(product_users: DataFrame) -> DataFrame:
    """One current row per product user: the latest signup_date wins."""
    df = require(product_users, "product_user_id", "account_id")
    df = replace_columns(df, {"email": valid_email("email")})
    order = [F.col("signup_date").desc_nulls_last()] + tie_break_order(
        df, ["product_user_id", "signup_date"])
    return keep_first(df, ["product_user_id"], order)


def stg_product_events(product_events: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Past telemetry with event and user ids; null accounts and unknown users kept."""
    return drop_future(require(product_events, "event_id", "product_user_id"),
                       "event_timestamp", as_of)


# The staging rule of each raw table, and whether it takes as_of.
STAGING_RULES = {
    "accounts": (stg_accounts, False),
    "opportunities": (stg_opportunities, False),
    "stage_history": (stg_stage_history, False),
    "contacts": (stg_contacts, False),
    "contact_roles": (stg_contact_roles, False),
    "leads": (stg_leads, False),
    "calls": (stg_calls, True),
    "call_trackers": (stg_call_trackers, False),
    "campaigns": (stg_campaigns, False),
    "lead_activities": (stg_lead_activities, True),
    "product_users": (stg_product_users, False),
    "product_events": (stg_product_events, True),
}


def stage(raw_name: str, raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply the staging rule of one raw table."""
    rule, timed = STAGING_RULES[raw_name]
    return rule(raw, as_of) if timed else rule(raw)
