"""Legacy rules for BI-workbook usage and deal chat exports.

They take the raw ``workbook_usage``, ``workbooks``, ``chat_channels`` and
``chat_messages`` tables (schemas in ``sources.schemas.LEGACY_SCHEMAS``) and
follow the same conventions as the live staging rules: filters first, raw
column order kept, the as_of instant replacing the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import count_where, fix_sign, month_start, replace_columns, round_half_away
from revline.operators.quality import run_data_tests
from revline.operators.staging import drop_future, require
from revline.settings import DEFAULT_AS_OF

WORKBOOK_ACTIONS = (("views", "view"), ("explores", "explore"), ("exports", "export"),
                    ("schedules", "schedule"), ("embed_views", "embed_view"))


def stg_workbook_usage(usage: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Usage events with an id, not after as_of; negative durations made positive."""
    df = drop_future(require(usage, "event_id"), "event_time", as_of)
    return replace_columns(df, {"duration_seconds": fix_sign("duration_seconds")})


def stg_workbooks(workbooks: DataFrame) -> DataFrame:
    """Workbooks with an id."""
    return require(workbooks, "workbook_id")


def stg_chat_channels(channels: DataFrame) -> DataFrame:
    """Deal chat channels with an id and a name."""
    return require(channels, "channel_id", "channel_name")


def stg_chat_messages(messages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Messages with message and channel ids, not after as_of; response times made positive."""
    df = drop_future(require(messages, "message_id", "channel_id"), "sent_at", as_of)
    return replace_columns(df, {"response_time_minutes": fix_sign("response_time_minutes")})


def fct_workbook_usage(usage: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Monthly usage per user and workbook: action counts, durations, queries and a tier."""
    keys = ["user_id", "user_name", "user_role", "user_team", "workbook_id"]
    act = F.col("action")
    monthly = usage.groupBy(*keys, month_start("event_time").alias("usage_month")).agg(
        F.count(F.lit(1)).alias("total_events"),
        *[count_where(act == value).alias(name) for name, value in WORKBOOK_ACTIONS],
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("long").alias("total_duration_seconds"),
        F.coalesce(F.avg("duration_seconds"), F.lit(0.0)).alias("avg_duration_raw"),
        F.coalesce(F.sum("queries_run"), F.lit(0)).cast("long").alias("total_queries_run"))
    wb = workbooks.select("workbook_id", F.col("name").alias("workbook_name"),
                          F.col("category").alias("workbook_category"), F.col("type").alias("workbook_type"))
    ev = F.col("total_events")
    tier = (F.when(ev >= 20, F.lit("Power User")).when(ev >= 10, F.lit("Regular"))
            .when(ev >= 3, F.lit("Occasional")).otherwise(F.lit("Rare")))
    return monthly.join(wb, "workbook_id", "left").select(
        *keys, "workbook_name", "workbook_category", "workbook_type", "usage_month", "total_events",
        *[name for name, _ in WORKBOOK_ACTIONS], "total_duration_seconds",
        round_half_away(F.col("total_duration_seconds") / F.lit(60.0), 1).alias("total_duration_minutes"),
        round_half_away("avg_duration_raw", 1).alias("avg_duration_seconds"),
        "total_queries_run", tier.alias("engagement_tier"))


# Keys of the legacy exports, each tested unique and not null, and their references.
LEGACY_KEYS = {"workbook_usage": "event_id", "workbooks": "workbook_id", "chat_channels": "channel_id",
               "chat_messages": "message_id"}
LEGACY_RELATIONSHIPS = (("chat_messages", "channel_id", "chat_channels", "channel_id"),
                        ("workbook_usage", "workbook_id", "workbooks", "workbook_id"))


def legacy_quality_report(tables) -> DataFrame:
    """The ten data tests of the legacy exports, one row per rule with its failure count."""
    return run_data_tests(tables, LEGACY_KEYS, tuple(LEGACY_KEYS), tuple(LEGACY_KEYS), LEGACY_RELATIONSHIPS)
