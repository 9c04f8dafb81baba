"""Declared schemas of the twelve raw source exports.

Every column is nullable: keys are tested after loading, not enforced.
``long`` ids, counts and whole-dollar money; ``timestamp_ntz`` instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "ts": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        "account_id long, name string, industry string, employee_count long, arr long,"
        " region string, owner_id long, created_at ts"),
    "opportunities": _schema(
        "opp_id long, account_id long, owner_id long, name string, stage string, amount long,"
        " close_date date, created_date date, lead_source string, forecast_category string,"
        " is_won boolean, is_closed boolean, competitor string, loss_reason string,"
        " days_in_stage long, next_step string, opportunity_type string, created_at ts"),
    "stage_history": _schema(
        "stage_history_id long, opp_id long, stage string, entered_at ts, exited_at ts,"
        " days_in_stage long"),
    "contacts": _schema(
        "contact_id long, account_id long, first_name string, last_name string, email string,"
        " phone string, title string, role string, created_at ts"),
    "contact_roles": _schema(
        "contact_role_id long, contact_id long, opp_id long, role string, is_primary boolean"),
    "leads": _schema(
        "lead_id long, first_name string, last_name string, email string, company string,"
        " source string, status string, score long, converted_opp_id long,"
        " converted_account_id long, converted_date date, created_at ts"),
    "calls": _schema(
        "call_id long, opp_id long, owner_id long, call_date ts, duration_minutes long,"
        " direction string, call_type string, disposition string, num_participants long,"
        " talk_ratio_rep double, longest_monologue_sec long, question_count long,"
        " next_steps_mentioned boolean"),
    "call_trackers": _schema(
        "tracker_id long, call_id long, tracker_name string, tracker_category string,"
        " mention_count long"),
    "campaigns": _schema(
        "campaign_id long, name string, channel string, type string, status string, cost long,"
        " start_date date, end_date date, created_at ts"),
    "lead_activities": _schema(
        "activity_id long, lead_id long, campaign_id long, activity_type string,"
        " activity_date ts, utm_source string"),
    "product_users": _schema(
        "product_user_id long, account_id long, email string, role string, plan_tier string,"
        " signup_date date, last_active_date date, is_active boolean"),
    "product_events": _schema(
        "event_id long, product_user_id long, account_id long, feature string, action string,"
        " event_timestamp ts"),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Each raw table's key is its first column.
RAW_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# Legacy BI-workbook and deal-chat exports (no live source feeds them).
LEGACY_SCHEMAS: dict[str, T.StructType] = {
    "workbook_usage": _schema(
        "event_id long, user_id long, user_name string, user_role string, user_team string,"
        " workbook_id long, workbook_name string, workbook_category string, action string,"
        " duration_seconds long, queries_run long, event_time ts"),
    "workbooks": _schema("workbook_id long, name string, category string, type string"),
    "chat_channels": _schema(
        "channel_id long, channel_name string, opp_id long, account_id long, num_members long,"
        " is_archived boolean, created_at ts"),
    "chat_messages": _schema(
        "message_id long, channel_id long, sender string, message_type string, word_count long,"
        " response_time_minutes long, has_mention boolean, has_emoji_reaction boolean,"
        " sent_at ts"),
}
