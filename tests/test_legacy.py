"""Legacy workbook and chat rules on hand-built rows.

All user, workbook and channel values below are made up for the tests.
"""

import datetime as dt

from revline.operators import legacy as L
from revline.sources import LEGACY_SCHEMAS

T = dt.datetime


def table(spark, name, rows):
    schema = LEGACY_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_usage_drops_future_and_idless_rows_and_fixes_sign(spark):
    usage = table(spark, "workbook_usage", [
        dict(event_id=1, user_id=5, workbook_id=9, action="view", duration_seconds=-40, event_time=T(2024, 1, 2)),
        dict(event_id=2, user_id=5, workbook_id=9, action="view", duration_seconds=10, event_time=T(2030, 6, 15, 10)),
        dict(event_id=None, user_id=5, workbook_id=9, action="view", duration_seconds=10, event_time=T(2024, 1, 2)),
        dict(event_id=3, user_id=5, workbook_id=9, action="view", duration_seconds=None, event_time=None)])
    got = L.stg_workbook_usage(usage).collect()
    assert [(r.event_id, r.duration_seconds) for r in got] == [(1, 40)]
    assert L.stg_workbook_usage(usage).columns == LEGACY_SCHEMAS["workbook_usage"].names


def test_channels_and_messages_need_ids(spark):
    channels = table(spark, "chat_channels", [dict(channel_id=1, channel_name="deal-1"),
                                              dict(channel_id=2), dict(channel_name="x")])
    assert [r.channel_id for r in L.stg_chat_channels(channels).collect()] == [1]
    messages = table(spark, "chat_messages", [
        dict(message_id=1, channel_id=1, response_time_minutes=-5, sent_at=T(2025, 3, 1)),
        dict(message_id=2, sent_at=T(2024, 1, 1)),
        dict(message_id=3, channel_id=1, sent_at=T(2025, 3, 1, 0, 0, 1))])
    got = L.stg_chat_messages(messages).collect()
    assert [(r.message_id, r.response_time_minutes) for r in got] == [(1, 5)]


def test_monthly_usage_tiers_and_rounding(spark):
    rows = [dict(event_id=i, user_id=5, user_name="user 5", workbook_id=9, action="view",
                 duration_seconds=45, queries_run=1, event_time=T(2024, 1, 1 + i % 20)) for i in range(20)]
    rows += [dict(event_id=100 + i, user_id=5, user_name="user 5", workbook_id=9,
                  action=("export" if i else None), duration_seconds=None, event_time=T(2024, 2, 3))
             for i in range(3)]
    rows += [dict(event_id=200, user_id=6, workbook_id=77, action="explore", duration_seconds=1,
                  queries_run=None, event_time=T(2024, 2, 3))]
    usage = L.stg_workbook_usage(table(spark, "workbook_usage", rows))
    books = L.stg_workbooks(table(spark, "workbooks", [dict(workbook_id=9, name="Pipeline", category="Sales"),
                                                      dict(workbook_id=None, name="Orphan")]))
    got = {(r.user_id, r.usage_month): r for r in L.fct_workbook_usage(usage, books).collect()}
    jan = got[(5, dt.date(2024, 1, 1))]
    assert (jan.total_events, jan.views, jan.engagement_tier, jan.workbook_name) == (20, 20, "Power User", "Pipeline")
    assert (jan.total_duration_seconds, jan.total_duration_minutes, jan.avg_duration_seconds) == (900, 15.0, 45.0)
    feb = got[(5, dt.date(2024, 2, 1))]
    assert (feb.total_events, feb.exports, feb.engagement_tier) == (3, 2, "Occasional")
    assert (feb.total_duration_seconds, feb.avg_duration_seconds, feb.total_queries_run) == (0, 0.0, 0)
    other = got[(6, dt.date(2024, 2, 1))]
    assert (other.explores, other.engagement_tier, other.workbook_name) == (1, "Rare", None)


def test_legacy_data_tests_count_failures(spark):
    tables = {
        "workbook_usage": table(spark, "workbook_usage", [dict(event_id=1, workbook_id=9), dict(event_id=1, workbook_id=8),
                                                          dict(event_id=None, workbook_id=None)]),
        "workbooks": table(spark, "workbooks", [dict(workbook_id=9)]),
        "chat_channels": table(spark, "chat_channels", [dict(channel_id=1), dict(channel_id=1), dict(channel_id=2)]),
        "chat_messages": table(spark, "chat_messages", [dict(message_id=1, channel_id=3), dict(message_id=2, channel_id=3),
                                                        dict(message_id=3, channel_id=None)])}
    got = {r.rule: (r.failures, r.should_error) for r in L.legacy_quality_report(tables).collect()}
    assert len(got) == 10
    assert got["unique:workbook_usage.event_id"] == (1, True)
    assert got["not_null:workbook_usage.event_id"] == (1, True)
    assert got["unique:chat_channels.channel_id"] == (1, True)
    assert got["relationships:chat_messages.channel_id"] == (2, True)
    assert got["relationships:workbook_usage.workbook_id"] == (1, True)
    assert got["unique:workbooks.workbook_id"] == (0, False)
    assert got["not_null:chat_messages.message_id"] == (0, False)
