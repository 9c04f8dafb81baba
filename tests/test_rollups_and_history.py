"""Hand-built rows for the per-key rollups and the reports over time.

All names, deals and campaigns below are made up for the tests.
"""

import datetime as dt
import os

import pytest

from revline import jobs
from revline.operators import history as H
from revline.operators import rollups as R
from test_edge_cases import raw

D, T = dt.date, dt.datetime


def rows(df, key=None):
    return sorted((tuple(r) for r in df.collect()), key=key or repr)


def test_deal_call_stats(spark):
    calls = raw(spark, "calls", [
        dict(call_id=1, opp_id=1, disposition="Completed", duration_minutes=30, talk_ratio_rep=0.5, question_count=4,
             next_steps_mentioned=True, call_date=T(2024, 1, 2)),
        dict(call_id=2, opp_id=1, disposition="Completed", talk_ratio_rep=0.25, question_count=1, call_date=T(2024, 1, 1)),
        dict(call_id=3, opp_id=1, disposition="No Show", duration_minutes=99, question_count=50, call_date=T(2024, 3, 1)),
        dict(call_id=4, opp_id=2, disposition="Voicemail", duration_minutes=5)])
    assert rows(R.deal_call_stats(calls)) == [
        (1, 3, 2, 30, 0.375, 2.5, 1, T(2024, 1, 1), T(2024, 3, 1)), (2, 1, 0, 0, None, None, 0, None, None)]


def test_topics_per_call_and_mentions_per_deal(spark):
    calls = raw(spark, "calls", [dict(call_id=1, opp_id=7), dict(call_id=2, opp_id=7), dict(call_id=3, opp_id=8)])
    trackers = raw(spark, "call_trackers", [
        dict(tracker_id=1, call_id=1, tracker_name="a", tracker_category="Pricing", mention_count=2),
        dict(tracker_id=2, call_id=1, tracker_name="b", tracker_category="Budget", mention_count=3),
        dict(tracker_id=3, call_id=2, tracker_name="a", tracker_category="Discount", mention_count=4),
        dict(tracker_id=4, call_id=2, tracker_name="c", tracker_category="Risk", mention_count=None),
        dict(tracker_id=5, call_id=9, tracker_name="c", tracker_category="Risk", mention_count=6)])
    topics = {r.call_id: r for r in R.call_topics(trackers).collect()}
    assert (topics[1].unique_topics, topics[1].unique_categories, topics[1].total_mentions, topics[1].pricing_mentions) == (2, 2, 5, 5)
    assert (topics[2].total_mentions, topics[2].risk_mentions) == (4, 0)
    deal, = R.deal_mentions(calls, trackers).collect()
    assert (deal.opp_id, deal.pricing_mentions, deal.risk_mentions) == (7, 9, 0)


def test_deal_stakeholders(spark):
    roles = raw(spark, "contact_roles", [
        dict(contact_role_id=i, contact_id=i, opp_id=1, role=role, is_primary=i == 2)
        for i, role in enumerate(["Champion", "Champion", "Blocker", "Coach", None])])
    assert rows(R.deal_stakeholders(roles)) == [(1, 5, 2, 0, 0, 0, 1, 1)]


def test_lead_engagement(spark):
    touches = raw(spark, "lead_activities", [
        dict(activity_id=1, lead_id=1, campaign_id=5, activity_type="Form Fill", activity_date=T(2024, 1, 3)),
        dict(activity_id=2, lead_id=1, campaign_id=5, activity_type="Email Click", activity_date=T(2024, 1, 1)),
        dict(activity_id=3, lead_id=1, activity_type="Email Open", activity_date=T(2024, 1, 2))])
    got = R.lead_engagement(touches).first()
    assert (got.total_activities, got.campaigns_touched, got.first_activity_date, got.last_activity_date, got.form_fills,
            got.email_clicks) == (3, 1, T(2024, 1, 1), T(2024, 1, 3), 1, 1)


def test_usage_retention(spark):
    at = [(1, T(2024, 1, 31)), (1, T(2024, 1, 1)), (1, T(2024, 3, 1)), (2, T(2024, 1, 5)), (3, T(2024, 12, 1)), (3, T(2025, 1, 1)), (None, T(2024, 1, 1))]
    events = raw(spark, "product_events", [dict(event_id=i, product_user_id=u, event_timestamp=t) for i, (u, t) in enumerate(at)])
    assert rows(H.usage_retention(events)) == [
        (D(2024, 1, 1), 0, 2, 2, 1.0), (D(2024, 1, 1), 2, 2, 1, 0.5), (D(2024, 12, 1), 0, 1, 1, 1.0), (D(2024, 12, 1), 1, 1, 1, 1.0)]


def test_stage_snapshots(spark):
    opps = raw(spark, "opportunities", [dict(opp_id=1, amount=10), dict(opp_id=2, amount=None)])
    entered = [(1, 1, "Discovery", T(2021, 5, 1)), (2, 1, "Proposal", T(2022, 2, 28, 23)), (3, 1, "Negotiation", T(2022, 2, 28, 23)),
               (4, 1, "Closed Won", T(2022, 4, 1)), (5, 2, "Discovery", T(2022, 3, 1)), (6, 9, "Discovery", T(2022, 1, 1)), (7, 2, "Proposal", None)]
    history = raw(spark, "stage_history", [dict(stage_history_id=i, opp_id=o, stage=s, entered_at=t) for i, o, s, t in entered])
    assert rows(H.stage_snapshots(opps, history, "2022-01", "2022-04-30 00:00:00")) == [
        (D(2022, 1, 31), "Discovery", 1, 10), (D(2022, 2, 28), "Negotiation", 1, 10),
        (D(2022, 3, 31), "Discovery", 1, 0), (D(2022, 3, 31), "Negotiation", 1, 10)]


def test_campaign_attribution(spark):
    campaigns = raw(spark, "campaigns", [dict(campaign_id=1, name="one", cost=50), dict(campaign_id=2, name="two", cost=0), dict(campaign_id=3, name="three")])
    opps = raw(spark, "opportunities", [dict(opp_id=1, amount=90, is_won=True), dict(opp_id=2, amount=70, is_won=False)])
    leads = raw(spark, "leads", [dict(lead_id=i, converted_opp_id=o, converted_date=d) for i, o, d in
                                 [(1, 1, D(2024, 2, 1)), (2, 1, D(2024, 2, 1)), (3, 1, None), (4, 2, D(2024, 2, 1))]])
    touches = [(1, 1, T(2024, 1, 1)), (1, 1, T(2024, 2, 1, 9)), (2, 2, T(2024, 1, 1)), (1, 2, T(2024, 2, 2)), (3, 1, T(2024, 1, 1)),
               (4, 1, T(2024, 1, 1)), (1, 99, T(2024, 1, 1)), (1, None, T(2024, 1, 1))]
    activities = raw(spark, "lead_activities", [dict(activity_id=i, lead_id=a, campaign_id=c, activity_date=t) for i, (a, c, t) in enumerate(touches)])
    assert rows(H.campaign_attribution(campaigns, activities, leads, opps)) == [
        (1, "one", 50, 2, 1, 60.0, 0.2), (2, "two", 0, 1, 1, 30.0, None), (3, "three", None, 0, 0, 0.0, None)]


@pytest.mark.parametrize("report, read", [(jobs.deal_summary, {"opportunities"}), (jobs.stage_distribution, {"opportunities"}),
                                          (jobs.monthly_leads, {"leads"}), (jobs.engagement_vs_conversion, {"leads", "lead_activities"}),
                                          (jobs.region_deals, {"opportunities", "accounts"})])
def test_reports_scan_only_the_tables_whose_columns_they_use(spark, data_root, report, read):
    files = report(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert {os.path.basename(f).split(".")[0] for f in files} == read
