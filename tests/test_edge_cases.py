"""Hand-built rows for the cleaning, mart, report and drafting rules.

All names, emails and companies below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revline.functions import format_money, round_half_away, segment
from revline.functions.ranking import SortKey, first_within, positions_within
from revline.operators import deal_reports as DR
from revline.operators import funnel_reports as FR
from revline.operators import marts as M
from revline.operators import quality as Q
from revline.operators import rollups as R
from revline.operators import staging as S
from revline.operators import usage_reports as UR
from revline.sources import RAW_SCHEMAS

D = dt.date
T = dt.datetime


def raw(spark, name, rows):
    """A raw table from dicts; unnamed columns are null."""
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_segment_boundaries(spark):
    df = spark.createDataFrame([(200,), (201,), (2000,), (2001,), (-150,), (None,)], "e long")
    got = [r[0] for r in df.select(segment(F.abs("e"))).collect()]
    assert got == ["SMB", "Mid-Market", "Mid-Market", "Enterprise", "SMB", "Enterprise"]


def test_round_half_away_uses_binary_value(spark):
    df = spark.createDataFrame([(201 / 400,), (2.5,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 3).alias("a")).collect()]
    assert got[0] == 0.502
    got0 = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert got0[1:] == [3.0, -3.0, None]


def test_format_money(spark):
    df = spark.createDataFrame([(5000,), (999,), (1000000,), (None,)], "a long")
    got = [r[0] for r in df.select(format_money("a")).collect()]
    assert got == ["$5,000", "$999", "$1,000,000", "unknown"]
    dbl = spark.createDataFrame([(1234.9,)], "a double")
    assert dbl.select(format_money("a")).first()[0] == "$1,234"


def test_stg_opportunities_filters_before_dedup(spark):
    rows = [
        # older valid row of deal 1, newer row that closes before it was created
        dict(opp_id=1, account_id=10, amount=-500, close_date=D(2024, 3, 1), created_date=D(2024, 1, 1),
             days_in_stage=-1, created_at=T(2024, 1, 1)),
        dict(opp_id=1, account_id=10, amount=700, close_date=D(2023, 1, 1), created_date=D(2024, 2, 1),
             days_in_stage=5, created_at=T(2024, 2, 1)),
        dict(opp_id=2, account_id=10, amount=1, close_date=None, created_date=D(2024, 1, 1)),
        dict(opp_id=3, account_id=10, amount=1, close_date=D(2024, 1, 2), created_date=D(2024, 1, 1),
             days_in_stage=400),
        dict(opp_id=4, account_id=None, close_date=D(2024, 1, 2), created_date=D(2024, 1, 1)),
    ]
    out = {r.opp_id: r for r in S.stg_opportunities(raw(spark, "opportunities", rows)).collect()}
    assert set(out) == {1, 3}
    assert out[1].amount == 500 and out[1].days_in_stage == 0
    assert out[3].days_in_stage == 365


def test_stg_opportunities_tie_is_partition_independent(spark):
    rows = [dict(opp_id=7, account_id=a, close_date=D(2024, 2, 1), created_date=D(2024, 1, 1),
                 created_at=T(2024, 1, 1), name=f"Deal {a}") for a in (30, 10, 20)]
    df = raw(spark, "opportunities", rows)
    for parts in (1, 3):
        got = S.stg_opportunities(df.repartition(parts)).collect()
        assert [(r.opp_id, r.account_id) for r in got] == [(7, 10)]


def test_stg_contact_roles_keeps_smallest_id(spark):
    rows = [dict(contact_role_id=7, contact_id=1, opp_id=9, role="Champion"),
            dict(contact_role_id=3, contact_id=1, opp_id=9, role="Blocker")]
    got = S.stg_contact_roles(raw(spark, "contact_roles", rows)).collect()
    assert [(r.contact_role_id, r.role) for r in got] == [(3, "Blocker")]


def test_stg_calls_clock_and_ratio(spark):
    rows = [dict(call_id=1, call_date=T(2025, 3, 1), talk_ratio_rep=-0.1, duration_minutes=-5),
            dict(call_id=2, call_date=T(2025, 3, 1, 0, 0, 1), talk_ratio_rep=1.3),
            dict(call_id=3, call_date=None),
            dict(call_id=4, call_date=T(2024, 1, 1), talk_ratio_rep=1.3),
            dict(call_id=5, call_date=T(2024, 1, 1), talk_ratio_rep=None)]
    out = {r.call_id: r for r in S.stg_calls(raw(spark, "calls", rows)).collect()}
    assert set(out) == {1, 4, 5}
    assert out[1].talk_ratio_rep == 0.0 and out[1].duration_minutes == 5
    assert out[4].talk_ratio_rep == 1.0 and out[5].talk_ratio_rep is None


def test_staging_is_idempotent(spark):
    rows = [dict(lead_id=1, email="a@x.example", score=-4), dict(lead_id=2, email="bad", score=3)]
    once = S.stg_leads(raw(spark, "leads", rows))
    twice = S.stg_leads(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_dim_accounts_without_children(spark):
    accounts = raw(spark, "accounts", [dict(account_id=1, name="Acme", employee_count=None)])
    opps = S.stg_opportunities(raw(spark, "opportunities", []))
    contacts = S.stg_contacts(raw(spark, "contacts", []))
    r = M.dim_accounts(S.stg_accounts(accounts), opps, contacts).first()
    assert (r.total_opportunities, r.open_pipeline, r.contact_count) == (0, 0, 0)
    assert r.avg_won_deal_size is None and r.first_opp_date is None and r.segment == "Enterprise"


def _deals(spark, rows):
    base = dict(close_date=D(2024, 2, 1), created_date=D(2024, 1, 1), created_at=T(2024, 1, 1))
    return S.stg_opportunities(raw(spark, "opportunities", [{**base, **r} for r in rows]))


def test_dim_reps_win_rate(spark):
    rows = [dict(opp_id=i, account_id=1, owner_id=1, is_closed=True, is_won=i < 201, amount=10)
            for i in range(400)]
    rows.append(dict(opp_id=1000, account_id=1, owner_id=2, is_closed=False, amount=5))
    opps = _deals(spark, rows)
    calls = S.stg_calls(raw(spark, "calls", []))
    reps = M.dim_reps(M.roster_frame(spark, [(1, "Rep 1"), (2, "Rep 2"), (3, "Rep 3")]), opps, calls)
    got = {r.owner_id: r.win_rate for r in reps.collect()}
    assert got == {1: 0.502, 2: 0.0, 3: 0.0}


def test_fct_opportunities_no_fanout(spark):
    opps = _deals(spark, [dict(opp_id=1, account_id=1, amount=100, is_closed=True,
                               close_date=D(2024, 1, 31))])
    accounts = S.stg_accounts(raw(spark, "accounts", [dict(account_id=1, employee_count=150)]))
    calls = S.stg_calls(raw(spark, "calls", [
        dict(call_id=1, opp_id=1, call_date=T(2024, 1, 5), disposition="Completed", duration_minutes=30),
        dict(call_id=2, opp_id=1, call_date=T(2024, 1, 6), disposition="No Show", duration_minutes=9)]))
    trackers = S.stg_call_trackers(raw(spark, "call_trackers", [
        dict(tracker_id=1, call_id=1, tracker_name="a", tracker_category="Pricing", mention_count=2),
        dict(tracker_id=2, call_id=1, tracker_name="b", tracker_category="Budget", mention_count=-3),
        dict(tracker_id=3, call_id=2, tracker_name="c", tracker_category="Risk", mention_count=1)]))
    roles = S.stg_contact_roles(raw(spark, "contact_roles", [
        dict(contact_role_id=1, contact_id=1, opp_id=1, role="Champion", is_primary=True),
        dict(contact_role_id=2, contact_id=2, opp_id=1, role="Blocker", is_primary=False)]))
    leads = S.stg_leads(raw(spark, "leads", [dict(lead_id=1, source="Webinar", converted_opp_id=1),
                                             dict(lead_id=2, source="Event", converted_opp_id=1)]))
    rows = M.fct_opportunities(opps, accounts, calls, trackers, roles, leads).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.total_calls, r.completed_calls, r.total_call_minutes) == (2, 1, 30)
    assert (r.pricing_mentions, r.risk_mentions, r.stakeholder_count) == (5, 1, 2)
    assert (r.attributed_lead_id, r.attributed_lead_source) == (1, "Event")
    assert r.account_segment == "SMB" and r.cycle_days == 30


def test_first_touch_skips_unknown_campaigns(spark):
    acts = S.stg_lead_activities(raw(spark, "lead_activities", [
        dict(activity_id=1, lead_id=1, campaign_id=None, activity_date=T(2024, 1, 1)),
        dict(activity_id=2, lead_id=1, campaign_id=99, activity_date=T(2024, 1, 2)),
        dict(activity_id=4, lead_id=1, campaign_id=5, activity_date=T(2024, 1, 3)),
        dict(activity_id=3, lead_id=1, campaign_id=6, activity_date=T(2024, 1, 3))]))
    camps = S.stg_campaigns(raw(spark, "campaigns", [dict(campaign_id=5, name="A", cost=-10),
                                                     dict(campaign_id=6, name="B")]))
    ft = R.first_touch(acts, camps).collect()
    assert [(r.lead_id, r.first_campaign_id, r.first_campaign_name) for r in ft] == [(1, 6, "B")]
    eng = R.lead_engagement(acts).first()
    assert (eng.total_activities, eng.campaigns_touched) == (4, 3)


def test_product_usage_trend_and_tiers(spark):
    def events(acct, month, n, features):
        return [dict(event_id=acct * 10000 + month * 1000 + i, product_user_id=i % 3, account_id=acct,
                     feature=f"F{i % features}", action="view", event_timestamp=T(2024, month, 1 + i % 20))
                for i in range(n)]
    rows = (events(1, 1, 10, 1) + events(1, 3, 15, 1) + events(2, 1, 100, 5) + events(3, 1, 100, 4)
            + events(4, 1, 30, 1) + events(5, 1, 5, 1) + events(6, 1, 4, 1))
    ev = S.stg_product_events(raw(spark, "product_events", rows))
    accounts = S.stg_accounts(raw(spark, "accounts", [dict(account_id=1, name="A")]))
    usage = {(r.account_id, r.usage_month.month): r for r in M.fct_product_usage(ev, accounts).collect()}
    march = usage[(1, 3)]
    assert march.prev_month_events == 10 and march.usage_trend_pct == 0.5
    tiers = [usage[(a, 1)].engagement_tier for a in (2, 3, 4, 5, 6)]
    assert tiers == ["Power User", "Regular", "Regular", "Occasional", "Rare"]


def test_segment_null_open_pipeline(spark):
    df = spark.createDataFrame([("SMB", 1, None, False, False, "Prospecting")],
                               "account_segment string, opp_id long, amount long, is_closed boolean, "
                               "is_won boolean, stage string")
    r = DR.segment_deals(df).first()
    assert r.open_pipeline is None and r.closed_won == 0


def test_weighted_forecast_is_exact_decimal(spark):
    df = spark.createDataFrame([("Commit", 1, 101, False), ("Commit", 2, None, False),
                                ("Omitted", 3, 7, False)],
                               "forecast_category string, opp_id long, amount long, is_closed boolean")
    got = {r.forecast_category: (r.unweighted, r.weighted) for r in DR.weighted_forecast(df).collect()}
    assert got == {"Commit": (101, Decimal("90.90")), "Omitted": (7, Decimal("0.00"))}


def test_filtered_deals_pattern_is_literal_outside_wildcards(spark):
    df = spark.createDataFrame([(1, "Mid-Market", 5), (2, "SMB", 9), (3, "Mid\\Market", 7)],
                               "opp_id long, account_segment string, amount long")
    df = df.select("*", *[F.lit(None).cast("string").alias(c) for c in
                          ("opp_name", "account_name", "stage", "competitor")],
                   F.lit(None).cast("date").alias("close_date"), F.lit(0).cast("long").alias("total_calls"),
                   F.lit(0).cast("long").alias("cycle_days"))
    assert [r.amount for r in DR.filtered_deals(df, "Mid_Market").collect()] == [7, 5]
    assert [r.amount for r in DR.filtered_deals(df, "Mid\\Market").collect()] == [7]
    assert [r.amount for r in DR.filtered_deals(df, "%").collect()] == [9, 7, 5]


def test_funnel_summary_without_leads(spark):
    empty = spark.createDataFrame([], "reached_mql boolean, reached_sql boolean, "
                                      "reached_opportunity boolean, reached_closed_won boolean")
    r = FR.funnel_summary(empty).first()
    assert (r.total_leads, r.mqls, r.lead_to_mql_pct) == (0, 0, None)


def test_engagement_bands(spark):
    df = spark.createDataFrame([(15, True), (16, False), (0, False)],
                               "total_activities long, reached_opportunity boolean")
    got = [(r.engagement_bucket, r.lead_count) for r in FR.engagement_vs_conversion(df).collect()]
    assert got == [("0 activities", 1), ("8-15 activities", 1), ("15+ activities", 1)]


def test_top_accounts_latest_tier_is_alphabetical(spark):
    df = spark.createDataFrame([("A", "SMB", 5, 200, 3, 6, "Power User"), ("A", "SMB", 5, 2, 1, 1, "Rare")],
                               "account_name string, account_segment string, account_arr long, "
                               "total_events long, active_users long, unique_features_used long, "
                               "engagement_tier string")
    assert UR.top_accounts(df).first().latest_tier == "Rare"


def test_quality_checks(spark):
    accounts = raw(spark, "accounts", [dict(account_id=k) for k in (1, 1, None, None)])
    assert [(r.unique_field, r.n_records) for r in Q.check_unique(accounts, "account_id").collect()] == [(1, 2)]
    contacts = raw(spark, "contacts", [dict(contact_id=1, account_id=5), dict(contact_id=2, account_id=5),
                                       dict(contact_id=3, account_id=None)])
    assert Q.check_relationship(contacts, "account_id", accounts, "account_id").count() == 2


def test_positions_within_matches_brute_force_with_hot_key(spark):
    rows = [(1 if i % 3 else i % 7, i, (i * 37) % 11 if i % 5 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, id long, v long")
    order = [SortKey("v", descending=True), SortKey("id")]
    got = {(r.k, r.id): r.position for r in positions_within(df, "k", order).collect()}
    expected = {}
    by_key = {}
    for k, i, v in rows:
        by_key.setdefault(k, []).append((v is None, -(v or 0), i))
    for k, items in by_key.items():
        for pos, (_, _, i) in enumerate(sorted(items), start=1):
            expected[(k, i)] = pos
    assert got == expected
    firsts = {r.k: r.id for r in first_within(df, "k", order, ["id"]).collect()}
    assert firsts == {k: i for (k, i), p in expected.items() if p == 1}


def test_lead_conversion_time_keeps_odd_conversions(spark):
    # Made-up leads: a conversion dated before creation, one without a date, a null source.
    leads = S.stg_leads(raw(spark, "leads", [
        dict(lead_id=1, source="Web", converted_opp_id=7, converted_date=D(2024, 1, 11), created_at=T(2024, 1, 1, 23)),
        dict(lead_id=2, source="Web", converted_opp_id=8, converted_date=D(2023, 12, 30), created_at=T(2024, 1, 1)),
        dict(lead_id=3, source="Web", converted_opp_id=9, created_at=T(2024, 1, 1)),
        dict(lead_id=4, source="Web", created_at=T(2024, 1, 1)),
        dict(lead_id=5, source=None, created_at=T(2024, 1, 1))]))
    got = {r.lead_source: r for r in FR.lead_conversion_time(leads).collect()}
    web = got["Web"]
    assert (web.leads, web.converted_leads, web.conversion_rate) == (4, 3, 0.75)
    assert (web.avg_days_to_convert, web.min_days_to_convert, web.max_days_to_convert) == (4.0, -2, 10)
    assert got[None].converted_leads == 0 and got[None].avg_days_to_convert is None


def test_stage_durations_counts_open_visits_without_days(spark):
    hist = S.stg_stage_history(raw(spark, "stage_history", [
        dict(stage_history_id=1, opp_id=1, stage="Discovery", entered_at=T(2024, 1, 1), exited_at=T(2024, 1, 5),
             days_in_stage=4),
        dict(stage_history_id=2, opp_id=1, stage="Discovery", entered_at=T(2024, 2, 1), exited_at=T(2024, 2, 3),
             days_in_stage=-3),
        dict(stage_history_id=3, opp_id=2, stage="Discovery", entered_at=T(2024, 3, 1)),
        dict(stage_history_id=4, opp_id=2, stage="Prospecting", entered_at=T(2024, 2, 1), exited_at=T(2024, 3, 1),
             days_in_stage=29)]))
    rows = DR.stage_durations(hist).collect()
    assert [r.stage for r in rows] == ["Prospecting", "Discovery"]
    disc = rows[1]
    assert (disc.visits, disc.deals, disc.completed_visits, disc.open_visits) == (3, 2, 2, 1)
    assert (disc.avg_days_in_stage, disc.max_days_in_stage) == (2.0, 4)


def test_lead_attribution_takes_id_and_source_independently(spark):
    leads = S.stg_leads(raw(spark, "leads", [dict(lead_id=1, source="Webinar", converted_opp_id=7),
                                             dict(lead_id=2, source="Event", converted_opp_id=7),
                                             dict(lead_id=3, source="Ads")]))
    rows = R.deal_lead_attribution(leads).collect()
    assert [(r.opp_id, r.attributed_lead_id, r.attributed_lead_source) for r in rows] == [(7, 1, "Event")]


def test_call_on_a_dropped_deal_is_kept(spark):
    opps = S.stg_opportunities(raw(spark, "opportunities", [
        dict(opp_id=1, account_id=10, name="Kept deal", close_date=D(2024, 3, 1), created_date=D(2024, 1, 1),
             created_at=T(2024, 1, 1)),
        dict(opp_id=2, account_id=10, name="Dropped deal", close_date=None, created_date=D(2024, 1, 1),
             created_at=T(2024, 1, 1))]))
    calls = S.stg_calls(raw(spark, "calls", [dict(call_id=5, opp_id=1, call_date=T(2024, 2, 1)),
                                             dict(call_id=6, opp_id=2, call_date=T(2024, 2, 1))]))
    accounts = S.stg_accounts(raw(spark, "accounts", [dict(account_id=10, name="Acme")]))
    trackers = S.stg_call_trackers(raw(spark, "call_trackers", []))
    got = {r.call_id: r for r in M.fct_calls(calls, opps, accounts, trackers).collect()}
    assert (got[5].opp_name, got[5].account_name) == ("Kept deal", "Acme")
    assert (got[6].opp_id, got[6].opp_name, got[6].account_id, got[6].account_name) == (2, None, None, None)
    assert got[6].total_mentions == 0


def test_generic_opening_prints_none_for_a_missing_industry(spark):
    from revline.operators import outreach as E
    sig = spark.createDataFrame(
        [(1, "Acme", None, None, None, None)],
        "account_id long, name string, industry string, has_deal boolean, has_usage boolean, has_lead boolean")
    sig = sig.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("deal_stage", "string"), ("deal_amount", "long"), ("deal_next_step", "string"),
        ("deal_buying_signals", "long"), ("call_risk", "long"), ("call_objections", "long"),
        ("lead_email", "string"), ("lead_campaign", "string"), ("engagement_tier", "string"),
        ("active_users", "long"), ("usage_trend_pct", "double"))])
    row = E.outreach_opening(sig).first()
    assert row.opening == "I was looking at Acme and your work in None."
    assert E.outreach_reason(sig).first().reason == E.REASON_DEFAULT
