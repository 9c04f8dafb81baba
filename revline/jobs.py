"""Every query as a function of ``(spark, source_dir)``.

Each job scans the raw exports in ``source_dir`` (``<name>.parquet``), builds
the layers it needs through a ``Warehouse`` and returns the result
DataFrame without collecting it.  Optional keyword parameters (``as_of``,
``roster``, report parameters) default to the business defaults.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from revline.operators import catalog as CA
from revline.operators import context as C
from revline.operators import deal_reports as DR
from revline.operators import journeys as J
from revline.operators import legacy as L
from revline.operators import history as H
from revline.operators import outreach as E
from revline.operators import quality as Q
from revline.operators import resolve as RS
from revline.operators import funnel_reports as FR
from revline.operators import rollups as R
from revline.operators import timelines as TL
from revline.operators import usage_reports as UR
from revline.operators import win_model as WM
from revline.operators.lead_matching import lead_account_matches as match_leads
from revline.plans import refresh as P
from revline.plans import summaries as SM
from revline.plans.name_index import NameIndex
from revline.plans.warehouse import Warehouse
from revline.settings import DEFAULT_AS_OF, DEFAULT_ROSTER
from revline.sources import RAW_TABLES, RawTables
from revline.streaming import event_tables as ET
from revline.streaming import usage_stream as S


def _wh(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
        roster=DEFAULT_ROSTER) -> Warehouse:
    return Warehouse.from_dir(spark, source_dir, as_of, roster)


# ---------------------------------------------------------------- staging

def _staging_job(raw_name: str):
    def job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        return _wh(spark, source_dir, as_of).stg(raw_name)
    job.__name__ = f"stg_{raw_name}"
    job.__doc__ = f"The staged {raw_name} table: the raw export cleaned by its staging rule."
    return job


stg_accounts = _staging_job("accounts")
stg_opportunities = _staging_job("opportunities")
stg_stage_history = _staging_job("stage_history")
stg_contacts = _staging_job("contacts")
stg_contact_roles = _staging_job("contact_roles")
stg_leads = _staging_job("leads")
stg_calls = _staging_job("calls")
stg_call_trackers = _staging_job("call_trackers")
stg_campaigns = _staging_job("campaigns")
stg_lead_activities = _staging_job("lead_activities")
stg_product_users = _staging_job("product_users")
stg_product_events = _staging_job("product_events")


# ---------------------------------------------------------------- marts

def _mart_job(name: str):
    def job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
            roster=DEFAULT_ROSTER) -> DataFrame:
        return _wh(spark, source_dir, as_of, roster).mart(name)
    job.__name__ = name
    job.__doc__ = f"The {name} mart built from the raw exports."
    return job


dim_accounts = _mart_job("dim_accounts")
dim_reps = _mart_job("dim_reps")
fct_opportunities = _mart_job("fct_opportunities")
fct_calls = _mart_job("fct_calls")
fct_funnel = _mart_job("fct_funnel")
fct_product_usage = _mart_job("fct_product_usage")


# ---------------------------------------------------------------- rollups

def account_deal_stats(spark, source_dir):
    """Per-account deal counts, open pipeline, won revenue and deal dates."""
    return R.account_deal_stats(_wh(spark, source_dir).stg("opportunities"))


def account_contact_stats(spark, source_dir):
    """Per-account contacts, Champions and Economic Buyers."""
    return R.account_contact_stats(_wh(spark, source_dir).stg("contacts"))


def rep_deal_stats(spark, source_dir):
    """Per-owner pipeline, forecast amounts, unrounded win rate and accounts worked."""
    return R.rep_deal_stats(_wh(spark, source_dir).stg("opportunities"))


def rep_call_stats(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Per-owner calls, completed calls and completed-call means."""
    return R.rep_call_stats(_wh(spark, source_dir, as_of).stg("calls"))


def call_topics(spark, source_dir):
    """Per-call distinct topics and categories, total mentions and topic sums."""
    return R.call_topics(_wh(spark, source_dir).stg("call_trackers")).select(
        "call_id", "unique_topics", "unique_categories", "total_mentions", "competitor_mentions",
        "pricing_mentions", "risk_mentions", "security_mentions", "buying_signal_mentions",
        "objection_mentions", "technical_mentions")


def account_month_usage(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Per account and month: users, features, events and feature/action counts."""
    return R.account_month_usage(_wh(spark, source_dir, as_of).stg("product_events"))


def usage_trend(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Account months with the previous active month's events and the change against it."""
    return R.usage_trend(R.account_month_usage(_wh(spark, source_dir, as_of).stg("product_events")))


def deal_call_stats(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Per-deal call statistics over the staged calls."""
    return R.deal_call_stats(_wh(spark, source_dir, as_of).stg("calls"))


def deal_mentions(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Per-deal topic mention totals over the trackers of staged calls."""
    w = _wh(spark, source_dir, as_of)
    return R.deal_mentions(w.stg("calls"), w.stg("call_trackers")).select(
        "opp_id", "competitor_mentions", "pricing_mentions", "risk_mentions",
        "buying_signal_mentions", "objection_mentions", "security_mentions", "technical_mentions")


def deal_stakeholders(spark, source_dir):
    """Per-deal buying committee counts."""
    return R.deal_stakeholders(_wh(spark, source_dir).stg("contact_roles"))


def deal_lead_attribution(spark, source_dir):
    """Per converted deal: smallest lead id and smallest lead source."""
    return R.deal_lead_attribution(_wh(spark, source_dir).stg("leads"))


def lead_engagement(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Per-lead marketing engagement counts and dates."""
    return R.lead_engagement(_wh(spark, source_dir, as_of).stg("lead_activities"))


def first_touch(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Per lead, the campaign of its earliest touch naming a known campaign."""
    w = _wh(spark, source_dir, as_of)
    return R.first_touch(w.stg("lead_activities"), w.stg("campaigns"))


# ---------------------------------------------------------------- deal reports

def _opps_report(fn):
    def job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, **params) -> DataFrame:
        return fn(_wh(spark, source_dir, as_of).mart("fct_opportunities"), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


deal_summary = _opps_report(DR.deal_summary)
stage_distribution = _opps_report(DR.stage_distribution)
monthly_deal_flow = _opps_report(DR.monthly_deal_flow)
segment_deals = _opps_report(DR.segment_deals)
region_deals = _opps_report(DR.region_deals)
win_loss = _opps_report(DR.win_loss)
win_rate_segment = _opps_report(DR.win_rate_segment)
loss_reasons = _opps_report(DR.loss_reasons)
competitor_analysis = _opps_report(DR.competitor_analysis)
call_insights = _opps_report(DR.call_insights)
filtered_deals = _opps_report(DR.filtered_deals)
forecast_summary = _opps_report(DR.forecast_summary)
weighted_forecast = _opps_report(DR.weighted_forecast)
quarterly_trends = _opps_report(DR.quarterly_trends)
source_win_rate = _opps_report(DR.source_win_rate)
velocity_by_segment = _opps_report(DR.velocity_by_segment)


def stage_durations(spark, source_dir):
    """Visits, deals and days spent per pipeline stage, from the staged stage history."""
    return DR.stage_durations(_wh(spark, source_dir).stg("stage_history"))


def lead_conversion_time(spark, source_dir):
    """Per lead source: leads, conversions, conversion rate and days to convert."""
    return FR.lead_conversion_time(_wh(spark, source_dir).stg("leads"))


def stage_conversion(spark, source_dir):
    """Per non-closed stage: deals that reached it and the share later won."""
    w = _wh(spark, source_dir)
    return DR.stage_conversion(w.stg("stage_history"), w.stg("opportunities"))


def rep_performance(spark, source_dir, as_of=DEFAULT_AS_OF, roster=DEFAULT_ROSTER):
    """Rep leaderboard by won revenue."""
    return DR.rep_performance(_wh(spark, source_dir, as_of, roster).mart("dim_reps"))


def rep_commit(spark, source_dir, as_of=DEFAULT_AS_OF, roster=DEFAULT_ROSTER):
    """Reps with committed or best-case forecast."""
    return DR.rep_commit(_wh(spark, source_dir, as_of, roster).mart("dim_reps"))


# ---------------------------------------------------------------- funnel reports

def _funnel_report(fn):
    def job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        return fn(_wh(spark, source_dir, as_of).mart("fct_funnel"))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


funnel_summary = _funnel_report(FR.funnel_summary)
conversion_rates = _funnel_report(FR.conversion_rates)
source_performance = _funnel_report(FR.source_performance)
channel_roi = _funnel_report(FR.channel_roi)
monthly_leads = _funnel_report(FR.monthly_leads)
engagement_vs_conversion = _funnel_report(FR.engagement_vs_conversion)
campaign_type_perf = _funnel_report(FR.campaign_type_perf)


# ---------------------------------------------------------------- usage reports

def _usage_report(fn):
    def job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        return fn(_wh(spark, source_dir, as_of).mart("fct_product_usage"))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


usage_overview = _usage_report(UR.usage_overview)
monthly_usage = _usage_report(UR.monthly_usage)
segment_usage = _usage_report(UR.segment_usage)
feature_adoption = _usage_report(UR.feature_adoption)
engagement_tiers = _usage_report(UR.engagement_tiers)
usage_vs_arr = _usage_report(UR.usage_vs_arr)
top_accounts = _usage_report(UR.top_accounts)


def active_users_approx(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Approximate distinct active users per account and month."""
    return UR.active_users_approx(_wh(spark, source_dir, as_of).stg("product_events"))


# ---------------------------------------------------------------- data quality

def duplicate_keys(spark, source_dir):
    """Key values repeated within each raw table."""
    return Q.duplicate_keys(RawTables(spark, source_dir))


def null_required_fields(spark, source_dir):
    """Null counts of the columns each staging rule requires."""
    return Q.null_required_fields(RawTables(spark, source_dir))


def orphan_references(spark, source_dir):
    """Child rows whose reference matches no parent row."""
    return Q.orphan_references(RawTables(spark, source_dir))


def source_quality_report(spark, source_dir):
    """The 26 declared data tests on the raw tables."""
    return Q.quality_report(RawTables(spark, source_dir))


# ---------------------------------------------------------------- account context

def context_summary(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Profile and pipeline fields per account."""
    return C.context_summary(_wh(spark, source_dir, as_of).mart("dim_accounts"))


def context_opportunities(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Each account's ordered deal list."""
    return C.context_opportunities(_wh(spark, source_dir, as_of).mart("fct_opportunities"))


def context_calls(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Each account's ordered call list."""
    return C.context_calls(_wh(spark, source_dir, as_of).mart("fct_calls"))


def context_marketing(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Each account's ordered converted-lead list."""
    return C.context_marketing(_wh(spark, source_dir, as_of).mart("fct_funnel"))


def context_usage(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Each account's latest usage month."""
    return C.context_usage(_wh(spark, source_dir, as_of).mart("fct_product_usage"))


def account_context(spark, source_dir, as_of=DEFAULT_AS_OF, page_size=500):
    """Nested context records per account, lists cut into pages of ``page_size``."""
    w = _wh(spark, source_dir, as_of)
    return C.account_context(w.mart("dim_accounts"), w.mart("fct_opportunities"), w.mart("fct_calls"),
                             w.mart("fct_funnel"), w.mart("fct_product_usage"), page_size)


# ---------------------------------------------------------------- outreach

def _signals(spark, source_dir, as_of):
    w = _wh(spark, source_dir, as_of)
    return E.signals(w.mart("dim_accounts"), w.mart("fct_opportunities"), w.mart("fct_calls"),
                     w.mart("fct_funnel"), w.mart("fct_product_usage"))


def format_money(spark, source_dir):
    """Each staged deal amount as display money text."""
    return E.money_text(_wh(spark, source_dir).stg("opportunities"))


def outreach_opening(spark, source_dir, as_of=DEFAULT_AS_OF):
    """First sentence of each account's outreach email."""
    return E.outreach_opening(_signals(spark, source_dir, as_of))


def outreach_reason(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Second sentence of each account's outreach email."""
    return E.outreach_reason(_signals(spark, source_dir, as_of))


def draft_emails(spark, source_dir, as_of=DEFAULT_AS_OF):
    """The full rule-based outreach email of each account."""
    return E.draft_emails(_signals(spark, source_dir, as_of))


# ---------------------------------------------------------------- account resolution

def _layers(spark, source_dir, as_of=DEFAULT_AS_OF):
    w = _wh(spark, source_dir, as_of)
    return w.marts(), w.staged_tables()


def search_index(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Every role-bearing cell of the marts and staged tables, lower-cased, with row fields."""
    marts, staging = _layers(spark, source_dir, as_of)
    return RS.search_index(marts, "marts").unionByName(RS.search_index(staging, "staging"))


def _contact_lead_records(w):
    return ({"stg_contacts": w.stg("contacts"), "stg_leads": w.stg("leads")},
            {"stg_contacts": "contact_id", "stg_leads": "lead_id"})


def link_accounts(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Staged contacts and leads linked to an account id and name."""
    w = _wh(spark, source_dir, as_of)
    records, ids = _contact_lead_records(w)
    return RS.link_records(records, ids, w.mart("dim_accounts"))


def record_labels(spark, source_dir):
    """Readable labels of staged contacts and leads."""
    records, ids = _contact_lead_records(_wh(spark, source_dir))
    return RS.record_labels(records, ids)


def resolve_inputs(spark, source_dir, inputs: DataFrame, as_of=DEFAULT_AS_OF, root=None) -> DataFrame:
    """Ranked account candidates for a table of (input_id, query) inputs.

    They are looked up in the name index under the warehouse root, which is brought up to date first if the source
    files or as_of changed.
    """
    index = NameIndex(spark, f"{warehouse_root(spark, source_dir, root)}/names")
    delivery = f"{as_of} {P.files_stamp(spark, [f'{source_dir}/{n}.parquet' for n in RAW_TABLES])}"
    if not index.holds(delivery):
        index.update(*_layers(spark, source_dir, as_of), delivery)
    return index.resolve(inputs)


def outreach_for_inputs(spark, source_dir, inputs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Resolve inputs, then draft the outreach email of each input's best account."""
    w = _wh(spark, source_dir, as_of)
    ranked = resolve_inputs(spark, source_dir, inputs, as_of)
    drafts = E.draft_emails(E.signals(w.mart("dim_accounts"), w.mart("fct_opportunities"),
                                      w.mart("fct_calls"), w.mart("fct_funnel"),
                                      w.mart("fct_product_usage")))
    return E.outreach(RS.best_account(ranked), drafts)


# ---------------------------------------------------------------- history

def usage_retention(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each month's new product users who were active again in each later month."""
    return H.usage_retention(_wh(spark, source_dir, as_of).stg("product_events"))


def stage_snapshots(spark, source_dir, first_month="2022-01", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open deals and their amount per stage at each past month's end."""
    w = _wh(spark, source_dir, as_of)
    return H.stage_snapshots(w.stg("opportunities"), w.stg("stage_history"), first_month, as_of)


def campaign_attribution(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Won revenue shared among all campaigns that touched the converted leads, against cost."""
    w = _wh(spark, source_dir, as_of)
    return H.campaign_attribution(w.stg("campaigns"), w.stg("lead_activities"), w.stg("leads"), w.stg("opportunities"))


def call_deal_stages(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each call with the stage that its deal was in at that time."""
    w = _wh(spark, source_dir, as_of)
    return TL.call_deal_stages(w.stg("calls"), w.stg("opportunities"), w.stg("stage_history"))


def deal_time_to_close(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of deals still open by their age, per account segment, counting open deals too."""
    return TL.deal_time_to_close(_wh(spark, source_dir, as_of).mart("fct_opportunities"))


def deal_journeys(spark, source_dir, as_of=DEFAULT_AS_OF, min_share=0.05) -> DataFrame:
    """Paths of stages and calls that many closed deals take, among won and lost ones."""
    w = _wh(spark, source_dir, as_of)
    return J.deal_journeys(w.stg("opportunities"), w.stg("stage_history"), w.stg("calls"), min_share)


def duration_percentiles(spark, source_dir, root=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Median and 90th percentile of deal cycles and call lengths per quarter, from monthly summaries."""
    w = _wh(spark, source_dir, as_of)
    return SM.duration_percentiles(w.stg("opportunities"), w.stg("calls"), f"{warehouse_root(spark, source_dir, root)}/summaries")


def feature_overlap(spark, source_dir, root=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated users that each two product features share, from monthly summaries."""
    return SM.feature_overlap(_wh(spark, source_dir, as_of).stg("product_events"), f"{warehouse_root(spark, source_dir, root)}/summaries")


# ---------------------------------------------------------------- matching and scoring

def lead_account_matches(spark, source_dir, min_similarity=0.8) -> DataFrame:
    """Unconverted leads matched to the accounts with the most similar names."""
    w = _wh(spark, source_dir)
    return match_leads(w.stg("leads"), w.stg("accounts"), min_similarity)


def _scored_deals(spark, source_dir, as_of, split_date):
    w = _wh(spark, source_dir, as_of)
    return WM.deal_win_model({n: w.stg(n) for n in ("opportunities", "accounts", "calls", "call_trackers", "contact_roles")}, split_date)


def deal_win_model(spark, source_dir, as_of=DEFAULT_AS_OF, split_date=WM.DEFAULT_SPLIT) -> DataFrame:
    """Probability to be won of every open deal, and of the closed ones held out to measure the model."""
    return _scored_deals(spark, source_dir, as_of, split_date).drop("won")


def deal_win_quality(spark, source_dir, as_of=DEFAULT_AS_OF, split_date=WM.DEFAULT_SPLIT) -> DataFrame:
    """How well the win model ranks the held-out deals, and its mean probability against their won share."""
    return WM.model_quality(_scored_deals(spark, source_dir, as_of, split_date))


# ---------------------------------------------------------------- legacy exports

def _export(spark, source_dir, name) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stg_workbook_usage(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned BI-workbook usage events."""
    return L.stg_workbook_usage(_export(spark, source_dir, "workbook_usage"), as_of)


def stg_workbooks(spark, source_dir) -> DataFrame:
    """Cleaned BI-workbook catalog."""
    return L.stg_workbooks(_export(spark, source_dir, "workbooks"))


def stg_chat_channels(spark, source_dir) -> DataFrame:
    """Cleaned deal chat channels."""
    return L.stg_chat_channels(_export(spark, source_dir, "chat_channels"))


def stg_chat_messages(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned deal chat messages."""
    return L.stg_chat_messages(_export(spark, source_dir, "chat_messages"), as_of)


def fct_workbook_usage(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly BI-workbook usage per user and workbook."""
    return L.fct_workbook_usage(stg_workbook_usage(spark, source_dir, as_of), stg_workbooks(spark, source_dir))


def legacy_quality_report(spark, source_dir) -> DataFrame:
    """The data tests of the workbook and chat exports."""
    return L.legacy_quality_report({name: _export(spark, source_dir, name) for name in L.LEGACY_KEYS})


# ---------------------------------------------------------------- warehouse builds

def warehouse_root(spark, source_dir, root=None):
    """Warehouse root for one source folder: given, or named by its full path under the session warehouse."""
    source = source_dir.rstrip("/")
    return root or f"{P.default_root(spark)}/{os.path.basename(source)}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def ingest_raw_sources(spark, source_dir, root=None):
    """Load the twelve source exports into the raw layer; rows loaded per table."""
    return P.ingest_raw_sources(spark, source_dir, warehouse_root(spark, source_dir, root))


def publish_staging(spark, source_dir, root=None, as_of=DEFAULT_AS_OF):
    """Write the twelve staged tables at one as_of; rows per staged table."""
    return P.publish_staging(spark, RawTables(spark, source_dir), warehouse_root(spark, source_dir, root), as_of)


def build_marts(spark, source_dir, root=None, as_of=DEFAULT_AS_OF, roster=DEFAULT_ROSTER):
    """Test the raw tables, then replace the six marts; rows per mart."""
    w = _wh(spark, source_dir, as_of, roster)
    staged = {n: w.stg(n) for n in RAW_TABLES}
    return P.build_marts(spark, w.raw, staged, warehouse_root(spark, source_dir, root), as_of, roster)


def daily_warehouse_refresh(spark, source_dir, root=None, as_of=DEFAULT_AS_OF, roster=DEFAULT_ROSTER):
    """Load, stage, test and rebuild the warehouse; rows per written table."""
    return P.daily_warehouse_refresh(spark, source_dir, warehouse_root(spark, source_dir, root), as_of, roster)


def quarantine_rejects(spark, source_dir, root=None, as_of=DEFAULT_AS_OF):
    """Set aside the raw rows that staging drops; their table, id and reason."""
    return P.quarantine_rejects(spark, RawTables(spark, source_dir), warehouse_root(spark, source_dir, root), as_of)


def column_catalog(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every staged and mart column with its type, search role and how well it is filled."""
    w = _wh(spark, source_dir, as_of)
    return CA.column_catalog(w.staged_tables(), "staging").unionByName(CA.column_catalog(w.marts(), "marts"))


def export_report_sources(spark, source_dir, target=None, as_of=DEFAULT_AS_OF):
    """Write the dashboard extracts (six marts, staged deals and stage history)."""
    w = _wh(spark, source_dir, as_of)
    tables = dict(w.marts())
    tables["stg_opportunities"] = w.stg("opportunities")
    tables["stg_stage_history"] = w.stg("stage_history")
    target = target or f"{warehouse_root(spark, source_dir)}/exports"
    return P.export_report_sources(spark, tables, target)


# ---------------------------------------------------------------- streaming

def usage_rollup_stream(spark, source_dir, root=None, as_of=DEFAULT_AS_OF):
    """Monthly usage per account maintained from the product-event files as a stream.

    The stream resumes from its checkpoints under the warehouse root, so a
    second run reads no file twice and returns the same rollup.
    """
    stream_root = f"{warehouse_root(spark, source_dir, root)}/streams/usage_rollup"
    return S.run_usage_rollup(spark, source_dir, stream_root, as_of)


def product_sessions(spark, source_dir, root=None, as_of=DEFAULT_AS_OF, gap="24 hours") -> DataFrame:
    """Each user's sessions, from the product-event files read as a stream."""
    return ET.product_sessions(spark, source_dir, f"{warehouse_root(spark, source_dir, root)}/streams/sessions", as_of, gap)


def call_risk_alerts(spark, source_dir, root=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calls on which risks or objections were raised, from call and tracker files read as streams."""
    return ET.call_risk_alerts(spark, source_dir, f"{warehouse_root(spark, source_dir, root)}/streams/call_risks", as_of)
