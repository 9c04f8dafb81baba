"""Approximate distinct users: every estimate within 5% of the exact count, never below 1."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revline import jobs
from revline.operators import usage_reports as UR
from revline.operators.rollups import account_month_usage
from revline.plans.warehouse import Warehouse


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_close_to_exact(spark, data_root, scale):
    events = Warehouse.from_dir(spark, os.path.join(data_root, scale)).stg("product_events")
    exact = {(r.account_id, r.usage_month): (r.active_users, r.total_events)
             for r in account_month_usage(events).collect()}
    got = UR.active_users_approx(events).collect()
    assert {(r.account_id, r.usage_month) for r in got} == set(exact)
    for r in got:
        users, n = exact[(r.account_id, r.usage_month)]
        assert r.total_events == n
        assert r.approx_active_users >= 1
        assert abs(r.approx_active_users - users) <= 0.05 * users


def test_large_group_stays_within_five_percent(spark):
    # One account-month with 60,000 distinct users and a small second group.
    ts = dt.datetime(2024, 5, 3)
    big = spark.range(240_000).select(F.lit(1).cast("long").alias("account_id"),
                                      (F.col("id") % 60_000).alias("product_user_id"),
                                      F.lit(ts).cast("timestamp_ntz").alias("event_timestamp"))
    small = spark.createDataFrame([(2, 7, ts), (2, 7, ts), (2, 8, ts)],
                                  "account_id long, product_user_id long, event_timestamp timestamp_ntz")
    got = {r.account_id: r for r in UR.active_users_approx(big.unionByName(small)).collect()}
    assert abs(got[1].approx_active_users - 60_000) <= 0.05 * 60_000
    assert got[1].total_events == 240_000
    assert (got[2].approx_active_users, got[2].total_events) == (2, 3)


def test_exact_counts_copy_no_events(spark):
    at = dt.datetime(2024, 5, 3)
    events = spark.createDataFrame(
        [(1, 7, "API", "create", at), (1, 7, "Reports", "view", at), (1, 8, "API", None, at), (1, None, None, "view", at), (None, 7, "API", "view", at)],
        "account_id long, product_user_id long, feature string, action string, event_timestamp timestamp_ntz")
    monthly = account_month_usage(events)
    assert "Expand" not in monthly._jdf.queryExecution().optimizedPlan().toString()
    got = {r.account_id: (r.active_users, r.total_events, r.unique_features_used, r.api_events, r.report_events, r.create_actions, r.view_actions)
           for r in monthly.collect()}
    assert got == {1: (2, 4, 2, 2, 1, 1, 2), None: (1, 1, 1, 1, 0, 0, 1)}


def test_trend_copies_no_events(spark, data_root):
    trend = jobs.usage_trend(spark, os.path.join(data_root, "sf0.001"))
    assert "Expand" not in trend._jdf.queryExecution().optimizedPlan().toString()


def test_usage_mart_copies_no_events(spark, data_root):
    mart = jobs.fct_product_usage(spark, os.path.join(data_root, "sf0.001"))
    assert "Expand" not in mart._jdf.queryExecution().optimizedPlan().toString()
