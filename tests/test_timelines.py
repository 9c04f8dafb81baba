"""Stages at the time of calls, time to close, and past states of raw tables, on hand-made rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from revline.operators.timelines import call_deal_stages, deal_time_to_close
from revline.plans import raw_history
from revline.plans.raw_history import RawHistory


def test_stage_at_each_call(spark):
    draw = random.Random(1)
    when = lambda: draw.choice([None] + [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(0, 200, 7)])
    calls = [(i, draw.choice([1, 1, 1, 2, 3, None]), when()) for i in range(200)]
    history = [(i, draw.choice([1, 1, 2, 4, None]), draw.choice("ABCD") + str(i), when()) for i in range(60)]
    found = call_deal_stages(
        spark.createDataFrame(calls, "call_id long, opp_id long, call_date timestamp_ntz"),
        spark.createDataFrame([(1, "Now"), (4, "Other")], "opp_id long, stage string"),
        spark.createDataFrame(history, "stage_history_id long, opp_id long, stage string, entered_at timestamp_ntz")).collect()
    expected = set()
    for call, deal, at in calls:
        past = [(t, i, s) for i, o, s, t in history if o is not None and o == deal and t and at and t <= at]
        stage = max(past) if past else (None, None, None)
        expected.add((call, deal, at, stage[2], stage[0], "Now" if deal == 1 else None))
    assert len(found) == len(calls) and set(map(tuple, found)) == expected


def test_time_to_close(spark):
    deals = [("SMB", 2, True), ("SMB", 4, True), ("SMB", 3, False), ("Enterprise", 5, None), ("Mid-Market", 1, True), ("Mid-Market", 9, False),
             ("Mid-Market", 9, None), ("SMB", None, True)]
    found = deal_time_to_close(spark.createDataFrame(deals, "account_segment string, cycle_days long, is_closed boolean")).collect()
    assert sorted((r[0], r[1], r[2], r[3], round(r[4], 3), r[5]) for r in found) == [
        ("Mid-Market", 1, 3, 1, 0.667, None), ("SMB", 2, 3, 1, 0.667, 4), ("SMB", 4, 1, 1, 0.0, 4)]


def test_any_past_delivery_can_be_read_back(spark, scratch, monkeypatch):
    deliveries = [[(1, "a"), (2, None), (2, None), (3, "c")], [(1, "a"), (2, None), (3, "C")], [(2, None)] * 4 + [(3, "c")], [(1, "a"), (2, None)]]
    frame = lambda rows: {"deals": spark.createDataFrame(rows, "deal_id long, name string"), "none": spark.createDataFrame([], "x timestamp_ntz")}
    history = RawHistory(spark, scratch)
    for number, rows in enumerate(deliveries, 1):
        with monkeypatch.context() as stopped, pytest.raises(ZeroDivisionError):
            stopped.setattr(raw_history, "replace_table", lambda *a: 1 / 0)
            history.load(frame(rows), number)
        history.load(frame(rows), number)
        history.load(frame([(9, "again")]), number)
    for number, rows in enumerate(deliveries, 1):
        assert Counter(map(tuple, history.table("deals", number).collect())) == Counter(rows)
    assert sorted(map(tuple, history.intervals().collect()), key=str) == [
        ("deals", 1, 1, 2), ("deals", 1, 2, 1), ("deals", 1, None, 1), ("deals", 2, 2, 1), ("deals", 3, 3, 4), ("deals", 4, None, 1)]


def test_a_delivery_is_compared_in_one_shuffle(spark, scratch, monkeypatch):
    shuffles, write = [], raw_history.write_version

    def written(df, path):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return write(df, path)

    monkeypatch.setattr(raw_history, "write_version", written)
    history = RawHistory(spark, scratch)
    for number, kept in enumerate((5, 3, 4), 1):
        history.load({"deals": spark.range(10).selectExpr("id as deal_id", "cast(id as string) as name").where(f"deal_id % {kept} > 0")}, number)
    assert shuffles == [0, 1, 1] and history.table("deals", 2).count() == 6
