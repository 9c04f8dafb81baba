"""Sessions, alerts and monthly summaries against plain versions, with files that arrive late, in any order and after restarts."""

import datetime as dt
import random
from collections import defaultdict
from revline.sources import RAW_SCHEMAS
from revline.streaming import event_tables, run_usage_rollup

START = dt.datetime(2024, 1, 1)


def _land(spark, folder, name, number, rows):
    columns = RAW_SCHEMAS[name].names
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}-{number}.parquet")


def test_sessions_join_when_late_events_close_the_gap(spark, scratch):
    draw = random.Random(4)
    events = [{"event_id": i, "product_user_id": draw.choice([1, 1, 1, 2, 3]), "account_id": draw.choice([7, 8]),
               "feature": draw.choice(["API", "Reports", None]), "event_timestamp": START + dt.timedelta(minutes=30 * draw.randint(0, 3000))} for i in range(300)]
    events += [{"event_id": 900 + i, "product_user_id": 5, "account_id": 7, "feature": "API", "event_timestamp": START + dt.timedelta(hours=h)}
               for i, h in enumerate((0, 24, 49, 48))]
    for number in range(4):
        _land(spark, f"{scratch}/in", "product_events", number, events[number::4])
        found = event_tables.product_sessions(spark, f"{scratch}/in", f"{scratch}/out", files_per_trigger=1).collect()
    by_user = defaultdict(list)
    for e in sorted(events, key=lambda e: e["event_timestamp"]):
        user = by_user[e["product_user_id"]]
        if not user or e["event_timestamp"] - user[-1][-1]["event_timestamp"] > dt.timedelta(hours=24):
            user.append([])
        user[-1].append(e)
    assert sorted(map(tuple, found)) == sorted(
        (u, s[0]["event_timestamp"], s[-1]["event_timestamp"], len(s), len({e["feature"] for e in s} - {None})) for u, all_of in by_user.items() for s in all_of)
    assert sum(r.product_user_id == 5 for r in found) == 1


def test_alerts_of_calls_and_trackers_in_any_order(spark, scratch):
    draw = random.Random(6)
    calls = [{"call_id": i, "opp_id": i % 7, "owner_id": 1, "call_date": START + dt.timedelta(days=i), "next_steps_mentioned": i % 2 == 0} for i in range(40)]
    trackers = [{"tracker_id": i, "call_id": draw.randint(0, 60), "tracker_name": "Topic", "mention_count": draw.choice([None, 0, 1, 2, 5]),
                 "tracker_category": draw.choice(["Risk", "Objection", "Pricing"])} for i in range(150)]
    for number in range(3):
        _land(spark, f"{scratch}/in", "calls", number, calls[number::3])
        _land(spark, f"{scratch}/in", "call_trackers", number, trackers[number::3])
        found = event_tables.call_risk_alerts(spark, f"{scratch}/in", f"{scratch}/out").collect()
    count = lambda call, category: sum(t["mention_count"] or 0 for t in trackers if (t["call_id"], t["tracker_category"]) == (call, category))
    expected = [(c["call_id"], c["opp_id"], 1, c["call_date"], c["next_steps_mentioned"], count(c["call_id"], "Risk"), count(c["call_id"], "Objection")) for c in calls]
    assert sorted(map(tuple, found)) == [row for row in expected if row[5] + row[6]]


def test_usage_rollup_reads_exports_that_are_folders_of_files(spark, scratch):
    events = [{"event_id": i, "product_user_id": i % 3, "account_id": 7, "feature": "API", "event_timestamp": START + dt.timedelta(days=20 * (i % 2))} for i in range(10)]
    for number in range(2):
        _land(spark, f"{scratch}/in", "product_events", number, events[number::2])
        found = run_usage_rollup(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [(r.account_id, r.usage_month, r.active_users, r.total_events) for r in found] == [(7, dt.date(2024, 1, 1), 3, 10)]
