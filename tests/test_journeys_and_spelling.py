"""Deal journeys against full enumeration, and similar names against comparing all pairs. All rows are made up."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from revline.operators import journeys
from revline.operators.journeys import deal_journeys
from revline.operators.spelling import plain_names, similar_names
from revline.settings import materialize


def test_paths_of_won_and_lost_deals(spark):
    draw = random.Random(2)
    day = lambda: dt.datetime(2024, 1, draw.randint(1, 9))
    opps = [(i, draw.choice([True, True, False, None]), draw.choice([True, False, None])) for i in range(60)]
    history = [(i, draw.randint(0, 65), draw.choice(["A", "B", "Closed Won", None]), draw.choice([day(), day(), None])) for i in range(200)]
    calls = [(i, draw.randint(0, 65), draw.choice(["Demo", "Intro"]), draw.choice(["Completed", "Completed", "No Show"]), day()) for i in range(150)]
    found = deal_journeys(
        spark.createDataFrame(opps, "opp_id long, is_closed boolean, is_won boolean"),
        spark.createDataFrame(history, "stage_history_id long, opp_id long, stage string, entered_at timestamp_ntz"),
        spark.createDataFrame(calls, "call_id long, opp_id long, call_type string, disposition string, call_date timestamp_ntz"), 0.1).collect()
    counts, total = {True: Counter(), False: Counter()}, Counter()
    for opp, closed, won in opps:
        if closed:
            steps = [(at, 0, i, f"Stage: {s}") for i, o, s, at in history if o == opp and at and s and s != "Closed Won"]
            steps += [(at, 1, i, f"Call: {kind}") for i, o, kind, how, at in calls if o == opp and how == "Completed"]
            steps = [s[3] for s in sorted(steps)]
            total[bool(won)] += 1
            counts[bool(won)].update({path for n in range(1, len(steps) + 1) for path in combinations(steps, n)})
    expected = []
    for path in counts[True].keys() | counts[False].keys():
        won, lost = counts[True][path], counts[False][path]
        if won / total[True] >= 0.1 or lost / total[False] >= 0.1:
            expected.append((" > ".join(path), len(path), won, lost, won / total[True], lost / total[False]))
    assert sorted(map(tuple, found)) == sorted(expected) and max(r.steps for r in found) > 2


def test_longer_paths_need_no_further_joins_of_deals(spark, monkeypatch):
    def joins(length):
        plans = []
        monkeypatch.setattr(journeys, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or materialize(df))
        history = spark.range(length).selectExpr("id as stage_history_id", "1L as opp_id", "concat('S', id) as stage", "timestamp_ntz'2024-01-01' as entered_at")
        found = deal_journeys(spark.createDataFrame([(1, True, True)], "opp_id long, is_closed boolean, is_won boolean"), history,
                              spark.createDataFrame([], "call_id long, opp_id long, call_type string, disposition string, call_date timestamp_ntz"))
        assert found.count() == 2 ** length - 1
        return sum("Join" in line and "opp_id" in line for plan in plans for line in plan.splitlines())

    assert joins(2) == joins(4) > 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def test_similar_names(spark):
    draw = random.Random(3)
    names = sorted({"".join(draw.choices("abé ", k=draw.randint(1, 9))).strip() for _ in range(250)} - {""} | {"northwind traders", "x" * 250})
    queries = [n[:2] + n[3:] for n in names] + ["ab", "northwnd  traders", "nothing like it", "northwind traders"]
    accounts = spark.createDataFrame([(n.upper() if i % 3 else f"  {n} ",) for i, n in enumerate(names)] + [(None,), (" ",)], "name string")
    known = {r[0]: r[1] for r in plain_names(accounts).collect()}
    for limit in (1, 2):
        found = similar_names(spark.createDataFrame([(q,) for q in queries + [None]], "query string"), plain_names(accounts), limit).collect()
        expected = []
        for query in set(queries):
            near = sorted((d, n.encode(), n) for n in known if (d := edits(query, n)) <= limit)
            expected += [(query, choice, n, d, known[n]) for choice, (d, _, n) in enumerate(near, 1)]
        assert sorted(map(tuple, found)) == sorted(expected)
