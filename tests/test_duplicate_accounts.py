"""Companies entered twice, planted among made-up accounts."""

import random

from revline.operators import duplicates
from revline.operators.duplicates import duplicate_accounts, smallest_connected
from revline.settings import materialize

SCHEMA = "record_id long, name string, industry string, employee_count long, arr long, region string, owner_id long"


def _entries(seed):
    draw = random.Random(seed)
    rows, partner = [], {}
    for i in range(600):
        name = f"{draw.choice('Alder Birch Cedar Elm Fir Hazel Juniper Larch Maple Oak'.split())} {draw.choice('Foods Labs Media Tools Works'.split())}"
        rows.append((name + draw.choice(["", " Ltd", " GmbH"]), draw.choice(["Tech", "Food", None]), draw.randint(5, 5000), draw.randint(10000, 10 ** 6),
                     draw.choice(["EMEA", "APAC"]), draw.randint(1, 16)))
        if i % 5 == 0:
            name, _, size, revenue, region, _ = rows[-1]
            partner[len(rows)] = len(rows) - 1
            rows.append((" ".join(name.lower().split()[:-1]), None, size, revenue * 105 // 100, region, None))
    return rows, partner


def test_planted_copies_are_found_whatever_their_numbers(spark):
    rows, partner = _entries(1)
    groups = []
    for number in (lambda i: i, lambda i: 10 ** 6 - 7 * i):
        found = duplicate_accounts(spark.createDataFrame([(number(i), *r) for i, r in enumerate(rows)], SCHEMA)).collect()
        company = {r.record_id: r.company_id for r in found}
        assert len(found) == len(rows) and all(company[c] == c <= r for r, c in company.items())
        members = {}
        for i in range(len(rows)):
            members.setdefault(company[number(i)], []).append(i)
        groups.append(sorted(members.values()))
        together = sum(company[number(a)] == company[number(b)] for a, b in partner.items())
        pairs = sum(len(m) * (len(m) - 1) // 2 for m in members.values())
        assert together >= 0.9 * len(partner) and together >= 0.9 * pairs
    assert groups[0] == groups[1]


def test_entries_without_values(spark):
    rows = [(1, None, None, None, None, None, None), (2, None, None, None, None, None, None), (3, " ", "Tech", 5, 0, "EMEA", 1),
            (4, "Alder", None, None, None, None, None), (5, " ALDER ", None, None, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, duplicate_accounts(frame).collect())) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    assert duplicate_accounts(frame.where("false")).count() == 0


def test_smallest_connected(spark):
    chain = [(i, i + 1) for i in range(10, 40)] + [(99, 50), (50, 98), (7, 7)]
    found = dict(map(tuple, smallest_connected(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {i: 10 for i in range(10, 41)} | {99: 50, 50: 50, 98: 50}


def test_no_join_that_grows_with_the_entries_is_broadcast(spark, monkeypatch):
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(duplicates, "materialize", stored)
    found = duplicate_accounts(spark.createDataFrame([(i, *r) for i, r in enumerate(_entries(2)[0])], SCHEMA))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) >= 3 and not any("Broadcast" in p for p in plans)
