"""Company-name matching against a comparison of all pairs, and the win model on made-up deals."""

import datetime as dt
import random
from collections import Counter, defaultdict
from math import sqrt

import pytest

from revline.operators.catalog import column_catalog
from revline.operators.lead_matching import lead_account_matches
from revline.operators.win_model import deal_win_model, model_quality
from revline.sources import RAW_SCHEMAS
from test_edge_cases import raw


def pieces(name):
    text = " ".join((name or "").lower().split())
    return Counter(f" {text} "[i:i + 3] for i in range(len(text))) if text else None


def best_matches(leads, accounts, least):
    """Every lead compared with every account."""
    for lead, company in leads:
        found = defaultdict(list)
        for account, name in accounts:
            a, b = pieces(company), pieces(name)
            if a and b:
                norm = sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))
                found[round(sum(n * b[p] for p, n in a.items()) / norm, 6)].append((account, name))
        if found and max(found) >= least:
            ties = found[max(found)]
            yield lead, *min(ties), max(found), len(ties)


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_lead_matches_equal_a_comparison_of_all_pairs(spark, least):
    # Made-up company names: few words, so that many are alike, and some odd ones.
    draw = random.Random(5)
    words = ["Acme", "Labs", "Lab", "Norð", "Group", "Grupo", "Data", "Dáta", "Co", "Systems"]
    name = lambda: draw.choice(["", " "]) + draw.choice([" ", "  "]).join(draw.choices(words, k=draw.randint(1, 4)))
    odd = [None, "", "  ", "a", "aaaaaaaa", "aaaa", "Acme Labs", "acme  LABS ", "x" * 3000]
    accounts = list(enumerate([name() for _ in range(60)] + odd))
    leads = list(enumerate([name() for _ in range(80)] + odd))
    got = lead_account_matches(raw(spark, "leads", [dict(lead_id=i, company=c) for i, c in leads] + [
        dict(lead_id=999, company="Acme Labs", converted_account_id=1)]),
        raw(spark, "accounts", [dict(account_id=i, name=n) for i, n in accounts]), least)
    want = {row[0]: row for row in best_matches(leads, accounts, least)}
    rows = {row[0]: tuple(row) for row in got.collect()}
    assert len(want) > 40 and rows.keys() == want.keys()
    for lead, row in rows.items():
        assert row[1:3] == want[lead][1:3] and row[4] == want[lead][4] and abs(row[3] - want[lead][3]) < 2e-6


def deals(spark, rows):
    """Staged tables with deals of (opp_id, created, closed, won, source) and nothing else."""
    none = {n: raw(spark, n, []) for n in RAW_SCHEMAS}
    return {**none, "opportunities": raw(spark, "opportunities", [
        dict(opp_id=i, account_id=1, created_date=c, is_closed=closed, is_won=won, lead_source=source) for i, c, closed, won, source in rows])}


def test_win_model_learns_from_earlier_deals_only(spark):
    # In the made-up deals, one source wins nearly always before the split date and never after it.
    early, late = dt.date(2024, 1, 1), dt.date(2024, 8, 1)
    rows = [(i, early, True, (i % 10 > 0) == (i % 2 > 0), "Event" if i % 2 else "Cold") for i in range(400)]
    rows += [(1000 + i, late, True, not i % 2, "Event" if i % 2 else "Cold") for i in range(40)]
    rows += [(2000, early, False, False, "Event"), (2001, late, False, None, None), (2002, late, None, None, "Event")]
    scored = deal_win_model(deals(spark, rows))
    got = {r.opp_id: r for r in scored.collect()}
    assert sorted(got) == [*range(1000, 1040), 2000, 2001]
    assert got[2000].win_probability > 0.8 and not got[2000].held_out and got[2000].won is None
    assert 0 < got[2001].win_probability < 1
    quality = model_quality(scored).first()
    assert quality.deals == 40 and quality.won_share == 0.5 and quality.ranking == 0.0


@pytest.mark.parametrize("known, expected", [([], 0.5), ([True, True], 1.0)])
def test_win_model_without_both_outcomes(spark, known, expected):
    rows = [(i, dt.date(2024, 1, 1), True, won, None) for i, won in enumerate(known)] + [(9, dt.date(2024, 1, 1), False, None, None)]
    assert [r.win_probability for r in deal_win_model(deals(spark, rows)).collect()] == [expected]


def test_column_catalog_lists_empty_columns_and_tables(spark):
    tables = {"stg_accounts": raw(spark, "accounts", [dict(account_id=1, name=""), dict(account_id=2)]),
              "stg_calls": raw(spark, "calls", [])}
    got = {(r.table_name, r.column_name): tuple(r)[3:] for r in column_catalog(tables, "staging").collect()}
    assert len(got) == len(RAW_SCHEMAS["accounts"]) + len(RAW_SCHEMAS["calls"])
    assert got["stg_accounts", "name"] == (2, "string", "accountName", 2, 1)
    assert got["stg_accounts", "region"] == (6, "string", None, 2, 0)
    assert got["stg_calls", "call_date"] == (4, "timestamp_ntz", None, 0, 0)
