"""CSV loading, guarded refreshes and the quarantine, on hand-built rows and the odd tables."""

import csv
import datetime as dt
import os
from collections import Counter

import pytest

from revline import jobs
from revline.plans import refresh as P
from revline.plans.warehouse import Warehouse
from revline.sources import RAW_SCHEMAS, RAW_TABLES, SchemaMismatch, read_raw
from test_edge_cases import raw


def write_exports(folder, rows, headers=None):
    """One headered CSV file per raw table, with the given rows of some."""
    for name, schema in RAW_SCHEMAS.items():
        with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator="\n").writerows([(headers or {}).get(name, schema.fieldNames()), *rows.get(name, [])])


def test_csv_text_arrives_as_written(spark, scratch):
    # Made-up names with everything that a CSV file must quote.
    names = [' Acme, "Inc" ', "two\nlines", "back\\slash\\", "", "ÆØÅ", '"', "two\nlines"]
    write_exports(scratch, {"accounts": [[i, n, "", 5, "", "EMEA", "", "2024-01-02T03:04:05"] for i, n in enumerate(names)],
                            "contact_roles": [[1, 2, 3, "Coach", "True"], [2, 2, 3, "Coach", "False"]]})
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in P.load_csv_exports(spark, scratch, f"{scratch}/wh").collect()}
    loaded = P.WarehouseStore(spark, f"{scratch}/wh").read("raw", "accounts").orderBy("account_id").collect()
    assert [r.name for r in loaded] == [n or None for n in names]
    assert loaded[0].created_at == dt.datetime(2024, 1, 2, 3, 4, 5) and loaded[0].industry is None
    assert profile["accounts", "name"] == (7, 6, 5) and profile["accounts", "arr"] == (7, 0, 0)
    assert profile["contact_roles", "is_primary"] == (2, 2, 2) and profile["calls", "call_id"] == (0, 0, 0)
    assert len(profile) == sum(len(s) for s in RAW_SCHEMAS.values())


def test_defective_csv_replaces_nothing(spark, scratch):
    write_exports(scratch, {"campaigns": [[1, "a", "", "", "", 5, "", "", ""]]})
    P.load_csv_exports(spark, scratch, f"{scratch}/wh").collect()
    columns = RAW_SCHEMAS["product_events"].fieldNames()
    for header in ([columns[1], columns[0], *columns[2:]], columns[:-1], [*columns, "more"]):
        write_exports(scratch, {}, {"product_events": header})
        with pytest.raises(SchemaMismatch):
            P.load_csv_exports(spark, scratch, f"{scratch}/wh")
    write_exports(scratch, {"product_events": [["one", 1, 1, "API", "view", ""]]})
    with pytest.raises(Exception, match="(?i)malformed|cannot parse"):
        P.load_csv_exports(spark, scratch, f"{scratch}/wh")
    assert P.WarehouseStore(spark, f"{scratch}/wh").read("raw", "campaigns").count() == 1


def test_guarded_refresh_keeps_results_and_the_last_good_marts(spark, scratch):
    good = {n: raw(spark, n, []) for n in RAW_TABLES}
    good["accounts"] = raw(spark, "accounts", [dict(account_id=1), dict(account_id=2)])
    good["contacts"] = raw(spark, "contacts", [dict(contact_id=1, account_id=2)])
    bad = {**good, "accounts": raw(spark, "accounts", [dict(account_id=1)])}
    more = {**good, "accounts": raw(spark, "accounts", [dict(account_id=i) for i in range(1, 6)])}
    rule = "relationships:contacts.account_id"

    def run(deliveries):
        rows = P.guarded_refresh(spark, deliveries, scratch).collect()
        assert len(rows) == 26 * len(deliveries)
        return [tuple(r)[2:] for r in sorted(rows, key=lambda r: r.run_number) if r.rule == rule]

    expected = [(1, None, False, None), (0, 1, True, 2), (1, 0, False, 2), (0, 1, True, 5)]
    assert run([bad, good, bad, more]) == expected
    reader = P.WarehouseStore(spark, scratch).read("marts", "dim_accounts")
    assert run([bad, good, bad, more]) == expected
    assert reader.count() == 5


def test_failed_gate_leaves_its_results(spark, scratch):
    tables = {n: raw(spark, n, []) for n in RAW_TABLES}
    tables["contacts"] = raw(spark, "contacts", [dict(contact_id=1, account_id=2)])
    with pytest.raises(P.Q.QualityGateFailed):
        P.build_marts(spark, tables, {n: Warehouse(spark, tables).stg(n) for n in RAW_TABLES}, scratch)
    stored = P.WarehouseStore(spark, scratch).read("quality", "latest")
    assert stored.count() == 26 and stored.where("failures > 0").count() == 1


def test_quarantine_reasons(spark, scratch):
    day = dt.date(2024, 5, 1)
    deal = dict(opp_id=1, account_id=1, created_date=day, close_date=day, created_at=dt.datetime(2024, 5, 1))
    tables = {n: raw(spark, n, []) for n in RAW_TABLES}
    tables["opportunities"] = raw(spark, "opportunities", [
        deal, deal, deal, {**deal, "created_at": dt.datetime(2023, 1, 1), "name": "older"},
        {**deal, "opp_id": 2, "close_date": dt.date(2024, 4, 1)}, {**deal, "opp_id": 3, "account_id": None, "close_date": dt.date(2024, 4, 1)}])
    tables["calls"] = raw(spark, "calls", [dict(call_id=1, call_date=dt.datetime(2030, 1, 1)), dict(call_id=2), dict(call_id=3, call_date=dt.datetime(2024, 1, 1))])
    got = Counter(tuple(r) for r in P.quarantine_rejects(spark, tables, scratch).collect())
    assert got == {("opportunities", 1, "superseded"): 3, ("opportunities", 2, "invalid dates"): 1, ("opportunities", 3, "missing value"): 1,
                   ("calls", 1, "future date"): 1, ("calls", 2, "missing value"): 1}
    stored = P.WarehouseStore(spark, scratch).read("quarantine", "opportunities")
    assert stored.columns == [*RAW_SCHEMAS["opportunities"].fieldNames(), "reason"] and stored.where("name = 'older'").count() == 1


def test_quarantine_and_staging_share_out_all_rows(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    rejected = Counter(r.table_name for r in jobs.quarantine_rejects(spark, source, scratch).collect())
    warehouse = Warehouse.from_dir(spark, source)
    for name in RAW_TABLES:
        assert read_raw(spark, source, name).count() == warehouse.stg(name).count() + rejected[name], name
