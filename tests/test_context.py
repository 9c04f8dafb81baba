"""Paged account context: the pages hold every list entry, in list order."""

import os

from pyspark.sql import functions as F

from revline.operators import context as C
from revline.plans.warehouse import Warehouse

LISTS = (("opportunities", "opportunity_count", C.context_opportunities, "fct_opportunities",
          C.OPPORTUNITY_FIELDS),
         ("calls", "call_count", C.context_calls, "fct_calls", C.CALL_FIELDS),
         ("marketing", "lead_count", C.context_marketing, "fct_funnel", C.MARKETING_FIELDS))


def _context(spark, data_root, page_size):
    w = Warehouse.from_dir(spark, os.path.join(data_root, "odd"))
    ctx = C.account_context(w.mart("dim_accounts"), w.mart("fct_opportunities"), w.mart("fct_calls"),
                            w.mart("fct_funnel"), w.mart("fct_product_usage"), page_size)
    return w, ctx


def test_pages_round_trip_to_the_flat_lists(spark, data_root):
    w, ctx = _context(spark, data_root, 2)
    ctx = ctx.cache()
    for name, count_col, flat_fn, mart, fields in LISTS:
        flat = flat_fn(w.mart(mart))
        paged = ctx.select("account_id", "page", F.posexplode(name).alias("slot", "e")).select(
            "account_id", "page", "slot", "e.*")
        # Positions run 1..n across pages: page p holds positions 2p-1 and 2p.
        assert paged.where(F.col("position") != (F.col("page") - 1) * 2 + F.col("slot") + 1).count() == 0
        got = sorted(tuple(r) for r in paged.select("account_id", "position", *fields).collect())
        want = sorted(tuple(r) for r in flat.select("account_id", "position", *fields).collect())
        assert got == want
        lengths = {r[0]: r[1] for r in flat.groupBy("account_id").count().collect()}
        counts = {r[0]: r[1] for r in ctx.select("account_id", count_col).distinct().collect()}
        assert all(counts[a] == n for a, n in lengths.items())
        assert all(n == 0 for a, n in counts.items() if a not in lengths)
    ctx.unpersist()


def test_every_account_has_pages_one_to_page_count(spark, data_root):
    w, ctx = _context(spark, data_root, 3)
    rows = ctx.select("account_id", "page", "page_count", "opportunity_count", "call_count",
                      "lead_count").collect()
    pages = {}
    for r in rows:
        pages.setdefault(r.account_id, []).append(r.page)
        assert r.page_count == max(1, -(-r.opportunity_count // 3), -(-r.call_count // 3),
                                   -(-r.lead_count // 3))
    for r in rows:
        assert sorted(pages[r.account_id]) == list(range(1, r.page_count + 1))
    dim_ids = {r[0] for r in w.mart("dim_accounts").select("account_id").collect()}
    assert dim_ids <= set(pages)
    summaries = {r.account_id: r.summary for r in ctx.where(F.col("page") == 1).collect()}
    assert all((summaries[a] is None) == (a not in dim_ids) for a in summaries)
