"""Every query with reference SQL equals it on the given tables (as row sets)."""

import os

import pytest

from frames import diff_rows, duckdb_connection
from revline import jobs
from revline.operators.reference_sql import available, built_tables, reference_sql

QUERIES = [n for n in available() if hasattr(jobs, n)]
# Queries that write tables or run streams get their own scratch warehouse.
WRITERS = {"ingest_raw_sources", "publish_staging", "build_marts", "daily_warehouse_refresh",
           "export_report_sources", "usage_rollup_stream"}


def _run(spark, name, source_dir, scratch):
    fn = getattr(jobs, name)
    if name == "export_report_sources":
        return fn(spark, source_dir, target=os.path.join(scratch, "exports"))
    if name in WRITERS:
        return fn(spark, source_dir, root=scratch)
    return fn(spark, source_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference(spark, data_root, scratch, name, scale):
    source_dir = os.path.join(data_root, scale)
    df = _run(spark, name, source_dir, scratch)
    con = duckdb_connection(source_dir)
    for table in built_tables(name):
        con.register(table, getattr(jobs, table)(spark, source_dir).toArrow())
    res = con.execute(reference_sql(name))
    cols = [c[0] for c in res.description]
    assert df.columns == cols
    msg = diff_rows([tuple(r) for r in df.collect()], res.fetchall())
    assert not msg, msg
