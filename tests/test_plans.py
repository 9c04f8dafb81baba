"""Warehouse writes: full replacement, the quality gate, schema checks and the usage stream."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from frames import normalise

from revline import jobs
from revline.operators.quality import QualityGateFailed
from revline.plans import refresh as P
from revline.sources import RAW_TABLES, RawTables, SchemaMismatch
from revline.streaming import read_usage_rollup, run_usage_rollup


def _copy_sources(data_root, scratch, skip=()):
    src = os.path.join(data_root, "sf0.001")
    dst = os.path.join(scratch, "sources")
    os.makedirs(dst)
    for name in RAW_TABLES:
        if name not in skip:
            shutil.copy(os.path.join(src, f"{name}.parquet"), dst)
    return dst


def test_refresh_twice_gives_the_same_tables(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "wh")
    first = sorted(P.daily_warehouse_refresh(spark, src, root).collect())
    second = sorted(P.daily_warehouse_refresh(spark, src, root).collect())
    assert first == second and len(first) == 30
    store = P.WarehouseStore(spark, root)
    counts = {r.table_name: r.row_count for r in first if r.layer == "mart"}
    assert store.read("marts", "fct_opportunities").count() == counts["fct_opportunities"]
    assert counts["fct_opportunities"] == store.read("staging", "stg_opportunities").count()
    assert counts["dim_reps"] == 16


def test_failed_quality_test_keeps_previous_marts(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "wh")
    P.daily_warehouse_refresh(spark, src, root)
    store = P.WarehouseStore(spark, root)
    before = store.read("marts", "dim_accounts").count()
    raw = {n: RawTables(spark, src)[n] for n in RAW_TABLES}
    raw["accounts"] = raw["accounts"].unionByName(raw["accounts"].limit(1))
    staged = P.staged_from_store(store)
    with pytest.raises(QualityGateFailed) as err:
        P.build_marts(spark, raw, staged, root)
    assert any(rule == "unique:accounts.account_id" for rule, _ in err.value.failures)
    assert store.read("marts", "dim_accounts").count() == before


def test_schema_mismatch_fails_before_any_write(spark, data_root, scratch):
    src = _copy_sources(data_root, scratch, skip=("calls",))
    bad = spark.read.parquet(os.path.join(data_root, "sf0.001", "calls.parquet")).withColumn(
        "duration_minutes", F.col("duration_minutes").cast("string"))
    bad.coalesce(1).write.parquet(os.path.join(src, "calls.parquet"))
    root = os.path.join(scratch, "wh")
    with pytest.raises(SchemaMismatch):
        P.ingest_raw_sources(spark, src, root)
    assert not os.path.exists(os.path.join(root, "raw"))


def test_export_reads_back_equal(spark, data_root, scratch):
    from revline.plans.warehouse import Warehouse
    w = Warehouse.from_dir(spark, os.path.join(data_root, "sf0.001"))
    tables = dict(w.marts(), stg_opportunities=w.stg("opportunities"), stg_stage_history=w.stg("stage_history"))
    out = {r.extract_name: r.row_count for r in P.export_report_sources(spark, tables, scratch).collect()}
    assert set(out) == set(P.REPORT_EXTRACTS)
    back = P.read_table(spark, os.path.join(scratch, "dim_accounts"))
    assert normalise(back.collect()) == normalise(tables["dim_accounts"].collect())


def test_usage_stream_resumes_without_double_counting(spark, data_root, scratch):
    from revline.plans.warehouse import Warehouse
    src = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    events = spark.read.parquet(os.path.join(src, "product_events.parquet"))
    # Split the events into an early file and a later file holding the late rows of old months.
    cutoff = events.select(F.expr("percentile_approx(event_id, 0.5)")).first()[0]
    events.where(F.col("event_id") <= cutoff).coalesce(1).write.parquet(os.path.join(scratch, "part1"))
    events.where(F.col("event_id") > cutoff).coalesce(1).write.parquet(os.path.join(scratch, "part2"))

    def land(part, name):
        f = [p for p in os.listdir(os.path.join(scratch, part)) if p.endswith(".parquet")][0]
        shutil.copy(os.path.join(scratch, part, f), os.path.join(landing, name))

    root = os.path.join(scratch, "stream")
    land("part1", "product_events_1.parquet")
    run_usage_rollup(spark, landing, root)
    land("part2", "product_events_2.parquet")
    run_usage_rollup(spark, landing, root)
    again = run_usage_rollup(spark, landing, root)
    expected = Warehouse.from_dir(spark, src).mart("fct_product_usage").select(*again.columns)
    assert normalise(again.collect()) == normalise(expected.collect())
    assert normalise(read_usage_rollup(spark, root).collect()) == normalise(expected.collect())


def test_a_stopped_write_and_an_open_reader_survive_a_replacement(spark, scratch):
    table = os.path.join(scratch, "table")
    P.replace_table(spark.range(3), table)
    reader = P.read_table(spark, table)
    os.makedirs(os.path.join(P.write_version(spark.range(9), table), "_temporary", "0"))
    assert P.read_table(spark, table).count() == 3
    P.replace_table(spark.range(5), table)
    assert (reader.count(), P.read_table(spark, table).count()) == (3, 5)


def test_sources_with_one_folder_name_have_roots_of_their_own(spark):
    assert jobs.warehouse_root(spark, "/a/daily/") == jobs.warehouse_root(spark, "/a/daily") != jobs.warehouse_root(spark, "/b/daily")


def test_each_as_of_has_a_stream_state_of_its_own(spark, data_root, scratch):
    from revline.plans.warehouse import Warehouse
    src = os.path.join(data_root, "sf0.001")
    for as_of in ("2025-03-01 00:00:00", "2024-01-01 00:00:00"):
        got = run_usage_rollup(spark, src, scratch, as_of)
        want = Warehouse.from_dir(spark, src, as_of).mart("fct_product_usage").select(*got.columns)
        assert normalise(got.collect()) == normalise(want.collect())


@pytest.mark.parametrize("fault", [None, "swapped header", "missing column", "bad value"])
def test_csv_load_replaces_all_tables_or_none(spark, data_root, scratch, fault):
    src, root = os.path.join(scratch, "csv"), os.path.join(scratch, "wh")
    for name in RAW_TABLES:
        df = RawTables(spark, os.path.join(data_root, "sf0.001"))[name].limit(20)
        if name == "campaigns" and fault == "swapped header":
            df = df.select(df.columns[1], df.columns[0], *df.columns[2:])
        if name == "campaigns" and fault == "missing column":
            df = df.drop("cost")
        if name == "campaigns" and fault == "bad value":
            df = df.withColumn("cost", F.lit("much"))
        df.coalesce(1).write.option("header", True).option("escape", '"').csv(os.path.join(src, f"{name}.csv"))
    if fault:
        with pytest.raises(Exception):
            P.ingest_raw_sources(spark, src, root, "csv")
        with pytest.raises(Exception):
            P.WarehouseStore(spark, root).read("raw", "accounts")
    else:
        assert P.ingest_raw_sources(spark, src, root, "csv").count() == 12
        assert P.WarehouseStore(spark, root).read("raw", "accounts").count() == 20
