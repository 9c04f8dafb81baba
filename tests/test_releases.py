"""Marts brought up to date from changed raw rows, against marts built anew."""

import os

import pytest
from pyspark.sql import functions as F

from revline.plans.releases import MART_KEYS, MartReleases, changed_rows, compare_tables
from revline.plans.warehouse import Warehouse
from revline.sources import RAW_TABLES, read_raw


def _assert_built_anew(spark, releases, raw):
    for name, keys in MART_KEYS.items():
        got = compare_tables(Warehouse(spark, raw).mart(name), releases.mart(name), keys).first()
        assert (got.added_rows, got.removed_rows, got.changed_rows) == (0, 0, 0), (name, got)


def test_updated_marts_equal_marts_built_anew(spark, data_root, scratch):
    given = {name: read_raw(spark, f"{data_root}/odd", name) for name in RAW_TABLES}
    picked = lambda df, n: F.coalesce(F.col(df.columns[0]) % n == 0, F.lit(False))
    # made-up changes: some rows are missing at first; later some deals pass to another account and some campaigns get another name
    first = {name: df.where(~picked(df, 40)) for name, df in given.items()}
    second = dict(given)
    second["opportunities"] = given["opportunities"].withColumn("account_id", F.when(picked(given["opportunities"], 30), F.col("account_id") + 1)
                                                                .otherwise(F.col("account_id")))
    second["campaigns"] = given["campaigns"].withColumn("name", F.when(picked(given["campaigns"], 7), F.lit("new")).otherwise(F.col("name")))
    releases = MartReleases(spark, scratch)
    releases.deliver(first, 1)
    releases.deliver(second, 2)
    _assert_built_anew(spark, releases, second)


def test_repeated_and_stopped_deliveries_change_nothing_and_old_releases_go(spark, data_root, scratch):
    given = {name: read_raw(spark, f"{data_root}/sf0.001", name) for name in RAW_TABLES}
    fewer = given | {"calls": given["calls"].where("call_id % 9 <> 0")}
    releases = MartReleases(spark, scratch)
    releases.deliver(given, 1)
    releases.deliver(fewer, 2)
    marts = {name: releases.mart(name).inputFiles() for name in MART_KEYS}
    broken = fewer | {"leads": given["leads"].withColumn("score", F.raise_error(F.lit("stopped")).cast("long"))}
    with pytest.raises(Exception, match="stopped"):
        MartReleases(spark, scratch).deliver(broken, 3)
    assert releases.latest() == 2
    releases.deliver(given, 2)
    releases.deliver(fewer, 3)
    assert releases.latest() == 3 and marts == {name: releases.mart(name).inputFiles() for name in MART_KEYS}
    assert all((r.added_rows, r.removed_rows, r.changed_rows) == (0, 0, 0) for r in releases.compare(2, 3).collect())
    with pytest.raises(FileNotFoundError):
        releases.mart("fct_calls", 1)
    assert len(os.listdir(f"{scratch}/marts/fct_calls")) == 1


def test_rows_are_compared_by_key(spark):
    schema = "id long, month int, amount double, note string"
    before = spark.createDataFrame([(1, 1, 1.0, "a"), (2, 1, 2.0, None), (None, 1, 3.0, "c"), (3, 1, None, "d")], schema)
    after = spark.createDataFrame([(1, 1, 1.0 + 1e-12, "a"), (2, 1, 2.0, "b"), (None, 1, 3.0, "c"), (4, 1, None, "d")], schema)
    assert tuple(compare_tables(before, after, ["id", "month"]).first()) == (4, 1, 1, 1, 2)


def test_changed_rows_are_found_without_shuffling_whole_rows(spark):
    schema = "id long, deal long, note string, more string"
    before = spark.createDataFrame([(1, 7, "a", None), (2, 7, "b", "c"), (3, 8, "d", "d"), (3, 8, "d", "d"), (None, 9, "e", "e")], schema)
    after = spark.createDataFrame([(1, 7, None, "a"), (2, 7, "b", "c"), (3, 8, "d", "d"), (None, 9, "e", "e"), (4, 6, "f", "f")], schema)
    changed = changed_rows(before, after, ["deal"])
    assert sorted(set(changed.collect())) == [(1, 7), (3, 8), (4, 6)]
    exchanges = [line for line in changed._jdf.queryExecution().executedPlan().treeString().splitlines() if "HashAggregate" in line]
    assert exchanges and not any("note#" in line.split("functions=")[0] for line in exchanges)
    assert tuple(compare_tables(before, after, ["id"]).first()) == (5, 1, 1, 1, 3)
