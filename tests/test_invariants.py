"""Invariants of the warehouse and checks of the query plans.

Mart keys are unique and marts keep their staged grain; cleaning twice equals
cleaning once; results do not depend on how the inputs are partitioned; and
no plan runs Python per row, windows without a partition key, or joins
without an equality key.
"""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from frames import normalise
from revline import jobs
from revline.operators.staging import stage
from revline.plans.warehouse import Warehouse
from revline.sources import RAW_TABLES

MART_KEYS = {"dim_accounts": ["account_id"], "dim_reps": ["owner_id"], "fct_opportunities": ["opp_id"],
             "fct_calls": ["call_id"], "fct_funnel": ["lead_id"],
             "fct_product_usage": ["account_id", "usage_month"]}


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Warehouse.from_dir(spark, os.path.join(data_root, "odd"))


def test_mart_keys_are_unique(odd):
    for name, keys in MART_KEYS.items():
        df = odd.mart(name)
        assert df.groupBy(*keys).count().where(F.col("count") > 1).count() == 0, name


def test_marts_keep_the_staged_grain(odd):
    for mart, staged in (("dim_accounts", "accounts"), ("fct_opportunities", "opportunities"),
                         ("fct_calls", "calls"), ("fct_funnel", "leads")):
        assert odd.mart(mart).count() == odd.stg(staged).count(), mart
    events = odd.mart("fct_product_usage").agg(F.sum("total_events")).first()[0]
    assert events == odd.stg("product_events").count()


@pytest.mark.parametrize("name", RAW_TABLES)
def test_cleaning_twice_equals_cleaning_once(odd, name):
    once = odd.stg(name)
    twice = stage(name, once)
    assert twice.columns == once.columns
    assert normalise(twice.collect()) == normalise(once.collect())


def test_results_do_not_depend_on_partitioning(spark, odd):
    shuffled = Warehouse(spark, {n: odd.raw[n].repartition(7, F.rand(3)) for n in RAW_TABLES})
    for name in ("stg_opportunities", "stg_product_users"):
        assert normalise(shuffled.stg(name).collect()) == normalise(odd.stg(name).collect()), name
    for name in ("fct_opportunities", "fct_funnel", "fct_product_usage"):
        assert normalise(shuffled.mart(name).collect()) == normalise(odd.mart(name).collect()), name


def _walk(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _walk(children.apply(i))


# Jobs that write tables or run streams are planned by the refresh tests instead; warehouse_root
# returns a path, not a table.
WRITERS = {"ingest_raw_sources", "publish_staging", "build_marts", "daily_warehouse_refresh",
           "export_report_sources", "usage_rollup_stream"}
PLANNED = sorted(n for n, f in vars(jobs).items()
                 if inspect.isfunction(f) and not n.startswith("_") and n not in WRITERS | {"warehouse_root"}
                 and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"]
                 and all(p.default is not inspect.Parameter.empty
                         for p in list(inspect.signature(f).parameters.values())[2:]))


def plan_problems(df) -> list[str]:
    """Python row evaluation, windows without a partition key and joins without an equality key."""
    qe = df._jdf.queryExecution()
    found = []
    for node in _walk(qe.optimizedPlan()):
        kind = node.nodeName()
        if kind in ("BatchEvalPython", "ArrowEvalPython"):
            found.append(kind)
        if kind in ("Window", "WindowGroupLimit") and node.partitionSpec().isEmpty():
            found.append(f"{kind} without a partition key")
    for node in _walk(qe.sparkPlan()):
        if node.nodeName() in ("BroadcastNestedLoopJoin", "CartesianProduct"):
            found.append(node.nodeName())
    return found


def test_plan_check_finds_each_problem(spark):
    from pyspark.sql import Window
    df = spark.range(10)
    assert plan_problems(df.select(F.udf(lambda x: x + 1, "long")("id"))) == ["BatchEvalPython"]
    ranked = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert "Window without a partition key" in plan_problems(ranked)
    assert plan_problems(df.crossJoin(spark.range(3).withColumnRenamed("id", "j")))
    assert plan_problems(df.groupBy((F.col("id") % 2).alias("k")).count()) == []


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_rows_global_windows_or_keyless_joins(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert plan_problems(df) == []
