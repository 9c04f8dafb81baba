"""Erasure of people from the stored warehouse.

People are named by email. Their rows stay, so that counts and sums keep their values, but names, emails and phone
numbers become null in the raw tables and in whatever is built from them. All new versions are written first and listed in
a plan; then they are published one by one. An erasure that was stopped goes on from its plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.operators.quarantine import rejected_rows
from revline.operators.staging import stage
from revline.plans.refresh import StagedWarehouse, WarehouseStore, publish_version, staged_from_store
from revline.settings import DEFAULT_AS_OF, DEFAULT_ROSTER

#: Columns that name a person, and the raw tables that hold people.
PERSONAL = ("first_name", "last_name", "email", "phone")
PEOPLE_TABLES = ("contacts", "leads", "product_users")

_PLAN = "layer string, table_name string, version string, row_count long, erased_rows long, erased_people long"


def email_key(email: str) -> Column:
    """An email as it is compared: lower case, without white space at its ends; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(email, r"^\s+|\s+$", "")), F.lit(""))


def _marked(people: DataFrame, requested: DataFrame) -> DataFrame:
    """The rows with email_key and erased (true or null). Rows without an email skip the join, so they don't meet in one task."""
    keyed = people.withColumn("email_key", email_key("email"))
    return (keyed.where("email_key is not null").join(requested.withColumn("erased", F.lit(True)), "email_key", "left")
            .unionByName(keyed.where("email_key is null").withColumn("erased", F.lit(None).cast("boolean"))))


def _prepare(store: WarehouseStore, requested: DataFrame, as_of: str, roster: Iterable[tuple[int, str]]) -> list[tuple]:
    """Write the emptied tables as versions that readers don't see yet."""
    plan, staged = [], staged_from_store(store)
    for name in PEOPLE_TABLES:
        raw = store.read("raw", name)
        marked = _marked(raw, requested)
        counts = marked.agg(F.count("*"), F.count_if("erased"), F.count_distinct(F.when(F.col("erased"), F.col("email_key")))).first()
        emptied = marked.select(*(F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in raw.columns))
        version = store.add_version("raw", name, emptied)
        plan.append(("raw", name, version, *counts))
        raw = store.spark.read.parquet(version)
        if store.holds("quarantine", name):
            plan.append(("quarantine", name, store.add_version("quarantine", name, rejected_rows(name, raw, as_of)), None, None, None))
        version = store.add_version("staging", f"stg_{name}", stage(name, raw, as_of))
        plan.append(("staging", f"stg_{name}", version, None, None, None))
        staged[name] = store.spark.read.parquet(version)
    # the only mart with personal columns
    funnel = StagedWarehouse(store.spark, staged, as_of, roster).mart("fct_funnel")
    return [*plan, ("marts", "fct_funnel", store.add_version("marts", "fct_funnel", funnel), None, None, None)]


def erase_people(store: WarehouseStore, emails: DataFrame, name: str, as_of: str = DEFAULT_AS_OF,
                 roster: Iterable[tuple[int, str]] = DEFAULT_ROSTER) -> DataFrame:
    """Empty the personal columns of everyone in emails (column email) in the raw, staged, quarantine and mart tables.

    Returns rows, erased rows and erased people of each table that holds people. Null and blank emails name nobody;
    repeated ones count once. name: tells erasures apart; repeating one, also after a stop, completes it and gives the
    same counts. as_of and roster should be those of the last refresh. Earlier versions that the store wrote itself are
    removed; store.superseded() lists those of earlier runs, which the storage's owner has to remove. What other folders
    hold (histories, releases, name indexes, extracts) has to be made anew. A later load of exports that still hold the
    people needs a new erasure.
    """
    spark = store.spark
    if not store.holds("erasures", name):
        requested = emails.select(email_key("email").alias("email_key")).where("email_key is not null").distinct()
        store.write("erasures", [(name, spark.createDataFrame(_prepare(store, requested, as_of, roster), _PLAN).coalesce(1))])
    plan = store.read("erasures", name)
    for row in plan.collect():
        publish_version(spark, row.version)
        store.remove_superseded(row.layer, row.table_name)
    return plan.where("layer = 'raw'").select("table_name", "row_count", "erased_rows", "erased_people")
