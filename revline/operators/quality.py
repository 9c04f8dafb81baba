"""Data tests on the raw tables: duplicate keys, null keys and orphan references.

Each table's key is its first column.  All checks are aggregations or
anti joins, so each costs one shuffle of a single key column; no rows are
brought to the driver except the bounded per-rule summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.sources.schemas import RAW_KEYS, RAW_TABLES

# Tables whose key is declared unique / not null (opportunities reuses deal
# ids on purpose; product users are re-exported).
UNIQUE_TESTED = tuple(t for t in RAW_TABLES if t not in ("opportunities", "product_users"))
NOT_NULL_TESTED = tuple(t for t in RAW_TABLES if t != "opportunities")

# Declared references: (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("opportunities", "account_id", "accounts", "account_id"),
    ("contacts", "account_id", "accounts", "account_id"),
    ("product_users", "account_id", "accounts", "account_id"),
    ("call_trackers", "call_id", "calls", "call_id"),
    ("lead_activities", "lead_id", "leads", "lead_id"),
)
# Also reported as orphans: calls pointing at no deal.
ORPHAN_RELATIONSHIPS = RELATIONSHIPS + (("calls", "opp_id", "opportunities", "opp_id"),)

# Columns each staging rule requires, per raw table.
REQUIRED_FIELDS = (
    ("accounts", ("account_id",)),
    ("opportunities", ("opp_id", "account_id", "close_date", "created_date")),
    ("stage_history", ("stage_history_id", "opp_id", "stage")),
    ("contacts", ("contact_id", "account_id")),
    ("contact_roles", ("contact_role_id", "contact_id", "opp_id")),
    ("leads", ("lead_id",)),
    ("calls", ("call_id", "call_date")),
    ("call_trackers", ("tracker_id", "call_id", "tracker_name")),
    ("campaigns", ("campaign_id",)),
    ("lead_activities", ("activity_id", "lead_id", "activity_date")),
    ("product_users", ("product_user_id", "account_id")),
    ("product_events", ("event_id", "product_user_id", "event_timestamp")),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values seen more than once, as (unique_field, n_records)."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is null."""
    return df.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """One from_field row per child row whose non-null key has no parent."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    c = child.where(F.col(col).isNotNull()).select(F.col(col).alias("from_field"))
    return c.join(keys, c["from_field"] == keys["__parent_key"], "left_anti")


def duplicate_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Key values occurring in two or more rows, per raw table."""
    return _union([
        check_unique(raw[t], RAW_KEYS[t]).select(
            F.lit(t).alias("table_name"), F.col("unique_field").cast("long"),
            F.col("n_records").cast("long"))
        for t in RAW_TABLES])


def null_required_fields(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows with a null in each column staging requires, with the table's row count.

    One aggregate per table computes all of its null counts in one scan.
    """
    frames = []
    for table, cols in REQUIRED_FIELDS:
        agg = raw[table].agg(F.count(F.lit(1)).alias("total_rows"),
                             *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                         for c in cols])
        frames.append(agg.select(F.lit(table).alias("table_name"), F.inline(rows), "total_rows")
                      .select("table_name", "column_name", F.col("null_rows").cast("long"),
                              F.col("total_rows").cast("long")))
    return _union(frames)


def orphan_references(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference matches no parent row."""
    return _union([
        check_relationship(raw[child], col, raw[parent], field).select(
            F.lit(f"{child}.{col}->{parent}.{field}").alias("relationship"),
            F.col("from_field").cast("long"))
        for child, col, parent, field in ORPHAN_RELATIONSHIPS])


def run_data_tests(tables: Mapping[str, DataFrame], keys: Mapping[str, str], unique: Sequence[str],
                   not_null: Sequence[str],
                   relationships: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Unique and not-null tests of table keys and reference tests, one row per rule.

    The unique and not-null tests of a table share one aggregation: keys are
    counted per value once, then the repeated values and the null group are
    counted from that.
    """
    frames = []
    for t, key in keys.items():
        per_key = tables[t].groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        summary = per_key.agg(
            F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), 1)).alias("dup"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("nul"))
        tests = []
        if t in unique:
            tests.append(F.struct(F.lit(f"unique:{t}.{key}").alias("rule"),
                                  F.col("dup").cast("long").alias("failures")))
        if t in not_null:
            tests.append(F.struct(F.lit(f"not_null:{t}.{key}").alias("rule"),
                                  F.col("nul").cast("long").alias("failures")))
        if tests:
            frames.append(summary.select(F.inline(F.array(*tests))))
    for child, col, parent, field in relationships:
        orphans = check_relationship(tables[child], col, tables[parent], field)
        frames.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
            F.lit(f"relationships:{child}.{col}").alias("rule"), "failures"))
    report = _union(frames)
    failed = F.col("failures") != 0
    return report.select("rule", "failures", failed.alias("should_warn"), failed.alias("should_error"))


def quality_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """The 26 declared tests on the raw tables, one row per rule with its failure count."""
    return run_data_tests(raw, {t: RAW_KEYS[t] for t in RAW_TABLES}, UNIQUE_TESTED, NOT_NULL_TESTED,
                          RELATIONSHIPS)


class QualityGateFailed(RuntimeError):
    """At least one data test failed; downstream marts must not be rebuilt."""

    def __init__(self, failures: list[tuple[str, int]]):
        self.failures = failures
        super().__init__("data tests failed: " + ", ".join(f"{r}={n}" for r, n in failures))


def enforce(report: DataFrame) -> list[tuple[str, int]]:
    """Raise QualityGateFailed when any rule failed; return the bounded summary."""
    rows = [(r["rule"], int(r["failures"])) for r in report.collect()]
    failed = [(rule, n) for rule, n in rows if n != 0]
    if failed:
        raise QualityGateFailed(failed)
    return rows
