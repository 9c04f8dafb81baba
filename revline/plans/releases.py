"""Releases of the six marts, each brought up to date from the raw rows that a delivery changed.

A release lists the folders of its marts and of the raw tables that they were built from. The next delivery is compared with
those raw tables; the rows that differ name the mart rows that they affect, and only these are built again. A mart that
nothing affects keeps its folder. The list of releases is one small table that is switched last, for all marts together, so
whoever reads in the meantime, or after a stop, finds the last whole release.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.plans.refresh import StagedWarehouse, read_table, remove_folder, replace_table, write_version
from revline.plans.warehouse import MART_NAMES, Warehouse
from revline.settings import DEFAULT_AS_OF, DEFAULT_ROSTER, materialize
from revline.sources import RAW_TABLES

_LIST = "release long, layer string, table_name string, path string"

MART_KEYS = {"dim_accounts": ("account_id",), "dim_reps": ("owner_id",), "fct_opportunities": ("opp_id",), "fct_calls": ("call_id",),
             "fct_funnel": ("lead_id",), "fct_product_usage": ("account_id", "usage_month")}

#: By mart, the staged tables of which it only needs the rows of affected keys, and the column that holds them.
_NEEDED = {
    "dim_accounts": {"accounts": "account_id", "opportunities": "account_id", "contacts": "account_id"},
    "dim_reps": {"opportunities": "owner_id", "calls": "owner_id"},
    "fct_opportunities": {"opportunities": "opp_id", "calls": "opp_id", "contact_roles": "opp_id", "leads": "converted_opp_id"},
    "fct_calls": {"calls": "call_id", "call_trackers": "call_id"},
    "fct_funnel": {"leads": "lead_id", "lead_activities": "lead_id"},
    "fct_product_usage": {"product_events": "account_id"},
}


def _together(write: Callable, names: Iterable[str]) -> dict:
    """The result of write for each name. Several tables are written at a time, so that small ones don't wait for each other."""
    names = list(names)
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(names, pool.map(write, names)))


def _digest(columns: Sequence[str]) -> Column:
    """A 64-bit digest of a row's values; the null flags tell apart rows whose values stand in other columns."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def changed_rows(before: DataFrame, after: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """The id (first column) and the given columns of every distinct row that one of two tables holds more often than the other.

    Rows are compared by these columns and a digest of all, so that whole rows needn't be shuffled.
    """
    named = list(dict.fromkeys([before.columns[0], *columns]))
    sides = [df.select(*named, _digest(before.columns).alias("digest"), F.lit(copies).alias("copies")) for df, copies in ((before, -1), (after, 1))]
    return sides[0].unionByName(sides[1]).groupBy(*named, "digest").agg(F.sum("copies").alias("copies")).where("copies <> 0").select(named)


#: By raw table, the columns beside the id that name the mart rows which a changed row affects.
_NAMING = {"contacts": ("account_id",), "contact_roles": ("opp_id",), "leads": ("converted_opp_id",), "calls": ("opp_id", "owner_id"),
           "call_trackers": ("call_id",), "lead_activities": ("lead_id",), "product_events": ("account_id",)}


def _keys(*found: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, found).toDF("key").distinct()


def _matching(df: DataFrame, column: str, keys: DataFrame, how: str = "left_semi", nulls: bool = False) -> DataFrame:
    """The rows whose column is among the keys, or with left_anti those whose column isn't; nulls: a null may be a key."""
    return df.join(keys, df[column].eqNullSafe(keys["key"]) if nulls else df[column] == keys["key"], how)


def affected_keys(changed: Mapping[str, DataFrame], before: Warehouse, after: Warehouse) -> dict[str, DataFrame]:
    """By mart, the keys (column key) of all rows that the changed raw rows can alter, add or remove.

    In fct_product_usage the key is the account, as each month is compared with the one before it.
    """
    accounts, deals = _keys(changed["accounts"].select("account_id")), _keys(changed["opportunities"].select("opp_id"))
    # a changed row can make another row of the same deal the current one, so both states are looked up
    owned = reduce(DataFrame.unionByName, (_matching(w.stg("opportunities"), "opp_id", deals).select("account_id", "owner_id")
                                           for w in (before, after)))
    of_accounts = _matching(after.stg("opportunities"), "account_id", accounts).select("opp_id")
    calls = after.stg("calls")
    heard = _matching(calls, "call_id", _keys(changed["call_trackers"].select("call_id"))).select("opp_id")
    touches = _matching(after.stg("lead_activities"), "campaign_id", _keys(changed["campaigns"].select("campaign_id")))
    found = {
        "dim_accounts": _keys(accounts, owned.select("account_id"), changed["contacts"].select("account_id")),
        "dim_reps": _keys(owned.select("owner_id"), changed["calls"].select("owner_id")),
        "fct_opportunities": _keys(deals, of_accounts, heard, changed["calls"].select("opp_id"), changed["contact_roles"].select("opp_id"),
                                   changed["leads"].select("converted_opp_id")),
        "fct_calls": _keys(changed["calls"].select("call_id"), changed["call_trackers"].select("call_id"),
                           _matching(calls, "opp_id", _keys(deals, of_accounts)).select("call_id")),
        "fct_funnel": _keys(changed["leads"].select("lead_id"), changed["lead_activities"].select("lead_id"), touches.select("lead_id"),
                            _matching(after.stg("leads"), "converted_opp_id", deals).select("lead_id")),
    }
    return {name: keys.where("key is not null") for name, keys in found.items()} | {
        "fct_product_usage": _keys(accounts, changed["product_events"].select("account_id"))}


class MartReleases:
    """The releases under one folder. Another as_of or roster alters rows that no delivery changed, so it needs a folder of its own."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 roster: Iterable[tuple[int, str]] = DEFAULT_ROSTER, keep: int = 2):
        """keep: how many of the latest releases stay readable."""
        self.spark, self.root, self.as_of, self.roster, self.keep = spark, root.rstrip("/"), as_of, tuple(roster), keep
        self._made: set[str] = set()

    def _list(self) -> list:
        try:
            return read_table(self.spark, f"{self.root}/releases").collect()
        except FileNotFoundError:
            return []

    def _write(self, df: DataFrame, layer: str, name: str) -> str:
        path = write_version(df, f"{self.root}/{layer}/{name}")
        self._made.add(path)
        return path

    def _tables(self, layer: str, release: int) -> dict[str, str]:
        found = {r.table_name: r.path for r in self._list() if (r.layer, r.release) == (layer, release)}
        if not found:
            raise FileNotFoundError(f"{self.root} holds no release {release}")
        return found

    def latest(self) -> int:
        """Number of the latest whole release; 0 if there is none."""
        return max((r.release for r in self._list()), default=0)

    def mart(self, name: str, release: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self._tables("marts", release or self.latest())[name])

    def _staged(self, raw: Mapping[str, DataFrame]) -> Warehouse:
        """The warehouse of a delivery. Its deals are staged once, as most marts read them and finding the current row of each shuffles them all."""
        given = Warehouse(self.spark, raw, self.as_of, self.roster)
        staged = {name: given.stg(name) for name in RAW_TABLES}
        return StagedWarehouse(self.spark, staged | {"opportunities": materialize(staged["opportunities"])}, self.as_of, self.roster)

    def _rebuilt(self, name: str, keys: DataFrame, after: Warehouse) -> DataFrame:
        """The rows of a mart that belong to the keys, from the staged rows that they need."""
        nulls = name == "fct_product_usage"
        staged = {table: after.stg(table) for table in RAW_TABLES}
        staged |= {table: _matching(staged[table], column, keys, nulls=nulls) for table, column in _NEEDED[name].items()}
        if name == "fct_opportunities":
            staged["call_trackers"] = staged["call_trackers"].join(staged["calls"].select("call_id"), "call_id", "left_semi")
        built = StagedWarehouse(self.spark, staged, self.as_of, self.roster).mart(name)
        # the roster gives a row for every rep, also for those that nothing affects
        return _matching(built, "owner_id", keys) if name == "dim_reps" else built

    def _updated(self, last: int, stored: Mapping[str, DataFrame], after: Warehouse) -> dict[str, str]:
        """The folder of each mart: a new one if changed raw rows affect it, else that of the last release."""
        earlier = {name: self.spark.read.parquet(path) for name, path in self._tables("raw", last).items()}
        changed = _together(lambda name: materialize(changed_rows(earlier[name], stored[name], _NAMING.get(name, ()))), RAW_TABLES)
        found = affected_keys(changed, self._staged(earlier), after)
        marts = self._tables("marts", last)

        def update(name: str) -> str:
            keys = materialize(found[name])
            if keys.isEmpty():
                return marts[name]
            stay = _matching(self.spark.read.parquet(marts[name]), MART_KEYS[name][0], keys, "left_anti", nulls=name == "fct_product_usage")
            return self._write(stay.unionByName(self._rebuilt(name, keys, after)), "marts", name)

        return _together(update, MART_NAMES)

    def deliver(self, raw: Mapping[str, DataFrame], release: int) -> None:
        """Take over a delivery of all raw tables as a new release. Releases are numbered upwards; one that exists changes nothing."""
        listed, last = self._list(), self.latest()
        if release <= last:
            return
        raws = _together(lambda name: self._write(raw[name], "raw", name), RAW_TABLES)
        stored = {name: self.spark.read.parquet(path) for name, path in raws.items()}
        after = self._staged(stored)
        marts = self._updated(last, stored, after) if last else _together(lambda name: self._write(after.mart(name), "marts", name), MART_NAMES)
        now = [(release, layer, name, path) for layer, paths in (("raw", raws), ("marts", marts)) for name, path in paths.items()]
        needed = sorted({r.release for r in listed} | {release})[-self.keep:]
        rows = [r for r in [tuple(r) for r in listed] + now if r[0] in needed]
        replace_table(self.spark.createDataFrame(rows, _LIST).coalesce(1), f"{self.root}/releases")
        self._remove_unlisted({path for *_, path in rows})

    def _remove_unlisted(self, listed: set[str]) -> None:
        """Remove folders of releases that are no longer kept, if this object wrote them; others are left to the storage's owner."""
        for path in self._made - listed:
            remove_folder(self.spark, path)
        self._made &= listed

    def compare(self, before: int, after: int) -> DataFrame:
        """Rows of each mart in the later release, and how many were added, removed, changed and left as they were."""
        return reduce(DataFrame.unionByName, (
            compare_tables(self.mart(name, before), self.mart(name, after), MART_KEYS[name]).select(F.lit(name).alias("table_name"), "*")
            for name in MART_NAMES))


def _same(name: str, kind: str) -> Column:
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    near = F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new)) if kind == "double" else F.lit(False)
    return old.eqNullSafe(new) | F.coalesce(near, F.lit(False))


def _rows_apart(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Of both tables, the rows of all keys whose rows are not the same in both."""
    sides = [df.select(*keys, _digest(before.columns).alias("digest"), F.lit(copies).alias("copies")) for df, copies in ((before, -1), (after, 1))]
    differing = sides[0].unionByName(sides[1]).groupBy(*keys, "digest").agg(F.sum("copies").alias("copies")).where("copies <> 0")
    apart = materialize(differing.select(*[F.col(key).alias(f"apart_{key}") for key in keys]).distinct())
    alike = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"apart_{key}")) for key in keys])
    return [df.join(apart, alike, "left_semi") for df in (before, after)]


def compare_tables(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: row_count of after, added_rows, removed_rows, changed_rows and unchanged_rows.

    Null keys are alike. Rows that repeat a key are paired in the order of their values. Doubles may differ by a billionth.
    Digests show first which keys have other rows than before; only the rows of these are compared whole.
    """
    values = [c for c in before.columns if c not in keys]
    total = after.count()
    before, after = _rows_apart(before, after, keys)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*values))
    sides = [df.select(*keys, place.alias("place"), *[F.struct(*values).alias(c) if c == side else F.lit(None).alias(c) for c in ("old", "new")])
             for side, df in (("old", before), ("new", after))]
    paired = sides[0].unionByName(sides[1]).groupBy(*keys, "place").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    same = reduce(Column.__and__, [_same(name, kind) for name, kind in before.dtypes if name in values], F.lit(True))
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    counts = paired.agg(F.count_if(new & ~old).alias("added_rows"), F.count_if(old & ~new).alias("removed_rows"),
                        F.count_if(old & new & ~same).alias("changed_rows"))
    return counts.select(F.lit(total).cast("long").alias("row_count"), "*", (F.lit(total) - F.col("added_rows") - F.col("changed_rows")).alias("unchanged_rows"))


def incremental_refresh(releases: MartReleases, deliveries: Sequence[Mapping[str, DataFrame]]) -> DataFrame:
    """Release the marts of deliveries in turn, numbered from 1, and compare the last two releases."""
    for number, raw in enumerate(deliveries, start=1):
        releases.deliver(raw, number)
    return releases.compare(len(deliveries) - 1, len(deliveries))
