"""Loading, publishing and rebuilding the warehouse layers as Parquet tables.

A warehouse root holds the layers ``raw``, ``staging`` and ``marts``, and the
tables of ``quality`` and ``quarantine``, one folder per table.  A write adds a version folder beside the earlier ones and
marks it complete at the end.  Readers take the latest complete version, so
one that is open during a refresh keeps its files, and what a stopped write
left behind is ignored by the rerun.  Earlier versions are never removed here:
keep them as long as readers may need them, and let the storage expire them.

The marts are rebuilt only after the data tests on the raw layer pass; on a
failure the previous marts are left untouched.  Test results are stored either
way, and so are the raw rows that staging drops.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revline.operators import quality as Q
from revline.operators.catalog import value_profile
from revline.operators.quarantine import rejected_rows
from revline.plans.warehouse import MART_NAMES, Warehouse
from revline.settings import DEFAULT_AS_OF, DEFAULT_ROSTER
from revline.sources import RAW_KEYS, RAW_SCHEMAS, RAW_TABLES, read_raw, read_source

# Tables the dashboards read: the six marts and two staged tables.
REPORT_EXTRACTS = MART_NAMES + ("stg_opportunities", "stg_stage_history")


_VERSION, _READY = "version-", "_READY"


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and a function that makes its paths."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path
    return at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the table at ``path``, which readers don't see yet."""
    version = f"{path}/{_VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version, compression="zstd")
    return version


def publish_version(spark: SparkSession, version: str) -> None:
    """Mark a written version as complete; from now on it is the table."""
    fs, at = _folder(spark, version)
    fs.create(at(f"{version}/{_READY}"), True).close()


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` in one step; nothing that is there is changed or removed."""
    publish_version(df.sparkSession, write_version(df, path))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. Only for folders that the caller wrote itself in the same run."""
    fs, at = _folder(spark, path)
    fs.delete(at(path), True)


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all versions of the table at ``path``, complete or not, the latest first."""
    fs, at = _folder(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(at(path))] if fs.exists(at(path)) else []
    return [f"{path}/{name}" for name in sorted((n for n in names if n.startswith(_VERSION)), reverse=True)]


def _is_ready(spark: SparkSession, version: str) -> bool:
    fs, at = _folder(spark, version)
    return fs.exists(at(f"{version}/{_READY}"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the table at ``path``."""
    for version in _versions(spark, path):
        if _is_ready(spark, version):
            return spark.read.parquet(version)
    raise FileNotFoundError(f"{path} holds no complete table")


def files_stamp(spark: SparkSession, paths: Iterable[str]) -> str:
    """A digest of the names, sizes and times of the files at the paths; it changes whenever they are written anew."""
    found = []
    for path in paths:
        fs, at = _folder(spark, path)
        statuses = [at(path)] if fs.exists(at(path)) else []
        while statuses:
            status = fs.getFileStatus(statuses.pop())
            if status.isDirectory():
                statuses += [s.getPath() for s in fs.listStatus(status.getPath())]
            else:
                found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def default_root(spark: SparkSession) -> str:
    """The warehouse root under the session's configured warehouse folder."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "revline")


class WarehouseStore:
    """Table folders of the warehouse layers under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, layer: str, tables: Iterable[tuple[str, DataFrame]]) -> list[tuple[str, int]]:
        """Replace tables together, once all are written; returns the rows of each."""
        written = [(name, self.add_version(layer, name, df)) for name, df in tables]
        counts = [(name, self.spark.read.parquet(version).count()) for name, version in written]
        for _, version in written:
            publish_version(self.spark, version)
        return counts

    def add_version(self, layer: str, name: str, df: DataFrame) -> str:
        """Write a version of a table that readers don't see before it is published."""
        version = write_version(df, self.path(layer, name))
        self._made.add(version)
        return version

    def superseded(self, layer: str, name: str) -> list[str]:
        """Folders of a table's versions that are older than the one that readers take."""
        versions = _versions(self.spark, self.path(layer, name))
        current = next((i for i, v in enumerate(versions) if _is_ready(self.spark, v)), len(versions))
        return versions[current + 1:]

    def remove_superseded(self, layer: str, name: str) -> None:
        """Remove a table's older versions, if this object wrote them."""
        for version in self._made.intersection(self.superseded(layer, name)):
            remove_folder(self.spark, version)
            self._made.remove(version)

    def holds(self, layer: str, name: str) -> bool:
        return any(_is_ready(self.spark, v) for v in _versions(self.spark, self.path(layer, name)))

    def read(self, layer: str, name: str) -> DataFrame:
        return read_table(self.spark, self.path(layer, name))

    def tables(self, layer: str, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self.read(layer, n) for n in names}


def _counts(spark: SparkSession, rows, names=("table_name", "row_count")) -> DataFrame:
    schema = T.StructType([T.StructField(names[0], T.StringType(), False),
                           T.StructField(names[1], T.LongType(), False)])
    return spark.createDataFrame([(n, int(c)) for n, c in rows], schema)


def ingest_raw_sources(spark: SparkSession, source_dir: str, root: str,
                       fmt: str = "parquet") -> DataFrame:
    """Load the twelve source exports unchanged into the raw layer.

    Columns are checked against the declared schemas before anything is written,
    and tables are replaced only once all twelve are written, so neither a
    mismatch nor a bad value in any file changes the layer.
    """
    store = WarehouseStore(spark, root)
    if fmt == "csv":
        sources = {n: read_source(spark, f"{source_dir}/{n}.csv", RAW_SCHEMAS[n], "csv")
                   for n in RAW_TABLES}
    else:
        sources = {n: read_raw(spark, source_dir, n, fmt) for n in RAW_TABLES}
    return _counts(spark, store.write("raw", [(n, sources[n]) for n in RAW_TABLES]))


def publish_staging(spark: SparkSession, raw: Mapping[str, DataFrame], root: str,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the twelve staged tables, all cleaned at one as_of."""
    store = WarehouseStore(spark, root)
    staged = Warehouse(spark, raw, as_of).staged_tables()
    return _counts(spark, store.write("staging", staged.items()))


def staged_from_store(store: WarehouseStore) -> dict[str, DataFrame]:
    """The stored staged tables, keyed by raw table name."""
    return {n: store.read("staging", f"stg_{n}") for n in RAW_TABLES}


class StagedWarehouse(Warehouse):
    """A warehouse whose staged tables are already stored."""

    def __init__(self, spark, staged: Mapping[str, DataFrame], as_of, roster):
        super().__init__(spark, {}, as_of, roster)
        self._staged.update(staged)


def stored_warehouse(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                     roster: Iterable[tuple[int, str]] = DEFAULT_ROSTER) -> Warehouse:
    """The warehouse a refresh wrote under ``root``, served from its stored tables.

    Staged tables and marts are scans of their stored folders, so reports and
    account resolution run on the built warehouse instead of recomputing it
    from the raw exports.  ``as_of`` and ``roster`` should be the ones the
    refresh used; they only matter for tables not stored.
    """
    store = WarehouseStore(spark, root)
    wh = StagedWarehouse(spark, staged_from_store(store), as_of, roster)
    wh.raw = store.tables("raw", RAW_TABLES)
    wh._marts.update(store.tables("marts", MART_NAMES))
    return wh


def build_marts(spark: SparkSession, raw: Mapping[str, DataFrame], staged: Mapping[str, DataFrame],
                root: str, as_of: str = DEFAULT_AS_OF,
                roster: Iterable[tuple[int, str]] = DEFAULT_ROSTER) -> DataFrame:
    """Run the data tests on the raw layer, then replace the six marts.

    ``staged`` maps raw table names to staged tables.  The results are stored as
    ``quality/latest``; a failed test then raises ``QualityGateFailed`` before any
    mart is written.
    """
    store = WarehouseStore(spark, root)
    store.write("quality", [("latest", Q.quality_report(raw))])
    Q.enforce(store.read("quality", "latest"))
    wh = StagedWarehouse(spark, staged, as_of, roster)
    return _counts(spark, store.write("marts", [(n, wh.mart(n)) for n in MART_NAMES]))


def daily_warehouse_refresh(spark: SparkSession, source_dir: str, root: str,
                            as_of: str = DEFAULT_AS_OF,
                            roster: Iterable[tuple[int, str]] = DEFAULT_ROSTER,
                            fmt: str = "parquet") -> DataFrame:
    """Load, stage, test and rebuild with one as_of; stop before the marts on a failed test."""
    store = WarehouseStore(spark, root)
    loaded = ingest_raw_sources(spark, source_dir, root, fmt).collect()
    raw = store.tables("raw", RAW_TABLES)
    published = publish_staging(spark, raw, root, as_of).collect()
    built = build_marts(spark, raw, staged_from_store(store), root, as_of, roster).collect()
    rows = ([("raw", r[0], r[1]) for r in loaded] + [("staging", r[0], r[1]) for r in published]
            + [("mart", r[0], r[1]) for r in built])
    schema = T.StructType([T.StructField("layer", T.StringType(), False),
                           T.StructField("table_name", T.StringType(), False),
                           T.StructField("row_count", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)


_RUNS = ("run_number long, rule string, failures long, marts_replaced boolean, accounts_readable long")


def _run_history(store: WarehouseStore) -> DataFrame:
    """The stored test results of all runs: one row per run and rule."""
    try:
        return store.read("quality", "runs")
    except FileNotFoundError:
        return store.spark.createDataFrame([], _RUNS)


def guarded_run(spark: SparkSession, raw: Mapping[str, DataFrame], root: str, run_number: int,
                as_of: str = DEFAULT_AS_OF, roster: Iterable[tuple[int, str]] = DEFAULT_ROSTER) -> None:
    """Test one delivery, keep the results, and replace the marts only if nothing failed.

    The results are stored before the marts are touched, and once more with what became of them.
    Repeating a run, also one that was stopped, replaces its results.
    """
    store = WarehouseStore(spark, root)
    results = [(row["rule"], row["failures"]) for row in Q.quality_report(raw).collect()]
    others = _run_history(store).where(F.col("run_number") != run_number)

    def keep(replaced: bool) -> None:
        published = replaced or not others.where((F.col("run_number") < run_number) & F.col("marts_replaced")).isEmpty()
        readable = store.read("marts", "dim_accounts").count() if published else None
        own = spark.createDataFrame([(run_number, rule, n, replaced, readable) for rule, n in results], _RUNS)
        replace_table(others.unionByName(own).coalesce(1), store.path("quality", "runs"))

    keep(False)
    if not any(n for _, n in results):
        store.write("marts", Warehouse(spark, raw, as_of, roster).marts().items())
        keep(True)


def guarded_refresh(spark: SparkSession, deliveries: Sequence[Mapping[str, DataFrame]], root: str,
                    as_of: str = DEFAULT_AS_OF, roster: Iterable[tuple[int, str]] = DEFAULT_ROSTER) -> DataFrame:
    """Refresh from deliveries in turn, numbered from 1; a defective one leaves the marts as they were.

    Returns every run's test results beside those of the run before, whether it replaced the marts,
    and how many accounts were readable after it.
    """
    for number, raw in enumerate(deliveries, start=1):
        guarded_run(spark, raw, root, number, as_of, roster)
    before = F.lag("failures").over(Window.partitionBy("rule").orderBy("run_number"))
    return _run_history(WarehouseStore(spark, root)).where(F.col("run_number") <= len(deliveries)).select(
        "run_number", "rule", "failures", before.alias("previous_failures"), "marts_replaced", "accounts_readable")


def load_csv_exports(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Load the twelve exports from CSV files into the raw layer and profile every loaded column."""
    ingest_raw_sources(spark, source_dir, root, "csv")
    return value_profile(WarehouseStore(spark, root).tables("raw", RAW_TABLES))


def quarantine_rejects(spark: SparkSession, raw: Mapping[str, DataFrame], root: str,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store every raw row that staging drops, whole and with its reason; returns their ids and reasons."""
    store = WarehouseStore(spark, root)
    store.write("quarantine", [(n, rejected_rows(n, raw[n], as_of)) for n in RAW_TABLES])
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(n).alias("table_name"), F.col(RAW_KEYS[n]).alias("record_id"), "reason")
        for n, rows in store.tables("quarantine", RAW_TABLES).items()))


def export_report_sources(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write full extracts of the dashboard tables, one folder each, replacing earlier ones.

    Dashboards open an extract with ``read_table`` or take the latest version folder marked _READY.
    """
    out = []
    for name in REPORT_EXTRACTS:
        path = f"{target.rstrip('/')}/{name}"
        replace_table(tables[name], path)
        out.append((name, read_table(spark, path).count()))
    return _counts(spark, out, ("extract_name", "row_count"))
