"""Scans of the raw exports with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revline.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A source's columns or types differ from its declaration."""


def _same_shape(actual: T.StructType, declared: T.StructType) -> bool:
    if [f.name for f in actual.fields] != [f.name for f in declared.fields]:
        return False
    return all(a.dataType == d.dataType for a, d in zip(actual.fields, declared.fields))


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether quoted text in CSV files may hold line breaks: some line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_source(spark: SparkSession, path: str, schema: T.StructType | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Scan one source export.

    Parquet files carry their own schema; it must equal the declared one
    (names, order and types), otherwise the scan fails before any downstream
    write.  CSV exports must have the declared columns in their header, in order;
    an empty field is null, and a value of another type fails the scan.  Files are split
    over tasks unless quoted text holds line breaks; then one task reads a whole file,
    so export such tables as folders of many files.  Without a declared schema, whole numbers are read as
    long and times without a zone.
    """
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
        reader = reader.option("multiLine", has_broken_lines(spark, path))
        if schema is None:
            found = reader.option("inferSchema", True).csv(path)
            wider = {"int": "long", "timestamp": "timestamp_ntz"}
            return found.select(*(F.col(f"`{n}`").cast(wider.get(t, t)).alias(n) for n, t in found.dtypes))
        header = reader.csv(path).columns
        if header != schema.fieldNames():
            raise SchemaMismatch(f"{path}: columns {header} differ from the declared {schema.fieldNames()}")
        return reader.option("enforceSchema", False).schema(schema).csv(path)
    df = spark.read.format(fmt).load(path)
    if schema is not None and not _same_shape(df.schema, schema):
        raise SchemaMismatch(
            f"{path}: columns {df.schema.simpleString()} differ from the declared "
            f"{schema.simpleString()}")
    return df


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(source_dir, f"{name}.{fmt}")


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table ``<source_dir>/<name>.<fmt>`` checked against its declaration."""
    return read_source(spark, source_path(source_dir, name, fmt), RAW_SCHEMAS[name], fmt)


class RawTables:
    """Lazy accessor for the raw tables of one source folder.

    Each table is scanned at most once per instance, so one plan that reads a
    table in several branches shares a single relation.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.source_dir, name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[name]
