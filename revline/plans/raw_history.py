"""Every past state of the raw tables, stored as rows with the deliveries in which they were valid.

A delivery adds the rows that are new in it and notes which earlier ones ended; rows that stay are not written again. A row
is known by its first column and a digest of all its values, so that earlier rows are compared without their other values.
One small table lists what each delivery wrote and is switched last, for all tables together, so a stopped load leaves no
trace and can be repeated.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.plans.refresh import read_table, replace_table, write_version

_LOADS = "table_name string, delivery long, changes string"
#: Columns beside a table's own. A new row has one copy and no stored digest; an ended one has -1 for each copy that ended,
#: and of its values only the first column and the digest.
_OWN = ("digest", "valid_from", "copies", "valid_to")


def _digest(df: DataFrame):
    """A digest of all values; which of them are null counts too, as hashing skips nulls."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


class RawHistory:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _loads(self) -> list:
        try:
            return sorted(read_table(self.spark, f"{self.root}/states").collect())
        except FileNotFoundError:
            return []

    def _changes(self, loads: list, name: str) -> DataFrame:
        """New and ended rows of all deliveries."""
        changes = self.spark.read.parquet(*[r.changes for r in loads if r.table_name == name])
        return changes.withColumn("digest", F.coalesce("digest", _digest(changes.drop(*_OWN))))

    def _compared(self, before: DataFrame, df: DataFrame, delivery: int, last: int) -> DataFrame:
        """What a delivery changes against those before it. One shuffle brings equal rows together."""
        key = df.columns[0]
        delivered = df.select("*", F.lit(delivery).cast("long").alias("valid_from"), F.lit(1).cast("long").alias("copies"))
        rows = delivered.unionByName(before.select(key, "digest", "valid_from", "copies"), allowMissingColumns=True)
        rows = rows.repartition(key).withColumn("digest", F.coalesce("digest", _digest(df)))  # those delivered need not carry theirs
        since = Window.partitionBy(key, "digest", "valid_from").orderBy("valid_from")
        equal = Window.partitionBy(key, "digest")
        earlier = equal.orderBy("valid_from").rangeBetween(Window.unboundedPreceding, -1)
        is_new = F.col("valid_from") == delivery
        counted = rows.select(
            "*", F.row_number().over(since).alias("place"), F.sum("copies").over(since).alias("held"),
            F.coalesce(F.sum("copies").over(earlier), F.lit(0)).alias("held_earlier"), F.count_if(is_new).over(equal).alias("now"))
        # of repeated rows those that came last end first
        stay = F.greatest(F.lit(0), F.least("held", F.col("now") - F.col("held_earlier")))
        changed = counted.withColumn("copies", F.when(is_new, (F.col("place") > F.col("held_earlier")).cast("long")).when(F.col("place") == 1, stay - F.col("held")))
        return changed.where("copies <> 0").select(
            *df.columns, F.when(~is_new, F.col("digest")).alias("digest"), "valid_from", "copies", F.when(~is_new, F.lit(last)).cast("long").alias("valid_to"))

    def load(self, raw: Mapping[str, DataFrame], delivery: int) -> None:
        """Take over a delivery of all tables. Deliveries are numbered upwards; one that was loaded before changes nothing."""
        loads = self._loads()
        last = max((r.delivery for r in loads), default=0)
        if delivery <= last:
            return
        written = []
        for name, df in raw.items():
            if any(r.table_name == name for r in loads):
                changes = self._compared(self._changes(loads, name), df, delivery, last)
            else:
                changes = df.select("*", F.lit(None).cast("long").alias("digest"), F.lit(delivery).cast("long").alias("valid_from"),
                                    F.lit(1).cast("long").alias("copies"), F.lit(None).cast("long").alias("valid_to"))
            written.append((name, delivery, write_version(changes, f"{self.root}/changes/{name}")))
        replace_table(self.spark.createDataFrame([tuple(r) for r in loads] + written, _LOADS).coalesce(1), f"{self.root}/states")

    def table(self, name: str, delivery: int) -> DataFrame:
        """A raw table as it was delivered."""
        changes = self._changes(self._loads(), name)
        columns = [c for c in changes.columns if c not in _OWN]
        key = [columns[0], "digest", "valid_from"]
        rows = changes.where((F.col("valid_from") <= delivery) & F.col("valid_to").isNull())
        ended = changes.where(F.col("valid_to") < delivery).groupBy(*key).agg((-F.sum("copies")).alias("ended")).toDF("_key", "_digest", "_from", "ended")
        same = F.col(key[0]).eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_digest")) & (F.col("valid_from") == F.col("_from"))
        numbered = rows.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy("valid_from")))
        return numbered.join(ended, same, "left").where("ended is null or place > ended").select(*columns)

    def intervals(self) -> DataFrame:
        """Rows of each table by the first and last delivery that held them; the last is null for those still valid."""
        loads = self._loads()
        changes = reduce(DataFrame.unionByName, (self._changes(loads, name).select(F.lit(name).alias("table_name"), "valid_from", "valid_to", "copies")
                                                 for name in sorted({r.table_name for r in loads})))
        # all rows count as valid until those that ended are taken off
        valid = changes.groupBy("table_name", "valid_from").agg(F.sum("copies").alias("row_count")).where("row_count > 0")
        ended = changes.where("valid_to is not null").groupBy("table_name", "valid_from", "valid_to").agg((-F.sum("copies")).alias("row_count"))
        return valid.select("table_name", "valid_from", F.lit(None).cast("long").alias("valid_to"), "row_count").unionByName(ended)


def raw_history(spark: SparkSession, deliveries: list[Mapping[str, DataFrame]], root: str) -> DataFrame:
    """Load deliveries in turn, numbered from 1, and count the rows of each table by when they were valid."""
    history = RawHistory(spark, root)
    for number, raw in enumerate(deliveries, start=1):
        history.load(raw, number)
    return history.intervals()
