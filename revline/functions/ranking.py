"""Ordering within a key without putting a whole key in one task.

``row_number().over(partitionBy(key))`` sends every row of a key to one
task, so an account holding a third of all rows becomes one giant sort.
``positions_within`` instead range-partitions on (key, order): a hot key is
spread over many partitions in sorted order.  Each partition's share of a key
is then offset by the row counts of the earlier partitions of that key,
which is a tiny (partition, key) table.

``first_within`` finds only the first row per key with a ``min`` over a
struct of sort keys, an aggregate that combines on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revline.settings import materialize


@dataclass(frozen=True)
class SortKey:
    """One ordering term: a column, its direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = True
    rank_values: tuple | None = None

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.rank_values is not None:
            out = None
            for i, v in enumerate(self.rank_values):
                cond = c.isNull() if v is None else (c == F.lit(v))
                out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
            return out.otherwise(F.lit(len(self.rank_values)))
        return c

    def sort_order(self) -> Column:
        e = self.expr()
        if self.rank_values is not None:
            return e.asc()
        if self.descending:
            return e.desc_nulls_last() if self.nulls_last else e.desc_nulls_first()
        return e.asc_nulls_last() if self.nulls_last else e.asc_nulls_first()

    def ascending_parts(self, dtype: T.DataType) -> list[Column]:
        """Fields whose plain ascending order (nulls first) equals this term's order."""
        e = self.expr()
        if self.rank_values is not None:
            return [e]
        null_rank = F.when(e.isNull(), F.lit(1 if self.nulls_last else 0)).otherwise(
            F.lit(0 if self.nulls_last else 1))
        if not self.descending:
            return [null_rank, e]
        if isinstance(dtype, T.DateType):
            return [null_rank, -F.datediff(e, F.lit("1970-01-01").cast("date"))]
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            day = -F.datediff(e.cast("date"), F.lit("1970-01-01").cast("date"))
            second = -(F.hour(e) * 3600 + F.minute(e) * 60 + F.date_part(F.lit("SECOND"), e))
            return [null_rank, day, second]
        if isinstance(dtype, T.BooleanType):
            return [null_rank, -e.cast("int")]
        if isinstance(dtype, T.NumericType):
            return [null_rank, -e]
        raise TypeError(f"descending order on {dtype} is not supported")


def positions_within(df: DataFrame, key: str, order: Sequence[SortKey],
                     position: str = "position", group_size: str | None = None) -> DataFrame:
    """Add the exact 1-based position of each row within its key under ``order``.

    Rows with a null key are dropped.  The sorted, tagged rows are written
    once under the session's reliable checkpoint folder, so the two uses of
    them (partition spans and the final join) see one fixed partitioning,
    also after an executor loss.
    """
    sort_cols = [F.col(key).asc()] + [k.sort_order() for k in order]
    tagged = (df.where(F.col(key).isNotNull())
              .repartitionByRange(*sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    tagged = materialize(tagged)
    spans = tagged.groupBy("__pid", key).agg(F.min("__mid").alias("__first"),
                                             F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    cols = ["__pid", key, "__first", "__offset"]
    if group_size:
        spans = spans.withColumn(group_size, F.sum("__n").over(Window.partitionBy(key)))
        cols.append(group_size)
    out = tagged.join(spans.select(*cols), ["__pid", key], "inner")
    out = out.withColumn(position, (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast("long"))
    return out.drop("__pid", "__mid", "__first", "__offset")


def first_within(df: DataFrame, key: str, order: Sequence[SortKey],
                 payload: Sequence[str], prefix: str = "") -> DataFrame:
    """The first row of each non-null key under ``order``: key plus payload columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, k in enumerate(order):
        for j, part in enumerate(k.ascending_parts(types.get(k.column, T.StringType()))):
            fields.append(part.alias(f"__k{i}_{j}"))
    fields += [F.col(c).alias(f"__v_{c}") for c in payload]
    best = (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(F.struct(*fields)).alias("__best")))
    return best.select(key, *[F.col(f"__best.__v_{c}").alias(prefix + c) for c in payload])
