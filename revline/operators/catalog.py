"""What the warehouse's columns hold: types, search roles, filled and distinct values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.operators.search_roles import search_role


def column_catalog(tables: Mapping[str, DataFrame], layer: str) -> DataFrame:
    """One row per column of the layer's tables, with its type, search role and filled rows.

    All columns of a table are counted in one scan, without a shuffle of its rows.
    """
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *(F.count(F.col(c)).alias(f"filled_{i}") for i, c in enumerate(df.columns)))
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).cast("long").alias("position"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.lit(search_role(name, f.name)).cast("string").alias("role"),
                            F.col("rows").alias("row_count"), F.col(f"filled_{i}").alias("filled_count"))
                   for i, f in enumerate(df.schema.fields)]
        frames.append(counts.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, frames)


def value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, filled rows and distinct values of every column of the tables.

    Values are counted as text, once per value, before they are counted per column, so a column with
    one very common value is combined on the map side.
    """
    spark = next(iter(tables.values())).sparkSession
    declared = spark.createDataFrame([(t, i, c) for t, df in tables.items() for i, c in enumerate(df.columns)],
                                     "table_name string, at int, column_name string")
    cells = reduce(DataFrame.unionByName, (
        df.select(F.lit(t).alias("table_name"), F.posexplode(F.array(*(F.col(c).cast("string") for c in df.columns))).alias("at", "value"))
        for t, df in tables.items()))
    found = (cells.groupBy("table_name", "at", "value").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("table_name", "at").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
                                              F.count("value").alias("kinds")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return declared.join(found, ["table_name", "at"], "left").select(
        "table_name", "column_name", zero("rows").alias("row_count"), zero("filled").alias("filled_count"),
        zero("kinds").alias("distinct_count"))
