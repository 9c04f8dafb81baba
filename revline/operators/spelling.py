"""Accounts that a misspelt company name may mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.functions import squeeze_space


def plain_names(accounts: DataFrame) -> DataFrame:
    """Distinct account names in lower case with single spaces, and the accounts that have each."""
    return (accounts.select(F.lower(squeeze_space("name")).alias("account_name")).where("account_name <> ''")
            .groupBy("account_name").agg(F.count("*").alias("accounts")))


def similar_names(queries: DataFrame, names: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each distinct query, the names that at most max_edits inserted, deleted or replaced characters turn it into.

    queries: query; names: account_name, accounts. Returns query, choice (from 1: fewest edits first, then by name),
    account_name, edits and accounts; a query without such a name has no row.

    A name is cut into one part more than there may be edits, so one part is left as it was. Names and queries are joined
    on that part, the name's length and the part's number, and only then compared as a whole.
    """
    parts = max_edits + 1
    number = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    # the first parts are the shorter ones if the length doesn't divide evenly
    short = lambda size: F.floor(size / parts).cast("int")
    begin = lambda size, i: (short(size) * i + F.greatest(F.lit(0), i - (parts - size % parts))).cast("int")
    cut = lambda size, i: begin(size, i + 1) - begin(size, i)

    size, i = F.col("size"), F.col("i")
    held = (names.withColumn("size", F.length("account_name")).withColumn("i", number)
            .withColumn("part", F.col("account_name").substr(begin(size, i) + 1, cut(size, i))))
    asked = queries.select("query").where("query is not null").distinct().withColumn("length", F.length("query"))
    sizes = F.sequence(F.greatest(F.lit(1), F.col("length") - max_edits), F.col("length") + max_edits)
    grown = F.col("length") - size
    first = F.greatest(F.lit(0), begin(size, i) - i, begin(size, i) + grown - (max_edits - i))
    last = F.least(F.col("length") - cut(size, i), begin(size, i) + i, begin(size, i) + grown + (max_edits - i))
    probes = (asked.withColumn("size", F.explode(sizes)).withColumn("i", number).withColumn("first", first).withColumn("last", last)
              .where("first <= last").withColumn("at", F.explode(F.sequence("first", "last")))
              .select("query", "size", "i", F.col("query").substr(F.col("at") + 1, cut(size, i)).alias("part")).distinct())
    pairs = probes.join(held, ["size", "i", "part"]).select("query", "account_name", "accounts").distinct()
    near = pairs.withColumn("edits", F.levenshtein("query", "account_name", max_edits).cast("long")).where("edits >= 0")
    choice = F.row_number().over(Window.partitionBy("query").orderBy("edits", "account_name"))
    return near.select("query", choice.cast("long").alias("choice"), "account_name", "edits", "accounts")
