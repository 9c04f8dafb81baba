"""Accounts that are the same company entered more than once.

Entries are compared column by column. How much an agreement counts is learnt from the data: how often any two entries
agree by chance follows from how often each value occurs, and how often entries of one company agree is estimated by
expectation maximisation over the compared pairs, of which only the counts of each pattern of agreements are needed.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.functions import squeeze_space
from revline.settings import materialize

#: Compared columns. Revenue agrees if it is within a tenth, as it grows between entries.
EQUAL = ("name", "industry", "employee_count", "region", "owner_id")
COMPARED = (*EQUAL, "arr")
ARR_STEP = math.log(1.1)
#: Pairs of different companies that chance agreements stand for while weights are learnt.
PRIOR = 5


def smallest_connected(pairs: DataFrame) -> DataFrame:
    """For every node of the pairs (a, b): the smallest node that can be reached. Returns node, smallest.

    Each turn a node takes over the smallest label of its neighbours, and then that label's own label, so long chains
    shrink quickly. Joins are merged, as ids take far less room in files than in memory and so look small enough to broadcast.
    """
    edges = materialize(pairs.select("a", "b").union(pairs.select("b", "a")).where("a <> b").distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("smallest")))
    while True:
        near = edges.join(labels.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("smallest").alias("near"))
        moved = labels.join(near.hint("merge"), F.col("node") == F.col("a")).select("node", "smallest", F.least("smallest", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("smallest").alias("further"))
        moved = materialize(moved.join(jump.hint("merge"), "to", "left").select("node", "smallest", F.coalesce(F.least("to", "further"), "to").alias("to")))
        labels = moved.select("node", F.col("to").alias("smallest"))
        if moved.where("smallest <> to").isEmpty():
            return labels


def _pairs(entries: DataFrame) -> DataFrame:
    """Pairs of entries where one's name is the other's, or is it without the last word, and size or revenue agree too."""
    step = F.floor(F.log("arr") / ARR_STEP)
    shorter = F.regexp_replace("name", " [^ ]+$", "")
    whole = F.struct(*COMPARED).alias("values")
    size = lambda name: F.struct(name.alias("name"), F.lit("size").alias("by"), F.col("employee_count").alias("value"), F.lit("").alias("region"))
    revenue = lambda name, value: F.struct(name.alias("name"), F.lit("arr").alias("by"), value.alias("value"), F.coalesce("region", F.lit("")).alias("region"))
    given = F.array(size(F.col("name")), revenue(F.col("name"), step))
    sought = F.array(*[key for name in (F.col("name"), shorter)
                       for key in (size(name), *[revenue(name, step + near) for near in (-1, 0, 1)])])
    side = lambda keys, entry: entries.select(F.col("entry").alias(entry), whole.alias(f"{entry}_values"), F.explode(F.array_distinct(keys)).alias("key")).where(
        "key.value is not null")
    # an entry has many keys, so the sides are far larger than the stored entries that Spark judges them by
    found = side(given, "x").join(side(sought, "y").hint("merge"), "key").where("x <> y")
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "x_values", "y_values").dropDuplicates(["a", "b"])


def _agreement(column: str) -> Column:
    """1 if both entries agree on the column, 0 if not, null if one of them has no value."""
    x, y = F.col(f"x_values.{column}"), F.col(f"y_values.{column}")
    same = F.abs(F.log(x / y)) <= ARR_STEP if column == "arr" else x == y
    return same.cast("int").alias(column)


def _by_chance(entries: DataFrame) -> dict[str, float]:
    """How often two entries that both have a value agree on each column."""
    found = {}
    for column in COMPARED:
        value = F.floor(F.log(column) / (2 * ARR_STEP)) if column == "arr" else F.col(column)
        counts = entries.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.sum("copies").alias("n"))
        found[column] = counts.agg(F.sum(F.col("n").cast("double") * F.col("n")) / (F.sum("n").cast("double") * F.sum("n"))).first()[0] or 0.5
    return found


def _chance(pattern, share: float, agree: dict[str, float], differ: dict[str, float]) -> float:
    """The chance that pairs with this pattern of agreements are one company."""
    odds = math.log(share / (1 - share))
    for c in COMPARED:
        if pattern[c] is not None:
            odds += math.log(agree[c] / differ[c]) if pattern[c] else math.log((1 - agree[c]) / (1 - differ[c]))
    return 1 / (1 + math.exp(-max(min(odds, 500), -500)))


def chances(patterns: list, by_chance: dict[str, float], turns: int = 100) -> list[float]:
    """The chance of each pattern of agreements to be one company, learnt from how many pairs show each.

    patterns: rows with an agreement for each compared column and n, the pairs that show it. by_chance counts like PRIOR
    pairs of different companies, since pairs were picked because some columns agree, and few of them may be wrong ones.
    """
    share, agree, differ = 0.5, dict.fromkeys(COMPARED, 0.9), {c: min(max(by_chance[c], 1e-6), 1 - 1e-6) for c in COMPARED}
    prior = dict(differ)
    total = sum(p.n for p in patterns)
    for _ in range(turns):
        same = [_chance(p, share, agree, differ) for p in patterns]
        share = (sum(p.n * x for p, x in zip(patterns, same)) + 1) / (total + 2)
        for c in COMPARED:
            known = [(p.n * x, p.n * (1 - x), p[c]) for p, x in zip(patterns, same) if p[c] is not None]
            agree[c] = (sum(s for s, _, a in known if a) + 1) / (sum(s for s, _, _ in known) + 2)
            differ[c] = (sum(d for _, d, a in known if a) + PRIOR * prior[c]) / (sum(d for _, d, _ in known) + PRIOR)
    return [_chance(p, share, agree, differ) for p in patterns]


def duplicate_accounts(accounts: DataFrame, record_id: str = "record_id", min_chance: float = 0.5) -> DataFrame:
    """The company of every entry: record_id and company_id, the smallest record_id of its company.

    accounts: record_id and the columns in COMPARED. Entries that are equal in all of these are one company, unless they
    have no name; an entry without a name is never matched.
    """
    rows = accounts.select(F.col(record_id).alias("record_id"), F.lower(squeeze_space("name")).alias("name"), *COMPARED[1:-1],
                           F.when(F.col("arr") > 0, F.col("arr")).alias("arr"))
    rows = materialize(rows.withColumn("name", F.when(F.col("name") != "", F.col("name"))))
    entries = materialize(rows.where("name is not null").groupBy(*COMPARED).agg(F.min("record_id").alias("entry"), F.count("*").alias("copies")))
    pairs = materialize(_pairs(entries).select("a", "b", *map(_agreement, COMPARED)))
    patterns = pairs.groupBy(*COMPARED).agg(F.count("*").alias("n")).collect()  # three outcomes for each column
    if not patterns:
        companies = entries.select(F.col("entry").alias("node"), F.col("entry").alias("smallest"))
    else:
        taken = [p for p, chance in zip(patterns, chances(patterns, _by_chance(entries))) if chance >= min_chance]
        fits = reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(p[c])) for c in COMPARED]) for p in taken], F.lit(False))
        companies = smallest_connected(pairs.where(fits))
    grouped = entries.join(companies.hint("merge"), F.col("entry") == F.col("node"), "left").select(
        *[F.col(c).alias(f"_{c}") for c in COMPARED], F.coalesce("smallest", "entry").alias("company_id"))
    alike = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COMPARED])
    return rows.join(grouped.hint("merge"), alike, "left").select("record_id", F.coalesce("company_id", "record_id").alias("company_id"))
