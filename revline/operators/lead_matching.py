"""Unconverted leads matched to accounts by similar company names.

Names are compared by the cosine of their counts of three-character pieces.  Two names can only be
similar enough if they share one of each other's rarest pieces: of a name's pieces, from the rarest
on, those after which too little weight is left to reach the similarity need no look.  Distinct
names join on these few pieces, and only the pairs found are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.functions import squeeze_space

# Similarities are given to so many decimals, and the threshold holds for the rounded value.
PLACES = 6


def _pieces(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, 3))


def _named(rows: DataFrame, name: str) -> DataFrame:
    """The rows with a name, and it as text to compare: lower case, single spaces, one at each end."""
    plain = F.lower(squeeze_space(name))
    return rows.where(F.length(plain) > 0).withColumn("text", F.concat(F.lit(" "), plain, F.lit(" ")))


def _counted(texts: DataFrame) -> DataFrame:
    return texts.select("text", F.explode(_pieces(F.col("text"))).alias("piece")).groupBy("text", "piece").agg(F.count("*").alias("n"))


def _vectors(counted: DataFrame, side: str) -> DataFrame:
    """Each text once, with a map of its pieces' counts."""
    return counted.groupBy(F.col("text").alias(f"{side}_text")).agg(
        F.map_from_entries(F.collect_list(F.struct("piece", "n"))).alias(f"{side}_counts"))


def _telling(counted: DataFrame, frequency: DataFrame, least: float) -> DataFrame:
    """Each text's rarest pieces that a similar text must share one of.

    rest: the share of the text's length, as a vector, that the piece and all commoner ones make up.
    """
    whole = Window.partitionBy("text")
    onward = whole.orderBy(F.coalesce("texts", F.lit(0)).desc(), F.col("piece").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    square = F.col("n") * F.col("n")
    return (counted.join(frequency, "piece", "left").withColumn("norm", F.sum(square).over(whole))
            .withColumn("rest", F.sqrt(F.sum(square).over(onward) / F.col("norm")))
            .where(F.col("rest") >= least).select("text", "piece", "norm", "rest"))


def similar_texts(left: DataFrame, right: DataFrame, min_similarity: float) -> DataFrame:
    """left_text, right_text and similarity of all similar pairs of two tables of distinct texts."""
    least = min_similarity - 10 ** -PLACES
    ours, theirs = _counted(left), _counted(right)
    frequency = theirs.groupBy("piece").agg(F.count("*").alias("texts"))
    a = _telling(ours, frequency, least).select("piece", *(F.col(c).alias(f"left_{c}") for c in ("text", "norm", "rest")))
    b = _telling(theirs, frequency, least).select("piece", *(F.col(c).alias(f"right_{c}") for c in ("text", "norm", "rest")))
    # At the rarest piece that a pair shares, the two rests bound the similarity.
    pairs = (a.join(b, "piece").where(F.col("left_rest") * F.col("right_rest") >= least)
             .select("left_text", "right_text", "left_norm", "right_norm").distinct())
    shared = F.aggregate(F.map_entries("left_counts"), F.lit(0).cast("long"), lambda sum_, entry: sum_ + entry["value"] * F.coalesce(
        F.try_element_at("right_counts", entry["key"]), F.lit(0)))
    cosine = F.round(shared / F.sqrt((F.col("left_norm") * F.col("right_norm")).cast("double")), PLACES)
    return (pairs.join(_vectors(ours, "left"), "left_text").join(_vectors(theirs, "right"), "right_text")
            .select("left_text", "right_text", cosine.alias("similarity")).where(F.col("similarity") >= min_similarity))


def lead_account_matches(leads: DataFrame, accounts: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """The account most like each unconverted lead's company, and how many accounts are as much alike.

    Takes staged leads and accounts.  Of equally similar accounts the smallest id is named.  Leads
    whose company is null, blank or like no account have no row.
    """
    wanted = _named(leads.where("converted_account_id is null"), "company").select("lead_id", "text")
    named = _named(accounts, "name").groupBy("text").agg(
        F.min(F.struct("account_id", "name")).alias("account"), F.count("*").alias("accounts"))
    similar = similar_texts(wanted.select("text").distinct(), named.select("text"), min_similarity)
    best = (similar.join(named, F.col("right_text") == F.col("text")).groupBy("left_text", "similarity")
            .agg(F.min("account").alias("account"), F.sum("accounts").alias("tied_accounts"))
            .groupBy("left_text").agg(F.max(F.struct("similarity", "account", "tied_accounts")).alias("best")))
    return wanted.join(best, F.col("text") == F.col("left_text")).select(
        "lead_id", F.col("best.account.account_id").alias("account_id"), F.col("best.account.name").alias("account_name"),
        "best.similarity", "best.tied_accounts")
