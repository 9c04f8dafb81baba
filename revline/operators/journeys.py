"""Typical paths of stages and calls that closed deals take."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.functions import flag, ratio
from revline.functions.ranking import SortKey, positions_within
from revline.settings import materialize


def journey_steps(opps: DataFrame, history: DataFrame, calls: DataFrame) -> DataFrame:
    """Stages and completed calls of the closed deals: opp_id, position (from 1), step."""
    stages = history.where("stage not in ('Closed Won', 'Closed Lost')").select(
        "opp_id", F.col("entered_at").alias("at"), F.lit(0).alias("kind"), F.col("stage_history_id").alias("id"), F.concat(F.lit("Stage: "), "stage").alias("step"))
    talks = calls.where("disposition = 'Completed'").select(
        "opp_id", F.col("call_date").alias("at"), F.lit(1).alias("kind"), F.col("call_id").alias("id"), F.concat(F.lit("Call: "), "call_type").alias("step"))
    closed = opps.where(flag(F.col("is_closed"))).select("opp_id")
    rows = stages.unionByName(talks).where("at is not null and step is not null and id is not null").join(closed, "opp_id", "left_semi")
    return positions_within(rows, "opp_id", [SortKey("at"), SortKey("kind"), SortKey("id")]).select("opp_id", "position", "step")


def _in_order(steps: DataFrame, kinds: list[str]) -> DataFrame:
    """Each deal's steps of the given kinds in one row: won, rest (their numbers in kinds, from 1)."""
    number = F.array_position(F.array(*map(F.lit, kinds)), F.col("step")).cast("int")
    numbered = steps.select("opp_id", "won", "position", number.alias("number")).where("number > 0")
    return numbered.groupBy("opp_id", "won").agg(F.sort_array(F.collect_list(F.struct("position", "number")))["number"].alias("rest")).drop("opp_id")


def deal_journeys(opps: DataFrame, history: DataFrame, calls: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Every path that at least min_share of all won or of all lost deals take, with how many do.

    A deal takes a path if its steps occur in this order, with or without others between. Paths are grown step by step:
    each deal keeps the steps that follow where it first completes a path, and only paths that are common enough are grown further.
    """
    closed = materialize(opps.where(flag(F.col("is_closed"))).select("opp_id", flag(F.col("is_won")).alias("won")))
    won, lost = closed.agg(F.count_if("won"), F.count_if(~F.col("won"))).first()
    shares = [ratio("won_deals", F.lit(won)).alias("won_share"), ratio("lost_deals", F.lit(lost)).alias("lost_share")]

    def common(taken: DataFrame, path: str) -> DataFrame:
        counts = taken.groupBy(path).agg(F.count_if("won").alias("won_deals"), F.count_if(~F.col("won")).alias("lost_deals"))
        return materialize(counts.select("*", *shares).where(f"won_share >= {min_share} or lost_share >= {min_share}"))

    steps = materialize(journey_steps(opps, history, calls).join(closed, "opp_id"))
    kinds = common(steps.select("opp_id", "won", "step").distinct(), "step").select("step")
    known = sorted(r.step for r in kinds.collect())  # at most the mean number of kinds in a journey, over min_share
    taken = materialize(_in_order(steps, known).withColumn("path", F.lit(""))) if known else None
    found, length = [], 0
    while known:
        length += 1
        step = F.element_at(F.array(*map(F.lit, known)), F.col("number"))
        after = F.slice("rest", F.array_position("rest", F.col("number")).cast("int") + 1, F.size("rest"))
        grown = taken.select("won", "path", "rest", F.explode(F.array_distinct("rest")).alias("number")).select(
            "won", F.concat_ws(" > ", F.nullif("path", F.lit("")), step).alias("path"), after.alias("rest"))
        paths = common(grown, "path")
        if paths.isEmpty():
            break
        found.append(paths.withColumn("steps", F.lit(length).cast("long")))
        taken = materialize(grown.join(paths.select("path"), "path", "left_semi"))
    columns = ["path", "steps", "won_deals", "lost_deals", "won_share", "lost_share"]
    if not found:
        return opps.sparkSession.createDataFrame([], "path string, steps long, won_deals long, lost_deals long, won_share double, lost_share double")
    return reduce(DataFrame.unionByName, found).select(columns)
