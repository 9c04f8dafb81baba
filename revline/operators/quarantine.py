"""Raw rows that the staging rules drop, with the reason why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.operators.quality import REQUIRED_FIELDS
from revline.operators.staging import stage
from revline.settings import DEFAULT_AS_OF, as_of_literal, materialize

# Tables whose rows must not be dated after as_of.
DATED = {"calls": "call_date", "lead_activities": "activity_date", "product_events": "event_timestamp"}
# Tables of which staging keeps one row per key.
DEDUPLICATED = ("opportunities", "contact_roles", "product_users")


def _reason(name: str, as_of: str) -> Column:
    """Why a row is dropped on its own account, else null; the first reason that holds."""
    missing = F.lit(False)
    for column in dict(REQUIRED_FIELDS)[name]:
        missing = missing | F.col(column).isNull()
    reason = F.when(missing, F.lit("missing value"))
    if name == "opportunities":
        reason = reason.when(F.col("close_date") < F.col("created_date"), F.lit("invalid dates"))
    if name in DATED:
        reason = reason.when(F.col(DATED[name]) > as_of_literal(as_of), F.lit("future date"))
    return reason


def rejected_rows(name: str, raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All columns of every raw row without a row of its own in the staged table, and the reason.

    The staging rule itself picks the row to keep of each key, so the two always agree.  Valid rows
    are numbered and stored first, as copies of one row can only be told apart by a number.
    """
    judged = raw.withColumn("reason", _reason(name, as_of))
    rejected = judged.where("reason is not null")
    if name not in DEDUPLICATED:
        return rejected
    valid = materialize(judged.where("reason is null").drop("reason").withColumn(
        "row_number", F.monotonically_increasing_id()))
    superseded = valid.join(stage(name, valid, as_of).select("row_number"), "row_number", "left_anti")
    return rejected.unionByName(superseded.drop("row_number").withColumn("reason", F.lit("superseded")))
