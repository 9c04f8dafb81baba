"""How likely a deal is to be won, learnt from earlier closed deals by logistic regression.

Only what is known while a deal is open goes in: its source, type and size, the account, the buying
committee, and what was talked about on its calls.  Its stage, dates of closing, forecast and loss
reason would give the outcome away.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import flag, segment
from revline.settings import materialize

DEFAULT_SPLIT = "2024-07-01"
# Topic categories that the call recorder detects.
TOPICS = ("Competitor", "Pricing", "Discount", "Budget", "Risk", "Security", "Buying Signal", "Objection", "Technical")
LABELS = ("lead_source", "opportunity_type", "account_segment", "region")
NUMBERS = ("size", "calls", "people", "topics", *(f"topic_{i}" for i in range(len(TOPICS))))


def deal_features(staged: Mapping[str, DataFrame]) -> DataFrame:
    """One row per closed or open deal with what the model may look at.  staged: tables by raw name."""
    calls = staged["calls"].where("opp_id is not null").select("call_id", "opp_id")
    heard = (staged["call_trackers"].groupBy("call_id").agg(
        F.count("*").alias("topics"), *(F.count_if(F.col("tracker_category") == t).alias(f"topic_{i}") for i, t in enumerate(TOPICS))))
    talks = calls.join(heard, "call_id", "left").groupBy("opp_id").agg(
        F.count("*").alias("calls"), F.sum("topics").alias("topics"), *(F.sum(f"topic_{i}").alias(f"topic_{i}") for i in range(len(TOPICS))))
    people = staged["contact_roles"].groupBy("opp_id").agg(F.count("*").alias("people"))
    accounts = staged["accounts"].groupBy("account_id").agg(
        F.min(F.struct("region", segment("employee_count").alias("account_segment"))).alias("account")).select("account_id", "account.*")
    log = lambda c: F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c)
    share = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("topics")), F.lit(0.0)).alias(c)
    deals = staged["opportunities"].where("is_closed is not null").withColumn("size", F.col("amount"))
    return (deals.join(accounts, "account_id", "left").join(talks, "opp_id", "left").join(people, "opp_id", "left")
            .select("opp_id", "created_date", "is_closed", flag(F.col("is_won")).cast("double").alias("won"), *LABELS,
                    log("size"), log("calls"), log("people"), log("topics"), *(share(f"topic_{i}") for i in range(len(TOPICS)))))


def deal_win_model(staged: Mapping[str, DataFrame], split_date: str = DEFAULT_SPLIT) -> DataFrame:
    """opp_id, held_out, win_probability and won of all deals that the model did not learn from.

    It learns from closed deals created before split_date.  Later closed deals are held out to measure
    it by (won is 1 or 0), and open ones are what it is for (won is null).  If all deals to learn from
    ended alike, or there are none, every deal gets their won share, or one half.
    """
    hashed = FeatureHasher(inputCols=[*LABELS, *NUMBERS], outputCol="features", numFeatures=1 << 10)
    deals = materialize(deal_features(staged))
    known = F.col("is_closed") & (F.col("created_date") < F.lit(split_date).cast("date"))
    earlier, rest = deals.where(known), deals.where(~known)
    n, won = earlier.agg(F.count("*"), F.sum("won")).first()
    if n and 0 < won < n:
        model = LogisticRegression(labelCol="won", regParam=0.01).fit(hashed.transform(earlier))
        scored = model.transform(hashed.transform(rest)).withColumn("win_probability", vector_to_array("probability")[1])
    else:
        scored = rest.withColumn("win_probability", F.lit(won / n if n else 0.5))
    return scored.select("opp_id", F.col("is_closed").alias("held_out"), "win_probability", F.when(F.col("is_closed"), F.col("won")).alias("won"))


def model_quality(scored: DataFrame) -> DataFrame:
    """Held-out deals, their won share and mean probability, and how well won deals rank above others.

    ranking: the share of pairs of a won and another deal in which the won one has the higher
    probability; null unless both kinds are held out.
    """
    held = materialize(scored.where("held_out"))
    summary = held.agg(F.count("*").alias("deals"), F.avg("won").alias("won_share"), F.avg("win_probability").alias("mean_probability"))
    share = summary.first()["won_share"]
    ranking = None
    if share and share < 1:
        ranking = BinaryClassificationEvaluator(rawPredictionCol="win_probability", labelCol="won", numBins=0).evaluate(held)
    return summary.withColumn("ranking", F.lit(ranking).cast("double"))
