"""Marketing funnel reports over ``fct_funnel`` (one row per staged lead).

Lead ids are unique in the lead export, so "distinct leads" is a plain count.

Funnel flags are independent, so a later stage can count more leads than an
earlier one and a step ratio can exceed 1.  Revenue sums the converted
deal's amount over won leads, so a deal converted from several leads counts
once per lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import business_order, count_where, month_start, ratio, round_half_away


def mql():
    return F.col("reached_mql")


def sql():
    return F.col("reached_sql")


def opportunity():
    return F.col("reached_opportunity")


def won():
    return F.col("reached_closed_won")


# Funnel steps: label, numerator column, denominator column.
FUNNEL_STEPS = (
    ("Lead → MQL", "mqls", "total_leads"),
    ("MQL → SQL", "sqls", "mqls"),
    ("SQL → Opp", "opportunities", "sqls"),
    ("Opp → Won", "closed_won", "opportunities"),
)

ENGAGEMENT_BANDS = ("0 activities", "1-3 activities", "4-7 activities", "8-15 activities",
                    "15+ activities")


def _won_revenue():
    return F.coalesce(F.sum(F.when(won(), F.col("opp_amount"))), F.lit(0)).cast("long")


def _funnel_counts(funnel: DataFrame) -> DataFrame:
    return funnel.agg(
        F.count(F.lit(1)).alias("total_leads"),
        count_where(mql()).alias("mqls"),
        count_where(sql()).alias("sqls"),
        count_where(opportunity()).alias("opportunities"),
        count_where(won()).alias("closed_won"))


def funnel_summary(funnel: DataFrame) -> DataFrame:
    """One row of funnel totals and the four step ratios."""
    counts = _funnel_counts(funnel)
    names = ["lead_to_mql_pct", "mql_to_sql_pct", "sql_to_opp_pct", "opp_to_won_pct"]
    return counts.select("*", *[ratio(num, den).alias(n)
                                for n, (_, num, den) in zip(names, FUNNEL_STEPS)])


def conversion_rates(funnel: DataFrame) -> DataFrame:
    """The four step ratios as labelled rows, in percent to one decimal."""
    counts = _funnel_counts(funnel)
    rows = F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(label).alias("stage"),
                 round_half_away(ratio(num, den) * F.lit(100.0), 1).alias("conversion_rate"))
        for i, (label, num, den) in enumerate(FUNNEL_STEPS)])
    return (counts.select(F.inline(rows)).orderBy("step").select("stage", "conversion_rate"))


def source_performance(funnel: DataFrame) -> DataFrame:
    """Per lead source: leads, MQLs, conversions, wins, revenue and conversion rate."""
    out = funnel.where(F.col("lead_source").isNotNull()).groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("total_leads"),
        count_where(mql()).alias("mqls"),
        count_where(opportunity()).alias("converted"),
        count_where(won()).alias("won"),
        _won_revenue().alias("won_revenue"))
    out = out.withColumn("conversion_rate_pct", ratio("converted", "total_leads"))
    return out.orderBy(F.col("total_leads").desc_nulls_last())


def channel_roi(funnel: DataFrame) -> DataFrame:
    """Per first-touch channel: leads, conversions, revenue influenced and rate."""
    out = (funnel.where(F.col("first_campaign_channel").isNotNull())
           .groupBy(F.col("first_campaign_channel").alias("channel")).agg(
               F.count("lead_id").alias("leads_touched"),
               count_where(opportunity()).alias("conversions"),
               _won_revenue().alias("revenue_influenced")))
    out = out.withColumn("conversion_rate_pct", ratio("conversions", "leads_touched"))
    return out.orderBy(F.col("revenue_influenced").desc_nulls_last())


def monthly_leads(funnel: DataFrame) -> DataFrame:
    """Per lead creation month: new leads, MQLs and conversions."""
    out = funnel.groupBy(month_start("lead_created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("new_leads"),
        count_where(mql()).alias("mqls"),
        count_where(opportunity()).alias("converted"))
    return out.orderBy(F.col("month").asc_nulls_last())


def engagement_band(total_activities) -> F.Column:
    n = F.col(total_activities) if isinstance(total_activities, str) else total_activities
    return (F.when(n == 0, F.lit(ENGAGEMENT_BANDS[0]))
            .when(n.between(1, 3), F.lit(ENGAGEMENT_BANDS[1]))
            .when(n.between(4, 7), F.lit(ENGAGEMENT_BANDS[2]))
            .when(n.between(8, 15), F.lit(ENGAGEMENT_BANDS[3]))
            .otherwise(F.lit(ENGAGEMENT_BANDS[4])))


def engagement_vs_conversion(funnel: DataFrame) -> DataFrame:
    """Leads per activity band with conversions and conversion rate."""
    out = funnel.groupBy(engagement_band("total_activities").alias("engagement_bucket")).agg(
        F.count(F.lit(1)).alias("lead_count"),
        count_where(opportunity()).alias("converted"))
    out = out.withColumn("conversion_rate_pct", ratio("converted", "lead_count"))
    return out.orderBy(business_order("engagement_bucket", ENGAGEMENT_BANDS))


def campaign_type_perf(funnel: DataFrame) -> DataFrame:
    """Per first-touch campaign type: leads, MQLs, conversions and won revenue."""
    out = (funnel.where(F.col("first_campaign_type").isNotNull())
           .groupBy(F.col("first_campaign_type").alias("campaign_type")).agg(
               F.count("lead_id").alias("leads"),
               count_where(mql()).alias("mqls"),
               count_where(opportunity()).alias("converted"),
               _won_revenue().alias("revenue")))
    return out.orderBy(F.col("revenue").desc_nulls_last())


def lead_conversion_time(leads: DataFrame) -> DataFrame:
    """Lead-to-deal conversion per lead source, with the days it took.

    A lead is converted when it names a converted deal (as in the funnel).
    Days run from the lead's creation date to its conversion date and are
    measured only where the conversion date is known; a conversion dated
    before its lead's creation gives negative days and is kept as recorded.
    """
    converted = F.col("converted_opp_id").isNotNull()
    days = F.when(converted, F.datediff(F.col("converted_date"), F.col("created_at").cast("date")))
    out = leads.groupBy(F.col("source").alias("lead_source")).agg(
        F.count(F.lit(1)).alias("leads"),
        count_where(converted).alias("converted_leads"),
        F.avg(days).alias("avg_days_to_convert"),
        F.min(days).alias("min_days_to_convert"),
        F.max(days).alias("max_days_to_convert"))
    out = out.withColumn("conversion_rate", ratio("converted_leads", "leads"))
    return out.select("lead_source", "leads", "converted_leads", "conversion_rate", "avg_days_to_convert",
                      "min_days_to_convert", "max_days_to_convert").orderBy(
        F.col("leads").desc(), F.col("lead_source").asc_nulls_last())
