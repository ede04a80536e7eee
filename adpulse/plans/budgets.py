"""Advice on how clients can spend the same money to win more conversions.

A campaign's conversions are taken to grow with a power of its spend below one, so that each
further sum brings less. With one power for all campaigns, the best split of a client's budget has a
closed form: each campaign's part is its spend times its conversions per money to the power
1 / (1 - power). Since returns diminish, every step from the present split towards it is a gain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.buckets import in_buckets
from adpulse.operators.maintenance import Warehouse
from adpulse.plans.history import FeedHistory

#: Least and greatest power of spend that advice is based on.
POWERS = (0.1, 0.9)
#: Conversions at the common rate that are added to each campaign's own, so that few days prove little.
PRIOR_CONVERSIONS = 10


def spend_power(days: DataFrame) -> float:
    """The power of spend with which conversions grow, learned from each campaign's own weeks.

    Campaigns are compared with themselves only, so good campaigns that also spend more do not pass for
    an effect of spending. Weeks without conversions have no logarithm and are left out.
    """
    weeks = days.groupBy("campaign_id", F.trunc("report_date", "week").alias("week")).agg(
        F.sum("cost").cast("double").alias("cost"), F.sum("conversions").alias("conversions")).where(
        "cost > 0 AND conversions > 0")
    spend, won = F.log("cost"), F.log("conversions")
    own = weeks.groupBy("campaign_id").agg((F.covar_pop(spend, won) * F.count(F.lit(1))).alias("together"),
                                           (F.var_pop(spend) * F.count(F.lit(1))).alias("alone"))
    power = own.agg(F.try_divide(F.sum("together"), F.sum("alone"))).first()[0]
    return min(max(0.5 if power is None else power, POWERS[0]), POWERS[1])


def advised_budgets(days: DataFrame, owners: DataFrame, step: float = 0.5, recent_days: int = 30) -> DataFrame:
    """Move each client's recent spend a ``step`` of the way to its best split over its campaigns.

    ``days`` holds ``campaign_id``, ``report_date``, ``cost`` and ``conversions``; ``owners`` holds
    ``campaign_id``, ``client_id`` and ``platform``. Campaigns without recent spend take no part.
    Advised sums are cut to whole cents, so they never exceed the budget.
    """
    power = spend_power(days)
    recent = F.col("report_date") > F.date_sub(F.lit(days.agg(F.max("report_date")).first()[0]), recent_days)
    campaigns = days.groupBy("campaign_id").agg(
        F.sum("cost").alias("cost"), F.sum("conversions").alias("conversions"),
        F.sum(F.when(recent, F.col("cost"))).alias("spend")).where("spend > 0").join(owners, "campaign_id")
    common = campaigns.agg(F.try_divide(F.sum("conversions").cast("double"), F.sum("cost").cast("double"))).first()[0] or 0.0
    rate = F.lit(1.0) if common <= 0 else (F.greatest(F.col("conversions"), F.lit(0)) + PRIOR_CONVERSIONS) / (
        F.col("cost").cast("double") * common + PRIOR_CONVERSIONS)
    rated = campaigns.withColumn("rate", rate).withColumn(
        "weight", F.col("spend").cast("double") * F.pow("rate", F.lit(1 / (1 - power))))
    budgets = rated.groupBy("client_id").agg(F.sum("spend").cast("double").alias("budget"), F.sum("weight").alias("weights"))
    now = F.col("spend").cast("double")
    best = F.col("budget") * F.col("weight") / F.col("weights")
    cents = F.floor((now + (best - now) * step) * 100 + 1e-6)
    expected = F.col("rate") * common * now
    return rated.join(budgets, "client_id").withColumn(
        "advised_spend", (cents.cast("decimal(18,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(18,2)")).select(
        "client_id", "campaign_id", "platform", F.col("spend").cast("decimal(18,2)").alias("spend"), "advised_spend",
        expected.alias("expected_conversions"),
        (expected * F.pow(F.col("advised_spend").cast("double") / now, F.lit(power))).alias("advised_conversions"))


def budget_reallocation(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Advise each active client how to split the next month's money over its active campaigns.

    Facts and campaigns are stored in buckets of the campaign first, since the advice groups and joins
    them by campaign several times.
    """
    h = FeedHistory(spark, source_dir, warehouse)
    clients = h.client_dimension.where("is_active").select(F.col("id").alias("client_id"))
    owners = h.campaign_dimension.where("is_active").select(
        F.col("id").alias("campaign_id"), "client_id", "platform").join(clients, "client_id", "left_semi")
    days = h.ad_facts.select("campaign_id", "report_date", "cost", "conversions")
    return advised_budgets(in_buckets(days, "campaign_id"), in_buckets(owners, "campaign_id"))
