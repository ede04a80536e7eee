"""Approximate aggregates: sketches where exact answers need an extra shuffle.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary behind ``percentile_approx``; both merge partial
sketches map-side, so a hot group costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans import marts
from adpulse.plans.history import FeedHistory

#: Relative standard deviation asked of distinct-count sketches (1%).
DISTINCT_RSD = 0.01
#: Accuracy of quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
#: Smallest share of a month's cost that makes a campaign a top spender.
TOP_SHARE = "0.001"


def approx_active_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active clients per month and manager."""
    h = FeedHistory(spark, source_dir)
    joined = marts.with_clients(marts.monthly_campaign_totals(h.ad_facts), h.campaign_dimension,
                                h.client_dimension, ["manager"])
    return joined.groupBy("report_month", "manager").agg(
        F.approx_count_distinct("client_id", DISTINCT_RSD).cast("double")
        .alias("active_clients_est"))


def approx_load_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of load time per website and month."""
    h = FeedHistory(spark, source_dir)
    cl = h.client_dimension.select(F.col("id").alias("client_id"), "website")
    rows = h.site_facts.join(cl, "client_id", "inner").withColumn(
        "report_month", F.trunc("check_date", "month"))
    g = rows.groupBy("report_month", "website").agg(
        F.count(F.lit(1)).alias("checks"),
        F.percentile_approx("load_time_ms", [0.5, 0.95], QUANTILE_ACCURACY).alias("q"))
    return g.select("report_month", "website", "checks",
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"))


def approx_top_campaigns_by_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns taking at least a thousandth of a month's advertising cost.

    Cost per (month, campaign) is summed with map-side partial aggregation, so
    the heavy hitters come out exactly at the cost of one shuffle of partial
    sums; the estimate is the exact sum.
    """
    h = FeedHistory(spark, source_dir)
    totals = marts.monthly_campaign_totals(h.ad_facts)
    month = totals.groupBy("report_month").agg(F.sum("cost").alias("month_cost"))
    joined = totals.join(month, "report_month")
    heavy = joined.where(F.col("cost") >= F.col("month_cost") * F.lit(TOP_SHARE).cast("decimal(4,3)"))
    return heavy.where(F.col("month_cost") > 0).select(
        "report_month", "campaign_id", F.col("cost").cast("double").alias("cost_est"))


def approx_daily_campaign_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct campaigns reporting per day and platform."""
    h = FeedHistory(spark, source_dir)
    cmp = h.campaign_dimension.select(F.col("id").alias("campaign_id"), "platform")
    joined = h.ad_facts.join(cmp, "campaign_id", "inner")
    return joined.groupBy("report_date", "platform").agg(
        F.approx_count_distinct("campaign_id", DISTINCT_RSD).cast("double").alias("campaigns_est"))
