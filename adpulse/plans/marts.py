"""Reporting marts over the typed facts and the dimensions.

Pure functions take fact and dimension DataFrames and return a mart; the
``*_job`` wrappers build them from the feeds, write the mart the way the
warehouse stores it (daily marts partitioned by day, monthly marts by month)
and return what was written.

Facts are pre-aggregated to (period, campaign) or (day, client) before any
dimension join, so the joins see one row per campaign and period instead of
one per line, and the hot client that owns a tenth of all campaigns reaches the
join already combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.rounding import mean_int_rounded, ratio_rounded, to_money
from adpulse.operators.maintenance import Warehouse
from adpulse.operators.ratios import Ratio, ratio_means
from adpulse.plans.history import FeedHistory

PLATFORM_STATS_COLS = ["report_date", "platform", "avg_ctr", "avg_cpc", "clicks"]
SITE_RELIABILITY_COLS = ["check_date", "website", "avg_load_time", "total_errors", "status"]
CLIENT_KPI_COLS = ["report_month", "client_name", "industry", "total_spend",
                   "total_conversions", "cpl"]
AGENCY_FINANCE_COLS = ["report_month", "manager", "active_clients", "turnover", "commission"]

#: Share of turnover the agency keeps as commission.
COMMISSION_RATE = "0.10"


#: Click-through rate in percent and cost per click of one row.
AD_RATIOS = {"avg_ctr": Ratio("clicks", "impressions", 100), "avg_cpc": Ratio("cost", "clicks")}


def platform_stats(ad_facts: DataFrame, campaigns: DataFrame,
                   period_col: str = "report_date") -> DataFrame:
    """Per day and platform: 100 x mean(clicks/impressions), mean(cost/clicks), sum(clicks).

    Means of row ratios: rows with a zero denominator are skipped, and a
    group with none left gives null. Each mean is rounded once.
    """
    cmp = campaigns.select(F.col("id").alias("campaign_id"), "platform")
    joined = ad_facts.join(cmp, "campaign_id", "inner")
    return (ratio_means(joined, [period_col, "platform"], AD_RATIOS, clicks="clicks")
            .withColumn("clicks", F.col("clicks").cast("int")))


def site_reliability(site_facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Per day and website: rounded mean load time, total errors and status."""
    cl = clients.select(F.col("id").alias("client_id"), "website")
    joined = site_facts.join(cl, "client_id", "inner")
    total = F.sum("server_errors")
    return joined.groupBy("check_date", "website").agg(
        mean_int_rounded("load_time_ms").alias("avg_load_time"),
        total.cast("int").alias("total_errors"),
        F.when(total > 0, F.lit("PROBLEM")).otherwise(F.lit("OK")).alias("status"))


def monthly_campaign_totals(ad_facts: DataFrame, *more: F.Column) -> DataFrame:
    """Facts reduced to one row per (report_month, campaign_id), with ``more`` aggregates if given."""
    return (ad_facts.withColumn("report_month", F.trunc("report_date", "month"))
                    .groupBy("report_month", "campaign_id")
                    .agg(F.sum("cost").alias("cost"),
                         F.sum("conversions").alias("conversions"),
                         F.count(F.lit(1)).alias("fact_rows"), *more))


def with_clients(totals: DataFrame, campaigns: DataFrame, clients: DataFrame,
                 client_cols: list[str]) -> DataFrame:
    """Campaign totals joined to their campaign and its client (inner joins)."""
    cmp = campaigns.select(F.col("id").alias("campaign_id"), "client_id")
    cl = clients.select(F.col("id").alias("client_id"), *client_cols)
    return totals.join(cmp, "campaign_id", "inner").join(cl, "client_id", "inner")


def client_kpi_from_joined(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Client mart groups and their conflicting months from month totals joined to clients."""
    g = joined.groupBy("report_month", F.col("name").alias("client_name"), "industry").agg(
        F.sum("cost").alias("spend"), F.sum("conversions").alias("conv"))
    groups = g.select("report_month", "client_name", "industry",
                      to_money("spend").alias("total_spend"),
                      F.col("conv").cast("int").alias("total_conversions"),
                      ratio_rounded("spend", "conv").alias("cpl"))
    return groups, _kpi_conflict_months(groups)


def agency_finance_from_joined(joined: DataFrame) -> DataFrame:
    """Agency mart from month totals joined to clients."""
    g = joined.groupBy("report_month", "manager").agg(
        F.count_distinct("client_id").alias("active_clients"),
        F.sum("cost").alias("turnover"))
    return g.select("report_month", "manager",
                    F.col("active_clients").cast("int").alias("active_clients"),
                    to_money("turnover").alias("turnover"),
                    to_money(F.col("turnover") * F.lit(COMMISSION_RATE).cast("decimal(3,2)"))
                    .alias("commission"))


def client_kpi(ad_facts: DataFrame, campaigns: DataFrame, clients: DataFrame) -> DataFrame:
    """Per month and client name: spend, conversions, cost per lead.

    Namesakes merge. A month in which one name carries two industries (null
    counting as one) is rejected and contributes no rows; see
    :func:`client_kpi_conflicts`.
    """
    groups = _kpi_groups(ad_facts, campaigns, clients)
    conflicts = _kpi_conflict_months(groups)
    good = groups.join(conflicts, "report_month", "left_anti")
    return good.select(*CLIENT_KPI_COLS)


def _kpi_groups(ad_facts, campaigns, clients) -> DataFrame:
    joined = with_clients(monthly_campaign_totals(ad_facts), campaigns, clients,
                          ["name", "industry"])
    return client_kpi_from_joined(joined)[0]


def _kpi_conflict_months(groups: DataFrame) -> DataFrame:
    per_name = groups.groupBy("report_month", "client_name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.where("n > 1").select("report_month").distinct()


def client_kpi_conflicts(ad_facts, campaigns, clients) -> DataFrame:
    """Months whose client mart would repeat a key (a name with two industries)."""
    return _kpi_conflict_months(_kpi_groups(ad_facts, campaigns, clients))


def agency_finance(ad_facts: DataFrame, campaigns: DataFrame, clients: DataFrame) -> DataFrame:
    """Per month and manager: clients with facts, turnover and commission."""
    joined = with_clients(monthly_campaign_totals(ad_facts), campaigns, clients, ["manager"])
    return agency_finance_from_joined(joined)


# -- jobs over the feeds ---------------------------------------------------------

def _store(spark: SparkSession, df: DataFrame, table: str, warehouse: Warehouse | None,
           replace: str) -> DataFrame:
    wh = warehouse or Warehouse.create(spark, "marts")
    return wh.write_whole(table, df, replace=replace)


def platform_stats_job(spark: SparkSession, source_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Daily platform mart over every loaded day, stored partitioned by day."""
    h = FeedHistory(spark, source_dir)
    mart = platform_stats(h.ad_facts, h.campaign_dimension).select(*PLATFORM_STATS_COLS)
    return _store(spark, mart, "platform_stats", warehouse, "upsert")


def site_reliability_job(spark: SparkSession, source_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Daily site mart over every loaded day, stored partitioned by day."""
    h = FeedHistory(spark, source_dir)
    mart = site_reliability(h.site_facts, h.client_dimension).select(*SITE_RELIABILITY_COLS)
    return _store(spark, mart, "site_reliability", warehouse, "upsert")


def client_kpi_job(spark: SparkSession, source_dir: str,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly client mart, each month replaced whole; rejected months hold no rows."""
    h = FeedHistory(spark, source_dir)
    mart = client_kpi(h.ad_facts, h.campaign_dimension, h.client_dimension)
    return _store(spark, mart, "client_kpi", warehouse, "replace")


def agency_finance_job(spark: SparkSession, source_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly agency mart, each month replaced whole."""
    h = FeedHistory(spark, source_dir)
    mart = agency_finance(h.ad_facts, h.campaign_dimension, h.client_dimension)
    return _store(spark, mart.select(*AGENCY_FINANCE_COLS), "agency_finance", warehouse, "replace")
