"""Analytical reports over the advertising and site facts.

Every report starts from the typed facts and the final dimensions of
``FeedHistory``. Facts are reduced to (period, campaign) or (period, client)
before they meet a dimension, rankings use ``rank()`` windows whose filter
Spark pushes below the shuffle as a partial per-partition limit, and windows
are only ever partitioned by a campaign, client, website or platform series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.rounding import half_away_div, mean_decimal_rounded, ratio_rounded, to_money
from adpulse.operators.maintenance import Warehouse
from adpulse.operators.ratios import ratio_means
from adpulse.plans import marts
from adpulse.plans.history import FeedHistory
from adpulse.session import stored


def _campaign_attrs(h: FeedHistory, *cols: str) -> DataFrame:
    return h.campaign_dimension.select(F.col("id").alias("campaign_id"), *cols)


def platform_stats_monthly(spark: SparkSession, source_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Per month and platform: row-ratio means of CTR and CPC, clicks, cost and campaigns."""
    h = FeedHistory(spark, source_dir, warehouse)
    facts = h.ad_facts.withColumn("report_month", F.trunc("report_date", "month"))
    joined = facts.join(_campaign_attrs(h, "platform"), "campaign_id", "inner")
    means = ratio_means(joined, ["report_month", "platform"], marts.AD_RATIOS, clicks="clicks", cost="cost")
    reporting = joined.groupBy(F.col("report_month").alias("month"), F.col("platform").alias("of")).agg(
        F.count_distinct("campaign_id").alias("campaigns"))
    return means.join(reporting, (F.col("report_month") == F.col("month")) & F.col("platform").eqNullSafe(F.col("of"))).select(
        "report_month", "platform", "avg_ctr", "avg_cpc", F.col("clicks").cast("long").alias("clicks"),
        F.col("cost").cast("decimal(18,2)").alias("cost"), "campaigns")


def _client_month_totals(h: FeedHistory, client_cols: list[str]) -> DataFrame:
    totals = marts.monthly_campaign_totals(h.ad_facts)
    return marts.with_clients(totals, h.campaign_dimension, h.client_dimension, client_cols)


def industry_kpi_rollup(spark: SparkSession, source_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Spend, conversions, cost per lead and clients by month and industry, with subtotals."""
    h = FeedHistory(spark, source_dir, warehouse)
    joined = _client_month_totals(h, ["industry"])
    g = joined.rollup("report_month", "industry").agg(
        F.sum("cost").alias("spend"), F.sum("conversions").alias("conv"),
        F.count_distinct("client_id").alias("clients"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, F.lit("industry"))
              .when(F.col("gid") == 1, F.lit("month")).otherwise(F.lit("all")))
    return g.select(level.alias("rollup_level"), "report_month", "industry",
                    F.col("spend").cast("decimal(18,2)").alias("total_spend"),
                    F.col("conv").cast("long").alias("total_conversions"),
                    ratio_rounded("spend", "conv").alias("cpl"),
                    F.col("clients").cast("long").alias("clients"))


def manager_commission_totals(spark: SparkSession, source_dir: str,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Per manager over all months: turnover, sum of monthly commissions, months and clients."""
    h = FeedHistory(spark, source_dir, warehouse)
    fin = marts.agency_finance(h.ad_facts, h.campaign_dimension, h.client_dimension)
    per_mgr = fin.groupBy("manager").agg(
        F.sum("turnover").cast("decimal(18,2)").alias("turnover"),
        F.sum("commission").cast("decimal(18,2)").alias("commission"),
        F.count(F.lit(1)).cast("int").alias("months"))
    clients = (_client_month_totals(h, ["manager"]).groupBy("manager")
               .agg(F.count_distinct("client_id").alias("clients")))
    return per_mgr.join(clients, per_mgr["manager"].eqNullSafe(clients["manager"]), "left") \
        .select(per_mgr["manager"], "turnover", "commission", "months",
                F.col("clients").cast("long").alias("clients"))


def top_clients_by_spend(spark: SparkSession, source_dir: str, top: int = 10,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """The ``top`` highest-spending client ids of each month, ties at the cut included."""
    h = FeedHistory(spark, source_dir, warehouse)
    per_client = (_client_month_totals(h, ["name"]).groupBy("report_month", "client_id")
                  .agg(F.sum("cost").alias("spend"), F.first("name").alias("name")))
    w = Window.partitionBy("report_month").orderBy(F.desc("spend"))
    ranked = per_client.withColumn("spend_rank", F.rank().over(w)).where(
        F.col("spend_rank") <= top)
    return ranked.select("report_month", "client_id", "name",
                         F.col("spend").cast("decimal(18,2)").alias("spend"),
                         F.col("spend_rank").cast("int"))


def top_campaigns_by_cpl(spark: SparkSession, source_dir: str, top: int = 5,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """The ``top`` campaigns with the lowest cost per lead per platform and month, ties included."""
    h = FeedHistory(spark, source_dir, warehouse)
    totals = marts.monthly_campaign_totals(h.ad_facts).where(F.col("conversions") > 0)
    joined = totals.join(_campaign_attrs(h, "platform"), "campaign_id", "inner")
    exact = (F.col("cost").cast("decimal(38,18)")
             / F.col("conversions").cast("decimal(10,0)"))
    ranked = joined.withColumn("exact_cpl", exact)
    w = Window.partitionBy("report_month", "platform").orderBy("exact_cpl")
    ranked = ranked.withColumn("cpl_rank", F.rank().over(w)).where(F.col("cpl_rank") <= top)
    return ranked.select("report_month", "platform", "campaign_id",
                         F.col("cost").cast("decimal(18,2)").alias("cost"),
                         F.col("conversions").cast("long").alias("conversions"),
                         F.col("exact_cpl").cast("decimal(18,2)").alias("cpl"),
                         F.col("cpl_rank").cast("int"))


def client_spend_running_total(spark: SparkSession, source_dir: str,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Daily spend of each client with its month-to-date running total."""
    h = FeedHistory(spark, source_dir, warehouse)
    joined = h.ad_facts.join(_campaign_attrs(h, "client_id"), "campaign_id", "inner") \
        .where(F.col("client_id").isNotNull())
    daily = joined.groupBy("client_id", "report_date").agg(F.sum("cost").alias("day_spend"))
    w = (Window.partitionBy("client_id", F.trunc("report_date", "month"))
         .orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("client_id", "report_date",
                        F.col("day_spend").cast("decimal(18,2)").alias("day_spend"),
                        F.sum("day_spend").over(w).cast("decimal(18,2)").alias("month_to_date"))


def campaign_lifetime_totals(spark: SparkSession, source_dir: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Lifetime totals of every campaign with facts, and its overall click-through rate."""
    h = FeedHistory(spark, source_dir, warehouse)
    g = h.ad_facts.groupBy("campaign_id").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        F.count_distinct("report_date").cast("int").alias("active_days"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("cost").cast("decimal(18,2)").alias("cost"),
        F.sum("conversions").cast("long").alias("conversions"))
    ctr = F.try_divide(F.col("clicks").cast("decimal(20,0)") * F.lit(100),
                       F.nullif(F.col("impressions"), F.lit(0)).cast("decimal(20,0)"))
    return g.withColumn("ctr_pct", ctr.cast("decimal(10,2)"))


def platform_type_share(spark: SparkSession, source_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Share of each month's advertising cost by platform and campaign type."""
    h = FeedHistory(spark, source_dir, warehouse)
    totals = marts.monthly_campaign_totals(h.ad_facts)
    joined = totals.join(_campaign_attrs(h, "platform", "type"), "campaign_id", "inner")
    g = joined.groupBy("report_month", "platform", "type").agg(F.sum("cost").alias("cost"))
    month_total = F.sum("cost").over(Window.partitionBy("report_month"))
    share = ratio_rounded("cost", month_total, 5, 2, factor=100)
    return g.select("report_month", "platform", "type",
                    F.col("cost").cast("decimal(18,2)").alias("cost"),
                    share.alias("share_pct"))


def zero_conversion_spend(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Per client and month: campaigns that spent money without a conversion, and their cost."""
    h = FeedHistory(spark, source_dir, warehouse)
    totals = marts.monthly_campaign_totals(h.ad_facts).where(
        (F.col("cost") > 0) & (F.col("conversions") == 0))
    joined = totals.join(_campaign_attrs(h, "client_id"), "campaign_id", "inner") \
        .where(F.col("client_id").isNotNull())
    return joined.groupBy("report_month", "client_id").agg(
        F.count(F.lit(1)).cast("long").alias("campaigns"),
        F.sum("cost").cast("decimal(18,2)").alias("cost"))


def inactive_member_activity(spark: SparkSession, source_dir: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Facts of inactive campaigns, or of active campaigns of inactive clients, per month."""
    h = FeedHistory(spark, source_dir, warehouse)
    totals = marts.monthly_campaign_totals(h.ad_facts)
    cmp = h.campaign_dimension.select(F.col("id").alias("campaign_id"), "client_id",
                                      F.col("is_active").alias("campaign_active"))
    cl = h.client_dimension.select(F.col("id").alias("client_id"),
                                   F.col("is_active").alias("client_active"))
    joined = totals.join(cmp, "campaign_id", "inner").join(cl, "client_id", "left")
    kind = (F.when(~F.col("campaign_active"), F.lit("inactive_campaign"))
             .when(~F.col("client_active"), F.lit("inactive_client")))
    tagged = joined.withColumn("kind", kind).where(F.col("kind").isNotNull())
    return tagged.groupBy("report_month", "kind").agg(
        F.sum("fact_rows").cast("long").alias("fact_rows"),
        F.sum("cost").cast("decimal(18,2)").alias("cost"),
        F.count_distinct("campaign_id").cast("long").alias("campaigns"))


def _site_mart(h: FeedHistory) -> DataFrame:
    return marts.site_reliability(h.site_facts, h.client_dimension)


def site_incident_streaks(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Runs of consecutive days on which a website's daily status was PROBLEM."""
    h = FeedHistory(spark, source_dir, warehouse)
    problems = _site_mart(h).where(F.col("status") == "PROBLEM")
    w = Window.partitionBy("website").orderBy("check_date")
    island = F.date_sub(F.col("check_date"), F.row_number().over(w).cast("int"))
    grouped = problems.withColumn("island", island)
    g = grouped.groupBy("website", "island").agg(
        F.min("check_date").alias("start_date"), F.max("check_date").alias("end_date"),
        F.sum("total_errors").cast("long").alias("total_errors"))
    return g.select("website", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
                    "total_errors")


def site_monthly_health(spark: SparkSession, source_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Per month and website: checks, mean uptime, mean load time, problem days and errors."""
    h = FeedHistory(spark, source_dir, warehouse)
    cl = h.client_dimension.select(F.col("id").alias("client_id"), "website")
    rows = h.site_facts.join(cl, "client_id", "inner").withColumn(
        "report_month", F.trunc("check_date", "month"))
    daily = rows.groupBy("report_month", "website", "check_date").agg(
        F.count(F.lit(1)).alias("checks"),
        F.sum((F.col("uptime_pct") * F.lit(100)).cast("decimal(38,0)")).alias("uptime_units"),
        F.count("uptime_pct").alias("uptime_n"),
        F.sum("load_time_ms").alias("load_sum"), F.count("load_time_ms").alias("load_n"),
        F.sum("server_errors").alias("errors"))
    g = daily.groupBy("report_month", "website").agg(
        F.sum("checks").cast("long").alias("checks"),
        F.sum("uptime_units").alias("uptime_units"), F.sum("uptime_n").alias("uptime_n"),
        F.sum("load_sum").alias("load_sum"), F.sum("load_n").alias("load_n"),
        F.sum((F.col("errors") > 0).cast("int")).cast("int").alias("problem_days"),
        F.sum("errors").cast("long").alias("total_errors"))
    return g.select("report_month", "website", "checks",
                    (half_away_div("uptime_units", "uptime_n") / F.lit(100))
                    .cast("decimal(5,2)").alias("avg_uptime"),
                    half_away_div("load_sum", "load_n").cast("int").alias("avg_load_time"),
                    "problem_days", "total_errors")


def platform_ctr_trailing_week(spark: SparkSession, source_dir: str,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Seven-day trailing mean of each platform's daily click-through rate."""
    h = FeedHistory(spark, source_dir, warehouse)
    daily = marts.platform_stats(h.ad_facts, h.campaign_dimension)
    day_no = F.datediff("report_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("platform").orderBy(day_no).rangeBetween(-6, 0)
    units = F.sum((F.col("avg_ctr") * F.lit(100)).cast("decimal(38,0)")).over(w)
    n = F.count("avg_ctr").over(w)
    return daily.select("platform", "report_date",
                        (half_away_div(units, n) / F.lit(100)).cast("decimal(10,2)")
                        .alias("trailing_ctr"),
                        n.cast("int").alias("days_used"))


def client_platform_mix(spark: SparkSession, source_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Each client's whole-period spend split by platform, with shares."""
    h = FeedHistory(spark, source_dir, warehouse)
    totals = marts.monthly_campaign_totals(h.ad_facts)
    joined = totals.join(_campaign_attrs(h, "client_id", "platform"), "campaign_id", "inner") \
        .where(F.col("client_id").isNotNull())
    g = joined.groupBy("client_id", "platform").agg(F.sum("cost").alias("cost"))
    client_total = F.sum("cost").over(Window.partitionBy("client_id"))
    share = ratio_rounded("cost", client_total, 5, 2, factor=100)
    return g.select("client_id", "platform", F.col("cost").cast("decimal(18,2)").alias("cost"),
                    share.alias("share_pct"))


def site_uptime_sla(spark: SparkSession, source_dir: str, target: str = "99.90",
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Per month and manager: website checks, and the share of them strictly below the uptime target."""
    h = FeedHistory(spark, source_dir, warehouse)
    below = F.col("uptime_pct") < F.lit(target).cast("decimal(5,2)")
    per_client = h.site_facts.groupBy("client_id", F.trunc("check_date", "month").alias("report_month")).agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(below).alias("below_target"))
    managers = h.client_dimension.select(F.col("id").alias("client_id"), "manager")
    totals = per_client.join(managers, "client_id").groupBy("report_month", "manager").agg(
        F.sum("checks").alias("checks"), F.sum("below_target").alias("below_target"))
    return totals.withColumn("below_pct", ratio_rounded("below_target", "checks", 5, 2, factor=100))


def campaign_pacing(spark: SparkSession, source_dir: str,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Each campaign's spend so far in the month against a straight line to its spend of the whole month."""
    month = Window.partitionBy("campaign_id", F.trunc("report_date", "month"))
    so_far = month.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = FeedHistory(spark, source_dir, warehouse).ad_facts.select(
        "campaign_id", "report_date", to_money(F.sum("cost").over(so_far)).alias("month_to_date"),
        F.sum("cost").over(month).alias("whole"))
    due = F.col("whole").cast("decimal(28,2)") * F.day("report_date").cast("decimal(2,0)")
    paced = days.withColumn("pace", ratio_rounded(due, F.day(F.last_day("report_date"))))
    return paced.select("campaign_id", "report_date", "month_to_date", "pace",
                        to_money(F.col("month_to_date") - F.col("pace")).alias("ahead"))


def client_monthly_report(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Per month and client: spend, leads and platforms beside uptime, and the money spent on problem days.

    Facts are first reduced to client, day and platform, so both sides of the
    join on client and day hold one row per pair even for the busiest client.
    The reduced facts are stored, since days and platforms are both summed from them.
    """
    h = FeedHistory(spark, source_dir, warehouse)
    ads = stored(h.ad_facts.join(_campaign_attrs(h, "client_id", "platform"), "campaign_id").groupBy(
        "client_id", F.col("report_date").alias("day"), "platform").agg(
        F.sum("cost").alias("cost"), F.sum("conversions").alias("conversions")))
    sites = h.site_facts.select("client_id", F.col("check_date").alias("day"), "uptime_pct",
                                (F.col("server_errors") > 0).alias("problem"))
    month = F.trunc("day", "month").alias("report_month")
    days = ads.groupBy("client_id", "day").agg(F.sum("cost").alias("cost"),
                                               F.sum("conversions").alias("conversions"))
    totals = days.join(sites, ["client_id", "day"], "full").groupBy("client_id", month).agg(
        F.sum("cost").alias("spend"), F.sum("conversions").alias("conversions"),
        mean_decimal_rounded("uptime_pct", 5).alias("avg_uptime"),
        F.count_if("problem").cast("int").alias("problem_days"),
        F.sum(F.when(F.col("problem"), F.col("cost"))).alias("problem_spend"))
    per_platform = ads.groupBy("client_id", month, "platform").agg(to_money(F.sum("cost")).alias("spend"))
    order = F.struct((-F.col("spend")).alias("rank"), F.col("platform").isNull().alias("unnamed"),
                     "platform", "spend")
    platforms = per_platform.groupBy("client_id", "report_month").agg(F.transform(
        F.sort_array(F.collect_list(order)), lambda p: F.struct(p["platform"].alias("platform"),
                                                                p["spend"].alias("spend"))).alias("platforms"))
    names = h.client_dimension.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    zero = F.lit(0)
    return totals.join(platforms, ["client_id", "report_month"], "left").join(names, "client_id").select(
        "report_month", "client_id", "client_name", to_money(F.coalesce("spend", zero)).alias("spend"),
        F.coalesce("conversions", zero).cast("long").alias("conversions"),
        ratio_rounded("spend", "conversions").alias("cpl"),
        F.coalesce("platforms", F.array().cast("array<struct<platform:string,spend:decimal(18,2)>>"))
        .alias("platforms"),
        "avg_uptime", "problem_days", to_money(F.coalesce("problem_spend", zero)).alias("problem_spend"))


def manager_handover_finance(spark: SparkSession, source_dir: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly turnover by the manager who held the client on the day, beside turnover by its final manager.

    Before a client was first stored, its first stored manager counts.
    """
    h = FeedHistory(spark, source_dir, warehouse)
    days = h.ad_facts.join(_campaign_attrs(h, "client_id"), "campaign_id").groupBy(
        "client_id", "report_date").agg(F.sum("cost").alias("cost"))
    final = h.client_dimension.select(F.col("id").alias("client_id"), F.col("manager").alias("final"))
    first = h.client_rows.groupBy(F.col("id").alias("client_id")).agg(
        F.min_by("manager", "seq").alias("first"))
    spans = h.client_intervals.select(F.col("id").alias("held"), "valid_from", "valid_to", "manager")
    on_day = ((F.col("client_id") == F.col("held")) & (F.col("valid_from") <= F.col("report_date"))
              & (F.col("valid_to").isNull() | (F.col("report_date") < F.col("valid_to"))))
    held = days.join(final, "client_id").join(first, "client_id").join(spans, on_day, "left")
    of_day = F.when(F.col("held").isNull(), F.col("first")).otherwise(F.col("manager"))
    none = F.lit(0).cast("decimal(28,2)")
    credits = held.select(F.trunc("report_date", "month").alias("report_month"), F.inline(F.array(
        F.struct(of_day.alias("manager"), F.col("cost").alias("day"), none.alias("mart")),
        F.struct(F.col("final").alias("manager"), none.alias("day"), F.col("cost").alias("mart")))))
    return credits.groupBy("report_month", "manager").agg(
        to_money(F.sum("day")).alias("day_turnover"),
        to_money(F.sum("day") * F.lit(marts.COMMISSION_RATE).cast("decimal(3,2)")).alias("day_commission"),
        to_money(F.sum("mart")).alias("mart_turnover"))


def incident_conversion_loss(spark: SparkSession, source_dir: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Per client: conversions on days its site had errors, beside those its campaigns' other days lead to expect.

    A campaign is expected to convert clicks as it does on days without errors. One that never had
    clicks on such days, or no problem day, tells nothing and is left out.
    """
    h = FeedHistory(spark, source_dir, warehouse)
    sites = h.site_facts.select("client_id", F.col("check_date").alias("report_date"),
                                (F.col("server_errors") > 0).alias("problem"))
    days = h.ad_facts.join(_campaign_attrs(h, "client_id"), "campaign_id").join(sites, ["client_id", "report_date"])

    def total(measure: str, problem: bool) -> Column:
        return F.sum(F.when(F.col("problem") == F.lit(problem), F.col(measure)).otherwise(0))

    campaigns = days.groupBy("client_id", "campaign_id").agg(
        F.count_if("problem").alias("problem_days"), total("clicks", True).alias("clicks"),
        total("conversions", True).alias("conversions"), total("clicks", False).alias("clean_clicks"),
        total("conversions", False).alias("clean_conversions")).where("problem_days > 0 AND clean_clicks > 0")
    expected = F.col("clicks").cast("double") * F.col("clean_conversions") / F.col("clean_clicks")
    return campaigns.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"), F.sum(expected).alias("expected_conversions"))
