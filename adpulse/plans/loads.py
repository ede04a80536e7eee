"""Loading the daily files into the typed facts, and reports on the loaded facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.keys import fact_key_id
from adpulse.functions.parsing import parse_iso_date
from adpulse.operators.facts import AD_MEASURES
from adpulse.operators.maintenance import Warehouse
from adpulse.operators.quality import assert_unique
from adpulse.plans import marts
from adpulse.plans.dimensions import campaign_dimension_sync, client_dimension_sync, rejected_of
from adpulse.plans.history import FeedHistory
from adpulse.session import new_work_dir, stored
from adpulse.sources.csv_io import read_csv_dir, write_csv_by_day

AD_FACT_COLS = ["report_date", "campaign_id", "impressions", "clicks", "cost", "conversions"]
SITE_FACT_COLS = ["check_date", "client_id", "load_time_ms", "uptime_pct", "server_errors"]


def _all_days(outcomes: DataFrame) -> list:
    """Days that received any delivery; each is replaced, possibly by no rows."""
    return [r[0] for r in outcomes.select("file_date").distinct().collect()]


def ad_fact_history(spark: SparkSession, source_dir: str,
                    warehouse: Warehouse | None = None, history: FeedHistory | None = None) -> DataFrame:
    """Load every day's advertising file, keeping the last accepted delivery of each day.

    Rejected deliveries are logged and change nothing; every day with a
    delivery is replaced whole, by zero rows when none was accepted.
    """
    h = history or FeedHistory(spark, source_dir)
    wh = warehouse or Warehouse.create(spark, "ad-facts")
    ids = h.ad_facts.select(fact_key_id("report_date", "campaign_id").alias("id"))
    assert_unique(ids.where(F.col("id") < 0), ["id"], "hashed fact_advertising ids")
    wh.append("rejected_deliveries", rejected_of(h.ad_outcomes, "ad_stat_feed", "file_date"))
    wh.replace_partitions("fact_advertising", h.ad_facts, _all_days(h.ad_outcomes))
    return wh.read("fact_advertising").select(*AD_FACT_COLS)


def site_fact_history(spark: SparkSession, source_dir: str,
                      warehouse: Warehouse | None = None, history: FeedHistory | None = None) -> DataFrame:
    """Load every day's site monitoring file, keeping the last accepted delivery of each day."""
    h = history or FeedHistory(spark, source_dir)
    wh = warehouse or Warehouse.create(spark, "site-facts")
    wh.append("rejected_deliveries", rejected_of(h.site_outcomes, "site_check_feed", "file_date"))
    wh.replace_partitions("fact_site_health", h.site_facts, _all_days(h.site_outcomes))
    return wh.read("fact_site_health").select(*SITE_FACT_COLS)


def loaded_warehouse(spark: SparkSession, source_dir: str, label: str, history: FeedHistory | None = None) -> Warehouse:
    """A new warehouse holding both dimensions and both facts as all deliveries leave them."""
    wh, h = Warehouse.create(spark, label), history or FeedHistory(spark, source_dir)
    for load in (client_dimension_sync, campaign_dimension_sync, ad_fact_history, site_fact_history):
        load(spark, source_dir, warehouse=wh, history=h)
    return wh


def fact_surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stable 64-bit id for every advertising fact row, from its natural key alone."""
    h = FeedHistory(spark, source_dir)
    return h.ad_facts.select("report_date", "campaign_id",
                             fact_key_id("report_date", "campaign_id").alias("id"))


def daily_csv_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each fact day as a dated CSV output with a header, then read every output back."""
    h = FeedHistory(spark, source_dir)
    target = out_dir or new_work_dir(spark, "csv-export")
    text = h.ad_facts.select(
        F.date_format("report_date", "yyyy-MM-dd").alias("date"),
        F.col("campaign_id"),
        *[F.col(c).cast("string").alias(c) for c in ("impressions", "clicks", "cost",
                                                       "conversions")])
    write_csv_by_day(text, target, "date")
    return read_csv_dir(spark, target, ["date", "campaign_id", "impressions", "clicks", "cost",
                                        "conversions"])


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cost totals of the fact, the joined fact and both monthly marts, side by side."""
    h = FeedHistory(spark, source_dir)
    facts = stored(h.ad_facts)  # read for each of the four sums
    totals = marts.monthly_campaign_totals(facts)
    fact_cost = totals.groupBy("report_month").agg(F.sum("cost").alias("fact_cost"))
    joined = marts.with_clients(totals, h.campaign_dimension, h.client_dimension, [])
    joined_cost = joined.groupBy("report_month").agg(F.sum("cost").alias("joined_cost"))
    kpi = marts.client_kpi(facts, h.campaign_dimension, h.client_dimension) \
        .groupBy("report_month").agg(F.sum("total_spend").alias("kpi_spend"))
    fin = marts.agency_finance(facts, h.campaign_dimension, h.client_dimension) \
        .groupBy("report_month").agg(F.sum("turnover").alias("finance_turnover"))
    out = (fact_cost.join(joined_cost, "report_month", "left")
           .join(kpi, "report_month", "left").join(fin, "report_month", "left"))
    return out.select("report_month", *[F.col(c).cast("decimal(18,2)").alias(c) for c in
                                        ("fact_cost", "joined_cost", "kpi_spend",
                                         "finance_turnover")])


def late_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare advertising lines delivered in a later day's file with the facts of their own day."""
    h = FeedHistory(spark, source_dir)
    lines = h.ad_lines.withColumn("report_date", parse_iso_date("date"))
    late = lines.where(F.col("report_date") < F.col("file_date"))
    members = h.campaign_first_seen.select(F.col("id").alias("campaign_id"), "first_seen")
    late = late.join(members, "campaign_id", "inner").where(
        F.col("first_seen") <= F.col("report_date"))
    facts = h.ad_facts.select("report_date", "campaign_id",
                              *[F.col(c).alias(f"f_{c}") for c in AD_MEASURES],
                              F.lit(True).alias("has_fact"))
    cmp = late.join(facts, ["report_date", "campaign_id"], "left")
    same = None
    for name, parse in AD_MEASURES.items():
        test = F.coalesce(parse(F.col(name)) == F.col(f"f_{name}"), F.lit(False))
        same = test if same is None else same & test
    state = (F.when(F.col("has_fact").isNull(), F.lit("no_fact"))
              .when(same, F.lit("same")).otherwise(F.lit("differs")))
    return cmp.select("file_date", "received_at", "report_date", "campaign_id",
                      state.alias("state"))


def restated_ad_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each later accepted delivery of a day's advertising file changed against the one before it."""
    h = FeedHistory(spark, source_dir)
    day = Window.partitionBy("file_date").orderBy("received_at")  # one row per delivered file
    accepted = h.ad_outcomes.where("accepted").select(
        "file_date", "received_at", F.lag("received_at").over(day).alias("before"),
        F.lead("received_at").over(day).alias("after")).where("before is not null or after is not null")
    lines = h.ad_marked.where("loadable").join(F.broadcast(accepted), ["file_date", "received_at"]).select(
        "file_date", "received_at", "before", "after", "campaign_id",
        F.struct(*[F.col(f"t_{name}").alias(name) for name in AD_MEASURES]).alias("new"))
    key = ["file_date", "received_at", "campaign_id"]
    new = lines.where("before is not null").select(*key, "new")
    old = lines.where("after is not null").select(
        "file_date", F.col("after").alias("received_at"), "campaign_id", F.col("new").alias("old"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
               .otherwise("changed"))
    return new.join(old, key, "full").where(~F.col("new").eqNullSafe(F.col("old"))).select(
        *key, change.alias("change"), F.col("old.cost").alias("old_cost"), F.col("new.cost").alias("new_cost"),
        F.col("old.conversions").alias("old_conversions"), F.col("new.conversions").alias("new_conversions"))
