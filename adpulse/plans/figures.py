"""Monthly figures kept current by differences, and client reach over days, months and quarters.

The warehouse holds one row per client and day and one per client and month. When a
day's file arrives, possibly again, the day's old sums are taken off the month and
its new ones are added. Only the days that arrived are read, never the whole month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators import distinct
from adpulse.operators.maintenance import Warehouse
from adpulse.plans import marts
from adpulse.plans.history import DAILY_COLS, FeedHistory
from adpulse.session import stored

FIGURES = ["active_clients", "turnover", "conversions"]
_SUMS = ["cost", "conversions", "days"]


def delivered_sums(h: FeedHistory) -> tuple[DataFrame, DataFrame]:
    """Accepted advertising deliveries, and each one's sums per client of the campaigns it reports."""
    deliveries = h.ad_outcomes.where("accepted").select(*DAILY_COLS)
    lines = h.ad_typed.where("loadable").join(F.broadcast(deliveries), DAILY_COLS, "left_semi")
    sums = lines.groupBy(*DAILY_COLS, "campaign_id").agg(
        *[F.sum(f"t_{name}").alias(name) for name in ("cost", "conversions")])
    owners = h.campaign_dimension.select(F.col("id").alias("campaign_id"), "client_id")
    return deliveries, sums.join(owners, "campaign_id").where("client_id is not null").groupBy(*DAILY_COLS, "client_id").agg(
        F.sum("cost").alias("cost"), F.sum("conversions").alias("conversions"))


def apply_deliveries(wh: Warehouse, deliveries: DataFrame, sums: DataFrame, clients: DataFrame) -> None:
    """Bring the monthly figures up to date with new deliveries and log what each one changed.

    Calls follow each other in order of arrival; files that arrived at the same moment
    belong to one call. The log is written first, then the months, then the days, and a
    month knows the last arrival it holds. A call repeated after a stop therefore counts
    nothing twice.
    """
    month = F.trunc("file_date", "month").alias("report_month")
    day = Window.partitionBy("file_date").orderBy("received_at")  # one row per delivered file
    files = stored(deliveries.select(*DAILY_COLS, month, F.lead("received_at").over(day).alias("replaced_at"),
                                     (F.row_number().over(day) == 1).alias("first")))
    days, months = ([value for value, in files.select(c).distinct().collect()] for c in ("file_date", "report_month"))
    if not days:
        return
    sums = stored(sums.join(F.broadcast(files.drop("first")), DAILY_COLS))
    held = stored(wh.read("client_months").where(F.col("report_month").isin(months)))
    old_days = wh.read("client_days").where(F.col("report_date").isin(days)).withColumnRenamed("report_date", "file_date")

    signed = lambda rows, at, sign: rows.select("file_date", F.col(at).alias("received_at"), "report_month", "client_id", *[
        (F.col(c) * sign).alias(c) for c in ("cost", "conversions")], F.lit(sign).alias("days"))
    steps = (signed(sums, "received_at", 1)
             .unionByName(signed(sums.where("replaced_at is not null"), "replaced_at", -1))
             .unionByName(signed(old_days.join(F.broadcast(files.where("first")), "file_date"), "received_at", -1)))
    done = held.groupBy("report_month").agg(F.max("last_arrival").alias("last_arrival"))
    steps = stored(steps.join(F.broadcast(done), "report_month", "left")
                   .where(F.coalesce(F.col("received_at") > F.col("last_arrival"), F.lit(True)))
                   .groupBy(*DAILY_COLS, "report_month", "client_id").agg(*[F.sum(c).alias(c) for c in _SUMS]))

    wh.upsert_partitions("manager_figures", _changes(steps, held, clients))
    current = steps.select("report_month", "client_id", *_SUMS, F.col("received_at").alias("last_arrival")).unionByName(
        held.select("report_month", "client_id", *_SUMS, "last_arrival"))
    totals = current.groupBy("report_month", "client_id").agg(*[F.sum(c).alias(c) for c in _SUMS])
    newest = current.groupBy("report_month").agg(F.max("last_arrival").alias("last_arrival"))
    wh.replace_partitions("client_months", totals.where("days > 0").join(F.broadcast(newest), "report_month"), months)
    wh.replace_partitions("client_days", sums.where("replaced_at is null").withColumnRenamed("file_date", "report_date"), days)
    refresh_marts(wh, months, clients)


def _changes(steps: DataFrame, held: DataFrame, clients: DataFrame) -> DataFrame:
    """All three figures of each manager after each delivery that changed any of them."""
    managers = clients.select(F.col("id").alias("client_id"), "manager")
    before = held.select("report_month", "client_id", F.col("days").alias("held_days"))
    arrivals = Window.partitionBy("report_month", "client_id").orderBy("received_at", "file_date")  # the files of one month
    after = F.coalesce("held_days", F.lit(0)) + F.sum("days").over(arrivals)
    changes = (steps.join(before, ["report_month", "client_id"], "left").withColumn("after", after)
               .withColumn("active", (F.col("after") > 0).cast("int") - (F.col("after") - F.col("days") > 0).cast("int"))
               .join(managers, "client_id").groupBy(*DAILY_COLS, "report_month", "manager")
               .agg(F.sum("active").alias("active"), F.sum("cost").alias("cost"), F.sum("conversions").alias("more")))
    base = held.join(managers, "client_id").groupBy(F.col("report_month").alias("of_month"), F.col("manager").alias("of_manager")).agg(
        F.count("*").alias("held_active"), F.sum("cost").alias("held_cost"), F.sum("conversions").alias("held_conversions"))
    series = Window.partitionBy("report_month", "manager").orderBy("received_at", "file_date")
    total = lambda start, change, name: (F.coalesce(start, F.lit(0)) + F.sum(change).over(series)).alias(name)
    same = (F.col("report_month") == F.col("of_month")) & F.col("manager").eqNullSafe(F.col("of_manager"))
    return changes.join(base, same, "left").select(
        *DAILY_COLS, "report_month", "manager", "active", "cost", "more", total("held_active", "active", "active_clients"),
        total("held_cost", "cost", "turnover"), total("held_conversions", "more", "conversions")
    ).where("active <> 0 or cost <> 0 or more <> 0").drop("active", "cost", "more")


def refresh_marts(wh: Warehouse, months: list, clients: DataFrame) -> None:
    """Replace the months in both monthly marts from the sums per client and month."""
    members = clients.select(F.col("id").alias("client_id"), "name", "industry", "manager")
    joined = wh.read("client_months").where(F.col("report_month").isin(months)).join(members, "client_id")
    wh.replace_partitions("agency_finance", marts.agency_finance_from_joined(joined), months)
    groups, clashes = marts.client_kpi_from_joined(joined)
    wh.replace_partitions("client_kpi", groups.join(clashes, "report_month", "left_anti"), months)


def manager_figures_log(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """How each arriving advertising file changed the monthly figures of the managers."""
    h, wh = FeedHistory(spark, source_dir), warehouse or Warehouse.create(spark, "figures")
    apply_deliveries(wh, *delivered_sums(h), h.client_dimension)
    return wh.read("manager_figures").select("report_month", *DAILY_COLS, "manager", *FIGURES)


# -- reach ---------------------------------------------------------------------

def _daily_reach(h: FeedHistory) -> DataFrame:
    """Clients with facts per day and platform, as bitmaps."""
    owners = h.campaign_dimension.where("client_id is not null").select(F.col("id").alias("campaign_id"), "client_id", "platform")
    rows = h.ad_facts.select("report_date", "campaign_id").join(owners, "campaign_id")
    return stored(distinct.member_bitmaps(rows.join(distinct.numbered(owners, "client_id"), "client_id"), ["report_date", "platform"]))


def platform_client_reach(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Distinct clients advertising on each platform per day and over the last 7, 30 and 90 days."""
    h = FeedHistory(spark, source_dir, warehouse)
    daily, lengths = _daily_reach(h), (1, 7, 30, 90)
    last_day = h.ad_facts.agg(F.max("report_date")).first()[0]
    windows = [distinct.sliding(daily, ["platform"], "report_date", n).select(
        "report_date", "platform", F.lit(n).alias("length"), F.bitmap_count("bits").alias("clients")) for n in lengths]
    found = windows[0].unionAll(windows[1]).unionAll(windows[2]).unionAll(windows[3]).where(F.col("report_date") <= F.lit(last_day))
    return found.groupBy("report_date", "platform").agg(*[
        F.sum(F.when(F.col("length") == n, F.col("clients")).otherwise(0)).alias(f"clients_{n}d") for n in lengths])


def platform_client_periods(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Distinct clients advertising on each platform per month and per quarter, merged from daily bitmaps."""
    daily = _daily_reach(FeedHistory(spark, source_dir, warehouse))
    months = stored(distinct.merged(daily.withColumn("start", F.trunc("report_date", "month")), ["start", "platform"]))
    quarters = distinct.merged(months.withColumn("start", F.trunc("start", "quarter")), ["start", "platform"])
    counted = lambda bitmaps, period: distinct.members(bitmaps, ["start", "platform"]).select(
        F.lit(period).alias("period"), F.col("start").alias("period_start"), "platform", F.col("members").alias("clients"))
    return counted(months, "month").unionAll(counted(quarters, "quarter"))
