"""Campaign-level jobs: the seeded daily sample, trimmed cost per lead and mart reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import snapshots as snap
from adpulse.operators.facts import AD_MEASURES
from adpulse.operators.iterative import iterative_trim
from adpulse.operators.maintenance import Warehouse
from adpulse.operators.ratios import Ratio, ratio_means
from adpulse.operators.sampling import exact_sample
from adpulse.plans import marts
from adpulse.plans.daily import FIRST_RUN, LAST_RUN, run_days
from adpulse.plans.history import FeedHistory

#: Fraction of the campaign dimension sampled each run date.
SAMPLE_FRACTION_TENTHS = 8


def exact_campaign_sample(spark: SparkSession, source_dir: str, start=FIRST_RUN,
                          end=LAST_RUN) -> DataFrame:
    """Exactly 80% of the campaigns known on each run date, seeded by that date.

    A run date's population is the campaign dimension as of that date
    (active or not); the sample size is round(0.8 n), and 0.8 n never falls
    on a half, so rounding mode does not matter.
    """
    h = FeedHistory(spark, source_dir)
    first_day, last_day = (F.lit(day).cast("date") for day in (start, end))
    run_dates = F.explode(F.sequence(F.greatest("first_seen", first_day), last_day, F.expr("INTERVAL 1 DAY"))).alias("run_date")
    known = h.campaign_first_seen.where(F.col("first_seen") <= last_day)
    sizes = (known.groupBy("first_seen").agg(F.count(F.lit(1)).alias("n")).select("n", run_dates)
             .groupBy("run_date").agg(F.sum("n").alias("n")).select(
                 "run_date", F.floor((F.col("n") * SAMPLE_FRACTION_TENTHS * 2 + 10) / 20).cast("long").alias("m")))
    # A campaign becomes a row for each run date, so the short list is spread over all cores first.
    days = F.array(*[F.struct(F.lit(day).alias("run_date"), F.lit(str(day)).alias("seed")) for day in run_days(start, end)])
    spans = (known.repartition(4 * spark.sparkContext.defaultParallelism)
             .select(F.col("id").alias("campaign_id"), "first_seen", F.explode(days).alias("day"))
             .where(F.col("first_seen") <= F.col("day.run_date")).select("campaign_id", "day.*"))
    return exact_sample(spans, "run_date", "campaign_id", sizes, "seed").select("run_date", "campaign_id")


def cpl_outlier_trim(spark: SparkSession, source_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Trimmed mean cost per lead per platform and month, dropping 3-sigma outliers until none remain."""
    h = FeedHistory(spark, source_dir)
    totals = marts.monthly_campaign_totals(h.ad_facts).where(F.col("conversions") > 0)
    cmp = h.campaign_dimension.select(F.col("id").alias("campaign_id"), "platform")
    values = totals.join(cmp, "campaign_id", "inner").select(
        "report_month", "platform", "cost", "conversions", (F.col("cost") / F.col("conversions")).cast("double").alias("x"))
    state = iterative_trim(values, ["report_month", "platform"], "x", sigmas)
    state = state.withColumn("leads", F.when(F.col("kept"), F.col("conversions"))).withColumns({
        "kept": F.col("kept").cast("long"), "dropped": (~F.col("kept")).cast("long")})
    groups = ratio_means(state, ["report_month", "platform"], {"trimmed_cpl": Ratio("cost", "leads", precision=18)},
                         kept="kept", dropped="dropped")
    passes = state.groupBy(F.col("report_month").alias("month"), F.col("platform").alias("of")).agg(
        F.coalesce(F.max("dropped_in"), F.lit(0)).alias("rounds"))
    return groups.join(passes, (F.col("report_month") == F.col("month")) & F.col("platform").eqNullSafe(F.col("of"))).select(
        "report_month", "platform", "kept", "dropped", "rounds", "trimmed_cpl")


def daily_mart_rerun(spark: SparkSession, source_dir: str,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """The platform mart after rerunning each day as each accepted delivery arrives.

    A run of day D on arrival date R computes the mart over that delivery's
    loadable lines, with platforms as the campaign dimension stood on R, and
    upserts by platform. After all runs, each (D, platform) therefore holds
    the row of the latest run that produced that platform; that state is
    computed directly and upserted into the stored mart.
    """
    h = FeedHistory(spark, source_dir)
    accepted = h.ad_outcomes.where("accepted").select("file_date", "received_at")
    lines = (h.ad_typed.where("loadable")
             .join(F.broadcast(accepted), ["file_date", "received_at"], "left_semi")
             .select("file_date", "received_at", "campaign_id",
                     *[F.col(f"t_{m}").alias(m) for m in AD_MEASURES])
             .withColumn("run_on", F.to_date("received_at")))
    with_platform = snap.lookup_as_of(lines, "campaign_id", "run_on", h.campaign_intervals,
                                      "id", ["platform"])
    per_run = ratio_means(with_platform, ["file_date", "received_at", "platform"], marts.AD_RATIOS, clicks="clicks")
    latest = per_run.groupBy("file_date", "platform").agg(
        F.max_by(F.struct("avg_ctr", "avg_cpc", "clicks"), F.col("received_at")).alias("r"))
    state = latest.select(F.col("file_date").alias("report_date"), "platform", "r.*")
    wh = warehouse or Warehouse.create(spark, "rerun")
    wh.upsert_partitions("platform_stats", state)
    return wh.read("platform_stats").select(*marts.PLATFORM_STATS_COLS)
