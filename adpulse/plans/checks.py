"""Reports on the delivered files: outcomes, counts and the values that fail checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.parsing import is_blank, parse_decimal, parse_int, parse_ymd, too_long
from adpulse.operators.maintenance import Warehouse
from adpulse.plans.daily import FIRST_RUN, LAST_RUN
from adpulse.plans.history import CAMPAIGN_LIMITS, CLIENT_LIMITS, FeedHistory

DELIVERY_COLS = ["feed", "feed_date", "received_at"]


def _outcomes(h: FeedHistory) -> list[tuple[str, str, DataFrame]]:
    return [("client_feed", "snapshot_date", h.client_outcomes),
            ("campaign_feed", "snapshot_date", h.campaign_outcomes),
            ("ad_stat_feed", "file_date", h.ad_outcomes),
            ("site_check_feed", "file_date", h.site_outcomes)]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def feed_delivery_checks(spark: SparkSession, source_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Outcome of every delivery of every feed: accepted (``ok``) or the first failing rule.

    Every outcome is also recorded in the warehouse's delivery log.
    """
    h = FeedHistory(spark, source_dir)
    out = _union([o.select(F.lit(feed).alias("feed"), F.col(d).alias("feed_date"),
                           "received_at", F.col("lines").cast("long").alias("lines"), "rule")
                  for feed, d, o in _outcomes(h)])
    wh = warehouse or Warehouse.create(spark, "checks")
    wh.append("delivery_log", out)
    return out


def feed_load_counts(spark: SparkSession, source_dir: str,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Per delivery: lines read, lines eligible to load, rows written (zero when rejected)."""
    h = FeedHistory(spark, source_dir)
    out = _union([o.select(
        F.lit(feed).alias("feed"), F.col(d).alias("feed_date"), "received_at",
        F.col("lines").cast("long").alias("lines_read"),
        F.col("loadable_lines").cast("long").alias("lines_loadable"),
        F.when(F.col("accepted"), F.col("loadable_lines")).otherwise(F.lit(0))
         .cast("long").alias("rows_written")) for feed, d, o in _outcomes(h)])
    wh = warehouse or Warehouse.create(spark, "counts")
    wh.append("load_counts", out.withColumnRenamed("feed", "target"))
    return out


def duplicate_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign ids that occur on two or more loadable lines of one advertising delivery."""
    h = FeedHistory(spark, source_dir)
    g = (h.ad_marked.where("loadable").groupBy("file_date", "received_at", "campaign_id")
         .agg(F.count(F.lit(1)).alias("copies")))
    return g.where("copies > 1")


def quarantine_lines(h: FeedHistory) -> DataFrame:
    """Advertising lines dropped before loading, with the reason."""
    reason = F.when(~F.col("date_ok"), F.lit("other_date")).otherwise(F.lit("unknown_campaign"))
    return h.ad_marked.where(~F.col("loadable")).select(
        "file_date", "received_at", "date", "campaign_id", "impressions", "clicks", "cost",
        "conversions", reason.alias("reason"))


def fact_line_quarantine(spark: SparkSession, source_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Store and return every advertising line that is not loadable, with its reason."""
    h = FeedHistory(spark, source_dir)
    wh = warehouse or Warehouse.create(spark, "quarantine")
    wh.append("ad_quarantine", quarantine_lines(h))
    return wh.read("ad_quarantine")


def _missing_counts(lines: DataFrame, feed: str, date_col: str, cols: list[str],
                    loadable: bool) -> DataFrame:
    rows = lines.where("loadable") if loadable else lines
    agg = rows.groupBy(date_col, "received_at").agg(
        *[F.sum(is_blank(c).cast("long")).alias(c) for c in cols])
    stacked = agg.select(
        F.lit(feed).alias("feed"), F.col(date_col).alias("feed_date"), "received_at",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"))
                            for c in cols])).alias("m"))
    return stacked.select(*DELIVERY_COLS, "m.column_name", "m.missing").where("missing > 0")


def missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required values that are null or blank, counted per delivery and column."""
    h = FeedHistory(spark, source_dir)
    return _union([
        _missing_counts(h.client_lines, "client_feed", "snapshot_date", ["id"], False),
        _missing_counts(h.campaign_lines, "campaign_feed", "snapshot_date", ["id"], False),
        _missing_counts(h.ad_marked, "ad_stat_feed", "file_date",
                        ["impressions", "clicks", "cost", "conversions"], True),
        _missing_counts(h.site_marked, "site_check_feed", "file_date",
                        ["load_time_ms", "uptime_pct", "server_errors"], True)])


def _violations(lines: DataFrame, feed: str, date_col: str, key_col: str,
                checks: dict) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               bad.alias("bad")) for c, bad in checks.items()])
    exploded = lines.select(F.lit(feed).alias("feed"), F.col(date_col).alias("feed_date"),
                            "received_at", F.col(key_col).alias("row_key"),
                            F.explode(cells).alias("v"))
    return exploded.where("v.bad").select(*DELIVERY_COLS, "row_key", "v.column_name",
                                          F.col("v.value").alias("delivered_value"))


def type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered value that does not fit its declared type, length or precision."""
    h = FeedHistory(spark, source_dir)

    def bad_int(c):
        return F.col(c).isNotNull() & parse_int(c).isNull()

    def bad_dec(c, p):
        return F.col(c).isNotNull() & parse_decimal(c, p, 2).isNull()

    client = {c: too_long(c, n) for c, n in CLIENT_LIMITS.items()}
    campaign = {c: too_long(c, n) for c, n in CAMPAIGN_LIMITS.items()}
    campaign["start_date"] = F.col("start_date").isNotNull() & parse_ymd("start_date").isNull()
    ad = {"impressions": bad_int("impressions"), "clicks": bad_int("clicks"),
          "cost": bad_dec("cost", 18), "conversions": bad_int("conversions")}
    site = {"load_time_ms": bad_int("load_time_ms"), "uptime_pct": bad_dec("uptime_pct", 5),
            "server_errors": bad_int("server_errors")}
    return _union([
        _violations(h.client_lines, "client_feed", "snapshot_date", "id", client),
        _violations(h.campaign_lines, "campaign_feed", "snapshot_date", "id", campaign),
        _violations(h.ad_marked.where("loadable"), "ad_stat_feed", "file_date", "campaign_id", ad),
        _violations(h.site_marked.where("loadable"), "site_check_feed", "file_date", "client_id",
                    site)])


def run_calendar(spark: SparkSession, start=FIRST_RUN, end=LAST_RUN) -> DataFrame:
    """Every run date of a period, one row per day."""
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    return spark.range(1).select(F.explode(F.sequence(first, last)).alias("run_date"))


def missing_daily_files(spark: SparkSession, source_dir: str, start=FIRST_RUN, end=LAST_RUN) -> DataFrame:
    """Run dates whose advertising or site file is missing, or only rejected."""
    h = FeedHistory(spark, source_dir)
    cal = run_calendar(spark, start, end)
    frames = []
    for feed, outcomes in (("ad_stat_feed", h.ad_outcomes), ("site_check_feed", h.site_outcomes)):
        per_day = outcomes.groupBy(F.col("file_date").alias("run_date")).agg(
            F.max(F.col("accepted").cast("int")).alias("any_ok"))
        state = (F.when(F.col("any_ok").isNull(), F.lit("missing"))
                  .when(F.col("any_ok") == 0, F.lit("rejected")))
        frames.append(cal.join(per_day, "run_date", "left")
                      .select(F.lit(feed).alias("feed"), "run_date", state.alias("state"))
                      .where(F.col("state").isNotNull()))
    return _union(frames)


def feed_delivery_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily file version: its number within the day, line count and minutes after the day began."""
    from pyspark.sql import Window
    h = FeedHistory(spark, source_dir)
    frames = []
    for feed, lines in (("ad_stat_feed", h.ad_lines), ("site_check_feed", h.site_lines)):
        d = lines.groupBy("file_date", "received_at").agg(F.count(F.lit(1)).alias("lines"))
        frames.append(d.select(F.lit(feed).alias("feed"), "*"))
    deliveries = _union(frames)
    w = Window.partitionBy("feed", "file_date").orderBy("received_at")
    lag = F.expr("timestampdiff(MINUTE, CAST(file_date AS TIMESTAMP_NTZ), received_at)")
    return deliveries.select("feed", "file_date", "received_at",
                             F.row_number().over(w).cast("int").alias("version"),
                             F.col("lines").cast("long"), lag.cast("long").alias("lag_minutes"))
