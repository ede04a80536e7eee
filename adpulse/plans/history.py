"""The warehouse state implied by every delivery, built lazily from the feeds.

``FeedHistory`` gathers, for one folder of input tables, the validated
deliveries of each feed, the replayed client and campaign dimensions and the
typed daily facts. Each attribute is a DataFrame plan built once per object;
jobs combine them and Catalyst prunes what a job does not use. The outcomes of
deliveries, one row per delivered file, are stored when first asked for, so that
the lines are validated once however many steps need the result. Given a
loaded warehouse, the dimensions and facts are its stored tables instead, and a
report reads only the days and columns it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.parsing import parse_ymd, too_long
from adpulse.operators import facts as fx
from adpulse.operators import snapshots as snap
from adpulse.operators.deliveries import delivery_sequence, summarize_deliveries
from adpulse.operators.maintenance import Warehouse
from adpulse.session import checkpoint_root, stored
from adpulse.sources.feeds import (AD_STAT_FEED, CAMPAIGN_FEED, CLIENT_FEED,
                                   SITE_CHECK_FEED, read_feed)

#: Maximum text lengths of client dimension columns, in characters.
CLIENT_LIMITS = {"id": 50, "name": 255, "website": 255, "industry": 100, "manager": 100}
#: Maximum text lengths of campaign dimension columns, in characters.
CAMPAIGN_LIMITS = {"id": 50, "client_id": 50, "platform": 50, "type": 50}

CLIENT_ATTRS = ["name", "website", "industry", "manager"]
CAMPAIGN_ATTRS = ["client_id", "platform", "type", "start_date"]
SNAPSHOT_COLS = ["snapshot_date", "received_at"]
DAILY_COLS = ["file_date", "received_at"]


def _any(flags):
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


class FeedHistory:
    """Deliveries, dimensions and facts derived from one folder of feed tables."""

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.warehouse = warehouse
        checkpoint_root(spark)

    # -- raw feeds ---------------------------------------------------------
    @cached_property
    def client_lines(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir, CLIENT_FEED)

    @cached_property
    def campaign_lines(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir, CAMPAIGN_FEED)

    @cached_property
    def ad_lines(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir, AD_STAT_FEED)

    @cached_property
    def site_lines(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir, SITE_CHECK_FEED)

    # -- clients -----------------------------------------------------------
    @cached_property
    def client_checked(self) -> DataFrame:
        """Client lines with per-line rule flags."""
        long_text = _any([too_long(c, n) for c, n in CLIENT_LIMITS.items()])
        return self.client_lines.withColumn("too_long", long_text)

    @cached_property
    def client_outcomes(self) -> DataFrame:
        return stored(summarize_deliveries(self.client_checked, SNAPSHOT_COLS, "id",
                                           {"too_long": F.col("too_long")}))

    @cached_property
    def client_sequence(self) -> DataFrame:
        return delivery_sequence(self.client_outcomes, SNAPSHOT_COLS)

    @cached_property
    def client_rows(self) -> DataFrame:
        lines = self.client_lines.select(*SNAPSHOT_COLS, "id", *CLIENT_ATTRS)
        return snap.accepted_rows(lines, self.client_sequence, SNAPSHOT_COLS, "id", CLIENT_ATTRS)

    @cached_property
    def client_state(self) -> DataFrame:
        """One row per client id ever accepted: final values, activity and first snapshot date.

        Stored once, because every load and mart
        looks clients up here; it has one row per client.
        """
        return stored(snap.final_state(self.client_rows, "id", CLIENT_ATTRS, "snapshot_date"))

    @cached_property
    def client_dimension(self) -> DataFrame:
        """Final client dimension: id, attributes, is_active, updated_at."""
        if self.warehouse is not None:
            return self.warehouse.read("clients").select("id", *CLIENT_ATTRS, "is_active", "updated_at")
        return self.client_state.select("id", *CLIENT_ATTRS, "is_active", "updated_at")

    @cached_property
    def client_first_seen(self) -> DataFrame:
        return self.client_state.select("id", "first_seen")

    @cached_property
    def client_intervals(self) -> DataFrame:
        """Client values over date ranges, for as-of lookups; materialised once."""
        return stored(snap.as_of_intervals(self.client_rows, "id", "snapshot_date", CLIENT_ATTRS))

    # -- campaigns ---------------------------------------------------------
    @cached_property
    def campaign_checked(self) -> DataFrame:
        """Campaign lines with rule flags; the client check uses the client
        dimension as it stands once that date's client deliveries are applied."""
        lines = self.campaign_lines
        cf = self.client_first_seen.select(F.col("id").alias("_cid"), F.col("first_seen").alias("_cfs"))
        joined = lines.join(cf, lines["client_id"] == cf["_cid"], "left")
        long_text = _any([too_long(c, n) for c, n in CAMPAIGN_LIMITS.items()])
        bad_date = F.col("start_date").isNotNull() & parse_ymd("start_date").isNull()
        unknown = F.col("client_id").isNotNull() & ~F.coalesce(
            F.col("_cfs") <= F.col("snapshot_date"), F.lit(False))
        return (joined.withColumn("too_long", long_text)
                      .withColumn("bad_type", bad_date)
                      .withColumn("unknown_parent", unknown)
                      .drop("_cid", "_cfs"))

    @cached_property
    def campaign_outcomes(self) -> DataFrame:
        return stored(summarize_deliveries(
            self.campaign_checked, SNAPSHOT_COLS, "id",
            {"too_long": F.col("too_long"), "bad_type": F.col("bad_type"),
             "unknown_parent": F.col("unknown_parent")}))

    @cached_property
    def campaign_sequence(self) -> DataFrame:
        return delivery_sequence(self.campaign_outcomes, SNAPSHOT_COLS)

    @cached_property
    def campaign_rows(self) -> DataFrame:
        lines = self.campaign_lines.select(
            *SNAPSHOT_COLS, "id", "client_id", "platform", "type",
            parse_ymd("start_date").alias("start_date"))
        return snap.accepted_rows(lines, self.campaign_sequence, SNAPSHOT_COLS, "id", CAMPAIGN_ATTRS)

    @cached_property
    def campaign_state(self) -> DataFrame:
        """One row per campaign id ever accepted: final values, activity and first snapshot date."""
        return stored(snap.final_state(self.campaign_rows, "id", CAMPAIGN_ATTRS, "snapshot_date"))

    @cached_property
    def campaign_dimension(self) -> DataFrame:
        """Final campaign dimension: id, attributes, is_active, updated_at."""
        if self.warehouse is not None:
            return self.warehouse.read("campaigns").select("id", *CAMPAIGN_ATTRS, "is_active", "updated_at")
        return self.campaign_state.select("id", *CAMPAIGN_ATTRS, "is_active", "updated_at")

    @cached_property
    def campaign_first_seen(self) -> DataFrame:
        """Per campaign id, its first accepted snapshot date; stored apart, since looking ids up needs no other values."""
        return stored(self.campaign_rows.groupBy("id").agg(F.min("snapshot_date").alias("first_seen")))

    @cached_property
    def campaign_intervals(self) -> DataFrame:
        """Campaign values over date ranges, for as-of lookups; materialised once."""
        return stored(snap.as_of_intervals(self.campaign_rows, "id", "snapshot_date", CAMPAIGN_ATTRS))

    # -- advertising facts -------------------------------------------------
    @cached_property
    def ad_marked(self) -> DataFrame:
        return fx.mark_loadable(self.ad_lines, "file_date", "campaign_id", self.campaign_first_seen, fx.AD_MEASURES)

    @cached_property
    def ad_typed(self) -> DataFrame:
        """Marked lines without their text, stored: parsed and looked up once for validation and every use of the facts."""
        return stored(fx.without_text(self.ad_marked, "file_date", "campaign_id", fx.AD_MEASURES))

    @cached_property
    def ad_outcomes(self) -> DataFrame:
        return stored(fx.daily_outcomes(self.ad_typed, "file_date", "campaign_id"))

    @cached_property
    def ad_chosen(self) -> DataFrame:
        return fx.last_accepted(self.ad_outcomes, "file_date")

    @cached_property
    def ad_facts(self) -> DataFrame:
        """Typed advertising fact: report_date, campaign_id, impressions, clicks, cost, conversions."""
        if self.warehouse is not None:
            return self.warehouse.read("fact_advertising").select("report_date", "campaign_id", *fx.AD_MEASURES)
        return fx.fact_rows(self.ad_typed, self.ad_chosen, "file_date", "campaign_id",
                            fx.AD_MEASURES, "report_date")

    # -- site facts --------------------------------------------------------
    @cached_property
    def site_marked(self) -> DataFrame:
        return fx.mark_loadable(self.site_lines, "file_date", "client_id", self.client_first_seen, fx.SITE_MEASURES)

    @cached_property
    def site_typed(self) -> DataFrame:
        """Marked lines without their text, stored: parsed and looked up once for validation and every use of the facts."""
        return stored(fx.without_text(self.site_marked, "file_date", "client_id", fx.SITE_MEASURES))

    @cached_property
    def site_outcomes(self) -> DataFrame:
        return stored(fx.daily_outcomes(self.site_typed, "file_date", "client_id"))

    @cached_property
    def site_chosen(self) -> DataFrame:
        return fx.last_accepted(self.site_outcomes, "file_date")

    @cached_property
    def site_facts(self) -> DataFrame:
        """Typed site health fact: check_date, client_id, load_time_ms, uptime_pct, server_errors."""
        if self.warehouse is not None:
            return self.warehouse.read("fact_site_health").select("check_date", "client_id", *fx.SITE_MEASURES)
        return fx.fact_rows(self.site_typed, self.site_chosen, "file_date", "client_id",
                            fx.SITE_MEASURES, "check_date")
