"""The delivered feeds and the raw order tables, as stored Parquet tables.

Each feed table holds the delivered lines as text, together with the date the
delivery belongs to and the time it arrived. A *delivery* is the set of lines
sharing one (date, received_at) pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FeedSpec:
    """Names the columns of one delivered feed."""

    table: str
    date_col: str
    key_col: str
    text_cols: tuple[str, ...]
    snapshot: bool

    @property
    def delivery_cols(self) -> list[str]:
        return [self.date_col, "received_at"]


CLIENT_FEED = FeedSpec(
    table="client_feed", date_col="snapshot_date", key_col="id",
    text_cols=("id", "name", "website", "industry", "manager"), snapshot=True)
CAMPAIGN_FEED = FeedSpec(
    table="campaign_feed", date_col="snapshot_date", key_col="id",
    text_cols=("id", "client_id", "platform", "type", "start_date"), snapshot=True)
AD_STAT_FEED = FeedSpec(
    table="ad_stat_feed", date_col="file_date", key_col="campaign_id",
    text_cols=("date", "campaign_id", "impressions", "clicks", "cost", "conversions"),
    snapshot=False)
SITE_CHECK_FEED = FeedSpec(
    table="site_check_feed", date_col="file_date", key_col="client_id",
    text_cols=("date", "client_id", "load_time_ms", "uptime_pct", "server_errors"),
    snapshot=False)

FEEDS = (CLIENT_FEED, CAMPAIGN_FEED, AD_STAT_FEED, SITE_CHECK_FEED)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, source_dir: str, spec: FeedSpec) -> DataFrame:
    """Read a feed with its delivery columns first and its text columns after."""
    df = read_table(spark, source_dir, spec.table)
    return df.select(spec.date_col, "received_at", *spec.text_cols)
