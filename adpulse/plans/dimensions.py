"""Client and campaign dimensions and the reports on their snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import snapshots as snap
from adpulse.operators.maintenance import Warehouse
from adpulse.plans.history import CAMPAIGN_ATTRS, CLIENT_ATTRS, SNAPSHOT_COLS, FeedHistory
from adpulse.session import stored

CLIENT_DIM_COLS = ["id", "name", "website", "industry", "manager", "is_active", "updated_at"]
CAMPAIGN_DIM_COLS = ["id", "client_id", "platform", "type", "start_date", "is_active", "updated_at"]


def rejected_of(outcomes: DataFrame, feed: str, date_col: str) -> DataFrame:
    """Rejected deliveries of one feed, shaped for the rejection log."""
    return outcomes.where(~F.col("accepted")).select(
        F.lit(feed).alias("feed"), F.col(date_col).alias("feed_date"), "received_at", "rule")


def client_dimension_sync(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None, history: FeedHistory | None = None) -> DataFrame:
    """Apply every client snapshot delivery: validate, log rejections, store the dimension."""
    h = history or FeedHistory(spark, source_dir)
    wh = warehouse or Warehouse.create(spark, "clients")
    wh.append("rejected_deliveries", rejected_of(h.client_outcomes, "client_feed", "snapshot_date"))
    wh.overwrite_table("clients", h.client_dimension.select(*CLIENT_DIM_COLS))
    return wh.read("clients").select(*CLIENT_DIM_COLS)


def campaign_dimension_sync(spark: SparkSession, source_dir: str,
                            warehouse: Warehouse | None = None, history: FeedHistory | None = None) -> DataFrame:
    """Apply every campaign snapshot delivery, rejecting those naming unknown clients."""
    h = history or FeedHistory(spark, source_dir)
    wh = warehouse or Warehouse.create(spark, "campaigns")
    wh.append("rejected_deliveries",
              rejected_of(h.campaign_outcomes, "campaign_feed", "snapshot_date"))
    wh.overwrite_table("campaigns", h.campaign_dimension.select(*CAMPAIGN_DIM_COLS))
    return wh.read("campaigns").select(*CAMPAIGN_DIM_COLS)


def soft_deleted_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inactive clients of the final dimension and the snapshot date that deactivated them."""
    h = FeedHistory(spark, source_dir)
    final = h.client_state.where(~F.col("is_active"))
    seq = h.client_sequence.select(F.col("seq").alias("last_seq"),
                                   F.col("next_date").alias("left_on"))
    return final.join(seq, "last_seq", "inner").select("id", "name", "manager", "left_on")


def client_roster_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted client delivery: ids added, returned, changed, unchanged and departed."""
    h = FeedHistory(spark, source_dir)
    classified = snap.transitions(h.client_rows, "id", CLIENT_ATTRS)
    counts = classified.groupBy(*SNAPSHOT_COLS).agg(
        *[F.sum((F.col("status") == s).cast("long")).alias(s)
          for s in ("added", "returned", "changed", "unchanged")])
    gone = (snap.departures(h.client_rows, h.client_sequence, "id", SNAPSHOT_COLS)
            .groupBy(F.col("dep_snapshot_date").alias("snapshot_date"),
                     F.col("dep_received_at").alias("received_at"))
            .agg(F.count(F.lit(1)).alias("departed")))
    every = h.client_sequence.select(*SNAPSHOT_COLS)
    out = every.join(counts, SNAPSHOT_COLS, "left").join(gone, SNAPSHOT_COLS, "left")
    return out.select(*SNAPSHOT_COLS, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                        for c in ("added", "returned", "changed", "unchanged",
                                                  "departed")])


def client_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of clients: one version per change of attributes or activity."""
    h = FeedHistory(spark, source_dir)
    versions = snap.type2_history(h.client_rows, h.client_sequence, "id", "snapshot_date",
                                  CLIENT_ATTRS)
    return versions.select("id", "valid_from", "valid_to", *CLIENT_ATTRS, "is_active")


def manager_reassignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a stored client's manager text at an accepted delivery."""
    h = FeedHistory(spark, source_dir)
    rows = h.client_rows.where(F.col("prev_seq").isNotNull()
                               & ~F.col("manager").eqNullSafe(F.col("prev_manager")))
    return rows.select("snapshot_date", "id", F.col("prev_manager").alias("old_manager"),
                       F.col("manager").alias("new_manager"))


def campaign_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored campaigns whose client, platform, type or start date changed at a delivery."""
    h = FeedHistory(spark, source_dir)
    rows = h.campaign_rows.where(F.col("prev_seq").isNotNull())
    names = F.array(*[F.when(~F.col(a).eqNullSafe(F.col(f"prev_{a}")), F.lit(a))
                      for a in sorted(CAMPAIGN_ATTRS)])
    changed = F.filter(names, lambda x: x.isNotNull())
    out = rows.select("snapshot_date", "id", changed.alias("changed"),
                      F.col("prev_platform").alias("old_platform"),
                      F.col("platform").alias("new_platform"))
    return stored(out.where(F.size("changed") > 0))  # sorts each campaign's lines in small tasks


def shared_websites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Websites held by two or more active clients of the final dimension."""
    h = FeedHistory(spark, source_dir)
    active = h.client_dimension.where(F.col("is_active") & F.col("website").isNotNull())
    g = active.groupBy("website").agg(F.count(F.lit(1)).alias("clients"),
                                      F.sort_array(F.collect_list("id")).alias("client_ids"))
    return g.where("clients > 1")


def namesake_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names shared by several ids of the final dimension, and how many industries they span."""
    h = FeedHistory(spark, source_dir)
    named = h.client_dimension.where(F.col("name").isNotNull())
    g = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_distinct(F.struct("industry")).alias("industries"),
        F.sort_array(F.collect_list("id")).alias("client_ids"))
    return g.where("ids > 1")


def orphan_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign snapshot lines naming a client unknown to the client dimension at that delivery."""
    h = FeedHistory(spark, source_dir)
    return h.campaign_checked.where("unknown_parent").select(
        "snapshot_date", "received_at", "id", "client_id")
