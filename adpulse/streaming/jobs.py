"""Streaming loads: each consumes a stream of delivered lines and keeps tables current.

Every job takes a streaming DataFrame of feed lines (for example
``spark.readStream.schema(...).option("maxFilesPerTrigger", 1).parquet(landing)``),
the folder of the snapshot feeds used for dimension lookups, a warehouse and
a checkpoint folder. It processes everything available, ends the stream and
returns the maintained table. Calling it again with the same checkpoint
resumes where the last committed batch ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import facts as fx
from adpulse.operators import snapshots as snap
from adpulse.operators.maintenance import Warehouse, dynamic_overwrite
from adpulse.plans import daily
from adpulse.plans.dimensions import CLIENT_DIM_COLS
from adpulse.plans.history import FeedHistory
from adpulse.plans.loads import AD_FACT_COLS
from adpulse.streaming.assembler import DeliveryAssembler, run_stream
from adpulse.sources.feeds import AD_STAT_FEED, CLIENT_FEED, SITE_CHECK_FEED

#: How long after the end of its day a delivery is still used.
DEFAULT_LATENESS = dt.timedelta(hours=72)


def _columns(spec) -> list[str]:
    return [spec.date_col, "received_at", *spec.text_cols]


def _apply_daily(h: FeedHistory, wh: Warehouse, lines: DataFrame, spec, members: DataFrame,
                 measures: dict, fact_table: str, fact_date: str, key: str) -> DataFrame:
    """Validate complete deliveries and replace each touched day by its latest accepted one.

    Returns the per-delivery outcomes of this set of deliveries.
    """
    marked = fx.without_text(fx.mark_loadable(lines, "file_date", key, members, measures),
                             "file_date", key, measures).persist()
    outcomes = fx.daily_outcomes(marked, "file_date", key).cache()
    chosen = fx.last_accepted(outcomes, "file_date")
    days = [r[0] for r in chosen.select("file_date").collect()]
    if days:
        rows = fx.fact_rows(marked, chosen, "file_date", key, measures, fact_date)
        wh.replace_partitions(fact_table, rows, days)
    rejected = outcomes.where(~F.col("accepted")).select(
        F.lit(spec.table).alias("feed"), F.col("file_date").alias("feed_date"),
        "received_at", "rule")
    wh.append("rejected_deliveries", rejected)
    marked.unpersist()
    return outcomes


def ad_feed_stream_ingest_run(spark: SparkSession, stream: DataFrame, source_dir: str,
                              warehouse: Warehouse, checkpoint_dir: str,
                              lateness: dt.timedelta | None = None,
                              on_outcomes=None, end_of_stream: bool = True) -> DataFrame:
    """Ingest advertising lines as a stream into the typed fact; returns the fact.

    With ``lateness``, deliveries received more than that after the end of
    their day are ignored whole and logged as too late. ``end_of_stream``
    says the source is exhausted, which completes the last delivery; leave it
    false to stop mid-stream and resume later from the checkpoint.
    """
    h = FeedHistory(spark, source_dir)
    members = h.campaign_first_seen
    wh = warehouse

    def consume(lines: DataFrame) -> None:
        deadline = F.col("file_date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
        if lateness is not None:
            deadline = deadline + F.lit(lateness)
            on_time = F.col("received_at") <= deadline
        else:
            on_time = F.lit(True)
        tagged = lines.withColumn("_on_time", on_time)
        late = (tagged.where(~F.col("_on_time")).select("file_date", "received_at").distinct()
                .select(F.lit(AD_STAT_FEED.table).alias("feed"),
                        F.col("file_date").alias("feed_date"), "received_at",
                        F.lit(False).alias("on_time"), F.lit("too_late").alias("rule")))
        usable = tagged.where("_on_time").drop("_on_time")
        outcomes = _apply_daily(h, wh, usable, AD_STAT_FEED, members, fx.AD_MEASURES,
                                "fact_advertising", "report_date", "campaign_id")
        logged = outcomes.select(F.lit(AD_STAT_FEED.table).alias("feed"),
                                 F.col("file_date").alias("feed_date"), "received_at",
                                 F.lit(True).alias("on_time"), "rule")
        wh.append("delivery_log", logged.unionByName(late))
        if on_outcomes is not None:
            on_outcomes(outcomes)
        outcomes.unpersist()

    assembler = DeliveryAssembler(spark, f"{checkpoint_dir}/assembler", _columns(AD_STAT_FEED),
                                  consume)
    run_stream(stream, assembler.process, f"{checkpoint_dir}/offsets", "ad_feed_ingest")
    if end_of_stream:
        assembler.flush()
    return wh.read("fact_advertising").select(*AD_FACT_COLS)


def platform_spend_stream_run(spark: SparkSession, stream: DataFrame, source_dir: str,
                              warehouse: Warehouse, checkpoint_dir: str,
                              end_of_stream: bool = True) -> DataFrame:
    """Keep per-day, per-platform cost and clicks current as advertising files stream in.

    After each set of applied deliveries, the touched days' totals are
    recomputed from those days' facts, so a re-delivered day replaces its
    totals rather than adding to them. Platforms are taken as of each day.
    """
    h = FeedHistory(spark, source_dir)
    wh = warehouse

    def refresh(outcomes: DataFrame) -> None:
        days = [r[0] for r in fx.last_accepted(outcomes, "file_date").collect()]
        if not days:
            return
        facts = wh.read("fact_advertising").where(F.col("report_date").isin(days))
        with_platform = snap.lookup_as_of(facts, "campaign_id", "report_date",
                                          h.campaign_intervals, "id", ["platform"])
        totals = with_platform.groupBy("report_date", "platform").agg(
            F.sum("cost").alias("cost"), F.sum("clicks").alias("clicks"))
        wh.replace_partitions("platform_spend", totals, days)

    ad_feed_stream_ingest_run(spark, stream, source_dir, wh, checkpoint_dir, on_outcomes=refresh,
                              end_of_stream=end_of_stream)
    return wh.read("platform_spend").select("report_date", "platform", "cost", "clicks")


def site_alert_stream_run(spark: SparkSession, stream: DataFrame, source_dir: str,
                          warehouse: Warehouse, checkpoint_dir: str,
                          end_of_stream: bool = True) -> DataFrame:
    """Raise website alerts as site monitoring deliveries are applied.

    After every applied delivery of a day, the day's website totals are
    recomputed over that delivery's lines (which are then the day's facts).
    An alert keeps the arrival time of the earliest delivery after which the
    website's total was above zero; alerts are merged by key, so a replayed
    batch never repeats one. Returns the days and websites whose final total
    is above zero.
    """
    h = FeedHistory(spark, source_dir)
    wh = warehouse
    members = h.client_first_seen

    def consume(lines: DataFrame) -> None:
        marked = fx.without_text(fx.mark_loadable(lines, "file_date", "client_id", members, fx.SITE_MEASURES),
                                 "file_date", "client_id", fx.SITE_MEASURES).persist()
        outcomes = fx.daily_outcomes(marked, "file_date", "client_id").persist()
        accepted = outcomes.where("accepted").select("file_date", "received_at")
        applied = (marked.where("loadable")
                   .join(F.broadcast(accepted), ["file_date", "received_at"], "left_semi")
                   .select("file_date", "received_at", "client_id",
                           F.col("t_server_errors").alias("server_errors")))
        with_site = snap.lookup_as_of(applied, "client_id", "file_date", h.client_intervals,
                                      "id", ["website"])
        per_delivery = with_site.groupBy("file_date", "received_at", "website").agg(
            F.sum("server_errors").alias("total")).persist()
        candidates = (per_delivery.where("total > 0").groupBy("file_date", "website")
                      .agg(F.min("received_at").alias("first_alert_at"))
                      .withColumnRenamed("file_date", "check_date"))
        alert_days = [r[0] for r in candidates.select("check_date").distinct().collect()]
        if alert_days:
            old = wh.read("site_alerts").where(F.col("check_date").isin(alert_days)).select(
                "check_date", "website", F.col("first_alert_at").alias("old_at"))
            merged = candidates.join(
                old, [candidates["check_date"] == old["check_date"],
                      candidates["website"].eqNullSafe(old["website"])], "full_outer").select(
                F.coalesce(candidates["check_date"], old["check_date"]).alias("check_date"),
                F.when(candidates["check_date"].isNotNull(), candidates["website"])
                 .otherwise(old["website"]).alias("website"),
                F.least("first_alert_at", "old_at").alias("first_alert_at"))
            with dynamic_overwrite(spark):
                wh.conform("site_alerts", merged).write.insertInto(
                    wh.table_name("site_alerts"), overwrite=True)
        chosen = fx.last_accepted(outcomes, "file_date")
        days = [r[0] for r in chosen.collect()]
        if days:
            rows = fx.fact_rows(marked, chosen, "file_date", "client_id", fx.SITE_MEASURES, "check_date")
            wh.replace_partitions("fact_site_health", rows, days)
            final = per_delivery.join(F.broadcast(chosen), ["file_date", "received_at"],
                                      "left_semi").select(
                F.col("file_date").alias("check_date"), "website",
                F.col("total").cast("int").alias("total_errors"))
            wh.replace_partitions("site_day_totals", final, days)
        for used in (per_delivery, outcomes, marked):
            used.unpersist()

    assembler = DeliveryAssembler(spark, f"{checkpoint_dir}/assembler",
                                  _columns(SITE_CHECK_FEED), consume)
    run_stream(stream, assembler.process, f"{checkpoint_dir}/offsets", "site_alerts")
    if end_of_stream:
        assembler.flush()
    totals = wh.read("site_day_totals").where("total_errors > 0")
    alerts = wh.read("site_alerts")
    out = totals.join(alerts, [totals["check_date"] == alerts["check_date"],
                               totals["website"].eqNullSafe(alerts["website"])], "inner")
    return out.select(totals["check_date"], totals["website"], "total_errors", "first_alert_at")


def client_feed_stream_sync_run(spark: SparkSession, stream: DataFrame, warehouse: Warehouse,
                                checkpoint_dir: str, end_of_stream: bool = True) -> DataFrame:
    """Maintain the client dimension from client snapshot deliveries read as a stream.

    Complete deliveries are validated and applied whole, one after another in
    arrival order; ``updated_at`` is the time the stream applied the row.
    """
    wh = warehouse
    wh.ensure("clients")

    def consume(lines: DataFrame) -> None:
        deliveries = [(r[0], r[1]) for r in lines.select("snapshot_date", "received_at")
                      .distinct().orderBy("received_at", "snapshot_date").collect()]
        for snapshot_date, received_at in deliveries:
            one = lines.where((F.col("snapshot_date") == F.lit(snapshot_date))
                              & (F.col("received_at") == F.lit(received_at)))
            wh.overwrite_direct("stg_clients", one.select(*CLIENT_FEED.text_cols))
            outcome, _ = daily._sync_clients(wh, dt.datetime.now().replace(microsecond=0))
            if outcome != "ok":
                wh.append("rejected_deliveries", spark.createDataFrame(
                    [("client_feed", snapshot_date, received_at, "rejected")],
                    "feed string, feed_date date, received_at timestamp_ntz, rule string"))

    assembler = DeliveryAssembler(spark, f"{checkpoint_dir}/assembler", _columns(CLIENT_FEED),
                                  consume)
    run_stream(stream, assembler.process, f"{checkpoint_dir}/offsets", "client_sync")
    if end_of_stream:
        assembler.flush()
    return wh.read("clients").select(*CLIENT_DIM_COLS)


def late_delivery_watermark_run(spark: SparkSession, stream: DataFrame, source_dir: str,
                                warehouse: Warehouse, checkpoint_dir: str,
                                lateness: dt.timedelta = DEFAULT_LATENESS,
                                end_of_stream: bool = True) -> DataFrame:
    """Load advertising files as a stream, ignoring deliveries that arrive too late.

    Returns per file date: on-time and too-late delivery counts, the arrival
    of the delivery the day finally uses and the rows the day holds.
    """
    wh = warehouse
    ad_feed_stream_ingest_run(spark, stream, source_dir, wh, checkpoint_dir, lateness=lateness,
                              end_of_stream=end_of_stream)
    log = wh.read("delivery_log").where(F.col("feed") == AD_STAT_FEED.table) \
        .select("feed_date", "received_at", "on_time", "rule").distinct()
    per_day = log.groupBy(F.col("feed_date").alias("file_date")).agg(
        F.sum(F.col("on_time").cast("int")).cast("int").alias("on_time"),
        F.sum((~F.col("on_time")).cast("int")).cast("int").alias("too_late"),
        F.max(F.when(F.col("on_time") & (F.col("rule") == "ok"), F.col("received_at")))
         .alias("used_received_at"))
    rows = wh.read("fact_advertising").groupBy(F.col("report_date").alias("file_date")).agg(
        F.count(F.lit(1)).alias("fact_rows"))
    return per_day.join(rows, "file_date", "left").select(
        "file_date", "on_time", "too_late", "used_received_at",
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"))


def order_stream_totals_run(spark: SparkSession, stream: DataFrame, clients: DataFrame,
                            warehouse: Warehouse, checkpoint_dir: str) -> DataFrame:
    """Keep spend totals per client name current while orders stream in.

    A stream-static join attaches the client name, and Spark's streaming
    aggregation keeps the running sums in its checkpointed state store; each
    batch upserts the changed totals, so a replayed batch writes the same rows.
    """
    wh = warehouse
    wh.ensure("order_totals")
    names = clients.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    totals = (stream.where(F.col("client_id").isNotNull()).join(names, "client_id", "inner")
              .groupBy("client_name").agg(F.sum("amount").alias("total_spent")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("client_name", F.col("total_spent").cast("decimal(12,2)"))
        old = wh.read("order_totals")
        kept = old.join(changed, old["client_name"].eqNullSafe(changed["client_name"]), "left_anti")
        wh.overwrite_table("order_totals", kept.select("client_name", "total_spent")
                           .unionByName(changed))

    query = (totals.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{checkpoint_dir}/offsets")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return wh.read("order_totals").select("client_name", "total_spent")

