"""Work that is done once, and results that stay small however large the tables are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.functions.keys import fact_key_id
from adpulse.operators.iterative import _rounded, iterative_trim
from adpulse.operators.maintenance import Warehouse
from adpulse.operators.sampling import exact_sample
from adpulse.plans import analytics, clients
from adpulse.plans.history import FeedHistory
from adpulse.session import small_tasks
from tests import feeds


def test_deliveries_are_validated_once(spark):
    h = FeedHistory(spark, feeds.write_feeds(spark, feeds.run1_tables()))
    for outcomes in (h.client_outcomes, h.campaign_outcomes, h.ad_outcomes, h.site_outcomes):
        assert not [file for file in outcomes.inputFiles() if "_feed.parquet" in file]
        assert [r["rule"] for r in outcomes.collect()] == ["ok"]


def test_campaigns_are_looked_up_without_their_values(spark):
    h = FeedHistory(spark, feeds.write_feeds(spark, feeds.run1_tables()))
    found = sorted(map(tuple, h.campaign_first_seen.collect()))
    assert found and "campaign_state" not in vars(h)
    assert found == sorted(map(tuple, h.campaign_state.select("id", "first_seen").collect()))


def test_unchanged_snapshots_add_no_date_range(spark):
    rows = feeds.RUN1_CLIENTS
    renamed = [("C1", "Omega", *rows[0][2:]), *rows[1:]]
    listed = [line for day, clients in ((8, rows), (9, rows), (10, renamed), (11, renamed))
              for line in feeds.clients(f"2026-01-{day:02d}", f"2026-01-{day:02d} 06:00:00", clients)]
    h = FeedHistory(spark, feeds.write_feeds(spark, feeds.run1_tables() | {"client_feed": listed}))
    found = sorted((r["id"], r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                   for r in h.client_intervals.collect())
    assert found == [("C1", "Alpha", 8, 10), ("C1", "Omega", 10, None), ("C2", "Beta", 8, None),
                     ("C3", "Gamma", 8, None), ("C4", "Delta", 8, None)]


def test_a_sample_may_bring_its_seed_as_text(spark):
    rows = spark.range(2000).select(F.lit(dt.date(2026, 1, 8)).alias("g"), F.lit("2026-01-08").alias("seed"), F.col("id").alias("k"))
    sizes = spark.createDataFrame([(dt.date(2026, 1, 8), 1500)], "g date, m long")
    seeded = {r["k"] for r in exact_sample(rows, "g", "k", sizes, "seed").collect()}
    assert len(seeded) == 1500
    assert seeded == {r["k"] for r in exact_sample(rows.drop("seed"), "g", "k", sizes).collect()}


def test_a_day_is_stored_in_few_files(spark):
    wh = Warehouse.create(spark, "few-files")
    rows = spark.range(0, 640, 1, 32).select(
        F.col("id").cast("string").alias("client_id"), F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") % 4).cast("int")).alias("check_date"))
    wh.replace_partitions("fact_site_health", rows, [dt.date(2026, 1, day) for day in range(1, 6)])
    stored = wh.read("fact_site_health")
    assert stored.count() == 640
    assert len(stored.inputFiles()) <= 8
    wh.replace_partitions("fact_site_health", rows.where("check_date > '2026-01-01'"), [dt.date(2026, 1, 1), dt.date(2026, 1, 2)])
    assert wh.read("fact_site_health").where("check_date = '2026-01-01'").isEmpty()


def test_small_tasks_keep_smaller_sizes_and_restore_the_settings(spark):
    files, shuffle = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: spark.conf.get(key) for key in (files, shuffle)}
    try:
        spark.conf.set(files, "1m")
        spark.conf.set(shuffle, "64MB")
        with small_tasks(spark):
            assert (spark.conf.get(files), spark.conf.get(shuffle)) == (str(2 ** 20), str(2 ** 23))
        assert (spark.conf.get(files), spark.conf.get(shuffle)) == ("1m", "64MB")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_staged_lines_do_not_keep_the_files_of_their_source(spark):
    wh = Warehouse.create(spark, "even-files")
    wh.overwrite_direct("stg_clients", spark.range(0, 640, 1, 32).select(F.col("id").cast("string")))
    assert wh.read("stg_clients").count() == 640
    assert len(wh.read("stg_clients").inputFiles()) <= 8


def test_lines_are_parsed_once_for_all_uses_of_the_facts(spark):
    h = FeedHistory(spark, feeds.write_feeds(spark, feeds.run1_tables()))
    for facts in (h.ad_facts, h.site_facts):
        assert not [file for file in facts.inputFiles() if "_feed.parquet" in file]
        assert not facts.isEmpty()


def test_trimming_reads_values_that_are_stored_once(spark):
    values = [("a", float(i % 7)) for i in range(200)] + [("a", 10.0 ** n) for n in range(2, 7)] + [("a", None), ("b", None)]
    state = iterative_trim(spark.createDataFrame(values, "g string, x double"), ["g"], "x")
    assert len({file.rsplit("/", 2)[1] for file in state.inputFiles()}) == 2  # the values, and the limits of each pass
    rows = state.collect()
    assert len(rows) == len(values)
    assert sorted(r["x"] for r in rows if not r["kept"]) == [10.0 ** n for n in range(2, 7)]
    assert max(r["dropped_in"] or 0 for r in rows) > 2


def test_a_pass_may_drop_a_whole_group(spark):
    rows = iterative_trim(spark.createDataFrame([("a", 0.0), ("a", 2.0), ("b", 1.0)], "g string, x double"), ["g"], "x", 0.5).collect()
    assert sorted((r["g"], r["x"], r["kept"], r["dropped_in"]) for r in rows) == [
        ("a", 0.0, False, 1), ("a", 2.0, False, 1), ("b", 1.0, True, None)]


def test_segments_read_the_facts_once(spark):
    vectors, names = clients.spend_mix_vectors(FeedHistory(spark, feeds.write_feeds(spark, feeds.run1_tables())))
    assert names and not vectors.isEmpty()
    assert len({file.rsplit("/", 1)[0] for file in vectors.inputFiles()}) == 1


def test_centroids_repeat_whatever_the_order_of_their_sums():
    assert _rounded([[0.1 + 0.2 + 0.3, 1.0]]) == _rounded([[0.1 + (0.2 + 0.3), 1.0]])
    assert _rounded([[0.6]]) != _rounded([[0.6 + 1e-10]])


def test_client_report_reads_stored_client_days_instead_of_lines(spark):
    report = analytics.client_monthly_report(spark, feeds.write_feeds(spark, feeds.run1_tables()))
    assert not report.isEmpty()
    assert not [file for file in report.inputFiles() if "t_cost" in spark.read.parquet(file).columns]


def test_fact_ids_are_made_as_days_are_stored(spark):
    wh = Warehouse.create(spark, "ids")
    rows = spark.createDataFrame([(dt.date(2026, 1, 8), "CMP_1"), (dt.date(2026, 1, 9), "other")],
                                 "report_date date, campaign_id string")
    for _ in range(2):  # new days, then days that hold rows
        wh.replace_partitions("fact_advertising", rows, [dt.date(2026, 1, 8), dt.date(2026, 1, 9)])
        found = wh.read("fact_advertising").select("id", fact_key_id("report_date", "campaign_id")).collect()
        assert len(found) == 2 and all(stored == made for stored, made in found)
