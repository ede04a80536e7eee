"""The daily load and its restartable backfill on small feeds built here."""

from __future__ import annotations

from adpulse.operators.maintenance import Warehouse
from tests import feeds as fx


def _tables():
    t = fx.run1_tables()
    run2_clients = [("C1", "Alpha", "a.example", "Auto", "Bo") if r[0] == "C1" else r
                    for r in fx.RUN1_CLIENTS if r[0] != "C3"]
    t["client_feed"] += fx.clients("2026-01-09", "2026-01-09 06:00:00", run2_clients)
    t["ad_stat_feed"] += fx.daily("2026-01-09", "2026-01-10 05:00:00", [
        ("2026-01-09", "K1", "100", "1", "1.00", "1"),
        ("2026-01-09", "K3", "10", "1", "4.00", "0")])
    t["site_check_feed"] += fx.daily("2026-01-09", "2026-01-10 05:30:00", [
        ("2026-01-09", "C1", "300", "100.0", "0")])
    # 2026-01-10 has an advertising file but no site file: the run fails.
    t["ad_stat_feed"] += fx.daily("2026-01-10", "2026-01-11 05:00:00", [
        ("2026-01-10", "K1", "100", "1", "1.00", "1")])
    return t


def test_reopening_finishes_an_interrupted_dimension_copy(spark):
    wh = Warehouse.create(spark, "test-interrupted")
    wh.overwrite_table("clients", spark.createDataFrame([("C1", "Alpha")], "id string, name string"))
    newer = spark.createDataFrame([("C1", "Alpha"), ("C2", "Beta")], "id string, name string")
    wh.conform("clients", newer).write.mode("overwrite").parquet(f"{wh.root}/_staged/clients")
    assert Warehouse.open(spark, wh.root).read("clients").count() == 2
