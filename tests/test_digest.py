"""SQL with a bound run date on stored tables, and datasets that are made once."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from adpulse.operators.maintenance import Warehouse
from adpulse.plans import digest
from adpulse.sources.once import made_once
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def stored_tables(spark):
    wh = Warehouse.create(spark, "digest-test")
    wh.overwrite_table("clients", spark.createDataFrame([("C1", "Ann"), ("C2", "Ann"), ("C3", None), ("C4", "Bo")], "id string, manager string"))
    wh.overwrite_table("campaigns", spark.createDataFrame([("K1", "C1"), ("K2", "C2"), ("K3", "C3"), ("K9", None)], "id string, client_id string"))
    day = dt.date(2025, 12, 3)
    ads = [(day, "K1", "1.50"), (day, "K2", "2.00"), (dt.date(2025, 11, 27), "K1", "4.00"), (dt.date(2025, 11, 26), "K1", "8.00"),
           (dt.date(2025, 12, 1), "K3", "16.00"), (dt.date(2025, 12, 4), "K1", "32.00"), (day, "K9", "64.00")]
    wh.replace_partitions("fact_advertising", spark.createDataFrame(
        [(d, k, Decimal(c)) for d, k, c in ads], "report_date date, campaign_id string, cost decimal(18,2)"))
    wh.replace_partitions("fact_site_health", spark.createDataFrame(
        [(day, "C1", 3), (day, "C2", 0), (day, "C4", 0), (dt.date(2025, 12, 2), "C4", 5)], "check_date date, client_id string, server_errors int"))
    return wh


def test_digest_of_a_bound_date(spark, stored_tables):
    for _ in range(2):  # a second run replaces the first one's rows
        found = {r["manager"]: tuple(map(float, r[2:])) for r in
                 digest.manager_daily_digest(spark, "", "2025-12-03", warehouse=stored_tables).collect()}
        assert found == {"Ann": (3.5, 7.5, 3.5, 1), None: (0, 16, 16, 0), "Bo": (0, 0, 0, 0)}
    assert stored_tables.read("manager_digest").count() == 3


def test_values_never_become_sql(spark, stored_tables):
    with pytest.raises(ValueError):
        digest.manager_daily_digest(spark, "", "2025-12-03' OR '1' = '1", warehouse=stored_tables)
    rows = stored_tables.query("SELECT id FROM clients WHERE manager = :who", who="Ann' OR '1' = '1")
    assert rows.count() == 0 and spark.catalog.currentDatabase() == "default"


def test_a_dataset_is_complete_or_absent(spark, tmp_path):
    def interrupted():
        spark.range(3).write.parquet(f"{tmp_path}/list/broken")
        (tmp_path / "list" / "broken" / "_SUCCESS").unlink()
        raise KeyboardInterrupt
    with pytest.raises(KeyboardInterrupt):
        made_once(spark, f"{tmp_path}/list", interrupted)
    assert made_once(spark, f"{tmp_path}/list", lambda: spark.range(5)).count() == 5
    assert made_once(spark, f"{tmp_path}/list", lambda: spark.range(7)).count() == 5


def test_simulated_files_repeat_and_cover_four_fifths(spark, tmp_path):
    days = [dt.date(2026, 2, 1), dt.date(2026, 2, 2)]
    runs = [digest.simulated_daily_files(spark, data_dir("sf0.001"), days, str(tmp_path)).collect() for _ in range(2)]
    assert sorted(runs[0]) == sorted(runs[1])
    listed = spark.read.parquet(f"{tmp_path}/campaigns/*").count()
    assert Counter(r["date"] for r in runs[0]) == dict.fromkeys(days, round(0.8 * listed))
    assert all(100 <= r["impressions"] <= 5000 and r["clicks"] <= r["impressions"] * 0.05 and r["conversions"] <= r["clicks"] * 0.1 for r in runs[0])
