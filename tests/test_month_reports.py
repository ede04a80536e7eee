"""Monthly reports, restatements and the database report on small hand-made tables."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from adpulse.plans import analytics, loads
from tests import feeds as fx

JAN = fx.d("2026-01-01")


@pytest.fixture(scope="module")
def source(spark):
    tables = fx.run1_tables()
    moved = [("C1", "Alpha", "a.example", "Auto", "Bo"), *fx.RUN1_CLIENTS[1:]]
    tables["client_feed"] += fx.clients("2026-01-09", "2026-01-09 06:00:00", moved)
    tables["raw_clients"] = [(1, " A", fx.d("2025-01-15")), (2, " A", fx.d("2025-01-20")), (3, None, None)]
    tables["raw_orders"] = [
        (1, 1, D("10.00"), fx.d("2025-03-01")), (2, 1, None, fx.d("2025-03-02")),
        (3, 2, D("5.00"), fx.d("2024-12-31")), (4, 3, D("7.00"), fx.d("2025-03-01")),
        (5, None, D("1.00"), fx.d("2025-03-01")), (6, 9, D("1.00"), fx.d("2025-03-01")),
        (7, 2, D("1.00"), None)]
    return fx.write_feeds(spark, tables)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_client_report_joins_spend_and_site_health(spark, source):
    rows = {r["client_id"]: r for r in analytics.client_monthly_report(spark, source).collect()}
    assert set(rows) == {"C1", "C2", "C3"}
    assert tuple(rows["C1"]) == (JAN, "C1", "Alpha", D("2.01"), 2, D("1.01"), [("Web", D("2.01"))],
                                 D("100.00"), 0, D("0.00"))
    assert tuple(rows["C3"]) == (JAN, "C3", "Gamma", D("0.05"), 0, None, [("App", D("0.05"))],
                                 D("95.50"), 1, D("0.05"))


def test_cost_is_credited_to_the_manager_of_the_day(spark, source):
    assert _rows(analytics.manager_handover_finance(spark, source)) == [
        (JAN, "Ann", D("32.01"), D("3.20"), D("30.00")), (JAN, "Bo", D("0.05"), D("0.01"), D("2.06"))]


def test_uptime_and_pacing(spark, source):
    assert _rows(analytics.site_uptime_sla(spark, source, "95.50")) == [
        (JAN, "Ann", 1, 1, D("100.00")), (JAN, "Bo", 2, 0, D("0.00"))]
    pace = {r["campaign_id"]: tuple(r)[2:] for r in analytics.campaign_pacing(spark, source).collect()}
    assert pace["K2"] == (D("30.00"), D("7.74"), D("22.26"))


def test_restatements_show_added_removed_and_changed_campaigns(spark):
    tables = fx.run1_tables()
    tables["ad_stat_feed"] += fx.daily("2026-01-08", "2026-01-10 05:00:00", [
        ("2026-01-08", "K1", "100", "2", "3.00", "2"), ("2026-01-08", "K3", "0", "0", "0.05", "0"),
        ("2026-01-08", "K4", "10", "1", "1.00", "1")])
    found = loads.restated_ad_facts(spark, fx.write_feeds(spark, tables)).drop("file_date", "received_at")
    assert _rows(found) == [("K1", "changed", D("2.01"), D("3.00"), 2, 2),
                            ("K2", "removed", D("30.00"), None, 0, None),
                            ("K4", "added", None, D("1.00"), None, 1)]
