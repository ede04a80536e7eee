"""Reports on a loaded warehouse, churn risk, and snapshot reports on small feeds built here."""

from __future__ import annotations

import datetime as dt

from adpulse.operators.maintenance import Warehouse
from adpulse.plans import checks, dimensions, models
from tests import feeds as fx
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_clients_without_spend_are_more_likely_to_leave(spark):
    """Of two kinds of clients, those whose campaigns stand still leave at each snapshot."""
    tables = {"client_feed": [], "campaign_feed": [], "ad_stat_feed": [], "site_check_feed": []}
    person = lambda c: (c, f"Name {c}", f"{c}.example", "Auto", "Ann")
    for week in range(4):
        day = dt.date(2026, 1, 5) + dt.timedelta(7 * week)
        busy, idle = [f"B{i}" for i in range(10)], [f"I{week}{i}" for i in range(5)]
        tables["client_feed"] += fx.clients(str(day), f"{day} 06:00:00", [person(c) for c in busy + idle])
        tables["campaign_feed"] += fx.campaigns(str(day), f"{day} 07:00:00", [
            (f"K{c}", c, "Web", "search", "2025-01-01") for c in busy + idle])
        tables["ad_stat_feed"] += fx.daily(str(day), f"{day} 23:00:00", [
            (str(day), f"K{c}", "100", "10", "50.00", "5") for c in busy])
    risk = {r["id"]: r["risk"] for r in models.client_churn_risk(spark, fx.write_feeds(spark, tables)).collect()}
    assert len(risk) == 15 and all(0 <= r <= 1 for r in risk.values())
    assert min(r for c, r in risk.items() if c[0] == "I") > max(r for c, r in risk.items() if c[0] == "B")
    assert models.client_churn_risk(spark, fx.write_feeds(spark, {})).collect() == []


def test_changes_between_snapshots(spark):
    tables = fx.run1_tables()
    tables["client_feed"] += fx.clients("2026-01-15", "2026-01-15 06:00:00", [
        ("C1", "Alpha", "a.example", "Auto", None), ("C2", "Alpha", "a.example", "EdTech", "Ann"),
        ("C3", "Gamma", "c.example", "Auto", "Bo")])
    tables["campaign_feed"] += fx.campaigns("2026-01-15", "2026-01-15 06:10:00", [
        ("K1", "C2", "App", "search", "2025-01-01"), ("K2", "C2", "Web", "search", "2025-01-01")])
    src = fx.write_feeds(spark, tables)
    later = fx.d("2026-01-15")
    assert rows(dimensions.manager_reassignments(spark, src)) == [(later, "C1", "Ann", None)]
    assert rows(dimensions.campaign_attribute_changes(spark, src)) == [
        (later, "K1", ["client_id", "platform"], "Web", "App")]
    assert rows(dimensions.shared_websites(spark, src)) == [("a.example", 2, ["C1", "C2"])]
    assert rows(dimensions.namesake_clients(spark, src)) == [("Alpha", 2, 2, ["C1", "C2"])]


def test_a_month_that_lost_its_facts_is_emptied(spark):
    wh = Warehouse.create(spark, "months")
    rows = lambda *months: spark.createDataFrame([(m, "Ann", 1, 2.0) for m in months], "report_month string, manager string, "
                                                 "active_clients int, turnover double")
    wh.write_whole("agency_finance", rows("2026-01-01", "2026-02-01"))
    left = wh.write_whole("agency_finance", rows("2026-02-01")).collect()
    assert [str(r["report_month"]) for r in left] == ["2026-02-01"]


def test_every_delivery_is_recorded(spark):
    wh = Warehouse.create(spark, "outcomes")
    found = checks.feed_delivery_checks(spark, data_dir("sf0.01"), wh).count()
    assert found == wh.read("delivery_log").count() > wh.read("delivery_log").where("rule <> 'ok'").count()


def test_a_spike_in_a_steady_series_is_unusual(spark):
    days = [(dt.date(2026, 1, d), "steady", 10, 5.0 if d != 20 else 900.0, 1) for d in range(1, 29)]
    days += [(dt.date(2026, 1, d), "flat", 3, 7.0, 0) for d in range(1, 29)]
    days += [(dt.date(2026, 1, d), "varied", 100 + d % 7, 50.0 + d % 5, d % 3) for d in range(1, 29)]
    facts = spark.createDataFrame(days, "report_date date, campaign_id string, clicks int, cost double, conversions int")
    unusual = {(r["report_date"].day, r["campaign_id"]) for r in models.anomaly_scores(facts).where("is_anomaly").collect()}
    assert unusual == {(20, "steady")}
