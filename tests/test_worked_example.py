"""Hand-computed results of the four marts on a small worked example, and its variations."""

from __future__ import annotations

from decimal import Decimal as D

from adpulse.plans import checks, dimensions, loads, marts
from tests import feeds as fx


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_run1_marts(spark):
    src = fx.write_feeds(spark, fx.run1_tables())
    ps = marts.platform_stats_job(spark, src)
    assert rows(ps, ["platform", "avg_ctr", "avg_cpc", "clicks"]) == sorted(
        [("Web", D("1.50"), D("2.00"), 12), ("App", None, None, 0)], key=repr)
    sr = marts.site_reliability_job(spark, src)
    assert rows(sr, ["website", "avg_load_time", "total_errors", "status"]) == sorted(
        [("a.example", 201, 0, "OK"), ("c.example", 3000, 7, "PROBLEM")], key=repr)
    kpi = marts.client_kpi_job(spark, src)
    assert rows(kpi, ["client_name", "industry", "total_spend", "total_conversions", "cpl"]) == \
        sorted([("Alpha", "Auto", D("2.01"), 2, D("1.01")),
                ("Beta", "EdTech", D("30.00"), 0, None),
                ("Gamma", "Auto", D("0.05"), 0, None)], key=repr)
    fin = marts.agency_finance_job(spark, src)
    assert rows(fin, ["manager", "active_clients", "turnover", "commission"]) == sorted(
        [("Ann", 2, D("32.01"), D("3.20")), ("Bo", 1, D("0.05"), D("0.01"))], key=repr)


def test_second_run_moves_manager_and_keeps_inactive(spark):
    tables = fx.run1_tables()
    run2_clients = [r for r in fx.RUN1_CLIENTS if r[0] != "C3"]
    run2_clients = [("C1", "Alpha", "a.example", "Auto", "Bo") if r[0] == "C1" else r
                    for r in run2_clients]
    tables["client_feed"] += fx.clients("2026-01-09", "2026-01-09 06:00:00", run2_clients)
    tables["campaign_feed"] += fx.campaigns("2026-01-09", "2026-01-09 06:10:00",
                                            fx.RUN1_CAMPAIGNS)
    tables["ad_stat_feed"] += fx.daily("2026-01-09", "2026-01-10 05:00:00", [
        ("2026-01-09", "K1", "100", "1", "1.00", "1"),
        ("2026-01-09", "K3", "10", "1", "4.00", "0")])
    src = fx.write_feeds(spark, tables)
    fin = marts.agency_finance_job(spark, src)
    assert rows(fin, ["manager", "active_clients", "turnover", "commission"]) == sorted(
        [("Ann", 1, D("30.00"), D("3.00")), ("Bo", 2, D("7.06"), D("0.71"))], key=repr)
    dim = {r["id"]: r for r in dimensions.client_dimension_sync(spark, src).collect()}
    assert dim["C3"]["is_active"] is False
    assert str(dim["C3"]["updated_at"]) == "2026-01-08 06:00:00"
    assert dim["C1"]["is_active"] is True and dim["C1"]["manager"] == "Bo"
    gone = dimensions.soft_deleted_clients(spark, src).collect()
    assert [(r["id"], str(r["left_on"])) for r in gone] == [("C3", "2026-01-09")]


def test_namesakes_merge_or_reject_the_month(spark):
    same_industry = [("C3", "Alpha", "c.example", "Auto", "Bo") if r[0] == "C3" else r
                     for r in fx.RUN1_CLIENTS]
    src = fx.write_feeds(spark, fx.run1_tables(client_rows=same_industry))
    kpi = marts.client_kpi_job(spark, src)
    got = rows(kpi, ["client_name", "industry", "total_spend", "total_conversions", "cpl"])
    assert ("Alpha", "Auto", D("2.06"), 2, D("1.03")) in got
    other_industry = [("C2", "Alpha", "a.example", "EdTech", "Ann") if r[0] == "C2" else r
                      for r in fx.RUN1_CLIENTS]
    src = fx.write_feeds(spark, fx.run1_tables(client_rows=other_industry))
    assert marts.client_kpi_job(spark, src).count() == 0


def test_invalid_deliveries_are_rejected_whole(spark):
    repeated = fx.RUN1_CLIENTS + [("C1", "Alpha 2", "x.example", "Auto", "Ann")]
    src = fx.write_feeds(spark, fx.run1_tables(client_rows=repeated))
    outcome = {r["feed"]: r["rule"] for r in checks.feed_delivery_checks(spark, src).collect()}
    assert outcome["client_feed"] == "repeated_key"
    assert outcome["campaign_feed"] == "unknown_parent"
    assert dimensions.client_dimension_sync(spark, src).count() == 0

    orphan = fx.RUN1_CAMPAIGNS + [("K5", "C9", "Web", "search", "2025-01-01")]
    src = fx.write_feeds(spark, fx.run1_tables(campaign_rows=orphan))
    outcome = {r["feed"]: r["rule"] for r in checks.feed_delivery_checks(spark, src).collect()}
    assert outcome == {"client_feed": "ok", "campaign_feed": "unknown_parent",
                       "ad_stat_feed": "ok", "site_check_feed": "ok"}

    bad_clicks = [("2026-01-08", "K1", "100", "12.0", "2.01", "2")] + fx.RUN1_ADS[1:]
    src = fx.write_feeds(spark, fx.run1_tables(ad_rows=bad_clicks))
    outcome = {r["feed"]: r["rule"] for r in checks.feed_delivery_checks(spark, src).collect()}
    assert outcome["ad_stat_feed"] == "bad_type"
    assert loads.ad_fact_history(spark, src).count() == 0

    long_id = [("K" * 51, "C1", "Web", "search", "2025-01-01")]
    src = fx.write_feeds(spark, fx.run1_tables(campaign_rows=fx.RUN1_CAMPAIGNS + long_id))
    outcome = {r["feed"]: r["rule"] for r in checks.feed_delivery_checks(spark, src).collect()}
    assert outcome["campaign_feed"] == "too_long"


def test_text_is_kept_exactly(spark):
    odd_names = [("C1", 'Бета, "Б"', "a.example", "Auto", "Ann "),
                 ("C2", "  spaced  ", None, None, "ann")] + fx.RUN1_CLIENTS[2:]
    src = fx.write_feeds(spark, fx.run1_tables(client_rows=odd_names))
    dim = {r["id"]: r for r in dimensions.client_dimension_sync(spark, src).collect()}
    assert dim["C1"]["name"] == 'Бета, "Б"' and dim["C1"]["manager"] == "Ann "
    assert dim["C2"]["name"] == "  spaced  " and dim["C2"]["website"] is None
    fin = marts.agency_finance_job(spark, src)
    assert {r["manager"] for r in fin.collect()} == {"Ann ", "ann", "Bo"}


def test_late_and_unknown_lines_are_quarantined(spark):
    src = fx.write_feeds(spark, fx.run1_tables())
    q = {(r["campaign_id"], r["reason"]) for r in checks.fact_line_quarantine(spark, src).collect()}
    assert q == {("K9", "unknown_campaign"), ("K4", "other_date")}
