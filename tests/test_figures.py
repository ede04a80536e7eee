"""Monthly figures kept by differences and mergeable distinct counts, against full recomputation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.operators.maintenance import Warehouse
from adpulse.plans import figures, marts
from adpulse.plans.history import FeedHistory
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def history(spark):
    return FeedHistory(spark, data_dir("sf0.001"))


def logged(wh):
    return sorted((tuple(r) for r in wh.read("manager_figures").drop("updated_at").collect()), key=repr)


def test_figures_after_redeliveries_equal_the_marts(spark, history):
    deliveries, sums = (df.persist() for df in figures.delivered_sums(history))
    at_once, step_by_step = Warehouse.create(spark, "at-once"), Warehouse.create(spark, "in-steps")
    figures.apply_deliveries(at_once, deliveries, sums, history.client_dimension)
    cuts = [dt.datetime(2025, 12, 10), dt.datetime(2026, 1, 5), dt.datetime(2100, 1, 1)]
    for start, end in zip([dt.datetime(1970, 1, 1), *cuts], cuts):
        part = (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end))
        for _ in range(2 if end == cuts[1] else 1):  # one call is repeated, as after a stop
            figures.apply_deliveries(step_by_step, deliveries.where(part), sums.where(part), history.client_dimension)
    assert logged(at_once) == logged(step_by_step)
    finance = marts.agency_finance(history.ad_facts, history.campaign_dimension, history.client_dimension)
    kpi = marts.client_kpi(history.ad_facts, history.campaign_dimension, history.client_dimension)
    for wh in (at_once, step_by_step):
        for name, wanted in (("agency_finance", finance), ("client_kpi", kpi)):
            assert set(wh.read(name).select(*wanted.columns).collect()) == set(wanted.collect()), name
    last = {}
    for r in sorted(at_once.read("manager_figures").collect(), key=lambda r: (r["received_at"], r["file_date"])):
        last[r["report_month"], r["manager"]] = (r["active_clients"], r["turnover"])
    held = {(r["report_month"], r["manager"]): (r["active_clients"], r["turnover"]) for r in finance.collect()}
    assert {k: v for k, v in last.items() if v != (0, 0)} == held


def test_reach_equals_distinct_counts(spark, history):
    owners = {r["id"]: (r["client_id"], r["platform"]) for r in history.campaign_dimension.collect()}
    seen = defaultdict(set)
    for r in history.ad_facts.select("report_date", "campaign_id").collect():
        client, platform = owners.get(r["campaign_id"], (None, None))
        if client is not None:
            seen[r["report_date"], platform].add(client)
    days = [r[0] for r in history.ad_facts.select("report_date").distinct().collect()]
    wanted = set()
    for n in range((max(days) - min(days)).days + 1):
        day = min(days) + dt.timedelta(days=n)
        for platform in {p for _, p in seen}:
            counts = [len(set().union(*(seen.get((day - dt.timedelta(days=k), platform), ()) for k in range(length))))
                      for length in (1, 7, 30, 90)]
            if counts[-1]:
                wanted.add((day, platform, *counts))
    assert set(map(tuple, figures.platform_client_reach(spark, data_dir("sf0.001")).collect())) == wanted
    periods = defaultdict(set)
    for (day, platform), clients in seen.items():
        periods["month", day.replace(day=1), platform] |= clients
        periods["quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1), platform] |= clients
    found = {tuple(r)[:3]: r["clients"] for r in figures.platform_client_periods(spark, data_dir("sf0.001")).collect()}
    assert found == {k: len(v) for k, v in periods.items()}
