"""Bucketed tables join where they lie, and advised budgets win more conversions for the same money."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from adpulse.operators.buckets import in_buckets
from adpulse.plans import budgets
from tests.conftest import data_dir

OWNERS = "campaign_id string, client_id string, platform string"
DAYS = "campaign_id string, report_date date, cost decimal(18,2), conversions int"


def _exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange " in line for line in plan.splitlines())


def test_joins_and_groups_on_the_key_move_no_rows(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).selectExpr("id % 50 AS k", "id AS v")
        names = spark.range(40).selectExpr("id AS k", "concat('n', id) AS name")
        plain = facts.join(names, "k").groupBy("k", "name").count()
        bucketed = in_buckets(facts, "k").join(in_buckets(names, "k"), "k").groupBy("k", "name").count()
        assert _exchanges(plain) > 0 and _exchanges(bucketed) == 0
        assert sorted(plain.collect()) == sorted(bucketed.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_power_of_spend_is_learned_within_campaigns(spark):
    draw, rows = random.Random(2), []
    for n in range(30):
        for week in range(12):
            cost = draw.uniform(100, 3000)
            rows.append((f"K{n}", dt.date(2025, 11, 3) + dt.timedelta(weeks=week), round(cost, 2),
                         round((1 + n) * 3 * cost ** 0.6)))
    days = spark.createDataFrame(rows, "campaign_id string, report_date date, cost double, conversions int")
    assert abs(budgets.spend_power(days) - 0.6) < 0.02
    assert budgets.spend_power(days.limit(0)) == 0.5


def _check_laws(rows) -> None:
    clients = defaultdict(list)
    for r in rows:
        clients[r["client_id"]].append(r)
    for own in clients.values():
        left = sum(r["spend"] for r in own) - sum(r["advised_spend"] for r in own)
        assert 0 <= left <= len(own) * 0.01
        assert sum(r["advised_conversions"] for r in own) >= sum(r["expected_conversions"] for r in own) * 0.9999 - 0.01


def test_better_campaigns_get_more_of_the_same_money(spark):
    start = dt.date(2026, 1, 1)
    days = [(name, start + dt.timedelta(days=n), 100, won) for name, won in
            [("good", 9), ("poor", 1), ("alone", 4), ("stranger", 5)] for n in range(30)]
    facts = spark.createDataFrame(days, "campaign_id string, report_date date, cost int, conversions int").selectExpr(
        "campaign_id", "report_date", "cast(cost AS decimal(18,2)) cost", "conversions")
    owners = spark.createDataFrame([("good", "C1", "Web"), ("poor", "C1", None), ("alone", "C2", "Web"),
                                    ("idle", "C2", "Web")], OWNERS)
    rows = budgets.advised_budgets(facts, owners).collect()
    _check_laws(rows)
    advised = {r["campaign_id"]: r["advised_spend"] for r in rows}
    assert set(advised) == {"good", "poor", "alone"}
    assert advised["good"] > 3000 > advised["poor"] > 0 and advised["alone"] == 3000
    none = facts.selectExpr("campaign_id", "report_date", "cost", "0 AS conversions")
    assert {r["advised_spend"] for r in budgets.advised_budgets(none, owners).collect()} == {3000}
    assert budgets.advised_budgets(spark.createDataFrame([], DAYS), owners).isEmpty()


def test_advice_on_whole_feeds_keeps_every_budget(spark):
    rows = budgets.budget_reallocation(spark, data_dir("sf0.01")).collect()
    assert rows
    _check_laws(rows)
    _check_laws(budgets.budget_reallocation(spark, data_dir("odd")).collect())  # may hold no accepted delivery
