"""Reports on the sf0.01 tables checked against brute-force versions and their own laws."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from adpulse.plans import analytics, approx, campaigns, checks, clients, dimensions, loads
from adpulse.plans.history import FeedHistory
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base(spark):
    src = data_dir("sf0.01")
    h = FeedHistory(spark, src)
    facts = [r.asDict() for r in h.ad_facts.collect()]
    cmp = {r["id"]: r.asDict() for r in h.campaign_dimension.collect()}
    cl = {r["id"]: r.asDict() for r in h.client_dimension.collect()}
    return {"src": src, "facts": facts, "campaigns": cmp, "clients": cl}


def month(d):
    return d.replace(day=1)


def q2(x):
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_top_clients_by_spend(spark, base):
    spend = defaultdict(Decimal)
    for f in base["facts"]:
        c = base["campaigns"].get(f["campaign_id"])
        if c and c["client_id"] in base["clients"]:
            spend[(month(f["report_date"]), c["client_id"])] += f["cost"]
    want = set()
    for m in {k[0] for k in spend}:
        vals = {cid: v for (mm, cid), v in spend.items() if mm == m}
        for cid, v in vals.items():
            rank = 1 + sum(1 for o in vals.values() if o > v)
            if rank <= 10:
                want.add((m, cid, v, rank))
    got = {(r["report_month"], r["client_id"], r["spend"], r["spend_rank"])
           for r in analytics.top_clients_by_spend(spark, base["src"]).collect()}
    assert got == want


def test_top_campaigns_by_cpl(spark, base):
    tot = defaultdict(lambda: [Decimal(0), 0])
    for f in base["facts"]:
        c = base["campaigns"].get(f["campaign_id"])
        if c:
            t = tot[(month(f["report_date"]), c["platform"], f["campaign_id"])]
            t[0] += f["cost"]
            t[1] += f["conversions"]
    groups = defaultdict(dict)
    for (m, p, cid), (cost, conv) in tot.items():
        if conv > 0:
            groups[(m, p)][cid] = (Fraction(cost) / conv, cost, conv)
    want = set()
    for (m, p), vals in groups.items():
        for cid, (x, cost, conv) in vals.items():
            rank = 1 + sum(1 for o in vals.values() if o[0] < x)
            if rank <= 5:
                want.add((m, p, cid, cost, conv, q2(Decimal(x.numerator) / Decimal(x.denominator)), rank))
    got = {(r["report_month"], r["platform"], r["campaign_id"], r["cost"], r["conversions"],
            r["cpl"], r["cpl_rank"]) for r in analytics.top_campaigns_by_cpl(spark, base["src"]).collect()}
    assert got == want


def test_running_totals_and_lifetimes(spark, base):
    day = defaultdict(Decimal)
    for f in base["facts"]:
        c = base["campaigns"].get(f["campaign_id"])
        if c and c["client_id"] is not None:
            day[(c["client_id"], f["report_date"])] += f["cost"]
    got = {(r["client_id"], r["report_date"]): (r["day_spend"], r["month_to_date"])
           for r in analytics.client_spend_running_total(spark, base["src"]).collect()}
    assert set(got) == set(day)
    for (cid, d), v in day.items():
        mtd = sum(x for (c2, d2), x in day.items() if c2 == cid and month(d2) == month(d) and d2 <= d)
        assert got[(cid, d)] == (v, mtd)
    life = {r["campaign_id"]: r for r in analytics.campaign_lifetime_totals(spark, base["src"]).collect()}
    per = defaultdict(list)
    for f in base["facts"]:
        per[f["campaign_id"]].append(f)
    assert set(life) == set(per)
    for cid, rows in list(per.items())[:300]:
        r = life[cid]
        imp, clk = sum(x["impressions"] for x in rows), sum(x["clicks"] for x in rows)
        assert r["active_days"] == len(rows) and r["impressions"] == imp and r["clicks"] == clk
        want = None if imp == 0 else q2(Decimal(clk * 100) / Decimal(imp))
        assert r["ctr_pct"] == want


def test_incident_streaks_are_maximal_runs(spark, base):
    from adpulse.plans import marts
    h = FeedHistory(spark, base["src"])
    problems = defaultdict(dict)
    for r in marts.site_reliability(h.site_facts, h.client_dimension).collect():
        if r["status"] == "PROBLEM":
            problems[r["website"]][r["check_date"]] = r["total_errors"]
    want = set()
    for site, days in problems.items():
        ordered = sorted(days)
        start = prev = ordered[0]
        for d in ordered[1:] + [None]:
            if d is not None and (d - prev).days == 1:
                prev = d
                continue
            want.add((site, start, prev, (prev - start).days + 1,
                      sum(v for k, v in days.items() if start <= k <= prev)))
            if d is not None:
                start = prev = d
    got = {(r["website"], r["start_date"], r["end_date"], r["days"], r["total_errors"])
           for r in analytics.site_incident_streaks(spark, base["src"]).collect()}
    assert got == want


def test_reconciliation_laws(spark, base):
    for r in loads.mart_reconciliation(spark, base["src"]).collect():
        assert r["finance_turnover"] == r["joined_cost"]
        assert r["kpi_spend"] is None or r["kpi_spend"] == r["joined_cost"]
        assert r["fact_cost"] >= r["joined_cost"]


def test_roster_and_history_laws(spark, base):
    h = FeedHistory(spark, base["src"])
    lines = {(r[0], r[1]): r[2] for r in h.client_outcomes.where("accepted").select(
        "snapshot_date", "received_at", "lines").collect()}
    for r in dimensions.client_roster_changes(spark, base["src"]).collect():
        assert r["added"] + r["returned"] + r["changed"] + r["unchanged"] == \
            lines[(r["snapshot_date"], r["received_at"])]
    versions = defaultdict(list)
    for r in dimensions.client_history_scd2(spark, base["src"]).collect():
        versions[r["id"]].append(r)
    final = base["clients"]
    assert set(versions) == set(final)
    for cid, vs in versions.items():
        vs.sort(key=lambda r: r["valid_from"])
        for a, b in zip(vs, vs[1:]):
            assert a["valid_to"] == b["valid_from"]
        assert vs[-1]["valid_to"] is None
        assert vs[-1]["is_active"] == final[cid]["is_active"]
        assert vs[-1]["name"] == final[cid]["name"]


def test_linked_groups_match_union_find(spark, base):
    parent = {c: c for c in base["clients"]}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for cid, c in base["clients"].items():
        if c["website"] is not None:
            by_value[("w", c["website"])].append(cid)
        if c["name"] is not None:
            by_value[("n", c["name"])].append(cid)
    for ids in by_value.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    got = {r["id"]: (r["group_id"], r["group_size"])
           for r in clients.linked_client_groups(spark, base["src"]).collect()}
    sizes = defaultdict(int)
    for cid in base["clients"]:
        sizes[find(cid)] += 1
    assert got == {cid: (find(cid), sizes[find(cid)]) for cid in base["clients"]}


def test_sample_sizes_and_sketch_tolerances(spark, base):
    h = FeedHistory(spark, base["src"])
    seen = {r["id"]: r["first_seen"] for r in h.campaign_first_seen.collect()}
    per_day = defaultdict(int)
    for r in campaigns.exact_campaign_sample(spark, base["src"]).collect():
        assert seen[r["campaign_id"]] <= r["run_date"]
        per_day[r["run_date"]] += 1
    for d, n in per_day.items():
        pop = sum(1 for v in seen.values() if v <= d)
        assert n == math.floor(0.8 * pop + 0.5)
    exact = defaultdict(set)
    for f in base["facts"]:
        c = base["campaigns"].get(f["campaign_id"])
        if c and c["client_id"] in base["clients"]:
            exact[(month(f["report_date"]), base["clients"][c["client_id"]]["manager"])].add(c["client_id"])
    est = {(r[0], r[1]): r[2] for r in approx.approx_active_clients(spark, base["src"]).collect()}
    assert set(est) == set(exact)
    for k, ids in exact.items():
        assert abs(est[k] - len(ids)) <= 0.05 * len(ids)
    share = defaultdict(Decimal)
    month_cost = defaultdict(Decimal)
    for f in base["facts"]:
        share[(month(f["report_date"]), f["campaign_id"])] += f["cost"]
        month_cost[month(f["report_date"])] += f["cost"]
    got = {(r[0], r[1]): r[2] for r in approx.approx_top_campaigns_by_cost(spark, base["src"]).collect()}
    for (m, cid), v in share.items():
        s = v / month_cost[m]
        if s >= Decimal("0.001"):
            assert abs(got[(m, cid)] - float(v)) <= 0.01 * float(v)
        if s < Decimal("0.0009"):
            assert (m, cid) not in got


def test_delivery_checks_are_consistent(spark, base):
    outcomes = {(r["feed"], r["feed_date"], r["received_at"]): r
                for r in checks.feed_delivery_checks(spark, base["src"]).collect()}
    counts = {(r["feed"], r["feed_date"], r["received_at"]): r
              for r in checks.feed_load_counts(spark, base["src"]).collect()}
    assert set(outcomes) == set(counts)
    for k, o in outcomes.items():
        c = counts[k]
        assert c["lines_read"] == o["lines"] >= c["lines_loadable"]
        assert c["rows_written"] == (c["lines_loadable"] if o["rule"] == "ok" else 0)
    dup = checks.duplicate_fact_keys(spark, base["src"]).collect()
    rejected = {(k[1], k[2]) for k, o in outcomes.items()
                if k[0] == "ad_stat_feed" and o["rule"] == "repeated_key"}
    assert {(r["file_date"], r["received_at"]) for r in dup} == rejected


def test_load_time_quantiles_within_rank_tolerance(spark, base):
    h = FeedHistory(spark, base["src"])
    site_of = {cid: c["website"] for cid, c in base["clients"].items()}
    groups = defaultdict(list)
    for r in h.site_facts.collect():
        if r["client_id"] in site_of:
            groups[(month(r["check_date"]), site_of[r["client_id"]])].append(r["load_time_ms"])
    got = {(r["report_month"], r["website"]): r
           for r in approx.approx_load_time_quantiles(spark, base["src"]).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        r = got[k]
        assert r["checks"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack, (k, q)
