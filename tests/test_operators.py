"""Operators checked against brute-force versions on small rows built here."""

from __future__ import annotations

import hashlib
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from adpulse.functions.keys import fact_key_id
from adpulse.functions.parsing import parse_decimal, parse_int, parse_iso_date, parse_ymd
from adpulse.functions.rounding import half_away_div, mean_decimal_rounded, mean_int_rounded
from adpulse.operators.iterative import connected_components, iterative_trim, kmeans_fixed_point
from adpulse.operators.sampling import exact_sample


def test_half_away_div_matches_decimal_rounding(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10 ** 12, 10 ** 12), rng.randint(1, 10 ** 6)) for _ in range(300)]
    pairs += [(1, 2), (-1, 2), (3, 2), (-3, 2), (0, 5), (5, 0), (None, 3), (401, 2)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r["n"], r["d"]): r["q"] for r in
           df.select("n", "d", half_away_div("n", "d").alias("q")).collect()}
    for n, d in pairs:
        if n is None or d == 0:
            assert got[(n, d)] is None
            continue
        want = (Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        assert got[(n, d)] == want, (n, d)


def test_means_round_once_half_away(spark):
    df = spark.createDataFrame([("a", 200, "1.00"), ("a", 201, "1.01"), ("b", -3, "0.01"),
                                ("b", -4, "0.00"), ("c", None, None)], "g string, x int, y string")
    out = {r["g"]: (r["m"], r["u"]) for r in df.groupBy("g").agg(
        mean_int_rounded("x").alias("m"),
        mean_decimal_rounded(F.col("y").cast("decimal(5,2)"), 5, 2).alias("u")).collect()}
    assert out["a"] == (201, Decimal("1.01"))
    assert out["b"] == (-4, Decimal("0.01"))
    assert out["c"] == (None, None)


def test_strict_parsers_reject_lenient_text(spark):
    # made-up delivered values, including malformed ones
    values = ["12", "-3", "12.0", " 5", "5 ", "", None, "2147483648", "1e3", "12,5", "7.25",
              "7.255", "2025-12-8", "2025-012-08", "2025-02-30", "2025-12-08"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = {r["s"]: r for r in df.select(
        "s", parse_int("s").alias("i"), parse_decimal("s", 18, 2).alias("c"),
        parse_ymd("s").alias("d"), parse_iso_date("s").alias("iso")).collect()}
    assert rows["12"]["i"] == 12 and rows["-3"]["i"] == -3
    for bad in ("12.0", " 5", "5 ", "", "2147483648", "1e3", "12,5"):
        assert rows[bad]["i"] is None, bad
    assert rows["7.25"]["c"] == Decimal("7.25") and rows["12.0"]["c"] == Decimal("12.00")
    for bad in ("7.255", "1e3", "12,5", " 5"):
        assert rows[bad]["c"] is None, bad
    assert str(rows["2025-12-8"]["d"]) == "2025-12-08"
    assert rows["2025-012-08"]["d"] is None and rows["2025-02-30"]["d"] is None
    assert rows["2025-12-8"]["iso"] is None and str(rows["2025-12-08"]["iso"]) == "2025-12-08"


def test_fact_ids_are_injective_and_stable(spark):
    keys = [("2025-11-01", "CMP_1"), ("2025-11-01", "CMP_01"), ("2025-11-01", "CMP_001"),
            ("2025-11-02", "CMP_1"), ("2026-01-31", "CMP_0000004516"), ("2025-11-01", "cmp_1"),
            ("2025-11-01", None), ("2025-11-01", "CMP_99999999999999")]
    df = spark.createDataFrame(keys, "d string, c string").withColumn("d", F.to_date("d"))
    ids = [r[0] for r in df.select(fact_key_id("d", "c")).collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    again = [r[0] for r in df.repartition(3).orderBy("d", "c").select(fact_key_id("d", "c")).collect()]
    assert sorted(again) == sorted(ids)


def _score(group, key):
    return int(hashlib.md5(f"{group}|{key}".encode()).hexdigest()[:8], 16)


def test_ids_that_end_in_a_line_break_are_keys_of_their_own(spark):
    df = spark.createDataFrame([("2026-01-01", "CMP_0001"), ("2026-01-01", "CMP_0001\n")], "d string, c string")
    assert df.select(fact_key_id(df["d"].cast("date"), "c")).distinct().count() == 2


def test_exact_sample_matches_brute_force(spark):
    rows = [(g, f"K{i:04d}") for g, n in (("2025-11-01", 0), ("2025-11-02", 1),
                                          ("2025-11-03", 7), ("2025-11-04", 2500))
            for i in range(n)]
    df = spark.createDataFrame(rows, "g string, k string")
    sizes = spark.createDataFrame([("2025-11-02", 1), ("2025-11-03", 6), ("2025-11-04", 2000)],
                                  "g string, m long")
    got = {(r["g"], r["k"]) for r in exact_sample(df.repartition(5), "g", "k", sizes).collect()}
    want = set()
    for g, m in (("2025-11-02", 1), ("2025-11-03", 6), ("2025-11-04", 2000)):
        members = sorted((k for gg, k in rows if gg == g), key=lambda k: (_score(g, k), k))
        want |= {(g, k) for k in members[:m]}
    assert got == want
    again = {(r["g"], r["k"]) for r in exact_sample(df.coalesce(1), "g", "k", sizes).collect()}
    assert again == got


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for n, via in links:
        by_via.setdefault(via, []).append(n)
    for members in by_via.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"N{i:03d}" for i in range(120)]
    links = [(n, f"v{rng.randint(0, 80)}") for n in nodes if rng.random() < 0.7]
    links += [(n, f"w{rng.randint(0, 60)}") for n in nodes if rng.random() < 0.5]
    links += [("N000", "v-chain"), ("N119", "v-chain")]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                               spark.createDataFrame(links, "id string, via string"))
    assert {r["id"]: r["group_id"] for r in got.collect()} == _components(nodes, links)


def test_kmeans_reaches_a_fixed_point(spark):
    rng = random.Random(11)
    pts = [(f"c{i}", rng.random(), rng.random()) for i in range(200)]
    pts += [("dup1", 0.5, 0.5), ("dup2", 0.5, 0.5), ("far", 9.0, 9.0)]
    df = spark.createDataFrame(pts, "id string, x double, y double")
    assigned, centroids = kmeans_fixed_point(df, ["x", "y"], 5)
    seg = {r["id"]: r["segment"] for r in assigned.collect()}
    assert set(seg.values()) == set(range(5))
    for j, c in enumerate(centroids):
        members = [p for p in pts if seg[p[0]] == j]
        assert abs(sum(p[1] for p in members) / len(members) - c[0]) < 1e-9
        assert abs(sum(p[2] for p in members) / len(members) - c[1]) < 1e-9
    for pid, x, y in pts:
        d = [(x - c[0]) ** 2 + (y - c[1]) ** 2 for c in centroids]
        best = min(d)
        assert seg[pid] == min(j for j in range(5) if d[j] <= best + 1e-9)


def _trim(values, sigmas=3.0):
    kept, rounds = list(values), 0
    while True:
        m = sum(kept) / len(kept)
        s = (sum((x - m) ** 2 for x in kept) / len(kept)) ** 0.5
        out = [x for x in kept if abs(x - m) > sigmas * s]
        if not out:
            return kept, rounds
        kept = [x for x in kept if abs(x - m) <= sigmas * s]
        rounds += 1


def test_iterative_trim_matches_brute_force(spark):
    rng = random.Random(5)
    groups = {"a": [rng.gauss(100, 5) for _ in range(60)] + [400.0, 900.0, 3000.0],
              "b": [10.0] * 8, "c": [1.0, 2.0]}
    rows = [(g, i, x) for g, xs in groups.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "g string, i int, x double")
    state = iterative_trim(df, ["g"], "x").collect()
    for g, xs in groups.items():
        kept, rounds = _trim(xs)
        mine = [r for r in state if r["g"] == g]
        assert sorted(r["x"] for r in mine if r["kept"]) == sorted(kept)
        assert max([r["dropped_in"] or 0 for r in mine]) == rounds


def test_long_chain_of_links_is_one_group(spark):
    links = [(f"n{i:03d}", f"v{i + j}") for i in range(300) for j in (0, 1)]
    got = connected_components(spark.createDataFrame([(f"n{i:03d}",) for i in range(300)] + [("x",)], "id string"),
                               spark.createDataFrame(links, "id string, via string")).collect()
    assert {(r["id"] == "x", r["group_id"]) for r in got} == {(False, "n000"), (True, "x")} and len(got) == 301


def test_null_group_is_trimmed_like_others(spark):
    values = [(g, float(i % 3)) for g in (None, "a") for i in range(40)] + [(None, 900.0), ("a", 900.0)]
    state = iterative_trim(spark.createDataFrame(values, "g string, x double"), ["g"], "x").collect()
    assert sorted((r["g"] is None, r["x"]) for r in state if not r["kept"]) == [(False, 900.0), (True, 900.0)]


def test_ratio_is_rounded_once_and_numbers_end_with_the_text(spark):
    from adpulse.functions.parsing import INTEGER_TEXT
    from adpulse.functions.rounding import ratio_rounded
    row = spark.sql("select 10049999.99bd a, 10000000L b, '12\\n' c, '-12' d").select(
        ratio_rounded("a", "b").alias("r"), F.col("c").rlike(INTEGER_TEXT).alias("c"), F.col("d").rlike(INTEGER_TEXT).alias("d")).first()
    assert (str(row["r"]), row["c"], row["d"]) == ("1.00", False, True)
