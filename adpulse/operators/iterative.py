"""Iterative DataFrame algorithms whose driver loop only holds a few numbers.

Each pass is a distributed job; between passes the working table is
checkpointed to the session's checkpoint folder so lineage stays short and a
lost executor only recomputes one pass.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.components import linked_groups
from adpulse.session import checkpoint_root, stored


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a pass reliably (``checkpoint``) so the next pass starts from stored data."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a column ``id``; ``links`` has ``id`` and ``via``, meaning the
    node belongs to the shared value ``via`` (a website or a name). All nodes
    sharing a value are linked, but no pairs are emitted: each is linked to the
    first node with that value. Returns ``id`` and ``group_id``.
    """
    first = links.groupBy("via").agg(F.min("id").alias("b"))
    groups = linked_groups(links.join(first, "via").select(F.col("id").alias("a"), "b"))
    return (nodes.select("id").distinct().join(groups, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("group_id", "id").alias("group_id")))


def kmeans_fixed_point(points: DataFrame, dims: list[str], k: int, tol: float = 1e-9) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd's k-means until a fixed point; returns (id, segment) rows and the centroids.

    Seeds are chosen deterministically by farthest-point selection among the
    points. A point joins the lowest-numbered centroid within ``tol`` of its
    nearest distance. An emptied segment is reseeded with the point farthest
    from its own centroid. Only ``k`` centroids ever reach the driver.
    Passes end when the centroids repeat to 12 decimals: the last digits of a mean
    depend on the order in which tasks finish, and need never repeat.
    """
    pts = _cut(points.select("id", *dims))
    vec = [F.col(c) for c in dims]
    seed_order = F.xxhash64(*vec)
    first = pts.orderBy(seed_order, "id").select(*dims).first() if k > 0 and dims else None
    if first is None:
        return pts.select("id", F.lit(0).alias("segment")).where(F.lit(False)), []
    centroids = [[float(first[c]) for c in dims]]
    while len(centroids) < k:
        far = pts.withColumn("_d", _min_dist(vec, centroids)).orderBy(
            F.desc("_d"), seed_order, "id").select(*dims, "_d").first()
        if far is None or far["_d"] <= 0:
            break
        centroids.append([float(far[c]) for c in dims])
    seen: set[tuple] = set()
    while (state := _rounded(centroids)) not in seen:
        seen.add(state)
        assigned = _assigned(pts, vec, centroids, tol)
        means = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in dims]).collect()
        new = [list(c) for c in centroids]
        present = set()
        for row in means:
            new[row["segment"]] = [float(row[c]) for c in dims]
            present.add(row["segment"])
        empty = [j for j in range(len(centroids)) if j not in present]
        if empty:
            far = assigned.withColumn("_d", _min_dist(vec, centroids)).orderBy(
                F.desc("_d"), "id").select(*dims).limit(len(empty)).collect()
            for j, row in zip(empty, far):
                new[j] = [float(row[c]) for c in dims]
        centroids = new
    return _assigned(pts, vec, centroids, tol).select("id", "segment"), centroids


def _rounded(centroids: list[list[float]]) -> tuple:
    return tuple(tuple(round(x, 12) for x in centroid) for centroid in centroids)


def _dist(vec, centroid) -> F.Column:
    terms = [(v - F.lit(c)) * (v - F.lit(c)) for v, c in zip(vec, centroid)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def _min_dist(vec, centroids) -> F.Column:
    return F.least(*[_dist(vec, c) for c in centroids]) if len(centroids) > 1 \
        else _dist(vec, centroids[0])


def _assigned(pts: DataFrame, vec, centroids, tol) -> DataFrame:
    """The points with their ``segment``; each distance is a column, so that it is computed once."""
    names = [f"_d{j}" for j in range(len(centroids))]
    measured = pts.select("*", *[_dist(vec, c).alias(name) for name, c in zip(names, centroids)])
    best = F.least(*names) if len(names) > 1 else F.col(names[0])
    out = F.lit(len(centroids) - 1)
    for j in reversed(range(len(centroids))):
        out = F.when(F.col(names[j]) <= F.col("_best") + F.lit(tol), F.lit(j)).otherwise(out)
    return measured.withColumn("_best", best).select(*pts.columns, out.cast("int").alias("segment"))


def iterative_trim(values: DataFrame, group_cols: list[str], value_col: str,
                   sigmas: float = 3.0) -> DataFrame:
    """Repeatedly drop values more than ``sigmas`` population deviations from their group mean.

    Every pass computes each group's mean and deviation over its kept values
    and drops the outliers; a group is done when a pass drops nothing from it. What a pass
    keeps lies between two values, so the values are stored once and each pass only reads
    them beside a table with one row per group, which is broadcast. Returns the values with
    ``kept`` and ``dropped_in``, the pass that dropped them.
    """
    rows, x = stored(values), F.col(value_col)
    same = [F.col(c).eqNullSafe(F.col(f"_group_{c}")) for c in group_cols]
    keys = {c: f"_group_{c}" for c in group_cols}
    figures = [F.count(x).alias("_rows"), F.min(x).alias("_low"), F.max(x).alias("_high"), F.avg(x).alias("_m"),
               F.stddev_pop(x).alias("_s")]
    groups, spans = stored(rows.where(x.isNotNull()).groupBy(*group_cols).agg(*figures).withColumnsRenamed(keys)), []
    for n in count(1):
        near = x.between(F.col("_low"), F.col("_high")) & (F.abs(x - F.col("_m")) <= F.lit(sigmas) * F.col("_s"))
        left = rows.join(F.broadcast(groups), same).where(near).groupBy(*group_cols).agg(*figures)
        before = groups.select(*keys.values(), F.col("_rows").alias("_before"))
        groups = stored(before.join(left, same, "left").where(F.coalesce("_rows", F.lit(0)) < F.col("_before")).select(
            *keys.values(), F.coalesce("_rows", F.lit(0)).alias("_rows"), "_low", "_high", "_m", "_s"))
        if groups.isEmpty():
            break
        spans.append(groups.select(*keys.values(), F.struct(F.lit(n).alias("n"), "_low", "_high").alias("_span")))
    if not spans:
        return rows.withColumns({"kept": F.lit(True), "dropped_in": F.lit(None).cast("int")})
    limits = reduce(DataFrame.unionAll, spans).groupBy(*keys.values()).agg(F.sort_array(F.collect_list("_span")).alias("_spans"))
    outside = F.filter("_spans", lambda s: x.isNotNull() & ~F.coalesce(x.between(s["_low"], s["_high"]), F.lit(False)))
    dropped = rows.join(F.broadcast(stored(limits)), same, "left").withColumn("dropped_in", F.get(outside, F.lit(0))["n"])
    return dropped.select(*rows.columns, F.col("dropped_in").isNull().alias("kept"), "dropped_in")
