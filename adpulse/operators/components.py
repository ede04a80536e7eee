"""Connected components of a link table, in a number of passes that grows with its logarithm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import stored


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Group the nodes of a link table; returns ``node`` and ``group_id``, its group's smallest node.

    Every pass puts the nodes in a new pseudo-random order, lets each node join
    the first node among itself and its neighbours, and keeps only links between
    nodes that stay apart. A constant share of the nodes disappears in each pass
    whatever the shape of the groups, so long chains and large stars both end
    after a logarithmic number of passes, and the link table never grows.
    Links with a null end or from a node to itself are ignored; repeated links
    count once; nodes without any other link are not returned.
    """
    def undirected(x: Column, y: Column) -> list[Column]:
        return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    edges = stored(links.where(F.col(a) != F.col(b)).select(*undirected(F.col(a), F.col(b))).distinct())
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(joined))
        place = lambda c: F.struct(F.xxhash64(c, turn).alias("place"), F.col(c).alias("node"))
        both = edges.union(edges.select("b", "a"))
        heads = stored(both.groupBy("a").agg(F.min(place("b")).alias("near"))
                        .select(F.col("a").alias("node"), F.least("near", place("a"))["node"].alias("head")))
        edges = stored(
            edges.join(heads.select(F.col("node").alias("a"), F.col("head").alias("head_a")), "a")
            .join(heads.select(F.col("node").alias("b"), F.col("head").alias("head_b")), "b")
            .where("head_a != head_b").select(*undirected(F.col("head_a"), F.col("head_b"))).distinct())
        joined.append(heads)
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("group_id"))
    roots = joined.pop()
    while joined:
        above = roots.select(F.col("node").alias("head"), F.col("head").alias("root"))
        roots = (joined.pop().join(above, "head", "left")
                 .select("node", F.coalesce("root", "head").alias("head")))
    roots = stored(roots)
    smallest = roots.groupBy("head").agg(F.min("node").alias("group_id"))
    return roots.join(smallest, "head").select("node", "group_id")
