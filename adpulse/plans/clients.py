"""Client-level analyses: linked client groups and spend-mix segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.iterative import connected_components, kmeans_fixed_point
from adpulse.plans import marts
from adpulse.plans.history import FeedHistory
from adpulse.session import stored

#: Number of spend-mix segments.
SEGMENTS = 5


def linked_client_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of client ids linked, directly or through others, by a shared website or name."""
    h = FeedHistory(spark, source_dir)
    dim = h.client_dimension.select("id", "name", "website")
    links = (dim.where(F.col("website").isNotNull())
             .select("id", F.concat(F.lit("w:"), F.col("website")).alias("via"))
             .unionByName(dim.where(F.col("name").isNotNull())
                          .select("id", F.concat(F.lit("n:"), F.col("name")).alias("via"))))
    groups = connected_components(dim.select("id"), links)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")


def spend_mix_vectors(h: FeedHistory) -> tuple[DataFrame, list[str]]:
    """Each client's share of cost per platform, one column per platform (null platform last).

    Costs per client and platform are stored, so that the facts are read once for platforms, totals and shares.
    """
    totals = marts.monthly_campaign_totals(h.ad_facts)
    cmp = h.campaign_dimension.select(F.col("id").alias("campaign_id"), "client_id", "platform")
    per = stored(totals.join(cmp, "campaign_id", "inner").where(F.col("client_id").isNotNull())
                 .groupBy("client_id", "platform").agg(F.sum("cost").alias("cost")))
    platforms = [r[0] for r in per.select("platform").distinct().collect()]
    ordered = sorted(p for p in platforms if p is not None) + (
        [None] if None in platforms else [])
    names = [f"p{i}" for i in range(len(ordered))]
    if not names:
        return per.select(F.col("client_id").alias("id")).where(F.lit(False)), names
    client_total = per.groupBy("client_id").agg(F.sum("cost").alias("total"))
    shares = per.join(client_total, "client_id").where(F.col("total") > 0)
    cols = []
    for name, platform in zip(names, ordered):
        match = F.col("platform").isNull() if platform is None else F.col("platform") == platform
        cols.append(F.sum(F.when(match, F.col("cost").cast("double") / F.col("total").cast("double"))
                          .otherwise(F.lit(0.0))).alias(name))
    vectors = shares.groupBy(F.col("client_id").alias("id")).agg(*cols)
    return vectors, names


def client_segments(spark: SparkSession, source_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Five spend-mix segments of clients: a k-means fixed point over platform shares."""
    h = FeedHistory(spark, source_dir)
    vectors, dims = spend_mix_vectors(h)
    if not dims:
        return spark.createDataFrame([], "client_id string, segment int")
    distinct = vectors.select(*dims).distinct().limit(k).count()
    assigned, _ = kmeans_fixed_point(vectors, dims, min(k, distinct))
    return assigned.select(F.col("id").alias("client_id"), "segment")
