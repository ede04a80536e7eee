"""Exact, reproducible samples of a fixed size per group.

Every row gets a pseudo-random score of eight hexadecimal digits, hashed from
the group's seed and the row key, so the sample depends only on the seed and the
rows, never on partitioning. Rows are ordered by (score, key) and the first ``m``
of each group are kept. Instead of sorting a whole group in one task, rows are
counted per (group, first digits of the score); what lies below the bucket that
holds the cut is kept and only that bucket is ranked. Whatever a group's size,
one row of it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import stored

#: Leading digits of the score that name a bucket; each one more makes 16 times as many.
BUCKET_DIGITS = 2


def exact_sample(rows: DataFrame, group_col: str, key_col: str, sizes: DataFrame, seed_col: str | None = None) -> DataFrame:
    """Keep exactly ``sizes.m`` rows of each group (``sizes``: group_col, m).

    ``seed_col`` holds the group as text, for callers that have it at hand. Every row is hashed once and
    stored with its bucket; only rows in the bucket of the cut are hashed again.
    """
    seed = F.col(group_col).cast("string") if seed_col is None else F.col(seed_col)
    score = F.substring(F.md5(F.concat_ws("|", seed, F.col(key_col).cast("string"))), 1, 8)
    scored = stored(rows.withColumn("_bucket", F.substring(score, 1, BUCKET_DIGITS)))
    counts = scored.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("m") - F.coalesce(F.sum("_n").over(before), F.lit(0))
    cuts = stored(counts.join(F.broadcast(sizes), group_col).withColumn("_take", left).where("_take > 0")
                  .groupBy(group_col).agg(F.max_by(F.struct(F.col("_bucket").alias("_last"), "_take"), "_bucket").alias("_cut"))
                  .select(group_col, "_cut.*"))
    near = scored.join(F.broadcast(cuts), group_col)
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy("_score", key_col))
    edge = (near.where(F.col("_bucket") == F.col("_last")).withColumn("_score", score)
            .withColumn("_rank", rank).where(F.col("_rank") <= F.col("_take")))
    return near.where(F.col("_bucket") < F.col("_last")).select(*rows.columns).unionByName(edge.select(*rows.columns))
