"""Exact values at given places of a descending order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import stored


def values_at(rows: DataFrame, column: str, places: list[int]) -> dict[int, object]:
    """The value at each place (1 is the highest) among all rows, equal values taking a place each.

    Rows are counted per value and spread over ranges of values. Only each range's total reaches the
    driver; the running count is then taken within the few ranges that hold a wanted place.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("held"))
    ranges = stored(counts.repartitionByRange(F.desc("value")).withColumn("part", F.spark_partition_id()))
    before, wanted = 0, []
    for part, held in ranges.groupBy("part").agg(F.sum("held")).orderBy("part").collect():
        wanted += [(part, place, place - before) for place in set(places) if before < place <= before + held]
        before += held
    if not wanted:
        return {}
    sought = ranges.sparkSession.createDataFrame(wanted, "part int, place long, within long")
    up_to = F.sum("held").over(Window.partitionBy("part").orderBy(F.desc("value")))
    running = ranges.where(F.col("part").isin([part for part, *_ in wanted])).withColumn("up_to", up_to)
    found = running.join(F.broadcast(sought), "part").where(
        (F.col("within") <= F.col("up_to")) & (F.col("within") > F.col("up_to") - F.col("held")))
    return dict(found.select("place", "value").collect())
