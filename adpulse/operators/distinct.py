"""Exact distinct counts that can be merged, as bitmaps over dense member numbers.

A day's members are stored as bits. Any longer period is the union of its days, so
months, quarters or sliding windows never go back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import stored


def numbered(members: DataFrame, column: str) -> DataFrame:
    """Number the distinct values of a column from 0 without gaps, in their order; null gets no number."""
    rows = stored(members.select(column).where(F.col(column).isNotNull()).distinct().repartitionByRange(column)
                  .sortWithinPartitions(column).withColumn("_row", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy("_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")  # one row per task
    shifts = parts.select("_part", (before - F.col("_first")).alias("_shift"))
    return rows.join(F.broadcast(shifts), "_part").select(column, (F.col("_row") + F.col("_shift")).alias("number"))


def member_bitmaps(rows: DataFrame, keys: list[str], number: str = "number") -> DataFrame:
    """The members of each group as bitmaps of at most 4 KB: ``keys``, ``bucket`` and ``bits``."""
    return rows.groupBy(*keys, F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))


def merged(bitmaps: DataFrame, keys: list[str]) -> DataFrame:
    """Unite the bitmaps of each group."""
    return bitmaps.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def members(bitmaps: DataFrame, keys: list[str]) -> DataFrame:
    """Number of distinct ``members`` of each group whose bitmaps are united already."""
    return bitmaps.groupBy(*keys).agg(F.sum(F.bitmap_count("bits")).alias("members"))


def sliding(daily: DataFrame, keys: list[str], day: str, length: int) -> DataFrame:
    """United bitmaps of the ``length`` days that end on each day, days without rows of their own included.

    Windows double in length by uniting each with the one before it; a last step unites two that overlap.
    """
    held, found = 1, daily
    while held < length:
        step = min(held, length - held)
        found = merged(found.withColumn(day, F.explode(F.array(F.col(day), F.date_add(day, step)))), [day, *keys])
        held += step
    return found
