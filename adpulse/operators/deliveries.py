"""Validation of whole deliveries.

A delivery is accepted or rejected as a unit. Each rule is a per-line flag or
a per-key repetition test; the outcome of a delivery is the first failing rule
in a fixed order. The work is two aggregations: lines are first reduced per
(delivery, key), which is a fine-grained key and so free of skew, and those
partial results are reduced per delivery, a table with one row per delivered
file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rules a delivery can fail, in the order they are reported.
RULE_ORDER = ("null_key", "repeated_key", "too_long", "bad_type", "unknown_parent")


def first_failing_rule(flags: dict[str, Column]) -> Column:
    """The first rule in ``RULE_ORDER`` whose flag is true, else ``'ok'``."""
    expr = F.lit("ok")
    for rule in reversed(RULE_ORDER):
        if rule in flags:
            expr = F.when(F.coalesce(flags[rule], F.lit(False)), F.lit(rule)).otherwise(expr)
    return expr


def summarize_deliveries(lines: DataFrame, delivery_cols: list[str], key_col: str,
                         checks: dict[str, Column],
                         loadable: Column | None = None) -> DataFrame:
    """One row per delivery with line counts, rule flags, ``rule`` and ``accepted``.

    ``checks`` maps rule names (``too_long``, ``bad_type``, ``unknown_parent``)
    to per-line boolean columns. Rules look only at loadable lines; for
    snapshots every line is loadable. ``null_key`` and ``repeated_key`` are
    derived from ``key_col``.
    """
    load = F.lit(True) if loadable is None else F.coalesce(loadable, F.lit(False))
    tagged = lines.select(*delivery_cols, key_col, load.alias("_load"),
                          *[(load & F.coalesce(c, F.lit(False))).alias(name)
                            for name, c in checks.items()])
    per_key = tagged.groupBy(*delivery_cols, key_col).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("_load").cast("long")).alias("_loadable"),
        *[F.max(name).alias(name) for name in checks])
    per_delivery = per_key.groupBy(*delivery_cols).agg(
        F.sum("_lines").alias("lines"),
        F.sum("_loadable").alias("loadable_lines"),
        F.max(F.col(key_col).isNull() & (F.col("_loadable") > 0)).alias("null_key"),
        F.max(F.col(key_col).isNotNull() & (F.col("_loadable") > 1)).alias("repeated_key"),
        *[F.max(name).alias(name) for name in checks])
    flags = {name: F.col(name) for name in ("null_key", "repeated_key", *checks)}
    rule = first_failing_rule(flags)
    return per_delivery.withColumn("rule", rule).withColumn("accepted", rule == "ok")


def delivery_sequence(outcomes: DataFrame, delivery_cols: list[str]) -> DataFrame:
    """Number the accepted deliveries 1..n in (date, received_at) order.

    The input has one row per delivered file, so ordering it in a single task
    is cheap; the lines themselves are never ordered globally. Adds ``seq``,
    ``is_last`` and the date and arrival of the next accepted delivery.
    """
    order = Window.orderBy(*delivery_cols)
    date_col, recv_col = delivery_cols
    acc = outcomes.where("accepted").select(*delivery_cols)
    return (acc.withColumn("seq", F.row_number().over(order))
               .withColumn("next_date", F.lead(date_col).over(order))
               .withColumn("next_received_at", F.lead(recv_col).over(order))
               .withColumn("is_last", F.lead(recv_col).over(order).isNull()))
