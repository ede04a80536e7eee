"""Replay of whole-list snapshot deliveries into a current-state dimension.

Every accepted snapshot delivery lists the whole dimension. Applying the
deliveries in order therefore has a closed form: an id's stored values are
those of the last accepted delivery that contained it, and it is active
exactly when that delivery is the latest accepted one. Everything about the
sequence (inserts, returns, changes, departures, type-2 versions, as-of
lookups) follows from comparing each accepted row of an id with the id's
previous accepted row, a window partitioned by id whose size is bounded by
the number of deliveries. No step loops over deliveries on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def accepted_rows(lines: DataFrame, sequence: DataFrame, delivery_cols: list[str],
                  key_col: str, attrs: list[str]) -> DataFrame:
    """Lines of accepted deliveries, one per (id, seq), with neighbours of the same id.

    Adds ``prev_seq``/``next_seq`` (the id's previous and next accepted
    appearance) and ``prev_<attr>`` for every attribute. The sequence has one
    row per delivered file and is broadcast, so snapshot lines are never
    shuffled by delivery (which would put a whole snapshot in one task).
    """
    rows = lines.join(F.broadcast(sequence), delivery_cols, "inner")
    by_id = Window.partitionBy(key_col).orderBy("seq")
    cols = [F.lag("seq").over(by_id).alias("prev_seq"),
            F.lead("seq").over(by_id).alias("next_seq")]
    cols += [F.lag(a).over(by_id).alias(f"prev_{a}") for a in attrs]
    return rows.select("*", *cols)


def any_differs(attrs: list[str], left_prefix: str = "", right_prefix: str = "prev_") -> Column:
    """True when any attribute differs, comparing nulls as equal values."""
    tests = [~F.col(f"{left_prefix}{a}").eqNullSafe(F.col(f"{right_prefix}{a}")) for a in attrs]
    return reduce(lambda x, y: x | y, tests)


def final_state(rows: DataFrame, key_col: str, attrs: list[str], date_col: str) -> DataFrame:
    """Current state per id: values of its last accepted row, and whether that row is the latest delivery.

    ``first_seen`` is the snapshot date of the first accepted delivery holding the id. An id belongs to
    the dimension "as of date D" exactly when this date is on or before D, since ids are never removed,
    only deactivated.
    """
    packed = F.struct("seq", "is_last", "received_at", *attrs)
    last = rows.groupBy(key_col).agg(F.max_by(packed, F.col("seq")).alias("_last"), F.min(date_col).alias("first_seen"))
    return last.select(key_col, *[F.col(f"_last.{a}").alias(a) for a in attrs],
                       F.col("_last.is_last").alias("is_active"),
                       F.col("_last.received_at").alias("updated_at"),
                       F.col("_last.seq").alias("last_seq"), "first_seen")


def transitions(rows: DataFrame, key_col: str, attrs: list[str]) -> DataFrame:
    """Classify each accepted row against the state just before its delivery.

    ``status`` is ``added`` (new id), ``returned`` (stored but inactive),
    ``changed`` (active with other values) or ``unchanged``.
    """
    was_active = F.col("prev_seq") == F.col("seq") - 1
    status = (F.when(F.col("prev_seq").isNull(), F.lit("added"))
               .when(~was_active, F.lit("returned"))
               .when(any_differs(attrs), F.lit("changed"))
               .otherwise(F.lit("unchanged")))
    return rows.withColumn("status", status)


def departures(rows: DataFrame, sequence: DataFrame, key_col: str,
               delivery_cols: list[str]) -> DataFrame:
    """Ids that were active before a delivery and are missing from it.

    An id listed in accepted delivery ``s`` but not in ``s + 1`` departs at
    ``s + 1``. Returns one row per departure with the departing delivery's
    columns and the id's last delivered values.
    """
    leaving = rows.where((F.col("next_seq").isNull() | (F.col("next_seq") != F.col("seq") + 1))
                         & ~F.col("is_last"))
    nxt = sequence.select(F.col("seq").alias("_dep_seq"),
                          *[F.col(c).alias(f"dep_{c}") for c in delivery_cols])
    return leaving.join(F.broadcast(nxt), leaving["seq"] + 1 == nxt["_dep_seq"], "inner")


def type2_history(rows: DataFrame, sequence: DataFrame, key_col: str, date_col: str,
                  attrs: list[str]) -> DataFrame:
    """Type-2 versions: one per change of attributes or of activity.

    A version starts at an id's first appearance, at a return, at a change of
    values, and at the delivery after its last appearance in a run (it goes
    inactive keeping its last values). Versions starting on the same date
    collapse to the last one, and consecutive equal versions merge, so the
    versions of an id never overlap and leave no gaps.
    """
    was_active = F.col("prev_seq") == F.col("seq") - 1
    starts_here = F.col("prev_seq").isNull() | ~was_active | any_differs(attrs)
    active_starts = rows.where(starts_here).select(
        key_col, F.col("seq").alias("start_seq"), F.col(date_col).alias("valid_from"),
        *attrs, F.lit(True).alias("is_active"))
    gone = departures(rows, sequence, key_col, [date_col, "received_at"]).select(
        key_col, F.col("_dep_seq").alias("start_seq"),
        F.col(f"dep_{date_col}").alias("valid_from"), *attrs,
        F.lit(False).alias("is_active"))
    versions = active_starts.unionByName(gone)
    same_day = Window.partitionBy(key_col, "valid_from")
    versions = (versions.withColumn("_max_seq", F.max("start_seq").over(same_day))
                        .where(F.col("start_seq") == F.col("_max_seq")).drop("_max_seq"))
    by_id = Window.partitionBy(key_col).orderBy("valid_from")
    state = attrs + ["is_active"]
    prev = [F.lag(a).over(by_id).alias(f"prev_{a}") for a in state]
    versions = versions.select("*", F.lag("valid_from").over(by_id).alias("_prev_from"), *prev)
    keep = F.col("_prev_from").isNull() | any_differs(state)
    versions = versions.where(keep).select(key_col, "valid_from", *state)
    return versions.withColumn("valid_to", F.lead("valid_from").over(by_id))


def as_of_intervals(rows: DataFrame, key_col: str, date_col: str, attrs: list[str]) -> DataFrame:
    """Per id, the date ranges over which its stored values stay the same.

    ``valid_from`` is the snapshot date of the accepted row that brought the values
    and ``valid_to`` (exclusive) that of the next one with others; rows that repeat the
    values add no range, and values superseded on their own date are dropped. Joining on the key and ``valid_from <= d < valid_to`` yields at
    most one row: the dimension's values as of date ``d``, active or not.
    """
    by_id = Window.partitionBy(key_col).orderBy("seq")
    spans = rows.where(F.col("prev_seq").isNull() | any_differs(attrs)).select(key_col, "seq", F.col(date_col).alias("valid_from"), *attrs,
                        F.lead(date_col).over(by_id).alias("valid_to"))
    return spans.where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))).drop("seq")


def lookup_as_of(facts: DataFrame, fact_key: str, fact_date: str, intervals: DataFrame,
                 key_col: str, attrs: list[str], prefix: str = "") -> DataFrame:
    """Attach dimension values as of each fact's own date (an inner as-of join on intervals)."""
    iv = intervals.select(F.col(key_col).alias("_iv_key"), "valid_from", "valid_to",
                          *[F.col(a).alias(f"{prefix}{a}") for a in attrs])
    cond = ((facts[fact_key] == iv["_iv_key"]) & (iv["valid_from"] <= facts[fact_date])
            & (iv["valid_to"].isNull() | (facts[fact_date] < iv["valid_to"])))
    return facts.join(iv, cond, "inner").drop("_iv_key", "valid_from", "valid_to")
