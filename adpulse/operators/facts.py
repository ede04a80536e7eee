"""Loading daily files into typed facts.

A line of a daily file is *loadable* when its date text is exactly the file's
date written ``yyyy-MM-dd`` and its key names a dimension member known on that
date. Only loadable lines are validated and loaded; a day holds the loadable
lines of its last accepted delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.parsing import iso_text, parse_decimal, parse_int
from adpulse.operators.deliveries import summarize_deliveries

#: Typed measures of an advertising line: column -> parser.
AD_MEASURES = {
    "impressions": lambda c: parse_int(c),
    "clicks": lambda c: parse_int(c),
    "cost": lambda c: parse_decimal(c, 18, 2),
    "conversions": lambda c: parse_int(c),
}

#: Typed measures of a site monitoring line.
SITE_MEASURES = {
    "load_time_ms": lambda c: parse_int(c),
    "uptime_pct": lambda c: parse_decimal(c, 5, 2),
    "server_errors": lambda c: parse_int(c),
}


def mark_loadable(lines: DataFrame, date_col: str, key_col: str,
                  members: DataFrame, measures: dict) -> DataFrame:
    """Add ``date_ok``, ``known``, ``loadable`` and the parsed measures ``t_<measure>`` to the lines of daily files.

    ``members`` has one row per dimension id with ``first_seen``, the snapshot
    date from which it exists. The join is a lookup on a unique key; adaptive
    execution broadcasts the members when they are small and splits skewed
    partitions when they are not. Text is parsed and tested before the join, so
    that steps which need only the results do not move the text.
    """
    m = members.select(F.col(members.columns[0]).alias("_member"), "first_seen")
    date_ok = F.coalesce(F.col("date") == iso_text(date_col), F.lit(False))
    tested = lines.select("*", *typed_measures(measures), date_ok.alias("date_ok"))
    tested = tested.withColumn("bad_type", bad_type_flag(measures))
    joined = tested.join(m, tested[key_col] == m["_member"], "left")
    known = F.coalesce(F.col("first_seen") <= F.col(date_col), F.lit(False))
    return (joined.withColumn("known", known)
                  .withColumn("loadable", F.col("date_ok") & F.col("known"))
                  .drop("_member", "first_seen"))


def without_text(marked: DataFrame, date_col: str, key_col: str, measures: dict) -> DataFrame:
    """What validation and loading need of marked lines: delivery, key, parsed measures and flags."""
    return marked.select(date_col, "received_at", key_col, *[f"t_{name}" for name in measures], "bad_type", "loadable")


def typed_measures(measures: dict) -> list[Column]:
    """Parsed measure columns named ``t_<measure>``."""
    return [parse(F.col(name)).alias(f"t_{name}") for name, parse in measures.items()]


def bad_type_flag(measures: dict) -> Column:
    """True when any measure is null or does not parse."""
    tests = [F.col(f"t_{name}").isNull() for name in measures]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def daily_outcomes(marked: DataFrame, date_col: str, key_col: str) -> DataFrame:
    """Per delivery: lines read, loadable lines, rule flags, ``rule`` and ``accepted``."""
    return summarize_deliveries(marked, [date_col, "received_at"], key_col,
                                {"bad_type": F.col("bad_type")}, loadable=F.col("loadable"))


def last_accepted(outcomes: DataFrame, date_col: str) -> DataFrame:
    """The delivery each day keeps: the latest accepted one (one row per day)."""
    return (outcomes.where("accepted").groupBy(date_col)
                    .agg(F.max("received_at").alias("received_at")))


def fact_rows(marked: DataFrame, chosen: DataFrame, date_col: str, key_col: str,
              measures: dict, fact_date: str) -> DataFrame:
    """Typed loadable lines of the chosen deliveries, one row per (day, key).

    ``chosen`` holds one row per day, a size fixed by the calendar and not by
    the data, so it is broadcast: the lines are filtered where they are read
    instead of being shuffled by delivery, which would send a whole day (the
    promotion day holds a tenth of all lines) to one task.
    """
    kept = marked.where("loadable").join(F.broadcast(chosen), [date_col, "received_at"],
                                         "left_semi")
    return kept.select(F.col(date_col).alias(fact_date), key_col,
                       *[F.col(f"t_{name}").alias(name) for name in measures])
