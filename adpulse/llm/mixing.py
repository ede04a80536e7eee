"""Mix a corpus to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. The cells' token weights
are scaled to each list of targets in turn until all of them hold at once; every
document is then sampled with a probability that gives its cell the fitted weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.expressions import row_key
from adpulse.session import checkpoint_root, stored

SIDES = ("source", "lang", "topic")


def text_topic(text: Column) -> Column:
    """What a text mainly consists of, told by its characters: tables, numbers, headlines or prose."""
    text = F.coalesce(text, F.lit(""))
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))
    return (F.when(share(r"[^|\t{}=;<>#$%&]+") > 0.05, "tables").when(share(r"[^0-9]+") > 0.1, "numbers")
            .when(share(r"[^A-Z]+") > 0.3, "headlines").otherwise("prose"))


def described(docs: DataFrame) -> DataFrame:
    """Add ``topic`` and ``n_tokens`` (words) to documents; a null ``source`` or ``lang`` is a value of its own."""
    return docs.withColumns({"topic": text_topic(F.col("text")), "n_tokens": F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")})


def tempered(cells: DataFrame, side: str, power: float) -> DataFrame:
    """Targets that raise the share of rare values: each observed share to a power, summing to one."""
    sums = cells.groupBy(side).agg((F.sum("tokens") ** power).alias("part"))
    return sums.join(sums.agg(F.sum("part").alias("whole")).withColumn("all", F.lit(1)), F.col("all") == 1).select(
        side, F.coalesce(F.try_divide("part", "whole"), F.lit(0.0)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4) -> DataFrame:
    """Fit cell weights to target shares; adds ``weight``, which sums to one.

    ``cells`` has the columns named in ``targets`` and ``tokens``; each target table
    has its column and ``target``. Values without a target get weight zero. Targets
    that no weights can meet at once end at a compromise: rounds go on while any
    cell's share of the whole still changes by more than ``tolerance``. The cells stay
    distributed; one number per round reaches the driver.
    """
    fitted, moved = cells.withColumn("weight", F.col("tokens").cast("double")), True
    while moved:
        old = fitted.withColumn("_old", F.col("weight"))
        for side, target in targets.items():
            wanted = target.select(F.col(side).alias("_value"), "target")
            scale = (old.groupBy(side).agg(F.sum("weight").alias("_sum"))
                     .join(wanted, F.col(side).eqNullSafe(F.col("_value")), "left")
                     .select(F.col(side).alias("_side"), F.coalesce(F.try_divide("target", "_sum"), F.lit(0.0)).alias("_by")))
            old = (old.join(scale, F.col(side).eqNullSafe(F.col("_side")))
                   .withColumn("weight", F.col("weight") * F.col("_by")).drop("_side", "_by"))
        old = stored(old)
        change = old.agg(F.max(F.abs(F.col("weight") - F.col("_old")))).first()[0]
        fitted, moved = old.drop("_old"), change is not None and change > tolerance
    return fitted


def sampling_rates(cells: DataFrame, keep: float) -> DataFrame:
    """Add ``probability``: proportional to weight over tokens, at most one, ``keep`` of all tokens expected.

    Cells that would need more than all of their documents give all; the rest then
    share what is missing.
    """
    ratio = F.coalesce(F.try_divide("weight", "tokens"), F.lit(0.0))
    scale, before = 0.0, -1.0
    while scale > before:
        full = ratio * scale >= 1
        got = cells.agg(F.sum("tokens").alias("all"), F.sum(F.when(full, F.col("tokens")).otherwise(0)).alias("full"),
                        F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        before = scale
        if got["open"]:
            scale = max(scale, (keep * got["all"] - got["full"]) / got["open"])
    return cells.withColumn("probability", F.least(ratio * scale, F.lit(1.0)))


def mixed(docs: DataFrame, keep: float = 0.5, power: float = 0.7) -> DataFrame:
    """Add ``topic``, ``n_tokens``, ``probability`` and ``sampled`` to every row of ``docs``.

    Targets are the observed shares of sources, languages and topics, each raised to
    ``power``. The draw depends on a row's id and text alone, so equal rows are
    sampled together and a rerun picks the same rows. Texts without words have no
    weight and are not sampled. Columns of ``docs`` with these names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    rows = described(docs)
    cells = rows.groupBy(*SIDES).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    rates = sampling_rates(rake(cells, {side: tempered(cells, side, power) for side in SIDES}), keep).select(
        *[F.col(side).alias(f"_{side}") for side in SIDES], "probability").checkpoint()
    same = [rows[side].eqNullSafe(rates[f"_{side}"]) for side in SIDES]
    drawn = F.pmod(row_key("doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    return (rows.drop("probability", "sampled").join(rates, same[0] & same[1] & same[2], "left")
            .withColumn("sampled", (F.col("n_tokens") > 0) & (drawn < F.col("probability"))).drop(*[f"_{s}" for s in SIDES]))
