"""Document fingerprints by winnowing, with DataFrame functions only.

A text is cut into units (words, or single characters of scripts written
without spaces). Every run of ``k`` units is hashed from the units' hashes, and
from every ``window`` consecutive hashes the smallest is selected, the rightmost
if several are equal. Two texts that share any passage of at least
``k + window - 1`` units are therefore certain to share a selected hash, and the
kept position says where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.expressions import let

#: Thai, Lao, Myanmar, Khmer, Japanese kana and Han characters of the basic plane.
_UNSPACED = r"฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿"


def units(text: Column) -> Column:
    """Words as they stand; each character of an unspaced script is a unit of its own.

    Plain ASCII texts, which need no second look, are told by their length in bytes.
    """
    mixed = (F.octet_length(text) > F.length(text)) & text.rlike(f"[{_UNSPACED}]")
    apart = F.when(mixed, F.regexp_replace(text, f"([{_UNSPACED}])", " $1 ")).otherwise(text)
    return F.array_remove(F.split(F.coalesce(apart, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def fingerprint(text: Column, k: int = 3, window: int = 6) -> Column:
    """Selected hashes of a text and their places: a struct of ``positions`` and ``hashes``.

    Hashes have 32 bits. White space is ignored. A null text, or one of white space
    alone, gives two empty arrays; one of fewer than ``k`` units is hashed as a
    whole. Equal texts always have equal fingerprints.
    """
    starts = lambda values, length: F.sequence(F.lit(0), F.greatest(F.size(values) - length, F.lit(0)))
    run = lambda values, at, length: [F.get(values, at + j if j else at) for j in range(length)]
    # A hash in the upper half and the place, counted down from the top, in the lower one:
    # the smallest of several such numbers has the smallest hash and the rightmost place.
    placed = lambda unit: F.transform(starts(unit, k), lambda at: F.xxhash64(*run(unit, at, k)).bitwiseAND(
        F.lit(-1 << 32)).bitwiseOR(F.lit((1 << 31) - 1) - at))
    select = lambda gram: F.array_distinct(F.transform(
        starts(gram, window), lambda at: F.least(*run(gram, at, window))))
    hashed = F.transform(units(text), lambda unit: F.xxhash64(unit))
    chosen = let(hashed, lambda unit: F.when(F.size(unit) > 0, let(placed(unit), select))
                 .otherwise(F.array().cast("array<bigint>")))
    return let(chosen, lambda kept: F.struct(
        F.transform(kept, lambda x: (F.lit((1 << 31) - 1) - x.bitwiseAND(F.lit((1 << 32) - 1))).cast("int")).alias("positions"),
        F.transform(kept, lambda x: F.shiftright(x, 32).cast("int")).alias("hashes")))


def likeness(one: Column, other: Column) -> Column:
    """Shared share of two fingerprints' distinct hashes, 0 to 1; two empty ones are alike."""
    total = F.size(F.array_union(one, other))
    return F.when(total == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / total)


def neighbourhoods(df: DataFrame, order: str, parts: int) -> DataFrame:
    """Deal rows into ranges of an integer column, each with the first row of the range below.

    Adds ``part`` and ``guest``: inside a part, ordered by ``guest`` and then by
    the column downwards, every own row is followed by its successor in the whole
    table, and the table's last row by its first. Only ``parts`` values of the
    column reach the driver. Rows without a value come last.
    """
    cuts = df.agg(F.percentile_approx(order, [(i + 1) / parts for i in range(parts)], F.lit(100 * parts)),
                  F.max(order)).first()
    bounds = sorted({*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])})
    if not bounds:
        return df.withColumns({"part": F.lit(0), "guest": F.lit(False)})
    # Two levels of bounds: a row looks through one block of them, not through all.
    step = max(1, round(len(bounds) ** 0.5))
    blocks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    array = lambda values: F.array(*[F.lit(v).cast("bigint") for v in values])
    below = lambda values: F.size(F.filter(values, lambda v: v < F.coalesce(F.col(order), F.lit(bounds[0]))))
    tops, table = array([b[-1] for b in blocks]), F.array(*[array(b) for b in blocks])
    part = let(below(tops), lambda block: block * step + below(F.get(table, block)))
    placed = df.withColumn("part", part)
    is_head = F.get(F.get(table, (F.col("part") / step).cast("int")), F.col("part") % step) == F.col(order)
    copies = F.when(is_head, F.array(F.struct(F.col("part"), F.lit(False).alias("guest")), F.struct(
        ((F.col("part") + 1) % len(bounds)).alias("part"), F.lit(True).alias("guest")))
    ).otherwise(F.array(F.struct(F.col("part"), F.lit(False).alias("guest"))))
    return (placed.withColumn("_copy", F.explode(copies))
            .withColumns({"part": F.col("_copy.part"), "guest": F.col("_copy.guest")}).drop("_copy"))


def fingerprint_edits(docs: DataFrame, k: int = 3, window: int = 6) -> DataFrame:
    """Fingerprint every text, and the text with its last third taken from the next document.

    The next document is the one with the next smaller ``doc_id``; the first
    follows the last. The last third (rounded down, in code points) is replaced
    by as many leading code points of the next text, or by all of it. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints as text, the
    first one's ``positions``, and ``near_edited`` and ``near_next``: how alike
    the fingerprint is to the edited text's and to the next document's. Null
    texts count as empty. Repeated ids follow each other in the order of their
    texts; rows without an id come last. Other columns are ignored.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = neighbourhoods(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", parts)
    order = Window.partitionBy("part").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    n_chars = F.length("text")
    taken = F.floor(n_chars / 3).cast("int")
    near = (rows.withColumn("next_text", F.coalesce(F.lead("text").over(order), "text"))
            .withColumns({"own": fingerprint(F.col("text"), k, window), "n_chars": n_chars.cast("bigint"),
                          "edited": F.concat(F.substring("text", F.lit(1), n_chars - taken),
                                             F.substring("next_text", F.lit(1), taken))})
            .withColumn("next_hashes", F.coalesce(F.lead("own.hashes").over(order), "own.hashes"))
            .where(~F.col("guest"))
            .withColumn("changed", fingerprint(F.col("edited"), k, window)["hashes"]))
    shown = lambda hashes: F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")
    return near.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        shown(F.col("own.hashes")).alias("fingerprint"), shown(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own.hashes"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own.hashes"), F.col("next_hashes")).alias("near_next"),
        F.col("own.positions").alias("positions"))
