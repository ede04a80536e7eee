"""Near-duplicate texts by SimHash, compared in bit slices.

Every text becomes a 64-bit fingerprint; texts whose fingerprints differ in a few
bits are linked, and linked texts form groups. Only distinct fingerprints are
compared. They are dealt into buckets that agree on part of their bits, such that
any two within the radius meet in at least one bucket. Inside a bucket the bits
are stored as vertical planes: one pass over the planes updates the distances of
all rows to the row a given number of places further on, in two-bit carry-save
counters, and stops once every distance in the block exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.expressions import row_key, text_slices
from adpulse.operators.components import linked_groups
from adpulse.session import checkpoint_root

SEED = 42
#: Largest radius that the two-bit counters can tell from more.
MOST_BITS = 3


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint whose bits are set in over half of the text's shingle hashes.

    A to Z are lower-cased; words are split at ASCII white space. Fewer words than
    a shingle has are hashed as one; a text without words gives 0.
    """
    word = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not word:
        return 0
    runs = zip(*[word[i:] for i in range(shingle)]) if len(word) >= shingle else [word]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, SEED) for run in map(b" ".join, runs)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """All columns of ``docs`` but ``text``, and ``simhash`` as a signed 64-bit number."""
    kept = [c for c in docs.columns if c not in ("text", "simhash")]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = np.array([simhash(t, shingle) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], pa.array(values.view(np.int64))],
                                             [*kept, "simhash"])

    types = ", ".join([*[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept], "simhash bigint"])
    return docs.select(*[F.col(f"`{c}`") for c in [*kept, "text"]]).mapInArrow(hashed, types)


def near_in_blocks(values: np.ndarray, group: np.ndarray, radius: int, block: int = 1 << 15) -> np.ndarray:
    """For each row, the first row of the linked rows it belongs to.

    ``group`` is sorted; only rows of one group are compared. Rows that are
    linked already are not compared again, which changes no group of links.
    """
    if not 0 <= radius <= MOST_BITS:
        raise ValueError(f"radius must be 0 to {MOST_BITS}")
    label = np.arange(len(values))

    def root(i: int) -> int:
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    rows, step = np.arange(len(values)), 1
    while len(rows) > step:
        own = group[rows]
        # Rows of groups that have no pair this far apart, or are linked as a whole, take no further part.
        start = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        size = np.diff(np.concatenate([start, [len(own)]]))
        apart = np.maximum.reduceat(label[rows], start) != np.minimum.reduceat(label[rows], start)
        wanted = np.repeat((size > step) & apart, size)
        if not wanted.all():
            rows, last = rows[wanted], step
            if len(rows) <= step:
                break
            own = group[rows]
        bits = np.unpackbits(values[rows].view(np.uint8).reshape(-1, 8), axis=1).T
        # Steps until the rows are sorted out again: planes are packed once for each offset within a byte.
        until = min(step + max(8, step // 2), len(rows))
        planes = [np.packbits(bits[:, s:], axis=1) for s in range(8)]
        for step in range(step, until):
            shifted, skip = planes[step % 8], step // 8
            pairs = len(rows) - step
            for at in range(0, pairs, block):
                n = min(block, pairs - at)
                one, width = at // 8, (n + 7) // 8
                same = np.packbits((own[at:at + n] == own[at + step:at + step + n])
                                   & (label[rows[at:at + n]] != label[rows[at + step:at + step + n]]))
                if not same.any():
                    continue
                low = np.zeros(width, np.uint8)
                high, over = low.copy(), ~same
                for plane in range(64):
                    differs = planes[0][plane, one:one + width] ^ shifted[plane, one + skip:one + skip + width]
                    carry = low & differs
                    low ^= differs
                    over |= high & carry
                    high ^= carry
                    if plane % 8 == 7 and (over == 255).all():
                        break
                count = lambda bit_high, bit_low: (high if bit_high else ~high) & (low if bit_low else ~low)
                for far in range(radius + 1, MOST_BITS + 1):
                    over |= count(far >> 1, far & 1)
                for i in np.flatnonzero(np.unpackbits(~over, count=n)) + at:
                    a, b = root(int(rows[i])), root(int(rows[i + step]))
                    if a != b:
                        label[max(a, b)] = min(a, b)
            while (label[label] != label).any():
                label = label[label]
        step = until
    return label


def fingerprint_links(prints: DataFrame, radius: int = 3, most_rows: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``simhash`` values within ``radius`` bits.

    The bits are cut into ``radius + 2`` bands. Two values within the radius agree
    on two bands at least, so they meet in the bucket of one of these pairs of
    bands. A bucket of more than ``most_rows`` values is dealt into chunks, and each
    pair of chunks is compared apart; no value is left out. Each bucket returns at
    most one link per value, not its pairs.
    """
    bands = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(b) for band in pair for b in band) for pair in combinations(bands, 2)]
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(signed(m)).cast("bigint")))
                     for i, m in enumerate(masks)])
    rows = prints.select("simhash", F.explode(keys).alias("bucket"))
    large = rows.groupBy("bucket").count().where(F.col("count") > most_rows).select(
        "bucket", F.ceil(F.col("count") / most_rows).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("simhash", F.lit("chunk")), F.col("chunks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    dealt = rows.join(large, "bucket", "left").select("simhash", F.explode(
        F.when(F.col("chunks").isNull(), F.array("bucket")).otherwise(meets)).alias("bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(buckets: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            shared = np.concatenate([[False], buckets[1:] == buckets[:-1]])
            shared |= np.concatenate([shared[1:], [False]])
            buckets, values = buckets[shared], np.ascontiguousarray(values[shared])
            first = near_in_blocks(values, buckets, radius)
            joined = first != np.arange(len(first))
            return pa.RecordBatch.from_arrays([pa.array(values[first[joined]]), pa.array(values[joined])], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(tuple(batch.column(c).to_numpy() for c in ("bucket", "simhash")))
            buckets, values = (np.concatenate(x) for x in zip(*held))
            ready = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on in the next batch
            if ready:
                yield linked(buckets[:ready], values[:ready])
            held = [(buckets[ready:], values[ready:])]
        if held:
            yield linked(*held[0])

    return (dealt.repartition("bucket").sortWithinPartitions("bucket", "simhash").select("bucket", "simhash")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_groups(rows: DataFrame, radius: int = 3) -> DataFrame:
    """The group of every distinct ``simhash``: ``simhash`` and ``group_print``, the same for linked values."""
    distinct = rows.select("simhash").distinct()
    groups = linked_groups(fingerprint_links(distinct, radius))
    return (distinct.join(groups, F.col("simhash") == F.col("node"), "left")
            .select("simhash", F.coalesce("group_id", "simhash").alias("group_print")))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates it belongs to.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links of at
    most ``radius`` differing bits. Texts without words, null ones included, have
    fingerprint zero and are linked like others. Rows without an id take part;
    a group of such rows alone has a null ``component_id``.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs.select("doc_id", "text"), shingle).checkpoint()
    smallest = prints.groupBy("simhash").agg(F.min("doc_id").alias("least"))
    groups = near_groups(smallest, radius).checkpoint()
    named = groups.join(smallest, "simhash").groupBy("group_print").agg(F.min("least").alias("component_id"))
    return (prints.join(groups.join(named, "group_print").select("simhash", "component_id"), "simhash")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Equal rows count as one document. A document without an id stays only if its
    group has none with an id. Columns stay as they were.
    """
    checkpoint_root(docs.sparkSession)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select(*columns, row_key("doc_id", "text").alias("_row"))
    prints = fingerprints(keyed.select("doc_id", "text", "_row"), shingle).checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = prints.groupBy("simhash").agg(F.min(order).alias("first"))
    kept = (first.join(near_groups(first, radius), "simhash").groupBy("group_print")
            .agg(F.min("first").alias("first")).select(F.col("first._row").alias("_kept")))
    return (keyed.join(kept, F.col("_row") == F.col("_kept"), "left_semi")
            .dropDuplicates(["_row"]).select(*columns))
