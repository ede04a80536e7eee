"""A Merkle tree over the rows of a dataset, with a witness for each row.

Rows are appended in order to a tree whose nodes have up to three children. An open
subtree keeps the witnesses of its rows so far; when its siblings are complete, they
are added to those witnesses. Tasks build aligned blocks of 3 to the power of
``levels`` nodes apart, whose roots are appended in the same way to the trees above,
so that no task ever holds a group of rows whole. Each group has a tree of its own,
and the roots of the groups, in order, form the last one.

A witness lists, from the row to the root, the digests to the left and to the right
of the way up. Digests are SHA-256 in lowercase hexadecimal, hashed as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.session import stored

WIDTH = 3
_STEPS = "array<struct<left: string, right: string>>"


class Subtrees:
    """The open subtrees of a tree that grows by one node at a time, and the witnesses of all its nodes."""

    def __init__(self) -> None:
        self.open: list[list[tuple[str, list[int]]]] = [[]]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        """Add the next node."""
        self.witnesses.append([])
        self._add(0, digest, [len(self.witnesses) - 1])

    def _add(self, level: int, digest: str, below: list[int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, below))
        if len(self.open[level]) == WIDTH:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            step = "".join(digests[:i]), "".join(digests[i + 1:])
            for node in below:
                self.witnesses[node].append(step)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), [n for _, below in run for n in below])

    def root(self, levels: int | None = None) -> str:
        """Complete what is open and return the root ``levels`` above the nodes, or where one node is left."""
        level = 0
        while level != levels and (levels is not None or len(self.open[level]) != 1 or any(self.open[level + 1:])):
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def digest(*columns: Column | str) -> Column:
    """Digest of a row: of each value its size in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each ``_group`` from 0 (``_place``) and count them (``_size``)."""
    rows = stored(nodes.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
                  .withColumn("_row", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    runs = rows.groupBy("_group", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy("_group")  # one row per task that holds part of the group
    before = F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows")
    runs = runs.select("_group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(group).alias("_size"))
    return rows.join(runs, ["_group", "_part"]).withColumn("_place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _appended(levels: int) -> Callable[[pa.Table], pa.Table]:
    """Append the nodes of one block; adds their witnesses and the block's root to the rows."""
    def build(rows: pa.Table) -> pa.Table:
        rows, trees = rows.sort_by("_place"), Subtrees()
        for node in rows.column("_node").to_pylist():
            trees.append(node)
        root = trees.root(None if rows.column("_size")[0].as_py() <= WIDTH ** levels else levels)
        ends = [0]
        for steps in trees.witnesses:
            ends.append(ends[-1] + len(steps))
        left, right = zip(*[step for steps in trees.witnesses for step in steps]) if ends[-1] else ((), ())
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        return (rows.append_column("_witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))
                .append_column("_root", pa.array([root] * len(rows), pa.string())))
    return build


def _layer(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Append placed nodes to their blocks; returns them with ``_witness`` and ``_root``, and the blocks' roots as nodes."""
    width, added = WIDTH ** levels, StructType.fromDDL(f"_witness {_STEPS}, _root string")
    rows = nodes.withColumn("_block", F.floor(F.col("_place") / width))
    rows = stored(rows.groupBy("_group", "_block").applyInArrow(_appended(levels), StructType(rows.schema.fields + added.fields)))
    roots = rows.groupBy("_group", "_block").agg(F.first("_root").alias("_node"), F.first("_size").alias("_size"))
    return rows, roots.select("_group", F.col("_block").alias("_place"), "_node", F.ceil(F.col("_size") / width).alias("_size"))


def _extended(rows: DataFrame, above: DataFrame, on: list[str]) -> DataFrame:
    """Add the witness of each row's root to that of the row, and take over the columns of that root."""
    above = above.withColumnRenamed("_witness", "_further")
    return (rows.drop(*[c for c in above.columns if c not in on]).join(above, on)
            .withColumn("_witness", F.concat("_witness", "_further")).drop("_further"))


def _grown(nodes: DataFrame, levels: int) -> DataFrame:
    """Add to placed nodes their ``_witness`` up to the root of their group, and that ``_root``."""
    rows, roots = _layer(nodes, levels)
    if roots.where("_size > 1").isEmpty():
        return rows
    above = _grown(roots, levels).select("_group", F.col("_place").alias("_block"), "_witness", "_root")
    return _extended(rows, above, ["_group", "_block"])


def manifest(docs: DataFrame, fields: list[str], group: str = "source", order: str = "doc_id",
             keep: list[str] | None = None, levels: int = 8) -> DataFrame:
    """Digest, group root, root and witness of every row.

    The ``fields`` are hashed into the row's ``leaf``. Rows of a ``group`` follow each
    other by ``order``, nulls first and equal ones by their digests; a null group is
    one of its own and comes first. Returns ``order``, the columns in ``keep``,
    ``leaf``, ``subroot``, ``root`` and ``witness``; an empty table gives no rows.
    """
    kept = [order, *(keep or [])]
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_group"),
                         digest(*fields).alias("_node"), *[F.col(c).alias(f"_kept_{c}") for c in kept])
    rows, roots = _layer(_placed(leaves, f"_kept_{order}", "_node"), levels)
    blocks = stored(_grown(roots, levels).select("_group", F.col("_place").alias("_block"), "_witness", F.col("_root").alias("_subroot")))
    groups = blocks.where("_block = 0").select(F.lit("").alias("_group"), F.col("_group").alias("_member"), F.col("_subroot").alias("_node"))
    top = _grown(_placed(groups, "_member"), levels).select(F.col("_member").alias("_group"), "_witness", "_root")
    return _extended(rows, _extended(blocks, top, ["_group"]), ["_group", "_block"]).select(
        *[F.col(f"_kept_{c}").alias(c) for c in kept], F.col("_node").alias("leaf"), F.col("_subroot").alias("subroot"),
        F.col("_root").alias("root"), F.col("_witness").alias("witness"))


def witness_digest(witness: Column) -> Column:
    """Digest of all siblings in a witness, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that follows from a row's digest and its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def checked(rows: DataFrame, copy: str) -> DataFrame:
    """Fold the digests of a copy, in column ``copy``, with the witnesses of the manifest's rows.

    Adds ``folded_root`` and ``verified``, which is true where it equals the root.
    """
    return (rows.withColumn("folded_root", folded(F.col(copy), F.col("witness")))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
