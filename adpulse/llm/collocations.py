"""Phrases of two to four words that belong together, the best of each language.

A phrase is scored by how often it occurs against its parts, at the cut into two
parts where that is least. As a longer phrase is never more frequent than its first
words, their counts bound its score. Phrases grow from pairs in order of that bound:
only pairs whose bound reaches a cutoff are extended over the texts. If a language
has too few phrases at or above its cutoff, it goes on with a lower one.

Tasks count the phrases of a batch of texts before anything is shuffled. What to
count they read from a table of marks by hashed phrase. Its size is fixed; phrases
that share a place are only counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.expressions import text_slices
from adpulse.session import stored

#: Marks: a frequent word, a frequent pair, a pair to extend, a pair that may be reported, a second word of a pair to extend.
WORD, PAIR, GROWING, GOOD, SECOND = 1, 2, 4, 8, 16
_PLACE_BITS = 24
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_KIND = np.zeros(256, np.uint8)  # 1: between words, 2: between pieces
_KIND[list(b" \t")], _KIND[list(b".,;:!?\n\v\f\r")] = 1, 2
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of some texts as numbers, the piece that each lies in, and the distinct words."""
    lines = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    data = _LOWER[np.frombuffer(lines.buffers()[2] or b"", np.uint8)[:pc.sum(pc.binary_length(lines)).as_py() or 0]]
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(np.r_[1, np.minimum(kind, 1)]))
    starts, ends = edges[::2], edges[1::2]
    places = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[kind == 0])).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), np.cumsum(kind == 2)[starts], words.dictionary


def _hashed(lang: str, words: pa.Array) -> np.ndarray:
    own, = pd.util.hash_array(np.array([lang], object), categorize=False)
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False) * _ODD[0] ^ own


def _place(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """Place of hashed words, or of pairs of them, in the table of marks."""
    if second is not None:
        first = (first ^ first >> np.uint64(29)) * _ODD[1] + second
    return ((first ^ first >> np.uint64(32)) * _ODD[2] >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)


def count_phrases(lang: str, texts: pa.Array, size: int, marks: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of ``size`` words in some texts and how often each occurs; those of four come with those of three.

    Words all count, pairs if both words are frequent, and longer phrases if all
    their pairs are and the marks ask for them.
    """
    word, piece, distinct = split_words(texts)
    if size == 1:
        yield pa.array([""]), np.array([len(word)])  # the number of all words
        yield distinct, np.bincount(word, minlength=len(distinct))
        return
    hashed, n = _hashed(lang, distinct), len(distinct)
    own = marks[_place(hashed)][word]

    def counted(at: np.ndarray, keys: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
        _, first, times = np.unique(keys, return_index=True, return_counts=True)
        parts = [distinct.take(pa.array(word[at[first] + i])) for i in range(size)]
        return pc.binary_join_element_wise(*parts, " "), times

    pairs = np.flatnonzero((piece[:-1] == piece[1:]) & ((own[:-1] & own[1:] & WORD) != 0))
    if size == 2:
        yield counted(pairs, word[pairs] * n + word[pairs + 1], 2)
        return
    mark, number = np.zeros(len(word) + 2, np.uint8), np.zeros(len(word) + 2, np.int64)
    mark[pairs] = marks[_place(hashed[word[pairs]], hashed[word[pairs + 1]])]
    pairs = pairs[(mark[pairs] & PAIR) != 0]
    mark[np.setdiff1d(np.arange(len(mark)), pairs, assume_unique=True)] = 0
    number[pairs] = np.unique(word[pairs] * n + word[pairs + 1], return_inverse=True)[1]
    one, two, three = mark[pairs], mark[pairs + 1], mark[pairs + 2]
    at = pairs[(two != 0) & ((one & GROWING | two & GOOD | own[pairs] & SECOND) != 0)]
    yield counted(at, number[at] * n + word[np.minimum(at + 2, len(word) - 1)], 3)
    at = pairs[(two != 0) & (three != 0) & (((one | two) & GROWING) != 0)]
    yield counted(at, number[at] * (number.max() + 1) + number[at + 2], 4)


def _counted(texts: DataFrame, size: int, least: int, marks: np.ndarray | None = None) -> DataFrame:
    """Phrases found ``least`` times or more in all texts of a language: ``lang``, ``phrase``, ``a``."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, most_bytes=8 << 20):
            for lang in pc.unique(rows.column("lang")).to_pylist():
                own = rows.column("text").filter(pc.equal(rows.column("lang"), lang))
                for phrases, times in count_phrases(lang, own, size, shared.value):
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": phrases,
                                                      "a": pa.array(times, pa.int64())})

    return stored(texts.mapInArrow(count, "lang string, phrase string, a bigint").groupBy("lang", "phrase")
                  .agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("phrase") == "")))


def _marks(marked: list[tuple[DataFrame, Column | int]]) -> np.ndarray:
    """The table of marks for phrases of one or two words."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for lang in pc.unique(rows.column("lang")).to_pylist():
                own = rows.filter(pc.equal(rows.column("lang"), lang))
                parts = pc.split_pattern(own.column("phrase"), " ")
                for size in (1, 2):
                    some = pc.equal(pc.list_value_length(parts), size)
                    hashed = _hashed(lang, pc.list_flatten(parts.filter(some))).reshape(-1, size)
                    yield pa.RecordBatch.from_arrays([pa.array(_place(*hashed.T)), own.column("mark").filter(some)], ["place", "mark"])

    rows = reduce(DataFrame.unionAll, [df.select("lang", "phrase", F.lit(mark).cast("int").alias("mark")) for df, mark in marked])
    found = rows.mapInArrow(place, "place bigint, mark int").groupBy("place").agg(F.bit_or("mark").alias("mark")).toArrow()
    marks = np.zeros(1 << _PLACE_BITS, np.uint8)  # as many places as rows can come back
    marks[found.column("place").to_numpy()] = found.column("mark").to_numpy()
    return marks


def _ratio(a: Column | str, parts: Column) -> Column:
    """Twice the share of ``a`` in the sum of its parts, in millionths, rounded down without an inexact step."""
    whole = F.lit(2_000_000).cast("decimal(10,0)") * F.col("a").cast("decimal(20,0)")
    part = parts.cast("decimal(21,0)")
    return ((whole - whole % part) / part).cast("bigint")


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the lowest-scoring cut; leaves out phrases with an uncounted part."""
    size = F.size(F.split("phrase", " "))
    part = lambda words: F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)
    cuts = (phrases.select("lang", "phrase", "a", size.alias("size"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("*", part(F.col("k")).alias("first"), part(F.col("k") - F.col("size")).alias("rest")))
    first = known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = _ratio("a", F.col("l") + F.col("r"))
    return (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).groupBy("lang", "phrase")
            .agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"),
                 (F.count("*") == F.first("size") - 1).alias("whole"))
            .where("whole").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _cutoffs(pairs: DataFrame, open_langs: DataFrame, most: int) -> DataFrame:
    """Per open language a score that ``most`` pairs reach, in steps of a thousandth; 0 if there are fewer."""
    steps = pairs.groupBy("lang", (F.floor(F.col("score") / 1000) * 1000).alias("cutoff")).count()
    reached = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("cutoff")))
    found = steps.withColumn("reached", reached).where(F.col("reached") >= most).groupBy("lang").agg(F.max("cutoff").alias("cutoff"))
    return open_langs.select("lang").join(found, "lang", "left").select("lang", F.coalesce("cutoff", F.lit(0)).alias("cutoff"))


def collocations(docs: DataFrame, most: int = 2000, least: int = 30, percent_inside: int = 80) -> DataFrame:
    """The ``most`` phrases of each language with the highest scores.

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and A to Z are
    lower-cased. A phrase of 2 to 4 words needs ``least`` occurrences, overlapping ones
    included. It is left out if a longer phrase that holds it has at least
    ``percent_inside`` percent of its occurrences. Returns ``lang``, ``rank``, ``phrase``,
    ``a`` (occurrences), ``l`` and ``r`` (those of its parts), ``n`` (words of the language)
    and ``score``. Ties go to the more frequent phrase, then by text. A null language is
    ``und``; null texts have no words; repeated rows count again; other columns are
    ignored; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = _counted(texts, 1, least)
    totals, words = words.where("phrase = ''").select("lang", F.col("a").alias("n")), words.where("phrase <> ''")
    pairs = _counted(texts, 2, least, _marks([(words, WORD)])).where("phrase <> ''")
    first = words.select("lang", F.col("phrase").alias("first"), F.col("a").alias("of_first"))
    bound = _ratio("a", F.col("a") + F.col("of_first"))
    pairs = stored(_scored(pairs, words).withColumn("first", F.substring_index("phrase", " ", 1)).join(first, ["lang", "first"])
                   .select("lang", "phrase", "a", "l", "r", "score", bound.alias("bound")))
    open_langs, reach, settled = pairs.select("lang").distinct(), 2 * most, []
    while not open_langs.isEmpty():
        cutoffs = stored(_cutoffs(pairs, open_langs, reach))
        current = pairs.join(cutoffs, "lang")
        growing = current.where("bound >= cutoff")
        second = growing.select("lang", F.substring_index("phrase", " ", -1).alias("phrase"))
        good = F.when(F.col("score") >= F.col("cutoff"), GOOD).otherwise(0)
        longer = _counted(texts, 3, least, _marks([
            (words, WORD), (current, PAIR), (growing, GROWING), (growing, good), (second, SECOND)]))
        known = reduce(DataFrame.unionByName, [words, pairs.select("lang", "phrase", "a"), longer])
        found = pairs.drop("bound").unionByName(_scored(longer, known)).join(cutoffs, "lang").where("score >= cutoff")
        size = F.size(F.split("phrase", " "))
        inside = F.explode(F.array(*[F.call_function("substring_index", F.col("phrase"), F.lit(" "), n) for n in (size - 1, 1 - size)]))
        around = longer.select("lang", "a", inside.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
        found = stored(found.join(around, ["lang", "phrase"], "left")
                       .where(F.coalesce(100 * F.col("around") < percent_inside * F.col("a"), F.lit(True))).drop("around"))
        enough = (cutoffs.join(found.groupBy("lang").count(), "lang", "left")
                  .select("lang", (F.coalesce("count", F.lit(0)) >= F.when(F.col("cutoff") > 0, most).otherwise(0)).alias("enough")))
        settled.append(found.join(enough.where("enough"), "lang", "left_semi").drop("cutoff"))
        open_langs, reach = stored(enough.where("not enough").select("lang")), 4 * reach
    best = [F.desc("score"), F.desc("a"), "phrase"]
    rows = reduce(DataFrame.unionByName, settled, pairs.where("false").drop("bound"))
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)  # so that no task ranks a whole language
    rows = rows.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    return rows.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
