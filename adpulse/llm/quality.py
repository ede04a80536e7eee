"""Quality rules whose thresholds follow each language and source, with DataFrame functions only.

Fixed cutoffs treat a source of short messages like one of long reports. Here
each group's own distribution, held in mergeable quantile sketches, says what is
far outside the usual; thin groups use the sketches of their whole language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.expressions import let, words
from adpulse.session import stored

#: Compared measures and how far beyond a group's usual range each is still accepted. That of
#: repeats is below the fifth that always fails, so groups with few repeats have a stricter limit.
SLACK = {"word_length": 1.0, "symbols_per_word": 0.1, "dup_line_share": 0.3, "repeat_share": 0.1}
MEASURES = [*SLACK]
#: Measures that can also be too low; no text has too few symbols or repeats.
TWO_SIDED = {"word_length"}
#: Length in words of the windows that are searched for repeats.
RUN = 5


def repeated_words(word: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the same text."""
    def covered(runs: Column) -> Column:
        def places(sorted_runs: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(sorted_runs, i)["run"] == F.get(sorted_runs, j)["run"], F.lit(False))
            twice = F.filter(sorted_runs, lambda run, i: same(i, i - 1) | same(i, i + 1))
            return F.array_sort(F.transform(twice, lambda run: run["at"]))
        located = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        count = lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(RUN), F.coalesce(F.get(at, i + 1) - p, F.lit(RUN)))),
            F.lit(0), lambda total, n: total + n)
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            let(located, lambda runs_in_order: let(places(runs_in_order), count)))

    run = lambda hashes: F.transform(F.sequence(F.lit(0), F.size(hashes) - RUN),
                                     lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(RUN)]))
    return F.when(F.size(word) <= RUN, 0).otherwise(
        let(F.transform(word, lambda w: F.xxhash64(w)), lambda hashes: let(run(hashes), covered)))


def text_counts(text: Column) -> Column:
    """Counts of a text as a struct; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``# * $ % & | < >``),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in five-word windows that occur twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda c, name: c.cast("bigint").alias(name)
    return let(words(text), lambda word: let(lines, lambda line: F.struct(
        long(F.size(word), "n_words"),
        long(F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")), "word_chars"),
        long(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")), "n_symbols"),
        long(F.size(line), "n_lines"),
        long(F.size(line) - F.size(F.array_distinct(line)), "n_dup_lines"),
        long(repeated_words(word), "n_repeat_words"))))


def measured(docs: DataFrame) -> DataFrame:
    """Add the counts of ``text`` in ``_counts`` and the compared measures in ``_measures``."""
    c = lambda name: F.col(f"_counts.{name}")
    per = lambda a, b: F.coalesce(F.try_divide(c(a).cast("double"), c(b).cast("double")), F.lit(0.0))
    return docs.withColumn("_counts", text_counts(F.col("text"))).withColumn("_measures", F.struct(
        per("word_chars", "n_words").alias("word_length"), per("n_symbols", "n_words").alias("symbols_per_word"),
        per("n_dup_lines", "n_lines").alias("dup_line_share"), per("n_repeat_words", "n_words").alias("repeat_share")))


def thresholds(rows: DataFrame, trusted_rows: int = 200, reach: float = 3.0) -> DataFrame:
    """The accepted range of every measure for each language and source.

    A range reaches ``reach`` times the distance between the quartiles, and the
    measure's slack, beyond the quartiles; only two-sided measures have a lower end.
    Sketches are built per language and source and merged per language. A group's own
    range and that of its language are averaged, its own with the weight of its rows and
    the other with that of ``trusted_rows``, so that no limit jumps as a group grows.
    Returns ``lang``, ``source`` (both may be null) and ``high_...`` of every measure and
    ``low_...`` of the two-sided ones.
    """
    own = stored(rows.groupBy("lang", "source").agg(  # small, and read twice
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(f"_measures.{m}").alias(m) for m in MEASURES]))
    whole = own.groupBy(F.col("lang").alias("_lang")).agg(*[F.kll_merge_agg_double(m).alias(f"_{m}") for m in MEASURES])
    both = own.join(whole, F.col("lang").eqNullSafe(F.col("_lang")))
    weight, out = F.col("n") / (F.col("n") + trusted_rows), ["lang", "source"]
    for m in MEASURES:
        ends = []
        for sketch in (m, f"_{m}"):
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            beyond = reach * (high - low) + SLACK[m]
            ends.append((low - beyond, high + beyond))
        low, high = (weight * a + (1 - weight) * b for a, b in zip(*ends))
        out.append(high.alias(f"high_{m}"))
        if m in TWO_SIDED:
            out.append(low.alias(f"low_{m}"))
    return both.select(*out)


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``_base_failed`` and ``_kept`` to measured rows by joining each group's ranges.

    Texts under ten words, or with over a fifth of their words in repeated
    windows, always fail.
    """
    limits = limits.withColumnsRenamed({"lang": "_for_lang", "source": "_for_source"})
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & (F.col(f"_measures.{m}") <= F.col(f"high_{m}"))
        if m in TWO_SIDED:
            inside = inside & (F.col(f"_measures.{m}") >= F.col(f"low_{m}"))
    n_words = F.col("_counts.n_words")
    failed = (n_words < 10) | (100 * F.col("_counts.n_repeat_words") > 20 * n_words)
    joined = rows.join(limits, F.col("lang").eqNullSafe(F.col("_for_lang"))
                       & F.col("source").eqNullSafe(F.col("_for_source")), "left")
    # One expression over both sides: a filter on it stays above the join, where the counts are columns,
    # while a separate test of the counts would move down and count every text again.
    kept = F.coalesce(inside & ~failed, ~failed)
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], failed.alias("_base_failed"),
                         kept.alias("_kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their columns as they were.

    Needs ``text``, ``lang`` and ``source``. The texts are measured twice, for the
    thresholds and for the verdicts. The thresholds are stored in between: once their
    size is known, Spark sends a small table to the texts instead of moving those.
    """
    rows = measured(docs)
    return judged(rows, stored(thresholds(rows))).where("_kept").select(*[F.col(f"`{c}`") for c in docs.columns])
