"""Score texts with a byte model by prediction by partial matching, beside a word model.

The trie holds how often each byte follows the up to three bytes before it. A byte
is predicted from the longest known context; where it never followed there, the
model escapes to the next shorter one, with the share of distinct followers as the
estimate for new ones, and without the bytes that the longer context would have
predicted. The trie is counted over all training texts and then fixed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.expressions import text_slices
from adpulse.session import checkpoint_root

ORDER = 3
#: Four-byte runs, and words, whose share of the training data is at least one in so many
#: go to every task, so there cannot be more of them than this; all others are joined.
MOST_NODES, MOST_WORDS = 1 << 21, 1 << 22
_GRAM, _WORD = 0, 1


def byte_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the three before it, as a number, and where each text starts.

    Three zero bytes stand before a text, and the byte 255, which UTF-8 never uses, ends it.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"".join(b"\0\0\0" + r + b"\xff" for r in raw), np.uint8).astype(np.uint32)
    lengths = np.fromiter((len(r) + 1 for r in raw), np.int64, len(raw))
    starts = np.cumsum(lengths) - lengths
    runs = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    own = np.ones(len(runs), bool)
    gaps = (starts[1:] + 3 * np.arange(len(raw) - 1))[:, None] + np.arange(3)
    own[gaps.ravel()] = False
    return runs[own], starts


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts[:0]


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


class ByteModel:
    """A trie of byte contexts built from counts of four-byte runs.

    ``runs`` may be a part of all runs if ``shorter`` holds the counts of all three-byte runs, and
    ``contexts`` the first three bytes of all runs with the sum and number of their followers and
    the sum of the same followers after the last two bytes.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray, shorter: tuple[np.ndarray, ...] | None = None,
                 contexts: tuple[np.ndarray, ...] | None = None) -> None:
        self.runs, self.counts, self.contexts, self.total, self.kinds = {}, {}, {}, {}, {}
        keys, n = _summed(runs.astype(np.uint32), counts.astype(np.float64))
        within = {}
        for order in range(ORDER, -1, -1):
            self.runs[order], self.counts[order] = keys, n
            less = np.uint32((1 << 8 * order) - 1)
            next_keys, next_n = shorter if order == ORDER and shorter else _summed(keys & less, n)
            if order == ORDER and contexts:
                self.contexts[order], self.total[order], self.kinds[order], within[order] = contexts
            else:
                first = np.flatnonzero(np.concatenate([[True], keys[1:] >> 8 != keys[:-1] >> 8])) if len(keys) else []
                sums = lambda values: np.add.reduceat(values, first) if len(keys) else n
                self.contexts[order], self.total[order] = keys[first] >> 8 if len(keys) else keys, sums(n)
                self.kinds[order] = np.diff(np.append(first, len(keys))).astype(np.float64)
                within[order] = sums(next_n[_find(next_keys, keys & less)]) if len(keys) else n
            keys, n = next_keys, next_n
        # What is left of a context after an escape from each longer one.
        self.left_total, self.left_kinds = {}, {}
        for order in range(ORDER):
            context = _find(self.contexts[order], self.contexts[order + 1] & np.uint32((1 << 8 * order) - 1))
            self.left_total[order] = self.total[order][context] - within[order + 1]
            self.left_kinds[order] = self.kinds[order][context] - self.kinds[order + 1]
        owner = _find(self.contexts[ORDER], self.runs[ORDER] >> 8)
        self.direct = np.log10(self.counts[ORDER] / (self.total[ORDER] + self.kinds[ORDER])[owner])
        #: Contexts with followers that are not among the runs.
        self.partial = np.bincount(owner, minlength=len(self.contexts[ORDER])) < self.kinds[ORDER]

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each four-byte run after the others."""
        return self.looked_up(runs)[0]

    def looked_up(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``log10`` of each run, with the places of those that may be among the runs this model was not given.

        These are scored as if they had never been seen; ``gain`` is what is then missing.
        """
        out = np.full(len(runs), 0.0)
        unseen, open_, longer = 256.0, np.arange(len(runs)), np.full(len(runs), -1)
        maybe = open_[:0]
        if len(self.contexts[ORDER]):
            at = _find(self.runs[ORDER], runs)
            seen = at >= 0
            out[seen] = self.direct[at[seen]]
            open_ = np.flatnonzero(~seen)
            longer = _find(self.contexts[ORDER], runs[open_] >> 8)
            known = longer >= 0
            maybe = open_[known][self.partial[longer[known]]]
            kinds, total = self.kinds[ORDER][longer[known]], self.total[ORDER][longer[known]]
            out[open_[known]] += np.log10(kinds / (total + kinds))
            unseen -= self.kinds[0][0]
            for order in range(ORDER - 1, -1, -1):
                run = runs[open_] & np.uint32((1 << 8 * (order + 1)) - 1)
                context = _find(self.contexts[order], run >> 8)
                after = longer >= 0
                total = np.where(after, self.left_total[order][longer], self.total[order][context])
                kinds = np.where(after, self.left_kinds[order][longer], self.kinds[order][context])
                at = _find(self.runs[order], run)
                seen, some = at >= 0, (context >= 0) & (kinds > 0)
                out[open_[seen]] += np.log10(self.counts[order][at[seen]] / np.maximum(total + kinds, 1)[seen])
                escapes = ~seen & some
                out[open_[escapes]] += np.log10((kinds / np.maximum(total + kinds, 1))[escapes])
                open_, longer = open_[~seen], context[~seen]
        out[open_] -= np.log10(max(unseen, 1.0))
        return out, maybe

    def gain(self, runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What the counts of runs that this model was not given add to their ``log10``."""
        context = _find(self.contexts[ORDER], runs >> 8)
        return np.log10(counts / (self.total[ORDER] + self.kinds[ORDER])[context]) - self.log10(runs)

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 probability of every text, its end included, with the runs to look up and how many each text has."""
        runs, starts = byte_runs(texts)
        out, maybe = self.looked_up(runs)
        owner = np.searchsorted(starts, maybe, "right") - 1
        return np.add.reduceat(out, starts), runs[maybe], np.bincount(owner, minlength=len(texts))


def _words(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), b""]  # the empty word is the end


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Counts of all four-byte runs and words of the texts: ``kind``, ``key`` and ``n``.

    Tasks sum what they read before anything is moved; words are keyed by a 64-bit hash.
    """
    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.astype(np.int64)),
                                           pa.array(counts.astype(np.int64))], ["kind", "key", "n"])

    def hashed(word: Counter) -> pa.RecordBatch:
        keys = np.array([xxhash.xxh64_intdigest(w) for w in word], np.uint64).view(np.int64)
        return rows(_WORD, keys, np.fromiter(word.values(), np.int64, len(word)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, grams, numbers = Counter(), np.empty(0, np.uint32), np.empty(0, np.int64)
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            new, n = np.unique(byte_runs(texts)[0], return_counts=True)
            grams, numbers = _summed(np.concatenate([grams, new]), np.concatenate([numbers, n]))
            for text in texts:
                word.update(_words(text))
            if len(grams) > MOST_NODES:
                yield rows(_GRAM, grams, numbers)
                grams, numbers = grams[:0], numbers[:0]
            if len(word) > 500_000:
                yield hashed(word)
                word.clear()
        yield rows(_GRAM, grams, numbers)
        yield hashed(word)

    return docs.select("text").mapInArrow(count, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole ``text`` with models learned from the rows where ``training`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those in the
    training texts), ``train_tokens``, ``base_score`` (log10 probability under
    training frequencies with 0.1 added to each) and ``score`` (that of the bytes
    under the context model). A to Z are lower-cased for words alone. Null texts are
    empty; a table without training rows gives all bytes and words the same chance.
    Frequent words and byte runs are looked up in the tasks, all others by a join.
    """
    checkpoint_root(docs.sparkSession)
    counts = corpus_counts(docs.where(training)).checkpoint()
    sums = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("all"), F.count("n").alias("kinds")).collect()}
    total, kinds = (sums[_WORD]["all"], sums[_WORD]["kinds"]) if _WORD in sums else (0, 0)
    least = {kind: -(-sums[kind]["all"] // most) if kind in sums else 0 for kind, most in ((_GRAM, MOST_NODES), (_WORD, MOST_WORDS))}

    def by_key(table: DataFrame) -> list[np.ndarray]:
        table = table.toArrow()
        columns = [table.column(c).to_numpy() for c in table.column_names]
        order = np.argsort(columns[0])
        return [c[order] for c in columns]

    def frequent(kind: int) -> list[np.ndarray]:
        return by_key(counts.where((F.col("kind") == kind) & (F.col("n") >= least[kind])).select("key", "n"))

    # UTF-8 has under seven million runs of three bytes, however large the corpus is.
    runs = counts.where(F.col("kind") == _GRAM).withColumn("last", F.col("key").bitwiseAND((1 << 8 * ORDER) - 1))
    shorter = by_key(runs.groupBy("last").agg(F.sum("n").cast("double")))
    contexts = by_key(runs.withColumn("within", F.sum("n").over(Window.partitionBy("last")))
                      .groupBy(F.shiftright("key", 8).alias("context"))
                      .agg(F.sum("n").cast("double"), F.count("n").cast("double"), F.sum("within").cast("double")))
    for table in (shorter, contexts):
        table[0] = table[0].astype(np.uint32)
    trie = docs.sparkSession.sparkContext.broadcast((*frequent(_GRAM), shorter, contexts))
    common = docs.sparkSession.sparkContext.broadcast(frequent(_WORD))

    def lists(keys: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)),
                                        pa.array(keys.astype(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (keys, n) = ByteModel(*trie.value), common.value
        value = np.log10(n + 0.1)
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            split = [_words(t) for t in texts]
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            starts = np.cumsum(lengths) - lengths
            word = np.fromiter((xxhash.xxh64_intdigest(w) for s in split for w in s), np.uint64, int(lengths.sum())).view(np.int64)
            at = _find(keys, word)
            seen = at >= 0
            known = np.add.reduceat(np.append(value, np.log10(0.1))[at], starts)
            n_seen = np.add.reduceat(seen.astype(np.int64), starts)
            scores, rare_runs, n_rare = model.score(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lengths), pa.array(n_seen), pa.array(known), pa.array(scores),
                 lists(word[~seen], lengths - n_seen), lists(rare_runs, n_rare)],
                ["doc_id", "n_tokens", "n_seen", "seen_score", "seen_bytes", "words", "runs"])

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ByteModel(*trie.value)
        for part in batches:
            key, n = (part.column(c).to_numpy() for c in ("key", "n"))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(model.gain(key.astype(np.uint32), n))], ["key", "gain"])

    scored = (docs.select("doc_id", "text")
              .mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, n_seen bigint, "
                                 "seen_score double, seen_bytes double, words array<bigint>, runs array<bigint>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    # What each rare key adds to a text that was scored as if the training texts did not have it.
    rare = lambda kind: counts.where((F.col("kind") == kind) & (F.col("n") < least[kind])).select("key", "n")
    values = (rare(_WORD).select(F.lit(_WORD).alias("kind"), "key", (F.log10(F.col("n") + 0.1) - F.log10(F.lit(0.1))).alias("gain"))
              .union(rare(_GRAM).mapInArrow(gains, "key bigint, gain double").select(F.lit(_GRAM), "key", "gain")))
    wanted = (scored.select("row", F.lit(_WORD).alias("kind"), F.explode("words").alias("key"))
              .union(scored.select("row", F.lit(_GRAM), F.explode("runs"))))
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value).otherwise(F.lit(0)))
    rest = wanted.join(values, ["kind", "key"]).groupBy("row").agg(
        of(_WORD, F.lit(1)).alias("n_rare"), of(_WORD, F.col("gain")).alias("rare_score"), of(_GRAM, F.col("gain")).alias("rare_bytes"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0))
    return scored.drop("words", "runs").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_seen") + none("n_rare")).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("seen_score") + none("rare_score") - F.col("n_tokens") * F.log10(F.lit(total + 0.1 * (kinds + 1)))).alias("base_score"),
        (F.col("seen_bytes") + none("rare_bytes")).alias("score"))
