"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the mean of the embeddings of its character runs of two to four
letters, word ends included. Embeddings and softmax are trained together by
stochastic gradient descent; a held-out part of the sample then sets the
softmax temperature, so that scores are probabilities, and the score under which
a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.expressions import text_slices

BITS = 15
NO_LANGUAGE = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each Unicode code point 2 if it is a letter, 1 if it is a mark that may belong to one."""
    import unicodedata
    return np.fromiter((" ML".find(unicodedata.category(chr(i))[0]) for i in range(0x110000)), np.int8, 0x110000)


def subwords(text: str | None) -> np.ndarray:
    """Bucket of every run of two to four letters or word ends; empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _letters()[codes]
    if not (kind == 2).any():
        return np.empty(0, np.int64)
    letter = kind > 0
    codes = np.concatenate([[0], np.where(letter, codes, 0), [0]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    inside, found, mixed = np.ones(len(codes), bool), [], codes
    for n in range(2, 5):
        mixed = mixed[:-1] * np.uint32(0x01000193) ^ codes[n - 1:]
        inside = inside[:-1] & (codes[n - 2:-1] != 0) if n > 2 else inside[:-1]
        found.append((mixed[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(found).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Trained scores: ``table`` has each subword bucket's contribution to each language."""

    langs: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        return self.table[buckets].mean(axis=0) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without letters."""
        buckets = subwords(text)
        if not len(buckets) or not self.langs:
            return NO_LANGUAGE, 0.0
        p = _softmax(self.logits(buckets) / self.temperature)
        best = int(p.argmax())
        return self.langs[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], dims: int = 16, passes: int = 12,
        rate: float = 2.0, least_score: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train on (language, distinct buckets, their shares) by stochastic gradient descent.

    Every fifth row of a language is kept back for calibration: the temperature
    minimises their log loss. Predictions are accepted from a calibrated probability of
    ``least_score`` on, which a few wrong labels cannot move far.
    """
    langs = tuple(sorted({r[0] for r in rows}))
    if not langs:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    train, held = [], []
    for lang in langs:
        for i, row in enumerate(r for r in rows if r[0] == lang):
            (held if i % 5 == 4 else train).append(row)
    embed = rng.uniform(-1, 1, (1 << BITS, dims)).astype(np.float32) / dims
    weight, bias = np.zeros((dims, len(langs)), np.float32), np.zeros(len(langs), np.float32)
    steps, done = passes * len(train), 0
    for _ in range(passes):
        for i in rng.permutation(len(train)):
            lang, buckets, share = train[i]
            now = rate * (1 - done / steps)
            mean = share @ embed[buckets]
            error = _softmax(mean @ weight + bias)
            error[langs.index(lang)] -= 1
            embed[buckets] -= now * share[:, None] * len(buckets) ** 0.5 * (weight @ error)
            weight -= now * np.outer(mean, error)
            bias -= 0.01 * now * error
            done += 1
    table = (embed @ weight).astype(np.float32)
    if not held:
        return LanguageModel(langs, table, bias, 1.0, least_score)
    scores = np.array([share @ table[buckets] + bias for _, buckets, share in held], np.float64)
    truth, own = np.array([langs.index(r[0]) for r in held]), np.arange(len(held))
    heat = float(min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(_softmax(scores / t)[own, truth] + 1e-12).mean()))
    return LanguageModel(langs, table, bias, heat, least_score)


def train(docs: DataFrame, usable: Column | None = None, per_language: int = 500) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language with a text and a ``lang``.

    The rows are chosen by a hash of their id and text, so a rerun learns from the
    same ones. Whole texts are read where they lie; only bucket shares reach the
    driver, at most one number per bucket and chosen row.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled = labelled if usable is None else labelled.where(usable)
    rates = {r["lang"]: min(1.0, per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not rates:
        return fit([])
    pairs = [F.lit(x) for lang, rate in rates.items() for x in (lang, rate)]
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 20)) / float(1 << 20)
    chosen = labelled.where(draw < F.create_map(*pairs)[F.col("lang")]).select("lang", "text")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            out = []
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                buckets, counts = np.unique(subwords(text), return_counts=True)
                if len(buckets):
                    out.append((lang, buckets.astype("<u2").tobytes(), (counts / counts.sum()).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(
                (pa.string(), pa.binary(), pa.binary()))], ["lang", "buckets", "shares"])

    rows = chosen.mapInArrow(shares, "lang string, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["buckets"]), bytes(r["shares"])))
    return fit([(r["lang"], np.frombuffer(r["buckets"], "<u2").astype(np.int64), np.frombuffer(r["shares"], "<f4"))
                for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict every row's language from its whole ``text``.

    Returns the columns of ``docs`` but ``text`` and any of the same names, then
    ``lang_pred``, ``score`` (0 to 1) and ``accepted``. A null text or one without
    letters is ``und`` with score 0 and is never accepted.
    """
    added = {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
    kept = [c for c in docs.columns if c not in {"text", *added}]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [model.predict(t) for t in part.column("text").to_pylist()]
            accepted = [lang != NO_LANGUAGE and score >= model.least_score for lang, score in found]
            new = [[f[0] for f in found], [f[1] for f in found], accepted]
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c) for c in kept], *[pa.array(v, t) for v, t in zip(new, added.values())]],
                [*kept, *added])

    types = ", ".join([*[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept],
                       "lang_pred string, score double, accepted boolean"])
    return docs.select(*[F.col(f"`{c}`") for c in [*kept, "text"]]).mapInArrow(predict, types)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows whose language is identified with an accepted score; columns stay as they were.

    An empty table stays empty; a table without any labelled text cannot be learned from and is an error.
    """
    model = train(docs)
    if not model.langs and not docs.isEmpty():
        raise ValueError("no row has both a text and a language to learn from")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [model.predict(t) for t in part.column("text").to_pylist()]
            yield part.filter(pa.array([lang != NO_LANGUAGE and score >= model.least_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
