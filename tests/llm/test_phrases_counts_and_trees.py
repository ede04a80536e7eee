"""Collocations, token counts and dataset manifests against plain Python versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpulse.llm import collocations, merkle, token_counts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, a string, size int, phrase string"


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


# Collocations

def best_phrases(rows, most, least):
    """All phrases counted, judged and ranked one by one."""
    count, total, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3, 4):
                count[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, times in count.items():
        candidates = {p: a for p, a in times.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * times[p[i:j]]}
        ranked = []
        for p in candidates.keys() - inside:
            score, k = min((2_000_000 * times[p] // (times[p[:k]] + times[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -times[p], " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -score)
                  for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


def phrase_rows():
    rng, rows = random.Random(11), []
    words = [f"w{i}" for i in range(12)] + ["Été", "\x00x", "漢字", "New", "York", "city", "hall"]
    for i in range(400):
        text = []
        for _ in range(rng.randint(0, 12)):
            text += ["New York", "NEW york City", "in new York city hall"][rng.randint(0, 2)].split() if rng.random() < 0.2 else [
                words[int(rng.random() ** 2 * len(words))]]
            text += [rng.choice([". ", ", ", "\n", "\t", "  ", "!?"])] if rng.random() < 0.1 else []
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), " ".join(text)))
    return rows + [("en", None), ("en", ""), (None, None), ("de", "only once here"), *rows[:60]]


@pytest.mark.parametrize("most", [1, 3, 8, 2000])
def test_phrases_equal_a_full_count(spark, most):
    rows = phrase_rows()
    docs = spark.createDataFrame([(i, t, g, None, None, "x", 1, "y") for i, (g, t) in enumerate(rows)], SCHEMA).repartition(5)
    found = collocations.collocations(docs, most=most, least=6).collect()
    assert sorted(map(tuple, found)) == best_phrases(rows, most, 6)


def test_no_phrases_without_texts(no_docs):
    assert collocations.collocations(no_docs).count() == 0


# Token counts

@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_joined_chunks_equal_the_whole_text(tokenizer_file):
    rng = random.Random(5)
    parts = ["a", "ab", "é", "́", "̧", "'s", "'re", "ally", "!", "!!", "'", " ", "  ", "\n", "漢字", "가", "ᄀ", "ᅡ",
             "🙂", "❤️", "<|endoftext|>", "<|endof", "9", "12", "İ", "ß", "the", "ing", "x" * 30]
    coder = token_counts.LongTextEncoder(tokenizer_file)
    for _ in range(1500):
        some = rng.sample(parts, rng.randint(1, 8))
        text = "".join(rng.choice(some) for _ in range(rng.randint(1, 120)))
        coder.chunk, coder.overlap = rng.randint(20, 60), rng.randint(9, 20)
        whole = coder.tokenizer.encode(text, add_special_tokens=False).ids
        assert [i for part in coder.ids(text) for i in part.tolist()] == whole, text


def test_counts_of_all_texts(spark, no_docs, tokenizer_file):
    long = "".join(f"word{i % 977} and{i % 13}. " for i in range(20_000))
    texts = [None, "", " \n", "Don't STOP", "a" * 200_000, "漢字" * 50_000, long, long, "x " * 2048, "x " * 2049]
    docs = spark.createDataFrame([(i % 9, t, None, None, None, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    coder = token_counts.LongTextEncoder(tokenizer_file)
    wanted = [(i % 9, len((t or "").encode()), n := len(coder.tokenizer.encode(t or "", add_special_tokens=False)), n > 2048)
              for i, t in enumerate(texts)]
    assert Counter(map(tuple, token_counts.count_tokens(docs, tokenizer_file, 2048).collect())) == Counter(wanted)
    assert token_counts.count_tokens(no_docs, tokenizer_file, 2048).count() == 0


def test_short_texts_are_counted_word_by_word_as_whole(tokenizer_file):
    rng = random.Random(7)
    parts = ["the", "Don't", "end.", "a,b", "é", "é", "́", "'s", "İ", "ß", "漢字", "ᄀ", "ᅡ", "<|endoftext|>", "<|EndOf", "12",
             " ", "  ", "\n", "\t", "\u00a0", "\u2028", "\x01", "\x85", "!?", ";", "\u0338"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    coder = token_counts.LongTextEncoder(tokenizer_file)
    whole = [len(t) for t in coder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert coder.count(pa.array(texts)).tolist() == whole
    learned = len(coder.words.known)
    assert coder.count(pa.array(texts * 2)).tolist() == whole * 2 and len(coder.words.known) == learned  # nothing is encoded again


def test_tokenizers_that_join_words_get_whole_texts(tokenizer_file, tmp_path):
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    settings["pre_tokenizer"] = settings["pre_tokenizer"]["pretokenizers"][1]
    (joining := tmp_path / "joining.json").write_text(json.dumps(settings), encoding="utf-8")
    coder, texts = token_counts.LongTextEncoder(str(joining)), ["a b", "the end. the end", ""]
    assert coder.words is None
    assert coder.count(pa.array(texts)).tolist() == [len(coder.tokenizer.encode(t, add_special_tokens=False)) for t in texts]


# Manifests

def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of some nodes, and for each the digests beside its way up."""
    beside, level = [[] for _ in nodes], [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for node in below:
                    beside[node].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
        level = [(sha(*[d for d, _ in run]), [n for _, below in run for n in below]) for run in runs]
    return level[0][0], beside


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_tree_built_at_once(spark, levels):
    sizes = {None: 1, "": 2, "a": 3, "b": 100, "z": 9, "é": 28}
    rows = [(i if i else None, f"text {i}\n" if i % 5 else None, "en", source, i)
            for source, n in sizes.items() for i in range(n)] + [(7, "again", "en", "b", 1), (7, "again", "en", "b", 1)]
    docs = spark.createDataFrame([(*r, "mine", 3, "p") for r in rows], SCHEMA).repartition(4)
    fields = ["doc_id", "source", "text"]
    found = merkle.manifest(docs, fields, keep=["a", "size"], levels=levels).collect()
    leaf = lambda r: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[1])])
    groups = [sorted([r for r in rows if r[3] == source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for source in sizes]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, tops = tree([own for own, _ in trees])
    wanted = Counter((r[0], "mine", 3, leaf(r), own, root, tuple(way + top))
                     for group, (own, ways), top in zip(groups, trees, tops) for r, way in zip(group, ways))
    assert Counter((*r[:6], tuple(map(tuple, r["witness"]))) for r in found) == wanted


def test_only_changed_rows_fail_the_manifest(spark, no_docs):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("s").alias("source"))
    copies = docs.withColumn("copy", merkle.digest("doc_id", F.when(F.col("doc_id") == 3, "other").otherwise(F.col("text"))))
    rows = merkle.checked(merkle.manifest(copies, ["doc_id", "text"], keep=["copy"]), "copy").collect()
    assert {r["doc_id"] for r in rows if not r["verified"]} == {3} and len(rows) == 50
    assert merkle.manifest(no_docs, ["doc_id", "text"]).count() == 0
