"""Text operators against plain Python versions, public tokenizer libraries and exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpulse.llm import (byte_bpe, language_id, license_scan, mixing, ppm, quality, simhash,
                         token_files, warc, winnowing)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, label string, part int"
LONG = " ".join(f"word{i % 977} and{i % 13}" for i in range(20_000))
ODD = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "en", "a", 72, "x", "y", 3),
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "en", "a", 72, "x", "y", 3),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank TODAY", "en", "a", 72, None, None, None),
    (3, None, None, None, None, None, None, None),
    (4, "", "en", None, 0, None, None, None),
    (5, " \n\t \r\n", None, "b", 5, None, None, None),
    (6, "漢字かな交じり文 résumé naïve x\x1c\x00end 's don't", "ja", "b", 30, None, None, None),
    (7, LONG, "en", "b", len(LONG), None, None, None),
    (8, "one\ntwo\none\n\none\r\n" + "a b c d e f " * 5, "en", "b", 10, None, None, None),
    (None, "text of a row without an id", "en", "a", 27, None, None, None),
    (12, "Released under the MIT License. See the MIT license, or the GNU General Public License.", "en", "c", 9, None, None, None),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def all_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


# Language identification

@pytest.fixture(scope="module")
def two_languages(spark):
    stems = {"aa": ["bolu", "rem", "tikan", "sho"], "bb": ["zrk", "plin", "vog", "dresk"]}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(stems[lang], 30)), lang) for i in range(240) for lang in [("aa", "bb")[i % 2]]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_language_of_held_out_texts_is_found(two_languages):
    model = language_id.train(two_languages, usable=F.col("doc_id") % 5 != 0)
    found = language_id.identify(two_languages.where("doc_id % 5 = 0"), model).collect()
    assert len(found) == 48
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in found)


def test_texts_without_letters_have_no_language(two_languages, odd_docs, no_docs):
    model = language_id.train(two_languages)
    found = by_id(language_id.identify(odd_docs, model))
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {3, 4, 5}
    assert all(not r["accepted"] and r["score"] == 0 for i, r in found.items() if i in (3, 4, 5))
    assert found[2]["label"] is None and found[1]["label"] == "y"
    assert language_id.keep_identified(odd_docs).count() == len(ODD) - 3
    assert language_id.keep_identified(no_docs).count() == 0


def test_signs_with_marks_are_no_letters(two_languages):
    model = language_id.train(two_languages)
    assert {model.predict(text)[0] for text in ("❤️", "123 ⚠️ 45", "", None)} == {"und"}


def test_few_or_no_labels(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("bolu rem tikan", "aa"), ("zrk plin vog", "bb"), ("rem bolu", None)])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert language_id.train(docs).langs == ("aa", "bb")
    with pytest.raises(ValueError):
        language_id.keep_identified(docs.where("lang is null"))


def test_subwords_stay_inside_words():
    assert np.array_equal(np.sort(np.concatenate([language_id.subwords("ab"), language_id.subwords("cd")])),
                          np.sort(language_id.subwords("AB, 12 cd")))


# Fingerprints

def test_edited_texts_and_likeness(odd_docs):
    found = winnowing.fingerprint_edits(odd_docs).collect()
    order = sorted(ODD, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    texts = [r[1] or "" for r in order]
    wanted = Counter()
    for i, text in enumerate(texts):
        taken, following = len(text) // 3, texts[(i + 1) % len(texts)]
        edited = text[:len(text) - taken] + following[:taken]
        wanted[order[i][0], len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in found) == wanted
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in found)
    assert len({r["fingerprint"] for r in found if r["doc_id"] == 1}) == 1


def test_rightmost_smallest_hash_of_every_window_is_selected(spark):
    texts = [("a b c a b c a b c a b c a b c d e f",), (LONG,), ("x",), ("x y z",)]
    rows = spark.createDataFrame(texts, "text string").select(
        "text", winnowing.fingerprint(F.col("text"), 3, 4).alias("own"),
        F.transform(winnowing.units(F.col("text")), lambda w: F.xxhash64(w)).alias("units")).collect()
    for row in rows:
        runs = [row["units"][i:i + 3] for i in range(max(1, len(row["units"]) - 2))]
        hashed = [r[0] for r in spark.createDataFrame([(i, r) for i, r in enumerate(runs)], "i int, r array<bigint>").orderBy("i")
                  .select(F.shiftright(F.xxhash64(F.col("r")[0], F.get("r", F.lit(1)), F.get("r", F.lit(2))), 32)).collect()]
        picked = set()
        for i in range(max(1, len(hashed) - 3)):
            part = hashed[i:i + 4]
            picked.add(i + max(j for j, h in enumerate(part) if h == min(part)))
        assert row["own"]["positions"] == sorted(picked)
        assert row["own"]["hashes"] == [hashed[i] for i in sorted(picked)]


def test_fingerprints_of_one_and_of_no_document(spark, no_docs):
    assert winnowing.fingerprint_edits(no_docs).count() == 0
    one = winnowing.fingerprint_edits(spark.createDataFrame([(5, "abcdef")], "doc_id bigint, text string")).first()
    assert one["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest() and one["near_next"] == 1


# Token files

@pytest.mark.parametrize("ids", [[5], [0] * 10, [2**32 - 1, 0] * 7, [*range(4000), 2**31], [7, 7, 7, 90_000]])
def test_packed_block_returns_its_ids(ids):
    block = token_files.pack_block(np.array(ids, np.uint32))
    assert token_files.unpack_block(b"??" + block, 2).tolist() == ids


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_docs, no_docs, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(odd_docs, path, str(tmp_path), 2)
    found = token_files.read_token_files(spark, files, str(tmp_path)).collect()
    order = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    wanted, start = [], 0
    for doc_id, text, *_ in order:
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == wanted
    nothing = token_files.write_token_files(no_docs, path, str(tmp_path), 2)
    assert token_files.read_token_files(spark, nothing, str(tmp_path)).count() == 0


# Licenses

def test_license_phrases_match_a_plain_search(odd_docs, no_docs):
    found = by_id(license_scan.scan_licenses(odd_docs))
    assert len(found) == len({r[0] for r in ODD})
    for doc_id, text, *_ in ODD:
        word = re.findall(license_scan.LICENSE_WORD, ascii_lower(text))
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(word))
                  if word[i:i + len(phrase.split())] == phrase.split()]
        row, starts = found[doc_id], [p[0] for p in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(word), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({p[1] for p in places})))
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_edited_notice_is_found_and_a_mention_is_not(spark):
    notice = next(text for text, label in license_scan.NOTICES.items() if label == "mit")
    edited = notice.replace("free of charge, to any", "free of any charge at all, to each")
    texts = [(1, f"Some words first. {edited}. And more."), (2, "permission is hereby asked to restrict the software")]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id bigint, text string")))
    assert found[1]["labels"] == "mit" and found[1]["score"] > 0.8 and found[1]["n_base"] == 0
    assert found[2]["labels"] == "" and found[2]["score"] == 0


def test_notice_with_other_long_words_is_found_by_its_short_ones(spark):
    edited = next(text for text, label in license_scan.NOTICES.items() if label == "bsd")
    for word, other in (("modification", "changes"), ("permitted", "allowed"), ("conditions", "terms")):
        edited = edited.replace(word, other)
    found = license_scan.scan_licenses(spark.createDataFrame([(1, edited)], "doc_id bigint, text string")).first()
    assert found["labels"] == "bsd" and found["score"] == pytest.approx(0.7)


# Model scores

def test_word_scores_match_the_formula(odd_docs, no_docs):
    training = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    found = ppm.score_texts(odd_docs, training).collect()
    tokens = lambda text: [*all_words(ascii_lower(text)), None]
    counts = Counter(t for r in ODD if r[0] is not None and r[0] % 2 for t in tokens(r[1]))
    total, kinds = sum(counts.values()), len(counts)
    wanted = sorted((str(r[0]), len(tokens(r[1])), sum(counts[t] > 0 for t in tokens(r[1])), total, round(sum(
        math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens(r[1])), 4)) for r in ODD)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in found) == wanted
    assert all(r["score"] < 0 for r in found)
    assert ppm.score_texts(no_docs, F.lit(True)).count() == 0


def test_byte_model_matches_a_plain_trie_and_sums_to_one():
    texts = ["abracadabra", "abba", "cabbage", "né"]
    grams = np.concatenate([ppm.byte_runs([t])[0] for t in texts])
    model = ppm.ByteModel(*np.unique(grams, return_counts=True))
    follow: dict[bytes, Counter] = {}
    for text in texts:
        data = b"\0\0\0" + text.encode() + b"\xff"
        for i in range(3, len(data)):
            for order in range(4):
                follow.setdefault(data[i - order:i], Counter())[data[i]] += 1

    def plain(context: bytes, byte: int) -> float:
        p, excluded = 1.0, set()
        for order in range(3, -1, -1):
            own = {b: n for b, n in follow.get(context[3 - order:], {}).items() if b not in excluded}
            if not own:
                continue
            if byte in own:
                return p * own[byte] / (sum(own.values()) + len(own))
            p *= len(own) / (sum(own.values()) + len(own))
            excluded |= set(own)
        return p / (256 - len(excluded))

    for context in (b"abr", b"\0\0\0", b"zzz", b"zab", b"zza", b"age"):
        runs = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], np.uint32)
        p = 10 ** model.log10(runs)
        assert np.allclose(p, [plain(context, b) for b in range(256)])
        assert p.sum() == pytest.approx(1)


def test_rare_runs_and_words_count_as_much_as_in_one_model(spark, odd_docs, monkeypatch):
    texts = [r[1] for r in ODD if r[0] is not None and r[0] % 2]
    model = ppm.ByteModel(*np.unique(ppm.byte_runs(texts)[0], return_counts=True))
    wanted = sorted((str(r[0]), round(float(model.log10(ppm.byte_runs([r[1]])[0]).sum()), 4)) for r in ODD)
    training = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    base = sorted((str(r["doc_id"]), r["n_known"], round(r["base_score"], 4)) for r in ppm.score_texts(odd_docs, training).collect())
    for most in (1 << 21, 2000, 1):
        monkeypatch.setattr(ppm, "MOST_NODES", most)
        monkeypatch.setattr(ppm, "MOST_WORDS", most)
        found = ppm.score_texts(odd_docs, training).collect()
        assert sorted((str(r["doc_id"]), round(r["score"], 4)) for r in found) == wanted
        assert sorted((str(r["doc_id"]), r["n_known"], round(r["base_score"], 4)) for r in found) == base


# Mixing

def test_raked_weights_meet_all_targets(spark):
    cells = spark.createDataFrame([("a", "x", 50), ("a", "y", 10), ("b", "x", 20), ("b", "y", 20)], "p string, q string, tokens bigint")
    targets = {"p": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "p string, target double"),
               "q": spark.createDataFrame([("x", 0.3), ("y", 0.7)], "q string, target double")}
    fitted = mixing.rake(cells, targets, 1e-8)
    for side, target in targets.items():
        sums = {r[0]: r[1] for r in fitted.groupBy(side).agg(F.sum("weight")).collect()}
        assert sums == pytest.approx({r[0]: r[1] for r in target.collect()}, abs=1e-6)
    rates = mixing.sampling_rates(fitted, 0.5).collect()
    assert sum(r["tokens"] * r["probability"] for r in rates) == pytest.approx(50)
    assert all(0 <= r["probability"] <= 1 for r in rates)


def test_mixture_covers_every_row(odd_docs, no_docs):
    found = mixing.mixed(odd_docs).collect()
    assert len(found) == len(ODD)
    assert not any(r["sampled"] for r in found if not all_words(r["text"]))
    assert mixing.mixed(no_docs).count() == 0


# Near-duplicates

def test_near_groups_match_all_comparisons(spark, odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == len(ODD)
    prints = [(simhash.simhash(r[1]), r[0]) for r in ODD]
    group = {i: {i} for i in range(len(ODD))}
    for i, (a, _) in enumerate(prints):
        for j, (b, _) in enumerate(prints):
            if (a ^ b).bit_count() <= 3 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    least = lambda i: min((ODD[j][0] for j in group[i] if ODD[j][0] is not None), default=None)
    assert Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found) == Counter(
        (r[0], f"{prints[i][0]:016x}", least(i)) for i, r in enumerate(ODD))
    assert simhash.keep_one_of_each(odd_docs).count() == len({id(g) for g in group.values()})
    assert simhash.near_duplicates(no_docs).count() == 0 and simhash.keep_one_of_each(no_docs).count() == 0


@pytest.mark.parametrize("most_rows", [20_000, 40])
def test_bit_slices_find_all_links(spark, most_rows):
    rng = np.random.default_rng(5)
    values = rng.integers(-2**63, 2**63, 60)[rng.integers(0, 60, 700)]
    for _ in range(5):
        changed = rng.random(700) < 0.6
        values[changed] ^= np.left_shift(1, rng.integers(0, 64, changed.sum()))
    values = np.unique(values)
    rows = spark.createDataFrame([(int(v),) for v in values], "simhash bigint")
    links = simhash.fingerprint_links(rows, 3, most_rows)
    label = {int(v): int(v) for v in values}
    near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= 3

    def groups(edges):
        own = dict(label)
        moved = True
        while moved:
            moved = False
            for a, b in edges:
                low = min(own[a], own[b])
                moved |= own[a] != low or own[b] != low
                own[a] = own[b] = low
        return own

    found = [(r["a"], r["b"]) for r in links.collect()]
    assert groups(found) == groups([(int(values[i]), int(values[j])) for i, j in zip(*np.nonzero(near))])


# Byte-level BPE

def test_byte_tokens_match_the_library(odd_docs, no_docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe.load_ranks(path)
    texts = [*[r[1] or "" for r in ODD], "a" * 70_000, " " * 300 + "x", "a  b \n c\n\n d ", "x\0 y", "a\u3000 b\u00a0c.\nd ", " ", "a,b, \n"]
    ids, places = coder.encode_all(pa.array(texts))
    for text, start, end in zip(texts, places, places[1:]):
        assert ids[start:end].tolist() == library.encode_ordinary(text)
        assert b"".join(coder.decode(ids[start:end]).to_pylist()) == text.encode()
    found = by_id(byte_bpe.encode_documents(odd_docs, path, with_ids=True))
    for doc_id, text, *_ in ODD:
        assert found[doc_id]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert found[doc_id]["ids_sha256"] == hashlib.sha256(" ".join(map(str, found[doc_id]["ids"])).encode()).hexdigest()
    assert byte_bpe.encode_documents(no_docs, path).count() == 0


# Quality

def plain_counts(text):
    word, seen, repeated = all_words(text), set(), 0
    for line in (text or "").split("\n"):
        if all_words(line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(word[i:i + 5]) for i in range(len(word) - 4)]
    often = Counter(runs)
    covered = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 5)}
    return len(word), sum(map(len, word)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_quality_counts_match_plain_ones(spark, no_docs):
    texts = [*[r[1] for r in ODD], "a b c d e a b c d e", "a a a a a", "a a a a a a", "a a a a a a a", "1 # $$ %\n1 # $$ %\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for r in rows.select("i", quality.text_counts(F.col("text")).alias("c")).select("i", "c.*").collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(texts[r["i"]])
    assert quality.keep_good(no_docs).count() == 0


def test_limits_follow_the_group(spark):
    short, long = "aa bb cc dd ee ff gg hh ii jj kk", "abcdefghijkl mnopqrstuvwx " * 8
    words = lambda i, text: " ".join(f"{w}{chr(97 + i % 7)}" for w in text.split()[:12 - i % 2])
    rows = [(i, words(i, short), "en", "notes") for i in range(300)] + [(300 + i, short + chr(97 + i % 7), "de", None) for i in range(5)]
    rows += [(400, " ".join(f"{w}{i}" for i, w in enumerate(long.split())), "en", "notes")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert 400 not in kept and set(range(305)) <= kept


def four_letter_words(start, n, end=""):
    letters = "abcdefghijklmnopqrstuvwxyz"
    return [(letters[i // 676 % 26] + letters[i // 26 % 26] + letters[i % 26] + "e")[:4 - len(end)] + end for i in range(start, start + n)]


def test_plain_texts_are_kept_among_many_copies_of_a_table(spark):
    table = " ".join(four_letter_words(0, 9, "|") + four_letter_words(100, 11))
    rows = [(i, table, "en", "web") for i in range(270)]
    rows += [(i, " ".join(four_letter_words(i, 20)), "en", "web") for i in range(300, 330)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == {r[0] for r in rows}


def test_repeats_are_limited_more_strictly_where_they_are_rare(spark):
    rows = [(i, " ".join(four_letter_words(i, 60)), "en", "web") for i in range(250)]
    rows.append((300, " ".join(four_letter_words(0, 60) + four_letter_words(0, 5)), "en", "web"))  # 10 of 65 words repeated
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == set(range(250))


def test_limits_move_little_as_a_group_grows(spark):
    def limit(n):
        rows = [(i, " ".join(four_letter_words(i, 60)), "en", "web") for i in range(300)]
        rows += [(1000 + i, " ".join(w + "xxxx" for w in four_letter_words(i, 60)), "en", "own") for i in range(n)]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
        return quality.thresholds(quality.measured(docs)).where("source = 'own'").first()["high_word_length"]
    assert abs(limit(199) - limit(200)) < 0.1 < abs(limit(40) - limit(200))


# WARC

def test_archives_return_every_page(spark, tmp_path):
    large = "<p>é" * 400
    pages = [(1, "http://a.example/1", large), (2, None, large), (9, "http://a.example/\r\nX: y", large), (3, "u", None),
             (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (None, "u", large), (7, "u", "x" * 700_000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    files = warc.write_archives(table, str(tmp_path), "2026-01-01T00:00:00Z")
    found = warc.read_archives(files, str(tmp_path)).collect()
    wanted = Counter((i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                      *(("revisit", 9) if h == large and i != 9 else ("response", None))) for i, _, h in pages)
    assert Counter(map(tuple, found)) == wanted
    none = warc.write_archives(table.where("false"), str(tmp_path), "2026-01-01T00:00:00Z")
    assert warc.read_archives(none, str(tmp_path)).count() == 0


def test_damaged_archives_are_refused():
    one = warc.record("response", "urn:page:1", "u", "2026-01-01T00:00:00Z", b"payload")
    (fields, block), = warc.read_records(io.BytesIO(one), chunk=7)
    assert warc.payload_of(fields, block)[2] == b"payload"
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(one[:-9])))
    changed = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = changed.compress(zlib.decompress(one, 31).replace(b"payload", b"pay1oad")) + changed.flush()
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(data)))
