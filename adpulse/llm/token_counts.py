"""Exact token counts of texts of any length, with a bounded part of a text encoded at a time.

A long text is encoded in chunks that overlap. Two encodings are joined at a token
that both hold, with the same id at the same place, between characters that no
normalisation combines. Merges of byte pairs are settled between neighbouring
tokens: the token's left neighbour is right in the first chunk and its right
neighbour in the second, so the joined ids are those of the whole text. Where the
overlap holds no such token it is widened, in the end over the whole chunk.

Most texts are short. If the tokenizer never joins words, their distinct words are encoded once each.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adpulse.llm.expressions import text_slices
from adpulse.llm.token_files import WordTokenizer

#: Characters at the start of a chunk that a splitting pattern may cut otherwise than in the whole text.
_UNSETTLED = 8
#: Settings of tokenizers whose words can be encoded one by one: no piece holds white space or mixes letters and signs.
_WORDS_APART = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "post_processor": None}


@lru_cache(maxsize=1)
def _second_parts() -> frozenset[str]:
    """Characters that normalisation may join to the one before them."""
    parts = (unicodedata.decomposition(chr(c)).split() for c in range(sys.maxunicode + 1))
    vowels_and_finals = map(chr, range(0x1160, 0x1200))  # of Korean syllables, which are joined by a rule
    return frozenset(chr(int(p[1], 16)) for p in parts if len(p) == 2 and p[0][0] != "<") | set(vowels_and_finals)


def _encodes_words_apart(path: str) -> bool:
    """True if the tokenizer file has the settings above and its special strings are written ``<|...`` without white space."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    special = [token["content"] for token in settings["added_tokens"]]
    return (all(settings[name] == value for name, value in _WORDS_APART.items())
            and all(text.startswith("<|") and text.split() == [text] for text in special))


class LongTextEncoder:
    """Encodes texts chunk by chunk with a tokenizer file; special strings inside texts keep their ids."""

    def __init__(self, path: str, chunk: int = 1 << 16, overlap: int = 1 << 9) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.chunk, self.overlap = Tokenizer.from_file(path), chunk, overlap
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordTokenizer(path) if _encodes_words_apart(path) else None

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        """Rows of (id, start, end) of the tokens of a part, placed in the whole text."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        places = np.array(found.offsets, np.int64).reshape(-1, 2) + start
        return np.column_stack([np.array(found.ids, np.int64), places])

    def _joint(self, text: str, left: np.ndarray, right: np.ndarray, settled: int) -> tuple[int, int] | None:
        """Positions in both encodings of the first token at which they can be joined."""
        if not len(left) or not len(right):
            return None
        ends = lambda tokens: np.r_[tokens[1:, 1] >= tokens[:-1, 2], True]  # where a character's last token ends
        i, j = np.flatnonzero(ends(left)), np.flatnonzero(ends(right) & (right[:, 1] >= settled))
        _, a, b = np.intersect1d(left[i, 2], right[j, 2], assume_unique=True, return_indices=True)
        for x, y in zip(i[a].tolist(), j[b].tolist()):
            after = text[left[x, 2]:left[x, 2] + 1]
            if (left[x] == right[y]).all() and not (unicodedata.combining(after or " ") or after in _second_parts()):
                return x, y
        return None

    def ids(self, text: str) -> Iterator[np.ndarray]:
        """The token ids of a text, part by part."""
        start, done, end = 0, 0, self.chunk  # the held chunk, and where its tokens that are still to come begin
        held = self._encode(text, start, end)
        while end < len(text):
            overlap, further, joint = self.overlap, end + self.chunk, None
            while joint is None and overlap < end - start:
                near = held[held[:, 1] >= end - overlap, 1]
                begin = int(near[0]) if len(near) else end - overlap
                following = self._encode(text, begin, further)
                joint = self._joint(text, held, following, begin + _UNSETTLED)
                overlap *= 2
            if joint is None:  # nothing to hold on to: the chunk grows until there is
                further = end + max(self.chunk, end - start)
                held = self._encode(text, start, further)
                held = held[held[:, 1] >= done]
            else:
                yield held[:joint[0] + 1, 0]
                start, done, held = begin, int(following[joint[1], 2]), following[joint[1] + 1:]
            end = further
        yield held[:, 0]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        long = pc.greater(pc.utf8_length(texts), self.chunk)
        short = pc.if_else(long, "", texts)
        if self.words:
            counts = self.words.count_all(short)
        else:
            encoded = self.tokenizer.encode_batch_fast(short.to_pylist(), add_special_tokens=False)
            counts = np.fromiter(map(len, encoded), np.int64, len(texts))
        for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)).tolist():
            counts[i] = sum(map(len, self.ids(texts[i].as_py())))
        return counts


@lru_cache(maxsize=1)
def _encoder(path: str) -> LongTextEncoder:
    return LongTextEncoder(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Size of every whole ``text``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    No tokens are added at the ends and nothing is cut or padded. A null text is
    empty. Each row is counted alone, so repeated rows and ids stay; other columns
    are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            texts = pc.fill_null(rows.column("text"), "")
            n_tokens = pa.array(_encoder(tokenizer_file).count(texts), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": n_tokens, "over_limit": pc.greater(n_tokens, limit)})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {doc_id}, n_bytes bigint, n_tokens bigint, over_limit boolean")
