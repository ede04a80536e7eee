"""Byte-level BPE: encode texts by a rank file and decode the ids.

A text is split into pieces by the tokenizer's pattern. A segment tree over the
byte positions of a piece holds the rank of each adjacent pair of tokens, and each
inner node the smallest rank below it, the leftmost if several are equal. A merge
takes the pair at the root and updates the paths above the two pairs it changes.
Pieces of similar length are merged side by side, one row of a matrix each.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from adpulse.llm.expressions import text_slices

#: Pieces within which bytes are merged: contractions, words, numbers, other signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
_WIDE_SPACES = [c.encode() for c in map(chr, range(128, 0x3001)) if c.isspace()]
_SIGN = np.isin(np.arange(256), list(b".,;:!?"))
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SPACE = np.array([chr(b).isspace() and b < 128 for b in range(256)])


class BytePairs:
    """A rank file's merges, ready for encoding; remembers at most ``most_pieces`` pieces."""

    def __init__(self, ranks: dict[bytes, int], most_pieces: int = 1_000_000) -> None:
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())
        self.decimal = pa.array([f" {i}" for i in range(len(self.tokens))])
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        keys, merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        self.keys, self.merged = np.append(keys, np.int64(2**63 - 1)), np.append(merged, NONE).astype(np.int32)
        self.pattern, self.most_pieces = regex.compile(PIECES), most_pieces
        self.joins: dict[int, int] | None = None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens when joined, or ``NONE``; a negative token joins nothing."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == key), self.merged[at], NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces, which should be of similar length, one after the other, and how many each has."""
        width = 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        n, own = len(pieces), np.arange(len(pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        length = np.fromiter(map(len, pieces), np.int64, n)
        token = np.where(np.arange(width) < length[:, None], self.single[raw], -1).astype(np.int32)
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int32), (n, 1))
        tree = np.full((n, 2 * width), NONE, np.int32)
        tree[:, width:-1] = self.rank(token[:, :-1], token[:, 1:])
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def update(rows: np.ndarray, place: np.ndarray, rank: np.ndarray) -> None:
            node = place + width
            tree[rows, node] = rank
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = own[tree[:, 1] != NONE]
        while len(rows):
            low, node = tree[rows, 1], np.ones(len(rows), np.int64)
            while node[0] < width:  # down to the leftmost leaf that holds the smallest rank
                node = 2 * node + (tree[rows, 2 * node] != low)
            left = node - width
            right = after[rows, left]
            follow = after[rows, right]
            token[rows, left], token[rows, right], after[rows, left] = low, -1, follow
            inner = follow < width
            before[rows[inner], follow[inner]] = left[inner]
            update(rows, right, np.full(len(rows), NONE, np.int32))
            next_token = np.where(inner, token[rows, np.minimum(follow, width - 1)], -1)
            update(rows, left, self.rank(low, next_token))
            previous = before[rows, left]
            some = previous >= 0
            if some.any():
                update(rows[some], previous[some].astype(np.int64),
                       self.rank(token[rows[some], previous[some]], low[some]))
            rows = rows[tree[rows, 1] != NONE]
        live = token >= 0
        return token[live], live.sum(axis=1)

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Token ids of one long piece, by the same tree without the cost of whole rows."""
        if self.joins is None:
            self.joins = dict(zip(self.keys.tolist(), self.merged.tolist()))
        none, joins, n = int(NONE), self.joins, len(piece)
        width = 1 << max(1, (n - 1).bit_length())
        token, after, before = self.single[list(piece)].tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * width)
        tree[width:width + n - 1] = [joins.get(a << 32 | b, none) for a, b in zip(token, token[1:])]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(place: int, rank: int) -> None:
            node = place + width
            tree[node] = rank
            while node > 1:
                node >>= 1
                a, b = tree[2 * node], tree[2 * node + 1]
                low = a if a < b else b
                if tree[node] == low:  # nothing changes further up
                    return
                tree[node] = low

        while (low := tree[1]) != none:
            node = 1
            while node < width:  # down to the leftmost leaf that holds the smallest rank
                node = 2 * node + (tree[2 * node] != low)
            left = node - width
            right = after[left]
            follow = after[right]
            token[left], token[right], after[left] = low, -1, follow
            update(right, none)
            if follow < n:
                before[follow] = left
            update(left, joins.get(low << 32 | token[follow], none) if follow < n else none)
            if before[left] >= 0:
                update(before[left], joins.get(token[before[left]] << 32 | low, none))
        return np.array([t for t in token if t >= 0], np.int32)

    def _keep(self, segments: list[str], ids: list[np.ndarray], sizes: np.ndarray) -> None:
        self.known.update(zip(segments, range(len(self.known), len(self.known) + len(segments))))
        self.ids = np.concatenate([self.ids, *ids])
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(sizes)]

    def _learn(self, segments: list[str]) -> None:
        """Encode new segments; similar pieces are merged side by side."""
        several = {part: self.pattern.findall(part) for part in segments if not part[part[:1] == " ":].isalpha()}
        alike: dict[int, list[str]] = {}
        for piece in {*segments, *chain.from_iterable(several.values())}.difference(p for p, found in several.items() if found != [p]):
            if piece not in self.known:
                alike.setdefault((len(piece.encode()) - 1).bit_length(), []).append(piece)
        names, ids, sizes = [], [], []
        for size, same in alike.items():
            names += same
            if size > 10:
                ids += [self.merge_long(piece.encode()) for piece in same]
                sizes.append([len(own) for own in ids[-len(same):]])
                continue
            step = (1 << 19) >> size
            for start in range(0, len(same), step):
                own, counts = self.merge([p.encode() for p in same[start:start + step]])
                ids.append(own)
                sizes.append(counts)
        self._keep(names, ids, np.concatenate([[], *sizes]).astype(np.int64))
        joined = [part for part in several if part not in self.known]
        own = [np.concatenate([self.ids[self.starts[i]:self.starts[i + 1]] for i in map(self.known.__getitem__, several[part])])
               for part in joined]
        self._keep(joined, own, np.array(list(map(len, own)), np.int64))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of several texts, one after the other, and where each text's ids begin and the last ones end."""
        segments, ends = split_segments(texts)
        distinct = segments.dictionary.to_pylist()
        new = [part for part in distinct if part not in self.known]
        if len(self.known) + len(new) > self.most_pieces:
            self._forget()
            new = distinct
        if new:
            self._learn(new)
        own = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[segments.indices.to_numpy()]
        sizes = self.starts[own + 1] - self.starts[own]
        after = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.starts[own] - after[:-1], sizes) + np.arange(after[-1])]
        return ids, after[np.r_[0, ends]]

    def decode(self, ids: np.ndarray) -> pa.BinaryArray:
        """The bytes that each id stands for."""
        return self.tokens.take(pa.array(ids))


def digests(parts: pa.Array, places: np.ndarray, skip: int = 0) -> list[str]:
    """SHA-256 of the joined ``parts`` between each two places, without the first ``skip`` bytes."""
    data = memoryview(parts.buffers()[2] or b"")
    at = np.frombuffer(parts.buffers()[1], np.int32)[places].tolist() if len(parts) else [0] * len(places)
    return [hashlib.sha256(data[min(a + skip, b):b]).hexdigest() for a, b in zip(at, at[1:])]


def split_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts where a piece of the pattern always begins: at single spaces and line breaks between
    other signs, after such line breaks, and at a stop or comma after a letter.

    Returns the segments of all texts and how many there are up to the end of each text.
    """
    texts = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    size = int(ends[-1]) if len(ends) else 0
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:size]
    space = np.r_[_SPACE[data], True, True, True]
    for sign in _WIDE_SPACES:  # mark all bytes of white space beyond ASCII
        lead = np.flatnonzero(data == sign[0])
        for i, byte in enumerate(sign[1:], 1):
            lead = lead[data[np.minimum(lead + i, size - 1)] == byte]
        for i in range(len(sign)):
            space[lead + i] = True
    first = np.zeros(size + 2, bool)
    if size:
        alone = ~space[:size - 1] & ~space[2:size + 1]
        alone[ends[ends > 1] - 2] = False  # what ends a text is not followed by anything
        lines = (data[1:] == 10) & alone
        first[1:size] = (data[1:] == 32) & alone | lines | _SIGN[data[1:]] & _LETTER[data[:-1]]
        first[2:size + 1] |= lines
    first[np.r_[0, ends[:-1]] if len(ends) else ends] = True
    first[size:] = False
    places = np.flatnonzero(first)
    segments = pa.StringArray.from_buffers(len(places), pa.py_buffer(np.r_[places, size].astype(np.int32)), texts.buffers()[2])
    return segments.dictionary_encode(), np.searchsorted(places, ends)


@lru_cache(maxsize=1)
def load_ranks(path: str) -> BytePairs:
    """Read a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_documents(docs: DataFrame, rank_file: str, with_ids: bool = False) -> DataFrame:
    """Encode every whole ``text`` and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by a
    space), ``decoded_sha256`` (of the decoded bytes) and, on request, ``ids``. A
    null text counts as empty. Each row is handled alone, so repeated rows and ids
    do not matter; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_ranks(rank_file)
        for rows in text_slices(batches, most_bytes=8 << 20):
            ids, places = coder.encode_all(rows.column("text"))
            columns = {"doc_id": rows.column("doc_id"), "n_tokens": pa.array(np.diff(places)),
                       "ids_sha256": digests(coder.decimal.take(pa.array(ids)), places, skip=1),
                       "decoded_sha256": digests(coder.decode(ids), places)}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_pydict(columns)

    types = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, "
             "ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", "text").mapInArrow(encode, f"{types}, ids array<int>" if with_ids else types)
