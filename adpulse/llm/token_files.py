"""Token ids of a corpus in binary files of patched frame-of-reference blocks.

Ids are cut into blocks of 4096. A block stores its smallest id, the other ids as
differences from it at a bit width that fits most of them, and the rest in a list
of exceptions. An index holds where each block starts, so any range of ids can be
read alone.

Layout, little-endian: ``TPFR``, the blocks, the documents (ids and lengths, 8
bytes each), the block starts (8 bytes each), and a footer of the numbers of ids,
documents and blocks. Block: smallest id (4 bytes), width (1), exceptions (2),
ids in it (2), packed differences, positions (2 each) and upper bits (4 each) of
the exceptions.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.expressions import text_slices
from adpulse.llm.files import attempt_name, open_input, open_output
from adpulse.session import checkpoint_root

MAGIC, BLOCK = b"TPFR", 4096
_BETWEEN = "\x01"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Characters that stand for bytes in the vocabulary: visible ones for themselves, others for those from 256 on, in order.
_VISIBLE = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b != 173))}
_BLANK, _SIGN, _LETTER = 1, 2, 3  # kinds of bytes that tell where words begin
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \n")], _KIND[list(b".,;:!?")], _KIND[ord("a"):ord("z") + 1] = _BLANK, _SIGN, _LETTER
_HEAD, _FOOT = struct.Struct("<IBHH"), struct.Struct("<QQQ")


def pack_block(ids: np.ndarray, share: float = 0.95) -> bytes:
    """One block of at most 4096 ids; the width fits the given share of the differences."""
    low = int(ids.min())
    apart = (ids - np.uint32(low)).astype(np.uint32)
    width = int(np.partition(apart, rank := int(share * (len(apart) - 1)))[rank]).bit_length()
    large = np.flatnonzero(apart >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(apart.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width or None, bitorder="little")
    packed = np.packbits(bits, bitorder="little").tobytes() if width else b""
    upper = (apart[large] >> np.uint32(width)).astype("<u4").tobytes()
    return _HEAD.pack(low, width, len(large), len(ids)) + packed + large.astype("<u2").tobytes() + upper


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    low, width, n_large, n = _HEAD.unpack_from(data, at)
    at += _HEAD.size
    size = (n * width + 7) // 8
    ids = np.zeros((n, 4), np.uint8)
    if width:
        bits = np.zeros((n, 32), np.uint8)
        bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width,
                                        bitorder="little").reshape(n, width)
        ids = np.packbits(bits, axis=1, bitorder="little")
    ids = ids.view("<u4").ravel().copy()
    at += size
    if n_large:
        places = np.frombuffer(data, "<u2", n_large, at)
        ids[places] |= np.frombuffer(data, "<u4", n_large, at + 2 * n_large) << np.uint32(width)
    return ids + np.uint32(low)


class TokenWriter:
    """Writes documents' ids to an open binary stream, block by block."""

    def __init__(self, stream) -> None:
        self.stream, self.at, self.count = stream, len(MAGIC), 0
        self.starts, self.docs, self.lengths, self.held, self.n_held = [], [], [], [], 0
        stream.write(MAGIC)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.lengths.append(len(ids))
        self.held.append(ids.astype(np.uint32, copy=False))
        self.n_held += len(ids)
        if self.n_held >= BLOCK:
            self._flush(self.n_held - self.n_held % BLOCK)

    def _flush(self, ready: int) -> None:
        ids = np.concatenate(self.held)
        for start in range(0, ready, BLOCK):
            self.starts.append(self.at)
            self.at += self.stream.write(block := pack_block(ids[start:min(start + BLOCK, ready)])) or len(block)
        self.held, self.n_held = [ids[ready:]], len(ids) - ready
        self.count += ready

    def close(self) -> None:
        if self.n_held:
            self._flush(self.n_held)
        for values in (self.docs, self.lengths, self.starts):
            self.stream.write(np.array(values, "<i8").tobytes())
        self.stream.write(_FOOT.pack(self.count, len(self.docs), len(self.starts)))
        self.stream.close()


def read_tokens(stream) -> Iterator[tuple[int, np.ndarray]]:
    """Every document id with its token ids, in file order; holds one document and one block."""
    size = stream.size()
    _, n_docs, n_blocks = _FOOT.unpack(stream.read_at(_FOOT.size, size - _FOOT.size))
    tail = 8 * (2 * n_docs + n_blocks)
    index = np.frombuffer(stream.read_at(tail, size - _FOOT.size - tail), "<i8")
    docs, lengths, starts = np.split(index, [n_docs, 2 * n_docs])
    ends, held, n_held, block = np.append(starts[1:], size - _FOOT.size - tail), [], 0, 0
    for doc_id, length in zip(docs.tolist(), lengths.tolist()):
        while n_held < length:
            start = int(starts[block])
            held.append(unpack_block(stream.read_at(int(ends[block]) - start, start)))
            n_held += len(held[-1])
            block += 1
        ids = np.concatenate(held) if len(held) > 1 else held[0] if held else np.empty(0, np.uint32)
        yield doc_id, ids[:length]
        held, n_held = [ids[length:]], len(ids) - length


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that never joins across white space.

    Such a tokenizer also starts a new token at a sign after a letter and takes small and
    capital letters for the same. Results are those for whole texts, but each distinct word
    is encoded once; at most ``most_words`` words are remembered.
    """

    def __init__(self, path: str, most_words: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        (self.between,) = self._ids(_BETWEEN)
        self.direct = self._pieces(["naïvely"])[0] == self._ids("naïvely").tolist()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _pieces(self, words: list[str]) -> list[list[int]]:
        """Ids of words that are one piece to the tokenizer, straight from its merges."""
        merge = self.tokenizer.model.tokenize
        return [[token.id for token in merge(word.encode().decode("latin-1").translate(_VISIBLE))] for word in words]

    def _learn(self, words: list[str]) -> None:
        """Encode new words: those of small letters directly, others in long texts with a sign of its own id after each."""
        letters = [w for w in words if w.isalpha() and w == w.lower() and is_normalized("NFC", w)] if self.direct else []
        direct, rest = self._pieces(letters), set(words).difference(letters)
        plain, odd = [w for w in rest if _BETWEEN not in w], [w for w in rest if _BETWEEN in w]
        found = [(np.fromiter(chain.from_iterable(direct), np.uint32), np.fromiter(map(len, direct), np.int64))]
        for start in range(0, len(plain), 1000):
            ids = self._ids("".join([f"{word} {_BETWEEN} " for word in plain[start:start + 1000]]))
            marks = ids == self.between
            found.append((ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1))
        found += [(ids := self._ids(word), np.array([len(ids)])) for word in odd]
        self.known.update(zip(letters + plain + odd, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, *[ids for ids, _ in found]])
        self.starts = np.r_[0, np.cumsum(np.concatenate([np.diff(self.starts), *[n for _, n in found]]))]

    def _known_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word among the remembered ones, in order, and how many words there are up to each text's end."""
        lines = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
        ends = np.cumsum(pc.binary_length(lines).to_numpy(zero_copy_only=False))
        data = np.frombuffer(lines.buffers()[2], np.uint8)[:ends[-1] if len(ends) else 0]
        if b"<|" not in data.tobytes():  # special strings only count as they are written
            data = _LOWER[data]
        kind = _KIND[data]
        word, before = kind != _BLANK, np.r_[np.uint8(_BLANK), kind[:-1]]
        first = word & ((before == _BLANK) | (kind == _SIGN) & (before == _LETTER))
        places = np.r_[np.flatnonzero(first[word]), word.sum()].astype(np.int32)
        words = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data[word])).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > self.most_words:
            self._forget()
            new = distinct
        if new:
            self._learn(new)
        own = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        return own, np.searchsorted(np.flatnonzero(first), ends)

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text; a null text has none."""
        own, ends = self._known_words(texts)
        sizes = self.starts[own + 1] - self.starts[own]
        after = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.starts[own] - after[:-1], sizes) + np.arange(after[-1])]
        return np.split(ids, after[ends])[:-1]

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        own, ends = self._known_words(texts)
        return np.diff(np.r_[0, np.cumsum(self.starts[own + 1] - self.starts[own])][ends], prepend=0)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``text``, append ``end_id`` to each document and write all ids in the order of ``doc_id``.

    Each task writes one file of a range of ids. Null texts are empty; repeated ids
    follow each other in the order of their texts; a null id is written first, as
    the smallest 64-bit number. Returns one row per file: ``part``, ``file``,
    ``n_docs`` and ``n_tokens``, stored so that a repeated task cannot change them.
    """
    checkpoint_root(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, name, part = None, attempt_name(".tokens"), 0
        for rows in text_slices(batches, most_bytes=16 << 20):
            if writer is None:
                writer, part = TokenWriter(open_output(folder, name)), rows.column("part")[0].as_py()
            ids = _tokenizer(tokenizer_file).encode_all(rows.column("text"))
            for doc_id, own in zip(rows.column("doc_id").to_pylist(), ids):
                writer.add(-1 << 63 if doc_id is None else doc_id, np.append(own, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name],
                                              "n_docs": [len(writer.docs)], "n_tokens": [writer.count]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
            .withColumn("part", F.spark_partition_id())
            .mapInArrow(write, "part int, file string, n_docs bigint, n_tokens bigint").checkpoint())


def read_token_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Read written files back: ``doc_id``, ``start`` (ids before the document), ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    located = files.withColumn("start", F.coalesce(before, F.lit(0)))  # one row per file, not per document

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for name, start in zip(rows.column("file").to_pylist(), rows.column("start").to_pylist()):
                found = []
                with open_input(folder, name) as stream:
                    for doc_id, ids in read_tokens(stream):
                        found.append((None if doc_id == -1 << 63 else doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(4)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (located.repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "part")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
