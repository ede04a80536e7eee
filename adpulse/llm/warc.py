"""WARC archives: one gzip member per record, written and read back in sequence.

Equal payloads are stored once: one record is the response, the others are revisit
records that name it and carry the payload's digest and length only.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.expressions import text_slices
from adpulse.llm.files import attempt_name, open_input, open_output
from adpulse.session import checkpoint_root

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URN = "urn:page:"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One compressed record; ``kind`` is response or revisit. Line ends in ``uri`` are escaped."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if kind == "response" else b"")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": uri.replace("\r", "%0D").replace("\n", "%0A"), "WARC-Payload-Digest": sha1(payload),
              "WARC-Block-Digest": sha1(block), "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": IDENTICAL}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream, chunk: int = 1 << 18) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and verified block of each record, in order; holds one record at a time.

    Raises ``ValueError`` where a member is cut off, a record is not framed by its
    content length, or a digest does not match.
    """
    data = stream.read(chunk)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data and not (data := stream.read(chunk)):
                raise ValueError("the last record is cut off")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
        data = data or stream.read(chunk)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = {k: v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(fields["Content-Length"])
        block = rest[:length]
        if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n" or len(block) != length:
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is not framed by its length")
        if sha1(block) != fields["WARC-Block-Digest"]:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
        yield fields, block


def payload_of(fields: dict[str, str], block: bytes) -> tuple[int, str, bytes | None]:
    """Length, hexadecimal digest and bytes of a record's payload; a revisit has no bytes of its own."""
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (len(payload) != stated or sha1(payload) != fields["WARC-Payload-Digest"]):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return stated, digest, payload if fields["WARC-Type"] == "response" else None


def plan_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to`` to pages: the largest ``page_id`` with the same payload, null for that page itself.

    Payloads under ``least_bytes`` are always stored. A page without an id is never
    referred to, but may refer to another.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.withColumn("_digest", F.when(F.length(body) >= least_bytes, F.sha1(body)))
    # Only digests that occur twice are joined back, and pages with other digests stay where they are.
    repeated = (keyed.where(F.col("_digest").isNotNull()).groupBy("_digest")
                .agg(F.max("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    return (keyed.join(repeated, "_digest", "left")
            .withColumn("refers_to", F.when(~F.col("_first").eqNullSafe(F.col("page_id")), F.col("_first")))
            .drop("_digest", "_first"))


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 1000) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), an archive per task.

    Null pages have an empty payload and null addresses are written empty. Rows
    that repeat an id and a payload are all responses. Returns the names of the
    finished archives (``file``), stored so that a repeated task cannot change them.
    """
    checkpoint_root(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out = attempt_name(".warc.gz"), None
        for rows in text_slices(batches, "html"):
            out = out or open_output(folder, name)
            for page_id, url, html, first in zip(*[rows.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")]):
                urn = _URN + ("" if page_id is None else str(page_id))
                kind, other = ("response", None) if first is None else ("revisit", f"{_URN}{first}")
                out.write(record(kind, urn, url or "", date, (html or "").encode("utf-8", "surrogatepass"), other))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    return (plan_revisits(pages.select("page_id", "url", "html"), least_bytes)
            .mapInArrow(write, "file string").checkpoint())


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Read archives back: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(digits) if (digits := urn.strip("<>").removeprefix(_URN)) else None
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for rows in batches:
            for name in rows.column("file").to_pylist():
                found = []
                with open_input(folder, name) as stream:
                    for fields, block in read_records(stream):
                        size, digest, _ = payload_of(fields, block)
                        found.append((number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                      number(fields.get("WARC-Refers-To", ""))))
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], names)

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "file").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
