"""Web archives as seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file of independent Zstandard frames, each holding
whole WARC records, closed by a seek table: a skippable frame that lists the
frames' sizes, which plain Zstandard readers ignore. The index maps each record
to its bundle, its frame, and its offset inside the decompressed frame, so one
record costs one small range read.

Executors write and read the files through ``pyarrow.fs``, so the folder's URI
must name a store that all of them reach. A task that fails leaves a file that
no index row names; its retry writes another one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, bundle string, frame int, offset long, length long"
RECORD = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"
#: An extension field: the target holds line breaks, which no header may, and is percent-encoded throughout.
ESCAPED = "X-Target-URI-Escaped"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """The bare upper-case base32 SHA-1 of a binary column."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame, id_col: str, url_col: str, payload_col: str, min_bytes: int = 0) -> DataFrame:
    """WARC records of ``pages``, equal payloads stored once.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the largest id
    is the response and the others revisit it. Rows without an id, and rows that repeat the
    largest id, are responses. A null payload counts as empty.

    The digests that several rows share are stored first: the join that marks the revisits
    then has few of them, and Spark can split a payload that very many rows have.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": payload_digest(F.col("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    shared = rows.filter(F.col("payload_bytes") >= min_bytes)
    newest = stored(shared.groupBy("payload_digest").agg(F.max("id").alias("newest"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    revisit = (F.col("payload_bytes") >= min_bytes) & (F.col("id") < F.col("newest"))
    return rows.join(newest, "payload_digest", "left").select(
        F.col("id").cast("string").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("newest").cast("string")).alias("refers_to"),
        "url",
        "payload_digest",
        "payload_bytes",
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )


def _urn(record_id: str | None) -> str:
    return f"<urn:record:{quote(record_id or '', safe='')}>"


def _name(urn: str | None) -> str | None:
    return unquote(urn[len("<urn:record:") : -1]) or None if urn else None


def encode_record(row, date: str) -> bytes:
    """One WARC/1.1 record around an HTTP response; a revisit keeps only the HTTP header."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    block += row.payload if row.record_type == "response" else b""
    fields = {"WARC-Type": row.record_type, "WARC-Record-ID": _urn(row.record_id), "WARC-Date": date}
    if row.url is not None:
        broken = "\r" in row.url or "\n" in row.url
        fields |= {"WARC-Target-URI": quote(row.url), ESCAPED: "yes"} if broken else {"WARC-Target-URI": row.url}
    if row.record_type == "revisit":
        fields |= {"WARC-Refers-To": _urn(row.refers_to), "WARC-Profile": PROFILE}
    fields |= {
        "WARC-Payload-Digest": f"sha1:{row.payload_digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def decode_records(data: bytes) -> Iterator[tuple]:
    """The records of one decompressed frame, as tuples in the order of ``RECORD``."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        start = data.index(b"\r\n\r\n", body, end) + 4
        length = int(data[body:start].rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = data[start:end] if fields["WARC-Type"] == "response" else None
        if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        url = fields.get("WARC-Target-URI")
        if ESCAPED in fields:
            url = unquote(url)
        yield (_name(fields["WARC-Record-ID"]), fields["WARC-Type"], _name(fields.get("WARC-Refers-To")), url, digest, length, payload)
        at = end + 4


class _Bundle:
    """Writes one bundle: records gather in a frame, and the seek table follows the last frame."""

    def __init__(self, folder: str, frame_bytes: int):
        self.path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        store, inner = fs.FileSystem.from_uri(self.path)
        store.create_dir(inner.rpartition("/")[0])
        self.out, self.frame_bytes = store.open_output_stream(inner, compression=None), frame_bytes
        self.frames, self.frame, self.size = [], bytearray(), 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        place = (self.path, len(self.frames), len(self.frame), len(record))
        self.frame += record
        if len(self.frame) >= self.frame_bytes:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.frame:
            packed = zstandard.compress(bytes(self.frame))
            self.frames.append((len(packed), len(self.frame)))
            self.out.write(packed)
            self.size += len(packed)
            self.frame = bytearray()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def write_bundles(records: DataFrame, folder: str, date: str, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 28) -> DataFrame:
    """Write ``records`` (see ``mark_revisits``) as bundles below ``folder``; return their index.

    Every evaluation writes new files, so store the index before using it twice.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            places = []
            for row in batch.itertuples(index=False):
                bundle = bundle or _Bundle(folder, frame_bytes)
                places.append((row.record_id, *bundle.add(encode_record(row, date))))
                if bundle.size >= bundle_bytes:
                    bundle.close()
                    bundle = None
            yield pd.DataFrame(places, columns=["record_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return records.mapInPandas(write, INDEX)


def seek_table(file) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of an open bundle."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    file.seek(file.size() - 9 - 8 * count)
    sizes = [struct.unpack("<II", file.read(8))[0] for _ in range(count)]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes, strict=False))


def _frame(file, start: int, size: int) -> bytes:
    file.seek(start)
    return zstandard.decompress(file.read(size))


def _open(path: str):
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of the files named in column ``bundle``, each read once, frame by frame, in a task of its own."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["bundle"]:
                with _open(path) as file:
                    for place in seek_table(file):
                        yield pd.DataFrame(decode_records(_frame(file, *place)), columns=[c.split()[0] for c in RECORD.split(", ")])

    paths = stored(bundles.select("bundle").distinct())
    # A stated number of tasks: by their size, Spark would put all these short paths in one.
    return paths.repartition(max(1, paths.count()), "bundle").mapInPandas(read, RECORD)


def fetch_records(index: DataFrame) -> DataFrame:
    """Only the records that ``index`` rows point at, each by one range read of its frame."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                with _open(row.bundle) as file:
                    data = _frame(file, *seek_table(file)[row.frame])
                yield pd.DataFrame(decode_records(data[row.offset : row.offset + row.length]), columns=[c.split()[0] for c in RECORD.split(", ")])

    return index.mapInPandas(fetch, RECORD)
