"""Web archives packaged in ZIP files, written and read without extraction.

A package is a ZIP file whose members are stored uncompressed: ``archive/data.warc.gz``
with one gzip member per WARC record, and ``indexes/index.jsonl`` with the place of each
record. Since nothing is compressed by the ZIP layer, a record's bytes lie at a known
offset of the package and are read with one range request. ``members`` finds them from
the central directory, including ZIP64 packages beyond 4 GB.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import map_batches
from leadflow.llm.files import locate, new_file
from leadflow.session import checkpoint_root

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.jsonl"
DATE = "1970-01-01T00:00:00Z"  # when a page has no capture date
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Member:
    """A stored member of a ZIP file: where its bytes begin, and how many there are."""

    start: int
    size: int


def members(file) -> dict[str, Member]:
    """The stored members of a ZIP file, by name, from its central directory."""
    size = file.seek(0, io.SEEK_END)
    file.seek(max(0, size - 65_557))  # the end record and the longest comment
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file, or cut short")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF in (count,) or 0xFFFFFFFF in (length, start):
        if tail[end - 20 : end - 16] != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, size = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for the fields that are full
                wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + size :]
        at += 46 + name_size + extra_size + comment_size
        if method == zipfile.ZIP_STORED:
            file.seek(offset + 26)
            own_name, own_extra = struct.unpack("<HH", file.read(4))  # the local header's may differ
            found[name] = Member(offset + 30 + own_name + own_extra, packed)
    return found


def digest(payload: bytes) -> str:
    """The payload's SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with the payload, or a revisit that names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = (url or "urn:page:unknown").translate({ord(c): f"%{ord(c):02X}" for c in "\r\n\t "})
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{target}')}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    lines += [] if page_id is None else [f"Page-ID: {page_id}"]
    lines += [] if refers_to is None else [f"WARC-Profile: {_SAME}", f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """A record's headers, the full payload's length, and the payload (None in a revisit)."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return headers, length, payload if headers["WARC-Type"] == "response" else None


class PackageReader:
    """Range-reads single records of a package."""

    def __init__(self, file):
        self.file = file
        found = members(file)
        self.data, index = found[WARC_MEMBER], found[INDEX_MEMBER]
        file.seek(index.start)
        self.index = [json.loads(line) for line in file.read(index.size).splitlines()]

    def __len__(self) -> int:
        return len(self.index)

    def __getitem__(self, k: int) -> bytes:
        self.file.seek(self.data.start + self.index[k]["offset"])
        return gzip.decompress(self.file.read(self.index[k]["length"]))


def write_package(out, rows: Iterator[tuple[int | None, str | None, bytes, int | None]]) -> int:
    """Write one package from (page_id, url, payload, refers_to) rows; return the number of records."""
    index, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(WARC_MEMBER, "w", force_zip64=True) as data:
            for page_id, url, payload, refers_to in rows:
                packed = gzip.compress(record(page_id, url, payload, refers_to), 6, mtime=0)
                data.write(packed)
                index.append(json.dumps({"page_id": page_id, "offset": at, "length": len(packed)}))
                at += len(packed)
        package.writestr(INDEX_MEMBER, "\n".join(index))
    return len(index)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for every page to packages in ``folder``; return (file, records) for each package.

    Of pages with equal payloads, the one with the largest id is stored as a response and
    the others as revisits of it. A null page has an empty payload. Pages without an id
    are stored as responses of their own, and so is each row that repeats the largest id.
    """
    checkpoint_root(pages.sparkSession)
    given = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    ).withColumn("sha", F.sha1(F.col("html").cast("binary")))
    # Copies are counted on each task first; only payloads that occur twice are looked up.
    latest = given.groupBy("sha").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").select("sha", "latest")
    refers = F.when(F.col("page_id") < F.col("latest"), F.col("latest"))
    rows = given.join(latest, "sha", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500))
        if (first := next(batches, None)) is None:
            return

        def records() -> Iterator[tuple[int | None, str | None, bytes, int | None]]:
            batch = first
            while batch is not None:
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    yield page_id, url, html.encode("utf-8", "replace"), refers_to
                batch = next(batches, None)

        name = f"{folder}/pages-{TaskContext.get().partitionId():06d}.wacz"
        with new_file(name) as out:
            n = write_package(out, records())
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n])], ["file", "records"])

    return rows.transform(map_batches, write, "file string, records long").checkpoint()


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the packages listed in the column ``file``.

    Columns: ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (both of the full
    payload, also for a revisit), ``record_type``, ``refers_to`` and ``payload`` (null for a
    revisit). A response whose payload doesn't match its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = locate(name)
                with store.open_input_file(path) as file:
                    reader, rows, size = PackageReader(file), [], 0
                    for k in range(len(reader)):
                        rows.append(_row(reader[k]))
                        size += rows[-1][2]
                        if size > 1 << 24 or len(rows) == 5000 or k + 1 == len(reader):
                            columns = zip(*rows, strict=True)
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES.values(), strict=True)], list(_TYPES))
                            rows, size = [], 0

    spread = files.select("file").repartition(max(1, files.count()), "file")
    return spread.transform(map_batches, run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


_TYPES = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload": pa.binary(),
}


def _row(data: bytes) -> tuple:
    headers, length, payload = parse(data)
    own = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and digest(payload) != own:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
    page_id, refers_to = (int(x) if (x := headers.get(k)) else None for k in ("Page-ID", "Refers-To-Page-ID"))
    return page_id, headers["WARC-Target-URI"], length, own, headers["WARC-Type"], refers_to, payload
