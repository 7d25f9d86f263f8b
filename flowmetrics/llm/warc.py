"""Write pages to WARC archives and read archives back.

An archive is a sequence of gzip members, one for each record, so a reader can
start at any record and needs no more memory than one. Pages whose payload was
stored before become revisit records, which name the first page instead of
repeating it.

Archives are written through Spark's text writer, whose commit protocol and file
systems they share: a task that is run again leaves no half archive. The writer
ends each row with a separator. Here that is a zero byte, which is also how the
gzip member of any record below 16 MiB ends; larger ones get it as padding.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.text import utf8
from flowmetrics.plans.workspace import run_dir

CHUNK = 1 << 16
#: Set in the record ids of pages without an id, which no 64-bit id reaches.
NO_ID = 1 << 64


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None) -> str:
    """A record's URN, from which ``page_of`` finds the page id again."""
    return f"<{uuid.UUID(int=NO_ID if page_id is None else page_id % NO_ID).urn}>"


def page_of(urn: str | None) -> int | None:
    """The page id in a record's URN; null for ids that other writers gave, which hold none."""
    try:
        number = uuid.UUID((urn or "").strip("<>")).int
    except ValueError:
        return None
    if number >> 65:
        return None
    return None if number >= NO_ID else number - NO_ID if number >= NO_ID // 2 else number


def build_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of page ``first_id`` when that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    uri = "".join(c if c > " " and c != "\x7f" else "%{:02X}".format(ord(c)) for c in url or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first_id is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first_id is not None:
        head += [f"WARC-Refers-To: {record_id(first_id)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", pages_per_file: int = 10_000) -> None:
    """Write every page to archives in the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is a response and the others revisit it. A null page is an empty
    payload. Pages without an id are responses. Repeated rows with the first page's
    id are responses too. Other columns are ignored.
    """
    spark = pages.sparkSession
    html = F.coalesce(utf8(html_col), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("payload")).withColumn("sum", F.unhex(F.sha1("payload")))
    firsts = rows.where((F.length("payload") >= least_bytes) & F.col("id").isNotNull()).groupBy("sum").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sum", "first")
    firsts.write.parquet(known := run_dir(spark, "first-pages"))
    joined = rows.join(spark.read.parquet(known), "sum", "left").withColumn("first", F.when(F.col("id") > F.col("first"), F.col("first")))

    @F.arrow_udf("binary")
    def record(ids: pa.Array, urls: pa.Array, payloads: pa.Array, first: pa.Array) -> pa.Array:
        members = (build_record(i.as_py(), u.as_py(), p.as_py(), f.as_py(), date) for i, u, p, f in zip(ids, urls, payloads, first))
        return pa.array([member.removesuffix(b"\0") for member in members], pa.binary())

    lines = joined.select(record("id", "url", "payload", "first").cast("string"))
    lines.write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", pages_per_file).text(path)


@dataclass
class Record:
    """A record as read; ``intact`` is false when it breaks off or a digest differs."""

    headers: dict[str, str]
    block: bytes
    intact: bool

    def payload(self) -> tuple[dict[str, str], bytes]:
        """HTTP headers and body of the block."""
        head, _, body = self.block.partition(b"\r\n\r\n")
        return parse_headers(head), body


def parse_headers(lines: bytes) -> dict[str, str]:
    """Header fields below the first line, names in lower case."""
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


#: How a gzip member begins: two fixed bytes, then deflate as the only method.
MEMBER_START = b"\x1f\x8b\x08"


def members(stream: BinaryIO) -> Iterator[bytearray | None]:
    """The decompressed gzip members of a stream, and null for each damaged stretch between them.

    Data is read and decompressed piece by piece, and no more than one member is
    held. Zero bytes between members are padding. When a member can't be
    decompressed, the next one is searched from behind its first byte on, so a member
    that breaks off takes none of its successors with it.
    """
    rest, damaged = b"", False
    while True:
        skipped = False
        while (at := rest.find(MEMBER_START)) < 0:
            ahead, rest = rest[:-2], rest[-2:]
            skipped |= bool(ahead.strip(b"\0"))
            if not (data := stream.read(CHUNK)):
                break
            rest += data
        skipped |= bool((rest if at < 0 else rest[:at]).strip(b"\0"))
        if skipped and not damaged:
            yield None
            damaged = True
        if at < 0:
            return
        data, member, unpacker = rest[at:], bytearray(), zlib.decompressobj(31)
        taken = bytearray(data)
        try:
            while not unpacker.eof:
                if not data:
                    data = stream.read(CHUNK)
                    taken += data
                    if not data:
                        raise EOFError("the stream ends inside a member")
                member += unpacker.decompress(data, CHUNK)
                data = unpacker.unconsumed_tail
        except (zlib.error, EOFError):
            if not damaged:
                yield None
            rest, damaged = bytes(taken[1:]), True
            continue
        yield member
        rest, damaged = unpacker.unused_data, False


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order, their blocks cut by Content-Length and checked against their digests.

    Each damaged stretch is yielded as one record that is not intact and has no
    headers; reading goes on with the next record that can be decompressed.
    """
    for member in members(stream):
        if member is None:
            yield Record({}, b"", False)
            continue
        head, _, data = member.partition(b"\r\n\r\n")
        headers = parse_headers(bytes(head))
        stated = headers.get("content-length", "")
        length = int(stated) if stated.isdecimal() else -1
        block = bytes(data[: max(length, 0)])
        record = Record(headers, block, len(block) == length and _matches(headers.get("warc-block-digest"), block))
        if record.intact and headers.get("warc-type") == "response":
            record.intact = _matches(headers.get("warc-payload-digest"), record.payload()[1])
        yield record


def _matches(stated: str | None, data: bytes) -> bool:
    return stated is None or stated.removeprefix("sha1:") == digest(data)


RECORD_SCHEMA = "page_id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long, intact boolean, payload binary"


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of all archives in a folder, a task reading whole archives one after the other.

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the page it
    revisits; its own payload is null. Without ``with_payload`` all payloads are.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in read_records(io.BytesIO(content.as_buffer())):
                    headers, (http, body) = record.headers, record.payload()
                    own = headers.get("warc-type") == "response"
                    stated = http.get("content-length", "")
                    size = len(body) if own else int(stated) if stated.isdecimal() else 0
                    rows.append((page_of(headers.get("warc-record-id")), headers.get("warc-type"), headers.get("warc-target-uri"), size, headers.get("warc-payload-digest", "").removeprefix("sha1:"), page_of(headers.get("warc-refers-to")), record.intact, body if own and with_payload else None))
                    held += len(body) if with_payload else 100
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD_SCHEMA)
