"""Web archives: write pages as WARC files and read them back in sequence.

An archive is a file of gzip members, one record each, so a reader can start at
any record. Records with a payload that another page already holds are written
as revisits, which name that page instead of repeating its payload. The reader
streams a file in small pieces, unpacks one member after the other, takes each
block by its content length and compares payloads with their digests.

Each Spark task writes one archive into a folder that all executors share, under
a name of its own; only archives of tasks that succeeded enter the list of
archives, so a repeated task leaves nothing that a reader would see twice.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import new_run_dir
from larder.sources.tables import read_source

PIECE = 1 << 20
DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, verified boolean"


def digest(data: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(record_id, safe='')}>" if record_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": DATE,
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Block-Digest": "sha1:" + digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$&'()*+,/:;=?@[]~%")
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{quote(refers_to, safe='')}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def mark_revisits(pages: DataFrame, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Records to write: ``record_id``, ``url``, ``payload`` and ``refers_to``.

    Of rows with equal payloads of at least ``least_bytes`` the one with the
    smallest id is the response that the others refer to. A null page has an
    empty payload. Rows without an id are responses.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")).withColumn("sha", F.sha1("payload"))
    marks = rows.where(F.octet_length("payload") >= least_bytes).select("id", "sha")
    first = marks.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = marks.join(first, "sha").where("id != first").select("id", "sha", "first").distinct()
    return rows.join(later, ["id", "sha"], "left").select(F.col("id").cast("string").alias("record_id"), "url", "payload", F.col("first").cast("string").alias("refers_to"))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task below ``folder``; returns their paths and record counts."""
    archives = f"{folder}/archives"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(archives)
        store.create_dir(base, recursive=True)
        path, count = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "refers_to"))):
                    packer = zlib.compressobj(wbits=31)
                    out.write(packer.compress(_record(*(v.as_py() for v in row))) + packer.flush())
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], ["path", "records"])

    records.mapInArrow(run, "path string, records bigint").write.parquet(f"{folder}/list")
    return records.sparkSession.read.parquet(f"{folder}/list")


def members(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    unpacker, parts, rest = zlib.decompressobj(wbits=31), [], b""
    for piece in pieces:
        rest = piece
        while rest:
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(wbits=31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes) -> dict:
    """Header fields and payload of one record, framed by its content length."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record is not framed by its content length")
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    name = lambda v: unquote(v[len("<urn:page:") : -1]) if v and v.startswith("<urn:page:") else None
    payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] != "response" or (digest(payload) == payload_digest and len(payload) == int(http_fields["Content-Length"]))
    return {
        "record_id": name(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": name(fields.get("WARC-Refers-To")),
        "payload_digest": payload_digest,
        "payload_bytes": int(http_fields["Content-Length"]),
        "verified": whole and digest(block) == fields["WARC-Block-Digest"].removeprefix("sha1:"),
        "payload": payload,
    }


def read_archives(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Every record of the listed archives; a task reads a file from start to end.

    ``verified`` is false where a digest differs from the bytes. A revisit has
    the length and digest of the payload it refers to, and no payload of its own.
    """
    schema = _RECORD + (", payload binary" if with_payload else "")
    names = [c.strip().split(" ")[0] for c in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for record in members(iter(lambda: stream.read(PIECE), b"")):
                        rows.append({k: v for k, v in parse_record(record).items() if k in names})
                        size += len(record) if with_payload else 200
                        if size > PIECE:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    kinds = {"payload_bytes": pa.int64(), "verified": pa.bool_(), "payload": pa.binary()}
    types = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
    spread = archives.repartition(max(1, archives.count()))
    return spread.mapInArrow(run, schema)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and return what the archives then hold about it."""
    pages = read_source(spark, tables_dir, "pages")
    folder = new_run_dir(spark, "warc")
    found = read_archives(write_archives(mark_revisits(pages), folder), folder)
    kind = pages.schema["page_id"].dataType
    return found.select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "verified"
    )
