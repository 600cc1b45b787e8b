"""Writing web archives, and reading them in splits.

An archive is a chain of gzip members, one for each WARC record. A task that
reads a byte range searches it for the gzip magic, decodes the start of each
candidate to see whether a record header follows, and owns the records that
start inside its range, to their ends beyond it. So archives of any size are
read in parallel without an index.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import materialize

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP = 31  # zlib's window bits for a gzip member
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 16
SEARCH_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of the record it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe=":/?#[]@!$&'()*+,;=%") if uri else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None)]
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress("\r\n".join(lines).encode() + END + block + END) + packer.flush()


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORD_SCHEMA`` from a decompressed record."""
    head, _, rest = data.partition(END)
    headers = _headers(head)
    block = rest[: int(headers["content-length"])]
    http, _, payload = block.partition(END)
    kind = headers["warc-type"]
    full = kind == "response"
    return (
        headers["warc-record-id"].strip("<>"), kind, headers.get("warc-target-uri"),
        headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
        payload_digest(payload) if full else headers.get("warc-payload-digest", "").removeprefix("sha1:"),
        len(payload) if full else int(_headers(http).get("content-length", 0)),
        payload if full else None,
    )


def _headers(head: bytes) -> dict[str, str]:
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode().lower(): value.strip().decode() for name, _, value in fields}


def _open(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = uri.replace("file:", "file://", 1)
    return FileSystem.from_uri(uri)


def write_archives(records: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row and return the archives written.

    ``records`` has ``id`` (text, unique), ``uri`` and ``payload`` (binary;
    null counts as empty). Of equal payloads of at least ``least_bytes``, the
    one with the smallest ``order`` is a response and all others revisit it.
    Each task writes one archive under a name of its own and moves it into
    place when it is complete, so a repeated task replaces its earlier file.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("payload", F.lit(b""))
    records = records.select("id", "order", "uri", payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = records.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min(F.struct("order", "id"))["id"].alias("first"), F.count("*").alias("copies")
    )
    repeated = materialize(first.where("copies > 1").select("digest", "first"), "repeated-payloads")
    rows = records.join(repeated, "digest", "left").select(
        "id", "uri", "payload", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = _open(folder)
        store.create_dir(root)
        path = f"{root}/part-{task.partitionId():06d}.warc.gz"
        unfinished = f"{root}/.part-{task.partitionId():06d}-{task.taskAttemptId()}"
        count = 0
        with store.open_output_stream(unfinished) as out:
            for batch in batches:
                for values in zip(*(batch.column(name) for name in ("id", "uri", "payload", "refers_to"))):
                    out.write(record_bytes(*(value.as_py() for value in values), date))
                    count += 1
        store.move(unfinished, path)
        yield pa.RecordBatch.from_pydict({"archive": [path.rsplit("/", 1)[1]], "records": [count]})

    return materialize(rows.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of all archives in a folder, with the columns of ``RECORD_SCHEMA``.

    Revisits have no payload; their digest and size are those of the full
    payload. A record is found if it has a gzip member of its own. Bytes
    between records are skipped. A member that starts a byte range but lies
    uncompressed inside another record counts as a record.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    splits = materialize(files.select("path", starts.alias("start")), "archive-splits")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                for record in split_records(path, start, start + split_bytes):
                    rows.append(record)
                    size += record[5] + READ_BYTES // 64
                    if size > BATCH_BYTES:
                        yield _records(rows)
                        rows, size = [], 0
        if rows:
            yield _records(rows)

    return splits.repartition(max(1, splits.count())).mapInArrow(read, RECORD_SCHEMA)


def split_records(uri: str, start: int, end: int) -> Iterator[tuple]:
    """The parsed records that start in a byte range of an archive."""
    store, path = _open(uri)
    with store.open_input_file(path) as raw, io.BufferedReader(raw, SEARCH_BYTES) as file:
        while (start := _next_record(file, start, end)) is not None:
            file.seek(start)
            member, parts = zlib.decompressobj(GZIP), []
            while not member.eof and (data := file.read(READ_BYTES)):
                parts.append(member.decompress(data))
            if not member.eof:
                raise EOFError(f"{uri}: the record at byte {start} is cut off")
            yield parse_record(b"".join(parts))
            start = file.tell() - len(member.unused_data)


def _next_record(file: io.BufferedReader, start: int, end: int) -> int | None:
    """Where the next record starts at or after ``start`` and before ``end``."""
    while start < end:
        file.seek(start)
        data = file.read(min(READ_BYTES, end - start) + len(GZIP_MAGIC) - 1)
        at = data.find(GZIP_MAGIC)
        if at < 0:
            if len(data) < len(GZIP_MAGIC):
                return None
            start += len(data) - len(GZIP_MAGIC) + 1
            continue
        start += at
        file.seek(start)
        try:
            if zlib.decompressobj(GZIP).decompress(file.read(1024), 5) == b"WARC/":
                return start if start < end else None
        except zlib.error:
            pass
        start += 1
    return None


def _records(rows: list[tuple]) -> pa.RecordBatch:
    text = pa.string()
    types = [text, text, text, text, text, pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
