"""Writing web pages to WARC archives and reading them back.

Each task writes one archive of gzip members, one member per record, as WARC 1.1 asks. Pages
with the same content are stored once: the others become revisit records, which keep the
headers and refer to the stored one. The reader goes through an archive once from its start,
inflating a chunk at a time, cuts the records by their Content-Length and checks the digests
they carry, so it holds one record at most.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored
from tidemark.plans.store import new_workspace

# Bytes from which equal payloads are stored once.
LEAST_SHARED = 1000
_CHUNK = 1 << 18
_ID = "urn:page:"

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a folder that all executors see."""
    return FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (LocalFileSystem(), uri)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record as a gzip member. The block holds the HTTP headers, then the payload
    unless the record is a revisit. `date` is when the page was archived, in UTC."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "WARC-Refers-To": f"<{_ID}{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes `pages` (page_id, url, html) to archives in `folder` and returns their names
    (archive, n_records). A null html is an empty payload.

    Only archives in the returned table are complete: a task that is repeated writes a new
    file, and only the one that succeeded is listed. Of equal payloads of 1,000 bytes and more
    the page with the largest id is stored.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").drop("n"), "shared-payloads")

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path)
        task = TaskContext.get()
        name, n = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    page_id, url, payload, digest, kept = (x.as_py() for x in row)
                    out.write(record(page_id, url, payload, digest, kept, kept is not None and kept != page_id, date))
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], ["archive", "n_records"])

    placed = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "stored")
    return stored(placed.mapInArrow(write, "archive string, n_records long").where("n_records > 0"), "archives")


def members(chunks: Iterator[bytes]) -> Iterator[Iterator[bytes]]:
    """The inflated parts of each gzip member, in order."""
    waiting = b""

    def parts() -> Iterator[bytes]:
        nonlocal waiting
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            data = unpacker.unconsumed_tail or waiting or next(chunks, b"")
            waiting = b""
            part = unpacker.decompress(data, _CHUNK)
            if not data and not part and not unpacker.eof:
                raise ValueError("an archive ends inside a record")
            yield part
        waiting = unpacker.unused_data

    while waiting or (waiting := next(chunks, b"")):
        yield parts()


def read_record(parts: Iterator[bytes]) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record, its framing and digests checked."""
    data = bytearray()
    while (end := data.find(b"\r\n\r\n")) < 0:
        data += next(parts)
    version, *lines = data[:end].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = data[end + 4 :]
    for part in parts:
        block += part
    size = int(fields["Content-Length"])
    if not version.startswith("WARC/") or len(block) != size + 4 or block[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} is not as long as it says")
    head, _, payload = bytes(block[:size]).partition(b"\r\n\r\n")
    http = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    digests = {"WARC-Block-Digest": block[:size]} | ({"WARC-Payload-Digest": payload} if fields["WARC-Type"] == "response" else {})
    for name, content in digests.items():
        if fields[name] != f"sha1:{hashlib.sha1(content).hexdigest()}":
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its {name}")
    return fields, http, payload


def _page(reference: str | None) -> int | None:
    number = (reference or "").removeprefix(f"<{_ID}").removesuffix(">")
    return int(number) if number else None


def read_archives(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records (`RECORDS`, and the `payload` if asked for) of the listed `archives` in
    `folder`. A damaged record raises an error."""
    columns = [c.split()[0] for c in RECORDS.split(", ")] + ["payload"] * with_payload
    kinds = {"payload": pa.binary(), "payload_digest": pa.string(), "record_type": pa.string(), "url": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for parts in members(iter(lambda: source.read(_CHUNK), b"")):
                        fields, http, payload = read_record(parts)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        row = (_page(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"))
                        rows.append(row + (payload,) * with_payload)
                        held += len(payload) * with_payload + 100
                        if held > 1 << 24:
                            yield _table(rows, columns, kinds)
                            rows, held = [], 0
                if rows:
                    yield _table(rows, columns, kinds)

    # With a fixed number of partitions, Spark does not merge these few small rows into one task.
    one_each = archives.select("archive").repartitionByRange(max(archives.count(), 1), "archive")
    return one_each.mapInArrow(read, RECORDS + ", payload binary" * with_payload)


def _table(rows: list[tuple], columns: list[str], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(c, pa.int64())) for c, v in zip(columns, zip(*rows, strict=True), strict=True)], columns)


def archived_pages(spark: SparkSession, folder: str, archive_folder: str | None = None) -> DataFrame:
    """Archives all pages, in a new shared folder unless one is named, and lists the records
    read back from there."""
    to = archive_folder or new_workspace(spark, "warc")
    return read_archives(write_archives(read_table(spark, folder, "pages"), to), to)
