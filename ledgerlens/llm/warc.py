"""Web archives with dictionary-compressed records."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import cut, read_table
from ledgerlens.session import run_id, shared_dir

# Letters of a record that a dictionary can learn from; more would not fit into one.
SAMPLE_LETTERS = 32 << 10
SKIPPABLE_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(payloads: list[bytes], size: int = 64 << 10) -> bytes:
    """A Zstandard dictionary for records like these; few records serve as one themselves."""
    try:
        return zstandard.train_dictionary(size, payloads).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(payloads)[-size:]


def mark_revisits(pages: DataFrame, key: str = "page_id", payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """Add ``_refers_to``: for a payload met before, the smallest key that has it.

    Payloads of under ``min_bytes`` never refer. NULL counts as empty.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    marked = pages.withColumn("_digest", F.sha1(body.cast("binary")))
    firsts = (pages.where(F.octet_length(body) >= min_bytes).groupBy(F.sha1(body.cast("binary")).alias("_digest"))
              .agg(F.min(key).alias("_first")))
    return (marked.join(firsts, "_digest", "left")
            .withColumn("_refers_to", F.when(F.col("_first") != F.col(key), F.col("_first"))).drop("_digest", "_first"))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = 0, sample: int = 500, archive_bytes: int = 256 << 20) -> DataFrame:
    """Write a WARC record per row into ``folder``, a path that all executors reach.

    Each archive starts with a skippable frame that holds the dictionary, built
    from ``sample`` records, and has one Zstandard frame per record after it. Equal
    payloads are stored once: the record with the smallest key is a response and
    the others are revisits that name it. A task writes archives of its own, so
    one that runs again leaves no half-written file in the result.

    NULL payloads count as empty and a missing URL is written as the record's id.
    Returns the finished archives: ``path`` and ``records``.
    """
    ids = [row[0] for row in pages.select(key).where(F.col(key).isNotNull())
           .orderBy(F.xxhash64(key), key).limit(sample).collect()]
    chosen = pages.where(F.col(key).isin(ids) & F.col(payload).isNotNull()).select(F.substring(payload, 1, SAMPLE_LETTERS)).limit(sample).collect()
    dictionary = train_dictionary(sorted(row[0].encode() for row in chosen))
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (mark_revisits(pages.select(key, url, payload), key, payload, min_bytes)
            .select(F.col(key).cast("string"), F.col("_refers_to").cast("string"), F.col(url).cast("string"),
                    F.coalesce(payload, F.lit("")).cast("binary")))
    return cut(rows.mapInArrow(lambda batches: _write(batches, folder, dictionary, written_at, archive_bytes),
                               "path string, records long"))


def _write(batches, folder: str, dictionary: bytes, written_at: str, archive_bytes: int) -> Iterator[pa.RecordBatch]:
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    out, done, records = None, [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if out is None:
                name, records = f"{uuid.uuid4().hex}.warc.zst", 0
                out = files.open_output_stream(f"{root}/{name}")
                out.write(struct.pack("<II", SKIPPABLE_FRAME, len(dictionary)) + dictionary)
            out.write(packer.compress(_record(*row, written_at)))
            records += 1
            if out.tell() > archive_bytes:
                out.close()
                done.append((f"{folder}/{name}", records))
                out = None
    if out is not None:
        out.close()
        done.append((f"{folder}/{name}", records))
    if done:
        yield pa.record_batch([pa.array(column) for column in zip(*done)], names=["path", "records"])


def _record(key: str | None, refers_to: str | None, url: str | None, payload: bytes, written_at: str) -> bytes:
    name = f"<urn:page:{quote(key or '', safe='')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name}",
            f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39)) if url else name[1:-1]}",
            f"WARC-Date: {written_at}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def read_archives(archives: DataFrame, path: str = "path", with_payload: bool = True) -> DataFrame:
    """Read the records of the archives that ``archives`` lists, a row each.

    Archives are read as streams, a record at a time. A response whose payload does
    not match its digest raises an error. Returns ``record_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` (both of
    the full payload, also for a revisit) and on request ``payload``.
    """
    shape = ("record_id string, url string, record_type string, refers_to string, payload_bytes long, "
             "payload_digest string" + (", payload binary" if with_payload else ""))
    # Dealt out over as many tasks, so that a slow archive holds up few others.
    listed = archives.select(path).repartition(max(archives.count(), 1), path)
    return listed.mapInArrow(lambda batches: _read(batches, with_payload), shape)


def _read(batches, with_payload: bool, batch_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", *["payload"] * with_payload]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    rows, size = [], 0
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, name = pyarrow.fs.FileSystem.from_uri(path)
            with files.open_input_stream(name) as file:
                for row in _records(file):
                    rows.append(row[:len(names)])
                    size += 300 + len(row[-1]) * with_payload
                    if size > batch_bytes:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, size = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _records(file) -> Iterator[tuple]:
    import io

    magic, size = struct.unpack("<II", file.read(8))
    if magic != SKIPPABLE_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = bytes(file.read(size))
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    with unpacker.stream_reader(file, read_across_frames=True) as plain:
        stream = io.BufferedReader(plain, 1 << 16)
        while line := stream.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError("the archive holds something that is not a record")
            head = _headers(stream)
            block = stream.read(int(head["content-length"]))
            stream.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            length = int(_headers(io.BytesIO(http + b"\r\n\r\n"))["content-length"])
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            if head["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged payload in {head['warc-record-id']}")
            yield (head["warc-record-id"], head["warc-target-uri"], head["warc-type"], head.get("warc-refers-to"),
                   length, digest, payload)


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def run_page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages under the shared folder and list the records read back."""
    archives = write_archives(read_table(spark, folder, "pages"), shared_dir(spark, "warc", run_id()))
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return (read_archives(archives, with_payload=False)
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    number("refers_to").alias("refers_to")))
