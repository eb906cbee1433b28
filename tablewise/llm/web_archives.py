"""Web pages as WARC records in ZIP packages.

Each task writes one package: ``archive/pages.warc.gz`` with a gzip member per
record, and ``indexes/pages.cdxj`` with the place of each.  Both are stored
without further compression, so a reader finds a record from the package's
directory and the index, and reads only its bytes.

Pages with the same payload are stored once.  The page with the smallest id
becomes a ``response`` record; the others are ``revisit`` records without a
payload that name it.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.corpus import attach, read_corpus
from tablewise.llm.stored_zip import data_start, members, read_range
from tablewise.session import materialize, new_output_dir
from tablewise.shipping import ship_package

ARCHIVE, INDEX = "archive/pages.warc.gz", "indexes/pages.cdxj"
SMALLEST_SHARED = 100
CHUNK_BYTES = 4_000_000
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, " \
          "payload_bytes long, payload binary"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _record(page: dict) -> bytes:
    """One WARC record.  The id of a page without one is left empty."""
    revisit = page["refers_to"] is not None
    payload = (page["html"] or "").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Payload-Length": len(payload),
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]

    def page(name: str) -> int | None:
        number = fields.get(name, "")[len("<urn:page:"):-1]
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
            "payload_bytes": int(fields["WARC-Payload-Length"]),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages below ``folder`` and return the ``path`` of each
    package.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null ``html`` is an
    empty payload.  Rows with the smallest id of their payload are all
    responses.  A package counts only once its path is returned, so what a
    lost task leaves behind is never read.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    shared = pages.where(F.octet_length("html") >= SMALLEST_SHARED).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = attach(pages, materialize(shared), ["digest"], "left")
    revisits = F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("first")), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        system, root = _filesystem(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        index, offset = [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                for batch in (part for group in ([first], batches) for part in group):
                    for start in range(0, batch.num_rows, 256):
                        for page in batch.slice(start, 256).to_pylist():
                            member = gzip.compress(_record(page), compresslevel=1, mtime=0)
                            archive.write(member)
                            index.append(json.dumps({"url": page["url"], "offset": offset, "length": len(member)}))
                            offset += len(member)
            package.writestr(INDEX, "\n".join(index))
        yield pa.record_batch([pa.array([f"{folder}/{name}"])], names=["path"])

    return materialize(found.select("page_id", "url", "html", "digest", revisits.alias("refers_to"))
                       .mapInArrow(write, "path string"))


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages at ``path``.

    The indexes are read first and cut into chunks of neighbouring records;
    tasks then read a chunk's bytes each, so a large package is shared out.
    """
    ship_package(packages.sparkSession)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            system, name = _filesystem(path)
            with system.open_input_file(name) as file:
                found = members(file)
                start, index = data_start(file, found[ARCHIVE]), found[INDEX]
                lines = read_range(file, data_start(file, index), index.size).splitlines()
            chunks: dict[int, list[int]] = {}
            for entry in map(json.loads, lines):
                chunks.setdefault(entry["offset"] // CHUNK_BYTES, []).append(entry["length"])
            for lengths in chunks.values():
                yield pa.record_batch([pa.array([path]), pa.array([start]), pa.array([lengths])],
                                      names=["path", "start", "lengths"])
                start += sum(lengths)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            system, name = _filesystem(chunk["path"])
            with system.open_input_file(name) as file:
                raw = read_range(file, chunk["start"], sum(chunk["lengths"]))
            records, at = [], 0
            for length in chunk["lengths"]:
                records.append(_parse(zlib.decompress(raw[at:at + length], wbits=31)))
                at += length
            yield pa.RecordBatch.from_pylist(records, schema=_SCHEMA)

    places = packages.mapInArrow(locate, "path string, start long, lengths array<long>")
    # A stated number keeps Spark from merging the tasks: their rows are small,
    # what they read is not.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)


_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and return what the archives then hold.  Sizes and
    digests of responses are those of the payloads read."""
    folder = new_output_dir(spark, "archives")
    records = read_archives(write_archives(read_corpus(spark, data_dir, "pages"), folder))
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
