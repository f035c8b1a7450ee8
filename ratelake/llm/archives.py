"""Web archives with a two-level capture index.

Pages are written as WARC records, one gzip member each, so that any record can
be read alone.  The index sorts one line per capture by its URL with the host
reversed (``com,example,blog)/path``), cuts the sorted lines into compressed
blocks, and keeps a sparse directory with the first and last key of each block.
A lookup searches the directory, reads one block, searches in it, and reads the
record's range from its archive.

Every task writes files of its own in the archive folder.  Only the rows that it
returns name them, so what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.common import read_table, written
from ratelake.session import fresh_folder

REVISIT_BYTES = 1000
LINES_PER_BLOCK = 1000
_LINE_END = b"\r\n"
_CAPTURES = "url_key string, page_id long, file string, place long, size long"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host without port, then path and query."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return quote(url or "", safe="/:?&=")
    return quote(f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe="/:?&=,()%")


def _shared_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def _record(page_id, url, html, digest, refers_to) -> bytes:
    payload = (html or "").encode("utf-8")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Target-URI", quote(url or "", safe="/:?&=#,()%@!$'*+;~[]")), ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Payload-Length", len(payload))]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields).encode()
    return _member(b"WARC/1.1\r\n" + head + _LINE_END + block + 2 * _LINE_END)


def read_record(data: bytes) -> dict:
    """Parse one compressed record; a revisit has no payload of its own."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(2 * _LINE_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    number = lambda name: int(found) if (found := fields.get(name, "")[10:-1]) else None
    payload = block.partition(2 * _LINE_END)[2] if fields["WARC-Type"] == "response" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": int(fields["WARC-Payload-Length"]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": fields["WARC-Target-URI"], "payload": payload}


def with_originals(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: the page whose equal payload a record points to.

    Of equal payloads the largest page id keeps its own; so do shorter payloads.
    Repeated rows of that page all keep theirs.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("page_id", "url", "html", F.sha1(payload).alias("payload_digest"), (F.length(payload) >= least_bytes).alias("long"))
    shared = written(
        sized.where("long").groupBy("payload_digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1"), "payloads")
    refers_to = F.when(F.col("long") & ~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    return sized.join(shared, "payload_digest", "left").select("page_id", "url", "html", "payload_digest", refers_to.alias("refers_to"))


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` and their index to ``folder``; returns the index's directory.

    The directory has a row for each block: ``first, last, file, place, size``.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _shared_folder(folder)
        name, place, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            captures = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                data = _record(*row)
                out.write(data)
                captures.append({"url_key": url_key(row[1]), "page_id": row[0], "file": name, "place": place, "size": len(data)})
                place += len(data)
            if captures:
                yield pa.RecordBatch.from_pylist(captures, _captures_schema())
        if out:
            out.close()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _shared_folder(folder)
        name, place, out, waiting = f"index-{uuid.uuid4().hex}.gz", 0, None, []
        entries = []

        def put(lines: list[dict]) -> None:
            nonlocal place, out
            out = out or system.open_output_stream(f"{path}/{name}", compression=None)
            data = _member("".join(json.dumps(list(x.values())) + "\n" for x in lines).encode())
            out.write(data)
            entries.append({"first": lines[0]["url_key"], "last": lines[-1]["url_key"], "file": name, "place": place, "size": len(data)})
            place += len(data)

        for batch in batches:
            waiting += batch.to_pylist()
            while len(waiting) >= LINES_PER_BLOCK:
                put(waiting[:LINES_PER_BLOCK])
                waiting = waiting[LINES_PER_BLOCK:]
        if waiting:
            put(waiting)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(entries)

    system, path = _shared_folder(folder)
    system.create_dir(path, recursive=True)
    captures = written(
        pages.select("page_id", "url", "html", "payload_digest", "refers_to").mapInArrow(records, _CAPTURES), "captures")
    ordered = captures.repartitionByRange("url_key", "page_id", "file", "place").sortWithinPartitions("url_key", "page_id", "file", "place")
    return written(ordered.mapInArrow(blocks, "first string, last string, file string, place long, size long"), "directory")


def _captures_schema() -> pa.Schema:
    return pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("place", pa.int64()), ("size", pa.int64())])


def _read_range(system: pyarrow.fs.FileSystem, path: str, place: int, size: int) -> bytes:
    with system.open_input_file(path) as file:
        return file.read_at(size, place)


def _block_lines(system: pyarrow.fs.FileSystem, path: str, block: dict) -> list[list]:
    data = zlib.decompress(_read_range(system, f"{path}/{block['file']}", block["place"], block["size"]), wbits=31)
    return [json.loads(x) for x in data.splitlines()]


def lookup(directory: DataFrame, folder: str, url: str) -> list[dict]:
    """All captures of a URL, by page id."""
    key, found = url_key(url), []
    system, path = _shared_folder(folder)
    for block in directory.where((F.col("first") <= key) & (F.col("last") >= key)).orderBy("first").toLocalIterator():
        lines = _block_lines(system, path, block.asDict())
        at = bisect_left(lines, key, key=lambda x: x[0])
        while at < len(lines) and lines[at][0] == key:
            _, _, name, place, size = lines[at]
            found.append(read_record(_read_range(system, f"{path}/{name}", place, size)))
            at += 1
    return sorted(found, key=lambda r: (r["page_id"] is None, r["page_id"]))


def read_archive(directory: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of an archive, found through its index.

    Each archive file is read once from front to back.
    """

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _shared_folder(folder)
        for batch in batches:
            for block in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([dict(zip(_captures_schema().names, x)) for x in _block_lines(system, path, block)], _captures_schema())

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _shared_folder(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
        name, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for capture in batch.slice(start, 500).to_pylist():
                    if capture["file"] != name:
                        if file:
                            file.close()
                        name = capture["file"]
                        file = system.open_input_file(f"{path}/{name}")
                    row = read_record(file.read_at(capture["size"], capture["place"]))
                    rows.append(row if payloads else row | {"payload": None})
                yield pa.RecordBatch.from_pylist(rows, schema)
        if file:
            file.close()

    listed = directory.mapInArrow(captures, _CAPTURES)
    return listed.repartition("file").sortWithinPartitions("file", "place").mapInArrow(records, _RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list the records as read back from the archive."""
    folder = fresh_folder(spark, "archive")
    directory = write_archive(with_originals(read_table(spark, data_dir, "pages")), folder)
    return read_archive(directory, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
