"""Web archives: write pages, normalise whole-file gzip streams, read records by offset.

A crawler that compresses a whole archive as one gzip stream makes every record
depend on all bytes before it. The normaliser inflates such a stream once, writes each
record as a gzip member of its own, and keeps an index of offsets beside the file,
so that any record can then be read alone. On the way, records whose payload another
record already holds become ``revisit`` records.

Files lie in a folder that all executors share. A task that is repeated writes files
of a new name; only files named by the finished tasks' rows are ever read.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.frames import read_documents, saved, slices
from lossbook.session import default_partitions, fresh_work_dir

#: Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
BLOCK = 1 << 20
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _address(folder: str) -> str:
    """``folder`` under the name that Arrow has for its store: Spark's s3a:// and s3n:// are s3://."""
    return re.sub(r"^s3[an]://", "s3://", folder)


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _head(fields: dict[str, object]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()


def _digest(sha1: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()


def response_record(page_id: int, url: str | None, payload: bytes, date: str) -> tuple[bytes, str]:
    """A response record with its trailing blank lines, and the payload's SHA-1 in hex."""
    sha1 = hashlib.sha1(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {"WARC-Type": "response", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date, "WARC-Target-URI": target,
              "WARC-Payload-Digest": _digest(sha1), "Content-Type": "application/http;msgtype=response",
              "Content-Length": len(http) + len(payload)}
    return _head(fields) + http + payload + b"\r\n\r\n", sha1


class Inflated:
    """Sequential reader of a gzip file of one or many members, with bounded memory."""

    def __init__(self, source):
        self.source, self.held, self.z = source, b"", zlib.decompressobj(31)

    def _more(self) -> bool:
        raw = self.z.unused_data if self.z.eof else self.z.unconsumed_tail
        if self.z.eof:
            self.z = zlib.decompressobj(31)
        raw = raw or self.source.read(BLOCK)
        if not raw:
            return False
        self.held += self.z.decompress(raw, BLOCK)
        return True

    def until(self, mark: bytes) -> bytes:
        """Bytes up to and including ``mark``; empty at the end of the file."""
        while (at := self.held.find(mark)) < 0:
            if not self._more():
                if self.held:
                    raise EOFError("archive ends within a record")
                return b""
        out, self.held = self.held[:at + len(mark)], self.held[at + len(mark):]
        return out

    def blocks(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes in blocks."""
        while n:
            if not self.held and not self._more():
                raise EOFError("archive ends within a record")
            out, self.held = self.held[:n], self.held[n:]
            n -= len(out)
            yield out


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def _write_batches(folder: str, date: str, archive_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(_address(folder))
        store.create_dir(base, recursive=True)
        out = path = None
        size = 0
        for batch in slices(batches, "html"):
            rows = []
            for page in batch.to_pylist():
                if out is None:
                    path, size, z = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                    out = store.open_output_stream(path, compression=None)
                payload = (page["html"] or "").encode()
                record, sha1 = response_record(page["page_id"], page["url"], payload, date)
                out.write(z.compress(record))
                size += len(record)
                rows.append((path, page["page_id"], sha1, len(payload)))
                if size >= archive_bytes:
                    out.write(z.flush())
                    out.close()
                    out = None
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["archive", "page_id", "sha1", "payload_bytes"])
        if out is not None:
            out.write(z.flush())
            out.close()
    return run


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page as a response record into archives that are one gzip stream each.

    Returns archive, page_id, sha1 and payload_bytes of each record. Null html is an empty payload.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return saved(rows.mapInArrow(_write_batches(folder, date, archive_bytes),
                                 "archive string, page_id long, sha1 string, payload_bytes long"), "warc-written")


def revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """archive, page_id and refers_to of the records whose payload a record with a larger page_id holds too."""
    large = records.where(F.col("payload_bytes") >= min_bytes)
    first = (large.groupBy("sha1", "payload_bytes").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"))
    return large.join(first, ["sha1", "payload_bytes"]).where("page_id <> refers_to").select("archive", "page_id", "refers_to")


def _rewrite(source, out, refers: dict[int, int]) -> list[dict]:
    """Copy every record of ``source`` to ``out`` as its own gzip member; returns the index entries."""
    reader, entries, offset = Inflated(source), [], 0
    while head := reader.until(b"\r\n\r\n"):
        fields = _fields(head)
        page_id, length = int(fields["WARC-Record-ID"].rsplit(":", 1)[1][:-1]), int(fields["Content-Length"])
        z = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        if page_id in refers:
            http = reader.until(b"\r\n\r\n")
            for _ in reader.blocks(length - len(http)):
                pass
            fields |= {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers[page_id]), "Content-Length": str(len(http))}
            parts = iter([_head(fields), http])
        else:
            parts = chain([head], reader.blocks(length))
        for part in parts:
            out.write(z.compress(part))
        if reader.until(b"\r\n\r\n") != b"\r\n\r\n":
            raise ValueError(f"record {page_id} is longer than it says")
        out.write(z.compress(b"\r\n\r\n") + z.flush())
        end = out.tell()
        entries.append({"page_id": page_id, "type": fields["WARC-Type"], "offset": offset, "length": end - offset})
        offset = end
    return entries


def _normalise_batches(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(_address(folder))
        store.create_dir(base, recursive=True)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{base}/{uuid.uuid4().hex}.warc.gz"
                refers = {r["page_id"]: r["refers_to"] for r in row["refers"] or []}
                with store.open_input_stream(row["archive"], compression=None) as source, store.open_output_stream(path, compression=None) as out:
                    entries = _rewrite(source, out, refers)
                with store.open_output_stream(path + ".idx", compression=None) as index:
                    index.write("".join(json.dumps(e) + "\n" for e in entries).encode())
                yield pa.RecordBatch.from_pylist([{"archive": path, "n_records": len(entries)}])
    return run


def normalise(records: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archives named in ``records`` record by record; returns archive and n_records.

    Beside each new archive lies an index (``.idx``): one JSON line per record with its offset and length.
    """
    refers = revisits(records).groupBy("archive").agg(F.collect_list(F.struct("page_id", "refers_to")).alias("refers"))
    work = records.select("archive").distinct().join(refers, "archive", "left").repartition(default_partitions(records.sparkSession))
    return saved(work.mapInArrow(_normalise_batches(folder), "archive string, n_records long"), "warc-normalised")


def read_record(data: bytes) -> dict:
    """One gzip member as the fields of a page record; a response's payload is checked against its digest."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sha1 = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != sha1:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(fields[name].rsplit(":", 1)[1][:-1]) if name in fields else None
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": sha1,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "html": payload if fields["WARC-Type"] == "response" else None}


def _read_batches(folder: str, with_html: bool, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(_address(folder))
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                with store.open_input_stream(path + ".idx", compression=None) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                rows, held = [], 0
                with store.open_input_file(path) as archive:
                    for e in entries:
                        row = read_record(archive.read_at(e["length"], e["offset"]))
                        held += len(row["html"] or b"") if with_html else 100
                        rows.append(row)
                        if held > BLOCK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(archives: DataFrame, folder: str, with_html: bool = True) -> DataFrame:
    """The records of normalised archives: page_id, payload size and digest, type, refers_to and, if asked, html (bytes)."""
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    names = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    if with_html:
        types, names = types | {"html": pa.binary()}, names + ", html binary"
    return archives.select("archive").mapInArrow(_read_batches(folder, with_html, pa.schema(list(types.items()))), names)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives below ``folder``, normalise these, and return the new archives' rows."""
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return normalise(write_archives(pages, f"{folder}/raw", date), f"{folder}/records")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in the written archives tells it."""
    root = fresh_work_dir(spark, "warc")
    root = root if "://" in root or root.startswith("file:") else f"file://{root}"
    return read_archives(archive_pages(read_documents(spark, folder, "pages"), root), root, with_html=False)
