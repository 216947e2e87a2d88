"""WARC archives: writing pages, and turning whole-file gzip streams into archives with random access.

An archive compressed as one gzip stream can only be read from its start. The normaliser inflates such a stream once,
rewrites every record as a gzip member of its own, and writes an offset index beside the archive, so that any record
can then be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import read_table, staged, text_session
from vigil.session import new_work_dir

ARCHIVE_BYTES = 256 << 20  # of uncompressed records, after which a task begins its next archive
LEVEL = 1  # of compression
DATE = "1970-01-01T00:00:00Z"  # pages carry no fetch time
_CHUNK = 1 << 16
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = ("archive string, offset long, length long, record_id string, record_type string")
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def page_record(page_id, url, html, refers_to=None) -> bytes:
    """One page as a WARC record: a response with its payload, or a revisit of the record that has the payload."""
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _HTTP if refers_to is not None else _HTTP + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": DATE, "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _record_id(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(folder: str, size: int):
    """Tasks name their files anew each time, so a repeated task never touches what another one wrote."""
    def run(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out = packer = None
        name, written, count = "", 0, 0
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    name, written, count = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, packer = store.open_output_stream(name, compression=None), zlib.compressobj(LEVEL, wbits=31)
                record = page_record(*row)
                out.write(packer.compress(record))
                written, count = written + len(record), count + 1
                if written >= size:
                    out.write(packer.flush())
                    out.close()
                    out = None
                    done.append((name, count))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["archive", "records"])
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], ["archive", "records"])
    return run


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, size: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as whole-file gzip archives below ``folder``; returns ``archive, records``.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the largest page_id is stored as a
    response; the others revisit it. NULL html is an empty payload. Rows that repeat the largest page_id are responses
    too, and so is every page without an id.
    """
    text_session(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    known = staged(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
                   .where((F.col("size") >= revisit_bytes) & F.col("page_id").isNotNull()).drop("size"), "warc")
    first = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where(
        "least < refers_to").drop("least")
    again = known.join(first, "digest").where("page_id < refers_to").distinct()
    rows = rows.join(again, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return staged(rows.mapInArrow(_write(folder, size), "archive string, records long"), "warc")


class Inflater:
    """Reads a gzip file of one or more members as one stream, holding no more than it is asked for."""

    def __init__(self, source) -> None:
        self.source, self.unpacker, self.rest, self.held = source, zlib.decompressobj(31), b"", b""

    def more(self) -> bool:
        """Inflate one more piece; False at the end."""
        while True:
            if self.unpacker.eof:
                self.rest, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(31)
            data = self.rest or self.unpacker.unconsumed_tail or self.source.read(_CHUNK)
            self.rest = b""
            if not data:
                return False
            piece = self.unpacker.decompress(data, _CHUNK)
            if piece:
                self.held += piece
                return True

    def line_block(self) -> bytes:
        """Everything up to and with the next empty line; empty at the end of the stream."""
        while (at := self.held.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.held.strip():
                    raise ValueError("archive ends inside a record header")
                return b""
        block, self.held = self.held[: at + 4], self.held[at + 4 :]
        return block

    def pieces(self, size: int):
        """The next ``size`` bytes, piece by piece."""
        while size:
            if not self.held and not self.more():
                raise ValueError("archive ends inside a record")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            yield piece


def header_fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def _normalise(folder: str):
    def run(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        for batch in batches:
            for old in batch.column("archive").to_pylist():
                name, offset, index = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, []
                with store.open_input_stream(old, compression=None) as source, \
                        store.open_output_stream(name, compression=None) as out, \
                        store.open_output_stream(f"{name}.idx", compression=None) as sidecar:
                    stream = Inflater(source)
                    while head := stream.line_block():
                        fields = header_fields(head)
                        packer = zlib.compressobj(LEVEL, wbits=31)
                        length = out.write(packer.compress(head))
                        for piece in stream.pieces(int(fields["content-length"]) + 4):
                            length += out.write(packer.compress(piece))
                        length += out.write(packer.flush())
                        row = (name, offset, length, fields.get("warc-record-id"), fields.get("warc-type"))
                        sidecar.write(("\t".join(str(x) for x in row[1:]) + "\n").encode())
                        index.append(row)
                        offset += length
                        if len(index) == 4096:
                            yield _index_batch(index)
                            index = []
                if index:
                    yield _index_batch(index)
    return run


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["archive", "offset", "length", "record_id", "record_type"])


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each of ``archives`` (archive) record by record below ``folder``; returns the offset index.

    Beside every new archive lies its index as text: offset, length, record id and type, separated by tabs. One task
    reads one archive, from start to end, and holds no whole record.
    """
    text_session(archives.sparkSession)
    apart = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return staged(apart.mapInArrow(_normalise(folder), INDEX), "warc")


def _read(batches):
    opened, source, store = None, None, None
    for batch in batches:
        rows = []
        for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
            if archive != opened:
                store, path = fs.FileSystem.from_uri(archive)
                source, opened = store.open_input_file(path), archive
            stream = Inflater(pa.BufferReader(source.read_at(length, offset)))
            fields = header_fields(stream.line_block())
            size, digest = int(fields["warc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
            if fields["warc-type"] == "response":
                block = int(fields["content-length"]) - len(stream.line_block())
                hasher, size = hashlib.sha1(), 0
                for piece in stream.pieces(block):
                    hasher.update(piece)
                    size += len(piece)
                if digest != base64.b32encode(hasher.digest()).decode():
                    raise ValueError(f"{archive}: the payload at {offset} does not match its digest")
            rows.append((_page_id(fields["warc-record-id"]), size, digest, fields["warc-type"],
                         _page_id(fields.get("warc-refers-to"))))
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names, each from its own offset, and check every payload against its digest."""
    text_session(index.sparkSession)
    tasks = max(1, index.select("archive").distinct().count())  # the index is far smaller than what it leads to
    rows = index.select("archive", "offset", "length").repartition(tasks, "archive")
    return rows.sortWithinPartitions("archive", "offset").mapInArrow(_read, RECORD)


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive every page of a table folder, normalise the archives, and read all records back by their offsets."""
    target = new_work_dir(spark, "warc-files")
    archives = write_archives(read_table(spark, folder, "pages"), f"{target}/streams")
    return read_records(normalise_archives(archives, f"{target}/records"))
