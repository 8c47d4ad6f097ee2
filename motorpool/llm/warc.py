"""Web archives: writing pages as WARC records, and finding them by address.

Records are gzip members of their own, so one can be read without the rest of its file.
The index has two levels. Captures are sorted by address with the host reversed, which
keeps a site together, and stored in compressed blocks; a sparse directory has the first
key and the place of each block. A lookup searches the directory by halves, reads the
blocks it needs, and then the records these name, each by its range of bytes.

Files lie in one folder that driver and executors share, named by any address that
pyarrow's file systems know. Tables of written files name only what finished tasks wrote;
files that a lost or repeated task left behind are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm.corpus import corpus_table, utf8
from motorpool.session import fresh_folder, stored

CAPTURED_AT = "2024-01-01T00:00:00Z"
BLOCK_LINES = 1000
LINE_END = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACES = "key string, page_id bigint, file string, offset bigint, length bigint"
BLOCKS = "part int, first_key string, last_key string, file string, offset bigint, length bigint"


@dataclass
class Archive:
    """folder: where the files are; blocks: the directory of the index."""

    folder: str
    blocks: DataFrame


def url_key(url: str | None) -> str:
    """Sort key of an address: its host's labels reversed, then port, path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # no valid address
        return quote(url or "", safe="!$&'()*+,/:;=?@~%")
    return quote(f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe="!$&'()*+,/:;=?@~%")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured_at: str) -> bytes:
    """A response record with an HTTP message, or a revisit record with the message's headers alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
               ("WARC-Target-URI", quote(url or "about:blank", safe="!#$&'()*+,/:;=?@[]~%")), ("WARC-Date", captured_at), ("WARC-Payload-Digest", f"sha1:{digest}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + LINE_END + block + LINE_END * 2


def parsed(data: bytes) -> tuple[int | None, str, int | None, int, str, bytes | None]:
    """(page_id, type, refers_to, payload bytes, payload digest, payload or None) of a record.

    A response's length and digest are taken from its payload, and have to equal what its
    headers say.
    """
    head, _, rest = data.partition(LINE_END * 2)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(m[0]) if (m := re.search(r"-?\d+", headers.get(name, ""))) else None
    http, _, payload = rest[:int(headers["Content-Length"])].partition(LINE_END * 2)
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "revisit":
        return number("WARC-Record-ID"), "revisit", number("WARC-Refers-To"), size, digest, None
    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if (len(payload), found) != (size, digest):
        raise ValueError(f"damaged record of page {headers['WARC-Record-ID']}")
    return number("WARC-Record-ID"), "response", None, len(payload), found, payload


def zipped(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def written_name(kind: str) -> str:
    """A file name that no other task and no other attempt at this one uses."""
    task = TaskContext.get()
    return f"{kind}-{task.partitionId():05d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}.gz"


def write_archive(pages: DataFrame, folder: str, revisit_bytes: int = 0, captured_at: str = CAPTURED_AT, block_lines: int = BLOCK_LINES) -> Archive:
    """Write a record for each row of ``pages`` (page_id, url, html) and index them.

    The payload is the html in UTF-8; null is empty. Of equal payloads of
    ``revisit_bytes`` or more, the one with the largest page_id is stored and the others
    are revisits of it. Rows that share that page_id, and all rows of a group without any,
    are stored in full. A null url is archived as about:blank. An empty table gives an
    archive without records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(payload).alias("digest"))
    large = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= revisit_bytes)
    latest = large.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n")
    latest = stored(latest, "repeated-payloads")
    rows = pages.join(latest, "digest", "left").select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        name, at = written_name("records"), 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                ids, urls, refers = (batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to"))
                places = []
                for page, url, html, of in zip(ids, urls, utf8(batch.column("html")), refers):
                    out.write(data := zipped(record(page, url, html or b"", of, captured_at)))
                    places.append((url_key(url), page, name, at, len(data)))
                    at += len(data)
                yield table(places, PLACES)

    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    places = stored(rows.mapInArrow(write, PLACES), "archive-places")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        name, at, lines = written_name("index"), 0, []
        part = TaskContext.get().partitionId()
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            def block() -> pa.RecordBatch:
                nonlocal at, lines
                out.write(data := zipped("\n".join(lines).encode()))
                row = (part, lines[0].split("\t")[0], lines[-1].split("\t")[0], name, at, len(data))
                at, lines = at + len(data), []
                return table([row], BLOCKS)

            for batch in batches:
                for key, _, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append(f"{key}\t{file}\t{offset}\t{length}")
                    if len(lines) == block_lines:
                        yield block()
            if lines:
                yield block()

    ordered = places.repartitionByRange("key", "page_id", "file", "offset").sortWithinPartitions("key", "page_id", "file", "offset")
    return Archive(folder, stored(ordered.mapInArrow(index, BLOCKS), "archive-directory"))


def table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a record batch with the columns of a schema string."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    fields = [part.split() for part in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def find(archive: Archive, urls: DataFrame) -> DataFrame:
    """Places (key, file, offset, length) of all captures of the addresses in column ``url``.

    Addresses are sent to the parts of the index that can hold them. A task has the
    directory of its part, halves it to the blocks of a key, and reads each block once.
    """
    folder = archive.folder
    parts = sorted(tuple(r) for r in archive.blocks.groupBy("part").agg(F.min("first_key"), F.max("last_key")).collect())  # one for each index file
    firsts, lasts, numbers = [p[1] for p in parts], [p[2] for p in parts], [p[0] for p in parts]

    @F.arrow_udf("struct<key: string, parts: array<int>>")
    def routed(column: pa.Array) -> pa.Array:
        keys = [url_key(u) for u in column.to_pylist()]
        held = [numbers[bisect_left(lasts, k):bisect_right(firsts, k)] for k in keys]
        return pa.StructArray.from_arrays([pa.array(keys, pa.string()), pa.array(held, pa.list_(pa.int32()))], ["key", "parts"])

    wanted = urls.select(routed("url").alias("at")).select("at.key", F.explode("at.parts").alias("part")).distinct()
    directory = archive.blocks.select("part", F.lit(None).cast("string").alias("key"), "first_key", "last_key", "file", "offset", "length")
    asked = wanted.select("part", "key", *[F.lit(None).cast(t).alias(c) for c, t in
                                           (("first_key", "string"), ("last_key", "string"), ("file", "string"), ("offset", "bigint"), ("length", "bigint"))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        here, blocks, ends, opened, lines, keys = None, [], [], None, [], []
        for batch in batches:
            found = []
            for part, key, first, last, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if part != here:
                    here, blocks, ends, opened = part, [], [], None
                if key is None:  # the directory comes first, in order
                    blocks.append((first, last, file, offset, length))
                    ends.append(last)
                    continue
                for i in range(bisect_left(ends, key), len(blocks)):
                    if blocks[i][0] > key:
                        break
                    if opened != i:
                        with files.open_input_file(f"{path}/{blocks[i][2]}") as source:
                            text = zlib.decompress(source.read_at(blocks[i][4], blocks[i][3]), 31).decode()
                        opened, lines = i, [line.split("\t") for line in text.split("\n")]
                        keys = [line[0] for line in lines]
                    found += [(k, None, f, int(o), int(n)) for k, f, o, n in lines[bisect_left(keys, key):bisect_right(keys, key)]]
            yield table(found, PLACES)

    sent = directory.unionByName(asked).repartition("part").sortWithinPartitions("part", F.col("key").asc_nulls_first(), "first_key", "last_key", "offset")
    return sent.mapInArrow(search, PLACES).select("key", "file", "offset", "length")


def read_records(archive: Archive, places: DataFrame) -> DataFrame:
    """The records at these places, each by its range of bytes, in the order of their files."""
    folder = archive.folder

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, source = file, files.open_input_file(f"{path}/{file}")
                rows.append(parsed(zlib.decompress(source.read_at(length, offset), 31)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                                             ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    ordered = places.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, look every address up again, and give what its records say."""
    pages = corpus_table(spark, tables, "pages")
    archive = write_archive(pages, fresh_folder(spark, "archive"))
    records = read_records(archive, find(archive, pages.select("url").distinct()))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
