"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own; a payload that
was archived before becomes a revisit record that refers to it. The index holds
one line a record, sorted by the URL with its host reversed, in compressed
blocks; a sparse directory at the end of each index file names the first line of
every block. A look-up searches the files' first lines, then the directory, then
one block, each by bisection, and reads just the bytes of the record.

Files are written through ``pyarrow.fs``, so the workspace may be any store that
it knows. Names are new for every attempt of a task, and only files whose task
succeeded are used.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.llm.storage import join_by_common_key, read_table, stored
from tidyline.session import fresh_path

LEAST_SHARED = 100  # bytes of a payload from which on copies become revisits
BLOCK_LINES = 1000
ARCHIVE_BYTES = 1 << 30
CAPTURED_AT = "1970-01-01T00:00:00Z"  # for pages without a time of capture
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

CAPTURE_SCHEMA = "line string"
INDEX_SCHEMA = "first string, path string"
RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                 "url string")


def address(url: str | None) -> str:
    """A page's address as it stands in a header: in one line."""
    return (url or "").replace("\r", "%0D").replace("\n", "%0A")


def reversed_host_key(url: str | None) -> str:
    """``http://www.example.com/a?b`` becomes ``com,example,www)/a?b``; what is no URL stays as it is."""
    url = address(url).replace(" ", "%20")
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    if not host:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record_name(page_id: int | None, digest: str) -> str:
    return f"urn:page:{page_id}:{digest}"


def _open(path: str):
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def record_bytes(page: dict) -> bytes:
    """A WARC record as a gzip member: response, or revisit if the page refers to another."""
    payload, digest = (page["html"] or "").encode(), page["digest"]
    head = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_name(page['page_id'], digest)}>",
            "WARC-Target-URI": address(page["url"]),
            "WARC-Date": CAPTURED_AT, "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http;msgtype=response"}
    block = HTTP_HEAD + payload
    if page["first_id"] is not None and page["first_id"] != page["page_id"]:
        head |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE,
                 "WARC-Refers-To": f"<{record_name(page['first_id'], digest)}>",
                 "WARC-Refers-To-Target-URI": address(page["first_url"])}
        block = HTTP_HEAD
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` and return the index lines of the records: key, name, file, offset and length."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = fs.FileSystem.from_uri(folder)
        store.create_dir(inner, recursive=True)
        name, file, at = "", None, 0
        for batch in batches:
            lines = []
            for page in batch.to_pylist():
                if file is None or at > ARCHIVE_BYTES:
                    if file is not None:
                        file.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = store.open_output_stream(f"{inner}/{name}", compression=None)
                record = record_bytes(page)
                file.write(record)
                lines.append(f"{reversed_host_key(page['url'])} {record_name(page['page_id'], page['digest'])} "
                             f"{name} {at} {len(record)}")
                at += len(record)
            yield pa.record_batch({"line": pa.array(lines, pa.string())})
        if file is not None:
            file.close()

    return pages.mapInArrow(write, CAPTURE_SCHEMA)


def write_index(lines: DataFrame, folder: str) -> DataFrame:
    """Sort index lines into files of compressed blocks; one row (first line, path) for each file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[str] = []
        directory: list[tuple[str, int, int]] = []
        store, inner = fs.FileSystem.from_uri(folder)
        store.create_dir(inner, recursive=True)
        name, file, at = f"{uuid.uuid4().hex}.idx", None, 0

        def flush(count: int) -> None:
            nonlocal at, file
            file = file or store.open_output_stream(f"{inner}/{name}", compression=None)
            while len(held) >= count and held:
                block = gzip.compress("\n".join(held[:BLOCK_LINES]).encode(), 6, mtime=0)
                directory.append((held[0], at, len(block)))
                file.write(block)
                at += len(block)
                del held[:BLOCK_LINES]

        for batch in batches:
            held += batch.column(0).to_pylist()
            flush(BLOCK_LINES)
        if held:
            flush(1)
        if file is not None:
            end = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            file.write(end + len(end).to_bytes(8, "big"))
            file.close()
            yield pa.record_batch({"first": pa.array([directory[0][0]]), "path": pa.array([f"{folder}/{name}"])})

    return lines.repartitionByRange("line").sortWithinPartitions("line").mapInArrow(write, INDEX_SCHEMA)


class CaptureIndex:
    """Look-ups in the files of an index, given their first lines and paths in order."""

    def __init__(self, files: list[tuple[str, str]], archives: str):
        self._firsts, self._paths = [first for first, _ in files], [path for _, path in files]
        self._archives = archives
        self._directory = lru_cache(64)(self._read_directory)
        self._block = lru_cache(64)(self._read_block)
        self._file = lru_cache(64)(_open)

    def _read_directory(self, path: str) -> list[tuple[str, int, int]]:
        file = self._file(path)
        size = file.size()
        file.seek(size - 8)
        length = int.from_bytes(file.read(8), "big")
        file.seek(size - 8 - length)
        return json.loads(gzip.decompress(file.read(length)))

    def _read_block(self, path: str, at: int, length: int) -> list[str]:
        file = self._file(path)
        file.seek(at)
        return gzip.decompress(file.read(length)).decode().split("\n")

    def lines(self, start: str) -> Iterator[str]:
        """Index lines from the first that is not below ``start`` on."""
        number = max(bisect_right(self._firsts, start) - 1, 0)
        for path in self._paths[number:]:
            directory = self._directory(path)
            block = max(bisect_right(directory, start, key=lambda entry: entry[0]) - 1, 0)
            for _, at, length in directory[block:]:
                lines = self._block(path, at, length)
                for i in range(bisect_right(lines, start), len(lines)):
                    yield lines[i]

    def find(self, key: str, name: str = "") -> Iterator[bytes]:
        """The records under a key, or the one of that name, as the bytes read from the archive."""
        wanted = f"{key} {name} " if name else f"{key} "
        for line in self.lines(wanted):
            if not line.startswith(wanted):
                return
            archive, at, length = line.rsplit(" ", 3)[1:]
            file = self._file(f"{self._archives}/{archive}")
            file.seek(int(at))
            yield zlib.decompress(file.read(int(length)), wbits=31)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def read_captures(wanted: DataFrame, index: list[tuple[str, str]], archives: str) -> DataFrame:
    """Look up every capture of ``wanted`` (key, name) and describe its full payload, also that of revisits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = CaptureIndex(index, archives)

        @lru_cache(4096)
        def payload(key: str, name: str) -> tuple[int, str]:
            content = parse_record(next(captures.find(key, name)))[1]
            return len(content), hashlib.sha256(content).hexdigest()

        for batch in batches:
            rows = []
            for key, name in zip(*(column.to_pylist() for column in batch.columns)):
                headers, content = parse_record(next(captures.find(key, name)))
                size, digest, first = len(content), hashlib.sha256(content).hexdigest(), None
                if headers["WARC-Type"] == "revisit":
                    target = headers["WARC-Refers-To"].strip("<>")
                    size, digest = payload(reversed_host_key(headers["WARC-Refers-To-Target-URI"]), target)
                    first = int(target.split(":")[2])
                page = name.split(":")[2]
                rows.append((None if page == "None" else int(page), size, digest, headers["WARC-Type"], first,
                             headers["WARC-Target-URI"]))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
            names = [part.split()[0] for part in RECORD_SCHEMA.split(",")]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return wanted.mapInArrow(read, RECORD_SCHEMA)


def archive(pages: DataFrame) -> tuple[DataFrame, list[tuple[str, str]], str]:
    """Write pages (page_id, url, html) as archives and index them.

    Returns the index lines as a table, the index files with their first lines
    (one for each task that wrote the index), and the archives' folder. Of equal
    payloads of at least 100 bytes the smallest page_id is kept whole and the
    others revisit it; rows repeated in full are archived each. Nulls: a null
    html is an empty payload, a null url an empty address.
    """
    folder = fresh_path(pages.sparkSession, "llm", "warc")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(payload, 256).alias(
        "digest"), (F.octet_length(payload) >= LEAST_SHARED).alias("shared"))
    first = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", F.coalesce("url", F.lit("")).alias("url"))))
    firsts = pages.where("shared").groupBy("digest").agg(F.count("*").alias("copies"), first.alias("first")).where(
        "copies > 1 and first is not null").select("digest", "copies", F.col("first.page_id").alias("first_id"),
                                                   F.col("first.url").alias("first_url"))
    pages = join_by_common_key(pages.drop("shared"), stored(firsts, "first-captures"), "digest", "left").drop("copies")
    lines = stored(write_archives(pages, f"{folder}/archives"), "captures")
    files = write_index(lines, f"{folder}/index").collect()
    return lines, sorted((row["first"], row["path"]) for row in files), f"{folder}/archives"


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look each of them up again and describe what was read."""
    lines, index, archives = archive(read_table(spark, data_dir, "pages"))
    parts = F.split("line", " ")
    wanted = lines.select(parts[0].alias("key"), parts[1].alias("name"))
    return read_captures(wanted.repartitionByRange("key", "name").sortWithinPartitions("key", "name"), index, archives)
