"""Web archives with a two-level capture index.

Pages are written as WARC records into archive files. A payload that occurs
several times is stored once, and the other captures are revisit records that
name it. An indexing pass over the archives notes where each record lies.

The index has two levels. Its entries are sorted by a key that starts with the
reversed host name, so that the captures of a site and its subdomains lie
together, and are packed into compressed blocks. A sparse directory has the first
key of each block. A look-up searches the directory by bisection, unpacks one
block, bisects it, and reads only the record's bytes from the archive.

Records are not compressed, so a byte range is a whole record.
"""

from __future__ import annotations

import bisect
import io
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.llm.staging import staged, text_session
from carewatch.session import fresh_subdir

#: Records in one archive file and entries in one index block.
FILE_RECORDS = 4000
BLOCK_ENTRIES = 1000
#: Archive files that one task reads captures from, on average.
TASK_FILES = 4
#: Payloads are handed on in batches of this many records.
PAYLOAD_ROWS = 64
#: Bytes fetched at a time when an archive file is indexed.
FETCH_BYTES = 4 << 20
_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HEADER = re.compile(rb"^([A-Za-z-]+): *(.*?)\r?$", re.M)


def surt_key(url: str | None) -> str:
    """Sort key of an address: host labels reversed, then path and query, without scheme, port 80/443 or ``www``."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return (url or "").strip().lower()
    place = ",".join(reversed(host.split("."))) + (f":{port}" if port and port not in (80, 443) else "")
    return f"{place}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def base32_sha1(data: Column) -> Column:
    """SHA-1 of bytes in upper-case base 32, from built-in functions: 5 hex digits make 4 of base 32."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def new_archive(spark: SparkSession) -> str:
    """A fresh folder for an archive on the shared storage."""
    return fresh_subdir(spark, "web-archive")


def _records(pages: DataFrame, date: str) -> DataFrame:
    """One WARC record a page as text, without its final blank lines."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    digest = base32_sha1(payload.cast("binary"))
    pages = pages.select("page_id", "url", "html", digest.alias("digest"))
    # Only payloads that repeat need a reference, so this table is as small as the data allow.
    shared = staged(pages.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                    .where("copies > 1").select(F.col("digest").alias("shared_digest"), "original"), "shared-payloads")
    pages = pages.join(shared, F.col("digest") == F.col("shared_digest"), "left")
    revisit = F.coalesce(F.col("page_id") < F.col("original"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit(_END))
    block = F.concat(http, F.when(revisit, "").otherwise(payload))
    # Line ends inside an address would break the header.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    reference = F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                               "WARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">\r\n"))
    return pages.select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\n"), F.when(revisit, reference).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_END), block).alias("value"))


def _fields(lines: bytes) -> dict[str, str]:
    return {name.decode().lower(): value.decode() for name, value in _HEADER.findall(lines)}


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers, HTTP headers and payload of one record."""
    head, http, payload = record.split(b"\r\n\r\n", 2)
    return _fields(head), _fields(http), payload


def scan_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], int, int]]:
    """Headers, offset and length of every record in an archive file. What follows the headers is skipped."""
    offset = 0
    while True:
        head = b""
        while (line := archive.readline()).strip():
            head += line
        if not head:
            return
        fields = _fields(head)
        length = len(head) + len(line) + int(fields["content-length"])
        yield fields, offset, length
        offset += length + len(_END)
        archive.seek(offset)


def _uri(path: str) -> str:
    """Spark writes local addresses with one slash, Arrow expects three."""
    return re.sub(r"^(file:)?/+", "file:///", path)


def _opens(path: str) -> bool:
    """Whether Arrow can open files of this store."""
    try:
        fs.FileSystem.from_uri(_uri(path))
    except (pa.ArrowException, OSError):
        return False
    return True


def _number(text: str | None) -> int | None:
    digits = re.search(r"-?\d+", text or "")
    return int(digits[0]) if digits else None


def index_entries(archives: DataFrame) -> DataFrame:
    """``key``, ``date``, ``page_id``, ``file``, ``offset`` and ``length`` of every record in archive files.

    ``archives`` has the files' ``path``, and their ``content`` if tasks cannot open them.
    """
    def opened(batch: pa.RecordBatch) -> Iterator[tuple[str, BinaryIO]]:
        for row, name in enumerate(batch.column(0).to_pylist()):
            if batch.num_columns > 1:
                yield name, io.BytesIO(batch.column(1)[row].as_py())
            else:
                store, path = fs.FileSystem.from_uri(_uri(name))
                with store.open_input_file(path) as source:
                    yield name, io.BufferedReader(source, FETCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, archive in opened(batch):
                rows = [(surt_key(head.get("warc-target-uri")), head["warc-date"], _number(head["warc-record-id"]),
                         name, offset, length) for head, offset, length in scan_records(archive)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], kinds)

    kinds = pa.schema([("key", pa.string()), ("date", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                       ("offset", pa.int64()), ("length", pa.int64())])
    text_session(archives.sparkSession)
    return archives.mapInArrow(
        run, "key string, date string, page_id long, file string, offset long, length long")


def _blocks(entries: DataFrame, block_entries: int) -> DataFrame:
    """Pack sorted entries into compressed blocks: ``first_key``, ``last_key``, ``entries``, ``packed``."""
    names = ["key", "date", "page_id", "file", "offset", "length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []
        for batch in batches:
            rows += zip(*[batch.column(n).to_pylist() for n in names])
            full = len(rows) - len(rows) % block_entries
            for i in range(0, full, block_entries):
                yield block(rows[i:i + block_entries])
            rows = rows[full:]
        if rows:
            yield block(rows)

    def block(rows: list) -> pa.RecordBatch:
        lines = "\n".join(json.dumps(row, ensure_ascii=False) for row in rows)
        return pa.RecordBatch.from_pydict({"first_key": [rows[0][0]], "last_key": [rows[-1][0]], "entries": [len(rows)],
                                           "packed": [zlib.compress(lines.encode())]})

    # Page ids part the captures of one address, so a busy site spreads over several ranges.
    order = ["key", "date", "page_id", "file", "offset"]
    return (entries.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(run, "first_key string, last_key string, entries long, packed binary"))


def _unpacked(packed: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(packed).decode().split("\n")]


@dataclass
class Archive:
    """An archive folder: ``records`` has the WARC files, ``index`` the blocks."""

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """``path`` of every archive file, with its ``content`` where tasks cannot open the store themselves."""
        found = self.spark.read.format("binaryFile").load(f"{self.path}/records")
        return found.select("path") if _opens(self.path) else found.select("path", "content")

    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/index")

    def captures(self, with_payload: bool = False) -> DataFrame:
        """Every capture, read from the byte range that the index gives for it.

        Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of
        the full payload), ``record_type``, ``refers_to`` and, on demand, ``payload``
        (null for revisits).

        Tasks read the ranges themselves where Arrow knows the store. In other
        stores Spark reads the archive files, and the ranges are cut from them.
        """
        text_session(self.spark)

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed in batch.column(0):
                    rows = _unpacked(packed.as_py())
                    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows]) for i in (3, 4, 5)],
                                                     ["file", "offset", "length"])

        # Ranges are tiny next to the records, so the number of tasks follows the files, not the size of this shuffle.
        tasks = max(1, -(-self.files().select("path").count() // TASK_FILES))
        wanted = (self.index().select("packed").mapInArrow(ranges, "file string, offset long, length long")
                  .repartition(tasks, "file").groupBy("file").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("ranges")))
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
        if with_payload:
            names, kinds, schema = [*names, "payload"], [*kinds, pa.binary()], schema + ", payload binary"

        def parsed(records: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
            rows = (_capture(record)[:len(names)] for record in records)
            while some := list(islice(rows, PAYLOAD_ROWS if with_payload else None)):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file, places in zip(*map(pa.Array.to_pylist, batch.columns)):
                    store, path = fs.FileSystem.from_uri(_uri(file))
                    with store.open_input_file(path) as source:
                        yield from parsed(source.read_at(p["length"], p["offset"]) for p in places)

        def cut_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content, places in zip(*batch.columns):
                    data = memoryview(content.as_buffer())
                    yield from parsed(bytes(data[p["offset"]:p["offset"] + p["length"]]) for p in places.as_py())

        if _opens(self.path):
            return wanted.mapInArrow(read_ranges, schema)
        files = self.files().join(wanted, F.col("path") == F.col("file"))
        return files.select("content", "ranges").mapInArrow(cut_ranges, schema)

    def lookup(self, url: str) -> list[dict]:
        """All captures of one address, oldest first, with payloads; revisits have none."""
        key = surt_key(url)
        directory = [tuple(r) for r in self.index().select("first_key", "last_key").orderBy("first_key").collect()]
        last = bisect.bisect_right([first for first, _ in directory], key)
        found = []
        touched = sorted({first for first, end in directory[:last] if end >= key})
        for row in self.index().where(F.col("first_key").isin(touched) & (F.col("last_key") >= key)).collect():
            rows = _unpacked(row["packed"])
            at = bisect.bisect_left(rows, key, key=lambda r: r[0])
            while at < len(rows) and rows[at][0] == key:
                found.append(rows[at])
                at += 1
        names = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
        return [dict(zip(names, _capture(self._read(file, offset, length))))
                for _, _, _, file, offset, length in sorted(found, key=lambda r: (r[1], r[2] or 0))]

    def _read(self, file: str, offset: int, length: int) -> bytes:
        """A byte range of a file in any store that Spark can reach."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(file)
        stream = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()


def _capture(record: bytes) -> tuple:
    head, http, payload = parse_record(record)
    revisit = head["warc-type"] == "revisit"
    return (_number(head["warc-record-id"]), head["warc-target-uri"], int(http["content-length"]),
            head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"],
            _number(head.get("warc-refers-to")), None if revisit else payload)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  file_records: int = FILE_RECORDS, block_entries: int = BLOCK_ENTRIES) -> Archive:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new archive folder and index it.

    Of captures with equal payloads the one with the largest id is the response,
    the others revisit it. Null markup is an empty payload. A page with a
    null id is a response of its own. Rows that share the largest id are all
    responses. The pages carry no capture time, so all records bear ``date``.
    """
    # A record is a line of text whose line end is the blank lines that close a record.
    (_records(pages, date).write.option("lineSep", _END).option("maxRecordsPerFile", file_records)
     .text(f"{path}/records"))
    archive = Archive(pages.sparkSession, path)
    entries = staged(index_entries(archive.files()), "index-entries")
    _blocks(entries, block_entries).write.parquet(f"{path}/index")
    return archive
