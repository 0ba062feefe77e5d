"""Web archives (WARC 1.1) as a Spark data source.

``spark.read.format("warc").load(folder)`` gives one row per record.  The payload
of an HTTP message is its body, that of any other record the whole block.  Files
are planned into partitions of similar size.  Predicates on the record type
and the other header columns are pushed down: the reader inflates a record's
headers first and skips the rest of the record unless the headers match.
``df.write.format("warc").mode("append").save(folder)`` writes gzip archives with one
member per record; each member carries its own length, so skipping needs no inflating."""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

from epiflow.llm.files import file_system, listed

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
ARROW_SCHEMA = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
                          ("refers_to", pa.string()), ("payload_digest", pa.string()),
                          ("payload_length", pa.int64()), ("payload", pa.binary())])
HEADER_OF = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
             "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
HEAD_BYTES = 4096
# gzip header with an extra field "sl": compressed length of the whole member
MEMBER_HEAD = struct.Struct("<4sIBBH2sHI")


def gzip_member(content: bytes) -> bytes:
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(content) + deflate.flush()
    tail = struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)
    size = MEMBER_HEAD.size + len(body) + len(tail)
    return MEMBER_HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 8, b"sl", 4, size) + body + tail


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the length of the payload it stands for
    in its HTTP headers and leaves the payload out."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", row["record_id"]),
               ("WARC-Target-URI", row["target_uri"]), ("WARC-Date", date),
               ("WARC-Payload-Digest", row["payload_digest"]), ("WARC-Refers-To", row["refers_to"]),
               ("WARC-Profile", PROFILE if revisit else None),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = [f"{k}: {' '.join(v.split())}\r\n" for k, v in headers if v is not None]
    return ("WARC/1.1\r\n" + "".join(lines) + "\r\n").encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


class _Records:
    """Walks one archive file record by record, headers first."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        self.file = system.open_input_file(inner)
        self.size = self.file.size()

    def _bytes(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(min(size, self.size - at))

    def __iter__(self) -> Iterator[tuple[dict[str, str], callable]]:
        """Parsed headers, and a function that returns the record's block."""
        at = 0
        while at < self.size:
            start = self._bytes(at, HEAD_BYTES)
            if start[:2] == b"\x1f\x8b":
                at = yield from self._zipped(at, start)
            elif start.strip():
                at = yield from self._plain(at, start)
            else:
                return

    def _plain(self, at: int, start: bytes):
        while b"\r\n\r\n" not in start and at + len(start) < self.size:
            start = self._bytes(at, 2 * len(start))
        headers, length = parsed(start)
        begin = at + length
        size = int(headers.get("content-length", 0))
        yield headers, lambda: self._bytes(begin, size)
        return begin + size + 4

    def _zipped(self, at: int, start: bytes):
        inflate = zlib.decompressobj(31)
        end = at + len(start)
        text = inflate.decompress(start, HEAD_BYTES)

        def more(limit: int = 0) -> bytes:
            nonlocal end
            data = inflate.unconsumed_tail
            if not data and not inflate.eof:
                data = self._bytes(end, 1 << 18)
                end += len(data)
                if not data:
                    raise EOFError("the archive ends inside a record")
            return inflate.decompress(data, limit)

        while b"\r\n\r\n" not in text and not inflate.eof:
            text += more(HEAD_BYTES)
        headers, length = parsed(text)
        size = int(headers.get("content-length", 0))

        def block() -> bytes:
            parts, have = [text[length:]], len(text) - length
            while have < size and not inflate.eof:
                parts.append(more())
                have += len(parts[-1])
            return b"".join(parts)[:size]

        yield headers, block
        if start[3] == 4 and start[12:14] == b"sl":
            return at + MEMBER_HEAD.unpack(start[:MEMBER_HEAD.size])[-1]
        while not inflate.eof:
            more(1 << 20)
        return end - len(inflate.unused_data)


def parsed(text: bytes) -> tuple[dict[str, str], int]:
    """Headers by lower-case name, and the length of the header block."""
    head, found, _ = text.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, len(head) + len(found)


def is_http(headers: dict[str, str]) -> bool:
    """Whether a record's block is an HTTP message, with headers of its own."""
    return headers.get("content-type", "").partition(";")[0].strip().lower() == "application/http"


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() != "false"
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            known = getattr(f, "attribute", ("",))[0] in HEADER_OF
            if known and isinstance(f, EqualTo):
                self.wanted.append(("in", f.attribute[0], (f.value,)))
            elif known and isinstance(f, In):
                self.wanted.append(("in", f.attribute[0], tuple(f.value)))
            elif known and isinstance(f, StringStartsWith):
                self.wanted.append(("starts", f.attribute[0], (f.value,)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        bins, room = [], 0
        for path, size in listed(self.path, (".warc", ".warc.gz")):
            if not bins or size > room:
                bins.append([])
                room = PARTITION_BYTES
            bins[-1].append(path)
            room -= size
        return [InputPartition(paths) for paths in bins] or [InputPartition([])]

    def matches(self, headers: dict[str, str]) -> bool:
        for kind, column, values in self.wanted:
            value = headers.get(HEADER_OF[column])
            if value is None or not (value in values if kind == "in" else value.startswith(values)):
                return False
        return True

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        scheme = self.path.partition("://")[0] + "://" if "://" in self.path and not self.path.startswith("file:") else ""
        rows, held = [], 0
        for path in partition.value:
            for headers, block in _Records(scheme + path):
                if not self.matches(headers):
                    continue
                http, payload, length = {}, None, None
                if self.payloads or headers.get("warc-type") == "revisit":
                    data = block()
                    http, start = parsed(data) if is_http(headers) else ({}, 0)
                    payload = data[start:] if headers.get("warc-type") != "revisit" else None
                    length = len(payload) if payload is not None else int(http.get("content-length", 0))
                rows.append({**{c: headers.get(h) for c, h in HEADER_OF.items()},
                             "payload_length": length, "payload": payload})
                held += 500 + len(payload or b"")
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)


class _Written(WriterCommitMessage):
    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceArrowWriter):
    """Tasks write hidden files; only the commit of the whole job makes them
    visible, so failed and repeated tasks leave nothing behind in a read."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.date = options.get("date", "1970-01-01T00:00:00Z")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, root = file_system(self.path)
        system.create_dir(root, recursive=True)
        names, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > FILE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{root}/_{names[-1]}", compression=None), 0
                member = gzip_member(record_bytes(row, self.date))
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
        return _Written(names)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, root = file_system(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, root = file_system(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.delete_file(f"{root}/_{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; use mode('append')")
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make format "warc" known to a session and let Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def base32_digest(sha1_hex: Column) -> Column:
    """A SHA-1 in hexadecimal as upper-case base32: five hexadecimal digits make four characters."""
    parts = [F.lpad(F.conv(F.substring(sha1_hex, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def deduplicated_records(pages: DataFrame, salts: int = 8) -> DataFrame:
    """Pages as WARC records: of equal payloads, the one with the largest
    page_id is a response and the others revisit it.

    Null html counts as an empty payload.  A repeated row of the largest
    page_id is a response too.  The small table of digests is spread over
    ``salts`` copies, so a payload that many pages share fills no single task."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    marked = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    newest = (marked.groupBy("sha1").agg(F.max("page_id").alias("newest"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    joined = marked.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(salts)).cast("int")).join(newest, ["sha1", "salt"])
    first = F.col("page_id").eqNullSafe(F.col("newest"))
    return joined.select(
        F.when(first, "response").otherwise("revisit").alias("record_type"), _record_id(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"), F.when(~first, _record_id(F.col("newest"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32_digest(F.col("sha1"))).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(first, F.col("payload")).alias("payload"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page records below ``folder``: lengths and digests of responses come from
    the payloads read, those of revisits from their headers."""
    register(spark)
    read = spark.read.format("warc").load(folder).where(F.col("record_type").isin("response", "revisit"))
    return read.select(
        _page_id(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_length")).alias("payload_bytes"),
        F.coalesce(base32_digest(F.sha1("payload")), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", _page_id(F.col("refers_to")).alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as archives below ``folder`` and read their records back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    as found in the archives; lengths and digests of responses are taken from
    the payloads read.  An empty table gives an empty result."""
    spark = pages.sparkSession
    register(spark)
    deduplicated_records(pages).write.format("warc").mode("append").save(folder)
    return read_pages(spark, folder)
