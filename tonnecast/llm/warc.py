"""A Spark data source for WARC archives of web pages.

``spark.dataSource.register(WarcSource)`` makes ``format("warc")`` available for
reading and writing. Files are partitions. Conditions on ``record_type`` and
other headers are applied to a record's headers before its payload is touched;
payloads are stored compressed (HTTP content encoding), so skipping one is a
seek. Files are reached through Arrow's file systems (local, HDFS, S3, ...).
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to"}
#: Each finished write adds a file of this prefix that lists its archives.
MANIFEST = "_written-"
ROWS_PER_BATCH = 500
BYTES_PER_BATCH = 16_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISIT_BYTES = 1000


def _one_line(value: str) -> str:
    """A header value without line breaks."""
    return " ".join(value.split())


def record_bytes(row: dict) -> bytes:
    """One archive record. A revisit has the HTTP headers of its page but no payload."""
    revisit = row["record_type"] == "revisit"
    payload = gzip.compress(row["payload"] or b"", 1, mtime=0) if not revisit else b""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n"
            f"X-Decoded-Length: {row['payload_bytes']}\r\n\r\n").encode()
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    headers = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"),
               ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", row["target_uri"]),
               ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
               ("WARC-Refers-To", f"<{row['refers_to']}>" if revisit else None),
               ("WARC-Profile", SAME_PAYLOAD if revisit else None), ("Content-Length", str(len(http) + len(payload)))]
    head = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in headers if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def _read_headers(file) -> dict[str, str]:
    """Header lines up to an empty one, by lower-case name."""
    headers = {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def read_records(file, conditions: dict[str, set], payloads: bool = True) -> Iterator[dict]:
    """The records of an open archive whose headers meet the conditions (column: allowed values)."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = _read_headers(file)
        end = file.tell() + int(headers["content-length"])
        row = {name: headers[header].strip("<>") if header in headers else None for name, header in HEADERS.items()}
        if all(row[name] in allowed for name, allowed in conditions.items()):
            http = _read_headers(file) if headers.get("content-type", "").startswith("application/http") else {}
            digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
            row["payload_digest"] = base64.b32decode(digest).hex() if len(digest) == 32 else digest or None
            row["payload"] = None
            length = end - file.tell()
            if payloads and row["record_type"] != "revisit":
                body = file.read(length)
                row["payload"] = gzip.decompress(body) if http.get("content-encoding") == "gzip" else body
                length = len(row["payload"])
            row["payload_bytes"] = int(http.get("x-decoded-length", length))
            yield row
        file.seek(end)


class ArchiveFile(InputPartition):
    """One archive."""

    def __init__(self, path: str):
        super().__init__(path)


class WarcReader(DataSourceReader):
    """Plans a partition per file; takes over equality conditions on header columns."""

    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.conditions: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            allowed = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if allowed is not None and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                known = self.conditions.get(f.attribute[0], allowed)
                self.conditions[f.attribute[0]] = known & allowed
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        manifests = [m for m in found if m.is_file and m.base_name.startswith(MANIFEST)]
        folders = {m.path.rpartition("/")[0] for m in manifests}
        written = {f"{m.path.rpartition('/')[0]}/{name}" for m in manifests
                   for name in files.open_input_stream(m.path).read().decode().split()}
        return [ArchiveFile(f.path) for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))
                and (f.path in written or f.path.rpartition("/")[0] not in folders)]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([(name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
                           + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0
        if partition is None:
            return
        with files.open_input_file(partition.value) as raw:
            file = gzip.open(raw) if partition.value.endswith(".gz") else io.BufferedReader(raw, 1 << 18)
            for row in read_records(file, self.conditions, self.payloads):
                rows.append(row)
                size += len(row["payload"] or b"")
                if len(rows) == ROWS_PER_BATCH or size >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes an archive per task, beside those of earlier writes. Readers see only files that a finished write lists."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(record_bytes(row))
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{MANIFEST}{uuid.uuid4().hex}", compression=None) as out:
            out.write("\n".join(m.name for m in messages if m).encode())


class WarcSource(DataSource):
    """``path`` is the folder; ``payloads`` set to ``false`` reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def _path(self) -> str:
        path = self.options["path"]
        return path if ":" in path.partition("/")[0] else f"file://{path}"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self._path(), self.options.get("payloads", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self._path())


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Records for an archive of pages: of equal payloads only one is stored.

    Of pages with the same payload of at least 1000 bytes, the one with the
    largest id is a response and the others refer to it as revisits. Null
    payloads and addresses are empty. Ids should be unique; a page without one
    is always a response, with the record id ``page:``. Other columns are ignored.
    """
    record_id = lambda column: F.concat(F.lit("page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("target_uri"),
                        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    content = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("id", F.sha2("payload", 256).alias("content"))
    stored = content.groupBy("content").agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("size")).where("size > 1")
    revisits = content.join(stored, "content").where("id != stored").select("id", "stored")
    refers_to = F.when(F.col("stored").isNotNull(), record_id("stored"))
    return rows.join(revisits, "id", "left").select(
        record_id("id").alias("record_id"), F.when(refers_to.isNull(), "response").otherwise("revisit").alias("record_type"),
        "target_uri", refers_to.alias("refers_to"), F.sha1("payload").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(refers_to.isNull(), F.col("payload")).alias("payload"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Add records to the archives in ``folder``, a new one per task."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``folder``. Conditions on header columns are applied while reading.

    For that, this turns on the session's filter pushdown to Python data sources.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(folder)
