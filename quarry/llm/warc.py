"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans a partition for each group of archive files.
Predicates on the record's type and headers are pushed into the scan: a record's
headers are read first, and the payload of a record that no one asks for is
stepped over, neither read nor decoded. ``write.format("warc")`` writes
one archive for each partition.

Pages are stored as HTTP responses with gzip content encoding. A page with
the same payload as an earlier one is a revisit record: its HTTP headers, which
tell the size of the whole payload, and a reference to the response.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import StructType

from quarry.session import scratch_path

SCHEMA = "warc_type string, record_id string, date string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_HEADERS = {
    "warc_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; the same one that the cluster uses."""
    return fs.FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:/") else path)


@dataclass
class Archives(InputPartition):
    files: list[str]


@dataclass
class Written(WriterCommitMessage):
    file: str


class WarcSource(DataSource):
    """Options: ``path``, a folder of ``.warc`` files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    """Reads the columns of the given schema; leave ``payload`` out of it to
    step over all payloads."""

    def __init__(self, path: str, columns: Sequence[str]) -> None:
        self.path, self.columns, self.tests = path, list(columns), []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column in _HEADERS and isinstance(f, (EqualTo, EqualNullSafe)):
                self.tests.append((column, "in", (f.value,)))
            elif column in _HEADERS and isinstance(f, In):
                self.tests.append((column, "in", tuple(f.value)))
            elif column in _HEADERS and isinstance(f, StringStartsWith):
                self.tests.append((column, "starts", f.value))
            elif column in _HEADERS and isinstance(f, IsNotNull):
                self.tests.append((column, "known", None))
            else:
                yield f

    def wanted(self, record: dict[str, str | None]) -> bool:
        for column, kind, value in self.tests:
            own = record[column]
            if kind == "in" and own not in value or kind != "in" and own is None or kind == "starts" and not own.startswith(value):
                return False
        return True

    def partitions(self) -> list[Archives]:
        system, path = _open(self.path)
        files = sorted((f.path, f.size) for f in system.get_file_info(fs.FileSelector(path)) if f.path.endswith(".warc"))
        groups, size = [Archives([])], 0
        for name, own in files:
            if size and size + own > _PARTITION_BYTES:
                groups.append(Archives([]))
                size = 0
            groups[-1].files.append(name)
            size += own
        return groups

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        kind = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(c, kind.get(c, pa.string())) for c in self.columns])
        system, _ = _open(self.path)
        rows, size = [], 0
        for name in partition.files:
            with io.BufferedReader(system.open_input_file(name), 1 << 20) as file:
                for record in self.records(file):
                    rows.append(record)
                    size += len(record.get("payload") or b"") + 500
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, file: io.BufferedReader) -> Iterator[dict[str, object]]:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record at byte {file.tell() - len(line)}")
            headers = _read_headers(file)
            end = file.tell() + int(headers["content-length"])
            record: dict[str, object] = {c: headers.get(h) for c, h in _HEADERS.items()}
            if self.wanted(record):
                if record["warc_type"] in ("response", "revisit") and {"payload", "payload_bytes"} & set(self.columns):
                    file.readline()
                    http = _read_headers(file)
                    record["payload_bytes"] = int(http.get("x-payload-length", 0))
                    if "payload" in self.columns and record["warc_type"] == "response":
                        body = file.read(end - file.tell())
                        record["payload"] = gzip.decompress(body) if http.get("content-encoding") == "gzip" else body
                yield {c: record.get(c) for c in self.columns}
            file.seek(end)


def _read_headers(file: io.BufferedReader) -> dict[str, str]:
    out = {}
    while (line := file.readline().decode("utf-8", "replace").rstrip("\r\n")):
        name, _, value = line.partition(":")
        out[name.strip().lower()] = value.strip()
    return out


class WarcWriter(DataSourceArrowWriter):
    """Each task writes under a name of its own, which becomes the partition's
    once the archive is whole, so a task that runs again does no harm."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.job = uuid.uuid4().hex[:8]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = _open(self.path)
        system.create_dir(path, recursive=True)
        name = f"{path}/{self.job}-{TaskContext.get().partitionId():05d}.warc"
        attempt = f"{name}.{uuid.uuid4().hex[:8]}"
        with system.open_output_stream(attempt, buffer_size=1 << 20) as file:
            for batch in iterator:
                for row in batch.to_pylist():
                    file.write(_record(row))
        system.move(attempt, name)
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        """Archives already have their names."""

    def abort(self, messages: list[Written | None]) -> None:
        """Remove what this job has written."""
        system, _ = _open(self.path)
        for m in messages:
            if m is not None:
                system.delete_file(m.file)


def _line(text: object) -> str:
    """Header values hold no line breaks."""
    return " ".join(str(text).split())


def _record(row: dict[str, object]) -> bytes:
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Payload-Length: {row['payload_bytes']}\r\n"
    body = b""
    if payload is not None:
        body = gzip.compress(payload, 1, mtime=0)
        http += f"Content-Encoding: gzip\r\nContent-Length: {len(body)}\r\n"
    block = f"{http}\r\n".encode() + body
    names = {"warc_type": "WARC-Type", "record_id": "WARC-Record-ID", "date": "WARC-Date", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
    head = [f"{h}: {_line(row[c])}" for c, h in names.items() if row[c] is not None]
    if row["warc_type"] == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with filter pushdown."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, least: int = 100, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """A WARC row for each page (page_id, url, html), its payload the html in
    UTF-8; null is empty. Of pages with equal payloads of at least ``least``
    bytes, that with the smallest page_id is a response and the others revisit
    it. page_ids are expected to be unique; a null url gives no target."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    size = F.octet_length(payload).cast("long")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), size.alias("size")).where(F.col("size") >= least)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = digests.join(first, "digest").where("page_id <> first").select("page_id", "first")
    uri = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    return pages.join(revisits, "page_id", "left").select(
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("warc_type"),
        uri(F.col("page_id")).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        uri(F.col("first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("payload_digest"),
        size.alias("payload_bytes"),
        F.when(F.col("first").isNull(), payload).alias("payload"),
    )


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write pages to WARC archives in a folder on storage that all machines share."""
    register(pages.sparkSession)
    page_records(pages).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages' records back. Size and digest of a response are those of
    the payload as read; revisits are read without touching any payload."""
    register(spark)
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    full = spark.read.format("warc").load(path).where("warc_type = 'response'")
    slim = spark.read.format("warc").schema("warc_type string, record_id string, refers_to string, payload_digest string, payload_bytes long").load(path).where("warc_type = 'revisit'")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    full = full.select(page("record_id"), F.octet_length("payload").cast("long"), F.sha2("payload", 256), "warc_type", F.lit(None).cast("long"))
    slim = slim.select(page("record_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1), "warc_type", page("refers_to"))
    return full.toDF(*columns).unionByName(slim.toDF(*columns))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page of a folder of tables and read the archives back."""
    path = scratch_path(spark, "warc")
    archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return archived_pages(spark, path)
