"""WARC archives as a Spark data source, for reading and writing.

``spark.read.format("warc")`` plans one task per group of archive files. Filters on
the record type and on other header columns are taken over by the reader: it parses
a record's headers first and reads the payload only of records that pass them, and
of none if option ``payload`` is ``false``. Archives can be plain (unwanted payloads
are then skipped by seeking) or gzipped record by record.

Paths are opened by Arrow's file systems, which cover local and shared mounts, HDFS
and object stores, not by the executors' own disks.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerstream.llm.columns import durable

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
#: Columns that are WARC headers, and so can be filtered before a payload is read.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES_BYTES = 128 << 20
_BATCH_BYTES = 16 << 20


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@dataclass
class ArchiveFiles(InputPartition):
    """Files for one task."""

    names: list[str]


@dataclass
class WrittenFile(WriterCommitMessage):
    """What one task has written, still under a hidden name."""

    name: str


class WarcSource(DataSource):
    """The ``warc`` format. Options: ``path``, and ``payload`` (``true``) for reading."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: write with mode('append')")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    """Reads records by their headers first."""

    def __init__(self, path: str, schema: StructType, payload: bool):
        self.path, self.schema, self.payload = path, to_arrow_schema(schema), payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        """Take over ``=`` and ``in`` on header columns; Spark evaluates the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[ArchiveFiles]:
        store, folder = _open_folder(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(folder, recursive=True))
                 if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._"]
        groups, room = [], 0
        for f in sorted(files, key=lambda f: f.path):
            if f.size > room or not groups:
                groups.append(ArchiveFiles([]))
                room = FILES_BYTES
            groups[-1].names.append(f.path)
            room -= f.size
        return groups or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        store, _ = _open_folder(self.path)
        rows, held = [], 0
        batch = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), self.schema, strict=True)], schema=self.schema)
        for name in partition.names:
            with store.open_input_file(name) as raw:
                stream = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw
                for row in self._records(stream):
                    rows.append(row)
                    held += len(row[-1] or b"") + 500
                    if held >= _BATCH_BYTES:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()

    def _records(self, stream) -> Iterator[tuple]:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            headers = _headers(stream)
            length = int(headers["content-length"])
            values = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
            if any(values[c] not in wanted for c, wanted in self.wanted.items()):
                stream.seek(length, 1)
                continue
            payload_length, read = length, 0
            if headers.get("content-type", "").startswith("application/http"):
                start = stream.tell()
                stream.readline()
                payload_length = int(_headers(stream).get("content-length", 0))
                read = stream.tell() - start
            payload = None
            if self.payload and values["record_type"] != "revisit":
                payload = stream.read(length - read)
            else:
                stream.seek(length - read, 1)
            yield *values.values(), payload_length, payload


def _headers(stream) -> dict[str, str]:
    """Header lines up to an empty one, by lower-case name."""
    out = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


class WarcWriter(DataSourceArrowWriter):
    """Writes one gzipped archive per task; they appear when the whole job has succeeded."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = _open_folder(self.path)
        store.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/_{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(gzip.compress(_record(row), compresslevel=3))
        return WrittenFile(name)

    def commit(self, messages) -> None:
        store, folder = _open_folder(self.path)
        for m in filter(None, messages):
            store.move(f"{folder}/_{m.name}", f"{folder}/{m.name}")

    def abort(self, messages) -> None:
        store, folder = _open_folder(self.path)
        for m in filter(None, messages):
            store.delete_file(f"{folder}/_{m.name}")


def _record(row: dict) -> bytes:
    """One WARC record with its payload as an HTTP response; a revisit keeps the HTTP headers alone."""
    revisit = row["record_type"] == "revisit"
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_length']}\r\n\r\n").encode()
    block = http if revisit else http + (row["payload"] or b"")
    one_line = lambda v: " ".join(str(v).split())
    lines = [f"{h}: {one_line(row[c])}" for c, h in HEADERS.items() if row[c] is not None]
    lines += [f"WARC-Profile: {SAME_PAYLOAD}"] * revisit
    lines += [f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``; turns filter pushdown for Python sources on."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_pages(pages: DataFrame, path: str, least_bytes: int = 100) -> None:
    """Archive every row of ``pages`` (page_id, url, html) under ``path``; a null html is an empty payload.

    Of records with equal payloads of at least ``least_bytes`` the one with the least
    page_id is a response and the others revisit it; shorter ones are all responses.
    Rows without a page_id are archived without a record id, repeated rows as often as
    they occur, and an empty table gives archives without records.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_length"),
                          F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("payload_digest"))
    often = durable(hashed.where(F.col("payload_length") >= least_bytes).groupBy("payload_digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    revisit = F.col("first") < F.col("page_id")
    records = hashed.join(often, "payload_digest", "left").select(
        name(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, name(F.col("first"))).alias("refers_to"),
        "payload_digest", "payload_length", F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"))
    pages.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of archives by ``write_pages``.

    Length and digest of a response are taken from its payload, those of a revisit
    from its headers.
    """
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
