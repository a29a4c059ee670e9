"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans one partition per archive file.  A task reads a
record's headers first, tests them against the wanted record types and header
values, and decodes the payload only of records that pass, and only if the schema
asks for payloads.  ``df.write.format("warc")`` writes files of bounded size; a list
of finished files is published when the job commits, and readers follow that list,
so files of failed or repeated tasks are never read.

Paths can be of any store that Arrow's file systems reach.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from eventide.runtime import run_folder

SCHEMA = ("record_type string, record_id string, target_uri string, date string, payload_digest string, "
          "refers_to string, payload_bytes long, payload binary")
# Header behind each column that can be tested before the payload is read.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes of one archive before the next is begun, and of one batch on reading.
FILE_BYTES = 1_000_000_000
BATCH_BYTES = 8_000_000
FINISHED = "_finished-"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def record_bytes(row: dict) -> bytes:
    """One record.  Responses and revisits hold the HTTP headers, with the length
    of the whole payload; revisits leave the payload out."""
    payload = row["payload"] or b""
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    fields = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", row["date"]),
              ("WARC-Target-URI", row["target_uri"]), ("WARC-Payload-Digest", row["payload_digest"]),
              ("WARC-Refers-To", f"<{row['refers_to']}>" if row["refers_to"] is not None else None),
              ("WARC-Profile", PROFILE if revisit else None),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    # A line break inside a value would end the header.
    lines = [f"{name}: {' '.join(value.splitlines())}" for name, value in fields if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """Headers of the next record by lower-cased name; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:60]!r}")
    headers: dict[str, str] = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip().removeprefix("<").removesuffix(">") if value.strip().startswith("<") else value.strip()
    return headers


def _parse_block(stream: io.BufferedIOBase, length: int, http: bool, payload: bool) -> tuple[int, bytes | None, int]:
    """Payload length, the payload if wanted, and how many bytes were read."""
    if not http:
        return length, stream.read(length) if payload else None, length if payload else 0
    read, size = 0, None
    while read < length and (line := stream.readline(length - read)):
        read += len(line)
        if line.lower().startswith(b"content-length:"):
            size = int(line.split(b":")[1])
        if line in (b"\r\n", b"\n"):
            break
    size = length - read if size is None else size
    if not payload:
        return size, None, read
    return size, stream.read(length - read), length


class _File(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)


class WarcReader(DataSourceReader):
    """Reads archives; ``wanted`` maps columns to the values to keep."""

    def __init__(self, path: str, schema: StructType, wanted: dict[str, set]):
        self.path, self.names, self.wanted = path, schema.names, wanted
        self.schema = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string()))
                                 for f in schema])

    def partitions(self) -> list[InputPartition]:
        store, path = _open_store(self.path)
        files = store.get_file_info(fs.FileSelector(path, recursive=False, allow_not_found=True))
        lists = [f.path for f in files if f.base_name.startswith(FINISHED)]
        if lists:
            found = []
            for name in lists:
                with store.open_input_stream(name) as stream:
                    found += [f"{path}/{part}" for part in json.loads(stream.read())]
        else:
            found = [f.path for f in files if f.base_name.endswith((".warc", ".warc.gz")) and f.size]
        return [_File(name) for name in sorted(found)]

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:       # Spark's stand-in where there are no files
            return
        store, _ = _open_store(self.path)
        rows, held = [], 0
        with store.open_input_file(partition.value) as file:
            # Both kinds of stream are buffered and skip ahead with seek().
            stream = gzip.GzipFile(fileobj=file) if partition.value.endswith(".gz") else io.BufferedReader(file, 1 << 20)
            while headers := read_headers(stream):
                length, read = int(headers.get("content-length", 0)), 0
                if all(headers.get(HEADERS[c]) in values for c, values in self.wanted.items()):
                    row = {c: headers.get(h) for c, h in HEADERS.items()}
                    http = headers.get("content-type", "").startswith("application/http")
                    revisit = row["record_type"] == "revisit"
                    row["payload_bytes"], row["payload"], read = _parse_block(
                        stream, length, http, "payload" in self.names and not revisit)
                    rows.append([row[c] for c in self.names])
                    held += len(row["payload"] or b"") + 500
                stream.seek(length - read, io.SEEK_CUR)
                if held >= BATCH_BYTES:
                    yield self._batch(rows)
                    rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), self.schema, strict=True)],
                                          schema=self.schema)


class FilteringWarcReader(WarcReader):
    """Takes tests for equality on header columns from Spark's optimizer."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            name = test.attribute[0] if isinstance(test, EqualTo | In) and len(test.attribute) == 1 else None
            if name not in HEADERS:
                yield test
                continue
            values = {test.value} if isinstance(test, EqualTo) else set(test.value)
            self.wanted[name] = self.wanted.get(name, values) & values


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's rows to archives with names of their own."""

    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, path = _open_store(self.path)
        store.create_dir(path, recursive=True)
        files, out, size = [], None, 0
        for batch in iterator:
            for at in range(batch.num_rows):
                if out is None or size >= self.file_bytes:
                    if out is not None:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{path}/{files[-1]}", compression=None), 0
                # One member per record, so that any record can be cut out.
                member = gzip.compress(record_bytes({n: batch.column(n)[at].as_py() for n in batch.schema.names}), 1, mtime=0)
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        store, path = _open_store(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{FINISHED}{uuid.uuid4().hex}") as out:
            out.write(json.dumps([name for m in messages if m for name in m.files]).encode())


class WarcSource(DataSource):
    """Options: ``path``; on reading ``where.<column>`` with comma-separated values
    of a header column, and ``pushdown``; on writing ``fileBytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        wanted = {c: set(self.options[f"where.{c}"].split(",")) for c in HEADERS if f"where.{c}" in self.options}
        kind = FilteringWarcReader if self.options.get("pushdown") == "true" else WarcReader
        return kind(self.options["path"], schema, wanted)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"], int(self.options.get("fileBytes", FILE_BYTES)))


def register_warc(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session."""
    import eventide.llm.warc as module

    cloudpickle.register_pickle_by_value(module)     # planning processes don't see shipped packages
    spark.dataSource.register(module.WarcSource)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None, **where: str) -> DataFrame:
    """Records of the archives under ``path``.  Without ``payload`` in ``columns``
    payloads are skipped.  ``where`` keeps records with one of the comma-separated
    values in a header column; filters on the result are pushed down as well if
    the session allows it."""
    register_warc(spark)
    kinds = dict(part.rsplit(" ", 1) for part in SCHEMA.split(", "))
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns or kinds)
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled")
    return (spark.read.format("warc").schema(schema).option("pushdown", pushdown)
            .options(**{f"where.{c}": v for c, v in where.items()}).load(path))


def sha1_base32(data: Column) -> Column:
    """SHA-1 of binary data as 32 upper-case base-32 digits."""
    digits = F.sha1(data)
    # Ten hexadecimal digits are eight base-32 digits; conv() writes those as 0-9A-V.
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", page_id: str = "page_id",
                  url: str = "url", html: str = "html", least_bytes: int = 0) -> None:
    """Write one record per page.  Of pages with the same payload of at least
    ``least_bytes`` bytes, that with the smallest id is a response and the others
    are revisits that refer to it.  Null html is an empty payload; rows with a null
    id are responses without a number in their record id, repeated rows with the
    smallest id are all responses."""
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("target_uri"), payload.alias("payload"),
                        sha1_base32(payload).alias("digest"))
    firsts = (pages.select(F.col(page_id).alias("id"), payload.alias("payload")).where(F.length("payload") >= least_bytes)
              .groupBy(sha1_base32(F.col("payload")).alias("digest")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    again = (F.col("id") > F.col("first")) & (F.length("payload") >= least_bytes)
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    (rows.join(firsts, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), name("id").alias("record_id"), "target_uri",
        F.lit(date).alias("date"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(again, name("first")).alias("refers_to"), F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~F.coalesce(again, F.lit(False)), F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages under the shared folder and list what the archives hold."""
    path = run_folder(spark, "page_archive")
    register_warc(spark)
    archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_warc(spark, path).select(
        number("record_id").alias("page_id"), F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(sha1_base32(F.col("payload")), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))
