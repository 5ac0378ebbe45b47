"""Web archives (WARC 1.1) as a Spark data source.

    register(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder)

Reading plans one task for about PARTITION_BYTES of files. A record's headers
are parsed first. Conditions on its type and other headers are checked there,
and the content of a record that fails them, or of all records if the schema
asked for has no payload, is skipped without being decoded.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from termwise.llm.storage import row_place

PARTITION_BYTES = 128 << 20
# Equal payloads from this size on are stored once.
LEAST_SHARED_BYTES = 100
# Columns of a record, with the header that holds each.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"file:/|/", path):
        return fs.LocalFileSystem(), re.sub(r"^(file:)?/+", "/", path)
    return fs.FileSystem.from_uri(path)


def record(values: dict) -> bytes:
    """One record. A null payload becomes a revisit's: its size is stated, its bytes are left out."""
    payload, size = values["payload"], values["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size if payload is None else len(payload)}\r\n\r\n"
    content = http.encode() + bytes(payload or b"")
    lines = [f"{header}: {re.sub(r'[\r\n]+', ' ', str(values[name]))}" for name, header in HEADERS.items() if values[name] is not None]
    if payload is None:
        lines.append(f"WARC-Profile: {_SAME_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + content + b"\r\n\r\n"


def _fields(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, with names in lower case, and the bytes that they take."""
    found, line, size = {}, stream.readline(), 0
    while line not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
        size += len(line)
        line = stream.readline()
    return found, size + len(line)


def records(stream: io.BufferedReader, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """Records whose columns have one of the wanted values; payload stays None where it isn't asked for."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields, _ = _fields(stream)
        rest = int(fields["content-length"])
        values = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
        if any(values[name] not in allowed for name, allowed in wanted.items()):
            _skip(stream, rest)
            continue
        stated = None
        if fields.get("content-type", "").startswith("application/http"):
            status = stream.readline()
            http, size = _fields(stream)
            rest, stated = rest - len(status) - size, http.get("content-length")
        # Only a revisit leaves out what its header states.
        values["payload"], values["payload_bytes"] = None, int(stated) if stated and values["record_type"] == "revisit" else rest
        if with_payload and values["record_type"] != "revisit":
            values["payload"] = stream.read(rest)
        else:
            _skip(stream, rest)
        yield values


def _skip(stream: io.BufferedReader, size: int) -> None:
    if stream.seekable():
        stream.seek(size, io.SEEK_CUR)
    else:
        while size > 0 and (passed := len(stream.read(min(size, 1 << 20)))):
            size -= passed


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.names, self.wanted = path, schema.names, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and lists of values on header columns."""
        for condition in filters:
            name = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            if name in HEADERS:
                allowed = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self.wanted[name] = self.wanted.get(name, allowed) & allowed
            else:
                yield condition

    def partitions(self) -> list[Files]:
        system, folder = _folder(self.path)
        found = [x for x in system.get_file_info(fs.FileSelector(folder, recursive=True))
                 if x.is_file and re.search(r"\.warc(\.gz)?$", x.path) and "/_" not in x.path[len(folder):]]
        parts, size = [Files([])], 0
        for info in sorted(found, key=lambda x: x.path):
            if size and size + info.size > PARTITION_BYTES:
                parts.append(Files([]))
                size = 0
            parts[-1].paths.append(info.path)
            size += info.size
        return parts

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = _folder(self.path)
        for path in partition.paths:
            opened = system.open_input_stream(path) if path.endswith(".gz") else system.open_input_file(path)
            with io.BufferedReader(opened, 1 << 20) as stream:
                for values in records(stream, self.wanted, "payload" in self.names):
                    yield tuple(values[name] for name in self.names)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceWriter):
    """Every task writes a file of its own. Readers see all of them at once, when the whole write has succeeded."""

    def __init__(self, path: str):
        self.path, self.staging = path, f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator) -> Written:
        system, folder = _folder(self.path)
        system.create_dir(f"{folder}/{self.staging}", recursive=True)
        name = f"{uuid.uuid4().hex}.warc"
        with system.open_output_stream(f"{folder}/{self.staging}/{name}") as out:
            for row in iterator:
                out.write(record(row.asDict()))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _folder(self.path)
        written = {message.path for message in messages if message}
        if not written:
            return
        for info in system.get_file_info(fs.FileSelector(f"{folder}/{self.staging}")):
            if info.base_name not in written:  # left by a task that was run again
                system.delete_file(info.path)
        system.move(f"{folder}/{self.staging}", f"{folder}/{self.staging.lstrip('_').replace('staging', 'written')}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with filter pushdown for Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _page_uri(name: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(name, F.lit("")), F.lit(">"))


def page_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Records of pages, in the columns that the format writes.

    Of equal payloads of LEAST_SHARED_BYTES or more, the page with the
    smallest id (nulls last, then the first row) is the response, and the
    others revisit it. Smaller ones are all responses. A null page is empty.
    """
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    rows = pages.select(row_place(pages).alias("row"), F.col(id_column).cast("string").alias("name"),
                        F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id")).alias("order"),
                        F.col(url_column).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    shared = F.col("payload_bytes") >= LEAST_SHARED_BYTES
    firsts = rows.where(shared).groupBy("payload_digest").agg(F.min(F.struct("order", "row", "name")).alias("first"))
    again = F.coalesce(shared & (F.col("first.row") != F.col("row")), F.lit(False))
    return rows.join(firsts, "payload_digest", "left").select(
        _page_uri(F.col("name")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.lit(date).alias("date"), F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
        F.when(again, _page_uri(F.col("first.name"))).alias("refers_to"), "payload_bytes", F.when(~again, F.col("payload")).alias("payload"))
