"""Web archives: WARC files written by tasks and read back in ranges, with every record boundary proven.

Writing stores a payload once. Of equal payloads the record with the smallest
page_id is the response, and the others are revisits that refer to it. Each
record is a gzip member of its own, as archives are commonly shared.

Reading splits files into ranges. A range may begin anywhere, and what looks
like the start of a record may lie inside another's payload. So every task lists the
candidates in its range with the offset where each one's chain of records
leaves the range. Following these pointers from the start of the file, in steps that double,
reaches exactly the true first record of each range, and the records are read from there. A
damaged file gives the records before the damage.

A NULL payload is empty. Records with the same page_id and payload are all
responses or all revisits. A NULL page_id is never referred to. An empty table gives an empty archive.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm import shared

GZIP, PLAIN = b"\x1f\x8b\x08", b"WARC/1."
MOST_TASKS = 100_000
RECORD_ID = re.compile(rb"<urn:page:(-?\d*)>")
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def opened(uri: str) -> tuple[FileSystem, str]:
    """The store that holds ``uri``, and the path there."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has the HTTP headers but not the payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {name(refers_to)}"]
    head += [f"WARC-Payload-Digest: sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple | None:
    """The fields of RECORD from one record's bytes; None if it isn't one written by ``record``."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
    ids = [RECORD_ID.fullmatch(fields.get(name, b"")) for name in (b"WARC-Record-ID", b"WARC-Refers-To")]
    if not ids[0]:
        return None
    page_id, refers_to = (int(m[1]) if m and m[1] else None for m in ids)
    http, _, payload = block[:int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    kind, url = fields[b"WARC-Type"].decode(), fields.get(b"WARC-Target-URI")
    if kind == "revisit":
        size, payload = int(re.search(rb"Content-Length: (\d+)", http)[1]), None
        digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
    else:
        size, digest = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
    return page_id, url and url.decode(), kind, refers_to, size, digest, payload


def write(pages: DataFrame, path: str, payload: str = "html", least_bytes: int = 0, compress: bool = True) -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url and ``payload``) to archives in the folder ``path``.

    Returns the files written: file and size. Equal payloads of under ``least_bytes`` are all stored.
    """
    spark, date = pages.sparkSession, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, folder = opened(path)
    store.create_dir(folder)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An attempt has files of its own; only those of attempts that succeed are returned.
        name, out = f"{path}/{uuid.uuid4().hex}.warc{'.gz' if compress else ''}", None
        for batch in shared.slices(batches, "payload"):
            if out is None:
                own, place = opened(name)
                out = own.open_output_stream(place, compression=None)
            for row in batch.to_pylist():
                data = record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)
                if compress:
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    data = packer.compress(data) + packer.flush()
                out.write(data)
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size])], names=["file", "size"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    equal = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    # Stored as a table, whose size lets Spark send it to all tasks while it is small.
    equal.write.parquet(index := shared.new_folder(spark, "equal-payloads"))
    rows = rows.join(spark.read.parquet(index), "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))
    return shared.checkpointed(rows.mapInArrow(save, "file string, size long"))


class Archive:
    """Records of one file by offset."""

    def __init__(self, file: str):
        store, path = opened(file)
        self.input = store.open_input_file(path)
        self.size = self.input.size()

    def record_at(self, offset: int) -> tuple[bytes, int] | None:
        """The record that begins at ``offset`` and where the next one would; None if there is none."""
        self.input.seek(offset)
        data = self.input.read(65_536)
        if data.startswith(GZIP):
            unpacker, parts, taken = zlib.decompressobj(31), [], 0
            try:
                while data and not unpacker.eof:
                    parts.append(unpacker.decompress(data))
                    taken += len(data)
                    if len(parts) == 1 and not parts[0].startswith(PLAIN[:len(parts[0])]):
                        return None
                    data = b"" if unpacker.eof else self.input.read(1 << 20)
            except zlib.error:
                return None
            return (b"".join(parts), offset + taken - len(unpacker.unused_data)) if unpacker.eof else None
        if not data.startswith(PLAIN):
            return None
        while (head := data.find(b"\r\n\r\n") + 4) < 4:
            more = self.input.read(1 << 20)
            if not more or not all(b":" in line for line in data.split(b"\r\n")[1:-1]):
                return None
            data += more
        length = re.search(rb"\r\nContent-Length: (\d+)\r\n", data[:head])
        if not length:
            return None
        size = head + int(length[1]) + 4
        if len(data) < size <= self.size - offset:
            data += self.input.read(size - len(data))
        return (data[:size], offset + size) if data[size - 4:size] == b"\r\n\r\n" else None

    def candidates(self, start: int, end: int) -> list[int]:
        """Offsets in the range where a record may begin."""
        self.input.seek(start)
        data = self.input.read(end - start + len(PLAIN) - 1)
        return [start + m.start() for m in re.finditer(b"|".join(map(re.escape, (GZIP, PLAIN))), data)
                if start + m.start() < end]


def chains(ranges: DataFrame) -> DataFrame:
    """For each candidate of each range, where the chain of records from it leaves the range."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                archive, leaves = Archive(row["file"]), {}
                end = min(row["end"], archive.size)
                for at in reversed(archive.candidates(row["start"], end)):
                    if found := archive.record_at(at):
                        leaves[at] = found[1] if found[1] >= end else leaves.get(found[1])
                own = [(row["file"], at, to) for at, to in leaves.items() if to is not None]
                if own:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*own))), names=["file", "at", "next"])

    return ranges.mapInArrow(follow, "file string, at long, next long")


def reachable(files: DataFrame, pointers: DataFrame) -> DataFrame:
    """The start of each file, and the offsets that pointers (file, at, next) lead to from there."""
    pointers = shared.checkpointed(pointers)
    reached, n = files.select("file", F.lit(0).cast("long").alias("at")), 0
    while (now := reached.count()) > n:
        n = now
        step = reached.join(pointers, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = shared.checkpointed(reached.union(step).distinct())
        then = pointers.select("file", F.col("at").alias("next"), F.col("next").alias("then"))
        pointers = shared.checkpointed(pointers.join(then, ["file", "next"]).select("file", "at", F.col("then").alias("next")))
    return reached


def read(spark: SparkSession, files: DataFrame, range_bytes: int = 64 << 20) -> DataFrame:
    """The records of ``files`` (file, size), with the payload's size and digest taken from the payload where there is one."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.where("size > 0").select("file", starts.alias("start")).withColumn("end", F.col("start") + range_bytes)
    # With an explicit number of tasks, as Spark would read these small rows, and so all archives, in one.
    size = files.agg(F.sum("size")).first()[0] or 0
    tasks = min(max(4 * spark.sparkContext.defaultParallelism, size >> 26), MOST_TASKS)
    firsts = reachable(files.where("size > 0"), chains(ranges.repartition(tasks)))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                archive, at, rows, size = Archive(row["file"]), row["at"], [], 0
                end = (at // range_bytes + 1) * range_bytes
                while at < min(end, archive.size) and (found := archive.record_at(at)):
                    data, at = found
                    if fields := parsed(data):
                        rows.append(fields)
                        size += len(data)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return firsts.repartition(tasks).mapInArrow(load, RECORD)
