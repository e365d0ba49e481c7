"""Web archives (WARC files of one gzip member per record): a writer and a splittable reader."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.storage import stored

#: Bytes of an archive that one task reads.
SPLIT_BYTES = 16 << 20
#: Tasks that read archives at most; beyond it each reads several ranges.
MOST_READERS = 20_000
#: First bytes of every gzip member that is deflated.
_MAGIC = b"\x1f\x8b\x08"
_STEP = 64 << 10


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; Spark writes local URIs with a single slash."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _one_line(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]+", "%20", value)


def write_archives(records: DataFrame, path: str, date: str, least_bytes: int = 100) -> DataFrame:
    """Write responses as WARC files below ``path``, one file per task.

    ``records`` needs ``id`` (unique integers), ``url`` and ``payload`` (binary); nulls read as empty. ``date`` is
    the capture time for the headers, such as ``2024-01-01T00:00:00Z``. Of equal payloads of at least
    ``least_bytes``, the one with the smallest id is written in full and the others as revisits of it.
    Returns ``file`` and ``records`` for each file. A repeated task writes the same file again. The path must be one that
    both Spark and pyarrow can reach.
    """
    full = records.select(F.col("id").cast("long").alias("id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("payload", F.lit(b"")).alias("payload"))
    full = full.withColumn("digest", F.sha2("payload", 256))
    firsts = (
        full.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _opened(path)
        system.create_dir(folder, recursive=True)
        name, n = f"part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    revisit = row["first"] is not None and row["first"] != row["id"]
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
                    block = http if revisit else http + row["payload"]
                    head = {
                        "WARC-Type": "revisit" if revisit else "response",
                        "WARC-Record-ID": f"<urn:record:{row['id']}>",
                        "WARC-Date": date,
                        "WARC-Target-URI": _one_line(row["url"]),
                        "WARC-Payload-Digest": f"sha256:{row['digest']}",
                    }
                    if revisit:
                        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                        head["WARC-Refers-To"] = f"<urn:record:{row['first']}>"
                    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
                    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    out.write(packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush())
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], names=["file", "records"])

    return stored(full.join(firsts, "digest", "left").mapInArrow(run, "file string, records long"), "archive_files")


class _Range:
    """A file's bytes from ``start``, read further only as they are asked for."""

    def __init__(self, source: pa.NativeFile, start: int, end: int) -> None:
        self.source, self.start = source, start
        source.seek(start)
        self.data = bytearray(source.read(end - start))

    def piece(self, at: int) -> bytes:
        """Up to _STEP bytes from a place in the file; empty at its end."""
        if at - self.start + _STEP > len(self.data):
            self.data += self.source.read(4 * _STEP)
        return bytes(self.data[at - self.start : at - self.start + _STEP])

    def magic(self, at: int, end: int) -> int:
        """The next place before ``end`` that looks like the start of a gzip member, or -1."""
        self.piece(end)
        found = self.data.find(_MAGIC, at - self.start, end - self.start + len(_MAGIC) - 1)
        return found + self.start if found >= 0 else -1


def _member(data: _Range, at: int) -> tuple[bytes, int] | None:
    """The content of the WARC record that starts at a place and where it ends; None if none does."""
    unpacker, content, begun = zlib.decompressobj(31), [], False
    while not unpacker.eof:
        piece = data.piece(at)
        if not piece:
            if begun:
                raise ValueError("the archive ends within a record")
            return None
        try:
            new = unpacker.decompress(piece)
        except zlib.error:
            if begun:
                raise
            return None
        if not begun and new:
            if not new.startswith(b"WARC/"[: len(new)]):
                return None
            begun = len(new) >= 5
        content.append(new)
        at += len(piece) - len(unpacker.unused_data)
    return (b"".join(content), at) if begun else None


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of all ``.warc.gz`` files below ``path``, each file read by many tasks.

    Returns ``file``, ``position``, ``type``, ``record_id``, ``url``, ``payload_digest``, ``refers_to``,
    ``http_length`` (the Content-Length that the HTTP header names) and ``payload`` (the block without its
    HTTP header; empty for revisits). Missing header fields are null.

    A task looks through its byte range for the first bytes of gzip members, takes those for records that
    decode to a WARC header, and reads the records that start in its range, the last one to its end. A
    folder without archives gives an empty result; a record cut short or damaged stops the job.
    """
    ranges = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).where("length > 0").select("path", "length")
        .select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
        .select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end"))
    )
    names = ["file", "position", "type", "record_id", "url", "payload_digest", "refers_to", "http_length", "payload"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def records(path: str, start: int, end: int) -> Iterator[tuple]:
        system, inner = _opened(path)
        with system.open_input_file(inner) as source:
            data = _Range(source, start, end)
            at = data.magic(start, end)
            while 0 <= at < end:
                found = _member(data, at)
                if found is None:
                    at = data.magic(at + 1, end)
                    continue
                content, after = found
                head, _, rest = content.partition(b"\r\n\r\n")
                fields = _fields(head)
                block, length = rest[: int(fields.get("content-length", len(rest)))], None
                if "application/http" in fields.get("content-type", ""):
                    http, _, block = block.partition(b"\r\n\r\n")
                    named = _fields(http).get("content-length", "")
                    length = int(named) if named.isdigit() else None
                yield (path, at, *(fields.get(k) for k in ("warc-type", "warc-record-id", "warc-target-uri", "warc-payload-digest", "warc-refers-to")), length, block)
                at = data.magic(after, end) if after < end else end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for part in batch.to_pylist():
                rows, size = [], 0
                for row in records(part["path"], part["start"], part["end"]):
                    rows.append(row)
                    size += len(row[-1])
                    if size > (4 << 20) or len(rows) >= 2000:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    # Adaptive execution would merge these small rows into one task, but leaves a number of tasks that is asked for.
    return ranges.repartition(min(max(ranges.count(), 1), MOST_READERS)).mapInArrow(
        run,
        "file string, position long, type string, record_id string, url string, payload_digest string, refers_to string, http_length long, payload binary",
    )
