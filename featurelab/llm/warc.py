"""Web archives: write pages as WARC records with an index, and read chosen records back.

Every page becomes one gzip member of a WARC 1.1 file. Of pages with equal payloads of at
least ``revisit_bytes`` bytes, the one with the smallest id holds the payload as a
``response``; the others are ``revisit`` records, which carry the HTTP header only and name
the page they repeat. The writer keeps the index (file, offset, length, URL, digest per
record) beside the archives, so a later session can choose records by it. The reader sorts the chosen entries of a file by offset and joins neighbouring byte
ranges into one read.

Defined cases: null html is an empty payload, null URLs an empty target; rows that repeat both id and payload
have the same type; a page without an id is a response only if no page with the payload has one; no pages give an
index without rows. A folder takes one set of archives: writing to it again is an error.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.files import new_file, opened
from featurelab.session import output_dir, with_small_side
from featurelab.sources.tables import read_table

INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
ROTATE_BYTES = 1 << 30
GAP_BYTES = 1 << 16
READ_BYTES = 8 << 20


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record, compressed."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if revisit else http + html
    url = re.sub(r"[\r\n]", " ", url or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 100) -> DataFrame:
    """Write (page_id, url, html) as archives below ``folder``, with their index; returns the index, one row per record."""
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    firsts = pages.where(F.length("html") >= revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    marked = pages.join(with_small_side(firsts), "digest", "left")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the attempt is part of a file's name: a repeated task never writes over files that the index already names
        part, attempt, n_file = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId(), 0
        batch = next(batches, None)
        while batch is not None:
            name, at, rows = f"pages-{part:06d}-{n_file:04d}-{attempt}.warc.gz", 0, []
            with new_file(f"{folder}/{name}") as out:
                while batch is not None and at < ROTATE_BYTES:
                    for digest, page_id, url, html, first in zip(*[c.to_pylist() for c in batch.columns]):
                        revisit = first is not None and first != page_id
                        record = _record(page_id, url, html, digest, first, revisit)
                        out.write(record)
                        rows.append((page_id, url, digest, "revisit" if revisit else "response", name, at, len(record)))
                        at += len(record)
                    batch = next(batches, None)
            n_file += 1
            columns = [c.split()[0] for c in INDEX.split(", ")]
            types = [pa.string() if c.endswith("string") else pa.int64() for c in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=columns)

    marked.select("digest", "page_id", "url", "html", "first").mapInArrow(written, INDEX).write.parquet(f"{folder}/index")
    return archive_index(pages.sparkSession, folder)


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored index of the archives in ``folder``: page_id, url, digest, record_type, file, offset, length."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def parsed(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and body of an uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), body


def _spans(entries: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted (offset, length) entries in groups that one read covers."""
    group: list[tuple[int, int]] = []
    for offset, length in entries:
        if group and (offset > sum(group[-1]) + GAP_BYTES or offset + length > group[0][0] + READ_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(chosen: DataFrame, folder: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of the chosen index rows, from the archives.

    A revisit has no payload of its own: its figures are those that its headers state, ``payload`` is null.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
              "payload binary")
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    types = [kinds[c.split()[1]] for c in schema.split(", ")]

    def number(urn: str) -> int | None:
        digits = urn.removeprefix("<urn:page:").rstrip(">")
        return int(digits) if digits else None

    def rows(file: str, entries: list[tuple[int, int]]) -> Iterator[tuple]:
        fs, path = opened(f"{folder}/{file}")
        with fs.open_input_file(path) as f:
            for group in _spans(entries):
                start = group[0][0]
                data = f.read_at(sum(group[-1]) - start, start)
                for offset, length in group:
                    head, http, body = parsed(zlib.decompress(data[offset - start : offset - start + length], 31))
                    whole = head["WARC-Type"] == "response"
                    yield (
                        number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"],
                        None if whole else number(head["WARC-Refers-To"]), len(body) if whole else int(http["Content-Length"]),
                        hashlib.sha256(body).hexdigest() if whole else head["WARC-Payload-Digest"].removeprefix("sha256:"),
                        body if whole else None,
                    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*[c.to_pylist() for c in batch.columns]):
                ranges.setdefault(file, []).append((offset, length))
            for file, entries in ranges.items():
                got: list[tuple] = []
                for row in rows(file, entries):
                    got.append(row)
                    if len(got) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*got), types)], names=names)
                        got = []
                if got:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*got), types)], names=names)

    # the index is small, so the number of tasks is set by the bytes that it points to
    n_tasks = -(-(chosen.agg(F.sum("length")).first()[0] or 1) // READ_BYTES)
    stretch = F.floor(F.col("offset") / F.lit(READ_BYTES))
    ordered = chosen.select("file", "offset", "length").repartition(n_tasks, "file", stretch).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Archive every page, then read all records back: payload size, digest and what each revisit repeats."""
    target = folder or output_dir(spark, "archived_pages")
    index = write_archives(read_table(spark, base, "pages"), target)
    return read_records(index, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
