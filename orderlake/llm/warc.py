"""WARC archives of web pages: a writer that stores equal payloads once, and a splittable reader.

Archives are gzip files with a member per record, so a record can be read without
those before it. The reader cuts archives into byte ranges. A task looks for the start of
a gzip member in its range, accepts it if its first bytes unpack to a WARC header, and
reads all records that start in the range, the last one beyond its end if need be.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import new_folder, stored, table

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20  # of an archive, for one reading task
READ_BYTES = 1 << 20
REVISIT_BYTES = 100  # smaller payloads are always stored
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member. A revisit holds the response's HTTP header, with the length of its payload, and no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<{ID}{refers_to}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the archives: path and size.

    Null html counts as empty. Of equal payloads of at least REVISIT_BYTES, the page with
    the smallest page_id is a response and the others are revisits that refer to it. Rows
    that repeat that page_id are responses too; a row without page_id is a response unless
    another page has its payload. An archive counts only if it is listed: a task that is run
    again writes a new one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        filesystem.create_dir(path.rpartition("/")[0], recursive=True)
        size = 0
        with filesystem.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch[name] for name in ("page_id", "url", "html", "digest", "refers_to"))):
                    page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                    size += out.write(record(page_id, url, html, digest, refers_to))
        yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).withColumn("digest", F.sha2("html", 256))
    # Payloads stay out of the search for copies, however many there are of one.
    large = rows.where(F.length("html") >= REVISIT_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    copies = large.join(first.where("copies > 1 and first_id is not null"), "digest").where("not page_id <=> first_id")
    revisits = copies.groupBy("page_id", "digest").agg(F.min("first_id").alias("refers_to"))
    revisits = revisits.withColumnsRenamed({"page_id": "copy_id", "digest": "copy_digest"})
    same = F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))
    tagged = rows.join(revisits, same, "left").select("page_id", "url", "html", "digest", "refers_to")
    return stored(tagged.mapInArrow(write, "path string, size long"), "archives")


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The unpacked WARC records whose gzip members start from ``start`` up to, without, ``end``."""
    at, size = start, file.size()
    while at < end:
        window = file.read_at(min(READ_BYTES, size - at), at)
        found = window.find(MAGIC)
        if found < 0:
            if at + len(window) >= size:
                return
            at += len(window) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        data = unpack(file, at, size)
        if data is None:
            at += 1
        else:
            yield data[0]
            at += data[1]


def unpack(file: pa.NativeFile, at: int, size: int) -> tuple[bytes, int] | None:
    """The content and packed size of the gzip member at ``at``; None if no WARC record starts there."""
    unpacker, parts, position = zlib.decompressobj(31), [], at
    step = 1 << 14
    try:
        while not unpacker.eof:
            if position >= size:
                return None
            packed = file.read_at(min(step, size - position), position)
            position += len(packed)
            parts.append(unpacker.decompress(packed))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
            step = READ_BYTES
    except zlib.error:
        return None
    return b"".join(parts), position - len(unpacker.unused_data) - at


def parse(data: bytes) -> tuple:
    """The columns of RECORDS. What a response holds is measured anew; a revisit tells what its response held."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    number = lambda name: int(text) if (text := fields.get(name, "<>").strip("<>").removeprefix(ID)) else None
    if kind == "revisit":
        length, digest = int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    else:
        length, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), length, digest, kind, number("WARC-Refers-To")


def read_archives(archives: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the listed archives, read in ranges of ``range_bytes``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(folder)
        names = [part.split()[0] for part in RECORDS.split(", ")]
        kinds = [pa.string() if part.endswith("string") else pa.int64() for part in RECORDS.split(", ")]
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with filesystem.open_input_file(path) as file:
                    found = [parse(data) for data in members(file, start, min(file.size(), start + range_bytes))]
                columns = zip(*found) if found else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = archives.where("size > 0").select("path", start.alias("start"))
    # An explicit number of partitions, one a range, as adaptive execution would merge the few bytes of their names into one task.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All ``pages`` written to WARC archives and read back: what each record holds or refers to."""
    archives_folder = new_folder(spark, "warc")
    read = read_archives(write_archives(table(spark, folder, "pages"), archives_folder), archives_folder)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
