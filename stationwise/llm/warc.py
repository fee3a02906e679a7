"""Web archives whose records can be read one by one.

``write_archives`` stores pages as WARC records, each file one gzip stream.
Such a file can only be read from its start.  ``normalize`` inflates each
stream once, writes every record as a gzip member of its own and beside each
archive an index of the members' offsets.  ``read_archives`` reads records by
that index.

Archives are read and written through Arrow's file systems, a piece at a time,
so a task holds one record, not one file.  Files are written under another
name and renamed, so a task that is run again replaces whole files only.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.session import materialize, new_output_dir

END = "\r\n\r\n"
READ_BYTES = 1 << 20
GZIP = 31
DATE = "2024-01-01T00:00:00Z"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 as upper-case base 32: four letters for every five hex digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def records(pages: DataFrame, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One WARC record, without its closing line ends, for each page.

    Of pages with equal payloads of ``min_bytes`` or more the one with the
    largest id is a response; the others are revisits that refer to it and
    leave the payload out.  A null page has an empty payload, a null URL is
    written as the record's own name, and white space in a URL is escaped.
    """
    html = F.coalesce(pages[html_col], F.lit(""))
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    digests = materialize(rows.select("id", "digest", F.octet_length("html").alias("size")), "digests")
    shared = digests.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.count("*").alias("n"), F.max("id").alias("response")).where("n > 1")
    revisits = digests.join(shared, "digest").where("not id <=> response").select(F.struct("id", "digest").alias("key"), "response").distinct()

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("response").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.regexp_replace(name(F.col("id")), "[<>]", ""))
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {DATE}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("response")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    keyed = rows.withColumn("key", F.struct("id", "digest")).join(revisits, "key", "left")
    return keyed.select(F.concat(headers, F.lit(END), block).alias("value"))


def write_archives(pages: DataFrame, folder: str, **options) -> None:
    """Write ``records`` as gzip files, each a single stream."""
    records(pages, **options).write.option("lineSep", END).option("compression", "gzip").text(folder)


def open_folder(path: str) -> tuple[pa.fs.FileSystem, str]:
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def split_records(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of a gzip file of one or many members, closing line ends
    included."""
    inflate, held = zlib.decompressobj(GZIP), bytearray()
    need = None
    while True:
        while need is None or len(held) >= need:
            if need is None:
                ends = held.find(b"\r\n\r\n")
                if ends < 0:
                    break
                need = ends + 8 + int(re.search(rb"(?im)^content-length:\s*(\d+)", held[:ends])[1])
            else:
                yield bytes(held[:need])
                del held[:need]
                need = None
        data = inflate.unused_data or stream.read(READ_BYTES)
        if not data:
            if held:
                raise ValueError("the archive ends inside a record")
            return
        if inflate.eof:
            inflate = zlib.decompressobj(GZIP)
        held += inflate.decompress(data)


def normalize(spark: SparkSession, source: str, target: str, level: int = 6) -> DataFrame:
    """Rewrite the archives in ``source`` to ``target`` with a gzip member for
    each record, and return ``archive, n_records`` of what was written."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to, folder = open_folder(target)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name = path.rsplit("/", 1)[1].split(".")[0]
                parts = {end: f"{folder}/.{name}-{uuid.uuid4().hex}{end}" for end in (".warc.gz", ".idx")}
                offset = count = 0
                origin, source_path = open_folder(path)
                with origin.open_input_file(source_path) as stream, to.open_output_stream(parts[".warc.gz"], compression=None) as out, to.open_output_stream(parts[".idx"]) as index:
                    for record in split_records(stream):
                        deflate = zlib.compressobj(level, zlib.DEFLATED, GZIP)
                        member = deflate.compress(record) + deflate.flush()
                        out.write(member)
                        index.write(f"{name}.warc.gz {offset} {len(member)}\n".encode())
                        offset, count = offset + len(member), count + 1
                for end, part in parts.items():
                    to.move(part, f"{folder}/{name}{end}")
                yield pa.RecordBatch.from_pydict({"archive": [f"{name}.warc.gz"], "n_records": [count]})

    to, folder = open_folder(target)
    to.create_dir(folder, recursive=True)
    paths = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return materialize(paths.mapInArrow(rewrite, "archive string, n_records long"), "archives")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Each record of normalized archives, found by the indexes beside them:
    ``name, record_type, refers_to, payload_digest, payload_bytes, payload``.

    Digest and size are those of the payload read; a revisit, which has none,
    tells those of the page it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin, inside = open_folder(folder)
        opened, stream = None, None
        for batch in batches:
            for first in range(0, len(batch), 64):
                rows = []
                for line in batch.slice(first, 64).column("value").to_pylist():
                    archive, offset, size = line.split(" ")
                    if archive != opened:
                        opened, stream = archive, origin.open_input_file(f"{inside}/{archive}")
                    stream.seek(int(offset))
                    rows.append(parse(zlib.decompress(stream.read(int(size)), GZIP)))
                yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    lines = spark.read.option("pathGlobFilter", "*.idx").text(folder)
    return lines.mapInArrow(read, "name string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary")


SCHEMA = pa.schema([(n, pa.string()) for n in ("name", "record_type", "refers_to", "payload_digest")] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])


def parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    return {
        "name": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "refers_to": headers.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def archive_pages(pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` to archives, normalize them, and read the records back."""
    spark = pages.sparkSession
    streams, members = new_output_dir(spark, "warc-streams"), new_output_dir(spark, "warc")
    write_archives(pages, streams, **options)
    normalize(spark, streams, members)
    return read_archives(spark, members)
