"""Web archives written and read through an index.

Every record is a gzip member of its own in a WARC file. Writing yields the
index first: archive, offset, length, URL and digest of each record. Reading
takes any selection of index rows, sorts it by place, joins neighbouring byte
ranges into one read, and parses only the records asked for.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b16decode, b32decode, b32encode
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import staged
from marketlens.session import work_dir

INDEX = (
    "page_id long, url string, payload_digest string, payload_bytes long, record_type string, "
    "refers_to long, archive string, offset long, length long"
)
RECORD = (
    "page_id long, url string, payload_digest string, payload_bytes long, record_type string, "
    "refers_to long, payload binary"
)
DATE = "1970-01-01T00:00:00Z"


def with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Mark pages whose payload another page already brings.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest page_id is kept whole and the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("html"),
        F.sha1(payload.cast("binary")).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    kept = (
        rows.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("_kept"), F.count("*").alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    other = F.col("_kept") != F.col("page_id")
    return rows.join(kept, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest", "payload_bytes",
        F.when(other, F.col("_kept")).alias("refers_to"),
    )


def record_bytes(page_id, url, html: str, digest: str, size: int, refers_to) -> bytes:
    """One WARC/1.1 record; a revisit has the HTTP header but no body."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = b"" if revisit else html.encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{b32encode(b16decode(digest.upper())).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + len(body)}",
    ]
    if url is not None:
        # A line break would end the header, so control characters are percent-encoded.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of :data:`RECORD` from one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "").strip("<>").rpartition(":")[2]) else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    kind = fields["WARC-Type"]
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), digest, size, kind,
            number("WARC-Refers-To"), body if kind == "response" else None)


def write_archives(pages: DataFrame, min_bytes: int = 1000, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC files; return the index.

    Archives lie under the shared checkpoint folder, about ``archive_bytes``
    each. A null html is an empty payload, a null URL leaves out its header,
    other columns are ignored. Pages that share the largest id and payload are
    all kept whole. The index names only files of tasks that succeeded, so a
    retried task leaves at most a file that nothing refers to.
    """
    folder = work_dir(pages.sparkSession, "warc")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        out, name, at = None, None, 0
        for batch in batches:
            rows = []
            for page in batch.itertuples(index=False):
                if out is None or at >= archive_bytes:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                refers_to = None if pd.isna(page.refers_to) else int(page.refers_to)
                page_id = None if pd.isna(page.page_id) else int(page.page_id)
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = member.compress(record_bytes(
                    page_id, page.url, page.html, page.payload_digest, page.payload_bytes, refers_to
                )) + member.flush()
                out.write(data)
                rows.append((page_id, page.url, page.payload_digest, page.payload_bytes,
                             "response" if refers_to is None else "revisit", refers_to,
                             f"{folder}/{name}", at, len(data)))
                at += len(data)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})
        if out is not None:
            out.close()

    return staged(with_revisits(pages, min_bytes).mapInPandas(write, INDEX), "warc-index")


def ranges(rows: list[tuple[int, int]], gap: int, most: int) -> Iterator[tuple[int, int, list[int]]]:
    """Join sorted (offset, length) pairs into reads: start, end, row numbers.

    Ranges at most ``gap`` bytes apart share a read of up to ``most`` bytes.
    """
    start = end = 0
    held: list[int] = []
    for i, (offset, length) in enumerate(rows):
        if held and (offset - end > gap or offset + length - start > most):
            yield start, end, held
            held = []
        if not held:
            start = offset
        end = offset + length
        held.append(i)
    if held:
        yield start, end, held


def read_records(index: DataFrame, gap: int = 1 << 16, read_bytes: int = 1 << 23) -> DataFrame:
    """Read the records that the rows of ``index`` point to.

    Returns the columns of :data:`RECORD`, all parsed from the archives; a
    revisit has a null payload. An empty selection gives no rows.
    """
    span = 4 * read_bytes
    total = index.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, rows in batch.groupby("archive", sort=False):
                store, path = fs.FileSystem.from_uri(archive)
                places = list(zip(rows.offset.tolist(), rows.length.tolist()))
                with store.open_input_file(path) as source:
                    for start, end, members in ranges(places, gap, read_bytes):
                        data = source.read_at(end - start, start)
                        found = [parse_record(zlib.decompress(data[o - start : o - start + n], 31))
                                 for o, n in (places[i] for i in members)]
                        yield pd.DataFrame(found, columns=[c.split()[0] for c in RECORD.split(", ")]).astype(
                            {"page_id": "Int64", "refers_to": "Int64"})

    return (
        index.select("archive", "offset", "length")
        .repartition(int(total // span) + 1, "archive", F.floor(F.col("offset") / span))
        .sortWithinPartitions("archive", "offset")
        .mapInPandas(read, RECORD)
    )
