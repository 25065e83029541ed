"""Web archives: write pages as WARC records and read the archives back record by record.

Every record is a gzip member of its own, so a reader can start at any member. The reader
inflates incrementally, frames blocks by Content-Length and verifies both digests. Pages with
equal payloads are stored once; later ones become revisit records that refer to the first.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.scratch import Scratch

ARCHIVE_BYTES = 64 << 20
LEAST_REVISIT = 100
SMALL_ROWS = 500_000
RECORD_FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean"


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the response's HTTP header and leaves out its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_name(page_id),
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{_digest(payload)}",
        "WARC-Block-Digest": f"sha256:{_digest(block)}",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = _record_name(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def read_members(stream: BinaryIO, size: int = 1 << 18) -> Iterator[bytes]:
    """Inflate the gzip members of a stream one after another; a cut-off member raises EOFError."""
    inflate, parts, data = zlib.decompressobj(31), [], stream.read(size)
    while data:
        parts.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
        if not data:
            data = stream.read(size)
            if not data and parts:
                raise EOFError("the archive ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def read_record(member: bytes) -> dict:
    """Header fields, HTTP block and digests of one record; ``intact`` is false where a length or digest differs."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    told = fields["warc-payload-digest"].removeprefix("sha256:")
    intact = len(block) == length and rest[length:] == b"\r\n\r\n" and fields["warc-block-digest"] == f"sha256:{_digest(block)}"
    found = told if revisit else _digest(payload)

    def page(name: str) -> int | None:
        m = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(m[1]) if m else None

    return {
        "page_id": page("warc-record-id"),
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": found,
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "intact": intact and found == told,
    }


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` of every row into archives below ``folder``.

    ``folder`` is shared by the cluster. Returns ``path`` and ``records`` per archive. Every attempt
    of a task writes files of its own, and only returned paths count, so a task that is run again
    leaves no record twice. Store the result before reading it more than once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, size, records, done = None, "", 0, 0, []
        for frame in batches:
            refers = [None if pd.isna(r) else int(r) for r in frame["refers_to"]]
            ids = [None if pd.isna(p) else int(p) for p in frame["page_id"]]
            for page_id, url, html, first in zip(ids, frame["url"], frame["html"], refers):
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = write_record(page_id, url, (html or "").encode("utf-8", "replace"), first)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", records))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        yield pd.DataFrame(done, columns=["path", "records"])

    return pages.select("page_id", "url", "html", "refers_to").mapInPandas(run, "path string, records long")


def read_archives(paths: DataFrame) -> DataFrame:
    """Read the archives named in ``path`` from their first record to the last.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``intact``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for path in frame["path"]:
                store, name = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_stream(name, compression=None) as stream:
                    for member in read_members(stream):
                        rows.append(read_record(member))
                        if len(rows) == 2000:
                            yield _typed(rows)
                            rows = []
                yield _typed(rows)

    return paths.select("path").mapInPandas(run, RECORD_FIELDS)


def _typed(rows: list[dict]) -> pd.DataFrame:
    names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_pages(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Write every page as a record into fresh archives and return what reading them back yields.

    Of pages with equal payloads of at least ``least`` bytes the one with the smallest ``page_id``
    is stored in full and the others refer to it. A null ``html`` is an empty payload. Rows that
    repeat the smallest ``page_id`` are all stored in full. A page without ``page_id`` can refer to
    another, but isn't referred to.
    """
    scratch = Scratch(pages.sparkSession, "archives")
    pages = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"))
    long = pages.where(F.octet_length("html") >= least)
    copies = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    copies = scratch.save(copies.select("digest", "first"), "copies")
    few = copies.count() <= SMALL_ROWS
    marked = pages.join(F.broadcast(copies) if few else copies, "digest", "left")
    marked = marked.withColumn("refers_to", F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")))
    paths = scratch.save(write_archives(marked, f"{scratch.folder}/warc"), "paths")
    return read_archives(paths.repartition(max(1, paths.count())))


def archive_and_read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report every record as read back."""
    return archive_pages(spark.read.parquet(f"{folder}/pages.parquet"))
