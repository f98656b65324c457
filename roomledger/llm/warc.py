"""WARC archives: a writer with one gzip member per record, and a sequential reader.

Archives are written and read by tasks directly on shared storage. The reader
holds one record at a time: it inflates the archive piece by piece, takes as many
bytes as the record announces, and checks the payload against its digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.llm.words import id_text
from roomledger.sources.tables import read_table

#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 1_000_000_000
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"


class Record(NamedTuple):
    """A record's header fields and its block, the bytes that follow them."""

    fields: dict[str, str]
    block: bytes


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first] + [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return ("\r\n".join(lines)).encode("utf-8") + _END


def sha1_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A page as one gzip member: a response, or a revisit of page ``first`` without the payload."""
    http = _header(
        "HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    revisit = first is not None and first != page_id
    block = http if revisit else http + payload
    # Line breaks and blanks cannot stand in a header field.
    uri = None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{first}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(_header("WARC/1.1", fields) + block + _END, 6, mtime=0)


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order, holding one at a time.

    Raises ``ValueError`` where a gzip member is not exactly one whole record.
    """
    held = archive.read(CHUNK)
    while held:
        member = zlib.decompressobj(wbits=31)
        data = bytearray()
        try:
            while not member.eof:
                if not held and not (held := archive.read(CHUNK)):
                    raise ValueError("the archive ends within a record")
                data += member.decompress(held)
                held = member.unused_data
        except zlib.error as error:
            raise ValueError(f"not a gzip member: {error}") from error
        yield _parse(bytes(data))
        held = held or archive.read(CHUNK)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _parse(data: bytes) -> Record:
    head, _, rest = data.partition(_END)
    fields = _fields(head) if head.startswith(b"WARC/") else {}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("a record without header or length")
    length = int(fields["content-length"])
    if rest[length:] != _END:
        raise ValueError(f"{fields.get('warc-record-id')} has not the length it states")
    return Record(fields, rest[:length])


def _open(path: str, mode: str):
    """Stream of a file on any storage that Arrow knows by the path's scheme."""
    from pyarrow import fs

    system, inner = fs.FileSystem.from_uri(path)
    if mode == "r":
        return system.open_input_stream(inner)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(inner)


def _write(folder: str, date: str, archive_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, size = "", None, 0
        for batch in batches:
            first = [None if pd.isna(f) else int(f) for f in batch["first"]]
            ids = [None if pd.isna(p) else int(p) for p in batch["page_id"]]
            for page_id, url, html, of in zip(ids, batch["url"], batch["html"], first):
                if out is None:
                    # A task that runs again writes files of its own; only those it returns are read.
                    path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    out = _open(path, "w")
                member = page_record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), of, date)
                out.write(member)
                size += len(member)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path]})

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per row of ``pages (page_id, url, html)`` below ``folder``; returns their ``path``.

    Of pages with equal payloads the one with the smallest id is a response and the
    others revisit it. A NULL html is an empty payload. Rows that repeat an id are
    all written as it is. Rows without an id are responses.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    payload = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    first = pages.groupBy(payload.alias("_digest")).agg(F.min("page_id").alias("first"))
    jobs = pages.withColumn("_digest", payload).join(first, "_digest").select("page_id", "url", "html", "first")
    jobs = jobs.withColumn("first", F.when(F.col("page_id").isNotNull(), F.col("first")))
    jobs.select(id_text("page_id"), "url", "html", id_text("first")).mapInPandas(_write(f"{folder}/archives", date, archive_bytes), "path string").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def _read(with_payload: bool):
    def rows(path: str) -> Iterator[tuple]:
        with _open(path, "r") as archive:
            for fields, block in read_records(archive):
                head, _, payload = block.partition(_END)
                kind, stated = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                revisit = kind == "revisit"
                size = int(_fields(head)["content-length"]) if revisit else len(payload)
                yield (
                    fields["warc-record-id"], kind, fields.get("warc-target-uri"), size, stated,
                    fields.get("warc-refers-to"), revisit or sha1_digest(payload) == stated,
                    payload if with_payload and not revisit else None,
                )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                part, held = [], 0
                for row in rows(path):
                    part.append(row)
                    held += len(row[-1] or b"")
                    if len(part) >= 5_000 or held >= 32 * CHUNK:
                        yield pd.DataFrame(part, columns=COLUMNS)
                        part, held = [], 0
                yield pd.DataFrame(part, columns=COLUMNS)

    return run


COLUMNS = [
    "record_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "verified", "payload",
]


def read_archives(paths: DataFrame, with_payload: bool = False) -> DataFrame:
    """Records of the archives in ``paths (path)``, each archive read from start to end by one task.

    Returns ``record_id, record_type, url, payload_bytes, payload_digest, refers_to``,
    ``verified`` (the payload has the stated digest; a revisit has none to check) and
    ``payload`` (NULL unless asked for). A broken archive fails the job with the
    reason.
    """
    spread = paths.repartitionByRange(max(1, paths.count()), "path")
    return spread.mapInPandas(
        _read(with_payload),
        "record_id string, record_type string, url string, payload_bytes long, payload_digest string, "
        "refers_to string, verified boolean, payload binary",
    )


def _page_number(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and list each page's record."""
    paths = write_archives(read_table(spark, sf_dir, "pages"), run_folder(spark, "warc"))
    return read_archives(paths).select(
        _page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_number("refers_to").alias("refers_to"), "verified",
    )
