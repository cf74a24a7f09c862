"""Web archives (WARC) with an index for reading selected records by byte range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm.common import materialized
from sessionkit.llm.files import fresh_folder, open_file, open_new
from sessionkit.sources.tables import read_table

#: Records closer than this are read together, up to this many bytes at once.
GAP, READ = 64 << 10, 8 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, revisit: bool, date: str) -> bytes:
    """One compressed record; a revisit holds the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date,
              "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
              "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": f"<urn:page:{first}>" if revisit else None,
              "WARC-Profile": REVISIT if revisit else None, "Content-Type": "application/http;msgtype=response",
              "Content-Length": len(body)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one uncompressed record; field names in lower case."""
    def fields(head: bytes) -> dict[str, str]:
        return {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}

    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page (page_id, url, html); returns the index.

    The index has page_id, url, file, offset, length and digest.  Of the pages
    with equal payloads of ``min_revisit`` bytes or more, the one with the
    smallest page_id is a response and the others are revisits of it.  A null
    html is an empty payload, a null url leaves its field out.  Rows that
    repeat a page_id are written each; a page without id is a response if no
    page with an id has its payload.  Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    firsts = (pages.select("page_id", F.sha1(payload).alias("_key")).groupBy("_key")
              .agg(F.min("page_id").alias("_first")))
    rows = (pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("_key"))
            .join(firsts, "_key").drop("_key"))
    folder = folder or fresh_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, at = None, None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None:
                    uri, out = open_new(folder, ".warc.gz")
                data, page, first = row["payload"], row["page_id"], row["_first"]
                digest = payload_digest(data)
                revisit = page != first and len(data) >= min_revisit
                record = _record(page, row["url"], data, digest, first, revisit, date)
                out.write(record)
                index.append({"page_id": page, "url": row["url"], "file": uri, "offset": at, "length": len(record), "digest": digest})
                at += len(record)
            yield pa.RecordBatch.from_pylist(index, pa.schema([
                ("page_id", pa.int64()), ("url", pa.string()), ("file", pa.string()), ("offset", pa.int64()),
                ("length", pa.int64()), ("digest", pa.string())]))
        if out is not None:
            out.close()

    return materialized(rows.mapInArrow(write, "page_id long, url string, file string, offset long, length long, digest string"))


def _ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Runs of index rows, sorted by file and offset, that one read fetches."""
    run: list[dict] = []
    for row in rows:
        if run and (row["file"] != run[0]["file"] or row["offset"] - run[-1]["offset"] - run[-1]["length"] > GAP
                    or row["offset"] + row["length"] - run[0]["offset"] > READ):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame) -> DataFrame:
    """The archived records that the rows of ``index`` name; filter the index to select.

    Columns page_id, record_type, payload (null for revisits), payload_bytes,
    payload_digest and refers_to.  Records are read in file order, neighbours
    together.  A payload that does not have its recorded digest stops the job.
    """
    def number(uri: str | None) -> int | None:
        text = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text not in ("", "None") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _ranges(batch.to_pylist()):
                begin = run[0]["offset"]
                with open_file(run[0]["file"]) as f:
                    data = f.read_at(run[-1]["offset"] + run[-1]["length"] - begin, begin)
                found = []
                for row in run:
                    at = row["offset"] - begin
                    warc, http, payload = parse_record(gzip.decompress(data[at:at + row["length"]]))
                    digest, kind = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record at {row['offset']} of {row['file']}")
                    found.append({"page_id": number(warc["warc-record-id"]), "record_type": kind,
                                  "payload": payload if kind == "response" else None,
                                  "payload_bytes": int(http["content-length"]), "payload_digest": digest,
                                  "refers_to": number(warc.get("warc-refers-to"))})
                yield pa.RecordBatch.from_pylist(found, pa.schema([
                    ("page_id", pa.int64()), ("record_type", pa.string()), ("payload", pa.binary()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]))

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(
                read, "page_id long, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to archives and read back: size, digest and type of each record."""
    return read_records(write_archives(read_table(spark, base_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
