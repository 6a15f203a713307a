"""Web archives (WARC 1.1, one gzip member per record) with an index for selective reading.

Writing gives an index row per record: file, offset, length, URL and payload digest. Reading
starts from index rows, of all records or of a selection, and fetches their byte ranges in file
order, neighbours in one read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import files
from salesmart.llm.storage import Scratch

LEAST_SHARED_BYTES = 100
"""Smaller payloads are stored again rather than referred to."""

RECORDS_PER_FILE = 100_000
_INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id, url: str | None, html: str | None, refers_to, date: str) -> tuple[bytes, str, str]:
    payload = (html or "").encode()
    digest = hashlib.sha256(payload).hexdigest()
    revisit = refers_to is not None
    kind, block = ("revisit", _HTTP) if revisit else ("response", _HTTP + payload)
    uri = "".join(c for c in url or "" if c.isprintable() and c != " ")
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Target-URI: {uri}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {_SAME_PAYLOAD}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0), digest, kind


def _id(value):
    return None if pd.isna(value) else int(value)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a record; gives the index.

    Of pages with equal payloads of at least :data:`LEAST_SHARED_BYTES`, the one with the
    smallest ``page_id`` is stored whole and the others refer to it. A null ``html`` is an empty
    payload. A page without a ``page_id`` is stored whole. If a ``page_id`` repeats, all rows of
    the smallest one are stored whole.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha2(payload.cast("binary"), 256)
    shared = (
        pages.where((F.octet_length("html") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
        .groupBy(digest.alias("payload_key")).agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last").select("payload_key", "first")
    )
    shared = scratch.save(shared, "shared")
    rows = pages.select("page_id", "url", "html", digest.alias("payload_key")).join(shared, "payload_key", "left")
    rows = rows.select("page_id", "url", "html", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream, count, offset, name = None, 0, 0, ""
        for part in parts:
            index = []
            for page_id, url, html, refers_to in zip(*(part[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if stream is None or count >= RECORDS_PER_FILE:
                    if stream is not None:
                        stream.close()
                    (name, stream), count, offset = files.create(folder, ".warc.gz"), 0, 0
                data, found, kind = _record(_id(page_id), url, html, _id(refers_to), date)
                stream.write(data)
                index.append((_id(page_id), url, found, kind, name, offset, len(data)))
                count, offset = count + 1, offset + len(data)
            out = pd.DataFrame(index, columns=[c.split()[0] for c in _INDEX.split(", ")])
            yield out.astype({"page_id": "Int64"})
        if stream is not None:
            stream.close()

    return scratch.save(rows.mapInPandas(write, _INDEX), f"index-{uuid.uuid4().hex}")


def parse_record(data: bytes) -> dict:
    """One record's headers and payload, checked against its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2]
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["X-Payload-Length"])
    whole = fields["WARC-Type"] == "response"
    if whole and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")

    def page(field: str) -> int | None:
        value = fields.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value else None

    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest,
        "html": payload.decode() if whole else None,
    }


def read_archives(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name. A revisit has no ``html`` of its own, but the
    length and digest of the payload that it refers to. Damaged records fail the job."""

    def read(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = pd.DataFrame([parse_record(data) for _, data in files.read_ranges([part])], columns=[c.split()[0] for c in _RECORD.split(", ")])
            yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    return files.in_file_order(index.select("file", "offset", "length")).mapInPandas(read, _RECORD)
