"""Web archives (WARC): writing page captures, reading records, and putting each capture together.

A capture is three records: the request, the response and metadata about the fetch. Request and metadata name
the response in their ``WARC-Concurrent-To`` field. A page whose payload an earlier page already has is written as a
revisit, which names that page's response and has no payload of its own.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm import files
from chargewise.llm.common import text_bytes, written
from chargewise.session import new_run_dir

#: Payloads of fewer bytes are always written in full.
LEAST_REVISIT_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 3
READ_BYTES = 8 << 20

RECORD = ("archive string, record_type string, record_id string, concurrent_to string, refers_to string, "
          "target_uri string, payload_digest string, payload_length long, payload binary")
#: Control characters and spaces would break a header line.
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def record_id(page: object) -> str:
    return f"urn:capture:{'' if page is None else page}"


def _record(kind: str, name: str, fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{name}>"), ("WARC-Date", "1970-01-01T00:00:00Z"), *fields,
             ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines if v is not None) + "\r\n"
    packer = zlib.compressobj(COMPRESSION_LEVEL, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def capture_records(name: str, url: str | None, payload: bytes, digest: str, original: str | None) -> bytes:
    """Request, response or revisit, and metadata of one page."""
    url = url and UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    response = [("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{digest}"),
                ("Content-Type", "application/http; msgtype=response")]
    if original is None:
        main = _record("response", name, response, head.encode() + payload)
    else:
        revisit = [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{original}>")]
        main = _record("revisit", name, response + revisit, head.encode())
    together = [("WARC-Target-URI", url), ("WARC-Concurrent-To", f"<{name}>")]
    request = _record("request", f"{name}:request",
                      [*together, ("Content-Type", "application/http; msgtype=request")],
                      f"GET {url or '/'} HTTP/1.1\r\n\r\n".encode())
    metadata = _record("metadata", f"{name}:metadata", [*together, ("Content-Type", "application/warc-fields")],
                       f"payload-bytes: {len(payload)}\r\n".encode())
    return request + main + metadata


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", folder: str | None = None) -> DataFrame:
    """Write every page to WARC files, one file per partition; returns their places (``archive``).

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is the response and
    the others revisit it; rows that repeat this id are responses too. A null payload is empty, and a null id
    counts as the smallest only where no page of the payload has an id.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    digest = F.sha2(text_bytes(payload_column), 256)
    copies = (pages.where(F.octet_length(payload_column) >= LEAST_REVISIT_BYTES)
              .groupBy(digest.alias("digest")).agg(F.min(id_column).alias("original"), F.count(F.lit(1)).alias("rows"))
              .where("rows > 1").select("digest", "original"))
    rows = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                         text_bytes(payload_column).alias("payload"), digest.alias("digest"))
            .join(written(copies, "repeated-payloads"), "digest", "left")
            .withColumn("revisits", F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        location, out = files.create(folder, ".warc.gz")
        seen: dict[str, int] = {}
        with out:
            while first is not None:
                for row in zip(*(first[c] for c in ("id", "url", "payload", "digest", "original", "revisits"))):
                    page, url, payload, digest, original, revisits = (v.as_py() for v in row)
                    name = record_id(page)
                    seen[name] = seen.get(name, 0) + 1
                    # Repeated rows need names of their own within a file.
                    unique = name if seen[name] == 1 else f"{name}:{seen[name]}"
                    out.write(capture_records(unique, url, payload, digest, record_id(original) if revisits else None))
                first = next(batches, None)
        yield pa.RecordBatch.from_pylist([{"archive": location}])

    return written(rows.mapInArrow(write, "archive string"), "archive-list")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode(errors="replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the given WARC files, a row each; ``payload`` is the HTTP body of responses.

    ``payload_length`` is the length that the HTTP header states, which revisits have, too.
    """
    columns = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.string()] * 7 + [pa.int64(), pa.binary()]

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a.as_py() for b in batches for a in b["archive"]):
            rows, held = [], 0
            with io.BufferedReader(gzip.GzipFile(fileobj=files.read(archive)), 1 << 18) as stream:
                for fields, block in parse_records(stream):
                    kind, payload, length = fields.get("warc-type"), None, None
                    if kind in ("response", "revisit"):
                        head, _, body = block.partition(b"\r\n\r\n")
                        stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
                        length = int(stated[1]) if stated else len(body)
                        payload = body if kind == "response" else None
                    name, together, refers = (v and v.strip("<>") for v in map(
                        fields.get, ("warc-record-id", "warc-concurrent-to", "warc-refers-to")))
                    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
                    rows.append((archive, kind, name, together, refers, fields.get("warc-target-uri"), digest, length,
                                 payload))
                    held += len(block)
                    if held > READ_BYTES or len(rows) >= 10_000:
                        yield flush(rows)
                        rows, held = [], 0
            if rows:
                yield flush(rows)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, and the structs ``request``, ``response`` and ``metadata``.

    Records join through their concurrent-to identifiers within an archive. ``response`` is a response or a revisit; a
    part that an archive lacks is null. Works on any columns that the records have.
    """
    parts = F.struct(*(c for c in records.columns if c not in ("archive", "concurrent_to")))
    kind = F.col("record_type")
    pick = lambda chosen: F.first(F.when(chosen, parts), ignorenulls=True)
    return (records.groupBy("archive", F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(pick(kind == "request").alias("request"),
                 pick(kind.isin("response", "revisit")).alias("response"),
                 pick(kind == "metadata").alias("metadata")))
