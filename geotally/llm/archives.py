"""WARC archives of web pages, and their conversion to one gzip member per record.

``write_archives`` writes each partition's records as one gzip stream, the way crawlers
that compress whole files do. ``split_members`` inflates such a stream once, rewrites
every record as a gzip member of its own and writes the members' offsets beside the file,
so single records can be read without the rest. ``read_archives`` reads through the index.

Pages of equal payload are stored once: the page with the smallest identifier is a
``response`` record and the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from geotally.llm.common import open_folder, saved, small_side, table_of

GZIP = 31  # zlib's window setting for the gzip format
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    number = re.sub(r"[<>]|urn:page:", "", uri or "")
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head, which states the payload's length."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_uri(page_id), "WARC-Date": date,
              "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_uri(refers_to)}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and whole bytes of each record in a gzip file of one or many members.

    The file is inflated in pieces; no more than one record and one piece are in memory.
    """
    inflate, raw, text = zlib.decompressobj(GZIP), b"", bytearray()

    def more() -> bool:
        nonlocal inflate, raw
        raw = raw or source.read(CHUNK)
        if not raw:
            rest = inflate.decompress(b"", CHUNK)
            text.extend(rest)
            return bool(rest)
        if inflate.eof:
            inflate = zlib.decompressobj(GZIP)
        text.extend(inflate.decompress(raw, CHUNK))
        raw = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
        return True

    while True:
        looked = 0
        while (end := text.find(b"\r\n\r\n", max(0, looked - 3))) < 0:
            looked = len(text)
            if not more():
                if text.strip():
                    raise ValueError("the archive ends within a record's head")
                return
        fields = parsed_fields(bytes(text[:end]))
        size = end + 4 + int(fields["content-length"]) + 4
        while len(text) < size:
            if not more():
                raise ValueError("the archive ends within a record")
        yield fields, bytes(text[:size])
        del text[:size]


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages as ``id, url, html, original``: for revisits, the page that keeps the payload."""
    rows = pages.select(F.col("page_id").cast("long").alias("id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = saved(rows.select("id", F.unhex(F.sha1("html")).alias("digest"), F.octet_length("html").alias("n_bytes")), "payloads")
    shared = (keyed.where(F.col("n_bytes") >= least_bytes).groupBy("digest", "n_bytes")
              .agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = keyed.join(shared, ["digest", "n_bytes"]).where("not (id <=> original)").select(F.col("id").alias("page"), "original")
    revisits = small_side(saved(revisits.distinct(), "revisits"))
    return rows.join(revisits, F.col("id").eqNullSafe(F.col("page")), "left").select(
        "id", "url", "html", "original", F.col("original").isNotNull().alias("revisit"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page, one gzip stream per partition, to a folder that executors share.

    A null html is an empty payload, a null url becomes ``about:blank``. Payloads shorter than
    ``least_bytes`` are always stored. Returns the archives' names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, deflate, out = f"{uuid.uuid4().hex}.warc.gz", zlib.compressobj(1, zlib.DEFLATED, GZIP), None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                id_, url, html, original, revisit = row
                out.write(deflate.compress(record_bytes(id_, url, html.encode(), original, revisit, date)))
        if out:
            out.write(deflate.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return saved(with_originals(pages, least_bytes).mapInArrow(write, "archive string"), "archives")


def split_members(archives: DataFrame, source: str, folder: str) -> DataFrame:
    """Rewrite archives so that each record is a gzip member, with an index of offsets beside each.

    The index ``NAME.index`` has a JSON line per record: offset, length, type and record id.
    Archives that already have a member per record come out the same. Returns the new names.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old_system, old = open_folder(source)
        system, path = open_folder(folder)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                with (old_system.open_input_stream(f"{old}/{archive}", compression=None) as whole,
                      system.open_output_stream(f"{path}/{name}", compression=None) as out,
                      system.open_output_stream(f"{path}/{name}.index") as index):
                    for fields, record in records(whole):
                        deflate = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                        member = deflate.compress(record) + deflate.flush()
                        out.write(member)
                        entry = {"offset": offset, "length": len(member), "type": fields["warc-type"], "id": fields["warc-record-id"]}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_pydict({"archive": [name]})

    one_each = archives.repartition(max(1, archives.count()), "archive")
    return saved(one_each.mapInArrow(split, "archive string"), "members")


PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                  ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
PAGE_SQL = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def page_row(raw: bytes) -> tuple:
    """A record's row; a stored payload must match its digest."""
    end = raw.index(b"\r\n\r\n") + 4
    fields = parsed_fields(raw[:end])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    head, _, payload = raw[end:end + int(fields["content-length"])].partition(b"\r\n\r\n")
    size = int(parsed_fields(head)["content-length"])
    if fields["warc-type"] == "revisit":
        payload = None
    elif len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {fields['warc-record-id']}")
    return (page_of(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], size, digest,
            page_of(fields.get("warc-refers-to")), payload)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of archives with a member per record, found through their indexes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with system.open_input_stream(f"{path}/{archive}.index") as f:
                    entries = [json.loads(line) for line in f.read().splitlines()]
                with system.open_input_file(f"{path}/{archive}") as f:
                    for first in range(0, len(entries), 200):
                        rows = [page_row(zlib.decompress(f.read_at(e["length"], e["offset"]), GZIP)) for e in entries[first:first + 200]]
                        yield table_of(dict(zip(PAGE.names, zip(*rows))), PAGE)

    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(read, PAGE_SQL)
