"""Removal of byte strings that repeat anywhere in the corpus, by sorting sampled suffixes.

Every string of ``width`` bytes that also starts earlier is removed. Sorting the suffixes of
all bytes would move many times the corpus, so only some suffixes are sorted:

* A string's *anchor* is the substring of ``ANCHOR`` bytes in it with the smallest hash, so
  equal strings have equal anchors in equal places. Neighbouring strings mostly share theirs;
  the bytes that they cover together are a block.
* Suffixes at anchors are range-partitioned by their leading tokens, the hashes of the anchor
  and of its block, at splitters sampled from the corpus. Buckets sort locally, and equal
  neighbours show which blocks start earlier elsewhere. An anchor that meets a splitter
  counts as shared, which settles comparisons across boundaries.
* First blocks whose anchor occurs in other blocks too may still hold single repeated
  strings. Only their strings are hashed one by one and sorted in the same way.

Rows travel packed in arrays. Each task first drops what repeats within its own rows, so a
passage in a third of all documents sends one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from geotally.llm.common import saved, table_of
from geotally.llm.shingles import POWERS, Powers, mixed
from geotally.llm.tokens import text_groups

ANCHOR = 24
SAMPLE = 4000        # documents that the splitters are taken from at least, about
BUCKET_TEXT = 1 << 28  # bytes of text whose suffixes share a bucket, about
FLUSH = 1_000_000    # packed rows held by a task at once
NULL_ID = (1 << 63) - 1
CHECK = Powers(0xD1B54A32D192ED03)

SUFFIX = np.dtype([("a", "<u8"), ("b", "<u8"), ("doc", "<i8"), ("at", "<u4"), ("n", "<u1")])
STRING = np.dtype([("a", "<u8"), ("b", "<u4"), ("doc", "<i8"), ("at", "<u4"), ("n", "<u1")])
SPAN = np.dtype([("doc", "<i8"), ("at", "<u4"), ("n", "<u1")])
KNOWN, REPEAT, SHARED = "known", "repeat", "shared"
PACKED = pa.schema([("kind", pa.string()), ("bucket", pa.int32()), ("rows", pa.binary())])
PACKED_SQL = "kind string, bucket int, rows binary"


HASHES = ("a", "b")


def packed(rows: np.ndarray) -> bytes:
    """Rows in the order of their places: hashes as they are, then compressed differences of the places."""
    hashes = b"".join(np.ascontiguousarray(rows[name]).tobytes() for name in rows.dtype.names if name in HASHES)
    places = b"".join(np.diff(rows[name], prepend=rows.dtype[name].type(0)).tobytes() for name in SPAN.names)
    return len(rows).to_bytes(8, "little") + hashes + zstandard.ZstdCompressor(level=1).compress(places)


def unpacked(raws: list[bytes], kind: np.dtype) -> np.ndarray:
    parts = []
    for raw in raws:
        part, at = np.empty(int.from_bytes(raw[:8], "little"), kind), 8
        for name in (n for n in kind.names if n in HASHES):
            part[name] = np.frombuffer(raw, kind[name], len(part), at)
            at += len(part) * kind[name].itemsize
        places, at = zstandard.ZstdDecompressor().decompress(raw[at:]), 0
        for name in SPAN.names:
            part[name] = np.cumsum(np.frombuffer(places, kind[name], len(part), at), dtype=kind[name])
            at += len(part) * kind[name].itemsize
        parts.append(part)
    return np.concatenate(parts) if parts else np.empty(0, kind)


def dealt(kind: str, rows: np.ndarray, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packed rows, one output row per bucket."""
    if len(rows):
        order = np.argsort(bucket, kind="stable")
        rows, bucket = rows[order], bucket[order]
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        yield table_of({"kind": [kind] * len(starts), "bucket": bucket[starts].astype(np.int32),
                        "rows": [packed(r) for r in np.split(rows, starts[1:])]}, PACKED)


def by_document(kind: str, rows: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    rows = rows[np.lexsort((rows["at"], rows["doc"]))]
    spans = np.empty(len(rows), SPAN)
    for name in SPAN.names:
        spans[name] = rows[name]
    return dealt(kind, spans, (mixed(spans["doc"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64))


def prefix_sums(raw: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers.upto(len(raw))
    return np.r_[np.uint64(0), np.cumsum((raw + np.uint64(1)) * up[:len(raw)], dtype=np.uint64)], down


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def anchored_blocks(docs: list[int], texts: list[bytes], width: int) -> np.ndarray:
    """The blocks of some texts: hashes of anchor and bytes, document, first string, number of strings."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    if len(raw) < width:
        return np.empty(0, SUFFIX)
    sums, down = prefix_sums(raw, POWERS)
    value = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(raw) - ANCHOR + 1])
    low = np.uint64(len(raw).bit_length())
    place = np.arange(len(value), dtype=np.uint64)
    anchor = (sliding_minimum((value >> low << low) | place, width - ANCHOR + 1) & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    inside = np.ones(len(raw) + 1, bool)
    for begin, end in zip((ends - sizes).tolist(), ends.tolist()):
        inside[max(begin, end - width + 1):end] = False
    strings = np.flatnonzero(inside[:len(anchor)])
    if not len(strings):
        return np.empty(0, SUFFIX)
    of = anchor[strings]
    starts = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (strings[1:] != strings[:-1] + 1)])
    first, number = strings[starts], np.diff(np.r_[starts, len(strings)])
    text = np.searchsorted(ends, first, "right")
    out = np.empty(len(starts), SUFFIX)
    out["a"], out["n"] = value[of[starts]], number
    out["b"] = mixed((sums[first + number - 1 + width] - sums[first]) * down[first] + number.astype(np.uint64))
    out["doc"], out["at"] = np.array(docs, np.int64)[text], first - (ends - sizes)[text]
    return out


def hashed_strings(doc: int, text: bytes, blocks: np.ndarray, width: int) -> np.ndarray:
    """Each string of the given blocks of one text."""
    at = np.repeat(blocks["at"].astype(np.int64), blocks["n"])
    at += np.arange(len(at)) - np.repeat(np.cumsum(blocks["n"], dtype=np.int64) - blocks["n"], blocks["n"])
    raw, out = np.frombuffer(text, np.uint8), np.empty(len(at), STRING)
    for name, powers in (("a", POWERS), ("b", CHECK)):
        sums, down = prefix_sums(raw, powers)
        out[name] = mixed((sums[at + width] - sums[at]) * down[at]) & np.uint64(np.iinfo(out.dtype[name]).max)
    out["doc"], out["at"], out["n"] = doc, at, 1
    return out


def in_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by hashes, then place in the corpus, and which are the first of their hashes."""
    rows = rows[np.lexsort((rows["at"], rows["doc"], rows["b"], rows["a"]))]
    first = np.ones(len(rows), bool)
    first[1:] = (rows["a"][1:] != rows["a"][:-1]) | (rows["b"][1:] != rows["b"][:-1])
    return rows, first


class Splitters:
    """Bounds of the buckets in the order of both hashes."""

    def __init__(self, sample: np.ndarray, buckets: int) -> None:
        ordered, _ = in_order(sample)
        self.rows = ordered[np.arange(1, buckets) * len(ordered) // buckets] if len(ordered) else ordered[:0]
        self.anchors = np.unique(self.rows["a"])

    def bucket(self, rows: np.ndarray) -> np.ndarray:
        """The number of splitters that are not above each row."""
        a, b = self.rows["a"], self.rows["b"]
        out = np.searchsorted(a, rows["a"], "left")
        for i in np.flatnonzero(np.isin(rows["a"], self.anchors)) if len(a) else ():
            end = np.searchsorted(a, rows["a"][i], "right")
            out[i] += np.searchsorted(b[out[i]:end], rows["b"][i], "right")
        return out


def sent(collected: Iterator[np.ndarray], bucket: Callable, buckets: int) -> Iterator[pa.RecordBatch]:
    """Send rows to their buckets; those that repeat an earlier row of this task are settled."""
    held, size = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        rows, first = in_order(np.concatenate(held))
        yield from by_document(KNOWN, rows[~first], buckets)
        rows = rows[first]
        rows = rows[np.lexsort((rows["at"], rows["doc"]))]
        yield from dealt(SHARED, rows, bucket(rows))

    for rows in collected:
        held.append(rows)
        size += len(rows)
        if size >= FLUSH:
            yield from flush()
            held, size = [], 0
    if size:
        yield from flush()


def id_of(value: int | None) -> int:
    return NULL_ID if value is None else value


def blocks_of(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        docs = [id_of(v) for v in batch.column(0).to_pylist()]
        for first, texts in text_groups(batch.column(1).to_pylist()):
            yield anchored_blocks(docs[first:first + len(texts)], [(t or "").encode() for t in texts], width)


def compared(buckets: int, splitting: np.ndarray | None):
    """Sort a bucket: repeats, and with ``splitting`` also first blocks that share their anchor."""

    def compare(table: pa.Table) -> pa.Table:
        known = table["kind"][0].as_py() == KNOWN
        if known:
            batches = [table_of({"kind": [REPEAT], "bucket": table["bucket"][:1], "rows": [packed(unpacked(table["rows"].to_pylist(), SPAN))]}, PACKED)]
            return pa.Table.from_batches(batches)
        rows, first = in_order(unpacked(table["rows"].to_pylist(), STRING if splitting is None else SUFFIX))
        batches = list(by_document(REPEAT, rows[~first], buckets))
        if splitting is not None:
            rows = rows[first]
            same = rows["a"][1:] == rows["a"][:-1]
            batches += by_document(SHARED, rows[np.r_[False, same] | np.r_[same, False] | np.isin(rows["a"], splitting)], buckets)
        return pa.Table.from_batches(batches, PACKED)

    return compare


def per_document(table: pa.Table) -> pa.Table:
    """All spans of each document of a bucket, in order."""
    rows = unpacked(table["rows"].to_pylist(), SPAN)
    rows = rows[np.lexsort((rows["at"], rows["doc"]))]
    starts = np.flatnonzero(np.r_[True, rows["doc"][1:] != rows["doc"][:-1]])
    return pa.table({"doc": rows["doc"][starts], "spans": pa.array([packed(r) for r in np.split(rows, starts[1:])], pa.binary())})


def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as Zstandard frames, which halves what the joins by document move."""
    deflate = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([id_of(v) for v in batch.column(0).to_pylist()], pa.int64()),
             pa.array([deflate.compress((t or "").encode()) for t in batch.column(1).to_pylist()], pa.binary())], names=["id", "text"])


def removed_runs(spans: np.ndarray, width: int, size: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the strings cover."""
    begin = spans["at"].astype(np.int64)
    end = np.minimum(np.maximum.accumulate(begin + spans["n"] - 1 + width), size)
    starts = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]])
    return list(zip(begin[starts].tolist(), end[np.r_[starts[1:] - 1, len(end) - 1]].tolist()))


CUT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                 ("kept_sha256", pa.string()), ("kept", pa.binary())])
CUT_SQL = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 100) -> DataFrame:
    """Remove each byte of a text covered by a string of ``width`` bytes that also starts earlier.

    Earlier means in a document with a smaller identifier, or before in the same document.
    Texts are UTF-8 bytes and null is empty; strings never cross documents and are judged on the
    input. A null identifier comes last. Rows that repeat an identifier should hold one text;
    what is found in any of them is removed from each. ``width`` is between 48 and 250.
    The number of buckets grows with the text, so that tasks keep their size.

    Returns ``id, n_bytes, n_removed, n_spans, kept_sha256, kept``: sizes, the number of removed
    runs, and the digest and bytes of what is left (which may no longer be valid UTF-8).
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    number, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_TEXT)

    def grouped(packs, *keys):
        return packs.repartition(buckets, *keys).groupBy(*keys)

    def sampled(batches):
        for blocks in blocks_of(batches, width):
            yield table_of({"kind": [""], "bucket": [0], "rows": [packed(blocks[::8])]}, PACKED)

    sample = rows.sample(min(1.0, max(SAMPLE, 4 * buckets) / max(1, number)), seed=1).mapInArrow(sampled, PACKED_SQL).collect()
    splitters = Splitters(unpacked([bytes(r.rows) for r in sample], SUFFIX), buckets)

    def send_blocks(batches):
        return sent(blocks_of(batches, width), splitters.bucket, buckets)

    blocks = saved(grouped(rows.mapInArrow(send_blocks, PACKED_SQL), "kind", "bucket")
                   .applyInArrow(compared(buckets, splitters.anchors), PACKED_SQL), "blocks")
    texts = rows.mapInArrow(compressed, "id long, text binary")
    shared = grouped(blocks.where(F.col("kind") == SHARED), "bucket").applyInArrow(per_document, "doc long, spans binary")

    def send_strings(batches):
        inflate = zstandard.ZstdDecompressor()
        found = (hashed_strings(doc, inflate.decompress(text), unpacked([spans], SPAN), width)
                 for batch in batches for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)))
        return sent(found, lambda r: (r["a"] % np.uint64(buckets)).astype(np.int64), buckets)

    strings = grouped(texts.join(shared, F.col("id") == F.col("doc")).select("id", "text", "spans").mapInArrow(send_strings, PACKED_SQL),
                      "kind", "bucket").applyInArrow(compared(buckets, None), PACKED_SQL)
    repeats = grouped(blocks.where(F.col("kind") == REPEAT).unionByName(strings), "bucket").applyInArrow(per_document, "doc long, spans binary")

    def cut(batches):
        inflate = zstandard.ZstdDecompressor()
        for batch in batches:
            out = {name: [] for name in CUT.names}
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                text = inflate.decompress(text)
                runs = removed_runs(unpacked([spans], SPAN), width, len(text)) if spans else []
                kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in runs)], [*(b for b, _ in runs), len(text)]))
                row = (None if doc == NULL_ID else doc, len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept)
                for column, value in zip(out.values(), row):
                    column.append(value)
            yield table_of(out, CUT)

    return (texts.join(repeats, F.col("id") == F.col("doc"), "left").select("id", "text", "spans")
            .mapInArrow(cut, CUT_SQL).withColumnRenamed("id", id_column))
