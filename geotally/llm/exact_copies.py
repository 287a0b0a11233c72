"""Exact deduplication by a tree merge of sorted digest runs.

A partition of the documents' digests becomes a sorted run with one row per digest. Runs then
meet in rounds: ``fan_in`` neighbouring runs exchange slices of the digests, and each task
merges the slices it receives, keeping the wanted identifier and the number of copies. A run of
many partitions has as many slices, so a task merges about one partition's rows in every round.

A text that fills a third of the input enters the first exchange with one row per run, so no
task receives all of its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from geotally.llm.common import saved, table_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOT = 10_000        # a text with more than this fraction of all rows is hot; there are at most as many
FLUSH = 1_000_000   # digests that a task sorts at once

KEY = 40            # bytes of a SHA-256 digest and a length
ROW = np.dtype([("key", f"S{KEY}"), ("keep_id", "<i8"), ("named", "u1"), ("copies", "<i8")])
RUNS = pa.schema([("run", pa.int32()), ("slice", pa.int64()), ("rows", pa.binary())])
RUNS_SQL = "run int, slice long, rows binary"
COPIES_SQL = "copied binary, keep_id long, copies long"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null is the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def text_key(text: Column) -> Column:
    """Digest and length in bytes of a text, as one binary value."""
    return F.unhex(F.concat(F.sha2(text, 256), F.lpad(F.hex(F.octet_length(text)), 16, "0")))


def merged(runs: list[np.ndarray], best: np.ufunc) -> np.ndarray:
    """One sorted run with a row per key. The stable sort merges stretches that are in order."""
    rows = np.concatenate(runs)
    rows = rows[np.argsort(rows["key"], kind="stable")]
    starts = np.flatnonzero(np.r_[True, rows["key"][1:] != rows["key"][:-1]])
    out = rows[starts]
    for name, reduce in (("keep_id", best), ("named", np.maximum), ("copies", np.add)):
        out[name] = reduce.reduceat(rows[name], starts)
    return out


def sliced(run: int, rows: np.ndarray, bits: int) -> pa.RecordBatch:
    """A sorted run cut where the first ``bits`` bits of its keys change."""
    lead = np.frombuffer(rows["key"].tobytes(), ">u8").reshape(len(rows), -1)[:, 0].astype(np.uint64) >> np.uint64(64 - bits)
    starts = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
    return table_of({"run": [run] * len(starts), "slice": lead[starts].astype(np.int64),
                     "rows": [part.tobytes() for part in np.split(rows, starts[1:])]}, RUNS)


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 keep: str = "smallest", fan_in: int = 4) -> DataFrame:
    """For every document the one that stands for all documents of equal text.

    Texts are equal when identical after lower-casing A-Z; a null text is empty,
    and empty texts are equal to each other. Of equal texts the ``keep``
    ("smallest" or "largest") identifier stays. Equality is verified at every
    merge by the SHA-256 digest and the length in bytes. Rows that repeat an
    identifier each get a row; a null identifier stays only where no other has
    the text. Other columns are ignored. ``fan_in``, a power of two, is the number
    of runs that merge at once.

    Returns ``id, keep_id, group_size, kept, text_sha256`` with ``id`` named as
    in the input.
    """
    step = fan_in.bit_length() - 1
    if fan_in != 1 << step or not step:
        raise ValueError("fan_in must be a power of two above 1")
    best, unnamed = (np.minimum, np.iinfo(np.int64).max) if keep == "smallest" else (np.maximum, np.iinfo(np.int64).min)

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held = TaskContext.get().partitionId(), []
        for batch in batches:
            ids, keys = batch.columns
            rows = np.ones(len(ids), ROW)
            rows["key"] = np.frombuffer(b"".join(keys.to_pylist()), ROW["key"])
            rows["keep_id"], rows["named"] = ids.fill_null(unnamed).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
            held.append(rows)
            if sum(map(len, held)) >= FLUSH:
                yield sliced(run, merged(held, best), step)
                held = []
        if sum(map(len, held)):
            yield sliced(run, merged(held, best), step)

    def merge_to(bits: int):
        def merge(table: pa.Table) -> pa.Table:
            rows = merged([np.frombuffer(r, ROW) for r in table["rows"].to_pylist()], best)
            return pa.Table.from_batches([sliced(table["run"][0].as_py(), rows, bits)])
        return merge

    def merge_last(table: pa.Table) -> pa.Table:
        rows = merged([np.frombuffer(r, ROW) for r in table["rows"].to_pylist()], best)
        rows = rows[rows["copies"] > 1]
        keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), len(rows), [None, pa.py_buffer(rows["key"].tobytes())])
        return pa.table({"copied": keys.cast(pa.binary()), "keep_id": pa.array(rows["keep_id"], mask=rows["named"] == 0),
                         "copies": pa.array(rows["copies"])})

    keyed = saved(documents.select(F.col(id_column).cast("long").alias("id"), text_key(ascii_lower(F.col(text_column))).alias("key")), "digests")
    runs = saved(keyed.mapInArrow(sorted_runs, RUNS_SQL), "runs")
    parts = left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    bits = step
    while True:
        met = (runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
               .repartition(parts, "run", "slice").groupBy("run", "slice"))
        left, bits = -(-left // fan_in), bits + step
        if left == 1:
            break
        runs = met.applyInArrow(merge_to(bits), RUNS_SQL)
    copied = saved(met.applyInArrow(merge_last, COPIES_SQL), "copies")

    # Hot texts, at most HOT rows, are sent to all tasks; so their documents need no shuffle.
    is_hot = F.col("copies") > keyed.count() / HOT
    hot, match = F.broadcast(copied.where(is_hot)), F.col("key") == F.col("copied")
    joined = keyed.join(hot, match).unionByName(
        keyed.join(hot, match, "left_anti").join(copied.where(~is_hot), match, "left"))
    keep_id = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_column), keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex(F.substring("key", 1, 32))).alias("text_sha256"))
