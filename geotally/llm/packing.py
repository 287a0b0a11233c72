"""Best-fit packing planned on the histogram of lengths.

Only counts per length reach the driver, at most one per length up to the capacity.
Best-fit decreasing runs on those counts and yields slots: for a range of ranks within
a length, where each piece goes. Pieces then take slots by their rank within their
length, which is the piece's place in its partition plus the counts of the partitions
before, so no length is gathered in one task.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from geotally.llm.common import saved, table_of
from geotally.llm.tokens import piece_encoder, text_groups

PIECE = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64()), ("part", pa.int32()), ("place", pa.int64())])
PIECE_SQL = "id long, piece int, start long, length long, ids_crc32 long, part int, place long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token counts and checksums of each document's pieces of at most ``capacity`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(tokenizer, end_id), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)  # pieces of each length so far
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, texts in text_groups(batch.column(1).to_pylist()):
                out = {name: [] for name in PIECE.names}
                for name, ids in zip(names[first:], encoder.encode(texts)):
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at:at + 4 * capacity]
                        n = len(piece) // 4
                        row = (name, k, at // 4, n, zlib.crc32(piece), part, int(seen[n]))
                        seen[n] += 1
                        for column, value in zip(out.values(), row):
                            column.append(value)
                yield table_of(out, PIECE)

    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(cut, PIECE_SQL)


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts of equal lengths.

    Returns rows ``length, first_rank, first_bin, per_bin, offset``, ordered by length and
    rank: pieces from ``first_rank`` on fill bins from ``first_bin`` on, ``per_bin`` in each,
    starting at ``offset``.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # space left -> ranges of bins (first, number)
    spaces: list[int] = []                       # the keys of free, in order
    slots, bins = [], 0

    def put(space: int, first: int, number: int) -> None:
        if space and number:
            if space not in free:
                free[space] = []
                bisect.insort(spaces, space)
            free[space].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            k = bisect.bisect_left(spaces, length)
            if k == len(spaces):
                number = -(-left // (capacity // length))
                put(capacity, bins, number)
                bins += number
                continue
            space = spaces[k]
            first, number = free[space].pop()
            if not free[space]:
                del free[space], spaces[k]
            each = min(space // length, left)
            used = min(number, left // each)
            slots.append((length, rank, first, each, capacity - space))
            put(space, first + used, number - used)
            put(space - each * length, first, used)
            left, rank = left - used * each, rank + used * each
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document's ids into few sequences of at most ``capacity`` ids.

    Only documents longer than a sequence are cut. A null text is empty and consists of the
    end id alone. Rows that repeat an identifier are packed one by one. Returns ``id, piece,
    start, length, ids_crc32, sequence_id, offset``, ``id`` named as in the input.
    """
    pieces = saved(token_pieces(documents, tokenizer, capacity, end_id, id_column, text_column), "pieces")
    by_part = saved(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "lengths")
    plan = best_fit_plan({r[0]: r[1] for r in by_part.groupBy("length").agg(F.sum("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select(F.col("part").alias("p"), F.col("length").alias("l"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = (pieces.join(bases, (F.col("part") == F.col("p")) & (F.col("length") == F.col("l")))
              .select("id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("place")).alias("rank")))
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def take_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            slot = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            nth = rank - slot[:, 1]
            columns = [*batch.columns[:5], pa.array(slot[:, 2] + nth // slot[:, 3]), pa.array(slot[:, 4] + nth % slot[:, 3] * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "sequence_id", "offset"])

    schema = "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(take_slots, schema).withColumnRenamed("id", id_column)
