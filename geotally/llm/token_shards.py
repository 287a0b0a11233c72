"""Token ids in binary shards with constant-time access by document.

A shard is a pair of files. ``NAME.ids`` holds the ids of its documents back to back,
in ascending identifier order, as little-endian unsigned integers of 16 bits, or of 32
bits for vocabularies over 65,536. ``NAME.index`` is a NumPy archive: a minimal perfect
hash over the identifiers and, per slot, a fingerprint, the place of the first record
and the number of records, plus every record's end. ``manifest`` is a Parquet table with
one row per shard: its name, first and last identifier, and its ids' place in the whole.

Files get names of their own in every attempt of a task, and the manifest lists only
those of the attempts that counted, so retried tasks do no harm.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from geotally.llm.common import open_folder, table_of
from geotally.llm.perfect_hash import PerfectHash, mixed
from geotally.llm.tokens import piece_encoder, text_groups

NULL_KEY = -(1 << 63)  # stands for a null identifier
FINGERPRINT_SEED = 1000
SHARD = pa.schema([("name", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32())])
SHARD_SQL = "name string, first_id long, last_id long, n_ids long, width int"


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, FINGERPRINT_SEED) >> np.uint64(32)).astype(np.uint32)


def index_bytes(keys: np.ndarray, ends: np.ndarray) -> bytes:
    """The index of a shard whose records have the ascending ``keys`` and end at ``ends``."""
    distinct, first, number = np.unique(keys, return_index=True, return_counts=True)
    perfect = PerfectHash.build(distinct)
    slots = perfect.slots(distinct)
    columns = {"fingerprint": fingerprints(distinct), "record": first, "records": number}
    for name, values in columns.items():
        columns[name] = np.empty_like(values)
        columns[name][slots] = values
    out = io.BytesIO()
    np.savez(out, sizes=perfect.sizes, bits=np.packbits(perfect.bits), ends=ends, **columns)
    return out.getvalue()


class ShardIndex:
    def __init__(self, raw: bytes) -> None:
        data = np.load(io.BytesIO(raw))
        total = int(data["sizes"].sum())
        self.perfect = PerfectHash(data["sizes"], np.unpackbits(data["bits"], count=total).astype(bool))
        self.fingerprint, self.record, self.records, self.ends = (data[k] for k in ("fingerprint", "record", "records", "ends"))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every record of the keys in the shard: the key's position in ``keys``, start and end."""
        slots = self.perfect.slots(keys)
        asked = np.flatnonzero(slots >= 0)
        asked = asked[self.fingerprint[slots[asked]] == fingerprints(keys[asked])]
        number = self.records[slots[asked]]
        nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        record = np.repeat(self.record[slots[asked]], number) + nth
        starts = np.concatenate([[0], self.ends])
        return np.repeat(asked, number), starts[record], self.ends[record]


def write_token_shards(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                       id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write its ids, with ``end_id`` appended, to shards in ``folder``.

    ``folder`` is a new folder that all executors share. Documents are range-partitioned by
    identifier, and each partition becomes one shard. A null text is empty; null identifiers
    come first; rows that repeat an identifier are records side by side.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, end_id)
        width = 2 if len(encoder.ends_word) <= 1 << 16 else 4
        system, path = open_folder(folder)
        name, keys, ends, total = uuid.uuid4().hex, [], [], 0
        out = None
        for batch in batches:
            keys += [NULL_KEY if k is None else k for k in batch.column(0).to_pylist()]
            for _, texts in text_groups(batch.column(1).to_pylist()):
                encoded = encoder.encode(texts)
                for ids in encoded:
                    total += len(ids) // 4
                    ends.append(total)
                out = out or system.open_output_stream(f"{path}/{name}.ids")
                out.write(np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{width}").tobytes())
        if out:
            out.close()
            with system.open_output_stream(f"{path}/{name}.index") as index:
                index.write(index_bytes(np.array(keys, np.int64), np.array(ends, np.int64)))
            yield table_of({"name": [name], "first_id": [keys[0]], "last_id": [keys[-1]], "n_ids": [total], "width": [width]}, SHARD)

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    shards = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, SHARD_SQL)
    shards.write.parquet(f"{folder}/shards")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    (documents.sparkSession.read.schema(SHARD_SQL).parquet(f"{folder}/shards")
     .withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/manifest"))


def read_token_shards(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Look up documents by identifier: ``id, start, ids`` for each record found.

    ``keys`` has the identifiers in its first column; repeats count once. ``start`` is the
    number of ids in all shards before the record, ``ids`` the raw little-endian 32-bit ids.
    Each shard's index is opened once by the task that has the shard's keys.
    """
    shards = spark.read.parquet(f"{folder}/manifest").orderBy("first_id").collect()  # one row per shard
    firsts, lasts = (np.array([s[c] for s in shards], np.int64) for c in ("first_id", "last_id"))
    places = [(s.name, s.start, s.width) for s in shards]

    def shard_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_ = batch.column(0).fill_null(NULL_KEY).to_numpy(zero_copy_only=False)
            at = np.searchsorted(firsts, id_, "right") - 1
            known = (at >= 0) & (id_ <= lasts[at]) if len(firsts) else np.zeros(len(id_), bool)
            yield pa.RecordBatch.from_arrays([pa.array(at[known].astype(np.int32)), pa.array(id_[known])], names=["shard", "id"])

    def look_up(asked: pa.Table) -> pa.Table:
        name, start, width = places[asked["shard"][0].as_py()]
        system, path = open_folder(folder)
        with system.open_input_stream(f"{path}/{name}.index") as f:
            index = ShardIndex(f.read())
        wanted = np.unique(asked["id"].to_numpy())
        which, first, last = index.find(wanted)
        with system.open_input_file(f"{path}/{name}.ids") as f:
            raw = [np.frombuffer(f.read_at((b - a) * width, a * width), f"<u{width}").astype("<u4").tobytes()
                   for a, b in zip(first.tolist(), last.tolist())]
        id_ = wanted[which]
        return pa.table({"id": pa.array(id_, mask=id_ == NULL_KEY), "start": start + first, "ids": pa.array(raw, pa.binary())})

    found = keys.select(F.col(keys.columns[0]).cast("long").alias("id")).mapInArrow(shard_of, "shard int, id long")
    # The keys are tiny but each draws in a whole document, so their partitions must not be merged by size.
    return (found.repartition(max(len(shards), 1), "shard").groupBy("shard").applyInArrow(look_up, "id long, start long, ids binary"))
