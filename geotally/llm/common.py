"""Helpers shared by the text operators: saved tables, checked broadcasts, raw files."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from geotally.session import scratch_root

#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 500_000


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new path below the shared scratch folder; nothing exists there yet."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared scratch folder and read it back.

    This computes ``df`` once, cuts its lineage and survives lost executors.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS, count: int | None = None) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if it has at most ``rows`` rows.

    A larger table is returned as it is, so the join shuffles both sides.
    """
    return F.broadcast(df) if (df.count() if count is None else count) <= rows else df


def only_kept(documents: DataFrame, decisions: DataFrame, id_column: str) -> DataFrame:
    """Documents that ``decisions`` (``id, kept``) does not drop, each identifier once.

    Documents without an identifier always stay. Only dropped identifiers are joined.
    """
    decisions = saved(decisions.select(F.col(id_column).alias("decided"), "kept").where("decided is not null"), "decisions")
    dropped = small_side(decisions.where("not kept").select("decided"))
    left = documents.join(dropped, documents[id_column] == dropped["decided"], "left_anti")
    if decisions.groupBy("decided").count().where("count > 1").head(1):
        left = left.where(F.col(id_column).isNotNull()).dropDuplicates([id_column]).unionByName(left.where(F.col(id_column).isNull()))
    return left


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that executors share; makes the folder."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return system, path


def table_of(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
