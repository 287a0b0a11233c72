"""Measured sizes of small tables, so that only those that fit are sent to every executor."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BYTES = 128 << 20
ROW_BYTES = 32  # what a row of a broadcast hash table costs besides its values


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes in memory; 8 for numbers, times and nulls."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value) + 8
    elif isinstance(kind, T.StructType):
        size = reduce(add, [value_bytes(value[f.name], f.dataType) for f in kind])
    elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.StructType, T.StringType, T.ArrayType)):
        size = F.aggregate(value, F.lit(8).cast("long"), lambda total, v: total + value_bytes(v, kind.elementType))
    elif isinstance(kind, T.ArrayType):
        size = F.size(value) * 8 + 8
    else:
        return F.lit(8).cast("long")
    return F.coalesce(size.cast("long"), F.lit(8).cast("long"))


def table_bytes(df: DataFrame) -> Column:
    """An aggregate over ``df`` that adds up the bytes of its rows; 0 for an empty table."""
    row = reduce(add, [value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema], F.lit(ROW_BYTES))
    return F.coalesce(F.sum(row), F.lit(0))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, marked for broadcast if it takes at most ``limit`` bytes; else joins shuffle both sides."""
    return F.broadcast(df) if df.agg(table_bytes(df)).first()[0] <= limit else df
