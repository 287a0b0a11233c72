"""Sinks, triggers and run control for streaming jobs.

Every writer gets its own checkpoint, which records the files already taken
from the source and the state of aggregations, so a restarted query neither
re-reads a file nor re-emits a window. Window structs never reach a sink:
results are flattened to ``window_start`` / ``window_end`` first.

``foreachBatch`` stores here are idempotent: batch ``N`` is written to its own
``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces its earlier attempt instead of adding rows twice. The batch stays a
distributed DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

EVERY_ROW = 2 ** 31 - 1  # the largest number of rows that the console sink takes
CSV_OPTIONS = {"header": "false", "timeZone": "UTC"}


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger`` is a processing-time interval (e.g. ``"10 seconds"``),
    ``"availableNow"`` for a bounded run over what has landed, or ``None`` for
    back-to-back micro-batches."""
    if trigger is None:
        return writer
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def stream_writer(df: DataFrame, checkpoint: str, output_mode: str = "append",
                  trigger: str | None = None, query_name: str | None = None) -> DataStreamWriter:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger)


def run_for(query: StreamingQuery, run_seconds: float | None) -> StreamingQuery:
    """Let a started query run for ``run_seconds`` (or until it ends by itself,
    as an ``availableNow`` run does), then stop it cleanly."""
    if run_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(run_seconds)
        query.stop()
    return query


# --- file sinks -------------------------------------------------------------

def to_files(writer: DataStreamWriter, fmt: str, path: str, **options) -> StreamingQuery:
    """File sink (csv, parquet, text...): files plus a commit log, so readers
    see exactly the committed files."""
    return writer.format(fmt).options(**options).start(path)


def to_csv(writer: DataStreamWriter, path: str) -> StreamingQuery:
    """CSV without header; timestamps as ``yyyy-MM-ddTHH:mm:ss.SSS`` plus the
    UTC offset (``Z``)."""
    return to_files(writer, "csv", path, **CSV_OPTIONS)


def to_table(df: DataFrame, table: str, checkpoint: str, trigger: str | None,
             output_mode: str = "append", fmt: str = "csv", location: str | None = None) -> StreamingQuery:
    """Stream into a named catalog table, creating it (as ``fmt``) if absent.
    The trigger is set on the writer before the query starts."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE {table} ({cols}) USING {fmt} OPTIONS (timeZone 'UTC'){where}")
    writer = stream_writer(df, checkpoint, output_mode, trigger)
    return writer.format(fmt).toTable(table)


def to_console(writer: DataStreamWriter, num_rows: int = EVERY_ROW) -> StreamingQuery:
    """Print the result on each trigger, untruncated; all rows unless ``num_rows`` is given."""
    return writer.format("console").option("truncate", "false").option("numRows", num_rows).start()


def to_batches(writer: DataStreamWriter, callback: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Hand each micro-batch to ``callback(batch_df, batch_id)``."""
    return writer.foreachBatch(callback).start()


# --- foreachBatch stores ----------------------------------------------------

def batch_store(path: str, derive: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """Callback appending what ``derive`` makes of each micro-batch, tagged with its
    batch id, to a Parquet store; a replayed batch overwrites its own folder."""
    def store(batch: DataFrame, batch_id: int) -> None:
        derive(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return store


def snapshot_store(path: str, keep: int = 2) -> Callable[[DataFrame, int], None]:
    """Callback for complete-mode streams, whose every batch is the whole
    table: ``keep`` places take turns, and batch ``N`` replaces the oldest
    snapshot. The store thus never holds more than ``keep`` snapshots, whatever
    the number of triggers and restarts, and the one before stays readable
    while the next is written. A reader takes the highest ``batch_id``
    (``latest_snapshot``)."""
    def store(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        snapshot.write.mode("overwrite").parquet(f"{path}/place={batch_id % keep}")
    return store


def read_batch_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch or snapshot store, with their ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).option("basePath", path).parquet(path).select(*full.names)


def latest_per_key(store: DataFrame, key: list[str]) -> DataFrame:
    """For each key, the row of the latest batch that emitted it (update-mode
    streams re-emit a window whenever its count changes)."""
    newest = store.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return store.join(newest, key + ["batch_id"], "inner")


def latest_snapshot(store: DataFrame) -> DataFrame:
    """The table as of the last batch of a complete-mode store."""
    last = store.agg(F.max("batch_id")).first()[0]
    return store.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def split_store(routes: dict[str, Callable[[DataFrame], DataFrame]],
                paths: dict[str, str],
                prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """Callback writing several derived tables from one micro-batch, each to
    its own idempotent ``batch_id=N`` folder. What ``prepare`` makes of the
    batch is cached while the outputs are written, so it is computed once."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch).persist()
        try:
            for name, derive in routes.items():
                fmt = "text" if name.endswith("log") else "parquet"
                derive(batch).write.mode("overwrite").format(fmt).save(f"{paths[name]}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return store
