"""Streaming query over the typed archive, run to completion and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.session import new_run_dir
from geotally.streaming import jobs


def stream_archive_hourly_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the trips table (all files in the first trigger), append each
    closed hour with a one-hour watermark, let the closing trigger run, and
    return what the Parquet sink committed."""
    run_dir = run_dir or new_run_dir(spark, "archive-hourly")
    query = jobs.start_archive_hourly_counts(spark, tables_dir, f"{run_dir}/out", f"{run_dir}/checkpoint")
    query.processAllAvailable()
    query.stop()
    return spark.read.parquet(f"{run_dir}/out")
