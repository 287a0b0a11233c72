"""Spark session helpers.

Trip times are wall-clock times stored as UTC instants, so sessions run with
the UTC time zone. Scratch space for checkpoints, landing folders and written
tables comes from ``spark.checkpoint.dir``, which on a cluster names a shared
folder; only when it is unset (local runs, tests) is a fresh local folder made.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "geotally",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    AQE is on so that shuffle partition counts adapt to the data and skewed
    join partitions are split at run time; the UI is off because batch jobs
    have no use for a web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder. On a
    cluster the setting is needed, because executors and driver share no disk.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        configured = sc.getCheckpointDir()
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the scratch root for one run of a job."""
    path = f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        path = path[len("file:"):]
    if "://" not in path:
        os.makedirs(path, exist_ok=False)
    return path


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where it was loaded.

    Executors elsewhere need it installed or sent with ``--py-files``.
    """
    root = str(Path(__file__).resolve().parent.parent)
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
