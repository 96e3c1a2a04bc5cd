"""Session helpers: time zone pinning and the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar parts, dates and the text form of timestamps all follow the
    session zone; trip times are UTC instants, so every job pins UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that stage data, keep logs or cut lineage write below this folder,
    which must be visible to every executor (HDFS, S3, a shared mount).  The
    setting is read from the running session.  A cluster session that names
    none raises an error; a local one uses a folder below
    ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if root is None:
            if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            root = f"{warehouse}/_velostar_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/velostar/{job}-{uuid.uuid4().hex[:12]}"
