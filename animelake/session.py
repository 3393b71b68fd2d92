"""Session and storage-location helpers.

Jobs that write intermediate or final outputs put them under a shared folder
that the cluster names in ``spark.checkpoint.dir``.  The setting is read from
the running session; only a local session without one gets a private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "animelake", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI.

    Parsing and judging response bodies costs far more per byte than the
    reports do, so small shuffles are coalesced into partitions of at least
    256 KB rather than 1 MB, which keeps every core busy on small inputs;
    large shuffles are still cut at the 64 MB advisory size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    A local session without one gets a fresh private folder; a cluster session
    without one is refused, since a machine-local folder would not be shared.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="animelake-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stable_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A job folder that depends only on the job and its inputs, so reruns land in the same place."""
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/animelake/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used."""
    return f"{shared_root(spark)}/animelake/{job}/run-{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system so any scheme works."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` finished (its success marker exists)."""
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet") if is_local_path(folder) else f"{folder.rstrip('/')}/{name}.parquet"
