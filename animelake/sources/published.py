"""Publishing a result as a new version of a folder, never over earlier output.

A write lands in ``<folder>/v=<UTC time>-<random id>``, a folder no run has
used before, and the version counts once Spark's ``_SUCCESS`` marker exists.
Readers take the latest completed version.  A new run therefore replaces the
earlier output for every reader, while nothing an earlier run wrote is
deleted, and a write that died half-way (a lost driver, a killed job) is
simply never chosen.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from animelake.session import is_complete

_VERSION = re.compile(r"^v=\d{8}T\d{12}-[0-9a-f]{8}$")


def new_version(folder: str) -> str:
    """A version folder under ``folder`` that sorts after every earlier one."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{folder.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def completed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the finished versions under ``folder``, oldest first."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory())
    base = folder.rstrip("/")
    return [f"{base}/{n}" for n in names if _VERSION.match(n) and is_complete(spark, f"{base}/{n}")]


def latest_version(spark: SparkSession, folder: str) -> str | None:
    done = completed_versions(spark, folder)
    return done[-1] if done else None


def publish(folder: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a new version of ``folder``; return the version's path.

    ``write`` should refuse an existing path (``mode("errorifexists")``); the path is always new.
    """
    path = new_version(folder)
    write(path)
    return path


def latest_or_publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """The latest finished version of ``folder``, or a newly published one if none finished.

    Lets an interrupted job resume: finished steps are reused, unfinished ones
    are written again into a fresh version beside the abandoned attempt.
    """
    return latest_version(spark, folder) or publish(folder, write)
