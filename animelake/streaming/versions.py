"""Per-batch outputs of the streaming jobs, written once per attempt and never over earlier files.

``foreachBatch`` may run a batch again after a failure or a restart.  Every
run of batch ``id`` writes to ``<root>/batch=<id>/attempt=<random>``; an
attempt counts once its ``_SUCCESS`` marker exists.  A replayed batch covers
the same input offsets and state, so any finished attempt is that batch's
output: readers take the latest finished attempt of each batch, a failed
attempt is never read, and nothing is deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from animelake.session import is_complete

_BATCH = re.compile(r"^batch=(\d+)$")
_ATTEMPT = re.compile(r"^attempt=[0-9a-f]{32}$")


def attempt_path(root: str, batch_id: int) -> str:
    """A new folder for one run of batch ``batch_id`` under ``root``."""
    return f"{root.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def finished_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> folder of its latest finished attempt, for every batch under ``root`` that finished."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    out: dict[int, str] = {}
    for st in fs.listStatus(path):
        m = _BATCH.match(st.getPath().getName())
        if not (m and st.isDirectory()):
            continue
        batch_dir = f"{root.rstrip('/')}/{st.getPath().getName()}"
        attempts = sorted(a.getPath().getName() for a in fs.listStatus(st.getPath()) if _ATTEMPT.match(a.getPath().getName()))
        done = [a for a in attempts if is_complete(spark, f"{batch_dir}/{a}")]
        if done:
            out[int(m.group(1))] = f"{batch_dir}/{done[-1]}"
    return out


def completed_versions(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches under ``root`` with a finished attempt, ascending."""
    return sorted(finished_batches(spark, root))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest finished batch under ``root``, or None."""
    done = finished_batches(spark, root)
    return done[max(done)] if done else None
