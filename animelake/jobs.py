"""Names of the runnable jobs, each a function of (spark, folder of tables) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from animelake.plans import (
    anl_reports, approx, audit, batches, catalog, charts, exports, history, ingest, loads, mal_reports, merge, related, repair, snapshots, visits,
)

Job = Callable[[SparkSession, str], DataFrame]


def _collect() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    modules = (
        anl_reports, mal_reports, charts, catalog, ingest, loads, exports, batches, snapshots, approx,
        audit, history, merge, related, repair, visits,
    )
    for module in modules:
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


JOBS: dict[str, Job] = _collect()
