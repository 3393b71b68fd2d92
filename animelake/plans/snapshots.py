"""Snapshots of the keyed anl catalog table and their append-only log.

A snapshot is a copy of the table in a new folder named
``snapshot_yyyyMMdd_HHmmss``.  The log gains a ``success`` row only after the
copy has been written, and a ``restored`` row after a restore; it is never
rewritten.  The log may start from an existing history table (``base_log``);
rows this code appends go to ``log_dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.operators.differences import table_difference
from animelake.plans.catalog import CATALOG_CHANGE_BATCH_SQL, apply_changes
from animelake.schemas import ANL_COLUMNS, CATALOG_TABLE_NAME, SNAPSHOT_LOG_SCHEMA
from animelake.session import fresh_dir, is_complete, path_exists
from animelake.sources.published import publish
from animelake.sources.tables import read_table, written_once


def snapshot_name(at: datetime) -> str:
    return "snapshot_" + at.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")


def read_log(spark: SparkSession, log_dir: str, base_log: DataFrame | None = None) -> DataFrame:
    """The whole log: ``base_log`` plus every row appended under ``log_dir``."""
    parts = []
    if base_log is not None:
        parts.append(base_log.select(*SNAPSHOT_LOG_SCHEMA.fieldNames()))
    if path_exists(spark, log_dir):
        parts.append(spark.read.schema(SNAPSHOT_LOG_SCHEMA).parquet(log_dir))
    if not parts:
        return spark.createDataFrame([], SNAPSHOT_LOG_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _append_log(spark: SparkSession, log_dir: str, name: str, table: str, created_at: datetime, status: str) -> None:
    row = [(name, table, created_at, status, datetime.now(timezone.utc))]
    spark.createDataFrame(row, SNAPSHOT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_dir)


def snapshot_table(
    spark: SparkSession,
    table: DataFrame,
    root: str,
    log_dir: str,
    at: datetime,
    base_log: DataFrame | None = None,
    table_name: str = CATALOG_TABLE_NAME,
) -> DataFrame:
    """Copy ``table`` to ``<root>/<snapshot name>`` and log it; refuses a name already used."""
    at = at.astimezone(timezone.utc).replace(microsecond=0)
    name = snapshot_name(at)
    target = f"{root.rstrip('/')}/{name}"
    if path_exists(spark, target) or read_log(spark, log_dir, base_log).where(F.col("name") == name).limit(1).count():
        raise FileExistsError(f"snapshot {name} already exists")
    table.write.mode("errorifexists").parquet(target)
    _append_log(spark, log_dir, name, table_name, at, "success")
    return spark.read.parquet(target)


def snapshot_history(log: DataFrame) -> DataFrame:
    """One row per snapshot: id (its name), name, created_at and current status, oldest first.

    created_at comes from the earliest ``success`` row (else the earliest row);
    status from the latest row, a tie going to ``restored``.
    """
    is_success = F.col("status") == "success"
    hist = log.groupBy("name").agg(
        F.min_by(F.col("created_at"), F.struct((~is_success).alias("s"), F.col("logged_at"))).alias("created_at"),
        F.max_by(F.col("status"), F.struct(F.col("logged_at"), (F.col("status") == "restored").alias("r"))).alias("status"),
    )
    return hist.select(F.col("name").alias("id"), "name", "created_at", "status").orderBy("name")


def restore_snapshot(
    spark: SparkSession, root: str, name: str, target: str, log_dir: str, base_log: DataFrame | None = None
) -> DataFrame:
    """Bring the table kept as versions under ``target`` back to snapshot ``name`` and log the restore.

    The snapshot's rows are published as the newest version of ``target``
    (see :mod:`animelake.sources.published`), so readers of the table see the
    restored rows while no earlier version is deleted.  A snapshot that
    is unknown, was never logged or did not finish raises an error before anything is written or logged.
    """
    source = f"{root.rstrip('/')}/{name}"
    entry = (
        read_log(spark, log_dir, base_log)
        .where((F.col("name") == name) & (F.col("status") == "success"))
        .orderBy("logged_at")
        .select("table_name", "created_at")
        .first()
    )
    if entry is None or not is_complete(spark, source):
        raise FileNotFoundError(f"no finished snapshot named {name}")
    restored = publish(target, lambda p: spark.read.parquet(source).write.mode("errorifexists").parquet(p))
    _append_log(spark, log_dir, name, entry.table_name, entry.created_at, "restored")
    return spark.read.parquet(restored)


def restore_effects(snapshot: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """What restoring ``snapshot`` over ``table`` would do to each key that it affects.

    ``effect`` is ``return`` for a row that only the snapshot has, ``remove`` for one
    that only the table has, and ``revert`` for one with other values; ``fields``
    names the columns that a revert would change.
    """
    effect = F.when(F.col("only_before"), "return").when(F.col("only_after"), "remove").otherwise("revert")
    return table_difference(snapshot, table, key).select(key, effect.alias("effect"), "fields")


def snapshot_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """What bringing back the catalog in ``folder`` would undo after its change feed was applied."""
    catalog = read_table(spark, folder, "anl_catalog")
    changed = written_once(apply_changes(catalog, read_table(spark, folder, "catalog_changes")), "snapshot_diff")
    return restore_effects(catalog, changed)


def catalog_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "catalog_snapshots")
    return snapshot_table(
        spark,
        read_table(spark, folder, "anl_catalog"),
        root,
        f"{root}/_log",
        datetime.now(timezone.utc),
        base_log=read_table(spark, folder, "snapshot_log"),
    )


def snapshot_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_history(read_table(spark, folder, "snapshot_log"))


SNAPSHOT_HISTORY_SQL = """
SELECT name AS id, name,
       arg_min(created_at, (status <> 'success', logged_at)) AS created_at,
       arg_max(status, (logged_at, status = 'restored')) AS status
FROM snapshot_log GROUP BY name ORDER BY name
"""

CATALOG_SNAPSHOT_SQL = "SELECT * FROM anl_catalog"

SNAPSHOT_DIFF_SQL = f"""
WITH now AS ({CATALOG_CHANGE_BATCH_SQL}),
d AS (
  SELECT coalesce(c.id, now.id) AS id, now.id IS NULL AS gone, c.id IS NULL AS added,
         list_filter([{", ".join(f"CASE WHEN c.{c} IS DISTINCT FROM now.{c} THEN '{c}' END" for c in ANL_COLUMNS[1:])}],
                     lambda x: x IS NOT NULL) AS fields
  FROM anl_catalog c FULL JOIN now ON c.id = now.id)
SELECT id, CASE WHEN gone THEN 'return' WHEN added THEN 'remove' ELSE 'revert' END AS effect,
       CASE WHEN gone OR added THEN [] ELSE fields END AS fields
FROM d WHERE gone OR added OR len(fields) > 0
"""
