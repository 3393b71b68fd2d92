"""Keeping the keyed anl table current from the change feed read as a stream.

A streaming aggregate keeps, per title id, the winning change: the greatest
(changed_at, change_id).  A change that arrives after a later-timed change of
the same id loses to it, and a re-delivered copy changes nothing.

Each micro-batch writes only the ids whose winner may have changed, to
``log/batch=<id>``, one folder per attempt (see
:mod:`animelake.streaming.versions`), so a replayed batch neither repeats nor
loses a change and no file is written over.  Every ``compact_every`` batches
the log since the last compaction is applied to the previous table version
and written as ``table/batch=<id>``.  The current table is the latest version with the later
log applied, using the same :func:`apply_changes` as the batch job, so a
micro-batch costs in proportion to its changes, not to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from animelake.plans.catalog import apply_changes
from animelake.schemas import ANL_COLUMNS, CHANGES_SCHEMA
from animelake.streaming.versions import attempt_path, finished_batches

_FIELDS = ANL_COLUMNS[1:]
_LOG_COLUMNS = ["change_id", "id", "action", "changed_at", *_FIELDS]


def _log_between(spark: SparkSession, log_dir: str, after: int, upto: int | None) -> DataFrame:
    done = finished_batches(spark, log_dir)
    paths = [p for b, p in sorted(done.items()) if b > after and (upto is None or b <= upto)]
    if not paths:
        return spark.createDataFrame([], CHANGES_SCHEMA).select(*_LOG_COLUMNS)
    return spark.read.parquet(*paths).select(*_LOG_COLUMNS)


def _table_as_of(spark: SparkSession, work_dir: str, base: DataFrame, upto: int | None) -> DataFrame:
    done = finished_batches(spark, f"{work_dir}/table")
    versions = [v for v in sorted(done) if upto is None or v <= upto]
    if versions:
        start, table = versions[-1], spark.read.parquet(done[versions[-1]])
    else:
        start, table = -1, base.select(*ANL_COLUMNS)
    return apply_changes(table, _log_between(spark, f"{work_dir}/log", start, upto))


def start_changes_stream(
    spark: SparkSession,
    base_table: DataFrame,
    source_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Maintain the table under ``work_dir`` from ``base_table`` and the change files arriving in ``source_dir``."""
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = reader.parquet(source_dir)
    winners = changes.groupBy("id").agg(
        F.max_by(F.struct("changed_at", "change_id", "action", *_FIELDS), F.struct("changed_at", "change_id")).alias("w")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        logged = batch.select("id", "w.*").select(*_LOG_COLUMNS)
        logged.write.mode("errorifexists").parquet(attempt_path(f"{work_dir}/log", batch_id))
        if (batch_id + 1) % compact_every == 0:
            table = _table_as_of(spark, work_dir, base_table, batch_id - 1)
            merged = apply_changes(table, logged)
            merged.write.mode("errorifexists").parquet(attempt_path(f"{work_dir}/table", batch_id))

    writer = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, work_dir: str, base_table: DataFrame) -> DataFrame:
    """The maintained table: the latest compacted version with every later logged change applied."""
    return _table_as_of(spark, work_dir, base_table, None)


def compact(spark: SparkSession, work_dir: str, base_table: DataFrame, batch_id: int) -> str:
    """Write the table as of ``batch_id`` as a compacted version; returns its folder."""
    path = attempt_path(f"{work_dir}/table", batch_id)
    _table_as_of(spark, work_dir, base_table, batch_id).write.mode("errorifexists").parquet(path)
    return path
