"""Continuous ingest: response attempts arrive as a stream; the cleaned catalog stays current.

Plan:

* A streaming aggregate keeps, per page, the latest landed attempt
  (``max_by`` on (fetched_at, fetch_id)); its state lives in the query's
  checkpoint, so a restart resumes where it stopped and a re-delivered or
  older attempt never replaces a newer one.
* Each micro-batch receives the pages whose winner may have changed.  Their
  records are flattened and judged, then written with the batch id into a
  new folder of ``records`` for that batch (one folder per attempt, see
  :mod:`animelake.streaming.versions`; nothing is written over).  A page's
  current records are those of the latest batch that wrote the page; a
  marker row per page makes a page that became empty replace its old records
  too.
* Every ``compact_every`` batches the current records are written once more
  as ``records_compacted``, so a reader starts from the latest compaction and
  reads only the batches after it.
* The catalog is the first-valid-wins labelling of all current records by
  arrival order (page, pos), not by time of receipt.  It is also written at
  each compaction and is computed from the records on read, so a micro-batch
  costs in proportion to the pages it changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from animelake.functions import jsontypes as J
from animelake.plans.ingest import (
    ANL_SOURCE,
    MAL_SOURCE,
    Source,
    anl_judged_records,
    clean_records,
    accept_repeated_keys,
    label_records,
    mal_judged_records,
)
from animelake.schemas import ANL_COLUMNS, MAL_COLUMNS, RESPONSES_SCHEMA
from animelake.streaming.versions import attempt_path, current_version, finished_batches


def _landed_attempts(responses: DataFrame, src: Source) -> DataFrame:
    accept_repeated_keys(responses.sparkSession)
    doc = F.from_json(F.col("body"), "variant")
    items = J.field(doc, src.items_path)
    is_array = F.coalesce(J.vtype(items).startswith("ARRAY"), F.lit(False))
    landed = (F.col("http_status") == 200) & is_array
    if src.nonempty:
        landed = landed & (F.size(F.try_variant_get(items, "$", "array<variant>")) > 0)
    return responses.where(landed).select("page", "fetched_at", "fetch_id", "body")


def _current_records(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Every page's rows (markers included) from the latest batch that wrote it; None before the first batch."""
    compacted = finished_batches(spark, f"{work_dir}/records_compacted")
    start = max(compacted) if compacted else -1
    parts = [compacted[start]] if compacted else []
    parts += [p for b, p in sorted(finished_batches(spark, f"{work_dir}/records").items()) if b > start]
    if not parts:
        return None
    rows = spark.read.parquet(*parts)
    latest = rows.groupBy("page").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["page", "batch"], "left_semi")


def _catalog_of(spark: SparkSession, work_dir: str, columns: list[str]) -> DataFrame | None:
    current = _current_records(spark, work_dir)
    if current is None:
        return None
    records = current.where(~F.col("marker")).drop("marker", "batch")
    return clean_records(label_records(records), columns)


def _apply_batch(
    spark: SparkSession, work_dir: str, judge: Callable[[DataFrame], DataFrame], columns: list[str], compact_every: int
) -> Callable[[DataFrame, int], None]:
    records_root = f"{work_dir}/records"
    catalog_root = f"{work_dir}/catalog"

    def apply(batch: DataFrame, batch_id: int) -> None:
        winners = batch.select(
            F.col("w.fetch_id").alias("fetch_id"),
            "page",
            F.col("w.fetched_at").alias("fetched_at"),
            F.lit(200).alias("http_status"),
            F.col("w.body").alias("body"),
        )
        judged = judge(winners).withColumn("marker", F.lit(False))
        markers = winners.select("page").distinct()
        for f in judged.schema.fields:
            if f.name not in ("page", "marker"):
                markers = markers.withColumn(f.name, F.lit(None).cast(f.dataType))
        markers = markers.withColumn("marker", F.lit(True)).select(*judged.columns)
        rows = judged.unionByName(markers).withColumn("batch", F.lit(batch_id).cast("bigint"))
        rows.write.mode("errorifexists").parquet(attempt_path(records_root, batch_id))
        if (batch_id + 1) % compact_every == 0:
            current = _current_records(spark, work_dir)
            current.write.mode("errorifexists").parquet(attempt_path(f"{work_dir}/records_compacted", batch_id))
            _catalog_of(spark, work_dir, columns).write.mode("errorifexists").parquet(attempt_path(catalog_root, batch_id))

    return apply


def start_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    catalog: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Start the ingest stream of ``catalog`` ('anl' or 'mal') over the Parquet files arriving in ``source_dir``.

    Progress and state are kept under ``<work_dir>/checkpoint``; starting again
    with the same ``work_dir`` resumes.  With ``available_now`` the query
    processes what has arrived and stops.
    """
    src, judge, columns = (
        (ANL_SOURCE, anl_judged_records, ANL_COLUMNS) if catalog == "anl" else (MAL_SOURCE, mal_judged_records, MAL_COLUMNS)
    )
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    attempts = _landed_attempts(reader.parquet(source_dir), src)
    winners = attempts.groupBy("page").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "body"), F.struct("fetched_at", "fetch_id")).alias("w")
    )
    writer = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(_apply_batch(spark, work_dir, judge, columns, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_catalog(spark: SparkSession, work_dir: str, catalog: str) -> DataFrame | None:
    """The cleaned catalog as of the last completed micro-batch (None before the first)."""
    return _catalog_of(spark, work_dir, ANL_COLUMNS if catalog == "anl" else MAL_COLUMNS)


def compacted_catalog(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The catalog as written by the last compaction (None if none ran yet)."""
    path = current_version(spark, f"{work_dir}/catalog")
    return spark.read.parquet(path) if path else None
