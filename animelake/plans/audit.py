"""What became of every page that a crawl tried to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.plans.ingest import ANL_SOURCE, MAL_SOURCE, Source, accept_repeated_keys, usable_items
from animelake.session import fresh_dir
from animelake.sources.tables import read_table, written_once


def crawl_audit(responses: DataFrame, src: Source) -> DataFrame:
    """One row per attempted page: ``source``, ``page``, ``attempts``, ``failed``, ``last_status`` and ``landed``.

    An attempt lands its page when it has status 200 and a body that the ingest can
    use.  Copies of an attempt share their ``fetch_id`` and count once.
    """
    accept_repeated_keys(responses.sparkSession)
    doc = F.when(F.col("http_status") == 200, F.from_json(F.col("body"), "variant"))
    # Parsing costs more than moving the bodies, and copies of an attempt meet on the way.
    judged = responses.repartition("fetch_id").select("page", "fetch_id", "fetched_at", "http_status", usable_items(doc, src).isNotNull().alias("landed"))
    attempts = judged.groupBy("page", "fetch_id").agg(F.max("landed").alias("landed"), F.max(F.struct("fetched_at", "fetch_id", "http_status")).alias("at"))
    pages = attempts.groupBy("page").agg(
        F.count("*").alias("attempts"), F.count_if(~F.col("landed")).alias("failed"), F.max("at").alias("last"), F.max("landed").alias("landed")
    )
    return pages.select(F.lit(src.name).alias("source"), "page", "attempts", "failed", F.col("last.http_status").alias("last_status"), "landed")


def crawl_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit both crawls, write the pages to fetch again as CSV, and return the audit."""
    anl, mal = (crawl_audit(read_table(spark, folder, f"{src.name}_responses"), src) for src in (ANL_SOURCE, MAL_SOURCE))
    audit = written_once(anl.unionByName(mal), "crawl_audit")
    audit.where(~F.col("landed")).select("source", "page").write.mode("errorifexists").option("header", True).csv(fresh_dir(spark, "pages_to_fetch"))
    return audit


# Reference SQL (DuckDB).
CRAWL_AUDIT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (fetch_id) 'anl' AS source, *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.Page.media') AS items FROM anl_responses
  UNION ALL
  SELECT DISTINCT ON (fetch_id) 'mal' AS source, *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data') AS items
  FROM (SELECT * REPLACE (replace(body, 'NaN', 'null') AS body) FROM mal_responses)),
a AS (SELECT *, http_status = 200 AND coalesce(json_type(items) = 'ARRAY' AND (source = 'anl' OR json_array_length(items) > 0), false) AS ok FROM r)
SELECT source, page, count(*) AS attempts, CAST(count_if(NOT ok) AS BIGINT) AS failed,
       arg_max(http_status, (fetched_at, fetch_id)) AS last_status, bool_or(ok) AS landed
FROM a GROUP BY source, page
"""
