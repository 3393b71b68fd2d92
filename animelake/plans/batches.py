"""Whole jobs: the report batches of each catalog and the end-to-end runs from landed pages.

A report batch reads its catalog once with the declared schema (the columns
the reports need are written once to the shared folder), computes every report
and writes each to its own header-CSV folder in the order the report
states, as a new version that replaces earlier output for readers (see
:mod:`animelake.sources.published`; nothing earlier is deleted).  End-to-end runs chain ingest, load and
reports through written tables, so each stage's output is durable and a
rerun repeats nothing that finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from animelake.plans.anl_reports import ANL_REPORTS, genre_advanced_stats
from animelake.plans.ingest import _input_digest, anl_ingest, mal_ingest
from animelake.plans.loads import load_catalog, zeros_to_null
from animelake.plans.mal_reports import MAL_REPORTS
from animelake.session import fresh_dir, stable_dir
from animelake.sources.published import latest_or_publish, publish
from animelake.sources.tables import read_table

REPORT_CSV = {"header": "true", "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_ANL_REPORT_COLUMNS = ["id", "title_romaji", "format", "score", "popularity", "genres", "tags", "studio", "season", "start_year"]
_MAL_REPORT_COLUMNS = ["studios", "favorites", "demographics", "status", "score", "genres", "year", "season"]


def write_report(report: DataFrame, path: str) -> int:
    """Publish the report as header CSV, rows in the report's order, as the latest version of
    ``path``; return rows written."""
    written = Observation()
    counted = report.observe(written, F.count(F.lit(1)).alias("rows"))
    publish(path, lambda p: counted.write.mode("errorifexists").options(**REPORT_CSV).csv(p))
    return written.get["rows"]


def run_report_batch(spark: SparkSession, catalog: DataFrame, reports: dict, columns: list[str], out_dir: str) -> DataFrame:
    """Compute and write every report of ``reports`` from one read of ``catalog``; (report, row_count) rows."""
    narrow = fresh_dir(spark, "report_source")
    catalog.select(*columns).write.parquet(narrow)
    source = spark.read.parquet(narrow)
    counts = [(name, write_report(fn(source), f"{out_dir}/{name}")) for name, fn in reports.items()]
    return spark.createDataFrame(counts, "report string, row_count bigint")


def anl_report_batch(spark: SparkSession, catalog: DataFrame, out_dir: str) -> DataFrame:
    return run_report_batch(spark, catalog, ANL_REPORTS, _ANL_REPORT_COLUMNS, out_dir)


def mal_report_batch(spark: SparkSession, catalog: DataFrame, out_dir: str) -> DataFrame:
    """The seven mal reports; numeric zeros are treated as missing before any of them."""
    return run_report_batch(spark, zeros_to_null(catalog), MAL_REPORTS, _MAL_REPORT_COLUMNS, out_dir)


def anl_report_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return anl_report_batch(spark, read_table(spark, folder, "anl_catalog"), fresh_dir(spark, "anl_reports"))


def mal_report_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return mal_report_batch(spark, read_table(spark, folder, "mal_catalog"), fresh_dir(spark, "mal_reports"))


def _load_once(spark: SparkSession, catalog: DataFrame, clean: DataFrame, key: str, path: str) -> DataFrame:
    done = latest_or_publish(spark, path, lambda p: load_catalog(catalog, clean, key).write.mode("errorifexists").parquet(p))
    return spark.read.parquet(done)


def responses_to_genre_stats(spark: SparkSession, responses_path: str, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Ingest landed anl pages, upsert the cleaned records into the catalog, then write genre statistics."""
    clean = anl_ingest(spark, responses_path, f"{out_dir}/ingest")
    loaded = _load_once(spark, catalog, clean, "id", f"{out_dir}/catalog")
    stats = genre_advanced_stats(loaded)
    write_report(stats, f"{out_dir}/genre_advanced_stats")
    return stats


def responses_to_reports(spark: SparkSession, responses_path: str, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Ingest landed mal pages, upsert them (zeros as null) into the catalog, then write the seven reports."""
    clean = zeros_to_null(mal_ingest(spark, responses_path, f"{out_dir}/ingest"))
    loaded = _load_once(spark, catalog, clean, "mal_id", f"{out_dir}/catalog")
    return mal_report_batch(spark, loaded, f"{out_dir}/reports")


def _run_dir(spark: SparkSession, job: str, folder: str, *tables: str) -> str:
    paths = [f"{folder.rstrip('/')}/{t}.parquet" for t in tables]
    return stable_dir(spark, job, *[_input_digest(spark, p) for p in paths])


def responses_to_genre_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    out = _run_dir(spark, "responses_to_genre_stats", folder, "anl_responses", "anl_catalog")
    return responses_to_genre_stats(
        spark, f"{folder.rstrip('/')}/anl_responses.parquet", read_table(spark, folder, "anl_catalog"), out
    )


def mal_responses_to_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    out = _run_dir(spark, "mal_responses_to_reports", folder, "mal_responses", "mal_catalog")
    return responses_to_reports(spark, f"{folder.rstrip('/')}/mal_responses.parquet", read_table(spark, folder, "mal_catalog"), out)
