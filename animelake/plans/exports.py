"""Exchange of the catalogs with other systems: warehouse TSV with an external table, CSV and JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from animelake.schemas import ANL_SCHEMA, MAL_SCHEMA
from animelake.session import fresh_dir
from animelake.sources.published import publish
from animelake.sources.records import read_catalog_csv, read_json_records, write_catalog_csv, write_json_records
from animelake.sources.tables import read_table
from animelake.sources.warehouse import register_external_table, split_bare_safe, write_warehouse_tsv


def export_bare_warehouse(spark: SparkSession, catalog: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Write the bare (unquoted) warehouse folder, quarantine rows it cannot hold, declare and read the table.

    Rows whose text holds a tab or line break, or is the null marker, go to a version of ``<out_dir>/quarantine`` as JSON
    records.  The table is pointed at the newly published data version.
    """
    safe, refused = split_bare_safe(catalog)
    data = write_warehouse_tsv(safe, f"{out_dir}/data", quoted=False)
    publish(f"{out_dir}/quarantine", lambda p: write_json_records(refused, p))
    return register_external_table(spark, table, catalog.schema, data, quoted=False)


def export_quoted_warehouse(spark: SparkSession, catalog: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Write the fully quoted warehouse folder, declare a table over it and read it."""
    data = write_warehouse_tsv(catalog, f"{out_dir}/data", quoted=True)
    return register_external_table(spark, table, catalog.schema, data, quoted=True)


def anl_warehouse_export_job(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_table(spark, folder, "anl_catalog")
    return export_bare_warehouse(spark, catalog, fresh_dir(spark, "anl_warehouse"), "anl_warehouse")


def mal_warehouse_export_job(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_table(spark, folder, "mal_catalog")
    return export_quoted_warehouse(spark, catalog, fresh_dir(spark, "mal_warehouse"), "mal_warehouse")


def catalog_csv_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "catalog_csv")
    write_catalog_csv(read_table(spark, folder, "anl_catalog"), out)
    return read_catalog_csv(spark, out, ANL_SCHEMA)


def catalog_json_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "catalog_json")
    write_json_records(read_table(spark, folder, "anl_catalog"), out)
    return read_json_records(spark, out, ANL_SCHEMA)


# Reference SQL (DuckDB) of what the exports read back.

ANL_WAREHOUSE_EXPORT_SQL = """
SELECT id, nullif(title_romaji, '') AS title_romaji, nullif(title_english, '') AS title_english,
       nullif(title_native, '') AS title_native, nullif(format, '') AS format, episodes, duration,
       nullif(source, '') AS source, nullif(country, '') AS country, isAdult, score, meanScore, popularity,
       favourites, trending, nullif(genres, '') AS genres, nullif(tags, '') AS tags, nullif(status, '') AS status,
       nullif(studio, '') AS studio, nullif(season, '') AS season, start_year, nullif(url, '') AS url
FROM anl_catalog
WHERE NOT coalesce(regexp_matches(concat_ws('', title_romaji, title_english, title_native, format, source, country,
                                            genres, tags, status, studio, season, url), '[\\t\\n\\r]'), false)
  AND NOT coalesce(list_contains([title_romaji, title_english, title_native, format, source, country, genres, tags, status,
                                  studio, season, url], '\\N'), false)
"""

MAL_WAREHOUSE_EXPORT_SQL = "SELECT * FROM mal_catalog"
CATALOG_CSV_ROUNDTRIP_SQL = "SELECT * FROM anl_catalog"
CATALOG_JSON_ROUNDTRIP_SQL = "SELECT * FROM anl_catalog"
