"""Loading cleaned records into the catalog tables.

A load is a key replacement: each cleaned record replaces the whole row of
its key or adds one; other rows are untouched.  The new table is written to
a new folder, never over its own input.  For relational targets the records
are first checked against the target's column widths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.operators.keyed import replace_rows
from animelake.plans.ingest import clean_records, labelled_from_tables
from animelake.schemas import (
    ANL_COLUMNS,
    ANL_JDBC_TYPES,
    ANL_LOAD_LIMITS,
    MAL_COLUMNS,
    MAL_JDBC_TYPES,
    MAL_LOAD_LIMITS,
    MAL_ZERO_AS_NULL,
)
from animelake.session import fresh_dir
from animelake.sources.jdbc import create_table_if_absent, replace_by_key
from animelake.sources.tables import read_table

INT32 = (-(2**31), 2**31 - 1)


def zeros_to_null(df: DataFrame, columns: list[str] = MAL_ZERO_AS_NULL) -> DataFrame:
    """Numeric zeros become null in ``columns`` (the mal load's rule); other values stay."""
    return df.select(*[F.nullif(F.col(c), F.lit(0)).alias(c) if c in columns else F.col(c) for c in df.columns])


def load_catalog(catalog: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """The catalog after replacing or adding the row of every record's key."""
    return replace_rows(catalog, records.select(*catalog.columns), key)


def loadable_split(records: DataFrame, key: str, limits: list[tuple[str, int]]) -> DataFrame:
    """(key, loadable, reason): whether a fixed-width relational target would take each record.

    ``reason`` names the first failing column: the key (outside the signed
    32-bit range), then the text columns in ``limits`` order (longer than
    the limit, in characters).  Nulls pass.
    """
    checks: list[tuple[str, Column]] = [(key, F.col(key).between(*INT32))]
    checks += [(c, F.length(F.col(c)) <= n) for c, n in limits]
    reason: Column = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(True)), F.lit(name)).otherwise(reason)
    return records.select(key, reason.isNull().alias("loadable"), reason.alias("reason"))


def relational_load(
    spark: SparkSession,
    records: DataFrame,
    url: str,
    table: str,
    key: str,
    limits: list[tuple[str, int]],
    column_ddl: str,
    column_types: str,
    all_or_nothing: bool,
    properties: dict | None = None,
) -> tuple[int, int]:
    """Load records into a relational table by key replacement; returns (rows loaded, rows offered).

    Refused rows fail the whole load when ``all_or_nothing`` (the target is
    left as it was), else they are skipped.
    """
    checked = records.join(loadable_split(records, key, limits), key)
    offered = records.count()
    refused = checked.where(~F.col("loadable")).count()
    if refused and all_or_nothing:
        raise ValueError(f"{refused} of {offered} records exceed the target's column limits; nothing loaded")
    rows = checked.where(F.col("loadable")).select(*records.columns)
    create_table_if_absent(spark, url, table, column_ddl, key, properties)
    replace_by_key(spark, rows, url, table, key, column_types, properties=properties)
    return offered - refused, offered


def _clean(spark: SparkSession, folder: str, catalog: str) -> DataFrame:
    columns = ANL_COLUMNS if catalog == "anl" else MAL_COLUMNS
    return clean_records(labelled_from_tables(spark, folder, catalog), columns)


def write_loaded_catalog(spark: SparkSession, catalog: DataFrame, records: DataFrame, key: str, out_dir: str) -> DataFrame:
    """Write the loaded catalog to ``out_dir`` (a new folder) and return it read back."""
    load_catalog(catalog, records, key).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def anl_catalog_load_job(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_table(spark, folder, "anl_catalog")
    return write_loaded_catalog(spark, catalog, _clean(spark, folder, "anl"), "id", fresh_dir(spark, "anl_catalog_load"))


def mal_catalog_load_job(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_table(spark, folder, "mal_catalog")
    records = zeros_to_null(_clean(spark, folder, "mal"))
    return write_loaded_catalog(spark, catalog, records, "mal_id", fresh_dir(spark, "mal_catalog_load"))


def anl_loadable_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return loadable_split(_clean(spark, folder, "anl"), "id", ANL_LOAD_LIMITS)


def mal_loadable_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return loadable_split(_clean(spark, folder, "mal"), "mal_id", MAL_LOAD_LIMITS)


def anl_relational_load(spark: SparkSession, records: DataFrame, url: str, table: str, properties: dict | None = None) -> tuple[int, int]:
    """All-or-nothing key-replacing load of cleaned anl records into a relational table."""
    return relational_load(
        spark, records, url, table, "id", ANL_LOAD_LIMITS, _ddl(records, ANL_JDBC_TYPES), ANL_JDBC_TYPES, True, properties
    )


def mal_relational_load(spark: SparkSession, records: DataFrame, url: str, table: str, properties: dict | None = None) -> tuple[int, int]:
    """Key-replacing load of cleaned mal records (zeros as null), skipping refused rows."""
    return relational_load(
        spark, zeros_to_null(records), url, table, "mal_id", MAL_LOAD_LIMITS, _ddl(records, MAL_JDBC_TYPES), MAL_JDBC_TYPES, False, properties
    )


_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN", "string": "VARCHAR(4000)"}


def _ddl(records: DataFrame, overrides: str) -> str:
    """Column DDL of the target: the given widths for text columns, plain SQL types otherwise."""
    given = dict(part.strip().split(" ", 1) for part in overrides.split(","))
    cols = []
    for f in records.schema.fields:
        sql_type = given.get(f.name, _SQL_TYPES[f.dataType.simpleString()])
        cols.append(f"{f.name} {sql_type}" + (" NOT NULL" if f.name in ("id", "mal_id") else ""))
    return ", ".join(cols)


