"""Reading the named Parquet tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from animelake import schemas
from animelake.session import fresh_dir, table_path

# Declared schemas of the tables a job may read; a declared schema avoids a type-guessing pass.
DECLARED: dict[str, StructType] = {
    "anl_catalog": schemas.ANL_SCHEMA,
    "mal_catalog": schemas.MAL_SCHEMA,
    "anl_responses": schemas.RESPONSES_SCHEMA,
    "mal_responses": schemas.RESPONSES_SCHEMA,
    "catalog_changes": schemas.CHANGES_SCHEMA,
    "snapshot_log": schemas.SNAPSHOT_LOG_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``), with its declared schema when it has one."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def written_once(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame that is read several times to a new shared folder and return it read back.

    Joins on the result can be split where a key is frequent, as nothing is aggregated in the stage that reads it.
    """
    path = fresh_dir(frame.sparkSession, job)
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
