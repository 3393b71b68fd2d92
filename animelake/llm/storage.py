"""Reading inputs and storing intermediate tables where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from animelake.session import fresh_dir, table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(table_path(folder, "documents"))


#: Whether Spark removes the shuffle files of a query at its end, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame as Parquet to a new shared folder and read it back.

    The result has no lineage: an executor lost later costs a file read, not a
    recomputation, and readers fetch only the columns they use.  Its shuffle files
    are of no more use, so they go at once.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
