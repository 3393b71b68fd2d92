"""What follows each row of a key, and its number in the key, when one key may hold a large share of all rows.

A window over the key would put all its rows into one task.  Here the rows are
ordered by key and time through range partitioning, which cuts a long key into
several runs.  A window sees one run at a time, and a second one sees one small
row for each run, which says how many rows came before and what comes after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from animelake.sources.tables import written_once


def sequenced(rows: DataFrame, key: str, at: str, counted: Column) -> DataFrame:
    """Add ``following`` (``at`` of the key's next row, null after the last) and ``number`` (the key's rows so far for which ``counted`` holds, this one included).

    ``at`` must be unique within a key; a null comes first.
    """
    marked = rows.withColumn("counts", F.coalesce(counted, F.lit(False)).cast("int"))
    placed = written_once(marked.repartitionByRange(key, at).withColumn("run", F.spark_partition_id()), "sequenced-rows")
    in_run = Window.partitionBy(key, "run").orderBy(at)
    so_far = F.sum("counts").over(in_run.rowsBetween(Window.unboundedPreceding, 0))
    local = placed.select(*rows.columns, "run", F.lead(at).over(in_run).alias("next_in_run"), so_far.alias("number_in_run"))
    runs = placed.groupBy(F.col(key).alias("of"), F.col("run").alias("of_run")).agg(F.min(at).alias("first"), F.sum("counts").alias("rows"))
    by_run = Window.partitionBy("of").orderBy("of_run")
    borders = runs.select(
        "of",
        "of_run",
        F.lead("first").over(by_run).alias("next_run"),
        F.sum("rows").over(by_run.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    ).where(F.col("next_run").isNotNull() | F.col("before").isNotNull())
    joined = local.join(borders, (F.col(key) == F.col("of")) & (F.col("run") == F.col("of_run")), "left")
    return joined.select(
        *rows.columns,
        F.coalesce("next_in_run", "next_run").alias("following"),
        (F.coalesce("before", F.lit(0)) + F.col("number_in_run")).cast("int").alias("number"),
    )
