"""The version history of the keyed anl table, and the table as it stood at any time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.operators.keyed import latest_per_key
from animelake.operators.sequences import sequenced
from animelake.schemas import ANL_COLUMNS
from animelake.sources.tables import read_table, written_once


def catalog_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of a title: the whole row, ``version``, ``valid_from`` and ``valid_to``.

    ``catalog`` is the state before all ``changes``; its rows are valid from null.
    Changes count in the order of ``changed_at``, whenever they were delivered; of
    an id's changes at one time the greatest ``change_id`` counts.  A deletion ends
    a version and makes none.
    """
    fields = ANL_COLUMNS[1:]
    counting = latest_per_key(changes.select("id", "changed_at", "change_id", "action", *fields), ["id", "changed_at"], ["change_id"])
    start = catalog.select("id", F.lit(None).cast("timestamp").alias("changed_at"), F.lit("start").alias("action"), *fields)
    steps = sequenced(start.unionByName(counting.drop("change_id")), "id", "changed_at", F.col("action") != "delete")
    return steps.where(F.col("action") != "delete").select(
        "id", F.col("number").alias("version"), F.col("changed_at").alias("valid_from"), F.col("following").alias("valid_to"), *fields
    )


def catalog_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """The catalog table as it stood at a time; a change made at that very time has taken effect."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(at))
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at)))).select(*ANL_COLUMNS)


def catalog_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of the catalog in ``folder`` as a table and return it."""
    history = catalog_history(read_table(spark, folder, "anl_catalog"), read_table(spark, folder, "catalog_changes"))
    return written_once(history, "catalog_history")


# Reference SQL (DuckDB).
CATALOG_HISTORY_SQL = """
WITH c AS (SELECT * FROM catalog_changes QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1),
s AS (
  SELECT NULL AS changed_at, 'start' AS action, * FROM anl_catalog
  UNION ALL BY NAME
  SELECT * EXCLUDE (change_id) FROM c),
n AS (SELECT *, lead(changed_at) OVER w AS valid_to, count_if(action <> 'delete') OVER w AS version
      FROM s WINDOW w AS (PARTITION BY id ORDER BY changed_at NULLS FIRST))
SELECT id, CAST(version AS INTEGER) AS version, changed_at AS valid_from, valid_to, title_romaji, title_english, title_native,
       format, episodes, duration, source, country, isAdult, score, meanScore, popularity, favourites, trending, genres, tags,
       status, studio, season, start_year, url
FROM n WHERE action <> 'delete'
"""
