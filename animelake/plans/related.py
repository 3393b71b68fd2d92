"""Titles like the ones that people open, by their tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.functions.lists import split_literal
from animelake.operators.set_search import most_similar
from animelake.sources.tables import read_table


def tag_set(tags: Column) -> Column:
    """The distinct tags of a title, trimmed and lower-cased, without empty ones; null without a list."""
    return F.array_distinct(F.array_remove(F.transform(split_literal(tags, ","), lambda t: F.lower(F.trim(t))), ""))


def related_titles(catalog: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """For each title that a detail request opened, the ``k`` others that share most of their tags with it."""
    opened = requests.where(F.col("kind") == "detail").select(F.col("title_id").alias("id"))
    nearest = most_similar(catalog.select("id", tag_set(F.col("tags")).alias("labels")), opened, k)
    return nearest.withColumnRenamed("id", "title_id")


def related_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return related_titles(read_table(spark, folder, "anl_catalog"), read_table(spark, folder, "catalog_requests"))


# Reference SQL (DuckDB): every opened title is compared with every other one.
RELATED_TITLES_SQL = """
WITH t AS (SELECT id, list_distinct(list_filter(list_transform(string_split(tags, ','), lambda x: lower(trim(x, ' '))),
                                                lambda x: x <> '')) AS tags
           FROM anl_catalog WHERE tags IS NOT NULL),
q AS (SELECT * FROM t WHERE id IN (SELECT title_id FROM catalog_requests WHERE kind = 'detail')),
p AS (SELECT q.id AS title_id, t.id AS related_id, len(list_intersect(q.tags, t.tags)) AS shared,
             len(q.tags) + len(t.tags) AS total
      FROM q JOIN t ON q.id <> t.id)
SELECT title_id, CAST(row_number() OVER w AS INTEGER) AS position, related_id, shared / (total - shared) AS similarity
FROM p WHERE shared > 0
WINDOW w AS (PARTITION BY title_id ORDER BY shared / (total - shared) DESC, related_id)
QUALIFY row_number() OVER w <= 10
"""
