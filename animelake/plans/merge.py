"""One list of the titles of both catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.functions.text import blank_to_null
from animelake.sources.tables import read_table, written_once

_ANL = {"id": "id", "title_romaji": "title_romaji", "start_year": "start_year", "anl_score": "score"}
_MAL = {"mal_id": "mal_id", "mal_title": "title", "mal_year": "year", "mal_score": "score"}
_COLUMNS = ["id", "mal_id", "title_romaji", "mal_title", "start_year", "mal_year", "anl_score", "mal_score"]


def merged_catalog(anl: DataFrame, mal: DataFrame) -> DataFrame:
    """Both catalogs with one row for each pair of linked titles and one for each title without a link.

    Two titles are linked when they are equal apart from case and outer white space
    and no other row of either catalog has that title.  Titles are counted before
    they meet, so a common title is one row for each catalog and blank ones never
    come together.  The columns of a catalog without a row there are null.
    """
    anl = anl.select(*[F.col(c).alias(name) for name, c in _ANL.items()])
    mal = mal.select(*[F.col(c).alias(name) for name, c in _MAL.items()])

    def once(rows: DataFrame, title: str, key: str) -> DataFrame:
        titles = rows.select(F.lower(blank_to_null(F.col(title))).alias("title"), key).where(F.col("title").isNotNull())
        return titles.groupBy("title").agg(F.min(key).alias(key), F.count("*").alias("rows")).where(F.col("rows") == 1).select("title", key)

    links = written_once(once(anl, "title_romaji", "id").join(once(mal, "mal_title", "mal_id"), "title").select("id", "mal_id"), "title-links")
    linked = links.join(anl, "id").join(mal, "mal_id")
    rest = anl.join(links, "id", "left_anti").unionByName(mal.join(links, "mal_id", "left_anti"), allowMissingColumns=True)
    return linked.select(*_COLUMNS).unionByName(rest.select(*_COLUMNS))


def merged_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged list of both catalogs in ``folder`` as a table and return it."""
    return written_once(merged_catalog(read_table(spark, folder, "anl_catalog"), read_table(spark, folder, "mal_catalog")), "merged_catalog")


# Reference SQL (DuckDB); the character class lists what stripping removes.
MERGED_CATALOG_SQL = r"""
WITH a AS (SELECT *, nullif(lower(regexp_replace(title_romaji, '^[\s\x0B\x1C-\x1F\x{85}\p{Z}]+|[\s\x0B\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')), '') AS t FROM anl_catalog),
m AS (SELECT *, nullif(lower(regexp_replace(title, '^[\s\x0B\x1C-\x1F\x{85}\p{Z}]+|[\s\x0B\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')), '') AS t FROM mal_catalog),
l AS (SELECT t FROM (SELECT t, 0 AS mal FROM a UNION ALL SELECT t, 1 FROM m) WHERE t IS NOT NULL
      GROUP BY t HAVING count(*) = 2 AND sum(mal) = 1),
x AS (SELECT * REPLACE (CASE WHEN t IN (FROM l) THEN t END AS t) FROM a),
y AS (SELECT * REPLACE (CASE WHEN t IN (FROM l) THEN t END AS t) FROM m)
SELECT x.id, y.mal_id, x.title_romaji, y.title AS mal_title, x.start_year, y.year AS mal_year, x.score AS anl_score, y.score AS mal_score
FROM x FULL JOIN y ON x.t = y.t
"""
