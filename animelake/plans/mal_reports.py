"""The seven mal catalog reports.

In the mal catalog a numeric zero means "unknown" (the relational load turns
zeros into nulls), so every mean here skips zeros as it skips nulls.  Lists
are not split except for genres, which splits on ``', '`` with stored case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.functions.numbers import exact, mean_of_exact, mean_of_ints
from animelake.operators.labels import explode_labels
from animelake.sources.tables import read_table


def _nonzero(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(0))


def _favorites_by_studios(rows: DataFrame) -> DataFrame:
    fav = _nonzero("favorites").cast("bigint")
    return (
        rows.groupBy("studios")
        .agg(F.sum(fav).alias("s"), F.count(fav).alias("n"))
        .select("studios", mean_of_ints("s", "n").alias("avg_favorites"))
        .orderBy(F.desc_nulls_last("avg_favorites"), F.asc("studios"))
    )


def studio_avg_favorites(catalog: DataFrame) -> DataFrame:
    """Mean non-zero favourites per unsplit studios string, for titles naming a studio."""
    return _favorites_by_studios(catalog.where(F.col("studios").isNotNull() & (F.col("studios") != "")))


def studio_avg_favorites_all(catalog: DataFrame) -> DataFrame:
    """As :func:`studio_avg_favorites`, keeping null studios as one group and '' as another."""
    return _favorites_by_studios(catalog)


def demographics_count(catalog: DataFrame) -> DataFrame:
    """Titles per unsplit demographics string, null being one group."""
    return (
        catalog.groupBy("demographics")
        .agg(F.count(F.lit(1)).alias("anime_count"))
        .orderBy(F.desc("anime_count"), F.asc("demographics"))
    )


def _score_agg() -> list[Column]:
    sh = exact(_nonzero("score"))
    return [F.sum(sh).alias("sh"), F.count(sh).alias("sn")]


def status_avg_score(catalog: DataFrame) -> DataFrame:
    """Mean non-zero score per stored status, null being one group."""
    return (
        catalog.groupBy("status")
        .agg(*_score_agg())
        .select("status", mean_of_exact("sh", "sn").alias("avg_score"))
        .orderBy(F.desc_nulls_last("avg_score"), F.asc("status"))
    )


def mal_genre_analysis(catalog: DataFrame) -> DataFrame:
    """Per genre entry (split on ', ', case kept): mean non-zero score and favourites, and entries."""
    rows = catalog.where(F.col("genres").isNotNull()).select("genres", "score", "favorites")
    entries = explode_labels(rows, "genres", ", ", "genre")
    fav = _nonzero("favorites").cast("bigint")
    return (
        entries.groupBy("genre")
        .agg(*_score_agg(), F.sum(fav).alias("fs"), F.count(fav).alias("fn"), F.count(F.lit(1)).alias("anime_count"))
        .select(
            "genre",
            mean_of_exact("sh", "sn").alias("avg_score"),
            mean_of_ints("fs", "fn").alias("avg_favorites"),
            "anime_count",
        )
        .orderBy(F.desc_nulls_last("avg_score"), F.asc("genre"))
    )


def _dated(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("year").isNotNull() & F.col("season").isNotNull() & (F.col("year") != 0))


def year_avg_score(catalog: DataFrame) -> DataFrame:
    """Mean non-zero score and titles per year, over titles with both a year and a season."""
    return (
        _dated(catalog)
        .groupBy("year")
        .agg(*_score_agg(), F.count(F.lit(1)).alias("anime_count_year"))
        .select("year", mean_of_exact("sh", "sn").alias("avg_score_year"), "anime_count_year")
        .orderBy("year")
    )


def season_avg_score(catalog: DataFrame) -> DataFrame:
    """Mean non-zero score and titles per stored season, over titles with both a year and a season."""
    return (
        _dated(catalog)
        .groupBy("season")
        .agg(*_score_agg(), F.count(F.lit(1)).alias("anime_count_season"))
        .select("season", mean_of_exact("sh", "sn").alias("avg_score_season"), "anime_count_season")
        .orderBy(F.desc_nulls_last("avg_score_season"), F.asc("season"))
    )


MAL_REPORTS = {
    "studio_avg_favorites": studio_avg_favorites,
    "studio_avg_favorites_all": studio_avg_favorites_all,
    "demographics_count": demographics_count,
    "status_avg_score": status_avg_score,
    "mal_genre_analysis": mal_genre_analysis,
    "year_avg_score": year_avg_score,
    "season_avg_score": season_avg_score,
}


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mal_catalog")


def studio_avg_favorites_job(spark: SparkSession, folder: str) -> DataFrame:
    return studio_avg_favorites(_catalog(spark, folder))


def studio_avg_favorites_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return studio_avg_favorites_all(_catalog(spark, folder))


def demographics_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return demographics_count(_catalog(spark, folder))


def status_avg_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_avg_score(_catalog(spark, folder))


def mal_genre_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    return mal_genre_analysis(_catalog(spark, folder))


def year_avg_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return year_avg_score(_catalog(spark, folder))


def season_avg_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return season_avg_score(_catalog(spark, folder))


# Reference SQL (DuckDB) stating what each report returns, used by the tests.

STUDIO_AVG_FAVORITES_SQL = """
SELECT studios, CAST(sum(nullif(favorites, 0)) AS DOUBLE) / CAST(nullif(count(nullif(favorites, 0)), 0) AS DOUBLE) AS avg_favorites
FROM mal_catalog WHERE studios IS NOT NULL AND studios <> ''
GROUP BY studios ORDER BY avg_favorites DESC NULLS LAST, studios
"""

STUDIO_AVG_FAVORITES_ALL_SQL = """
SELECT studios, CAST(sum(nullif(favorites, 0)) AS DOUBLE) / CAST(nullif(count(nullif(favorites, 0)), 0) AS DOUBLE) AS avg_favorites
FROM mal_catalog
GROUP BY studios ORDER BY avg_favorites DESC NULLS LAST, studios
"""

DEMOGRAPHICS_COUNT_SQL = """
SELECT demographics, count(*) AS anime_count FROM mal_catalog
GROUP BY demographics ORDER BY anime_count DESC, demographics
"""

STATUS_AVG_SCORE_SQL = """
SELECT status,
       CAST(sum(CAST(round(nullif(score, 0) * 100) AS BIGINT)) AS DOUBLE)
         / CAST(nullif(count(nullif(score, 0)), 0) * 100 AS DOUBLE) AS avg_score
FROM mal_catalog GROUP BY status ORDER BY avg_score DESC NULLS LAST, status
"""

MAL_GENRE_ANALYSIS_SQL = """
WITH e AS (
  SELECT g.genre, score, favorites FROM mal_catalog, unnest(string_split(genres, ', ')) AS g(genre)
  WHERE genres IS NOT NULL)
SELECT genre,
       CAST(sum(CAST(round(nullif(score, 0) * 100) AS BIGINT)) AS DOUBLE)
         / CAST(nullif(count(nullif(score, 0)), 0) * 100 AS DOUBLE) AS avg_score,
       CAST(sum(nullif(favorites, 0)) AS DOUBLE) / CAST(nullif(count(nullif(favorites, 0)), 0) AS DOUBLE) AS avg_favorites,
       count(*) AS anime_count
FROM e GROUP BY genre ORDER BY avg_score DESC NULLS LAST, genre
"""

YEAR_AVG_SCORE_SQL = """
SELECT year,
       CAST(sum(CAST(round(nullif(score, 0) * 100) AS BIGINT)) AS DOUBLE)
         / CAST(nullif(count(nullif(score, 0)), 0) * 100 AS DOUBLE) AS avg_score_year,
       count(*) AS anime_count_year
FROM mal_catalog WHERE year IS NOT NULL AND season IS NOT NULL AND year <> 0
GROUP BY year ORDER BY year
"""

SEASON_AVG_SCORE_SQL = """
SELECT season,
       CAST(sum(CAST(round(nullif(score, 0) * 100) AS BIGINT)) AS DOUBLE)
         / CAST(nullif(count(nullif(score, 0)), 0) * 100 AS DOUBLE) AS avg_score_season,
       count(*) AS anime_count_season
FROM mal_catalog WHERE year IS NOT NULL AND season IS NOT NULL AND year <> 0
GROUP BY season ORDER BY avg_score_season DESC NULLS LAST, season
"""
