"""The six anl catalog reports.

Each report is one grouped aggregate over the catalog followed by a sort of
the (small) result.  Scores are summed as exact wide decimals so means are
exact; rounded means use half-up integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from animelake.functions.lists import split_literal
from animelake.functions.numbers import exact, mean_0dp, mean_2dp_of_exact
from animelake.operators.labels import explode_labels
from animelake.operators.ranking import leaders_per_group, top_n_per_group
from animelake.sources.tables import read_table


def anime_by_year(catalog: DataFrame) -> DataFrame:
    """Titles per non-null start year, year ascending."""
    return (
        catalog.where(F.col("start_year").isNotNull())
        .groupBy("start_year")
        .agg(F.count(F.lit(1)).alias("anime_count"))
        .orderBy("start_year")
    )


def anime_by_season(catalog: DataFrame) -> DataFrame:
    """Titles per season exactly as stored (no trimming or case folding), most first."""
    return (
        catalog.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("anime_count"))
        .orderBy(F.desc("anime_count"), F.asc("season"))
    )


def avg_score_by_studio(catalog: DataFrame) -> DataFrame:
    """Mean score per non-empty studio string, rounded half-up to two decimals, highest first."""
    return (
        catalog.where(F.col("studio").isNotNull() & (F.col("studio") != "") & F.col("score").isNotNull())
        .groupBy("studio")
        .agg(F.sum(exact(F.col("score"))).alias("sum_h"), F.count(F.lit(1)).alias("n"))
        .select("studio", mean_2dp_of_exact("sum_h", "n").alias("avg_score"))
        .orderBy(F.desc("avg_score"), F.asc("studio"))
    )


def genre_advanced_stats(catalog: DataFrame) -> DataFrame:
    """Per genre: entries, mean score (2 dp), mean popularity (0 dp) and every studio tied for most entries.

    One scan and one aggregate on (genre, studio): genre totals and the leading
    studios both come from windows over that small aggregate, so no second scan
    and no join are needed.
    """
    rows = catalog.where(
        F.col("genres").isNotNull()
        & F.col("score").isNotNull()
        & F.col("popularity").isNotNull()
        & F.col("studio").isNotNull()
    ).select(
        "genres",
        F.trim(F.col("studio")).alias("studio"),
        exact(F.col("score")).alias("score_h"),
        F.col("popularity").cast("bigint").alias("popularity"),
    )
    entries = explode_labels(rows, "genres", ",", "genre", lower_trim=True, drop_empty=True)
    per_studio = entries.groupBy("genre", "studio").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score_h").alias("score_h"),
        F.sum("popularity").alias("pop"),
    )
    g = Window.partitionBy("genre")
    totals = per_studio.select(
        "genre",
        "studio",
        "n",
        F.sum("n").over(g).alias("anime_count"),
        F.sum("score_h").over(g).alias("score_h_total"),
        F.sum("pop").over(g).alias("pop_total"),
    )
    leaders = leaders_per_group(totals, "genre", "n")
    return leaders.select(
        "genre",
        "anime_count",
        mean_2dp_of_exact("score_h_total", "anime_count").alias("avg_score"),
        mean_0dp("pop_total", "anime_count").alias("avg_popularity"),
        F.col("studio").alias("top_studio"),
    ).orderBy(F.desc("anime_count"), F.asc("genre"), F.asc("top_studio"))


def popular_tags(catalog: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased, space-trimmed tag; empty entries count as the tag ''."""
    entries = explode_labels(
        catalog.where(F.col("tags").isNotNull()).select("tags"), "tags", ",", "tag", lower_trim=True
    )
    return (
        entries.groupBy("tag")
        .agg(F.count(F.lit(1)).alias("tag_count"))
        .orderBy(F.desc("tag_count"), F.asc("tag"))
    )


def top_anime_by_format(catalog: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most popular titles of each stored format; equal popularity goes to the lower id."""
    rows = catalog.where(
        F.col("popularity").isNotNull()
        & F.col("format").isNotNull()
        & (F.col("format") != "")
        & (F.col("format") != "\\N")
    ).select("format", "id", "title_romaji", "popularity")
    ranked = top_n_per_group(rows, "format", [F.desc("popularity"), F.asc("id")], n)
    return ranked.select("format", F.col("rank").cast("int"), "title_romaji", "popularity").orderBy("format", "rank")


ANL_REPORTS = {
    "anime_by_year": anime_by_year,
    "anime_by_season": anime_by_season,
    "avg_score_by_studio": avg_score_by_studio,
    "genre_advanced_stats": genre_advanced_stats,
    "popular_tags": popular_tags,
    "top_anime_by_format": top_anime_by_format,
}


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "anl_catalog")


def anime_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return anime_by_year(_catalog(spark, folder))


def anime_by_season_job(spark: SparkSession, folder: str) -> DataFrame:
    return anime_by_season(_catalog(spark, folder))


def avg_score_by_studio_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_score_by_studio(_catalog(spark, folder))


def genre_advanced_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_advanced_stats(_catalog(spark, folder))


def popular_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    return popular_tags(_catalog(spark, folder))


def top_anime_by_format_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_anime_by_format(_catalog(spark, folder))


def genre_year_trend(catalog: DataFrame) -> DataFrame:
    """Per genre and start year: its titles, their share of the year's titles with a genre, and how the share moved.

    The move is against the calendar year before, in which a genre without titles
    has a share of 0; it is null if that year has no titles at all.  A genre
    counts once for a title.
    """
    entries = F.transform(split_literal(F.col("genres"), ","), lambda g: F.trim(F.lower(g)))
    genres = F.array_distinct(F.array_remove(entries, ""))
    # Each title also counts once under a null genre, which gives the year's total in the same pass.
    rows = catalog.where(F.col("start_year").isNotNull() & (F.size(genres) > 0))
    counts = rows.select("start_year", F.explode(F.array_append(genres, F.lit(None))).alias("genre")).groupBy("genre", "start_year")
    of_year, of_genre = Window.partitionBy("start_year"), Window.partitionBy("genre").orderBy("start_year")
    shares = counts.agg(F.count("*").alias("titles")).withColumn("year_titles", F.max(F.when(F.col("genre").isNull(), F.col("titles"))).over(of_year))
    shares = shares.withColumn("share", F.col("titles") / F.col("year_titles"))
    follows = F.lag("start_year").over(of_genre) == F.col("start_year") - 1
    shares = shares.withColumn("share_before", F.when(follows, F.lag("share").over(of_genre)))
    year_before = F.max(F.when(F.col("genre").isNull(), F.col("share_before"))).over(of_year)
    change = F.when(year_before.isNotNull(), F.col("share") - F.coalesce("share_before", F.lit(0.0)))
    return shares.select("genre", "start_year", "titles", "share", change.alias("share_change")).where(F.col("genre").isNotNull())


def genre_year_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_year_trend(_catalog(spark, folder))


# Reference SQL (DuckDB) stating what each report returns, used by the tests.

ANIME_BY_YEAR_SQL = """
SELECT start_year, count(*) AS anime_count
FROM anl_catalog WHERE start_year IS NOT NULL
GROUP BY start_year ORDER BY start_year
"""

ANIME_BY_SEASON_SQL = """
SELECT season, count(*) AS anime_count
FROM anl_catalog WHERE season IS NOT NULL
GROUP BY season ORDER BY anime_count DESC, season
"""

AVG_SCORE_BY_STUDIO_SQL = """
WITH g AS (
  SELECT studio, sum(CAST(round(score * 100) AS BIGINT)) AS s, count(*) AS n
  FROM anl_catalog
  WHERE studio IS NOT NULL AND studio <> '' AND score IS NOT NULL
  GROUP BY studio)
SELECT studio,
       CAST(CAST((CASE WHEN s < 0 THEN -1 ELSE 1 END) * ((abs(s) * 2 + n) // (2 * n)) AS BIGINT) AS DOUBLE) / 100.0 AS avg_score
FROM g ORDER BY avg_score DESC, studio
"""

GENRE_ADVANCED_STATS_SQL = """
WITH base AS (
  SELECT genres, trim(studio, ' ') AS studio, CAST(round(score * 100) AS BIGINT) AS sh, CAST(popularity AS BIGINT) AS pop
  FROM anl_catalog
  WHERE genres IS NOT NULL AND score IS NOT NULL AND popularity IS NOT NULL AND studio IS NOT NULL),
e AS (
  SELECT trim(lower(g.genre), ' ') AS genre, studio, sh, pop
  FROM base, unnest(string_split(genres, ',')) AS g(genre)),
f AS (SELECT * FROM e WHERE genre <> ''),
stats AS (
  SELECT genre, count(*) AS anime_count, sum(sh) AS s, sum(pop) AS p FROM f GROUP BY genre),
per AS (SELECT genre, studio, count(*) AS c FROM f GROUP BY genre, studio),
top AS (SELECT genre, studio FROM per
        WHERE c = (SELECT max(c) FROM per p2 WHERE p2.genre = per.genre))
SELECT stats.genre, CAST(anime_count AS BIGINT) AS anime_count,
       CAST(CAST((CASE WHEN s < 0 THEN -1 ELSE 1 END) * ((abs(s) * 2 + anime_count) // (2 * anime_count)) AS BIGINT) AS DOUBLE) / 100.0 AS avg_score,
       CAST(CAST((CASE WHEN p < 0 THEN -1 ELSE 1 END) * ((abs(p) * 2 + anime_count) // (2 * anime_count)) AS BIGINT) AS DOUBLE) AS avg_popularity,
       top.studio AS top_studio
FROM stats LEFT JOIN top ON stats.genre = top.genre
ORDER BY anime_count DESC, genre, top_studio
"""

POPULAR_TAGS_SQL = """
SELECT trim(lower(t.tag), ' ') AS tag, count(*) AS tag_count
FROM anl_catalog, unnest(string_split(tags, ',')) AS t(tag)
WHERE tags IS NOT NULL
GROUP BY 1 ORDER BY tag_count DESC, tag
"""

TOP_ANIME_BY_FORMAT_SQL = """
WITH r AS (
  SELECT format, title_romaji, popularity,
         CAST(row_number() OVER (PARTITION BY format ORDER BY popularity DESC, id) AS INTEGER) AS rank
  FROM anl_catalog
  WHERE popularity IS NOT NULL AND format IS NOT NULL AND format <> '' AND format <> '\\N')
SELECT format, rank, title_romaji, popularity FROM r WHERE rank <= 5 ORDER BY format, rank
"""

GENRE_YEAR_TREND_SQL = """
WITH g AS (
  SELECT start_year, list_distinct(list_filter(list_transform(string_split(genres, ','), lambda x: trim(lower(x), ' ')), lambda x: x <> '')) AS genres
  FROM anl_catalog WHERE start_year IS NOT NULL AND genres IS NOT NULL),
y AS (SELECT start_year, count(*) AS total FROM g WHERE len(genres) > 0 GROUP BY start_year),
c AS (SELECT genre, start_year, count(*) AS titles FROM g, unnest(genres) AS u(genre) GROUP BY ALL)
SELECT c.genre, c.start_year, c.titles, c.titles / y.total AS share,
       CASE WHEN yb.total IS NOT NULL THEN c.titles / y.total - coalesce(b.titles / yb.total, 0) END AS share_change
FROM c JOIN y USING (start_year)
LEFT JOIN y AS yb ON yb.start_year = c.start_year - 1
LEFT JOIN c AS b ON b.genre = c.genre AND b.start_year = c.start_year - 1
"""
