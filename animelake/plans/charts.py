"""Chart datasets of both catalogs.

All five datasets start from the chart base: titles complete in every charted
field, with genres and studio stripped (Python ``strip`` semantics) and the
season capitalised.  One description per catalog names its columns, so the
same plan serves both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.functions.numbers import exact, mean_of_exact
from animelake.functions.text import PY_WHITESPACE, capitalize, py_strip
from animelake.operators.labels import explode_labels
from animelake.operators.ranking import top_k
from animelake.schemas import CHART_SEASONS
from animelake.session import fresh_dir
from animelake.sources.published import publish
from animelake.sources.tables import read_table


@dataclass(frozen=True)
class ChartColumns:
    """Names of the charted fields in one catalog."""

    table: str
    key: str
    title: str
    studio: str
    year: str
    favourites: str


ANL_CHART = ChartColumns("anl_catalog", "id", "title_romaji", "studio", "start_year", "favourites")
MAL_CHART = ChartColumns("mal_catalog", "mal_id", "title", "studios", "year", "favorites")


def chart_base(catalog: DataFrame, c: ChartColumns) -> DataFrame:
    """Rows with score, genres, season, year, favourites and studio all non-null, tidied for charts."""
    required = ["score", "genres", "season", c.year, c.favourites, c.studio]
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return catalog.where(cond).select(
        c.key,
        c.title,
        py_strip(F.col("genres")).alias("genres"),
        py_strip(F.col(c.studio)).alias(c.studio),
        capitalize(F.col("season")).alias("season"),
        c.year,
        "score",
        c.favourites,
    )


def top_genres_by_score(base: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` genres (split on ', ') with the highest unrounded mean score."""
    entries = explode_labels(base.select("genres", "score"), "genres", ", ", "genre")
    stats = entries.groupBy("genre").agg(
        F.sum(exact(F.col("score"))).alias("sh"), F.count(F.lit(1)).alias("anime_count")
    )
    ranked = stats.select("genre", mean_of_exact("sh", "anime_count").alias("avg_score"), "anime_count")
    return top_k(ranked, [F.desc("avg_score"), F.asc("genre")], n)


def score_vs_favourites(base: DataFrame, c: ChartColumns) -> DataFrame:
    """One point per charted title: score against favourites."""
    return base.select(c.key, "score", c.favourites)


def top_studios_by_count(base: DataFrame, c: ChartColumns, n: int = 10) -> DataFrame:
    """The ``n`` stripped studio strings with the most titles (titles with a non-null name)."""
    counts = base.groupBy(c.studio).agg(F.count(c.title).alias("anime_count"))
    return top_k(counts, [F.desc("anime_count"), F.asc(c.studio)], n)


def season_counts(base: DataFrame) -> DataFrame:
    """Charted titles per capitalised season, most first."""
    return (
        base.groupBy("season")
        .agg(F.count(F.lit(1)).alias("anime_count"))
        .orderBy(F.desc("anime_count"), F.asc("season"))
    )


def score_by_year_season(base: DataFrame, c: ChartColumns) -> DataFrame:
    """Mean score per year and season as a matrix with all four season columns."""
    aggs = []
    for s in CHART_SEASONS:
        h = F.when(F.col("season") == F.lit(s), exact(F.col("score")))
        aggs += [F.sum(h).alias(f"{s}_h"), F.count(h).alias(f"{s}_n")]
    return (
        base.groupBy(c.year)
        .agg(*aggs)
        .select(c.year, *[mean_of_exact(f"{s}_h", f"{s}_n").alias(s) for s in CHART_SEASONS])
        .orderBy(c.year)
    )


def chart_datasets(base: DataFrame, c: ChartColumns, prefix: str) -> dict[str, DataFrame]:
    return {
        f"{prefix}_chart_top_genres": top_genres_by_score(base),
        f"{prefix}_chart_score_favourites": score_vs_favourites(base, c),
        f"{prefix}_chart_top_studios": top_studios_by_count(base, c),
        f"{prefix}_chart_season_counts": season_counts(base),
        f"{prefix}_chart_year_season_scores": score_by_year_season(base, c),
    }


def write_chart_batch(spark: SparkSession, catalog: DataFrame, c: ChartColumns, prefix: str, out_dir: str) -> DataFrame:
    """Build the five chart datasets and save each as a Parquet table under ``out_dir``.

    Each table is published as the latest version of ``<out_dir>/<name>``.

    The base is written once and re-read, so the catalog is scanned once.
    Returns one row per dataset with the number of rows saved.
    """
    base_path = publish(f"{out_dir}/_base", lambda p: chart_base(catalog, c).write.mode("errorifexists").parquet(p))
    base = spark.read.parquet(base_path)
    counts = []
    for name, df in chart_datasets(base, c, prefix).items():
        path = publish(f"{out_dir}/{name}", lambda p, df=df: df.write.mode("errorifexists").parquet(p))
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "chart string, row_count bigint")


def _base_job(spark: SparkSession, folder: str, c: ChartColumns) -> DataFrame:
    return chart_base(read_table(spark, folder, c.table), c)


def anl_chart_base_job(spark: SparkSession, folder: str) -> DataFrame:
    return _base_job(spark, folder, ANL_CHART)


def anl_chart_top_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_genres_by_score(_base_job(spark, folder, ANL_CHART))


def anl_chart_score_favourites_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_vs_favourites(_base_job(spark, folder, ANL_CHART), ANL_CHART)


def anl_chart_top_studios_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_studios_by_count(_base_job(spark, folder, ANL_CHART), ANL_CHART)


def anl_chart_season_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return season_counts(_base_job(spark, folder, ANL_CHART))


def anl_chart_year_season_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_by_year_season(_base_job(spark, folder, ANL_CHART), ANL_CHART)


def anl_chart_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_table(spark, folder, ANL_CHART.table)
    return write_chart_batch(spark, catalog, ANL_CHART, "anl", fresh_dir(spark, "anl_chart_batch"))


def mal_chart_base_job(spark: SparkSession, folder: str) -> DataFrame:
    return _base_job(spark, folder, MAL_CHART)


def mal_chart_top_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_genres_by_score(_base_job(spark, folder, MAL_CHART))


def mal_chart_score_favourites_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_vs_favourites(_base_job(spark, folder, MAL_CHART), MAL_CHART)


def mal_chart_top_studios_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_studios_by_count(_base_job(spark, folder, MAL_CHART), MAL_CHART)


def mal_chart_season_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return season_counts(_base_job(spark, folder, MAL_CHART))


def mal_chart_year_season_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_by_year_season(_base_job(spark, folder, MAL_CHART), MAL_CHART)


def mal_chart_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_table(spark, folder, MAL_CHART.table)
    return write_chart_batch(spark, catalog, MAL_CHART, "mal", fresh_dir(spark, "mal_chart_batch"))


# Reference SQL (DuckDB) for the chart datasets; {…} names are filled per catalog.

_WS = PY_WHITESPACE.replace("{", "{{").replace("}", "}}")
_BASE_SQL = (
    "SELECT {key}, {title}, regexp_replace(genres, '^[" + _WS + "]+|[" + _WS + "]+$', '', 'g') AS genres, "
    "regexp_replace({studio}, '^[" + _WS + "]+|[" + _WS + "]+$', '', 'g') AS {studio}, "
    "upper(substr(season, 1, 1)) || lower(substr(season, 2)) AS season, {year}, score, {fav} "
    "FROM {table} WHERE score IS NOT NULL AND genres IS NOT NULL AND season IS NOT NULL "
    "AND {year} IS NOT NULL AND {fav} IS NOT NULL AND {studio} IS NOT NULL"
)

_TEMPLATES = {
    "chart_base": "{base}",
    "chart_top_genres": (
        "WITH e AS (SELECT g.genre, score FROM ({base}) b, unnest(string_split(genres, ', ')) AS g(genre)) "
        "SELECT genre, CAST(sum(CAST(round(score * 100) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100 AS DOUBLE) AS avg_score, "
        "count(*) AS anime_count FROM e GROUP BY genre ORDER BY avg_score DESC, genre LIMIT 15"
    ),
    "chart_score_favourites": "SELECT {key}, score, {fav} FROM ({base}) b",
    "chart_top_studios": (
        "SELECT {studio}, count({title}) AS anime_count FROM ({base}) b GROUP BY {studio} "
        "ORDER BY anime_count DESC, {studio} LIMIT 10"
    ),
    "chart_season_counts": (
        "SELECT season, count(*) AS anime_count FROM ({base}) b GROUP BY season ORDER BY anime_count DESC, season"
    ),
    "chart_year_season_scores": (
        "SELECT {year}, "
        + ", ".join(
            f"CAST(sum(CASE WHEN season = '{s}' THEN CAST(round(score * 100) AS BIGINT) END) AS DOUBLE) / "
            f"CAST(nullif(count(CASE WHEN season = '{s}' THEN 1 END), 0) * 100 AS DOUBLE) AS {s}"
            for s in CHART_SEASONS
        )
        + " FROM ({base}) b GROUP BY {year} ORDER BY {year}"
    ),
}


def chart_sql(prefix: str, chart: str) -> str:
    """Reference SQL of dataset ``chart`` (e.g. ``chart_top_genres``) for catalog ``prefix``."""
    c = ANL_CHART if prefix == "anl" else MAL_CHART
    names = dict(key=c.key, title=c.title, studio=c.studio, year=c.year, fav=c.favourites, table=c.table)
    base = _BASE_SQL.format(**names)
    return _TEMPLATES[chart].format(base=base, **names)


ANL_CHART_BASE_SQL = chart_sql("anl", "chart_base")
ANL_CHART_TOP_GENRES_SQL = chart_sql("anl", "chart_top_genres")
ANL_CHART_SCORE_FAVOURITES_SQL = chart_sql("anl", "chart_score_favourites")
ANL_CHART_TOP_STUDIOS_SQL = chart_sql("anl", "chart_top_studios")
ANL_CHART_SEASON_COUNTS_SQL = chart_sql("anl", "chart_season_counts")
ANL_CHART_YEAR_SEASON_SCORES_SQL = chart_sql("anl", "chart_year_season_scores")
MAL_CHART_BASE_SQL = chart_sql("mal", "chart_base")
MAL_CHART_TOP_GENRES_SQL = chart_sql("mal", "chart_top_genres")
MAL_CHART_SCORE_FAVOURITES_SQL = chart_sql("mal", "chart_score_favourites")
MAL_CHART_TOP_STUDIOS_SQL = chart_sql("mal", "chart_top_studios")
MAL_CHART_SEASON_COUNTS_SQL = chart_sql("mal", "chart_season_counts")
MAL_CHART_YEAR_SEASON_SCORES_SQL = chart_sql("mal", "chart_year_season_scores")
