import pytest

from animelake.plans import anl_reports as A
from animelake.plans import mal_reports as M
from tests.sqlcheck import assert_same

ANL = [
    (A.anime_by_year_job, A.ANIME_BY_YEAR_SQL),
    (A.anime_by_season_job, A.ANIME_BY_SEASON_SQL),
    (A.avg_score_by_studio_job, A.AVG_SCORE_BY_STUDIO_SQL),
    (A.genre_advanced_stats_job, A.GENRE_ADVANCED_STATS_SQL),
    (A.popular_tags_job, A.POPULAR_TAGS_SQL),
    (A.top_anime_by_format_job, A.TOP_ANIME_BY_FORMAT_SQL),
]
MAL = [
    (M.studio_avg_favorites_job, M.STUDIO_AVG_FAVORITES_SQL),
    (M.studio_avg_favorites_all_job, M.STUDIO_AVG_FAVORITES_ALL_SQL),
    (M.demographics_count_job, M.DEMOGRAPHICS_COUNT_SQL),
    (M.status_avg_score_job, M.STATUS_AVG_SCORE_SQL),
    (M.mal_genre_analysis_job, M.MAL_GENRE_ANALYSIS_SQL),
    (M.year_avg_score_job, M.YEAR_AVG_SCORE_SQL),
    (M.season_avg_score_job, M.SEASON_AVG_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", ANL + MAL, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=True)


def test_genre_stats_ties_and_rounding(spark):
    rows = [
        (1, "Action, Drama", "A", 8.0, 10),
        (2, "action", "B", 7.0, 11),
        (3, " ,Drama,", " A ", 8.15, 3),
        (4, None, "C", 9.0, 1),
    ]
    df = spark.createDataFrame(rows, "id bigint, genres string, studio string, score double, popularity int")
    got = [tuple(r) for r in A.genre_advanced_stats(df).collect()]
    assert got == [
        ("action", 2, 7.5, 11.0, "A"),
        ("action", 2, 7.5, 11.0, "B"),
        ("drama", 2, 8.08, 7.0, "A"),
    ]


def test_popular_tags_keeps_empty_entries(spark):
    df = spark.createDataFrame([("A,,a",), ("",), (None,)], "tags string")
    assert [tuple(r) for r in A.popular_tags(df).collect()] == [("", 2), ("a", 2)]


def test_top_format_breaks_ties_by_id(spark):
    rows = [(i, "TV", f"t{i}", 5) for i in range(6, 0, -1)] + [(9, "\\N", "x", 1), (10, "", "y", 1)]
    df = spark.createDataFrame(rows, "id bigint, format string, title_romaji string, popularity int")
    got = [tuple(r) for r in A.top_anime_by_format(df).collect()]
    assert got == [("TV", k, f"t{k}", 5) for k in range(1, 6)]


def test_studio_favourites_split_and_zero(spark):
    rows = [("A", 0), ("A", 4), ("A, B", 2), (None, 6), ("", 0)]
    df = spark.createDataFrame(rows, "studios string, favorites int")
    assert [tuple(r) for r in M.studio_avg_favorites(df).collect()] == [("A", 4.0), ("A, B", 2.0)]
    assert [tuple(r) for r in M.studio_avg_favorites_all(df).collect()] == [
        (None, 6.0), ("A", 4.0), ("A, B", 2.0), ("", None)
    ]
