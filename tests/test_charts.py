import pytest

from animelake.plans import charts as C
from tests.sqlcheck import assert_same

CASES = [
    (C.anl_chart_base_job, C.ANL_CHART_BASE_SQL, False),
    (C.anl_chart_top_genres_job, C.ANL_CHART_TOP_GENRES_SQL, True),
    (C.anl_chart_score_favourites_job, C.ANL_CHART_SCORE_FAVOURITES_SQL, False),
    (C.anl_chart_top_studios_job, C.ANL_CHART_TOP_STUDIOS_SQL, True),
    (C.anl_chart_season_counts_job, C.ANL_CHART_SEASON_COUNTS_SQL, True),
    (C.anl_chart_year_season_scores_job, C.ANL_CHART_YEAR_SEASON_SCORES_SQL, True),
    (C.mal_chart_base_job, C.MAL_CHART_BASE_SQL, False),
    (C.mal_chart_top_genres_job, C.MAL_CHART_TOP_GENRES_SQL, True),
    (C.mal_chart_score_favourites_job, C.MAL_CHART_SCORE_FAVOURITES_SQL, False),
    (C.mal_chart_top_studios_job, C.MAL_CHART_TOP_STUDIOS_SQL, True),
    (C.mal_chart_season_counts_job, C.MAL_CHART_SEASON_COUNTS_SQL, True),
    (C.mal_chart_year_season_scores_job, C.MAL_CHART_YEAR_SEASON_SCORES_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=lambda x: getattr(x, "__name__", None))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_chart_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_base_strips_unicode_space_and_capitalises(spark):
    rows = [(1, "t", "　Action, Drama\t", " S ", "FALL", 2000, 8.5, 0), (2, "u", "Comedy", "S", " fall", 2000, 7.0, 1)]
    df = spark.createDataFrame(
        rows, "id bigint, title_romaji string, genres string, studio string, season string, start_year int, score double, favourites int"
    )
    got = [tuple(r) for r in C.chart_base(df, C.ANL_CHART).orderBy("id").collect()]
    assert got[0][2:5] == ("Action, Drama", "S", "Fall")
    assert got[1][4] == " fall"
    matrix = [tuple(r) for r in C.score_by_year_season(C.chart_base(df, C.ANL_CHART), C.ANL_CHART).collect()]
    assert matrix == [(2000, 8.5, None, None, None)]


def test_chart_batch_counts_match_datasets(spark, sf001):
    got = {r.chart: r.row_count for r in C.anl_chart_batch_job(spark, sf001).collect()}
    assert got["anl_chart_top_genres"] == C.anl_chart_top_genres_job(spark, sf001).count()
    assert got["anl_chart_score_favourites"] == C.anl_chart_score_favourites_job(spark, sf001).count()
    assert len(got) == 5
