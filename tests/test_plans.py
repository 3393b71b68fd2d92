"""Physical-plan properties that matter at scale."""

import contextlib
import io

from animelake.plans import anl_reports as A
from animelake.plans import catalog as K
from animelake.plans import ingest as I
from animelake.plans import mal_reports as M


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def nodes(p: str, name: str) -> int:
    """Number of plan nodes called ``name`` (from the numbered details section)."""
    import re

    return len(re.findall(rf"^\(\d+\) {name}\b", p, flags=re.M))


def test_genre_stats_scans_once_without_join(spark, sf001):
    p = plan(A.genre_advanced_stats_job(spark, sf001))
    assert nodes(p, "Scan parquet") == 1
    assert "Join" not in p
    assert "ReadSchema: struct<score:double,popularity:int,genres:string,studio:string>" in p
    assert "PushedFilters: [IsNotNull(genres), IsNotNull(score), IsNotNull(popularity), IsNotNull(studio)]" in p


def test_top_n_per_format_limits_before_the_shuffle(spark, sf001):
    p = plan(A.top_anime_by_format_job(spark, sf001))
    assert nodes(p, "WindowGroupLimit") >= 2


def test_reports_prune_columns_and_use_no_python(spark, sf001):
    for job in [A.avg_score_by_studio_job, A.popular_tags_job, M.mal_genre_analysis_job, M.year_avg_score_job]:
        p = plan(job(spark, sf001))
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
        assert schema.count(":") <= 4


def test_change_batch_winners_aggregate_partially(spark, sf001):
    from animelake.sources.tables import read_table

    p = plan(K.apply_changes(read_table(spark, sf001, "anl_catalog"), read_table(spark, sf001, "catalog_changes")))
    assert "Window" not in p
    assert "max_by" in p


def test_ingest_uses_no_python_and_no_window_over_records(spark, sf001):
    from animelake.sources.tables import read_table

    p = plan(I.anl_labelled_records(read_table(spark, sf001, "anl_responses")))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p
    assert "Window" not in p
