
import pytest

from animelake.operators.differences import table_difference
from animelake.plans.anl_reports import GENRE_YEAR_TREND_SQL, genre_year_trend, genre_year_trend_job
from animelake.plans.audit import CRAWL_AUDIT_SQL, crawl_audit_job
from animelake.plans.merge import MERGED_CATALOG_SQL, merged_catalog, merged_catalog_job
from animelake.plans.repair import catalog_repair_job, repair_catalog, repaired_catalog
from animelake.schemas import ANL_SCHEMA
from animelake.operators.keyed import pad_to
from animelake.sources.tables import read_table
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql", [(merged_catalog_job, MERGED_CATALOG_SQL), (genre_year_trend_job, GENRE_YEAR_TREND_SQL), (crawl_audit_job, CRAWL_AUDIT_SQL)]
)
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=False)


def test_only_titles_borne_once_in_each_catalog_are_linked(spark):
    anl = spark.createDataFrame([(1, " Alpha　", 2000, 8.0), (2, "Beta", None, None), (3, "beta ", None, None), (4, " ", 1, 1.0), (5, None, 1, 1.0), (6, "Gamma", 1, 1.0)], "id long, title_romaji string, start_year int, score double")
    mal = spark.createDataFrame([(7, "ALPHA", 2001, 7.5), (8, "beta", None, None), (9, "", 1, 1.0), (10, "gamma", 1, 1.0), (11, "Gamma", 1, 1.0)], "mal_id long, title string, year int, score double")
    rows = merged_catalog(anl, mal).collect()
    assert len(rows) == 10 and sorted((r.id, r.mal_id) for r in rows if r.id and r.mal_id) == [(1, 7)]
    assert tuple(next(r for r in rows if r.id == 1)) == (1, 7, " Alpha　", "ALPHA", 2000, 2001, 8.0, 7.5)


def test_share_against_an_empty_year_and_a_missing_one(spark):
    rows = [(2000, "A, a,B"), (2000, "b"), (2001, "B"), (2002, "A"), (2004, "A"), (2004, ",")]
    found = {(r.genre, r.start_year): (r.titles, r.share, r.share_change) for r in genre_year_trend(spark.createDataFrame(rows, "start_year int, genres string")).collect()}
    assert found == {("a", 2000): (1, 0.5, None), ("b", 2000): (2, 1.0, None), ("b", 2001): (1, 1.0, 0.0), ("a", 2002): (1, 1.0, 1.0), ("a", 2004): (1, 1.0, None)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repair_keeps_all_rows_and_changes_nothing_twice(spark, request, scratch_dir, which):
    folder = request.getfixturevalue(which)
    catalog, repaired = read_table(spark, folder, "anl_catalog"), catalog_repair_job(spark, folder)
    assert repaired.count() == catalog.count()
    assert repaired.where("score NOT BETWEEN 0 AND 10 OR meanScore NOT BETWEEN 0 AND 10 OR episodes < 0 OR genres = ''").isEmpty()
    changes = repair_catalog(repaired, f"{scratch_dir}/again")
    assert not any(changes.values()) and set(changes) == set(catalog.columns)


def test_repaired_values(spark, scratch_dir):
    given = [(1, 81.0, float("nan"), -1, " tv", "b,A, a,,b", " "), (2, 10.0, 100.5, 0, "TV", "", "Kite"), (3, -0.5, 100.0, None, None, None, None)]
    rows = spark.createDataFrame(given, "id long, score double, meanScore double, episodes int, format string, genres string, studio string")
    expected = [(1, 8.1, None, None, "TV", "A, B", None), (2, 10.0, None, 0, "TV", None, "Kite"), (3, None, 10.0, None, None, None, None)]
    assert sorted(map(tuple, repaired_catalog(rows).collect())) == expected
    full = pad_to(rows, [(f.name, f.dataType.simpleString()) for f in ANL_SCHEMA.fields])
    changes = repair_catalog(full, f"{scratch_dir}/repaired")
    assert {c: n for c, n in changes.items() if n} == {"score": 2, "meanScore": 3, "episodes": 1, "format": 1, "genres": 2, "studio": 1}
    assert table_difference(repaired_catalog(full), spark.read.parquet(f"{scratch_dir}/repaired"), "id").isEmpty()
