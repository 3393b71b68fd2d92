import pytest
from pyspark.sql import functions as F

from animelake.operators.keyed import pad_to
from animelake.schemas import ANL_SCHEMA, CHANGES_SCHEMA

from animelake.plans import catalog as K
from tests.sqlcheck import assert_same, sql_rows

CASES = [
    (K.catalog_list_job, K.CATALOG_LIST_SQL),
    (K.catalog_family_view_job, K.CATALOG_FAMILY_VIEW_SQL),
    (K.catalog_search_counts_job, K.CATALOG_SEARCH_COUNTS_SQL),
    (K.catalog_browse_job, K.CATALOG_BROWSE_SQL),
    (K.catalog_detail_lookup_job, K.CATALOG_DETAIL_LOOKUP_SQL),
    (K.catalog_record_lookup_job, K.CATALOG_RECORD_LOOKUP_SQL),
    (K.catalog_change_batch_job, K.CATALOG_CHANGE_BATCH_SQL),
    (K.change_entry_check_job, K.CHANGE_ENTRY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", None))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keyed_query_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=False)


def _catalog(spark, titles):
    df = spark.createDataFrame(titles, "id bigint, title_english string")
    return pad_to(df, [(f.name, f.dataType.simpleString()) for f in ANL_SCHEMA.fields])


def test_search_is_literal_and_pages_follow_text_order(spark):
    cat = _catalog(spark, [(1, "100% Love"), (2, "a_b"), (10, "abcd"), (3, None), (4, "ABC Story"), (5, "x")])
    req = spark.createDataFrame(
        [(1, "search", "%", None), (2, "search", "", 1), (3, "search", "abc", 1), (4, "search", "ABCD", 1),
         (5, "search", "_", 1), (6, "search", "", 2), (7, "search", "", 0), (8, "search", "zzzz", 1)],
        "request_id bigint, kind string, q string, page int",
    )
    counts = {r.request_id: (r.total_matches, r.total_pages) for r in K.search_counts(cat, req).collect()}
    assert counts == {1: (1, 1), 2: (6, 1), 3: (2, 1), 4: (1, 1), 5: (1, 1), 6: (6, 1), 7: (6, 1), 8: (0, 0)}
    pages = [(r.request_id, r.position, r.id) for r in K.browse(cat, req).orderBy("request_id", "position").collect()]
    assert [p for p in pages if p[0] == 2] == [(2, 1, 1), (2, 2, 10), (2, 3, 2), (2, 4, 3), (2, 5, 4), (2, 6, 5)]
    assert [p for p in pages if p[0] == 3] == [(3, 1, 10), (3, 2, 4)]
    assert not [p for p in pages if p[0] in (6, 7, 8)]


def test_browse_pages_split_across_buckets(spark):
    ids = list(range(1, 130))
    cat = _catalog(spark, [(i, f"t{i}") for i in ids])
    req = spark.createDataFrame([(k, "search", "t", k) for k in range(1, 15)], "request_id bigint, kind string, q string, page int")
    got = [(r.request_id, r.position, r.id) for r in K.browse(cat, req).collect()]
    order = sorted(ids, key=str)
    expected = [(p, pos + 1, order[(p - 1) * 10 + pos]) for p in range(1, 15) for pos in range(10) if (p - 1) * 10 + pos < len(order)]
    assert sorted(got) == sorted(expected)


def test_change_batch_last_change_wins(spark):
    cat = spark.createDataFrame([(1, "a", "S1"), (2, "b", "S2"), (3, "c", "S3")], "id bigint, title_romaji string, studio string")
    base = pad_to(cat, [(f.name, f.dataType.simpleString()) for f in ANL_SCHEMA.fields])
    raw = spark.createDataFrame(
        [(10, 1, "edit", "2026-01-02 00:00:00", "a2", None), (11, 1, "delete", "2026-01-01 00:00:00", None, None),
         (12, 2, "delete", "2026-01-01 00:00:00", None, None), (12, 2, "delete", "2026-01-01 00:00:00", None, None),
         (13, 9, "add", "2026-01-01 00:00:00", "new", "S9"), (14, 8, "delete", "2026-01-01 00:00:00", None, None),
         (15, 3, "edit", "2026-01-01 00:00:00", "c2", None), (16, 3, "edit", "2026-01-01 00:00:00", "c3", "S")],
        "change_id bigint, id bigint, action string, changed_at string, title_romaji string, studio string",
    ).withColumn("changed_at", F.to_timestamp("changed_at"))
    changes = pad_to(raw, [(f.name, f.dataType.simpleString()) for f in CHANGES_SCHEMA.fields])
    out = {r.id: (r.title_romaji, r.studio) for r in K.apply_changes(base, changes).collect()}
    assert out == {1: ("a2", None), 3: ("c3", "S"), 9: ("new", "S9")}
    again = K.apply_changes(K.apply_changes(base, changes), changes)
    assert {r.id: (r.title_romaji, r.studio) for r in again.collect()} == out


def test_entry_check_lists_every_broken_rule(spark):
    raw = spark.createDataFrame(
        [(1, 5, "add", 0, 0, 85.0, 8.35, 1850, -1, 0, 0, "htp:/x"),
         (2, 5, "edit", None, None, None, None, None, None, None, None, None),
         (3, 5, "delete", 0, 0, 200.0, None, None, None, None, None, None),
         (4, 5, "add", 1, 1, 10.3, 0.3, 2030, 0, 0, 0, "https://host.example/a b")],
        "change_id bigint, id bigint, action string, duration int, episodes int, score double, meanScore double, "
        "start_year int, popularity int, favourites int, trending int, url string",
    ).withColumn("changed_at", F.current_timestamp())
    changes = pad_to(raw, [(f.name, f.dataType.simpleString()) for f in CHANGES_SCHEMA.fields])
    got = {r.change_id: (r.ok, r.violations) for r in K.entry_violations(changes).collect()}
    assert got == {
        1: (False, ["duration", "episodes", "meanScore", "start_year", "popularity", "url"]),
        2: (True, []),
        4: (True, []),
    }


def test_scores_must_be_whole_tenths(spark):
    scores = {1: 8.1, 2: 8.10000001, 3: 0.3, 4: 100.0, 5: 100.1, 6: None, 7: 1e-19, 8: float("nan")}
    rows = pad_to(
        spark.createDataFrame([(i, i, "add", s) for i, s in scores.items()], "change_id long, id long, action string, score double"),
        [(f.name, f.dataType.simpleString()) for f in CHANGES_SCHEMA.fields],
    )
    assert {r.change_id for r in K.entry_violations(rows).collect() if "score" in r.violations} == {2, 5, 7, 8}
