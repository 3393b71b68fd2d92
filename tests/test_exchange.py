"""Round trips of the exchange formats, loads and snapshots."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from animelake.plans import approx as AP
from animelake.plans import batches as B
from animelake.plans import exports as X
from animelake.plans import loads as L
from animelake.plans import snapshots as S
from animelake.plans.anl_reports import ANL_REPORTS
from animelake.plans.ingest import ANL_COLUMNS, anl_clean_records_job, mal_clean_records_job
from animelake.sources.published import completed_versions, latest_version, new_version
from tests.sqlcheck import assert_same, rows_of

CASES = [
    (X.anl_warehouse_export_job, X.ANL_WAREHOUSE_EXPORT_SQL),
    (X.mal_warehouse_export_job, X.MAL_WAREHOUSE_EXPORT_SQL),
    (X.catalog_csv_roundtrip_job, X.CATALOG_CSV_ROUNDTRIP_SQL),
    (X.catalog_json_roundtrip_job, X.CATALOG_JSON_ROUNDTRIP_SQL),
    (S.snapshot_history_job, S.SNAPSHOT_HISTORY_SQL),
    (S.catalog_snapshot_job, S.CATALOG_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", None))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exchange_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=False)


def test_quarantine_holds_rows_with_tabs_and_breaks(spark, odd, scratch_dir):
    catalog = spark.read.parquet(f"{odd}/anl_catalog.parquet")
    back = X.export_bare_warehouse(spark, catalog, scratch_dir, "anl_warehouse_case")
    quarantined = spark.read.json(latest_version(spark, f"{scratch_dir}/quarantine"))
    assert back.count() + quarantined.count() == catalog.count()


def test_catalog_load_replaces_whole_rows(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/anl_catalog.parquet")
    clean = anl_clean_records_job(spark, sf001)
    loaded = L.load_catalog(catalog, clean, "id")
    ids_cat = {r.id for r in catalog.select("id").collect()}
    ids_clean = {r.id for r in clean.select("id").collect()}
    assert loaded.count() == len(ids_cat | ids_clean)
    assert rows_of(L.load_catalog(loaded, clean, "id").orderBy("id")) == rows_of(loaded.orderBy("id"))
    by_id = {r.id: r for r in loaded.where(F.col("id").isin(list(ids_clean)[:50])).collect()}
    for r in clean.where(F.col("id").isin(list(ids_clean)[:50])).collect():
        assert by_id[r.id] == r


def test_mal_load_turns_zero_into_null(spark, sf001):
    clean = L.zeros_to_null(mal_clean_records_job(spark, sf001))
    assert clean.where(F.col("favorites") == 0).count() == 0
    assert clean.where(F.col("approved") == F.lit(False)).count() == mal_clean_records_job(spark, sf001).where("approved = false").count()


def test_loadable_split_names_first_failure(spark):
    rows = [(1, "a" * 256, None, "x" * 60), (2**31, "b", None, None), (3, "ok", "n" * 10, "TV")]
    df = spark.createDataFrame(rows, "id bigint, title_romaji string, country string, format string")
    limits = [("title_romaji", 255), ("format", 50), ("country", 10)]
    got = {r.id: (r.loadable, r.reason) for r in L.loadable_split(df, "id", limits).collect()}
    assert got == {1: (False, "title_romaji"), 2**31: (False, "id"), 3: (True, None)}


def test_snapshot_refuses_existing_name_and_restore_logs(spark, sf001, scratch_dir):
    catalog = spark.read.parquet(f"{sf001}/anl_catalog.parquet")
    at = datetime(2030, 5, 6, 7, 8, 9, 123456, tzinfo=timezone.utc)
    log_dir = f"{scratch_dir}/log"
    snap = S.snapshot_table(spark, catalog, scratch_dir, log_dir, at)
    assert snap.count() == catalog.count()
    with pytest.raises(FileExistsError):
        S.snapshot_table(spark, catalog, scratch_dir, log_dir, at)
    target = f"{scratch_dir}/target"
    before = new_version(target)
    catalog.limit(5).write.parquet(before)
    with pytest.raises(FileNotFoundError):
        S.restore_snapshot(spark, scratch_dir, "snapshot_20000101_000000", target, log_dir)
    assert spark.read.parquet(latest_version(spark, target)).count() == 5
    restored = S.restore_snapshot(spark, scratch_dir, "snapshot_20300506_070809", target, log_dir)
    assert restored.count() == catalog.count()
    assert spark.read.parquet(latest_version(spark, target)).count() == catalog.count()
    assert completed_versions(spark, target)[0] == before and spark.read.parquet(before).count() == 5
    hist = S.snapshot_history(S.read_log(spark, log_dir)).collect()
    assert [(h.name, h.status, h.created_at.replace(tzinfo=None)) for h in hist] == [
        ("snapshot_20300506_070809", "restored", datetime(2030, 5, 6, 7, 8, 9))
    ]


def test_approx_within_bounds(spark, sf001):
    import collections
    import math

    cat = spark.read.parquet(f"{sf001}/anl_catalog.parquet").collect()
    exact = collections.defaultdict(set)
    scores = collections.defaultdict(list)
    for r in cat:
        if r.format is None:
            continue
        exact[r.format]
        for t in (r.tags.split(",") if r.tags is not None else []):
            t = t.strip(" ").lower()
            if t:
                exact[r.format].add(t)
        if r.score is not None:
            scores[r.format].append(r.score)
    got = {r.format: r.approx_distinct_tags for r in AP.approx_distinct_tags_by_format_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for f, s in exact.items():
        assert abs(got[f] - len(s)) <= 0.05 * len(s)
    for r in AP.approx_score_quantiles_by_format_job(spark, sf001).collect():
        xs = sorted(scores[r.format])
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(xs))
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(p - target) <= 0.01 * len(xs) for p in positions)


def test_report_batch_writes_sorted_csv(spark, sf001, scratch_dir):
    catalog = spark.read.parquet(f"{sf001}/anl_catalog.parquet")
    out = {r.report: r.row_count for r in B.anl_report_batch(spark, catalog, scratch_dir).collect()}
    assert set(out) == set(ANL_REPORTS)
    for name, fn in ANL_REPORTS.items():
        assert out[name] == fn(catalog).count()
    back = spark.read.options(header="true").csv(f"{scratch_dir}/anime_by_year").collect()
    years = [int(r.start_year) for r in back]
    assert years == sorted(years)


def test_changed_titles_per_day_within_bounds(spark, sf001):
    import collections

    ids = collections.defaultdict(set)
    changes = collections.defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/catalog_changes.parquet").collect():
        day = r.changed_at.astimezone(timezone.utc).date()
        ids[day].add(r.id)
        changes[day].add(r.change_id)
    got = {r.day: (r.approx_titles, r.approx_changes) for r in AP.approx_changed_titles_per_day_job(spark, sf001).collect()}
    assert set(got) == set(ids)
    for d, (titles, n) in got.items():
        assert n == len(changes[d])
        assert abs(titles - len(ids[d])) <= 0.05 * len(ids[d])


def test_text_that_is_the_null_marker_is_quarantined(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "\\N"), (2, None), (3, "\\n")], "id long, title string")
    back = X.export_bare_warehouse(spark, rows, scratch_dir, "null_marker_case")
    assert sorted(map(tuple, back.collect())) == [(2, None), (3, "\\n")]
    assert [tuple(r) for r in spark.read.json(latest_version(spark, f"{scratch_dir}/quarantine")).collect()] == [(1, "\\N")]
