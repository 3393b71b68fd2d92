"""Streaming jobs over small files written by the tests, with stops and restarts."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from animelake.operators.keyed import pad_to
from animelake.plans.catalog import apply_changes
from animelake.plans.ingest import ANL_COLUMNS, anl_clean_records_job, anl_labelled_records, clean_records
from animelake.schemas import ANL_SCHEMA, CHANGES_SCHEMA, RESPONSES_SCHEMA
from animelake.streaming.changes_stream import current_table, start_changes_stream
from animelake.streaming.ingest_stream import current_catalog, start_ingest_stream

T0 = datetime(2026, 1, 1)


def _body(ids):
    media = [
        {"id": i, "title": {"romaji": f"R{i}", "english": f"E{i}", "native": f"N{i}"}, "averageScore": 70,
         "siteUrl": f"https://anl.example.org/anime/{i}", "genres": ["Drama"]}
        for i in ids
    ]
    return json.dumps({"data": {"Page": {"pageInfo": {"hasNextPage": True}, "media": media}}})


def test_ingest_stream_replaces_pages_and_survives_restart(spark, scratch_dir):
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/work"
    first = [(1, 1, T0, 200, _body([1, 2])), (2, 2, T0, 200, _body([2, 3]))]
    later = [
        (3, 1, T0 + timedelta(days=1), 200, _body([4])),  # page 1 fetched again: its records are replaced
        (1, 1, T0, 200, _body([1, 2])),  # delivered twice
        (5, 2, T0 - timedelta(days=1), 200, _body([9])),  # an older attempt arriving late: ignored
        (6, 3, T0, 500, None),
    ]
    spark.createDataFrame(first, RESPONSES_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    start_ingest_stream(spark, src, work, "anl", max_files_per_trigger=1).awaitTermination()
    assert sorted(r.id for r in current_catalog(spark, work, "anl").collect()) == [1, 2, 3]
    spark.createDataFrame(later, RESPONSES_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    start_ingest_stream(spark, src, work, "anl", max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, current_catalog(spark, work, "anl").collect()))
    whole = spark.createDataFrame(first + later, RESPONSES_SCHEMA)
    expected = sorted(map(tuple, clean_records(anl_labelled_records(whole), ANL_COLUMNS).collect()))
    assert got == expected and sorted(r[0] for r in got) == [2, 3, 4]


def test_ingest_stream_equals_batch_on_real_table(spark, sf001, scratch_dir):
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/work"
    df = spark.read.parquet(f"{sf001}/anl_responses.parquet").orderBy(F.rand(7))
    df.repartition(4).write.parquet(src)
    start_ingest_stream(spark, src, work, "anl", max_files_per_trigger=2).awaitTermination()
    assert sorted(map(tuple, current_catalog(spark, work, "anl").collect())) == sorted(map(tuple, anl_clean_records_job(spark, sf001).collect()))


def test_changes_stream_ignores_late_and_repeated_changes(spark, scratch_dir):
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/work"
    base = pad_to(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, title_romaji string"),
                  [(f.name, f.dataType.simpleString()) for f in ANL_SCHEMA.fields])

    def changes(rows):
        df = spark.createDataFrame(rows, "change_id bigint, id bigint, action string, changed_at timestamp, title_romaji string")
        return pad_to(df, [(f.name, f.dataType.simpleString()) for f in CHANGES_SCHEMA.fields])

    b1 = [(10, 1, "edit", T0 + timedelta(hours=2), "a2"), (11, 2, "delete", T0, None)]
    b2 = [(9, 1, "edit", T0 + timedelta(hours=1), "stale"), (10, 1, "edit", T0 + timedelta(hours=2), "a2"),
          (12, 3, "add", T0, "c"), (13, 2, "add", T0 + timedelta(hours=3), "b2")]
    changes(b1).coalesce(1).write.mode("append").parquet(src)
    start_changes_stream(spark, base, src, work, max_files_per_trigger=1, compact_every=1).awaitTermination()
    assert {r.id: r.title_romaji for r in current_table(spark, work, base).collect()} == {1: "a2"}
    changes(b2).coalesce(1).write.mode("append").parquet(src)
    start_changes_stream(spark, base, src, work, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, current_table(spark, work, base).collect()))
    assert got == sorted(map(tuple, apply_changes(base, changes(b1 + b2)).collect()))
    assert {r[0]: r[1] for r in got} == {1: "a2", 2: "b2", 3: "c"}


def test_replayed_batch_changes_nothing_and_keeps_every_attempt(spark, scratch_dir):
    import os

    from animelake.plans.ingest import anl_judged_records
    from animelake.streaming.ingest_stream import _apply_batch, compacted_catalog
    from animelake.streaming.versions import finished_batches

    work = f"{scratch_dir}/work"
    apply = _apply_batch(spark, work, anl_judged_records, ANL_COLUMNS, compact_every=1)

    def winners(rows):
        df = spark.createDataFrame(rows, "page int, fetch_id bigint, fetched_at timestamp, body string")
        return df.select("page", F.struct("fetch_id", "fetched_at", "body").alias("w"))

    first = winners([(1, 1, T0, _body([1, 2])), (2, 2, T0, _body([2, 3]))])
    apply(first, 0)
    apply(first, 0)  # the same batch run again, as after a failure before its commit
    assert sorted(r.id for r in current_catalog(spark, work, "anl").collect()) == [1, 2, 3]
    apply(winners([(1, 3, T0 + timedelta(days=1), _body([4]))]), 1)
    assert sorted(r.id for r in current_catalog(spark, work, "anl").collect()) == [2, 3, 4]
    assert sorted(r.id for r in compacted_catalog(spark, work).collect()) == [2, 3, 4]
    assert sorted(finished_batches(spark, f"{work}/records")) == [0, 1]
    assert len(os.listdir(f"{work}/records/batch=0")) == 2
