"""Rules that small departures in the data could break; all values are made up for the tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from animelake.functions import jsontypes as J
from animelake.plans.anl_reports import avg_score_by_studio
from animelake.plans.batches import write_report
from animelake.plans.ingest import MAL_SOURCE, landed_pages, raw_records
from animelake.sources.page_files import page_texts, read_page_files, write_page_files
from animelake.sources.records import read_json_records, write_json_records


def _responses(spark, bodies):
    rows = [(i, i, datetime(2024, 1, 1), 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, page int, fetched_at timestamp, http_status int, body string")


def test_a_repeated_key_keeps_the_page_and_its_last_value(spark):
    landed = landed_pages(_responses(spark, ['{"data":[{"mal_id":1,"mal_id":2}]}']), MAL_SOURCE)
    assert [r.id for r in raw_records(landed).select(J.as_int(J.field(F.col("item"), "$.mal_id")).alias("id")).collect()] == [2]


def test_numeric_text_and_keys(spark):
    values = ['"85d"', '"85F"', '"0x1p3"', '" 85 "', '"1e1"', "5", "5.0", "5.0000000001"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").withColumn("v", F.parse_json("v"))
    found = rows.select("i", J.numeric_value(F.col("v")).alias("n"), J.numeric_key(F.col("v")).alias("k")).orderBy("i").collect()
    assert [r.n for r in found][:5] == [None, None, None, 85.0, 10.0]
    assert found[5].k == found[6].k == 5 and found[7].k is None


def test_means_use_scores_as_stored(spark):
    rows = [("a", 8.125), ("a", 8.136), ("b", 8.004), ("b", 8.004), ("c", 8.005)]
    found = avg_score_by_studio(spark.createDataFrame(rows, "studio string, score double")).collect()
    assert {r.studio: r.avg_score for r in found} == {"a": 8.13, "b": 8.0, "c": 8.01}


def test_page_files_for_empty_pages_and_broken_files(spark, scratch_dir):
    records = spark.createDataFrame([(2, 0, 7)], "page int, pos int, id int")
    pages = spark.createDataFrame([(1,), (2,)], "page int")
    assert write_page_files(records, ["id"], scratch_dir, "p_", pages).first()["pages"] == 2
    schema = records.select("id").schema
    with open(f"{scratch_dir}/p_1.json") as file:
        assert file.read() == "[]"
    assert [tuple(r) for r in read_page_files(spark, scratch_dir, "p_", schema).collect()] == [(2, 0, 7)]
    with open(f"{scratch_dir}/p_3.json", "w") as file:
        json.dump([{"id": 1}, {"id": 5}], file, indent=2)
    assert [tuple(r) for r in read_page_files(spark, scratch_dir, "p_", schema).collect()] == [(2, 0, 7), (3, 0, 1), (3, 1, 5)]
    with open(f"{scratch_dir}/p_4.json", "w") as file:
        file.write('[{"id": 1}, {"id"')
    with pytest.raises(Exception, match="not a JSON array"):
        read_page_files(spark, scratch_dir, "p_", schema).collect()


def test_page_texts_are_never_joined(spark):
    # A join with the finished texts could send all of them to the driver.
    records = spark.createDataFrame([(2, 1, 8), (2, 0, 7)], "page int, pos int, id int")
    texts = page_texts(records, ["id"], spark.createDataFrame([(1,), (2,), (2,)], "page int"))
    assert "Join" not in texts._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, texts.collect())) == [(1, "[]"), (2, '[{"id":7},{"id":8}]')]


def test_row_counts_and_indented_arrays(spark, scratch_dir):
    report = spark.createDataFrame([("two\nlines", 1), ("x", 2)], "title string, n int")
    assert write_report(report, f"{scratch_dir}/report") == 2
    with open(f"{scratch_dir}/saved.json", "w") as file:
        json.dump([r.asDict() for r in report.collect()], file, indent=4)
    write_json_records(report, f"{scratch_dir}/lines")
    for path, arrays in ((f"{scratch_dir}/saved.json", True), (f"{scratch_dir}/lines", False)):
        assert sorted(read_json_records(spark, path, report.schema, arrays).collect()) == sorted(report.collect())
