import json
import os

import pytest

from animelake.sources.records import import_record_files, read_json_records, write_json_records

SCHEMA = "id long, title string, n int"
# Titles made up to hold what JSON must escape and what must survive.
RECORDS = [(1, 'a "b"\n\tc', 2), (2, "", None), (3, None, 0), (4, " 漢　", -1), (5, "\\N", 7)]


def save(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)


def test_arrays_and_lines_give_the_same_rows(spark, scratch_dir):
    rows = spark.createDataFrame(RECORDS, SCHEMA)
    dicts = [r.asDict() for r in rows.collect()]
    save(scratch_dir, "a.json", json.dumps(dicts[:2], indent=2, ensure_ascii=False))
    save(scratch_dir, "b.json", "﻿" + json.dumps(dicts[2:4]) + "\n")
    save(scratch_dir, "c.json", json.dumps({"id": 5, "title": "\\N", "n": 7, "more": [1]}) + "\r\n\n" + '{"title": "no id"}\n')
    save(scratch_dir, "d.json", "[]")
    save(scratch_dir, "e.json", "")
    found = import_record_files(spark, scratch_dir, rows.schema)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([*RECORDS, (None, "no id", None)], key=str)
    lines = f"{scratch_dir}/lines"
    write_json_records(rows, lines)
    assert sorted(import_record_files(spark, lines, rows.schema).collect()) == sorted(rows.collect())


@pytest.mark.parametrize("text", ['[{"id": 1}, {"id"', '[{"id": 1}', '[{"id": 1}] [', '{"id": 1}\n{"id": 2', '[{"id": "x"}]', "[1]", "[null]", '[{"id": 1}], [{"id": 2}]', "text"])
def test_a_broken_file_fails_the_import(spark, scratch_dir, text):
    save(scratch_dir, "good.json", '[{"id": 7}]')
    save(scratch_dir, "saved.json", text)
    schema = spark.createDataFrame([], SCHEMA).schema
    with pytest.raises(Exception):
        import_record_files(spark, scratch_dir, schema).collect()


@pytest.mark.parametrize("arrays,text", [(True, '[{"id": 1}, {"id"'), (False, '{"id": 1}\n{"id"')])
def test_reading_records_loses_none_without_an_error(spark, scratch_dir, arrays, text):
    save(scratch_dir, "saved.json", text)
    with pytest.raises(Exception):
        read_json_records(spark, scratch_dir, spark.createDataFrame([], SCHEMA).schema, arrays).collect()
