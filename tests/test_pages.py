import pytest
from pyspark.sql import functions as F

from animelake.operators.keyed import pad_to, put_rows, union_batches
from animelake.operators.pages import page_count, paginate
from animelake.plans.catalog import bulk_import, list_page, write_csv_import
from animelake.schemas import ANL_COLUMNS, ANL_SCHEMA
from animelake.sources.records import write_catalog_csv


def test_pages_follow_text_order_and_refuse_page_zero(spark):
    df = spark.createDataFrame([(1,), (2,), (10,)], "id bigint")
    order = [F.col("id").cast("string"), F.col("id")]
    assert [r.id for r in paginate(df, order, 1, 2).collect()] == [1, 10]
    assert [r.id for r in paginate(df, order, 2, 2).collect()] == [2]
    assert paginate(df, order, 3, 2).count() == 0
    with pytest.raises(ValueError):
        paginate(df, order, 0, 2)
    assert tuple(page_count(df, 2).first()) == (3, 2)
    assert tuple(page_count(df.where("id > 100"), 2).first()) == (0, 0)


def test_pages_are_disjoint_and_cover_the_search(spark, sf001):
    cat = spark.read.parquet(f"{sf001}/anl_catalog.parquet")
    total = cat.where(F.lower("title_english").contains("de")).count()
    seen = []
    for p in range(1, total // 10 + 2):
        seen += [r.id for r in list_page(cat, "DE", p).collect()]
    assert len(seen) == total == len(set(seen))


def test_put_rows_blanks_omitted_fields_and_bulk_import_is_idempotent(spark, scratch_dir):
    base = pad_to(spark.createDataFrame([(1, "a", "S")], "id bigint, title_romaji string, studio string"),
                  [(f.name, f.dataType.simpleString()) for f in ANL_SCHEMA.fields])
    rows = spark.createDataFrame([(1, "a2", 1), (1, "a3", 2), (5, "e", 1)], "id bigint, title_romaji string, n int")
    out = {r.id: (r.title_romaji, r.studio) for r in put_rows(base, rows, "id", ["n"]).collect()}
    assert out == {1: ("a3", None), 5: ("e", None)}
    csv_dir = f"{scratch_dir}/catalog_csv"
    write_catalog_csv(base.where("id = 1").withColumn("studio", F.lit('quote " and, comma')), csv_dir)
    once = bulk_import(spark, base, csv_dir)
    twice = bulk_import(spark, once, csv_dir)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.first().studio == 'quote " and, comma'
    assert union_batches(base, base).count() == 2


@pytest.mark.parametrize("row", ["1,x", ",12"])
def test_an_unfit_value_or_missing_id_fails_the_import(spark, scratch_dir, row):
    identity, episodes = row.split(",")
    with open(f"{scratch_dir}/saved.csv", "w", encoding="utf-8-sig") as file:
        values = {"id": identity, "episodes": episodes}
        file.write(",".join(ANL_COLUMNS) + "\n" + ",".join(values.get(c, "null") for c in ANL_COLUMNS) + "\n")
    base = pad_to(spark.range(2), [(f.name, f.dataType.simpleString()) for f in ANL_SCHEMA.fields])
    with pytest.raises(Exception, match="not a value of column episodes|a row without id"):
        write_csv_import(spark, base, f"{scratch_dir}/saved.csv", f"{scratch_dir}/out").collect()
