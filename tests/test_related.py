import random

import pytest
from pyspark.sql import functions as F

from animelake.operators.set_search import LISTED, _nearest, _sets_with_ids, most_similar
from animelake.plans.related import RELATED_TITLES_SQL, related_titles_job
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_related_titles_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(related_titles_job(spark, folder), folder, RELATED_TITLES_SQL, ordered=False)


def test_exact_with_a_common_label_copies_and_few_partners(spark):
    draw = random.Random(4)
    items = {i: {"common"} | set(draw.sample("abcdefghijklmnop", draw.randrange(6))) for i in range(300)}
    items |= {i: {"copy", "b"} for i in range(300, 340)} | {400: {"rare"}, 401: {"rare", "z"}, 402: set(), 403: {"alone"}}
    frame = spark.createDataFrame([(i, sorted(v)) for i, v in items.items()], "id long, labels array<string>")
    asked = spark.createDataFrame([(i,) for i in [*items, *range(20), 999, None]], "id long")
    expected = []
    for i, own in items.items():
        near = sorted((-len(own & v) / len(own | v), j) for j, v in items.items() if j != i and own & v)[:5]
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(near, 1)]
    assert sorted(map(tuple, most_similar(frame, asked, 5).collect())) == sorted(expected)
    assert most_similar(frame.where(F.lit(False)), asked, 5).count() == 0


def test_exact_with_sets_of_many_labels(spark):
    draw = random.Random(5)
    labels = [f"label {k}" for k in range(24)]
    items = {i: set(draw.sample(labels, draw.randrange(8, LISTED + 6))) for i in range(150)}
    items |= {i + 150: set(draw.sample(sorted(v), len(v) - 1)) for i, v in items.items()}
    frame = spark.createDataFrame([(i, sorted(v)) for i, v in items.items()], "id long, labels array<string>")
    expected = []
    for i, own in items.items():
        near = sorted((-len(own & v) / len(own | v), j) for j, v in items.items() if j != i and own & v)[:3]
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(near, 1)]
    assert sorted(map(tuple, most_similar(frame, frame.select("id"), 3).collect())) == sorted(expected)


def test_sets_found_for_each_asked_one_do_not_grow_with_the_table(spark):
    def found(n: int) -> int:
        items = spark.range(n).select("id", F.array(F.lit("a"), F.lit("b"), F.lit("c"), F.concat(F.lit("own "), "id")).alias("key"))
        sets = _sets_with_ids(items, 4)
        return _nearest(sets.where("ids[0] < 5"), sets, 1, 4).count()

    assert found(50) == found(500) <= 5 * 5
