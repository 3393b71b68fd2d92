import random

import pytest
from pyspark.sql import functions as F

from animelake.llm.mixing import copy_rules, mix_documents, mixed_sizes, size_class, weighted_targets


def fair_targets(sizes, cap=3):
    """Share by weight and share what exceeds a cap again, until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in target]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = [s for s in free if share[s] >= cap * sizes[s]]
        if not full:
            return target | share
        for s in full:
            target[s] = cap * sizes[s]
            left -= target[s]


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 2, "c": 500, None: 40}, {"a": 7}, {"a": 0, "b": 5, "c": 3, "d": 900}])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = weighted_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in rows} == fair_targets(sizes)


def test_mix_meets_targets_and_repeats_whole_documents(spark):
    draw = random.Random(1)
    rows = [(i, "w " * int(draw.paretovariate(1) * 5 % 900), draw.choice(["a", "a", "a", "b", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixed_sizes(docs).collect()
    taken = {}
    for r in mix:
        assert r.taken == r.copies * r.size and r.copies <= 3
        taken.setdefault((r.target, r.source_size), []).append(r.taken)
    for (target, _), words in taken.items():
        assert sum(words) == pytest.approx(target, rel=0.01)
    assert sorted(mix) == sorted(mixed_sizes(docs).collect())
    assert mix_documents(docs).count() == sum(r.copies for r in mix)


def test_documents_of_one_length_meet_their_target(spark):
    rows = [(i, "w " * 20, "aabbc"[i % 5]) for i in range(500)]
    sources = {}
    for r in mixed_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        sources.setdefault("aabbc"[r.doc_id % 5], []).append(r)
    assert sources["c"][0].target == 2.5 * sources["c"][0].source_size
    for mix in sources.values():
        assert abs(sum(r.taken for r in mix) - mix[0].target) <= 20


def test_odd_rows(odd_documents, no_documents):
    mix = mixed_sizes(odd_documents).collect()
    assert len(mix) == odd_documents.count() and {r.doc_id: r["size"] for r in mix}[0] == 0
    assert mix_documents(odd_documents).columns == odd_documents.columns
    assert mixed_sizes(no_documents).count() == mix_documents(no_documents).count() == 0


def test_a_dozen_steps_settle_multipliers_far_below_their_range(spark):
    """The shortest document sets the range and the long ones the root, so halving alone would still be far off."""
    draw = random.Random(2)
    sized = spark.createDataFrame([(i, draw.choice([1, 400, 700, 5000]), "ab"[i % 3 > 0]) for i in range(6000)], "doc_id long, size long, source string")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    goals = {r.source: r.source_size * (0.6 if r.source == "a" else 1.3) for r in totals}
    rules = copy_rules(sized, spark.createDataFrame(list(goals.items()), "source string, target double"), steps=12)
    mean = sized.groupBy(F.col("source").alias("of"), size_class(F.col("size")).alias("in")).agg(F.avg("size").alias("mean"))
    taken = rules.join(mean, (F.col("of") == F.col("source")) & (F.col("in") == F.col("class"))).groupBy("source")
    for row in taken.agg(F.sum(F.expr("(n * copies + extra) * mean")).alias("words")).collect():
        assert row.words == pytest.approx(goals[row.source], rel=0.005)
