"""First-valid labelling: the first valid record of a key wins; records without a key are never duplicates."""

from pyspark.sql import functions as F

from animelake.operators.first_valid import label_first_valid


def test_first_valid_wins_and_null_keys_stand_alone(spark):
    rows = [
        (1, 0, 7, False),  # invalid before the first valid one: stays invalid
        (1, 1, 7, True),  # first valid: kept
        (1, 2, 7, False),  # after a kept record: duplicate, even though invalid
        (2, 0, 7, True),  # later valid record of the same key: duplicate
        (2, 1, None, False),
        (2, 2, None, True),  # no key: kept when valid, never a duplicate
        (2, 3, None, True),
        (3, 0, 8, None),  # unknown validity counts as invalid
        (3, 1, 8, True),
    ]
    df = spark.createDataFrame(rows, "page int, pos int, k bigint, ok boolean")
    got = {(r.page, r.pos): r.label for r in label_first_valid(df, F.col("k"), F.col("ok"), ["page", "pos"]).collect()}
    assert got == {
        (1, 0): "invalid",
        (1, 1): "kept",
        (1, 2): "duplicate",
        (2, 0): "duplicate",
        (2, 1): "invalid",
        (2, 2): "kept",
        (2, 3): "kept",
        (3, 0): "invalid",
        (3, 1): "kept",
    }


def test_the_join_is_split_at_a_frequent_key(spark):
    """Most records share one id; adaptive execution must deal them to several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(60_000, numPartitions=8).select(F.when(F.col("id") % 5 > 0, 7).otherwise(F.col("id") % 9000).alias("k"), "id", (F.col("id") > 9).alias("ok"))
        labelled = label_first_valid(rows, F.col("k"), F.col("ok"), ["id"])
        assert labelled.where("label = 'kept'").select("k").distinct().count() == rows.where("ok").select("k").distinct().count()
        labelled.collect()
        assert "SortMergeJoin(skew=true)" in labelled._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
