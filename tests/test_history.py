from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from animelake.operators.differences import table_difference
from animelake.operators.sequences import sequenced
from animelake.plans.catalog import CATALOG_CHANGE_BATCH_SQL, apply_changes
from animelake.plans.history import CATALOG_HISTORY_SQL, catalog_as_of, catalog_history_job
from animelake.plans.snapshots import SNAPSHOT_DIFF_SQL, snapshot_diff_job
from animelake.sources.tables import read_table
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_sql_and_ends_in_the_changed_table(spark, request, which):
    folder = request.getfixturevalue(which)
    history = catalog_history_job(spark, folder)
    assert_same(history, folder, CATALOG_HISTORY_SQL, ordered=False)
    columns = [c for c in history.columns if c not in ("version", "valid_from", "valid_to")]
    assert_same(history.where("valid_to IS NULL").select(columns), folder, CATALOG_CHANGE_BATCH_SQL, ordered=False)


def test_past_state_equals_the_changes_made_until_then(spark, sf001):
    catalog, changes = read_table(spark, sf001, "anl_catalog"), read_table(spark, sf001, "catalog_changes")
    at = changes.agg(F.expr("timestamp_micros(cast(avg(unix_micros(changed_at)) AS bigint))")).first()[0].astimezone(timezone.utc)
    then = catalog_as_of(catalog_history_job(spark, sf001), at)
    assert table_difference(then, apply_changes(catalog, changes.where(F.col("changed_at") <= F.lit(at))), "id").isEmpty()


def test_a_key_with_most_rows_is_cut_into_runs(spark):
    at = lambda i: datetime.fromtimestamp(i, timezone.utc)
    rows = [(1 if i % 10 else i, at(i), i % 3 > 0) for i in range(1, 4000)]
    frame = spark.createDataFrame(rows, "id long, at timestamp, counts_here boolean")
    found = {(r.id, r.at): (r.following, r.number) for r in sequenced(frame, "id", "at", F.col("counts_here")).collect()}
    own = [r for r in rows if r[0] == 1]
    number = 0
    for (_, now, counts), later in zip(own, [r[1] for r in own[1:]] + [None]):
        number += counts
        key = (1, now.astimezone().replace(tzinfo=None))
        assert found[key] == (later and later.astimezone().replace(tzinfo=None), number)
    assert len(found) == len(rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshot_difference_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(snapshot_diff_job(spark, folder), folder, SNAPSHOT_DIFF_SQL, ordered=False)


def test_nulls_and_moved_values_differ_and_a_table_equals_itself(spark):
    schema = "id long, a string, b string, c double"
    before = spark.createDataFrame([(1, None, "x", 1.0), (2, "", "y", None), (3, "s", None, float("nan")), (4, "gone", None, 0.0)], schema)
    after = spark.createDataFrame([(1, "x", None, 1.0), (2, None, "y", None), (3, "s", None, float("nan")), (5, "new", None, 0.0)], schema)
    found = {tuple(r[:3]): r.fields for r in table_difference(before, after, "id").collect()}
    assert found == {(1, False, False): ["a", "b"], (2, False, False): ["a"], (4, True, False): [], (5, False, True): []}
    assert table_difference(before, before, "id").isEmpty()
