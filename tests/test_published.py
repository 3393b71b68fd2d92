"""Versions of a folder: the latest finished one is read, unfinished ones are ignored, nothing is deleted."""

import os

from animelake.sources.published import completed_versions, latest_or_publish, latest_version, new_version, publish


def test_latest_finished_version_wins(spark, scratch_dir):
    folder = f"{scratch_dir}/table"
    assert latest_version(spark, folder) is None
    first = publish(folder, lambda p: spark.range(3).write.mode("errorifexists").parquet(p))
    second = publish(folder, lambda p: spark.range(5).write.mode("errorifexists").parquet(p))
    assert first < second
    # A write that died half-way leaves a folder without its success marker.
    abandoned = new_version(folder)
    os.makedirs(abandoned)
    assert completed_versions(spark, folder) == [first, second]
    assert spark.read.parquet(latest_version(spark, folder)).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_resume_reuses_finished_output(spark, scratch_dir):
    folder = f"{scratch_dir}/step"
    calls = []

    def write(p):
        calls.append(p)
        spark.range(4).write.mode("errorifexists").parquet(p)

    os.makedirs(new_version(folder))
    done = latest_or_publish(spark, folder, write)
    again = latest_or_publish(spark, folder, write)
    assert done == again and calls == [done]
    assert spark.read.parquet(done).count() == 4
