"""Approximate aggregates: distinct counts with HLL sketches and quantiles with a sketch.

Both keep a fixed-size sketch per group and merge sketches across partitions,
so a large or hot group never has to be held whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.functions.lists import split_literal
from animelake.sources.tables import read_table

# Log2 of the HLL sketch's register count: about 0.8% relative standard error, so
# estimates stay well inside 5%; small groups stay in the sketch's compact list mode.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_tags_by_format(catalog: DataFrame) -> DataFrame:
    """Estimated distinct non-empty tag entries per stored format (0 when a format has none).

    One scan and one aggregate: a title without tags contributes a null entry,
    which keeps its format in the result without adding to the sketch.
    """
    entries = F.filter(
        F.transform(split_literal(F.col("tags"), ","), lambda e: F.lower(F.trim(e))), lambda e: e != F.lit("")
    )
    rows = catalog.where(F.col("format").isNotNull()).select("format", F.explode_outer(entries).alias("tag"))
    est = F.hll_sketch_estimate(F.hll_sketch_agg("tag", HLL_LG_K))
    return rows.groupBy("format").agg(F.coalesce(est, F.lit(0)).cast("double").alias("approx_distinct_tags"))


def approx_score_quantiles_by_format(catalog: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of stored scores per format; each is a real score."""
    rows = catalog.where(F.col("format").isNotNull() & F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("format").agg(q.alias("q")).select("format", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_changed_titles_per_day(changes: DataFrame) -> DataFrame:
    """Per UTC day of changed_at: estimated distinct ids changed, and the exact number of distinct changes."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / F.lit(86_400_000_000)).cast("int"))
    # Copies share change_id (and so the day): one row per change first, then per-day figures.
    distinct_changes = changes.select("change_id", "id", day.alias("day")).groupBy("day", "change_id").agg(F.any_value("id").alias("id"))
    return distinct_changes.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", HLL_LG_K)).cast("double").alias("approx_titles"),
        F.count(F.lit(1)).alias("approx_changes"),
    ).orderBy("day")


def approx_distinct_tags_by_format_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_tags_by_format(read_table(spark, folder, "anl_catalog"))


def approx_score_quantiles_by_format_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_score_quantiles_by_format(read_table(spark, folder, "anl_catalog"))


def approx_changed_titles_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_changed_titles_per_day(read_table(spark, folder, "catalog_changes"))
