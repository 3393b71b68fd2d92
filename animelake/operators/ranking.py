"""Per-group leaders and top-n, and global top-k.

Windows are partitioned by the group key and applied to small, already
aggregated inputs or with a literal limit, which Spark turns into a
``WindowGroupLimit`` on both sides of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leaders_per_group(df: DataFrame, group: str | Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the group's maximum; ties all stay."""
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys)
    return df.withColumn("__max", F.max(measure).over(w)).where(F.col(measure) == F.col("__max")).drop("__max")


def top_n_per_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per group, numbered from 1 in ``order`` (which should end with a unique key)."""
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans this as a single take-ordered step."""
    return df.orderBy(*order).limit(k)
