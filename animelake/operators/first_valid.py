"""Label records of one key by arrival order: the first valid record wins.

A record is ``duplicate`` when an earlier record of its key was kept, else
``kept`` if valid and ``invalid`` if not.  Only the first valid record of a
key is kept, so the decision per record needs just one figure per key: the
arrival position of its first valid record.  That is a grouped ``min`` with
partial aggregation, joined back, rather than a window that would hold all
records of a hot key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from animelake.sources.tables import written_once


def label_first_valid(df: DataFrame, key: Column, valid: Column, order: Sequence[str], label: str = "label") -> DataFrame:
    """Add ``label`` (kept / invalid / duplicate) to every row of ``df``.

    ``key`` may be null: such rows have no key and are never duplicates.
    ``order`` names the arrival-order columns (unique per row).
    """
    pos = F.struct(*[F.col(c) for c in order])
    marked = df.withColumn("__key", key).withColumn("__valid", F.coalesce(valid, F.lit(False))).withColumn("__pos", pos)
    # A key with one record needs no comparison, which leaves few keys to join.  They are written
    # first: a join is only split at a frequent key if neither side is aggregated in the same stage.
    keyed = marked.where(F.col("__key").isNotNull())
    firsts = keyed.groupBy("__key").agg(F.min(F.when(F.col("__valid"), F.col("__pos"))).alias("__first"), F.count("*").alias("__records"))
    firsts = written_once(firsts.where((F.col("__records") > 1) & F.col("__first").isNotNull()).select("__key", "__first"), "first-valid")
    # Rows without a key are never duplicates; they bypass the join, so they do not all hash into
    # the one partition of the null key.
    joined = keyed.join(firsts, "__key", "left")
    joined = joined.unionByName(marked.where(F.col("__key").isNull()), allowMissingColumns=True)
    lab = (
        F.when(F.col("__first").isNotNull() & (F.col("__pos") > F.col("__first")), F.lit("duplicate"))
        .when(F.col("__valid"), F.lit("kept"))
        .otherwise(F.lit("invalid"))
    )
    return joined.withColumn(label, lab).drop("__key", "__valid", "__pos", "__first")
