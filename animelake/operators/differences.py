"""The difference between two versions of a keyed table.

Rows are first compared by a hash of their values, so only keys and hashes are
shuffled for the whole tables.  Rows whose hashes differ are then compared field
by field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """128 bits that tell rows apart, nulls included (hash functions skip nulls, so their places are hashed as well)."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(*reversed(columns), nulls).alias("b"))


def table_difference(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, only_before, only_after, fields) for every key whose row is not the same in both tables.

    ``fields`` names the columns that differ, in the order of ``before``, and is
    empty where one table lacks the key.  Two nulls are equal, as are two NaN; a
    null differs from any value.  Both tables have the same columns and a unique,
    non-null key.
    """
    columns = [c for c in before.columns if c != key]
    old = before.select(key, row_hash(columns).alias("old"))
    new = after.select(key, row_hash(columns).alias("new"))
    unequal = old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    sides = unequal.select(key, F.col("new").isNull().alias("only_before"), F.col("old").isNull().alias("only_after"))
    both = sides.where(~F.col("only_before") & ~F.col("only_after")).select(key)
    then = before.join(both, key).select(key, F.struct(*columns).alias("then"))
    now = after.select(key, F.struct(*columns).alias("now"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"then.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in columns]))
    changed = then.join(now, key).select(key, F.lit(False).alias("only_before"), F.lit(False).alias("only_after"), differing.alias("fields"))
    single = sides.where(F.col("only_before") | F.col("only_after")).withColumn("fields", F.array().cast("array<string>"))
    return single.unionByName(changed)
