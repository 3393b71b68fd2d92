"""Running totals over an ordered key without moving all rows into one task.

Rows are cut into blocks of consecutive keys.  Block totals are aggregated
(one small row per block), their running sum gives each block's offset, and
a window inside each block adds the local running sum.  Every window is
bounded by the block size or by the number of blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: str, value: str, out: str, block: int = 4096) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows whose integer ``order`` is at most this row's.

    ``order`` must be unique.  The result is exact for integer values.
    """
    with_block = df.withColumn("__blk", F.floor(F.col(order) / F.lit(block)).cast("bigint"))
    totals = with_block.groupBy("__blk").agg(F.sum(value).alias("__blk_sum"))
    offsets = totals.withColumn(
        "__blk_off",
        F.coalesce(
            F.sum("__blk_sum").over(Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__blk", "__blk_off")
    local = Window.partitionBy("__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_block.join(offsets, "__blk")
        .withColumn(out, F.col("__blk_off") + F.sum(value).over(local))
        .drop("__blk", "__blk_off")
    )
