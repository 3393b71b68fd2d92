"""One page of an ordered table, and the page count of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paginate(df: DataFrame, order: Sequence[Column], page: int, size: int = 10) -> DataFrame:
    """Rows ``size * (page - 1) + 1`` to ``size * page`` in ``order`` (1-based); past the end is empty.

    ``order`` should end with a unique key so pages are disjoint and cover the table.
    Spark runs this as one take-ordered step bounded by ``page * size`` rows.
    """
    if page < 1:
        raise ValueError("page numbers start at 1")
    return df.orderBy(*order).offset((page - 1) * size).limit(size)


def page_count(df: DataFrame, size: int = 10) -> DataFrame:
    """One row: total rows and the number of ``size``-row pages they fill (0 for no rows)."""
    return df.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("pages")
    )
