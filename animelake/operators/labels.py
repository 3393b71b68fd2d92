"""One row per entry of a delimited label list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from animelake.functions.lists import split_literal


def explode_labels(
    df: DataFrame,
    col: str,
    sep: str,
    out: str,
    *,
    lower_trim: bool = False,
    drop_empty: bool = False,
) -> DataFrame:
    """Replace list column ``col`` by one row per entry named ``out``.

    A null list gives no rows and a repeated entry gives a row each time.
    ``lower_trim`` lower-cases entries and strips U+0020 around them;
    ``drop_empty`` leaves out entries that are empty afterwards.
    """
    entries = split_literal(F.col(col), sep)
    if lower_trim:
        entries = F.transform(entries, lambda e: F.lower(F.trim(e)))
    if drop_empty:
        entries = F.filter(entries, lambda e: e != F.lit(""))
    return df.withColumn(out, F.explode(entries))
