"""Row guards and type coercion applied before reports and loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType


def drop_missing(df: DataFrame, not_null: Sequence[str] = (), not_empty: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose ``not_null`` columns are non-null and whose ``not_empty`` columns are
    neither null, '' nor the warehouse null marker ``\\N``."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in not_empty:
        cond = cond & F.col(c).isNotNull() & ~F.col(c).isin("", "\\N")
    return df.where(cond)


def coerce_text(df: DataFrame, schema: StructType, strict: bool = False) -> DataFrame:
    """Cast text columns to ``schema``: '', 'nan' (any case) and unfit values become null.

    Columns already of the target type are passed through; zeros stay zero and 12.0
    is the whole number 12.  With ``strict`` a value that does not fit its column's
    type, such as 12.5 for a whole number, raises an error that names the column.
    """
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(df.schema[f.name].dataType, StringType) and not isinstance(f.dataType, StringType):
            text = F.trim(c)
            whole = F.regexp_replace(text, r"(?<=[0-9])\.0*$", "") if isinstance(f.dataType, IntegralType) else text
            typed = whole.try_cast(f.dataType)
            if strict:
                unfit = F.raise_error(F.concat(F.lit(f"not a value of column {f.name}: "), text)).cast(f.dataType)
                typed = F.when(typed.isNotNull() | text.isNull(), typed).otherwise(unfit)
            c = F.when((text == "") | (F.lower(text) == "nan"), F.lit(None)).otherwise(typed)
        else:
            c = c.cast(f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)
