"""Keyed-table operators: the latest change per key, replace and delete by key.

Parquet tables cannot be updated in place, so each operator returns the new
table as a DataFrame; callers write it to a new folder, never over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each ``key``.

    Uses ``max_by`` in a grouped aggregate, so partial aggregation runs before
    the shuffle and a key holding a large share of rows costs one row per
    map task, not one giant group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order])).alias("__row")
    )
    return agg.select(*keys, *[F.col("__row")[c].alias(c) for c in payload])


def replace_rows(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Key replacement: each row of ``rows`` replaces the table row of its key or is added.

    ``rows`` must hold one row per key.  Other table rows are unchanged.
    """
    rows = rows.select(*table.columns)
    return table.join(rows.select(key), key, "left_anti").unionByName(rows)


def delete_rows(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove the rows whose key is in ``keys``; unknown keys do nothing."""
    return table.join(keys.select(key), key, "left_anti")


def pad_to(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` (name, type) from ``df``; absent columns become typed nulls."""
    present = set(df.columns)
    out: list[Column] = []
    for name, dtype in columns:
        out.append((F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name))
    return df.select(*out)


def put_rows(table: DataFrame, rows: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """Blind upsert from a form: every row writes all fields of its key; omitted fields become null.

    With several rows for one key, the greatest ``order`` tuple wins (the last write).
    """
    if order:
        rows = latest_per_key(rows, key, list(order))
    padded = pad_to(rows, [(f.name, f.dataType.simpleString()) for f in table.schema.fields])
    return replace_rows(table, padded, key)


edit_rows = put_rows


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches with the same columns, keeping repeats (UNION ALL)."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
