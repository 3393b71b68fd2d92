"""Relational tables over JDBC: partitioned reads and key-replacing loads.

Spark's JDBC writer only inserts, so a key-replacing load stages the rows in
a side table with Spark's parallel batched inserts, then replaces by key in
one database transaction (delete the staged keys, insert the staged rows).
The statements run on the database, set-based, not one per row.
"""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, key: str, bounds: tuple[int, int], partitions: int, properties: dict | None = None
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the numeric ``key``."""
    return spark.read.jdbc(
        url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1], numPartitions=partitions, properties=properties or {}
    )


def _execute(spark: SparkSession, url: str, statements: Sequence[str], properties: dict | None = None) -> None:
    """Run ``statements`` in one transaction on the database (from the Spark driver's JVM)."""
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def table_exists(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> bool:
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        rs = conn.getMetaData().getTables(None, None, table.upper(), None)
        found = rs.next()
        if not found:
            rs = conn.getMetaData().getTables(None, None, table, None)
            found = rs.next()
        return bool(found)
    finally:
        conn.close()


def create_table_if_absent(spark: SparkSession, url: str, table: str, ddl_columns: str, key: str, properties: dict | None = None) -> None:
    """Create ``table`` with the given column DDL and primary key unless it exists."""
    if not table_exists(spark, url, table, properties):
        _execute(spark, url, [f"CREATE TABLE {table} ({ddl_columns}, PRIMARY KEY ({key}))"], properties)


def replace_by_key(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    key: str,
    column_types: str,
    batchsize: int = 1000,
    properties: dict | None = None,
) -> None:
    """Load ``df`` (one row per key) into ``table``: each row replaces the row of its key or is added.

    The rows go first to a staging table with a name unique to this call (refused if it exists);
    one transaction then replaces the keys and drops that staging table.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    opts = {**(properties or {}), "batchsize": str(batchsize), "createTableColumnTypes": column_types}
    df.write.mode("errorifexists").options(**opts).jdbc(url, staging, properties=properties or {})
    cols = ", ".join(df.columns)
    _execute(
        spark,
        url,
        [
            f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {staging})",
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}",
            f"DROP TABLE {staging}",
        ],
        properties,
    )
