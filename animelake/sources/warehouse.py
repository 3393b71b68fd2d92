"""Headerless tab-separated warehouse folders and external tables declared over them.

Two dialects, each defined once and shared by writer, reader and table:

* **bare**: no quoting at all.  A value holding a tab, newline or carriage
  return, or one that is the null marker itself, cannot be represented, so such
  rows are refused (see :func:`split_bare_safe`).  Empty strings read back as null.
* **quoted**: every field quoted, backslash as the escape character.  Every
  text value survives, including tabs and line breaks.

Null is written as ``\\N`` in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from animelake.sources.published import publish

_COMMON = {
    "sep": "\t",
    "header": "false",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
BARE = {**_COMMON, "quote": "", "escape": "", "emptyValue": ""}
QUOTED_WRITE = {**_COMMON, "quote": '"', "escape": "\\", "charToEscapeQuoteEscaping": "\\", "quoteAll": "true", "escapeQuotes": "true"}
QUOTED_READ = {**_COMMON, "quote": '"', "escape": "\\", "charToEscapeQuoteEscaping": "\\", "multiLine": "true"}


def split_bare_safe(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows the bare dialect can hold, rows with a text value that holds a tab or line break or is the null marker)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    bad = F.lit(False)
    for c in text:
        bad = bad | F.coalesce(F.col(c).rlike("[\\t\\n\\r]") | (F.col(c) == _COMMON["nullValue"]), F.lit(False))
    return df.where(~bad), df.where(bad)


def write_warehouse_tsv(df: DataFrame, path: str, quoted: bool) -> str:
    """Publish a headerless TSV folder in the chosen dialect as the latest version of ``path``;
    return the version's folder.  Earlier versions stay until their owner removes them."""
    options = QUOTED_WRITE if quoted else BARE
    return publish(path, lambda p: df.write.mode("errorifexists").options(**options).csv(p))


def read_warehouse_tsv(spark: SparkSession, path: str, schema: StructType, quoted: bool) -> DataFrame:
    """Read a warehouse folder with a declared schema; columns are named by position."""
    return spark.read.schema(schema).options(**(QUOTED_READ if quoted else BARE)).csv(path)


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external_table(spark: SparkSession, name: str, schema: StructType, path: str, quoted: bool) -> DataFrame:
    """Declare table ``name`` over the folder ``path`` and return it.

    The table is external (it never owns the folder).  If ``name`` is already
    declared, it is pointed at ``path`` instead of being dropped.
    """
    options = QUOTED_READ if quoted else BARE
    opts = ", ".join(f"{_sql_string(k)} {_sql_string(v)}" for k, v in options.items())
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string(path)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({cols}) USING csv OPTIONS ({opts}) LOCATION {_sql_string(path)}")
    return spark.table(name)
