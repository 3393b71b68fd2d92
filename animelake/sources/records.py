"""JSON-records and header-CSV exchange of catalog tables.

JSON: one object per row with every key, a null written as JSON null, text
kept as UTF-8.  CSV: header row, comma separator, fields holding commas,
quotes or line breaks quoted with doubled inner quotes, null spelled
``null``, and no trimming of leading or trailing spaces on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "null",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": "", "mode": "FAILFAST"}


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines, one object per row, null fields kept."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType, arrays: bool = False) -> DataFrame:
    """JSON Lines, or with ``arrays`` files that each hold one array, indented or not, read with a declared schema.

    A record or array that cannot be parsed is an error, so none is lost.
    """
    return spark.read.schema(schema).option("multiLine", arrays).option("mode", "FAILFAST").json(path)


def import_record_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records of a folder of saved files, each one JSON array or one object per line.

    Every file is proved whole when it is read: one that is cut short, has anything
    after its array, or holds something else than objects of the schema's types
    raises an error that names it.  Empty arrays and empty files add no rows, and a
    key that an object lacks gives null.  A task holds one file at a time.
    """
    files = spark.read.text(path, wholetext=True).select(F.btrim("value", F.lit(" \t\r\n\ufeff")).alias("text"), F.col("_metadata.file_path").alias("file"))
    # Line breaks within JSON text values are escaped, so plain ones separate the objects.
    lines = F.concat(F.lit("["), F.regexp_replace("text", r"\s*[\r\n]\s*", ","), F.lit("]"))
    array = F.when(F.startswith("text", F.lit("[")), F.col("text")).otherwise(lines)
    # Parsed inside an outer array, since the parser would stop after a first value and ignore the rest.
    kind = ArrayType(ArrayType(schema))
    parsed = F.from_json(F.concat(F.lit("["), array, F.lit("]")), kind, {"mode": "FAILFAST"})
    whole = (F.size(parsed) == 1) & parsed[0].isNotNull() & ~F.exists(parsed[0], lambda record: record.isNull())
    broken = F.raise_error(F.concat(F.lit("not an array of records: "), "file")).cast(ArrayType(schema))
    records = files.select(F.explode(F.when(F.coalesce(whole, F.lit(False)), parsed[0]).otherwise(broken)).alias("record"))
    return records.select("record.*")


def write_catalog_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header CSV folder with null written as ``null``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_catalog_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV folder or file written in the catalog dialect (a byte-order mark is tolerated)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
