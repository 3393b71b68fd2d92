"""Per-page JSON array files (``<prefix><n>.json``) and their merge in numeric page order.

Spark writers choose their own part-file names, so the file of each page is
written by a small Arrow-batched task through ``pyarrow.fs`` (local, HDFS or
object stores).  The JSON text itself is built by Spark: one array per page,
records in position order, null fields kept.  Writing is idempotent: a rerun
or a retried task rewrites the same names with the same content.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def page_texts(records: DataFrame, columns: list[str], pages: DataFrame | None = None) -> DataFrame:
    """(page, text): the JSON array of each page's records in ``pos`` order, nulls written as null.

    Pages listed in ``pages`` that have no record get an empty array.
    """
    as_json = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    entries = records.select("page", F.struct("pos", as_json.alias("j")).alias("r"))
    if pages is not None:
        # A listed page adds an entry without a record, which the list leaves out.  So no finished text takes part in a
        # join, where it could be broadcast.
        entries = entries.unionByName(pages.select("page"), allowMissingColumns=True)
    filled = entries.groupBy("page").agg(F.array_sort(F.collect_list("r")).alias("r"))
    return filled.select("page", F.concat(F.lit("["), F.array_join(F.transform("r", lambda x: x["j"]), ","), F.lit("]")).alias("text"))


def _writer(folder: str, prefix: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            sizes = []
            for page, text in zip(batch["page"], batch["text"]):
                data = text.encode("utf-8")
                final = f"{base}/{prefix}{int(page)}.json"
                # Written under a hidden name first, so readers never see a partly written file
                # and a retried or speculative task replaces the file whole.
                staging = f"{base}/_{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(staging) as out:
                    out.write(data)
                filesystem.move(staging, final)
                sizes.append(len(data))
            yield pd.DataFrame({"page": batch["page"].astype("int32"), "bytes": pd.Series(sizes, dtype="int64")})

    return write


def write_page_files(records: DataFrame, columns: list[str], folder: str, prefix: str, pages: DataFrame | None = None) -> DataFrame:
    """Write one ``<prefix><page>.json`` file per page under ``folder`` (an absolute path or URI).

    Returns a lazy one-row summary (pages, bytes); evaluating it performs the writes.
    """
    if "://" not in folder and not folder.startswith("/"):
        raise ValueError("folder must be an absolute path or a URI")
    texts = page_texts(records, columns, pages)
    manifest = texts.mapInPandas(_writer(folder, prefix), "page int, bytes bigint")
    summary = manifest.agg(F.count(F.lit(1)).alias("pages"), F.sum("bytes").alias("bytes"))
    return summary.select("pages", "bytes")


def read_page_files(spark: SparkSession, folder: str, prefix: str, schema: StructType) -> DataFrame:
    """Merge every ``<prefix><n>.json`` file of ``folder``: pages by ``n`` as a number, then position in the file.

    A file that is not a whole JSON array raises an error when it is read.
    """
    files = spark.read.text(f"{folder.rstrip('/')}/{prefix}*.json", wholetext=True).select(
        "value", F.col("_metadata.file_name").alias("file_name")
    )
    page = F.regexp_extract("file_name", f"^\\Q{prefix}\\E([0-9]+)\\.json$", 1).cast("int")
    kind = ArrayType(schema, containsNull=True)
    whole = F.trim("value").startswith("[") & F.from_json("value", "variant").isNotNull()
    arr = F.when(whole, F.from_json("value", kind)).otherwise(F.raise_error(F.concat(F.lit("not a JSON array: "), "file_name")).cast(kind))
    exploded = files.select(page.alias("page"), F.posexplode(arr).alias("pos", "rec"))
    return exploded.select("page", "pos", *[F.col("rec")[f.name].alias(f.name) for f in schema.fields]).orderBy("page", "pos")
