"""Repair of the loaded anl catalog, where rows edited by hand went past the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from animelake.functions.lists import normalize_list
from animelake.functions.text import blank_to_null, normalize_category
from animelake.session import fresh_dir
from animelake.sources.tables import read_table

_RULES = {
    **dict.fromkeys(["score", "meanScore"], "score"),
    **dict.fromkeys(["episodes", "duration", "popularity", "favourites", "trending", "start_year"], "count"),
    **dict.fromkeys(["format", "source", "country", "status", "season"], "category"),
    **dict.fromkeys(["genres", "tags"], "list"),
    "studio": "name",
}


def _repaired(column: str) -> Column:
    c = F.col(column)
    match _RULES.get(column):
        case "score":  # above 10 it was typed on the form's scale of 0 to 100
            return F.when(c.between(0, 10), c).when(c.between(0, 100), c / 10)
        case "count":
            return F.when(c >= 0, c)
        case "category":
            return normalize_category(c)
        case "list":
            return normalize_list(c)
        case "name":
            return blank_to_null(c)
    return c


def repaired_catalog(catalog: DataFrame) -> DataFrame:
    """Every row with its values repaired as the cleaning rules would have them; repairing again changes nothing.

    Ids, titles, URLs and flags stay as they are.  Scores outside 0 to 100 and
    negative counts become null.
    """
    return catalog.select(*[_repaired(c).alias(c) for c in catalog.columns])


def repair_catalog(catalog: DataFrame, path: str) -> dict[str, int]:
    """Write the repaired catalog to ``path``, a new folder, and return how many values of each column changed.

    The changes are counted while the rows are written.
    """
    changes = Observation()
    both = catalog.select(*[F.col(c).alias(f"old_{c}") for c in catalog.columns], *[_repaired(c).alias(c) for c in catalog.columns])
    counted = both.observe(changes, *[F.count_if(~F.col(c).eqNullSafe(F.col(f"old_{c}"))).alias(c) for c in catalog.columns])
    counted.select(*catalog.columns).write.mode("errorifexists").parquet(path)
    return changes.get


def catalog_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the anl catalog in ``folder`` into a new table, with the changes per column beside it, and return the table."""
    out = fresh_dir(spark, "catalog_repair")
    catalog = read_table(spark, folder, "anl_catalog")
    changes = repair_catalog(catalog, f"{out}/catalog")
    spark.createDataFrame(list(changes.items()), "column string, changed bigint").coalesce(1).write.json(f"{out}/changes")
    return spark.read.schema(catalog.schema).parquet(f"{out}/catalog")
