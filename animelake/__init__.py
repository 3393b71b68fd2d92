"""animelake: anime catalog ingest, cleaning, reporting and keyed-table upkeep on Spark.

Every job is a DataFrame plan: landed API response pages are flattened and
cleaned with native column expressions, reports are grouped aggregations and
windows, and keyed-table changes are joins.  Readers and writers take paths
as arguments; nothing here assumes a particular storage folder.
"""

__version__ = "0.1.0"
