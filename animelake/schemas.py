"""Schemas, URL prefixes, column limits and other fixed facts of the two catalogs.

``anl`` is the catalog landed from a GraphQL catalog API (key ``id``),
``mal`` the one landed from a paged REST catalog API (key ``mal_id``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
}


def struct_of(ddl: str) -> StructType:
    """A flat schema from ``name TYPE, ...`` text (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.split()
        fields.append(StructField(name, _TYPES[dtype.upper()], True))
    return StructType(fields)

# The 22 columns of the anl catalog, in warehouse (file) order.
ANL_DDL = (
    "id BIGINT, title_romaji STRING, title_english STRING, title_native STRING, format STRING, "
    "episodes INT, duration INT, source STRING, country STRING, isAdult BOOLEAN, "
    "score DOUBLE, meanScore DOUBLE, popularity INT, favourites INT, trending INT, "
    "genres STRING, tags STRING, status STRING, studio STRING, season STRING, "
    "start_year INT, url STRING"
)

# The 18 columns of the mal catalog, in warehouse (file) order.
MAL_DDL = (
    "mal_id BIGINT, title STRING, approved BOOLEAN, type STRING, episodes INT, year INT, "
    "season STRING, status STRING, score DOUBLE, scored_by INT, rank INT, popularity INT, "
    "members INT, favorites INT, genres STRING, studios STRING, demographics STRING, url STRING"
)

ANL_SCHEMA: StructType = struct_of(ANL_DDL)
MAL_SCHEMA: StructType = struct_of(MAL_DDL)
ANL_COLUMNS: list[str] = ANL_SCHEMA.fieldNames()
MAL_COLUMNS: list[str] = MAL_SCHEMA.fieldNames()
ANL_KEY = "id"
MAL_KEY = "mal_id"

# Landed API attempts: one row per fetch attempt of a page.
RESPONSES_DDL = "fetch_id BIGINT, page INT, fetched_at TIMESTAMP, http_status INT, body STRING"
RESPONSES_SCHEMA: StructType = struct_of(RESPONSES_DDL)

# Change feed of the keyed anl table: change header, then the 21 non-key catalog columns.
CHANGES_DDL = "change_id BIGINT, id BIGINT, action STRING, changed_at TIMESTAMP, " + ANL_DDL.split(", ", 1)[1]
CHANGES_SCHEMA: StructType = struct_of(CHANGES_DDL)

SNAPSHOT_LOG_DDL = "name STRING, table_name STRING, created_at TIMESTAMP, status STRING, logged_at TIMESTAMP"
SNAPSHOT_LOG_SCHEMA: StructType = struct_of(SNAPSHOT_LOG_DDL)

# Record URLs must start with the catalog's own prefix (case-sensitive).
ANL_URL_PREFIX = "https://anl.example.org/anime/"
MAL_URL_PREFIX = "https://mal.example.net/anime/"

# The four seasons a mal season may name, compared stripped and lower-cased.
MAL_SEASONS = ["winter", "spring", "summer", "fall"]

# Chart matrix columns: capitalised season names in alphabetical order.
CHART_SEASONS = ["Fall", "Spring", "Summer", "Winter"]

# Character limits of the relational targets, in the order a refusal is reported.
ANL_LOAD_LIMITS: list[tuple[str, int]] = [
    ("title_romaji", 255),
    ("title_english", 255),
    ("title_native", 255),
    ("format", 50),
    ("source", 100),
    ("country", 10),
    ("status", 50),
    ("studio", 255),
    ("season", 50),
]
MAL_LOAD_LIMITS: list[tuple[str, int]] = [
    ("title", 255),
    ("type", 50),
    ("season", 50),
    ("status", 50),
    ("demographics", 100),
]

# Column types of the relational targets (used when the target table is created).
ANL_JDBC_TYPES = (
    "title_romaji VARCHAR(255), title_english VARCHAR(255), title_native VARCHAR(255), "
    "format VARCHAR(50), source VARCHAR(100), country VARCHAR(10), genres VARCHAR(2000), "
    "tags VARCHAR(4000), status VARCHAR(50), studio VARCHAR(255), season VARCHAR(50), url VARCHAR(1000)"
)
MAL_JDBC_TYPES = (
    "title VARCHAR(255), type VARCHAR(50), season VARCHAR(50), status VARCHAR(50), "
    "genres VARCHAR(2000), studios VARCHAR(2000), demographics VARCHAR(100), url VARCHAR(1000)"
)

# mal load: numeric columns in which a zero means "unknown" and is stored as null.
MAL_ZERO_AS_NULL = ["episodes", "year", "score", "scored_by", "rank", "popularity", "members", "favorites"]

# Name under which snapshots of the keyed anl table are logged.
CATALOG_TABLE_NAME = "anime_catalog"
