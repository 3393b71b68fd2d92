"""Keyed access to the anl catalog table: list, search, page, look up, regroup and change.

The table is keyed by ``id``.  Requests and changes come as DataFrames, so a
batch of reads or writes is one join rather than one call per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from animelake.functions.text import contains_literal
from animelake.operators.guards import coerce_text
from animelake.operators.keyed import latest_per_key, put_rows
from animelake.operators.pages import paginate
from animelake.operators.search import count_matches, match_queries, page_of_matches
from animelake.plans.anl_reports import genre_advanced_stats
from animelake.schemas import ANL_COLUMNS, ANL_SCHEMA
from animelake.session import fresh_dir, shared_root
from animelake.sources.records import read_catalog_csv
from animelake.sources.tables import read_table

LIST_COLUMNS = ["id", "title_english", "duration", "score", "genres", "studio", "start_year"]
DETAIL_COLUMNS = [
    "title_romaji", "title_native", "format", "episodes", "source", "country", "isAdult",
    "meanScore", "popularity", "favourites", "trending", "tags", "status", "season", "url",
]
FAMILIES = {
    "info": ["title_english", "duration", "score", "genres", "studio", "start_year"],
    "detail": ["title_romaji", "title_native", "format", "episodes", "source", "country", "isAdult"],
    "social": ["meanScore", "popularity", "favourites", "trending", "tags", "status", "season", "url"],
}
PAGE_SIZE = 10


def list_titles(catalog: DataFrame) -> DataFrame:
    """The seven columns of the list view, one row per title."""
    return catalog.select(*LIST_COLUMNS)


def family_view(catalog: DataFrame) -> DataFrame:
    """Each title under a text row key, its fields grouped into ``info``, ``detail`` and ``social``."""
    return catalog.select(
        F.col("id").cast("string").alias("row_key"),
        *[F.struct(*cols).alias(name) for name, cols in FAMILIES.items()],
    )


def _searches(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("kind") == "search").select(
        "request_id", F.lower(F.coalesce(F.col("q"), F.lit(""))).alias("q"), "page"
    )


def search_counts(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Per search request: matching titles and the number of ten-row pages they fill."""
    searches = _searches(requests)
    totals = count_matches(catalog, "id", "title_english", searches).withColumnRenamed("matches", "total_matches")
    out = searches.join(totals, "q", "left").withColumn("total_matches", F.coalesce("total_matches", F.lit(0)))
    return out.select(
        "request_id",
        F.col("total_matches").cast("bigint"),
        F.ceil(F.col("total_matches") / PAGE_SIZE).cast("bigint").alias("total_pages"),
    )


def browse(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Per search request, the requested ten-row page of matching titles in text order of ``id``."""
    searches = _searches(requests).withColumn("page", F.coalesce(F.col("page"), F.lit(1)).cast("bigint"))
    wanted = searches.where(F.col("page") >= 1).select("q", "page").distinct()
    # The matches feed both the bucket sizes and the ranking, so they are computed once.
    shared_root(catalog.sparkSession)
    matches = match_queries(catalog, "id", "title_english", searches).checkpoint(eager=True)
    pages = page_of_matches(matches, "id", wanted, PAGE_SIZE)
    answered = searches.join(pages, ["q", "page"]).select("request_id", "position", "id")
    return answered.join(list_titles(catalog), "id").select("request_id", "position", *LIST_COLUMNS)


def _lookup(catalog: DataFrame, requests: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    asked = requests.where(F.col("kind") == kind).select("request_id", "title_id")
    rows = catalog.select(F.col("id").alias("title_id"), *columns)
    return asked.join(rows, "title_id", "left").select("request_id", "title_id", *columns)


def detail_lookup(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Detail requests answered with the 15 detail and social fields; unknown ids give nulls."""
    return _lookup(catalog, requests, "detail", DETAIL_COLUMNS)


def record_lookup(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Record requests answered with the 21 non-key fields; unknown ids give nulls."""
    return _lookup(catalog, requests, "record", ANL_COLUMNS[1:])


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after a batch of add, edit and delete changes.

    The change with the greatest (changed_at, change_id) decides each id;
    re-delivered copies share a change_id and so change nothing.  Add and
    edit write the whole row (blank fields become null); delete removes it.
    """
    winners = latest_per_key(changes.select("id", "action", "changed_at", "change_id", *ANL_COLUMNS[1:]), "id", ["changed_at", "change_id"])
    kept = catalog.join(winners.select("id"), "id", "left_anti")
    written = winners.where(F.col("action") != "delete").select(*ANL_COLUMNS)
    return kept.select(*ANL_COLUMNS).unionByName(written)


# Entry-form rules, in the order they are reported.
_URL_RULE = "^[A-Za-z][A-Za-z0-9+.-]*://[^\\s/?#]+([/?#]|$)"


def _score_ok(c: str, max_score: float, step: str) -> F.Column:
    v = F.col(c)
    # As a decimal a double keeps the digits it is written with, so 8.10000001 is no multiple of 0.1.
    exact = v.cast("decimal(38,18)")
    on_step = (exact % F.lit(Decimal(step)) == 0) & (exact.cast("double") == v)
    return v.isNull() | (v.between(0, max_score) & on_step)


def entry_violations(changes: DataFrame, max_score: float = 100, score_step: str = "0.1") -> DataFrame:
    """Add and edit changes with the entry-form rules each breaks (a null field passes all but id).

    Scores must lie in 0..``max_score`` and be whole multiples of ``score_step``.
    """
    rows = changes.where(F.col("action").isin("add", "edit")).dropDuplicates(["change_id"])

    def rule(name: str, ok: F.Column) -> F.Column:
        return F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))

    def at_least(c: str, lo: int) -> F.Column:
        return F.col(c).isNull() | (F.col(c) >= lo)

    checks = [
        rule("id", F.col("id").isNotNull()),
        rule("duration", at_least("duration", 1)),
        rule("episodes", at_least("episodes", 1)),
        rule("score", _score_ok("score", max_score, score_step)),
        rule("meanScore", _score_ok("meanScore", max_score, score_step)),
        rule("start_year", F.col("start_year").isNull() | F.col("start_year").between(1900, 2030)),
        rule("popularity", at_least("popularity", 0)),
        rule("favourites", at_least("favourites", 0)),
        rule("trending", at_least("trending", 0)),
        rule("url", F.col("url").isNull() | F.regexp_like(F.col("url"), F.lit(_URL_RULE))),
    ]
    violations = F.array_compact(F.array(*checks))
    return rows.select("change_id", (F.size(violations) == 0).alias("ok"), violations.alias("violations"))


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "anl_catalog")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_requests")


def catalog_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return list_titles(_catalog(spark, folder))


def catalog_family_view_job(spark: SparkSession, folder: str) -> DataFrame:
    return family_view(_catalog(spark, folder))


def catalog_search_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return search_counts(_catalog(spark, folder), _requests(spark, folder))


def catalog_browse_job(spark: SparkSession, folder: str) -> DataFrame:
    return browse(_catalog(spark, folder), _requests(spark, folder))


def catalog_detail_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return detail_lookup(_catalog(spark, folder), _requests(spark, folder))


def catalog_record_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return record_lookup(_catalog(spark, folder), _requests(spark, folder))


def write_change_batch(spark: SparkSession, catalog: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Apply the batch and write the new table to ``out_dir`` (never over its input); return it read back."""
    apply_changes(catalog, changes).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def catalog_change_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    catalog = _catalog(spark, folder)
    changes = read_table(spark, folder, "catalog_changes")
    return write_change_batch(spark, catalog, changes, fresh_dir(spark, "catalog_change_batch"))


def change_entry_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return entry_violations(read_table(spark, folder, "catalog_changes"))


def genre_stats_after_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_advanced_stats(apply_changes(_catalog(spark, folder), read_table(spark, folder, "catalog_changes")))


# Reference SQL (DuckDB) of the keyed-access queries, used by the tests.

CATALOG_LIST_SQL = "SELECT id, title_english, duration, score, genres, studio, start_year FROM anl_catalog"

CATALOG_FAMILY_VIEW_SQL = """
SELECT CAST(id AS VARCHAR) AS row_key,
       {'title_english': title_english, 'duration': duration, 'score': score, 'genres': genres,
        'studio': studio, 'start_year': start_year} AS info,
       {'title_romaji': title_romaji, 'title_native': title_native, 'format': format, 'episodes': episodes,
        'source': source, 'country': country, 'isAdult': isAdult} AS detail,
       {'meanScore': meanScore, 'popularity': popularity, 'favourites': favourites, 'trending': trending,
        'tags': tags, 'status': status, 'season': season, 'url': url} AS social
FROM anl_catalog
"""

_SEARCH_MATCHES_SQL = """
WITH r AS (SELECT request_id, lower(coalesce(q, '')) AS q, coalesce(page, 1) AS p
           FROM catalog_requests WHERE kind = 'search'),
d AS (SELECT DISTINCT q FROM r),
m AS (SELECT d.q, c.* FROM d JOIN anl_catalog c
      ON d.q = '' OR (c.title_english IS NOT NULL AND contains(lower(c.title_english), d.q)))
"""

CATALOG_SEARCH_COUNTS_SQL = _SEARCH_MATCHES_SQL + """
, t AS (SELECT q, count(*) AS n FROM m GROUP BY q)
SELECT r.request_id, CAST(coalesce(t.n, 0) AS BIGINT) AS total_matches,
       CAST(ceil(coalesce(t.n, 0) / 10) AS BIGINT) AS total_pages
FROM r LEFT JOIN t ON r.q = t.q
"""

CATALOG_BROWSE_SQL = _SEARCH_MATCHES_SQL + """
, k AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY CAST(id AS VARCHAR)) AS rn FROM m)
SELECT r.request_id, CAST((k.rn - 1) % 10 + 1 AS INTEGER) AS position, k.id, k.title_english, k.duration,
       k.score, k.genres, k.studio, k.start_year
FROM r JOIN k ON r.q = k.q AND k.rn BETWEEN 10 * (r.p - 1) + 1 AND 10 * r.p
WHERE r.p >= 1
"""

CATALOG_DETAIL_LOOKUP_SQL = """
SELECT r.request_id, r.title_id, c.title_romaji, c.title_native, c.format, c.episodes, c.source, c.country,
       c.isAdult, c.meanScore, c.popularity, c.favourites, c.trending, c.tags, c.status, c.season, c.url
FROM catalog_requests r LEFT JOIN anl_catalog c ON c.id = r.title_id
WHERE r.kind = 'detail'
"""

CATALOG_RECORD_LOOKUP_SQL = """
SELECT r.request_id, r.title_id, c.title_romaji, c.title_english, c.title_native, c.format, c.episodes,
       c.duration, c.source, c.country, c.isAdult, c.score, c.meanScore, c.popularity, c.favourites,
       c.trending, c.genres, c.tags, c.status, c.studio, c.season, c.start_year, c.url
FROM catalog_requests r LEFT JOIN anl_catalog c ON c.id = r.title_id
WHERE r.kind = 'record'
"""

CATALOG_CHANGE_BATCH_SQL = """
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM catalog_changes) WHERE rn = 1)
SELECT c.* FROM anl_catalog c WHERE c.id NOT IN (SELECT id FROM w)
UNION ALL
SELECT id, title_romaji, title_english, title_native, format, episodes, duration, source, country, isAdult,
       score, meanScore, popularity, favourites, trending, genres, tags, status, studio, season, start_year, url
FROM w WHERE action <> 'delete'
"""

CHANGE_ENTRY_CHECK_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM catalog_changes WHERE action IN ('add', 'edit')),
v AS (
  SELECT change_id, list_filter([
    CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN duration < 1 THEN 'duration' END,
    CASE WHEN episodes < 1 THEN 'episodes' END,
    CASE WHEN score IS NOT NULL AND NOT (score BETWEEN 0 AND 100 AND round(score * 10) / 10 = score) THEN 'score' END,
    CASE WHEN meanScore IS NOT NULL AND NOT (meanScore BETWEEN 0 AND 100 AND round(meanScore * 10) / 10 = meanScore) THEN 'meanScore' END,
    CASE WHEN start_year NOT BETWEEN 1900 AND 2030 THEN 'start_year' END,
    CASE WHEN popularity < 0 THEN 'popularity' END,
    CASE WHEN favourites < 0 THEN 'favourites' END,
    CASE WHEN trending < 0 THEN 'trending' END,
    CASE WHEN url IS NOT NULL AND NOT regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^\\s/?#]+([/?#]|$)') THEN 'url' END
  ], lambda x: x IS NOT NULL) AS violations FROM c)
SELECT change_id, len(violations) = 0 AS ok, violations FROM v
"""


def bulk_import(spark: SparkSession, table: DataFrame, csv_path: str) -> DataFrame:
    """Put every row of a folder of cleaned catalog CSV files under its id; importing the same files again changes nothing.

    Values are read as text and turned into the catalog's types.  One that does not
    fit, or a row without id, is an error when the result is written.
    """
    as_text = StructType([StructField(name, StringType()) for name in ANL_COLUMNS])
    rows = coerce_text(read_catalog_csv(spark, csv_path, as_text), ANL_SCHEMA, strict=True)
    missing = F.raise_error(F.lit("a row without id")).cast("bigint")
    return put_rows(table, rows.withColumn("id", F.coalesce("id", missing)), "id")


def write_csv_import(spark: SparkSession, table: DataFrame, csv_path: str, out_dir: str) -> DataFrame:
    """Write the table after :func:`bulk_import` to ``out_dir``, a new folder, and return it; an error leaves the table as it was."""
    bulk_import(spark, table, csv_path).write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(table.schema).parquet(out_dir)


def list_page(catalog: DataFrame, q: str, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """One page of the list view for a single search, in text order of the id."""
    rows = list_titles(catalog)
    if q != "":
        rows = rows.where(F.coalesce(contains_literal(F.col("title_english"), F.lit(q)), F.lit(False)))
    return paginate(rows, [F.col("id").cast("string"), F.col("id")], page, size)
