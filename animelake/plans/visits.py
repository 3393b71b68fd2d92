"""How people use the keyed anl table: visits grouped into sessions, and the load of requests per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from animelake.functions.times import utc_day
from animelake.sources.tables import read_table, written_once


def search_sessions(visits: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per session: a known visitor's views, each at most ``pause_minutes`` after the one before.

    Views that fall into the same stretch of ``pause_minutes`` always belong to one
    session, so they are added up first.  A window over a visitor then sees one row
    for each such stretch, however many views it holds.
    """
    pause = pause_minutes * 60_000_000
    views = visits.where(F.col("visitor_id").isNotNull()).dropDuplicates(["view_id"])
    views = views.select("visitor_id", "viewed_at", "kind", "page", F.lower("q").alias("q"), F.floor(F.unix_micros("viewed_at") / pause).alias("stretch"))
    views = written_once(views, "visits")
    stretches = views.groupBy("visitor_id", "stretch").agg(
        F.min("viewed_at").alias("first"),
        F.max("viewed_at").alias("last"),
        F.count("*").alias("views"),
        F.max(F.when(F.col("kind") == "search", F.coalesce("page", F.lit(1)))).alias("page"),
        F.count_if(F.col("kind").isin("detail", "record")).alias("lookups"),
    )
    in_order = Window.partitionBy("visitor_id").orderBy("stretch")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(waited <= pause, None).otherwise(F.col("first"))
    stretches = stretches.withColumn("begins", begins).withColumn("started_at", F.last("begins", ignorenulls=True).over(in_order))
    stretches = written_once(stretches.drop("begins"), "visit-stretches")
    searched = views.where(F.col("q") != "").select("visitor_id", "stretch", "q").distinct()
    texts = searched.join(stretches.select("visitor_id", "stretch", "started_at"), ["visitor_id", "stretch"])
    texts = texts.select("visitor_id", "started_at", "q").distinct().groupBy("visitor_id", "started_at").agg(F.count("*").alias("searches"))
    sessions = stretches.groupBy("visitor_id", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("views").alias("views"), F.max("page").alias("deepest_page"), F.sum("lookups").alias("lookups")
    )
    return sessions.join(texts, ["visitor_id", "started_at"], "left").select(
        "visitor_id", "started_at", "ended_at", "views", F.coalesce("searches", F.lit(0)).cast("long").alias("searches"), "deepest_page", "lookups"
    )


def request_log_stats(requests: DataFrame) -> DataFrame:
    """Requests per UTC day and kind, with the title requested most often and its share.

    Requests are counted per title first, so a title with most of them is one row
    when titles are compared.
    """
    per_title = requests.groupBy(utc_day(F.col("requested_at")).alias("day"), "kind", "title_id").agg(F.count("*").alias("n"))
    hottest = F.min(F.when(F.col("title_id").isNotNull(), F.struct((-F.col("n")).alias("minus"), "title_id")))
    stats = per_title.groupBy("day", "kind").agg(F.sum("n").alias("requests"), F.count("title_id").alias("distinct_titles"), hottest.alias("hot"))
    hot_requests = F.coalesce(-F.col("hot.minus"), F.lit(0)).cast("long")
    return stats.select(
        "day", "kind", "requests", "distinct_titles", F.col("hot.title_id").alias("hot_title"), hot_requests.alias("hot_requests"),
        (hot_requests / F.col("requests")).alias("hot_share"),
    )


def search_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return search_sessions(read_table(spark, folder, "catalog_visits"))


def catalog_request_log_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_log_stats(read_table(spark, folder, "catalog_requests"))


# Reference SQL (DuckDB).
SEARCH_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM catalog_visits WHERE visitor_id IS NOT NULL),
g AS (SELECT *, coalesce(viewed_at - lag(viewed_at) OVER (PARTITION BY visitor_id ORDER BY viewed_at, view_id) > INTERVAL 30 MINUTES, true) AS new FROM v),
s AS (SELECT *, count_if(new) OVER (PARTITION BY visitor_id ORDER BY viewed_at, view_id) AS session FROM g)
SELECT visitor_id, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS views,
       count(DISTINCT nullif(lower(q), '')) AS searches,
       max(CASE WHEN kind = 'search' THEN coalesce(page, 1) END) AS deepest_page,
       CAST(count_if(kind IN ('detail', 'record')) AS BIGINT) AS lookups
FROM s GROUP BY visitor_id, session
"""

CATALOG_REQUEST_LOG_STATS_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, kind, title_id FROM catalog_requests),
t AS (SELECT day, kind, title_id, count(*) AS n FROM r WHERE title_id IS NOT NULL GROUP BY ALL),
h AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY day, kind ORDER BY n DESC, title_id) = 1)
SELECT r.day, r.kind, count(*) AS requests, count(DISTINCT r.title_id) AS distinct_titles, any_value(h.title_id) AS hot_title,
       coalesce(any_value(h.n), 0) AS hot_requests, coalesce(any_value(h.n), 0) / count(*) AS hot_share
FROM r LEFT JOIN h ON r.day = h.day AND r.kind = h.kind GROUP BY r.day, r.kind
"""
