"""Literal, case-insensitive substring search of many queries over a large table.

Each title is indexed by its 1-, 2- and 3-character substrings ("grams").
A query of up to three characters is itself a gram, so its matches are
exactly the titles with that gram.  A longer query probes an index with its rarest trigram and each candidate is verified with a literal
``contains``.  Everything is an equi-join on the gram, so no query is
compared with every title.

Pages of matches are numbered in the text order of the row key without one
window over all matches of a query: keys are cut into buckets by their first
characters (text order is preserved by prefixes), bucket sizes give each
bucket's offset, and only the buckets a requested page touches are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from animelake.session import shared_root

GRAM = 3


def _grams(text: F.Column, n: int) -> F.Column:
    return F.when(
        F.length(text) >= n,
        F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n)),
    ).otherwise(F.array().cast("array<string>"))


def gram_index(titles: DataFrame, key: str, text: str) -> DataFrame:
    """(key, gram) for every 1..3-character substring of the lower-cased ``text`` (repeats included).

    Positions are exploded and cut with plain column expressions, which stay
    inside generated code; a gram repeated in one title appears once per
    occurrence, so consumers count frequencies by occurrence and de-duplicate
    matches.
    """
    # Lower-cased once per title in its own projection, so the text is not lowered again per position.
    low = titles.where(F.col(text).isNotNull()).select(F.col(key), F.lower(F.col(text)).alias("__t"))
    pos = low.select(
        F.col(key), "__t", F.explode(F.sequence(F.lit(1), F.greatest(F.length("__t"), F.lit(1)))).alias("__i")
    )
    cut = [
        F.when(F.length("__t") - F.col("__i") + 1 >= n, F.substring(F.col("__t"), F.col("__i"), n))
        for n in range(1, GRAM + 1)
    ]
    return pos.select(F.col(key), F.explode(F.array(*cut)).alias("gram")).where(F.col("gram").isNotNull())


def _short(queries: DataFrame) -> DataFrame:
    return queries.where((F.length("q") > 0) & (F.length("q") <= GRAM))


def _long_matches(titles: DataFrame, key: str, text: str, queries: DataFrame) -> DataFrame:
    """(q, key) of the queries longer than a gram; only grams that they probe are kept in the index."""
    shared_root(titles.sparkSession)
    probes = queries.where(F.length("q") > GRAM).select("q", F.explode(F.array_distinct(_grams(F.col("q"), GRAM))).alias("gram"))
    # Read twice below (frequencies and probes), so computed once.
    index = gram_index(titles, key, text).join(probes.select("gram").distinct(), "gram", "left_semi").checkpoint(eager=True)
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    rarest = (
        probes.join(freq, "gram", "left")
        .withColumn("freq", F.coalesce("freq", F.lit(0)))
        .groupBy("q")
        .agg(F.min_by("gram", F.struct("freq", "gram")).alias("gram"))
    )
    candidates = rarest.join(index, "gram").select("q", key).distinct()
    lowered = titles.select(F.col(key), F.lower(F.col(text)).alias("__t"))
    return candidates.join(lowered, key).where(F.contains(F.col("__t"), F.col("q"))).select("q", key)


def _grams_of_titles(titles: DataFrame, key: str, text: str) -> DataFrame:
    """(key, q) for every different gram of a text, each once."""
    low = titles.where(F.col(text).isNotNull()).select(key, F.lower(F.col(text)).alias("__t"))
    cuts = [_grams(F.col("__t"), n) for n in range(1, GRAM + 1)]
    return low.select(key, F.explode(F.array_distinct(F.concat(*cuts))).alias("q"))


def match_queries(titles: DataFrame, key: str, text: str, queries: DataFrame) -> DataFrame:
    """(q, key) for every distinct lower-cased query ``q`` and every row whose lower-cased text contains it.

    The empty query matches every row, including rows whose text is null.
    """
    qs = queries.select("q").distinct()
    short_matches = _grams_of_titles(titles, key, text).join(_short(qs), "q", "left_semi").select("q", key)
    # At most one distinct empty query exists, so broadcasting it is size-safe and keeps
    # the whole table from hashing into the single partition of the constant key ''.
    empty = qs.where(F.length("q") == 0)
    everything = titles.select(F.lit("").alias("q"), F.col(key)).join(F.broadcast(empty), "q", "left_semi")
    return short_matches.unionByName(_long_matches(titles, key, text, qs)).unionByName(everything)


def count_matches(titles: DataFrame, key: str, text: str, queries: DataFrame) -> DataFrame:
    """(q, matches) for every distinct lower-cased query with a match.

    Matches of short queries, which can be most of the table, are added up where
    they are found; the empty query takes the number of rows.
    """
    qs = queries.select("q").distinct()
    short = _grams_of_titles(titles, key, text).join(_short(qs), "q", "left_semi").groupBy("q").agg(F.count("*").alias("matches"))
    long = _long_matches(titles, key, text, qs).groupBy("q").agg(F.count("*").alias("matches"))
    everything = titles.agg(F.count("*").alias("matches")).select(F.lit("").alias("q"), "matches").where("matches > 0")
    return short.unionByName(long).unionByName(everything.join(qs, "q", "left_semi"))


def page_of_matches(
    matches: DataFrame, key: str, wanted: DataFrame, page_size: int = 10, prefix: int = 4
) -> DataFrame:
    """(q, page, position, key) for the requested pages of each query's matches in text order of ``key``.

    ``wanted`` holds distinct (q, page) pairs.  Pages are 1-based; a page
    before the first or after the last gives no rows.
    """
    m = matches.withColumn("__s", F.col(key).cast("string")).withColumn("__b", F.substring("__s", 1, prefix))
    sizes = m.groupBy("q", "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("q").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    spans = sizes.withColumn(
        "page",
        F.explode(
            F.sequence(
                (F.col("__off") / page_size).cast("bigint") + 1,
                ((F.col("__off") + F.col("__n") - 1) / page_size).cast("bigint") + 1,
            )
        ),
    )
    need = spans.join(wanted.select("q", F.col("page").cast("bigint")), ["q", "page"]).select("q", "__b", "__off").distinct()
    local = Window.partitionBy("q", "__b").orderBy("__s")
    ranked = (
        m.join(need, ["q", "__b"])
        .withColumn("__pos", F.col("__off") + F.row_number().over(local))
        .withColumn("page", F.floor((F.col("__pos") - 1) / page_size).cast("bigint") + 1)
        .withColumn("position", (F.pmod(F.col("__pos") - 1, F.lit(page_size)) + 1).cast("int"))
    )
    return ranked.join(wanted.select("q", F.col("page").cast("bigint")), ["q", "page"]).select("q", "page", "position", key)
