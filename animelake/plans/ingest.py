"""Ingest of landed API response pages into cleaned catalog records.

Plan, per catalog:

1. **Landed pages.** Each fetch attempt's body is parsed once into a VARIANT
   (``from_json(body, 'variant')`` also accepts the bare ``NaN`` token some
   APIs emit).  An attempt lands when it has status 200 and an array of
   items; the latest landed attempt of each page (greatest ``fetched_at``,
   then ``fetch_id``) is chosen with a ``max_by`` aggregate, so re-delivered
   copies and failed retries fall away in the partial aggregation.
2. **Records.** ``posexplode`` gives one row per item with its arrival order
   (page, pos).  Every field stays a VARIANT, so rules can see JSON types.
3. **Flatten, validate, repair** are column expressions over those VARIANTs.
4. **Labels.** The first valid record of each id (in arrival order) is kept;
   see :mod:`animelake.operators.first_valid`.

Nothing here collects data to the driver; every step is a DataFrame plan.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.functions import jsontypes as J
from animelake.functions.lists import join_names, normalize_list
from animelake.functions.numbers import half_up_div
from animelake.functions.text import blank_to_null, normalize_category, py_strip
from animelake.operators.first_valid import label_first_valid
from animelake.operators.prefix import running_total
from animelake.schemas import (
    ANL_COLUMNS,
    ANL_SCHEMA,
    ANL_URL_PREFIX,
    MAL_COLUMNS,
    MAL_SCHEMA,
    MAL_SEASONS,
    MAL_URL_PREFIX,
)
from animelake.session import fresh_dir, shared_root, stable_dir
from animelake.sources.page_files import read_page_files, write_page_files
from animelake.sources.published import latest_or_publish
from animelake.sources.records import write_catalog_csv, write_json_records
from animelake.sources.tables import read_table


@dataclass(frozen=True)
class Source:
    """Where a catalog's API puts its items and its "more pages" flag."""

    name: str
    items_path: str
    has_next_path: str
    nonempty: bool


ANL_SOURCE = Source("anl", "$.data.Page.media", "$.data.Page.pageInfo.hasNextPage", nonempty=False)
MAL_SOURCE = Source("mal", "$.data", "$.pagination.has_next_page", nonempty=True)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, the last value counting; otherwise such a body would parse to null.

    The setting is read when a query runs, so it stays on the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def usable_items(doc: Column, src: Source) -> Column:
    """The items of a parsed body as an array of VARIANT; null for a body that cannot land its page."""
    found = J.field(doc, src.items_path)
    is_array = F.coalesce(J.vtype(found).startswith("ARRAY"), F.lit(False))
    items = F.when(is_array, F.try_variant_get(found, "$", "array<variant>"))
    return F.when(F.size(items) > 0, items) if src.nonempty else items


def landed_pages(responses: DataFrame, src: Source, with_items: bool = True) -> DataFrame:
    """One row per page with a landed attempt: page, fetch_id, items (array of VARIANT), item_count, has_next.

    Without ``with_items`` the items are counted before the shuffle that picks each page's
    winner and left out, so only a few numbers per attempt move (``items`` is then absent).
    """
    accept_repeated_keys(responses.sparkSession)
    # Parsing a body costs far more than moving it, so attempts are dealt out evenly first.
    parsed = responses.where(F.col("http_status") == 200).repartition("fetch_id").select(
        "page", "fetched_at", "fetch_id", F.from_json(F.col("body"), "variant").alias("doc")
    )
    attempts = parsed.select(
        "page",
        "fetched_at",
        "fetch_id",
        usable_items(F.col("doc"), src).alias("items"),
        F.try_variant_get(F.col("doc"), src.has_next_path, "boolean").alias("has_next"),
    ).where(F.col("items").isNotNull())
    payload = F.struct("fetch_id", "items", "has_next") if with_items else F.struct(
        "fetch_id", F.size("items").alias("item_count"), "has_next"
    )
    best = attempts.groupBy("page").agg(F.max_by(payload, F.struct("fetched_at", "fetch_id")).alias("w"))
    items = [F.col("w.items").alias("items"), F.size("w.items").alias("item_count")] if with_items else [
        F.col("w.item_count").alias("item_count")
    ]
    return best.select("page", F.col("w.fetch_id").alias("fetch_id"), *items, F.col("w.has_next").alias("has_next"))


def raw_records(landed: DataFrame) -> DataFrame:
    """(page, pos, item) for every item of every landed page; pos is 0-based."""
    return landed.select("page", F.posexplode("items").alias("pos", "item"))


# ---------------------------------------------------------------- anl records

_ANL_PATHS = {
    "id": "$.id",
    "title_romaji": "$.title.romaji",
    "title_english": "$.title.english",
    "title_native": "$.title.native",
    "format": "$.format",
    "episodes": "$.episodes",
    "duration": "$.duration",
    "source": "$.source",
    "country": "$.countryOfOrigin",
    "isAdult": "$.isAdult",
    "score": "$.averageScore",
    "meanScore": "$.meanScore",
    "popularity": "$.popularity",
    "favourites": "$.favourites",
    "trending": "$.trending",
    "genres": "$.genres",
    "tags": "$.tags",
    "status": "$.status",
    "studio": "$.studios.nodes[0].name",
    "season": "$.season",
    "start_year": "$.startDate.year",
    "url": "$.siteUrl",
}
_ANL_STRINGS = ["title_romaji", "title_english", "title_native", "format", "source", "country", "status", "studio", "season", "url"]
_ANL_COUNTS = ["episodes", "duration", "popularity", "favourites", "trending", "start_year"]
_ANL_CATEGORIES = ["format", "source", "country", "season", "status"]
_ANL_PROFILE = ["season", "start_year", "studio", "title_english"]


# The column expressions below name their inputs and do not depend on any DataFrame, so each
# list is built once per process: building a few thousand expression nodes through the JVM
# gateway costs more than planning them.


@cache
def _raw_columns(paths: tuple[tuple[str, str], ...]) -> tuple[list[Column], list[Column]]:
    item = F.col("item")
    fields = [J.field(item, p).alias(f"v_{c}") for c, p in paths]
    types = [J.vtype(F.col(f"v_{c}")).alias(f"t_{c}") for c, _ in paths]
    return fields, types


def _raw(records: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Each field as a VARIANT ``v_<name>`` and its JSON type name ``t_<name>`` (computed once)."""
    fields, types = _raw_columns(tuple(paths.items()))
    return records.select("page", "pos", *fields).select("*", *types)


def _v(c: str) -> Column:
    return F.col(f"v_{c}")


def _tc(c: str) -> Column:
    return F.col(f"t_{c}")


@cache
def _anl_flat_columns() -> list[Column]:
    out: dict[str, Column] = {}
    out["id"] = J.as_int(_v("id"), "bigint", t=_tc("id"))
    for c in _ANL_STRINGS:
        out[c] = J.as_string(_v(c), t=_tc(c))
    for c in _ANL_COUNTS:
        out[c] = J.as_int(_v(c), "int", t=_tc(c))
    out["isAdult"] = J.as_boolean(_v("isAdult"), t=_tc("isAdult"))
    out["score"] = J.as_double(_v("score"), t=_tc("score"))
    out["meanScore"] = J.as_double(_v("meanScore"), t=_tc("meanScore"))
    genres = F.try_variant_get(_v("genres"), "$", "array<string>")
    out["genres"] = F.coalesce(F.array_join(genres, ", "), F.lit(""))
    names = F.transform(F.try_variant_get(_v("tags"), "$", "array<variant>"), lambda t: F.try_variant_get(t, "$.name", "string"))
    out["tags"] = F.coalesce(F.array_join(F.filter(names, lambda n: n.isNotNull() & (n != "")), ", "), F.lit(""))
    return [out[c].alias(c) for c in ANL_COLUMNS]


@cache
def _anl_valid() -> Column:
    def score_ok(c: str) -> Column:
        return J.is_missing(_v(c)) | J.numeric_value(_v(c), t=_tc(c)).between(0, 100)

    return (
        J.is_integer(_v("id"), t=_tc("id"))
        & (J.as_int(_v("id"), "bigint", t=_tc("id")) > 0)
        & J.present_nonempty(_v("title_romaji"), t=_tc("title_romaji"))
        & J.present_nonempty(_v("title_english"), t=_tc("title_english"))
        & J.present_nonempty(_v("title_native"), t=_tc("title_native"))
        & J.present_nonempty(_v("url"), t=_tc("url"))
        & J.is_string(_v("url"), t=_tc("url"))
        & J.as_string(_v("url"), t=_tc("url")).startswith(ANL_URL_PREFIX)
        & score_ok("score")
        & score_ok("meanScore")
    )


@cache
def _anl_clean_columns() -> list[Column]:
    out: dict[str, Column] = {c: F.col(c) for c in ANL_COLUMNS}
    for c in ("score", "meanScore"):
        out[c] = F.bround(J.numeric_value(_v(c), t=_tc(c)) / 10, 2)
    for c in _ANL_COUNTS:
        out[c] = J.repaired_count(_v(c), t=_tc(c))
    for c in _ANL_CATEGORIES:
        out[c] = normalize_category(F.col(c))
    out["studio"] = blank_to_null(F.col("studio"))
    out["genres"] = normalize_list(F.col("genres"))
    out["tags"] = normalize_list(F.col("tags"))
    flag, ft = _v("isAdult"), _tc("isAdult")
    out["isAdult"] = (
        F.when(J.is_boolean(flag, ft), J.as_boolean(flag, t=ft))
        .when(J.is_string(flag, ft), F.lower(J.as_string(flag, t=ft)) == F.lit("true"))
        .when(J.is_json_null(flag) | J.is_number(flag, ft), F.lit(False))
    )
    return [out[c].alias(f"c_{c}") for c in ANL_COLUMNS]


def _missing(c: str) -> Column:
    return J.is_missing(_v(c)) | J.is_empty_string(_v(c), t=_tc(c))


@cache
def _anl_missing_columns() -> list[Column]:
    return [_missing(c).alias(f"m_{c}") for c in _ANL_PROFILE]


def anl_judged_records(responses: DataFrame) -> DataFrame:
    """Every anl record before labelling: page, pos, the 22 flat fields, ``c_*`` cleaned fields,
    ``m_*`` missing flags, ``valid`` and the numeric ``id_key`` used for de-duplication."""
    raw = _raw(raw_records(landed_pages(responses, ANL_SOURCE)), _ANL_PATHS)
    return raw.select(
        "page",
        "pos",
        *_anl_flat_columns(),
        *[F.col(f"v_{c}") for c in _ANL_PATHS],
        *[F.col(f"t_{c}") for c in _ANL_PATHS],
        _anl_valid().alias("valid"),
        J.numeric_key(_v("id"), t=_tc("id")).alias("id_key"),
        *_anl_missing_columns(),
    ).select(
        "page", "pos", *ANL_COLUMNS, *_anl_clean_columns(), *[f"m_{c}" for c in _ANL_PROFILE], "valid", "id_key"
    )


def label_records(judged: DataFrame) -> DataFrame:
    """Add ``label`` (kept / invalid / duplicate) by first-valid-wins in (page, pos) order."""
    return label_first_valid(judged, F.col("id_key"), F.col("valid"), ["page", "pos"]).drop("valid", "id_key")


def anl_labelled_records(responses: DataFrame) -> DataFrame:
    """Every anl record with page, pos, the 22 flat fields, ``c_*`` cleaned fields, ``m_*`` missing flags and ``label``."""
    return label_records(anl_judged_records(responses))


# ---------------------------------------------------------------- mal records

_MAL_SCALARS = [
    "mal_id", "title", "approved", "type", "episodes", "year", "season", "status", "score",
    "scored_by", "rank", "popularity", "members", "favorites", "url",
]
_MAL_LISTS = ["genres", "studios", "demographics"]
_MAL_PATHS = {c: f"$.{c}" for c in _MAL_SCALARS + _MAL_LISTS}
_MAL_STRINGS = ["title", "type", "season", "status", "url"]
_MAL_INTS = ["episodes", "year", "scored_by", "rank", "popularity", "members", "favorites"]


@cache
def _mal_flat_columns() -> list[Column]:
    out: dict[str, Column] = {}
    out["mal_id"] = J.as_int(_v("mal_id"), "bigint", t=_tc("mal_id"))
    for c in _MAL_STRINGS:
        out[c] = J.as_string(_v(c), t=_tc(c))
    for c in _MAL_INTS:
        out[c] = J.as_int(_v(c), "int", t=_tc(c))
    out["approved"] = J.as_boolean(_v("approved"), t=_tc("approved"))
    out["score"] = J.as_double(_v("score"), t=_tc("score"))
    for c in _MAL_LISTS:
        names = F.transform(F.try_variant_get(_v(c), "$", "array<variant>"), lambda t: F.try_variant_get(t, "$.name", "string"))
        out[c] = join_names(names)
    return [out[c].alias(c) for c in MAL_COLUMNS]


@cache
def _mal_valid() -> Column:
    required = ["mal_id", "title", "type", "episodes", "status", "score", "members", "url"]
    cond = F.lit(True)
    for c in required:
        cond = cond & J.present_nonempty(_v(c), t=_tc(c))
    return (
        cond
        & J.is_integer(_v("mal_id"), t=_tc("mal_id"))
        & (J.as_int(_v("mal_id"), "bigint", t=_tc("mal_id")) > 0)
        & J.is_string(_v("title"), t=_tc("title"))
        & (py_strip(J.as_string(_v("title"), t=_tc("title"))) != "")
        & J.is_string(_v("type"), t=_tc("type"))
        & J.is_integer(_v("episodes"), t=_tc("episodes"))
        & J.numeric_value(_v("score"), t=_tc("score")).between(0, 10)
        & J.is_integer(_v("members"), t=_tc("members"))
        & (J.as_int(_v("members"), "bigint", t=_tc("members")) >= 0)
        & J.is_string(_v("url"), t=_tc("url"))
        & J.as_string(_v("url"), t=_tc("url")).startswith(MAL_URL_PREFIX)
    )


@cache
def _mal_clean_columns() -> list[Column]:
    out: dict[str, Column] = {c: F.col(c) for c in MAL_COLUMNS}
    out["score"] = J.numeric_value(_v("score"), t=_tc("score"))
    out["year"] = F.when(J.is_integer(_v("year"), t=_tc("year")) & (J.as_int(_v("year"), "bigint", t=_tc("year")) > 0), F.col("year"))
    season = F.col("season")
    out["season"] = F.when(F.lower(py_strip(season)).isin(*MAL_SEASONS), season)
    return [out[c].alias(f"c_{c}") for c in MAL_COLUMNS]


def mal_judged_records(responses: DataFrame) -> DataFrame:
    """Every mal record before labelling: page, pos, the 18 flat fields, ``c_*`` cleaned fields, ``valid``, ``id_key``."""
    raw = _raw(raw_records(landed_pages(responses, MAL_SOURCE)), _MAL_PATHS)
    return raw.select(
        "page",
        "pos",
        *_mal_flat_columns(),
        *[F.col(f"v_{c}") for c in _MAL_PATHS],
        *[F.col(f"t_{c}") for c in _MAL_PATHS],
        _mal_valid().alias("valid"),
        J.numeric_key(_v("mal_id"), t=_tc("mal_id")).alias("id_key"),
    ).select("page", "pos", *MAL_COLUMNS, *_mal_clean_columns(), "valid", "id_key")


def mal_labelled_records(responses: DataFrame) -> DataFrame:
    """Every mal record with page, pos, the 18 flat fields, ``c_*`` cleaned fields and ``label``."""
    return label_records(mal_judged_records(responses))


# ---------------------------------------------------------------- views over labelled records


def flat_records(labelled: DataFrame, columns: list[str]) -> DataFrame:
    """The flattened records, in arrival order."""
    return labelled.select("page", "pos", *columns).orderBy("page", "pos")


def record_labels(labelled: DataFrame) -> DataFrame:
    return labelled.select("page", "pos", "label").orderBy("page", "pos")


def clean_records(labelled: DataFrame, columns: list[str]) -> DataFrame:
    """The kept records (one per id) with their repaired values."""
    return labelled.where(F.col("label") == "kept").select(*[F.col(f"c_{c}").alias(c) for c in columns])


def cleaning_summary(labelled: DataFrame) -> DataFrame:
    """One row: total_records, kept, invalid, duplicate (zeros when there are no records)."""
    lab = F.col("label")
    return labelled.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(lab == "kept").alias("kept"),
        F.count_if(lab == "invalid").alias("invalid"),
        F.count_if(lab == "duplicate").alias("duplicate"),
    )


def missing_profile(labelled: DataFrame) -> DataFrame:
    """Per profiled field: records (duplicates excluded) missing it, and their share of all records in percent."""
    counts = labelled.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(f"m_{c}") & (F.col("label") != "duplicate")).alias(f"n_{c}") for c in _ANL_PROFILE],
    )
    pairs = ", ".join(f"'{c}', n_{c}" for c in _ANL_PROFILE)
    long = counts.select("total", F.expr(f"stack({len(_ANL_PROFILE)}, {pairs}) AS (field, missing_count)"))
    long = long.withColumn("__scaled", F.col("missing_count") * 10000)
    pct = F.coalesce(half_up_div("__scaled", "total").cast("double") / F.lit(100.0), F.lit(0.0))
    return long.select("field", F.col("missing_count").cast("bigint"), pct.alias("missing_pct"))


def take_pages(
    responses: DataFrame,
    src: Source,
    first_page: int | None = None,
    max_records: int | None = None,
    max_pages: int | None = None,
    count_name: str = "media_count",
) -> DataFrame:
    """The pages a crawl keeps: the leading run of landed pages from ``first_page``.

    The run ends before the first page without a landed attempt; with
    ``max_records`` it also ends after the page whose ``has_next`` is false or
    that brings the records kept to the budget; with ``max_pages`` it covers at
    most that many page numbers.  Uses anti-joins, aggregates and a blocked
    running total; nothing is gathered into one task.
    """
    start = (
        responses.agg(F.min("page").alias("f"))
        if first_page is None
        else responses.sparkSession.range(1).select(F.lit(first_page).alias("f"))
    ).withColumn("__k", F.lit(1))

    def with_start(df: DataFrame) -> DataFrame:
        # ``start`` holds exactly one row, so broadcasting it is size-safe.
        return df.withColumn("__k", F.lit(1)).join(F.broadcast(start), "__k").drop("__k")

    if max_pages is not None:  # bodies of later pages need no parsing
        responses = with_start(responses).where(F.col("page") < F.col("f") + F.lit(max_pages)).drop("f")
    # One small row per page, read three times below; parse the bodies once.
    shared_root(responses.sparkSession)
    landed = landed_pages(responses, src, with_items=False).select("page", "item_count", "has_next").checkpoint(eager=True)
    from_start = with_start(landed).where(F.col("page") >= F.col("f"))
    candidates = from_start.select((F.col("page") + 1).alias("page")).unionByName(start.select(F.col("f").alias("page")))
    gap = candidates.join(from_start.select("page"), "page", "left_anti").agg(F.min("page").alias("gap")).withColumn("__k", F.lit(1))
    run = from_start.withColumn("__k", F.lit(1)).join(F.broadcast(gap), "__k").where(F.col("page") < F.col("gap")).drop("__k")
    run = running_total(run.withColumn("item_count", F.col("item_count").cast("bigint")), "page", "item_count", "cumulative_records")
    if max_records is not None:
        stop_flag = (F.col("has_next") == F.lit(False)) | (F.col("cumulative_records") >= F.lit(max_records))
        stop = run.where(stop_flag).agg(F.min("page").alias("stop")).withColumn("__k", F.lit(1))
        run = (
            run.withColumn("__k", F.lit(1))
            .join(F.broadcast(stop), "__k")
            .where(F.col("stop").isNull() | (F.col("page") <= F.col("stop")))
            .drop("__k", "stop")
        )
    return run.select(
        "page", F.col("item_count").cast("int").alias(count_name), F.col("cumulative_records").cast("bigint")
    ).orderBy("page")


# ---------------------------------------------------------------- whole ingest runs


#: Part of the names of ingest outputs; a change of the cleaning rules needs a new one, so old results are not reused.
RULES_VERSION = "2"


def _input_digest(spark: SparkSession, path: str) -> str:
    """Path plus size and modification time of every file under it, so changed input gets new outputs."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = [path]
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()


def run_ingest(
    spark: SparkSession,
    responses: DataFrame,
    judge_fn,
    columns: list[str],
    out_dir: str,
    with_csv: bool,
    with_profile: bool,
) -> DataFrame:
    """Ingest landed pages into ``out_dir`` and return the cleaned records.

    Writes, each once and resumably: the judged records (Parquet, so the
    bodies are parsed once), the labelled records, cleaned records as Parquet and as JSON with
    nulls kept, optionally as header CSV, the cleaning summary and optionally
    the missing-value profile.  Each output is a published version of its
    folder (see :mod:`animelake.sources.published`): a rerun or a resumed run
    reuses every finished output and writes unfinished ones afresh beside any
    abandoned attempt, so nothing is written twice and nothing is deleted.
    """

    def step(name: str, write) -> str:
        return latest_or_publish(spark, f"{out_dir}/{name}", write)

    judged = step("judged", lambda p: judge_fn(responses).write.mode("errorifexists").parquet(p))
    lab = step("labelled", lambda p: label_records(spark.read.parquet(judged)).write.mode("errorifexists").parquet(p))
    labelled = spark.read.parquet(lab)
    clean = clean_records(labelled, columns)
    clean_path = step("clean", lambda p: clean.write.mode("errorifexists").parquet(p))
    step("clean_json", lambda p: write_json_records(clean, p))
    if with_csv:
        step("clean_csv", lambda p: write_catalog_csv(clean, p))
    step("summary", lambda p: cleaning_summary(labelled).coalesce(1).write.mode("errorifexists").json(p))
    if with_profile:
        step("missing_profile", lambda p: missing_profile(labelled).coalesce(1).write.mode("errorifexists").json(p))
    return spark.read.parquet(clean_path)


def _responses(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def anl_ingest(spark: SparkSession, responses_path: str, out_dir: str) -> DataFrame:
    """Whole anl ingest from the responses table at ``responses_path`` into ``out_dir``."""
    responses = spark.read.parquet(responses_path)
    return run_ingest(spark, responses, anl_judged_records, ANL_COLUMNS, out_dir, with_csv=True, with_profile=True)


def mal_ingest(spark: SparkSession, responses_path: str, out_dir: str) -> DataFrame:
    """Whole mal ingest from the responses table at ``responses_path`` into ``out_dir``."""
    responses = spark.read.parquet(responses_path)
    return run_ingest(spark, responses, mal_judged_records, MAL_COLUMNS, out_dir, with_csv=False, with_profile=False)


def _ingest_dir(spark: SparkSession, job: str, path: str) -> str:
    return stable_dir(spark, job, RULES_VERSION, _input_digest(spark, path))


def anl_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/anl_responses.parquet"
    return anl_ingest(spark, path, _ingest_dir(spark, "anl_ingest", path))


def mal_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/mal_responses.parquet"
    return mal_ingest(spark, path, _ingest_dir(spark, "mal_ingest", path))


def _judged_once(spark: SparkSession, judged: DataFrame, prefix: str | None) -> DataFrame:
    """Parse the response bodies once: labelling reads the judged records twice (records and
    first-valid positions), so they are written to the shared folder first.  Beside what labels
    need, only columns that start with ``prefix`` are kept; all are without one."""
    needed = [c for c in judged.columns if prefix is None or c in ("page", "pos", "valid", "id_key") or c.startswith(prefix)]
    path = fresh_dir(spark, "judged")
    judged.select(needed).write.parquet(path)
    return spark.read.parquet(path)


LABELS_ONLY = "no other columns"


def labelled_from_tables(spark: SparkSession, folder: str, catalog: str) -> DataFrame:
    """Labelled records of the ``anl`` or ``mal`` responses table in ``folder``, bodies parsed once."""
    return _anl(spark, folder) if catalog == "anl" else _mal(spark, folder)


def _anl(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    return label_records(_judged_once(spark, anl_judged_records(_responses(spark, folder, "anl_responses")), prefix))


def _mal(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    return label_records(_judged_once(spark, mal_judged_records(_responses(spark, folder, "mal_responses")), prefix))


def anl_flatten_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    return flat_records(anl_judged_records(_responses(spark, folder, "anl_responses")), ANL_COLUMNS)


def anl_record_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return record_labels(_anl(spark, folder, LABELS_ONLY))


def anl_clean_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_records(_anl(spark, folder, "c_"), ANL_COLUMNS)


def anl_cleaning_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_summary(_anl(spark, folder, LABELS_ONLY))


def anl_missing_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_profile(_anl(spark, folder, "m_"))


def anl_take_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return take_pages(_responses(spark, folder, "anl_responses"), ANL_SOURCE, max_records=2000, count_name="media_count")


def mal_flatten_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    return flat_records(mal_judged_records(_responses(spark, folder, "mal_responses")), MAL_COLUMNS)


def mal_record_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return record_labels(_mal(spark, folder, LABELS_ONLY))


def mal_clean_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_records(_mal(spark, folder, "c_"), MAL_COLUMNS)


def mal_cleaning_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_summary(_mal(spark, folder, LABELS_ONLY))


def mal_take_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return take_pages(_responses(spark, folder, "mal_responses"), MAL_SOURCE, max_pages=50, count_name="item_count")


# ---------------------------------------------------------------- page files


def page_files_roundtrip(
    spark: SparkSession, labelled: DataFrame, columns: list[str], schema, folder: str, prefix: str, pages: DataFrame | None = None
) -> DataFrame:
    """Write the flattened records as one JSON array file per page, then merge the files back.

    ``pages`` lists all landed pages; one without records gets a file with an empty array.
    """
    written = write_page_files(labelled.select("page", "pos", *columns), columns, folder, prefix, pages).first()
    if written is None:
        raise RuntimeError("page files were not written")
    return read_page_files(spark, folder, prefix, schema)


def anl_page_files_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    responses = _responses(spark, folder, "anl_responses")
    pages = landed_pages(responses, ANL_SOURCE, with_items=False).select("page")
    judged = anl_judged_records(responses)
    return page_files_roundtrip(spark, judged, ANL_COLUMNS, ANL_SCHEMA, fresh_dir(spark, "anl_page_files"), "anime_page_", pages)


def mal_page_files_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    judged = mal_judged_records(_responses(spark, folder, "mal_responses"))
    return page_files_roundtrip(spark, judged, MAL_COLUMNS, MAL_SCHEMA, fresh_dir(spark, "mal_page_files"), "mal_page_")
