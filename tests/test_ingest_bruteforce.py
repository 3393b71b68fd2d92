"""The ingest jobs against a plain-Python version of the same rules, over whole tables.

The Python side parses every body with ``json.loads`` and walks records in
arrival order with a set of accepted ids, as a single-machine cleaner would.
"""

from __future__ import annotations

import json
import math
import re

import pytest

from animelake.plans import ingest as I
from animelake.schemas import ANL_URL_PREFIX, MAL_URL_PREFIX

INT32 = (-(2**31), 2**31 - 1)
NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")
ABSENT = object()


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return (is_int(v) or isinstance(v, float)) and not isinstance(v, bool)


def get(obj, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(obj, list) or len(obj) <= p:
                return ABSENT
            obj = obj[p]
        else:
            if not isinstance(obj, dict) or p not in obj:
                return ABSENT
            obj = obj[p]
    return obj


def val(v):
    return None if v is ABSENT else v


def typed_str(v):
    return v if isinstance(v, str) else None


def typed_int(v, bounds=INT32):
    return v if is_int(v) and bounds[0] <= v <= bounds[1] else None


def typed_num(v):
    if is_num(v) and not (isinstance(v, float) and math.isnan(v)):
        return float(v)
    return None


def numeric_value(v):
    if is_num(v):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    if isinstance(v, str) and NUMERIC.match(v):
        return float(v)
    return None


def present_nonempty(v):
    return v is not ABSENT and v is not None and v != ""


def landed(rows, items_path, nonempty, has_next_path):
    best = {}
    for r in rows:
        if r.http_status != 200 or r.body is None:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        items = get(doc, *items_path)
        if not isinstance(items, list) or (nonempty and not items):
            continue
        key = (r.fetched_at, r.fetch_id)
        if r.page not in best or key > best[r.page][0]:
            nxt = get(doc, *has_next_path)
            best[r.page] = (key, items, nxt if isinstance(nxt, bool) else None)
    return {p: (items, nxt) for p, (_, items, nxt) in best.items()}


def label(records, key_of, valid_of):
    seen, out = set(), []
    for page, pos, item in records:
        k = key_of(item)
        if k is not None and k in seen:
            out.append("duplicate")
        elif valid_of(item):
            out.append("kept")
            seen.add(k)
        else:
            out.append("invalid")
    return out


def py_strip(s):
    return s.strip()


def norm_list(s):
    if s is None:
        return None
    entries = sorted({e.strip().title() for e in s.split(",")} - {""})
    return ", ".join(entries) if entries else None


def repaired_count(v):
    if is_int(v):
        n = v
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        n = int(v)
    elif isinstance(v, str) and INTEGER.match(v):
        n = int(v)
    else:
        return None
    return n if 0 <= n <= INT32[1] else None


# ---------------------------------------------------------------- anl

ANL_STRINGS = {
    "title_romaji": ("title", "romaji"), "title_english": ("title", "english"), "title_native": ("title", "native"),
    "format": ("format",), "source": ("source",), "country": ("countryOfOrigin",), "status": ("status",),
    "studio": ("studios", "nodes", 0, "name"), "season": ("season",), "url": ("siteUrl",),
}
ANL_INTS = {
    "episodes": ("episodes",), "duration": ("duration",), "popularity": ("popularity",),
    "favourites": ("favourites",), "trending": ("trending",), "start_year": ("startDate", "year"),
}


def anl_flat(item):
    rec = {"id": typed_int(get(item, "id"), (-(2**63), 2**63 - 1))}
    for c, p in ANL_STRINGS.items():
        rec[c] = typed_str(get(item, *p))
    for c, p in ANL_INTS.items():
        rec[c] = typed_int(get(item, *p))
    adult = get(item, "isAdult")
    rec["isAdult"] = adult if isinstance(adult, bool) else None
    rec["score"] = typed_num(get(item, "averageScore"))
    rec["meanScore"] = typed_num(get(item, "meanScore"))
    genres = get(item, "genres")
    rec["genres"] = ", ".join(g for g in genres if g is not None) if isinstance(genres, list) else ""
    tags = get(item, "tags")
    names = [get(t, "name") for t in tags] if isinstance(tags, list) else []
    rec["tags"] = ", ".join(n for n in names if isinstance(n, str) and n != "")
    return rec


def anl_key(item):
    v = get(item, "id")
    return v if is_num(v) and not (isinstance(v, float) and math.isnan(v)) else None


def anl_valid(item):
    i = get(item, "id")
    ok = is_int(i) and i > 0
    for p in (("title", "romaji"), ("title", "english"), ("title", "native"), ("siteUrl",)):
        ok = ok and present_nonempty(get(item, *p))
    url = get(item, "siteUrl")
    ok = ok and isinstance(url, str) and url.startswith(ANL_URL_PREFIX)
    for f in ("averageScore", "meanScore"):
        v = get(item, f)
        n = numeric_value(v)
        ok = ok and (v is ABSENT or v is None or (n is not None and 0 <= n <= 100))
    return ok


def anl_clean(item, flat):
    rec = dict(flat)
    for c, f in (("score", "averageScore"), ("meanScore", "meanScore")):
        n = numeric_value(get(item, f))
        rec[c] = None if n is None else round(n / 10, 2)
    for c, p in ANL_INTS.items():
        rec[c] = repaired_count(get(item, *p))
    for c in ("format", "source", "country", "season", "status"):
        s = flat[c]
        rec[c] = (py_strip(s).upper() or None) if s is not None else None
    rec["studio"] = (py_strip(flat["studio"]) or None) if flat["studio"] is not None else None
    rec["genres"] = norm_list(flat["genres"])
    rec["tags"] = norm_list(flat["tags"])
    adult = get(item, "isAdult")
    if isinstance(adult, bool):
        rec["isAdult"] = adult
    elif isinstance(adult, str):
        rec["isAdult"] = adult.lower() == "true"
    elif adult is None or is_num(adult):
        rec["isAdult"] = False
    else:
        rec["isAdult"] = None
    return rec


def anl_expected(rows):
    pages = landed(rows, ("data", "Page", "media"), False, ("data", "Page", "pageInfo", "hasNextPage"))
    records = [(p, i, item) for p in sorted(pages) for i, item in enumerate(pages[p][0])]
    labels = label(records, anl_key, anl_valid)
    flats = [anl_flat(item) for _, _, item in records]
    clean = [anl_clean(item, f) for (_, _, item), f, lab in zip(records, flats, labels) if lab == "kept"]
    return pages, records, labels, flats, clean


# ---------------------------------------------------------------- mal

MAL_STRINGS = ["title", "type", "season", "status", "url"]
MAL_INTS = ["episodes", "year", "scored_by", "rank", "popularity", "members", "favorites"]


def mal_flat(item):
    rec = {"mal_id": typed_int(get(item, "mal_id"), (-(2**63), 2**63 - 1))}
    for c in MAL_STRINGS:
        rec[c] = typed_str(get(item, c))
    for c in MAL_INTS:
        rec[c] = typed_int(get(item, c))
    ap = get(item, "approved")
    rec["approved"] = ap if isinstance(ap, bool) else None
    rec["score"] = typed_num(get(item, "score"))
    for c in ("genres", "studios", "demographics"):
        lst = get(item, c)
        names = [get(x, "name") for x in lst] if isinstance(lst, list) else []
        names = [n for n in names if isinstance(n, str)]
        rec[c] = ", ".join(names) if isinstance(lst, list) and lst else None
    return rec


def mal_key(item):
    v = get(item, "mal_id")
    return v if is_num(v) and not (isinstance(v, float) and math.isnan(v)) else None


def mal_valid(item):
    ok = all(present_nonempty(get(item, c)) for c in ("mal_id", "title", "type", "episodes", "status", "score", "members", "url"))
    if not ok:
        return False
    mid, title, score, members, url = (get(item, c) for c in ("mal_id", "title", "score", "members", "url"))
    n = numeric_value(score)
    return (
        is_int(mid) and mid > 0
        and isinstance(title, str) and py_strip(title) != ""
        and isinstance(get(item, "type"), str)
        and is_int(get(item, "episodes"))
        and n is not None and 0 <= n <= 10
        and is_int(members) and members >= 0
        and isinstance(url, str) and url.startswith(MAL_URL_PREFIX)
    )


def mal_clean(item, flat):
    rec = dict(flat)
    rec["score"] = numeric_value(get(item, "score"))
    y = get(item, "year")
    rec["year"] = flat["year"] if is_int(y) and y > 0 else None
    s = flat["season"]
    rec["season"] = s if s is not None and py_strip(s).lower() in ("winter", "spring", "summer", "fall") else None
    return rec


def mal_expected(rows):
    pages = landed(rows, ("data",), True, ("pagination", "has_next_page"))
    records = [(p, i, item) for p in sorted(pages) for i, item in enumerate(pages[p][0])]
    labels = label(records, mal_key, mal_valid)
    flats = [mal_flat(item) for _, _, item in records]
    clean = [mal_clean(item, f) for (_, _, item), f, lab in zip(records, flats, labels) if lab == "kept"]
    return pages, records, labels, flats, clean


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def _diff_rows(got, expected, cols):
    bad = []
    for g, e in zip(got, expected):
        for c in cols:
            if not _same(g[c], e[c]):
                bad.append((c, g[c], e[c]))
    return bad[:10]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_anl_ingest_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/anl_responses.parquet").collect()
    pages, records, labels, flats, clean = anl_expected(rows)
    got_flat = [r.asDict() for r in I.anl_flatten_responses_job(spark, folder).collect()]
    assert [(r["page"], r["pos"]) for r in got_flat] == [(p, i) for p, i, _ in records]
    assert _diff_rows(got_flat, flats, list(flats[0])) == []
    got_labels = [r.label for r in I.anl_record_labels_job(spark, folder).collect()]
    assert got_labels == labels
    got_clean = sorted((r.asDict() for r in I.anl_clean_records_job(spark, folder).collect()), key=lambda r: r["id"])
    expected = sorted(clean, key=lambda r: r["id"])
    assert len(got_clean) == len(expected)
    assert _diff_rows(got_clean, expected, list(expected[0])) == []
    s = I.anl_cleaning_summary_job(spark, folder).first()
    assert tuple(s) == (len(labels), labels.count("kept"), labels.count("invalid"), labels.count("duplicate"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mal_ingest_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/mal_responses.parquet").collect()
    pages, records, labels, flats, clean = mal_expected(rows)
    got_flat = [r.asDict() for r in I.mal_flatten_responses_job(spark, folder).collect()]
    assert [(r["page"], r["pos"]) for r in got_flat] == [(p, i) for p, i, _ in records]
    assert _diff_rows(got_flat, flats, list(flats[0])) == []
    assert [r.label for r in I.mal_record_labels_job(spark, folder).collect()] == labels
    got_clean = sorted((r.asDict() for r in I.mal_clean_records_job(spark, folder).collect()), key=lambda r: r["mal_id"])
    expected = sorted(clean, key=lambda r: r["mal_id"])
    assert len(got_clean) == len(expected)
    assert _diff_rows(got_clean, expected, list(expected[0])) == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_take_pages_matches_plain_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/anl_responses.parquet").collect()
    pages = landed(rows, ("data", "Page", "media"), False, ("data", "Page", "pageInfo", "hasNextPage"))
    page, total, walk = min(r.page for r in rows), 0, []
    while page in pages:
        items, nxt = pages[page]
        total += len(items)
        walk.append((page, len(items), total))
        if nxt is False or total >= 2000:
            break
        page += 1
    assert [tuple(r) for r in I.anl_take_pages_job(spark, folder).collect()] == walk
    rows = spark.read.parquet(f"{folder}/mal_responses.parquet").collect()
    pages = landed(rows, ("data",), True, ("pagination", "has_next_page"))
    first = min(r.page for r in rows)
    page, total, walk = first, 0, []
    while page in pages and page < first + 50:
        total += len(pages[page][0])
        walk.append((page, len(pages[page][0]), total))
        page += 1
    assert [tuple(r) for r in I.mal_take_pages_job(spark, folder).collect()] == walk


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_missing_profile_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/anl_responses.parquet").collect()
    _, records, labels, _, _ = anl_expected(rows)
    paths = {"season": ("season",), "start_year": ("startDate", "year"), "studio": ("studios", "nodes", 0, "name"),
             "title_english": ("title", "english")}
    expected = {}
    for field, p in paths.items():
        m = sum(1 for (_, _, item), lab in zip(records, labels) if lab != "duplicate" and val(get(item, *p)) in (None, ""))
        pct = (m * 10000 * 2 + len(records)) // (2 * len(records)) / 100 if records else 0.0
        expected[field] = (m, pct)
    got = {r.field: (r.missing_count, r.missing_pct) for r in I.anl_missing_profile_job(spark, folder).collect()}
    assert got == expected
