import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from animelake.plans import ingest as I
from animelake.schemas import ANL_COLUMNS, MAL_COLUMNS, RESPONSES_SCHEMA

T0 = datetime(2026, 1, 1)


def anl_item(i, **over):
    item = {
        "id": i,
        "title": {"romaji": f"R{i}", "english": f"E{i}", "native": f"N{i}"},
        "format": "TV",
        "episodes": 12,
        "duration": 24,
        "source": "MANGA",
        "countryOfOrigin": "JP",
        "isAdult": False,
        "averageScore": 80,
        "meanScore": 81,
        "popularity": 100,
        "favourites": 5,
        "trending": 0,
        "genres": ["Action"],
        "tags": [{"name": "Robots"}],
        "status": "FINISHED",
        "studios": {"nodes": [{"name": "Studio A"}, {"name": "Studio B"}]},
        "season": "FALL",
        "startDate": {"year": 2001},
        "siteUrl": f"https://anl.example.org/anime/{i}",
    }
    for k, v in over.items():
        if v is ...:
            item.pop(k, None)
        else:
            item[k] = v
    return item


def anl_body(items, has_next=True):
    return json.dumps({"data": {"Page": {"pageInfo": {"hasNextPage": has_next}, "media": items}}})


def responses(spark, rows):
    """rows: (fetch_id, page, minutes after T0, status, body)."""
    data = [(f, p, T0 + timedelta(minutes=m), s, b) for f, p, m, s, b in rows]
    return spark.createDataFrame(data, RESPONSES_SCHEMA)


def clean_by_id(spark, items):
    df = responses(spark, [(1, 1, 0, 200, anl_body(items))])
    lab = I.anl_labelled_records(df)
    return {r.id: r for r in I.clean_records(lab, ANL_COLUMNS).collect()}, lab


def test_latest_landed_attempt_wins_and_failures_are_ignored(spark):
    rows = [
        (1, 1, 0, 200, anl_body([anl_item(1)])),
        (2, 1, 5, 200, anl_body([anl_item(2)])),
        (3, 1, 9, 500, None),
        (4, 1, 10, 200, '{"data": {"Page": {"media": [ {"id": 3'),  # made up for the test: a body cut short
        (5, 2, 0, 200, anl_body([anl_item(7), anl_item(8)])),
        (5, 2, 0, 200, anl_body([anl_item(7), anl_item(8)])),  # delivered twice
    ]
    flat = I.flat_records(I.anl_labelled_records(responses(spark, rows)), ANL_COLUMNS).collect()
    assert [(r.page, r.pos, r.id) for r in flat] == [(1, 0, 2), (2, 0, 7), (2, 1, 8)]
    assert flat[0].studio == "Studio A" and flat[0].score == 80.0


def test_flatten_keeps_only_values_of_the_column_type(spark):
    items = [anl_item(1, episodes="12", duration=12.7, averageScore="85", genres=[], tags=[{"name": ""}, {"name": "X"}], studios={"nodes": []})]
    flat = I.flat_records(I.anl_labelled_records(responses(spark, [(1, 1, 0, 200, anl_body(items))])), ANL_COLUMNS).first()
    assert flat.episodes is None and flat.duration is None and flat.score is None
    assert flat.genres == "" and flat.tags == "X" and flat.studio is None


def test_id_rules_and_first_valid_wins(spark):
    items = [
        anl_item(0), anl_item("5"), anl_item(5.0), anl_item(True),
        anl_item(9, siteUrl="http://anl.example.org/anime/9"),  # invalid then valid then two more
        anl_item(9), anl_item(9, averageScore=101), anl_item(9),
    ]
    df = responses(spark, [(1, 1, 0, 200, anl_body(items))])
    labels = [r.label for r in I.record_labels(I.anl_labelled_records(df)).collect()]
    assert labels == ["invalid"] * 5 + ["kept", "duplicate", "duplicate"]
    summary = I.cleaning_summary(I.anl_labelled_records(df)).first()
    assert tuple(summary) == (8, 1, 5, 2)


def test_score_rules_and_repairs(spark):
    items = [
        anl_item(1, averageScore=85), anl_item(2, averageScore="85"), anl_item(3, averageScore=100),
        anl_item(4, averageScore=None), anl_item(5, averageScore=101), anl_item(6, averageScore=""),
    ]
    got, _ = clean_by_id(spark, items)
    assert {k: v.score for k, v in got.items()} == {1: 8.5, 2: 8.5, 3: 10.0, 4: None}


def test_count_repairs(spark):
    items = [
        anl_item(1, episodes="12"), anl_item(2, episodes=12.7), anl_item(3, episodes="12.7"),
        anl_item(4, episodes=-1), anl_item(5, episodes=0), anl_item(6, episodes=...), anl_item(7, episodes=True),
    ]
    got, _ = clean_by_id(spark, items)
    assert {k: v.episodes for k, v in got.items()} == {1: 12, 2: 12, 3: None, 4: None, 5: 0, 6: None, 7: None}


def test_category_list_and_flag_repairs(spark):
    items = [
        anl_item(1, format=" tv ", genres=["sci-fi", " ACTION", "", "action "], isAdult="TRUE"),
        anl_item(2, format="  ", genres=[" ", ""], isAdult=" true"),
        anl_item(3, isAdult="yes", studios={"nodes": [{"name": "  "}]}),
        anl_item(4, isAdult=1, genres=["slice of life", "4-koma"]),
        anl_item(5, isAdult=None),
        anl_item(6, isAdult=...),
    ]
    got, _ = clean_by_id(spark, items)
    assert (got[1].format, got[1].genres, got[1].isAdult) == ("TV", "Action, Sci-Fi", True)
    assert (got[2].format, got[2].genres, got[2].isAdult) == (None, None, False)
    assert (got[3].isAdult, got[3].studio) == (False, None)
    assert (got[4].isAdult, got[4].genres) == (False, "4-Koma, Slice Of Life")
    assert got[5].isAdult is False and got[6].isAdult is None


def test_missing_profile_counts_invalid_but_not_duplicates(spark):
    items = [
        anl_item(9, siteUrl="bad", season=None), anl_item(9, season=None),
        anl_item(9, season=None, siteUrl="bad"), anl_item(9, season=None),
    ]
    _, lab = clean_by_id(spark, items)
    prof = {r.field: (r.missing_count, r.missing_pct) for r in I.missing_profile(lab).collect()}
    assert prof["season"] == (2, 50.0)
    assert prof["title_english"] == (0, 0.0)


def test_no_records_give_zero_rows(spark):
    df = responses(spark, [(1, 1, 0, 404, None)])
    lab = I.anl_labelled_records(df)
    assert tuple(I.cleaning_summary(lab).first()) == (0, 0, 0, 0)
    assert {r.missing_pct for r in I.missing_profile(lab).collect()} == {0.0}


def test_labels_do_not_depend_on_partitioning(spark, sf001):
    df = spark.read.parquet(f"{sf001}/anl_responses.parquet")
    a = I.record_labels(I.anl_labelled_records(df)).collect()
    b = I.record_labels(I.anl_labelled_records(df.repartition(7, "fetch_id").orderBy(F.rand(3)))).collect()
    assert a == b


def test_take_pages_stops_at_gap_flag_and_budget(spark):
    def page(n, k, has_next=True):
        return anl_body([anl_item(n * 100 + i) for i in range(k)], has_next)

    rows = [(n, n, n, 200, page(n, 50)) for n in (1, 2, 3, 4, 6)]
    got = [tuple(r) for r in I.take_pages(responses(spark, rows), I.ANL_SOURCE, max_records=120).collect()]
    assert got == [(1, 50, 50), (2, 50, 100), (3, 50, 150)]
    got = [tuple(r) for r in I.take_pages(responses(spark, rows), I.ANL_SOURCE, max_records=2000).collect()]
    assert [g[0] for g in got] == [1, 2, 3, 4]
    rows2 = [(1, 1, 1, 200, page(1, 3)), (2, 2, 2, 200, page(2, 3, has_next=False)), (3, 3, 3, 200, page(3, 3))]
    got = [tuple(r) for r in I.take_pages(responses(spark, rows2), I.ANL_SOURCE, max_records=2000).collect()]
    assert got == [(1, 3, 3), (2, 3, 6)]


def mal_item(i, **over):
    item = {
        "mal_id": i, "url": f"https://mal.example.net/anime/{i}/x", "approved": True, "title": f"T{i}",
        "type": "TV", "episodes": 12, "status": "Finished Airing", "score": 8.1, "scored_by": 10, "rank": 1,
        "popularity": 2, "members": 100, "favorites": 0, "synopsis": "made up for the test", "season": "fall",
        "year": 2001, "studios": [{"type": "anime", "name": "A"}, {"type": "anime", "name": "B"}],
        "genres": [], "demographics": None,
    }
    for k, v in over.items():
        if v is ...:
            item.pop(k, None)
        else:
            item[k] = v
    return item


def mal_body(items):
    return json.dumps({"pagination": {"has_next_page": True}, "data": items}).replace('"__NaN__"', "NaN")


def test_mal_rules_repairs_and_empty_pages(spark):
    items = [
        mal_item(1, episodes=None), mal_item(2, episodes=-1), mal_item(3, members=-1), mal_item(4, members=0),
        mal_item(5, title=" "), mal_item(6, score="__NaN__"), mal_item(7, score="8.1", year="2020", season=" Fall "),
        mal_item(8, season="autumn", year=0), mal_item(9, score=11.2),
    ]
    rows = [(1, 1, 0, 200, mal_body(items)), (2, 2, 0, 200, mal_body([])), (3, 3, 0, 200, mal_body([mal_item(30)]))]
    lab = I.mal_labelled_records(responses(spark, rows))
    labels = {r.pos: r.label for r in I.record_labels(lab).collect() if r.page == 1}
    assert labels == {0: "invalid", 1: "kept", 2: "invalid", 3: "kept", 4: "invalid", 5: "invalid", 6: "kept", 7: "kept", 8: "invalid"}
    clean = {r.mal_id: r for r in I.clean_records(lab, MAL_COLUMNS).collect()}
    assert (clean[7].score, clean[7].year, clean[7].season) == (8.1, None, " Fall ")
    assert (clean[8].season, clean[8].year, clean[8].favorites) == (None, None, 0)
    assert clean[2].studios == "A, B" and clean[2].genres is None and clean[2].demographics is None
    flat = {(r.page, r.pos): r for r in I.flat_records(lab, MAL_COLUMNS).collect()}
    assert flat[(1, 5)].score is None and flat[(1, 6)].score is None
    pages = [tuple(r) for r in I.take_pages(responses(spark, rows), I.MAL_SOURCE, max_pages=50, count_name="item_count").collect()]
    assert pages == [(1, 9, 9)]


def test_page_files_merge_in_numeric_order(spark, scratch_dir):
    rows = [(n, n, n, 200, anl_body([anl_item(n * 10 + i, title={"romaji": "ü \"q\"", "english": None, "native": "星"}) for i in range(2)])) for n in (1, 2, 10)]
    lab = I.anl_labelled_records(responses(spark, rows))
    back = I.page_files_roundtrip(spark, lab, ANL_COLUMNS, I.ANL_SCHEMA, scratch_dir, "anime_page_")
    got = back.collect()
    assert [(r.page, r.pos) for r in got] == [(1, 0), (1, 1), (2, 0), (2, 1), (10, 0), (10, 1)]
    assert got[0].title_romaji == 'ü "q"' and got[0].title_english is None and got[0].title_native == "星"
    import os
    assert sorted(os.listdir(scratch_dir)) == ["anime_page_1.json", "anime_page_10.json", "anime_page_2.json"]
    assert '"title_english":null' in open(os.path.join(scratch_dir, "anime_page_1.json"), encoding="utf-8").read()


def test_page_files_roundtrip_equals_flatten(spark, sf001):
    a = I.anl_flatten_responses_job(spark, sf001).collect()
    b = I.anl_page_files_roundtrip_job(spark, sf001).collect()
    assert a == b
    assert I.mal_flatten_responses_job(spark, sf001).collect() == I.mal_page_files_roundtrip_job(spark, sf001).collect()
