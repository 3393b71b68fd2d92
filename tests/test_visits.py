from datetime import datetime, timedelta, timezone

import pytest

from animelake.plans.visits import (
    CATALOG_REQUEST_LOG_STATS_SQL,
    SEARCH_SESSIONS_SQL,
    catalog_request_log_stats_job,
    request_log_stats,
    search_sessions,
    search_sessions_job,
)
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(search_sessions_job, SEARCH_SESSIONS_SQL), (catalog_request_log_stats_job, CATALOG_REQUEST_LOG_STATS_SQL)])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=False)


def test_a_pause_of_exactly_thirty_minutes_continues_a_session(spark):
    start = datetime(2026, 7, 1, 23, 40, tzinfo=timezone.utc)
    minutes = [0, 10, 40, 70, 100 + 1 / 60_000_000, 131, 131]
    views = [(i, 7, start + timedelta(minutes=m), "search", " A" if i % 2 else " a", None if i else 9, None) for i, m in enumerate(minutes)]
    views += [views[0], (100, None, start, "search", "b", 1, None), (101, 8, start, "detail", None, None, 5)]
    rows = search_sessions(spark.createDataFrame(views, "view_id long, visitor_id long, viewed_at timestamp, kind string, q string, page int, title_id long"))
    found = sorted((r.visitor_id, r.views, r.searches, r.deepest_page, r.lookups) for r in rows.collect())
    assert found == [(7, 1, 1, 1, 0), (7, 2, 1, 1, 0), (7, 4, 1, 9, 0), (8, 1, 0, None, 1)]


def test_hottest_title_on_a_tie_and_requests_without_a_title(spark):
    at = datetime(2026, 7, 1, tzinfo=timezone.utc)
    rows = [(1, "detail", 9, at), (2, "detail", 4, at), (3, "detail", None, at), (4, "search", None, at)]
    stats = request_log_stats(spark.createDataFrame(rows, "request_id long, kind string, title_id long, requested_at timestamp"))
    assert sorted(tuple(r)[1:] for r in stats.collect()) == [("detail", 3, 2, 4, 1, 1 / 3), ("search", 1, 0, None, 0, 0.0)]
