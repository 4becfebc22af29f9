"""Tests that compare every named query with its reference SQL.

Query planning dominates the runtime on tables this small, so each class runs its queries in parallel.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from boardpulse.exceptions import NoLogsError
from boardpulse.operators import skew
from boardpulse.queries.catalog import named_queries, get_query_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = named_queries()
STATEMENTS = {
    name: sql for name, query in QUERIES.items() if (sql := get_query_sql(query))
}


@pytest.fixture(scope="class")
def results(request, spark):
    """Map each selected query name to a future, using the class's ``forum`` and ``settings``."""
    data_dir = request.getfixturevalue(request.cls.forum)
    session = spark.newSession()
    for key, value in request.cls.settings.items():
        session.conf.set(key, value)

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with pytest.MonkeyPatch.context() as patch:
        for constant, value in getattr(request.cls, "skew_settings", {}).items():
            patch.setattr(skew, constant, value)
        pool = ThreadPoolExecutor(max_workers=6)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


class TestOnTheSampleForum:
    forum, settings = "sample", {}

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_query(self, results, sample, name):
        assert_same_rows(results[name].result(), run_sql(STATEMENTS[name], sample))


class TestOnAwkwardRows:
    """Run on edge-case data with broadcast joins disabled and a fractional-hour UTC offset."""

    forum = "awkward"
    # Treat frequent keys as hot even in this small dataset, to exercise salting and slicing.
    skew_settings = {"SAMPLE_SHARE": 1.0, "MIN_HOT_ROWS": 8}
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_query(self, results, awkward, name):
        expected = run_sql(STATEMENTS[name], awkward)
        assert expected.num_rows, "the awkward forum gives this query nothing to find"
        assert_same_rows(results[name].result(), expected)


class TestOnEmptyTables:
    forum, settings = "empty", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, results, empty, name):
        if name.endswith("report_job"):
            assert isinstance(results[name].exception(), NoLogsError)
        elif name in STATEMENTS:
            assert_same_rows(results[name].result(), run_sql(STATEMENTS[name], empty))
        else:
            assert results[name].result().num_rows == 0
