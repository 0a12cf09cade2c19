"""Every query expressible in SQL must return exactly the same rows as its reference SQL."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from balcao.expected import build_expected_sql, sql_files
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    run_sql,
    get_sample_dir,
)


def find_queries_with_sql() -> dict[str, Callable]:
    modules = {
        name: import_module(f"balcao.{path.parents[1].name}.queries")
        for name, path in sql_files().items()
    }
    return {
        name: getattr(module, name)
        for name, module in modules.items()
        if hasattr(module, name)
    }


QUERIES = find_queries_with_sql()

# The edge-case dataset also exercises the large-scale query plans, in a time zone with a half-hour UTC offset.
SESSION_SETTINGS = {
    "sample": {},
    "awkward": {
        **LARGE_SCALE_SETTINGS,
        "spark.sql.session.timeZone": "America/St_Johns",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": get_sample_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test case. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(data: str, name: str):
        session = spark.newSession()
        for key, value in SESSION_SETTINGS[data].items():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[data]).toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", SESSION_SETTINGS)
def test_query_matches_reference_sql(results, folders, data, name):
    result = results[data, name].result()
    assert_same_rows(result, run_sql(build_expected_sql(name), folders[data]))
    assert result.num_rows > 0 or data != "awkward"
