"""Compare each job's output with its equivalent SQL query, where one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.equivalents import get_equivalent_sql
from tallyhouse.jobs import JOBS
from tests.odd_shop import make_edge_case_shop
from tests.results import assert_matches_sql
from tests.shop import Shop

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]

# Force large-data code paths on small inputs: shuffle joins, many tasks (some empty) and hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.tallyhouse.hotKeyRows": "3",
}


@pytest.fixture(scope="module", params=["sample", "odd", "odd as if large", "empty"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def source(request, kind, tmp_path_factory) -> str:
    match kind:
        case "sample":
            return str(request.getfixturevalue("sample_data") / "sf0.01")
        case "odd":
            return request.getfixturevalue("odd_scans")
        case "odd as if large":
            return make_edge_case_shop(tmp_path_factory.mktemp("large"), seed=8).path
        case _:
            return Shop(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(scope="module")
def session(spark, kind):
    isolated_session = spark.newSession()
    if kind == "odd as if large":
        for key, value in LARGE_DATA_CONF.items():
            isolated_session.conf.set(key, value)
    return isolated_session


@pytest.fixture(scope="module")
def results(request, session, source):
    """Run the selected jobs concurrently, since one job on small data leaves most cores idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(8)
    yield {
        name: pool.submit(lambda n: JOBS[n](session, source).toArrow(), name)
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(name, source, results):
    assert_matches_sql(results[name].result(), JOBS[name], source)
