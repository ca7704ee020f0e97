"""Check that jobs match their SQL definitions, where available, and that all handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourbook.definitions import has_definition
from hourbook.jobs import discover_jobs
from tests.support import assert_matches_definition, write_tables

JOBS = discover_jobs()
JOBS_WITH_DEFINITIONS = sorted(filter(has_definition, JOBS))


@pytest.fixture(scope="class")
def results(request, spark, data):
    """Yield futures for the test class's selected jobs, keyed by job name.

    Small jobs spend most of their time waiting, so they run concurrently.
    """
    selected_tests = [item for item in request.session.items if item.cls is request.cls]

    def run_job(name):
        return JOBS[name](spark, data).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    job_names = (item.callspec.params["name"] for item in selected_tests)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def data(request):
    return request.getfixturevalue(request.cls.tables)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


class TestSampleTables:
    tables = "sample_dir"

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_matches_sql_definition(self, results, data, name):
        assert_matches_definition(results[name].result(), data, name)


class TestAwkwardRows:
    tables = "awkward_dir"

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_returns_rows_and_matches_sql_definition(self, results, data, name):
        assert results[name].result().num_rows > 0
        assert_matches_definition(results[name].result(), data, name)


class TestEmptyTables:
    tables = "empty_dir"

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_matches_sql_definition(self, results, data, name):
        assert_matches_definition(results[name].result(), data, name)

    @pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_DEFINITIONS)))
    def test_returns_no_rows(self, results, name):
        assert results[name].result().num_rows == 0
