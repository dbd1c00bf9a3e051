"""Test every job that has a reference SQL query against that query on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from countyweave.jobs import definitions
from countyweave.jobs.catalog import all_jobs
from tests import awkward
from tests.support import assert_same_rows, run_reference_query, write_raw

JOBS = {name: job for name, job in all_jobs().items() if name in definitions.names()}


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def input_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "ordinary":
        return str(data_root / "sf0.01")
    raw_dir = tmp_path_factory.mktemp(request.param)
    return (
        awkward.write_random_tables(raw_dir, seed=1)
        if request.param == "awkward"
        else write_raw(raw_dir)
    )


@pytest.fixture(scope="module")
def results(request, spark, input_dir):
    """Yield a future per selected job. Jobs run concurrently because a single job leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, input_dir).toArrow(), JOBS[name])
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def get_column_types(table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_query(name, input_dir, results):
    actual = results[name].result()
    expected = run_reference_query(name, input_dir)
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
