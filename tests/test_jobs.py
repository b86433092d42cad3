"""Run every job on each input dataset and compare the result with its reference SQL query, if it has one."""

import pytest

from rowtide.cli import discover_jobs
from rowtide.operators.skew import HOT_KEY_ROWS_CONF
from tests.builders import LARGE_TABLE_CONF, configured
from tests.comparison import STATEMENTS, assert_matches_sql, run_concurrently

JOBS = discover_jobs()

# Maps each input dataset fixture to the Spark session config to use with it.
INPUT_CONFS = {
    "sample_dir": {},
    "awkward_dir": {HOT_KEY_ROWS_CONF: "12"},
    "empty_dir": LARGE_TABLE_CONF,
}


@pytest.fixture(scope="module", params=INPUT_CONFS)
def outcomes(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def check_job(name: str) -> None:
        result_df = JOBS[name](spark, data_dir)
        if name in STATEMENTS or f"{name}_facts" in STATEMENTS:
            assert_matches_sql(name, result_df, data_dir)
        else:
            assert bool(result_df.collect()) == (request.param != "empty_dir")

    with configured(spark, INPUT_CONFS[request.param]):
        return run_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOBS)
def test_job(outcomes, name):
    outcomes[name].result()
