"""Check each job's output against the reference query in its package's `sql` module, if it has one."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from starloom import plans, quality, reports, streaming
from tests.tables import (
    FORCE_SHUFFLE_CONFIG,
    assert_matches_sql,
    dated,
    get_executed_plan,
)

STATEMENTS = {
    getattr(package, name): statement
    for package in (plans, quality, reports, streaming)
    for name in package.__all__
    if (
        statement := getattr(
            import_module(f"{package.__name__}.sql"), name.upper(), None
        )
    )
}
FILE_BASED_JOBS = (
    plans.extract_to_landing,
    plans.run_warehouse_load,
    quality.stage_file_listing,
)


def compare(spark, root, job, is_empty):
    if is_empty and job in FILE_BASED_JOBS:
        with pytest.raises(RuntimeError, match="The stage holds no file"):
            job(spark, root)
        return
    result_df = dated(job)(spark, root)
    assert_matches_sql(result_df, root, STATEMENTS[job])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result_df)
    )


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark):
    """Run the selected jobs on one warehouse concurrently, since a small job leaves most cores idle."""
    root = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "messy":
        for name, value in FORCE_SHUFFLE_CONFIG.items():
            session.conf.set(name, value)
    # A session's first streaming query starts the callback server itself, but concurrent queries would race.
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    jobs = [
        params["job"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(compare, session, root, job, request.param == "empty")
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
