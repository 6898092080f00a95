"""Check that every job with a reference SQL statement matches it on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfspark.plans.catalog import all_jobs
from shelfspark.statements import has_statement, load_statement
from tests.support import assert_matches_sql, get_executed_plan, get_sample_dir

FORBIDDEN_PLAN_NODES = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
JOBS = {name: job for name, job in all_jobs().items() if has_statement(name)}
# Jobs that must return rows or write output even when the input is empty.
EMPTY_INPUT_JOBS = (
    "allocate_new_copies",
    "circ_heatmap",
    "duplicate_title_groups",
    "fund_spending_rollup",
    "hour_weekday_grid",
    "long_in_transit",
    "monitor_alerts",
    "orphan_audit",
    "publish_staff_lists",
)
CASES = [
    *((name, dataset) for dataset in ("awkward", "sample") for name in JOBS),
    *((name, "empty") for name in EMPTY_INPUT_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir, tmp_path_factory):
    """Yield a future per selected comparison, run concurrently as each leaves most cores idle."""
    data_dirs = {
        "sample": get_sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    root = tmp_path_factory.mktemp("declared")

    def compare(name: str, data: str) -> None:
        # Expose only the job's declared input tables.
        (input_dir := root / f"{name}-{data}").mkdir()
        for table in JOBS[name].tables:
            (input_dir / f"{table}.parquet").symlink_to(
                Path(data_dirs[data], f"{table}.parquet")
            )
        result_df = JOBS[name](spark, str(input_dir))
        assert_matches_sql(result_df, data_dirs[data], load_statement(name))
        assert not [
            node
            for node in FORBIDDEN_PLAN_NODES
            if node in get_executed_plan(result_df)
        ]

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
