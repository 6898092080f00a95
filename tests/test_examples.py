"""Check each job's output against manually calculated expected rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfspark.plans.catalog import all_jobs
from tests.awkward import code_lists
from tests.examples import borrowing, mail, reservations, spending, weeding
from tests.support import assert_same_rows, collect_sorted, write_extract

EXAMPLE_MODULES = (reservations, borrowing, spending, weeding, mail)
EXAMPLES = [example for module in EXAMPLE_MODULES for example in module.EXAMPLES]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected examples, run concurrently as each leaves most cores idle."""
    jobs = all_jobs()
    root = tmp_path_factory.mktemp("examples")

    def run_example(number: int) -> list[tuple]:
        job_name, tables, columns, _, options = EXAMPLES[number]
        data_dir = write_extract(root / str(number), code_lists=code_lists(), **tables)
        return collect_sorted(
            jobs[job_name](spark, data_dir, **options), *columns.split()
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            case["number"]: pool.submit(run_example, **case) for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "number", range(len(EXAMPLES)), ids=[example.job for example in EXAMPLES]
)
def test_job_returns_expected_rows(results, number):
    assert_same_rows(results[number].result(), EXAMPLES[number].rows)
