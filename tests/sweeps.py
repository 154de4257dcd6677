"""Run job checks concurrently, since a single job on small data leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_JOBS = 4


def submit_selected_job_checks(
    request: pytest.FixtureRequest, check_job: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit `check_job` for the `name` parameter of each selected test that uses the fixture.

    Intended as the body of a yield fixture. Yields the futures keyed by job name.
    """
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    executor = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {name: executor.submit(check_job, name) for name in job_names}
    executor.shutdown(cancel_futures=True)
